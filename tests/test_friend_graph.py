"""Distances, core numbers and influence against plain one-user-at-a-time versions."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from agora.operators.friend_graph import core_numbers, friend_distances
from agora.operators.influence import author_influence

FRIENDS = "friendship_id bigint, user_id bigint, friend_id bigint, status string"


@pytest.fixture(scope="module")
def network():
    """A made-up network: a user with very many friends, a clique, a long chain, a triangle apart, and odd edges."""
    draw = random.Random(5)
    edges = [(1, i) for i in range(10, 60)] + [(a, b) for a in range(60, 66) for b in range(60, a)]
    edges += [(i, i + 1) for i in range(70, 85)] + [(59, 60), (65, 70)] + [(90, 91), (91, 92), (92, 90)]
    edges += [tuple(draw.sample(range(10, 60), 2)) for _ in range(25)]
    rows = [(a, b, draw.choice(["accepted", " Accepted", "ACCEPTED "])) for a, b in edges]
    rows += [(b, a, s) for a, b, s in rows[::7]] + rows[::5]
    rows += [(85, 90, "pending"), (85, 91, None), (93, 93, "accepted"), (93, 999, "accepted"), (999, 94, "accepted")]
    draw.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def neighbours(network):
    found = defaultdict(set)
    for a, b, status in network:
        if status and status.strip().lower() == "accepted" and a != b and 999 not in (a, b):
            found[a].add(b)
            found[b].add(a)
    return found


@pytest.fixture(scope="module")
def tables(spark, network):
    users = spark.createDataFrame([(i,) for i in [1, *range(10, 95)]], "user_id bigint")
    return users, spark.createDataFrame([(n, *row) for n, row in enumerate(network)], FRIENDS)


def steps_from(neighbours, start):
    reached, outermost = {start: 0}, [start]
    for user in outermost:
        for friend in neighbours[user] - reached.keys():
            reached[friend] = reached[user] + 1
            outermost.append(friend)
    return reached


def test_distances_equal_searching_from_each_user(spark, tables, neighbours):
    draw, known = random.Random(6), [1, *range(10, 95)]
    pairs = [(draw.choice(known), draw.choice(known)) for _ in range(300)]
    pairs += [(b, a) for a, b in pairs[:50]] + [(1, 1), (85, 10), (10, 85), (85, 90), (999, 10), (999, 999), (None, 1), (1, None)]
    requests = spark.createDataFrame([(n, *pair) for n, pair in enumerate(pairs)], "seq bigint, user_id bigint, friend_id bigint")
    found = {r["seq"]: (r["user_id"], r["friend_id"], r["distance"]) for r in friend_distances(*tables, requests).collect()}
    expected = {n: (a, b, None if 999 in (a, b) else steps_from(neighbours, a).get(b)) for n, (a, b) in enumerate(pairs) if a and b}
    assert found == expected
    assert max(d for _, _, d in expected.values() if d) > 15


def test_long_chains_are_searched_from_both_ends_at_once(spark, monkeypatch):
    users = spark.range(41).withColumnRenamed("id", "user_id")
    chain = spark.createDataFrame([(i, i, i + 1, "accepted") for i in range(40)], FRIENDS)
    requests = spark.createDataFrame([(1, 0, 40), (2, 39, 0)], "seq bigint, user_id bigint, friend_id bigint")
    frame, steps = type(users), []
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self, *args: steps.append(1) or checkpoint(self, *args))
    assert {r["seq"]: r["distance"] for r in friend_distances(users, chain, requests).collect()} == {1: 40, 2: 39}
    assert len(steps) < 30


def test_nobody_knows_anybody(spark, tables):
    requests = spark.createDataFrame([(1, 10, 11), (2, 10, 10)], "seq bigint, user_id bigint, friend_id bigint")
    found = friend_distances(tables[0], tables[1].limit(0), requests).collect()
    assert {r["seq"]: r["distance"] for r in found} == {1: None, 2: 0}
    assert {(r["n_friends"], r["core"]) for r in core_numbers(tables[0], tables[1].limit(0)).collect()} == {(0, 0)}


def test_core_numbers_equal_peeling_the_network(tables, neighbours):
    left, core, k = {u: set(neighbours[u]) for u in [1, *range(10, 95)]}, {}, 0
    while left:
        loose = [u for u, friends in left.items() if len(friends) <= k]
        k += not loose
        for user in loose:
            core[user] = k
            for friend in left.pop(user):
                left.get(friend, set()).discard(user)
    found = {r["user_id"]: (r["n_friends"], r["core"]) for r in core_numbers(*tables).collect()}
    assert found == {u: (len(neighbours[u]), core[u]) for u in core}
    assert core[60] == 5 and core[1] >= 1


def test_influence_solves_its_equation(spark):
    draw = random.Random(7)
    authors = {post: draw.randint(1, 12) for post in range(100)} | {100: 777}
    likes = [(draw.randint(1, 30), draw.randint(0, 104)) for _ in range(400)] + [(777, 3), (40, 1), (40, 1)]
    users = spark.createDataFrame([(i,) for i in range(1, 51)], "user_id bigint")
    posts = spark.createDataFrame(list(authors.items()), "post_id bigint, user_id bigint")
    given = spark.createDataFrame([(n, *like) for n, like in enumerate(likes)], "like_id bigint, user_id bigint, post_id bigint")
    found = {r["user_id"]: r["score"] for r in author_influence(users, posts, given).collect()}

    liked = defaultdict(list)
    for fan, post in set(likes):
        author = authors.get(post)
        if fan <= 50 and author and author <= 50 and author != fan:
            liked[fan].append(author)
    score = dict.fromkeys(range(1, 51), 1 / 50)
    for _ in range(200):
        idle = sum(s for u, s in score.items() if not liked[u])
        new = dict.fromkeys(score, 0.15 / 50 + 0.85 * idle / 50)
        for fan, chosen in liked.items():
            for author in chosen:
                new[author] += 0.85 * score[fan] / len(chosen)
        score = new
    assert found == pytest.approx(score, rel=1e-3) and sum(found.values()) == pytest.approx(1)


def test_influence_without_likes_is_equal(spark):
    users = spark.createDataFrame([(1,), (2,)], "user_id bigint")
    posts = spark.createDataFrame([(1, 1)], "post_id bigint, user_id bigint")
    likes = spark.createDataFrame([], "user_id bigint, post_id bigint")
    assert {r["user_id"]: r["score"] for r in author_influence(users, posts, likes).collect()} == {1: 0.5, 2: 0.5}
