"""Friend suggestions in a network with popular people, against counting every pair."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from agora.operators import feeds

FRIENDS = "friendship_id bigint, user_id bigint, friend_id bigint, status string"


def test_popular_people_count_like_all_others(spark, monkeypatch):
    monkeypatch.setattr(feeds, "MANY_FRIENDS", 6)
    draw = random.Random(8)
    edges = [(star, i) for star in (1, 2, 30, 31) for i in range(1, 70) if i != star and draw.random() < 0.4]
    edges += [tuple(draw.sample(range(1, 70), 2)) for _ in range(60)]
    rows = [(n, a, b, draw.choice(["accepted", "accepted", " Accepted", "pending", None])) for n, (a, b) in enumerate(edges)]
    known, linked = defaultdict(set), {frozenset(edge) for edge in edges}
    for _, a, b, status in rows:
        if status and status.strip().lower() == "accepted":
            known[a].add(b)
            known[b].add(a)
    expected = set()
    for user in range(1, 70):
        shared = Counter(other for friend in known[user] for other in known[friend] if other != user and frozenset((user, other)) not in linked)
        best = sorted(shared.items(), key=lambda item: (-item[1], item[0]))[:4]
        expected |= {(user, rank, other, n) for rank, (other, n) in enumerate(best, 1)}
    users = spark.createDataFrame([(i,) for i in range(1, 70)], "user_id bigint")
    assert {tuple(r) for r in feeds.friend_suggestions(users, spark.createDataFrame(rows, FRIENDS), 4).collect()} == expected


def test_friends_of_a_popular_person_are_not_all_paired(spark):
    rows = [(i, 1, i, "accepted") for i in range(2, 1002)]
    users, friends = spark.range(1, 1002).toDF("user_id"), spark.createDataFrame(rows, FRIENDS)
    linked = friends.select("user_id", friends["friend_id"].alias("suggested_id")).union(friends.select("friend_id", "user_id"))
    links = feeds.friendships(users, friends).select("user_id", "friend_id")
    assert feeds._candidates(links, linked, 10).count() <= 12 * 1000
