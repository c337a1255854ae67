"""Ingestion guards against one-request-at-a-time models and hand-checked edge cases."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from agora.operators import ingest
from agora.sources.schemas import FRIEND_REQUESTS, FRIENDS, LIKE_REQUESTS, LIKES, POSTS, SIGNUP_REQUESTS, USERS
from agora.sources.tables import read_table
from tests import sequential

T0 = datetime(2024, 2, 1, tzinfo=timezone.utc)


def _dicts(df):
    return [r.asDict() for r in df.collect()]


def _verdicts(result):
    return {r["seq"]: (r["verdict"], r["new_id"]) for r in result.verdicts.collect()}


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_register_users_equals_one_at_a_time(spark, request, where):
    root = request.getfixturevalue(where)
    users, reqs = read_table(spark, root, "users"), read_table(spark, root, "signup_requests")
    got = _verdicts(ingest.register_users(users, reqs))
    assert got == sequential.register(_dicts(users), _dicts(reqs))


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_friend_guard_equals_one_at_a_time(spark, request, where):
    root = request.getfixturevalue(where)
    users, friends, reqs = (read_table(spark, root, n) for n in ("users", "friends", "friend_requests"))
    got = _verdicts(ingest.ingest_friend_requests(users, friends, reqs))
    assert got == sequential.befriend(_dicts(users), _dicts(friends), _dicts(reqs))


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_like_guard_equals_one_at_a_time(spark, request, where):
    root = request.getfixturevalue(where)
    users, posts, likes, reqs = (read_table(spark, root, n) for n in ("users", "posts", "likes", "like_requests"))
    got = _verdicts(ingest.ingest_likes(users, posts, likes, reqs))
    assert got == sequential.like(_dicts(users), _dicts(posts), _dicts(likes), _dicts(reqs))


def _users(spark, rows):
    return spark.createDataFrame([(i, u, "h", e, T0) for i, u, e in rows], USERS)


def _signups(spark, rows, password="pw"):
    return spark.createDataFrame([(s, u, password, e, T0) for s, u, e in rows], SIGNUP_REQUESTS)


def test_refused_request_frees_its_keys(spark):
    """(a,x), (a,y), (b,y): the second is refused, so y stays free for the third."""
    users = _users(spark, [(1, "ana", "ana@example.com")])
    reqs = _signups(spark, [(1, "a", "x"), (2, "a", "y"), (3, "b", "y")])
    got = _verdicts(ingest.register_users(users, reqs))
    assert got == {1: ("ACCEPTED", 2), 2: ("USERNAME_TAKEN", None), 3: ("ACCEPTED", 3)}


def test_register_rules_in_order(spark):
    users = _users(spark, [(1, "ana", "ana@example.com"), (2, "binh", "binh@example.com")])
    reqs = _signups(
        spark,
        [
            (1, "binh", "ana@example.com"),   # both taken: email first
            (2, "ÁNA", "new@example.com"),    # case and accent variant of a stored name
            (3, "n" * 50, "n50@example.com"),
            (4, "n" * 51, "n51@example.com"),
            (5, "BINH ", "b2@example.com"),   # trailing space makes it a new name
            (6, "chi", "ANA@EXAMPLE.COM"),
        ],
    )
    got = _verdicts(ingest.register_users(users, reqs))
    assert got == {
        1: ("EMAIL_TAKEN", None),
        2: ("USERNAME_TAKEN", None),
        3: ("ACCEPTED", 3),
        4: ("TOO_LONG", None),
        5: ("ACCEPTED", 4),
        6: ("EMAIL_TAKEN", None),
    }


def test_null_password_claims_nothing(spark):
    users = _users(spark, [(1, "ana", "ana@example.com")])
    reqs = spark.createDataFrame(
        [(1, "dan", None, "dan@example.com", T0), (2, "dan", "pw", "dan@example.com", T0)], SIGNUP_REQUESTS
    )
    got = _verdicts(ingest.register_users(users, reqs))
    assert got == {1: ("NULL_VALUE", None), 2: ("ACCEPTED", 2)}


def test_nfd_spelling_is_the_same_name(spark):
    users = _users(spark, [(1, "Hương", "h@example.com")])
    nfd = "Hương"  # decomposed spelling of the stored name, made up for the test
    reqs = _signups(spark, [(1, nfd, "other@example.com"), (2, "đan", "d1@example.com"), (3, "DAN", "d2@example.com")])
    got = _verdicts(ingest.register_users(users, reqs))
    assert got == {1: ("USERNAME_TAKEN", None), 2: ("ACCEPTED", 2), 3: ("USERNAME_TAKEN", None)}


def test_long_chain_settles_over_many_rounds(spark):
    """(n0,m0), (n0,m1), (n1,m1), (n1,m2), ...: each link waits for the one before it to be judged."""
    users = _users(spark, [(1, "ana", "ana@example.com")])
    rows, seq = [], 0
    for i in range(12):
        seq += 1
        rows.append((seq, f"n{i}", f"m{i}"))
        seq += 1
        rows.append((seq, f"n{i}", f"m{i + 1}"))
    reqs = _signups(spark, rows)
    got = _verdicts(ingest.register_users(users, reqs))
    assert got == sequential.register(_dicts(users), _dicts(reqs))
    assert [got[s][0] for s in (1, 2, 3, 4)] == ["ACCEPTED", "USERNAME_TAKEN", "ACCEPTED", "USERNAME_TAKEN"]


names = st.sampled_from(["a", "b", "c", "A", "á"])
mails = st.sampled_from(["x", "y", "z", "X"])


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(names, st.one_of(st.none(), st.just("pw")), mails), min_size=1, max_size=12))
def test_register_random_batches(spark, batch):
    users = _users(spark, [(1, "c", "z")])
    reqs = spark.createDataFrame([(i + 1, u, p, e, T0) for i, (u, p, e) in enumerate(batch)], SIGNUP_REQUESTS)
    got = _verdicts(ingest.register_users(users, reqs))
    assert got == sequential.register(_dicts(users), _dicts(reqs))


def _friends(spark, rows):
    return spark.createDataFrame([(i, a, b, "pending", T0) for i, a, b in rows], FRIENDS)


def _friend_requests(spark, rows):
    return spark.createDataFrame([(s, a, b, st_, T0) for s, a, b, st_ in rows], FRIEND_REQUESTS)


def test_friend_guard_edge_cases(spark):
    users = _users(spark, [(1, "ana", "a@x"), (2, "binh", "b@x"), (3, "chi", "c@x")])
    friends = _friends(spark, [(1, 1, 2)])
    reqs = _friend_requests(
        spark,
        [
            (1, 1, 1, "pending"),
            (2, 1, 2, "pending"),
            (3, 2, 1, None),
            (4, 1, 99, "pending"),
            (5, 99, 99, "pending"),
            (6, 3, 1, "x" * 21),
            (7, 3, 1, "accepted"),
            (8, 1, 3, "pending"),
            (9, 3, 1, "pending"),
            (10, None, 1, "pending"),
        ],
    )
    got = _verdicts(ingest.ingest_friend_requests(users, friends, reqs))
    assert got == {
        1: ("SELF_REQUEST", None),
        2: ("DUPLICATE_REQUEST", None),
        3: ("REVERSE_REQUEST", None),
        4: ("UNKNOWN_USER", None),
        5: ("SELF_REQUEST", None),
        6: ("TOO_LONG", None),
        7: ("ACCEPTED", 2),
        8: ("REVERSE_REQUEST", None),
        9: ("DUPLICATE_REQUEST", None),
        10: ("NULL_VALUE", None),
    }


def test_like_guard_edge_cases(spark):
    users = _users(spark, [(1, "ana", "a@x"), (2, "binh", "b@x"), (3, "chi", "c@x")])
    posts = spark.createDataFrame([(1, 1, "p1", 2, 1, T0), (2, 2, "p2", None, 0, T0)], POSTS)
    likes = spark.createDataFrame([(1, 1, 2, T0), (2, 1, 3, T0)], LIKES)
    reqs = spark.createDataFrame(
        [(1, 2, 1, T0), (2, 1, 99, T0), (3, 1, 1, T0), (3, 1, 1, T0), (4, 1, 1, T0), (5, 3, 2, T0), (6, None, 2, T0)],
        LIKE_REQUESTS,
    )
    result = ingest.ingest_likes(users, posts, likes, reqs)
    assert _verdicts(result) == {
        1: ("DUPLICATE_LIKE", None),
        2: ("UNKNOWN_POST", None),
        3: ("ACCEPTED", 3),
        4: ("DUPLICATE_LIKE", None),
        5: ("ACCEPTED", 4),
        6: ("NULL_VALUE", None),
    }
    counts = {r["post_id"]: (r["like_count"], r["comment_count"]) for r in result.tables["posts"].collect()}
    assert counts == {1: (3, 1), 2: (None, 0)}


def test_stored_rows_are_looked_up_once_for_likes(spark, sf0001):
    judged = ingest.judge_likes(*(read_table(spark, sf0001, n) for n in ("users", "posts", "likes", "like_requests")))
    plan = judged._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftOuter") == 4  # users, posts, likes, and one that gives each request its verdict


def test_like_requests_without_ids_and_repeated_users_are_judged(spark):
    users = _users(spark, [(1, "a", "a"), (2, "b", "b"), (2, "b", "b")])
    posts = spark.createDataFrame([(10, 1, "p", 0, 0, T0)], POSTS)
    asked = [(1, 1, 10), (1, 1, 10), (2, 1, 10), (3, None, 10), (4, 1, None), (5, None, None), (6, 2, 10), (7, 9, 10), (8, 1, 11)]
    judged = ingest.judge_likes(users, posts, spark.createDataFrame([], LIKES), spark.createDataFrame([(*r, T0) for r in asked], LIKE_REQUESTS))
    assert judged.columns == [*LIKE_REQUESTS.names, "verdict"]
    assert sorted((r["seq"], r["verdict"]) for r in judged.collect()) == [
        (1, "ACCEPTED"), (2, "DUPLICATE_LIKE"), (3, "NULL_VALUE"), (4, "NULL_VALUE"), (5, "NULL_VALUE"),
        (6, "ACCEPTED"), (6, "ACCEPTED"), (7, "UNKNOWN_USER"), (8, "UNKNOWN_POST"),
    ]  # as many rows as the user has


def test_reject_summary_strict_fails(spark):
    users = _users(spark, [(1, "ana", "ana@example.com")])
    reqs = _signups(spark, [(1, "ana", "new@example.com"), (2, "bob", "b@example.com")])
    result = ingest.register_users(users, reqs)
    summary = {r["verdict"]: (r["sqlstate"], r["n_rows"], r["first_seq"]) for r in ingest.reject_summary(result.verdicts).collect()}
    assert summary == {"USERNAME_TAKEN": ("45000", 1, 1)}
    with pytest.raises(ingest.RefusedRequests):
        ingest.reject_summary(result.verdicts, strict=True)


def _posts_model(users, posts, requests):
    known = {u["user_id"] for u in users}
    last = max([p["post_id"] for p in posts] or [0])
    out, new = {}, []
    for r in sorted(requests, key=lambda r: r["seq"]):
        if r["user_id"] is None or r["content"] is None:
            v = "NULL_VALUE"
        elif len(r["content"].encode("utf-8")) > 65535:
            v = "TOO_LONG"
        elif r["user_id"] not in known:
            v = "UNKNOWN_USER"
        else:
            v = "ACCEPTED"
        if v == "ACCEPTED":
            last += 1
            new.append({"post_id": last})
            out[r["seq"]] = (v, last)
        else:
            out[r["seq"]] = (v, None)
    return out, new


def _comments_model(users, posts, comments, requests):
    known_u = {u["user_id"] for u in users}
    known_p = {p["post_id"] for p in posts}
    last = max([c["comment_id"] for c in comments] or [0])
    out = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        if r["post_id"] is None or r["user_id"] is None or r["content"] is None:
            v = "NULL_VALUE"
        elif len(r["content"].encode("utf-8")) > 65535:
            v = "TOO_LONG"
        elif r["post_id"] not in known_p:
            v = "UNKNOWN_POST"
        elif r["user_id"] not in known_u:
            v = "UNKNOWN_USER"
        else:
            v = "ACCEPTED"
        if v == "ACCEPTED":
            last += 1
            out[r["seq"]] = (v, last)
        else:
            out[r["seq"]] = (v, None)
    return out


def test_daily_ingest_equals_feeds_one_at_a_time(spark, sf0001):
    import tempfile

    from agora.plans.daily_ingest import run_daily_ingest

    t = {n: _dicts(read_table(spark, sf0001, n)) for n in (
        "users", "posts", "comments", "likes", "friends",
        "signup_requests", "post_requests", "comment_requests", "like_requests", "friend_requests")}
    signup = sequential.register(t["users"], t["signup_requests"])
    users = t["users"] + [{"user_id": nid} for v, nid in signup.values() if v == "ACCEPTED"]
    posts_v, new_posts = _posts_model(users, t["posts"], t["post_requests"])
    posts = t["posts"] + new_posts
    comments_v = _comments_model(users, posts, t["comments"], t["comment_requests"])
    likes_v = sequential.like(users, posts, t["likes"], t["like_requests"])
    friends_v = sequential.befriend(users, t["friends"], t["friend_requests"])
    expected = {}
    for feed, verdicts in (("signup_requests", signup), ("post_requests", posts_v), ("comment_requests", comments_v),
                           ("like_requests", likes_v), ("friend_requests", friends_v)):
        for seq, (v, _) in verdicts.items():
            n, first = expected.get((feed, v), (0, seq))
            expected[(feed, v)] = (n + 1, min(first, seq))
    got = {(r["feed"], r["verdict"]): (r["n_rows"], r["first_seq"])
           for r in run_daily_ingest(spark, sf0001, tempfile.mkdtemp(prefix="daily-")).collect()}
    assert got == expected
