"""Counters at given moments, user sessions, UTC days and concerted likes."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from agora import jobs
from agora.operators import reference_sql, reports
from agora.operators.concerted import concerted_accounts
from agora.operators.moments import counts_before
from agora.operators.sessions import activity_stretches, merge_sessions
from agora.session import scratch_path
from agora.sources.tables import read_table, table_path
from agora.streaming import sessions, surges
from tests.oracle import assert_same

START = datetime(2025, 1, 1, tzinfo=timezone.utc)


def test_counts_before_equal_counting_for_each_moment(spark):
    draw = random.Random(9)
    time = lambda: draw.choice([None, *(START + timedelta(seconds=s, microseconds=m) for s in range(0, 90, 7) for m in (0, 1))])
    rows = {name: [(i, draw.choice([1, 1, 1, 2, 3, None]), time()) for i in range(120)] for name in ("asked", "a", "b")}
    tables = {n: spark.createDataFrame(r, "id bigint, key bigint, at timestamp").repartition(3) for n, r in rows.items()}
    found = counts_before(tables["asked"], {"a": tables["a"], "b": tables["b"]}, "key", "at", span=20).collect()

    def earlier(name, key, at):
        return sum(k is not None and k == key and t is not None and at is not None and t < at for _, k, t in rows[name])

    assert {r["id"]: (r["a"], r["b"]) for r in found} == {i: (earlier("a", k, t), earlier("b", k, t)) for i, k, t in rows["asked"]}


def by_walking(actions, pause):
    """Sessions of (user, second, kind) actions, one after the other."""
    found, last = [], {}
    for user, at, kind in sorted(actions):
        if user in last and at - last[user][2] < pause:
            last[user][2] = at
        else:
            last[user] = [user, at, at, Counter()]
            found.append(last[user])
        last[user][3][kind] += 1
    return sorted((u, a, b, n["x"], n["y"]) for u, a, b, n in found)


def test_sessions_are_the_same_however_their_parts_arrive(spark):
    draw = random.Random(10)
    actions = [(draw.randint(1, 4), draw.randint(0, 3000), draw.choice("xy")) for _ in range(300)] + [(5, 0, "x"), (5, 100, "y"), (5, 199, "x")]
    rows = [(u, START + timedelta(seconds=s), k) for u, s, k in actions] + [(None, START, "x"), (1, None, "x")]
    draw.shuffle(rows)
    parts = [spark.createDataFrame(rows[i::3], "user_id bigint, at timestamp, kind string") for i in range(3)]
    stretches = [merge_sessions(activity_stretches(part, "xy", pause=100), pause=100) for part in parts]
    found = merge_sessions(stretches[0].union(stretches[1]).union(stretches[2]), pause=100).collect()
    seconds = lambda t: int((t.astimezone(timezone.utc) - START).total_seconds())
    assert sorted((r[0], seconds(r[1]), seconds(r[2]), *r[3:]) for r in found) == by_walking(actions, 100)


def test_late_actions_join_sessions_after_a_restart(spark):
    """Two micro-batches, a stop, then a late like between two sessions, delivered twice."""
    root, run_dir = scratch_path(spark, "session-feeds"), scratch_path(spark, "session-run")
    paths = {kind: os.path.join(root, feed) for kind, feed in sessions.FEEDS.items()}
    hours = lambda h: START + timedelta(hours=h)
    spark.createDataFrame([(1, 7, "x", hours(0)), (2, 8, "x", hours(3))], "seq bigint, user_id bigint, content string, created_at timestamp").write.parquet(paths["posts"])
    comment = "seq bigint, post_id bigint, user_id bigint, content string, created_at timestamp"
    spark.createDataFrame([(1, 1, 7, "x", hours(20))], comment).write.parquet(paths["comments"])
    like = "seq bigint, user_id bigint, post_id bigint, created_at timestamp"
    spark.createDataFrame([(1, 8, 1, hours(15))], like).write.parquet(paths["likes"])
    columns = ("user_id", "n_posts", "n_comments", "n_likes")
    rows = lambda df: sorted(tuple(r[c] for c in columns) for r in df.collect())
    assert rows(sessions.stream_user_sessions(spark, paths, run_dir, max_files=1)) == [(7, 0, 1, 0), (7, 1, 0, 0), (8, 0, 0, 1), (8, 1, 0, 0)]
    late = spark.createDataFrame([(2, 7, 1, hours(10)), (2, 7, 1, hours(10))], like)
    late.coalesce(1).write.mode("append").parquet(paths["likes"])
    late.coalesce(1).write.mode("append").parquet(paths["likes"])
    again = sessions.stream_user_sessions(spark, paths, run_dir, max_files=1)
    assert rows(again) == [(7, 1, 1, 1), (8, 0, 0, 1), (8, 1, 0, 0)]
    assert rows(sessions.stream_user_sessions(spark, paths, run_dir, max_files=1)) == rows(again)


def test_late_likes_raise_and_withdraw_alerts(spark):
    """One file per micro-batch, a restart in between, requests delivered again and likes that come days late."""
    feed, run_dir = scratch_path(spark, "surge-feed"), scratch_path(spark, "surge-run")
    users, posts = spark.range(1, 100).toDF("user_id"), spark.range(1, 4).toDF("post_id")
    likes = spark.createDataFrame([(50, 1)], "user_id bigint, post_id bigint")
    seq = iter(range(1, 1000))

    def arrive(*rows):
        """Each row: day, post, users."""
        table = [(next(seq), user, post, START + timedelta(days=day)) for day, post, group in rows for user in group]
        table += table[:2]
        schema = "seq bigint, user_id bigint, post_id bigint, created_at timestamp"
        spark.createDataFrame(table, schema).coalesce(1).write.mode("append").parquet(feed)

    def alerts():
        found = surges.stream_like_surge_alerts(spark, users, posts, likes, feed, run_dir, max_files=1)
        return sorted(((r["day"] - START.date()).days, *r[1:]) for r in found.collect())

    arrive((10, 1, range(1, 4)), (10, 2, [1, 2]), (10, 3, [1]), (10, 9, range(1, 9)))
    assert alerts() == [(10, 1, 3, 0)]
    arrive((11, 1, [1, 2, 50, 4]), (10, 2, [3]))  # known pairs add nothing, a new one is too little; a late one makes three
    assert alerts() == [(10, 1, 3, 0), (10, 2, 3, 0)]
    arrive((8, 1, range(10, 20)), (17, 1, range(20, 26)))  # ten late likes before the first alert withdraw it
    arrive((18, 3, [7]))
    assert alerts() == [(8, 1, 10, 0), (10, 2, 3, 0), (17, 1, 6, 4)]
    assert alerts() == [(8, 1, 10, 0), (10, 2, 3, 0), (17, 1, 6, 4)]


def test_months_and_days_are_those_of_utc(spark, sf0001):
    expected = {name: set(map(tuple, getattr(jobs, name)(spark, sf0001).collect())) for name in ("cohort_retention", "user_activity_by_month")}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for name, rows in expected.items():
            assert set(map(tuple, getattr(jobs, name)(spark, sf0001).collect())) == rows
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_late_sign_up_on_the_last_evening_counts_for_its_month(spark):
    users = spark.createDataFrame([(1, datetime(2025, 1, 31, 23, 30, tzinfo=timezone.utc))], "user_id bigint, created_at timestamp")
    posts = spark.createDataFrame([(1, datetime(2025, 2, 1, 0, 10, tzinfo=timezone.utc))], "user_id bigint, created_at timestamp")
    none = posts.limit(0)
    (row,) = reports.cohort_retention(users, posts, none, none).collect()
    assert (row["cohort"].month, row["month_no"], row["n_users"], row["n_active"]) == (1, 1, 1, 1)


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_concerted_accounts_match_comparing_all_pairs(spark, request, where):
    root = request.getfixturevalue(where)
    likes = [read_table(spark, root, name).select("user_id", "post_id") for name in ("likes", "like_requests")]
    assert_same(concerted_accounts(likes[0].union(likes[1])), root, reference_sql("concerted_accounts"))


def test_concerted_accounts_among_popular_posts(spark):
    """Accounts that like hardly anything but what everyone likes are compared all the same."""
    draw, liked = random.Random(11), defaultdict(set)
    for account in range(1, 80):
        liked[account] = set(draw.sample(range(12), draw.randint(1, 8))) | ({100 + account} if account % 3 else set())
    rows = [(a, p) for a, posts in liked.items() for p in posts]
    found = concerted_accounts(spark.createDataFrame(rows + rows[::4] + [(None, 1), (1, None)], "user_id bigint, post_id bigint"))
    pairs = {(a, b): len(liked[a] & liked[b]) for a in liked for b in liked if a < b}
    expected = {(a, b, n) for (a, b), n in pairs.items() if n >= 3 and 2 * n >= len(liked[a] | liked[b])}
    assert {(r["account_a"], r["account_b"], r["n_common"]) for r in found.collect()} == expected and len(expected) > 50
