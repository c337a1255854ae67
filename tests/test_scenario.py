"""A small end-to-end scenario with results checked by hand.

Three users, three posts, two likes on post 1, one comment on post 1 and one
friend request; then the report and the erasure of user 3. Names and texts
are made up for the test.
"""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from agora.operators import counters, erasure, ingest, lookups, reports, rows
from agora.sources import schemas
from agora.sources.tables import Dataset, empty_table

T0 = datetime(2024, 2, 1, tzinfo=timezone.utc)
NOW = datetime(2025, 2, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def demo(spark):
    users = ingest.register_users(
        empty_table(spark, "users"),
        spark.createDataFrame(
            [(1, "ana", "h1", "ana@example.com", T0), (2, "binh", "h2", "binh@example.com", T0), (3, "chi", "h3", "chi@example.com", T0)],
            schemas.SIGNUP_REQUESTS,
        ),
    ).tables["users"]
    posts = ingest.ingest_posts(
        users,
        empty_table(spark, "posts"),
        spark.createDataFrame(
            [(1, 1, "Hôm nay trời đẹp", T0), (2, 2, "Cà phê sáng nay", T0), (3, 3, "Đọc sách buổi tối", T0)],
            schemas.POST_REQUESTS,
        ),
    ).tables["posts"]
    liked = ingest.ingest_likes(
        users, posts, empty_table(spark, "likes"),
        spark.createDataFrame([(1, 2, 1, T0), (2, 3, 1, T0)], schemas.LIKE_REQUESTS),
    )
    commented = ingest.ingest_comments(
        users, liked.tables["posts"], empty_table(spark, "comments"),
        spark.createDataFrame([(1, 1, 2, "Đồng ý", T0)], schemas.COMMENT_REQUESTS),
    )
    friends = ingest.ingest_friend_requests(
        users, empty_table(spark, "friends"),
        spark.createDataFrame([(1, 1, 2, "pending", T0)], schemas.FRIEND_REQUESTS),
    ).tables["friends"]
    return Dataset(
        users=users,
        posts=commented.tables["posts"],
        comments=commented.tables["comments"],
        likes=liked.tables["likes"],
        friends=friends,
        post_logs=empty_table(spark, "post_logs"),
    )


def _set(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_profiles_have_no_password(demo):
    prof = lookups.user_profiles(demo.users)
    assert "password" not in prof.columns
    assert prof.count() == 3


def test_counters_after_inserts(demo):
    assert _set(lookups.post_engagement(demo.posts), "post_id", "like_count", "comment_count") == [(1, 2, 1), (2, 0, 0), (3, 0, 0)]


def test_activity_report(demo):
    rep = reports.user_activity_report(demo.users, demo.posts, demo.likes, demo.comments)
    got = _set(rep, "user_id", "username", "total_posts", "total_likes_given", "total_comments_written")
    assert got == [(1, "ana", 1, 0, 0), (2, "binh", 1, 1, 1), (3, "chi", 1, 1, 0)]


def test_erase_user_3(spark, demo):
    ids = spark.createDataFrame([(3,)], "user_id bigint")
    after = erasure.erase_users(demo, ids, NOW)
    assert _set(after.users, "user_id") == [(1,), (2,)]
    assert _set(after.post_logs, "log_id", "post_id", "post_content") == [(1, 3, "Đọc sách buổi tối")]
    assert _set(after.posts, "post_id", "like_count", "comment_count") == [(1, 1, 1), (2, 0, 0)]
    assert _set(after.likes, "like_id") == [(1,)]
    assert _set(after.comments, "comment_id") == [(1,)]
    assert _set(after.friends, "friendship_id") == [(1,)]


def test_erase_user_1_removes_others_interactions(spark, demo):
    after = erasure.erase_users(demo, spark.createDataFrame([(1,)], "user_id bigint"), NOW)
    assert _set(after.users, "user_id") == [(2,), (3,)]
    assert _set(after.posts, "post_id") == [(2,), (3,)]
    assert after.likes.count() == 0 and after.comments.count() == 0 and after.friends.count() == 0
    assert _set(after.post_logs, "post_id") == [(1,)]


def test_erase_user_2_lowers_counters(spark, demo):
    after = erasure.erase_users(demo, spark.createDataFrame([(2,)], "user_id bigint"), NOW)
    assert _set(after.posts, "post_id", "like_count", "comment_count") == [(1, 1, 0), (3, 0, 0)]
    assert after.friends.count() == 0
    assert _set(after.post_logs, "post_id") == [(2,)]


def test_erase_unknown_or_null_changes_nothing(spark, demo):
    after = erasure.erase_users(demo, spark.createDataFrame([(99,), (None,)], "user_id bigint"), NOW)
    for name in ("users", "posts", "comments", "likes", "friends"):
        assert _set(after.table(name), *after.table(name).columns) == _set(demo.table(name), *demo.table(name).columns)
    assert after.post_logs.count() == 0


def test_erasing_twice_equals_once(spark, demo):
    ids = spark.createDataFrame([(3,)], "user_id bigint")
    once = erasure.erase_users(demo, ids, NOW)
    twice = erasure.erase_users(once, ids, NOW)
    assert _set(erasure.table_summary(once), "table_name", "n_rows", "id_sum") == _set(
        erasure.table_summary(twice), "table_name", "n_rows", "id_sum"
    )


def test_new_post_after_erasure_does_not_reuse_an_id(spark, demo):
    after = erasure.erase_users(demo, spark.createDataFrame([(3,)], "user_id bigint"), NOW)
    result = ingest.ingest_posts(
        after.users, after.posts, spark.createDataFrame([(1, 1, "again", T0)], schemas.POST_REQUESTS),
        last_post_id=after.last_ids["posts"],
    )
    assert [r["new_id"] for r in result.verdicts.collect()] == [4]


def test_status_default_and_explicit_null(spark):
    omitted = spark.createDataFrame([(1, 1, 2)], "seq bigint, user_id bigint, friend_id bigint")
    from pyspark.sql import functions as F

    filled = rows.apply_defaults(omitted, "friends", NOW).select(
        "status", (F.col("created_at") == F.lit(NOW).cast("timestamp")).alias("at_now")
    ).collect()[0]
    assert filled["status"] == "pending" and filled["at_now"] is True
    given = spark.createDataFrame([(1, 1, 2, None)], "seq bigint, user_id bigint, friend_id bigint, status string")
    assert rows.apply_defaults(given, "friends", NOW).collect()[0]["status"] is None


@pytest.mark.parametrize(
    "start,deltas,expected",
    [(0, [-1, 1], 1), (0, [1, -1], 0), (None, [1], None), (None, [-1], 0), (None, [-1, 1], 1), (-3, [1], -2), (-3, [-1], 0), (5, [-1] * 7 + [1], 1)],
)
def test_replay_floor(spark, start, deltas, expected):
    posts = spark.createDataFrame([(1, 1, "x", start, 0, T0)], schemas.POSTS)
    changes = spark.createDataFrame([(i + 1, 1, "like", d, T0) for i, d in enumerate(deltas)], schemas.COUNTER_CHANGES)
    got = counters.replay_counter_changes(posts, changes, seq_range=2).collect()
    assert got[0]["like_count"] == expected


def test_clean_data_has_no_findings_before_or_after_changes(spark, demo):
    from agora.operators import validation

    assert validation.dataset_audit(demo).count() == 0
    after = erasure.erase_users(demo, spark.createDataFrame([(2,)], "user_id bigint"), NOW)
    assert validation.dataset_audit(after).count() == 0
    more = ingest.ingest_likes(
        after.users, after.posts, after.likes,
        spark.createDataFrame([(1, 1, 1, T0), (2, 3, 1, T0), (3, 3, 1, T0)], schemas.LIKE_REQUESTS),
    )
    assert validation.dataset_audit(after.with_tables(likes=more.tables["likes"], posts=more.tables["posts"])).count() == 0
