"""Approximate jobs within their error bounds, incremental jobs equal to rebuilds,
publishing all or nothing, resumable daily runs and the shape of the plans."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from agora import jobs
from agora.operators import reports
from agora.plans.daily_ingest import FEED_ORDER, run_daily_ingest
from agora.sources.store import PublishError, bootstrap_namespace, publish_dataset
from agora.sources.tables import read_table
from tests.oracle import run_sql, spark_rows

CUTOFF = datetime(2024, 7, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize("where", ["sf001", "odd", "sf01"])
def test_approx_distinct_likers_within_five_percent(spark, request, where):
    root = request.getfixturevalue(where)
    got = {r["post_id"]: r["est_users"] for r in jobs.approx_distinct_likers(spark, root).collect()}
    exact = dict(
        run_sql(
            root,
            "SELECT post_id, count(DISTINCT user_id) FROM like_requests WHERE post_id IS NOT NULL AND user_id IS NOT NULL GROUP BY post_id",
        ).itertuples(index=False, name=None)
    )
    assert set(got) == set(exact)
    for post, n in exact.items():
        assert got[post] >= 1 and abs(got[post] - n) <= 0.05 * n


@pytest.mark.parametrize("where", ["sf001", "odd", "sf01"])
def test_engagement_quantiles_rank_error(spark, request, where):
    root = request.getfixturevalue(where)
    posts = read_table(spark, root, "posts")
    for r in jobs.engagement_quantiles(spark, root).collect():
        values = sorted(x[0] for x in posts.select(r["counter"]).where(F.col(r["counter"]).isNotNull()).collect())
        n = len(values)
        assert r["n_values"] == n
        positions = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        assert any(abs(p - r["q"] * n) <= 0.001 * n + 1e-9 for p in positions)


FULLTEXT_SEARCH_SQL = """
WITH ix AS (
  SELECT term, post_id, count(*) AS tf FROM (
    SELECT post_id, unnest(regexp_extract_all(replace(strip_accents(lower(content)), 'đ', 'd'), '[\\p{{L}}\\p{{N}}_]+')) AS term
    FROM posts WHERE content IS NOT NULL) WHERE length(term) BETWEEN 3 AND 84 GROUP BY term, post_id
), q AS (SELECT DISTINCT unnest(string_split('{terms}', ' ')) AS term),
df AS (SELECT term, count(*) AS df FROM ix GROUP BY term),
s AS (
  SELECT ix.post_id, round(sum(ix.tf * pow(log10((SELECT count(content) FROM posts) / df.df), 2)), 6) AS score,
         count(*) AS n_terms
  FROM ix JOIN q USING (term) JOIN df USING (term) GROUP BY ix.post_id
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, post_id) AS INTEGER) AS rank, post_id, score
FROM s WHERE n_terms >= {need} QUALIFY rank <= 10
"""


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_report_update_equals_rebuild(spark, request, where):
    root = request.getfixturevalue(where)
    users, posts, likes, comments = (read_table(spark, root, n) for n in ("users", "posts", "likes", "comments"))

    def older(df):
        return F.col("created_at").isNull() | (F.col("created_at") < F.lit(CUTOFF))

    old = reports.user_activity_report(users, posts.where(older(posts)), likes.where(older(likes)), comments.where(older(comments)))
    updated = reports.update_activity_report(
        old, users, posts.where(~older(posts)), likes.where(~older(likes)), comments.where(~older(comments))
    )
    cols = list(reports.REPORT_COLUMNS)
    assert spark_rows(updated, cols) == spark_rows(reports.user_activity_report(users, posts, likes, comments), cols)


def test_publish_refuses_existing_location(spark, sf0001):
    tables = {n: read_table(spark, sf0001, n) for n in ("users", "posts")}
    target = tempfile.mkdtemp(prefix="published-")
    with pytest.raises(PublishError):
        publish_dataset(tables, target)


def test_failed_publish_leaves_nothing(spark, sf0001):
    users = read_table(spark, sf0001, "users")
    broken = read_table(spark, sf0001, "posts").withColumn(
        "content", F.when(F.col("post_id") > 0, F.raise_error(F.lit("disk full"))).otherwise(F.col("content"))
    )
    target = os.path.join(tempfile.mkdtemp(prefix="pub-"), "v1")
    with pytest.raises(Exception):
        publish_dataset({"users": users, "posts": broken}, target)
    assert not os.path.exists(target)
    assert os.listdir(os.path.dirname(target)) == []
    assert users.count() == 150


def test_publish_reports_rows_and_findings(spark, sf001):
    target = os.path.join(tempfile.mkdtemp(prefix="pub-"), "v1")
    tables = {n: read_table(spark, sf001, n) for n in ("users", "posts", "comments", "likes", "friends")}
    got = {r["table_name"]: (r["n_rows"], r["n_findings"]) for r in publish_dataset(tables, target).collect()}
    assert got["users"][0] == 1500 and got["posts"][0] == 1650
    assert sum(n for _, n in got.values()) > 0
    strict_target = os.path.join(os.path.dirname(target), "v2")
    with pytest.raises(PublishError, match="audit found problems"):
        publish_dataset(tables, strict_target, strict=True)
    assert not os.path.exists(strict_target)


def test_bootstrap_twice_gives_same_tables(spark, sf0001):
    tables = {n: read_table(spark, sf0001, n) for n in ("users", "posts", "comments", "likes", "friends")}
    loc = tempfile.mkdtemp(prefix="warehouse-")
    first = {r["table_name"]: r["n_rows"] for r in bootstrap_namespace(spark, "agora_test", tables, loc).collect()}
    second = {r["table_name"]: r["n_rows"] for r in bootstrap_namespace(spark, "agora_test", tables, loc).collect()}
    assert first == second
    assert first["post_logs"] == 0 and first["users"] == 150
    assert spark.table("agora_test.posts").schema["like_count"].dataType.simpleString() == "bigint"


def test_daily_ingest_resumes_without_reapplying(spark, sf0001):
    run_dir = tempfile.mkdtemp(prefix="daily-")
    first = {(r["feed"], r["verdict"]): (r["n_rows"], r["first_seq"]) for r in run_daily_ingest(spark, sf0001, run_dir).collect()}
    manifests = sorted(os.listdir(os.path.join(run_dir, "manifests")))
    again = {(r["feed"], r["verdict"]): (r["n_rows"], r["first_seq"]) for r in run_daily_ingest(spark, sf0001, run_dir).collect()}
    assert first == again
    assert sorted(os.listdir(os.path.join(run_dir, "manifests"))) == manifests
    for feed in FEED_ORDER:
        total = sum(n for (f, _), (n, _) in first.items() if f == feed)
        assert total == read_table(spark, sf0001, feed).select("seq").distinct().count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = [
    "user_activity_report", "most_active_users", "posts_by_author", "friend_edges_of", "identity_taken",
    "friend_pair_lookup", "interactions_on_author_posts", "like_count_decrement", "counter_reconcile",
    "replay_counter_changes", "check_unique_keys", "check_foreign_keys", "check_friend_pairs",
    "check_delete_restrict", "erase_likes", "erase_friendships", "erase_impact_report", "fulltext_index",
    "user_activity_by_month", "friend_graph_degrees",
]


# Jobs whose single-partition step only sees the k rows left after a per-task top-k.
TOP_K_JOBS = {"most_active_users"}


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_plans_have_no_nested_loops_or_python(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plans {bad}"
    if name not in TOP_K_JOBS:
        assert "SinglePartition" not in plan, f"{name} moves table-sized data to one partition"


def test_profiles_never_read_the_password(spark, sf0001):
    plan = _plan(jobs.user_profiles(spark, sf0001))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert read_schema and all("password" not in line for line in read_schema)


def test_scores_are_finite(spark, sf001):
    assert all(math.isfinite(r["score"]) for r in jobs.fulltext_search(spark, sf001).collect())


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_monthly_activity_adds_up_to_the_report(spark, request, where):
    root = request.getfixturevalue(where)
    monthly = jobs.user_activity_by_month(spark, root)
    summed = monthly.groupBy("user_id").agg(
        F.sum("posts").alias("total_posts"),
        F.sum("likes_given").alias("total_likes_given"),
        F.sum("comments_written").alias("total_comments_written"),
    )
    report = jobs.user_activity_report(spark, root).where(
        (F.col("total_posts") + F.col("total_likes_given") + F.col("total_comments_written")) > 0
    )
    cols = ["user_id", "total_posts", "total_likes_given", "total_comments_written"]
    assert spark_rows(summed, cols) == spark_rows(report, cols)


def test_reports_on_small_odd_rows(spark):
    users = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "idle")], "user_id bigint, username string")
    ts = "created_at timestamp"
    jan, feb = datetime(2024, 1, 31, 23, 59, tzinfo=timezone.utc), datetime(2024, 2, 1, tzinfo=timezone.utc)
    posts = spark.createDataFrame(
        [(10, 1, jan), (11, 1, feb), (12, 1, None), (13, 9, jan), (None, 2, jan)],
        f"post_id bigint, user_id bigint, {ts}",
    )
    likes = spark.createDataFrame([(20, 2, feb), (21, 2, feb)], f"like_id bigint, user_id bigint, {ts}")
    comments = spark.createDataFrame([(30, None, jan), (31, 3, jan)], f"comment_id bigint, user_id bigint, {ts}")
    got = {
        (r["user_id"], r["month"] and r["month"].isoformat()): (r["posts"], r["likes_given"], r["comments_written"])
        for r in reports.user_activity_by_month(users, posts, likes, comments).collect()
    }
    assert got == {
        (1, "2024-01-01"): (1, 0, 0),
        (1, "2024-02-01"): (1, 0, 0),
        (1, None): (1, 0, 0),
        (2, "2024-02-01"): (0, 2, 0),
        (3, "2024-01-01"): (0, 0, 1),
    }

    # Edges: a repeated edge, a reverse edge, a self edge, an edge to an unknown user, a NULL endpoint.
    friends = spark.createDataFrame(
        [(1, 1, 2), (2, 1, 2), (3, 2, 1), (4, 3, 3), (5, 3, 9), (6, None, 1), (None, 1, 3)],
        "friendship_id bigint, user_id bigint, friend_id bigint",
    )
    deg = {r["user_id"]: (r["edges_sent"], r["edges_received"], r["neighbours"]) for r in reports.friend_graph_degrees(users, friends).collect()}
    assert deg == {1: (2, 2, 1), 2: (1, 2, 1), 3: (2, 1, 1), 4: (0, 0, 0)}
