"""Streams end where their batch counterparts end, over several micro-batches and a restart.

Each feed is cut into files of increasing seq ranges (one file per
micro-batch). The first files run, the query stops, the last file arrives
and the query resumes from its checkpoint.
"""

from __future__ import annotations

import os
import tempfile
import time
from datetime import datetime, timezone
from inspect import signature

import pytest
from pyspark.sql import functions as F

from agora.operators import counters, erasure, ingest, reports
from agora.sources.tables import load_dataset, read_table
from agora.streaming import jobs as streams
from agora.streaming import sessions, surges
from agora.streaming.runner import read_feed_stream, run_available
from tests.oracle import spark_rows

NOW = datetime(2025, 2, 1, tzinfo=timezone.utc)
PARTS = 3


def _split(df, order_col: str, parts: int = PARTS) -> tuple[str, list]:
    """Write ``df`` as ``parts`` files of increasing ``order_col`` ranges; returns (folder, pending)."""
    folder = tempfile.mkdtemp(prefix="feed-")
    rows = df.withColumn("_part", F.ntile(parts).over(_w(order_col))).cache()
    files = []
    for i in range(1, parts + 1):
        chunk = rows.where(F.col("_part") == i).drop("_part")
        staged = tempfile.mkdtemp(prefix="part-")
        chunk.coalesce(1).write.mode("overwrite").parquet(staged)
        name = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
        files.append((os.path.join(staged, name), os.path.join(folder, f"part-{i:03d}.parquet")))
    return folder, files


def _w(order_col):
    from pyspark.sql import Window

    return Window.orderBy(order_col)


def _deliver(files, upto: int) -> None:
    for i, (src, dst) in enumerate(files[:upto]):
        if not os.path.exists(dst):
            os.link(src, dst)
            t = time.time() - 1000 + i
            os.utime(dst, (t, t))


def _run_twice(run, files):
    """Run with all but the last file, then deliver it and resume from the checkpoint."""
    _deliver(files, len(files) - 1)
    run()
    _deliver(files, len(files))
    return run()


def _same(a, b):
    cols = a.columns
    assert spark_rows(a, cols) == spark_rows(b.select(*cols), cols)


@pytest.fixture(scope="module")
def root(odd):
    return odd


def test_stream_signup_guard_equals_batch(spark, root):
    users, reqs = read_table(spark, root, "users"), read_table(spark, root, "signup_requests")
    folder, files = _split(reqs, "seq")
    run_dir = tempfile.mkdtemp(prefix="run-")
    got = _run_twice(lambda: streams.stream_signup_guard(spark, users, folder, run_dir, max_files=1), files)
    _same(got, ingest.register_users(users, reqs).verdicts)


def test_stream_post_ingest_equals_batch(spark, root):
    users, posts, reqs = (read_table(spark, root, n) for n in ("users", "posts", "post_requests"))
    folder, files = _split(reqs, "seq")
    run_dir = tempfile.mkdtemp(prefix="run-")
    got = _run_twice(lambda: streams.stream_post_ingest(spark, users, posts, folder, run_dir, max_files=1), files)
    _same(got, ingest.ingest_posts(users, posts, reqs).verdicts)


def test_stream_comment_ingest_equals_batch(spark, root):
    users, posts, comments, reqs = (read_table(spark, root, n) for n in ("users", "posts", "comments", "comment_requests"))
    folder, files = _split(reqs, "seq")
    run_dir = tempfile.mkdtemp(prefix="run-")
    got = _run_twice(lambda: streams.stream_comment_ingest(spark, users, posts, comments, folder, run_dir, max_files=1), files)
    batch = ingest.ingest_comments(users, posts, comments, reqs)
    _same(got, batch.verdicts)
    live = streams.live_counters(spark, posts, run_dir, "comment_counts", "comment_count")
    _same(live, batch.tables["posts"].select("post_id", "comment_count"))


def test_stream_like_ingest_equals_batch(spark, root):
    users, posts, likes, reqs = (read_table(spark, root, n) for n in ("users", "posts", "likes", "like_requests"))
    folder, files = _split(reqs, "seq")
    run_dir = tempfile.mkdtemp(prefix="run-")
    got = _run_twice(lambda: streams.stream_like_ingest(spark, users, posts, likes, folder, run_dir, max_files=1), files)
    batch = ingest.ingest_likes(users, posts, likes, reqs)
    _same(got, batch.verdicts)
    live = streams.live_counters(spark, posts, run_dir, "like_counts", "like_count")
    _same(live, batch.tables["posts"].select("post_id", "like_count"))


def test_stream_like_dedup_equals_accepted_pairs(spark, root):
    users, posts, likes, reqs = (read_table(spark, root, n) for n in ("users", "posts", "likes", "like_requests"))
    folder, files = _split(reqs, "seq")
    run_dir = tempfile.mkdtemp(prefix="run-")
    got = _run_twice(lambda: streams.stream_like_dedup(spark, users, posts, likes, folder, run_dir, max_files=1), files)
    accepted = ingest.ingest_likes(users, posts, likes, reqs).tables["new_likes"].select("user_id", "post_id")
    _same(got, accepted)


@pytest.mark.parametrize("job", [streams.stream_friend_guard, streams.stream_friend_guard_keyed])
def test_stream_friend_guard_equals_batch(spark, root, job):
    users, friends, reqs = (read_table(spark, root, n) for n in ("users", "friends", "friend_requests"))
    folder, files = _split(reqs, "seq")
    run_dir = tempfile.mkdtemp(prefix="run-")
    got = _run_twice(lambda: job(spark, users, friends, folder, run_dir, max_files=1), files)
    _same(got, ingest.ingest_friend_requests(users, friends, reqs).verdicts.select("seq", "verdict"))


@pytest.mark.parametrize("job", [streams.stream_counters, streams.stream_counters_keyed])
def test_stream_counters_equal_replay(spark, root, job):
    posts, changes = read_table(spark, root, "posts"), read_table(spark, root, "counter_changes")
    folder, files = _split(changes, "seq")
    run_dir = tempfile.mkdtemp(prefix="run-")
    got = _run_twice(lambda: job(spark, posts, folder, run_dir, max_files=1), files)
    _same(got, counters.replay_counter_changes(posts, changes))


def test_stream_activity_report_equals_batch(spark, root):
    users, posts, likes, comments = (read_table(spark, root, n) for n in ("users", "posts", "likes", "comments"))
    pf, pfiles = _split(posts, "post_id")
    lf, lfiles = _split(likes, "like_id")
    cf, cfiles = _split(comments, "comment_id")
    run_dir = tempfile.mkdtemp(prefix="run-")
    for files in (pfiles, lfiles, cfiles):
        _deliver(files, PARTS - 1)
    streams.stream_activity_report(spark, users, pf, lf, cf, run_dir, max_files=1)
    for files in (pfiles, lfiles, cfiles):
        _deliver(files, PARTS)
    # Redeliver one posts file: its rows must not count twice.
    src = pfiles[0][1]
    os.link(src, os.path.join(pf, "part-999.parquet"))
    got = streams.stream_activity_report(spark, users, pf, lf, cf, run_dir, max_files=1)
    _same(got, reports.user_activity_report(users, posts, likes, comments))


def test_stream_erase_users_equals_one_erasure(spark, root):
    ds = load_dataset(spark, root)
    reqs = read_table(spark, root, "erase_requests")
    folder, files = _split(reqs, "seq")
    run_dir = tempfile.mkdtemp(prefix="run-")
    got = _run_twice(lambda: streams.stream_erase_users(spark, ds, folder, run_dir, NOW, max_files=1), files)
    once = erasure.table_summary(erasure.erase_users(ds, reqs, NOW))
    _same(got, once)


def test_stream_post_delete_log_logs_each_post_once(spark, root):
    posts = read_table(spark, root, "posts")
    deleted = posts.where(F.col("post_id") % 7 == 0).select("post_id", "content")
    folder, files = _split(deleted, "post_id")
    run_dir = tempfile.mkdtemp(prefix="run-")
    _deliver(files, PARTS)
    os.link(files[0][1], os.path.join(folder, "part-999.parquet"))
    got = streams.stream_post_delete_log(spark, folder, run_dir, NOW, max_files=1)
    expected = deleted.select("post_id", F.col("content").alias("post_content"), F.lit(NOW).cast("timestamp").alias("deleted_at"))
    _same(got, expected)


def test_backlog_of_files_is_one_micro_batch_unless_limited(spark):
    rows = spark.range(1, 7).selectExpr("id AS seq", "id AS user_id", "id AS post_id", "current_timestamp() AS created_at")
    for max_files, expected in ((None, [6]), (1, [2, 2, 2])):
        folder, files = _split(rows, "seq")
        _deliver(files, PARTS)
        sizes = []
        stream = read_feed_stream(spark, folder, "like_requests", max_files)
        run_available(stream, tempfile.mkdtemp(prefix="run-"), lambda batch, batch_id: sizes.append(batch.count()))
        assert sizes == expected


def test_jobs_take_a_backlog_at_once_by_default():
    jobs = [job for name, job in vars(streams).items() if name.startswith("stream_")]
    jobs += [sessions.stream_user_sessions, surges.stream_like_surge_alerts]
    assert all(signature(job).parameters["max_files"].default is None for job in jobs)
