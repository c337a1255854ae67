"""User sessions kept from post, comment and like requests that arrive as streams."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.operators.sessions import activity_stretches, merge_sessions
from agora.streaming.runner import read_batches, read_feed_stream, run_available, write_batch

#: Kind of action and the feed that it arrives on.
FEEDS = {"posts": "post_requests", "comments": "comment_requests", "likes": "like_requests"}
STRETCHES = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        *[T.StructField(f"n_{kind}", T.LongType()) for kind in FEEDS],
    ]
)


def stream_user_sessions(spark: SparkSession, feeds: dict[str, str], run_dir: str, max_files: int | None = None) -> DataFrame:
    """Sessions of every user (user_id, started_at, ended_at, n_posts, n_comments, n_likes) after all input.

    ``feeds`` has the path of each kind of action in ``FEEDS``. A micro-batch only writes the
    stretches of activity of its own rows, whatever came before, so its work does not grow
    with time. Readers merge stretches into sessions (:func:`current_sessions`). A late
    action is a stretch like any other: it can lengthen an earlier session or join two.
    Requests delivered again are dropped on their seq.
    """

    def actions(kind: str) -> DataFrame:
        stream = read_feed_stream(spark, feeds[kind], FEEDS[kind], max_files).dropDuplicates(["seq"])
        return stream.select("user_id", F.col("created_at").alias("at"), F.lit(kind).alias("kind"))

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(merge_sessions(activity_stretches(batch, list(FEEDS))), _sink(run_dir), "stretches", batch_id)

    run_available(reduce(DataFrame.union, map(actions, FEEDS)), os.path.join(run_dir, "checkpoints", "sessions"), process)
    return current_sessions(spark, run_dir)


def _sink(run_dir: str) -> str:
    return os.path.join(run_dir, "sink")


def current_sessions(spark: SparkSession, run_dir: str) -> DataFrame:
    """All sessions as far as the stream in ``run_dir`` has come."""
    return merge_sessions(read_batches(spark, _sink(run_dir), "stretches", STRETCHES))
