"""Alerts for posts that suddenly gain likes, raised and withdrawn while like requests arrive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.functions.times import utc_date
from agora.operators.surges import DAYS_BEFORE, like_surges
from agora.streaming.jobs import DAY_COUNTS
from agora.streaming.runner import BATCH, latest_per_key, read_batches, read_feed_stream, run_available, write_batch

COUNTED = T.StructType([T.StructField("seq", T.LongType())])
STATUS = T.StructType([*DAY_COUNTS.fields, T.StructField("n_before", T.LongType()), T.StructField("surge", T.BooleanType())])


def _first_requests(stream: DataFrame, users: DataFrame, posts: DataFrame, likes: DataFrame) -> DataFrame:
    """The first valid request of each pair of user and post that is not stored, from Spark's own state.

    The smallest seq stays the smallest when a request is delivered again.
    """
    valid = stream.where("user_id IS NOT NULL AND post_id IS NOT NULL").join(users.select("user_id"), "user_id", "left_semi")
    valid = valid.join(posts.select("post_id"), "post_id", "left_semi")
    new = valid.join(likes.select("user_id", "post_id"), ["user_id", "post_id"], "left_anti")
    return new.groupBy("user_id", "post_id").agg(F.min(F.struct("seq", "created_at")).alias("first"))


def stream_like_surge_alerts(
    spark: SparkSession, users: DataFrame, posts: DataFrame, likes: DataFrame, feed: str, run_dir: str, max_files: int | None = None
) -> DataFrame:
    """Days and posts with far more new likes than the week before: (day, post_id, n_likes, n_before).

    A like counts on its UTC day however late it arrives. Each micro-batch adds its likes
    per day and post to a table partitioned by day, looks at the days around them and
    publishes, for the posts it touched, which alerts now stand. So its work depends on
    the days it touches, not on how long the stream has run. Feeds arrive in seq order, so
    a pair is new if its first seq lies above all that were counted before.
    """
    sink = os.path.join(run_dir, "sink")

    def process(batch: DataFrame, batch_id: int) -> None:
        last = read_batches(spark, sink, "counted", COUNTED, before=batch_id).agg(F.max("seq")).first()[0] or 0
        new = batch.select("post_id", "first.*").where((F.col("seq") > last) & F.col("created_at").isNotNull())
        counts = new.groupBy(utc_date("created_at").alias("day"), "post_id").agg(F.count(F.lit(1)).alias("n_likes"), F.max("seq").alias("seq"))
        counts = counts.persist()
        try:
            folder = os.path.join(sink, "day_counts", f"{BATCH}={batch_id:010d}")
            counts.select("post_id", "n_likes", "day").write.mode("overwrite").partitionBy("day").parquet(folder)
            first, until = counts.agg(F.min("day"), F.max("day")).first()
            if first is not None:
                around = F.col("day").between(F.date_sub(F.lit(first), DAYS_BEFORE), F.date_add(F.lit(until), DAYS_BEFORE))
                known = read_batches(spark, sink, "day_counts", DAY_COUNTS, before=batch_id + 1).where(around)
                known = known.join(counts.select("post_id").distinct(), "post_id", "left_semi")
                totals = known.groupBy("day", "post_id").agg(F.sum("n_likes").alias("n_likes"))
                write_batch(like_surges(totals).where(F.col("day") >= F.lit(first)), sink, "status", batch_id)
            write_batch(counts.agg(F.max("seq").alias("seq")), sink, "counted", batch_id)
        finally:
            counts.unpersist()

    stream = _first_requests(read_feed_stream(spark, feed, "like_requests", max_files), users, posts, likes)
    run_available(stream, os.path.join(run_dir, "checkpoints", "surges"), process, output_mode="update")
    return current_alerts(spark, run_dir)


def current_alerts(spark: SparkSession, run_dir: str) -> DataFrame:
    """The alerts that stand as far as the stream in ``run_dir`` has come."""
    return latest_per_key(spark, os.path.join(run_dir, "sink"), "status", STATUS, "day", "post_id").where("surge").drop("surge")
