"""Feeds in which one user or post has a quarter of all rows: Spark must be able to split that key's join."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from agora.operators import counters, ingest
from agora.session import scratch_path

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
}


@pytest.fixture(scope="module")
def tables(spark):
    """Stored ids, and requests in which every fourth row names user 1 and post 1."""
    root = scratch_path(spark, "hot-keys")
    hot = lambda n: F.when(F.col("seq") % 4 == 0, 1).otherwise(F.col("seq") % n).cast("bigint")
    ids = spark.range(1, 4000).select(F.col("id").alias("user_id"), F.col("id").alias("post_id"))
    requests = spark.range(60_000).select(F.col("id").alias("seq")).withColumns(
        {"user_id": hot(3989), "post_id": hot(3967), "friend_id": F.col("seq") % 3877, "content": F.sha2(F.col("seq").cast("string"), 256), "status": F.lit("pending")}
    )
    requests = requests.withColumns({"created_at": F.current_timestamp(), "kind": F.lit("like"), "delta": F.lit(1)})
    for name, df in {"stored": ids, "requests": requests}.items():
        df.repartition(6).write.parquet(f"{root}/{name}")
    return spark.read.parquet(f"{root}/stored"), spark.read.parquet(f"{root}/requests")


JUDGES = {
    "posts": lambda ids, feed: ingest.judge_posts(ids, feed),
    "comments": lambda ids, feed: ingest.judge_comments(ids, ids, feed),
    "likes": lambda ids, feed: ingest.judge_likes(ids, ids, ids.limit(5), feed),
    "friend requests": lambda ids, feed: ingest.judge_friend_requests(ids, ids.limit(5).withColumn("friend_id", F.col("post_id")), feed),
    "counter changes": lambda ids, feed: counters.judge_counter_changes(ids, feed),
}


@pytest.mark.parametrize("name", JUDGES)
def test_a_hot_key_is_split(spark, tables, name):
    before = {key: spark.conf.get(key, None) for key in SETTINGS}
    try:
        for key, value in SETTINGS.items():
            spark.conf.set(key, value)
        judged = JUDGES[name](*tables)
        assert len(judged.collect()) == 60_000
        assert "SortMergeJoin(skew=true)" in judged._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
