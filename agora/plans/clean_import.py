"""Loading a dirty dump into an empty dataset that keeps every declared constraint.

Each row of the dump is judged by the rules of the feeds, in ascending key order and
against the rows loaded so far, so a refused row takes no name, email or pair and rows
that refer to it are refused too. Loaded rows keep their ids.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators import counters, ingest
from agora.operators.validation import dataset_audit
from agora.session import checkpoint_root
from agora.sources.schemas import PRIMARY_KEYS
from agora.sources.store import publish_dataset
from agora.sources.tables import empty_table, table_path


def _judge(name: str, loaded: dict[str, DataFrame], requests: DataFrame) -> DataFrame:
    nothing = empty_table(requests.sparkSession, name)
    if name == "users":
        return ingest.judge_sign_ups(nothing, requests)
    if name == "posts":
        return ingest.judge_posts(loaded["users"], requests)
    if name == "comments":
        return ingest.judge_comments(loaded["users"], loaded["posts"], requests)
    if name == "likes":
        return ingest.judge_likes(loaded["users"], loaded["posts"], nothing, requests)
    return ingest.judge_friend_requests(loaded["users"], nothing, requests)


def _audit(tables: dict[str, DataFrame]) -> DataFrame:
    return dataset_audit(tables).groupBy("table_name").agg(F.sum("n_findings").alias("n_findings"))


def import_clean(spark: SparkSession, dump: dict[str, DataFrame], run_dir: str) -> DataFrame:
    """Load ``dump`` (users, posts, comments, likes, friends) and return (table_name, row_id, reason) per refused row.

    The loaded tables appear together in ``<run_dir>/dataset``, with post counters
    recounted, and only if a full audit finds nothing in them. Refused rows are kept whole,
    with their reason, in ``<run_dir>/refused``.
    """
    checkpoint_root(spark)
    loaded: dict[str, DataFrame] = {}
    refused = []
    for name in ("users", "posts", "comments", "likes", "friends"):
        key, columns = PRIMARY_KEYS[name], dump[name].columns
        judged = _judge(name, loaded, dump[name].withColumnRenamed(key, "seq")).withColumnRenamed("seq", key)
        judged = judged.select(*columns, "verdict").checkpoint()
        loaded[name] = judged.where(F.col("verdict") == ingest.ACCEPTED).drop("verdict")
        path = table_path(os.path.join(run_dir, "refused"), name)
        judged.where(F.col("verdict") != ingest.ACCEPTED).withColumnRenamed("verdict", "reason").write.parquet(path)
        rows = spark.read.schema(f"{key} bigint, reason string").parquet(path)
        refused.append(rows.select(F.lit(name).alias("table_name"), F.col(key).alias("row_id"), "reason"))
    loaded["posts"], _ = counters.counter_repair(loaded["posts"], loaded["likes"], loaded["comments"])
    publish_dataset(loaded, os.path.join(run_dir, "dataset"), audit=_audit, strict=True)
    return reduce(DataFrame.unionByName, refused)
