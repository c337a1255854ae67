"""The daily ingest run: five request feeds applied in order, published all or nothing.

Feeds are applied in the order sign-ups, posts, comments, likes, friend
requests; each is judged by its own ingestion job against the dataset left
by the feeds before it, so a post may name a user accepted earlier in the
same run and a like may target a post accepted earlier in the run.

Progress is kept in the run folder. After each feed, its verdicts and the
rows it added are written, then a small manifest naming the locations of
every table. A manifest exists only for a finished feed, so a run that stops
resumes from the last manifest and never applies a feed twice. Stored rows are
written only once, when the final dataset is published to ``<run>/published``
through the all-or-nothing publisher. Post counters are raised then: no feed
is judged by them.
"""

from __future__ import annotations

import json
import os
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.ids import last_issued_id
from agora.operators import counters, ingest
from agora.operators.erasure import erase_users
from agora.sources import schemas
from agora.sources.store import publish_dataset
from agora.sources.tables import Dataset, load_dataset, path_exists, read_table, table_path

FEED_ORDER = ("signup_requests", "post_requests", "comment_requests", "like_requests", "friend_requests")


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    tmp = jvm.org.apache.hadoop.fs.Path(path + ".tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, hpath):
        raise RuntimeError(f"could not commit {path}")


def _read_text(spark: SparkSession, path: str) -> str:
    return "\n".join(r.value for r in spark.read.text(path).collect())


def _manifest_path(run_dir: str, step: int) -> str:
    return os.path.join(run_dir, "manifests", f"{step:02d}.json")


def _load_tables(spark: SparkSession, locations: dict[str, list[str]]) -> dict[str, DataFrame]:
    return {name: spark.read.schema(schemas.SCHEMAS[name]).parquet(*parts) for name, parts in locations.items()}


def _raise_counters(posts: DataFrame, new: dict[str, DataFrame]) -> DataFrame:
    """``posts`` with a like or comment more for each of the ``new`` ones."""
    for kind, counter in counters.COUNTER_OF_KIND.items():
        posts = counters.raise_counter(posts, new[f"{kind}s"].select("post_id"), counter)
    return posts


def _apply(feed: str, tables: dict[str, DataFrame], requests: DataFrame, last: dict[str, int]) -> ingest.Ingested:
    """``last`` has the last ids issued where the stored rows alone don't tell."""
    if feed == "signup_requests":
        return ingest.register_users(tables["users"], requests, last.get("users"))
    if feed == "post_requests":
        return ingest.ingest_posts(tables["users"], tables["posts"], requests, last.get("posts"))
    if feed == "comment_requests":
        return ingest.ingest_comments(tables["users"], tables["posts"], tables["comments"], requests, last.get("comments"))
    if feed == "like_requests":
        return ingest.ingest_likes(tables["users"], tables["posts"], tables["likes"], requests, last.get("likes"))
    if feed == "friend_requests":
        return ingest.ingest_friend_requests(tables["users"], tables["friends"], requests, last.get("friends"))
    raise ValueError(feed)


def run_daily_ingest(spark: SparkSession, root: str, run_dir: str, dataset: str | None = None) -> DataFrame:
    """Apply the five feeds under ``root`` in order and publish; returns verdict counts per feed.

    The stored tables come from the folder ``dataset``, by default ``root`` as well. An
    existing post log is published with them; what the audit of the published tables
    finds is written to ``audit.parquet`` in the run folder.

    Returns (feed, verdict, n_rows, first_seq): per feed and verdict, the
    number of distinct seq and the smallest. Rerunning with the same
    ``run_dir`` resumes after the last finished feed.
    """
    dataset = dataset or root
    base = load_dataset(spark, dataset)
    locations = {name: [table_path(dataset, name)] for name in schemas.STORED_TABLES}
    if not path_exists(spark, *locations["post_logs"]):
        del locations["post_logs"]
    tables: dict[str, DataFrame] = {n: base.table(n) for n in locations}
    start = 0
    for step in range(len(FEED_ORDER), 0, -1):
        mp = _manifest_path(run_dir, step)
        if path_exists(spark, mp):
            locations = json.loads(_read_text(spark, mp))["tables"]
            tables = _load_tables(spark, locations)
            start = step
            break

    for step in range(start + 1, len(FEED_ORDER) + 1):
        feed = FEED_ORDER[step - 1]
        requests = read_table(spark, root, feed)
        result = _apply(feed, tables, requests, base.last_ids)
        verdict_path = os.path.join(run_dir, "verdicts", f"{feed}.parquet")
        result.verdicts.write.mode("overwrite").parquet(verdict_path)
        for name in [name for name in locations if f"new_{name}" in result.tables]:
            loc = os.path.join(run_dir, "new", f"{name}.parquet")
            result.tables[f"new_{name}"].select(*base.table(name).columns).write.mode("overwrite").parquet(loc)
            locations[name] = [*locations[name], loc]
        _write_text(spark, _manifest_path(run_dir, step), json.dumps({"feed": feed, "tables": locations}))
        tables = _load_tables(spark, locations)

    published = os.path.join(run_dir, "published")
    if not path_exists(spark, published):
        last_ids = {name: last_issued_id(df, schemas.PRIMARY_KEYS[name]) for name, df in tables.items()}
        last_ids = {name: max(last, base.last_ids.get(name, 0)) for name, last in last_ids.items()}
        complete = {name: tables.get(name, base.table(name)) for name in schemas.STORED_TABLES}
        new = _load_tables(spark, {name: locations[name][1:] for name in ("likes", "comments")})
        complete["posts"] = _raise_counters(tables["posts"], new).select(*base.posts.columns)
        audit = publish_dataset(Dataset(**complete, last_ids=last_ids), published)
        audit.write.mode("overwrite").parquet(os.path.join(run_dir, "audit.parquet"))

    return (
        feed_verdicts(spark, run_dir)
        .groupBy("feed", "verdict")
        .agg(F.countDistinct("seq").alias("n_rows"), F.min("seq").alias("first_seq"))
    )


def feed_verdicts(spark: SparkSession, run_dir: str) -> DataFrame:
    """(feed, seq, verdict, new_id) of every request judged by the run in ``run_dir``."""
    paths = {feed: os.path.join(run_dir, "verdicts", f"{feed}.parquet") for feed in FEED_ORDER}
    judged = [spark.read.parquet(path).select(F.lit(feed).alias("feed"), "seq", "verdict", "new_id") for feed, path in paths.items()]
    return reduce(DataFrame.unionByName, judged)


def run_erasure_then_ingest(spark: SparkSession, root: str, user_ids: DataFrame, run_dir: str, now: datetime) -> DataFrame:
    """Erase users, publish the rest with its log and last ids, and ingest the feeds into what was published.

    Returns (feed, seq, verdict, new_id) per feed and distinct seq. No id is issued twice.
    """
    erased = os.path.join(run_dir, "erased")
    if not path_exists(spark, erased):
        publish_dataset(erase_users(load_dataset(spark, root), user_ids, now), erased)
    run_daily_ingest(spark, root, run_dir, erased)
    return feed_verdicts(spark, run_dir).distinct()
