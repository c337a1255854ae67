"""Streaming counterparts of the batch jobs.

Each job reads its feed as a stream and ends, after all available input,
with the same result as its batch counterpart, whatever the micro-batch
boundaries; a restart from the checkpoint repeats no write. Feeds must
arrive in ``seq`` order across micro-batches (files of a feed hold
increasing seq ranges), except redelivered copies of a seq already seen,
which are dropped.

State lives either in Spark's state store (deduplication, aggregation,
``applyInPandasWithState``) or in sink tables versioned by micro-batch (see
:mod:`agora.streaming.runner`). Uniqueness never expires, so the
deduplication state grows with the number of keys; on a cluster use the
RocksDB state store provider for it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from agora.functions.ids import assign_ids, last_issued_id
from agora.functions.times import utc_date
from agora.operators import counters, erasure, ingest, reports, search
from agora.sources import schemas
from agora.sources.store import publish_dataset
from agora.sources.tables import Dataset, load_dataset, path_exists
from agora.streaming.runner import feed_reader, latest_per_key, read_batches, read_feed_stream, run_available, write_batch

VERDICTS = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("verdict", T.StringType()), T.StructField("new_id", T.LongType())]
)
DAY_COUNTS = T.StructType(
    [T.StructField("day", T.DateType()), T.StructField("post_id", T.LongType()), T.StructField("n_likes", T.LongType())]
)
TRENDING = T.StructType([DAY_COUNTS["day"], T.StructField("rank", T.IntegerType()), *DAY_COUNTS.fields[1:]])
COUNTS = T.StructType([T.StructField("post_id", T.LongType()), T.StructField("n", T.LongType())])


def _dirs(run_dir: str, name: str = "q") -> tuple[str, str]:
    return os.path.join(run_dir, "checkpoints", name), os.path.join(run_dir, "sink")


def _max_id(*parts: tuple[DataFrame, str]) -> int:
    return max(last_issued_id(df, col) for df, col in parts)


# --- guarded ingestion -------------------------------------------------------------

def stream_signup_guard(spark: SparkSession, users: DataFrame, feed: str, run_dir: str, max_files: int | None = None) -> DataFrame:
    """Sign-up verdicts and ids as register_users gives them; accepted users go to a users sink."""
    ckpt, sink = _dirs(run_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        earlier = read_batches(spark, sink, "users", schemas.USERS, before=batch_id)
        current = users.unionByName(earlier)
        result = ingest.register_users(current, batch, last_user_id=_max_id((users, "user_id"), (earlier, "user_id")))
        write_batch(result.verdicts, sink, "verdicts", batch_id)
        write_batch(result.tables["new_users"], sink, "users", batch_id)

    run_available(read_feed_stream(spark, feed, "signup_requests", max_files), ckpt, process)
    return read_batches(spark, sink, "verdicts", VERDICTS)


def stream_post_ingest(
    spark: SparkSession, users: DataFrame, posts: DataFrame, feed: str, run_dir: str, max_files: int | None = None
) -> DataFrame:
    """Post verdicts and ids as ingest_posts gives them; accepted posts go to a posts sink."""
    ckpt, sink = _dirs(run_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        earlier = read_batches(spark, sink, "posts", schemas.POSTS, before=batch_id)
        result = ingest.ingest_posts(users, posts, batch, last_post_id=_max_id((posts, "post_id"), (earlier, "post_id")))
        write_batch(result.verdicts, sink, "verdicts", batch_id)
        write_batch(result.tables["new_posts"], sink, "posts", batch_id)

    run_available(read_feed_stream(spark, feed, "post_requests", max_files), ckpt, process)
    return read_batches(spark, sink, "verdicts", VERDICTS)


def stream_comment_ingest(
    spark: SparkSession, users: DataFrame, posts: DataFrame, comments: DataFrame, feed: str, run_dir: str, max_files: int | None = None
) -> DataFrame:
    """Comment verdicts and ids as ingest_comments gives them.

    Accepted comments go to a comments sink; the comment counter state is
    the per-micro-batch count of accepted comments per post
    (:func:`live_counters` adds it to the stored counters).
    """
    ckpt, sink = _dirs(run_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        earlier = read_batches(spark, sink, "comments", schemas.COMMENTS, before=batch_id)
        last = _max_id((comments, "comment_id"), (earlier, "comment_id"))
        result = ingest.ingest_comments(users, posts, comments, batch, last_comment_id=last)
        new = result.tables["new_comments"]
        write_batch(result.verdicts, sink, "verdicts", batch_id)
        write_batch(new, sink, "comments", batch_id)
        write_batch(new.groupBy("post_id").agg(F.count(F.lit(1)).alias("n")), sink, "comment_counts", batch_id)

    run_available(read_feed_stream(spark, feed, "comment_requests", max_files), ckpt, process)
    return read_batches(spark, sink, "verdicts", VERDICTS)


def stream_like_ingest(
    spark: SparkSession,
    users: DataFrame,
    posts: DataFrame,
    likes: DataFrame,
    feed: str,
    run_dir: str,
    max_files: int | None = None,
) -> DataFrame:
    """Like verdicts and ids as ingest_likes gives them, one row per distinct seq.

    Redelivered copies are dropped by streaming deduplication on seq before
    judging. Each micro-batch is judged against stored likes plus the likes
    accepted by earlier micro-batches; accepted likes and per-post like
    counter increments go to sinks.
    """
    ckpt, sink = _dirs(run_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        earlier = read_batches(spark, sink, "likes", schemas.LIKES, before=batch_id)
        current = likes.unionByName(earlier)
        result = ingest.ingest_likes(users, posts, current, batch, last_like_id=_max_id((likes, "like_id"), (earlier, "like_id")))
        new = result.tables["new_likes"]
        write_batch(result.verdicts, sink, "verdicts", batch_id)
        write_batch(new, sink, "likes", batch_id)
        write_batch(new.groupBy("post_id").agg(F.count(F.lit(1)).alias("n")), sink, "like_counts", batch_id)

    stream = read_feed_stream(spark, feed, "like_requests", max_files).dropDuplicates(["seq"])
    run_available(stream, ckpt, process)
    return read_batches(spark, sink, "verdicts", VERDICTS)


def stream_trending_posts(
    spark: SparkSession, users: DataFrame, posts: DataFrame, likes: DataFrame, feed: str, run_dir: str, k: int = 10, max_files: int | None = None
) -> DataFrame:
    """Per UTC day, the ``k`` posts that gained the most likes: (day, rank, post_id, n_likes).

    A like counts on the day of its ``created_at``, however late it arrives. Each
    micro-batch adds its new likes per day and post to a sink and publishes the days it
    changed; the result is the latest ranking of each day.
    """
    ckpt, sink = _dirs(run_dir)
    best = Window.partitionBy("day").orderBy(F.col("n_likes").desc(), "post_id")

    def process(batch: DataFrame, batch_id: int) -> None:
        earlier = read_batches(spark, sink, "likes", schemas.LIKES, before=batch_id)
        judged = ingest.judge_likes(users, posts, likes.unionByName(earlier), batch)
        new = judged.where(F.col("verdict") == ingest.ACCEPTED).select(F.col("seq").alias("like_id"), "post_id", "user_id", "created_at")
        write_batch(new, sink, "likes", batch_id)
        written = read_batches(spark, sink, "likes", schemas.LIKES, before=batch_id + 1, since=batch_id)
        per_day = written.groupBy(utc_date("created_at").alias("day"), "post_id").agg(F.count(F.lit(1)).alias("n_likes"))
        write_batch(per_day, sink, "day_counts", batch_id)
        changed = read_batches(spark, sink, "day_counts", DAY_COUNTS, before=batch_id + 1, since=batch_id).select("day").distinct()
        counts = read_batches(spark, sink, "day_counts", DAY_COUNTS, before=batch_id + 1).join(changed, "day", "left_semi")
        totals = counts.groupBy("day", "post_id").agg(F.sum("n_likes").alias("n_likes"))
        ranking = totals.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        write_batch(ranking.select(*TRENDING.names), sink, "trending", batch_id)

    run_available(read_feed_stream(spark, feed, "like_requests", max_files).dropDuplicates(["seq"]), ckpt, process)
    return latest_per_key(spark, sink, "trending", TRENDING, "day")


def live_counters(spark: SparkSession, posts: DataFrame, run_dir: str, table: str, counter: str) -> DataFrame:
    """Stored counters plus the increments a streaming ingest recorded (NULL stays NULL)."""
    _, sink = _dirs(run_dir)
    deltas = read_batches(spark, sink, table, COUNTS).groupBy("post_id").agg(F.sum("n").alias("_n"))
    return posts.join(deltas, "post_id", "left").select(
        "post_id", (F.col(counter) + F.coalesce(F.col("_n"), F.lit(0))).alias(counter)
    )


def stream_like_dedup(
    spark: SparkSession, users: DataFrame, posts: DataFrame, likes: DataFrame, feed: str, run_dir: str, max_files: int | None = None
) -> DataFrame:
    """Each valid new (user_id, post_id) pair once, appended to a likes sink.

    Stream-static semi joins keep known users and posts, an anti join drops
    stored pairs, and streaming deduplication on the pair emits each pair
    the first time it is seen.
    """
    ckpt, sink = _dirs(run_dir)
    known_u = users.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    known_p = posts.where(F.col("post_id").isNotNull()).select("post_id").distinct()
    stored = likes.select("user_id", "post_id").where(F.col("user_id").isNotNull() & F.col("post_id").isNotNull()).distinct()
    stream = (
        read_feed_stream(spark, feed, "like_requests", max_files)
        .where(F.col("user_id").isNotNull() & F.col("post_id").isNotNull())
        .select("user_id", "post_id")
        .join(known_u, "user_id", "left_semi")
        .join(known_p, "post_id", "left_semi")
        .join(stored, ["user_id", "post_id"], "left_anti")
        .dropDuplicates(["user_id", "post_id"])
    )
    out = os.path.join(sink, "pairs")
    run_available(stream, ckpt, sink=out)
    return spark.read.schema("user_id bigint, post_id bigint").parquet(out)


# --- friend guard with keyed state ---------------------------------------------------------

FRIEND_OUT = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("verdict", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("friend_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)
FRIEND_STATE = T.StructType([T.StructField("accepted_from", T.LongType()), T.StructField("last_seq", T.LongType())])
STATUS_LIMIT = schemas.LENGTH_LIMITS[("friends", "status")][0]


def _judge_pair(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Verdicts for one unordered pair's requests, in seq order, remembering the accepted direction."""
    pdf = pd.concat(list(batches), ignore_index=True).sort_values("seq", kind="stable")
    accepted_from, last_seq = (None, None)
    if state.exists:
        accepted_from, last_seq = state.get
    verdicts = []
    for row in pdf.itertuples(index=False):
        if last_seq is not None and row.seq <= last_seq:
            raise RuntimeError(f"friend request {row.seq} arrived after {last_seq} for the same pair")
        last_seq = row.seq
        a, b = row.user_id, row.friend_id
        if pd.isna(a) or pd.isna(b):
            v = "NULL_VALUE"
        elif isinstance(row.status, str) and len(row.status) > STATUS_LIMIT:
            v = "TOO_LONG"
        elif a == b:
            v = "SELF_REQUEST"
        elif bool(row.same_stored) or accepted_from == a:
            v = "DUPLICATE_REQUEST"
        elif bool(row.rev_stored) or accepted_from == b:
            v = "REVERSE_REQUEST"
        elif not bool(row.both_known):
            v = "UNKNOWN_USER"
        else:
            v = ingest.ACCEPTED
            accepted_from = int(a)
        verdicts.append(v)
    state.update((accepted_from, last_seq))
    out = pdf[["seq", "user_id", "friend_id", "status", "created_at"]].copy()
    out.insert(1, "verdict", verdicts)
    yield out


def stream_friend_guard_keyed(
    spark: SparkSession, users: DataFrame, friends: DataFrame, feed: str, run_dir: str, max_files: int | None = None
) -> DataFrame:
    """Friend-request verdicts across micro-batches, as ingest_friend_requests gives them.

    Requests are keyed by their unordered pair; the pair's state holds the
    direction of its accepted request. Stored edges and known users come
    from stream-static joins. Accepted edges get ids after the largest
    stored friendship_id and go to a friends sink.
    """
    ckpt, sink = _dirs(run_dir)
    known = users.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    edges = friends.where(F.col("user_id").isNotNull() & F.col("friend_id").isNotNull()).select("user_id", "friend_id").distinct()
    same = edges.select(F.col("user_id").alias("_sa"), F.col("friend_id").alias("_sb"), F.lit(True).alias("same_stored"))
    rev = edges.select(F.col("friend_id").alias("_ra"), F.col("user_id").alias("_rb"), F.lit(True).alias("rev_stored"))
    ku = known.select(F.col("user_id").alias("_ku"), F.lit(True).alias("_u_ok"))
    kf = known.select(F.col("user_id").alias("_kf"), F.lit(True).alias("_f_ok"))
    both = F.col("user_id").isNotNull() & F.col("friend_id").isNotNull()
    s = read_feed_stream(spark, feed, "friend_requests", max_files)
    keyed = (
        s.join(same, (s["user_id"] == F.col("_sa")) & (s["friend_id"] == F.col("_sb")), "left")
        .join(rev, (s["user_id"] == F.col("_ra")) & (s["friend_id"] == F.col("_rb")), "left")
        .join(ku, s["user_id"] == F.col("_ku"), "left")
        .join(kf, s["friend_id"] == F.col("_kf"), "left")
        .select(
            "seq",
            "user_id",
            "friend_id",
            "status",
            "created_at",
            F.coalesce("same_stored", F.lit(False)).alias("same_stored"),
            F.coalesce("rev_stored", F.lit(False)).alias("rev_stored"),
            (F.col("_u_ok").isNotNull() & F.col("_f_ok").isNotNull()).alias("both_known"),
            F.when(both, F.least("user_id", "friend_id")).alias("_lo"),
            F.when(both, F.greatest("user_id", "friend_id")).alias("_hi"),
        )
    )
    judged = keyed.groupBy("_lo", "_hi").applyInPandasWithState(
        _judge_pair, FRIEND_OUT, FRIEND_STATE, "append", GroupStateTimeout.NoTimeout
    )
    last_stored = last_issued_id(friends, "friendship_id")

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch.select("seq", "verdict"), sink, "verdicts", batch_id)
        earlier = read_batches(spark, sink, "friends", schemas.FRIENDS, before=batch_id)
        accepted = batch.where(F.col("verdict") == ingest.ACCEPTED)
        numbered = assign_ids(accepted, "seq", max(last_stored, last_issued_id(earlier, "friendship_id")), "friendship_id")
        write_batch(numbered.select(*schemas.FRIENDS.fieldNames()), sink, "friends", batch_id)
        batch.unpersist()

    run_available(judged, ckpt, process)
    return read_batches(spark, sink, "verdicts", T.StructType(VERDICTS.fields[:2]))


# --- counters with keyed state -----------------------------------------------------

COUNTER_OUT = T.StructType(
    [T.StructField("post_id", T.LongType()), T.StructField("like_count", T.LongType()), T.StructField("comment_count", T.LongType())]
)
COUNTER_STATE = T.StructType(
    [T.StructField("like_count", T.LongType()), T.StructField("comment_count", T.LongType()), T.StructField("last_seq", T.LongType())]
)


def _step(value, delta: int):
    if delta == 1:
        return None if value is None else value + 1
    return value - 1 if (value is not None and value > 0) else 0


def _apply_changes(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Fold one post's changes in seq order into its two counters, floored at each decrement."""
    pdf = pd.concat(list(batches), ignore_index=True).sort_values("seq", kind="stable")
    if state.exists:
        like, comment, last_seq = state.get
    else:
        first = pdf.iloc[0]
        like = None if pd.isna(first["stored_like"]) else int(first["stored_like"])
        comment = None if pd.isna(first["stored_comment"]) else int(first["stored_comment"])
        last_seq = None
    for row in pdf.itertuples(index=False):
        if last_seq is not None and row.seq <= last_seq:
            raise RuntimeError(f"change {row.seq} arrived after {last_seq} for post {key[0]}")
        last_seq = int(row.seq)
        if row.kind == "like":
            like = _step(like, int(row.delta))
        else:
            comment = _step(comment, int(row.delta))
    state.update((like, comment, last_seq))
    yield pd.DataFrame({"post_id": [int(key[0])], "like_count": [like], "comment_count": [comment]}).astype(
        {"like_count": "Int64", "comment_count": "Int64"}
    )


def stream_counters_keyed(spark: SparkSession, posts: DataFrame, feed: str, run_dir: str, max_files: int | None = None) -> DataFrame:
    """Live counters from the change feed with the zero floor, as replay_counter_changes gives them.

    Two queries share the feed: one sets invalid changes aside with their
    reason (an append-only quarantine sink), the other keeps per-post
    counters in keyed state. Redelivered rows are dropped by streaming
    deduplication on seq; the stored counters enter through a stream-static
    join and seed a post's state the first time the post changes.
    """
    ckpt_q, sink = _dirs(run_dir, "quarantine")
    ckpt_c, _ = _dirs(run_dir, "counters")
    known = posts.where(F.col("post_id").isNotNull()).select("post_id", F.lit(True).alias("_known")).distinct()
    feed_stream = read_feed_stream(spark, feed, "counter_changes", max_files).dropDuplicates(["seq"])
    reason = (
        F.when(F.col("post_id").isNull(), F.lit("NULL_VALUE"))
        .when(F.col("kind").isNull() | ~F.col("kind").isin(*counters.KINDS), F.lit("BAD_KIND"))
        .when(F.col("delta").isNull() | ~F.col("delta").isin(1, -1), F.lit("BAD_DELTA"))
        .when(F.col("_known").isNull(), F.lit("UNKNOWN_POST"))
    )
    quarantine = (
        feed_stream.join(known, "post_id", "left")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .drop("_known")
    )
    run_available(quarantine, ckpt_q, sink=os.path.join(sink, "quarantined"))

    start = posts.where(F.col("post_id").isNotNull()).select(
        "post_id", F.col("like_count").alias("stored_like"), F.col("comment_count").alias("stored_comment")
    )
    valid = (
        feed_stream.where(F.col("post_id").isNotNull() & F.col("kind").isin(*counters.KINDS) & F.col("delta").isin(1, -1))
        .join(start, "post_id", "inner")
        .select("post_id", "seq", "kind", "delta", "stored_like", "stored_comment")
    )
    live = valid.groupBy("post_id").applyInPandasWithState(
        _apply_changes, COUNTER_OUT, COUNTER_STATE, "update", GroupStateTimeout.NoTimeout
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, "counters", batch_id)

    run_available(live, ckpt_c, process, output_mode="update")
    return latest_per_key(spark, sink, "counters", COUNTER_OUT, "post_id")


# --- reports and index ------------------------------------------------------------

REPORT = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("total_posts", T.LongType()),
        T.StructField("total_likes_given", T.LongType()),
        T.StructField("total_comments_written", T.LongType()),
    ]
)


def stream_activity_report(
    spark: SparkSession,
    users: DataFrame,
    posts_feed: str,
    likes_feed: str,
    comments_feed: str,
    run_dir: str,
    max_files: int | None = None,
) -> DataFrame:
    """The user activity report kept live while posts, likes and comments stream in.

    The three streams are projected to (kind, id, user_id), restricted to
    known users by a stream-static join, de-duplicated on (kind, id) so a
    redelivered row counts once, and counted per user in the state store.
    After each micro-batch the full report (every user, zeros included) is
    published as a new version.
    """
    ckpt, sink = _dirs(run_dir)
    known = users.where(F.col("user_id").isNotNull()).select("user_id").distinct()

    def events(path: str, table: str, kind: str, id_col: str) -> DataFrame:
        return read_feed_stream(spark, path, table, max_files).select(
            F.lit(kind).alias("kind"), F.col(id_col).alias("id"), "user_id"
        )

    union = (
        events(posts_feed, "posts", "post", "post_id")
        .unionByName(events(likes_feed, "likes", "like", "like_id"))
        .unionByName(events(comments_feed, "comments", "comment", "comment_id"))
        .where(F.col("id").isNotNull() & F.col("user_id").isNotNull())
        .join(known, "user_id", "left_semi")
        .dropDuplicates(["kind", "id"])
    )
    counts = union.groupBy("user_id").agg(
        F.sum(F.when(F.col("kind") == "post", 1).otherwise(0)).cast("bigint").alias("total_posts"),
        F.sum(F.when(F.col("kind") == "like", 1).otherwise(0)).cast("bigint").alias("total_likes_given"),
        F.sum(F.when(F.col("kind") == "comment", 1).otherwise(0)).cast("bigint").alias("total_comments_written"),
    )
    names = ("total_posts", "total_likes_given", "total_comments_written")

    def process(batch: DataFrame, batch_id: int) -> None:
        report = users.select("user_id", "username").join(batch, "user_id", "left").select(
            "user_id", "username", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names]
        )
        write_batch(report, sink, "report", batch_id)

    run_available(counts, ckpt, process, output_mode="complete")
    path = os.path.join(sink, "report")
    if not path_exists(spark, path):
        return reports.user_activity_report(
            users, spark.createDataFrame([], schemas.POSTS), spark.createDataFrame([], schemas.LIKES),
            spark.createDataFrame([], schemas.COMMENTS),
        )
    versions = spark.read.parquet(path)
    newest = versions.agg(F.max("batch")).first()[0]
    return versions.where(F.col("batch") == newest).drop("batch")


POSTINGS = T.StructType(
    [T.StructField("term", T.StringType()), T.StructField("post_id", T.LongType()), T.StructField("tf", T.LongType())]
)


def stream_fulltext_index(spark: SparkSession, feed: str, run_dir: str, max_files: int | None = None) -> DataFrame:
    """The post search index maintained from a stream of posts; a post delivered twice adds nothing."""
    ckpt, sink = _dirs(run_dir)
    stream = read_feed_stream(spark, feed, "posts", max_files).where(F.col("post_id").isNotNull()).dropDuplicates(["post_id"])

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(search.fulltext_index(batch), sink, "postings", batch_id)

    run_available(stream, ckpt, process)
    return read_batches(spark, sink, "postings", POSTINGS)


# --- erasure and the post log ---------------------------------------------------------

def _latest_version(spark: SparkSession, versions: str) -> str | None:
    if not path_exists(spark, versions):
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(versions)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory() and s.getPath().getName().startswith("v="))
    return os.path.join(versions, names[-1]) if names else None


def stream_erase_users(
    spark: SparkSession, base: Dataset, feed: str, run_dir: str, now: datetime, max_files: int | None = None
) -> DataFrame:
    """Erase users as their requests arrive; every micro-batch publishes a new dataset version.

    Micro-batch ``n`` erases its users from version ``n - 1`` (the base
    dataset before the first) and publishes version ``n`` all or nothing.
    A replayed micro-batch whose version was already published is skipped.
    Returns the per-table summary of the latest version.
    """
    ckpt, sink = _dirs(run_dir)
    versions = os.path.join(sink, "versions")

    def process(batch: DataFrame, batch_id: int) -> None:
        target = os.path.join(versions, f"v={batch_id:010d}")
        if path_exists(spark, target):
            return
        previous = _latest_version(spark, versions)
        ds = base if previous is None else load_dataset(spark, previous)
        publish_dataset(erasure.erase_users(ds, batch, now), target)

    run_available(read_feed_stream(spark, feed, "erase_requests", max_files), ckpt, process)
    latest = _latest_version(spark, versions)
    return erasure.table_summary(base if latest is None else load_dataset(spark, latest))


DELETED_POSTS = T.StructType([T.StructField("post_id", T.LongType()), T.StructField("content", T.StringType())])


def stream_post_delete_log(spark: SparkSession, deletions: str, run_dir: str, now: datetime, max_files: int | None = None) -> DataFrame:
    """Audit rows (post_id, post_content, deleted_at) appended as deletions stream in; each post once."""
    ckpt, sink = _dirs(run_dir)
    stream = (
        feed_reader(spark, max_files)
        .schema(DELETED_POSTS)
        .parquet(deletions)
        .dropDuplicates(["post_id"])
        .select("post_id", F.col("content").alias("post_content"), F.lit(now).cast("timestamp").alias("deleted_at"))
    )
    out = os.path.join(sink, "post_logs")
    run_available(stream, ckpt, sink=out)
    return spark.read.schema("post_id bigint, post_content string, deleted_at timestamp").parquet(out)


# --- set-based guards per micro-batch ------------------------------------------------


def stream_friend_guard(
    spark: SparkSession, users: DataFrame, friends: DataFrame, feed: str, run_dir: str, max_files: int | None = None
) -> DataFrame:
    """Friend-request verdicts across micro-batches, as ingest_friend_requests gives them.

    Each micro-batch is judged by the batch guard against the stored edges
    plus the edges accepted by earlier micro-batches: since requests arrive
    in seq order, an earlier accepted request is exactly a stored edge for
    every later one. Judging stays in the JVM (joins and one aggregation per
    unordered pair); accepted edges go to a friends sink with new ids.
    :func:`stream_friend_guard_keyed` is the same guard with the accepted
    direction kept per pair in the state store.
    """
    ckpt, sink = _dirs(run_dir)
    last_stored = last_issued_id(friends, "friendship_id")

    def process(batch: DataFrame, batch_id: int) -> None:
        earlier = read_batches(spark, sink, "friends", schemas.FRIENDS, before=batch_id)
        last = max(last_stored, last_issued_id(earlier, "friendship_id"))
        result = ingest.ingest_friend_requests(users, friends.unionByName(earlier), batch, last_friendship_id=last)
        write_batch(result.verdicts, sink, "verdicts", batch_id)
        write_batch(result.tables["new_friends"], sink, "friends", batch_id)

    run_available(read_feed_stream(spark, feed, "friend_requests", max_files), ckpt, process)
    return read_batches(spark, sink, "verdicts", VERDICTS).select("seq", "verdict")


def stream_counters(spark: SparkSession, posts: DataFrame, feed: str, run_dir: str, max_files: int | None = None) -> DataFrame:
    """Live counters from the change feed with the zero floor, as replay_counter_changes gives them.

    Redelivered rows are dropped by streaming deduplication on seq. Each
    micro-batch sets its invalid changes aside with their reason and replays
    its valid changes with the batch operator, starting from each post's
    latest counters (the stored ones, overlaid with those an earlier
    micro-batch wrote): the floored fold composes, so the end state equals
    one replay of the whole feed. :func:`stream_counters_keyed` keeps the
    counters in the state store instead.
    """
    ckpt, sink = _dirs(run_dir)
    stored = posts.select("post_id", "like_count", "comment_count")

    def process(batch: DataFrame, batch_id: int) -> None:
        judged = counters.judge_counter_changes(posts, batch)
        write_batch(judged.where(F.col("reason").isNotNull()), sink, "quarantined", batch_id)
        earlier = read_batches(spark, sink, "counters", COUNTER_OUT, before=batch_id)
        if earlier.isEmpty():
            current = stored
        else:
            newest = _latest(spark, sink, batch_id)
            current = stored.join(newest.select("post_id"), "post_id", "left_anti").unionByName(newest)
        start = posts.drop("like_count", "comment_count").join(current, "post_id")
        write_batch(counters.replay_counter_changes(start, judged.where(F.col("reason").isNull())), sink, "counters", batch_id)

    stream = read_feed_stream(spark, feed, "counter_changes", max_files).dropDuplicates(["seq"])
    run_available(stream, ckpt, process)
    return latest_per_key(spark, sink, "counters", COUNTER_OUT, "post_id")


def _latest(spark: SparkSession, sink: str, before: int) -> DataFrame:
    """Latest counters per post written by micro-batches before ``before``."""
    path = os.path.join(sink, "counters")
    df = spark.read.schema(T.StructType(list(COUNTER_OUT.fields) + [T.StructField("batch", T.LongType())])).parquet(path)
    df = df.where(F.col("batch") < before)
    newest = df.groupBy("post_id").agg(F.max("batch").alias("batch"))
    return df.join(newest, ["post_id", "batch"]).drop("batch")
