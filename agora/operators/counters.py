"""Engagement counters: raising, lowering with a zero floor, replay, recount.

Counter maintenance never walks rows one at a time. Changes are aggregated
per post first (so a post holding a tenth of all likes becomes one row after
the partial aggregation) and the per-post result is joined to ``posts``.

Lowering is floored at zero at every step: from 0, the steps ``-1, +1`` end
at 1, not at ``max(0 - 1 + 1, 0) = 0``. With start value ``c0``, running sums
``S_k`` and total ``S_n`` the exact end value is

    S_n + greatest(c0, -min(S_k over the decrement steps))

and ``greatest`` skipping NULL gives the NULL rules for free: a NULL counter
stays NULL under increments and becomes 0 at the first decrement. The
minimum of running sums is associative over consecutive chunks
(``(s1, m1) + (s2, m2) = (s1 + s2, min(m1, s1 + m2))``), so a hot post's
change history is cut into seq ranges that are summarised in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("like", "comment")
COUNTER_OF_KIND = {"like": "like_count", "comment": "comment_count"}

# Width of the seq ranges that cut one post's change history into pieces that
# are replayed in parallel.
DEFAULT_SEQ_RANGE = 1 << 20


def _counts_by_post(rows: DataFrame, name: str) -> DataFrame:
    return rows.where(F.col("post_id").isNotNull()).groupBy("post_id").agg(F.count(F.lit(1)).alias(name))


def raise_counter(posts: DataFrame, new_rows: DataFrame, counter: str) -> DataFrame:
    """Add 1 to ``posts.<counter>`` per new row on the post; NULL stays NULL, unknown posts are ignored."""
    n = _counts_by_post(new_rows, "_n")
    return (
        posts.join(n, "post_id", "left")
        .withColumn(counter, F.col(counter) + F.coalesce(F.col("_n"), F.lit(0)))
        .drop("_n")
    )


def lower_counter(posts: DataFrame, removed_rows: DataFrame, counter: str) -> DataFrame:
    """Subtract 1 per removed row, one step at a time, never below 0.

    After n >= 1 floored steps the value is ``greatest(c - n, 0)``, with a
    NULL or non-positive start ending at 0. Posts without removals keep
    their stored value.
    """
    n = _counts_by_post(removed_rows, "_n")
    lowered = F.greatest(F.coalesce(F.col(counter), F.lit(0)) - F.col("_n"), F.lit(0))
    return (
        posts.join(n, "post_id", "left")
        .withColumn(counter, F.when(F.col("_n").isNull(), F.col(counter)).otherwise(lowered))
        .drop("_n")
    )


def like_count_increment(posts: DataFrame, new_likes: DataFrame) -> DataFrame:
    """Raise each post's like counter by the number of new likes on it."""
    return raise_counter(posts, new_likes, "like_count").select("post_id", "like_count", "comment_count")


def like_count_decrement(posts: DataFrame, removed_likes: DataFrame) -> DataFrame:
    """Lower each post's like counter per removed like, floored at zero."""
    return lower_counter(posts, removed_likes, "like_count").select("post_id", "like_count", "comment_count")


def comment_count_increment(posts: DataFrame, new_comments: DataFrame) -> DataFrame:
    """Raise each post's comment counter by the number of new comments on it."""
    return raise_counter(posts, new_comments, "comment_count").select("post_id", "like_count", "comment_count")


def comment_count_decrement(posts: DataFrame, removed_comments: DataFrame) -> DataFrame:
    """Lower each post's comment counter per removed comment, floored at zero."""
    return lower_counter(posts, removed_comments, "comment_count").select("post_id", "like_count", "comment_count")


# --- the change feed ----------------------------------------------------------

REASONS = ("NULL_VALUE", "BAD_KIND", "BAD_DELTA", "UNKNOWN_POST")

VALIDATE_COUNTER_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT seq, post_id, kind, delta FROM counter_changes)
SELECT c.seq,
       CASE WHEN c.post_id IS NULL THEN 'NULL_VALUE'
            WHEN c.kind NOT IN ('like', 'comment') THEN 'BAD_KIND'
            WHEN c.delta NOT IN (1, -1) THEN 'BAD_DELTA'
            WHEN c.post_id NOT IN (SELECT post_id FROM posts WHERE post_id IS NOT NULL) THEN 'UNKNOWN_POST'
       END AS reason
FROM c
"""


def distinct_seq(feed: DataFrame) -> DataFrame:
    """One row per seq of a feed whose redelivered copies are identical rows."""
    return feed.dropDuplicates(["seq"])


def judge_counter_changes(posts: DataFrame, changes: DataFrame) -> DataFrame:
    """Each distinct change with ``reason``: the first failed rule, NULL when valid."""
    known = posts.where(F.col("post_id").isNotNull()).select("post_id", F.lit(True).alias("_known"))
    c = distinct_seq(changes)
    return (
        c.join(known, "post_id", "left")
        .withColumn(
            "reason",
            F.when(F.col("post_id").isNull(), F.lit("NULL_VALUE"))
            .when(F.col("kind").isNull() | ~F.col("kind").isin(*KINDS), F.lit("BAD_KIND"))
            .when(F.col("delta").isNull() | ~F.col("delta").isin(1, -1), F.lit("BAD_DELTA"))
            .when(F.col("_known").isNull(), F.lit("UNKNOWN_POST")),
        )
        .drop("_known")
    )


def validate_counter_changes(posts: DataFrame, changes: DataFrame) -> DataFrame:
    """(seq, reason) for every distinct change; reason NULL means valid."""
    return judge_counter_changes(posts, changes).select("seq", "reason")


def _well_formed(changes: DataFrame) -> DataFrame:
    """Changes with a post, a known kind and a unit delta; copies are removed later, per slice."""
    return changes.where(F.col("post_id").isNotNull() & F.col("kind").isin(*KINDS) & F.col("delta").isin(1, -1))


def change_summaries(changes: DataFrame, seq_range: int = DEFAULT_SEQ_RANGE) -> DataFrame:
    """Per (post_id, kind): total change ``s`` and minimum running sum at decrements ``m``.

    Changes must be well formed; identical copies of a seq count once. Each post's history
    is cut into seq ranges; running sums are taken inside a range (a window
    partitioned by post, kind and range), then ranges are chained in order
    with the prefix of the ranges before them.
    """
    w_in = Window.partitionBy("post_id", "kind", "_range").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    pieces = (
        changes.withColumn("_range", F.floor(F.col("seq") / F.lit(seq_range)))
        # Copies of a seq are identical rows, so they land in the same
        # (post, kind, range) slice: de-duplicating there reuses the window's
        # partitioning instead of shuffling the feed by seq first.
        .repartition("post_id", "kind", "_range")
        .dropDuplicates(["post_id", "kind", "_range", "seq"])
        .withColumn("_run", F.sum("delta").over(w_in))
        .groupBy("post_id", "kind", "_range")
        .agg(
            F.sum("delta").cast("bigint").alias("_s"),
            F.min(F.when(F.col("delta") < 0, F.col("_run"))).cast("bigint").alias("_m"),
        )
    )
    w_chain = Window.partitionBy("post_id", "kind").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return (
        pieces.withColumn("_before", F.coalesce(F.sum("_s").over(w_chain), F.lit(0)))
        .groupBy("post_id", "kind")
        .agg(F.sum("_s").cast("bigint").alias("s"), F.min(F.col("_before") + F.col("_m")).cast("bigint").alias("m"))
    )


def floored(start, s, m):
    """End value of a counter from ``start`` after changes summarised by (s, m)."""
    return s + F.greatest(start, -m)


def replay_counter_changes(posts: DataFrame, changes: DataFrame, seq_range: int = DEFAULT_SEQ_RANGE) -> DataFrame:
    """Apply valid changes in seq order to the stored counters, floored at every decrement.

    One row per post with at least one valid change. The existence check
    against ``posts`` runs on the per-post summaries, after the changes are
    aggregated, so it joins one row per post instead of one per change.
    """
    summ = change_summaries(_well_formed(changes), seq_range)
    per_post = summ.groupBy("post_id").agg(
        *[
            F.max(F.when(F.col("kind") == k, F.struct(F.col("s"), F.col("m")))).alias(f"_{k}")
            for k in KINDS
        ]
    )
    stored = posts.where(F.col("post_id").isNotNull()).select("post_id", "like_count", "comment_count")
    joined = per_post.join(stored, "post_id", "inner")
    out = joined
    for k in KINDS:
        counter = COUNTER_OF_KIND[k]
        out = out.withColumn(
            counter,
            F.when(F.col(f"_{k}").isNull(), F.col(counter)).otherwise(
                floored(F.col(counter), F.col(f"_{k}.s"), F.col(f"_{k}.m"))
            ),
        )
    return out.select("post_id", F.col("like_count").cast("bigint"), F.col("comment_count").cast("bigint"))


def feed_copies(feed: DataFrame, feed_name: str) -> DataFrame:
    """(feed, seq, n_copies): how often each seq arrived."""
    return feed.groupBy("seq").agg(F.count(F.lit(1)).alias("n_copies")).select(
        F.lit(feed_name).alias("feed"), "seq", "n_copies"
    )


# --- recounting ---------------------------------------------------------------

def counter_reconcile(posts: DataFrame, likes: DataFrame, comments: DataFrame) -> DataFrame:
    """Recounted counters per post and drift = stored - recount (NULL stored gives NULL drift)."""
    nl = _counts_by_post(likes, "_nl")
    nc = _counts_by_post(comments, "_nc")
    return (
        posts.select("post_id", F.col("like_count").alias("_sl"), F.col("comment_count").alias("_sc"))
        .join(nl, "post_id", "left")
        .join(nc, "post_id", "left")
        .select(
            "post_id",
            F.coalesce("_nl", F.lit(0)).cast("bigint").alias("like_count"),
            F.coalesce("_nc", F.lit(0)).cast("bigint").alias("comment_count"),
            (F.col("_sl") - F.coalesce("_nl", F.lit(0))).cast("bigint").alias("like_drift"),
            (F.col("_sc") - F.coalesce("_nc", F.lit(0))).cast("bigint").alias("comment_drift"),
        )
    )


COUNTER_RECONCILE_SQL = """
SELECT p.post_id,
       CAST(coalesce(l.n, 0) AS BIGINT) AS like_count,
       CAST(coalesce(c.n, 0) AS BIGINT) AS comment_count,
       CAST(p.like_count - coalesce(l.n, 0) AS BIGINT) AS like_drift,
       CAST(p.comment_count - coalesce(c.n, 0) AS BIGINT) AS comment_drift
FROM posts p
LEFT JOIN (SELECT post_id, count(*) AS n FROM likes GROUP BY post_id) l ON l.post_id = p.post_id
LEFT JOIN (SELECT post_id, count(*) AS n FROM comments GROUP BY post_id) c ON c.post_id = p.post_id
"""


def counter_repair(posts: DataFrame, likes: DataFrame, comments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Posts with recounted counters, and the changes: one row per post whose counters differed."""
    rec = counter_reconcile(posts, likes, comments)
    joined = posts.join(
        rec.select("post_id", F.col("like_count").alias("_nl"), F.col("comment_count").alias("_nc")), "post_id", "left"
    )
    repaired = joined.select(
        "post_id",
        "user_id",
        "content",
        F.coalesce("_nl", "like_count").alias("like_count"),
        F.coalesce("_nc", "comment_count").alias("comment_count"),
        "created_at",
    )
    differs = (~F.col("like_count").eqNullSafe(F.col("_nl"))) | (~F.col("comment_count").eqNullSafe(F.col("_nc")))
    changes = joined.where(F.col("post_id").isNotNull() & differs).select(
        "post_id",
        F.col("like_count").alias("old_like_count"),
        F.col("_nl").alias("new_like_count"),
        F.col("comment_count").alias("old_comment_count"),
        F.col("_nc").alias("new_comment_count"),
    )
    return repaired, changes
