"""Sessions: stretches of a user's activity without a long break."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A break of this many seconds ends a session.
BREAK = 12 * 3600


def activity_stretches(actions: DataFrame, kinds: Sequence[str], pause: int = BREAK) -> DataFrame:
    """``actions`` (user_id, at, kind) as stretches (user_id, started_at, ended_at, n_<kind>...), ready to be merged.

    Whatever falls in one slot shorter than a break belongs together. Counting by slot comes
    first, so that a user with very many actions is a few rows per day before any
    exchange.
    """
    slot = F.floor(F.unix_seconds("at") / (pause / 2))
    counts = [F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in kinds]
    known = actions.where("user_id IS NOT NULL AND at IS NOT NULL")
    return known.groupBy("user_id", slot.alias("slot")).agg(F.min("at").alias("started_at"), F.max("at").alias("ended_at"), *counts).drop("slot")


def merge_sessions(stretches: DataFrame, pause: int = BREAK) -> DataFrame:
    """Sessions from stretches (user_id, started_at, ended_at, counts...) that may touch or overlap, in any order.

    Sessions are stretches themselves: merging those of several times or sources gives the
    same as one pass over all actions.
    """
    counts = stretches.columns[3:]
    micros = F.unix_micros("ended_at")
    before = Window.partitionBy("user_id").orderBy("started_at", "ended_at").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("user_id").orderBy("started_at", "ended_at").rowsBetween(Window.unboundedPreceding, 0)
    gap = F.unix_micros("started_at") - F.max(micros).over(before)
    opened = stretches.withColumn("opens", F.coalesce((gap >= pause * 1_000_000).cast("int"), F.lit(1)))
    numbered = opened.withColumn("session", F.sum("opens").over(so_far))
    return (
        numbered.groupBy("user_id", "session")
        .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), *[F.sum(c).alias(c) for c in counts])
        .drop("session")
    )
