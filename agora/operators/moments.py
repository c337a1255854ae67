"""What a post's counters were at given moments, from the rows behind them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Moments are counted within spans of this many seconds; whole earlier spans are added up.
SPAN = 6 * 3600


def counts_before(moments: DataFrame, events: dict[str, DataFrame], key: str, time: str, span: int = SPAN) -> DataFrame:
    """``moments`` with one more column per entry of ``events``: its rows with the same ``key`` and an earlier ``time``.

    All tables are merged in time order, so that one running count answers every moment
    without pairing moments with events. A key with very many rows is cut into spans of
    time, counted in parallel; what earlier spans hold is carried over from one row per
    span. Equal times are not earlier. Events without a key or time never count; moments
    without one count nothing.
    """
    names = list(events)

    def marked(rows: DataFrame, name: str | None, row: Column) -> DataFrame:
        flags = [F.lit(int(n == name)).alias(f"is_{n}") for n in names]
        placed = F.floor(F.unix_seconds(time) / span).alias("span")
        return rows.select(F.col(key).alias("key"), F.col(time).alias("time"), placed, *flags, row.alias("row"))

    row = F.struct(*moments.columns)
    blank = F.lit(None).cast(moments.select(row.alias("r")).schema["r"].dataType)
    listed = [marked(t.where(F.col(key).isNotNull() & F.col(time).isNotNull()), n, blank) for n, t in events.items()]
    merged = reduce(DataFrame.union, [marked(moments, None, row), *listed])

    totals = reduce(DataFrame.union, listed).groupBy("key", "span").agg(*[F.sum(f"is_{n}").alias(f"in_{n}") for n in names])
    spans = merged.select("key", "span").where("row IS NOT NULL").distinct().join(totals, ["key", "span"], "full")
    earlier = Window.partitionBy("key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select("key", "span", *[F.sum(f"in_{n}").over(earlier).alias(f"before_{n}") for n in names])

    # microseconds as a number, so that a range can end just before the row's own time
    within = Window.partitionBy("key", "span").orderBy(F.unix_micros("time")).rangeBetween(Window.unboundedPreceding, -1)
    counted = merged.select("key", "span", "row", *[F.sum(f"is_{n}").over(within).alias(f"within_{n}") for n in names])
    answers = counted.where("row IS NOT NULL").join(carried, ["key", "span"], "left")
    total = lambda n: F.coalesce(f"before_{n}", F.lit(0)) + F.coalesce(f"within_{n}", F.lit(0))
    return answers.select("row.*", *[total(n).cast("bigint").alias(n) for n in names])


def post_counters_at_comments(comments: DataFrame, likes: DataFrame) -> DataFrame:
    """(comment_id, post_id, n_likes, n_comments): what each comment's post had gathered just before it."""
    moments = comments.select("comment_id", "post_id", "created_at")
    counted = counts_before(moments, {"n_likes": likes, "n_comments": comments}, "post_id", "created_at")
    return counted.select("comment_id", "post_id", "n_likes", "n_comments")
