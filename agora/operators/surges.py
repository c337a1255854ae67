"""Posts that suddenly gain far more likes than in the days before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Days that a day is compared with.
DAYS_BEFORE = 7
MIN_LIKES = 3
#: How many times the average of the days before.
FACTOR = 3


def like_surges(day_counts: DataFrame) -> DataFrame:
    """``day_counts`` (day, post_id, n_likes) with ``n_before``, the likes of the week before, and whether that is a ``surge``."""
    week = Window.partitionBy("post_id").orderBy(F.unix_date("day")).rangeBetween(-DAYS_BEFORE, -1)
    counted = day_counts.withColumn("n_before", F.coalesce(F.sum("n_likes").over(week), F.lit(0)))
    return counted.withColumn("surge", (F.col("n_likes") >= MIN_LIKES) & (DAYS_BEFORE * F.col("n_likes") >= FACTOR * F.col("n_before")))
