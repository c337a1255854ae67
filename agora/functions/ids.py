"""Surrogate ids that do not depend on partitioning.

A global ``row_number()`` without ``partitionBy`` runs in one task, and
``monotonically_increasing_id`` alone changes with the partition layout. Instead
the rows are range-partitioned by the order key and checkpointed in order. A row's
id is then its place in its partition plus the rows in the partitions before, which
come from a table of one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.session import checkpoint_root

#: Bits of ``monotonically_increasing_id`` that number the rows of one partition.
PLACE_BITS = 33


def assign_ids(rows: DataFrame, order_col: str, last_id: int, id_col: str = "new_id", n_ranges: int | None = None) -> DataFrame:
    """Number ``rows`` as ``last_id + 1, + 2, ...`` in ascending ``order_col``.

    ``order_col`` must be unique and non-NULL among ``rows``. The result has
    no gaps or repeats and is the same for any partitioning of the input and
    any number of ranges (by default the session's shuffle partitions).
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    n = n_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(n, order_col).sortWithinPartitions(order_col).checkpoint(eager=True)
    placed = ordered.withColumn("_place", F.monotonically_increasing_id())
    partition = F.shiftright("_place", PLACE_BITS).alias("_range")
    counts = placed.groupBy(partition).agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(F.col("_range").alias("_offset_range"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_offset"))
    place = F.col("_place").bitwiseAND(F.lit(2**PLACE_BITS - 1))
    return (
        placed.join(F.broadcast(offsets), partition == F.col("_offset_range"))
        .withColumn(id_col, (F.lit(int(last_id or 0) + 1) + F.col("_offset") + place).cast("bigint"))
        .drop("_place", "_offset_range", "_offset")
    )


def last_issued_id(df: DataFrame, id_col: str, known: int | None = None) -> int:
    """The last id issued for a table: ``known`` if given, else the largest stored id (0 if empty)."""
    if known is not None:
        return int(known)
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0
