"""Surrogate ids: increasing in the order key, no gaps, 64-bit, independent of partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from agora.functions.ids import assign_ids


@pytest.mark.parametrize("partitions,ranges", [(1, 1), (7, 5), (16, 8), (4, 3000)])
def test_ids_follow_the_order_key_for_any_layout(spark, partitions, ranges):
    # Sparse, shuffled order keys with a big last id, so sums pass 2^31.
    rows = spark.range(0, 3000).select((F.col("id") * 37 + 11).alias("seq")).orderBy(F.rand(7)).repartition(partitions)
    out = assign_ids(rows, "seq", 2**31 - 5, n_ranges=ranges)
    got = sorted((r["seq"], r["new_id"]) for r in out.collect())
    assert [n for _, n in got] == list(range(2**31 - 4, 2**31 - 4 + 3000))
    assert out.schema["new_id"].dataType.simpleString() == "bigint"


def test_ids_of_empty_input(spark):
    out = assign_ids(spark.range(0).withColumnRenamed("id", "seq"), "seq", 41)
    assert out.count() == 0
