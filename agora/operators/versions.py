"""What changed between two published versions of a dataset, and catching up from it.

Ids are given out in order, so new rows sit together at the end of a table and most of
its id ranges stay as they were. Both versions are therefore first reduced to one digest
per range of ids. Only ranges whose digests differ are compared row by row. These are
written down first: Spark then knows how few they are and leaves out all other rows where
it reads them, instead of exchanging both versions to find the rows to compare.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.session import scratch_path
from agora.sources import schemas
from agora.sources.tables import empty_table, load_dataset

#: Ids per digest.
RANGE = 1024
ADDED, REMOVED, CHANGED = "ADDED", "REMOVED", "CHANGED"


def _range(key: str) -> Column:
    return F.floor(F.col(key) / RANGE).alias("id_range")


def _digests(table: DataFrame, key: str) -> DataFrame:
    """Per id range, the number of rows and two sums of row hashes.

    A hash passes over NULLs, so that it must be told where they are. Sums of 40-bit
    parts cannot overflow within a range.
    """
    values = [F.col(c) for c in table.columns]
    nulls = F.concat(*[F.when(v.isNull(), "1").otherwise("0") for v in values])
    sums = [F.sum(F.shiftrightunsigned(F.xxhash64(F.lit(seed), nulls, *values), 24)) for seed in (1, 2)]
    return table.groupBy(_range(key)).agg(F.struct(F.count(F.lit(1)), *sums).alias("digest"))


def _differing_ranges(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """The id ranges in which the two versions differ, as a stored table."""
    old, new = _digests(before, key), _digests(after, key).withColumnRenamed("digest", "new_digest")
    differing = old.join(new, "id_range", "full").where(~F.col("digest").eqNullSafe(F.col("new_digest")))
    location = scratch_path(before.sparkSession, "differing-ranges")
    differing.select("id_range").write.parquet(location)
    return before.sparkSession.read.schema("id_range bigint").parquet(location)


def _comparable(table: DataFrame, row: str = "") -> list[Column]:
    """The columns of ``table``, texts as digests: equal only if the texts are, and short enough to exchange."""
    texts = {name for name, kind in table.dtypes if kind == "string"}
    return [(F.unhex(F.md5(F.col(row + c))) if c in texts else F.col(row + c)).alias(c) for c in table.columns]


def table_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """(row_id, change, changed_columns, new) for every row that differs; ``new`` is its later version as a struct.

    ``key`` must be unique and not NULL. ``changed_columns`` names the columns in order,
    joined by commas; NULL equals NULL and text is compared exactly.
    """
    columns = after.columns
    differing = _differing_ranges(before, after, key)

    def rows(table: DataFrame, name: str, values: list) -> DataFrame:
        packed = table.select(F.col(key).alias("row_id"), _range(key), F.struct(*values).alias(name))
        return packed.join(differing, "id_range", "left_semi").drop("id_range")

    both = rows(before, "old", _comparable(before)).join(rows(after, "new", columns), "row_id", "full")
    change = F.when(F.col("old").isNull(), ADDED).when(F.col("new").isNull(), REMOVED).otherwise(CHANGED)
    new_values = zip(columns, _comparable(after, "new."))
    names = F.concat_ws(",", *[F.when(~F.col(f"old.{c}").eqNullSafe(value), F.lit(c)) for c, value in new_values])
    found = both.select("row_id", change.alias("change"), names.alias("changed_columns"), "new").where("changed_columns <> ''")
    return found.withColumn("changed_columns", F.when(F.col("change") == CHANGED, F.col("changed_columns")))


def write_version_changes(spark: SparkSession, earlier: str, later: str, location: str) -> DataFrame:
    """Compare the datasets published at ``earlier`` and ``later``: (table_name, row_id, change, changed_columns).

    The changes go to one table per stored table under the new folder ``location``, with
    the new values of added and changed rows, for :func:`catch_up`.
    """
    before, after = load_dataset(spark, earlier), load_dataset(spark, later)
    for name in schemas.STORED_TABLES:
        changes = table_changes(before.table(name), after.table(name), schemas.PRIMARY_KEYS[name])
        changes.write.parquet(os.path.join(location, f"{name}.parquet"))
    listed = [
        read_changes(spark, location, name).select(F.lit(name).alias("table_name"), "row_id", "change", "changed_columns")
        for name in schemas.STORED_TABLES
    ]
    return reduce(DataFrame.union, listed)


def read_changes(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The changes of table ``name`` that :func:`write_version_changes` wrote to ``location``."""
    row = empty_table(spark, name).schema.simpleString()
    return spark.read.schema(f"row_id bigint, change string, changed_columns string, new {row}").parquet(
        os.path.join(location, f"{name}.parquet")
    )


def catch_up(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The later version of ``table`` from its earlier one and the changes between them."""
    kept = table.join(changes.select(F.col("row_id").alias(key)), key, "left_anti").select(*table.columns)
    return kept.unionByName(changes.where(F.col("change") != REMOVED).select("new.*"))
