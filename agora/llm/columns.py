"""Column expressions, intermediate tables and table access shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.session import checkpoint_root, scratch_path

#: White space other than the blank: tab, line feed, vertical tab, form feed, carriage return.
OTHER_WHITE_SPACE = "\t\n\x0b\x0c\r"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def words(text: Column) -> Column:
    """Array of white-space separated words, unchanged; NULL text has none.

    Splitting at one plain character skips the regular-expression engine.
    """
    blanks = F.coalesce(text, F.lit(""))
    for character in OTHER_WHITE_SPACE:
        blanks = F.replace(blanks, F.lit(character), F.lit(" "))
    return F.array_remove(F.split(blanks, " "), "")


def occurrences(text: Column, characters: str) -> Column:
    """How many of the text's characters are among ``characters``."""
    return sum((F.length(text) - F.length(F.replace(text, F.lit(c), F.lit(""))) for c in characters), F.lit(0))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, also when lambdas inside ``body`` use it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def whole_row(docs: DataFrame) -> Column:
    """All columns of ``docs`` as one struct, so that helper columns cannot clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")


def row_id(doc_id: Column, text: Column) -> Column:
    """``doc_id``, or for a NULL one a number above all usual ids that follows from the text."""
    return F.coalesce(doc_id.cast("bigint"), F.shiftrightunsigned(F.xxhash64(text), 2) + F.lit(2**62))


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


class Scratch:
    """Compressed tables that one run of an operator writes to the shared folder, for reading by column."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: dict[str, str] = {}

    def store(self, df: DataFrame, purpose: str) -> DataFrame:
        """``df``, written once.

        Asks the JVM to collect garbage afterwards: Spark deletes the files of finished
        shuffles only when their objects are collected, and the next step needs the disk.
        """
        self.paths[purpose] = path = scratch_path(self.spark, purpose)
        df.write.option("compression", "zstd").parquet(path)
        self.spark.sparkContext._jvm.System.gc()
        return self.spark.read.schema(df.schema).parquet(path)

    def delete(self, *purposes: str) -> None:
        """Delete tables of this run that only stored ones were made from."""
        for purpose in purposes:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.paths.pop(purpose))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as a compressed table in the shared folder."""
    return Scratch(df.sparkSession).store(df, purpose)
