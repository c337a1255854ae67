"""Reading stored tables and feeds, and the in-memory dataset bundle."""

from __future__ import annotations

import os
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.sources import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet file or folder per table)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table or feed with its declared schema; nothing is inferred."""
    return spark.read.schema(schemas.SCHEMAS[name]).parquet(table_path(root, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty DataFrame with the declared schema of ``name``."""
    return spark.createDataFrame([], schemas.SCHEMAS[name])


@dataclass(frozen=True)
class Dataset:
    """The six stored tables as DataFrames. A change returns a new Dataset.

    ``last_ids`` holds the last surrogate id issued per table when it is known
    (for example after an erasure, where ``max(id)`` of the survivors could
    reissue an id that the post log still names). Missing entries are taken
    from the data.
    """

    users: DataFrame
    posts: DataFrame
    comments: DataFrame
    likes: DataFrame
    friends: DataFrame
    post_logs: DataFrame
    last_ids: dict = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in schemas.STORED_TABLES}

    def with_tables(self, **changes) -> Dataset:
        return replace(self, **changes)


#: Table of the last id issued per stored table, written beside the tables of a published dataset.
LAST_IDS = "last_ids"


def load_dataset(spark: SparkSession, root: str) -> Dataset:
    """Read the stored tables under ``root``, with the last issued ids if it has them; a missing post log is empty."""
    tables = {}
    for name in schemas.STORED_TABLES:
        if name == "post_logs" and not _exists(spark, table_path(root, name)):
            tables[name] = empty_table(spark, name)
        else:
            tables[name] = read_table(spark, root, name)
    last_ids = {}
    if _exists(spark, table_path(root, LAST_IDS)):
        last_ids = {r["table_name"]: r["last_id"] for r in spark.read.parquet(table_path(root, LAST_IDS)).collect()}
    return Dataset(**tables, last_ids=last_ids)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system Spark writes to."""
    return _exists(spark, path)


def id_list(erase_requests: DataFrame, column: str = "user_id") -> DataFrame:
    """Distinct non-NULL ids of a request table, as a one-column DataFrame."""
    return erase_requests.where(F.col(column).isNotNull()).select(column).distinct()
