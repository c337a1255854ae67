"""Running feeds as Structured Streaming queries with exactly-once table sinks.

A feed is a folder of Parquet files (or one file) read with its declared
schema. A micro-batch takes all files that have arrived since the last one, or
``max_files`` at most: each micro-batch reads the stored tables anew, so a backlog
of many files taken in small steps costs their size once per step. Jobs either use built-in
stateful operators (deduplication, aggregation, ``applyInPandasWithState``)
or a ``foreachBatch`` step that judges each micro-batch against the tables
the previous micro-batches left.

Sink tables written from ``foreachBatch`` are versioned by batch id: each
micro-batch overwrites only its own ``batch=<id>`` folder. Spark records a
micro-batch's offsets before running it and re-runs the same batch id with
the same rows after a failure, so overwriting the batch's folder makes every
write idempotent, and a restart from the checkpoint never counts a row twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from agora.sources import schemas
from agora.sources.tables import path_exists

BATCH = "batch"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def read_feed_stream(spark: SparkSession, path: str, table: str, max_files: int | None = None) -> DataFrame:
    """A streaming DataFrame over a feed folder (or single file) with the table's declared schema."""
    source = f"{path}*" if _is_file(spark, path) else path
    return feed_reader(spark, max_files).schema(schemas.SCHEMAS[table]).parquet(source)


def feed_reader(spark: SparkSession, max_files: int | None) -> DataStreamReader:
    """A reader whose micro-batches take all files available, or at most ``max_files``."""
    return spark.readStream if max_files is None else spark.readStream.option("maxFilesPerTrigger", max_files)


def run_available(
    stream: DataFrame,
    checkpoint: str,
    process: Callable[[DataFrame, int], None] | None = None,
    sink: str | None = None,
    output_mode: str = "append",
) -> None:
    """Run a streaming query over all input available now, then stop.

    With ``process`` each micro-batch goes through ``foreachBatch``;
    otherwise rows are appended to the Parquet folder ``sink`` (Spark's
    file sink commits each batch exactly once through its own log).
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if process is not None:
        writer = writer.foreachBatch(process)
    else:
        writer = writer.format("parquet").option("path", sink)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def write_batch(df: DataFrame, sink: str, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows of ``table``, replacing that batch's earlier attempt."""
    df.write.mode("overwrite").parquet(os.path.join(sink, table, f"{BATCH}={batch_id:010d}"))


def read_batches(
    spark: SparkSession, sink: str, table: str, schema: T.StructType, before: int | None = None, since: int = 0
) -> DataFrame:
    """Rows of ``table`` written by the micro-batches from ``since`` on and before ``before`` (all if None)."""
    path = os.path.join(sink, table)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])).parquet(path)
    if before is not None:
        df = df.where(F.col(BATCH) < before)
    if since:
        df = df.where(F.col(BATCH) >= since)
    return df.drop(BATCH)


def latest_per_key(spark: SparkSession, sink: str, table: str, schema: T.StructType, *key: str) -> DataFrame:
    """For update-style sinks: the row of each key from the latest micro-batch that wrote it."""
    path = os.path.join(sink, table)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])).parquet(path)
    newest = df.groupBy(*key).agg(F.max(BATCH).alias(BATCH))
    return df.join(newest, [*key, BATCH]).drop(BATCH)
