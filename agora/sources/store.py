"""Writing datasets: all-or-nothing publishing and the catalog namespace.

Parquet tables cannot be changed in place, so every change produces a new
dataset version at a new location. :func:`publish_dataset` writes all tables
into a staging folder next to the target, audits what was written, and only
then renames the staging folder to the target in one file-system rename.
A failure at any step leaves no target folder, and the input tables are
never touched. This assumes one writer per target and readers that move to
a location only after publishing returns.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from agora.sources import schemas
from agora.sources.tables import LAST_IDS, Dataset, empty_table, path_exists, read_table, table_path


class PublishError(RuntimeError):
    """Publishing failed; nothing was published at the target location."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if not fs.rename(s, d):
        raise PublishError(f"could not move {src} to {dst}")


def _remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this module created in the current run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_tables(tables: dict[str, DataFrame], location: str, mode: str = "errorifexists") -> dict[str, int]:
    """Write each table as ``<location>/<name>.parquet``; returns rows written per table, counted as they are written."""
    counts = {}
    for name, df in tables.items():
        written = Observation()
        df.observe(written, F.count(F.lit(1)).alias("n_rows")).write.mode(mode).parquet(table_path(location, name))
        counts[name] = written.get["n_rows"]
    return counts


def read_written(spark: SparkSession, location: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, location, n) for n in names}


def publish_dataset(
    ds: Dataset | dict[str, DataFrame],
    location: str,
    audit=None,
    strict: bool = False,
) -> DataFrame:
    """Write all tables to ``location`` (which must not exist) and audit them there.

    ``audit`` maps the written tables to a frame of (table_name, n_findings);
    by default the not-null, length, unique-key and foreign-key checks run.
    The last issued ids of a :class:`Dataset` are stored along, so that later inserts
    never reuse the id of a row that is gone.
    Returns (table_name, n_rows, n_findings) per table. With ``strict`` any
    finding fails the publish. Either every table appears at ``location`` or
    none does.
    """
    tables = ds.tables() if isinstance(ds, Dataset) else dict(ds)
    if not tables:
        raise PublishError("nothing to publish")
    spark = next(iter(tables.values())).sparkSession
    if path_exists(spark, location):
        raise PublishError(f"{location} already exists; a dataset version is written once")
    staging = f"{location.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    try:
        counts = write_tables(tables, staging)
        if isinstance(ds, Dataset) and ds.last_ids:
            last_ids = spark.createDataFrame(list(ds.last_ids.items()), "table_name string, last_id bigint")
            last_ids.coalesce(1).write.parquet(table_path(staging, LAST_IDS))
        written = read_written(spark, staging, tables)
        if audit is None:
            from agora.operators.validation import publish_audit

            audit = partial(publish_audit, n_rows=counts)
        findings = {r["table_name"]: r["n_findings"] for r in audit(written).collect()}
        if strict and any(findings.values()):
            raise PublishError(f"audit found problems: {findings}")
        _rename(spark, staging, location)
    except BaseException:
        _remove_own(spark, staging)
        raise
    rows = [(name, int(counts[name]), int(findings.get(name, 0))) for name in tables]
    return spark.createDataFrame(rows, "table_name string, n_rows bigint, n_findings bigint")


def bootstrap_namespace(spark: SparkSession, database: str, tables: dict[str, DataFrame], location: str | None = None) -> DataFrame:
    """Create the namespace if missing, drop and recreate the six stored tables, load them.

    Tables are cast to their declared schemas column by column (ids and
    counters 64-bit, times UTC timestamps) and copied unchanged, dirty rows
    included; the post log starts empty unless given. Running it twice gives
    the same tables. Returns (table_name, n_rows) per written table.
    """
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")
    out = []
    for name in schemas.STORED_TABLES:
        schema = schemas.SCHEMAS[name]
        df = tables.get(name)
        if df is None:
            df = empty_table(spark, name)
        typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        typed.write.format("parquet").mode("overwrite").saveAsTable(f"`{database}`.`{name}`")
        out.append((name, spark.table(f"`{database}`.`{name}`").count()))
    return spark.createDataFrame(out, "table_name string, n_rows bigint")


def register_profile_view(spark: SparkSession, database: str) -> str:
    """Create ``view_user_info`` over the namespace's users, without the password; returns its full name.

    The view is stored as a query, so it always shows the users table as it is.
    """
    view = f"`{database}`.view_user_info"
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT user_id, username, email, created_at FROM `{database}`.users")
    return view
