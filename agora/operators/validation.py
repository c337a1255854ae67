"""Integrity checks over the stored tables.

Parquet keeps no key, length or NOT NULL constraint, so these jobs find
the rows that break the declared ones. Each check is one scan per table and,
where it compares tables, one equi-join; findings are rows, never exceptions,
and clean data gives no rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.text import identity_key
from agora.operators import counters
from agora.sources.schemas import BYTES, FOREIGN_KEYS, LENGTH_LIMITS, PRIMARY_KEYS, REQUIRED_COLUMNS
from agora.sources.tables import Dataset

CHECKED_TABLES = ("users", "posts", "comments", "likes", "friends")


#: Rows that one task of the audit of a published dataset sorts or groups at a time.
ROWS_PER_TASK = 500_000


def _dealt(df: DataFrame, n_rows: int | None, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` in parts of limited size if its number of rows is known."""
    return df if n_rows is None else df.repartition(math.ceil(max(n_rows, 1) / ROWS_PER_TASK), *keys)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _present(tables: dict, names=CHECKED_TABLES) -> list[str]:
    return [n for n in names if n in tables and tables[n] is not None]


def check_not_null(tables: dict) -> DataFrame:
    """(table_name, column_name, row_id) for each NULL in a required column."""
    parts = []
    for name in _present(tables, REQUIRED_COLUMNS):
        df = tables[name]
        key = PRIMARY_KEYS[name]
        cols = REQUIRED_COLUMNS[name]
        flags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
        parts.append(
            df.where(F.exists(flags, lambda x: x.isNotNull()))
            .select(F.col(key).alias("row_id"), F.explode(flags).alias("column_name"))
            .where(F.col("column_name").isNotNull())
            .select(F.lit(name).alias("table_name"), "column_name", F.col("row_id").cast("bigint"))
        )
    return _union_all(parts)


def check_lengths(tables: dict) -> DataFrame:
    """(table_name, column_name, row_id, actual, allowed) for strings over their declared size; each table is read once."""
    parts = []
    for name in _present(tables, dict.fromkeys(table for table, _ in LENGTH_LIMITS)):
        too_long = []
        for (table, col), (limit, unit) in LENGTH_LIMITS.items():
            if table == name:
                actual = (F.octet_length(col) if unit == BYTES else F.length(col)).cast("bigint")
                found = F.struct(F.lit(col).alias("column_name"), actual.alias("actual"), F.lit(limit).cast("bigint").alias("allowed"))
                too_long.append(F.when(actual > limit, found))
        parts.append(
            tables[name]
            .where(F.coalesce(*too_long).isNotNull())
            .select(F.col(PRIMARY_KEYS[name]).cast("bigint").alias("row_id"), F.explode(F.array_compact(F.array(*too_long))).alias("found"))
            .select(F.lit(name).alias("table_name"), "found.column_name", "row_id", "found.actual", "found.allowed")
        )
    return _union_all(parts)


def _repeats(df: DataFrame, key_cols, row_id: str, table: str, key_name: str, n_rows: int | None) -> DataFrame:
    cond = F.lit(True)
    for c in key_cols:
        cond = cond & F.col(c).isNotNull()
    return (
        _dealt(df.where(cond).select(*{*key_cols, row_id}), n_rows, *key_cols)
        .groupBy(*key_cols)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min(row_id).alias("first_row_id"))
        .where(F.col("n_rows") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(key_name).alias("key_name"),
            F.col("first_row_id").cast("bigint"),
            F.col("n_rows").cast("bigint"),
        )
    )


def check_unique_keys(tables: dict, n_rows: dict | None = None) -> DataFrame:
    """(table_name, key_name, first_row_id, n_rows) per key value held by two or more rows.

    Usernames and emails compare case- and accent-insensitively (spaces
    count); the like pair is (user_id, post_id). Each key is one grouped
    aggregation with partial aggregation, so a hot value costs one row per
    task before the shuffle. With the ``n_rows`` of each table, large ones are
    grouped in parts of limited size.
    """
    parts, known = [], n_rows or {}
    for name in _present(tables, PRIMARY_KEYS):
        key = PRIMARY_KEYS[name]
        parts.append(_repeats(tables[name], [key], key, name, key, known.get(name)))
    if "users" in _present(tables):
        u = tables["users"]
        for col in ("username", "email"):
            keyed = u.select("user_id", identity_key(col).alias("_k"))
            parts.append(_repeats(keyed, ["_k"], "user_id", "users", col, known.get("users")))
    if "likes" in _present(tables):
        parts.append(_repeats(tables["likes"], ["user_id", "post_id"], "like_id", "likes", "user_post", known.get("likes")))
    return _union_all(parts)


def check_foreign_keys(tables: dict, n_rows: dict | None = None) -> DataFrame:
    """(table_name, column_name, row_id, missing_id) for each non-NULL reference without a parent.

    With the ``n_rows`` of each table, large ones are compared in parts of limited size.
    """
    parts, known = [], n_rows or {}
    for child, col, parent, pcol in FOREIGN_KEYS:
        if child not in tables or parent not in tables:
            continue
        parents = tables[parent].where(F.col(pcol).isNotNull()).select(F.col(pcol).alias(col))
        references = tables[child].where(F.col(col).isNotNull()).select(*{PRIMARY_KEYS[child], col})
        parts.append(
            _dealt(references, known.get(child), col)
            .join(parents, col, "left_anti")
            .select(
                F.lit(child).alias("table_name"),
                F.lit(col).alias("column_name"),
                F.col(PRIMARY_KEYS[child]).cast("bigint").alias("row_id"),
                F.col(col).cast("bigint").alias("missing_id"),
            )
        )
    return _union_all(parts)


def check_friend_pairs(friends: DataFrame) -> DataFrame:
    """(friendship_id, problem, first_id) for stored edges the friend guard would have refused.

    Edges count in ascending friendship_id. A self edge is SELF_REQUEST. A
    non-self edge repeats the pair's earlier edges: DUPLICATE_REQUEST when
    one of them has its direction, else REVERSE_REQUEST. The first edge of
    each unordered pair is never reported; first_id names it. The earliest
    edge per pair and direction is one grouped aggregation, joined back.
    """
    edges = friends.where(
        F.col("friendship_id").isNotNull() & F.col("user_id").isNotNull() & F.col("friend_id").isNotNull()
    ).select("friendship_id", "user_id", "friend_id")
    selfs = edges.where(F.col("user_id") == F.col("friend_id")).select(
        "friendship_id", F.lit("SELF_REQUEST").alias("problem"), F.lit(None).cast("bigint").alias("first_id")
    )
    pairs = (
        edges.where(F.col("user_id") != F.col("friend_id"))
        .withColumn("_lo", F.least("user_id", "friend_id"))
        .withColumn("_hi", F.greatest("user_id", "friend_id"))
        .withColumn("_up", F.col("user_id") == F.col("_lo"))
    )
    firsts = pairs.groupBy("_lo", "_hi").agg(
        F.min(F.when(F.col("_up"), F.col("friendship_id"))).alias("_first_up"),
        F.min(F.when(~F.col("_up"), F.col("friendship_id"))).alias("_first_down"),
    )
    j = pairs.join(firsts, ["_lo", "_hi"])
    same_first = F.when(F.col("_up"), F.col("_first_up")).otherwise(F.col("_first_down"))
    other_first = F.when(F.col("_up"), F.col("_first_down")).otherwise(F.col("_first_up"))
    problem = F.when(same_first < F.col("friendship_id"), F.lit("DUPLICATE_REQUEST")).when(
        F.coalesce(other_first < F.col("friendship_id"), F.lit(False)), F.lit("REVERSE_REQUEST")
    )
    dup = j.select(
        "friendship_id",
        problem.alias("problem"),
        F.least("_first_up", "_first_down").cast("bigint").alias("first_id"),
    ).where(F.col("problem").isNotNull())
    return selfs.unionByName(dup)


def check_delete_restrict(tables: dict, user_ids: DataFrame) -> DataFrame:
    """(id, child_table, child_column, n_rows) of rows that block a plain delete of each listed user.

    Ids that ``users`` does not hold have nothing to delete, even if orphaned rows name them.
    The five referencing columns are projected to (table, column, user) and
    unioned, semi-joined to the id list and counted in one aggregation.
    """
    ids = user_ids.select("user_id").distinct().join(tables["users"], "user_id", "left_semi")
    refs = [(c, col) for c, col, parent, _ in FOREIGN_KEYS if parent == "users" and c in tables]
    parts = [
        tables[c].select(F.lit(c).alias("child_table"), F.lit(col).alias("child_column"), F.col(col).alias("user_id"))
        for c, col in refs
    ]
    return (
        _union_all(parts)
        .join(ids, "user_id", "left_semi")
        .groupBy("user_id", "child_table", "child_column")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
        .select(F.col("user_id").cast("bigint").alias("id"), "child_table", "child_column", "n_rows")
    )


def audit_findings(ds_tables: dict) -> DataFrame:
    """Every finding of every check as (table_name, check, row_id), for counting and quarantine."""
    parts = [
        check_not_null(ds_tables).select("table_name", F.lit("null").alias("check"), "row_id"),
        check_lengths(ds_tables).select("table_name", F.lit("length").alias("check"), "row_id"),
        check_unique_keys(ds_tables).select("table_name", F.lit("unique").alias("check"), F.col("first_row_id").alias("row_id")),
        check_foreign_keys(ds_tables).select("table_name", F.lit("orphan").alias("check"), "row_id"),
    ]
    if "friends" in ds_tables:
        parts.append(
            check_friend_pairs(ds_tables["friends"]).select(
                F.lit("friends").alias("table_name"), F.lit("friend_guard").alias("check"), F.col("friendship_id").alias("row_id")
            )
        )
    if all(t in ds_tables for t in ("posts", "likes", "comments")):
        rec = counters.counter_reconcile(ds_tables["posts"], ds_tables["likes"], ds_tables["comments"])
        drift = (
            F.col("like_drift").isNull()
            | F.col("comment_drift").isNull()
            | (F.col("like_drift") != 0)
            | (F.col("comment_drift") != 0)
        )
        parts.append(rec.where(drift).select(F.lit("posts").alias("table_name"), F.lit("drift").alias("check"), F.col("post_id").alias("row_id")))
    return _union_all(parts)


def dataset_audit(ds: Dataset | dict, quarantine_path: str | None = None) -> DataFrame:
    """(table_name, check, n_findings) per table and check with findings.

    With ``quarantine_path`` the flagged row ids are also written there,
    partitioned by table and check, before the counts are taken from them.
    """
    tables = ds.tables() if isinstance(ds, Dataset) else ds
    tables = {k: v for k, v in tables.items() if k in CHECKED_TABLES}
    findings = audit_findings(tables)
    if quarantine_path:
        findings.write.mode("errorifexists").partitionBy("table_name", "check").parquet(quarantine_path)
        findings = findings.sparkSession.read.schema(findings.schema).parquet(quarantine_path)
    return findings.groupBy("table_name", "check").agg(F.count(F.lit(1)).cast("bigint").alias("n_findings"))


def publish_audit(tables: dict, n_rows: dict | None = None) -> DataFrame:
    """(table_name, n_findings) of the not-null, length, unique-key and foreign-key checks, post log included.

    ``tables`` are stored ones. Their rows are counted unless ``n_rows`` tells how many each has.
    """
    n_rows = n_rows or {name: table.count() for name, table in tables.items()}
    checks = [check_not_null(tables), check_lengths(tables), check_unique_keys(tables, n_rows), check_foreign_keys(tables, n_rows)]
    parts = [check.select("table_name") for check in checks]
    return _union_all(parts).groupBy("table_name").agg(F.count(F.lit(1)).cast("bigint").alias("n_findings"))
