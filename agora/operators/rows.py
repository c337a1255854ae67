"""Row-level table changes: appending by column name and filling defaults."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.sources import schemas

# Defaults of omitted columns per table; timestamps default to the job's time.
COLUMN_DEFAULTS = {
    "posts": {"like_count": 0, "comment_count": 0},
    "friends": {"status": schemas.DEFAULT_FRIEND_STATUS},
}
TIMESTAMP_COLUMNS = {"users": "created_at", "posts": "created_at", "comments": "created_at",
                     "likes": "created_at", "friends": "created_at", "post_logs": "deleted_at"}


def append_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """``table`` plus ``rows``, columns matched by name; nothing merged or dropped."""
    return table.unionByName(rows.select(*table.columns))


def requests_as_friends(requests: DataFrame) -> DataFrame:
    """Friend requests shaped as friends rows: friendship_id = seq, other columns by name."""
    return requests.withColumnRenamed("seq", "friendship_id")


def apply_defaults(rows: DataFrame, table: str, now: datetime) -> DataFrame:
    """Add each omitted column of ``table`` with its default; columns present keep their values.

    Only absent columns are filled, so an explicit NULL stays NULL. Counters
    default to 0, friendship status to ``pending`` and timestamps to ``now``.
    """
    schema = schemas.SCHEMAS[table]
    out = rows
    defaults = dict(COLUMN_DEFAULTS.get(table, {}))
    ts_col = TIMESTAMP_COLUMNS.get(table)
    for field in schema.fields:
        if field.name in rows.columns:
            continue
        if field.name in defaults:
            out = out.withColumn(field.name, F.lit(defaults[field.name]).cast(field.dataType))
        elif field.name == ts_col:
            out = out.withColumn(field.name, F.lit(now).cast("timestamp"))
    return out



# Reference SQL (DuckDB): friend requests appended to friends, and new post ids.
APPEND_ROWS_SQL = """
SELECT friendship_id, user_id, friend_id, status, created_at FROM friends
UNION ALL
SELECT seq AS friendship_id, user_id, friend_id, status, created_at FROM friend_requests
"""

ASSIGN_IDS_SQL = """
SELECT seq, (SELECT max(post_id) FROM posts) + row_number() OVER (ORDER BY seq) AS new_id
FROM post_requests
"""
