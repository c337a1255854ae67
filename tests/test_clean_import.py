"""Loading a dirty dump: chained refusals by hand, and whole tables that must come out clean."""

from __future__ import annotations

from datetime import datetime

from agora.operators.validation import dataset_audit
from agora.plans.clean_import import import_clean
from agora.session import scratch_path
from agora.sources import schemas
from agora.sources.tables import read_table

NAMES = ("users", "posts", "comments", "likes", "friends")


def test_refused_rows_take_their_references_along(spark):
    t = datetime(2024, 1, 1)
    rows = {
        "users": [(1, "ann", "h", "a@x", t), (2, "Ann", "h", "b@x", t), (3, "bo", None, "b@x", t), (4, "bo", "h", "b@x", None)],
        "posts": [(10, 1, "one", 7, None, t), (11, 2, "by a refused user", 0, 0, t), (12, 4, None, 0, 0, t)],
        "comments": [(20, 10, 4, "hi", t), (21, 11, 1, "on a refused post", t), (22, 10, 1, "hi", t)],
        "likes": [(30, 10, 2, t), (31, 10, 4, t), (32, 10, 4, t)],
        "friends": [(40, 1, 1, None, t), (41, 4, 1, "accepted", t), (42, 1, 4, "pending", t), (43, 1, 3, None, t)],
    }
    dump = {name: spark.createDataFrame(rows[name], schemas.SCHEMAS[name]) for name in NAMES}
    run = scratch_path(spark, "test-import")
    refused = {tuple(r) for r in import_clean(spark, dump, run).collect()}
    assert refused == {
        ("users", 2, "USERNAME_TAKEN"), ("users", 3, "NULL_VALUE"), ("posts", 11, "UNKNOWN_USER"), ("posts", 12, "NULL_VALUE"),
        ("comments", 21, "UNKNOWN_POST"), ("likes", 30, "UNKNOWN_USER"), ("likes", 32, "DUPLICATE_LIKE"),
        ("friends", 40, "SELF_REQUEST"), ("friends", 42, "REVERSE_REQUEST"), ("friends", 43, "UNKNOWN_USER"),
    }
    posts = read_table(spark, f"{run}/dataset", "posts").collect()
    assert [(p.post_id, p.content, p.like_count, p.comment_count) for p in posts] == [(10, "one", 1, 2)]
    kept = spark.read.parquet(f"{run}/refused/posts.parquet").where("post_id = 11").first()
    assert (kept.content, kept.reason) == ("by a refused user", "UNKNOWN_USER")


def test_whole_tables_come_out_clean(spark, sf001):
    dump = {name: read_table(spark, sf001, name) for name in NAMES}
    run = scratch_path(spark, "test-import")
    refused = {r["table_name"]: r["count"] for r in import_clean(spark, dump, run).groupBy("table_name").count().collect()}
    loaded = {name: read_table(spark, f"{run}/dataset", name) for name in NAMES}
    for name in NAMES:
        assert loaded[name].count() + refused.get(name, 0) == dump[name].count()
    assert dataset_audit(loaded).isEmpty()
