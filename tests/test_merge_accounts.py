"""Accounts of one email become one: by hand, on whole tables, and without anything left to merge afterwards."""

from __future__ import annotations

from datetime import datetime

import pytest

from agora.operators import reference_sql
from agora.plans.merge_accounts import merge_accounts
from agora.session import scratch_path
from agora.sources import schemas
from agora.sources.tables import read_table
from tests.oracle import assert_same

NAMES = ("users", "posts", "comments", "likes", "friends")


def test_the_first_account_takes_over(spark):
    t = datetime(2024, 1, 1)
    rows = {
        "users": [(1, "ann", "h", "Ánn@x", t), (2, "bo", "h", "b@x", t), (3, "ann2", "h", "ann@X", t), (4, "c", "h", None, t), (5, "d", "h", None, t)],
        "posts": [(10, 3, "hers", 9, None, t), (11, 2, "his", 0, 0, t), (12, None, None, 0, 0, t)],
        "comments": [(20, 10, 3, "hi", t), (21, 11, 2, "hi", t)],
        "likes": [(30, 11, 3, t), (31, 11, 1, t), (32, 11, None, t), (33, 11, None, t), (34, 10, 2, t)],
        "friends": [(40, 3, 1, None, t), (41, 2, 3, "a", t), (42, 1, 2, "b", t), (43, 1, None, None, t), (44, 1, None, None, t), (45, 4, 4, None, t)],
    }
    location = scratch_path(spark, "test-merge")
    changed = merge_accounts({name: spark.createDataFrame(rows[name], schemas.SCHEMAS[name]) for name in NAMES}, location)
    assert {tuple(r) for r in changed.collect()} == {
        ("users", 3, "DROPPED"), ("posts", 10, "MOVED"), ("comments", 20, "MOVED"), ("likes", 30, "MOVED"), ("likes", 31, "DROPPED"),
        ("friends", 40, "DROPPED"), ("friends", 41, "MOVED"), ("friends", 42, "DROPPED"), ("friends", 45, "DROPPED"),
    }
    posts = {p.post_id: (p.user_id, p.like_count, p.comment_count) for p in read_table(spark, location, "posts").collect()}
    assert posts == {10: (1, 1, 1), 11: (2, 3, 1), 12: (None, 0, 0)}


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_whole_tables_match_sql_and_stay_merged(spark, request, where):
    root, location = request.getfixturevalue(where), scratch_path(spark, "test-merge")
    assert_same(merge_accounts({name: read_table(spark, root, name) for name in NAMES}, location), root, reference_sql("merge_accounts"))
    merged = {name: read_table(spark, location, name) for name in NAMES}
    assert merge_accounts(merged, scratch_path(spark, "test-merge")).isEmpty()
