"""Changes between dataset versions, and what publishing finds in the post log."""

from __future__ import annotations

from datetime import datetime, timezone

from agora.operators import versions
from agora.operators.validation import check_delete_restrict
from agora.session import scratch_path
from agora.sources.store import publish_dataset
from agora.sources.tables import empty_table, load_dataset

NOW = datetime(2025, 1, 1, tzinfo=timezone.utc)
COLUMNS = "id bigint, a string, b string, n int"


def test_changes_name_rows_and_columns(spark):
    before = [(i, f"a{i}", None, i) for i in range(3000)]
    after = [row for row in before if row[0] not in (5, 1500)] + [(3000, "new", None, 1)]
    after[7], after[2000] = (*after[7][:1], None, after[7][1], after[7][3]), (*after[2000][:3], None)
    old, new = (spark.createDataFrame(rows, COLUMNS).repartition(4) for rows in (before, after))
    changes = versions.table_changes(old, new, "id")
    found = {r["row_id"]: (r["change"], r["changed_columns"], r["new"] and tuple(r["new"])) for r in changes.collect()}
    assert found == {
        5: ("REMOVED", None, None),
        1500: ("REMOVED", None, None),
        3000: ("ADDED", None, after[-1]),
        after[7][0]: ("CHANGED", "a,b", after[7]),  # a value that only moved to another column
        after[2000][0]: ("CHANGED", "n", after[2000]),
    }


def test_earlier_texts_are_exchanged_as_digests(spark):
    old, new = (spark.createDataFrame([(1, text, None, 1)], COLUMNS) for text in ("Text", "text"))
    changes = versions.table_changes(old, new, "id")
    assert [r["changed_columns"] for r in changes.collect()] == ["a"]
    plan = changes._jdf.queryExecution().optimizedPlan().toString()
    assert "md5(cast(a#" in next(row for row in plan.splitlines() if " AS old#" in row)
    caught_up = versions.catch_up(old, changes, "id")
    assert caught_up.exceptAll(new).isEmpty() and new.exceptAll(caught_up).isEmpty()
    assert versions.table_changes(new, new, "id").isEmpty()


def test_only_ranges_that_differ_are_compared(spark):
    old = spark.range(10_000).selectExpr("id", "id % 7 AS a")
    digests = versions._digests(old, "id").collect()
    moved = versions._digests(old.selectExpr("id", "CASE WHEN id = 5000 THEN 99 ELSE a END AS a"), "id").collect()
    assert len(digests) == 10 and len({*digests} - {*moved}) == 1


def test_written_changes_bring_every_table_up_to_date(spark, sf0001):
    folder = scratch_path(spark, "versions-test")
    given = load_dataset(spark, sf0001)
    log = spark.createDataFrame([(1, 3, "gone", NOW)], empty_table(spark, "post_logs").schema)
    later = given.with_tables(posts=given.posts.where("post_id <> 3"), post_logs=log, likes=given.likes.where("post_id <> 3"))
    publish_dataset(given, f"{folder}/1")
    publish_dataset(later, f"{folder}/2")
    changes = versions.write_version_changes(spark, f"{folder}/1", f"{folder}/2", f"{folder}/changes")
    counted = {(r["table_name"], r["change"]): r["count"] for r in changes.groupBy("table_name", "change").count().collect()}
    assert counted == {("posts", "REMOVED"): 1, ("post_logs", "ADDED"): 1, ("likes", "REMOVED"): given.likes.where("post_id = 3").count()}
    likes = versions.catch_up(given.likes, versions.read_changes(spark, f"{folder}/changes", "likes"), "like_id")
    assert likes.exceptAll(later.likes).isEmpty() and later.likes.exceptAll(likes).isEmpty()


def test_publishing_audits_the_post_log(spark, sf0001):
    rows = [(1, 3, None, NOW), (2, 4, "x" * 70_000, NOW), (2, 5, "fine", NOW)]
    log = spark.createDataFrame(rows, empty_table(spark, "post_logs").schema)
    report = publish_dataset(load_dataset(spark, sf0001).with_tables(post_logs=log), scratch_path(spark, "log-audit"))
    assert {r["table_name"]: (r["n_rows"], r["n_findings"]) for r in report.collect()}["post_logs"] == (3, 3)


def test_rows_of_unknown_users_block_no_delete(spark):
    users = spark.createDataFrame([(1,), (2,)], "user_id bigint")
    posts = spark.createDataFrame([(10, 1), (11, 1), (12, 9)], "post_id bigint, user_id bigint")
    listed = spark.createDataFrame([(1,), (1,), (2,), (9,), (None,)], "user_id bigint")
    found = check_delete_restrict({"users": users, "posts": posts}, listed).collect()
    assert [tuple(r) for r in found] == [(1, "posts", "user_id", 2)]


def test_ranges_that_are_equal_are_left_out_before_rows_are_exchanged(spark):
    old = spark.range(10_000).selectExpr("id", "id % 7 AS a")
    changes = versions.table_changes(old, old.selectExpr("id", "CASE WHEN id = 5000 THEN 99 ELSE a END AS a"), "id")
    assert [tuple(r)[:3] for r in changes.collect()] == [(5000, "CHANGED", "a")]
    plan = changes._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "BroadcastHashJoin [id_range" in plan and "hashpartitioning(id_range" not in plan
