"""Text forms, audits and id continuity over dataset versions, on small hand-made tables."""

from __future__ import annotations

import unicodedata
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from agora import jobs
from agora.functions.text import fold, py_fold
from agora.operators.erasure import erase_users, table_summary
from agora.operators.ingest import ingest_posts, register_users
from agora.operators import validation
from agora.operators.validation import dataset_audit
from agora.plans.daily_ingest import run_daily_ingest
from agora.session import scratch_path
from agora.sources.schemas import SCHEMAS
from agora.sources.store import publish_dataset
from agora.sources.tables import Dataset, empty_table, load_dataset, table_path

NOW = datetime(2025, 2, 1, tzinfo=timezone.utc)
# made-up names that differ in composed and decomposed spelling
NAMES = ["がく", "한국어", "각하", "Đặng Thị", "Ёлка", "café"]


def small_dataset(spark) -> Dataset:
    users = [(i, f"user{i}", "x" * 60, f"u{i}@example.org", NOW) for i in (1, 2, 3)]
    posts = [(10, 1, "first post", 1, 0, NOW), (11, 3, "last post", 0, 0, NOW)]
    rows = {"users": users, "posts": posts, "likes": [(5, 10, 2, NOW)]}
    return Dataset(**{n: spark.createDataFrame(rows[n], SCHEMAS[n]) if n in rows else empty_table(spark, n) for n in SCHEMAS if n in Dataset.__dataclass_fields__})


@pytest.mark.parametrize("name", NAMES)
def test_both_spellings_of_a_text_fold_alike(spark, name):
    forms = [unicodedata.normalize(form, name) for form in ("NFC", "NFD")]
    folded = {r[0] for r in spark.createDataFrame([(f,) for f in forms], "name string").select(fold("name")).collect()}
    assert folded == {py_fold(forms[0])} == {py_fold(forms[1])}


def test_audit_of_clean_tables_finds_nothing(spark):
    assert dataset_audit(small_dataset(spark), scratch_path(spark, "quarantine")).collect() == []


def test_ids_of_erased_rows_are_never_reused(spark):
    erased = erase_users(small_dataset(spark), spark.createDataFrame([(3,), (99,)], "user_id bigint"), NOW)
    where = scratch_path(spark, "erased")
    publish_dataset(erased, where)
    loaded = load_dataset(spark, where)
    assert [r["post_id"] for r in loaded.post_logs.collect()] == [11]
    requests = spark.createDataFrame([(1, 1, "again", NOW)], "seq bigint, user_id bigint, content string, created_at timestamp")
    added = ingest_posts(loaded.users, loaded.posts, requests, loaded.last_ids["posts"])
    assert added.verdicts.first()["new_id"] == 12


def test_daily_run_keeps_the_log_and_the_audit(spark, sf0001):
    where, run = scratch_path(spark, "erased"), scratch_path(spark, "run")
    publish_dataset(erase_users(load_dataset(spark, sf0001), jobs._erase_ids(spark, sf0001), NOW), where)
    before = load_dataset(spark, where)
    assert run_daily_ingest(spark, sf0001, run, where).count() > 5
    after = load_dataset(spark, f"{run}/published")
    assert after.post_logs.exceptAll(before.post_logs).isEmpty() and before.post_logs.count() == after.post_logs.count() > 0
    assert after.posts.join(after.post_logs, "post_id", "left_semi").isEmpty()
    assert all(after.last_ids[name] >= last for name, last in before.last_ids.items())
    assert {r["table_name"] for r in spark.read.parquet(f"{run}/audit.parquet").collect()} >= {"users", "post_logs"}


def test_feeds_write_only_new_rows_and_counters_count_them(spark, sf0001):
    run = scratch_path(spark, "run")
    accepted = {r["feed"]: r["n_rows"] for r in run_daily_ingest(spark, sf0001, run).where("verdict = 'ACCEPTED'").collect()}
    before, after = load_dataset(spark, sf0001), load_dataset(spark, f"{run}/published")
    written = {name: spark.read.parquet(table_path(f"{run}/new", name)) for name in ("users", "posts", "comments", "likes", "friends")}
    feeds = ("signup_requests", "post_requests", "comment_requests", "like_requests", "friend_requests")
    assert [table.count() for table in written.values()] == [accepted[feed] for feed in feeds]
    for counter, name in (("like_count", "likes"), ("comment_count", "comments")):
        known = before.posts.unionByName(written["posts"]).where(F.col(counter).isNotNull())
        raised = known.agg(F.sum(counter)).first()[0] + written[name].join(known, "post_id", "left_semi").count()
        assert after.posts.agg(F.sum(counter)).first()[0] == raised


def test_published_tables_are_audited_in_parts_of_limited_size(spark, monkeypatch):
    monkeypatch.setattr(validation, "ROWS_PER_TASK", 2)
    tables = small_dataset(spark).tables()
    tables["users"] = tables["users"].union(tables["users"].limit(1))
    tables["likes"] = tables["likes"].withColumn("post_id", F.lit(99).cast("bigint"))
    keys = validation.check_unique_keys({"users": tables["users"]}, {"users": 4})
    assert "REPARTITION_BY_NUM" in keys._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in validation.publish_audit(tables).collect()} == {("users", 3), ("likes", 1)}


def test_rows_are_counted_while_they_are_written(spark, monkeypatch):
    monkeypatch.setattr(type(spark.range(0)), "count", lambda self: pytest.fail("stored rows are read again to count them"))
    ds = small_dataset(spark)
    users = ds.users.union(ds.users.limit(1))
    report = publish_dataset(ds.with_tables(users=users, posts=ds.posts.where("false")), scratch_path(spark, "counted-rows"))
    found = {r["table_name"]: (r["n_rows"], r["n_findings"]) for r in report.collect()}
    assert found["users"] == (len(users.collect()), 3) and found["posts"][0] == 0


def test_lengths_are_checked_in_one_scan_per_table(spark):
    ds, where = small_dataset(spark), scratch_path(spark, "long-texts")
    long = F.when(F.col("user_id") == 1, F.repeat(F.lit("đ"), 101))
    publish_dataset(ds.with_tables(users=ds.users.withColumns({"username": long, "email": long})), where)
    found = validation.check_lengths({"users": load_dataset(spark, where).users})
    assert {tuple(r) for r in found.collect()} == {("users", "username", 1, 101, 50), ("users", "email", 1, 101, 100)}
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_profile_view_shows_new_users_without_passwords(spark, sf0001):
    view = jobs.profile_view_current(spark, sf0001, "profile_view_test")
    stored = spark.read.parquet(table_path(sf0001, "users"))
    assert view.columns == ["user_id", "username", "email", "created_at"]
    assert view.count() > stored.count() and view.agg(F.countDistinct("user_id")).first()[0] == view.count()
    spark.sql("DROP DATABASE profile_view_test CASCADE")


def test_summary_stands_when_ids_add_up_to_more_than_64_bits(spark):
    ds = small_dataset(spark)
    large = ds.with_tables(users=ds.users.withColumn("user_id", F.col("user_id") + 2**62))
    found = {row["table_name"]: (row["n_rows"], row["id_sum"]) for row in table_summary(large).collect()}
    assert found["users"] == (3, None) and found["posts"] == (2, 21)


def test_users_with_very_large_ids_are_erased(spark):
    ds, where = small_dataset(spark), scratch_path(spark, "large-ids")
    publish_dataset(ds.with_tables(users=ds.users.withColumn("user_id", F.col("user_id") + 2**62)), where)
    spark.createDataFrame([(1, 2**62 + 3, NOW)], SCHEMAS["erase_requests"]).write.parquet(table_path(where, "erase_requests"))
    found = {row["table_name"]: (row["n_rows"], row["id_sum"]) for row in jobs.erase_users(spark, where).collect()}
    assert found["users"] == (2, None) and found["posts"] == (2, 21)
