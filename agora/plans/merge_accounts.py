"""Merging the accounts of people who signed up more than once with one email."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.text import identity_key
from agora.operators.counters import counter_repair
from agora.session import checkpoint_root
from agora.sources.schemas import PRIMARY_KEYS
from agora.sources.store import publish_dataset

#: Columns of each table that name a user.
USER_COLUMNS = {"posts": ["user_id"], "comments": ["user_id"], "likes": ["user_id"], "friends": ["user_id", "friend_id"]}


def merged_accounts(users: DataFrame) -> DataFrame:
    """(leaves, stays) for every user whose email a smaller ``user_id`` has, case and accents ignored; NULL equals none."""
    keyed = users.where("user_id IS NOT NULL AND email IS NOT NULL").select("user_id", identity_key("email").alias("email"))
    first = keyed.groupBy("email").agg(F.min("user_id").alias("stays"))
    return keyed.join(first, "email").where("user_id > stays").groupBy(F.col("user_id").alias("leaves")).agg(F.min("stays").alias("stays"))


def _renamed(rows: DataFrame, accounts: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` naming the users who stay, with ``moved`` where that changed one."""
    rows = rows.withColumn("moved", F.lit(False))
    for column in columns:
        rows = rows.join(accounts.withColumnRenamed("leaves", column), column, "left")
        rows = rows.withColumns({"moved": F.col("moved") | F.col("stays").isNotNull(), column: F.coalesce("stays", column)}).drop("stays")
    return rows


def _mark_repeats(rows: DataFrame, key: str, *pair: F.Column) -> DataFrame:
    """``dropped`` where another row of the same pair has a smaller ``key``; a pair with a NULL equals none."""
    paired = rows.withColumns({"a": pair[0], "b": pair[1]})
    first = paired.where("a IS NOT NULL AND b IS NOT NULL").groupBy("a", "b").agg(F.min(key).alias("first"))
    return paired.join(first, ["a", "b"], "left").withColumn("dropped", F.coalesce(F.col(key) > F.col("first"), F.lit(False))).drop("a", "b", "first")


def merge_accounts(tables: dict[str, DataFrame], location: str) -> DataFrame:
    """Merge users who share an email and write the five ``tables`` to ``location``, all or none.

    The smallest ``user_id`` stays and takes over what the others wrote, liked and linked.
    Likes that then repeat a user and post, friendships that repeat a pair of users in
    either direction, and those of a user with themselves are dropped, in the whole
    tables; the smallest id stays. Post counters are recounted. Returns (table_name,
    row_id, outcome) per row that was DROPPED, or MOVED to another user.
    """
    users = tables["users"]
    checkpoint_root(users.sparkSession)
    accounts = merged_accounts(users).checkpoint()
    marked = {name: _renamed(tables[name], accounts, columns) for name, columns in USER_COLUMNS.items()}
    marked["likes"] = _mark_repeats(marked["likes"], "like_id", F.col("user_id"), F.col("post_id"))
    alone = F.coalesce(F.col("user_id") == F.col("friend_id"), F.lit(False))
    # greatest and least skip NULLs, so that a missing user would look like a link to oneself
    both = F.col("user_id").isNotNull() & F.col("friend_id").isNotNull()
    ends = [F.when(both, pick("user_id", "friend_id")) for pick in (F.least, F.greatest)]
    marked["friends"] = _mark_repeats(marked["friends"], "friendship_id", *ends).withColumn("dropped", F.col("dropped") | alone)
    marked["users"] = users.join(accounts.select(F.col("leaves").alias("user_id"), F.lit(True).alias("dropped")), "user_id", "left")

    merged, outcomes = {}, []
    for name in tables:
        rows = marked[name]
        flags = [F.coalesce(F.col(flag), F.lit(False)) if flag in rows.columns else F.lit(False) for flag in ("dropped", "moved")]
        outcome = F.when(flags[0], "DROPPED").when(flags[1], "MOVED")
        rows = rows.select(*tables[name].columns, outcome.alias("outcome")).checkpoint()
        merged[name] = rows.where("outcome IS NULL OR outcome = 'MOVED'").drop("outcome")
        changed = rows.where("outcome IS NOT NULL")
        outcomes.append(changed.select(F.lit(name).alias("table_name"), F.col(PRIMARY_KEYS[name]).alias("row_id"), "outcome"))
    merged["posts"], _ = counter_repair(merged["posts"], merged["likes"], merged["comments"])
    publish_dataset(merged, location)
    return reduce(DataFrame.unionByName, outcomes)
