"""What a user sees of their friends: the home feed, and people they may know."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.session import checkpoint_root

#: People with more friends than this are popular: their friends meet as groups, not in pairs.
MANY_FRIENDS = 200


def friendships(users: DataFrame, friends: DataFrame) -> DataFrame:
    """(user_id, friend_id) both ways for every accepted friendship between two stored users, once each."""
    accepted = friends.where(F.lower(F.trim("status")) == "accepted").where("user_id <> friend_id")
    edges = accepted.select("user_id", "friend_id").union(accepted.select("friend_id", "user_id")).distinct()
    known = users.select("user_id")
    return edges.join(known, "user_id", "left_semi").join(known.withColumnRenamed("user_id", "friend_id"), "friend_id", "left_semi")


def home_feed(users: DataFrame, posts: DataFrame, friends: DataFrame, k: int = 20) -> DataFrame:
    """Per user, the ``k`` newest posts of their friends, rank 1 first; posts without a time come last.

    No feed can show more than ``k`` posts of one author, so each author's posts are cut
    to the ``k`` newest before they meet the friendships.
    """
    newest = [F.col("created_at").desc_nulls_last(), F.col("post_id").desc()]

    def first_k(rows: DataFrame, key: str) -> DataFrame:
        return rows.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*newest))).where(F.col("rank") <= k)

    recent = first_k(posts.select("post_id", F.col("user_id").alias("author_id"), "created_at"), "author_id").drop("rank")
    links = friendships(users, friends).withColumnRenamed("friend_id", "author_id")
    return first_k(links.join(recent, "author_id"), "user_id").select("user_id", "rank", "post_id", "author_id", "created_at")


def friend_suggestions(users: DataFrame, friends: DataFrame, k: int = 10) -> DataFrame:
    """Per user, the ``k`` people with whom they share the most friends and have no edge of any status."""
    checkpoint_root(users.sparkSession)
    links = friendships(users, friends).select("user_id", "friend_id").checkpoint()
    linked = friends.select("user_id", F.col("friend_id").alias("suggested_id")).union(friends.select("friend_id", "user_id"))
    candidates = _candidates(links, linked, k).join(linked, ["user_id", "suggested_id"], "left_anti")
    common = candidates.groupBy("user_id", "suggested_id").agg(F.max("n_common").alias("n_common"))
    best = Window.partitionBy("user_id").orderBy(F.col("n_common").desc(), "suggested_id")
    ranked = common.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("user_id", "rank", "suggested_id", "n_common")


def _candidates(links: DataFrame, linked: DataFrame, k: int) -> DataFrame:
    """(user_id, suggested_id, n_common) with at least the ``k`` best unlinked people of every user.

    The friends of a person with few friends are paired, and such pairs have all their
    common friends counted. Those of a popular person would be far too many pairs, but most
    of them share nobody else. So users with the same popular friends form a circle, which
    has one list of people with whom its members share the most of these. A member looks
    no further down that list than people linked to them can fill it. People who share
    other friends too are listed with fewer than they have, and once more among the pairs.
    """
    popular = links.groupBy("friend_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > MANY_FRIENDS).select("friend_id")
    of_popular = links.join(popular, "friend_id", "left_semi")
    circles = of_popular.groupBy("user_id").agg(F.sort_array(F.collect_list("friend_id")).alias("popular")).checkpoint()

    few = links.join(popular, "friend_id", "left_anti")
    pairs = few.select("friend_id", F.col("user_id").alias("low")).join(few.select("friend_id", F.col("user_id").alias("high")), "friend_id")
    pairs = pairs.where("low < high").groupBy("low", "high").agg(F.count(F.lit(1)).alias("n_few"))
    for side in ("low", "high"):
        pairs = pairs.join(circles.select(F.col("user_id").alias(side), F.col("popular").alias(f"{side}_popular")), side, "left")
    n_popular = F.coalesce(F.array_size(F.array_intersect("low_popular", "high_popular")), F.lit(0))
    both_ways = F.explode(F.array(F.struct(F.col("low").alias("a"), F.col("high").alias("b")), F.struct(F.col("high").alias("a"), F.col("low").alias("b"))))
    paired = pairs.select(both_ways.alias("pair"), (F.col("n_few") + n_popular).alias("n_common")).select("pair.a", "pair.b", "n_common")

    depth = linked.groupBy("user_id").agg((F.count(F.lit(1)) + k + 1).alias("depth"))
    named = circles.groupBy("popular").agg(F.min("user_id").alias("circle"))
    members = circles.join(named, "popular").join(depth, "user_id").select("circle", "user_id", "depth").checkpoint()
    seats = named.select("circle", F.explode("popular").alias("friend_id"))
    near = seats.join(seats.withColumnRenamed("circle", "other"), "friend_id").groupBy("circle", "other").agg(F.count(F.lit(1)).alias("n_common"))
    near = near.join(members.groupBy("circle").agg(F.max("depth").alias("deepest")), "circle")
    in_circle = F.row_number().over(Window.partitionBy("circle").orderBy("user_id"))
    placed = members.select(F.col("circle").alias("other"), F.col("user_id").alias("suggested_id"), in_circle.alias("place"))
    in_list = F.row_number().over(Window.partitionBy("circle").orderBy(F.col("n_common").desc(), "suggested_id"))
    lists = near.join(placed, "other").where("place <= deepest").withColumn("place", in_list).where("place <= deepest")
    listed = members.join(lists.select("circle", "suggested_id", "n_common", "place"), "circle").where("place <= depth AND user_id <> suggested_id")
    return paired.toDF("user_id", "suggested_id", "n_common").union(listed.select("user_id", "suggested_id", "n_common"))
