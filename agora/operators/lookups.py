"""Projections, selections and batched key lookups.

Lookups take a table of keys, never one key per call, and express them as
semi or outer equi-joins. An ``OR`` across two columns (edges a user sent or
received) is split into one equi-join per column: a join condition with
``OR`` cannot hash-partition and would plan as a nested loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.text import identity_key

USER_PROFILES_SQL = "SELECT user_id, username, email, created_at FROM users"

POST_ENGAGEMENT_SQL = "SELECT post_id, content, like_count, comment_count FROM posts"


def user_profiles(users: DataFrame) -> DataFrame:
    """Every user without the password; column pruning keeps it out of the scan."""
    return users.select("user_id", "username", "email", "created_at")


def post_engagement(posts: DataFrame) -> DataFrame:
    """Posts with their stored counters, as stored (no recount)."""
    return posts.select("post_id", "content", "like_count", "comment_count")


def posts_by_author(posts: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Posts whose author is in ``user_ids`` (a one-column ``user_id`` frame), each once."""
    ids = user_ids.select("user_id").where(F.col("user_id").isNotNull())
    return posts.join(ids, "user_id", "left_semi").select("post_id", "user_id")


def friend_edges_of(friends: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Edges that the listed users sent or received, each edge once, all columns."""
    ids = user_ids.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    marked = _mark_edges(friends, ids)
    return marked.where(F.col("_touch")).select(*friends.columns)


def _mark_edges(friends: DataFrame, ids: DataFrame) -> DataFrame:
    """Add ``_touch``: the edge's user_id or friend_id is in ``ids``.

    Two left joins to the id list, one per endpoint, keep every edge exactly
    once and plan as hash or broadcast joins; ``ids`` must be distinct.
    """
    sent = ids.select(F.col("user_id").alias("_sent_id"), F.lit(True).alias("_sent"))
    got = ids.select(F.col("user_id").alias("_got_id"), F.lit(True).alias("_got"))
    return (
        friends.join(sent, friends["user_id"] == sent["_sent_id"], "left")
        .join(got, friends["friend_id"] == got["_got_id"], "left")
        .withColumn("_touch", F.coalesce(F.col("_sent"), F.lit(False)) | F.coalesce(F.col("_got"), F.lit(False)))
        .drop("_sent_id", "_sent", "_got_id", "_got")
    )


def identity_taken(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Per sign-up request: is its email, is its username already held by a stored user.

    Keys are folded (case and accents ignored, spaces kept) and the stored
    keys are de-duplicated before the joins, so each request joins at most
    one row per key. NULL values are never taken.
    """
    emails = (
        users.where(F.col("email").isNotNull())
        .select(identity_key("email").alias("_ek"))
        .distinct()
        .withColumn("_email_hit", F.lit(True))
    )
    names = (
        users.where(F.col("username").isNotNull())
        .select(identity_key("username").alias("_uk"))
        .distinct()
        .withColumn("_name_hit", F.lit(True))
    )
    keyed = requests.select(
        "seq", identity_key("email").alias("_ek"), identity_key("username").alias("_uk")
    )
    return (
        keyed.join(emails, "_ek", "left")
        .join(names, "_uk", "left")
        .select(
            "seq",
            F.coalesce(F.col("_email_hit"), F.lit(False)).alias("email_taken"),
            F.coalesce(F.col("_name_hit"), F.lit(False)).alias("username_taken"),
        )
    )


def friend_pair_lookup(friends: DataFrame, requests: DataFrame) -> DataFrame:
    """Per friend request: does a stored edge exist in the same and in the reverse direction."""
    pairs = friends.where(F.col("user_id").isNotNull() & F.col("friend_id").isNotNull()).select(
        "user_id", "friend_id"
    ).distinct()
    same = pairs.select(F.col("user_id").alias("_a"), F.col("friend_id").alias("_b"), F.lit(True).alias("_same"))
    rev = pairs.select(F.col("friend_id").alias("_ra"), F.col("user_id").alias("_rb"), F.lit(True).alias("_rev"))
    r = requests.select("seq", "user_id", "friend_id")
    return (
        r.join(same, (r["user_id"] == same["_a"]) & (r["friend_id"] == same["_b"]), "left")
        .join(rev, (r["user_id"] == rev["_ra"]) & (r["friend_id"] == rev["_rb"]), "left")
        .select(
            "seq",
            F.coalesce(F.col("_same"), F.lit(False)).alias("same_exists"),
            F.coalesce(F.col("_rev"), F.lit(False)).alias("reverse_exists"),
        )
    )


def interactions_on_author_posts(
    posts: DataFrame, likes: DataFrame, comments: DataFrame, user_ids: DataFrame
) -> DataFrame:
    """Anyone's likes and comments on posts written by the listed users."""
    authored = posts_by_author(posts, user_ids).select("post_id").distinct()
    lk = likes.join(authored, "post_id", "left_semi").select(
        F.lit("like").alias("kind"), F.col("like_id").alias("id"), "post_id", "user_id"
    )
    cm = comments.join(authored, "post_id", "left_semi").select(
        F.lit("comment").alias("kind"), F.col("comment_id").alias("id"), "post_id", "user_id"
    )
    return lk.unionByName(cm)


# Reference SQL (DuckDB) of the lookups, over the tables registered as views.
# The listed users are the non-NULL user_id values of erase_requests.

POSTS_BY_AUTHOR_SQL = """
SELECT post_id, user_id FROM posts
WHERE user_id IN (SELECT user_id FROM erase_requests WHERE user_id IS NOT NULL)
"""

FRIEND_EDGES_OF_SQL = """
SELECT friendship_id, user_id, friend_id, status, created_at FROM friends
WHERE user_id IN (SELECT user_id FROM erase_requests WHERE user_id IS NOT NULL)
   OR friend_id IN (SELECT user_id FROM erase_requests WHERE user_id IS NOT NULL)
"""

IDENTITY_TAKEN_SQL = """
SELECT r.seq,
       EXISTS (SELECT 1 FROM users u
               WHERE replace(strip_accents(lower(u.email)), 'đ', 'd')
                   = replace(strip_accents(lower(r.email)), 'đ', 'd')) AS email_taken,
       EXISTS (SELECT 1 FROM users u
               WHERE replace(strip_accents(lower(u.username)), 'đ', 'd')
                   = replace(strip_accents(lower(r.username)), 'đ', 'd')) AS username_taken
FROM signup_requests r
"""

FRIEND_PAIR_LOOKUP_SQL = """
SELECT r.seq,
       EXISTS (SELECT 1 FROM friends f WHERE f.user_id = r.user_id AND f.friend_id = r.friend_id) AS same_exists,
       EXISTS (SELECT 1 FROM friends f WHERE f.user_id = r.friend_id AND f.friend_id = r.user_id) AS reverse_exists
FROM friend_requests r
"""

INTERACTIONS_ON_AUTHOR_POSTS_SQL = """
WITH authored AS (
  SELECT post_id FROM posts
  WHERE user_id IN (SELECT user_id FROM erase_requests WHERE user_id IS NOT NULL)
)
SELECT 'like' AS kind, like_id AS id, post_id, user_id FROM likes WHERE post_id IN (SELECT post_id FROM authored)
UNION ALL
SELECT 'comment' AS kind, comment_id AS id, post_id, user_id FROM comments WHERE post_id IN (SELECT post_id FROM authored)
"""

TABLE_SCAN_SQL = "SELECT post_id, user_id, content, like_count, comment_count, created_at FROM posts"
