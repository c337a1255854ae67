"""Account erasure: which rows go, the post audit log, and the erased dataset.

Erasing a set of users E removes their posts, the likes and comments on
those posts (anyone's) and the ones they gave, the friendship edges they
sent or received, and their user rows. Surviving posts lose one like or
comment per removed like or comment on them, floored at zero. Every removed
post is logged with its content (the log is an audit trail, not a privacy
purge: the text survives there).

All outputs derive from one input dataset, so the order in which a row-store
would have to delete (children before parents) does not matter. Every
membership test is an equi-join against a de-duplicated key list; a row
that matches two rules is removed once because the rules are combined on
the row, not unioned.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.ids import assign_ids, last_issued_id
from agora.operators import counters
from agora.operators.lookups import _mark_edges
from agora.session import checkpoint_root
from agora.sources.schemas import PRIMARY_KEYS
from agora.sources.tables import Dataset


def erased_ids(user_ids: DataFrame) -> DataFrame:
    """Distinct non-NULL ids to erase (repeats and NULLs add nothing)."""
    return user_ids.select("user_id").where(F.col("user_id").isNotNull()).distinct()


def erased_posts(posts: DataFrame, ids: DataFrame) -> DataFrame:
    """post_id of every post written by an erased user, once each."""
    return posts.join(ids, "user_id", "left_semi").select("post_id").where(F.col("post_id").isNotNull()).distinct()


def _mark_interactions(rows: DataFrame, ids: DataFrame, gone_posts: DataFrame) -> DataFrame:
    """Add ``removed``: the row's user is erased or its post is an erased user's post."""
    by_user = ids.select(F.col("user_id").alias("_eu"), F.lit(True).alias("_by_user"))
    on_post = gone_posts.select(F.col("post_id").alias("_ep"), F.lit(True).alias("_on_post"))
    return (
        rows.join(by_user, rows["user_id"] == by_user["_eu"], "left")
        .join(on_post, rows["post_id"] == on_post["_ep"], "left")
        .withColumn(
            "removed", F.coalesce(F.col("_by_user"), F.lit(False)) | F.coalesce(F.col("_on_post"), F.lit(False))
        )
        .drop("_eu", "_by_user", "_ep", "_on_post")
    )


def erase_likes(posts: DataFrame, likes: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Every like with ``removed``: given by an erased user or on an erased user's post."""
    ids = erased_ids(user_ids)
    return _mark_interactions(likes, ids, erased_posts(posts, ids))


def erase_comments(posts: DataFrame, comments: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Every comment with ``removed``: written by an erased user or on an erased user's post."""
    ids = erased_ids(user_ids)
    return _mark_interactions(comments, ids, erased_posts(posts, ids))


def erase_friendships(friends: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Every edge with ``removed``: sent or received by an erased user, whatever the status."""
    return _mark_edges(friends, erased_ids(user_ids)).withColumnRenamed("_touch", "removed")


def erase_posts(posts: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Every post with ``removed``: written by an erased user."""
    ids = erased_ids(user_ids).select(F.col("user_id").alias("_eu"), F.lit(True).alias("_gone"))
    return (
        posts.join(ids, posts["user_id"] == ids["_eu"], "left")
        .withColumn("removed", F.coalesce(F.col("_gone"), F.lit(False)))
        .drop("_eu", "_gone")
    )


def post_delete_log(removed_posts: DataFrame, now: datetime, last_log_id: int = 0) -> DataFrame:
    """Audit rows for removed posts: new log ids increasing with post_id, content byte for byte."""
    rows = removed_posts.select(
        "post_id", F.col("content").alias("post_content"), F.lit(now).cast("timestamp").alias("deleted_at")
    )
    numbered = assign_ids(rows, "post_id", last_log_id, id_col="log_id")
    return numbered.select("log_id", "post_id", "post_content", "deleted_at")


def erase_users(ds: Dataset, user_ids: DataFrame, now: datetime) -> Dataset:
    """The dataset after erasing ``user_ids``; NULL ids change nothing.

    An id that is not in ``users`` still removes the rows that name it.

    ``last_ids`` of the result keep the largest ids issued before the
    erasure, so a later insert never reuses an erased post's id that the
    log still names.
    """
    checkpoint_root(user_ids.sparkSession)
    ids = erased_ids(user_ids).checkpoint()
    posts_marked = erase_posts(ds.posts, ids)
    gone_posts = posts_marked.where("removed").select("post_id").distinct().checkpoint()
    likes_marked = _mark_interactions(ds.likes, ids, gone_posts)
    comments_marked = _mark_interactions(ds.comments, ids, gone_posts)
    friends_marked = erase_friendships(ds.friends, ids)

    survivors = posts_marked.where(~F.col("removed")).drop("removed")
    survivors = counters.lower_counter(survivors, likes_marked.where("removed"), "like_count")
    survivors = counters.lower_counter(survivors, comments_marked.where("removed"), "comment_count")

    last_ids = {name: last_issued_id(ds.table(name), key, ds.last_ids.get(name)) for name, key in PRIMARY_KEYS.items()}
    log_rows = post_delete_log(
        posts_marked.where("removed").drop("removed"), now, last_ids["post_logs"]
    )
    post_logs = ds.post_logs.unionByName(log_rows)
    n_logged = log_rows.count()
    last_ids["post_logs"] = last_ids["post_logs"] + n_logged

    return Dataset(
        users=ds.users.join(ids, "user_id", "left_anti"),
        posts=survivors.select(*ds.posts.columns),
        comments=comments_marked.where(~F.col("removed")).drop("removed"),
        likes=likes_marked.where(~F.col("removed")).drop("removed"),
        friends=friends_marked.where(~F.col("removed")).drop("removed"),
        post_logs=post_logs,
        last_ids=last_ids,
    )


def table_summary(ds: Dataset) -> DataFrame:
    """One row per stored table: n_rows, id_sum, and for posts the counter sums.

    Large ids of many rows can add up to more than 64 bits hold; such a sum is NULL, and
    the other figures stand.
    """
    total = lambda column: F.sum(F.col(column).cast("decimal(38,0)")).try_cast("bigint")
    parts = []
    for name, key in PRIMARY_KEYS.items():
        df = ds.table(name)
        is_posts = name == "posts"
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("n_rows"),
                total(key).alias("id_sum"),
                (total("like_count") if is_posts else F.lit(None).cast("bigint")).alias("like_sum"),
                (total("comment_count") if is_posts else F.lit(None).cast("bigint")).alias("comment_sum"),
            ).select(F.lit(name).alias("table_name"), "n_rows", "id_sum", "like_sum", "comment_sum")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def erase_impact_report(
    users: DataFrame,
    posts: DataFrame,
    likes: DataFrame,
    comments: DataFrame,
    friends: DataFrame,
    user_ids: DataFrame,
) -> DataFrame:
    """Per listed user, as if erased alone: what erasure would remove from each table.

    Likes and comments are counted once per listed user even when they are
    both given by the user and on the user's post. Each count is one
    aggregation keyed by the listed user; no pairs are enumerated.
    """
    ids = erased_ids(user_ids)
    known = users.select("user_id").distinct().withColumn("known", F.lit(True))
    authored = posts.join(ids, "user_id", "left_semi").select("post_id", F.col("user_id").alias("_author"))
    n_posts = authored.groupBy("_author").agg(F.count(F.lit(1)).alias("posts")).withColumnRenamed("_author", "user_id")

    def per_user(rows: DataFrame, id_col: str, name: str) -> DataFrame:
        # One (listed user, row id) per reason; distinct so a row matching both counts once.
        given = rows.join(ids, "user_id", "left_semi").select(F.col("user_id").alias("_u"), F.col(id_col).alias("_id"))
        on_own = rows.join(authored, "post_id", "inner").select(F.col("_author").alias("_u"), F.col(id_col).alias("_id"))
        return given.unionByName(on_own).distinct().groupBy("_u").agg(F.count(F.lit(1)).alias(name)).withColumnRenamed(
            "_u", "user_id"
        )

    n_likes = per_user(likes, "like_id", "likes")
    n_comments = per_user(comments, "comment_id", "comments")
    sent = friends.join(ids, "user_id", "left_semi").select(F.col("user_id").alias("_u"), "friendship_id")
    got = friends.join(ids.withColumnRenamed("user_id", "friend_id"), "friend_id", "left_semi").select(
        F.col("friend_id").alias("_u"), "friendship_id"
    )
    n_friends = (
        sent.unionByName(got).distinct().groupBy("_u").agg(F.count(F.lit(1)).alias("friends")).withColumnRenamed("_u", "user_id")
    )
    out = ids.join(known, "user_id", "left")
    for part in (n_posts, n_likes, n_comments, n_friends):
        out = out.join(part, "user_id", "left")
    is_known = F.coalesce("known", F.lit(False))
    return out.select(
        "user_id",
        is_known.alias("known"),
        *[
            F.when(is_known, F.coalesce(c, F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias(c)
            for c in ("posts", "likes", "comments", "friends")
        ],
    )
