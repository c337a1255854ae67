"""Influence of authors: likes count for more if they come from users whose own posts are liked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.session import checkpoint_root

#: The part of a user's score that they pass on to the authors they like.
PASSED_ON = 0.85
#: Scores are at most this far, relatively, from the solution.
TOLERANCE = 2e-4


def liked_authors(users: DataFrame, posts: DataFrame, likes: DataFrame) -> DataFrame:
    """(fan, author, share): the share of the fan's liked posts that each author wrote.

    Only stored users and posts count, repeated likes once and likes of own posts never.
    """
    known = users.select("user_id")
    written = posts.join(known, "user_id", "left_semi").select("post_id", F.col("user_id").alias("author"))
    given = likes.join(known, "user_id", "left_semi").select(F.col("user_id").alias("fan"), "post_id").distinct()
    liked = given.join(written, "post_id").where("fan <> author").groupBy("fan", "author").agg(F.count(F.lit(1)).alias("n"))
    totals = liked.groupBy("fan").agg(F.sum("n").alias("total"))
    return liked.join(totals, "fan").select("fan", "author", (F.col("n") / F.col("total")).alias("share"))


def author_influence(users: DataFrame, posts: DataFrame, likes: DataFrame) -> DataFrame:
    """(user_id, score) for every stored user; the scores add up to 1 (PageRank over who likes whom).

    A user starts with one unit and passes on ``PASSED_ON`` of what they receive, round by
    round, in proportion to the posts they like. What users without likes would spread evenly
    over everyone only scales the result, so it is left out until the end. Users nobody
    likes receive nothing after the first round; from then on only likes among liked
    authors are followed. A round that lowers every amount by some factor bounds all
    rounds to come, which tells when to stop.
    """
    checkpoint_root(users.sparkSession)
    shares = liked_authors(users, posts, likes).checkpoint()

    def passed_on(amounts: DataFrame, links: DataFrame) -> DataFrame:
        given = links.join(amounts.select(F.col("user_id").alias("fan"), "amount"), "fan")
        return given.groupBy(F.col("author").alias("user_id")).agg(F.sum(F.col("amount") * F.col("share") * PASSED_ON).alias("amount"))

    fans = shares.select(F.col("fan").alias("user_id"), F.lit(1.0).alias("amount")).distinct()
    first = passed_on(fans, shares)
    received = first.select("user_id", "amount", (1 + F.col("amount")).alias("score")).checkpoint()
    among = shares.join(received.select(F.col("user_id").alias("fan")), "fan", "left_semi").checkpoint()
    while True:
        new = passed_on(received, among).withColumnRenamed("amount", "next")
        step = received.join(new, "user_id", "left").withColumn("next", F.coalesce("next", F.lit(0.0))).checkpoint()
        factor = F.max(F.when(F.col("amount") > 0, F.col("next") / F.col("amount")))
        factor, latest = step.agg(factor, F.max(F.col("next") / F.col("score"))).first()
        received = step.select("user_id", F.col("next").alias("amount"), (F.col("score") + F.col("next")).alias("score"))
        if not latest or (factor < 1 and latest * factor / (1 - factor) <= TOLERANCE):
            break
    scored = users.select("user_id").join(received, "user_id", "left").select("user_id", F.coalesce("score", F.lit(1.0)).alias("score")).checkpoint()
    total = scored.agg(F.sum("score")).first()[0]
    return scored.select("user_id", (F.col("score") / F.lit(total)).alias("score"))
