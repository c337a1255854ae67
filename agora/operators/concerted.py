"""Accounts that like nearly the same posts, as bought or automated ones do."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.session import checkpoint_root

MIN_COMMON = 3
MIN_SIMILARITY = 0.5


def concerted_accounts(likes: DataFrame, min_common: int = MIN_COMMON, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """(account_a, account_b, n_common, similarity) of all pairs that like nearly the same posts.

    ``likes`` has user_id and post_id; repeats count once and NULLs never. ``similarity``
    is the number of posts that both like divided by those that at least one likes.

    An account that must share m of its n posts with another shares one of any n - m + 1
    of them. So each account looks for partners under its n - m + 1 least liked posts only,
    which few others do, and no pair is missed. Posts that very many like are hardly
    ever among them but count in full when a pair is compared.
    """
    checkpoint_root(likes.sparkSession)
    given = likes.where("user_id IS NOT NULL AND post_id IS NOT NULL").select(F.col("user_id").alias("account"), "post_id").distinct()
    given = given.checkpoint()
    liked = given.join(given.groupBy("post_id").agg(F.count(F.lit(1)).alias("n_likers")), "post_id")
    rarest = Window.partitionBy("account").orderBy("n_likers", "post_id")
    sizes = given.groupBy("account").agg(F.count(F.lit(1)).alias("n_posts")).where(F.col("n_posts") >= min_common)
    must_share = F.greatest(F.lit(min_common), F.ceil(F.col("n_posts") * min_similarity))
    placed = liked.withColumn("place", F.row_number().over(rarest)).join(sizes, "account").checkpoint()
    keys = placed.where(F.col("place") <= F.col("n_posts") - must_share + 1).select("post_id", "account", "n_posts", "place")

    a, b = (keys.select("post_id", *[F.col(c).alias(f"{c}_{side}") for c in ("account", "n_posts", "place")]) for side in "ab")
    # two accounts share no more posts than follow their first common one in both lists
    most = 1 + F.least(F.col("n_posts_a") - F.col("place_a"), F.col("n_posts_b") - F.col("place_b"))
    together = F.col("n_posts_a") + F.col("n_posts_b")
    needed = F.greatest(F.lit(min_common), F.ceil(together * (min_similarity / (1 + min_similarity)) - 1e-9))
    pair = ["account_a", "account_b", "n_posts_a", "n_posts_b"]
    met = a.join(b, "post_id").where("account_a < account_b").where(F.least("n_posts_a", "n_posts_b") >= needed)
    pairs = met.groupBy(*pair).agg(F.min(F.struct("place_a", "place_b")).alias("first")).select(*pair, "first.*").where(most >= needed)

    held = lambda side: given.select(F.col("account").alias(f"account_{side}"), "post_id")
    shared = pairs.select(*pair).join(held("a"), "account_a").join(held("b"), ["account_b", "post_id"])
    compared = shared.groupBy(*pair).agg(F.count(F.lit(1)).alias("n_common")).withColumn("together", together)
    similarity = F.col("n_common") / (F.col("together") - F.col("n_common"))
    found = compared.withColumn("similarity", similarity).where((F.col("n_common") >= min_common) & (F.col("similarity") >= min_similarity))
    return found.select("account_a", "account_b", "n_common", "similarity")
