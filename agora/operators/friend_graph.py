"""Questions about the friend network as a whole: how far apart users are and how deep inside they sit.

Both walk the network step by step. All pairs, or all users, take a step together as one
set of joins, and what is known after a step is written to the checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.operators.feeds import friendships
from agora.session import checkpoint_root

PAIR = ["low", "high"]
LAST, NOW, NEXT = 2, 1, 0  # how long ago a search reached a user
FEW = 100  # friends whom both sides of a search may meet in the same step


def _links(users: DataFrame, friends: DataFrame) -> DataFrame:
    """(user, friend, n_friends) both ways, with the number of the friend's own friends."""
    both = friendships(users, friends).select(F.col("user_id").alias("user"), F.col("friend_id").alias("friend")).checkpoint()
    sizes = both.groupBy(F.col("user").alias("friend")).agg(F.count(F.lit(1)).alias("n_friends"))
    return both.join(sizes, "friend").select("user", "friend", "n_friends").checkpoint()


def _pair_distances(links: DataFrame, pairs: DataFrame) -> DataFrame:
    """(low, high, distance) of the ``pairs`` of different users that a chain of friends links.

    A search spreads from both users of a pair, a whole step at a time on the side whose
    outermost users have fewer friends, and on the other side as well if those have ``FEW``
    friends at most. It ends when the two sides meet or a step reaches nobody new. Only the
    last two steps of a side are kept: no friend of the outermost users can have been
    reached earlier. So a pair costs little even if one of its users, or someone in
    between, has very many friends.
    """
    ends = F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col("low").alias("user")), F.struct(F.lit(1).alias("side"), F.col("high").alias("user"))))
    sizes = links.select(F.col("friend").alias("user"), "n_friends").distinct()
    start = pairs.select(*PAIR, ends.alias("end")).select(*PAIR, "end.*").join(sizes, "user")
    start = start.withColumns({"age": F.lit(NOW), "steps": F.lit(0), "met": F.lit(None).cast("int")})
    searches, found = _plan_step(_by_pair(start)).checkpoint(), []
    while True:
        found.append(searches.where("distance IS NOT NULL").select(*PAIR, "distance"))
        reached = searches.where("distance IS NULL").drop("distance")
        if reached.isEmpty():
            break
        searches = _plan_step(_take_step(links, reached)).checkpoint()
    return reduce(DataFrame.union, found).distinct()


def _by_pair(reached: DataFrame) -> DataFrame:
    """``reached`` partitioned by pair; the number is given, as Spark would merge small partitions into ones that take much memory to sort."""
    return reached.repartition(int(reached.sparkSession.conf.get("spark.sql.shuffle.partitions")), *PAIR)


def _plan_step(reached: DataFrame) -> DataFrame:
    """The searches that go on, with the sides that take the next step, and the ``distance`` of the pairs that ``met``.

    ``reached`` is partitioned by pair, so that nothing is shuffled.
    """
    of_pair = Window.partitionBy(*PAIR)
    width = lambda side: F.sum(F.when((F.col("side") == side) & (F.col("age") == NOW), F.col("n_friends"))).over(of_pair)
    known = reached.withColumns({"distance": F.min("met").over(of_pair), "width_0": width(0), "width_1": width(1)})
    goes_on = F.col("distance").isNull() & F.col("width_0").isNotNull() & F.col("width_1").isNotNull() & (F.col("age") <= LAST)
    narrow = F.when(F.col("width_0") <= F.col("width_1"), 0).otherwise(1).alias("narrow")
    both = (F.greatest("width_0", "width_1") <= FEW).alias("both")
    return known.where((F.col("met") == F.col("distance")) | goes_on).select(*PAIR, "user", "side", "age", "n_friends", "steps", narrow, both, "distance")


def _take_step(links: DataFrame, reached: DataFrame) -> DataFrame:
    """``reached`` after the planned step; ``met`` is the length of a chain through a user whom both sides have reached."""
    grows = lambda side: F.col("both") | (side == F.col("narrow"))
    outermost = reached.where(grows(F.col("side")) & (F.col("age") == NOW)).drop("n_friends")
    step = outermost.join(links, "user").withColumns({"user": F.col("friend"), "age": F.lit(NEXT)}).select(*reached.columns)
    new = F.col("age") == NEXT
    merged = _by_pair(reached.union(step)).groupBy(*PAIR, "user", "steps", "narrow", "both").agg(
        F.max(F.when(~new, F.col("side"))).alias("old_side"),
        F.max(F.when(~new, F.col("age"))).alias("old_age"),
        F.bool_or(new & (F.col("side") == 0)).alias("new_0"),
        F.bool_or(new & (F.col("side") == 1)).alias("new_1"),
        F.first("n_friends").alias("n_friends"),
    )
    met_old = F.when(F.col("old_side") == 0, F.col("new_1")).when(F.col("old_side") == 1, F.col("new_0"))
    met_new = F.col("old_side").isNull() & F.col("new_0") & F.col("new_1")
    side = F.coalesce("old_side", F.when(F.col("new_0"), 0).otherwise(1))
    return merged.select(
        *PAIR, "user", "n_friends",
        side.alias("side"),
        F.when(grows(side), F.coalesce("old_age", F.lit(NEXT)) + 1).otherwise(F.col("old_age")).alias("age"),
        (F.col("steps") + F.when(F.col("both"), 2).otherwise(1)).alias("steps"),
        F.when(met_old, F.col("steps") + 1).when(met_new, F.col("steps") + 2).alias("met"),
    )


def friend_distances(users: DataFrame, friends: DataFrame, requests: DataFrame) -> DataFrame:
    """(seq, user_id, friend_id, distance) for every request with both ids: friendships on the shortest chain.

    0 for a stored user and themselves; NULL if no chain links the two or one of them is
    not stored. Only accepted friendships between stored users count.
    """
    checkpoint_root(users.sparkSession)
    asked = requests.where("user_id IS NOT NULL AND friend_id IS NOT NULL").select("seq", "user_id", "friend_id")
    asked = asked.withColumns({"low": F.least("user_id", "friend_id"), "high": F.greatest("user_id", "friend_id")})
    distances = _pair_distances(_links(users, friends), asked.where("low <> high").select("low", "high").distinct())
    same = users.select(F.col("user_id").alias("low"), F.col("user_id").alias("high"), F.lit(0).alias("distance")).distinct()
    return asked.join(distances.union(same), ["low", "high"], "left").select("seq", "user_id", "friend_id", "distance")


def core_numbers(users: DataFrame, friends: DataFrame) -> DataFrame:
    """(user_id, n_friends, core) for every stored user.

    ``core`` is the largest k for which the user belongs to a group in which everyone has
    k friends. It starts as the number of friends; then each user's number is lowered to the
    largest h for which h friends still have at least h, until nobody's changes (Lü, Zhou,
    Zhang and Stanley, The H-index of a network node and its relation to degree and
    coreness, 2016). Friends are counted by their number, so that a user with very
    many of them is a few rows.
    """
    checkpoint_root(users.sparkSession)
    links = friendships(users, friends).select("user_id", "friend_id").checkpoint()
    sizes = links.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_friends")).checkpoint()
    cores, total = sizes.select("user_id", F.col("n_friends").alias("core")), None
    at_least = Window.partitionBy("user_id").orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, 0)
    while True:
        known = cores.agg(F.sum("core")).first()[0]
        if known == total:
            break
        total = known
        of_friends = links.join(cores.select(F.col("user_id").alias("friend_id"), F.col("core").alias("value")), "friend_id")
        counted = of_friends.groupBy("user_id", "value").agg(F.count(F.lit(1)).alias("n"))
        h = F.max(F.least("value", "n_at_least")).alias("core")
        cores = counted.withColumn("n_at_least", F.sum("n").over(at_least)).groupBy("user_id").agg(h).checkpoint()
    joined = users.select("user_id").join(sizes, "user_id", "left").join(cores, "user_id", "left")
    return joined.select("user_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_friends", "core")])
