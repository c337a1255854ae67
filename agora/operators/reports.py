"""Activity reports and engagement summaries.

Each report aggregates every child table by its key first and joins the
small per-key counts afterwards. Joining users to posts, likes and comments
before counting (as a single SQL statement with three outer joins would)
multiplies rows per user; counting first keeps one row per key and lets the
partial (map-side) aggregation absorb hot keys such as a user who writes a
tenth of all posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.times import utc_date

REPORT_COLUMNS = ("user_id", "username", "total_posts", "total_likes_given", "total_comments_written")

# Reference SQL of the activity report: one count per user and child table. It runs
# on DuckDB with the tables registered as views under their names.
USER_ACTIVITY_REPORT_SQL = """
SELECT u.user_id,
       u.username,
       (SELECT count(*) FROM posts WHERE posts.user_id = u.user_id) AS total_posts,
       (SELECT count(*) FROM likes WHERE likes.user_id = u.user_id) AS total_likes_given,
       (SELECT count(*) FROM comments WHERE comments.user_id = u.user_id) AS total_comments_written
FROM users u
"""


def activity_counts(posts: DataFrame, likes: DataFrame, comments: DataFrame) -> DataFrame:
    """Per user_id with any activity: the three counts, in one shuffle.

    The three tables are projected to (user_id, kind flags) and unioned, so
    one aggregation by user_id counts all three.
    """
    p = posts.where(F.col("post_id").isNotNull()).select(
        "user_id", F.lit(1).alias("p"), F.lit(0).alias("l"), F.lit(0).alias("c")
    )
    lk = likes.where(F.col("like_id").isNotNull()).select(
        "user_id", F.lit(0).alias("p"), F.lit(1).alias("l"), F.lit(0).alias("c")
    )
    cm = comments.where(F.col("comment_id").isNotNull()).select(
        "user_id", F.lit(0).alias("p"), F.lit(0).alias("l"), F.lit(1).alias("c")
    )
    return (
        p.unionByName(lk)
        .unionByName(cm)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.sum("p").cast("bigint").alias("total_posts"),
            F.sum("l").cast("bigint").alias("total_likes_given"),
            F.sum("c").cast("bigint").alias("total_comments_written"),
        )
    )


def user_activity_report(users: DataFrame, posts: DataFrame, likes: DataFrame, comments: DataFrame) -> DataFrame:
    """Per users row: posts written, likes given, comments written (what they did, not received).

    One aggregation over the union of the three child tables and one join
    to users, instead of three outer joins that multiply rows per user. Ids
    are primary keys, unique per table, so counting rows with a non-NULL id
    equals the distinct count. Rows of unknown users find no users row and
    drop out in the join; idle users get zeros.
    """
    counts = activity_counts(posts, likes, comments)
    names = ("total_posts", "total_likes_given", "total_comments_written")
    return users.select("user_id", "username").join(counts, "user_id", "left").select(
        "user_id", "username", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names]
    )


def user_activity_by_month(users: DataFrame, posts: DataFrame, likes: DataFrame, comments: DataFrame) -> DataFrame:
    """Per stored user and calendar month (UTC) of ``created_at``: posts, likes given, comments written.

    Only (user, month) pairs with activity appear. Rows without a
    ``created_at`` fall in a NULL month, so each user's months add up to the
    totals of the activity report. As there, the three tables are unioned
    and counted in one aggregation keyed by (user_id, month); a user who
    writes a tenth of all rows spreads over as many keys as they have
    active months, and the partial aggregation absorbs the rest. The small
    per-key counts are joined to users afterwards.
    """
    month = F.trunc(utc_date("created_at"), "month").alias("month")
    parts = [
        t.where(F.col(key).isNotNull() & F.col("user_id").isNotNull()).select(
            "user_id", month, *[F.lit(int(kind == k)).alias(k) for k in ("p", "l", "c")]
        )
        for t, key, kind in ((posts, "post_id", "p"), (likes, "like_id", "l"), (comments, "comment_id", "c"))
    ]
    counts = (
        parts[0]
        .unionByName(parts[1])
        .unionByName(parts[2])
        .groupBy("user_id", "month")
        .agg(
            F.sum("p").cast("bigint").alias("posts"),
            F.sum("l").cast("bigint").alias("likes_given"),
            F.sum("c").cast("bigint").alias("comments_written"),
        )
    )
    return counts.join(users.select("user_id", "username").where(F.col("user_id").isNotNull()), "user_id").select(
        "user_id", "username", "month", "posts", "likes_given", "comments_written"
    )


def friend_graph_degrees(users: DataFrame, friends: DataFrame) -> DataFrame:
    """Per stored user: friendship edges sent and received (any status) and distinct other users linked.

    Each edge is read once and emitted twice, once per endpoint, tagged
    with its direction. A first aggregation by (user, other) counts both
    directions per pair, so a hot user's edges spread over as many keys as
    they have partners; a second, by user, adds the pair counts up and
    counts the pairs whose other end is a different user. Users without any
    edge get zeros.
    """
    ends = (
        friends.where(F.col("friendship_id").isNotNull())
        .select(
            F.explode(
                F.array(
                    F.struct(F.col("user_id").alias("u"), F.col("friend_id").alias("o"), F.lit(1).alias("s")),
                    F.struct(F.col("friend_id").alias("u"), F.col("user_id").alias("o"), F.lit(0).alias("s")),
                )
            ).alias("x")
        )
        .select("x.u", "x.o", "x.s")
        .where(F.col("u").isNotNull())
    )
    pairs = ends.groupBy("u", "o").agg(F.sum("s").alias("sent"), F.sum(1 - F.col("s")).alias("received"))
    deg = pairs.groupBy(F.col("u").alias("user_id")).agg(
        F.sum("sent").cast("bigint").alias("edges_sent"),
        F.sum("received").cast("bigint").alias("edges_received"),
        F.count(F.when(F.col("o").isNotNull() & (F.col("o") != F.col("u")), F.lit(1))).cast("bigint").alias("neighbours"),
    )
    names = ("edges_sent", "edges_received", "neighbours")
    return (
        users.select("user_id", "username")
        .join(deg, "user_id", "left")
        .select("user_id", "username", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])
    )


def update_activity_report(
    old_report: DataFrame,
    users: DataFrame,
    added_posts: DataFrame,
    added_likes: DataFrame,
    added_comments: DataFrame,
) -> DataFrame:
    """Bring a stored report up to date: old counts plus the counts of the added rows.

    Only the added rows are aggregated; the old report is joined by user_id.
    Users missing from the old report start from zero.
    """
    delta = activity_counts(added_posts, added_likes, added_comments)
    names = ("total_posts", "total_likes_given", "total_comments_written")
    old = old_report.select("user_id", *[F.col(n).alias(f"_old_{n}") for n in names])
    return (
        users.select("user_id", "username")
        .join(old, "user_id", "left")
        .join(delta, "user_id", "left")
        .select(
            "user_id",
            "username",
            *[
                (F.coalesce(F.col(f"_old_{n}"), F.lit(0)) + F.coalesce(F.col(n), F.lit(0))).cast("bigint").alias(n)
                for n in names
            ],
        )
    )


def store_report(report: DataFrame, location: str) -> DataFrame:
    """Write a report to ``location`` (which must not exist) and return it as written."""
    report.write.mode("errorifexists").parquet(location)
    return report.sparkSession.read.parquet(location)


def most_active_users(report: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` users with the highest posts + likes + comments, ties by smaller user_id.

    ``orderBy().limit(k)`` plans as a TakeOrderedAndProject: each task keeps
    its own top ``k`` and only ``k`` rows per task reach the final merge.
    """
    scored = report.withColumn(
        "activity", F.col("total_posts") + F.col("total_likes_given") + F.col("total_comments_written")
    )
    top = scored.orderBy(F.col("activity").desc(), F.col("user_id").asc()).limit(k)
    return _rank(top, [F.col("activity").desc(), F.col("user_id").asc()]).select(
        "rank", "user_id", "username", "total_posts", "total_likes_given", "total_comments_written", "activity"
    )


def top_engaged_posts(posts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` posts with the most stored likes plus comments (NULL as 0), ties by smaller post_id."""
    scored = posts.select(
        "post_id",
        "user_id",
        "like_count",
        "comment_count",
        (F.coalesce("like_count", F.lit(0)) + F.coalesce("comment_count", F.lit(0))).cast("bigint").alias("score"),
    )
    top = scored.orderBy(F.col("score").desc(), F.col("post_id").asc()).limit(k)
    return _rank(top, [F.col("score").desc(), F.col("post_id").asc()]).select(
        "rank", "post_id", "user_id", "like_count", "comment_count", "score"
    )


def _rank(top: DataFrame, order) -> DataFrame:
    """Rank 1..k over an already limited frame (at most k rows reach this window)."""
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


QUANTILES = (0.5, 0.9, 0.99, 0.999)


def engagement_quantiles(posts: DataFrame, quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the stored counters, NULLs skipped, with the exact non-NULL count.

    ``percentile_approx`` keeps a bounded-size sketch per task and merges
    sketches, so the cost does not grow with skew or table size; with
    ``accuracy`` 10000 the rank error is at most n / 10000.
    """
    qs = list(quantiles)
    agg = posts.agg(
        F.percentile_approx("like_count", qs, accuracy).alias("like_q"),
        F.count("like_count").alias("like_n"),
        F.percentile_approx("comment_count", qs, accuracy).alias("comment_q"),
        F.count("comment_count").alias("comment_n"),
    )
    q_arr = F.array(*[F.lit(float(q)) for q in qs])
    rows = agg.select(
        F.explode(
            F.array(
                F.struct(F.lit("like_count").alias("counter"), F.col("like_q").alias("v"), F.col("like_n").alias("n")),
                F.struct(
                    F.lit("comment_count").alias("counter"), F.col("comment_q").alias("v"), F.col("comment_n").alias("n")
                ),
            )
        ).alias("s")
    ).select("s.counter", "s.v", "s.n")
    return rows.select(
        "counter",
        F.posexplode(F.arrays_zip(q_arr.alias("q"), F.col("v").alias("value"))).alias("i", "z"),
        "n",
    ).select(
        "counter",
        F.col("z.q").cast("double").alias("q"),
        F.col("z.value").cast("bigint").alias("value"),
        F.col("n").cast("bigint").alias("n_values"),
    )


def approx_distinct_likers(like_requests: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per requested post, an estimate of how many distinct users asked to like it.

    A DataSketches HLL sketch (``hll_sketch_agg``) per post, merged across
    tasks: a post that holds a tenth of all requests costs no more than one
    sketch (2^14 four-bit registers at most), and the many posts with few
    likers stay in the sketch's sparse list mode, which is exact for small
    counts. With ``lg_config_k=14`` the relative standard error is about
    0.8%. (Spark's ``approx_count_distinct`` keeps a dense buffer per group
    even for two likers, and its small-count estimates can be off by a
    third.)
    """
    return (
        like_requests.where(F.col("user_id").isNotNull() & F.col("post_id").isNotNull())
        .groupBy("post_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).cast("double").alias("est_users"))
        .withColumn("est_users", F.greatest(F.col("est_users"), F.lit(1.0)))
    )


# Reference SQL (DuckDB) of the ranked reports.
MOST_ACTIVE_USERS_SQL = f"""
WITH r AS ({USER_ACTIVITY_REPORT_SQL}),
s AS (SELECT *, total_posts + total_likes_given + total_comments_written AS activity FROM r)
SELECT CAST(row_number() OVER (ORDER BY activity DESC, user_id) AS INTEGER) AS rank,
       user_id, username, total_posts, total_likes_given, total_comments_written, activity
FROM s
QUALIFY rank <= 100
"""

TOP_ENGAGED_POSTS_SQL = """
WITH s AS (
  SELECT post_id, user_id, like_count, comment_count,
         CAST(coalesce(like_count, 0) + coalesce(comment_count, 0) AS BIGINT) AS score
  FROM posts
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, post_id) AS INTEGER) AS rank,
       post_id, user_id, like_count, comment_count, score
FROM s
QUALIFY rank <= 100
"""

# Reference SQL (DuckDB or Spark) of the monthly activity report and the
# friend-graph degrees, in the plain per-table form.
USER_ACTIVITY_BY_MONTH_SQL = """
WITH a AS (
  SELECT user_id, CAST(date_trunc('month', created_at) AS DATE) AS month, 1 AS p, 0 AS l, 0 AS c
  FROM posts WHERE post_id IS NOT NULL
  UNION ALL
  SELECT user_id, CAST(date_trunc('month', created_at) AS DATE), 0, 1, 0 FROM likes WHERE like_id IS NOT NULL
  UNION ALL
  SELECT user_id, CAST(date_trunc('month', created_at) AS DATE), 0, 0, 1 FROM comments WHERE comment_id IS NOT NULL
)
SELECT u.user_id, u.username, a.month,
       CAST(sum(a.p) AS BIGINT) AS posts,
       CAST(sum(a.l) AS BIGINT) AS likes_given,
       CAST(sum(a.c) AS BIGINT) AS comments_written
FROM users u JOIN a ON u.user_id = a.user_id
GROUP BY u.user_id, u.username, a.month
"""

FRIEND_GRAPH_DEGREES_SQL = """
SELECT u.user_id, u.username,
       CAST((SELECT count(*) FROM friends f WHERE f.friendship_id IS NOT NULL AND f.user_id = u.user_id) AS BIGINT)
         AS edges_sent,
       CAST((SELECT count(*) FROM friends f WHERE f.friendship_id IS NOT NULL AND f.friend_id = u.user_id) AS BIGINT)
         AS edges_received,
       CAST((SELECT count(DISTINCT CASE WHEN f.user_id = u.user_id THEN f.friend_id ELSE f.user_id END)
             FROM friends f
             WHERE f.friendship_id IS NOT NULL
               AND (f.user_id = u.user_id OR f.friend_id = u.user_id)
               AND f.user_id <> f.friend_id) AS BIGINT) AS neighbours
FROM users u
"""


def cohort_retention(users: DataFrame, posts: DataFrame, likes: DataFrame, comments: DataFrame) -> DataFrame:
    """Per sign-up month and month since, how many of its users posted, liked or commented.

    Activity before the sign-up month and rows without a time don't count. Each table is
    reduced to distinct users and months before it meets the users.
    """
    month = F.trunc(utc_date("created_at"), "month")
    actions = [t.where("created_at is not null").select("user_id", month.alias("month")) for t in (posts, likes, comments)]
    active = actions[0].union(actions[1]).union(actions[2]).distinct()
    cohorts = users.where("created_at is not null").select("user_id", month.alias("cohort"))
    month_no = F.months_between("month", "cohort").cast("int").alias("month_no")
    counted = cohorts.join(active, "user_id").where("month >= cohort").groupBy("cohort", month_no).agg(F.countDistinct("user_id").alias("n_active"))
    return cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("n_users")).join(counted, "cohort").select("cohort", "month_no", "n_users", "n_active")


def active_users_rolling(users: DataFrame, posts: DataFrame, likes: DataFrame, comments: DataFrame) -> DataFrame:
    """(day, n_day, n_week, n_month): different users active on each UTC day, in its last 7 and in its last 30 days.

    A user counts for a window from the day they were active until it has passed, or
    until they are active again. So each active day adds one at its start and takes one away
    at its end, and sums of these along the calendar give every window at once.
    """
    actions = [t.where("created_at IS NOT NULL").select("user_id", utc_date("created_at").alias("day")) for t in (posts, likes, comments)]
    active = actions[0].union(actions[1]).union(actions[2]).distinct().join(users.select("user_id"), "user_id", "left_semi")
    again = F.lead("day").over(Window.partitionBy("user_id").orderBy("day")).alias("again")
    days = {"n_day": 1, "n_week": 7, "n_month": 30}

    def change(day, name: str | None, sign: int):
        return F.struct(day.alias("day"), *[F.lit(sign * (name in (None, n))).cast("bigint").alias(n) for n in days])

    ends = [change(F.coalesce(F.least(F.date_add("day", n), F.col("again")), F.date_add("day", n)), name, -1) for name, n in days.items()]
    changes = active.select("day", again).select(F.explode(F.array(change(F.col("day"), None, 1), *ends)).alias("change")).select("change.*")
    per_day = changes.groupBy("day").agg(*[F.sum(n).alias(n) for n in days])
    # one row per day of the calendar from here on
    until = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select("day", *[F.sum(n).over(until).alias(n) for n in days]).where("n_day > 0")
