"""Guarded ingestion of request feeds.

Each job takes a feed of requests with a unique ``seq`` (arrival order) and
returns one verdict per request plus the rows to insert. The outcome equals
submitting the requests one at a time in ``seq`` order: a refused request
claims no key and moves no counter; the first failing rule names the
verdict; accepted rows get new ids after the last id issued, in ``seq``
order, without gaps.

Conflicts inside a batch are settled per key with set operations (the
smallest ``seq`` per key wins), so no step walks the feed row by row.
Registration is the exception that needs rounds, because a refused request
frees the keys it asked for (see :func:`judge_sign_ups`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.functions.ids import assign_ids, last_issued_id
from agora.functions.text import identity_key
from agora.operators import counters
from agora.session import checkpoint_root, scratch_path
from agora.sources.schemas import LENGTH_LIMITS, MAX_TEXT_BYTES

ACCEPTED = "ACCEPTED"

# SQLSTATE reported for each refusal reason.
SQLSTATE = {
    "TOO_LONG": "22001",
    "EMAIL_TAKEN": "45000",
    "USERNAME_TAKEN": "45000",
    "SELF_REQUEST": "45000",
    "DUPLICATE_REQUEST": "45000",
    "REVERSE_REQUEST": "45000",
}
DEFAULT_SQLSTATE = "23000"


@dataclass(frozen=True)
class Ingested:
    """Result of one ingestion job: verdicts (seq, verdict, new_id) and the changed tables."""

    verdicts: DataFrame
    tables: dict
    last_id: int


def _chain(*rules: tuple[Column, str]) -> Column:
    """Ordered ``when`` chain: the first rule that holds names the verdict, else ACCEPTED."""
    expr = None
    for cond, verdict in rules:
        expr = F.when(cond, F.lit(verdict)) if expr is None else expr.when(cond, F.lit(verdict))
    return expr.otherwise(F.lit(ACCEPTED))


def _too_long_bytes(col: str) -> Column:
    return F.coalesce(F.octet_length(F.col(col)) > MAX_TEXT_BYTES, F.lit(False))


_WINNERS = "seq bigint, _ek string, _uk string"


def _materialize(df: DataFrame) -> DataFrame:
    """Checkpoint to the shared checkpoint folder: one evaluation, lineage cut, safe on executor loss."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _known(df: DataFrame, key: str, alias: str) -> DataFrame:
    """The ids of a stored table, which are unique.

    Nothing may stand between their exchange and the join: only then can Spark split a user
    or post that a large part of the feed names.
    """
    return df.where(F.col(key).isNotNull()).select(F.col(key).alias(alias), F.lit(True).alias(f"{alias}_ok"))


def _with_new_ids(judged: DataFrame, last_id: int) -> DataFrame:
    """Number the accepted requests after ``last_id`` in seq order; others get NULL.

    The judged requests are checkpointed once; the numbering reads the
    checkpoint, so it is deterministic and the judging runs a single time.
    """
    judged = _materialize(judged)
    accepted = assign_ids(judged.where(F.col("verdict") == ACCEPTED).select("seq"), "seq", last_id)
    return judged.join(accepted, "seq", "left")


def _verdicts(numbered: DataFrame) -> DataFrame:
    return numbered.select("seq", "verdict", F.col("new_id").cast("bigint").alias("new_id"))


# --- posts --------------------------------------------------------------------

def judge_posts(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Post requests with their verdict: NULL_VALUE, TOO_LONG, UNKNOWN_USER, else ACCEPTED."""
    known = _known(users, "user_id", "_u")
    return (
        requests.join(known, requests["user_id"] == F.col("_u"), "left")
        .withColumn(
            "verdict",
            _chain(
                (F.col("user_id").isNull() | F.col("content").isNull(), "NULL_VALUE"),
                (_too_long_bytes("content"), "TOO_LONG"),
                (F.col("_u_ok").isNull(), "UNKNOWN_USER"),
            ),
        )
        .drop("_u", "_u_ok")
    )


def ingest_posts(users: DataFrame, posts: DataFrame, requests: DataFrame, last_post_id: int | None = None) -> Ingested:
    """Judge post requests and insert the accepted ones with zero counters."""
    judged = judge_posts(users, requests)
    last_id = last_issued_id(posts, "post_id", last_post_id)
    numbered = _with_new_ids(judged, last_id)
    new_posts = numbered.where(F.col("verdict") == ACCEPTED).select(
        F.col("new_id").alias("post_id"),
        "user_id",
        "content",
        F.lit(0).cast("bigint").alias("like_count"),
        F.lit(0).cast("bigint").alias("comment_count"),
        "created_at",
    )
    return Ingested(_verdicts(numbered), {"posts": posts.unionByName(new_posts), "new_posts": new_posts}, last_id)


# --- comments -----------------------------------------------------------------

def judge_comments(users: DataFrame, posts: DataFrame, requests: DataFrame) -> DataFrame:
    """Comment requests with their verdict: NULL_VALUE, TOO_LONG, UNKNOWN_POST, UNKNOWN_USER, else ACCEPTED."""
    known_u = _known(users, "user_id", "_u")
    known_p = _known(posts, "post_id", "_p")
    return (
        requests.join(known_p, requests["post_id"] == F.col("_p"), "left")
        .join(known_u, requests["user_id"] == F.col("_u"), "left")
        .withColumn(
            "verdict",
            _chain(
                (F.col("post_id").isNull() | F.col("user_id").isNull() | F.col("content").isNull(), "NULL_VALUE"),
                (_too_long_bytes("content"), "TOO_LONG"),
                (F.col("_p_ok").isNull(), "UNKNOWN_POST"),
                (F.col("_u_ok").isNull(), "UNKNOWN_USER"),
            ),
        )
        .drop("_u", "_u_ok", "_p", "_p_ok")
    )


def ingest_comments(
    users: DataFrame,
    posts: DataFrame,
    comments: DataFrame,
    requests: DataFrame,
    last_comment_id: int | None = None,
) -> Ingested:
    """Judge comment requests and raise comment counters; repeats of a payload are allowed."""
    judged = judge_comments(users, posts, requests)
    last_id = last_issued_id(comments, "comment_id", last_comment_id)
    numbered = _with_new_ids(judged, last_id)
    new_comments = numbered.where(F.col("verdict") == ACCEPTED).select(
        F.col("new_id").alias("comment_id"), "post_id", "user_id", "content", "created_at"
    )
    return Ingested(
        _verdicts(numbered),
        {
            "comments": comments.unionByName(new_comments),
            "posts": counters.raise_counter(posts, new_comments, "comment_count").select(*posts.columns),
            "new_comments": new_comments,
        },
        last_id,
    )


# --- likes --------------------------------------------------------------------

def judge_likes(users: DataFrame, posts: DataFrame, likes: DataFrame, requests: DataFrame) -> DataFrame:
    """Distinct like requests with their verdict.

    Redelivered copies (same seq) are one request. Among valid requests for
    a pair that is not stored yet, the smallest seq is ACCEPTED and every
    other is DUPLICATE_LIKE. All requests for a pair meet the same stored rows,
    so each pair is looked up once, with its smallest seq. That is a partial
    aggregation, so a pair asked for very often is no hotter than any other.
    """
    pair = ["user_id", "post_id"]
    asked = requests.where(F.col("user_id").isNotNull() & F.col("post_id").isNotNull()).groupBy(*pair).agg(F.min("seq").alias("_first"))
    stored = (
        likes.where(F.col("user_id").isNotNull() & F.col("post_id").isNotNull())
        .select(*pair)
        .distinct()
        .withColumn("_stored", F.lit(True))
    )
    refused = (
        F.when(F.col("_p_ok").isNull(), F.lit("UNKNOWN_POST"))
        .when(F.col("_u_ok").isNull(), F.lit("UNKNOWN_USER"))
        .when(F.col("_stored").isNotNull(), F.lit("DUPLICATE_LIKE"))
    )
    looked_up = (
        asked.join(stored, pair, "left")
        .join(_known(posts, "post_id", "_p"), F.col("post_id") == F.col("_p"), "left")
        .join(_known(users, "user_id", "_u"), F.col("user_id") == F.col("_u"), "left")
        .select(*pair, "_first", refused.alias("_refused"))
    )
    first = F.when(F.col("seq") == F.col("_first"), F.lit(ACCEPTED)).otherwise(F.lit("DUPLICATE_LIKE"))
    verdict = F.when(F.col("user_id").isNull() | F.col("post_id").isNull(), F.lit("NULL_VALUE")).otherwise(F.coalesce("_refused", first))
    return counters.distinct_seq(requests).join(looked_up, pair, "left").select(*requests.columns, verdict.alias("verdict"))


def ingest_likes(
    users: DataFrame,
    posts: DataFrame,
    likes: DataFrame,
    requests: DataFrame,
    last_like_id: int | None = None,
) -> Ingested:
    """Judge like requests, insert the accepted ones and raise like counters."""
    judged = judge_likes(users, posts, likes, requests)
    last_id = last_issued_id(likes, "like_id", last_like_id)
    numbered = _with_new_ids(judged, last_id)
    new_likes = numbered.where(F.col("verdict") == ACCEPTED).select(
        F.col("new_id").alias("like_id"), "post_id", "user_id", "created_at"
    )
    return Ingested(
        _verdicts(numbered),
        {
            "likes": likes.unionByName(new_likes),
            "posts": counters.raise_counter(posts, new_likes, "like_count").select(*posts.columns),
            "new_likes": new_likes,
        },
        last_id,
    )


# --- friendships --------------------------------------------------------------

def judge_friend_requests(users: DataFrame, friends: DataFrame, requests: DataFrame) -> DataFrame:
    """Judge friend requests: no self, duplicate or reverse requests, then both users must exist.

    Per unordered pair, a stored edge decides; without one, the valid
    request with the smallest seq is ACCEPTED and fixes the direction. A
    later request in that direction is DUPLICATE_REQUEST, in the other
    REVERSE_REQUEST. Status plays no part and is stored as given.
    """
    limit = LENGTH_LIMITS[("friends", "status")][0]
    known = _known(users, "user_id", "_k")
    pairs = friends.where(F.col("user_id").isNotNull() & F.col("friend_id").isNotNull()).select("user_id", "friend_id")
    same = pairs.distinct().select(F.col("user_id").alias("_sa"), F.col("friend_id").alias("_sb"), F.lit(True).alias("_same"))
    rev = pairs.distinct().select(F.col("friend_id").alias("_ra"), F.col("user_id").alias("_rb"), F.lit(True).alias("_rev"))
    r = requests
    base = (
        r.join(same, (r["user_id"] == F.col("_sa")) & (r["friend_id"] == F.col("_sb")), "left")
        .join(rev, (r["user_id"] == F.col("_ra")) & (r["friend_id"] == F.col("_rb")), "left")
        .join(known.select(F.col("_k").alias("_ku"), F.col("_k_ok").alias("_ku_ok")), F.col("user_id") == F.col("_ku"), "left")
        .join(known.select(F.col("_k").alias("_kf"), F.col("_k_ok").alias("_kf_ok")), F.col("friend_id") == F.col("_kf"), "left")
        .withColumn("_lo", F.least("user_id", "friend_id"))
        .withColumn("_hi", F.greatest("user_id", "friend_id"))
        .withColumn(
            "_pre",
            F.when(F.col("user_id").isNull() | F.col("friend_id").isNull(), F.lit("NULL_VALUE"))
            .when(F.coalesce(F.length("status") > limit, F.lit(False)), F.lit("TOO_LONG"))
            .when(F.col("user_id") == F.col("friend_id"), F.lit("SELF_REQUEST"))
            .when(F.col("_same").isNotNull(), F.lit("DUPLICATE_REQUEST"))
            .when(F.col("_rev").isNotNull(), F.lit("REVERSE_REQUEST")),
        )
        .withColumn("_unknown", F.col("_ku_ok").isNull() | F.col("_kf_ok").isNull())
        .drop("_sa", "_sb", "_same", "_ra", "_rb", "_rev", "_ku", "_ku_ok", "_kf", "_kf_ok")
    )
    # The first acceptable request of each pair wins (no stored edge on the pair in
    # either direction, both users known).
    winners = (
        base.where(F.col("_pre").isNull() & ~F.col("_unknown"))
        .groupBy("_lo", "_hi")
        .agg(F.min(F.struct("seq", "user_id")).alias("_w"))
        .select("_lo", "_hi", F.col("_w.seq").alias("_wseq"), F.col("_w.user_id").alias("_wfrom"))
    )
    return (
        base.join(winners, ["_lo", "_hi"], "left")
        .withColumn(
            "verdict",
            F.coalesce(
                F.col("_pre"),
                F.when(
                    F.col("_wseq") < F.col("seq"),
                    F.when(F.col("_wfrom") == F.col("user_id"), F.lit("DUPLICATE_REQUEST")).otherwise(
                        F.lit("REVERSE_REQUEST")
                    ),
                )
                .when(F.col("_unknown"), F.lit("UNKNOWN_USER"))
                .otherwise(F.lit(ACCEPTED)),
            ),
        )
        .drop("_lo", "_hi", "_pre", "_unknown", "_wseq", "_wfrom")
    )


def ingest_friend_requests(
    users: DataFrame,
    friends: DataFrame,
    requests: DataFrame,
    last_friendship_id: int | None = None,
) -> Ingested:
    """Judge friend requests and insert the accepted edges."""
    judged = judge_friend_requests(users, friends, requests)
    last_id = last_issued_id(friends, "friendship_id", last_friendship_id)
    numbered = _with_new_ids(judged, last_id)
    new_friends = numbered.where(F.col("verdict") == ACCEPTED).select(
        F.col("new_id").alias("friendship_id"), "user_id", "friend_id", "status", "created_at"
    )
    return Ingested(
        _verdicts(numbered), {"friends": friends.unionByName(new_friends), "new_friends": new_friends}, last_id
    )


# --- users --------------------------------------------------------------------

def _user_limits() -> list[tuple[str, int]]:
    return [(col, LENGTH_LIMITS[("users", col)][0]) for col in ("username", "password", "email")]


def judge_sign_ups(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Judge sign-up requests in seq order against stored users and earlier accepted requests.

    A refused request claims no key, so a plain "first per key" filter is
    wrong: of (username, email) requests ``(a, x), (a, y), (b, y)`` the
    second is refused and the third is accepted. The exact answer is the
    greedy matching in seq order, computed in rounds: among the requests
    still open, accept each one that has the smallest seq for both its
    username and its email; close the open requests that share a key with
    one just accepted; repeat until none is open, which takes a round for each link of
    the longest chain of colliding requests at most. Each round is a few
    shuffles over the open requests only; the open requests are checkpointed
    and the round's winners written to the shared scratch folder, so neither
    lineage nor plan size grows with the number of rounds.
    """
    spark = requests.sparkSession
    too_long = F.lit(False)
    for col, limit in _user_limits():
        too_long = too_long | F.coalesce(F.length(col) > limit, F.lit(False))
    any_null = F.col("username").isNull() | F.col("password").isNull() | F.col("email").isNull()
    keyed = requests.select(
        "seq",
        "username",
        "password",
        "email",
        "created_at",
        identity_key("email").alias("_ek"),
        identity_key("username").alias("_uk"),
        too_long.alias("_too_long"),
        any_null.alias("_null"),
    )
    stored_e = users.where(F.col("email").isNotNull()).select(identity_key("email").alias("_ek")).distinct()
    stored_u = users.where(F.col("username").isNotNull()).select(identity_key("username").alias("_uk")).distinct()
    stored_e = stored_e.withColumn("_e_stored", F.lit(True))
    stored_u = stored_u.withColumn("_u_stored", F.lit(True))
    flagged = keyed.join(stored_e, "_ek", "left").join(stored_u, "_uk", "left").transform(_materialize)

    open_ = flagged.where(
        ~F.col("_too_long") & ~F.col("_null") & F.col("_e_stored").isNull() & F.col("_u_stored").isNull()
    ).select("seq", "_ek", "_uk")
    winners = scratch_path(spark, "registration-winners")
    rounds = 0
    while True:
        open_ = open_.transform(_materialize)
        if open_.isEmpty():
            break
        rounds += 1
        first_e = open_.groupBy("_ek").agg(F.min("seq").alias("seq"))
        first_u = open_.groupBy("_uk").agg(F.min("seq").alias("seq"))
        won_path = f"{winners}/{rounds:08d}"
        open_.join(first_e.select("seq"), "seq", "left_semi").join(
            first_u.select("seq"), "seq", "left_semi"
        ).write.parquet(won_path)
        won = spark.read.schema(_WINNERS).parquet(won_path)
        open_ = (
            open_.join(won.select("_ek"), "_ek", "left_anti")
            .join(won.select("_uk"), "_uk", "left_anti")
        )
    # Each round's winners are one folder of a single table, so the accepted
    # set is one scan however many rounds ran.
    if rounds:
        accepted = spark.read.schema(_WINNERS).option("recursiveFileLookup", "true").parquet(winners)
    else:
        accepted = spark.createDataFrame([], _WINNERS)

    by_e = accepted.select("_ek", F.col("seq").alias("_e_seq"))
    by_u = accepted.select("_uk", F.col("seq").alias("_u_seq"))
    return (
        flagged.join(by_e, "_ek", "left")
        .join(by_u, "_uk", "left")
        .withColumn(
            "verdict",
            _chain(
                (F.col("_too_long"), "TOO_LONG"),
                (F.col("_e_stored").isNotNull() | F.coalesce(F.col("_e_seq") < F.col("seq"), F.lit(False)), "EMAIL_TAKEN"),
                (F.col("_u_stored").isNotNull() | F.coalesce(F.col("_u_seq") < F.col("seq"), F.lit(False)), "USERNAME_TAKEN"),
                (F.col("_null"), "NULL_VALUE"),
            ),
        )
    )


def register_users(users: DataFrame, requests: DataFrame, last_user_id: int | None = None) -> Ingested:
    """Judge sign-up requests (see :func:`judge_sign_ups`) and insert the accepted users."""
    judged = judge_sign_ups(users, requests)
    last_id = last_issued_id(users, "user_id", last_user_id)
    numbered = _with_new_ids(judged, last_id)
    new_users = numbered.where(F.col("verdict") == ACCEPTED).select(
        F.col("new_id").alias("user_id"), "username", "password", "email", "created_at"
    )
    return Ingested(_verdicts(numbered), {"users": users.unionByName(new_users), "new_users": new_users}, last_id)


def reject_summary(verdicts: DataFrame, strict: bool = False) -> DataFrame:
    """Refused requests by reason: (verdict, sqlstate, n_rows, first_seq).

    In strict mode any refusal raises before the caller writes anything; the
    check reads only the small per-reason summary.
    """
    mapping = F.create_map(*[x for kv in SQLSTATE.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    summary = (
        verdicts.where(F.col("verdict") != ACCEPTED)
        .groupBy("verdict")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("seq").alias("first_seq"))
        .select(
            "verdict",
            F.coalesce(F.element_at(mapping, F.col("verdict")), F.lit(DEFAULT_SQLSTATE)).alias("sqlstate"),
            F.col("n_rows").cast("bigint"),
            F.col("first_seq").cast("bigint"),
        )
    )
    if strict:
        first = summary.orderBy("first_seq").first()
        if first is not None:
            raise RefusedRequests(
                f"{first['verdict']} (SQLSTATE {first['sqlstate']}) for seq {first['first_seq']} "
                f"and {first['n_rows']} request(s) in all"
            )
    return summary


class RefusedRequests(RuntimeError):
    """Raised in strict mode when any request of a batch is refused."""
