"""Runnable jobs: each takes a session and the folder holding the tables.

Every function here reads the stored tables and feeds under ``root`` with
their declared schemas, runs one operator over the whole tables and returns
the result as a DataFrame. Jobs that write tables put them in a new folder
under the session's checkpoint folder (``spark.checkpoint.dir``), never
next to their input. The names match the operator they run.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.ids import last_issued_id
from agora.operators import (
    counters, erasure, feeds, friend_graph, influence, ingest, lookups, moments, phrases, reports, rows, search, stored_search, validation,
)
from agora.plans.clean_import import import_clean
from agora.plans.daily_ingest import run_daily_ingest
from agora.plans.index_refresh import refresh_index
from agora.plans.merge_accounts import merge_accounts
from agora.session import DEFAULT_NOW, scratch_path
from agora.sources import store
from agora.sources.store import bootstrap_namespace, write_tables
from agora.sources.tables import id_list, load_dataset, path_exists, read_table, table_path

# Query text of the single-query search jobs.
DEFAULT_QUERY = "mong sách quứng"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _erase_ids(spark: SparkSession, root: str) -> DataFrame:
    return id_list(_t(spark, root, "erase_requests"))


def _stored(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {n: _t(spark, root, n) for n in ("users", "posts", "comments", "likes", "friends")}


# --- reports -----------------------------------------------------------------

def user_activity_report(spark: SparkSession, root: str) -> DataFrame:
    """Per stored user: posts written, likes given, comments written."""
    return reports.user_activity_report(
        _t(spark, root, "users"), _t(spark, root, "posts"), _t(spark, root, "likes"), _t(spark, root, "comments")
    )


def user_activity_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per stored user and calendar month: posts written, likes given, comments written."""
    return reports.user_activity_by_month(
        _t(spark, root, "users"), _t(spark, root, "posts"), _t(spark, root, "likes"), _t(spark, root, "comments")
    )


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per sign-up month, how many users are still active in each later month."""
    return reports.cohort_retention(*[_t(spark, root, n) for n in ("users", "posts", "likes", "comments")])


def active_users_rolling(spark: SparkSession, root: str) -> DataFrame:
    """Per day, how many different users were active that day, in the last 7 days and in the last 30."""
    return reports.active_users_rolling(*[_t(spark, root, name) for name in ("users", "posts", "likes", "comments")])


def home_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every user's newest 20 posts written by their friends."""
    return feeds.home_feed(_t(spark, root, "users"), _t(spark, root, "posts"), _t(spark, root, "friends"))


def friend_suggestions(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For every user, the k people with whom they share the most friends and have no link yet."""
    return feeds.friend_suggestions(_t(spark, root, "users"), _t(spark, root, "friends"), k)


def friend_distance(spark: SparkSession, root: str) -> DataFrame:
    """For every friend request, over how many friendships its two users already know each other."""
    return friend_graph.friend_distances(_t(spark, root, "users"), _t(spark, root, "friends"), _t(spark, root, "friend_requests"))


def friend_core_numbers(spark: SparkSession, root: str) -> DataFrame:
    """For every user, how deep inside the friend network they sit."""
    return friend_graph.core_numbers(_t(spark, root, "users"), _t(spark, root, "friends"))


def author_influence(spark: SparkSession, root: str) -> DataFrame:
    """Every user's influence by the likes their posts get, likes of influential users weighing more."""
    return influence.author_influence(_t(spark, root, "users"), _t(spark, root, "posts"), _t(spark, root, "likes"))


def post_counters_at_comment(spark: SparkSession, root: str) -> DataFrame:
    """For every comment, the likes and comments its post had when it was written."""
    return moments.post_counters_at_comments(_t(spark, root, "comments"), _t(spark, root, "likes"))


def friend_graph_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Per stored user: friendship edges sent and received, and distinct users linked."""
    return reports.friend_graph_degrees(_t(spark, root, "users"), _t(spark, root, "friends"))


def most_active_users(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k most active users by posts + likes given + comments written."""
    return reports.most_active_users(user_activity_report(spark, root), k)


def top_engaged_posts(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k posts with the most stored likes plus comments."""
    return reports.top_engaged_posts(_t(spark, root, "posts"), k)


def engagement_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of the stored like and comment counters."""
    return reports.engagement_quantiles(_t(spark, root, "posts"))


def approx_distinct_likers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct users who asked to like each post."""
    return reports.approx_distinct_likers(_t(spark, root, "like_requests"))


# --- projections and lookups -----------------------------------------------

def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """The posts table with its declared schema, every row and column."""
    return _t(spark, root, "posts")


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Every user without the password column."""
    return lookups.user_profiles(_t(spark, root, "users"))


def post_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Posts with their stored counters."""
    return lookups.post_engagement(_t(spark, root, "posts"))


def posts_by_author(spark: SparkSession, root: str) -> DataFrame:
    """Posts of the users named in the erase requests."""
    return lookups.posts_by_author(_t(spark, root, "posts"), _erase_ids(spark, root))


def friend_edges_of(spark: SparkSession, root: str) -> DataFrame:
    """Edges sent or received by the users named in the erase requests."""
    return lookups.friend_edges_of(_t(spark, root, "friends"), _erase_ids(spark, root))


def identity_taken(spark: SparkSession, root: str) -> DataFrame:
    """For each sign-up request, whether its email and username are held by a stored user."""
    return lookups.identity_taken(_t(spark, root, "users"), _t(spark, root, "signup_requests"))


def friend_pair_lookup(spark: SparkSession, root: str) -> DataFrame:
    """For each friend request, whether a stored edge exists in either direction."""
    return lookups.friend_pair_lookup(_t(spark, root, "friends"), _t(spark, root, "friend_requests"))


def interactions_on_author_posts(spark: SparkSession, root: str) -> DataFrame:
    """Likes and comments on posts written by the users named in the erase requests."""
    return lookups.interactions_on_author_posts(
        _t(spark, root, "posts"), _t(spark, root, "likes"), _t(spark, root, "comments"), _erase_ids(spark, root)
    )


# --- rows ---------------------------------------------------------------------

def append_rows(spark: SparkSession, root: str) -> DataFrame:
    """Friend requests appended unchecked to the friends table, columns by name."""
    return rows.append_rows(_t(spark, root, "friends"), rows.requests_as_friends(_t(spark, root, "friend_requests")))


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """New post ids for every post request, after the largest stored post id, in seq order."""
    from agora.functions.ids import assign_ids as number, last_issued_id

    last = last_issued_id(_t(spark, root, "posts"), "post_id")
    return number(_t(spark, root, "post_requests").select("seq"), "seq", last).select("seq", "new_id")


# --- counters -----------------------------------------------------------------

def _removed(spark: SparkSession, root: str, table: str) -> DataFrame:
    posts, ids = _t(spark, root, "posts"), _erase_ids(spark, root)
    if table == "likes":
        marked = erasure.erase_likes(posts, _t(spark, root, "likes"), ids)
    else:
        marked = erasure.erase_comments(posts, _t(spark, root, "comments"), ids)
    return marked.where("removed")


def like_count_decrement(spark: SparkSession, root: str) -> DataFrame:
    """Like counters lowered for the likes that erasing the listed users removes."""
    return counters.like_count_decrement(_t(spark, root, "posts"), _removed(spark, root, "likes"))


def comment_count_decrement(spark: SparkSession, root: str) -> DataFrame:
    """Comment counters lowered for the comments that erasing the listed users removes."""
    return counters.comment_count_decrement(_t(spark, root, "posts"), _removed(spark, root, "comments"))


def counter_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Recounted counters per post and their drift from the stored ones."""
    return counters.counter_reconcile(_t(spark, root, "posts"), _t(spark, root, "likes"), _t(spark, root, "comments"))


def counter_repair(spark: SparkSession, root: str) -> DataFrame:
    """Write posts with recounted counters to a new folder; return the posts that changed."""
    repaired, changes = counters.counter_repair(
        _t(spark, root, "posts"), _t(spark, root, "likes"), _t(spark, root, "comments")
    )
    out = scratch_path(spark, "counter_repair")
    write_tables({"posts": repaired}, out)
    return changes


def validate_counter_changes(spark: SparkSession, root: str) -> DataFrame:
    """Reason per distinct change (NULL when valid); quarantined changes are written apart."""
    judged = counters.judge_counter_changes(_t(spark, root, "posts"), _t(spark, root, "counter_changes"))
    out = scratch_path(spark, "counter_changes")
    judged.where("reason IS NOT NULL").write.mode("errorifexists").parquet(f"{out}/quarantined.parquet")
    judged.where("reason IS NULL").drop("reason").write.mode("errorifexists").parquet(f"{out}/valid.parquet")
    return judged.select("seq", "reason")


def replay_counter_changes(spark: SparkSession, root: str) -> DataFrame:
    """Counters after applying the valid change feed in seq order with the zero floor.

    Invalid changes are set aside with their reason in a quarantine table
    before the valid ones are replayed.
    """
    posts, changes = _t(spark, root, "posts"), _t(spark, root, "counter_changes")
    judged = counters.judge_counter_changes(posts, changes)
    out = scratch_path(spark, "counter_replay")
    judged.where("reason IS NOT NULL").write.mode("errorifexists").parquet(f"{out}/quarantined.parquet")
    return counters.replay_counter_changes(posts, changes)


def feed_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Copies per seq of the two feeds that carry redelivered rows."""
    return counters.feed_copies(_t(spark, root, "like_requests"), "like_requests").unionByName(
        counters.feed_copies(_t(spark, root, "counter_changes"), "counter_changes")
    )


# --- validation ----------------------------------------------------------------

def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULLs in required columns of the stored tables."""
    return validation.check_not_null(_stored(spark, root))


def check_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Strings longer than their declared size."""
    return validation.check_lengths(_stored(spark, root))


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repeated keys, usernames, emails and like pairs."""
    return validation.check_unique_keys(_stored(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """References to users or posts that do not exist."""
    return validation.check_foreign_keys(_stored(spark, root))


def check_friend_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Stored edges the friend guard would have refused."""
    return validation.check_friend_pairs(_t(spark, root, "friends"))


def check_delete_restrict(spark: SparkSession, root: str) -> DataFrame:
    """Child rows blocking a plain delete of each listed user."""
    return validation.check_delete_restrict(_stored(spark, root), _erase_ids(spark, root))


def dataset_audit(spark: SparkSession, root: str) -> DataFrame:
    """Finding counts per table and check; flagged rows are quarantined by table and check."""
    return validation.dataset_audit(_stored(spark, root), quarantine_path=scratch_path(spark, "quarantine"))


def reject_summary(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Refused sign-up requests by reason; strict mode fails before anything is written."""
    result = ingest.register_users(_t(spark, root, "users"), _t(spark, root, "signup_requests"))
    summary = ingest.reject_summary(result.verdicts, strict=strict)
    return summary


# --- ingestion ------------------------------------------------------------------

def _write_result(spark: SparkSession, name: str, result: ingest.Ingested, tables: tuple[str, ...]) -> None:
    out = scratch_path(spark, name)
    write_tables({t: result.tables[t] for t in tables}, out)
    result.verdicts.write.mode("errorifexists").parquet(f"{out}/verdicts.parquet")


def register_users(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts and new ids for every sign-up request; users with accepted rows appended are written."""
    result = ingest.register_users(_t(spark, root, "users"), _t(spark, root, "signup_requests"))
    _write_result(spark, "register_users", result, ("users",))
    return result.verdicts


def ingest_posts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts and new ids for every post request; posts with accepted rows appended are written."""
    result = ingest.ingest_posts(_t(spark, root, "users"), _t(spark, root, "posts"), _t(spark, root, "post_requests"))
    _write_result(spark, "ingest_posts", result, ("posts",))
    return result.verdicts


def ingest_comments(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts and new ids for every comment request; comments and raised counters are written."""
    result = ingest.ingest_comments(
        _t(spark, root, "users"), _t(spark, root, "posts"), _t(spark, root, "comments"), _t(spark, root, "comment_requests")
    )
    _write_result(spark, "ingest_comments", result, ("comments", "posts"))
    return result.verdicts


def ingest_likes(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts and new ids for every distinct like request; likes and raised counters are written."""
    result = ingest.ingest_likes(
        _t(spark, root, "users"), _t(spark, root, "posts"), _t(spark, root, "likes"), _t(spark, root, "like_requests")
    )
    _write_result(spark, "ingest_likes", result, ("likes", "posts"))
    return result.verdicts


def ingest_friend_requests(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts and new ids for every friend request; friends with accepted edges appended are written."""
    result = ingest.ingest_friend_requests(
        _t(spark, root, "users"), _t(spark, root, "friends"), _t(spark, root, "friend_requests")
    )
    _write_result(spark, "ingest_friend_requests", result, ("friends",))
    return result.verdicts


def daily_ingest_run(spark: SparkSession, root: str) -> DataFrame:
    """All five feeds in order into one dataset, published all or nothing; verdict counts per feed."""
    return run_daily_ingest(spark, root, scratch_path(spark, "daily_ingest"))


def clean_import_run(spark: SparkSession, root: str) -> DataFrame:
    """The stored tables loaded as a dump into a dataset without any finding; refused rows with their reason."""
    return import_clean(spark, _stored(spark, root), scratch_path(spark, "clean_import"))


# --- erasure --------------------------------------------------------------------

def erase_likes(spark: SparkSession, root: str) -> DataFrame:
    """Every like, marked removed if erasing the listed users removes it."""
    return erasure.erase_likes(_t(spark, root, "posts"), _t(spark, root, "likes"), _erase_ids(spark, root)).select(
        "like_id", "post_id", "user_id", "removed"
    )


def erase_comments(spark: SparkSession, root: str) -> DataFrame:
    """Every comment, marked removed if erasing the listed users removes it."""
    return erasure.erase_comments(
        _t(spark, root, "posts"), _t(spark, root, "comments"), _erase_ids(spark, root)
    ).select("comment_id", "post_id", "user_id", "removed")


def erase_friendships(spark: SparkSession, root: str) -> DataFrame:
    """Every edge, marked removed if a listed user sent or received it."""
    return erasure.erase_friendships(_t(spark, root, "friends"), _erase_ids(spark, root)).select(
        "friendship_id", "user_id", "friend_id", "removed"
    )


def erase_posts(spark: SparkSession, root: str) -> DataFrame:
    """Every post, marked removed if a listed user wrote it."""
    return erasure.erase_posts(_t(spark, root, "posts"), _erase_ids(spark, root)).select("post_id", "user_id", "removed")


def post_delete_log(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Audit rows for the posts that erasing the listed users removes, appended to a post log table."""
    ds = load_dataset(spark, root)
    removed = erasure.erase_posts(ds.posts, _erase_ids(spark, root)).where("removed")
    log = erasure.post_delete_log(removed, now, last_issued_id(ds.post_logs, "log_id", ds.last_ids.get("post_logs")))
    ds.post_logs.unionByName(log).write.parquet(table_path(scratch_path(spark, "post_logs"), "post_logs"))
    return log


def erase_users(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Erase the listed users; the new dataset is published to a new folder; summary per table."""
    ds = load_dataset(spark, root)
    erased = erasure.erase_users(ds, _t(spark, root, "erase_requests"), now)
    location = scratch_path(spark, "erased")
    store.publish_dataset(erased, location)
    return erasure.table_summary(load_dataset(spark, location))


def erase_impact_report(spark: SparkSession, root: str) -> DataFrame:
    """Per listed user, what erasing that user alone would remove."""
    t = _stored(spark, root)
    return erasure.erase_impact_report(
        t["users"], t["posts"], t["likes"], t["comments"], t["friends"], _t(spark, root, "erase_requests")
    )


# --- search ---------------------------------------------------------------------

def fulltext_index(spark: SparkSession, root: str) -> DataFrame:
    """Postings (term, post_id, tf) over post content."""
    return search.fulltext_index(_t(spark, root, "posts"))


def _n_docs(posts: DataFrame) -> int:
    return int(search.count_documents(posts).first()["n_docs"])


def fulltext_search(
    spark: SparkSession, root: str, query: str = DEFAULT_QUERY, k: int = 10, require_all: bool = False, index_at: str | None = None
) -> DataFrame:
    """Top k posts for a query by TF-IDF score, from the index stored at ``index_at`` or else straight from the posts."""
    if index_at:
        return stored_search.search_index(stored_search.open_index(spark, index_at), query, k, require_all)
    posts = _t(spark, root, "posts")
    return search.fulltext_search(search.fulltext_index(posts), _n_docs(posts), query, k, require_all)


def fulltext_natural_language_search(spark: SparkSession, root: str, query: str = DEFAULT_QUERY, k: int = 10) -> DataFrame:
    """Relevance search as a natural-language full-text index answers it: stopwords out, relevance above 0."""
    posts = _t(spark, root, "posts")
    index = search.fulltext_index(posts, stopwords=search.INNODB_STOPWORDS)
    return search.fulltext_search(
        index, _n_docs(posts), query, k, stopwords=search.INNODB_STOPWORDS, positive_only=True
    )


def fulltext_search_batch(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ten posts for every comment request's text."""
    posts = _t(spark, root, "posts")
    queries = _t(spark, root, "comment_requests").select("seq", F.col("content").alias("text"))
    return search.fulltext_search_batch(search.fulltext_index(posts), _n_docs(posts), queries, k)


def fulltext_index_store(spark: SparkSession, root: str) -> DataFrame:
    """Store the index of the search posts; per term its statistics, read back from the stored index."""
    return stored_search.store_index(_t(spark, root, "search_posts"), scratch_path(spark, "search_index")).terms


def fulltext_index_refresh_run(spark: SparkSession, root: str) -> DataFrame:
    """Store the index of the posts and bring it up to date after erasures and new posts; per term its statistics."""
    users, posts, requests = (_t(spark, root, name) for name in ("users", "posts", "post_requests"))
    index = stored_search.store_index(posts, scratch_path(spark, "search_index"))
    return refresh_index(index, users, posts, _erase_ids(spark, root), requests, scratch_path(spark, "refreshed_index")).terms


def fulltext_search_ranked_pruned(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ten posts for every search request, from a stored index."""
    index = stored_search.store_index(_t(spark, root, "search_posts"), scratch_path(spark, "search_index"))
    return stored_search.ranked_search(index, _t(spark, root, "search_requests").select("seq", F.col("query").alias("text")), k)


def fulltext_phrase_search(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ten posts for every search request by how often they hold its words as a phrase."""
    index = phrases.store_phrase_index(_t(spark, root, "search_posts"), scratch_path(spark, "phrase_index"))
    return phrases.phrase_search(index, _t(spark, root, "search_requests").select("seq", F.col("query").alias("text")), k)


def fulltext_search_typo_tolerant(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ten posts for every search request, mistyped words corrected to words that posts hold."""
    index = stored_search.store_index(_t(spark, root, "search_posts"), scratch_path(spark, "search_index"))
    return stored_search.typo_tolerant_search(index, _t(spark, root, "search_requests").select("seq", F.col("query").alias("text")), k)


def approx_top_terms(spark: SparkSession, root: str) -> DataFrame:
    """The 100 terms held by the most posts."""
    return search.approx_top_terms(_t(spark, root, "posts"))


# --- datasets -------------------------------------------------------------------

def merge_accounts_run(spark: SparkSession, root: str) -> DataFrame:
    """Merge users who share an email and publish the merged tables; every row that was dropped or changed hands."""
    return merge_accounts(_stored(spark, root), scratch_path(spark, "merged"))


def publish_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Write the stored tables to a new folder, audit them there, report rows and findings."""
    has_log = path_exists(spark, table_path(root, "post_logs"))
    return store.publish_dataset(load_dataset(spark, root) if has_log else _stored(spark, root), scratch_path(spark, "published"))


def dataset_bootstrap(spark: SparkSession, root: str, database: str = "agora") -> DataFrame:
    """Create the namespace if missing and replace its six tables with typed copies."""
    location = scratch_path(spark, "warehouse")
    return bootstrap_namespace(spark, database, _stored(spark, root), location)


def profile_view_current(spark: SparkSession, root: str, database: str = "agora_profiles") -> DataFrame:
    """The profile view registered over the stored users, read by name after new sign-ups were appended to them."""
    users = _t(spark, root, "users")
    bootstrap_namespace(spark, database, {"users": users}, scratch_path(spark, "profiles"))
    view = store.register_profile_view(spark, database)
    new_users = ingest.register_users(users, _t(spark, root, "signup_requests")).tables["new_users"]
    new_users.select(*users.columns).write.insertInto(f"`{database}`.`users`")
    return spark.table(view)



# --- streaming ------------------------------------------------------------------

def _feed(root: str, name: str) -> str:
    return table_path(root, name)


def stream_signup_guard(spark: SparkSession, root: str) -> DataFrame:
    """Sign-up requests judged as a stream; accepted users appended to a sink."""
    from agora.streaming import jobs as streams

    return streams.stream_signup_guard(
        spark, _t(spark, root, "users"), _feed(root, "signup_requests"), scratch_path(spark, "stream_signup")
    )


def stream_post_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Post requests judged as a stream; accepted posts appended to a sink."""
    from agora.streaming import jobs as streams

    return streams.stream_post_ingest(
        spark, _t(spark, root, "users"), _t(spark, root, "posts"), _feed(root, "post_requests"),
        scratch_path(spark, "stream_posts"),
    )


def stream_comment_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Comment requests judged as a stream; accepted comments and counter increments kept."""
    from agora.streaming import jobs as streams

    return streams.stream_comment_ingest(
        spark, _t(spark, root, "users"), _t(spark, root, "posts"), _t(spark, root, "comments"),
        _feed(root, "comment_requests"), scratch_path(spark, "stream_comments"),
    )


def stream_like_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Like requests judged as a stream; accepted likes and counter increments kept."""
    from agora.streaming import jobs as streams

    return streams.stream_like_ingest(
        spark, _t(spark, root, "users"), _t(spark, root, "posts"), _t(spark, root, "likes"),
        _feed(root, "like_requests"), scratch_path(spark, "stream_likes"),
    )


def stream_trending_posts(spark: SparkSession, root: str) -> DataFrame:
    """The ten posts per day that gained the most likes, kept up to date from like requests read as a stream."""
    from agora.streaming import jobs as streams

    return streams.stream_trending_posts(
        spark, _t(spark, root, "users"), _t(spark, root, "posts"), _t(spark, root, "likes"),
        _feed(root, "like_requests"), scratch_path(spark, "stream_trending"),
    )


def stream_like_surge_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Days and posts with far more new likes than usual, from like requests read as a stream."""
    from agora.streaming import surges

    stored = [_t(spark, root, name) for name in ("users", "posts", "likes")]
    return surges.stream_like_surge_alerts(spark, *stored, _feed(root, "like_requests"), scratch_path(spark, "stream_surges"))


def stream_user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Every user's sessions from post, comment and like requests read as streams."""
    from agora.streaming import sessions

    feeds_by_kind = {kind: _feed(root, feed) for kind, feed in sessions.FEEDS.items()}
    return sessions.stream_user_sessions(spark, feeds_by_kind, scratch_path(spark, "stream_sessions"))


def stream_like_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Each valid new (user, post) pair of the like stream, once."""
    from agora.streaming import jobs as streams

    return streams.stream_like_dedup(
        spark, _t(spark, root, "users"), _t(spark, root, "posts"), _t(spark, root, "likes"),
        _feed(root, "like_requests"), scratch_path(spark, "stream_like_pairs"),
    )


def stream_friend_guard(spark: SparkSession, root: str) -> DataFrame:
    """Friend requests judged as a stream with per-pair state."""
    from agora.streaming import jobs as streams

    return streams.stream_friend_guard(
        spark, _t(spark, root, "users"), _t(spark, root, "friends"), _feed(root, "friend_requests"),
        scratch_path(spark, "stream_friends"),
    )


def stream_counters(spark: SparkSession, root: str) -> DataFrame:
    """Live post counters from the change feed read as a stream."""
    from agora.streaming import jobs as streams

    return streams.stream_counters(spark, _t(spark, root, "posts"), _feed(root, "counter_changes"), scratch_path(spark, "stream_counters"))


def stream_activity_report(spark: SparkSession, root: str) -> DataFrame:
    """The activity report kept live from posts, likes and comments read as streams."""
    from agora.streaming import jobs as streams

    return streams.stream_activity_report(
        spark, _t(spark, root, "users"), _feed(root, "posts"), _feed(root, "likes"), _feed(root, "comments"),
        scratch_path(spark, "stream_report"),
    )


def stream_fulltext_index(spark: SparkSession, root: str) -> DataFrame:
    """The search index maintained from posts read as a stream."""
    from agora.streaming import jobs as streams

    return streams.stream_fulltext_index(spark, _feed(root, "posts"), scratch_path(spark, "stream_index"))


def stream_erase_users(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Erase requests applied as a stream, one published dataset version per micro-batch."""
    from agora.streaming import jobs as streams

    return streams.stream_erase_users(
        spark, load_dataset(spark, root), _feed(root, "erase_requests"), scratch_path(spark, "stream_erase"), now
    )
