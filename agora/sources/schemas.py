"""Declared schemas of the stored tables and the request feeds.

Every table is read with its schema here, never inferred. Ids are 64-bit,
counters are 64-bit and nullable, times are UTC timestamps.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampType()
_I = T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


USERS = _schema(("user_id", _L), ("username", _S), ("password", _S), ("email", _S), ("created_at", _TS))
POSTS = _schema(
    ("post_id", _L), ("user_id", _L), ("content", _S),
    ("like_count", _L), ("comment_count", _L), ("created_at", _TS),
)
COMMENTS = _schema(("comment_id", _L), ("post_id", _L), ("user_id", _L), ("content", _S), ("created_at", _TS))
LIKES = _schema(("like_id", _L), ("post_id", _L), ("user_id", _L), ("created_at", _TS))
FRIENDS = _schema(("friendship_id", _L), ("user_id", _L), ("friend_id", _L), ("status", _S), ("created_at", _TS))
POST_LOGS = _schema(("log_id", _L), ("post_id", _L), ("post_content", _S), ("deleted_at", _TS))

SIGNUP_REQUESTS = _schema(("seq", _L), ("username", _S), ("password", _S), ("email", _S), ("created_at", _TS))
POST_REQUESTS = _schema(("seq", _L), ("user_id", _L), ("content", _S), ("created_at", _TS))
COMMENT_REQUESTS = _schema(("seq", _L), ("post_id", _L), ("user_id", _L), ("content", _S), ("created_at", _TS))
LIKE_REQUESTS = _schema(("seq", _L), ("user_id", _L), ("post_id", _L), ("created_at", _TS))
FRIEND_REQUESTS = _schema(("seq", _L), ("user_id", _L), ("friend_id", _L), ("status", _S), ("created_at", _TS))
COUNTER_CHANGES = _schema(("seq", _L), ("post_id", _L), ("kind", _S), ("delta", _I), ("ts", _TS))
ERASE_REQUESTS = _schema(("seq", _L), ("user_id", _L), ("requested_at", _TS))
SEARCH_POSTS = _schema(("post_id", _L), ("user_id", _L), ("content", _S), ("created_at", _TS))
SEARCH_REQUESTS = _schema(("seq", _L), ("query", _S), ("requested_at", _TS))

SCHEMAS: dict[str, T.StructType] = {
    "users": USERS,
    "posts": POSTS,
    "comments": COMMENTS,
    "likes": LIKES,
    "friends": FRIENDS,
    "post_logs": POST_LOGS,
    "signup_requests": SIGNUP_REQUESTS,
    "post_requests": POST_REQUESTS,
    "comment_requests": COMMENT_REQUESTS,
    "like_requests": LIKE_REQUESTS,
    "friend_requests": FRIEND_REQUESTS,
    "counter_changes": COUNTER_CHANGES,
    "erase_requests": ERASE_REQUESTS,
    "search_posts": SEARCH_POSTS,
    "search_requests": SEARCH_REQUESTS,
}

# The six stored tables, parents before children, and the key of each.
STORED_TABLES = ("users", "posts", "comments", "likes", "friends", "post_logs")
PRIMARY_KEYS = {
    "users": "user_id",
    "posts": "post_id",
    "comments": "comment_id",
    "likes": "like_id",
    "friends": "friendship_id",
    "post_logs": "log_id",
}

# Required (NOT NULL) columns of the stored tables, key first.
REQUIRED_COLUMNS = {
    "users": ("user_id", "username", "password", "email"),
    "posts": ("post_id", "user_id", "content"),
    "comments": ("comment_id", "post_id", "user_id", "content"),
    "likes": ("like_id", "post_id", "user_id"),
    "friends": ("friendship_id", "user_id", "friend_id"),
    "post_logs": ("log_id", "post_id", "post_content"),
}

# Declared sizes: (table, column) -> (limit, unit). Characters are code points.
CHAR = "chars"
BYTES = "bytes"
MAX_TEXT_BYTES = 65535
LENGTH_LIMITS = {
    ("users", "username"): (50, CHAR),
    ("users", "password"): (255, CHAR),
    ("users", "email"): (100, CHAR),
    ("posts", "content"): (MAX_TEXT_BYTES, BYTES),
    ("comments", "content"): (MAX_TEXT_BYTES, BYTES),
    ("friends", "status"): (20, CHAR),
    ("post_logs", "post_content"): (MAX_TEXT_BYTES, BYTES),
}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("posts", "user_id", "users", "user_id"),
    ("comments", "post_id", "posts", "post_id"),
    ("comments", "user_id", "users", "user_id"),
    ("likes", "post_id", "posts", "post_id"),
    ("likes", "user_id", "users", "user_id"),
    ("friends", "user_id", "users", "user_id"),
    ("friends", "friend_id", "users", "user_id"),
)

DEFAULT_FRIEND_STATUS = "pending"
