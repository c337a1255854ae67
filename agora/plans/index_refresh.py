"""Keeping a stored full-text index current while users are erased and posts come in."""

from __future__ import annotations

from pyspark.sql import DataFrame

from agora.functions.ids import last_issued_id
from agora.operators import erasure, ingest, stored_search
from agora.operators.stored_search import StoredIndex


def refresh_index(
    index: StoredIndex, users: DataFrame, posts: DataFrame, erased_users: DataFrame, requests: DataFrame, location: str
) -> StoredIndex:
    """The index of ``posts`` after erasing ``erased_users`` and accepting post ``requests``, written to ``location``.

    Requests are judged against the users that are left. Posts that stay although they
    share the id of an erased one are indexed again.
    """
    marked = erasure.erase_posts(posts, erased_users)
    removed, left = marked.where("removed").drop("removed"), marked.where("NOT removed").drop("removed")
    users_left = users.join(erased_users, "user_id", "left_anti")
    new = ingest.ingest_posts(users_left, left, requests, last_issued_id(posts, "post_id")).tables["new_posts"]
    twins = left.join(removed.select("post_id").distinct(), "post_id", "left_semi").select("post_id", "content")
    added = new.select("post_id", "content").unionByName(twins)
    return stored_search.update_index(index, added, removed.select("post_id", "content").unionByName(twins), location)
