"""Phrase search, typing errors and the stored tables that both read."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from agora.operators import phrases
from agora.session import scratch_path

# made up for the test
POSTS = [
    (1, "the cat sat on the mat, the cat sat"),
    (2, "The CAT; sat! on_top the mat"),
    (3, "sat cat the"),
    (4, "a a a a"),
    (5, "Đường phố Hà Nội"),
    (6, "Đường phố ha nội"),
    (7, None),
    (8, " ...\n"),
    (9, "a b a b a b"),
]


@pytest.fixture(scope="module")
def index(spark):
    posts = spark.createDataFrame(POSTS, "post_id bigint, content string")
    return phrases.store_phrase_index(posts, scratch_path(spark, "phrases-test"))


def search(spark, index, *texts, k=10):
    queries = spark.createDataFrame(list(enumerate(texts)), "seq bigint, text string")
    found = {n: [] for n in range(len(texts))}
    for r in sorted(phrases.phrase_search(index, queries, k).collect(), key=lambda r: (r["seq"], r["rank"])):
        found[r["seq"]].append((r["post_id"], r["n_matches"]))
        assert r["rank"] == len(found[r["seq"]])
    return list(found.values())


def test_words_must_stand_together_and_in_order(spark, index):
    found = search(spark, index, "cat sat", '+the "Cat" -sat', "sat cat", "on the mat", "a a", "a b a", "duong pho ha noi", "cat dog")
    assert found == [[(1, 2), (2, 1)], [(1, 2), (2, 1)], [(3, 1)], [(1, 1)], [(4, 3)], [(9, 2)], [(5, 1), (6, 1)], []]


def test_single_words_empty_requests_and_repeats(spark, index):
    found = search(spark, index, "the", "", None, "!?", "THE", "on_top", POSTS[0][1], k=2)
    assert found == [[(1, 3), (2, 2)], [], [], [], [(1, 3), (2, 2)], [(2, 1)], [(1, 1)]]


def test_posts_with_common_words_apart_are_not_proposed(spark, monkeypatch):
    posts = [(n, "common filler word" if n % 2 else "word common") for n in range(200)] + [(200, "a common word")]
    stored = phrases.store_phrase_index(spark.createDataFrame(posts, "post_id bigint, content string"), scratch_path(spark, "apart-test"))
    looked_at, starts = spark.sparkContext.accumulator(0), phrases._starts
    seen = F.udf(lambda places: looked_at.add(1) or places, "array<int>")
    monkeypatch.setattr(phrases, "_starts", lambda offset: F.transform(seen(starts(offset)), lambda start: start))
    assert search(spark, stored, "common word") == [[(200, 1)]]
    assert 0 < looked_at.value < 10


def test_words_are_gathered_in_parts_of_limited_size(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BYTES_PER_PART", 20)
    repeated = spark.createDataFrame([*POSTS, (3, "the cat"), (None, "the cat")], "post_id bigint, content string")
    places = phrases.word_places(repeated)
    found = {(r["word"], r["next"]): r["places"] for r in places.where("post_id = 3").collect()}
    assert found == {("sat", "cat"): [0], ("cat", "the"): [1], ("the", None): [2], ("the", "cat"): [0], ("cat", None): [1]}
    plan = places._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "REPARTITION_BY_NUM" in plan and places.rdd.getNumPartitions() > 5


def test_searching_filters_words_in_the_scan(spark, index):
    plan = index.places.where("word = 'cat'")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(word,cat)" in plan


def by_comparing_all(typed, known):
    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    near = [(edits(typed, term), -n, term) for term, n in known if abs(len(term) - len(typed)) <= 3]
    near = [x for x in near if x[0] <= 3 and 2 * x[0] < len(typed)]
    return min(near)[2] if near else None
