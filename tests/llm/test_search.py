"""Vector and word search against comparing every pair."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from agora.llm import lexical_search, nearest_vectors
from agora.llm.lexical_search import rank_documents

VECTORS = "vec_id bigint, embedding array<float>, row string, cell int"


def by_comparing_all(rows, query_id, k):
    own = next(v for i, v in rows if i == query_id)
    scores = {i: float(np.dot(np.float64(own), np.float64(v))) for i, v in rows if i != query_id}
    return sorted(scores.items(), key=lambda found: (-found[1], found[0]))[:k]


def test_small_tables_are_searched_exactly(spark):
    draw = np.random.default_rng(1)
    rows = [(i, [float(np.float32(x)) for x in draw.normal(size=6) * (1 + i % 3)]) for i in range(60)]
    rows += [(100 + i, rows[7][1]) for i in range(30)]  # copies, which tie
    odd = [(200, None), (201, [0.0] * 6), (202, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (203, [math.inf] * 6), (204, [math.nan] * 6)]
    odd += [(205, [9.0, 9.0]), (None, rows[7][1]), rows[3], rows[7], (206, [])]
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows + odd], VECTORS).repartition(5)
    found = nearest_vectors.nearest_vectors(table, table, k=8).collect()
    assert len(found) == len(rows) * 8
    for query_id, _ in rows:
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query_id)
        expected = by_comparing_all(rows, query_id, 8)
        assert [r[:2] for r in own] == [(n + 1, i) for n, (i, _) in enumerate(expected)]
        assert [r[2] for r in own] == pytest.approx([score for _, score in expected], abs=1e-12)


def test_most_neighbours_are_found_through_cells(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "TASK_ENTRIES", 100)
    monkeypatch.setattr(nearest_vectors, "TASK_QUERIES", 40)
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(40, 16))
    points = centres[draw.integers(0, 40, 4000)] + 0.3 * draw.normal(size=(4000, 16))
    points[:1300] = centres[0] + 0.01 * draw.normal(size=(1300, 16))  # a third crowds one place
    rows = [(i, [float(np.float32(x)) for x in p]) for i, p in enumerate(points)]
    table = spark.createDataFrame([(*r, "", 0) for r in rows], VECTORS)
    found = {(r["query_id"], r["vec_id"]) for r in nearest_vectors.nearest_vectors(table, table.where("vec_id % 50 = 0"), k=10).collect()}
    true = {(q, i) for q in range(0, 4000, 50) for i, _ in by_comparing_all(rows, q, 10)}
    assert len(found) == len(true) and len(found & true) >= 0.9 * len(true)


def test_pairs_of_centroids_come_in_order_of_distance():
    draw = np.random.default_rng(3)
    near, far, sizes = draw.normal(size=7), draw.normal(size=9), draw.integers(0, 3, (7, 9))
    visited = list(nearest_vectors.visits(near, far, sizes.tolist(), math.inf))
    assert len(visited) == np.count_nonzero(sizes)
    total = [near[i] + far[j] for i, j in visited]
    assert total == sorted(total)
    few = list(nearest_vectors.visits(near, far, sizes.tolist(), 10))
    assert sum(sizes[i, j] for i, j in few[:-1]) < 10 <= sum(sizes[i, j] for i, j in few)


def terms_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def ranked(docs, question, k):
    bags = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    found = []
    for doc_id, bag in bags:
        length_part = 100 - 50 + (50 * bag.total() * n_docs) // n_terms
        score = 0
        for term in set(terms_of(question)) & set(bag):
            df = sum(term in b for _, b in bags)
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
            score += weight * ((1000000000 * bag[term]) // (1000 * bag[term] + 20 * length_part))
        if score and doc_id is not None:
            found.append((-score, doc_id))
    return [(n + 1, doc_id, -score) for n, (score, doc_id) in enumerate(sorted(found)[:k])]


@pytest.mark.parametrize("small", [False, True])
def test_ranking_equals_scoring_each_document(spark, odd_docs, odd_rows, monkeypatch, small):
    if small:  # many blocks and tiles, and a bound that cuts vocabularies
        for name, value in {"BLOCK_BYTES": 2000, "TILE_QUESTIONS": 2, "TILE_DOCUMENTS": 3, "EXACT": 2**35}.items():
            monkeypatch.setattr(lexical_search, name, value)
    texts = [r[1] for r in odd_rows]
    questions = [texts[1], "ONE", texts[2][:90], "żółć! 漢字", "", None, "...", texts[1], "Żółć", "absent words"]
    items = spark.createDataFrame([*enumerate(questions), (None, "one")], "item_id bigint, text string")
    found = rank_documents(odd_docs, items, k=5).collect()
    for item_id, question in [*enumerate(questions), (None, "one")]:
        own = sorted((r["rank"], r["doc_id"], r["score"]) for r in found if r["item_id"] == item_id)
        assert own == ranked([(r[0], r[1]) for r in odd_rows], question, 5)


def test_empty_tables(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "one")], "item_id bigint, text string")
    assert rank_documents(no_docs, items).collect() == rank_documents(odd_docs, items.limit(0)).collect() == []
    vectors = spark.createDataFrame([], VECTORS)
    assert nearest_vectors.nearest_vectors(vectors, vectors).collect() == []
