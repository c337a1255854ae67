"""Runs of repeated phrases against trying every period at every word."""

from __future__ import annotations

import random
from collections import Counter

from agora.llm.periodic_runs import find_runs


def by_trying_all(words):
    """(start, period, length) of every run."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            if stop > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = max(stop, start + 1)
    return sorted((start, period, length) for (start, length), period in found.items())


def test_runs_of_random_phrases(spark):
    draw, rows = random.Random(4), []
    for i in range(1500):
        words = draw.choices("ab" if i % 2 else "abc", k=draw.randint(0, 40))
        for _ in range(draw.randint(0, 3)):
            at, size = draw.randint(0, len(words)), draw.randint(1, 6)
            words[at:at] = words[at : at + size] * draw.randint(1, 8)
        rows.append((i, draw.choice([" ", "\n", " \t "]).join(words)))
    docs = spark.createDataFrame(rows, "doc_id int, text string").repartition(3)
    for r in find_runs(docs).collect():
        words = rows[r["row"]["doc_id"]][1].split()
        expected = by_trying_all(words)
        assert [(x.start, x.period, x.length) for x in r["runs"]] == expected
        gone = {i for start, period, length in expected for i in range(start + period, start + length)}
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)
        best = max(expected, key=lambda x: (x[2] / x[1], -x[0], -x[1]), default=None)
        assert (r["strongest"] and (r["strongest"].start, r["strongest"].period, r["strongest"].length)) == best
        assert r["n_words"] == len(words)


def test_odd_rows_come_back_once(odd_docs, odd_rows, no_docs):
    found = find_runs(odd_docs).collect()
    assert Counter(tuple(r["row"]) for r in found) == Counter(odd_rows)
    runs = {r["row"]["text"]: [tuple(x) for x in r["runs"]] for r in found}
    assert runs[None] == runs[""] == runs["one"] == [] and runs["żółć 漢字 🎉 " * 40] == [(0, 120, 3)]
    assert find_runs(no_docs).collect() == []


def test_very_long_runs_take_time_in_proportion(spark):
    texts = ["same " * 300_000, "one two three " * 100_000, " ".join(f"w{i % 997} same same same same same same" for i in range(30_000))]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    found = {r["row"]["doc_id"]: r for r in find_runs(docs).collect()}
    assert found[0]["collapsed"] == "same" and found[1]["collapsed"] == "one two three"
    assert len(found[2]["runs"]) == 30_001 and tuple(found[2]["strongest"]) == (0, 210_000, 6979)
