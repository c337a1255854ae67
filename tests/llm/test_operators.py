"""The other corpus operators on small rows: exact answers, odd rows and empty tables."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter
from importlib.resources import files

import numpy as np
import pytest

from agora.llm import decontamination, html_extraction, licenses, line_dedup, mixing, quality, sharding, simhash
from agora.llm.html_blocks import leaf_blocks
from agora.llm.repeats import Rolling
from tests.llm.conftest import invented

OPERATORS = {
    "licences": licenses.scan_licences,
    "lines": line_dedup.remove_shared_lines,
    "quality": quality.judge_quality,
    "near-duplicates": simhash.near_duplicates,
    "mixing": mixing.mixing_probabilities,
    "shards": sharding.shard_documents,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_comes_back_once(odd_docs, odd_rows, no_docs, name):
    assert len(OPERATORS[name](odd_docs).collect()) == len(odd_rows)
    assert OPERATORS[name](no_docs).collect() == []


def test_licence_phrases_and_texts(spark):
    texts = [
        "Released under the MIT License, not the mit-license.",
        "We say: permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "GENERAL public\nlicense general public licenses",
        "the license of the work",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r["row"]["doc_id"]: r["scan"] for r in licenses.scan_licences(docs).collect()}
    assert (found[0].n_words, found[0].n_base, found[0].first_word, found[0].last_word, found[0].labels) == (9, 2, 3, 7, ["mit"])
    assert found[1].n_base == 0 and found[1].labels == ["isc"] and found[1].spans[0].start == 2
    assert (found[2].n_base, found[2].base_labels) == (1, ["gpl"])
    assert found[3].labels == [] and found[3].score == 0


def test_full_licence_texts_get_their_own_label_alone(spark):
    folder = files("agora.llm") / "licence_texts"
    full = {name: (folder / f"{name}.txt").read_text("utf-8") for name in licenses.FULL_TEXTS}
    later = full["mit"][full["mit"].index("IN NO EVENT") :]
    notice = "Sold without any implied warranty of merchantability or fitness for a particular purpose."
    rows = [*full.items(), ("later part", later), ("notice", notice)]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    found = {r["row"]["doc_id"]: r["scan"] for r in licenses.scan_licences(docs).collect()}
    for name, label in licenses.FULL_TEXTS.items():
        assert [(s.label, s.start, s.stop) for s in found[name].spans] == [(label, 0, found[name].n_words)]
    assert found["mit"].labels == found["later part"].labels == ["mit"] and found["notice"].labels == []


def test_everyday_sentences_quote_no_licence(spark):
    plain = ["If a copy of the letter was lost", "in the hope that it will help many people", "You may obtain a copy of the report"]
    notices = {"Photos licensed under CC BY-SA 4.0.": "cc-by-sa", "subject to the terms of the Mozilla Public License": "mpl"}
    docs = spark.createDataFrame([(t,) for t in [*plain, *notices]], "text string")
    found = {r["row"]["text"]: r["scan"].labels for r in licenses.scan_licences(docs).collect()}
    assert found == {t: [] for t in plain} | {t: [label] for t, label in notices.items()}


def test_automaton_finds_the_longest_stretches():
    automaton = licenses.LicenceAutomaton({"x": "a b c d e f g", "y": "q c d e f g h i"})
    words = licenses.word_numbers("z a b c d e f g h i z c d e f g")
    assert list(automaton.matches(words)) == [(1, 8, {"x"}), (3, 10, {"y"}), (11, 16, {"x", "y"})]


def test_aligned_lines_go_from_the_later_document(spark):
    lines = [invented(i, 12).replace("\n", "") for i in range(40)]
    texts = ["\n".join(lines[:10]), "\n".join([lines[20], *lines[3:7], lines[21], "short"]), "\n".join([*lines[30:33], "short"]), lines[20] + "\n" + lines[35]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    kept = {r["row"]["doc_id"]: r["kept"].split("\n") for r in line_dedup.remove_shared_lines(docs).collect()}
    assert kept == {0: lines[:10], 1: [lines[20], lines[21], "short"], 2: [*lines[30:33], "short"], 3: [lines[35]]}


def test_frequent_lines_go_next_to_rarer_ones(spark):
    frequent, rare = (invented(i, 12).replace("\n", "") for i in (50, 51))
    texts = [frequent, frequent, f"{rare}\n{frequent}", rare]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    kept = {r["row"]["doc_id"]: r["kept"] for r in line_dedup.remove_shared_lines(docs).collect()}
    assert kept == {0: frequent, 1: "", 2: rare, 3: ""}


def test_blocks_of_short_lines_go_where_the_lines_first_stood_apart(spark):
    x, y = (invented(i, 6) for i in (52, 53))
    docs = spark.createDataFrame(list(enumerate([x, y, f"{x}\n{y}", f"{x}\n{y}"])), "doc_id int, text string")
    kept = {r["row"]["doc_id"]: r["kept"] for r in line_dedup.remove_shared_lines(docs).collect()}
    assert kept == {0: x, 1: y, 2: f"{x}\n{y}", 3: ""}


def test_removed_lines_are_those_of_plain_search(spark):
    """Lines of one to twelve words, padded with blanks and tabs, drawn from a small stock."""
    draw = random.Random(8)
    stock = [invented(i, i % 12 + 1).replace("\n", "").replace(" ", draw.choice([" ", "   ", " \t "])) for i in range(30)]
    stock += ["Total" + " " * 13 + "5", "", "  "]
    docs = [(i, [draw.choice(stock) for _ in range(draw.randint(0, 12))]) for i in range(60)]
    filled = {i: [line.strip() for line in lines if line.strip()] for i, lines in docs}
    first: dict[tuple, int] = {}
    left = {}
    for i, lines in filled.items():
        blocks = [(a, b) for a in range(len(lines)) for b in range(a + 1, len(lines) + 1) if len(" ".join(lines[a:b]).split()) >= 10]
        gone = {n for a, b in blocks if first.setdefault(tuple(lines[a:b]), i) < i for n in range(a, b)}
        left[i] = [line for n, line in enumerate(lines) if n not in gone]
    rows = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in docs], "doc_id int, text string")
    kept = {r["row"]["doc_id"]: r["kept"] for r in line_dedup.remove_shared_lines(rows).collect()}
    assert {i: [line.strip() for line in text.split("\n") if line.strip()] for i, text in kept.items()} == left


def test_quality_rejects_what_strays_from_its_language(spark):
    common = "the of and to in is that it was for on are with as they at be this from have".split()
    draw = np.random.default_rng(5)
    text = lambda: " ".join(draw.choice(common) if draw.random() < 0.5 else invented(int(draw.integers(1e6)), 1).strip() for _ in range(150))
    rows = [(i, text(), "en") for i in range(60)] + [(60, "#### $$$ 123 %%% " * 60, "en"), (61, "too short", "en")]
    rows.append((62, " ".join(invented(i, 1).upper() for i in range(5000, 5150)), "en"))
    kept = {r["row"]["doc_id"]: r["kept"] for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id int, text string, lang string")).collect()}
    assert all(kept[i] for i in range(60)) and not any(kept[i] for i in (60, 61, 62))


@pytest.mark.parametrize("crowded", [0, 32])
def test_all_close_fingerprints_are_linked(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    draw = np.random.default_rng(3)
    base = draw.integers(-(2**63), 2**63 - 1, 40)
    prints = {int(b) ^ int(np.int64(f)) for b in base for f in (0, 1, 6, 1 << 40, (1 << 40) + 2, -(2**63), 7 << 20)} | {0, -1}
    rows = spark.createDataFrame([(p,) for p in prints], "simhash bigint")
    links = {frozenset(r) for r in simhash.close_links(rows).collect()}
    parent = {p: p for p in prints}

    def root(p: int) -> int:
        while parent[p] != p:
            p = parent[p]
        return p

    for link in links:
        a, b = map(root, link)
        parent[a] = b
    for a in prints:
        assert all(root(a) == root(b) for b in prints if ((a ^ b) & (2**64 - 1)).bit_count() <= 2)


def test_one_document_of_each_group_stays(odd_docs, odd_rows):
    kept = [r["doc_id"] for r in simhash.without_near_duplicates(odd_docs).collect()]
    assert {1, 2, 9, 11} <= set(kept) and len(kept) == len(set(kept))
    assert kept.count(0) == 1 and 3 not in kept and 4 not in kept


def test_items_are_found_with_small_edits(spark, odd_docs, no_docs):
    item = invented(77, 40).replace("\n", "")
    words = item.split()
    edited = " ".join([*words[:20], "changed", *words[21:]]).upper()
    docs = [(1, invented(5, 3000) + " " + edited + " " + invented(6, 3000)), (2, " ".join(words[:20])), (3, None), (4, item)]
    docs = spark.createDataFrame(docs, "doc_id int, text string")
    items = spark.createDataFrame([(7, item), (8, "too short"), (9, None), (None, invented(78, 300))], "item_id int, text string")
    found = {r["row"]["doc_id"]: [f["item_id"] for f in r["found"]] for r in decontamination.find_test_items(docs, items).collect()}
    assert found == {1: [7], 2: [], 3: [], 4: [7]}
    assert decontamination.without_test_items(odd_docs, items.limit(0)).columns == odd_docs.columns
    assert decontamination.find_test_items(no_docs, items).isEmpty()


def test_items_of_one_shingle_are_not_missed(spark):
    texts = invented(9, 20_000).split()
    items = [(i, " ".join(texts[20 * i : 20 * i + 5])) for i in range(1000)]
    items = spark.createDataFrame([*items, items[0]], "item_id int, text string")
    docs = spark.createDataFrame([(1, " ".join(texts)), (2, "")], "doc_id int, text string")
    found = {r["row"]["doc_id"]: [f["item_id"] for f in r["found"]] for r in decontamination.find_test_items(docs, items).collect()}
    assert sorted(found[1]) == [0, *range(1000)] and found[2] == []


def test_items_found_are_those_of_plain_counting(spark):
    draw = random.Random(4)
    pool = [invented(i, draw.randint(3, 70)) for i in range(40)]
    docs = [(i, " ".join(draw.choices(pool, k=draw.randint(0, 4)) + [invented(100 + i, draw.randint(0, 90))])) for i in range(60)]
    docs += [(60, docs[5][1]), (None, docs[6][1]), (5, docs[5][1])]

    def shingles(text: str) -> set:
        words = text.split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    def share(item: str, text: str) -> float:
        return len(shingles(item) & shingles(text)) / max(len(shingles(item)), 1)

    wanted = Counter((d, i) for d, text in docs for i, item in enumerate(pool) if share(item, text) >= 0.8)
    items = spark.createDataFrame(list(enumerate(pool)), "item_id int, text string")
    rows = decontamination.find_test_items(spark.createDataFrame(docs, "doc_id int, text string"), items).collect()
    assert Counter((r["row"]["doc_id"], f["item_id"]) for r in rows for f in r["found"]) == wanted and len(rows) == len(docs)


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rows = [(i, invented(i % 3000, 20)) for i in range(4000)]
    placed = sharding.shard_documents(spark.createDataFrame(rows, "doc_id int, text string"), 8).collect()
    sizes, slots, shards = Counter(), {}, {}
    for r in placed:
        sizes[r["shard"]] += len(r["text"].encode()) + 1
        slots.setdefault(r["shard"], []).append(r["slot"])
        shards.setdefault(r["text"], set()).add(r["shard"])
    assert max(sizes.values()) < 1.03 * min(sizes.values()) and len(sizes) == 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())


def test_mixture_meets_targets_both_ways(spark, monkeypatch):
    cells = [(s, lang, t, 100.0 * (i + 1)) for i, (s, lang, t) in enumerate((s, lang, t) for s in "ab" for lang in "xy" for t in "pq")]
    cells = spark.createDataFrame(cells, "source string, lang string, topic string, tokens double")
    targets = {"source": {"a": 500.0, "b": 700.0}, "lang": {"x": 600.0, "y": 600.0}, "topic": {"p": 550.0, "q": 650.0}}
    frames = {name: spark.createDataFrame(list(t.items()), f"{name} string, target double") for name, t in targets.items()}
    for limit in (0, 1000):
        monkeypatch.setattr(mixing, "LOCAL_CELLS", limit)
        fitted = mixing.rake(cells, frames, 0.3).toPandas()
        for name, target in targets.items():
            assert fitted.groupby(name)["weight"].sum().to_dict() == pytest.approx(target, rel=0.02)


def test_what_rare_topics_lack_falls_to_the_others(spark):
    rows = [(i, invented(i, 40) + " @" * (i % 25 == 0), "xy"[i % 2], "ab"[i // 2 % 2]) for i in range(400)]
    mixed = mixing.mixing_probabilities(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")).toPandas()
    mixed["wanted"] = mixed["n_tokens"] * mixed["probability"]
    contact = mixed["topic"] == "contact"
    tokens, rare = mixed["n_tokens"].sum(), mixed["n_tokens"][contact].sum()
    assert contact.sum() == 16 and mixed["wanted"][contact].sum() == pytest.approx(rare, rel=0.02)
    assert mixed["wanted"].sum() == pytest.approx(0.7 * tokens, rel=0.01)
    for name in ("source", "lang"):
        assert mixed.groupby(name)["wanted"].sum().tolist() == pytest.approx([0.35 * tokens] * 2, rel=0.02)


def test_main_text_of_held_out_pages():
    model = html_extraction.trained_model()
    pages = [html_extraction.labelled_page(seed) for seed in range(90_000, 90_200)]
    right = sum(set(model.main_text(html).split("\n")) - {""} == main for html, main in pages)
    assert right >= 190


def test_pages_with_odd_rows(spark):
    page = "<body><nav><a href=x>Home</a></nav><article><p>One &amp;\n <b>two</b><p>Three.</article><div class=comments>Nice!</div>"
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (1, page)], "page_id int, html string")
    got = sorted((r["row"]["page_id"], r["text"]) for r in html_extraction.extract_main_text(pages).collect())
    assert got == [(1, "One & two\nThree."), (1, "One & two\nThree."), (2, ""), (3, "")]
    assert [b.text for b in leaf_blocks("<ul><li>a<li>b</ul><script>var t='</p>'</script>c<br>d")] == ["a", "b", "c d"]


def test_deeply_nested_and_clashing_pages(spark):
    model = html_extraction.trained_model()
    nested = "".join(f'<div class="x{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}">{i}' for i in range(20_000)) + "</section>" * 20_000
    tracemalloc.start()
    model.main_text(nested)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6
    pages = spark.createDataFrame([("a", "b", "<article><p>Words of some length stand here.</p></article>")], "text string, row string, html string")
    assert [tuple(r["row"]) for r in html_extraction.extract_main_text(pages).collect()] == [("a", "b")]
    assert html_extraction.extract_main_text(pages.limit(0)).collect() == []
