"""Passage and byte de-duplication against plain counting of all windows."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from agora.llm.long_matches import RunLengthIndex, remove_repeated_bytes, repeated_bytes
from agora.llm.substring_dedup import WaveletMatrix, earlier_windows, remove_earlier_passages, suffix_order


def order_of(row: tuple) -> float:
    return float("inf") if row[0] is None else row[0]


@pytest.mark.parametrize("crowd", [1, 1000])
def test_words_seen_in_an_earlier_document_go(odd_docs, odd_rows, crowd):
    first: dict[tuple, float] = {}
    split = [((row[1] or "").split(), order_of(row)) for row in odd_rows]
    for words, doc in split:
        for i in range(len(words) - 12):
            window = tuple(words[i : i + 13])
            first[window] = min(first.get(window, float("inf")), doc)
    expected = Counter()
    for words, doc in split:
        gone = {j for i in range(len(words) - 12) if first[tuple(words[i : i + 13])] < doc for j in range(i, i + 13)}
        expected[None if doc == float("inf") else doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    got = remove_earlier_passages(odd_docs, crowd=crowd).select("row.doc_id", "n_words", "n_removed", "kept").collect()
    assert Counter(map(tuple, got)) == expected
    assert sum(r["n_removed"] for r in got) > 500


@pytest.mark.parametrize("crowd", [1, 1000])
def test_bytes_that_repeat_anywhere_go(odd_docs, odd_rows, crowd):
    texts = [(row[0], (row[1] or "").encode()) for row in odd_rows]
    counts = Counter(text[i : i + 200] for _, text in texts for i in range(len(text) - 199))
    expected = Counter()
    for doc, text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if counts[text[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        spans = sum(g and not before for before, g in zip(b"\0" + gone, gone))
        expected[doc, len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)] += 1
    got = remove_repeated_bytes(odd_docs, crowd=crowd).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    assert Counter((*r[:4], bytes(r[4])) for r in got) == expected


def test_empty_tables(no_docs):
    assert remove_earlier_passages(no_docs).count() == remove_repeated_bytes(no_docs).count() == 0


def test_segments_without_a_common_window_have_no_runs():
    segments, ones = [b"abcdefgh", b"bcdefghi", b"xyz12345"], np.ones(3, int)
    assert list(repeated_bytes(segments, ones, ones, 8)) == list(earlier_windows([b"a b c", b"b c d", b"x y z"], ones, ones, 3)) == []
    assert list(repeated_bytes(segments, ones, ones, 7)) == [(0, 1, 8), (1, 0, 7)]


def test_wavelet_matrix_counts_symbols():
    symbols = np.random.default_rng(1).integers(0, 37, 500)
    matrix, asked = WaveletMatrix(symbols), np.arange(37)
    low, high = matrix.rank(asked, np.full(37, 64), np.full(37, 500))
    assert low.tolist() == [int((symbols[:64] == s).sum()) for s in asked]
    assert high.tolist() == [int((symbols == s).sum()) for s in asked]


def test_index_gives_the_longest_match_with_another_place():
    text = b"abracadabra-abracadabra-xyz"
    symbols = np.frombuffer(text, np.uint8)
    assert suffix_order(symbols).tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    longest = [
        max(next((k for k in range(len(text)) if i + k >= len(text) or j + k >= len(text) or text[i + k] != text[j + k])) for j in range(len(text)) if j != i)
        for i in range(len(text))
    ]
    assert RunLengthIndex(symbols).matching_statistics().tolist() == longest
