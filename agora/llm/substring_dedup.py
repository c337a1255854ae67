"""Removing passages that an earlier document holds already, found with an FM-index.

The corpus is dealt out so that equal windows of words meet in one shard (see
``repeats``). Each shard builds an FM-index over its segments: the Burrows-Wheeler
transform of their words, held in a wavelet matrix whose bits are counted by popcount.
Backward search then narrows every window of the streamed segments, one word a step,
to the interval of suffixes that start with it. The smallest document in the interval
is the first one with that window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.repeats import covered, repeated_runs, runs_of, word_symbols

WINDOW_WORDS = 13
ANCHOR_WORDS = 5
#: An anchor with more different segments than this travels window by window.
CROWD = 40_000


class WaveletMatrix:
    """Counts of a symbol before any place of a sequence, from one bit vector per bit of the symbols."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in reversed(range(int(symbols.max()).bit_length())):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            blocks = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(blocks), dtype=np.int64)))
            zeros = len(ones) - int(before[-1])
            self.levels.append((bit, blocks, before, zeros))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    def rank(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many of each symbol stand before ``low`` and before ``high``."""
        start = np.zeros(len(symbols), np.int64)
        places = np.stack((start, low, high))
        for bit, blocks, before, zeros in self.levels:
            block, rest = places >> 6, (places & 63).astype(np.uint64)
            ones = before[block] + np.bitwise_count(blocks[block] & ((np.uint64(1) << rest) - np.uint64(1)))
            places = np.where(symbols >> bit & 1, zeros + ones, places - ones)
        return places[1] - places[0], places[2] - places[0]


def suffix_order(ranks: np.ndarray, depth: int | None = None, known: int = 1) -> np.ndarray:
    """Starts of all suffixes in sorted order, by their first ``depth`` symbols at least, or in full.

    ``ranks`` sorts the places by their first ``known`` symbols.
    """
    n = len(ranks)
    ranks = ranks.astype(np.int64)
    while True:
        following = np.zeros(n, np.int64)
        following[: max(n - known, 0)] = ranks[known:] + 1
        keys = ranks * (int(following.max()) + 1) + following
        order = np.argsort(keys)
        ordered = keys[order]
        steps = np.cumsum(np.append(0, ordered[1:] != ordered[:-1]))
        ranks = np.empty(n, np.int64)
        ranks[order] = steps
        known *= 2
        if steps[-1] == n - 1 or (depth and known >= depth):
            return order


def earlier_windows(segments: list[bytes], first_doc: np.ndarray, times: np.ndarray, window: int) -> Iterator[tuple[int, int, int]]:
    """Runs of each segment whose windows stand in a segment of a smaller document, too."""
    split = [s.split(b" ") for s in segments]
    sizes = np.array([len(s) for s in split])
    stops = np.cumsum(sizes + 1)
    begins = stops - sizes - 1
    codes, _ = pd.factorize(np.array([w for s in split for w in s], object))
    text = np.zeros(stops[-1], np.int64)  # 0 ends a segment
    owner = np.repeat(np.arange(len(segments)), sizes + 1)
    inside = np.ones(len(text), bool)
    inside[stops - 1] = False
    text[inside] = codes + 1

    order = suffix_order(text, window)
    transform = text[order - 1]
    smaller = np.concatenate(([0], np.cumsum(np.bincount(text))))
    matrix = WaveletMatrix(transform)

    counts = sizes - window + 1
    query = np.repeat(np.arange(len(segments)), counts)
    place = np.arange(len(query)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = begins[query] + place
    last = text[at + window - 1]
    low, high = smaller[last], smaller[last + 1]
    for step in range(window - 2, -1, -1):
        word = text[at + step]
        low, high = (smaller[word] + r for r in matrix.rank(word, low, high))

    # windows are equally long, so that two intervals are equal or apart
    starts, which = np.unique(low, return_inverse=True)
    ends = np.zeros(len(starts), np.int64)
    ends[which] = high
    docs = np.append(first_doc[owner[order]], np.iinfo(np.int64).max)
    first = np.minimum.reduceat(docs, np.stack((starts, ends), axis=1).ravel())[::2]
    return runs_of(first[which] < first_doc[query], query, place, window)


def _kept_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, n_words, n_removed = [], [], []
        for text, runs in zip(batch.column("text"), batch.column("runs")):
            words = text.as_py().split()
            n_words.append(len(words))
            if runs.is_valid:
                gone = covered(runs.values.to_numpy(), len(words))
                words = [w for w, g in zip(words, gone.tolist()) if not g]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        columns = [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays([batch.column("row"), *columns], ["row", "n_words", "n_removed", "kept"])


def remove_earlier_passages(docs: DataFrame, window: int = WINDOW_WORDS, crowd: int = CROWD) -> DataFrame:
    """``row`` (the other columns), ``n_words``, ``n_removed`` and the ``kept`` text of every row of ``docs``.

    Words go if a window of ``window`` consecutive words around them also starts in a
    document with a smaller ``doc_id``, judged on the texts as given. Kept words are
    joined by one blank. Texts shorter than a window stay whole. NULL texts have no
    words. Rows with one same ``doc_id`` don't count as earlier than each other; a NULL
    ``doc_id`` counts as later than any other. An empty table gives an empty result.
    """
    found = repeated_runs(docs, word_symbols, window, min(ANCHOR_WORDS, window), earlier_windows, True, crowd)
    row = found.schema["row"].dataType.simpleString()
    kept = found.mapInArrow(_kept_words, f"row {row}, n_words bigint, n_removed bigint, kept binary")
    return kept.withColumn("kept", F.col("kept").cast("string"))
