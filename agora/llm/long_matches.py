"""Removing long byte strings that occur more than once, found with a run-length index.

In a repetitive corpus the Burrows-Wheeler transform has few runs. Inside a run, the
match between a suffix and its neighbour in sorted order is just one byte shorter than
the match one place earlier in the text. So only the ends of runs are sampled: their
text places with the length of the match there. Streaming the text past the samples
gives every place its matching statistic, the longest match with any other place.
Segments that can match meet in one task (see ``repeats``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from agora.llm.repeats import byte_symbols, covered, repeated_runs, runs_of
from agora.llm.substring_dedup import suffix_order

MATCH_BYTES = 200
ANCHOR_BYTES = 64
#: An anchor with more different segments than this travels window by window.
CROWD = 20_000


def eight_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number that sorts like them."""
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    return np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(text)].copy().view(">u8").ravel().astype(np.uint64)


def match_lengths(eights: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes are equal from places ``a`` and ``b`` on."""
    lengths = np.zeros(len(a), np.int64)
    active = np.arange(len(a))
    eights = np.append(eights, np.uint64(0))
    end = len(eights) - 1
    while len(active):
        left, right = a[active] + lengths[active], b[active] + lengths[active]
        differ = eights[np.minimum(left, end)] ^ eights[np.minimum(right, end)]
        equal = sum((differ < np.uint64(1 << bits)).astype(np.int64) for bits in range(56, -1, -8))
        lengths[active] += equal
        active = active[(equal == 8) & (np.maximum(left, right) + 8 < end)]
    return lengths


class RunLengthIndex:
    """Sampled run ends of the transform: text places and the match lengths there, in text order."""

    def __init__(self, text: np.ndarray):
        self.size = len(text)
        eights = eight_bytes(text)
        order = suffix_order(np.unique(eights, return_inverse=True)[1], known=8)
        transform = text[order - 1].astype(np.int64)
        transform[order == 0] = -1  # nothing stands before the text
        run_start = np.flatnonzero(transform[1:] != transform[:-1]) + 1
        lengths = match_lengths(eights, order[run_start], order[run_start - 1])
        places = np.concatenate((order[run_start], order[run_start - 1]))
        by_place = np.argsort(places, kind="stable")
        self.places, self.lengths = places[by_place], np.tile(lengths, 2)[by_place]

    def matching_statistics(self) -> np.ndarray:
        reach = np.zeros(self.size, np.int64)
        np.maximum.at(reach, self.places, self.places + self.lengths)
        return np.maximum.accumulate(reach) - np.arange(self.size)


def repeated_bytes(segments: list[bytes], first_doc: np.ndarray, times: np.ndarray, window: int) -> Iterator[tuple[int, int, int]]:
    """Runs of each segment whose windows also start at another place of the segments."""
    sizes = np.array([len(s) for s in segments])
    # no UTF-8 text holds the byte 255
    text = np.frombuffer(b"\xff".join(segments) + b"\xff", np.uint8)
    begins = np.cumsum(sizes + 1) - sizes - 1
    reach = RunLengthIndex(text).matching_statistics()
    counts = sizes - window + 1
    owner = np.repeat(np.arange(len(segments)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    return runs_of(reach[begins[owner] + place] >= window, owner, place, window)


def _kept_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, counts = [], []
        for text, runs in zip(batch.column("text"), batch.column("runs")):
            text, n_removed, n_spans = text.as_py(), 0, 0
            n_bytes = len(text)
            if runs.is_valid:
                gone = covered(runs.values.to_numpy(), n_bytes)
                text = np.frombuffer(text, np.uint8)[~gone].tobytes()
                n_removed, n_spans = int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            kept.append(text)
            counts.append((n_bytes, n_removed, n_spans))
        columns = [pa.array(c, pa.int64()) for c in np.array(counts, np.int64).reshape(-1, 3).T]
        names = ["row", "n_bytes", "n_removed", "n_spans", "kept"]
        yield pa.RecordBatch.from_arrays([batch.column("row"), *columns, pa.array(kept, pa.binary())], names)


def remove_repeated_bytes(docs: DataFrame, length: int = MATCH_BYTES, crowd: int = CROWD) -> DataFrame:
    """``row`` (the other columns), ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` bytes of every row of ``docs``.

    Every byte under a string of ``length`` bytes that also starts at another place, in
    the same document or not, goes, at all of its places; ``n_spans`` counts the removed
    runs. What is left is binary, as a cut may fall inside a character. NULL texts are
    empty; repeated rows repeat each other; an empty table gives an empty result.
    """
    gram = min(ANCHOR_BYTES, length)
    found = repeated_runs(docs, byte_symbols, length, gram, repeated_bytes, False, crowd)
    row = found.schema["row"].dataType.simpleString()
    return found.mapInArrow(_kept_bytes, f"row {row}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
