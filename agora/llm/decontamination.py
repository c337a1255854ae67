"""Finding short test items inside long documents by MinHash containment, in size classes.

An item and a whole long document share too small a part of their shingles for MinHash
to notice. So items are sorted into classes by length, and for each class documents are
read in windows of twice that length, of which one holds any occurrence whole. An item
of which 0.8 stands in a window then shares at least 0.19 of all shingles with it, and
one of 64 minima agrees except once in a million cases. Every candidate is
verified by counting the item's shingles in the document.

Documents and items meet in joins. One pass over the documents keeps only what a filter
of fixed size lets through, made from the items' minima and shingles, so that whole
texts are read once and never exchanged.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.columns import stored, whole_row
from agora.llm.repeats import Rolling, mixed, slices, word_symbols

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
N_HASHES = 64
#: Bits of the filter (8 MB), whatever the number of items.
FILTER_BITS = 1 << 26

#: Byte after folding: A-Z to lower case, other ASCII characters but letters and digits to a blank.
FOLDED = np.array([c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower()], np.uint8)
KEYS = np.random.default_rng(11).integers(0, 2**32, (2, N_HASHES), np.uint32)
NUMBERS = pa.list_(pa.int64())


def minima(shingles: np.ndarray, number: int, width: int) -> np.ndarray:
    """Smallest value of hash function ``number`` in each block of ``width`` shingles."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    hashed = (short ^ KEYS[0, number]) * (KEYS[1, number] | np.uint32(1))
    return np.minimum.reduceat(hashed, np.arange(0, len(hashed), width))


def codes(smallest: np.ndarray, number: int, size: int) -> np.ndarray:
    """Minima as numbers that differ between hash functions and size classes."""
    return mixed(smallest.astype(np.uint64) + np.uint64((size.bit_length() * N_HASHES + number) << 32))


def size_class(n_shingles: int) -> int:
    return 1 << math.ceil(math.log2(n_shingles))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size class, coded minima and distinct shingles of every item long enough."""
    for rows, data, offsets in slices(batches):
        symbols = word_symbols(FOLDED[data], offsets)
        signed = []
        for item, start, stop in zip(rows.column("item").to_pylist(), symbols.bounds, symbols.bounds[1:]):
            if stop - start >= SHINGLE_WORDS:
                shingles = Rolling(symbols.values[start:stop]).grams(SHINGLE_WORDS)
                size = size_class(len(shingles))
                signature = np.concatenate([codes(minima(shingles, k, len(shingles)), k, size) for k in range(N_HASHES)])
                signed.append((item, size, signature.view(np.int64), np.unique(shingles).view(np.int64)))
        columns = [pa.array([s[i] for s in signed], kind) for i, kind in enumerate((pa.int64(), pa.int64(), NUMBERS, NUMBERS))]
        yield pa.RecordBatch.from_arrays(columns, ["item", "size", "codes", "shingles"])


def filter_words(numbers: DataFrame) -> np.ndarray:
    """A bit for each of the ``number`` rows, by their last digits, in 64-bit words."""
    bit = F.pmod("number", F.lit(FILTER_BITS))
    words = numbers.select(F.floor(bit / 64).alias("word"), F.expr("shiftleft(1L, int(pmod(number, 64)))").alias("bit"))
    held = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    filled = np.zeros(FILTER_BITS // 64, np.int64)
    filled[held["word"].to_numpy(np.int64)] = held["bits"].to_numpy(np.int64)
    return filled.view(np.uint64)


def passes(numbers: np.ndarray, words: np.ndarray) -> np.ndarray:
    bits = numbers & np.uint64(FILTER_BITS - 1)
    return (words[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1)).astype(bool)


def window_codes(shingles: np.ndarray, sizes: list[int], words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(code, first shingle, last shingle) of the windows of every size class whose minima pass the filter."""
    for k in range(N_HASHES):
        blocks, width = minima(shingles, k, sizes[0]), sizes[0]
        for size in sizes:
            while width < size:
                blocks = np.minimum(blocks, np.append(blocks[1:], blocks[-1:]))[::2]
                width *= 2
            found = codes(np.minimum(blocks, np.append(blocks[1:], blocks[-1:])), k, size)
            hits = np.flatnonzero(passes(found, words))
            yield found[hits], hits * size, np.minimum((hits + 2) * size, len(shingles)) - 1


def _mark(sizes: list[int], filled: Broadcast) -> Callable:
    """Keeps of every document the coded minima and the shingles that may be those of an item."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches):
            symbols = word_symbols(FOLDED[data], offsets)
            if len(symbols.values) < SHINGLE_WORDS:
                continue
            shingles = Rolling(symbols.values).grams(SHINGLE_WORDS)
            code, first, last = map(np.concatenate, zip(*window_codes(shingles, sizes, filled.value)))
            low, high = (np.searchsorted(symbols.bounds, place, "right") - 1 for place in (first, last))
            n = high - low + 1  # a window may reach into the next documents
            doc = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            code = np.repeat(code, n)[order := np.argsort(doc, kind="stable")]
            touched, begins = np.unique(doc[order], return_index=True)
            marked = []
            for row, own in zip(touched.tolist(), np.split(code, begins[1:])):
                held = shingles[symbols.bounds[row] : max(symbols.bounds[row + 1] - SHINGLE_WORDS + 1, symbols.bounds[row])]
                held = np.unique(held[passes(held, filled.value)])
                if len(held):
                    marked.append((row, np.unique(own).view(np.int64), held.view(np.int64)))
            columns = [rows.column(c).take(pa.array([m[0] for m in marked], pa.int64())) for c in ("doc", "text_key")]
            columns += [pa.array([m[i] for m in marked], NUMBERS) for i in (1, 2)]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "text_key", "codes", "shingles"])

    return mark


def matches(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc, text_key, item_id, share) of the items found in ``docs`` (doc, text_key, text); equal items are searched once."""
    spark = docs.sparkSession
    named = items.where("text IS NOT NULL").select(F.xxhash64("text").alias("item"), F.col("item_id").cast("bigint"), "text")
    texts = named.select("item", "text").dropDuplicates(["item"])
    signed = stored(texts.mapInArrow(_signatures, "item bigint, size bigint, codes array<bigint>, shingles array<bigint>"), "items")
    sizes = sorted(r["size"] for r in signed.select("size").distinct().collect())  # powers of two, so a few dozen at most
    if not sizes:
        return spark.createDataFrame([], "doc bigint, text_key bigint, item_id bigint, share double")
    filled = spark.sparkContext.broadcast(filter_words(signed.select(F.explode(F.concat("codes", "shingles")).alias("number"))))
    schema = "doc bigint, text_key bigint, codes array<bigint>, shingles array<bigint>"
    marked = stored(docs.mapInArrow(_mark(sizes, filled), schema), "marked")

    own = signed.select("item", F.explode("codes").alias("code"))
    pairs = marked.select("doc", "text_key", F.explode("codes").alias("code")).join(own, "code").select("doc", "text_key", "item").distinct()
    held = marked.select("doc", "text_key", F.col("shingles").alias("held")).dropDuplicates(["doc", "text_key"])
    share = F.size(F.array_intersect("shingles", "held")) / F.size("shingles")
    verified = pairs.join(signed.select("item", "shingles"), "item").join(held, ["doc", "text_key"]).withColumn("share", share)
    verified = verified.where(F.col("share") >= CONTAINMENT)
    return verified.join(named.select("item", "item_id"), "item").select("doc", "text_key", "item_id", "share")


def _keyed(docs: DataFrame) -> DataFrame:
    """``row`` (all columns), ``text`` and what tells texts apart."""
    doc = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("doc")
    return docs.select(whole_row(docs), doc, F.xxhash64("text").alias("text_key"), "text")


def find_test_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``row`` (all columns of ``docs``) and ``found``, an array of (item_id, share), for every row of ``docs``.

    An item (item_id, text) is found if ``CONTAINMENT`` of its distinct five-word
    shingles stand in the document, with most of them close together. Case and ASCII
    punctuation don't count. Items and documents of fewer than five words and NULL texts
    never match. Repeated items are each reported; an item with a NULL id has a NULL
    ``item_id``. Empty tables give empty results.
    """
    keyed = _keyed(docs)
    found = matches(keyed.select("doc", "text_key", "text"), items)
    found = stored(found.groupBy("doc", "text_key").agg(F.collect_list(F.struct("item_id", "share")).alias("found")), "found")
    none = F.from_json(F.lit("[]"), "array<struct<item_id:bigint,share:double>>")
    return keyed.join(found, ["doc", "text_key"], "left").select("row", F.coalesce("found", none).alias("found"))


def without_test_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no test item is found, columns unchanged."""
    keyed = _keyed(docs)
    found = stored(matches(keyed.select("doc", "text_key", "text"), items).select("doc", "text_key").distinct(), "found")
    return keyed.join(found, ["doc", "text_key"], "left_anti").select("row.*")
