"""Removing blocks of lines that an earlier document holds.

A block is a series of neighbouring lines with enough words. Every document is held
against all earlier ones at once: it is cut into the shortest runs of lines that reach
the least number of words, one from each line onwards and one back from each line. Any
longer common block is covered by such runs, so a line goes exactly if the first
document that holds one of its runs is an earlier one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.columns import row_id, stored

#: Shortest common block that is removed.
MIN_BLOCK_WORDS = 10
#: White space around a line, which doesn't count.
AROUND = " \t\r\x0b\x0c"
#: Odd factor that makes a run's hash depend on the order of its lines.
MIXER = np.uint64(0x9E3779B97F4A7C15)


def shortest_runs(n_words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First lines and lengths of the shortest runs of ``MIN_BLOCK_WORDS`` that begin or end at any line.

    ``bounds`` has the number of each document's first line, and the end. Lines have a
    word at least, so no run has more lines than ``MIN_BLOCK_WORDS``.
    """
    before = np.concatenate(([0], np.cumsum(n_words, dtype=np.int64)))
    numbers, sizes = np.arange(len(n_words)), np.diff(bounds)
    stops = np.searchsorted(before, before[:-1] + MIN_BLOCK_WORDS)
    onwards = stops <= np.repeat(bounds[1:], sizes)
    starts = np.searchsorted(before, before[1:] - MIN_BLOCK_WORDS, "right") - 1
    back = starts >= np.repeat(bounds[:-1], sizes)
    firsts = np.concatenate((numbers[onwards], starts[back]))
    lengths = np.concatenate(((stops - numbers)[onwards], (numbers + 1 - starts)[back]))
    return np.divmod(np.unique(firsts * (MIN_BLOCK_WORDS + 1) + lengths), MIN_BLOCK_WORDS + 1)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = batch.column("hashes")
        bounds = hashes.offsets.to_numpy().astype(np.int64)
        bounds -= bounds[0]
        lines = hashes.flatten().to_numpy().view(np.uint64)
        firsts, lengths = shortest_runs(batch.column("n_words").flatten().to_numpy(), bounds)
        mixed = np.zeros(len(firsts), np.uint64)
        for i in range(lengths.max(initial=0)):
            longer = lengths > i
            mixed[longer] = mixed[longer] * MIXER + lines[firsts[longer] + i]
        rows = np.repeat(np.arange(len(batch)), np.diff(bounds))[firsts]
        line = firsts - bounds[rows]
        columns = [batch.column(c).take(pa.array(rows)) for c in ("doc", "text_key")]
        columns += [pa.array(line, pa.int32()), pa.array(line + lengths - 1, pa.int32()), pa.array(mixed.view(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, ["doc", "text_key", "first", "last", "hash"])


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, counts = [], []
        for text, removed in zip(batch.column("text").to_pylist(), batch.column("removed").to_pylist()):
            gone = set(removed or ())
            lines = (text or "").split("\n")
            filled = [i for i, line in enumerate(lines) if line.strip(AROUND)]
            drop = {filled[number] for number in gone}
            kept.append("\n".join(line for i, line in enumerate(lines) if i not in drop) if drop else text)
            counts.append((len(filled), len(drop)))
        columns = [pa.array([c[i] for c in counts], pa.int64()) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays([batch.column("row"), *columns, pa.array(kept, pa.string())], ["row", "n_lines", "n_removed", "kept"])


def remove_shared_lines(docs: DataFrame) -> DataFrame:
    """``row`` (the other columns), ``n_lines`` with a word, ``n_removed`` and the ``kept`` text of every row of ``docs``.

    Lines compare without white space around them, and lines without a word don't
    count. Every block of ``MIN_BLOCK_WORDS`` words or more that also stands in a
    document of smaller ``doc_id`` is removed, wherever and however often it stands,
    judged on the texts as given. A NULL text stays NULL and has no lines; a NULL
    ``doc_id`` counts as later than any other; rows with one same ``doc_id`` don't
    count as earlier than each other; an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")
    keyed = docs.select(others, row_id(F.col("doc_id"), text).alias("doc"), F.xxhash64(text).alias("text_key"), "text")
    trimmed = F.transform(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(AROUND)))
    filled = F.filter(trimmed, lambda line: line != "")
    hashes = F.transform("filled", lambda line: F.xxhash64(line)).alias("hashes")
    n_words = F.transform("filled", lambda line: F.size(F.split(line, f"[{AROUND}]+"))).alias("n_words")
    lines = keyed.select("doc", "text_key", filled.alias("filled")).select("doc", "text_key", hashes, n_words)
    runs = stored(lines.mapInArrow(_runs, "doc bigint, text_key bigint, first int, last int, hash bigint"), "runs")

    holders = runs.groupBy("hash").agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc"))
    held = runs.join(holders.where("first_doc < last_doc"), "hash").where("first_doc < doc")
    removed = held.groupBy("doc", "text_key").agg(F.flatten(F.collect_set(F.sequence("first", "last"))).alias("removed"))
    found = keyed.join(removed, ["doc", "text_key"], "left").select("row", "text", "removed")
    row = found.schema["row"].dataType.simpleString()
    return found.mapInArrow(_without_lines, f"row {row}, n_lines bigint, n_removed bigint, kept string")
