"""Finding long passages that occur more than once in a corpus, without comparing documents.

A passage repeats if a window of it (so many consecutive symbols, bytes or words) does.
Equal windows must meet in one task, yet windows are too many to be sent around one by
one. So each window is named by its anchor: the smallest hash among the shorter grams
inside it. Neighbouring windows mostly share an anchor and travel together as one
segment, and equal windows have equal anchors wherever they stand.

1. ``find``: the anchors of every text; only those that occur again go on.
2. ``cut``: the segments of these anchors, written as a table.
3. Equal segments are merged, then every anchor's segments go to one task, where an
   index over them tells which windows repeat.
4. The answers return to all places of a segment and join the texts.

An anchor with very many different segments would overfill one task. Its windows travel
singly, each under its own hash, and equal ones merge on the way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.columns import Scratch, row_id

#: Texts are worked on in slices of about this many bytes.
SLICE_BYTES = 2_000_000
#: Segments are indexed together up to about this many bytes, whole anchors at a time.
INDEX_BYTES = 3_000_000
#: Anchors are dealt into so many rounds, so that only a part of all segments is exchanged at a time.
ROUNDS = 4
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)
SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


class Symbols(NamedTuple):
    """Symbols of several texts in a row: a number each, where each text starts, and each one's bytes in ``data``."""

    values: np.ndarray
    bounds: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    data: bytes


class Rolling:
    """Hashes of all runs of symbols from one pass of prefix sums (a polynomial modulo 2**64)."""

    _powers = np.ones(1, np.uint64), np.ones(1, np.uint64)

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.powers(len(values))[0], out=self.sums[1:])

    @classmethod
    def powers(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls._powers[0]) < n:
            factors = np.ones((2, n), np.uint64)
            factors[:, 1:] = [[BASE], [pow(BASE, -1, 2**64)]]
            cls._powers = tuple(np.cumprod(factors, axis=1))
        return cls._powers[0][:n], cls._powers[1][:n]

    def between(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[begins]) * self.powers(len(self.sums))[1][begins])

    def grams(self, length: int) -> np.ndarray:
        n = len(self.sums) - length
        return mixed((self.sums[length:] - self.sums[:n]) * self.powers(n)[1])


def mixed(x: np.ndarray) -> np.ndarray:
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def byte_symbols(data: np.ndarray, offsets: np.ndarray) -> Symbols:
    places = np.arange(len(data) + 1)
    return Symbols(BYTE_VALUES[data], offsets, places[:-1], places[1:], data.tobytes())


def word_symbols(data: np.ndarray, offsets: np.ndarray) -> Symbols:
    """White-space separated words; in ``data`` one blank stands between two words."""
    space = SPACE[data]
    before = np.concatenate(([True], space[:-1]))
    before[offsets[:-1][offsets[:-1] < len(data)]] = True
    after = np.append(before[1:], True) | np.append(space[1:], True)
    begins, ends = np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1
    values = Rolling(BYTE_VALUES[data]).between(begins, ends)
    lengths = ends - begins
    everything = data.tobytes()
    apart = b" ".join([everything[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())])
    joined = b" ".join(apart.split())
    stops = np.cumsum(lengths + 1) - 1
    return Symbols(values, np.searchsorted(begins, offsets), stops - lengths, stops, joined)


def sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Minimum or maximum of every ``width`` consecutive values."""
    step = 1
    while 2 * step <= width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return pick(values[: len(values) - width + step], values[width - step :]) if width > step else values


def window_anchors(symbols: Symbols, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, Rolling]:
    """Anchor of the window at each place (0 where it would leave its text), and the hashes of all grams."""
    rolling = Rolling(symbols.values)
    grams = rolling.grams(gram) >> np.uint64(1) | np.uint64(1)
    anchors = sliding(np.minimum, grams, window - gram + 1)
    for end in symbols.bounds[1:]:
        anchors[max(end - window + 1, 0) : end] = 0
    return anchors, grams, rolling


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows of about ``SLICE_BYTES`` of ``text`` each, with all their bytes and the offset of each row.

    The text may also be a field of ``row``; a NULL one is empty.
    """
    for batch in batches:
        texts = batch.column("text") if "text" in batch.schema.names else pc.struct_field(batch.column("row"), "text")
        texts = texts.cast(pa.large_string() if pa.types.is_string(texts.type) else pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        start = 0
        while start < len(texts):
            stop = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1
            stop = min(max(stop, start + 1), len(texts))
            yield batch.slice(start, stop - start), data[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start]
            start = stop


def find_anchors(read: Callable, window: int, gram: int) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches):
            symbols = read(data, offsets)
            if len(symbols.values) < window:
                continue
            anchors, grams, _ = window_anchors(symbols, window, gram)
            # a gram is an anchor if it equals the largest minimum among the windows around it
            width = window - gram + 1
            around = sliding(np.maximum, np.pad(anchors, width - 1), width)
            places = np.flatnonzero(around == grams)
            found = grams[places].view(np.int64)
            docs = rows.column("doc").to_numpy()[np.searchsorted(symbols.bounds, places, "right") - 1]
            order = np.lexsort((found, docs))
            found, docs = found[order], docs[order]
            first = np.flatnonzero(np.append(True, (found[1:] != found[:-1]) | (docs[1:] != docs[:-1])))[: len(found)]
            times = np.diff(np.append(first, len(found)))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (found[first], docs[first], times)], ["anchor", "doc", "times"])

    return find


def cut_segments(read: Callable, window: int, gram: int) -> Callable:
    names = ["doc", "text_key", "start", "size", "anchor", "segment", "busy"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches):
            symbols = read(data, offsets)
            if len(symbols.values) < window:
                continue
            anchors, _, _ = window_anchors(symbols, window, gram)
            places = np.flatnonzero(anchors)
            own = anchors[places].view(np.int64)
            new = np.append(True, (own[1:] != own[:-1]) | (places[1:] != places[:-1] + 1))[: len(own)]
            first = np.flatnonzero(new)
            sizes = np.diff(np.append(first, len(own))) + window - 1
            starts, own = places[first], own[first]
            wanted = rows.column("anchors").flatten().to_numpy()
            busy = np.isin(own, -wanted[wanted < 0])
            kept = np.isin(own, wanted) | busy
            starts, own, sizes, busy = starts[kept], own[kept], sizes[kept], busy[kept]
            row, segments = segments_at(symbols, starts, sizes)
            columns = [rows.column(c).to_numpy()[row] for c in ("doc", "text_key")]
            columns += [starts - symbols.bounds[row], sizes, own]
            yield pa.RecordBatch.from_arrays([*[pa.array(c, pa.int64()) for c in columns], segments, pa.array(busy)], names)

    return cut


def segments_at(symbols: Symbols, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The text that each segment belongs to, and the segments' bytes."""
    begins, ends = symbols.begins[starts].tolist(), symbols.ends[starts + sizes - 1].tolist()
    row = np.searchsorted(symbols.bounds, starts, "right") - 1
    return row, pa.array([symbols.data[a:b] for a, b in zip(begins, ends)], pa.binary())


def single_windows(read: Callable, window: int) -> Callable:
    """Cuts segments into their windows, each with its own hash for an anchor."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches):
            symbols = read(data, offsets)
            stops = np.repeat(symbols.bounds[1:], np.diff(symbols.bounds))
            starts = np.flatnonzero(np.arange(len(stops)) + window <= stops)
            anchors = (Rolling(symbols.values).between(starts, starts + window) >> np.uint64(1)).view(np.int64)
            row, segments = segments_at(symbols, starts, np.full(len(starts), window))
            doc, text_key, start = (rows.column(c).to_numpy()[row] for c in ("doc", "text_key", "start"))
            columns = [doc, text_key, start + starts - symbols.bounds[row], np.full(len(starts), window), anchors]
            columns = [*[pa.array(c, pa.int64()) for c in columns], segments]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "text_key", "start", "size", "anchor", "segment"])

    return cut


def index_segments(index: Callable, window: int, across: bool) -> Callable:
    """Runs ``index`` over whole anchors, so many at a time that they fit in memory.

    Where all places of an anchor hold one same segment, the places answer by themselves.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size < INDEX_BYTES:
                continue
            table = pa.Table.from_batches(held)
            anchors = table.column("anchor").to_numpy()
            last = int(np.searchsorted(anchors, anchors[-1]))
            if last:
                for start in anchor_starts(anchors[:last], table.nbytes):
                    yield table.slice(*start)
            held = table.slice(last).combine_chunks().to_batches()
            size = sum(b.nbytes for b in held)
        if held:
            table = pa.Table.from_batches(held)
            for start in anchor_starts(table.column("anchor").to_numpy(), table.nbytes):
                yield table.slice(*start)

    def anchor_starts(anchors: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
        step = max(1, int(len(anchors) * INDEX_BYTES / max(size, 1)))
        start = 0
        while start < len(anchors):
            stop = min(start + step, len(anchors))
            stop = int(np.searchsorted(anchors, anchors[stop - 1], "right"))
            yield start, stop - start
            start = stop

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in chunks(batches):
            anchors, segments = table.column("anchor").to_numpy(), table.column("segment").to_pylist()
            first_doc, times = table.column("first_doc").to_numpy(), table.column("times").to_numpy()
            rivals = (np.diff(anchors, prepend=anchors[0] - 1) == 0) | (np.diff(anchors, append=anchors[-1] + 1) == 0)
            if not across:
                rivals |= times == 1  # it may repeat inside itself
            chosen = np.flatnonzero(rivals)
            runs = [[] for _ in segments]
            if len(chosen):
                for i, start, stop in index([segments[i] for i in chosen], first_doc[chosen], times[chosen], window):
                    runs[chosen[i]] += (start, stop)
            columns = [pa.array(anchors), table.column("segment_key").combine_chunks(), pa.array(first_doc), pa.array(times)]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(runs, pa.list_(pa.int64()))], ["anchor", "segment_key", "first_doc", "times", "runs"]
            )

    return answer


def runs_of(marked: np.ndarray, owner: np.ndarray, place: np.ndarray, window: int) -> Iterator[tuple[int, int, int]]:
    """(owner, start, stop) of the symbols under runs of marked windows.

    ``owner`` and ``place`` tell each window's segment and its place in it, in order.
    """
    owner, place = owner[marked], place[marked]
    new = np.append(True, (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1))[: len(owner)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(owner))[: len(first)] - 1
    return zip(owner[first].tolist(), place[first].tolist(), (place[last] + window).tolist())


def repeated_runs(
    docs: DataFrame, read: Callable, window: int, gram: int, index: Callable, across: bool, crowd: int
) -> DataFrame:
    """``row``, ``text`` (binary) and ``runs`` of every row of ``docs`` (doc_id, text).

    ``runs`` holds [start, stop] pairs, in symbols of the text, that windows known from
    elsewhere cover; they may overlap. With ``across``, elsewhere means a smaller
    ``doc_id``; otherwise any other place. ``read`` turns bytes into symbols. ``index``
    gets the different segments of whole anchors, and yields (segment, start, stop) for
    what repeats among them. Anchors with more than ``crowd`` different segments travel
    window by window.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"),
        row_id(F.col("doc_id"), text).alias("doc"),
        F.xxhash64(text).alias("text_key"),
        text.cast("binary").alias("text"),
    )
    texts = keyed.select("doc", "text_key", "text")
    found = texts.select("doc", "text").mapInArrow(find_anchors(read, window, gram), "anchor bigint, doc bigint, times bigint")
    scratch = Scratch(docs.sparkSession)
    found = scratch.store(found, "anchors")
    places = F.sum("times").alias("places")
    again = F.col("first") < F.col("last") if across else F.col("places") > 1
    counted = found.groupBy("anchor").agg(places, F.min("doc").alias("first"), F.max("doc").alias("last")).where(again)
    counted = counted.select("anchor", F.when(F.col("places") > crowd, -F.col("anchor")).otherwise(F.col("anchor")).alias("wanted"))
    wanted = found.join(counted, "anchor").groupBy("doc").agg(F.collect_set("wanted").alias("anchors"))
    wanted = scratch.store(wanted, "wanted-anchors")
    scratch.delete("anchors")

    schema = "doc bigint, text_key bigint, start bigint, size bigint, anchor bigint, segment binary"
    segments = texts.join(wanted, "doc").mapInArrow(cut_segments(read, window, gram), f"{schema}, busy boolean")
    segments = scratch.store(segments.withColumn("segment_key", F.xxhash64("segment")), "segments")
    scratch.delete("wanted-anchors")
    crowded = segments.where("busy").select("anchor", "segment_key").distinct().groupBy("anchor").count()
    crowded = scratch.store(crowded.where(F.col("count") > crowd).select("anchor"), "crowded-anchors")
    segments = segments.drop("busy")
    if not crowded.isEmpty():
        cut = segments.join(crowded, "anchor").select("doc", "text_key", "start", F.col("segment").alias("text"))
        cut = cut.mapInArrow(single_windows(read, window), schema).withColumn("segment_key", F.xxhash64("segment"))
        segments = segments.join(crowded, "anchor", "left_anti").unionByName(scratch.store(cut, "single-windows"))

    schema = "anchor bigint, segment_key bigint, first_doc bigint, times bigint, runs array<bigint>"
    answers = []
    for number in range(ROUNDS):
        own = segments.where(F.pmod(F.xxhash64("anchor"), F.lit(ROUNDS)) == number)
        different = own.groupBy("anchor", "segment_key", "segment").agg(F.min("doc").alias("first_doc"), F.count(F.lit(1)).alias("times"))
        by_anchor = different.repartition("anchor").sortWithinPartitions("anchor")
        found = by_anchor.mapInArrow(index_segments(index, window, across), schema)
        answers.append(scratch.store(found.where("times > 1 or size(runs) > 0"), f"answers-{number}"))
    answers = reduce(DataFrame.union, answers)

    whole = F.col("doc") > F.col("first_doc") if across else F.col("times") > 1
    runs = F.when(whole, F.array(F.lit(0), F.col("size"))).otherwise(F.col("runs"))
    runs = F.transform(runs, lambda place: place + F.col("start"))
    known = segments.drop("segment").join(answers, ["anchor", "segment_key"]).select("doc", "text_key", runs.alias("runs"))
    known = known.where("size(runs) > 0").groupBy("doc", "text_key").agg(F.flatten(F.collect_list("runs")).alias("runs"))
    return keyed.join(known, ["doc", "text_key"], "left").select("row", "text", "runs")


def covered(runs: np.ndarray | None, size: int) -> np.ndarray:
    """For each of ``size`` symbols whether one of the [start, stop] pairs covers it."""
    if runs is None:
        return np.zeros(size, bool)
    depth = np.zeros(size + 1, np.int64)
    np.add.at(depth, runs[::2], 1)
    np.add.at(depth, runs[1::2], -1)
    return np.cumsum(depth[:-1]) > 0
