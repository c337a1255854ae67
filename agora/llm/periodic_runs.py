"""Finding stretches of a text that repeat one phrase over and over.

A run with period q is a stretch of words in which words q apart are the same and which
no neighbouring word extends. Its first word and the word q later begin two equal
passages. Different words stand before the two and different words follow them: they are
a maximal pair. Conversely, a maximal pair at a distance of at most a third of its own
length can only come from a run, whose first word, length and period it names exactly. So
nothing has to be extended or tried out once the maximal pairs are known.

These pairs come from the tree of LCP intervals over the text's sorted suffixes, visited
from the longest common passages to the shortest. Each interval lists where its passage
stands, in text order, every place in the class of the word to its left. Where two
intervals join, a place of the smaller one is paired with its neighbours of another class.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.columns import whole_row
from agora.llm.repeats import Rolling, Symbols, mixed, slices, word_symbols

#: A run repeats its phrase at least this often and has at least this many words.
MIN_REPEATS = 4
MIN_WORDS = 6
#: The two equal passages of any such run have at least this many words.
MIN_COMMON = 5

RUN = "struct<start:bigint,length:bigint,period:bigint>"


class Suffixes(NamedTuple):
    """Places of equal beginnings in sorted order, and how many words each shares with the one before."""

    places: np.ndarray
    common: np.ndarray


def sorted_suffixes(text: np.ndarray, salts: np.ndarray) -> Suffixes:
    """The suffixes of ``text`` that share several words with another one of equal salt, sorted by doubling."""
    keys = text ^ salts
    n, known, ranks = len(text), 1, np.zeros(len(text), np.int64)
    unsettled, places = np.arange(n), np.zeros(0, np.int64)
    while len(unsettled):
        order = np.argsort(keys)
        unsettled, keys = unsettled[order], keys[order]
        at, group = np.arange(len(unsettled)), ranks[unsettled]
        new = np.append(True, keys[1:] != keys[:-1])
        new_group = np.append(True, group[1:] != group[:-1])
        # a group's rank is the place of its first suffix among all, so it stays right when others are split
        ranks[unsettled] = group + np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(new_group, at, 0))
        unsettled = unsettled[~(new & np.append(new[1:], True))]
        if known < MIN_COMMON:
            places = unsettled
        keys = ranks[unsettled] * n + ranks[unsettled + known]
        known *= 2
    places = places[np.argsort(ranks[places])]
    return Suffixes(places, np.append(0, common_words(Rolling(text), salts, places[:-1], places[1:], known))[: len(places)])


def common_words(rolling: Rolling, salts: np.ndarray, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
    """How many words, fewer than ``limit``, the passages at ``a`` and ``b`` share; 0 where their salts differ."""
    shared = np.zeros(len(a), np.int64)
    last = len(rolling.sums) - 1
    step = 1 << int(limit).bit_length()
    while step := step >> 1:
        inside = np.flatnonzero((np.maximum(a, b) + shared + step <= last) & (salts[a] == salts[b]))
        x, y = a[inside] + shared[inside], b[inside] + shared[inside]
        shared[inside[rolling.between(x, x + step) == rolling.between(y, y + step)]] += step
    return shared


def near_repeats(suffixes: Suffixes) -> Suffixes:
    """Without the places whose passage does not stand again within a third of its length."""
    places, common = suffixes
    if not len(places):
        return suffixes
    longest = np.maximum(common, np.append(common[1:], 0))
    group = np.cumsum(common < MIN_COMMON)
    order = np.lexsort((places, group))
    gaps = np.diff(places[order])
    gaps[np.diff(group[order]) != 0] = np.iinfo(np.int64).max
    nearest = np.empty(len(places), np.int64)
    nearest[order] = np.minimum(np.append(np.iinfo(np.int64).max, gaps), np.append(gaps, np.iinfo(np.int64).max))
    kept = np.flatnonzero(nearest * (MIN_REPEATS - 1) <= longest)
    if not len(kept):
        return Suffixes(places[:0], common[:0])
    # what two places share is the least that any two neighbours between them share
    starts = np.append(0, kept[:-1] + 1)
    return Suffixes(places[kept], np.minimum.reduceat(common[: kept[-1] + 1], starts))


def maximal_pairs(suffixes: Suffixes, left: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(first place, distance, common words) of maximal pairs whose distance is that of a run."""
    positions = suffixes.places.tolist()
    classes = dict(zip(positions, left[suffixes.places].tolist()))
    common = suffixes.common.tolist()
    intervals = [[p] for p in positions]
    edges = list(range(len(positions)))  # from either end of an interval to its other end
    joints = np.flatnonzero(suffixes.common >= MIN_COMMON)
    for at in joints[np.argsort(-suffixes.common[joints], kind="stable")].tolist():
        words = common[at]
        low, high = edges[at - 1], edges[at]
        large, small = intervals[low], intervals[at]
        if len(large) < len(small):
            large, small = small, large
        reach = words // (MIN_REPEATS - 1)
        for place in small:
            i = bisect_left(large, place)
            if i and place - large[i - 1] <= reach and classes[large[i - 1]] != classes[place]:
                yield large[i - 1], place - large[i - 1], words
            if i < len(large) and large[i] - place <= reach and classes[large[i]] != classes[place]:
                yield place, large[i] - place, words
        for place in small:
            insort(large, place)
        intervals[low], intervals[at] = large, None
        edges[low], edges[high] = high, low


def find_in(symbols: Symbols) -> np.ndarray:
    """Rows (start, length, period) of all runs in the texts, by start and period; words of all texts count on."""
    n_texts, n_words = len(symbols.bounds) - 1, len(symbols.values)
    owner = np.repeat(np.arange(n_texts), np.diff(symbols.bounds))
    # a sign that occurs nowhere else follows each text, and enough of them the last one
    text = mixed(np.arange(1, n_words + n_texts + MIN_COMMON + 1, dtype=np.uint64))
    salts = np.zeros(len(text), np.uint64)
    moved = np.arange(n_words) + owner
    text[moved] = symbols.values
    salts[moved] = mixed(owner.astype(np.uint64) + np.uint64(2**40))
    suffixes = near_repeats(sorted_suffixes(text, salts))
    left = np.append(text[-1:], text[:-1])
    runs: dict[tuple[int, int], int] = {}
    for start, distance, words in maximal_pairs(suffixes, left):
        length = words + distance
        if length >= MIN_WORDS:
            # several phrases in a row are a period, too; the run's own is the shortest
            runs[start, length] = min(distance, runs.get((start, length), distance))
    found = np.array([(s, n, q) for (s, n), q in runs.items()], np.int64).reshape(-1, 3)
    found[:, 0] -= np.searchsorted(symbols.bounds[1:] + np.arange(n_texts), found[:, 0], "right")
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def kept_words(symbols: Symbols, runs: np.ndarray) -> list[bytes]:
    """Each text with every run cut down to its first phrase, one blank between words."""
    steps = np.zeros(len(symbols.values) + 1, np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(steps[:-1]) == 0
    before = np.append(False, kept[:-1])
    before[symbols.bounds[:-1][symbols.bounds[:-1] < len(kept)]] = False
    after = np.append(kept[1:], False)
    after[symbols.bounds[1:][symbols.bounds[1:] > 0] - 1] = False
    first, last = np.flatnonzero(kept & ~before), np.flatnonzero(kept & ~after)
    pieces = [symbols.data[a:b] for a, b in zip(symbols.begins[first].tolist(), symbols.ends[last].tolist())]
    cuts = np.searchsorted(first, symbols.bounds).tolist()
    return [b" ".join(pieces[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]


def strongest(runs: list[dict]) -> dict | None:
    """The run that repeats its phrase most often, compared exactly; the first and shortest phrase among equals."""
    best = None
    for run in runs:
        if best is None or run["length"] * best["period"] > best["length"] * run["period"]:
            best = run
    return best


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in slices(batches):
        symbols = word_symbols(data, offsets)
        runs = find_in(symbols)
        owner = np.searchsorted(symbols.bounds, runs[:, 0], "right") - 1
        found = [[] for _ in range(rows.num_rows)]
        for doc, (start, length, period) in zip(owner.tolist(), runs.tolist()):
            found[doc].append({"start": start - int(symbols.bounds[doc]), "length": length, "period": period})
        run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        columns = [
            pa.array(np.diff(symbols.bounds)),
            pa.array(found, pa.list_(run)),
            pa.array([strongest(f) for f in found], run),
            pa.array(kept_words(symbols, runs), pa.binary()),
        ]
        yield pa.RecordBatch.from_arrays([rows.column("row"), *columns], ["row", "n_words", "runs", "strongest", "collapsed"])


def find_runs(docs: DataFrame) -> DataFrame:
    """``row`` (all columns of ``docs``), ``n_words``, ``runs``, ``strongest`` and the ``collapsed`` text of every row.

    ``runs`` holds (start, length, period) of all stretches of at least ``MIN_WORDS``
    words that hold their phrase at least ``MIN_REPEATS`` times, by start and period;
    starts are word numbers from 0. ``strongest`` is the one with the greatest length per
    period, or NULL. ``collapsed`` keeps the first phrase of each run and all words
    outside runs, joined by one blank. Words are parted by ASCII white space and compared
    as they are. NULL and blank texts have no words. Repeated rows are each answered; an
    empty table gives an empty result. One text is always searched in one task.
    """
    texts = docs.select(whole_row(docs), F.col("text").cast("binary").alias("text"))
    row = texts.schema["row"].dataType.simpleString()
    found = texts.mapInArrow(_search, f"row {row}, n_words bigint, runs array<{RUN}>, strongest {RUN}, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))
