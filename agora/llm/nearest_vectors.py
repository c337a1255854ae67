"""Nearest neighbours among many vectors through an inverted multi-index.

The two halves of every vector are quantised separately, so that few centroids per half
make very many cells. A query visits the pairs of centroids in the order of their summed
distance, found with a heap, until it has seen enough vectors; these are then compared
exactly. Nearness is the inner product: each half gets one more component that brings all
halves to one length, after which the nearest is that of the largest product.

How many vectors are enough depends on the data. It is measured on the sample that the
centroids are fitted on: the share that queries must see there to meet the wanted recall.

Equal vectors are one entry that carries the smallest of their ids, so copies neither
crowd a cell nor cost a comparison each. A row of cells goes to as many tasks as it has
entries and queries for.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.llm.columns import cut_lineage

#: Centroids are fitted on about this many vectors, and the search is measured with so many of them as queries.
SAMPLE = 20_000
PROBES = 256
#: A cell holds about this many vectors, unless that takes more centroids per half than the limit.
CELL = 64
MAX_CENTROIDS = 512
FIT_ROUNDS = 12
#: The share of true neighbours that a search is fitted to find.
RECALL = 0.96
#: Entries and queries that meet in one task.
TASK_ENTRIES = 4096
TASK_QUERIES = 16_384
#: Queries compared with a task's entries at once.
STRIP = 256


class Half(NamedTuple):
    """Centroids of one half of the vectors, the last component being the one added to reach ``length`` squared."""

    centroids: np.ndarray
    length: float

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        return distances(levelled(vectors, self.length), self.centroids).argmin(axis=1)

    def distances(self, queries: np.ndarray) -> np.ndarray:
        return distances(np.pad(queries, ((0, 0), (0, 1))), self.centroids)


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances less the squared length of the vector."""
    return (centroids**2).sum(axis=1) - 2 * (vectors @ centroids.T)


def levelled(vectors: np.ndarray, length: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(length - (vectors**2).sum(axis=1), 0))
    return np.column_stack((vectors, rest))


def fit_half(vectors: np.ndarray, n_centroids: int) -> Half:
    """Centroids by Lloyd's algorithm, from randomly chosen vectors."""
    length = float((vectors**2).sum(axis=1).max(initial=0))
    points = levelled(vectors, length)
    centroids = points[np.random.default_rng(5).permutation(len(points))[:n_centroids]]
    for _ in range(FIT_ROUNDS):
        nearest = distances(points, centroids).argmin(axis=1)
        order, sizes = np.argsort(nearest, kind="stable"), np.bincount(nearest, minlength=len(centroids))
        used = sizes > 0
        starts = (np.cumsum(sizes) - sizes)[used]
        centroids[used] = np.add.reduceat(points[order], starts) / sizes[used][:, None]
    return Half(centroids, length)


def visits(near: np.ndarray, far: np.ndarray, sizes: np.ndarray, enough: float) -> Iterator[tuple[int, int]]:
    """Pairs of centroids by summed distance, until their cells hold ``enough`` vectors; empty cells are left out."""
    first, second = np.argsort(near).tolist(), np.argsort(far).tolist()
    near, far = near[first].tolist(), far[second].tolist()
    heap, seen = [(near[0] + far[0], 0, 0)], 0
    while heap and seen < enough:
        _, i, j = heappop(heap)
        if j + 1 < len(second):
            heappush(heap, (near[i] + far[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(first):
            heappush(heap, (near[i + 1] + far[0], i + 1, 0))
        if size := sizes[first[i]][second[j]]:
            seen += size
            yield first[i], second[j]


def needed_share(sample: np.ndarray, halves: tuple[Half, Half], k: int) -> float:
    """The share of the sample that its vectors must see, as queries, to find ``RECALL`` of their neighbours."""
    middle = sample.shape[1] // 2
    parts = sample[:, :middle], sample[:, middle:]
    n = len(halves[1].centroids)
    cells = halves[0].assign(parts[0]) * n + halves[1].assign(parts[1])
    sizes = np.bincount(cells, minlength=len(halves[0].centroids) * n)
    seen = []
    for i in range(min(PROBES, len(sample))):
        products = sample @ sample[i]
        products[i] = -np.inf
        neighbours = np.argsort(-products)[: min(k, len(sample) - 1)]
        near, far = (half.distances(part[i : i + 1])[0] for half, part in zip(halves, parts))
        order = np.argsort((near[:, None] + far).ravel())
        before = np.empty(len(order), np.int64)
        before[order] = np.cumsum(sizes[order]) - sizes[order]
        seen.append(before[cells[neighbours]])
    return (float(np.quantile(np.concatenate(seen), RECALL)) + 1) / len(sample) if len(sample) > 1 else 1.0


def usable(vector: Column) -> Column:
    """Whether all components are finite and one is not zero."""
    value = lambda x: x.cast("double")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(value(x)) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: value(x) != 0), F.lit(False))


def _keyed(vectors: DataFrame, vector: str) -> DataFrame:
    """``id``, ``vector`` and a 128-bit key of the vector, for each usable row."""
    column = F.col(vector)
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(column))
    keys = F.xxhash64(column).alias("key"), F.xxhash64(column, F.lit(1)).alias("key2")
    return rows.select(F.col("vec_id").cast("bigint").alias("id"), column.alias("vector"), *keys)


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def _entries(keyed: DataFrame, k: int) -> DataFrame:
    """Distinct vectors, each with its ``k`` + 1 smallest ids: more than any ranking can take."""
    place = F.dense_rank().over(Window.partitionBy("key", "key2").orderBy("id"))
    first = keyed.withColumn("place", place).where(F.col("place") <= k + 1)
    return first.groupBy("key", "key2").agg(F.collect_set("id").alias("ids"), F.any_value("vector").alias("vector"))


def _with_cells(halves: tuple[Half, Half]):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column("vector"))
                middle = vectors.shape[1] // 2
                cells = halves[0].assign(vectors[:, :middle]), halves[1].assign(vectors[:, middle:])
                columns = [*batch.columns, *[pa.array(c, pa.int32()) for c in cells]]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "row", "cell"])

    return assign


def _with_visits(halves: tuple[Half, Half], sizes: np.ndarray, enough: float):
    """One row per query and row of cells that it visits, with the cells to look at."""
    listed = sizes.tolist()

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                vectors = _matrix(part.column("vector"))
                middle = vectors.shape[1] // 2
                near, far = halves[0].distances(vectors[:, :middle]), halves[1].distances(vectors[:, middle:])
                query, rows, cells = [], [], []
                for i in range(len(vectors)):
                    wanted: dict[int, list[int]] = {}
                    for row, cell in visits(near[i], far[i], listed, enough):
                        wanted.setdefault(row, []).append(cell)
                    query += [i] * len(wanted)
                    rows += wanted.keys()
                    cells += wanted.values()
                columns = [c.take(pa.array(query, pa.int64())) for c in part.columns]
                columns += [pa.array(rows, pa.int32()), pa.array(cells, pa.list_(pa.int16()))]
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "row", "cells"])

    return plan


def _compare(k: int):
    """The best entries of one task for each of its queries, by exact products."""
    schema = pa.schema([("key", pa.int64()), ("key2", pa.int64()), ("id", pa.int64()), ("score", pa.float64())])

    def compare(entries: pa.Table, queries: pa.Table) -> pa.Table:
        if not entries.num_rows or not queries.num_rows:
            return schema.empty_table()
        vectors, cell = _matrix(entries["vector"]), entries["cell"].to_numpy()
        ids = entries["ids"].combine_chunks()
        n_ids, all_ids = np.diff(ids.offsets.to_numpy()), ids.flatten().to_numpy()
        first_id = np.cumsum(n_ids) - n_ids
        keys = queries["key"].to_numpy(), queries["key2"].to_numpy()
        found = []
        for start in range(0, queries.num_rows, STRIP):
            strip = queries.slice(start, STRIP)
            asked, cells = _matrix(strip["vector"]), strip["cells"].combine_chunks()
            wanted = np.zeros((len(asked), cell.max() + 1), bool)
            owner = np.repeat(np.arange(len(asked)), np.diff(cells.offsets.to_numpy()))
            number = cells.flatten().to_numpy()
            wanted[owner[number < wanted.shape[1]], number[number < wanted.shape[1]]] = True
            products = np.where(wanted[:, cell], asked @ vectors.T, -np.inf)
            kept = max(products.shape[1] - k - 1, 0)
            least = np.partition(products, kept, axis=1)[:, kept]
            slack = 1e-9 * np.where(np.isfinite(least), 1 + np.abs(least), 0)
            query, entry = np.nonzero((products >= (least - slack)[:, None]) & (products > -np.inf))
            # one order of adding for all, so that a pair's score never depends on its neighbours in a tile
            score = (asked[query] * vectors[entry]).sum(axis=1)
            times = n_ids[entry]
            nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            id_ = all_ids[np.repeat(first_id[entry], times) + nth]
            query, score = np.repeat(query, times), np.repeat(score, times)
            order = np.lexsort((id_, -score, query))
            query, score, id_ = query[order], score[order], id_[order]
            best = np.arange(len(query)) - np.searchsorted(query, query) <= k
            found.append((query[best] + start, id_[best], score[best]))
        query, id_, score = (np.concatenate(x) for x in zip(*found))
        return pa.table([keys[0][query], keys[1][query], id_, score], schema=schema)

    return compare


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors of the largest inner product for every row of ``queries``: query_id, rank, vec_id, score.

    Both tables have a ``vec_id`` and an array of numbers. A query is never its own
    neighbour: rows with its id are left out. Equal scores rank by ``vec_id``. About
    ``RECALL`` of the true neighbours are found, and all of them where one cell holds the table. Rows
    with a NULL id, a vector that is NULL, zero or has NULL or non-finite components, or a
    length other than most vectors have take no part; repeated rows count once. Queries
    of one id with different vectors are each answered. Empty tables give an empty result.
    """
    keyed = _keyed(vectors, vector)
    lengths = keyed.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    n_rows = lengths["count"]
    keyed = keyed.where(F.size("vector") == lengths["n"])
    chosen = F.pmod(F.xxhash64("key", "id"), F.lit(n_rows)) < SAMPLE
    sample = np.unique(_matrix(keyed.where(chosen).select("vector").toArrow()["vector"]), axis=0)
    sample = np.random.default_rng(3).permutation(sample)
    n_centroids = int(np.clip(round((n_rows / CELL) ** 0.5), 1, min(MAX_CENTROIDS, len(sample))))
    middle = sample.shape[1] // 2
    halves = fit_half(sample[:, :middle], n_centroids), fit_half(sample[:, middle:], n_centroids)

    shape = "key bigint, key2 bigint, ids array<bigint>, vector array<float>, row int, cell int"
    kind = keyed.schema["vector"].dataType.simpleString()
    entries = _entries(keyed, k).mapInArrow(_with_cells(halves), shape.replace("array<float>", kind))
    entries = cut_lineage(entries)
    sizes = np.zeros((n_centroids, n_centroids), np.int64)
    counted = entries.groupBy("row", "cell").count().toArrow()
    sizes[counted["row"].to_numpy(), counted["cell"].to_numpy()] = counted["count"].to_numpy()
    enough = sizes.sum() * needed_share(sample, halves, k)

    asked = _keyed(queries, vector).where(F.size("vector") == lengths["n"])
    distinct = asked.groupBy("key", "key2").agg(F.any_value("vector").alias("vector"))
    planned = distinct.mapInArrow(
        _with_visits(halves, sizes, enough), f"key bigint, key2 bigint, vector {kind}, row int, cells array<smallint>"
    )
    planned = cut_lineage(planned)
    n_queries = planned.groupBy("row").count()
    n_entries = entries.groupBy("row").agg(F.count(F.lit(1)).alias("n"))
    pieces = n_entries.join(n_queries, "row").select(
        "row", F.ceil(F.col("n") / TASK_ENTRIES).alias("parts"), F.ceil(F.col("count") / TASK_QUERIES).alias("shares")
    )
    pieces = F.broadcast(cut_lineage(pieces))  # one row per centroid
    part, share = F.pmod("key", F.col("parts")).alias("part"), F.pmod("key", F.col("shares")).alias("share")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    left = entries.join(pieces, "row").select("row", part, every("shares").alias("share"), "ids", "vector", "cell")
    right = planned.join(pieces, "row").select("row", every("parts").alias("part"), share, "key", "key2", "vector", "cells")
    group = "row", "part", "share"
    found = left.groupBy(*group).cogroup(right.groupBy(*group)).applyInArrow(_compare(k), "key bigint, key2 bigint, id bigint, score double")

    order = F.row_number().over(Window.partitionBy("key", "key2").orderBy(F.desc("score"), "id"))
    best = found.withColumn("place", order).where(F.col("place") <= k + 1)
    best = cut_lineage(best.groupBy("key", "key2").agg(F.sort_array(F.collect_list(F.struct("place", "id", "score"))).alias("best")))
    answers = asked.select("key", "key2", F.col("id").alias("query_id")).distinct().join(best, ["key", "key2"])
    others = F.slice(F.filter("best", lambda x: x["id"] != F.col("query_id")), 1, k)
    ranked = answers.select("query_id", F.posexplode(others).alias("place", "near"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), F.col("near.id").alias("vec_id"), F.col("near.score").alias("score"))
