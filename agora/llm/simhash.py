"""Near-duplicates by SimHash, searched through segment popcounts.

A text's 64-bit fingerprint holds the majority of its shingle hashes bit by bit, so
near-copies differ in few bits. To find close fingerprints without comparing all
pairs, each is mapped to the counts of set bits in its 16 four-bit segments. Counts
differ by no more (in Manhattan distance) than the fingerprints do in bits, and two
points at distance two or less have a grid point within one step of both. A join on
grid points therefore finds every close pair; the bits are then compared exactly.

Groups of near-copies crowd the same grid points. Members of crowded points are linked
through the fingerprints one bit away instead, which takes 65 rows each however many
they are and is exact as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.llm.columns import cut_lineage, whole_row
from agora.llm.graph import connected_components

#: What tells rows apart, in the order in which a group chooses its first.
KEYS = ("unnamed", "doc", "text_key")
SEED = 42
MAX_DISTANCE = 2
SEGMENTS = 16
#: Grid points with more fingerprints than this are linked without comparing pairs.
CROWDED = 32


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of the text's word shingles as a signed 64-bit number; 0 without words."""
    found = (text or b"").lower().split()  # bytes: only A-Z and ASCII white space
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    if len(found) < shingle:
        hashes = [digest(joined, SEED)]
    else:
        hashes = [digest(joined[s:e], SEED) for s, e in zip(starts.tolist(), ends[shingle - 1 :].tolist())]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        part = np.array(hashes[i : i + 65536], ">u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``KEYS`` and ``simhash`` of every row."""

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            simhash = pa.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([*[batch.column(key) for key in KEYS], simhash], [*KEYS, "simhash"])

    texts = docs.select(*row_keys(), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(batches, "unnamed boolean, doc bigint, text_key bigint, simhash bigint")


def row_keys() -> tuple[Column, ...]:
    """``KEYS``: whether the id is NULL, the id (0 for NULL) and a hash of the text. Rows without an id sort last."""
    doc_id = F.col("doc_id").cast("bigint")
    return doc_id.isNull().alias("unnamed"), F.coalesce(doc_id, F.lit(0)).alias("doc"), F.xxhash64("text").alias("text_key")


def segment_counts(simhash: Column) -> Column:
    """Set bits of each four-bit segment, one hexadecimal digit per segment, each raised by one."""
    one_in_four = F.lit(0x1111111111111111)
    bits = [F.shiftrightunsigned(simhash, k).bitwiseAND(one_in_four) for k in range(4)]
    return sum(bits, one_in_four)


def close_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct ``simhash`` values within two bits of each other.

    Close values are linked directly, or through a value they share in a crowd.
    """
    steps = [0] + [sign << (4 * i) for i in range(SEGMENTS) for sign in (1, -1)]
    steps = [(s + 2**63) % 2**64 - 2**63 for s in steps]
    counts = segment_counts(F.col("simhash"))
    points = cut_lineage(prints.select("simhash", F.explode(F.array(*[counts + F.lit(s) for s in steps])).alias("point")))
    crowds = points.groupBy("point").count()
    shared = cut_lineage(crowds.where("count > 1"))
    sparse = points.join(shared.where(F.col("count") <= CROWDED), "point").select("point", "simhash")
    left, right = sparse.withColumnRenamed("simhash", "a"), sparse.withColumnRenamed("simhash", "b")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE
    pairs = left.join(right, (left["point"] == right["point"]) & (F.col("a") < F.col("b")) & near).select("a", "b")

    crowded = points.join(shared.where(F.col("count") > CROWDED), "point").select("simhash").distinct()
    flips = [0] + [(1 << i) if i < 63 else -(2**63) for i in range(64)]
    between = F.explode(F.array(*[F.col("simhash").bitwiseXOR(F.lit(f)) for f in flips])).alias("between")
    around = crowded.select("simhash", between)
    first = around.groupBy("between").agg(F.min("simhash").alias("b"))
    through = around.join(first, "between").select(F.col("simhash").alias("a"), "b").where("a <> b")
    return pairs.union(through).distinct()


def grouped(docs: DataFrame, shingle: int) -> DataFrame:
    """``KEYS`` and ``simhash`` of every row, with the ``first`` keys of its component."""
    marked = cut_lineage(with_fingerprints(docs, shingle))
    prints = cut_lineage(marked.groupBy("simhash").agg(F.min(F.struct(*KEYS)).alias("first")))
    roots = connected_components(close_links(prints))
    rooted = prints.join(roots, prints["simhash"] == roots["node"], "left").select(
        "simhash", "first", F.coalesce("root", "simhash").alias("root")
    )
    rooted = cut_lineage(rooted)
    named = rooted.groupBy("root").agg(F.min("first").alias("first"))
    named = rooted.select("simhash", "root").join(named, "root").select("simhash", "first")
    return marked.join(named, "simhash").select(*KEYS, "simhash", "first")


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``simhash`` and ``component_id`` of every row of ``docs`` (doc_id, text).

    Rows whose fingerprints differ in at most two bits are linked; a component is all
    that links reach, named by its smallest ``doc_id``. NULL, empty and blank texts have
    fingerprint zero and are linked like any other; a text shorter than a shingle is one
    shingle; a component without any id has a NULL one; repeated rows stay; an empty
    table gives an empty result.
    """
    doc_id, component_id = F.when(~F.col("unnamed"), F.col("doc")), F.when(~F.col("first.unnamed"), F.col("first.doc"))
    return grouped(docs, shingle).select(doc_id.alias("doc_id"), "simhash", component_id.alias("component_id"))


def without_near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """One row of ``docs`` for each component: that of the smallest ``doc_id``, columns unchanged.

    Repeats of that very row go, too; rows with NULL ids stay only where no other is linked.
    """
    first = grouped(docs, shingle).select("first.*").distinct()
    keyed = docs.select(whole_row(docs), *row_keys())
    return keyed.join(first, list(KEYS)).dropDuplicates(list(KEYS)).select("row.*")
