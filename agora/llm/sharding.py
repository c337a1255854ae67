"""Equal-byte shards by histogram sort.

Documents are ordered by a random but reproducible key (a hash of the text, then a
hash of the id, as hex digits). The shard boundaries are found without sorting:
every round counts the exact bytes under candidate key prefixes across all
partitions, then extends only the prefixes that still hold a boundary. When each
boundary is within the tolerance, every row knows its shard and its place from the
key alone and the data is exchanged once. Equal texts are neighbours in this order and
stay in one shard, unless they fill a good part of it.

Per round the driver sees at most ``(n_shards - 1) * 4096`` prefix totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.llm.columns import cut_lineage

KEY_DIGITS = 30
DIGITS_PER_ROUND = 3
#: Equal texts of up to this part of a shard are not divided between two.
WHOLE_GROUP = 0.01
#: Each shard is numbered in this many independent pieces (two hex digits of the id's hash).
PIECES = 256


def text_size(text: Column) -> Column:
    """UTF-8 bytes plus one for a separator; NULL counts as empty."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint")


def sort_key(doc_id: Column, text: Column) -> Column:
    """30 hex digits: equal texts share the first 15, and the id's hash orders them."""
    digits = [F.substring(F.lpad(F.hex(F.xxhash64(c)), 16, "0"), 1, KEY_DIGITS // 2) for c in (text, doc_id)]
    return F.concat(*digits)


def find_splitters(sizes: DataFrame, n_shards: int, tolerance: float = 1e-4) -> list[str]:
    """Key prefixes that cut ``sizes`` (key, size) into ``n_shards`` runs of near-equal bytes.

    A boundary is final once the bytes below it miss its target by no more than
    ``tolerance`` of a shard, or once a single row, repeats of one row or a small group
    of equal texts straddles it.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    if not total:
        return []
    share = total / n_shards
    # boundary number -> (prefix that holds it, exact bytes below that prefix)
    pending = {i: ("", 0) for i in range(1, n_shards)}
    found: dict[int, str] = {}
    depth = 0
    while pending:
        prefixes = sorted({prefix for prefix, _ in pending.values()})
        inside = sizes if depth == 0 else sizes.where(F.substring("key", 1, depth).isin(prefixes))
        depth += DIGITS_PER_ROUND
        counted = inside.groupBy(F.substring("key", 1, depth).alias("prefix")).agg(
            F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")
        )
        histogram = sorted((r["prefix"], r["size"], r["n"]) for r in counted.collect())
        for i, (outer, below) in list(pending.items()):
            target = i * share
            for prefix, size, n in histogram:
                if not prefix.startswith(outer):
                    continue
                if below + size < target:
                    below += size
                    continue
                under, over = target - below, below + size - target
                small_group = depth >= KEY_DIGITS // 2 and size <= WHOLE_GROUP * share
                if n == 1 or small_group or min(under, over) <= tolerance * share or depth >= KEY_DIGITS:
                    # "~" follows every hex digit, so that bound lies just above the prefix
                    found[i] = prefix if under <= over else prefix + "~"
                    del pending[i]
                else:
                    pending[i] = (prefix, below)
                break
    return [found[i] for i in sorted(found)]


def shard_documents(docs: DataFrame, n_shards: int = 16, tolerance: float = 1e-4) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``n_shards - 1``) and ``slot`` (0, 1, ... inside each shard).

    Needs ``doc_id`` and ``text``; other columns pass through, except that existing
    columns called ``shard`` or ``slot`` are replaced. NULL texts count one byte, NULL
    ids are hashed like any other value, repeated rows get slots of their own, and an
    empty table gives an empty result. The order inside a shard is a reproducible shuffle.
    """
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    row = F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row")
    keyed = docs.select(row, sort_key(F.col("doc_id"), F.col("text")).alias("key"), text_size(F.col("text")).alias("size"))
    sizes = cut_lineage(keyed.select("key", "size"))
    splitters = find_splitters(sizes, n_shards, tolerance)
    shard = sum(((F.col("key") >= s).cast("int") for s in splitters), F.lit(0))
    piece = F.substring("key", KEY_DIGITS // 2 + 1, 2)

    def placed(df: DataFrame) -> DataFrame:
        return df.withColumns({"shard": shard, "piece": piece})

    # at most n_shards * PIECES rows
    counts = placed(sizes).groupBy("shard", "piece").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("key")) - 1
    return (
        placed(keyed)
        .withColumn("place", place)
        .join(F.broadcast(starts), ["shard", "piece"])
        .select("row.*", "shard", (F.col("start") + F.col("place")).cast("bigint").alias("slot"))
    )
