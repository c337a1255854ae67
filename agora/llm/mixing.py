"""Mixing a corpus to target shares by iterative proportional fitting.

Documents fall into cells of source, language and topic. Every sweep scales the
cells' token weights so that the totals per source, then per language, then per
topic meet their targets. A cell can give no more tokens than it has, so weights are
bounded by the cell's own tokens. The fitted weight over the cell's tokens is the
probability with which each of its documents is sampled.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.llm.columns import cut_lineage, words

DIMENSIONS = ("source", "lang", "topic")
MISSING = "(none)"

#: Sweeps run in the driver for up to this many cells (some 10 MB), as Spark jobs beyond.
LOCAL_CELLS = 100_000

#: The first topic with one of its marks in a text names the text's topic; without any it is general.
TOPIC_MARKS = {
    "legal": ("icense", "opyright", "arranty"),
    "web": ("http://", "https://", "www."),
    "contact": ("@",),
    "tables": (" | ",),
}


def topic_of(text: Column) -> Column:
    """A coarse topic from the text's wording, the same rule in every language."""
    holds = lambda found: reduce(or_, [F.contains(text, F.lit(mark)) for mark in found])
    return F.coalesce(*[F.when(holds(found), name) for name, found in TOPIC_MARKS.items()], F.lit("general"))


def tempered_targets(cells: DataFrame, budget: float, exponent: float) -> dict[str, DataFrame]:
    """Target tokens per source, language and topic: shares raised to ``exponent``, adding up to ``budget``.

    An exponent of 1 keeps today's shares; smaller ones lift rare values. No target
    exceeds the tokens that its value has; what it can't give falls to the other
    values, in proportion to their shares. If all tokens don't reach ``budget``, the
    targets are all tokens.
    """
    targets = {}
    for name in DIMENSIONS:
        held = cells.groupBy(name).agg(F.sum("tokens").alias("held"))
        shares = cut_lineage(held.withColumn("share", F.pow("held", F.lit(exponent))))
        scale, n_full = 0.0, -1
        while True:
            full = F.col("held") <= F.col("share") * scale
            given, open_shares, n = shares.agg(F.sum(F.when(full, F.col("held"))), F.sum(F.when(~full, F.col("share"))), F.count_if(full)).first()
            if n == n_full or not open_shares:
                break
            scale, n_full = (budget - (given or 0.0)) / open_shares, n
        targets[name] = shares.select(name, F.least("held", F.col("share") * scale if open_shares else F.col("held")).alias("target"))
    return targets


def rake(cells: DataFrame, targets: dict[str, DataFrame], start: float, tolerance: float = 0.01, max_sweeps: int = 20) -> DataFrame:
    """``cells`` with the fitted ``weight`` of each.

    ``cells`` has one row per combination of the dimensions with its ``tokens`` (above
    zero); ``targets`` gives wanted tokens per value of each dimension, and a value
    without a target gets none. Stops when a sweep moves no weight by more than
    ``tolerance`` of itself. Where the targets ask for more than the bounded cells hold,
    ``max_sweeps`` ends the fit and the weights are as close as the sweeps came.
    """
    for name, target in targets.items():
        cells = cells.join(target.withColumnRenamed("target", f"target_{name}"), name, "left").fillna(0.0, f"target_{name}")
    fitted = cut_lineage(cells.withColumn("weight", F.col("tokens") * F.lit(start)))
    sweep = sweep_locally if fitted.count() <= LOCAL_CELLS else sweep_in_jobs
    return sweep(fitted, list(targets), tolerance, max_sweeps)


def sweep_locally(cells: DataFrame, names: list[str], tolerance: float, max_sweeps: int) -> DataFrame:
    held = cells.toPandas()
    groups = {name: held.groupby(name, sort=False).ngroup() for name in names}
    for _ in range(max_sweeps if len(held) else 0):
        previous = held["weight"]
        for name, group in groups.items():
            now = held["weight"].groupby(group).transform("sum")
            scale = (held[f"target_{name}"] / now.where(now > 0)).fillna(0.0)
            held["weight"] = (held["weight"] * scale).clip(upper=held["tokens"])
        if ((held["weight"] - previous).abs() <= tolerance * previous).all():
            break
    return cells.sparkSession.createDataFrame(held, cells.schema)


def sweep_in_jobs(cells: DataFrame, names: list[str], tolerance: float, max_sweeps: int) -> DataFrame:
    for _ in range(max_sweeps):
        swept = cells.withColumn("previous", F.col("weight"))
        for name in names:
            now = swept.groupBy(name).agg(F.sum("weight").alias("now"))
            scale = F.coalesce(F.col(f"target_{name}") / F.nullif("now", F.lit(0.0)), F.lit(0.0))
            swept = swept.join(now, name).withColumn("weight", F.least(F.col("weight") * scale, F.col("tokens"))).drop("now")
            swept = cut_lineage(swept)
        moved = swept.where(F.abs(F.col("weight") - F.col("previous")) > tolerance * F.col("previous"))
        cells = swept.drop("previous")
        if moved.isEmpty():
            break
    return cells


def mixing_probabilities(docs: DataFrame, fraction: float = 0.7, exponent: float = 0.7, seed: int = 17) -> DataFrame:
    """Every row of ``docs`` with its cell, token count, sampling ``probability`` and ``sampled`` flag.

    ``fraction`` is the share of all tokens wanted in the sample. The draw depends only
    on the seed, the id and the text, so reruns and repeated rows agree. NULL sources
    and languages form values of their own; NULL and empty texts have no tokens and are
    never sampled; an empty table gives an empty result. Returned: ``row`` (all columns
    of the input as a struct), ``source``, ``lang``, ``topic``, ``n_tokens``,
    ``probability``, ``sampled``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    cell = {
        "row": F.struct(*[F.col(f"`{c}`") for c in docs.columns]),
        "source": F.coalesce(F.col("source").cast("string"), F.lit(MISSING)),
        "lang": F.coalesce(F.col("lang").cast("string"), F.lit(MISSING)),
        "topic": topic_of(text),
        "n_tokens": F.size(words(text)).cast("bigint"),
    }
    measured = docs.select(*[c.alias(name) for name, c in cell.items()])
    tokens = F.sum("n_tokens").cast("double").alias("tokens")
    cells = cut_lineage(measured.groupBy(*DIMENSIONS).agg(tokens).where("tokens > 0"))
    budget = fraction * (cells.agg(F.sum("tokens")).first()[0] or 0.0)
    fitted = rake(cells, tempered_targets(cells, budget, exponent), fraction)
    chances = fitted.select(*DIMENSIONS, (F.col("weight") / F.col("tokens")).alias("chance"))
    if cells.count() <= LOCAL_CELLS:
        chances = F.broadcast(chances)  # so that no text is exchanged
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("row.doc_id"), F.col("row.text")), 11) / F.lit(float(2**53))
    return (
        measured.join(chances, list(DIMENSIONS), "left")
        .withColumn("probability", F.when(F.col("n_tokens") > 0, F.col("chance")).otherwise(0.0))
        .withColumn("sampled", draw < F.col("probability"))
        .select("row", *DIMENSIONS, "n_tokens", "probability", "sampled")
    )
