"""Prepares the documents of a folder for training: filter, de-duplicate, decontaminate, mix and shard.

Each stage takes the documents its predecessor kept and returns those it keeps, with
their columns unchanged; the last one adds the shard and the place in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.llm.columns import read_table, stored
from agora.llm.decontamination import without_test_items
from agora.llm.mixing import mixing_probabilities
from agora.llm.quality import judge_quality
from agora.llm.sharding import shard_documents
from agora.llm.simhash import without_near_duplicates


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return judge_quality(docs).where("kept").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return without_test_items(docs, read_table(spark, root, "benchmark"))


def sample_mixture(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return mixing_probabilities(docs).where("sampled").select("row.*")


def deal_into_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return shard_documents(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing", sample_mixture),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``, each one's result written before the next begins."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
