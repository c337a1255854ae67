"""One (spark, root) function per job: reads the tables under ``root`` and applies an operator in full."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.columns import read_table
from agora.llm.decontamination import find_test_items
from agora.llm.html_extraction import extract_main_text
from agora.llm.lexical_search import rank_documents
from agora.llm.licenses import scan_licences
from agora.llm.line_dedup import remove_shared_lines
from agora.llm.long_matches import remove_repeated_bytes
from agora.llm.mixing import mixing_probabilities
from agora.llm.nearest_vectors import nearest_vectors
from agora.llm.quality import judge_quality
from agora.llm.sharding import shard_documents, text_size
from agora.llm.simhash import near_duplicates
from agora.llm.substring_dedup import remove_earlier_passages


def shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the blocks of lines that an earlier one holds."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return remove_shared_lines(docs).select("row.doc_id", "n_lines", "n_removed", F.col("kept").alias("text"))


def licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and quoted licence texts of every document."""
    scan = scan_licences(read_table(spark, root, "documents").select("doc_id", "text"))
    joined = [F.array_join(f"scan.{c}", ",").alias(c) for c in ("base_labels", "labels")]
    plain = [f"scan.{c}" for c in ("n_words", "n_base", "first_word", "last_word")]
    return scan.select("row.doc_id", *plain, *joined, "scan.score", "scan.spans")


def earlier_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 13 words that an earlier one holds."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return remove_earlier_passages(docs).select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts, distances and the verdict of the quality rules for every document."""
    judged = judge_quality(read_table(spark, root, "documents").select("doc_id", "text", "lang"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("row.doc_id", *counts, "base_failed", "kept", "char_distance", "word_distance")


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    pages = extract_main_text(read_table(spark, root, "pages"))
    return pages.select("row.page_id", "row.url", "text", F.length("text").cast("bigint").alias("n_chars"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint and group of near-duplicates of every document."""
    found = near_duplicates(read_table(spark, root, "documents"))
    fingerprint = F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint")
    return found.select("doc_id", fingerprint, "component_id")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and place of every document, in 16 shards of near-equal bytes."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    docs = docs.withColumns({"size": text_size(F.col("text")), "text_crc32": F.crc32(text.cast("binary"))})
    grown = F.lit(None).cast("int").alias("grown_shard")
    return shard_documents(docs).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", grown)


def test_item_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found inside a document, with the share of its shingles that stand there."""
    found = find_test_items(read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "benchmark"))
    return found.select("row.doc_id", F.explode("found").alias("item")).select("doc_id", "item.item_id", "item.share")


def unique_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without byte strings of 200 that occur more than once."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    digest = F.sha2("kept", 256).alias("kept_sha256")
    return remove_repeated_bytes(docs).select("row.doc_id", "n_bytes", "n_removed", "n_spans", digest)


def mixture(spark: SparkSession, root: str) -> DataFrame:
    """The sampling probability and draw of every document for a mixture with lifted rare sources, languages and topics."""
    mixed = mixing_probabilities(read_table(spark, root, "documents"))
    return mixed.select("row.doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors of the largest inner product for every twentieth vector, among all others."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def item_sources(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item's words best."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return rank_documents(docs, read_table(spark, root, "benchmark"), k=50)
