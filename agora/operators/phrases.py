"""Phrase search: posts in which a request's words stand next to each other, in order.

The phrase index is a table of postings with places: ``word``, the ``next`` word (NULL after
the last one), ``post_id`` and the array ``places`` at which the two stand in the post, counted
in words from 0. It is sorted by word, so that a search reads only the row groups of its own
words. Words are folded as search terms are, but of any length, since a phrase may hold short ones.

A search starts from each phrase's rarest pair of neighbouring words. Every place of it
proposes one start of the phrase; the places of the other pairs then confirm or refuse these
starts. Common words therefore only meet the posts that hold the rare pair: two words that
stand in many posts each are seldom neighbours.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.functions.text import TERM_PATTERN, fold
from agora.operators.search import in_sorted_parts
from agora.session import checkpoint_root

#: Text that a task splits into words at a time.
BYTES_PER_PART = 1_000_000

PLACES = "word string, next string, post_id bigint, places array<int>"


@dataclass(frozen=True)
class PhraseIndex:
    places: DataFrame


def words_of(text: Column | str) -> Column:
    """All words of a text in order: folded runs of letters, digits and underscore of any length."""
    return F.regexp_extract_all(fold(text), F.lit(TERM_PATTERN), F.lit(0))


def _with_next(words: str) -> Column:
    """Each of ``words`` as a struct of the word and the ``next`` one, NULL for the last."""
    return F.transform(words, lambda word, i: F.struct(word.alias("word"), F.get(words, i + 1).alias("next")))


def word_places(posts: DataFrame) -> DataFrame:
    """(word, next, post_id, places) of ``posts`` (post_id, content), ``places`` in ascending order.

    The texts are dealt out by post in parts of limited size before they are split into words.
    A part holds all words of its posts, so that only texts are exchanged, and no task gathers
    more words for a larger table.
    """
    held = posts.where("post_id IS NOT NULL AND content IS NOT NULL").select("post_id", "content")
    size = held.agg(F.sum(F.octet_length("content").cast("bigint"))).first()[0] or 0
    dealt = held.repartition(2 + size // BYTES_PER_PART, "post_id")
    texts = dealt.select("post_id", words_of("content").alias("words"))
    single = texts.select("post_id", F.posexplode(_with_next("words")).alias("place", "pair")).select("post_id", "place", "pair.*")
    return single.groupBy("word", "next", "post_id").agg(F.sort_array(F.collect_list("place")).alias("places"))


def store_phrase_index(posts: DataFrame, location: str) -> PhraseIndex:
    """Write the phrase index of ``posts`` to the new folder ``location`` and open it.

    Ranges run over word and post, so that a very common word is spread over several files.
    """
    checkpoint_root(posts.sparkSession)
    places = word_places(posts).checkpoint()
    in_sorted_parts(places, places.count(), "word", "post_id").write.parquet(os.path.join(location, "places"))
    return open_phrase_index(posts.sparkSession, location)


def open_phrase_index(spark: SparkSession, location: str) -> PhraseIndex:
    """The index that :func:`store_phrase_index` wrote to ``location``."""
    return PhraseIndex(spark.read.schema(PLACES).parquet(os.path.join(location, "places")))


def _starts(offset: str) -> Column:
    """Where a phrase would start if its pair number ``offset`` stood at each of ``places``."""
    return F.array_distinct(F.filter(F.transform("places", lambda place: place - F.col(offset)), lambda start: start >= 0))


def _matches(index: PhraseIndex, phrases: DataFrame) -> DataFrame:
    """(phrase_id, post_id, n_matches) of ``phrases`` (phrase_id, words)."""
    single = phrases.where(F.size("words") == 1).select("phrase_id", F.col("words")[0].alias("word"))
    holding = single.join(index.places, "word").groupBy("phrase_id", "post_id").agg(F.sum(F.size("places")).alias("n_matches"))

    pair = ["word", "next"]
    asked = phrases.select("phrase_id", (F.size("words") - 1).alias("n_pairs"), F.posexplode(_with_next("words")).alias("offset", "pair"))
    asked = asked.select("phrase_id", "n_pairs", "offset", "pair.*").where("next IS NOT NULL").checkpoint()
    held = index.places.join(asked.select(*pair).distinct(), pair, "left_semi").checkpoint()
    known = asked.join(held.groupBy(*pair).agg(F.count(F.lit(1)).alias("n_posts")), pair)
    rarest = F.min_by(F.struct("offset", *pair), F.struct("n_posts", "offset")).alias("first")
    complete = known.groupBy("phrase_id", "n_pairs").agg(F.count(F.lit(1)).alias("n_known"), rarest).where("n_known = n_pairs")
    first = complete.select("phrase_id", "n_pairs", "first.*")
    proposed = first.join(held, pair).select("phrase_id", "n_pairs", "offset", "post_id", _starts("offset").alias("starts"))
    proposed = proposed.where(F.size("starts") > 0).checkpoint()

    others = asked.select("phrase_id", *pair, F.col("offset").alias("at"))
    confirmed = (
        proposed.where("n_pairs > 1")
        .join(others, "phrase_id")
        .where("offset <> at")
        .join(held, [*pair, "post_id"])
        .select("phrase_id", "n_pairs", "post_id", F.explode(F.array_intersect("starts", _starts("at"))).alias("start"))
        .groupBy("phrase_id", "n_pairs", "post_id", "start")
        .agg(F.count(F.lit(1)).alias("n_confirmed"))
        .where("n_confirmed = n_pairs - 1")
        .groupBy("phrase_id", "post_id")
        .agg(F.count(F.lit(1)).alias("n_matches"))
    )
    of_two = proposed.where("n_pairs = 1").select("phrase_id", "post_id", F.size("starts").cast("bigint").alias("n_matches"))
    return holding.unionByName(of_two).unionByName(confirmed)


def phrase_search(index: PhraseIndex, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` posts that hold each query's phrase most often: (seq, rank, post_id, n_matches).

    ``queries`` has seq and text. ``n_matches`` counts the places in the post where the
    whole phrase starts, overlapping ones included; equal counts rank by post_id. Signs
    only part words. Texts without words find nothing. Equal phrases are searched once.
    """
    checkpoint_root(queries.sparkSession)
    asked = queries.where("seq IS NOT NULL").select("seq", words_of("text").alias("words")).where(F.size("words") > 0).checkpoint()
    phrases = asked.groupBy("words").agg(F.min("seq").alias("phrase_id")).checkpoint()
    order = Window.partitionBy("phrase_id").orderBy(F.desc("n_matches"), "post_id")
    best = _matches(index, phrases).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).checkpoint()
    numbered = asked.join(phrases, "words").select("seq", "phrase_id")
    return numbered.join(best, "phrase_id").select("seq", "rank", "post_id", "n_matches")
