"""Ranked lexical search of many questions over all documents, by multiplying dense tiles.

A document's score for a question is the sum, over the question's terms, of the term's
weight times the term's impact in the document. That is a matrix product. Questions are
taken in tiles, whose few terms make a compact vocabulary; documents are laid out over
this vocabulary and multiplied with the tile's weights by BLAS. All factors are whole
numbers and the vocabulary is cut so that no sum reaches 2**53, so doubles hold
every score exactly, in whatever order they are added, and equal scores are equal.

Documents never move: each task keeps the best of its own for each question. Questions
come in blocks of limited size, each answered over all documents before the next begins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.llm.columns import cut_lineage
from agora.llm.repeats import slices, word_symbols

#: Questions are answered in blocks of about this many bytes of text.
BLOCK_BYTES = 4_000_000
#: Questions, terms and documents of one tile.
TILE_QUESTIONS = 128
TILE_TERMS = 4096
TILE_DOCUMENTS = 256
#: A term's impact grows with its occurrences towards this number.
FULL_IMPACT = 1_000_000
EXACT = 2**53

#: Byte after folding: A-Z to lower case, other ASCII characters but letters and digits to a blank.
FOLDED = np.array([c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower()], np.uint8)


class Questions(NamedTuple):
    """Distinct terms of a block of questions, and the terms of each one by their number there."""

    keys: list[str]
    vocabulary: np.ndarray
    terms: list[np.ndarray]


class Corpus(NamedTuple):
    """Documents with a term, terms of all documents, and the weight of each term of the vocabulary."""

    n_docs: int
    n_terms: int
    weights: np.ndarray


def read_questions(rows: list[tuple[str, str]]) -> Questions:
    data = [text.encode() for _, text in rows]
    offsets = np.cumsum([0, *map(len, data)])
    symbols = word_symbols(FOLDED[np.frombuffer(b"".join(data), np.uint8)], offsets)
    vocabulary, numbers = np.unique(symbols.values, return_inverse=True)
    return Questions([key for key, _ in rows], vocabulary, [np.unique(n) for n in np.split(numbers, symbols.bounds[1:-1])])


def occurrences(data: np.ndarray, offsets: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, ...]:
    """Terms of each document, and (document, term number, times) of those in ``vocabulary``."""
    symbols = word_symbols(FOLDED[data], offsets)
    lengths = np.diff(symbols.bounds)
    if not len(vocabulary):
        return lengths, *np.zeros((3, 0), np.int64)
    numbers = np.minimum(np.searchsorted(vocabulary, symbols.values), len(vocabulary) - 1)
    known = vocabulary[numbers] == symbols.values
    docs = np.repeat(np.arange(len(lengths)), lengths)[known]
    places, times = np.unique(docs * len(vocabulary) + numbers[known], return_counts=True)
    return lengths, *np.divmod(places, len(vocabulary)), times


def count_terms(docs: DataFrame, questions: Questions) -> Corpus:
    """The statistics of all documents that scores need."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, totals = np.zeros(len(questions.vocabulary), np.int64), np.zeros(2, np.int64)
        for _, data, offsets in slices(batches):
            lengths, _, terms, _ = occurrences(data, offsets, questions.vocabulary)
            held += np.bincount(terms, minlength=len(held))
            totals += (np.count_nonzero(lengths), lengths.sum())
        terms = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(terms, (-1, -2))), pa.array(np.append(held[terms], totals))], ["term", "n"]
        )

    counted = docs.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    terms, n = counted["term"].to_numpy(), counted["n"].to_numpy()
    n_docs, n_terms = int(n[terms == -1].sum()), int(n[terms == -2].sum())
    weights = np.zeros(len(questions.vocabulary), np.int64)
    for term, df in zip(terms[terms >= 0].tolist(), n[terms >= 0].tolist()):
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    return Corpus(n_docs, n_terms, weights)


def vocabulary_tiles(terms: list[np.ndarray], weights: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The terms of some questions in tiles, each with a matrix of their weights, one column per question."""
    owner = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
    distinct, column = np.unique(np.concatenate(terms), return_inverse=True)
    size = min(TILE_TERMS, (EXACT - 1) // (FULL_IMPACT * max(int(weights.max(initial=0)), 1)))
    for start in range(0, len(distinct), size):
        tile = distinct[start : start + size]
        inside = (column >= start) & (column < start + size)
        matrix = np.zeros((len(tile), len(terms)))
        matrix[column[inside] - start, owner[inside]] = weights[tile[column[inside] - start]]
        yield tile, matrix


def scores(n_docs: int, held: tuple[np.ndarray, ...], terms: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """Whole-number scores of ``n_docs`` documents (rows) for some questions (columns)."""
    docs, numbers, impacts = held
    total = np.zeros((n_docs, len(terms)), np.int64)
    for tile, matrix in vocabulary_tiles(terms, weights):
        column = np.minimum(np.searchsorted(tile, numbers), len(tile) - 1)
        inside = tile[column] == numbers
        rows, column, values = docs[inside], column[inside], impacts[inside]
        for start in range(0, n_docs, TILE_DOCUMENTS):
            own = slice(*np.searchsorted(rows, (start, start + TILE_DOCUMENTS)))
            layout = np.zeros((min(TILE_DOCUMENTS, n_docs - start), len(tile)))
            layout[rows[own] - start, column[own]] = values[own]
            total[start : start + TILE_DOCUMENTS] += (layout @ matrix).astype(np.int64)
    return total


def best(found: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` best columns (question, document, score) of each question; the smaller document among equals."""
    found = found[:, np.lexsort((found[1], -found[2], found[0]))]
    first = np.searchsorted(found[0], found[0])
    return found[:, np.arange(found.shape[1]) - first < k]


def _answer(docs: DataFrame, questions: Questions, k: int) -> DataFrame:
    """``key``, ``doc_id`` and ``score`` of the best documents of each task for every question."""
    corpus = count_terms(docs, questions)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = np.zeros((3, 0), np.int64)
        least = np.ones(len(questions.keys), np.int64)
        for rows, data, offsets in slices(batches):
            lengths, owner, numbers, times = occurrences(data, offsets, questions.vocabulary)
            length_part = 50 + 50 * lengths * corpus.n_docs // max(corpus.n_terms, 1)
            impacts = 1_000_000_000 * times // (1000 * times + 20 * length_part[owner])
            ids = rows.column("doc_id").to_numpy(zero_copy_only=False)
            for start in range(0, len(questions.keys), TILE_QUESTIONS):
                tile = slice(start, start + TILE_QUESTIONS)
                found = scores(len(ids), (owner, numbers, impacts), questions.terms[tile], corpus.weights)
                doc, question = np.nonzero(found >= least[tile])
                top = np.concatenate((top, (question + start, ids[doc], found[doc, question])), axis=1)
            top = best(top, k)
            full = np.flatnonzero(np.bincount(top[0], minlength=len(least)) == k)
            least[full] = top[2, np.searchsorted(top[0], full, "right") - 1]
        keys = pa.array(questions.keys, pa.string()).take(pa.array(top[0]))
        yield pa.RecordBatch.from_arrays([keys, pa.array(top[1]), pa.array(top[2])], ["key", "doc_id", "score"])

    ranked = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint"), "text")
    return ranked.mapInArrow(search, "key string, doc_id bigint, score bigint")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents for the text of every row of ``items`` (item_id, text): item_id, rank, doc_id, score.

    Terms are runs of letters, digits and non-ASCII characters; only A-Z are folded. A
    term's weight falls with the share of documents that hold it. Its impact grows with
    its occurrences, the less the longer the document. Only scores above 0 count; equal
    ones rank by ``doc_id``. NULL texts have no terms. Documents with a NULL ``doc_id``
    count in the statistics but are not ranked; repeated rows are each ranked. Equal items
    are searched once and each answered. Empty tables give an empty result.
    """
    keyed = items.where("text IS NOT NULL").select(F.col("item_id"), "text", F.md5("text").alias("key"))
    texts = cut_lineage(keyed.groupBy("key").agg(F.any_value("text").alias("text")))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = math.ceil(size / BLOCK_BYTES)
    order = Window.partitionBy("key").orderBy(F.desc("score"), "doc_id")
    answers = [texts.sparkSession.createDataFrame([], "key string, doc_id bigint, score bigint, rank int")]
    for block in range(n_blocks):
        own = texts.where(F.pmod(F.xxhash64("key"), F.lit(n_blocks)) == block)
        found = _answer(docs, read_questions([tuple(r) for r in own.collect()]), k)
        answers.append(cut_lineage(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)))
    return keyed.join(reduce(DataFrame.union, answers), "key").select("item_id", "rank", "doc_id", "score")
