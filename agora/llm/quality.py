"""Quality rules: how far a text's letters and common words stray from its language.

For every language two references are computed over the whole corpus: the shares of
character classes, and the shares of the language's most common words. A document is
compared with its language's references by Jensen-Shannon distance (0: same
distribution, 1: nothing in common). Short texts give noisy histograms, so texts under
a minimum length are not judged on their words. All steps are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.llm.columns import OTHER_WHITE_SPACE, cut_lineage, let, occurrences, words

#: Classes counted by pattern; symbols, white space and lower-case letters complete them.
COUNTED_CLASSES = {"upper": r"\p{Lu}", "digit": r"\p{Nd}", "stops": r"[.,;:'\"?!()-]"}
CLASSES = (*COUNTED_CLASSES, "symbols", "space", "lower")
SYMBOLS = "#*$%&|<>"
COMMON_WORDS = 16
#: Broadcast of the references is asked for up to this many languages.
BROADCAST_LANGUAGES = 10_000

MIN_WORDS = 50
MIN_WORDS_FOR_WORD_TEST = 100
MAX_CHAR_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.3


def marks(text: Column) -> Column:
    """The text without plain lower-case letters, blanks and line feeds: what the classes tell apart."""
    return F.regexp_replace(text, r"[a-z \n]+", "")


def character_counts(text: Column, marks_only: Column, word_chars: Column) -> Column:
    """Characters of the text in each of ``CLASSES``; ``word_chars`` of them are not white space."""
    counted = [F.regexp_count(marks_only, F.lit(pattern)) for pattern in COUNTED_CLASSES.values()]
    counted.append(occurrences(marks_only, SYMBOLS))
    rest = lambda n: F.concat(n, F.array(F.length(text) - word_chars, word_chars - sum_of(n, F.lit(0))))
    return let(F.array(*counted), rest)


def word_counts(found: Column, common: Column) -> Column:
    """Occurrences in ``found`` of each word of ``common``, then of all other words."""
    places = F.array_remove(F.transform(found, lambda word: F.array_position(common, word)), 0)
    each = lambda p: F.transform(common, lambda _, i: F.size(p) - F.size(F.array_remove(p, (i + 1).cast("bigint"))))
    return let(places, lambda p: F.concat(each(p), F.array(F.size(found) - F.size(p))))


def sum_of(numbers: Column, zero: Column) -> Column:
    return F.aggregate(numbers, zero, lambda a, b: a + b)


def shares(counts: Column) -> Column:
    def scaled(counted: Column) -> Column:
        return let(F.greatest(sum_of(counted, F.lit(0.0)), F.lit(1.0)), lambda n: F.transform(counted, lambda c: c / n))

    return let(counts, scaled)


def jensen_shannon_distance(p: Column, q: Column) -> Column:
    """Square root of the divergence in bits between two arrays of shares."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: (part(a, b) + part(b, a)) / 2)
    return F.sqrt(F.greatest(sum_of(terms, F.lit(0.0)), F.lit(0.0)))


def repeated_window_words(found: Column) -> Column:
    """Words covered by three-word windows that occur at least twice in the text.

    Each window becomes one number: the hash of its words' hashes, with the low bits giving way to the
    window's place. Sorting the numbers brings equal windows together.
    """
    place_bits = F.length(F.bin(F.size(found)))

    def windows(w: Column) -> Column:
        return F.slice(F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))), 1, F.size(w) - 2)

    def covered(hashes: Column) -> Column:
        place = F.call_function("shiftleft", F.lit(1).cast("bigint"), place_bits)
        numbers = lambda p: F.sort_array(F.transform(hashes, lambda h, i: h.bitwiseAND(-p).bitwiseOR(i.cast("bigint"))))
        return let(place, lambda p: let(numbers(p), lambda n: overlapping(n, p)))

    def overlapping(numbers: Column, place: Column) -> Column:
        same = lambda a, b: a.bitwiseXOR(b).between(0, place - 1)
        twice = F.filter(numbers, lambda n, i: same(n, F.get(numbers, i - 1)) | same(n, F.get(numbers, i + 1)))
        starts = F.transform(twice, lambda n: n.bitwiseAND(place - 1))
        return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda i: F.sequence(i, i + 2)))))

    some = lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))
    hashes = F.transform(found, lambda word: F.xxhash64(word))
    return F.when(F.size(found) < 4, 0).otherwise(let(hashes, lambda h: let(windows(h), some)))


def repeated_lines(text: Column) -> Column:
    """Lines holding a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept)))


def language_references(docs: DataFrame, n_common: int = COMMON_WORDS) -> DataFrame:
    """One row per language: ``char_shares``, ``common`` words and ``word_shares`` over all its documents."""
    text = F.coalesce(F.col("text"), F.lit(""))
    language = F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang")
    spaces = occurrences(text, " " + OTHER_WHITE_SPACE)
    measured = docs.select(language, text.alias("text"), marks(text).alias("marks"), (F.length(text) - spaces).alias("word_chars"))
    counted = measured.select("lang", character_counts(F.col("text"), F.col("marks"), F.col("word_chars")).alias("n"))
    totals = counted.groupBy("lang").agg(*[F.sum(F.col("n")[i]).alias(name) for i, name in enumerate(CLASSES)])
    char_shares = totals.select("lang", shares(F.array(*CLASSES)).alias("char_shares"))

    used = docs.select(language, F.explode(words(text)).alias("word")).groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    used = cut_lineage(used)
    by_use = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    top = used.withColumn("rank", F.row_number().over(by_use)).where(F.col("rank") <= n_common)
    top = top.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("rank", "word", "n"))).alias("top"))
    known = used.groupBy("lang").agg(F.sum("n").alias("total")).join(top, "lang")
    n = F.col("top.n")
    others = F.col("total") - sum_of(n, F.lit(0).cast("bigint"))
    word_shares = known.select("lang", F.col("top.word").alias("common"), shares(F.concat(n, F.array(others))).alias("word_shares"))
    return char_shares.join(word_shares, "lang", "left")


def judge_quality(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with its counts, distances and verdict.

    Returned: ``row`` (all columns of the input as a struct), ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``char_distance``, ``word_distance``, ``base_failed`` and ``kept``. NULL and empty
    texts have no words and fail; rows without a language are compared with each other;
    repeated rows are judged alike; an empty table gives an empty result.
    """
    references = cut_lineage(language_references(docs))
    if references.count() <= BROADCAST_LANGUAGES:
        references = F.broadcast(references)
    text = F.coalesce(F.col("row.text"), F.lit(""))
    found = F.col("words")
    measured = (
        docs.select(
            F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
            F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"),
            words(F.col("text")).alias("words"),
            marks(F.coalesce(F.col("text"), F.lit(""))).alias("marks"),
        )
        .withColumn("word_chars", F.length(F.array_join("words", "")))
        .join(references, "lang", "left")
        .select(
            "row",
            "words",
            "common",
            "word_shares",
            "char_shares",
            F.size(found).cast("bigint").alias("n_words"),
            F.col("word_chars").cast("bigint").alias("word_chars"),
            occurrences(F.col("marks"), SYMBOLS).cast("bigint").alias("n_symbols"),
            repeated_lines(text).cast("bigint").alias("n_dup_lines"),
            repeated_window_words(found).cast("bigint").alias("n_repeat_words"),
            character_counts(text, F.col("marks"), F.col("word_chars")).alias("characters"),
        )
        .withColumn("char_distance", jensen_shannon_distance(shares(F.col("characters")), F.col("char_shares")))
        .withColumn(
            "word_distance",
            F.when(
                F.col("n_words") >= MIN_WORDS_FOR_WORD_TEST,
                jensen_shannon_distance(shares(word_counts(found, F.col("common"))), F.col("word_shares")),
            ),
        )
        .drop("words", "common", "word_shares", "char_shares", "characters")
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    near = (F.col("char_distance") <= MAX_CHAR_DISTANCE) & (F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE)
    return measured.withColumn("base_failed", base_failed).withColumn("kept", ~base_failed & near)
