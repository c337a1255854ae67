"""Small made-up documents with odd rows, shared by the corpus tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, row string, anchor int"


def invented(seed: int, n_words: int) -> str:
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdeinorst", k=draw.randint(2, 8))) for _ in range(n_words)]
    return " ".join(w + "\n" * (i % 17 == 16) for i, w in enumerate(words))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Copies, near copies, shared passages, repeats inside a text, NULLs, blanks, repeated rows and a very long text."""
    passage, long = invented(1, 60), invented(2, 20_000)
    texts = [invented(10, 200), f"{invented(11, 80)} {passage} {invented(12, 80)}", f"{invented(13, 30)} {passage} {passage}"]
    texts += [texts[0], texts[0].replace(" ", "  ", 5), texts[0] + " end", "", None, " \t\n", "one", "żółć 漢字 🎉 " * 40, long, long[500:9000]]
    rows = [(i, text, "en", "a" if i % 3 else None, "clash", i) for i, text in enumerate(texts)]
    return [*rows, rows[0], (None, texts[1], None, None, None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
