"""Extracting the main text of web pages with a linear-chain conditional random field.

A page is a sequence of leaf blocks. Each is described by the elements around it, their
classes and ids, and by its text; neighbouring blocks influence each other through the
transition weights. The model is trained on labelled pages and the best labelling of a
page is found by the Viterbi algorithm.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.columns import whole_row
from agora.llm.html_blocks import Block, leaf_blocks

#: Labelled pages the model is trained on.
TRAINING_PAGES = 400

#: How pages mark their parts: start tags for the article's container and for everything else.
ARTICLE_PARTS = (
    '<article>', '<article class="post">', '<main>', '<main><article>', '<div class="content">', '<div id="article-body">',
    '<div class="entry-content">', '<section class="story">', '<div class="post-body">', '<div role="main">',
)
OTHER_PARTS = (
    '<nav>', '<header>', '<footer>', '<aside>', '<form>', '<nav class="menu">', '<div class="menu">', '<div class="navbar">',
    '<ul class="nav">', '<div class="breadcrumb">', '<div class="header">', '<div class="site-header">', '<div class="footer">',
    '<div id="footer">', '<div class="sidebar">', '<div id="sidebar">', '<aside class="related">', '<div class="related">',
    '<div class="ad">', '<div class="ads">', '<div class="advert">', '<div class="advertisement">', '<div class="banner">',
    '<div class="promo">', '<div class="sponsored">', '<div class="cookie">', '<div class="cookie-notice">', '<div class="notice">',
    '<div class="consent">', '<div class="popup">', '<div class="newsletter">', '<div class="subscribe">', '<div class="share">',
    '<div class="social">', '<div class="comments">', '<section id="comments">', '<div class="comment">', '<ol class="comment-list">',
    '<div class="login">', '<form class="search">', '<div class="widget">', '<div class="copyright">', '<div class="tags">',
)


def labelled_page(seed: int) -> tuple[str, set[str]]:
    """A made-up page in one of many layouts, and the texts of its main blocks."""
    draw = random.Random(seed)
    main: set[str] = set()

    def words(low: int, high: int) -> str:
        found = ["".join(draw.choices("aeinorstlu", k=draw.randint(2, 9))) for _ in range(draw.randint(low, high))]
        return " ".join(found).capitalize() + draw.choice(["", ".", "."])

    def closing(start: str) -> str:
        return "".join(f"</{tag}>" for tag in reversed(re.findall(r"<(\w+)", start)))

    def other() -> str:
        start = draw.choice(OTHER_PARTS)
        kind = draw.randrange(3)
        if kind == 0:
            inside = "<ul>" + "".join(f'<li><a href="/x">{words(1, 3)}</a></li>' for _ in range(draw.randint(2, 7))) + "</ul>"
        elif kind == 1:
            inside = draw.choice(["", "&copy; "]) + words(2, 25)
        else:
            inside = "".join(f"<p>{words(2, 40)}</p>" for _ in range(draw.randint(1, 4)))
        return start + inside + closing(start)

    def article() -> str:
        start, parts = draw.choice(ARTICLE_PARTS), []
        for i in range(draw.randint(2, 12)):
            text = words(1, 8) if draw.random() < 0.25 else words(8, 90)
            tag = draw.choice(["h1", "h1", "p"]) if i == 0 else draw.choice(["p"] * 8 + ["h2", "li", "blockquote", "pre", "td"])
            main.add(text)
            parts.append(f"<{tag}>{text}</{tag}>")
            if draw.random() < 0.08:
                parts.append(other())
        return start + "".join(parts) + closing(start)

    before = "".join(other() for _ in range(draw.randint(0, 4)))
    after = "".join(other() for _ in range(draw.randint(0, 4)))
    return f"<html><head><title>{words(2, 6)}</title></head><body>{before}{article()}{after}</body></html>", main


def features(blocks: list[Block]) -> Iterator[set[str]]:
    for block in blocks:
        n_words = block.text.count(" ") + 1
        own = {"any", f"words {min(n_words, 64).bit_length()}", f"linked {4 * block.linked // max(len(block.text), 1)}"}
        own.add("sentence" if block.text[-1] in ".!?:\"'" else "no sentence")
        if "©" in block.text:
            own.add("copyright")
        if block.place:
            own |= block.place.around
            own.add(f"directly in {block.place.tag}")
        yield own


class BlockModel(NamedTuple):
    """Weights by feature and label (other, main), and from label to label."""

    weights: dict[str, tuple[float, float]]
    steps: tuple[tuple[float, float], tuple[float, float]]
    known: frozenset[str]
    """The features that have weights."""

    def main_text(self, html: str) -> str:
        """The blocks labelled main by the best path, joined by line feeds."""
        blocks = leaf_blocks(html, self.known)
        other = main = 0.0
        back = []
        (oo, om), (mo, mm) = self.steps
        for own in features(blocks):
            found = [self.weights[f] for f in own if f in self.weights]
            back.append((mo + main > oo + other, mm + main > om + other))
            other, main = max(oo + other, mo + main) + sum(w[0] for w in found), max(om + other, mm + main) + sum(w[1] for w in found)
        label, kept = main > other, []
        for block, came_from_main in zip(reversed(blocks), reversed(back)):
            if label:
                kept.append(block.text)
            label = came_from_main[label]
        return "\n".join(reversed(kept))


def train(pages: list[tuple[str, set[str]]], sweeps: int = 200, rate: float = 0.1, decay: float = 1e-3) -> BlockModel:
    """Maximum likelihood by gradient ascent (Adam), with the forward-backward algorithm over all pages at once."""
    read = [(blocks, main) for html, main in pages if (blocks := leaf_blocks(html))]
    described = [list(features(blocks)) for blocks, _ in read]
    number = {f: i for i, f in enumerate(sorted({f for page in described for own in page for f in own}))}
    n, longest = len(read), max(len(blocks) for blocks, _ in read)
    labels = np.zeros((n, longest), int)
    real = np.zeros((n, longest), bool)
    cells, columns = [], []
    for p, (blocks, main) in enumerate(read):
        real[p, : len(blocks)] = True
        labels[p, : len(blocks)] = [b.text in main for b in blocks]
        for b, own in enumerate(described[p]):
            cells += [p * longest + b] * len(own)
            columns += [number[f] for f in own]
    cells, columns = np.array(cells), np.array(columns)
    gold = np.eye(2)[labels] * real[..., None]
    gold_steps = np.einsum("pti,ptj->ij", gold[:, :-1], gold[:, 1:])

    values = np.zeros(2 * len(number) + 4)
    momentum, scale = np.zeros_like(values), np.zeros_like(values)
    for sweep in range(1, sweeps + 1):
        weights, steps = values[:-4].reshape(-1, 2), values[-4:].reshape(2, 2)
        scores = np.stack([np.bincount(cells, weights[columns, k], n * longest) for k in (0, 1)], axis=1).reshape(n, longest, 2)
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for t in range(1, longest):
            ahead[:, t] += np.logaddexp.reduce(ahead[:, t - 1, :, None] + steps, axis=1)
        for t in range(longest - 2, -1, -1):
            following = np.logaddexp.reduce(steps + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(real[:, t + 1, None], following, 0.0)
        total = np.logaddexp.reduce(ahead + behind, axis=2)
        chance = np.exp(ahead + behind - total[..., None]) * real[..., None]
        pair = ahead[:, :-1, :, None] + steps + (scores + behind)[:, 1:, None, :] - total[:, 1:, None, None]
        expected_steps = (np.exp(pair) * real[:, 1:, None, None]).sum(axis=(0, 1))
        error = (gold - chance).reshape(-1, 2)
        slope = np.stack([np.bincount(columns, error[cells, k], len(number)) for k in (0, 1)], axis=1)
        gradient = np.append(slope.ravel(), (gold_steps - expected_steps).ravel()) / n - decay * values
        momentum = 0.9 * momentum + 0.1 * gradient
        scale = 0.999 * scale + 0.001 * gradient**2
        values = values + rate * (momentum / (1 - 0.9**sweep)) / (np.sqrt(scale / (1 - 0.999**sweep)) + 1e-8)
    weights = values[:-4].reshape(-1, 2).tolist()
    steps = tuple(map(tuple, values[-4:].reshape(2, 2).tolist()))
    return BlockModel({f: tuple(weights[i]) for f, i in number.items()}, steps, frozenset(number))


@lru_cache(maxsize=1)
def trained_model() -> BlockModel:
    return train([labelled_page(seed) for seed in range(TRAINING_PAGES)])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``row`` (the other columns) and the main ``text`` of every row of ``pages`` (html).

    The text is empty where no block is main text, as for NULL and empty pages. Repeated
    rows get equal texts; an empty table gives an empty result.
    """
    model = trained_model()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [model.main_text(html) if html else "" for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    rows = pages.select(whole_row(pages.drop("html")), F.col("html"))
    return rows.mapInArrow(extract, f"row {rows.schema['row'].dataType.simpleString()}, text string")
