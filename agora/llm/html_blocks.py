"""Splitting a web page into its leaf blocks of text, with the elements around each."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

BLOCK_TAGS = frozenset(
    """address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre search section summary table tbody td tfoot th
    thead tr ul""".split()
)
#: Elements without text for readers.
SILENT_TAGS = frozenset("title script style template noscript iframe svg select textarea button object canvas".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A start tag of these ends an open paragraph; list items, rows and cells end their like.
ENDS_PARAGRAPH = BLOCK_TAGS - {"html", "body", "li", "dd", "dt", "td", "th", "tr", "tbody", "thead", "tfoot"}
ENDS_ALIKE = frozenset("li dd dt td th tr option p".split())


class Place(NamedTuple):
    """An open element: its tag, and what it and those around it are (``in`` a tag) and are called (``named``)."""

    tag: str
    around: frozenset[str]


class Block(NamedTuple):
    text: str
    place: Place | None
    linked: int
    """Characters inside links."""


class _Reader(HTMLParser):
    def __init__(self, known: frozenset[str] | None) -> None:
        super().__init__(convert_charrefs=True)
        self.known = known
        self.open: list[Place] = []
        self.n_open: Counter[str] = Counter()
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.place: Place | None = None
        self.linked = self.silent = self.links = 0

    def inside(self, tag: str, names: str) -> Place:
        """A new element in the innermost open one, whose set it shares if it adds nothing."""
        around = self.open[-1].around if self.open else frozenset()
        own = {f"in {tag}", *(f"named {name}" for name in re.findall("[a-z]+", names))} - around
        if self.known is not None:
            own &= self.known
        return Place(tag, around | own if own else around)

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, self.place, self.linked))
        self.parts, self.linked = [], 0

    def _pop(self, start: int) -> None:
        for tag, _ in self.open[start:]:
            self.n_open[tag] -= 1
            self.silent -= tag in SILENT_TAGS
            self.links -= tag == "a"
        del self.open[start:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.flush()
            if tag in ENDS_PARAGRAPH or tag in ENDS_ALIKE:
                for i in range(len(self.open) - 1, -1, -1):
                    outer = self.open[i].tag
                    if outer == "p" and tag in ENDS_PARAGRAPH or outer == tag and tag in ENDS_ALIKE:
                        self._pop(i)
                        break
                    if outer in BLOCK_TAGS:
                        break
        elif tag == "br":
            self.parts.append(" ")
        if tag not in VOID_TAGS:
            named = " ".join(value for name, value in attrs if value and name in ("class", "id", "role")).lower()
            self.open.append(self.inside(tag, named))
            self.n_open[tag] += 1
            self.silent += tag in SILENT_TAGS
            self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.flush()
        if not self.n_open[tag]:
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag == tag:
                self._pop(i)
                return
            if tag not in BLOCK_TAGS and self.open[i].tag in BLOCK_TAGS:
                return

    def handle_data(self, data: str) -> None:
        if not self.silent:
            if not self.parts:
                self.place = self.open[-1] if self.open else None
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def leaf_blocks(html: str, known: frozenset[str] | None = None) -> list[Block]:
    """The page's text blocks in page order, white space collapsed and character references decoded.

    Places tell only what is in ``known``, so that deeply nested elements share few sets.
    """
    reader = _Reader(known)
    reader.feed(html)
    reader.close()
    reader.flush()
    return reader.blocks
