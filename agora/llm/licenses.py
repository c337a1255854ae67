"""Finding licence texts and notices with a suffix automaton of licence templates.

All templates go into one generalised suffix automaton over their words. A document is
streamed through it word by word, which gives at every word the longest stretch ending
there that also stands in a template. Long stretches of one template that follow each
other are chained into a covered span, even where names, years or edits interrupt them.
Common phrases are counted besides, wherever their words stand side by side.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from agora.llm.columns import whole_row
from agora.llm.repeats import slices, word_symbols

#: Phrases that name a licence, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Notices by which works name common licences, and the openings of short ones, by label.
TEMPLATES = {
    "mit": """Released under the MIT License. Permission is hereby granted, free of charge, to any person obtaining
        a copy of this software and associated documentation files (the "Software"), to deal in the Software without
        restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute,
        sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do
        so, subject to the following conditions: The above copyright notice and this permission notice shall be
        included in all copies or substantial portions of the Software.""",
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY
        KIND, either express or implied.""",
    "gpl": """This work is licensed under the GNU General Public License, version 3. This program is free software: you
        can redistribute it and/or modify it under the terms of the GNU General Public License as published by the
        Free Software Foundation, either version 3 of the License, or (at your option) any later version. This program
        is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty
        of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
        copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License. Licensed under CC BY 4.0.",
    "cc-by-sa": "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License. Licensed under CC BY-SA 4.0.",
    "cc-by-nc": "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License. Licensed under CC BY-NC 4.0.",
    "proprietary": "All rights reserved. No part of this publication may be reproduced without prior written permission.",
}
#: Full licence texts, by the names of their files in ``licence_texts``, and their labels.
FULL_TEXTS = {name: name for name in ("mit", "apache", "bsd", "isc", "mpl", "cc-by", "cc-by-sa", "cc-by-nc")} | {"gpl-2": "gpl", "gpl-3": "gpl"}
#: Warranty wording of notices of all kinds, which points to no licence.
ORDINARY = (
    "the implied warranty of merchantability or fitness for a particular purpose",
    "the implied warranty of merchantability and fitness for a particular purpose",
    "any implied warranties of merchantability or fitness for a particular purpose",
    "including but not limited to the implied warranties of merchantability and fitness for a particular purpose",
    "without warranty of any kind either express or implied",
)
#: Shortest stretch that counts if it stands only in full texts, which share shorter ones with any prose.
MIN_TEXT_MATCH = 10
#: Shortest stretch of template words that counts, and the most foreign words between two chained stretches.
MIN_MATCH = 5
MAX_GAP = 20
#: Fewest matching words of a span, unless one of them is a name that ordinary prose does not use.
MIN_SPAN = 10
NAMES = "apache cc gnu mozilla mpl noncommercial sharealike".split()

#: Byte after folding: A-Z to lower case, other ASCII characters but letters and digits to a blank.
FOLDED = np.array([c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower()], np.uint8)


def word_numbers(text: str) -> list[int]:
    data = FOLDED[np.frombuffer(text.encode(), np.uint8)]
    return word_symbols(data, np.array([0, len(data)])).values.tolist()


class LicenceAutomaton:
    """Generalised suffix automaton; every state knows the labels of the templates its strings stand in.

    ``texts`` are further (label, text) pairs, of which only stretches of
    ``MIN_TEXT_MATCH`` words count. An empty label stands for wording of no licence.
    """

    def __init__(self, templates: dict[str, str], texts: Iterable[tuple[str, str]] = ()):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.labels: list[set[str]] = [set()]
        self.bigrams, self.sizes = set(), {}
        read = [(label, word_numbers(text)) for label, text in [*templates.items(), *texts]]
        for label, words in read:
            self.sizes[label] = max(len(words), self.sizes.get(label, 0))
            self.bigrams.update(zip(words, words[1:]))
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.in_templates: set[int] = set()
        for i, (label, words) in enumerate(read):
            state = 0
            for word in words:
                state = self.next[state][word]
                above = state
                while above > 0 and label not in self.labels[above]:
                    self.labels[above].add(label)
                    above = self.link[above]
                above = state if i < len(templates) else 0
                while above > 0 and above not in self.in_templates:
                    self.in_templates.add(above)
                    above = self.link[above]

    def _add(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.labels.append(set())
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of the strings that reach ``word`` from ``state`` and no longer ones."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        twin = self._add(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = twin
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = twin
            state = self.link[state]
        return twin

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1, {}, 0)
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, frozenset[str]]]:
        """(start, stop, labels) of the stretches that stand in a template and can't be made longer."""
        state = length = 0
        for i, word in enumerate([*words, None]):
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
                continue
            if length >= (MIN_MATCH if state in self.in_templates else MIN_TEXT_MATCH):
                yield i - length, i, frozenset(self.labels[state])
            while state >= 0 and word not in self.next[state]:
                state = self.link[state]
            state, length = (0, 0) if state < 0 else (self.next[state][word], self.length[state] + 1)


@cache
def licence_automaton() -> LicenceAutomaton:
    folder = files("agora.llm") / "licence_texts"
    texts = [(label, (folder / f"{name}.txt").read_text("utf-8")) for name, label in FULL_TEXTS.items()]
    return LicenceAutomaton(TEMPLATES, [*texts, *(("", wording) for wording in ORDINARY)])


def chained(matches: list[tuple[int, int, frozenset[str]]], sizes: dict[str, int], names: list[int]) -> list[dict]:
    """Spans of chained matches: label, first and last word, and the share of the template or span that is covered.

    A match that several templates hold joins a chain but begins none. A chain needs
    ``MIN_SPAN`` matching words, or one of the word numbers ``names`` in a match.
    """
    spans = []
    for label in sorted({x for m in matches if len(m[2]) == 1 for x in m[2] if x}):
        own = [m for m in matches if label in m[2]]
        chains = [[own[0]]]
        for m in own[1:]:
            if m[0] - chains[-1][-1][1] <= MAX_GAP:
                chains[-1].append(m)
            else:
                chains.append([m])
        for chain in chains:
            if any(len(m[2]) == 1 for m in chain):
                start, stop = chain[0][0], chain[-1][1]
                words, reached = 0, start
                for a, b, _ in chain:
                    words, reached = words + max(0, b - max(a, reached)), max(reached, b)
                if words >= MIN_SPAN or any(a <= name < b for name in names for a, b, _ in chain):
                    score = words / min(max(stop - start, MIN_MATCH), sizes[label])
                    spans.append({"label": label, "start": start, "stop": stop, "score": min(1.0, score)})
    return spans


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = licence_automaton()
    bigrams = np.array(sorted({hash_pair(np.array([a, b], np.uint64))[0] for a, b in automaton.bigrams}), np.uint64)
    phrases = [(np.array(word_numbers(p), np.uint64), label) for p, label in PHRASES.items()]
    known_names = np.array(word_numbers(" ".join(NAMES)), np.uint64)
    for rows, data, offsets in slices(batches):
        symbols = word_symbols(FOLDED[data], offsets)
        values, bounds = symbols.values, symbols.bounds
        ends = np.repeat(bounds[1:], np.diff(bounds))
        base: list[dict[str, list[int]]] = [{} for _ in range(len(rows))]
        for words, label in phrases:
            places = np.flatnonzero(values == words[0])
            places = places[places + len(words) <= ends[places]]
            for i, word in enumerate(words):
                places = places[values[places + i] == word]
            for place, row in zip(places.tolist(), (np.searchsorted(bounds, places, "right") - 1).tolist()):
                base[row].setdefault(label, []).append(place - int(bounds[row]))
        # only stretches whose pairs of neighbouring words all stand in templates can match
        known = np.isin(hash_pair(values), bigrams)
        known &= np.arange(1, len(known) + 1) < ends[: len(known)]
        edges = np.flatnonzero(np.diff(np.concatenate(([0], known.view(np.int8), [0]))))
        starts, stops = edges[::2], edges[1::2] + 1
        long = stops - starts >= MIN_MATCH
        matches: list[list] = [[] for _ in range(len(rows))]
        for start, stop in zip(starts[long].tolist(), stops[long].tolist()):
            row = int(np.searchsorted(bounds, start, "right")) - 1
            shift = start - int(bounds[row])
            matches[row] += [(a + shift, b + shift, labels) for a, b, labels in automaton.matches(values[start:stop].tolist())]
        results = []
        for first, n_words, found, own in zip(bounds.tolist(), np.diff(bounds).tolist(), base, matches):
            spans = []
            if own:
                names = np.flatnonzero(np.isin(values[first : first + n_words], known_names)).tolist()
                spans = chained(own, automaton.sizes, names)
            places = [p for at in found.values() for p in at]
            results.append(
                {
                    "n_words": n_words,
                    "n_base": len(places),
                    "first_word": min(places, default=None),
                    "last_word": max(places, default=None),
                    "base_labels": sorted(found),
                    "labels": sorted({*found, *(s["label"] for s in spans)}),
                    "score": max([s["score"] for s in spans] + [1.0] * bool(places), default=0.0),
                    "spans": spans,
                }
            )
        yield pa.RecordBatch.from_arrays([rows.column("row"), pa.array(results, RESULT)], ["row", "scan"])


def hash_pair(values: np.ndarray) -> np.ndarray:
    return values[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ values[1:]


RESULT = pa.struct(
    {
        "n_words": pa.int64(),
        "n_base": pa.int64(),
        "first_word": pa.int64(),
        "last_word": pa.int64(),
        "base_labels": pa.list_(pa.string()),
        "labels": pa.list_(pa.string()),
        "score": pa.float64(),
        "spans": pa.list_(pa.struct({"label": pa.string(), "start": pa.int64(), "stop": pa.int64(), "score": pa.float64()})),
    }
)
SCAN_TYPE = (
    "struct<n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,base_labels:array<string>,"
    "labels:array<string>,score:double,spans:array<struct<label:string,start:bigint,stop:bigint,score:double>>>"
)


def scan_licences(docs: DataFrame) -> DataFrame:
    """``row`` (all columns of ``docs``) with ``scan``: what licences the text names or quotes.

    ``n_base`` counts the places of ``PHRASES``; ``first_word`` and ``last_word`` are the
    smallest and largest word number at which one starts. ``spans`` are word ranges that
    quote a template, with the share of them, or of the template, that matches;
    ``labels`` joins both findings; ``score`` is 1 where a phrase names a licence, else
    the best span's. Words are runs of ASCII letters, digits and all other characters
    beyond ASCII, in lower case. NULL and empty texts have no words and no labels;
    repeated rows get equal answers; an empty table gives an empty result.
    """
    rows = docs.select(whole_row(docs))
    return rows.mapInArrow(_scan, f"row {rows.schema['row'].dataType.simpleString()}, scan {SCAN_TYPE}")
