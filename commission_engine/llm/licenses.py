"""License notices in documents, found by patience alignment.

A notice is rarely quoted word for word: names, years and line ends differ. The
alignment starts from words that occur exactly once in both the passage and the
template, keeps the longest set of them that stands in the same order, and does
the same again in the gaps between these anchors. The share of the template's
words that end up aligned is its coverage.

Many licenses differ in a word or two: a version, "Lesser", "NonCommercial". The
phrases that tell them apart stand in braces in the templates. A passage must
hold them word for word, whatever the coverage, and the alignment is built
around them.

A passage is at most a quarter longer than its template. It can begin at any word
of the template, and each one that holds the phrases and enough of the template's
words is aligned. That rules out nearly everything before the alignment.

An identifier line can name several licenses ("MIT OR Apache-2.0"). Each one that
AND or OR joins to the first is reported too.

Odd input: null and empty texts hold no notice; repeated notices of a document
are each reported; an empty table gives an empty result; other columns stay out of
the result. Case and punctuation don't matter.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commission_engine.llm.texts import NOT_ALPHANUMERIC, WordTable, blocks


def _names() -> Iterator[tuple[str, str]]:
    """Licenses and how short statements name them."""
    yield from [
        ("Apache-2.0", "the {Apache License}, Version {2.0}"), ("Apache-2.0", "the {Apache 2.0} License"),
        ("MIT", "the {MIT License}"), ("BSD", "the {BSD License}"), ("ISC", "the {ISC License}"),
        ("Zlib", "the {zlib License}"), ("BSL-1.0", "the {Boost Software License}, Version {1.0}"),
        ("Artistic-2.0", "the {Artistic License 2.0}"), ("EUPL-1.2", "the {European Union Public Licence} {1.2}"),
        ("ODbL-1.0", "the {Open Database License}"), ("CC0-1.0", "{CC0 1.0}"), ("CC0-1.0", "{Creative Commons Zero}"),
    ]
    for count in "23":
        yield f"BSD-{count}-Clause", f"the {{BSD {count}-Clause}} License"
        yield f"BSD-{count}-Clause", f"the {{{count}-Clause BSD}} License"
    for short, name, versions in [("MPL", "Mozilla Public License", ["1.1", "2.0"]),
                                  ("EPL", "Eclipse Public License", ["1.0", "2.0"])]:
        for version in versions:
            for spelled in (f"version {version}", f"v. {version}", f"v{version}", version):
                yield f"{short}-{version}", f"the {{{name} {spelled}}}"
    for license_id, name, version in GNU:
        short = license_id.split("-")[0]
        for spelled in (f"version {version}", f"v{version}"):
            yield license_id, f"the {{{name}}}, {{{spelled}}}"
            yield license_id, f"the {{{short} {spelled}}}"
        yield license_id, f"the {{{name} {version}}}"
        yield license_id, f"the {{{short} {version}}}"
        yield license_id, f"the {{{short}v{version}}}"
    for kind, name in CREATIVE_COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            yield f"CC-{kind}-{version}", f"{{CC {kind} {version}}}"
            yield f"CC-{kind}-{version}", f"{{Creative Commons {name} {version}}}"


def _templates() -> Iterator[tuple[str, str]]:
    names = list(_names())
    for license_id, name in names:
        yield license_id, f"Licensed under {name}."
        yield license_id, f"Released under {name}."
        yield license_id, f"Distributed under the terms of {name}."
        yield license_id, f"uses {name}"
    for license_id in dict(names):
        yield license_id, f"{{SPDX-License-Identifier: {license_id}}}"
        yield license_id, f"{{License: {license_id}}}"
        if license_id.startswith("CC-"):
            kind, version = license_id[3:].rsplit("-", 1)
            yield license_id, f"{{creativecommons.org/licenses/{kind}/{version}}}"
    yield "CC0-1.0", "{creativecommons.org/publicdomain/zero/1.0}"
    for license_id, name, version in GNU:
        yield license_id, f"This work is licensed under the {{{name}}}, {{version {version}}}."
        published = f"under the terms of the {{{name}}} as published by the Free Software Foundation"
        yield license_id, f"{published}, {{version {version}}}"
        yield license_id, (f"This program is free software: you can redistribute it and/or modify it {published}, either "
                           f"{{version {version}}} of the License, or (at your option) any later version.")
    yield from NOTICES
    yield from FULL_TEXTS


# License, name and version.
GNU = [
    ("GPL-2.0", "GNU General Public License", "2"), ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.0", "GNU Library General Public License", "2"), ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"), ("AGPL-3.0", "GNU Affero General Public License", "3"),
    ("GFDL-1.2", "GNU Free Documentation License", "1.2"), ("GFDL-1.3", "GNU Free Documentation License", "1.3"),
]
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# Standard notices.
NOTICES = [
    ("Apache-2.0", "Licensed under the {Apache License}, Version {2.0} (the \"License\"); you may not use this file except "
     "in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
     "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
     "the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
# How the full texts of licenses begin, or what only they say.
FULL_TEXTS = [
    ("Apache-2.0", "{Apache License} Version {2.0}, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, "
     "REPRODUCTION, AND DISTRIBUTION 1. Definitions."),
    ("MPL-2.0", "{Mozilla Public License} Version {2.0} 1. Definitions 1.1. \"Contributor\" means each individual or legal entity "
     "that creates, contributes to the creation of, or owns Covered Software."),
    ("LGPL-3.0", "This version of the {GNU Lesser General Public License} incorporates the terms and conditions of {version 3} of "
     "the GNU General Public License, supplemented by the additional permissions listed below."),
    ("GPL-3.0", "The {GNU General Public License} is a free, {copyleft license for software} and other kinds of works."),
    ("AGPL-3.0", "The {GNU Affero General Public License} is a free, copyleft license for software and other kinds of works, "
     "specifically designed to ensure cooperation with the community in the case of network server software."),
]
TEMPLATES = list(_templates())

_FOUND = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()),
                             ("first_word", pa.int32()), ("last_word", pa.int32())]))


def _rising(values: list[int]) -> list[int]:
    """Indexes of a longest rising subsequence of distinct values."""
    tops: list[int] = []
    at: list[int] = []
    before = [-1] * len(values)
    for i, value in enumerate(values):
        pile = bisect_left(tops, value)
        if pile:
            before[i] = at[pile - 1]
        tops[pile:pile + 1], at[pile:pile + 1] = [value], [i]
    chain, i = [], at[-1] if at else -1
    while i >= 0:
        chain.append(i)
        i = before[i]
    return chain[::-1]


def align(text: list, template: list) -> list[tuple[int, int]]:
    """Aligned positions (in text, in template), in order."""
    found, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        counts, wanted = Counter(text[a:b]), Counter(template[c:d])
        place = {word: i for i, word in enumerate(text[a:b], a) if counts[word] == 1}
        anchors = [(place[word], j) for j, word in enumerate(template[c:d], c) if wanted[word] == 1 and word in place]
        chain = [anchors[i] for i in _rising([i for i, _ in anchors])]
        if chain:
            found += chain
            edges = [(a - 1, c - 1), *chain, (b, d)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]) if i + 1 < k and j + 1 < m]
    return sorted(found)


def _best_apart(found: list[tuple]) -> list[tuple]:
    """Of notices that overlap, the one that is covered best, then with most words aligned, then the tightest.

    Each is ``(license, coverage, first_word, last_word, words aligned)``; the last is left out of the result.
    """
    firsts: list[int] = []
    kept: list[tuple] = []
    for one in sorted(found, key=lambda n: (-n[1], -n[4], n[3] - n[2])):
        at = bisect_left(firsts, one[2])
        if (not at or kept[at - 1][3] < one[2]) and (at == len(kept) or one[3] < kept[at][2]):
            firsts.insert(at, one[2])
            kept.insert(at, one[:4])
    return kept


def _hashes(text: str) -> tuple[int, ...]:
    return tuple(WordTable(pa.array([text], pa.large_string()), NOT_ALPHANUMERIC).hashes.tolist())


# Templates of lines that name licenses by identifier, what may follow an identifier, and what joins two.
IDENTIFIER_LINES = ("{SPDX-License-Identifier:", "{License:")
_SUFFIXES = [_hashes("or later"), _hashes("only")]
_JOINS = [_hashes("or"), _hashes("and")]


class NoticeFinder:
    """Templates prepared for searching many texts."""

    def __init__(self, templates: list[tuple[str, str]], coverage: float):
        self.names = [name for name, _ in templates]
        self.words, self.phrases = [], []
        for _, text in templates:
            # Every other piece is a phrase in braces.
            pieces = WordTable(pa.array(re.split("[{}]", text.lower()), pa.large_string()), NOT_ALPHANUMERIC)
            self.words.append(pieces.hashes)
            self.phrases.append([(int(a), int(b)) for a, b in zip(pieces.first[1::2], pieces.first[2::2]) if a < b])
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *self.words]))
        self.hint = np.zeros(1 << 20, dtype=bool)
        self.hint[self.vocabulary >> np.uint64(44)] = True
        self.identifiers = {_hashes(name.lower()): name for name in dict.fromkeys(self.names)}
        self.longest = max(map(len, self.identifiers), default=0)
        self.lists = [text.startswith(IDENTIFIER_LINES) for _, text in templates]
        self.codes = [np.searchsorted(self.vocabulary, w) for w in self.words]
        self.coverage = coverage

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        out = []
        for block in blocks(texts):
            words, base = WordTable(block, NOT_ALPHANUMERIC), len(out)
            out += [[] for _ in range(len(block))]
            place = np.flatnonzero(self.hint[words.hashes >> np.uint64(44)])
            code = np.minimum(np.searchsorted(self.vocabulary, words.hashes[place]), len(self.vocabulary) - 1)
            known = self.vocabulary[code] == words.hashes[place]
            place, code = place[known], code[known]
            present = np.bincount(code, minlength=len(self.vocabulary)) > 0
            for t, codes in enumerate(self.codes):
                if all(present[codes[a:b]].all() for a, b in self.phrases[t]):
                    stands = [self._stands(codes[a:b], place, code, words) for a, b in self.phrases[t]]
                    if all(map(len, stands)):
                        belongs = np.zeros(len(self.vocabulary), dtype=bool)
                        belongs[codes] = True
                        self._search_one(t, words, place[belongs[code]], stands, out, base)
        return [_best_apart(found) for found in out]

    def _joined(self, hashes: np.ndarray, at: int, end: int) -> Iterator[tuple[str, int, int]]:
        """Licenses, with first and last word, that AND and OR join to the identifier that ends before ``at``."""
        def follows(size: int) -> tuple:
            return tuple(hashes[at:min(at + size, end)].tolist())

        while True:
            at += next((len(s) for s in _SUFFIXES if follows(len(s)) == s), 0)
            if follows(1) not in _JOINS:
                return
            at += 1
            name = next((w for w in map(follows, range(self.longest, 0, -1)) if w in self.identifiers), None)
            if name is None:
                return
            yield self.identifiers[name], at, at + len(name) - 1
            at += len(name)

    def _stands(self, phrase: np.ndarray, place: np.ndarray, code: np.ndarray, words: WordTable) -> np.ndarray:
        """Where the words of ``phrase`` follow each other, in order."""
        at = place[code == phrase[0]]
        at = at[at + len(phrase) <= len(words)]
        for k, word in enumerate(self.vocabulary[phrase[1:]], 1):
            at = at[words.hashes[at + k] == word]
        return at

    def _search_one(self, t: int, words: WordTable, place: np.ndarray, stands: list[np.ndarray],
                    out: list[list[tuple]], base: int) -> None:
        """``place`` holds the positions of the template's words in the block, ``stands`` those of its phrases."""
        template = self.words[t].tolist()
        reach = int(1.25 * len(template))
        need = max(1, int(np.ceil(self.coverage * len(template) - 1e-9)))
        row_end = words.first[np.searchsorted(words.first, place, "right")] if len(place) else place
        stop = np.minimum(place + reach, row_end)
        good = np.searchsorted(place, stop) - np.arange(len(place)) >= need
        done, phrase_at = place, []
        for (a, b), at in zip(self.phrases[t], stands):
            following = np.searchsorted(at, done)
            good &= following < len(at)
            phrase_at.append(at[np.minimum(following, len(at) - 1)])
            done = phrase_at[-1] + (b - a)
            good &= done <= stop
        seen = set()
        for i in np.flatnonzero(good):
            begin, end = int(place[i]), int(stop[i])
            text, pairs, x, y = words.hashes[begin:end].tolist(), [], 0, 0
            for (a, b), at in zip(self.phrases[t], phrase_at):
                first = int(at[i]) - begin
                pairs += [(x + j, y + k) for j, k in align(text[x:first], template[y:a])]
                pairs += zip(range(first, first + b - a), range(a, b))
                x, y = first + b - a, b
            pairs += [(x + j, y + k) for j, k in align(text[x:], template[y:])]
            one = begin + pairs[0][0] if pairs else begin, begin + pairs[-1][0] if pairs else begin, len(pairs)
            if len(pairs) >= need and one not in seen:
                seen.add(one)
                row = int(np.searchsorted(words.first, begin, "right")) - 1
                offset = int(words.first[row])
                out[base + row].append((self.names[t], len(pairs) / len(template), one[0] - offset, one[1] - offset, len(pairs)))
                if self.lists[t]:
                    out[base + row] += [(name, 1.0, a - offset, b - offset, b - a + 1) for name, a, b in
                                        self._joined(words.hashes, one[1] + 1, int(words.first[row + 1]))]


def find_notices(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, coverage: float = 0.8) -> DataFrame:
    """``(doc_id, license, coverage, first_word, last_word)`` for each notice in a document.

    Words are runs of letters and digits, counted from 0. Of templates that match
    overlapping passages, the one that is covered best is reported. Phrases that
    stand in braces in a template must be in the passage word for word.
    """
    finder = NoticeFinder(templates, coverage)
    search = F.arrow_udf(lambda texts: pa.array(finder.search(texts), _FOUND),
                         "array<struct<license:string,coverage:double,first_word:int,last_word:int>>")
    return (docs.select("doc_id", F.explode(search.asNondeterministic()(F.lower("text"))).alias("n"))
            .select("doc_id", "n.*"))
