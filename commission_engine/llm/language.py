"""Language identification by cross-parsing.

A text is read with the eyes of each known language: it is cut into phrases,
each the longest piece that also occurs somewhere in a sample of that language.
Text in the sample's language falls into few long phrases, other text into many
short ones. The language that needs the fewest wins, where the count is put in
bits per letter so that samples of different size can be compared.

A suffix automaton of the sample answers "does the phrase go on?" in one table
look-up per letter. Pieces of many texts are read side by side, so a look-up is
one numpy operation for thousands of them.

The samples are the one thing that is bounded: ``sample_docs`` labelled texts
per language with ``sample_chars`` characters of each, in pieces spread evenly from
its beginning to its end. Every text that is judged is read whole.

Odd input: null texts and texts without letters are ``und`` with score 0, as is
everything if no row is labelled; repeated rows are judged alike; an empty table
gives an empty result. The label column plays no part in a judgement.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIECE = 256
_BATCH_CHARS = 2_000_000
_PAD, _GAP, _FOREIGN = 0, 1, 2  # letters of the samples follow


class SuffixAutomaton:
    """All substrings of a sequence of small numbers, as states and transitions."""

    def __init__(self, codes: Iterable[int], ends: int):
        """``ends`` is a code that no phrase may contain; it separates texts."""
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, last = [-1], [0], 0
        for code in codes:
            last = 0 if code == ends else self._extend(last, code)

    def _state(self, length: int, link: int, follow: dict[int, int]) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, parent: int, code: int) -> int:
        """The state of ``parent``'s longest string followed by ``code``."""
        state = self.next[parent][code]
        if self.length[state] == self.length[parent] + 1:
            return state
        copy = self._state(self.length[parent] + 1, self.link[state], dict(self.next[state]))
        self.link[state] = copy
        while parent >= 0 and self.next[parent].get(code) == state:
            self.next[parent][code] = copy
            parent = self.link[parent]
        return copy

    def _extend(self, last: int, code: int) -> int:
        if code in self.next[last]:  # known from an earlier text
            return self._split(last, code)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and code not in self.next[last]:
            self.next[last][code] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, code)
        return new


class Parser:
    """Phrase counts of texts under each language's sample."""

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        letters = sorted({c for texts in samples.values() for t in texts for c in t if c.isalpha()})
        self.codes = np.full(sys.maxunicode + 1, _GAP, dtype=np.uint8 if len(letters) < 250 else np.uint16)
        for point in range(sys.maxunicode + 1):
            if chr(point).isalpha():
                self.codes[point] = _FOREIGN
        self.codes[[ord(c) for c in letters]] = np.arange(len(letters)) + 3
        self.width = len(letters) + 3
        tables, self.roots, bits = [], [], []
        for language in self.languages:
            sample = [c for t in samples[language] for c in (*self.encode(t).tolist(), _PAD)]
            self.roots.append(sum(map(len, tables)))
            tables.append(self._table(SuffixAutomaton(sample, _PAD), self.roots[-1]))
            bits.append(np.log2(max(len(sample), 2)))
        self.table = np.concatenate(tables).ravel()
        self.bits = np.array(bits)

    def _table(self, automaton: SuffixAutomaton, root: int) -> np.ndarray:
        """Next state for each state and code; negative if a new phrase begins there."""
        begin = np.full(self.width, -root - 1, dtype=np.int32)
        for code, state in automaton.next[0].items():
            begin[code] = -(root + state) - 1
        table = np.tile(begin, (len(automaton.next), 1))
        for state, follow in enumerate(automaton.next):
            table[state, list(follow)] = [root + s for s in follow.values()]
        table[:, _PAD] = np.arange(len(table)) + root
        return table

    def encode(self, text: str) -> np.ndarray:
        """Letter codes; everything between two words is one gap."""
        codes = self.codes[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
        gap = codes == _GAP
        return codes[~(gap & np.concatenate([[True], gap[:-1]]))]

    def judge(self, texts: list[str]) -> list[tuple[str, float]]:
        """Language and score of each text; (``und``, 0.0) without letters."""
        coded = [self.encode(t) for t in texts]
        pieces = [max(1, -(-len(c) // PIECE)) for c in coded]
        grid = np.zeros((sum(pieces), PIECE), dtype=self.codes.dtype)
        first = np.cumsum([0, *pieces])
        for at, codes in zip(first, coded):
            grid.reshape(-1)[at * PIECE:at * PIECE + len(codes)] = codes
        state = np.repeat(np.array(self.roots)[:, None], len(grid), axis=1)
        phrases = np.zeros(state.shape, dtype=np.int32)
        for codes in np.ascontiguousarray(grid.T):
            state = self.table[state * self.width + codes]
            new = state < 0
            phrases += new
            state = np.where(new, -state - 1, state).astype(np.int64)
        cost = (np.add.reduceat(phrases, first[:-1], axis=1) + 1) * self.bits[:, None]
        best = cost.argmin(axis=0)
        ranked = np.sort(cost, axis=0)
        score = ranked[1] / (ranked[0] + ranked[1]) if len(ranked) > 1 else np.ones(len(texts))
        return [(self.languages[b], float(s)) if (c >= _FOREIGN).any() else ("und", 0.0)
                for b, s, c in zip(best, score, coded)]


_parsers: dict[int, Parser] = {}  # the automata are built once in each Python process


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, by the checksum of their ids, to measure accuracy on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def sample_texts(labelled: DataFrame, sample_docs: int = 60, sample_chars: int = 500,
                 pieces: int = 5) -> dict[str, list[str]]:
    """Pieces of up to ``sample_docs`` texts for each value of ``lang``; short texts are taken whole.

    Texts are drawn by a hash of id and text, so ids may be null or repeated.
    """
    named = labelled.where("lang is not null and length(text) > 0").select(
        "lang", "text", F.xxhash64("doc_id", "text").alias("row"))
    order = Window.partitionBy("lang").orderBy("row")
    # The limit per language is applied before rows are shuffled; rows that repeat a text under its id count once.
    chosen = (named.select("lang", "row").withColumn("n", F.dense_rank().over(order))
              .where(F.col("n") <= sample_docs).select("lang", "row").distinct())
    size = sample_chars // pieces
    step = (F.length("text") - size) / max(pieces - 1, 1)
    spread = F.array(*[F.substring("text", (1 + F.floor(step * i)).cast("int"), F.lit(size)) for i in range(pieces)])
    taken = F.when(F.length("text") > sample_chars, spread).otherwise(F.array("text"))
    rows = (named.join(F.broadcast(chosen), ["lang", "row"], "left_semi")  # sample_docs rows a language
            .dropDuplicates(["lang", "row"]).select("lang", F.explode(taken).alias("text")).orderBy("lang", "text").collect())
    samples: dict[str, list[str]] = {}
    for row in rows:
        samples.setdefault(row["lang"], []).append(row["text"])
    return samples


def identify(docs: DataFrame, samples: dict[str, list[str]], text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1; 0.5 is a tie between two languages)."""
    key = hash(tuple((k, *v) for k, v in sorted(samples.items())))

    def judged(texts: pa.Array) -> pa.Array:
        if not samples:
            return pa.array([{"lang_pred": "und", "score": 0.0}] * len(texts), kind)
        if key not in _parsers:
            _parsers.clear()
            _parsers[key] = Parser(samples)
        out, group, size = [], [], 0
        for value in texts.fill_null("").to_pylist():
            group.append(value)
            size += len(value) + PIECE
            if size >= _BATCH_CHARS:
                out += _parsers[key].judge(group)
                group, size = [], 0
        if group:
            out += _parsers[key].judge(group)
        return pa.array([{"lang_pred": n, "score": s} for n, s in out], kind)

    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])
    udf = F.arrow_udf(judged, "struct<lang_pred:string,score:double>").asNondeterministic()
    return docs.drop("lang_pred", "score").withColumn("_l", udf(F.col(text))).select("*", "_l.*").drop("_l")
