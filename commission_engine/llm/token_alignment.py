"""How the tokens of two vocabularies cover the same texts.

Both vocabularies cut a text into tokens. Wherever a token of each ends at the same
byte, the text is cut into *groups*, the smallest pieces that both can spell. Within a
group, tokens whose bytes overlap are *linked*. Links that occur in many documents show
which token of one vocabulary stands for which of the other, for example to carry
embeddings over to a new tokenizer.

Very long texts are cut into ranges of bytes, anywhere in a word, so that many tasks
share a text. A range yields a fragment: an open beginning, closed groups, and an open
end. Fragments next to each other combine into one, and it doesn't matter in which
order, so a tree of grouped steps puts each text together. To find the tokens of a range,
its text is encoded from the space before it to the space behind it; a token belongs to
the range in which it ends.

Counting the documents that hold a link never moves single links: every block of
documents counts its own different links, only those meet, and each block gets back the
counts it needs.

Odd input: a text that is null, empty, or not spelled out byte by byte by both
vocabularies has no tokens, and all its numbers are zero; each row is a document, also
one that repeats another; ids may be null or repeated; an empty table gives an empty
result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import json
import pickle
import re
import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from commission_engine.session import durable_dir

RANGE_CHARS = 50_000
GROUP_CHARS = 1_000_000   # texts encoded at a time
BLOCK_LINKS = 4_000_000   # links of the documents that are counted together
FAN_IN = 16               # fragments that one step of the tree combines

# How the byte-level vocabulary splits a text before it merges bytes.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Both vocabularies start a new token at a single space between word characters.
WORD_GAP = re.compile(r"(?<=\w) (?=\w)")


def _byte_letters() -> dict[str, int]:
    """Letters that stand for bytes in byte-level vocabularies.

    Visible characters of Latin-1 stand for themselves, all other bytes for the letters
    from code point 256 on.
    """
    visible = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteVocabulary:
    """Byte-level BPE from a ``tokenizers`` file; ``encode`` takes texts with a space put before them."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        letters, names = _byte_letters(), self.tokenizer.get_vocab()
        special = {i for i, token in self.tokenizer.get_added_tokens_decoder().items() if token.special}
        self.bytes = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            self.bytes[i] = name.encode() if i in special else bytes(map(letters.__getitem__, name))
        self.fast = self._ranked(json.loads(self.tokenizer.to_str()), special)

    def _ranked(self, settings: dict, special: set[int]) -> tiktoken.Encoding | None:
        """A faster encoder with the same results, if the ids follow the order of merges."""
        splitter, model = settings["pre_tokenizer"] or {}, settings["model"]
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        plain = (settings["normalizer"] is None and splitter.get("type") == "ByteLevel" and splitter.get("use_regex")
                 and not splitter.get("add_prefix_space") and not model.get("dropout"))
        if not plain or merged != sorted(merged) or len(merged) + 256 + len(special) != len(self.bytes):
            return None
        ranks = {token: i for i, token in enumerate(self.bytes) if i not in special}
        return tiktoken.Encoding("ranked", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        texts = [" " + text for text in texts]
        if self.fast:
            return [self.fast.encode_ordinary(text) for text in texts]
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class PieceVocabulary:
    """Pieces from a ``sentencepiece`` model, which puts the space before a text itself."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        self.bytes = [bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
                      for i, name in enumerate(names)]
        self.keeps_gaps = not any("▁" in name.lstrip("▁") for name in names)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class Tokens(NamedTuple):
    """Tokens of both vocabularies over a stretch of text, with the bytes at which they end."""

    a: np.ndarray
    a_ends: np.ndarray
    b: np.ndarray
    b_ends: np.ndarray

    def __add__(self, later: "Tokens") -> "Tokens":
        return Tokens(*(np.concatenate(pair) for pair in zip(self, later)))

    def between(self, low: int, high: int) -> "Tokens":
        """Those that end after ``low`` and not after ``high``."""
        a, b = (np.searchsorted(ends, [low, high], "right") for ends in (self.a_ends, self.b_ends))
        return Tokens(self.a[a[0]:a[1]], self.a_ends[a[0]:a[1]], self.b[b[0]:b[1]], self.b_ends[b[0]:b[1]])

    def cuts(self) -> np.ndarray:
        """Bytes at which tokens of both end."""
        return np.intersect1d(self.a_ends, self.b_ends, assume_unique=True)

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Last common byte of each link, and both ids in one number.

        Every stretch between neighbouring ends lies in one token of each, and no two
        stretches in the same two, so there is one link for each end.
        """
        ends = np.union1d(self.a_ends, self.b_ends)
        a = self.a[np.searchsorted(self.a_ends, ends)]
        return ends, (a << 32) | self.b[np.searchsorted(self.b_ends, ends)]

    def spell(self) -> list[str]:
        """Ids of all groups: those of the first vocabulary, then of the second, each with its separator."""
        cuts = self.cuts()
        a_group, b_group = np.searchsorted(cuts, self.a_ends), np.searchsorted(cuts, self.b_ends)
        a_last, b_last = cuts[a_group] == self.a_ends, cuts[b_group] == self.b_ends
        codes = np.empty(len(self.a) + len(self.b), dtype=np.int64)
        codes[np.arange(len(self.a)) + np.searchsorted(b_group, a_group)] = self.a * 3 + a_last
        codes[np.arange(len(self.b)) + np.searchsorted(a_group, b_group, "right")] = self.b * 3 + 2 * b_last
        return list(map(_spelling.__getitem__, codes.tolist()))


class _Spelling(dict):
    """An id and the separator behind it, made when first asked for."""

    def __missing__(self, code: int) -> str:
        self[code] = text = f"{code // 3}{',|;'[code % 3]}"
        return text


_spelling = _Spelling()
_NONE = np.zeros(0, dtype=np.int64)
NO_TOKENS = Tokens(_NONE, _NONE, _NONE, _NONE)


class Groups(NamedTuple):
    """Closed groups that follow each other: sizes, spelled ids, and how often each link occurs."""

    sizes: np.ndarray  # tokens of both vocabularies, groups, links
    spelled: str
    pairs: np.ndarray
    counts: np.ndarray

    def __add__(self, later: "Groups") -> "Groups":
        pairs, at = np.unique(np.concatenate([self.pairs, later.pairs]), return_inverse=True)
        counts = np.bincount(at, np.concatenate([self.counts, later.counts]), len(pairs)).astype(np.int64)
        return Groups(self.sizes + later.sizes, self.spelled + later.spelled, pairs, counts)


def close(tokens: Tokens) -> Groups:
    """Groups of tokens that begin and end at common bytes."""
    pairs, counts = np.unique(tokens.links()[1], return_counts=True)
    sizes = np.array([len(tokens.a), len(tokens.b), len(tokens.cuts()), counts.sum()], dtype=np.int64)
    return Groups(sizes, "".join(tokens.spell()), pairs, counts)


class Fragment(NamedTuple):
    """A range of a text: tokens up to its first common end, closed groups, tokens behind the last one.

    Without a common end there are no groups (None) and all tokens are in ``head``.
    """

    head: Tokens
    groups: Groups | None
    tail: Tokens

    @staticmethod
    def of(tokens: Tokens) -> "Fragment":
        cuts = tokens.cuts()
        if not len(cuts):
            return Fragment(tokens, None, NO_TOKENS)
        first, last = int(cuts[0]), int(cuts[-1])
        return Fragment(tokens.between(-1, first), close(tokens.between(first, last)),
                        tokens.between(last, np.iinfo(np.int64).max))

    def __add__(self, later: "Fragment") -> "Fragment":
        if self.groups is None:
            return Fragment(self.head + later.head, later.groups, later.tail)
        if later.groups is None:
            return Fragment(self.head, self.groups, self.tail + later.head)
        return Fragment(self.head, self.groups + close(self.tail + later.head) + later.groups, later.tail)


_vocabularies: dict[tuple, object] = {}  # one for each file and Python process


def _vocabulary(kind: type, path: str):
    if (kind, path) not in _vocabularies:
        _vocabularies[kind, path] = kind(path)
    return _vocabularies[kind, path]


def _encode(texts: list[str], a: ByteVocabulary, b: PieceVocabulary) -> list[Tokens | None]:
    """Tokens of each text with a space before it; None if they don't spell it out."""
    out = []
    for text, *ids in zip(texts, a.encode(texts), b.encode(texts)):
        tokens, data = [], b" " + text.encode()
        for vocabulary, found in zip((a, b), ids):
            spelled = [vocabulary.bytes[i] for i in found]
            if not text or b"".join(spelled) != data:
                break
            tokens += [np.array(found, dtype=np.int64), np.cumsum(np.fromiter(map(len, spelled), np.int64, len(spelled)))]
        out.append(Tokens(*tokens) if len(tokens) == 4 else None)
    return out


_DOC = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, block long, links binary"
_DOC_NAMES = [c.split()[0] for c in _DOC.split(", ")]
_RANGE = "key long, at long, doc_id long, text string, start long, low long, high long"
_PART = "key long, at long, doc_id long, fragment binary"


def _pack(pairs: np.ndarray, counts: np.ndarray) -> bytes:
    steps = np.diff(pairs, prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8).T  # mostly zero in the upper bytes
    return zstandard.compress(steps.tobytes() + counts.astype("<u4").tobytes(), 1)


def _unpack(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(zstandard.decompress(data), dtype=np.uint8)
    n = len(raw) // 12
    steps = np.ascontiguousarray(raw[:8 * n].reshape(8, n).T).view("<i8").ravel()
    return np.cumsum(steps), raw[8 * n:].view("<u4").astype(np.int64)


def _documents(rows: Iterable[tuple[int, Groups | None]]) -> Iterator[pa.RecordBatch]:
    """Rows of ``_DOC`` for documents; so many of them share a block."""
    task, block, links = TaskContext.get().partitionId() << 32, 0, 0
    columns = [[] for _ in _DOC_NAMES]

    def flush() -> pa.RecordBatch:
        kinds = [pa.int64()] * 5 + [pa.string(), pa.int64(), pa.binary()]
        batch = pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=_DOC_NAMES)
        for column in columns:
            column.clear()
        return batch

    for doc_id, groups in rows:
        sizes, digest, packed = [0] * 4, "", None
        if groups is not None:
            sizes, packed = groups.sizes.tolist(), _pack(groups.pairs, groups.counts)
            digest = hashlib.sha256(groups.spelled[:-1].encode()).hexdigest()
        for column, value in zip(columns, (doc_id, *sizes, digest, task + block, packed)):
            column.append(value)
        links += sizes[3]
        if links >= BLOCK_LINKS:
            block, links = block + 1, 0
        if len(columns[0]) >= 1000:
            yield flush()
    yield flush()


def _in_groups(texts: Iterable[str]) -> Iterator[slice]:
    start, size, at = 0, 0, -1
    for at, text in enumerate(texts):
        size += len(text)
        if size >= GROUP_CHARS:
            yield slice(start, at + 1)
            start, size = at + 1, 0
    yield slice(start, at + 1)


def _ranges(text: str, chars: int) -> Iterator[tuple[str, int, int, int]]:
    """Cut a text: text to encode, byte at which it starts, and the range's first and last byte."""
    gaps = np.array([m.start() for m in WORD_GAP.finditer(text)])
    edges = np.arange(chars, len(text), chars)
    behind = np.searchsorted(gaps, edges)
    inner = (behind > 0) & (behind < len(gaps))
    edges, behind = edges[inner], behind[inner]
    near = gaps[behind] - gaps[behind - 1] < chars if len(edges) else inner[:0]  # not within an endless word
    edges, behind = edges[near], behind[near]
    sizes: dict[int, int] = {0: 1}  # bytes before a character, the space put before the text included
    done = 0
    for at in sorted({*edges.tolist(), *gaps[behind].tolist(), *gaps[behind - 1].tolist(), len(text)} if len(edges) else {len(text)}):
        sizes[at] = sizes[done] + len(text[done:at].encode())
        done = at
    low, first, start = 0, 0, 0
    for edge, gap in zip([*edges.tolist(), len(text)], [*behind.tolist(), None]):
        last = len(text) if gap is None else int(gaps[gap])
        yield text[first:last], start, low, sizes[edge]
        if gap is not None:
            before = int(gaps[gap - 1])
            low, first, start = sizes[edge], before + 1, sizes[before]


def _long_documents(docs: DataFrame, a_path: str, b_path: str, chars: int) -> DataFrame:
    """Rows of ``_DOC`` for texts that are shared by several tasks."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = TaskContext.get().partitionId() << 32
        whole = not _vocabulary(PieceVocabulary, b_path).keeps_gaps
        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                key += 1
                names = [c.split()[0] for c in _RANGE.split(", ")]
                rows = [dict(zip(names, (key, at, doc_id, *r)))
                        for at, r in enumerate(_ranges(text, len(text) if whole else chars))]
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                    [(n, pa.string() if n == "text" else pa.int64()) for n in names]))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _vocabulary(ByteVocabulary, a_path), _vocabulary(PieceVocabulary, b_path)
        for batch in batches:
            for row in batch.to_pylist():
                tokens = _encode([row["text"]], a, b)[0]
                if tokens is not None:
                    moved = tokens._replace(a_ends=tokens.a_ends + row["start"], b_ends=tokens.b_ends + row["start"])
                    tokens = Fragment.of(moved.between(row["low"], row["high"]))
                yield part(row["key"], row["at"], row["doc_id"], tokens)

    def combine(group: pa.Table) -> pa.Table:
        rows = sorted(group.to_pylist(), key=lambda row: row["at"])
        whole = pickle.loads(rows[0]["fragment"])
        for row in rows[1:]:
            later = pickle.loads(row["fragment"])
            whole = None if whole is None or later is None else whole + later
        return pa.Table.from_batches([part(rows[0]["key"], rows[0]["at"] // FAN_IN, rows[0]["doc_id"], whole)])

    def part(key: int, at: int, doc_id: int, fragment: Fragment | None) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([v], pa.int64()) for v in (key, at, doc_id)] + [pa.array([pickle.dumps(fragment)], pa.binary())],
            names=["key", "at", "doc_id", "fragment"])

    def finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fragments = ((row["doc_id"], pickle.loads(row["fragment"])) for batch in batches for row in batch.to_pylist())
        return _documents((doc_id, f and close(f.head) + f.groups) for doc_id, f in fragments)

    # Written once, so that a task that runs again finds the same keys.
    ranges = docs.mapInArrow(cut, _RANGE).checkpoint(eager=True)
    parts = ranges.repartition("key", "at").mapInArrow(encode, _PART)
    most = ranges.agg(F.max("at")).first()[0] or 0
    while most:
        parts = parts.groupBy("key", F.expr(f"at div {FAN_IN}")).applyInArrow(combine, _PART)
        most //= FAN_IN
    return parts.mapInArrow(finish, _DOC)


def align_documents(docs: DataFrame, a_path: str, b_path: str, range_chars: int = RANGE_CHARS) -> DataFrame:
    """Groups and links of every document of ``docs(doc_id, text)``, as rows of ``_DOC``."""
    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _vocabulary(ByteVocabulary, a_path), _vocabulary(PieceVocabulary, b_path)

        def rows() -> Iterator[tuple[int, Groups | None]]:
            for batch in batches:
                ids, texts = batch.column(0).to_pylist(), batch.column(1).fill_null("").to_pylist()
                for part in _in_groups(texts):
                    for doc_id, tokens in zip(ids[part], _encode(texts[part], a, b)):
                        yield doc_id, tokens and close(tokens)

        return _documents(rows())

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    is_long = F.coalesce(F.length("text") > range_chars, F.lit(False))
    return docs.where(~is_long).mapInArrow(align, _DOC).unionByName(
        _long_documents(docs.where(is_long), a_path, b_path, range_chars))


def _links_of_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(block, pair, docs)``: different links of each block, with the documents that hold them."""
    def count() -> pa.RecordBatch:
        pairs, docs = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), block)), pa.array(pairs), pa.array(docs)],
                                          names=["block", "pair", "docs"])

    block, held = None, []
    for batch in batches:
        for at, links in zip(*(c.to_pylist() for c in batch.columns)):
            if at != block and held:
                yield count()
                held = []
            block = at
            held.append(_unpack(links)[0])
    if held:
        yield count()


def _rate_block(docs: pa.Table, links: pa.Table) -> pa.Table:
    """Add to each document what its links count across all documents."""
    known, first = np.unique(links["pair"].to_numpy(), return_index=True)
    count, best = links["count"].to_numpy()[first], links["best"].to_numpy()[first]
    sums = []
    for packed in docs["links"].to_pylist():
        pairs, times = _unpack(packed) if packed else (_NONE, _NONE)
        at = np.searchsorted(known, pairs)
        sums.append((int(times[best[at]].sum()), int((times * count[at]).sum())))
    n_best, count_sum = (pa.array([s[k] for s in sums], pa.int64()) for k in (0, 1))
    kept = docs.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
    return (kept.append_column("n_best", n_best).append_column("count_sum", count_sum)
            .append_column("groups_sha256", docs["groups_sha256"]))


def count_links(aligned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(a, b, count, best)`` of every linked pair of ids, and which blocks hold which pair.

    ``count`` is the number of documents that hold the link; ``best`` tells whether no
    other link of ``a`` is held by more.
    """
    held = aligned.where("links is not null").select("block", "links").mapInArrow(
        _links_of_blocks, "block long, pair long, docs long").checkpoint(eager=True)
    counts = held.groupBy("pair").agg(F.sum("docs").alias("count"))
    most = F.max("count").over(Window.partitionBy(F.shiftright("pair", 32)))  # at most one row for each id of ``b``
    return counts.withColumn("best", F.col("count") == most), held.select("block", "pair")


def align_tokenizers(docs: DataFrame, a_path: str, b_path: str, range_chars: int = RANGE_CHARS) -> DataFrame:
    """Compare two vocabularies over ``docs(doc_id, text)``; one row for each document.

    ``a_path`` is a byte-level vocabulary of the ``tokenizers`` library, ``b_path`` a
    model of ``sentencepiece``; all executors need both files.

    * ``n_a``, ``n_b``   tokens of each vocabulary
    * ``n_groups``, ``n_links``  smallest pieces that both spell, and overlapping tokens
    * ``n_best``         links that are the most common one of their first token
    * ``count_sum``      sum over links of the documents that hold the same link
    * ``groups_sha256``  digest of all groups as ``a1,a2|b1;a3|b2,b3``
    """
    folder = f"{durable_dir(docs.sparkSession)}/aligned-{uuid.uuid4().hex}"
    align_documents(docs, a_path, b_path, range_chars).write.option("compression", "zstd").parquet(folder)
    aligned = docs.sparkSession.read.parquet(folder)
    counts, held = count_links(aligned)
    return aligned.groupBy("block").cogroup(held.join(counts, "pair").groupBy("block")).applyInArrow(
        _rate_block, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                     "groups_sha256 string")
