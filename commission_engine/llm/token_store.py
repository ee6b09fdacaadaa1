"""Token ids in a compact binary store.

Documents are tokenised in ascending order of their ids, or in a given order, and
written in chunks of whole documents. A chunk's ids are cut into blocks of fixed size, and each
block is transposed into planes: the plane of the lowest bytes of all its ids,
the plane of the second bytes, and so on (or planes of single bits). Neighbouring
values of a plane are alike - the upper bytes are mostly zero - so that planes
compress much better than whole ids. Each plane is compressed with zstandard
by itself, and a chunk's index holds the size of every compressed plane, from
which any block can be read without its neighbours.

Chunks are rows of a Parquet table: Spark then writes them to any file system,
a lost task leaves no half-written chunk, and reading is spread over tasks by
chunk. Layout of a row:

* ``part``, ``chunk``   order of the chunks
* ``at``                ids before this chunk in its part
* ``doc_ids``, ``lengths``  the chunk's documents and how many ids each has
* ``plane_sizes``       index: bytes of each plane, block after block
* ``planes``            the compressed planes, one after the other

Odd input: a null text is an empty one, of which only the end id remains; rows
with the same document id stay apart, in the order of their texts; null ids
come first; an empty table gives an empty store. Other columns are not stored.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BLOCK_IDS = 65_536
CHUNK_IDS = 1_000_000
ID_BITS = 32

_CHUNK = ("part int, chunk int, at long, n_ids long, doc_ids array<long>, lengths array<long>, "
          "plane_sizes array<int>, planes binary")


def to_planes(ids: np.ndarray, plane_bits: int = 8) -> list[bytes]:
    """Planes of a block of 32-bit ids, lowest bits first; ``plane_bits`` is 8 or 1."""
    raw = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if plane_bits == 8:
        return [raw[:, k].tobytes() for k in range(4)]
    bits = np.unpackbits(raw, axis=1, bitorder="little")
    return [np.packbits(bits[:, k]).tobytes() for k in range(ID_BITS)]


def from_planes(planes: list[bytes], count: int) -> np.ndarray:
    """The block of ``count`` ids that ``to_planes`` took apart."""
    rows = [np.frombuffer(p, dtype=np.uint8) for p in planes]
    if len(planes) == 4:
        raw = np.stack(rows, axis=1)
    else:
        bits = np.stack([np.unpackbits(r, count=count) for r in rows], axis=1)
        raw = np.packbits(bits, axis=1, bitorder="little")
    return np.ascontiguousarray(raw).view("<u4").ravel()


def pack(ids: np.ndarray, plane_bits: int = 8, level: int = 3) -> tuple[list[int], bytes]:
    """Compressed planes of all blocks of ``ids``, and the size of each."""
    squeeze = zstandard.ZstdCompressor(level=level)
    planes = [squeeze.compress(plane) for at in range(0, len(ids), BLOCK_IDS)
              for plane in to_planes(ids[at:at + BLOCK_IDS], plane_bits)]
    return [len(p) for p in planes], b"".join(planes)


def unpack(sizes: list[int], planes: bytes, count: int) -> np.ndarray:
    """All ids of a chunk."""
    blocks = -(-count // BLOCK_IDS)
    if not blocks:
        return np.zeros(0, dtype="<u4")
    expand, per_block = zstandard.ZstdDecompressor(), len(sizes) // blocks
    ends = np.cumsum(sizes)
    raw = [expand.decompress(planes[end - size:end]) for size, end in zip(sizes, ends.tolist())]
    return np.concatenate([from_planes(raw[b * per_block:(b + 1) * per_block], min(BLOCK_IDS, count - b * BLOCK_IDS))
                           for b in range(blocks)])


# Signs that stand for bytes in byte-level vocabularies: visible characters for themselves, the others from U+0100 on.
_HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_SIGNS = {byte: 0x100 + i for i, byte in enumerate(_HIDDEN)}


def byte_signs(text: str) -> str:
    """The UTF-8 bytes of a text as a byte-level vocabulary spells them."""
    return text.encode().decode("latin-1").translate(BYTE_SIGNS)


class _Numbers(dict):
    """Numbers words in the order in which they are first looked up; ``new`` lists those not learned yet."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number


class WordEncoder:
    """Tokenises texts with a vocabulary that never joins letters across words.

    The tokenizer splits a text into runs of letters, single digits and runs of
    symbols, and encodes each by itself. No run goes across white space, and most
    words between white space have been seen before, so the ids of each word are kept
    and only new words are encoded. Texts with characters beyond common Latin
    letters, and those that spell out a special token, are left to the tokenizer as
    a whole. So is every text if the vocabulary file prepares or splits texts in
    another way than assumed here.
    """

    # How the vocabulary file must prepare a text and split it into runs.
    PREPARED = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
    SPLIT = [{"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
              "behavior": "Removed", "invert": True},
             {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]

    LETTERS = "a-zªµºß-öø-ſ"
    RUNS = re.compile(rf"'(?:s|t|re|ve|m|ll|d)|[{LETTERS}]+|[0-9]|[^\s0-9{LETTERS}]+")
    UNUSUAL = re.compile(r"[^\t\n\r\x20-\x7E¡-±´-¸º»¿-ſ]")
    MOST_WORDS = 400_000

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        settings = json.loads(self.tokenizer.to_str())
        self.known_rules = ((settings["normalizer"] or {}).get("normalizers") == self.PREPARED
                            and (settings["pre_tokenizer"] or {}).get("pretokenizers") == self.SPLIT
                            and settings["model"]["type"] == "BPE")
        self._forget()

    def _forget(self) -> None:
        self.known = _Numbers()
        self.ids, self.bounds = np.zeros(0, dtype=np.uint32), np.zeros(1, dtype=np.int64)

    def _learn(self, words: list[str]) -> None:
        """Keep the ids of new words. They need no more preparing, so the tokenizer's model gets their runs at once."""
        tokenize, runs = self.tokenizer.model.tokenize, self.RUNS.findall
        learned = [[token.id for run in runs(word) for token in tokenize(run if run.isascii() else byte_signs(run))]
                   for word in words]
        counts = np.fromiter(map(len, learned), np.int64, len(learned))
        self.bounds = np.concatenate([self.bounds, np.cumsum(counts) + len(self.ids)])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(learned), np.uint32, int(counts.sum()))])

    def _is_usual(self, text: str) -> bool:
        return self.known_rules and "<|" not in text and not self.UNUSUAL.search(text)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        if len(self.known) > self.MOST_WORDS:
            self._forget()
        split = [text.lower().split() if self._is_usual(text) else None for text in texts]
        numbers = [None if words is None else np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
                   for words in split]
        if self.known.new:
            self._learn(self.known.new)
            self.known.new = []
        return [np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32) if words is None
                else self._gather(words) for text, words in zip(texts, numbers)]

    def _gather(self, words: np.ndarray) -> np.ndarray:
        starts, counts = self.bounds[words], self.bounds[words + 1] - self.bounds[words]
        before = np.cumsum(counts) - counts
        return self.ids[np.repeat(starts - before, counts) + np.arange(int(counts.sum()))]


_encoders: dict[str, WordEncoder] = {}  # one for each file and Python process


def _encoder(path: str) -> WordEncoder:
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def _encode_in_groups(encoder: WordEncoder, texts: list[str], chars: int = 500_000) -> Iterator[np.ndarray]:
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= chars:
            yield from encoder.encode(group)
            group, size = [], 0
    yield from encoder.encode(group)


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int, plane_bits: int = 8,
                order: Sequence[Column] = ()) -> None:
    """Tokenise ``docs(doc_id, text)`` and write the store to the folder ``path``.

    ``tokenizer`` is the path of a vocabulary file that every executor has. Documents
    are stored by ``order``, columns of ``docs``; without it by their ids.
    """
    def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer), TaskContext.get().partitionId()
        number, at, held, names, size = 0, 0, [], [], 0

        def chunk() -> pa.RecordBatch:
            ids = np.concatenate(held)
            sizes, planes = pack(ids, plane_bits)
            row = {"part": part, "chunk": number, "at": at, "n_ids": size, "doc_ids": names,
                   "lengths": [len(h) for h in held], "plane_sizes": sizes, "planes": planes}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        schema = pa.schema([("part", pa.int32()), ("chunk", pa.int32()), ("at", pa.int64()), ("n_ids", pa.int64()),
                            ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                            ("plane_sizes", pa.list_(pa.int32())), ("planes", pa.binary())])
        end = np.array([end_id], dtype=np.uint32)
        for batch in batches:
            texts = batch.column("text").fill_null("").to_pylist()
            for name, ids in zip(batch.column("doc_id").to_pylist(), _encode_in_groups(encoder, texts)):
                held.append(np.concatenate([ids, end]))
                names.append(name)
                size += len(held[-1])
                if size >= CHUNK_IDS:
                    yield chunk()
                    number, at, held, names, size = number + 1, at + size, [], [], 0
        if held:
            yield chunk()

    doc_id = F.col("doc_id").cast("long")
    keys = {f"_key{i}": key for i, key in enumerate(order or [doc_id])}
    ordered = (docs.select(doc_id.alias("doc_id"), "text", *[key.alias(name) for name, key in keys.items()])
               .repartitionByRange(*keys).sortWithinPartitions(*keys, "doc_id", "text").select("doc_id", "text"))
    ordered.mapInArrow(chunks, _CHUNK).write.option("compression", "uncompressed").parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document of a store.

    ``start`` is the number of ids of all documents before it; ``ids_crc32`` is
    the checksum of its ids as little-endian 32-bit numbers.
    """
    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["plane_sizes"], row["planes"], row["n_ids"])
                ends = np.cumsum(row["lengths"])
                sums = [zlib.crc32(ids[e - n:e].tobytes()) for e, n in zip(ends.tolist(), row["lengths"])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - row["lengths"], pa.int64()),
                     pa.array(row["lengths"], pa.int64()), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    store = spark.read.parquet(path)
    parts = store.groupBy("part").agg(F.sum("n_ids").alias("ids"))  # one row for each writing task
    before = F.sum("ids").over(Window.orderBy("part")) - F.col("ids")
    placed = store.join(F.broadcast(parts.select("part", before.alias("before"))), "part")
    return (placed.select("doc_ids", "lengths", "n_ids", "plane_sizes", "planes",
                          (F.col("before") + F.col("at")).alias("start"))
            .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long"))
