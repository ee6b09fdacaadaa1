"""Removal of passages that occur more than once in a corpus.

A window is ``length`` words in a row. Every window that occurs anywhere else, in
the same document or another, is repeated, and the words that repeated windows cover
are removed from all documents.

Comparing all windows would mean moving each of them. Instead each window is
represented by its minimiser, the run of ``GRAM`` words in it with the least hash.
Neighbouring windows mostly share it and form one stretch of text, a super-k-mer.
Equal windows have equal minimisers, so:

1. Stretches are listed by minimiser, hash and place, without their text. Those whose
   minimiser occurs only once in the corpus hold nothing repeated, which is most of them.
2. Stretches that are equal as a whole are repeated as a whole.
3. Where different stretches share a minimiser, one copy of each travels to the
   minimiser's bucket as a packed string, and sorting the bucket's windows tells which
   occur twice.
4. A bucket with more than ``MOST_STRINGS`` different strings (a common phrase in
   ever new surroundings) is not gathered. Its windows are counted one by one, which
   adds up before anything is shuffled.

Texts themselves are only joined to the places found, by row.

Odd input: null texts have no words; texts shorter than a window stay whole; a row that
repeats another one is a copy like any other, and so is removed with it; an empty table
gives an empty result; other columns stay out of the result.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commission_engine.llm.texts import WordTable, blocks, mix, run_hashes
from commission_engine.session import durable_dir

GRAM = 10
MOST_STRINGS = 2000
_CHUNK_BYTES = 8_000_000

_STRETCH = pa.struct([("key", pa.int64()), ("digest", pa.int64()), ("start", pa.int32()), ("n", pa.int32())])
_PIECE = pa.struct([("key", pa.int64()), ("packed", pa.string()), ("start", pa.int32())])


def _least_of_each(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` values in a row."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _stretches(starts: np.ndarray, same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Neighbouring windows of equal ``same``: index of each stretch's first window, and lengths."""
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (same[1:] != same[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    return first, np.diff(np.append(first, len(starts)))


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which values occur twice or more."""
    order = np.argsort(keys, kind="stable")
    same = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    out = np.zeros(len(keys), dtype=bool)
    out[order[same]] = out[order[same + 1]] = True
    return out


def _digests(hashes: np.ndarray, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Hash of each stretch of windows, in order."""
    place = np.arange(len(hashes)) - np.repeat(first, counts)
    return np.add.reduceat(mix(hashes + place.astype(np.uint64)), first)


def list_stretches(texts: pa.Array, length: int) -> pa.Array:
    """Super-k-mers of each text: minimiser, hash, first window and number of windows.

    Stretches that are repeated within their own text are listed twice more, under a
    key of their own, so that they count as repeated whatever other texts hold.
    """
    gram = min(GRAM, length)
    out = []
    for block in blocks(texts):
        words = WordTable(block)
        starts, hashes = words.windows(length)
        found = [[] for _ in range(len(block))]
        if len(starts):
            keys = _least_of_each(run_hashes(words.hashes, gram), length - gram + 1)[starts]
            row = np.searchsorted(words.first, starts, "right") - 1
            first, counts = _stretches(starts, keys)
            listed = [(keys[first], _digests(hashes, first, counts), starts[first], counts, row[first])]
            own = np.flatnonzero(_repeated(hashes ^ mix(row.astype(np.uint64))))
            if len(own):
                first, counts = _stretches(starts[own], row[own])
                digests = _digests(hashes[own], first, counts)
                listed += [(mix(digests), digests, starts[own][first], counts, row[own][first])] * 2
            keys, digests, begins, counts, rows = (np.concatenate(x) for x in zip(*listed))
            begins = begins - words.first[rows]
            for key, digest, begin, count, r in zip(keys.view(np.int64).tolist(), digests.view(np.int64).tolist(),
                                                    begins.tolist(), counts.tolist(), rows.tolist()):
                found[r].append((key, digest, begin, count))
        out += found
    return _structs(out, _STRETCH)


def _structs(rows: list[list[tuple]], kind: pa.StructType) -> pa.Array:
    """A list of structs for each row, built column by column."""
    flat = list(zip(*[item for row in rows for item in row])) or [()] * kind.num_fields
    values = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(flat, kind)], fields=list(kind))
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), values)


def cut_strings(texts: pa.Array, places: pa.Array, length: int) -> pa.Array:
    """The packed string of each stretch asked for; windows one by one for common keys.

    A single window comes without its text, under its own hash.
    """
    out = []
    for text, wanted in zip(texts.to_pylist(), places.to_pylist()):
        words, pieces = (text or "").encode().split(), []
        for place in wanted:
            packed = b" ".join(words[place["start"]:place["start"] + place["n"] + length - 1]).decode()
            if place["common"]:
                hashes = run_hashes(WordTable(pa.array([packed], pa.large_string())).hashes, length)
                pieces += [(key, None, place["start"] + i) for i, key in enumerate(mix(hashes).view(np.int64).tolist())]
            else:
                pieces.append((place["key"], packed, place["start"]))
        out.append(pieces)
    return _structs(out, _PIECE)


def count_bucket_windows(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Stretches of windows that occur twice in a bucket; rows come sorted by ``key``.

    Buckets are put together until they fill a chunk. A bucket is never split. Rows
    that repeat id and text send the same strings, of which a full chunk keeps one.
    """
    def once(rows: pa.Table) -> pa.Table:
        place = np.stack([rows.column(c).to_numpy().astype(np.int64) for c in ("key", "row", "start")])
        order = np.lexsort(place)
        new = np.append(True, (np.diff(place[:, order]) != 0).any(axis=0))
        return rows if new.all() else rows.take(np.sort(order[new]))

    def repeated(rows: pa.Table) -> pa.RecordBatch:
        packed = rows.column("packed").combine_chunks().cast(pa.large_string())
        words = WordTable(packed)
        starts, hashes = words.windows(length)
        row = np.searchsorted(words.first, starts, "right") - 1
        keys = rows.column("key").to_numpy().view(np.uint64)
        twice = np.flatnonzero(_repeated(hashes ^ mix(keys)[row]))
        first, counts = _stretches(starts[twice], row[twice])
        row, begin = row[twice][first], starts[twice][first] - words.first[row[twice][first]]
        return pa.RecordBatch.from_arrays(
            [pa.array(rows.column("row").to_numpy()[row]), pa.array(rows.column("start").to_numpy()[row] + begin, pa.int32()),
             pa.array(counts, pa.int32())], names=["row", "start", "n"])

    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        if held.nbytes >= _CHUNK_BYTES:
            held = once(held)
            keys = held.column("key").to_numpy()
            done = int(np.searchsorted(keys, keys[-1]))  # the last bucket may go on
            if done:
                yield repeated(held.slice(0, done))
                held = held.slice(done)
    if held is not None and held.num_rows:
        yield repeated(held)


def strip_text(texts: pa.Array, spans: pa.Array, length: int) -> pa.Array:
    """Words, removed words and SHA-256 of the words kept, for each text."""
    out = []
    for text, found in zip(texts.to_pylist(), spans.to_pylist()):
        words = (text or "").encode().split()
        keep = np.ones(len(words), dtype=bool)
        for span in found or []:
            keep[span["start"]:span["start"] + span["n"] + length - 1] = False
        kept = b" ".join([w for w, k in zip(words, keep.tolist()) if k])
        out.append((len(words), len(words) - int(keep.sum()), hashlib.sha256(kept).hexdigest(), kept.decode()))
    return pa.StructArray.from_arrays([pa.array(c) for c in zip(*out)] if out else
                                      [pa.array([], pa.int64())] * 2 + [pa.array([], pa.string())] * 2,
                                      names=["n_words", "n_removed", "kept_sha256", "kept"])


def repeated_windows(named: DataFrame, length: int) -> DataFrame:
    """``named(row, text)`` -> ``(row, start, n)``: stretches of ``n`` repeated windows."""
    listing = F.arrow_udf(lambda t: list_stretches(t, length), "array<struct<key:long,digest:long,start:int,n:int>>")
    cutting = F.arrow_udf(lambda t, p: cut_strings(t, p, length), "array<struct<key:long,packed:string,start:int>>")
    stretches = named.select("row", F.explode(listing("text")).alias("s")).select("row", "s.*")
    shared = stretches.groupBy("key").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("key")

    # A small part of all stretches, written once as everything below starts from it.
    folder = f"{durable_dir(named.sparkSession)}/stretches-{uuid.uuid4().hex}"
    stretches.join(shared, "key", "left_semi").write.parquet(folder)
    stretches = named.sparkSession.read.parquet(folder)

    strings = stretches.groupBy("key", "digest").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("row", "start", "n")).alias("place"))
    whole = stretches.join(strings.where("copies > 1"), ["key", "digest"], "left_semi").select("row", "start", "n")

    variety = strings.groupBy("key").agg(F.count(F.lit(1)).alias("strings")).where("strings > 1")
    places = (strings.join(variety, "key")
              .select("place.*", "key", (F.col("strings") > MOST_STRINGS).alias("common"))
              .groupBy("row").agg(F.collect_list(F.struct("start", "n", "key", "common")).alias("places")))
    pieces = (named.join(places, "row").select("row", F.explode(cutting("text", "places")).alias("p"))
              .select("row", "p.*"))
    bucketed = (pieces.where("packed is not null").repartition("key").sortWithinPartitions("key")
                .mapInArrow(lambda b: count_bucket_windows(b, length), "row long, start int, n int"))
    single = pieces.where("packed is null").select("row", "key", "start")
    twice = single.groupBy("key").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    counted = single.join(twice, "key", "left_semi").select("row", "start", F.lit(1).alias("n"))
    return whole.unionByName(bucketed).unionByName(counted)


def remove_repeats(docs: DataFrame, length: int = 35) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_sha256, kept)`` for every document.

    ``kept`` has the words that stay, joined by one space, and ``kept_sha256`` is the
    SHA-256 of it.
    """
    # Rows are told apart by id and text, as an id may be missing or used twice.
    named = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    texts = named.select("row", "text")
    spans = (repeated_windows(texts, length).groupBy("row")
             .agg(F.collect_set(F.struct("start", "n")).alias("spans")))
    strip = F.arrow_udf(lambda t, s: strip_text(t, s, length),
                        "struct<n_words:long,n_removed:long,kept_sha256:string,kept:string>").asNondeterministic()
    return (named.join(spans, "row", "left").select("doc_id", strip("text", "spans").alias("k"))
            .select("doc_id", "k.*"))
