"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint has 64 bits: a bit is set if it is set in more than
half of the hashes of the document's word shingles. Documents whose
fingerprints differ in at most ``radius`` bits belong together.

Covering hashing finds such pairs without a miss. Each bit position gets a
non-zero code of ``radius + 1`` bits, and each non-zero ``v`` of that length
makes a mask of the positions whose code has an odd overlap with ``v``. The
codes of any ``radius`` positions leave some ``v`` with an even overlap with
all of them, so two fingerprints that differ just there agree under that
mask. Fingerprints that meet nobody under any mask are done.

Those that do meet somebody are linked exactly, by way of the fingerprints
between them: two values differ in at most two bits if and only if some value
is at most one bit away from both. Each fingerprint therefore names itself and
its 64 neighbours, and all that name a value are linked to the least of them.
This costs 65 short rows a fingerprint however many near copies there are; no
pairs within a group are made. For a radius of 1 both ends of a flipped bit are
named instead, and for 0 equality is all.

Odd input: null and empty texts have fingerprint zero and are linked like any
other; repeated rows fall into one component; an empty table gives an empty
result; a null id is ignored when the smallest id is chosen. Other columns stay
out of the result.
"""

from __future__ import annotations

from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commission_engine.operators.components import group_nodes
from commission_engine.session import durable_dir

BITS = 64
_SLICE = 100_000


def _fingerprint(text: bytes, length: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    length = min(length, len(words))
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    count, total = np.zeros(BITS, dtype=np.int64), len(words) - length + 1
    for at in range(0, total, _SLICE):  # bounds the memory that a very long text takes
        stop = min(at + _SLICE, total)
        shingles = [joined[s:e - 1] for s, e in zip(starts[at:stop], ends[at + length - 1:])]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), dtype=">u8", count=stop - at)
        count += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * count > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``(doc_id, fp)``: the SimHash of each whole text as a signed 64-bit number.

    A-Z count as a-z; words are split at ASCII white space. A text of fewer
    words than ``shingle`` is one shingle.
    """
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        raw = texts.cast(pa.large_binary())
        return pa.array([_fingerprint(t.as_py() or b"", shingle) for t in raw], pa.int64())

    return docs.select(F.col(doc_id).alias("doc_id"), simhash(F.col(text)).alias("fp"))


def covering_masks(radius: int) -> list[int]:
    """Masks such that any ``radius`` bit positions are all left out by one of them."""
    codes = [1 + i % (2 ** (radius + 1) - 1) for i in range(BITS)]
    masks = [sum(1 << i for i, c in enumerate(codes) if (c & v).bit_count() % 2)
             for v in range(1, 2 ** (radius + 1))]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _links(values: DataFrame, radius: int) -> DataFrame:
    """``values(fp)``, distinct -> ``(a, b)`` that connect all within ``radius`` bits."""
    keys = F.array(*[F.struct(F.lit(i).alias("table"), F.col("fp").bitwiseAND(F.lit(m)).alias("key"))
                     for i, m in enumerate(covering_masks(radius))])
    tables = values.select("fp", F.explode(keys).alias("k")).select("fp", "k.*")
    # All but the least of each bucket, and the least itself, have company there.
    buckets = tables.groupBy("table", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    near = tables.join(buckets, ["table", "key"], "left_semi").select("fp").distinct()
    flips = [F.col("fp").bitwiseXOR(F.lit(1 << i if i < BITS - 1 else -(1 << i))) for i in range(BITS)]
    if radius == 1:  # only the two ends of a flipped bit may share a name
        flips = [F.struct(F.lit(i).alias("bit"), F.least(F.col("fp"), f).alias("value")) for i, f in enumerate(flips)]
        named = near.select("fp", F.explode(F.array(*flips)).alias("via"))
    else:
        named = near.select("fp", F.explode(F.array(F.col("fp"), *flips)).alias("via"))
    # Each group's links run over its least member, which needs no pairs.
    least = named.groupBy("via").agg(F.min("fp").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # Merged, as the planner takes the 65 rows a value for one and might broadcast them.
    return named.hint("merge").join(least, "via").where("fp > b").select(F.col("fp").alias("a"), "b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2,
                    text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the smallest
    id that can be reached over fingerprints at most ``radius`` (0 to 2) bits
    apart.
    """
    if radius not in (0, 1, 2):
        raise ValueError("radius must be 0, 1 or 2")
    durable_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle, text, doc_id).checkpoint(eager=True)
    values = marked.groupBy("fp").agg(F.min("doc_id").alias("least_id"))
    roots = values.select("fp", "least_id", F.col("fp").alias("root"))
    if radius:
        grouped = group_nodes(_links(values.select("fp"), radius))
        roots = values.join(grouped, F.col("fp") == F.col("node"), "left").select(
            "fp", "least_id", F.coalesce("root", "fp").alias("root"))
    smallest = roots.groupBy("root").agg(F.min("least_id").alias("component_id"))
    by_value = roots.join(smallest, "root").select("fp", "component_id")
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return marked.join(by_value, "fp").select("doc_id", digits.alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Rows are told apart by id and text, so ids may be null (the smallest) or stand
    for several texts. Of rows that repeat both, one stays.
    """
    row = F.struct(F.col("doc_id"), F.xxhash64("text")).alias("_row")
    groups = near_duplicates(docs.select(row, "text"), shingle, radius, doc_id="_row")
    chosen = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("_row")).distinct()
    packed = docs.select(row, F.struct("*").alias("document"))
    return packed.join(chosen, "_row", "left_semi").dropDuplicates(["_row"]).select("document.*")
