"""Mixing sources with a temperature, within a token budget.

A source that holds share ``p`` of all tokens gets a weight in proportion to
``p ** exponent``. An exponent of 1 keeps the corpus as it is, 0 gives every
source the same weight. The exponent is found by narrowing an interval until
the mixture has the wanted entropy or no source is repeated too often.

The weights are then realised exactly, up to one document a source. A source
that is due ``r`` times its tokens gets ``floor(r)`` whole passes, and one more
that ends where the budget does. Each pass is a permutation of its own: the
documents are dealt to blocks, blocks are put in random order, and so are the
documents of a block. The end of the last pass is found by adding up blocks
first and then the documents of a single block, so even a source that holds
most of the corpus is never ordered as a whole.

Tokens are estimated: a word counts as one, and so does each letter of scripts
that put no spaces between words, such as Chinese, Japanese and Thai.

Everything is DataFrame functions; the driver only sees a few numbers for each
narrowing step.

Odd input: a null source is a source like any other; null and empty texts have
no tokens, and a source with no tokens at all is passed once; repeated rows
count each on their own; an empty table gives an empty result. Columns named
``tokens``, ``epoch``, ``block`` and ``slot`` are replaced in the full result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commission_engine.session import durable_dir

BLOCK_DOCS = 1000
PARTS = 64  # tasks that the documents of one source are spread over in joins
# Thai and Lao, Burmese, Khmer, Japanese syllables, Chinese characters.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
_POINTS, _STEPS = 16, 6  # each step narrows the interval to a seventeenth


def token_count(text: str = "text") -> Column:
    """Estimated tokens: words between white space, and each letter of a script without spaces."""
    tokens = rf"[{UNSPACED}]|[^\x20\x09-\x0D{UNSPACED}]+"
    return F.coalesce(F.regexp_count(F.col(text), F.lit(tokens)), F.lit(0)).cast("long")


def row_hash() -> Column:
    """What a document's place follows from: its id and text, so ids may be null or repeated."""
    return F.xxhash64("doc_id", "text")


def with_source_row(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Documents with the columns of their source's row in ``sources``, which has one per source.

    The row is repeated for each of ``PARTS`` parts of the source, so that a
    source holding most of the corpus is not joined in a single task.
    """
    rows = (sources.withColumnRenamed("source", "_source")
            .withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))))
    part = F.pmod(F.xxhash64(_row(docs)), F.lit(PARTS))
    return (docs.join(rows, F.col("source").eqNullSafe(F.col("_source")) & (part == F.col("_part")))
            .drop("_source", "_part"))


def source_totals(sized: DataFrame) -> DataFrame:
    """``(source, source_tokens, source_docs)`` of documents with ``tokens``."""
    return sized.groupBy("source").agg(F.sum("tokens").alias("source_tokens"), F.count(F.lit(1)).alias("source_docs"))


def fit_exponent(totals: DataFrame, entropy: float | None = None, max_repeats: float | None = None) -> float:
    """Largest flattening (least exponent in 0..1) that both targets allow.

    ``entropy`` is that of the mixture as a share of the most possible, the
    logarithm of the number of sources; the corpus's own entropy is the least
    that can be had. ``max_repeats`` is how much more often the most repeated
    source may come than the least repeated one.
    """
    some = totals.where("source_tokens > 0")
    whole = some.agg(F.sum("source_tokens").alias("n"), F.count(F.lit(1)).alias("sources")).first()
    if whole["sources"] < 2:
        return 1.0
    share = F.log(F.col("source_tokens") / F.lit(float(whole["n"])))
    low, high = 0.0, 1.0
    for _ in range(_STEPS):
        width = (high - low) / (_POINTS + 1)
        tried = [low + width * (i + 1) for i in range(_POINTS)]
        weight = F.exp(F.col("x") * F.col("s"))
        rows = (some.select(share.alias("s"), F.explode(F.array(*map(F.lit, tried))).alias("x"))
                .groupBy("x").agg(F.sum(weight).alias("z"), F.sum(weight * F.col("x") * F.col("s")).alias("ws"),
                                  (F.max("s") - F.min("s")).alias("spread"))
                .orderBy("x").collect())  # one row for each exponent tried

        def too_flat(row) -> bool:
            flat = math.log(row["z"]) - row["ws"] / row["z"]
            too_even = entropy is not None and flat > entropy * math.log(whole["sources"])
            return too_even or (max_repeats is not None
                                and (1 - row["x"]) * row["spread"] > math.log(max_repeats))

        flat = sum(map(too_flat, rows))  # the first so many, as both measures fall with the exponent
        low, high = low + width * flat, low + width * (flat + 1)
    return high


def _row(docs: DataFrame) -> Column:
    return F.col("row_hash" if "row_hash" in docs.columns else "doc_id")


def _place(row: Column, epoch: Column, seed: int) -> tuple[Column, Column]:
    """Sort keys of a document's block and of the document inside it, for one pass."""
    blocks = F.ceil(F.col("source_docs") / BLOCK_DOCS).cast("long")
    block = F.pmod(F.xxhash64(row, epoch, F.lit(seed)), blocks)
    return F.xxhash64("source", epoch, block, F.lit(seed + 1)), F.xxhash64(row, epoch, F.lit(seed + 2))


def plan_passes(sized: DataFrame, entropy: float | None = None, max_repeats: float | None = 2.0,
                budget: int | None = None, seed: int = 0) -> DataFrame:
    """How often each source is passed: one row per source.

    ``whole`` passes are complete; one more ends at ``cut_block``, ``cut_slot``
    (null: there is none). ``budget`` is in tokens; without it the mixture is
    as small as it can be with every document in it at least once.
    """
    totals = source_totals(sized)
    exponent = fit_exponent(totals, entropy, max_repeats)
    some = totals.where("source_tokens > 0")
    bounds = some.agg(F.sum(F.pow("source_tokens", F.lit(exponent))).alias("z"),
                      F.max("source_tokens").alias("most")).first()
    if budget is None:
        scale = float(bounds["most"] or 1) ** (1 - exponent)
    else:
        scale = budget / (bounds["z"] or 1.0)
    # Repeats are tokens due over tokens held; rounding keeps 1 from becoming 0.999...
    repeats = F.when(F.col("source_tokens") > 0, F.round(F.pow("source_tokens", F.lit(exponent - 1)) * scale, 9)).otherwise(1.0)
    due = (totals.withColumn("whole", F.floor(repeats).cast("int"))
           .withColumn("rest", (repeats - F.col("whole")) * F.col("source_tokens")))
    block, slot = _place(_row(sized), F.col("whole"), seed)
    dealt = (with_source_row(sized, due)
             .where("rest > 0").select("source", "rest", "tokens", block.alias("block"), slot.alias("slot")))
    blocks = dealt.groupBy("source", "rest", "block").agg(F.sum("tokens").alias("held"))
    so_far = F.sum("held").over(Window.partitionBy("source").orderBy("block"))
    last = (blocks.withColumn("before", so_far - F.col("held"))
            .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("held")))
            .select(F.col("source").alias("s"), F.col("block").alias("b"), "before"))
    within = F.col("before") + F.sum("tokens").over(Window.partitionBy("source").orderBy("slot"))
    cuts = (dealt.join(last, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
            .withColumn("used", within)
            .groupBy(F.col("source").alias("s"))
            .agg(F.first("block").alias("cut_block"),
                 F.coalesce(F.max(F.when(F.col("used") <= F.col("rest"), F.col("slot"))),
                            F.lit(-2 ** 63)).alias("cut_slot")))
    return (due.join(cuts, F.col("source").eqNullSafe(F.col("s")), "left")
            .select("source", "source_docs", "whole", "cut_block", "cut_slot"))


def deal(docs: DataFrame, passes: DataFrame, seed: int = 0) -> DataFrame:
    """Every document as often as its source's passes take it.

    With a column ``row_hash``, a document's place follows from that instead of its id.

    Adds ``epoch`` (number of the pass), ``block`` and ``slot``; sorting by the
    last two gives a training order in which the sources are mixed.
    """
    names = [c for c in docs.columns if c not in ("epoch", "block", "slot", "source_docs", "whole", "cut_block", "cut_slot")]
    joined = with_source_row(docs.select(*names), passes)
    block, slot = _place(_row(docs), F.col("whole"), seed)
    more = F.coalesce((block < F.col("cut_block")) | ((block == F.col("cut_block")) & (slot <= F.col("cut_slot"))),
                      F.lit(False))
    times = F.col("whole") + more.cast("int")
    copies = (joined.withColumn("_times", times).where("_times > 0")
              .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_times") - 1))))
    block, slot = _place(_row(docs), F.col("epoch"), seed)
    return copies.select(*names, "epoch", block.alias("block"), slot.alias("slot"))


def mix_sources(docs: DataFrame, entropy: float | None = None, max_repeats: float | None = 2.0,
                budget: int | None = None, seed: int = 0) -> DataFrame:
    """The mixture as documents with their own columns, in training order; repeats are repeated rows."""
    durable_dir(docs.sparkSession)
    sized = docs.select(row_hash().alias("row_hash"), "source", token_count().alias("tokens")).checkpoint(eager=True)
    passes = plan_passes(sized, entropy, max_repeats, budget, seed).checkpoint(eager=True)
    # Packed, a document's columns can't clash with those that dealing adds.
    packed = docs.select(row_hash().alias("row_hash"), "source", F.struct("*").alias("document"))
    return deal(packed, passes, seed).orderBy("block", "slot").select("document.*")
