"""Quality rules whose cut-offs follow each language and source.

Fixed cut-offs for signs of junk (symbols, repeated lines, odd word lengths)
fit one kind of text and hurt another. Here every document is measured, a
mergeable quantile sketch per language and source summarises each measure, and
a document is turned down when a measure lies far outside what is usual among
its peers. What is usual in a group is blended with what is usual in its language,
which counts as a few more documents: a handful of documents says little about
its source, and the more there are, the more the source speaks for itself.

A source in which most documents are alike is taken to be of its own kind, even
if that kind is junk.

Only sketches are shuffled: one small row per task, language and source. A
source that holds most of the corpus costs no more than any other.

Odd input: a null text has no words and fails the base rules; null languages
and sources form groups of their own; every repeated row is judged alike; an
empty table gives an empty result. Columns of the input that carry the name of
an added column are replaced.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commission_engine.llm.texts import WordTable, blocks, mix, row_sums
from commission_engine.session import durable_dir

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = "#*$%&|<>"

# Judged ratio -> the distance from the usual range that is always tolerated.
RATIOS = {
    "symbols_per_word": 0.1,
    "dup_lines_per_word": 0.05,
    "repeats_per_word": 0.25,
    "chars_per_word": 1.5,
}

_symbol = np.zeros(256, dtype=bool)
_symbol[list(SYMBOLS.encode())] = True


def _repeated_words(words: WordTable, length: int = 3) -> np.ndarray:
    """Per text, words inside a run of ``length`` words that the text holds twice or more."""
    starts, hashes = words.windows(length)
    key = hashes ^ mix(words.row_of_word()[starts].astype(np.uint64))
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    repeated = np.zeros(len(key), dtype=bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    covered = np.zeros(len(words), dtype=bool)
    for shift in range(length):
        covered[starts[repeated] + shift] = True
    return row_sums(covered, words.first)


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def text_measures(text: pa.Array) -> pa.Array:
    """Word, character, symbol, repeated-line and repeated-word counts of each text."""
    parts = [[np.zeros(0, dtype=np.int64)] for _ in MEASURES]
    for block in blocks(text):
        words = WordTable(block)
        code_points = words.in_word & ((words.data & 0xC0) != 0x80)
        counts = [np.diff(words.first), row_sums(code_points, words.rows),
                  row_sums(_symbol[words.data], words.rows),
                  np.array([_repeated_lines(t) for t in block.to_pylist()], dtype=np.int64),
                  _repeated_words(words)]
        for part, count in zip(parts, counts):
            part.append(count)
    return pa.StructArray.from_arrays([pa.array(np.concatenate(p), pa.int64()) for p in parts], MEASURES)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures and ``base_failed`` (too short, or mostly repeated runs)."""
    measures = F.arrow_udf(text_measures, "struct<" + ",".join(f"{m}:long" for m in MEASURES) + ">")
    # Non-deterministic only in name: it keeps the optimiser from measuring twice.
    out = docs.drop(*MEASURES, "base_failed").withColumn("_m", measures.asNondeterministic()(F.col(text)))
    out = out.select("*", "_m.*").drop("_m")
    return out.withColumn("base_failed", (F.col("n_words") < 50)
                          | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))


def _ratio(name: str) -> Column:
    count = {"symbols_per_word": "n_symbols", "dup_lines_per_word": "n_dup_lines",
             "repeats_per_word": "n_repeat_words", "chars_per_word": "word_chars"}[name]
    return F.col(count) / F.greatest(F.col("n_words"), F.lit(1))


def usual_ranges(measured: DataFrame, language: str = "lang", source: str = "source",
                 language_docs: int = 10, spread: float = 4.0, sketch_size: int = 400) -> DataFrame:
    """Accepted range of each ratio per language and source, from quantile sketches.

    The range reaches from the first to the third quartile, widened at both
    ends by ``spread`` times their distance and by the ratio's tolerance. Junk
    that makes up a quarter of a group or more pulls one quartile away from the
    median. That side therefore counts as no wider than the other one, or than
    what widens the range by the tolerance once more. Only documents that pass
    the base rules count. To the quartiles of a group, those of its language add
    the weight of ``language_docs`` documents, and so do those of the whole
    corpus to the language's.
    """
    groups = (measured.where(~F.col("base_failed"))
              .groupBy(F.col(language).alias("_lang"), F.col(source).alias("_source"))
              .agg(F.count(F.lit(1)).alias("_docs"),
                   *[F.kll_sketch_agg_double(_ratio(r), sketch_size).alias(r) for r in RATIOS]))
    # Written once: all three levels then judge by the same sketches.
    durable_dir(measured.sparkSession)
    groups = groups.checkpoint(eager=True)

    def merged(rows, keys, suffix):
        return rows.groupBy(*keys).agg(
            F.sum("_docs").alias(f"_docs{suffix}"),
            *[F.kll_merge_agg_double(r, sketch_size).alias(f"{r}{suffix}") for r in RATIOS])

    by_language = merged(groups, [F.col("_lang").alias("_lang1")], "1")
    overall = merged(groups, [], "2")
    all_levels = (groups.join(by_language, F.col("_lang").eqNullSafe(F.col("_lang1")))
                  .crossJoin(F.broadcast(overall)))  # one row

    def blended(ratio: str, share: float) -> Column:
        own, of_language, usual = (F.kll_sketch_get_quantile_double(F.col(f"{ratio}{level}"), F.lit(share))
                                   for level in ("", "1", "2"))
        for docs, finer in (("_docs1", of_language), ("_docs", own)):
            usual = (F.col(docs) * finer + language_docs * usual) / (F.col(docs) + language_docs)
        return usual

    ranges = []
    for ratio, tolerance in RATIOS.items():
        low, middle, high = (blended(ratio, q) for q in (0.25, 0.5, 0.75))
        below, above = middle - low, high - middle
        low = middle - F.least(below, F.greatest(above, F.lit(tolerance / spread)))
        high = middle + F.least(above, F.greatest(below, F.lit(tolerance / spread)))
        margin = (high - low) * spread + tolerance
        ranges += [(low - margin).alias(f"_low_{ratio}"), (high + margin).alias(f"_high_{ratio}")]
    return all_levels.select("_lang", "_source", *ranges)


def judge(measured: DataFrame, ranges: DataFrame, language: str = "lang", source: str = "source") -> DataFrame:
    """Add ``kept``: false if the base rules failed or a ratio lies outside its usual range."""
    inside = F.lit(True)
    for ratio in RATIOS:
        inside = inside & _ratio(ratio).between(F.col(f"_low_{ratio}"), F.col(f"_high_{ratio}"))
    joined = measured.drop("kept").join(
        ranges, F.col(language).eqNullSafe(F.col("_lang")) & F.col(source).eqNullSafe(F.col("_source")), "left")
    # A group without a range has no document that passed the base rules.
    return (joined.withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True)))
            .drop(*ranges.columns))


def keep_good(docs: DataFrame) -> DataFrame:
    """Documents that pass the rules, with their own columns only.

    Texts are measured twice, once for the ranges and once for the verdict,
    so that no text has to be stored or shuffled.
    """
    columns = docs.columns
    ranges = usual_ranges(measure(docs.select("text", "lang", "source")))
    return judge(measure(docs), ranges).where("kept").select(*columns)
