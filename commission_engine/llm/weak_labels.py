"""A quality classifier without hand-made labels.

Several simple labellers vote "good" or "poor" on a document or hold back. None is
right every time, but they overlap, and from how often they agree
expectation-maximisation estimates how reliable each one is. That turns the votes on
a document into the probability that it is good.

The probabilities then teach a linear scorer over hashed features - the words of a
text and the kinds of characters that follow each other - which also judges what the
labellers have no rule for.

All documents are counted for the estimates, as numbers of documents per combination
of votes, and all are scored. The scorer is fitted on ``train_docs`` documents that
are drawn by a hash of their ids.

Odd input: null and empty texts have no features and are judged by the share of good
documents alone; repeated rows count each; an empty table gives an empty result. Input
columns named ``score`` or ``kept`` are replaced.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commission_engine.llm.quality_rules import measure
from commission_engine.llm.texts import WordTable, blocks
from commission_engine.session import durable_dir

WORD_BUCKETS = 1 << 14
KINDS = 8  # of characters; three in a row make a feature
FEATURES = WORD_BUCKETS + KINDS ** 3

_kind = np.full(256, 6, dtype=np.int64)  # other symbols
_kind[128:] = 0
for _number, _characters in enumerate(["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r\x0b\x0c",
                                       "\n", ".,;:!?'\"()-"]):
    _kind[list(_characters.encode())] = _number


def votes() -> dict[str, Column]:
    """Labellers over a document's measures: 1 is good, 0 poor, -1 no vote."""
    words = F.greatest(F.col("n_words"), F.lit(1))

    def vote(good: Column, poor: Column) -> Column:
        return F.when(poor, 0).when(good, 1).otherwise(-1)

    symbols, repeats = F.col("n_symbols") / words, F.col("n_repeat_words") / words
    letters, lines = F.col("word_chars") / words, F.col("n_dup_lines") / words
    return {
        "symbols": vote(symbols < 0.02, symbols > 0.2),
        "repeated_runs": vote(repeats < 0.15, repeats > 0.4),
        "word_length": vote(letters.between(3.5, 8), ~letters.between(2, 12)),
        "repeated_lines": vote(lines == 0, lines > 0.05),
        "length": vote(F.col("n_words") >= 100, F.col("n_words") < 5),
        "symbols_and_runs": vote((symbols < 0.05) & (repeats < 0.3), (symbols > 0.1) | (repeats > 0.6)),
    }


class LabelModel:
    """Reliability of labellers, estimated from how they agree.

    ``patterns`` has a row of votes for each combination that occurs and ``counts`` the
    documents that have it. Given whether a document is good, labellers are taken to
    vote independently.
    """

    def __init__(self, patterns: np.ndarray, counts: np.ndarray, rounds: int = 100):
        self.patterns = patterns
        cast = np.stack([patterns == value for value in (0, 1, -1)], axis=2).astype(float)
        share = cast[:, :, 1].sum(axis=1) + 0.5
        good = share / (share + cast[:, :, 0].sum(axis=1) + 0.5)  # first guess: the majority
        for _ in range(rounds):
            weight = np.stack([counts * (1 - good), counts * good])
            self.prior = (weight.sum(axis=1) + 1) / (weight.sum() + 2)
            table = np.einsum("cp,pjv->cjv", weight, cast) + 0.1
            self.table = table / table.sum(axis=2, keepdims=True)  # P(vote | class, labeller)
            likely = np.log(self.prior)[:, None] + np.einsum("pjv,cjv->cp", cast, np.log(self.table))
            good = 1 / (1 + np.exp(np.clip(likely[0] - likely[1], -500, 500)))
        self.good = good

    def accuracies(self) -> np.ndarray:
        """Share of each labeller's votes that are right."""
        right = self.prior[0] * self.table[0, :, 0] + self.prior[1] * self.table[1, :, 1]
        return right / (right + self.prior[0] * self.table[0, :, 1] + self.prior[1] * self.table[1, :, 0])


def _feature_ids(block: pa.Array) -> tuple[WordTable, np.ndarray, np.ndarray]:
    """Hash bucket of each word, and the kinds of each three bytes in a row.

    A word that repeats the one before it is a feature of its own, in bucket 0.
    """
    words = WordTable(block)
    ids = (words.hashes % np.uint64(WORD_BUCKETS - 1)).astype(np.int64) + 1
    again = np.concatenate([[False], words.hashes[1:] == words.hashes[:-1]])[:len(words)]
    again[words.first[:-1][np.diff(words.first) > 0]] = False
    ids[again] = 0
    kinds = _kind[words.data]
    runs = (kinds[:-2] * KINDS + kinds[1:-1]) * KINDS + kinds[2:] + WORD_BUCKETS
    return words, ids, runs


def _run_bounds(words: WordTable) -> np.ndarray:
    return np.minimum(words.rows, max(len(words.data) - 2, 0))


def sparse_features(texts: pa.Array) -> list[dict]:
    """Feature ids of each text with their shares of its words or character runs."""
    out = []
    for block in blocks(texts):
        words, ids, runs = _feature_ids(block)
        bounds = _run_bounds(words)
        for row in range(len(block)):
            found = []
            for part in (ids[words.first[row]:words.first[row + 1]], runs[bounds[row]:bounds[row + 1]]):
                which, count = np.unique(part, return_counts=True)
                found.append((which, count / max(len(part), 1)))
            which, share = (np.concatenate(x) for x in zip(*found))
            out.append({"ids": which.astype(np.int32), "shares": share.astype(np.float32)})
    return out


class LinearScorer:
    """Logistic regression on shares of hashed features."""

    def __init__(self, rows: list[tuple[np.ndarray, np.ndarray]], target: np.ndarray, rounds: int = 150):
        which = np.concatenate([i for i, _ in rows])
        share = np.concatenate([s for _, s in rows]).astype(float)
        row = np.repeat(np.arange(len(rows)), [len(i) for i, _ in rows])
        self.weights = np.zeros(FEATURES)
        self.bias = float(np.log((target.mean() + 1e-3) / (1 - target.mean() + 1e-3)))
        seen = np.full(FEATURES, 1e-8)
        for _ in range(rounds):  # steps adapt to how much each feature has moved
            value = np.bincount(row, weights=self.weights[which] * share, minlength=len(rows)) + self.bias
            error = (target - 1 / (1 + np.exp(-np.clip(value, -50, 50)))) / len(rows)
            slope = np.bincount(which, weights=share * error[row], minlength=FEATURES) - 1e-7 * self.weights
            seen += slope ** 2
            self.weights += slope / np.sqrt(seen)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is good."""
        out = [np.zeros(0)]
        for block in blocks(texts):
            words, ids, runs = _feature_ids(block)
            value = np.full(len(block), self.bias)
            for part, bounds in ((ids, words.first), (runs, _run_bounds(words))):
                total = np.concatenate([[0.0], np.cumsum(self.weights[part])])
                value += (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)
            out.append(1 / (1 + np.exp(-np.clip(value, -50, 50))))
        return np.concatenate(out)


def fit(docs: DataFrame, train_docs: int = 4000) -> tuple[LabelModel, LinearScorer] | None:
    """Label model over all documents and a scorer taught by it; None without documents."""
    durable_dir(docs.sparkSession)
    names = list(votes())
    voted = measure(docs.select("doc_id", "text")).select("doc_id", *[v.alias(n) for n, v in votes().items()])
    voted = voted.checkpoint(eager=True)
    patterns = voted.groupBy(*names).count().orderBy(*names).collect()  # at most 3 ** labellers rows
    total = sum(p["count"] for p in patterns)
    if not total:
        return None
    table = np.array([[p[n] for n in names] for p in patterns])
    model = LabelModel(table, np.array([p["count"] for p in patterns], dtype=float))
    good = {tuple(p): g for p, g in zip(table.tolist(), model.good.tolist())}

    # Slightly more than needed are drawn, so that the limit seldom falls short. Rows are told
    # apart by id and text; those that repeat both count once.
    row = F.xxhash64("doc_id", "text", F.lit(11))
    drawn = F.pmod(row, F.lit(1_000_000)) < int(1_100_000 * train_docs / total) + 1
    features = F.arrow_udf(lambda texts: pa.array(sparse_features(texts), pa.struct(
        [("ids", pa.list_(pa.int32())), ("shares", pa.list_(pa.float32()))])), "struct<ids:array<int>,shares:array<float>>")
    some = docs.select("doc_id", "text").where(drawn).withColumn("row", row).dropDuplicates(["row"])
    sample = (measure(some.orderBy("row").limit(train_docs).drop("row"))
              .select(*[v.alias(n) for n, v in votes().items()], features("text").alias("f"))
              .select(*names, "f.*").toArrow())
    target = np.array([good[tuple(v)] for v in zip(*[sample.column(n).to_pylist() for n in names])])
    rows = [(np.array(i.values), np.array(s.values)) for i, s in zip(sample.column("ids"), sample.column("shares"))]
    return model, LinearScorer(rows, target)


def score_quality(docs: DataFrame, scorer: LinearScorer | None, least: float = 0.5) -> DataFrame:
    """Add ``score``, the probability of being good, and ``kept``: at least ``least``."""
    if scorer is None:
        return docs.withColumns({"score": F.lit(None).cast("double"), "kept": F.lit(True)})
    score = F.arrow_udf(lambda texts: pa.array(scorer.score(texts), pa.float64()), "double").asNondeterministic()
    return docs.withColumn("score", score("text")).withColumn("kept", F.col("score") >= least)
