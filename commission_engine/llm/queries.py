"""The corpus operators applied to the tables of a folder.

Each function takes a session and a folder that holds ``<table>.parquet`` and
returns the operator's whole result.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commission_engine.llm import (chat, decontamination, digest_index, language, licenses, mixing, quality_rules,
                                    simhash, substrings, token_alignment, token_store, weak_labels)
from commission_engine.session import durable_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the adaptive quality rules for every document."""
    docs = _table(spark, folder, "documents")
    measured = quality_rules.measure(docs.select("doc_id", "lang", "source", "text")).drop("text")
    # A few numbers a document, written once for the ranges and the verdict.
    durable_dir(spark)
    measured = measured.checkpoint(eager=True)
    return quality_rules.judge(measured, quality_rules.usual_ranges(measured)).drop("lang", "source")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, radius=2)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds, with the edits between them."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The order in which documents are trained on once their sources are mixed."""
    durable_dir(spark)
    docs = _table(spark, folder, "documents")
    sized = docs.select("doc_id", "source", mixing.row_hash().alias("row_hash"), mixing.token_count().alias("tokens"))
    sized = sized.checkpoint(eager=True)
    return mixing.deal(sized, mixing.plan_passes(sized, max_repeats=2.0)).drop("row_hash")


def token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in a newly written token store."""
    store = f"{durable_dir(spark)}/token-store-{uuid.uuid4().hex}"
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_store.write_store(_table(spark, folder, "documents"), store, vocabulary, end_id=2)
    return token_store.read_documents(spark, store)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in the documents, with how much of it is there."""
    return licenses.find_notices(_table(spark, folder, "documents"))


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Rendered conversations, without those that another one continues."""
    return chat.render_chats(_table(spark, folder, "conversations"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents").withColumn("held_out", language.held_out())
    samples = language.sample_texts(docs.where("not held_out"))
    return language.identify(docs.select("doc_id", "held_out", "text"), samples).drop("text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a scorer that learns from overlapping heuristics."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    fitted = weak_labels.fit(docs)
    return weak_labels.score_quality(docs, fitted and fitted[1]).drop("text")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur elsewhere."""
    return substrings.remove_repeats(_table(spark, folder, "documents"), length=35).drop("kept")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which copy of every text stays, by a newly built index of text digests."""
    index = digest_index.DigestIndex(spark, f"{durable_dir(spark)}/digest-index-{uuid.uuid4().hex}")
    return index.add(_table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a piece vocabulary cover every document."""
    a_path, b_path = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return token_alignment.align_tokenizers(_table(spark, folder, "documents"), a_path, b_path)
