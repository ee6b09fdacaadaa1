"""From raw documents to a binary training set, in five stages.

Each stage takes the documents that the stage before it kept, is written as
Parquet to the shared checkpoint folder and is read from there by the next
one, so a lost executor or a failed stage never repeats earlier stages.

1. quality rules drop documents far outside what is usual for their source;
2. near duplicates: one document of each group stays;
3. documents that hold a benchmark item are dropped;
4. sources are mixed to flatter shares, small ones being repeated, and rows are
   written in training order;
5. token ids are written in that order to a binary store, whose documents are
   returned.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commission_engine.llm import decontamination, mixing, quality_rules, simhash, token_store
from commission_engine.session import durable_dir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the adaptive quality rules."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked."""
    return simhash.keep_one(docs, shingle=3, radius=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any item of the folder's benchmark table."""
    return decontamination.drop_leaked(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, small sources up to twice as often as the largest, in training order."""
    return mixing.mix_sources(docs, max_repeats=2.0)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in a new store in the checkpoint folder; returns the store's documents.

    ``docs`` are read from files, and the store keeps the order of their rows: files
    are numbered in the order in which they were written.
    """
    store = f"{durable_dir(spark)}/token-store-{uuid.uuid4().hex}"
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    order = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    token_store.write_store(docs, store, vocabulary, end_id=2, order=order)
    return token_store.read_documents(spark, store)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    folder = f"{durable_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
