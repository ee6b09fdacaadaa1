"""Exact duplicates, found with a persistent index of text digests.

The index is a Parquet table with one row for each different text seen so far: its
SHA-256 digest and the id of the document that stands for it. The table is bucketed
and sorted by digest. New documents meet it in a sort-merge anti-join that leaves the
index where it lies: only the digests of the new documents are shuffled. Texts that
the index lacks are appended.

A document that came in earlier is never displaced by a later delivery; within one
delivery the largest id stands for a text. Adding the same delivery again changes
nothing, so a run that broke off is simply repeated. One run at a time may add.

Odd input: a null text equals an empty one; a null id gives way to any other, and
stands for its text if no copy has an id; rows that share both id and text get the
same verdict, and ``keep_new`` returns one of them; an empty table adds nothing;
columns other than ``doc_id`` and ``text`` may have any name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commission_engine.session import durable_dir
from commission_engine.sources import sinks

# A text with more than this share of all rows is joined by broadcast: there are at
# most as many such texts as the share's inverse.
HOT_SHARE = 0.001


def text_digest(text: str = "text") -> Column:
    """SHA-256 of a text in UTF-8, as 32 bytes; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256))


class DigestIndex:
    """The digests of all texts seen so far, in the folder ``path``.

    ``buckets`` counts when the folder is first used and stays as it is then: about one
    for each GB of digests that the index shall hold in the end (each takes some 45 bytes).
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        stored = sinks.read_table(spark, f"{path}/settings")
        if stored is None:
            spark.range(1).select(F.lit(buckets).alias("buckets")).write.parquet(f"{path}/settings")
        self.spark, self.buckets = spark, stored.first()["buckets"] if stored else buckets
        # The folder is what lasts; the session only knows it under a name of its own.
        self.table = f"digest_index_{uuid.uuid4().hex}"
        location = f"{path}/digests".replace("'", "\\'")
        spark.sql(f"CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'")

    def rows(self) -> DataFrame:
        """``(digest, keep_id)`` of every text in the index."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def add(self, docs: DataFrame) -> DataFrame:
        """Append the texts of ``docs(doc_id, text)`` that are new; return a verdict on each row.

        ``(doc_id, keep_id, group_size, kept, digest)``: ``keep_id`` is the document that
        stands for the text, ``group_size`` how many of ``docs`` have it, and ``kept``
        tells whether the row is the one that stays.
        """
        durable_dir(self.spark)
        digests = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest().alias("digest"))
        digests = digests.checkpoint(eager=True)  # texts are read and hashed once
        groups = digests.groupBy("digest").agg(F.max("doc_id").alias("newest"), F.count(F.lit(1)).alias("group_size"))
        groups = groups.checkpoint(eager=True)
        fresh = groups.join(self.rows().hint("merge"), "digest", "left_anti")
        (fresh.select("digest", F.col("newest").alias("keep_id")).repartition(self.buckets, "digest")
         .write.insertInto(self.table))
        named = groups.join(self.rows().hint("merge"), "digest").select("digest", "keep_id", "group_size")
        named = named.checkpoint(eager=True)
        return _look_up(digests, named).select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")

    def keep_new(self, docs: DataFrame) -> DataFrame:
        """``docs`` without copies of each other or of anything added before."""
        verdicts = self.add(docs).where("kept").groupBy("doc_id", "digest").agg(F.count(F.lit(1)).alias("rows"))
        packed = docs.select(F.col("doc_id").cast("long").alias("id"), text_digest().alias("digest"),
                             F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
        kept = packed.join(verdicts, packed["id"].eqNullSafe(verdicts["doc_id"])
                           & (packed["digest"] == verdicts["digest"])).select("id", packed["digest"], "doc", "rows")
        # Only rows that repeat both id and text need to meet.
        once = kept.where("rows = 1").unionByName(kept.where("rows > 1").dropDuplicates(["id", "digest"]))
        return once.select("doc.*")


def _look_up(digests: DataFrame, groups: DataFrame) -> DataFrame:
    """Join each row with its group, however many rows one group has."""
    most = digests.count() * HOT_SHARE
    hot = groups.where(F.col("group_size") > most)
    rest = digests.join(F.broadcast(hot.select("digest")), "digest", "left_anti")
    return (rest.join(groups.where(F.col("group_size") <= most), "digest")
            .unionByName(digests.join(F.broadcast(hot), "digest")))
