"""Landing folders read by Spark's CSV reader, so that a file may be of any size.

Files lie in ``<root>/<feed>/*.csv``. A first pass over their text lines finds
each file's header and whether any of its quoted fields holds a line break.
Files with the same header are then read in one scan. Spark splits large files
over many tasks; only files with such line breaks are read by one task each,
which streams through the file and never holds it whole.

A header takes one line. Records end at a line feed or carriage return outside
quoted fields; lines of blanks only are left out. Files of no bytes are passed
over, as Spark does when it lists a folder.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commission_engine.feeds import EVENT_FEEDS
from commission_engine.functions.naming import snake_case_col
from commission_engine.sources import landing

# A line in which every quoted field is closed.
_CLOSED_FIELD = r'(?:"(?:[^"]++|"")*+"[^,]*+|(?!")[^,]*+)'
CLOSED_LINE_PATTERN = f"^{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+$"
LINES_SCHEMA = ("file_id long, feed string, filename string, landed_at timestamp_ntz, "
                "columns array<string>, fields array<string>")


@dataclass(frozen=True)
class CsvFolder:
    """``files``: one row per file with its bound column names; ``lines``: its records."""

    files: DataFrame
    lines: DataFrame

    def failures(self) -> DataFrame:
        """Missing columns and measures that aren't numbers, by file."""
        return landing.schema_failures(self.files, self.lines)

    def status(self) -> DataFrame:
        """Per file: loaded or rejected, and the number of records loaded."""
        return landing.load_status(self.files, self.lines)

    def records(self) -> DataFrame:
        """Records of the valid event files, typed and bound by header name."""
        return landing.event_records(self.lines, self.status())


def _path():
    """Decoded path of the file that a row comes from."""
    return landing.decoded_path(F.col("_metadata.file_path"))


def _describe_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Column names and quoting of each file, from one pass over its text lines."""
    # Ids rise with the lines of a file's first part, which one task reads.
    text = spark.read.text(pattern).select(
        _path().alias("path"), "value", F.monotonically_increasing_id().alias("position"),
        ((F.col("_metadata.file_block_start") == 0) & (F.trim("value") != "")).alias("may_be_header"))
    open_quote = F.col("value").contains('"') & ~F.col("value").rlike(CLOSED_LINE_PATTERN)
    seen = text.groupBy("path").agg(
        F.min_by("value", F.when(F.col("may_be_header"), F.col("position"))).alias("header"),
        F.bool_or(open_quote).alias("has_breaks"))
    return seen.select(
        F.xxhash64("path").alias("file_id"), "path",
        F.regexp_extract("path", r"([^/]*)/[^/]*$", 1).alias("feed"), landing.base_name("path").alias("filename"),
        F.transform(landing.split_csv_line(F.col("header")), snake_case_col).alias("columns"), "has_breaks")


def _scan(spark: SparkSession, paths: list[str], columns: tuple[str, ...], has_breaks: bool) -> DataFrame:
    """Records of files that share one header, fields in file order."""
    names = [f"c{i}" for i in range(len(columns))]
    literal_paths = [re.sub(r"([\\{}\[\]*?])", r"\\\1", p) for p in paths]
    rows = (spark.read.schema(", ".join(f"{n} string" for n in names))
            .option("header", True).option("quote", '"').option("escape", '"').option("multiLine", has_breaks)
            .csv(literal_paths))
    path = _path()
    return rows.select(
        F.xxhash64(path).alias("file_id"), F.regexp_extract(path, r"([^/]*)/[^/]*$", 1).alias("feed"),
        landing.base_name(path).alias("filename"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.array(*map(F.lit, columns)).alias("columns"), F.array(*names).alias("fields"))


def read_csv_folder(spark: SparkSession, root: str, feeds: tuple[str, ...] | None = None) -> CsvFolder:
    """Open the CSV files of ``feeds`` (all event feeds unless given) under ``root``.

    One small row per file comes to the driver, as file listings do; texts stay
    with the tasks. Folders of feeds without files may be absent.
    """
    names = feeds or tuple(f.name for f in EVENT_FEEDS)
    described = _describe_files(spark, f"{root.rstrip('/')}/{{{','.join(names)}}}/*.csv")
    files = described.collect()
    scans = defaultdict(list)
    for f in files:
        if f.columns is not None:
            scans[tuple(f.columns), f.has_breaks].append(f.path)
    lines = [_scan(spark, paths, *kind) for kind, paths in scans.items()]
    return CsvFolder(
        spark.createDataFrame(files, described.schema).select("file_id", "feed", "filename", "columns"),
        reduce(DataFrame.unionByName, lines, spark.createDataFrame([], LINES_SCHEMA)))
