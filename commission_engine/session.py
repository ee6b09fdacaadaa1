"""Spark session settings used by the engine's jobs."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast
# conversion behind a size check, partition coalescing, skew-join splitting)
# and the UI turned off for batch runs.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "commission-engine", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the engine's defaults.

    ``conf`` overrides the defaults; pass cluster sizing such as
    ``spark.sql.shuffle.partitions`` there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def durable_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, as the cluster names it.

    Reads the context's checkpoint directory (set from ``spark.checkpoint.dir``).
    Jobs that cut lineage need it; it must be on storage every executor and
    the driver can reach. Only a local master, where all of them are one
    process, gets a fresh temporary folder if none is set.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path and spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master:
            path = tempfile.mkdtemp(prefix="run-")
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir to a shared folder")
    return path
