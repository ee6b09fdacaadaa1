"""Structured Streaming jobs: landing ingest, live reports and late-file alerts.

Every job reads its input with a file stream source and writes from
``foreachBatch``. Each micro-batch writes its output under a folder named
for its batch id and overwrites it, so a batch that is run again after a
failure (Spark replays it from the offset log) replaces its own output
instead of adding to it; together with the checkpoint this gives
exactly-once tables across stops and restarts.
"""
