"""Structured Streaming versions of the log jobs.

Streams read delivered files from a landing folder (JSON Lines daily log files,
or Parquet files of raw lines) with the declared schema, oldest file first.
Every micro-batch writes its output into folders it owns (``batch=<id>``,
below the table's own partitions) with dynamic partition overwrite, so a batch
that is retried after a failure replaces exactly what it wrote before: together
with the query checkpoint this gives each row once, across stops and restarts.
"""
