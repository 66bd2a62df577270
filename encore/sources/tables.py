"""Typed source tables kept as Parquet in one folder, one ``<name>.parquet`` per table.

A data folder holds the catalog (``catalog_records``), the activity log
(``listen_events``) and raw later deliveries (``catalog_json``, ``log_json``).
Reads go through ``spark.read.parquet`` so column pruning and filter pushdown
reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of one source table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def source_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def catalog_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The song catalog: one typed row per track file."""
    return source_table(spark, data_dir, "catalog_records")


def listen_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity log: one typed row per logged page event."""
    return source_table(spark, data_dir, "listen_events")


def catalog_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """A later catalog delivery as raw text: (file_path, body)."""
    return source_table(spark, data_dir, "catalog_json")


def log_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """A later log delivery as raw lines: (log_file, line_no, line)."""
    return source_table(spark, data_dir, "log_json")
