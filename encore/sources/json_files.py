"""Readers for the delivered JSON file trees.

* the catalog: one JSON object per file at ``song_data/<A>/<B>/<C>/<track>.json``;
* the log: JSON Lines, one file per day, either flat (``log_data/*.json``) or
  in ``log_data/<year>/<month>/`` folders.

Both read against the declared schemas by default, so no pass is spent on
inference and a malformed record becomes a row of nulls instead of failing the
job; the reader's ``mode`` is exposed for callers that prefer to fail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.schemas import CATALOG_FIELDS, LOG_FIELDS
from encore.sources.raw_json import is_blank, track_id_from_path
from encore.sources.storage import join_path

CATALOG_TREE = "song_data/*/*/*/*.json"
LOG_LAYOUTS = {"flat": "log_data/*.json", "nested": "log_data/*/*/*.json", "any": "log_data/{*,*/*/*}.json"}


def _path_from(folder: str, path: Column | None = None) -> Column:
    """The path of the file a row came from, from the last ``folder`` on, as the file is named.

    Spark gives paths as URIs, in which spaces and percent signs are escaped; a plus sign stands for itself there.
    """
    path = F.col("_metadata.file_path") if path is None else path
    own = F.regexp_extract(path, rf"^(?:.*/)?({folder}/.*)$", 1)
    return F.url_decode(F.replace(own, F.lit("+"), F.lit("%2B")))


def read_catalog_files(spark: SparkSession, root: str, mode: str = "PERMISSIVE", multi_line: bool = False) -> DataFrame:
    """Every ``song_data/*/*/*/*.json`` file under ``root`` as a typed catalog row with its track id."""
    df = (
        spark.read.schema(CATALOG_FIELDS)
        .option("mode", mode)
        .option("multiLine", str(multi_line).lower())
        .json(join_path(root, CATALOG_TREE))
    )
    return df.select(track_id_from_path(_path_from("song_data")).alias("track_id"), *CATALOG_FIELDS.fieldNames())


def read_log_files(
    spark: SparkSession,
    root: str,
    layout: str = "flat",
    infer: bool = False,
    mode: str = "PERMISSIVE",
    pattern: str | None = None,
) -> DataFrame:
    """The daily log files under ``root`` as typed rows, with the file each came from.

    ``layout`` is ``flat``, ``nested`` (year/month folders) or ``any`` of both; ``pattern``
    names another file glob below ``root``.  With ``infer=True`` the schema is
    inferred from the data (one extra pass over it).
    """
    reader = spark.read.option("mode", mode).option("basePath", root)
    if not infer:
        reader = reader.schema(LOG_FIELDS)
    df = reader.json(join_path(root, pattern or LOG_LAYOUTS[layout]))
    if "log_file" in df.columns:  # already named by a log_file=... folder
        return df
    return df.select(*df.columns, _path_from("log_data").alias("log_file"))


def read_catalog_bodies(spark: SparkSession, root: str) -> DataFrame:
    """(file_path, body): the whole text of every catalog file under ``root``; blank files are left out."""
    texts = spark.read.text(join_path(root, CATALOG_TREE), wholetext=True)
    return texts.select(_path_from("song_data").alias("file_path"), F.col("value").alias("body")).where(~is_blank("body"))


def read_log_lines(spark: SparkSession, root: str, layout: str = "flat") -> DataFrame:
    """(log_file, line): every line of the daily log files under ``root`` that isn't blank."""
    texts = spark.read.text(join_path(root, LOG_LAYOUTS[layout]), lineSep="\n")
    return texts.select(_path_from("log_data").alias("log_file"), F.col("value").alias("line")).where(~is_blank("line"))


def list_files(spark: SparkSession, root: str, tree: str) -> DataFrame:
    """(file): the paths of the files that match ``tree`` under ``root``, empty ones included.

    Scans leave empty files out, so they can't give this list.  It is taken from Spark's own listing and stays in the JVM
    that planned the scan: Python holds no file names.
    """
    found = spark.read.text(join_path(root, tree))._jdf.inputFiles()
    functions = spark._jvm.org.apache.spark.sql.functions
    names = spark.range(1)._jdf.withColumn("path", functions.explode(functions.lit(found)))
    return DataFrame(names, spark).select(_path_from(tree.split("/")[0], F.col("path")).alias("file")).distinct()
