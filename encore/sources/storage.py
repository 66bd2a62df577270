"""Parquet table storage: partitioned writes, whole-table overwrite, slices and read-back.

Tables are addressed by path (any Hadoop filesystem URI: a local folder,
``file://``, ``s3a://`` ...); there is no metastore.  Writes are gzip-compressed
Parquet by default.  Reads supply the declared schema so that an empty table,
which leaves no data file behind, still reads back with its columns.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.schemas import STAR_TABLES, stored_schema
from encore.sources.folders import folder_name, local_path, read_folders, write_folders


def join_path(root: str, *parts: str) -> str:
    """Join path segments onto a root with or without a trailing slash."""
    out = root.rstrip("/")
    for part in parts:
        out = f"{out}/{part.strip('/')}"
    return out


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``; a session without it cannot run
    jobs that store tables, because a machine-local folder is not visible to
    every executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return path


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return join_path(shared_dir(spark), "encore", f"{name}-{uuid.uuid4().hex}")


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | tuple[str, ...] = (),
    *,
    mode: str = "overwrite",
    compression: str = "gzip",
    dynamic: bool = False,
    folder_tasks: int | None = None,
    folder_rows: DataFrame | None = None,
    split_rows: int = 100_000,
) -> None:
    """Write ``df`` as Parquet, optionally partitioned into ``col=value`` folders.

    ``overwrite`` replaces the whole table, stale partitions included
    (``partitionOverwriteMode=static``); with ``dynamic=True`` only the
    partitions present in ``df`` are replaced.

    Before a partitioned write the rows are rebalanced on the partition
    columns, so each folder is written by few tasks while adaptive execution
    still splits a folder that holds a large share of the rows and merges small
    ones.  Size-based merging cannot see that a table of small rows may spread
    over very many folders (one file each); for such tables ``folder_tasks``
    instead hashes the folders over that many tasks, so the file writes run in
    parallel.  A folder with more than an even share of the rows, and more than
    ``split_rows``, is dealt over several tasks.  ``folder_rows`` may name a
    table with the same folders that is cheaper to count than ``df``.

    When such a table is replaced on a local filesystem, its tasks create the
    files with Arrow: Hadoop's local filesystem starts two processes for each
    new file, which takes far longer than writing a few rows.
    """
    parts = list(partition_by)
    if parts and folder_tasks:
        ways = _heavy_folders(df if folder_rows is None else folder_rows, parts, folder_tasks, split_rows)
        df = df.repartition(folder_tasks, *parts, F.pmod(F.xxhash64(*df.columns), ways))
        local = local_path(df.sparkSession, path)
        if local and mode == "overwrite" and not dynamic and compression == "gzip":
            write_folders(df, local, parts)
            return
    elif parts:
        df = df.hint("rebalance", *parts)
    writer = (
        df.write.mode(mode)
        .option("compression", compression)
        .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    )
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)


def _heavy_folders(rows: DataFrame, parts: list[str], tasks: int, split_rows: int) -> Column:
    """Over how many tasks to deal a row's folder: 1 but for those with more rows than one task should write.

    Such folders hold more than one ``tasks``-th of all rows, so fewer than ``tasks`` of them reach the driver.
    """
    counts = rows.groupBy(*parts).agg(F.count(F.lit(1)).alias("n"))
    share = F.greatest(counts.agg(F.sum("n")).scalar() / F.lit(tasks), F.lit(split_rows))
    heavy = counts.withColumn("ways", F.ceil(F.col("n") / share).cast("int")).where("ways > 1").collect()
    ways = F.lit(1)
    for folder in heavy:
        ways = F.when(reduce(and_, [F.col(p).eqNullSafe(F.lit(folder[p])) for p in parts]), folder.ways).otherwise(ways)
    return ways


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table root, recovering partition columns from folder names."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_star_table(spark: SparkSession, root: str, table: str, file_column: str | None = None) -> DataFrame:
    """Read a written star table with its declared stored schema (empty tables allowed).

    ``file_column`` names a further column with the URI of each row's file.
    """
    path, schema = join_path(root, table), stored_schema(table)
    if table in MANY_FOLDER_TABLES:
        return read_folders(spark, path, schema, STAR_TABLES[table][1], file_column)
    rows = read_table(spark, path, schema)
    return rows.select("*", F.col("_metadata.file_path").alias(file_column)) if file_column else rows


def read_slice(
    spark: SparkSession, root: str, table: str, year: int, month: int | None = None
) -> DataFrame:
    """Rows of one partitioned star table for one year, or one year and month.

    The filter is on the partition columns of the table root, so Spark prunes
    folders instead of scanning them; of a table with very many folders, only
    the year's are listed.  An absent slice gives an empty result.
    """
    if table in MANY_FOLDER_TABLES:
        path, schema = join_path(root, table), stored_schema(table)
        try:
            df = read_folders(spark, join_path(path, folder_name("year", str(year))), schema, STAR_TABLES[table][1])
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            df = spark.createDataFrame([], schema)
    else:
        df = read_star_table(spark, root, table)
    cond = F.col("year") == F.lit(year)
    if month is not None:
        cond = cond & (F.col("month") == F.lit(month))
    return df.where(cond)


# Star tables whose partitioning makes many small folders (songs: one per year and artist).
MANY_FOLDER_TABLES = {"songs"}


def write_star_table(df: DataFrame, root: str, table: str, **kwargs) -> str:
    """Write one star table under ``root`` with its partitioning; returns its path."""
    path = join_path(root, table)
    if table in MANY_FOLDER_TABLES and "folder_tasks" not in kwargs:
        kwargs["folder_tasks"] = 4 * df.sparkSession.sparkContext.defaultParallelism
    write_table(df, path, STAR_TABLES[table][1], **kwargs)
    return path


def partition_row_counts(spark: SparkSession, path: str, schema: T.StructType, parts: list[str]) -> DataFrame:
    """Rows stored per partition folder of a table, from the folder values read back."""
    return read_folders(spark, path, schema, parts).groupBy(*parts).agg(F.count(F.lit(1)).alias("rows"))


_ENTRY = "number long, version string"


def announce(spark: SparkSession, root: str, version: str) -> None:
    """Make the folder ``version`` under ``root`` the published one, in one step: the list of versions gets an entry."""
    number = 1 + max((r.number for r in _entries(spark, root)), default=0)
    entry = spark.createDataFrame([(number, version)], _ENTRY)
    entry.coalesce(1).write.mode("append").parquet(join_path(root, "published"))


def _entries(spark: SparkSession, root: str) -> list:
    """The last published version of a root, if any, as a list."""
    entries = join_path(root, "published")
    spark.createDataFrame([], _ENTRY).write.mode("append").parquet(entries)  # so that a new root can be read
    return spark.read.schema(_ENTRY).parquet(entries).orderBy(F.desc("number")).take(1)


def published_path(spark: SparkSession, root: str) -> str | None:
    """The folder of the version published last under ``root``, or None."""
    last = _entries(spark, root)
    return join_path(root, last[0].version) if last else None


def publish(df: DataFrame, root: str) -> DataFrame:
    """Replace the published version of the table at ``root`` by ``df`` in one step; returns it as stored.

    The rows are written to a folder of their own first.  Readers go by the list of published versions, which gets its new
    entry, one small file, only when all rows are in place, so a write that fails leaves the old version readable.
    """
    version = uuid.uuid4().hex
    write_table(df, join_path(root, version))
    announce(df.sparkSession, root, version)
    return read_published(df.sparkSession, root)


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """The version of a table that ``publish`` put in place last."""
    return spark.read.parquet(published_path(spark, root))
