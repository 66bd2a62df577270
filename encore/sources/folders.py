"""Partitioned Parquet tables of very many small folders, on a filesystem that driver and executors mount."""

from __future__ import annotations

import os
import re
import shutil
import uuid
from collections.abc import Iterator
from itertools import batched, groupby
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
_FILE = "__file"
_ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def local_path(spark: SparkSession, path: str) -> str | None:
    """The path of a table in the local file tree, or None if it lies in another filesystem."""
    if "://" not in path and not path.startswith("file:"):
        default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///")
        return path if path.startswith("/") and default.startswith("file:") else None
    uri = urlsplit(path)
    return path[len("file:") :].removeprefix("//") if uri.scheme == "file" and not uri.netloc else None


def folder_name(column: str, value: str | None) -> str:
    """``column=value`` as Spark names partition folders: null and empty text share one, special characters are escaped."""
    return f"{column}={_ESCAPED.sub(lambda c: f'%{ord(c[0]):02X}', value) if value else NO_VALUE}"


def write_folders(df: DataFrame, path: str, parts: list[str]) -> None:
    """Replace the table at ``path`` by ``df``, whose partitions say which task writes what, as gzip-compressed Parquet.

    The tasks write to a new folder beside the table.  Only when all have finished is the old table emptied and each of the
    new first-level folders moved into it.  A task that runs again writes the same files again.
    """
    home, name = os.path.split(path.rstrip("/"))
    staged = os.path.join(home, f"_{name}-{uuid.uuid4().hex}")
    os.makedirs(staged)
    keys = [f"__{i}" for i in range(len(parts))]
    data = [c for c in df.columns if c not in parts]
    rows = df.select(*data, *[F.col(p).cast("string").alias(k) for p, k in zip(parts, keys)]).sortWithinPartitions(*keys)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = f"part-{TaskContext.get().partitionId():05d}.gz.parquet"
        attempt = f".{uuid.uuid4().hex}"
        folder, writer = None, None

        def close() -> None:
            if writer:
                writer.close()
                os.replace(os.path.join(folder, attempt), os.path.join(folder, file))

        for batch in batches:
            values = zip(*[batch.column(k).to_pylist() for k in keys])
            content, start = batch.select(data), 0
            for value, same in groupby(os.path.join(staged, *map(folder_name, parts, v)) for v in values):
                n = sum(1 for _ in same)
                if value != folder:
                    close()
                    folder = value
                    os.makedirs(folder, exist_ok=True)
                    writer = pq.ParquetWriter(os.path.join(folder, attempt), content.schema, compression="gzip", store_schema=False)
                writer.write_batch(content.slice(start, n))
                start += n
        close()
        yield from ()

    try:
        rows.mapInArrow(write, "done boolean").count()
        df.sparkSession.createDataFrame([], df.schema).write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).partitionBy(*parts).parquet(f"file://{path}")
        for folder in os.listdir(staged):
            os.rename(os.path.join(staged, folder), os.path.join(path, folder))
    finally:
        shutil.rmtree(staged)


def read_folders(spark: SparkSession, path: str, schema: T.StructType, parts: list[str], file_column: str | None = None) -> DataFrame:
    """The table at ``path``, its partition columns taken from each file's folder names; ``file_column`` adds each row's file.

    Spark's own discovery of partitions takes time that grows with the square of the number of folders, and opening a file
    takes its reader several times as long as Arrow takes to read one of few rows.  Tables on a mounted filesystem are
    therefore listed and read by Arrow inside the tasks.
    """
    data = T.StructType([f for f in schema.fields if f.name not in parts])
    local = local_path(spark, path)
    if local and os.path.isdir(local):
        files = _read_files(_list_files(spark, local.rstrip("/"), len(parts)), data)
    else:
        found = spark.read.schema(data).option("recursiveFileLookup", "true").parquet(path)
        files = found.select("*", F.col("_metadata.file_path").alias(_FILE))
    values = [folder_value(p).cast(schema[p].dataType).alias(p) for p in parts]
    return files.select(*data.names, *values, *([F.col(_FILE).alias(file_column)] if file_column else []))


def _list_files(spark: SparkSession, path: str, levels: int) -> DataFrame:
    """The data files up to ``levels`` folders below ``path``, dealt evenly over the tasks that are to read them."""

    def inside(path: str) -> list[str]:
        return [e.path for e in os.scandir(path) if e.name[0] not in "._"] if os.path.isdir(path) else [path]

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (p for batch in batches for folder in batch.column(0).to_pylist() for p in inside(folder))
        for some in batched(found, 10_000):
            yield pa.RecordBatch.from_pydict({_FILE: pa.array(some, pa.string())})

    paths = spark.createDataFrame([(path,)], f"{_FILE} string").coalesce(1)
    for _ in range(levels + 1):
        paths = paths.mapInArrow(step, paths.schema).repartition(4 * spark.sparkContext.defaultParallelism, _FILE)
    return paths


def _read_files(paths: DataFrame, schema: T.StructType) -> DataFrame:
    """The rows of the files in ``paths``, each with its file's URI."""
    wanted = to_arrow_schema(schema)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = ds.dataset(batch.column(0).to_pylist(), schema=wanted, format="parquet")
            found = files.to_batches(
                columns=[*wanted.names, "__filename"], batch_size=10_000, use_threads=False,
                fragment_scan_options=ds.ParquetFragmentScanOptions(pre_buffer=False),
            )
            for some in batched(found, 1000):
                table = pa.Table.from_batches(some).combine_chunks()
                names = table.column("__filename").combine_chunks().dictionary_encode()
                uris = pa.array([f"file://{quote(n, safe='/=')}" for n in names.dictionary.to_pylist()], pa.string())
                yield from table.drop_columns("__filename").append_column(_FILE, uris.take(names.indices)).to_batches()

    return paths.mapInArrow(rows, T.StructType([*schema.fields, T.StructField(_FILE, T.StringType())]))


def folder_value(column: str) -> Column:
    """The text after ``column=`` in the path of a row's file, null for the folder of rows without a value."""
    name = F.regexp_extract(F.col(_FILE), f".*/{column}=([^/]*)/", 1)
    for _ in range(2):  # the path is a URI of folder names that are escaped themselves
        name = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.nullif(name, F.lit(NO_VALUE))
