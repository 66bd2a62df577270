"""Running per-row Python work on Arrow batches, and cutting lineage with stored tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from encore.sources.storage import fresh_dir

ROWS_PER_STEP = 512
BYTES_PER_STEP = 4 << 20
ROWS_PER_BATCH = 2000
BYTES_PER_BATCH = 8 << 20


def small_batches(spark: SparkSession) -> None:
    """Have the session send Python workers at most 8 MB or 2000 rows at a time, but for rows that are larger.

    Spark's own limit is a number of rows; with whole texts in them, batches of that size take much of a worker's memory,
    in Spark and in Python.  A session that sends less already stays as it is.
    """
    for name, most in (("maxRecordsPerBatch", ROWS_PER_BATCH), ("maxBytesPerBatch", BYTES_PER_BATCH)):
        now = spark.conf.get(f"spark.sql.execution.arrow.{name}", None)
        if not (now and now.isdigit() and 0 < int(now) <= most):
            spark.conf.set(f"spark.sql.execution.arrow.{name}", most)


def steps(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in runs of at most 512 rows and about 4 MB; a row larger than that comes alone."""
    rows = max(1, min(ROWS_PER_STEP, BYTES_PER_STEP * batch.num_rows // max(batch.nbytes, 1)))
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def map_columns(df: DataFrame, work: Callable[..., dict[str, list]], schema: str) -> DataFrame:
    """Apply ``work(*columns)`` to the rows of ``df``, a few megabytes at a time.

    ``work`` gets one Python list per input column and returns the output columns by name.  Working on short runs
    of rows bounds the Python objects alive at once, whatever size of batch Spark sends.
    """
    small_batches(df.sparkSession)
    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in steps(batch):
                yield pa.RecordBatch.from_pydict(work(*(c.to_pylist() for c in rows.columns)), schema=arrow)

    return df.mapInArrow(run, schema)


def text_bytes(column: str):
    """A text column as UTF-8 bytes; a null text is empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def stored(df: DataFrame, name: str, **options) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back, so that nothing before it runs again.

    ``options`` are those of the Parquet writer.  Zstandard takes about a quarter less room for texts than Spark's default.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.options(**{"compression": "zstd"} | options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
