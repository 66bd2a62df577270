"""Batch-owned outputs for ``foreachBatch`` sinks, and reading them back as one table."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch"


def few_parts(df: DataFrame) -> DataFrame:
    """``df`` in no more partitions than tasks run at a time.

    A shuffle within a stream always makes ``spark.sql.shuffle.partitions`` partitions, so that a micro-batch would be
    written and cached as hundreds of tiny parts, whose files take far longer to create than their rows to write.
    """
    return df.coalesce(df.sparkSession.sparkContext.defaultParallelism)


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows under ``root`` into partitions owned by ``batch_id``.

    Dynamic partition overwrite replaces only this batch's partitions, so
    running the same batch again (same input, after a restart) leaves the
    same files and nothing twice.
    """
    parts = list(partition_by) + [BATCH]
    (
        few_parts(df.withColumn(BATCH, F.lit(int(batch_id)).cast("long")))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "gzip")
        .partitionBy(*parts)
        .parquet(root)
    )


def ensure_table(spark: SparkSession, root: str, schema: T.StructType, partition_by: list[str] | tuple[str, ...] = ()) -> None:
    """Create an empty batch-owned table at ``root`` so that it can be read before any batch ran."""
    empty = spark.createDataFrame([], schema)
    (
        empty.withColumn(BATCH, F.lit(None).cast("long"))
        .write.mode("append")
        .partitionBy(*(list(partition_by) + [BATCH]))
        .parquet(root)
    )


def read_batches(spark: SparkSession, root: str, schema: T.StructType, partition_by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """All rows written by all batches, with their ``batch`` id."""
    by_name = {f.name: f for f in schema.fields}
    data = [f for f in schema.fields if f.name not in partition_by]
    full = T.StructType(data + [by_name[p] for p in partition_by] + [T.StructField(BATCH, T.LongType())])
    return spark.read.schema(full).parquet(root)


def not_stored(rows: DataFrame, stored: DataFrame, keys: list[str], batch_id: int) -> DataFrame:
    """The rows whose ``keys`` no other batch has stored; nulls equal each other.

    The batch's own earlier output is ignored, so a batch that runs again keeps its rows.
    """
    others = stored.where(~F.col(BATCH).eqNullSafe(F.lit(int(batch_id)))).select(*[F.col(k).alias(f"__{k}") for k in keys])
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
    return rows.join(others, same, "left_anti")


def only_values(stored: DataFrame, rows: DataFrame, columns: list[str], most: int = 1000) -> DataFrame:
    """The stored rows whose ``columns`` hold values that also occur in ``rows``, by a filter that the scan applies.

    A micro-batch holds few months and files, so the scan skips the folders and row groups of all others.  With more than
    ``most`` different values the stored rows are returned whole, for the join that follows to sort out.
    """
    values = rows.select(*columns).distinct().limit(most + 1).collect()
    if len(values) > most:
        return stored
    wanted = F.lit(True)
    for i, column in enumerate(columns):
        own = {v[i] for v in values}
        found = F.col(column).isin(sorted(own - {None}))
        wanted = wanted & (found | F.col(column).isNull() if None in own else found)
    return stored.where(wanted)


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row written by the latest batch (an upsert log read as a keyed table)."""
    values = [c for c in rows.columns if c not in keys and c != BATCH]
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("__v"))
    return best.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values])
