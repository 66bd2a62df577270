"""Ordered per-key scans that stay parallel when one key holds a large share of the rows.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one
task, so a listener with a third of the log becomes a third of the job in one
task.  ``scan_sequence`` splits each key's sequence into buckets (time buckets
such as UTC hours) and runs the window per ``(key, bucket)``; what a bucket
needs from the buckets before it - the previous bucket's last row, and how
many runs started before it - comes from a per-bucket summary that is small
(one row per key and bucket) and is scanned per key.  The results equal those
of a single ordered scan per key.

The rows are shuffled once, on ``(key, bucket)``.  The summary is cut from the
windowed rows themselves (the first row of each bucket carries the bucket's
figures and its whole first row), so both branches read the same shuffle, and
it is joined back on the same columns, so the large side keeps its
partitioning through the join.  Keys may be null; a null key is its own group.

The bucket must be non-decreasing along the order: ordering rows by ``order``
inside a key must never put a later bucket before an earlier one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

Accessor = Callable[[str], Column]
StartRule = Callable[[Accessor, Accessor], Column]

_BUCKET = "__seq_bucket"
_RN = "__seq_rn"
_LAST = "__seq_last"
_FIRST = "__seq_first"
_CARRY = "__seq_carry"
_FLAG = "__seq_flag"
_RUN = "__seq_run"
_TOTAL = "__seq_total"
_FIRST_FLAG = "__seq_first_flag"
_OFFSET = "__seq_offset"


def _filler(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    return F.lit(0).cast(dtype)


def _with_group_columns(df: DataFrame, key: list[str], bucket: Column) -> tuple[DataFrame, list[str], list[str]]:
    """Add non-null stand-ins for the key columns and the bucket.

    Each key becomes (value or a filler, is-null flag), so that a null key is a
    group of its own and a plain equi-join on these columns matches null-safely
    while keeping the hash partitioning the window already produced.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cols: dict[str, Column] = {}
    key_cols: list[str] = []
    for i, k in enumerate(key):
        cols[f"__seq_k{i}"] = F.coalesce(F.col(k), _filler(types[k]))
        cols[f"__seq_n{i}"] = F.col(k).isNull()
        key_cols += [f"__seq_k{i}", f"__seq_n{i}"]
    cols[_BUCKET] = bucket
    return df.withColumns(cols), key_cols, key_cols + [_BUCKET]


def _flag(rule: StartRule, cur: Accessor, prev: Accessor) -> Column:
    return F.coalesce(rule(cur, prev).cast("long"), F.lit(0).cast("long"))


def scan_sequence(
    df: DataFrame,
    key: list[str],
    order: list[str],
    carry: list[str],
    bucket: Column,
    starts: StartRule | None = None,
    run_name: str | None = None,
    prefix: str = "prev_",
) -> DataFrame:
    """One ordered pass over each key's rows.

    Adds ``<prefix><c>`` for each ``c`` in ``carry``: the value on the previous
    row of the key (null on its first row), as ``lag`` over
    ``partitionBy(key).orderBy(order)`` would.  With ``starts`` and
    ``run_name``, also numbers runs: ``starts(cur, prev)`` says whether a row
    starts a new run, given accessors for its own columns and for the previous
    row's ``carry`` columns (null before the first row), and ``run_name`` counts
    the run starts from the key's first row up to this one.
    """
    data, key_cols, parts = _with_group_columns(df, key, bucket)
    w = Window.partitionBy(*parts).orderBy(*order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    data = data.select(
        "*",
        *[F.lag(c).over(w).alias(f"{prefix}{c}") for c in carry],
        F.row_number().over(w).alias(_RN),
        F.last(F.struct(*carry)).over(whole).alias(_LAST),
    )
    summary_cols = [*parts, F.struct(*[F.col(c) for c in df.columns]).alias(_FIRST), _LAST]
    if starts is not None:
        in_bucket = F.when(F.col(_RN) > 1, _flag(starts, F.col, lambda c: F.col(f"{prefix}{c}"))).otherwise(F.lit(0))
        data = data.withColumn(_FLAG, in_bucket.cast("long"))
        data = data.withColumns({_RUN: F.sum(_FLAG).over(running), _TOTAL: F.sum(_FLAG).over(whole)})
        summary_cols.append(_TOTAL)

    per_key = Window.partitionBy(*key_cols).orderBy(_BUCKET)
    summary = data.where(F.col(_RN) == 1).select(*summary_cols)
    summary = summary.withColumn(_CARRY, F.lag(_LAST).over(per_key))
    keep = [*parts, _CARRY]
    if starts is not None:
        first_flag = _flag(starts, lambda c: F.col(f"{_FIRST}.{c}"), lambda c: F.col(f"{_CARRY}.{c}"))
        summary = summary.withColumn(_FIRST_FLAG, first_flag)
        before = per_key.rowsBetween(Window.unboundedPreceding, -1)
        summary = summary.withColumn(
            _OFFSET, F.coalesce(F.sum(F.col(_FIRST_FLAG) + F.col(_TOTAL)).over(before), F.lit(0).cast("long"))
        )
        keep += [_FIRST_FLAG, _OFFSET]

    out = data.drop(_LAST, _TOTAL).join(summary.select(*keep), parts, "left")
    first = F.col(_RN) == 1
    out = out.withColumns(
        {f"{prefix}{c}": F.when(first, F.col(f"{_CARRY}.{c}")).otherwise(F.col(f"{prefix}{c}")) for c in carry}
    )
    if starts is not None and run_name is not None:
        out = out.withColumn(run_name, F.col(_OFFSET) + F.col(_FIRST_FLAG) + F.col(_RUN))
    helpers = [_RN, _CARRY, _FLAG, _RUN, _FIRST_FLAG, _OFFSET, *parts]
    return out.drop(*[c for c in helpers if c in out.columns])


def with_previous(
    df: DataFrame, key: list[str], order: list[str], carry: list[str], bucket: Column, prefix: str = "prev_"
) -> DataFrame:
    """Add ``<prefix><c>`` for each ``c`` in ``carry``: its value on the previous row of the key."""
    return scan_sequence(df, key, order, carry, bucket, prefix=prefix)


def with_running_count(
    df: DataFrame, key: list[str], order: list[str], flag: Column, bucket: Column, name: str
) -> DataFrame:
    """Add ``name``: the number of rows with ``flag`` true from the key's first row to this one."""
    flagged = df.withColumn("__seq_row_flag", flag)
    out = scan_sequence(
        flagged, key, order, [], bucket, starts=lambda cur, prev: cur("__seq_row_flag"), run_name=name
    )
    return out.drop("__seq_row_flag")


def with_latest(
    rows: DataFrame, events: DataFrame, key: str, time: str, carry: list[str], bucket: Callable[[Column], Column]
) -> DataFrame:
    """Add to each row the ``carry`` columns of the latest event of its ``key`` at or before its ``time``, or nulls.

    ``events`` has the columns ``key``, ``time`` and ``carry``, with at most one event per key and time; no two of these
    names may be columns of ``rows`` but ``key`` and ``time``.  Rows and events are ordered together within each key and
    bucket; an event from an earlier bucket comes from the summary of one row per key and bucket.  Rows without key or time
    get nulls.
    """
    event, row = F.struct(time, *carry), F.struct(*rows.columns)
    known = F.col(key).isNotNull() & F.col(time).isNotNull()
    no_event, no_row = (F.lit(None).cast(df.select(value).schema[0].dataType) for df, value in ((events, event), (rows, row)))
    both = rows.select(key, time, row.alias("__row"), no_event.alias("__event")).unionByName(
        events.where(known).select(key, time, no_row.alias("__row"), event.alias("__event"))
    )
    # Rows that no event can meet are dealt out by hash.
    both = both.withColumn("__bucket", F.when(known, bucket(F.col(time))).otherwise(F.pmod(F.xxhash64("__row"), F.lit(1000))))
    parts = [key, "__bucket"]
    so_far = Window.partitionBy(*parts).orderBy(time, F.col("__event").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    near = both.withColumn("__near", F.last("__event", ignorenulls=True).over(so_far)).where("__row IS NOT NULL")
    before = Window.partitionBy(key).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    summary = both.where(known).groupBy(*parts).agg(F.max("__event").alias("__latest"))
    summary = summary.select(*parts, F.last("__latest", ignorenulls=True).over(before).alias("__carried"))
    found = near.join(summary, parts, "left").withColumn("__found", F.when(known, F.coalesce("__near", "__carried")))
    return found.select("__row.*", *[F.col(f"__found.{c}").alias(c) for c in carry])
