"""Distinct listeners of any range of days, from small summaries that each delivered log file adds once.

A summary holds a day's plays and a sketch of its listeners.  Sketches can be merged and merging one twice changes nothing,
so the listeners of a range come from two overlapping runs of days whose lengths are powers of two, whatever its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.time import utc_date
from encore.operators.activity import listener_plays
from encore.sources.storage import read_table, write_table

SUMMARY = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("plays", T.LongType()),
        T.StructField("listeners", T.BinaryType()),
        T.StructField("log_file", T.StringType()),
    ]
)
PRECISION = 14  # 2**14 registers: about 0.8 % standard error, 16 KB a sketch


def add_summaries(log: DataFrame, root: str) -> None:
    """Add the summaries of the log files in ``log`` to those under ``root``; a file that is there already is replaced.

    Each file writes one row for each day it has plays of, late ones included, into its own folder; other files aren't read.
    """
    plays = listener_plays(log).groupBy(utc_date("ts").alias("event_date"), "log_file").agg(
        F.count(F.lit(1)).alias("plays"), F.hll_sketch_agg("userId", F.lit(PRECISION)).alias("listeners")
    )
    write_table(plays.select(*SUMMARY.fieldNames()), root, ["log_file"], dynamic=True)


def _day_summaries(spark: SparkSession, root: str) -> DataFrame:
    rows = read_table(spark, root, SUMMARY)
    return rows.groupBy("event_date").agg(F.sum("plays").alias("plays"), F.hll_union_agg("listeners").alias("listeners"))


def listeners_in_periods(spark: SparkSession, root: str, periods: DataFrame | None = None) -> DataFrame:
    """(from_date, to_date, plays, listeners) of each distinct period, from the summaries under ``root`` alone.

    ``periods`` has from_date and to_date, both included; by default it is every pair of days with plays.  ``plays`` is
    exact, ``listeners`` an estimate.  Days without plays count as none.
    """
    days = _day_summaries(spark, root)
    first, last = days.agg(F.min("event_date"), F.max("event_date")).first()
    if periods is None:
        own = days.select(F.col("event_date").alias("from_date"))
        reach = own.select("from_date", F.explode(F.sequence("from_date", F.lit(last))).alias("to_date"))
        periods = reach.join(days.select(F.col("event_date").alias("to_date")), "to_date")
    periods = periods.select("from_date", "to_date").distinct()
    if first is None:
        return periods.select("*", F.lit(0).cast("long").alias("plays"), F.lit(0).cast("long").alias("listeners"))

    runs = level = days.select(F.lit(0).alias("level"), F.col("event_date").alias("start"), "listeners")
    for i in range((last - first).days.bit_length()):
        both = level.select("listeners", F.explode(F.array("start", F.date_sub("start", 1 << i))).alias("start"))
        level = both.where(F.col("start") >= F.lit(first)).groupBy("start").agg(F.hll_union_agg("listeners").alias("listeners"))
        level = level.select(F.lit(i + 1).alias("level"), "start", "listeners")
        runs = runs.unionByName(level)

    inside = periods.select("*", F.greatest("from_date", F.lit(first)).alias("a"), F.least("to_date", F.lit(last)).alias("b"))
    inside = inside.where("a <= b").withColumn("level", F.floor(F.log2(F.datediff("b", "a") + 1.5)).cast("int"))
    ends = F.array_distinct(F.array(F.col("a"), F.date_sub("b", (F.pow(F.lit(2), "level") - 1).cast("int"))))
    merged = inside.select("from_date", "to_date", "level", F.explode(ends).alias("start")).join(runs, ["level", "start"])
    merged = merged.groupBy("from_date", "to_date").agg(F.hll_sketch_estimate(F.hll_union_agg("listeners")).alias("listeners"))

    # Plays up to each calendar day; a period's are a difference of two.  One row a day, whatever the size of the log.
    calendar = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    so_far = calendar.join(days.select(F.col("event_date").alias("day"), "plays"), "day", "left").select(
        "day", F.coalesce("plays", F.lit(0)).alias("own"), F.coalesce(F.sum("plays").over(Window.orderBy("day")), F.lit(0)).alias("total")
    )
    counted = inside.join(so_far.select(F.col("day").alias("a"), (F.col("total") - F.col("own")).alias("before")), "a").join(
        so_far.select(F.col("day").alias("b"), "total"), "b"
    )
    counted = counted.select("from_date", "to_date", (F.col("total") - F.col("before")).alias("plays"))
    found = periods.join(counted, ["from_date", "to_date"], "left").join(merged, ["from_date", "to_date"], "left")
    return found.select("from_date", "to_date", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("plays", "listeners")])
