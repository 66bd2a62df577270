"""The bucketed ordered scans equal a plain per-key window, including with one dominant key."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from encore.operators import sequence


def _sorted(rows):
    return sorted((tuple((v is None, v if v is not None else 0) for v in r) for r in rows))


def _rows(seed: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(600):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 6)}"
        ts = rnd.randint(0, 20 * 86_400_000)
        rows.append((key, ts, i, rnd.choice(["a", "b", None])))
    rows.append((None, 5, 10_000, "a"))
    rows.append((None, 6, 10_001, "b"))
    return rows


def test_previous_row_matches_lag(spark):
    df = spark.createDataFrame(_rows(1), "k string, ts long, seq long, v string")
    day = F.floor(F.col("ts") / 86_400_000)
    got = sequence.with_previous(df, ["k"], ["ts", "seq"], ["v", "ts"], day)
    w = Window.partitionBy("k").orderBy("ts", "seq")
    want = df.select("*", F.lag("v").over(w).alias("prev_v"), F.lag("ts").over(w).alias("prev_ts"))
    cols = ["k", "ts", "seq", "v", "prev_v", "prev_ts"]
    assert _sorted(got.select(*cols).collect()) == _sorted(want.select(*cols).collect())


def test_running_count_matches_running_sum(spark):
    df = spark.createDataFrame(_rows(2), "k string, ts long, seq long, v string")
    day = F.floor(F.col("ts") / 86_400_000)
    flag = F.coalesce(F.col("v") == "a", F.lit(False))
    got = sequence.with_running_count(df, ["k"], ["ts", "seq"], flag, day, "n")
    w = Window.partitionBy("k").orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("n", F.sum(flag.cast("long")).over(w))
    cols = ["k", "ts", "seq", "n"]
    assert _sorted(got.select(*cols).collect()) == _sorted(want.select(*cols).collect())
