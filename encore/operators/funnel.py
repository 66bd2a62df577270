"""How far free listeners get from an advert to a paid subscription."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.time import MS_PER_DAY, MS_PER_HOUR, epoch_millis_to_timestamp
from encore.operators.activity import has_listener
from encore.operators.sequence import with_latest

STEPS = ["advert_at", "upgrade_page_at", "submitted_at", "paid_at"]


def upgrade_funnel(log: DataFrame, days: int = 21) -> DataFrame:
    """For each listener who heard an advert while free, the attempt that got furthest, the first of several.

    An attempt starts at an advert and goes to the first upgrade page after it, the first order after that and the first
    paid row after that, all within ``days`` days of the advert.  Repeated rows change nothing.

    Every step's successor is looked up from the last step backwards, over time counted backwards, so that the work is
    spread over a listener's hours and doesn't grow with the number of attempts.
    """
    rows = log.where(has_listener() & F.col("ts").isNotNull())

    def moments(condition: Column, shift: int) -> DataFrame:
        """Times of the rows that meet a condition, counted backwards; ``shift`` leaves out rows of the same time."""
        return rows.where(condition).select(F.col("userId").alias("user_id"), "ts").distinct().withColumn("back", -F.col("ts") - shift)

    page = F.col("page")
    conditions = [(page == "Roll Advert") & (F.col("level") == "free"), page == "Upgrade", page == "Submit Upgrade", F.col("level") == "paid"]
    later = moments(conditions[-1], 0).select("user_id", "back", F.col("ts").alias(STEPS[-1]))
    for at in range(len(STEPS) - 2, -1, -1):
        own = moments(conditions[at], 1).withColumnRenamed("ts", STEPS[at])
        found = with_latest(own, later, "user_id", "back", STEPS[at + 1 :], lambda t: F.floor(t / MS_PER_HOUR))
        later = found.withColumn("back", F.col("back") + 1)

    start = F.col(STEPS[0])
    reached, steps = [start], F.lit(1)
    for name in STEPS[1:]:  # times only rise, so a step out of time leaves none behind it
        in_time = F.when(F.col(name) <= start + days * MS_PER_DAY, F.col(name))
        reached.append(in_time)
        steps = steps + F.when(in_time.isNotNull(), 1).otherwise(0)
    attempt = F.struct(steps.alias("steps"), (-start).alias("order"), *[c.alias(n) for c, n in zip(reached, STEPS)])
    best = later.groupBy("user_id").agg(F.max(attempt).alias("best"))
    return best.select("user_id", "best.steps", *[epoch_millis_to_timestamp(f"best.{n}").alias(n) for n in STEPS])
