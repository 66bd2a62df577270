"""Epoch-millisecond conversion and UTC calendar fields.

The log stores times as epoch milliseconds.  Calendar fields are computed from
the UTC day number and the millisecond of the day, so they do not depend on the
machine's or the session's time zone, and they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
START_OF_2024_MS = 1_704_067_200_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp instant, keeping the millisecond part; null stays null."""
    return F.timestamp_millis(_col(ms))


def utc_day_number(ms: Column | str) -> Column:
    """Days since 1970-01-01 of the UTC date of an epoch-millisecond value."""
    return F.floor(_col(ms) / F.lit(MS_PER_DAY)).cast("int")


def utc_date(ms: Column | str) -> Column:
    """The UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(utc_day_number(ms))


def utc_hour(ms: Column | str) -> Column:
    """Hour of the UTC day, 0-23."""
    ms = _col(ms)
    return F.pmod(F.floor(ms / F.lit(MS_PER_HOUR)), F.lit(24)).cast("int")


def utc_calendar(ms: Column | str) -> dict[str, Column]:
    """The six calendar fields of the time dimension, in UTC.

    week is the ISO 8601 week number while year is the calendar year, so the
    last days of December can be week 1 of their own year; weekday counts from
    1 = Sunday to 7 = Saturday.
    """
    d = utc_date(ms)
    return {
        "hour": utc_hour(ms),
        "day": F.dayofmonth(d),
        "week": F.weekofyear(d),
        "month": F.month(d),
        "year": F.year(d),
        "weekday": F.dayofweek(d),
    }


def month_start(d: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(d, "month")


def date_from_log_file(log_file: Column | str) -> Column:
    """The date in a daily log file name: ``.../YYYY-MM-DD-events[-NN].json``."""
    text = F.regexp_extract(_col(log_file), r"(\d{4}-\d{2}-\d{2})-events[^/]*\.json$", 1)
    return F.try_to_date(F.nullif(text, F.lit("")), "yyyy-MM-dd")
