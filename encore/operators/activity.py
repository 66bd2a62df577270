"""Reports over the activity log: daily and monthly listeners, sessions, levels and log quality.

Distinct counts run as Spark's two-level distinct aggregation (group by the
key and the counted value, then by the key), so a listener or a day with a
large share of the rows is pre-aggregated before it is shuffled.  Per-listener
sequences use ``encore.operators.sequence`` so that one heavy listener does not
land in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.agents import browser_family, os_family
from encore.functions.time import (
    date_from_log_file,
    epoch_millis_to_timestamp,
    month_start,
    utc_calendar,
    utc_date,
    utc_day_number,
)
from encore.operators import sequence
from encore.operators.star import filter_plays, is_play, time_columns

SESSION_GAP_MS = 30 * 60 * 1000

# Per-listener sequences are scanned in UTC-hour buckets: a listener's rows
# spread over as many tasks as the hours they were active in.
SEQUENCE_BUCKET_MS = 3_600_000


def time_bucket(ts: str = "ts") -> Column:
    """The bucket of an epoch-millisecond time used to split per-listener sequences."""
    return F.floor(F.col(ts) / F.lit(SEQUENCE_BUCKET_MS))


def non_empty(c: str) -> Column:
    """The column's value, or null when it is empty text (a logged-out or guest row)."""
    return F.nullif(F.col(c), F.lit(""))


def has_listener(c: str = "userId") -> Column:
    """True for rows with a non-null, non-empty listener id."""
    return F.col(c).isNotNull() & (F.col(c) != F.lit(""))


def listener_plays(log: DataFrame) -> DataFrame:
    """Plays with a known time and a non-empty listener id."""
    return filter_plays(log).where(F.col("ts").isNotNull() & has_listener())


def dealt_by_row(log: DataFrame) -> DataFrame:
    """The log's rows dealt over the tasks by their content, so that equal rows meet before they are grouped.

    Few whole rows repeat, so grouping them where they are read would hold nearly all rows of a file's part in memory and
    shuffle as many.  Floating-point columns take no part: grouping treats some of their different values as equal.
    """
    return log.repartition(*[name for name, kind in log.dtypes if kind not in ("double", "float")])


def plays_by_weekday_hour(time_dim: DataFrame) -> DataFrame:
    """Plays per (weekday, hour) cell of the time dimension, rows without a time left out."""
    return (
        time_dim.where(F.col("start_time").isNotNull())
        .groupBy("weekday", "hour")
        .agg(F.count(F.lit(1)).alias("plays"))
    )


def daily_active_listeners(log: DataFrame) -> DataFrame:
    """Per UTC day: distinct listeners, distinct listeners with a paid play, and play rows."""
    plays = listener_plays(log)
    return plays.groupBy(utc_date("ts").alias("event_date")).agg(
        F.countDistinct("userId").alias("listeners"),
        F.countDistinct(F.when(F.col("level") == "paid", F.col("userId"))).alias("paid_listeners"),
        F.count(F.lit(1)).alias("plays"),
    )


def approx_daily_listeners(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Daily plays and a HyperLogLog++ estimate of distinct listeners, capped at the play count."""
    plays = listener_plays(log)
    agg = plays.groupBy(utc_date("ts").alias("event_date")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.approx_count_distinct("userId", rsd).alias("est"),
    )
    return agg.select("event_date", "plays", F.least("est", "plays").alias("listeners"))


def monthly_active_listeners_by_level(log: DataFrame) -> DataFrame:
    """Distinct listeners per UTC (year, month) and the level they played at."""
    plays = listener_plays(log)
    cal = utc_calendar("ts")
    return plays.groupBy(cal["year"].alias("year"), cal["month"].alias("month"), "level").agg(
        F.countDistinct("userId").alias("listeners")
    )


def listening_seconds_per_user(log: DataFrame) -> DataFrame:
    """Per listener and level over distinct play rows: summed length (0 if none), plays, distinct songs."""
    plays = dealt_by_row(filter_plays(log).where(has_listener())).distinct()
    return plays.groupBy(F.col("userId").alias("user_id"), "level").agg(
        F.coalesce(F.sum("length"), F.lit(0.0)).alias("seconds"),
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct("song").alias("songs"),
    )


def anonymous_traffic_daily(log: DataFrame) -> DataFrame:
    """Per UTC day and auth state of logged-out and guest rows: events, distinct sessions and pages."""
    rows = log.where(F.col("ts").isNotNull() & F.col("auth").isin("Logged Out", "Guest"))
    return rows.groupBy(utc_date("ts").alias("event_date"), "auth").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("sessionId").alias("sessions"),
        F.countDistinct("page").alias("pages"),
    )


def user_agent_families(log: DataFrame) -> DataFrame:
    """Plays and distinct listeners per (browser family, operating system)."""
    plays = filter_plays(log)
    return plays.groupBy(browser_family("userAgent").alias("browser"), os_family("userAgent").alias("os")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct(non_empty("userId")).alias("listeners"),
    )


def page_counts_daily(log: DataFrame) -> DataFrame:
    """Events and distinct listeners per UTC day and exact page text."""
    return log.groupBy(utc_date("ts").alias("event_date"), "page").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct(non_empty("userId")).alias("listeners"),
    )


def plays_by_location(log: DataFrame) -> DataFrame:
    """Plays, paid plays, distinct listeners and paid share per listener location."""
    plays = filter_plays(log)
    agg = plays.groupBy("location").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("level") == "paid").alias("paid_plays"),
        F.countDistinct(non_empty("userId")).alias("listeners"),
    )
    return agg.withColumn("paid_share", F.col("paid_plays") / F.col("plays"))


def registration_cohort_activity(log: DataFrame) -> DataFrame:
    """Active listeners per registration-month cohort and activity month.

    Plays are first reduced to one row per listener and activity month, so the
    per-listener cohort (the month of the smallest registration) is a window
    over a few rows per listener rather than over all of their plays.
    """
    plays = listener_plays(log).where(F.col("registration").isNotNull())
    per_month = plays.groupBy("userId", month_start(utc_date("ts")).alias("activity_month")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.min("registration").alias("first_registration"),
    )
    w = Window.partitionBy("userId")
    cohort = per_month.withColumn(
        "cohort_month",
        month_start(utc_date(F.min("first_registration").over(w).cast("long"))),
    )
    return cohort.groupBy("cohort_month", "activity_month").agg(
        F.count(F.lit(1)).alias("listeners"),
        F.sum("plays").alias("plays"),
    )


def time_distinct(log: DataFrame) -> DataFrame:
    """One time row per distinct play timestamp with its calendar fields and play count."""
    plays = filter_plays(log).where(F.col("ts").isNotNull())
    per_ts = plays.groupBy("ts").agg(F.count(F.lit(1)).alias("plays"))
    return per_ts.select(*time_columns("ts"), "plays")


def exact_duplicate_events(log: DataFrame) -> DataFrame:
    """Log rows occurring more than once (all columns compared), with their number of copies."""
    copies = dealt_by_row(log).groupBy(*log.columns).agg(F.count(F.lit(1)).alias("copies"))
    return copies.where(F.col("copies") > 1).select(
        "log_file", "sessionId", "itemInSession", "ts", "userId", "page", "copies"
    )


def late_log_rows(log: DataFrame) -> DataFrame:
    """Rows whose UTC day is before the day in their file name, with the days of delay."""
    file_date = date_from_log_file("log_file")
    rows = log.where(F.col("ts").isNotNull()).withColumn("__file_date", file_date)
    late = rows.where(utc_date("ts") < F.col("__file_date"))
    return late.select(
        "log_file", "ts", "userId", "sessionId", "page",
        F.datediff(F.col("__file_date"), utc_date("ts")).alias("days_late"),
    )


def page_variant(page: Column) -> Column:
    """A page that is not exactly the play page but equals it after trimming and ignoring case."""
    trimmed = F.regexp_replace(page, r"^\s+|\s+$", "")
    return (page != F.lit("NextSong")) & (F.lower(trimmed) == F.lit("nextsong"))


def log_quality_report(log: DataFrame) -> DataFrame:
    """Per daily file: rows, repeats, missing times, anonymous, late rows and misspelled play pages.

    Rows are first grouped over all columns (one shuffle on the whole row, so
    no single key can be hot), then the per-file counts are weighted sums over
    those groups.
    """
    copies = dealt_by_row(log).groupBy(*log.columns).agg(F.count(F.lit(1)).alias("__n"))
    n = F.col("__n")
    file_date = date_from_log_file("log_file")

    def weighted(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, n).otherwise(F.lit(0))), F.lit(0)).cast("long")

    per_file = copies.groupBy("log_file").agg(
        F.sum(n).cast("long").alias("rows"),
        F.sum(n - 1).cast("long").alias("repeated_rows"),
        weighted(F.col("ts").isNull()).alias("null_ts"),
        weighted(~has_listener()).alias("anonymous"),
        weighted(F.col("ts").isNotNull() & (utc_date("ts") < file_date)).alias("late_rows"),
        weighted(F.coalesce(page_variant(F.col("page")), F.lit(False))).alias("page_variants"),
    )
    return per_file.select(
        "log_file", date_from_log_file("log_file").alias("file_date"),
        "rows", "repeated_rows", "null_ts", "anonymous", "late_rows", "page_variants",
    )


def session_summary(log: DataFrame) -> DataFrame:
    """Per (listener, logged session) over distinct rows: first and last time, events, plays, songs, seconds."""
    rows = dealt_by_row(log).distinct()
    play = is_play()
    agg = rows.groupBy("userId", "sessionId").agg(
        F.min("ts").alias("__min"),
        F.max("ts").alias("__max"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(play).alias("plays"),
        F.countDistinct(F.when(play, F.col("song"))).alias("songs"),
        F.sum(F.when(play, F.col("length"))).alias("seconds"),
    )
    return agg.select(
        "userId", "sessionId",
        epoch_millis_to_timestamp("__min").alias("started"),
        epoch_millis_to_timestamp("__max").alias("ended"),
        "events", "plays", "songs", "seconds",
    )


def approx_session_length_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of plays per logged session."""
    plays = dealt_by_row(filter_plays(log)).distinct()
    sessions = plays.groupBy("userId", "sessionId").agg(F.count(F.lit(1)).alias("n"))
    qs = [0.5, 0.9, 0.99]
    est = sessions.agg(F.percentile_approx("n", qs, accuracy).alias("v"))
    return est.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("v").alias("plays")))
    )


def _level_keys(log: DataFrame) -> DataFrame:
    """Rows that carry a level, collapsed to one row per distinct ordering key with its row count.

    Rows equal on (userId, ts, sessionId, itemInSession, level) are adjacent in
    the order and share a level, so collapsing them first makes the order
    total and shrinks the sequence without changing any run or change.
    """
    rows = log.where(has_listener() & F.col("ts").isNotNull() & F.col("level").isNotNull())
    return rows.groupBy("userId", "ts", "sessionId", "itemInSession", "level").agg(F.count(F.lit(1)).alias("n"))


_LEVEL_ORDER = ["ts", "sessionId", "itemInSession", "level"]


def level_changes(log: DataFrame) -> DataFrame:
    """Every row whose level differs from the listener's previous row, in time order."""
    keys = _level_keys(log)
    seq = sequence.with_previous(keys, ["userId"], _LEVEL_ORDER, ["level"], time_bucket())
    changed = seq.where(F.col("prev_level").isNotNull() & (F.col("prev_level") != F.col("level")))
    return changed.select(
        F.col("userId").alias("user_id"),
        epoch_millis_to_timestamp("ts").alias("changed_at"),
        F.col("prev_level").alias("from_level"),
        F.col("level").alias("to_level"),
    )


def user_level_history(log: DataFrame) -> DataFrame:
    """Validity intervals of each listener's level: one row per unbroken run of a level."""
    keys = _level_keys(log)
    bucket = time_bucket()
    numbered = sequence.scan_sequence(
        keys, ["userId"], _LEVEL_ORDER, ["level"], bucket,
        starts=lambda cur, prev: prev("level").isNull() | (prev("level") != cur("level")),
        run_name="run_no",
    )
    runs = numbered.groupBy("userId", "run_no").agg(
        F.min("level").alias("level"),
        F.min("ts").alias("__from"),
        F.sum("n").alias("events"),
    )
    w = Window.partitionBy("userId").orderBy("run_no")
    nxt = F.lead("__from").over(w)
    return runs.select(
        F.col("userId").alias("user_id"),
        "level",
        epoch_millis_to_timestamp("__from").alias("valid_from"),
        epoch_millis_to_timestamp(nxt).alias("valid_to"),
        nxt.isNull().alias("is_current"),
        "events",
    )


def gap_sessions(log: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions derived from play times: a new one after more than ``gap_ms`` idle.

    One row per (userId, session_no) with the first and last ts, the play
    count and the level of the session's first play.  Plays are collapsed to
    one row per (listener, ts) with a count first, so equal times (which never
    start a session) cannot be split between sessions; at equal times 'paid'
    is taken as the level.
    """
    return sessions_of(dealt_by_row(listener_plays(log)).distinct(), gap_ms)


def sessions_of(plays: DataFrame, gap_ms: int) -> DataFrame:
    """The sessions of ``gap_sessions`` from plays that are already told apart; ``level`` may be missing."""
    level = F.max("level") if "level" in plays.columns else F.lit(None).cast("string")
    plays = plays.groupBy("userId", "ts").agg(F.count(F.lit(1)).alias("n"), level.alias("level"))
    bucket = time_bucket()
    numbered = sequence.scan_sequence(
        plays, ["userId"], ["ts"], ["ts"], bucket,
        starts=lambda cur, prev: prev("ts").isNull() | ((cur("ts") - prev("ts")) > F.lit(gap_ms)),
        run_name="session_no",
    )
    return numbered.groupBy("userId", "session_no").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.sum("n").alias("plays"),
        F.min_by("level", "ts").alias("first_level"),
    )


def sessionize_by_gap(log: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions derived from play times per listener, a new one after ``gap_ms`` idle."""
    sessions = gap_sessions(log, gap_ms)
    return sessions.select(
        F.col("userId").alias("user_id"),
        F.col("session_no").cast("int").alias("session_no"),
        epoch_millis_to_timestamp("start_ts").alias("started"),
        epoch_millis_to_timestamp("end_ts").alias("ended"),
        "plays",
    )


def sessions_per_day_by_level(log: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Gap-derived sessions per UTC day of their start and level of their first play."""
    sessions = gap_sessions(log, gap_ms)
    agg = sessions.groupBy(utc_date("start_ts").alias("event_date"), F.col("first_level").alias("level")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("userId").alias("listeners"),
        F.sum("plays").alias("plays"),
    )
    return agg.withColumn("plays_per_session", F.col("plays") / F.col("sessions"))


def user_latest_level(log: DataFrame) -> DataFrame:
    """Each listener's attributes and level at their latest play.

    The latest play is the greatest (ts, sessionId, itemInSession) with 'paid'
    winning remaining ties, then the greater text of each remaining column;
    a single partial-then-final ``max`` per listener.
    """
    plays = listener_plays(log)
    best = plays.groupBy("userId").agg(F.max(latest_order_struct()).alias("b"))
    return best.select(
        F.col("userId").alias("user_id"),
        F.col("b.firstName").alias("first_name"),
        F.col("b.lastName").alias("last_name"),
        F.col("b.gender").alias("gender"),
        F.col("b.level").alias("level"),
        epoch_millis_to_timestamp("b.ts").alias("as_of"),
    )


def latest_order_struct() -> Column:
    """Ordering key of a play for 'latest state' choices; larger is later."""
    return F.struct(
        F.col("ts"),
        F.col("sessionId"),
        F.col("itemInSession"),
        (F.col("level") == F.lit("paid")).alias("is_paid"),
        F.col("level"),
        F.col("firstName"),
        F.col("lastName"),
        F.col("gender"),
    )


def first_last_play_per_user(log: DataFrame) -> DataFrame:
    """Each listener's first and last play time, the smallest song played then, and active days."""
    plays = listener_plays(log)
    # One row per listener and time, holding the smallest song played then (nulls last).
    per_ts = plays.groupBy("userId", "ts").agg(
        F.min(F.struct(F.col("song").isNull().alias("missing"), F.col("song").alias("song"))).alias("s")
    )
    agg = per_ts.groupBy("userId").agg(
        F.min(F.struct("ts", F.col("s.song").alias("song"))).alias("first"),
        F.max(F.struct("ts", F.col("s.song").alias("song"))).alias("last"),
        F.countDistinct(utc_day_number("ts")).alias("active_days"),
    )
    return agg.select(
        F.col("userId").alias("user_id"),
        epoch_millis_to_timestamp("first.ts").alias("first_play"),
        F.col("first.song").alias("first_song"),
        epoch_millis_to_timestamp("last.ts").alias("last_play"),
        F.col("last.song").alias("last_song"),
        "active_days",
    )


def back_to_back_repeats(log: DataFrame) -> DataFrame:
    """Per song: plays that repeat the previous play of the same session, and the listeners doing so."""
    plays = filter_plays(log).where(F.col("ts").isNotNull() & F.col("song").isNotNull())
    plays = dealt_by_row(plays).distinct()
    order = ["ts", "itemInSession", "song"]
    seq = sequence.with_previous(plays, ["userId", "sessionId"], order, ["song"], time_bucket())
    repeats = seq.where(F.col("song") == F.col("prev_song"))
    return repeats.groupBy("song").agg(
        F.count(F.lit(1)).alias("repeats"),
        F.countDistinct(non_empty("userId")).alias("listeners"),
    )


def week_start(d: Column) -> Column:
    """The Monday that starts the ISO week of a date."""
    return F.date_sub(d, F.pmod(F.dayofweek(d) + F.lit(5), F.lit(7)).cast("int"))


def listener_retention_weekly(log: DataFrame) -> DataFrame:
    """Weekly retention: listeners of each first-play week still playing N weeks later.

    Plays are reduced to one row per listener and ISO week before anything is
    keyed by listener, so the first-week window runs over a few rows per
    listener however many plays they have.
    """
    plays = listener_plays(log)
    weekly = plays.groupBy("userId", week_start(utc_date("ts")).alias("week")).agg(F.count(F.lit(1)).alias("plays"))
    first = weekly.withColumn("cohort_week", F.min("week").over(Window.partitionBy("userId")))
    offsets = first.withColumn("weeks_since", (F.datediff("week", "cohort_week") / 7).cast("int"))
    per_cell = offsets.groupBy("cohort_week", "weeks_since").agg(
        F.count(F.lit(1)).alias("listeners"), F.sum("plays").alias("plays")
    )
    size = F.max(F.when(F.col("weeks_since") == 0, F.col("listeners"))).over(Window.partitionBy("cohort_week"))
    return per_cell.select(
        "cohort_week", "weeks_since", "listeners", size.alias("cohort_listeners"), "plays",
        (F.col("listeners") / size).alias("retention"),
    )
