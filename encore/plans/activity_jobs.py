"""Jobs over the activity log alone: listeners, sessions, levels, pages and log quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.functions.time import START_OF_2024_MS
from encore.operators import activity, funnel, propensity, song_sequences, star
from encore.plans import listener_summaries
from encore.plans.star_jobs import DIM_TIME_SQL
from encore.sources.storage import fresh_dir
from encore.sources.tables import listen_events

_PLAYS = "(SELECT * FROM listen_events WHERE page = 'NextSong')"
_DATE = "CAST(make_timestamp(ts * 1000) AS DATE)"
_TS = "make_timestamp({} * 1000)"
_FILE_DATE = r"TRY_CAST(NULLIF(regexp_extract(log_file, '(\d{4}-\d{2}-\d{2})-events[^/]*\.json$', 1), '') AS DATE)"

PLAYS_BY_WEEKDAY_HOUR_SQL = f"""
SELECT weekday, hour, count(*) AS plays FROM ({DIM_TIME_SQL}) WHERE start_time IS NOT NULL GROUP BY ALL
"""

DAILY_ACTIVE_LISTENERS_SQL = f"""
SELECT {_DATE} AS event_date, count(DISTINCT userId) AS listeners,
       count(DISTINCT CASE WHEN level = 'paid' THEN userId END) AS paid_listeners, count(*) AS plays
FROM {_PLAYS} WHERE ts IS NOT NULL AND userId <> '' GROUP BY 1
"""

MONTHLY_ACTIVE_LISTENERS_BY_LEVEL_SQL = f"""
SELECT CAST(year({_DATE}) AS INTEGER) AS year, CAST(month({_DATE}) AS INTEGER) AS month, level,
       count(DISTINCT userId) AS listeners
FROM {_PLAYS} WHERE ts IS NOT NULL AND userId <> '' GROUP BY ALL
"""

_LEVEL_KEYS = """(SELECT userId, ts, sessionId, itemInSession, level, count(*) AS n FROM listen_events
   WHERE userId <> '' AND ts IS NOT NULL AND level IS NOT NULL GROUP BY ALL)"""
_LEVEL_ORDER = "PARTITION BY userId ORDER BY ts, sessionId NULLS FIRST, itemInSession NULLS FIRST, level"

LEVEL_CHANGES_SQL = f"""
SELECT userId AS user_id, {_TS.format('ts')} AS changed_at, prev AS from_level, level AS to_level
FROM (SELECT *, lag(level) OVER ({_LEVEL_ORDER}) AS prev FROM {_LEVEL_KEYS})
WHERE prev IS NOT NULL AND prev <> level
"""

USER_LEVEL_HISTORY_SQL = f"""
WITH r AS (SELECT *, lag(level) OVER ({_LEVEL_ORDER}) AS prev,
                  row_number() OVER ({_LEVEL_ORDER}) AS pos FROM {_LEVEL_KEYS}),
n AS (SELECT *, sum(CASE WHEN prev IS NULL OR prev <> level THEN 1 ELSE 0 END)
                OVER (PARTITION BY userId ORDER BY pos ROWS UNBOUNDED PRECEDING) AS run FROM r),
g AS (SELECT userId, run, min(level) AS level, min(ts) AS f, CAST(sum(n) AS BIGINT) AS events FROM n GROUP BY userId, run)
SELECT userId AS user_id, level, {_TS.format('f')} AS valid_from,
       {_TS.format('lead(f) OVER (PARTITION BY userId ORDER BY run)')} AS valid_to,
       (lead(f) OVER (PARTITION BY userId ORDER BY run)) IS NULL AS is_current, events
FROM g
"""

SESSION_SUMMARY_SQL = f"""
SELECT userId, sessionId, {_TS.format('min(ts)')} AS started, {_TS.format('max(ts)')} AS ended,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN song END) AS songs,
       sum(CASE WHEN page = 'NextSong' THEN length END) AS seconds
FROM (SELECT DISTINCT * FROM listen_events) GROUP BY userId, sessionId
"""

SESSIONIZE_BY_GAP_SQL = f"""
WITH p AS (SELECT userId, ts, count(*) AS n FROM (SELECT DISTINCT * FROM {_PLAYS})
           WHERE userId <> '' AND ts IS NOT NULL GROUP BY userId, ts),
s AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 1800000 THEN 1 ELSE 0 END AS st
      FROM p WINDOW w AS (PARTITION BY userId ORDER BY ts)),
k AS (SELECT *, sum(st) OVER (PARTITION BY userId ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sn FROM s)
SELECT userId AS user_id, CAST(sn AS INTEGER) AS session_no, {_TS.format('min(ts)')} AS started,
       {_TS.format('max(ts)')} AS ended, CAST(sum(n) AS BIGINT) AS plays
FROM k GROUP BY userId, sn
"""

SESSIONS_PER_DAY_BY_LEVEL_SQL = f"""
WITH p AS (SELECT userId, ts, count(*) AS n, max(level) AS level FROM (SELECT DISTINCT * FROM {_PLAYS})
           WHERE userId <> '' AND ts IS NOT NULL GROUP BY userId, ts),
s AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 1800000 THEN 1 ELSE 0 END AS st
      FROM p WINDOW w AS (PARTITION BY userId ORDER BY ts)),
k AS (SELECT *, sum(st) OVER (PARTITION BY userId ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sn FROM s),
g AS (SELECT userId, sn, min(ts) AS start_ts, sum(n) AS plays, arg_min_null(level, ts) AS first_level FROM k GROUP BY userId, sn)
SELECT CAST(make_timestamp(start_ts * 1000) AS DATE) AS event_date, first_level AS level, count(*) AS sessions,
       count(DISTINCT userId) AS listeners, CAST(sum(plays) AS BIGINT) AS plays, sum(plays) / count(*) AS plays_per_session
FROM g GROUP BY ALL
"""

LISTENING_SECONDS_PER_USER_SQL = f"""
SELECT userId AS user_id, level, coalesce(sum(length), 0.0) AS seconds, count(*) AS plays,
       count(DISTINCT song) AS songs
FROM (SELECT DISTINCT * FROM {_PLAYS} WHERE userId <> '') GROUP BY userId, level
"""

LOG_QUALITY_REPORT_SQL = f"""
WITH g AS (SELECT *, count(*) AS n FROM listen_events GROUP BY ALL),
h AS (SELECT *, {_FILE_DATE} AS file_date FROM g)
SELECT log_file, min(file_date) AS file_date, CAST(sum(n) AS BIGINT) AS rows,
       CAST(sum(n - 1) AS BIGINT) AS repeated_rows,
       CAST(sum(CASE WHEN ts IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_ts,
       CAST(sum(CASE WHEN userId IS NULL OR userId = '' THEN n ELSE 0 END) AS BIGINT) AS anonymous,
       CAST(sum(CASE WHEN ts IS NOT NULL AND {_DATE} < file_date THEN n ELSE 0 END) AS BIGINT) AS late_rows,
       CAST(sum(CASE WHEN page <> 'NextSong' AND lower(regexp_replace(page, '^\\s+|\\s+$', '', 'g')) = 'nextsong'
                THEN n ELSE 0 END) AS BIGINT) AS page_variants
FROM h GROUP BY log_file
"""

EXACT_DUPLICATE_EVENTS_SQL = """
SELECT log_file, sessionId, itemInSession, ts, userId, page, copies
FROM (SELECT *, count(*) AS copies FROM listen_events GROUP BY ALL) WHERE copies > 1
"""

LATE_LOG_ROWS_SQL = f"""
SELECT log_file, ts, userId, sessionId, page, CAST(fd - {_DATE} AS INTEGER) AS days_late
FROM (SELECT *, {_FILE_DATE} AS fd FROM listen_events)
WHERE ts IS NOT NULL AND {_DATE} < fd
"""

ANONYMOUS_TRAFFIC_DAILY_SQL = f"""
SELECT {_DATE} AS event_date, auth, count(*) AS events, count(DISTINCT sessionId) AS sessions,
       count(DISTINCT page) AS pages
FROM listen_events WHERE ts IS NOT NULL AND auth IN ('Logged Out', 'Guest') GROUP BY ALL
"""

USER_AGENT_FAMILIES_SQL = f"""
SELECT CASE WHEN contains(userAgent, 'Firefox/') THEN 'Firefox' WHEN contains(userAgent, 'Chrome/') THEN 'Chrome'
            WHEN contains(userAgent, 'Safari/') OR contains(userAgent, 'Mobile/') THEN 'Safari' ELSE 'Other' END AS browser,
       CASE WHEN contains(userAgent, 'iPhone') THEN 'iOS' WHEN contains(userAgent, 'Android') THEN 'Android'
            WHEN contains(userAgent, 'Windows') THEN 'Windows' WHEN contains(userAgent, 'Mac OS X') THEN 'macOS'
            WHEN contains(userAgent, 'Linux') THEN 'Linux' ELSE 'Other' END AS os,
       count(*) AS plays, count(DISTINCT NULLIF(userId, '')) AS listeners
FROM {_PLAYS} GROUP BY ALL
"""

PAGE_COUNTS_DAILY_SQL = f"""
SELECT {_DATE} AS event_date, page, count(*) AS events, count(DISTINCT NULLIF(userId, '')) AS listeners
FROM listen_events GROUP BY ALL
"""

PLAYS_BY_LOCATION_SQL = f"""
SELECT location, count(*) AS plays, count(*) FILTER (WHERE level = 'paid') AS paid_plays,
       count(DISTINCT NULLIF(userId, '')) AS listeners,
       (count(*) FILTER (WHERE level = 'paid')) / count(*) AS paid_share
FROM {_PLAYS} GROUP BY location
"""

USER_LATEST_LEVEL_SQL = f"""
SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level, {_TS.format('ts')} AS as_of
FROM (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts DESC NULLS LAST, sessionId DESC NULLS LAST,
        itemInSession DESC NULLS LAST, (level = 'paid') DESC NULLS LAST, level DESC NULLS LAST,
        firstName DESC NULLS LAST, lastName DESC NULLS LAST, gender DESC NULLS LAST) AS rn
      FROM {_PLAYS} WHERE userId <> '' AND ts IS NOT NULL)
WHERE rn = 1
"""

TIME_DISTINCT_SQL = f"""
SELECT st AS start_time, CAST(hour(st) AS INTEGER) AS hour, CAST(day(st) AS INTEGER) AS day,
       CAST(weekofyear(st) AS INTEGER) AS week, CAST(month(st) AS INTEGER) AS month,
       CAST(year(st) AS INTEGER) AS year, CAST(dayofweek(st) + 1 AS INTEGER) AS weekday, plays
FROM (SELECT {_TS.format('ts')} AS st, count(*) AS plays FROM {_PLAYS} WHERE ts IS NOT NULL GROUP BY ts)
"""

FIRST_LAST_PLAY_PER_USER_SQL = f"""
WITH p AS (SELECT userId, ts, song FROM {_PLAYS} WHERE userId <> '' AND ts IS NOT NULL),
u AS (SELECT userId, min(ts) AS f, max(ts) AS l, count(DISTINCT {_DATE}) AS d FROM p GROUP BY userId),
fs AS (SELECT p.userId, min(p.song) AS s FROM p JOIN u ON p.userId = u.userId AND p.ts = u.f GROUP BY p.userId),
ls AS (SELECT p.userId, min(p.song) AS s FROM p JOIN u ON p.userId = u.userId AND p.ts = u.l GROUP BY p.userId)
SELECT u.userId AS user_id, {_TS.format('u.f')} AS first_play, fs.s AS first_song,
       {_TS.format('u.l')} AS last_play, ls.s AS last_song, u.d AS active_days
FROM u JOIN fs ON fs.userId = u.userId JOIN ls ON ls.userId = u.userId
"""

BACK_TO_BACK_REPEATS_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM {_PLAYS} WHERE ts IS NOT NULL AND song IS NOT NULL),
s AS (SELECT *, lag(song) OVER (PARTITION BY userId, sessionId ORDER BY ts, itemInSession NULLS FIRST, song) AS prev FROM p)
SELECT song, count(*) AS repeats, count(DISTINCT NULLIF(userId, '')) AS listeners FROM s WHERE song = prev GROUP BY song
"""

REGISTRATION_COHORT_ACTIVITY_SQL = f"""
WITH p AS (SELECT userId, ts, registration FROM {_PLAYS}
           WHERE userId <> '' AND ts IS NOT NULL AND registration IS NOT NULL),
c AS (SELECT userId, CAST(date_trunc('month', CAST(make_timestamp(CAST(min(registration) AS BIGINT) * 1000) AS DATE)) AS DATE) AS cohort
      FROM p GROUP BY userId)
SELECT c.cohort AS cohort_month, CAST(date_trunc('month', {_DATE}) AS DATE) AS activity_month,
       count(DISTINCT p.userId) AS listeners, count(*) AS plays
FROM p JOIN c ON p.userId = c.userId GROUP BY ALL
"""

LISTENER_RETENTION_WEEKLY_SQL = f"""
WITH w AS (SELECT userId, CAST(date_trunc('week', {_DATE}) AS DATE) AS week, count(*) AS plays
           FROM {_PLAYS} WHERE userId <> '' AND ts IS NOT NULL GROUP BY ALL),
c AS (SELECT *, min(week) OVER (PARTITION BY userId) AS cohort_week FROM w),
g AS (SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_since, count(*) AS listeners,
             CAST(sum(plays) AS BIGINT) AS plays FROM c GROUP BY ALL)
SELECT cohort_week, weeks_since, listeners,
       max(CASE WHEN weeks_since = 0 THEN listeners END) OVER (PARTITION BY cohort_week) AS cohort_listeners, plays,
       listeners / max(CASE WHEN weeks_since = 0 THEN listeners END) OVER (PARTITION BY cohort_week) AS retention
FROM g
"""


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return listen_events(spark, data_dir)


def plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """A week-by-hour grid of play counts from the time dimension."""
    return activity.plays_by_weekday_hour(star.dim_time(_log(spark, data_dir)))


def daily_active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listeners (and paying ones) with at least one play, per UTC day."""
    return activity.daily_active_listeners(_log(spark, data_dir))


def approx_daily_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily plays and an approximate distinct-listener count (HyperLogLog++)."""
    return activity.approx_daily_listeners(_log(spark, data_dir))


def monthly_active_listeners_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listeners per calendar month and subscription level."""
    return activity.monthly_active_listeners_by_level(_log(spark, data_dir))


def level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change of subscription level per listener, in time order."""
    return activity.level_changes(_log(spark, data_dir))


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's levels as validity intervals, one row per unbroken run."""
    return activity.user_level_history(_log(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span, events, plays, distinct songs and seconds per logged session."""
    return activity.session_summary(_log(spark, data_dir))


def sessionize_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions derived from play times, a new one after thirty idle minutes."""
    return activity.sessionize_by_gap(_log(spark, data_dir))


def listening_seconds_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listening time, plays and distinct songs per listener and level."""
    return activity.listening_seconds_per_user(_log(spark, data_dir))


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily log file: rows, repeats, missing times, anonymous, late and misspelled play rows."""
    return activity.log_quality_report(_log(spark, data_dir))


def exact_duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows that occur more than once, with their number of copies."""
    return activity.exact_duplicate_events(_log(spark, data_dir))


def late_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows delivered in a daily file after the day they happened, with days of delay."""
    return activity.late_log_rows(_log(spark, data_dir))


def anonymous_traffic_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily events, sessions and pages of logged-out and guest visitors."""
    return activity.anonymous_traffic_daily(_log(spark, data_dir))


def user_agent_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners per browser family and operating system."""
    return activity.user_agent_families(_log(spark, data_dir))


def page_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct listeners per UTC day and page."""
    return activity.page_counts_daily(_log(spark, data_dir))


def plays_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, listeners and paid share per listener metro area."""
    return activity.plays_by_location(_log(spark, data_dir))


def user_latest_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's attributes and level at their latest play."""
    return activity.user_latest_level(_log(spark, data_dir))


def time_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """One time row per distinct play timestamp, with its play count."""
    return activity.time_distinct(_log(spark, data_dir))


def first_last_play_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's first and last play, the songs then, and active days."""
    return activity.first_last_play_per_user(_log(spark, data_dir))


def back_to_back_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs played twice in a row within a session, per song."""
    return activity.back_to_back_repeats(_log(spark, data_dir))


def registration_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active listeners per registration-month cohort and activity month."""
    return activity.registration_cohort_activity(_log(spark, data_dir))


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of plays per session."""
    return activity.approx_session_length_quantiles(_log(spark, data_dir))


def listener_retention_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners of each first-play ISO week still playing 0, 1, 2 ... weeks later."""
    return activity.listener_retention_weekly(_log(spark, data_dir))


def sessions_per_day_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-derived sessions, listeners and plays per session by start day and first-play level."""
    return activity.sessions_per_day_by_level(_log(spark, data_dir))


def upgrade_propensity(spark: SparkSession, data_dir: str, as_of_ms: int = START_OF_2024_MS, days: int = 21) -> DataFrame:
    """Each free listener's chance, at the start of 2024, of paying within three weeks, and whether they did."""
    return propensity.upgrade_propensity(listen_events(spark, data_dir), as_of_ms, days)


UPGRADE_FUNNEL_SQL = f"""
WITH e AS (SELECT DISTINCT userId AS u, ts, page, level FROM listen_events WHERE userId <> '' AND ts IS NOT NULL),
a AS (SELECT DISTINCT u, ts AS t1 FROM e WHERE page = 'Roll Advert' AND level = 'free'),
b AS (SELECT a.*, (SELECT min(ts) FROM e WHERE e.u = a.u AND page = 'Upgrade' AND ts > t1) AS t2 FROM a),
c AS (SELECT b.*, (SELECT min(ts) FROM e WHERE e.u = b.u AND page = 'Submit Upgrade' AND ts > t2) AS t3 FROM b),
d AS (SELECT c.*, (SELECT min(ts) FROM e WHERE e.u = c.u AND level = 'paid' AND ts > t3) AS t4 FROM c),
r AS (SELECT u, t1, CASE WHEN t2 <= t1 + 1814400000 THEN t2 END AS t2, CASE WHEN t3 <= t1 + 1814400000 THEN t3 END AS t3,
             CASE WHEN t4 <= t1 + 1814400000 THEN t4 END AS t4 FROM d)
SELECT u AS user_id, CAST(1 + (t2 IS NOT NULL)::INT + (t3 IS NOT NULL)::INT + (t4 IS NOT NULL)::INT AS INTEGER) AS steps,
       {_TS.format('t1')} AS advert_at, {_TS.format('t2')} AS upgrade_page_at, {_TS.format('t3')} AS submitted_at, {_TS.format('t4')} AS paid_at
FROM r QUALIFY row_number() OVER (PARTITION BY u ORDER BY steps DESC, t1) = 1
"""


def upgrade_funnel(spark: SparkSession, data_dir: str, days: int = 21) -> DataFrame:
    """How far each free listener got from an advert to paying within three weeks."""
    return funnel.upgrade_funnel(listen_events(spark, data_dir), days)


def frequent_song_sequences(spark: SparkSession, data_dir: str, one_in: int = 500) -> DataFrame:
    """Song sequences, of any length, that one in 500 sessions plays in this order."""
    return song_sequences.frequent_song_sequences(listen_events(spark, data_dir), one_in)


def listeners_any_period(spark: SparkSession, data_dir: str, periods: DataFrame | None = None) -> DataFrame:
    """Store the log's daily summaries, then answer the plays and distinct listeners of ranges of days from them."""
    root = fresh_dir(spark, "listener-summaries")
    listener_summaries.add_summaries(listen_events(spark, data_dir), root)
    return listener_summaries.listeners_in_periods(spark, root, periods)
