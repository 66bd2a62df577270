"""Jobs that build the star schema's tables and its basic steps from the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.functions.time import epoch_millis_to_timestamp
from encore.operators import star
from encore.operators.activity import dealt_by_row
from encore.schemas import SONGS
from encore.sources.storage import fresh_dir, partition_row_counts, write_star_table
from encore.sources.tables import catalog_records, listen_events

# Shared SQL fragments: a play, and an epoch-millisecond value as a UTC timestamp.
_PLAYS = "(SELECT * FROM listen_events WHERE page = 'NextSong')"
_START = "make_timestamp(ts * 1000)"
_CAL = (
    "CAST(hour(st) AS INTEGER) AS hour, CAST(day(st) AS INTEGER) AS day, "
    "CAST(weekofyear(st) AS INTEGER) AS week, CAST(month(st) AS INTEGER) AS month, "
    "CAST(year(st) AS INTEGER) AS year, CAST(dayofweek(st) + 1 AS INTEGER) AS weekday"
)
_DISTINCT_PLAYS = f"(SELECT DISTINCT ts, userId, level, song, artist, sessionId, location, userAgent FROM {_PLAYS})"

DIM_SONGS_SQL = "SELECT DISTINCT song_id, title, artist_id, year, duration FROM catalog_records"

DIM_ARTISTS_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM catalog_records
"""

DIM_USERS_SQL = f"""
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM {_PLAYS}
"""

DIM_TIME_SQL = f"""
SELECT st AS start_time, {_CAL}
FROM (SELECT {_START} AS st FROM {_PLAYS})
"""

FACT_SONGPLAYS_SQL = f"""
SELECT CAST(row_number() OVER () AS BIGINT) AS songplay_id, {_START} AS start_time, p.userId AS user_id,
       p.level, c.song_id, c.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent,
       CAST(year({_START}) AS INTEGER) AS year, CAST(month({_START}) AS INTEGER) AS month
FROM {_DISTINCT_PLAYS} p JOIN catalog_records c ON p.song = c.title
"""

FILTER_PLAYS_SQL = f"SELECT * FROM {_PLAYS}"

JOIN_PLAYS_TO_CATALOG_SQL = f"""
SELECT p.ts, p.userId, p.song, c.track_id, c.song_id, c.artist_id
FROM {_PLAYS} p JOIN catalog_records c ON p.song = c.title
"""

EPOCH_MILLIS_TO_TIMESTAMP_SQL = f"SELECT ts, {_START} AS start_time FROM listen_events"

DISTINCT_LOG_ROWS_SQL = "SELECT DISTINCT * FROM listen_events"

SONGS_PARTITION_FOLDERS_SQL = """
SELECT year, NULLIF(artist_id, '') AS artist_id, count(*) AS rows
FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM catalog_records)
GROUP BY ALL
"""


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct song attributes from the catalog."""
    return star.dim_songs(catalog_records(spark, data_dir))


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct artist attributes from the catalog, renamed to the dimension's names."""
    return star.dim_artists(catalog_records(spark, data_dir))


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listener attributes among plays, one row per combination including level."""
    return star.dim_users(listen_events(spark, data_dir))


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timestamp and UTC calendar fields for every play, repeats included."""
    return star.dim_time(listen_events(spark, data_dir))


def fact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct plays matched by exact title to every catalog record with that title."""
    return star.fact_songplays(listen_events(spark, data_dir), catalog_records(spark, data_dir))


def filter_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the song-play events of the activity log, all columns kept."""
    return star.filter_plays(listen_events(spark, data_dir))


def join_plays_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play row paired with every catalog record sharing its exact title."""
    plays = star.filter_plays(listen_events(spark, data_dir)).select("ts", "userId", "song")
    catalog = catalog_records(spark, data_dir)
    pairs = star.match_titles(plays, catalog, ["track_id", "song_id", "artist_id"], hot=star.hot_titles(plays))
    return pairs.select("ts", "userId", "song", "track_id", "song_id", "artist_id")


def epoch_millis_to_timestamp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log row's epoch-millisecond ts beside its UTC timestamp."""
    log = listen_events(spark, data_dir)
    return log.select("ts", epoch_millis_to_timestamp("ts").alias("start_time"))


def distinct_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity log without exactly repeated rows (all 19 columns compared)."""
    return dealt_by_row(listen_events(spark, data_dir)).distinct()


def songs_partition_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write songs partitioned by year and artist_id, then list its folders with row counts."""
    songs = star.dim_songs(catalog_records(spark, data_dir))
    path = write_star_table(songs, fresh_dir(spark, "star"), "songs")
    counts = partition_row_counts(spark, path, SONGS, ["year", "artist_id"])
    return counts.select("year", "artist_id", "rows")
