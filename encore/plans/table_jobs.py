"""Jobs that write the star tables and answer questions from what storage holds.

Each run writes under a fresh folder inside ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import star
from encore.plans import pipelines
from encore.plans.star_jobs import DIM_ARTISTS_SQL, DIM_SONGS_SQL, DIM_TIME_SQL, DIM_USERS_SQL, FACT_SONGPLAYS_SQL
from encore.sources.storage import fresh_dir, read_slice, read_star_table, write_star_table
from encore.sources.tables import catalog_json, catalog_records, listen_events, log_json

SONGS_IN_YEAR_SQL = f"""
SELECT song_id, title, duration, year, NULLIF(artist_id, '') AS artist_id FROM ({DIM_SONGS_SQL}) WHERE year = 1994
"""

SONGPLAYS_IN_MONTH_SQL = f"SELECT * FROM ({FACT_SONGPLAYS_SQL}) WHERE year = 2023 AND month = 12"

SONGPLAYS_IN_YEAR_SQL = f"SELECT * FROM ({FACT_SONGPLAYS_SQL}) WHERE year = 2023"

ARTISTS_OVERVIEW_SQL = f"SELECT count(*) AS artist_rows, count(DISTINCT artist_id) AS artist_ids FROM ({DIM_ARTISTS_SQL})"

TIME_IN_YEAR_SQL = f"SELECT start_time, hour, day, week, weekday, year, month FROM ({DIM_TIME_SQL}) WHERE year = 2024"

_COUNTS = {
    "songs": f"SELECT 'songs' AS table_name, count(*) AS row_count FROM ({DIM_SONGS_SQL})",
    "artists": f"SELECT 'artists' AS table_name, count(*) AS row_count FROM ({DIM_ARTISTS_SQL})",
    "users": f"SELECT 'users' AS table_name, count(*) AS row_count FROM ({DIM_USERS_SQL})",
    "time": f"SELECT 'time' AS table_name, count(*) AS row_count FROM ({DIM_TIME_SQL})",
    "songplays": f"SELECT 'songplays' AS table_name, count(*) AS row_count FROM ({FACT_SONGPLAYS_SQL})",
}

CATALOG_TO_DIMENSIONS_SQL = "\nUNION ALL\n".join(_COUNTS[t] for t in pipelines.CATALOG_TABLES)
ACTIVITY_TO_STAR_SQL = "\nUNION ALL\n".join(_COUNTS[t] for t in pipelines.ACTIVITY_TABLES)
FULL_REBUILD_SQL = "\nUNION ALL\n".join(_COUNTS[t] for t in pipelines.ALL_TABLES)
OUTPUT_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT table_name, row_count AS rows, true AS schema_ok FROM ({_COUNTS[t]})" for t in pipelines.ALL_TABLES
)

RELOAD_SELECTED_MONTHS_SQL = SONGPLAYS_IN_MONTH_SQL

STAR_REFERENCE_CHECK_SQL = f"""
WITH songs AS ({DIM_SONGS_SQL}), artists AS ({DIM_ARTISTS_SQL}), users AS ({DIM_USERS_SQL}),
time AS ({DIM_TIME_SQL}), f AS ({FACT_SONGPLAYS_SQL})
SELECT 'songplays.song_id' AS check_name,
       (SELECT count(*) FROM f WHERE song_id IS NULL OR song_id NOT IN (SELECT song_id FROM songs WHERE song_id IS NOT NULL)) AS violations
UNION ALL SELECT 'songplays.artist_id',
       (SELECT count(*) FROM f WHERE artist_id IS NULL OR artist_id NOT IN (SELECT artist_id FROM artists WHERE artist_id IS NOT NULL))
UNION ALL SELECT 'songplays.user_id',
       (SELECT count(*) FROM f WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL))
UNION ALL SELECT 'songplays.start_time',
       (SELECT count(*) FROM f WHERE start_time IS NULL OR start_time NOT IN (SELECT start_time FROM time WHERE start_time IS NOT NULL))
UNION ALL SELECT 'songs.artist_id',
       (SELECT count(*) FROM songs WHERE artist_id IS NULL OR artist_id = ''
                                  OR artist_id NOT IN (SELECT artist_id FROM artists WHERE artist_id IS NOT NULL))
UNION ALL SELECT 'songs.song_id repeated', (SELECT count(song_id) - count(DISTINCT song_id) FROM songs)
UNION ALL SELECT 'artists.artist_id repeated', (SELECT count(artist_id) - count(DISTINCT artist_id) FROM artists)
UNION ALL SELECT 'users.user_id repeated', (SELECT count(user_id) - count(DISTINCT user_id) FROM users)
UNION ALL SELECT 'time.start_time repeated', (SELECT count(start_time) - count(DISTINCT start_time) FROM time)
"""


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return listen_events(spark, data_dir), catalog_records(spark, data_dir)


def catalog_to_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write songs and artists from the catalog; rows per written table."""
    return pipelines.catalog_to_dimensions(spark, catalog_records(spark, data_dir), fresh_dir(spark, "star"))


def activity_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write users, time and songplays from the log and catalog; rows per written table."""
    log, catalog = _inputs(spark, data_dir)
    return pipelines.activity_to_star(spark, log, catalog, fresh_dir(spark, "star"))


def full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all five star tables in one run; rows per written table."""
    log, catalog = _inputs(spark, data_dir)
    return pipelines.full_rebuild(spark, log, catalog, fresh_dir(spark, "star"))


def output_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full rebuild, then each table's read-back row count and schema check."""
    log, catalog = _inputs(spark, data_dir)
    root = fresh_dir(spark, "star")
    pipelines.write_catalog_tables(catalog, root)
    pipelines.write_activity_tables(log, catalog, root)
    return pipelines.audit_star(spark, root)


def songs_in_year(spark: SparkSession, data_dir: str, year: int = 1994) -> DataFrame:
    """All songs released in one year, read from the stored songs table."""
    root = fresh_dir(spark, "star")
    write_star_table(star.dim_songs(catalog_records(spark, data_dir)), root, "songs")
    return read_slice(spark, root, "songs", year)


def artists_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct artist ids of the stored artists table."""
    root = fresh_dir(spark, "star")
    write_star_table(star.dim_artists(catalog_records(spark, data_dir)), root, "artists")
    artists = read_star_table(spark, root, "artists")
    return artists.agg(F.count(F.lit(1)).alias("artist_rows"), F.countDistinct("artist_id").alias("artist_ids"))


def time_in_year(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """All time rows of one calendar year, read from the stored partitioned table."""
    root = fresh_dir(spark, "star")
    write_star_table(star.dim_time(listen_events(spark, data_dir)), root, "time")
    return read_slice(spark, root, "time", year)


def _stored_facts(spark: SparkSession, data_dir: str) -> str:
    log, catalog = _inputs(spark, data_dir)
    root = fresh_dir(spark, "star")
    write_star_table(star.fact_songplays(log, catalog), root, "songplays")
    return root


def songplays_in_month(spark: SparkSession, data_dir: str, year: int = 2023, month: int = 12) -> DataFrame:
    """All facts of one month, read from the stored partitioned fact table."""
    return read_slice(spark, _stored_facts(spark, data_dir), "songplays", year, month)


def songplays_in_year(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """All facts of one year, read from the stored partitioned fact table."""
    return read_slice(spark, _stored_facts(spark, data_dir), "songplays", year)


def reload_selected_months(
    spark: SparkSession, data_dir: str, months: Iterable[tuple[int, int]] = ((2023, 12),)
) -> DataFrame:
    """Build the activity tables, rebuild only the listed months, and return their songplays."""
    log, catalog = _inputs(spark, data_dir)
    root = fresh_dir(spark, "star")
    pipelines.write_activity_tables(log, catalog, root)
    months = list(months)
    pipelines.reload_months(spark, log, catalog, root, months, fresh_dir(spark, "staging"))
    facts = read_star_table(spark, root, "songplays")
    cond = None
    for y, m in months:
        c = (F.col("year") == y) & (F.col("month") == m)
        cond = c if cond is None else cond | c
    return facts.where(cond)


def star_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broken references and repeated keys across the five star tables."""
    log, catalog = _inputs(spark, data_dir)
    return pipelines.reference_check(
        star.dim_songs(catalog),
        star.dim_artists(catalog),
        star.dim_users(log),
        star.dim_time(log),
        star.fact_songplays(log, catalog),
    )


SCAN_PARQUET_PARTITIONED_SQL = FACT_SONGPLAYS_SQL

SCAN_PARQUET_FLAT_SQL = DIM_USERS_SQL

STORAGE_ROOT_URI_SQL = FULL_REBUILD_SQL

SINK_OVERWRITE_SQL = f"""
WITH t AS ({DIM_TIME_SQL}), last AS (SELECT max(year * 100 + month) AS ym FROM t)
SELECT year, month, count(*) AS rows FROM t, last WHERE year * 100 + month = last.ym GROUP BY year, month
"""


def scan_parquet_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored songplays table read back whole from its year/month folders."""
    return read_star_table(spark, _stored_facts(spark, data_dir), "songplays")


def scan_parquet_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored (unpartitioned) users table read back."""
    root = fresh_dir(spark, "star")
    write_star_table(star.dim_users(listen_events(spark, data_dir)), root, "users")
    return read_star_table(spark, root, "users")


def _as_uri(path: str) -> str:
    """A path as a URI: unchanged when it has a scheme, ``file://`` otherwise."""
    return path if "://" in path or path.startswith("file:") else f"file://{path}"


def storage_root_uri(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full rebuild with the output root given as a URI (``file://`` for a plain path)."""
    log, catalog = _inputs(spark, data_dir)
    return pipelines.full_rebuild(spark, log, catalog, _as_uri(fresh_dir(spark, "star")) + "/")


def sink_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the time table with its last month only; the earlier months' folders are gone.

    Returns (year, month, rows) of every partition the table holds afterwards.
    """
    log = listen_events(spark, data_dir)
    root = fresh_dir(spark, "star")
    time = star.dim_time(log)
    write_star_table(time, root, "time")
    stored = read_star_table(spark, root, "time")
    last = stored.agg(F.max(F.col("year") * 100 + F.col("month"))).first()[0]
    newest = star.dim_time(log).where((F.col("year") * 100 + F.col("month")) == F.lit(last))
    write_star_table(newest, root, "time")
    after = read_star_table(spark, root, "time")
    return after.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))


def sink_gzip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the songs table and report the codec of every data file it holds.

    Returns (compression, files, rows): the codec read from each file name, the
    number of files with it and the rows they hold.
    """
    root = fresh_dir(spark, "star")
    write_star_table(star.dim_songs(catalog_records(spark, data_dir)), root, "songs")
    files = read_star_table(spark, root, "songs", "path").select(
        F.regexp_extract("path", r"\.([A-Za-z0-9]+)\.parquet$", 1).alias("compression"),
        F.substring_index("path", "/", -1).alias("file"),
    )
    return files.groupBy("compression").agg(F.countDistinct("file").alias("files"), F.count(F.lit(1)).alias("rows"))


_OTHERS = """(SELECT * FROM listen_events WHERE coalesce(userId, '') = '' OR userId NOT IN
    (SELECT userId FROM listen_events WHERE page = 'Cancellation Confirmation' AND userId IS NOT NULL))"""


def _erased(table: str, sql: str) -> str:
    left = sql.replace("listen_events", _OTHERS)
    return f"""SELECT '{table}' AS table_name, b AS rows_before, b - l AS rows_erased, l AS rows_left
    FROM (SELECT (SELECT count(*) FROM ({sql})) AS b, (SELECT count(*) FROM ({left})) AS l)"""


ERASE_CANCELLED_LISTENERS_SQL = " UNION ALL ".join(
    _erased(t, sql) for t, sql in (("users", DIM_USERS_SQL), ("time", DIM_TIME_SQL), ("songplays", FACT_SONGPLAYS_SQL))
)


def erase_cancelled_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase listeners who cancelled their account from the stored star; rows before, erased and left per table."""
    log, catalog = _inputs(spark, data_dir)
    root = fresh_dir(spark, "star")
    pipelines.full_rebuild(spark, log, catalog, root)
    cancelled = log.where(F.col("page") == "Cancellation Confirmation").select(F.col("userId").alias("user_id"))
    return pipelines.erase_listeners(spark, log, cancelled, root)


def apply_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the stored star up to date with a catalog and a log delivery; rows before, added, removed and after per table."""
    log, catalog = _inputs(spark, data_dir)
    root = fresh_dir(spark, "star")
    pipelines.publish_star(spark, log, catalog, root)
    return pipelines.apply_deliveries(spark, log, catalog_json(spark, data_dir), log_json(spark, data_dir), root)
