"""Jobs over the song catalog alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import catalog as cat
from encore.plans.star_jobs import DIM_ARTISTS_SQL, DIM_SONGS_SQL
from encore.schemas import CATALOG_RECORDS
from encore.sources.tables import catalog_records

ARTIST_CANONICAL_SQL = """
WITH t AS (SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
                  artist_longitude AS longitude, count(*) AS n
           FROM catalog_records WHERE artist_id IS NOT NULL AND artist_id <> '' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY n DESC, name ASC NULLS LAST,
                 location ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY artist_id) AS variants, sum(n) OVER (PARTITION BY artist_id) AS records
      FROM t)
SELECT artist_id, name, location, latitude, longitude, variants, CAST(records AS BIGINT) AS records FROM r WHERE rn = 1
"""


def _quality_part(name: str, text: bool) -> str:
    empties = f"count(*) FILTER (WHERE regexp_matches({name}, '^\\s*$'))" if text else "0"
    zeros = "0" if text else f"count(*) FILTER (WHERE {name} = 0)"
    return (
        f"SELECT '{name}' AS column_name, count(*) FILTER (WHERE {name} IS NULL) AS nulls, "
        f"CAST({empties} AS BIGINT) AS empties, CAST({zeros} AS BIGINT) AS zeros, "
        f"count(DISTINCT {name}) AS distinct_values FROM catalog_records"
    )


CATALOG_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    _quality_part(f.name, f.dataType.simpleString() == "string") for f in CATALOG_RECORDS.fields
)

SONGS_PER_RELEASE_YEAR_SQL = f"""
SELECT year, count(*) AS songs, count(DISTINCT NULLIF(artist_id, '')) AS artists, avg(duration) AS avg_duration
FROM ({DIM_SONGS_SQL}) GROUP BY year
"""

ARTIST_GEO_CELLS_SQL = f"""
SELECT CAST(floor(latitude / 10) * 10 AS INTEGER) AS lat_cell, CAST(floor(longitude / 10) * 10 AS INTEGER) AS lon_cell,
       count(DISTINCT NULLIF(artist_id, '')) AS artists, count(*) AS rows
FROM ({DIM_ARTISTS_SQL}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL
"""

SONGS_OVERVIEW_SQL = f"""
WITH s AS ({DIM_SONGS_SQL})
SELECT CAST(row_number() OVER (ORDER BY song_id NULLS FIRST, title NULLS FIRST, artist_id NULLS FIRST,
                                year NULLS FIRST, duration NULLS FIRST) AS INTEGER) AS rank,
       song_id, title, artist_id, year, duration, (SELECT count(*) FROM s) AS total_rows
FROM s ORDER BY rank LIMIT 10
"""


def artist_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per artist id with its most frequent name, location and coordinates."""
    return cat.artist_canonical(catalog_records(spark, data_dir))


def catalog_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog column: nulls, blank text, zeros and distinct values."""
    return cat.catalog_quality_report(catalog_records(spark, data_dir))


def songs_per_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs, artists and mean duration per release year, unknown years kept apart."""
    return cat.songs_per_release_year(catalog_records(spark, data_dir))


def artist_geo_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists per ten-degree latitude and longitude cell."""
    return cat.artist_geo_cells(catalog_records(spark, data_dir))


def songs_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten songs with the smallest ids, with the songs count."""
    return cat.songs_overview(catalog_records(spark, data_dir))
