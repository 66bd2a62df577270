"""Jobs over the songplays fact and the title match that builds it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.functions.time import START_OF_2024_MS
from encore.operators import activity, facts, recommend, star
from encore.operators.catalog import artist_canonical
from encore.plans.activity_jobs import USER_LATEST_LEVEL_SQL, USER_LEVEL_HISTORY_SQL
from encore.plans.catalog_jobs import ARTIST_CANONICAL_SQL
from encore.plans.star_jobs import _DISTINCT_PLAYS, _START, DIM_SONGS_SQL, DIM_USERS_SQL, FACT_SONGPLAYS_SQL
from encore.sources.tables import catalog_records, listen_events

_FACT = f"({FACT_SONGPLAYS_SQL})"

PLAYS_PER_ARTIST_MONTH_SQL = f"""
SELECT artist_id, year, month, count(*) AS plays, count(DISTINCT NULLIF(user_id, '')) AS listeners,
       count(DISTINCT song_id) AS songs
FROM {_FACT} GROUP BY ALL
"""

TOP_SONGS_PER_MONTH_SQL = f"""
WITH c AS (SELECT year, month, song_id, count(*) AS plays FROM {_FACT}
           WHERE song_id IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL GROUP BY ALL)
SELECT year, month, CAST(rank AS INTEGER) AS rank, song_id, plays
FROM (SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY plays DESC, song_id) AS rank FROM c)
WHERE rank <= 10
"""

TOP_ARTISTS_BY_LISTENERS_SQL = f"""
WITH a AS (SELECT artist_id, count(DISTINCT NULLIF(user_id, '')) AS listeners, count(*) AS plays
           FROM {_FACT} WHERE artist_id IS NOT NULL GROUP BY artist_id)
SELECT CAST(rank AS INTEGER) AS rank, artist_id, listeners, plays
FROM (SELECT *, row_number() OVER (ORDER BY listeners DESC, plays DESC, artist_id) AS rank FROM a)
WHERE rank <= 20
"""

PLAYS_PER_SONG_SQL = f"SELECT song_id, count(*) AS plays FROM {_FACT} WHERE year = 2023 GROUP BY song_id"

PLAYS_PER_SONG_LEVEL_SQL = f"""
SELECT song_id, level, count(*) AS plays FROM {_FACT} WHERE year = 2023
GROUP BY song_id, level ORDER BY song_id NULLS LAST, level NULLS LAST
"""

USERS_BY_LEVEL_GENDER_SQL = f"SELECT level, gender, count(*) AS users FROM ({DIM_USERS_SQL}) GROUP BY ALL"

USER_SUBTOTALS_SQL = f"""
SELECT level, gender, CAST(grouping(level, gender) AS INTEGER) AS grouping_id, count(*) AS users
FROM ({DIM_USERS_SQL}) GROUP BY CUBE (level, gender)
"""

UNMATCHED_PLAYS_SQL = f"""
SELECT song, artist, count(*) AS plays, count(DISTINCT NULLIF(userId, '')) AS listeners
FROM {_DISTINCT_PLAYS} p
WHERE NOT EXISTS (SELECT 1 FROM catalog_records c WHERE c.title = p.song)
GROUP BY song, artist
"""

AMBIGUOUS_TITLES_SQL = f"""
WITH t AS (SELECT title, count(DISTINCT song_id) AS songs, count(*) AS records FROM catalog_records
           WHERE title IS NOT NULL GROUP BY title HAVING count(DISTINCT song_id) >= 2),
p AS (SELECT song, count(*) AS plays FROM {_DISTINCT_PLAYS} WHERE song IS NOT NULL GROUP BY song)
SELECT t.title, t.songs, t.records, coalesce(p.plays, 0) AS plays, coalesce(p.plays, 0) * t.records AS facts
FROM t LEFT JOIN p ON t.title = p.song
"""

_FACT_WITH_TRACK = f"""
SELECT {{id}} AS songplay_id, {_START} AS start_time, p.userId AS user_id,
       p.level, c.song_id, c.artist_id, c.track_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent,
       CAST(year({_START}) AS INTEGER) AS year, CAST(month({_START}) AS INTEGER) AS month
FROM {_DISTINCT_PLAYS} p JOIN catalog_records c ON p.song = c.title {{extra}}
"""

MATCH_TITLE_AND_ARTIST_SQL = _FACT_WITH_TRACK.format(
    id="CAST(row_number() OVER () AS BIGINT)", extra="AND p.artist = c.artist_name"
)

SONGPLAY_STABLE_ID_SQL = _FACT_WITH_TRACK.format(
    id="sha256(to_json(struct_pack(ts := p.ts, userId := p.userId, level := p.level, song := p.song, "
    "artist := p.artist, sessionId := p.sessionId, location := p.location, userAgent := p.userAgent, "
    "track_id := c.track_id)))",
    extra="",
)

LENGTH_DURATION_MISMATCH_SQL = """
SELECT p.ts, p.userId, p.song, c.track_id, c.song_id, p.length, c.duration, p.length - c.duration AS diff
FROM (SELECT ts, userId, level, song, artist, sessionId, location, userAgent, max(length) AS length
      FROM listen_events WHERE page = 'NextSong' GROUP BY ALL) p
JOIN catalog_records c ON p.song = c.title
WHERE p.length IS NOT NULL AND c.duration IS NOT NULL AND abs(p.length - c.duration) > 1.0
"""

APPROX_TOP_SONGS_SQL = f"""
WITH c AS (SELECT song_id, count(*) AS plays FROM {_FACT} WHERE song_id IS NOT NULL GROUP BY song_id)
SELECT song_id, plays FROM c WHERE plays >= 0.005 * (SELECT sum(plays) FROM c)
"""

SONGPLAYS_ENRICHED_SQL = f"""
WITH s AS (SELECT * FROM ({DIM_SONGS_SQL}) QUALIFY row_number() OVER (
             PARTITION BY song_id ORDER BY title NULLS LAST, year NULLS LAST, duration NULLS LAST) = 1)
SELECT songplay_id, start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(week(start_time) AS INTEGER) AS week,
       CAST(dayofweek(start_time) + 1 AS INTEGER) AS weekday, f.user_id, u.first_name, u.last_name, u.gender, f.level, f.song_id,
       s.title, s.year AS release_year, s.duration, f.artist_id, a.name AS artist_name, a.location AS artist_location,
       session_id, f.location
FROM {_FACT} f LEFT JOIN s ON f.song_id = s.song_id LEFT JOIN ({ARTIST_CANONICAL_SQL}) a ON f.artist_id = a.artist_id
LEFT JOIN ({USER_LATEST_LEVEL_SQL}) u ON f.user_id = u.user_id
"""


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return listen_events(spark, data_dir), catalog_records(spark, data_dir)


def _facts(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    log, catalog = _inputs(spark, data_dir)
    if year is not None:
        log = log.where(facts.ts_in_year(year))
    return star.fact_songplays(log, catalog)


def plays_per_artist_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts, distinct listeners and songs per artist and calendar month."""
    return facts.plays_per_artist_month(_facts(spark, data_dir))


def top_songs_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most played songs of each month."""
    return facts.top_songs_per_month(_facts(spark, data_dir))


def top_artists_by_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty artists reached by the most distinct listeners."""
    return facts.top_artists_by_listeners(_facts(spark, data_dir))


def plays_per_song(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Facts per song in one year; unplayed songs are absent."""
    return facts.plays_per_song(_facts(spark, data_dir, year))


def plays_per_song_level(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Facts per song and level in one year, ordered by song with nulls last."""
    return facts.plays_per_song_level(_facts(spark, data_dir, year))


def users_by_level_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users-table rows per level and gender."""
    return facts.users_by_level_gender(star.dim_users(listen_events(spark, data_dir)))


def user_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users-table rows by level and gender with subtotals and a grand total."""
    return facts.user_subtotals(star.dim_users(listen_events(spark, data_dir)))


def unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played titles that match no catalog record, per title and artist."""
    return facts.unmatched_plays(*_inputs(spark, data_dir))


def ambiguous_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog titles carried by several songs, with the plays and facts they produce."""
    return facts.ambiguous_titles(*_inputs(spark, data_dir))


def match_title_and_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts matched on exact title and exact artist name."""
    return facts.match_title_and_artist(*_inputs(spark, data_dir))


def songplay_stable_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts with a content-derived id that is the same in every run."""
    return facts.songplay_stable_id(*_inputs(spark, data_dir))


def title_normalized_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts matching titles regardless of case, surrounding spaces and Unicode form."""
    return facts.title_normalized_match(*_inputs(spark, data_dir))


def length_duration_mismatch(spark: SparkSession, data_dir: str, max_diff: float = 1.0) -> DataFrame:
    """Matched plays whose logged length differs from the catalog duration by more than ``max_diff``."""
    log, catalog = _inputs(spark, data_dir)
    return facts.length_duration_mismatch(log, catalog, max_diff)


def approx_top_songs(spark: SparkSession, data_dir: str, share: float = 0.005) -> DataFrame:
    """Songs holding at least ``share`` of all facts."""
    return facts.approx_top_songs(_facts(spark, data_dir), share)


def songplays_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide reporting table: every fact with its song, artist, listener and calendar attributes."""
    log, catalog = _inputs(spark, data_dir)
    return facts.songplays_enriched(
        star.fact_songplays(log, catalog), star.dim_songs(catalog), artist_canonical(catalog), activity.user_latest_level(log)
    )


def song_recommendations(spark: SparkSession, data_dir: str, as_of_ms: int = START_OF_2024_MS, k: int = 10) -> DataFrame:
    """Ten songs for each listener that they hadn't played by the start of 2024, and whether they did later."""
    return recommend.song_recommendations(_facts(spark, data_dir), as_of_ms, k)


SONGPLAYS_LEVEL_AS_OF_SQL = f"""
SELECT f.songplay_id, f.start_time, f.user_id, f.song_id, f.artist_id, f.level, h.level AS period_level,
       h.valid_from AS period_from, h.valid_to AS period_to
FROM {_FACT} f LEFT JOIN ({USER_LEVEL_HISTORY_SQL}) h
  ON f.user_id = h.user_id AND h.valid_from <= f.start_time AND (h.valid_to IS NULL OR h.valid_to > f.start_time)
"""


def songplays_level_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every song-play fact with the subscription period of its listener that it falls in."""
    return facts.songplays_level_as_of(_facts(spark, data_dir), activity.user_level_history(listen_events(spark, data_dir)))
