"""Reports over the songplays fact and the title match that builds it."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.keys import content_id
from encore.functions.text import normal_form
from encore.functions.time import MS_PER_HOUR, utc_calendar
from encore.operators.sequence import with_latest
from encore.operators.star import (
    distinct_plays,
    filter_plays,
    hot_titles,
    match_titles,
    songplay_columns,
    with_row_ids,
)
from encore.schemas import PLAY_KEY


def _non_empty(c: str) -> Column:
    return F.nullif(F.col(c), F.lit(""))


def _epoch_ms(year: int, month: int = 1) -> int:
    d = _dt.datetime(year, month, 1, tzinfo=_dt.timezone.utc)
    return int(d.timestamp() * 1000)


def ts_in_year(year: int, ts: str = "ts") -> Column:
    """``ts`` (epoch ms) falls in the UTC calendar year; a plain range the Parquet scan can skip on."""
    return (F.col(ts) >= F.lit(_epoch_ms(year))) & (F.col(ts) < F.lit(_epoch_ms(year + 1)))


def ts_in_month(year: int, month: int, ts: str = "ts") -> Column:
    """``ts`` (epoch ms) falls in the UTC calendar month; a plain range the Parquet scan can skip on."""
    nxt = (year + 1, 1) if month == 12 else (year, month + 1)
    return (F.col(ts) >= F.lit(_epoch_ms(year, month))) & (F.col(ts) < F.lit(_epoch_ms(*nxt)))


def plays_per_artist_month(facts: DataFrame) -> DataFrame:
    """Facts, distinct listeners and distinct songs per artist and calendar month."""
    return facts.groupBy("artist_id", "year", "month").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct(_non_empty("user_id")).alias("listeners"),
        F.countDistinct("song_id").alias("songs"),
    )


def top_k_per_group(rows: DataFrame, group: list[str], order: list[Column], k: int, spread: int = 64) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with their rank, in two exact steps.

    Rows are first ranked inside (group, hash bucket) so no single task sorts a
    whole large group; only each bucket's first ``k`` rows - a superset of the
    group's first ``k`` - are then ranked per group.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns if c not in group]), F.lit(spread))
    local = Window.partitionBy(*group, "__bucket").orderBy(*order)
    candidates = (
        rows.withColumn("__bucket", bucket)
        .withColumn("__r", F.row_number().over(local))
        .where(F.col("__r") <= k)
        .drop("__bucket", "__r")
    )
    final = Window.partitionBy(*group).orderBy(*order)
    return candidates.withColumn("rank", F.row_number().over(final).cast("int")).where(F.col("rank") <= k)


def top_songs_per_month(facts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played songs per month; ties by song_id."""
    counts = (
        facts.where(F.col("song_id").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull())
        .groupBy("year", "month", "song_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    ranked = top_k_per_group(counts, ["year", "month"], [F.col("plays").desc(), F.col("song_id").asc()], k)
    return ranked.select("year", "month", "rank", "song_id", "plays")


def top_artists_by_listeners(facts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` artists with the most distinct listeners, then plays, then smallest id, ranked."""
    per_artist = (
        facts.where(F.col("artist_id").isNotNull())
        .groupBy("artist_id")
        .agg(F.countDistinct(_non_empty("user_id")).alias("listeners"), F.count(F.lit(1)).alias("plays"))
    )
    order = [F.col("listeners").desc(), F.col("plays").desc(), F.col("artist_id").asc()]
    top = per_artist.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "artist_id", "listeners", "plays")


def plays_per_song(facts: DataFrame) -> DataFrame:
    """Facts per song id."""
    return facts.groupBy("song_id").agg(F.count(F.lit(1)).alias("plays"))


def plays_per_song_level(facts: DataFrame) -> DataFrame:
    """Facts per song id and level, ordered by song id with nulls last."""
    counts = facts.groupBy("song_id", "level").agg(F.count(F.lit(1)).alias("plays"))
    return counts.orderBy(F.col("song_id").asc_nulls_last(), F.col("level").asc_nulls_last())


def users_by_level_gender(users: DataFrame) -> DataFrame:
    """Users-table rows per (level, gender)."""
    return users.groupBy("level", "gender").agg(F.count(F.lit(1)).alias("users"))


def user_subtotals(users: DataFrame) -> DataFrame:
    """Users rows per (level, gender), per level, per gender and overall, told apart by grouping_id."""
    return users.cube("level", "gender").agg(
        F.grouping_id().cast("int").alias("grouping_id"), F.count(F.lit(1)).alias("users")
    ).select("level", "gender", "grouping_id", "users")


def unmatched_plays(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct plays whose song is no catalog title, per (song, artist).

    Plays are counted per song and artist before the anti-join, so a song with many plays, or the plays without a song,
    are a few rows there.
    """
    titles = catalog.select("title").where(F.col("title").isNotNull()).distinct()
    counts = distinct_plays(log).groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct(_non_empty("userId")).alias("listeners"),
    )
    return counts.join(titles, counts["song"] == titles["title"], "left_anti")


def ambiguous_titles(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Titles shared by several songs, with the plays and facts they produce."""
    per_title = (
        catalog.where(F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.countDistinct("song_id").alias("songs"), F.count(F.lit(1)).alias("records"))
        .where(F.col("songs") >= 2)
    )
    plays = distinct_plays(log).where(F.col("song").isNotNull()).groupBy("song").agg(F.count(F.lit(1)).alias("plays"))
    out = per_title.join(plays, per_title["title"] == plays["song"], "left")
    n = F.coalesce(F.col("plays"), F.lit(0)).cast("long")
    return out.select("title", "songs", "records", n.alias("plays"), (n * F.col("records")).alias("facts"))


def match_title_and_artist(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Facts (with track_id) matching both the exact title and the exact artist name."""
    hot = hot_titles(filter_plays(log))
    pairs = match_titles(distinct_plays(log), catalog, ["song_id", "artist_id", "track_id"], on_artist=True, hot=hot)
    return with_row_ids(pairs.select(*songplay_columns(["track_id"])))


def songplay_stable_id(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """The fact with a content-derived text id: the play's eight fields and the catalog track."""
    hot = hot_titles(filter_plays(log))
    pairs = match_titles(distinct_plays(log), catalog, ["song_id", "artist_id", "track_id"], hot=hot)
    return pairs.select(content_id(*PLAY_KEY, "track_id").alias("songplay_id"), *songplay_columns(["track_id"]))


def title_normalized_match(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Facts matching titles regardless of case, surrounding spaces and Unicode form.

    The normal form needs Python, so it is computed once per distinct played
    song and once per distinct catalog title; those small tables are matched on
    the normal form, and the plays then join that mapping on the exact song
    text - the same shape and cost as the exact-title fact.
    """
    plays = distinct_plays(log)
    songs = plays.select("song").where(F.col("song").isNotNull()).distinct().withColumn("norm", normal_form("song"))
    titles = catalog.select("title").where(F.col("title").isNotNull()).distinct().withColumn("norm", normal_form("title"))
    title_map = songs.join(titles, "norm").select("song", "title")
    records = catalog.select("title", "song_id", "artist_id", "track_id")
    mapping = title_map.join(records, "title").select(
        F.col("song").alias("title"),
        "song_id",
        "artist_id",
        "track_id",
        F.when(F.col("song") == F.col("title"), F.lit("exact")).otherwise(F.lit("normalized")).alias("match_kind"),
    )
    hot = hot_titles(filter_plays(log))
    pairs = match_titles(plays, mapping, ["song_id", "artist_id", "track_id", "match_kind"], hot=hot)
    return with_row_ids(pairs.select(*songplay_columns(["track_id"]), "match_kind"))


def length_duration_mismatch(log: DataFrame, catalog: DataFrame, max_diff: float = 1.0) -> DataFrame:
    """Matched plays whose logged length and catalog duration differ by more than ``max_diff`` seconds.

    A play delivered with several lengths counts once, with the greatest.
    """
    plays = filter_plays(log).groupBy(*PLAY_KEY).agg(F.max("length").alias("length"))
    pairs = match_titles(plays, catalog, ["track_id", "song_id", "duration"], hot=hot_titles(filter_plays(log)))
    diff = F.col("length") - F.col("duration")
    return pairs.where(
        F.col("length").isNotNull() & F.col("duration").isNotNull() & (F.abs(diff) > F.lit(max_diff))
    ).select("ts", "userId", "song", "track_id", "song_id", "length", "duration", diff.alias("diff"))


def approx_top_songs(facts: DataFrame, share: float = 0.005) -> DataFrame:
    """Songs holding at least ``share`` of all facts.

    Counting per song is a partial-then-final aggregation whose shuffle is one
    row per song and map task, so the exact count is as cheap as a sketch
    here and the reported counts carry no estimation error.  The total is a
    scalar subquery over the same per-song counts.
    """
    counts = facts.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(F.count(F.lit(1)).alias("plays"))
    total = counts.agg(F.sum("plays")).scalar()
    return counts.where(F.col("plays") >= F.lit(share) * total)


def songplays_enriched(facts: DataFrame, songs: DataFrame, artists: DataFrame, users: DataFrame) -> DataFrame:
    """Every fact with attributes of its song, artist, listener and time; ``artists`` and ``users`` have one row per id.

    Of several songs with one id the first by title, year and duration counts, nulls last.  Facts without a dimension row
    are kept.
    """
    order = [c for name in ("title", "year", "duration") for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]
    song = songs.groupBy("song_id").agg(F.min(F.struct(*order)).alias("song"))
    artist = artists.select("artist_id", F.col("name").alias("artist_name"), F.col("location").alias("artist_location"))
    user = users.select("user_id", "first_name", "last_name", "gender")
    calendar = utc_calendar(F.unix_millis("start_time"))
    wide = facts.join(song, "song_id", "left").join(artist, "artist_id", "left").join(user, "user_id", "left")
    return wide.select(
        "songplay_id", "start_time", *[calendar[c].alias(c) for c in ("hour", "week", "weekday")],
        "user_id", "first_name", "last_name", "gender", "level", "song_id", "song.title", F.col("song.year").alias("release_year"),
        "song.duration", "artist_id", "artist_name", "artist_location", "session_id", "location",
    )


def songplays_level_as_of(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Every fact with the period of its listener's level that it falls in; nulls where there is none.

    Periods of a listener follow one another without gaps, so the one that holds a play is the last to begin by then.
    Periods that end when they begin hold nothing.
    """
    periods = history.where("valid_to IS NULL OR valid_to > valid_from").select(
        "user_id", F.col("valid_from").alias("start_time"), F.col("level").alias("period_level"),
        F.col("valid_from").alias("period_from"), F.col("valid_to").alias("period_to"),
    )
    plays = facts.select("songplay_id", "start_time", "user_id", "song_id", "artist_id", "level")
    carry = ["period_level", "period_from", "period_to"]
    return with_latest(plays, periods, "user_id", "start_time", carry, lambda t: F.floor(F.unix_millis(t) / MS_PER_HOUR))
