"""Star-schema builders: the songs, artists, users and time dimensions and the songplays fact.

Row semantics follow the catalog and the log as delivered:

* dimensions are distinct tuples over all their columns, never keyed, so an
  artist with two spellings or a listener who changed level has two rows;
* ``time`` has one row per play, repeated plays included;
* a play matches every catalog record with exactly its title (artist is not
  compared), and duplicate catalog records duplicate facts.

Everything is expressed with native expressions so that projections collapse,
filters reach the Parquet scan and aggregations run partial-then-final.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.time import epoch_millis_to_timestamp, utc_calendar
from encore.schemas import PLAY_KEY, PLAY_PAGE


def is_play(page: Column | str = "page") -> Column:
    """True for a song play: ``page`` equal to ``NextSong`` exactly (case and spaces count)."""
    page = F.col(page) if isinstance(page, str) else page
    return page == F.lit(PLAY_PAGE)


def filter_plays(log: DataFrame) -> DataFrame:
    """Keep only song-play events; null and misspelled pages drop out, repeats stay."""
    return log.where(is_play())


def dim_songs(catalog: DataFrame) -> DataFrame:
    """Distinct (song_id, title, artist_id, year, duration) tuples of the catalog."""
    return catalog.select("song_id", "title", "artist_id", "year", "duration").distinct()


def dim_artists(catalog: DataFrame) -> DataFrame:
    """Distinct artist tuples of the catalog, under the dimension's column names."""
    return catalog.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


def dim_users(log: DataFrame) -> DataFrame:
    """Distinct listener tuples among plays, one per attribute combination including level."""
    return (
        filter_plays(log)
        .select(
            F.col("userId").alias("user_id"),
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
        )
        .distinct()
    )


def time_columns(ts: Column | str = "ts") -> list[Column]:
    """``start_time`` and the six UTC calendar fields of an epoch-millisecond column."""
    cal = utc_calendar(ts)
    return [epoch_millis_to_timestamp(ts).alias("start_time")] + [c.alias(n) for n, c in cal.items()]


def dim_time(log: DataFrame) -> DataFrame:
    """One row per play (repeats kept): start_time and its UTC calendar fields."""
    return filter_plays(log).select(*time_columns("ts"))


def distinct_plays(log: DataFrame) -> DataFrame:
    """Plays made distinct on the eight fields that identify a play for the fact table."""
    return filter_plays(log).select(*PLAY_KEY).distinct()


def hot_titles(plays: DataFrame, parts: int | None = None) -> dict[str, int]:
    """Titles with more plays than an even share of a join task, and into how many parts to split each.

    ``parts`` is the number of join tasks, by default the session's shuffle partitions.  A title is hot when it has more
    than one ``parts``-th of all plays, so fewer than ``parts`` titles reach the driver, whatever the size of the log.
    """
    parts = parts or int(plays.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = plays.where(F.col("song").isNotNull()).groupBy("song").agg(F.count(F.lit(1)).alias("n"))
    share = F.col("n") * F.lit(parts) / counts.agg(F.sum("n")).scalar()
    return {r.song: r.ways for r in counts.select("song", F.ceil(share).cast("int").alias("ways")).where("ways > 1").collect()}


def match_titles(
    plays: DataFrame,
    catalog: DataFrame,
    catalog_cols: list[str],
    *,
    on_artist: bool = False,
    hot: dict[str, int] | None = None,
) -> DataFrame:
    """Pair each play with every catalog record whose title equals its song exactly.

    An inner equi-join: null songs or titles never match and unmatched plays
    drop out.  With ``on_artist`` the artist name must match exactly as well.
    The catalog is not forced into a broadcast; Spark broadcasts it only when
    its measured size is under the broadcast threshold, and otherwise shuffles
    both sides.

    The join is on title and part.  Plays of titles listed in ``hot`` (see
    ``hot_titles``) are dealt over that many parts by a hash of the play, and
    the titles' catalog records are copied to each; all others have one part.
    Both tables are read once.
    """
    cols = ["title"] + (["artist_name"] if on_artist else []) + [c for c in catalog_cols if c not in ("title", "artist_name")]
    cat = catalog.select(*cols).where(F.col("title").isNotNull())

    same = [F.col("song") == F.col("title")]
    if on_artist:
        same.append(F.col("artist") == F.col("artist_name"))
    if hot:
        play_ways, title_ways = (
            F.coalesce(F.create_map(*[F.lit(x) for pair in hot.items() for x in pair])[F.col(c)], F.lit(1)) for c in ("song", "title")
        )
        plays = plays.withColumn("__part", F.pmod(F.xxhash64(*plays.columns), play_ways).cast("int"))
        cat = cat.withColumn("__copy", F.explode(F.sequence(F.lit(0), title_ways - 1)))
        same.append(F.col("__part") == F.col("__copy"))
    return plays.join(cat, reduce(and_, same)).drop("__part", "__copy")


def songplay_columns(extra: list[str] | None = None) -> list[Column]:
    """Project a matched play into the fact's columns (without the id)."""
    cal = utc_calendar("ts")
    cols = [
        epoch_millis_to_timestamp("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        F.col("level"),
        F.col("song_id"),
        F.col("artist_id"),
    ]
    cols += [F.col(c) for c in (extra or [])]
    cols += [
        F.col("sessionId").alias("session_id"),
        F.col("location"),
        F.col("userAgent").alias("user_agent"),
        cal["year"].alias("year"),
        cal["month"].alias("month"),
    ]
    return cols


def with_row_ids(df: DataFrame, name: str = "songplay_id") -> DataFrame:
    """Prepend a unique 64-bit id; values depend on partitioning and are not consecutive."""
    return df.select(F.monotonically_increasing_id().alias(name), *df.columns)


def fact_songplays(log: DataFrame, catalog: DataFrame, parts: int | None = None) -> DataFrame:
    """The songplays fact: distinct plays paired with every catalog record of their exact title.

    Titles whose plays would overload one join task are found first, from the
    raw plays' title counts, and split (see ``match_titles``).
    """
    hot = hot_titles(filter_plays(log), parts)
    pairs = match_titles(distinct_plays(log), catalog, ["song_id", "artist_id"], hot=hot)
    return with_row_ids(pairs.select(*songplay_columns()))
