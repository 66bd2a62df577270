"""Input and output schemas of the catalog, the activity log and the star tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten fields of a catalog record, in the order the catalog declares them.
CATALOG_FIELDS = T.StructType(
    [
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_latitude", T.DoubleType()),
        T.StructField("artist_location", T.StringType()),
        T.StructField("artist_longitude", T.DoubleType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("num_songs", T.IntegerType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("year", T.IntegerType()),
    ]
)

# The typed catalog table: the track file name followed by the ten record fields.
CATALOG_RECORDS = T.StructType([T.StructField("track_id", T.StringType())] + CATALOG_FIELDS.fields)

# The eighteen fields of an activity-log record (JSON Lines), alphabetical as delivered.
LOG_FIELDS = T.StructType(
    [
        T.StructField("artist", T.StringType()),
        T.StructField("auth", T.StringType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("itemInSession", T.LongType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("level", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("registration", T.DoubleType()),
        T.StructField("sessionId", T.LongType()),
        T.StructField("song", T.StringType()),
        T.StructField("status", T.LongType()),
        T.StructField("ts", T.LongType()),
        T.StructField("userAgent", T.StringType()),
        T.StructField("userId", T.StringType()),
    ]
)

# The typed activity log: the eighteen fields plus the daily file each row came from.
LISTEN_EVENTS = T.StructType(LOG_FIELDS.fields + [T.StructField("log_file", T.StringType())])

# The play fields that identify a distinct play when building the fact table.
PLAY_KEY = ["ts", "userId", "level", "song", "artist", "sessionId", "location", "userAgent"]

# The page value that marks a song play; compared exactly.
PLAY_PAGE = "NextSong"

SONGS = T.StructType(
    [
        T.StructField("song_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("duration", T.DoubleType()),
    ]
)

ARTISTS = T.StructType(
    [
        T.StructField("artist_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

USERS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("level", T.StringType()),
    ]
)

TIME = T.StructType(
    [
        T.StructField("start_time", T.TimestampType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("weekday", T.IntegerType()),
    ]
)

SONGPLAYS = T.StructType(
    [
        T.StructField("songplay_id", T.LongType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)

# Star tables: built schema and the columns each is partitioned by on disk.
STAR_TABLES = {
    "songs": (SONGS, ["year", "artist_id"]),
    "artists": (ARTISTS, []),
    "users": (USERS, []),
    "time": (TIME, ["year", "month"]),
    "songplays": (SONGPLAYS, ["year", "month"]),
}


def stored_schema(table: str) -> T.StructType:
    """Schema of a star table as read back from storage: partition columns move last."""
    schema, parts = STAR_TABLES[table]
    data = [f for f in schema.fields if f.name not in parts]
    by_name = {f.name: f for f in schema.fields}
    return T.StructType(data + [by_name[p] for p in parts])
