"""Builders for small hand-made catalog and log rows (made up for the tests)."""

from __future__ import annotations

from encore.schemas import CATALOG_RECORDS, LISTEN_EVENTS

_LOG_DEFAULTS = {
    "artist": "Some Artist", "auth": "Logged In", "firstName": "Ann", "gender": "F", "itemInSession": 0,
    "lastName": "Lee", "length": 200.0, "level": "free", "location": "Town, ST", "method": "PUT", "page": "NextSong",
    "registration": 1.6e12, "sessionId": 1, "song": "Song A", "status": 200, "ts": 1700000000000,
    "userAgent": '"Mozilla/5.0 (Windows NT 10.0) Firefox/109.0"', "userId": "1",
    "log_file": "log_data/2023/11/2023-11-14-events.json",
}

_CAT_DEFAULTS = {
    "track_id": "TR0", "artist_id": "AR1", "artist_latitude": None, "artist_location": "", "artist_longitude": None,
    "artist_name": "Some Artist", "duration": 200.0, "num_songs": 1, "song_id": "SO1", "title": "Song A", "year": 0,
}


def log_rows(spark, *rows: dict):
    data = [tuple({**_LOG_DEFAULTS, **r}[f.name] for f in LISTEN_EVENTS.fields) for r in rows]
    return spark.createDataFrame(data, LISTEN_EVENTS)


def catalog_rows(spark, *rows: dict):
    data = []
    for i, r in enumerate(rows):
        full = {**_CAT_DEFAULTS, "track_id": f"TR{i}", **r}
        data.append(tuple(full[f.name] for f in CATALOG_RECORDS.fields))
    return spark.createDataFrame(data, CATALOG_RECORDS)
