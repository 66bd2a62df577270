"""The write pipelines from delivered JSON trees: layouts, URIs and repeatable rebuilds."""

from __future__ import annotations

import json
import os

from encore.plans.pipelines import ALL_TABLES, rebuild_from_json
from encore.sources.storage import read_star_table
from tests.helpers import sortable


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def _deliver(root: str) -> None:
    """A small made-up delivery: three catalog files (two share a title) and two daily log files."""
    songs = [("TRAAA1", "S1", "Intro", "AR1", 2001), ("TRAAB2", "S2", "Intro", "AR2", 0), ("TRBBB3", "S3", "Blue", "", 1994)]
    for track, song_id, title, artist, year in songs:
        body = {"song_id": song_id, "title": title, "artist_id": artist, "artist_name": f"Name {artist}",
                "year": year, "duration": 100.5, "num_songs": 1, "artist_location": "", "artist_latitude": None,
                "artist_longitude": None}
        _write(f"{root}/song_data/{track[2]}/{track[3]}/{track[4]}/{track}.json", json.dumps(body))
    plays = [
        {"page": "NextSong", "song": "Intro", "ts": 1700000000000, "userId": "1", "level": "free", "sessionId": 3},
        {"page": "NextSong", "song": "Intro", "ts": 1700000000000, "userId": "1", "level": "free", "sessionId": 3},
        {"page": "NextSong", "song": "Blue", "ts": 1702000000000, "userId": "2", "level": "paid", "sessionId": 4},
        {"page": "Home", "ts": 1702000001000, "userId": "", "level": "free", "sessionId": 5},
    ]
    _write(f"{root}/log_data/2023/11/2023-11-14-events.json", "\n".join(json.dumps(p) for p in plays[:2]) + "\n")
    _write(f"{root}/log_data/2023/12/2023-12-08-events.json", "\n".join(json.dumps(p) for p in plays[2:]) + "\n")


def _rows(spark, root: str, table: str):
    df = read_star_table(spark, root, table)
    if table == "songplays":
        df = df.drop("songplay_id")
    return sorted(tuple((v is None, v if v is not None else 0) for v in r) for r in df.collect())


def test_nested_log_rebuild_is_repeatable(spark, scratch):
    _deliver(f"{scratch}/in")
    first = {r.table_name: r.row_count for r in rebuild_from_json(spark, f"file://{scratch}/in", f"{scratch}/a", "nested").collect()}
    assert first == {"songs": 3, "artists": 3, "users": 1 + 1, "time": 3, "songplays": 3}
    rebuild_from_json(spark, f"file://{scratch}/in/", f"file://{scratch}/b/", "nested")
    for table in ALL_TABLES:
        assert _rows(spark, f"{scratch}/a", table) == _rows(spark, f"{scratch}/b", table), table
    songs = read_star_table(spark, f"{scratch}/a", "songs").collect()
    assert {r.song_id: r.artist_id for r in songs}["S3"] is None


def test_command_line_report(spark, scratch, sf001):
    from encore.__main__ import main
    from encore.plans import fact_jobs

    main(["report", "plays_per_song", "--data", sf001, "--output", f"{scratch}/report"])
    stored = spark.read.parquet(f"{scratch}/report")
    assert sortable(stored.collect()) == sortable(fact_jobs.plays_per_song(spark, sf001).collect())
