"""Tables of very many folders: Spark's layout and values, without a process for each file."""

import os

from encore.plans.pipelines import audit_star
from encore.schemas import stored_schema
from encore.sources.storage import read_slice, read_star_table, write_star_table, write_table

SONG = "song_id string, title string, artist_id string, year int, duration double"
ARTISTS = ["a b", "a+b", "é/ü=%25", "", None, "x:#?*'\"[]{}^\\~", "%2B", "\t", " 日本 "]


def _files(root: str) -> list[tuple[str, str]]:
    return [(os.path.relpath(d, root), f) for d, _, names in os.walk(root) for f in names if d != root]


def test_folders_are_those_of_spark_and_read_back_alike(spark, scratch):
    rows = [(f"S{i}", "t", artist, [1994, 0, None][i % 3], 1.5) for i, artist in enumerate(ARTISTS)]
    songs = spark.createDataFrame(rows, SONG)
    write_star_table(songs.withColumn("title", songs.song_id), f"{scratch}/a", "songs")
    path = write_star_table(songs, f"file://{scratch}/a/", "songs")
    write_table(songs, f"{scratch}/b/songs", ["year", "artist_id"])
    ours = _files(f"{scratch}/a/songs")
    assert all(name.endswith(".gz.parquet") for _, name in ours)  # Hadoop adds a checksum file, and a process, to each
    assert {folder for folder, _ in ours} == {folder for folder, name in _files(f"{scratch}/b/songs")}
    expected = {tuple(r) for r in spark.read.schema(stored_schema("songs")).parquet(f"{scratch}/b/songs").collect()}
    assert {tuple(r) for r in spark.read.schema(stored_schema("songs")).parquet(path).collect()} == expected
    for root in ("a", "b"):
        back = read_star_table(spark, f"{scratch}/{root}", "songs").collect()
        assert len(back) == len(rows) and {tuple(r) for r in back} == expected
    assert {r.song_id for r in read_slice(spark, f"{scratch}/a", "songs", 1994).collect()} == {"S0", "S3", "S6"}
    assert os.listdir(f"{scratch}/a") == ["songs"]


def test_audit_sees_files_outside_their_folders(spark, scratch):
    songs = spark.createDataFrame([("S1", "t", "A1", 1994, 1.5)], SONG)
    write_star_table(songs, scratch, "songs")
    assert [tuple(r) for r in audit_star(spark, scratch, ["songs"]).collect()] == [("songs", 1, True)]
    write_table(songs.drop("year", "artist_id"), f"{scratch}/songs/1994", mode="append")
    assert [tuple(r) for r in audit_star(spark, scratch, ["songs"]).collect()] == [("songs", 2, False)]


def test_many_folders_are_listed_and_read_inside_the_tasks(spark, scratch):
    rows = [(f"S{i}", "a+b %41", f"A {i % 40}/é", 1990 + i % 3, None if i == 5 else 1.5) for i in range(200)]
    write_star_table(spark.createDataFrame(rows, SONG), scratch, "songs")
    stored = read_star_table(spark, scratch, "songs", "path")
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan and "MapInArrow" in plan
    back = stored.collect()
    assert sorted((r.song_id, r.title, r.artist_id, r.year, r.duration) for r in back if r.duration) == sorted(r for r in rows if r[4])
    assert len(back) == 200 and len({r.path for r in back}) == 120
    assert all(r.path.startswith(f"file://{scratch}/songs/year={r.year}/artist_id=") for r in back)
