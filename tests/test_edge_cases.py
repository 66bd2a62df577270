"""Row-level semantics of the star builders on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F
from encore.operators import star
from encore.plans import pipelines
from encore.sources.storage import read_slice, read_star_table, write_star_table
from tests.rows import catalog_rows, log_rows


def test_user_with_two_levels_gives_two_rows_and_visitors_are_absent(spark):
    log = log_rows(
        spark,
        {"userId": "1", "level": "free", "ts": 1},
        {"userId": "1", "level": "paid", "ts": 2},
        {"userId": "2", "page": "Home"},
        {"userId": "3", "page": "nextsong"},
    )
    users = star.dim_users(log).collect()
    assert sorted((u.user_id, u.level) for u in users) == [("1", "free"), ("1", "paid")]


def test_artist_with_two_spellings_gives_two_rows(spark):
    catalog = catalog_rows(spark, {"artist_name": "Band"}, {"artist_name": "BAND "}, {"artist_name": "Band"})
    assert star.dim_artists(catalog).count() == 2


def test_repeated_play_gives_two_time_rows_and_one_fact(spark):
    log = log_rows(spark, {"ts": 5}, {"ts": 5})
    catalog = catalog_rows(spark, {})
    assert star.dim_time(log).count() == 2
    assert star.fact_songplays(log, catalog).count() == 1


def test_shared_title_credits_every_song_and_only_exact_titles_match(spark):
    catalog = catalog_rows(spark, {"song_id": "S1", "title": "Intro"}, {"song_id": "S2", "title": "Intro"})
    log = log_rows(spark, {"song": "Intro", "ts": 1}, {"song": "intro", "ts": 2}, {"song": None, "ts": 3})
    facts = star.fact_songplays(log, catalog).collect()
    assert sorted(f.song_id for f in facts) == ["S1", "S2"]


def test_duplicate_catalog_record_gives_one_song_and_two_facts(spark):
    catalog = catalog_rows(spark, {"song_id": "S1"}, {"song_id": "S1"})
    log = log_rows(spark, {})
    assert star.dim_songs(catalog).count() == 1
    assert star.fact_songplays(log, catalog).count() == 2


def test_fact_ids_are_unique_across_partitions(spark):
    catalog = catalog_rows(spark, {})
    log = log_rows(spark, *[{"ts": i} for i in range(200)]).repartition(7)
    ids = star.fact_songplays(log, catalog).select("songplay_id")
    assert ids.count() == ids.distinct().count() == 200


def test_calendar_fields_are_utc_whatever_the_session_zone(spark):
    log = log_rows(spark, {"ts": 1543109954796}, {"ts": 1546214400000}, {"ts": None})
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = star.dim_time(log).select(
            F.unix_millis("start_time").alias("ms"), "hour", "day", "week", "month", "year", "weekday"
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    got = {r.ms: r for r in rows}
    a = got[1543109954796]
    assert (a.hour, a.day, a.week, a.month, a.year, a.weekday) == (1, 25, 47, 11, 2018, 1)
    b = got[1546214400000]
    assert (b.hour, b.day, b.week, b.month, b.year, b.weekday) == (0, 31, 1, 12, 2018, 2)
    n = got[None]
    assert (n.hour, n.day, n.week, n.month, n.year, n.weekday) == (None,) * 6


def test_millisecond_part_is_kept(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    row = star.dim_time(log_rows(spark, {"ts": 1706035390234})).first()
    assert row.start_time == dt.datetime(2024, 1, 23, 18, 43, 10, 234000)


def test_sentinels_pass_unchanged(spark):
    catalog = catalog_rows(spark, {"year": 0, "artist_location": "", "artist_latitude": None})
    song = star.dim_songs(catalog).first()
    artist = star.dim_artists(catalog).first()
    assert song.year == 0 and artist.location == "" and artist.latitude is None
    user = star.dim_users(log_rows(spark, {"userId": ""})).first()
    assert user.user_id == ""


def test_year_slices_keep_all_columns_and_allow_absent_years(spark, scratch):
    catalog = catalog_rows(spark, {"song_id": "S1", "year": 1994}, {"song_id": "S2", "year": 2000})
    write_star_table(star.dim_songs(catalog), scratch, "songs")
    present = read_slice(spark, scratch, "songs", 1994)
    assert present.columns == ["song_id", "title", "duration", "year", "artist_id"]
    assert [r.song_id for r in present.collect()] == ["S1"]
    assert read_slice(spark, scratch, "songs", 1800).count() == 0


def test_empty_fact_table_reads_back_with_its_schema(spark, scratch):
    log = log_rows(spark, {"song": "No Such Song"})
    catalog = catalog_rows(spark, {})
    counts = {r.table_name: r.row_count for r in pipelines.activity_to_star(spark, log, catalog, scratch).collect()}
    assert counts["songplays"] == 0
    facts = read_star_table(spark, scratch, "songplays")
    assert facts.count() == 0 and facts.columns[-2:] == ["year", "month"]
    audit = {r.table_name: (r.rows, r.schema_ok) for r in pipelines.audit_star(spark, scratch, ["songplays", "users"]).collect()}
    assert audit["songplays"] == (0, True)


def test_null_and_empty_artist_share_one_folder_and_read_back_null(spark, scratch):
    catalog = catalog_rows(spark, {"song_id": "S1", "artist_id": None}, {"song_id": "S2", "artist_id": ""})
    write_star_table(star.dim_songs(catalog), scratch, "songs")
    back = read_star_table(spark, scratch, "songs").collect()
    assert sorted(r.song_id for r in back) == ["S1", "S2"]
    assert {r.artist_id for r in back} == {None}


def test_overwrite_replaces_stale_partitions_and_files_are_gzip(spark, scratch):
    first = catalog_rows(spark, {"song_id": "S1", "year": 1990}, {"song_id": "S2", "year": 1991})
    write_star_table(star.dim_songs(first), scratch, "songs")
    second = catalog_rows(spark, {"song_id": "S3", "year": 1992})
    write_star_table(star.dim_songs(second), scratch, "songs")
    folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(scratch, "songs", "year=*")))
    assert folders == ["year=1992"]
    files = glob.glob(os.path.join(scratch, "songs", "**", "*.parquet"), recursive=True)
    assert files and all(f.endswith(".gz.parquet") for f in files)


def test_command_line_rebuild_from_json(spark, scratch):
    import json as _json

    from encore.__main__ import main

    # Made-up delivery: one catalog file and one daily log file.
    os.makedirs(f"{scratch}/in/song_data/A/B/C", exist_ok=True)
    with open(f"{scratch}/in/song_data/A/B/C/TRABC.json", "w") as fh:
        fh.write(_json.dumps({"song_id": "S1", "title": "Song A", "artist_id": "AR1", "year": 2001, "duration": 1.0}))
    os.makedirs(f"{scratch}/in/log_data", exist_ok=True)
    with open(f"{scratch}/in/log_data/2023-11-14-events.json", "w") as fh:
        fh.write(_json.dumps({"page": "NextSong", "song": "Song A", "ts": 1700000000000, "userId": "9"}) + "\n")
    main(["rebuild", "--input", f"file://{scratch}/in/", "--output", f"file://{scratch}/out"])
    counts = {t: read_star_table(spark, f"{scratch}/out", t).count() for t in ["songs", "artists", "users", "time", "songplays"]}
    assert counts == {"songs": 1, "artists": 1, "users": 1, "time": 1, "songplays": 1}


def test_hot_titles_are_split_without_changing_the_pairs(spark):
    catalog = catalog_rows(spark, {"song_id": "S1", "title": "Intro"}, {"song_id": "S2", "title": "Intro"},
                           {"song_id": "S3", "title": "Other"}, {"song_id": "S4", "title": None})
    rows = [{"song": "Intro", "ts": i, "userId": str(i % 7)} for i in range(300)]
    rows += [{"song": "Other", "ts": i} for i in range(20)] + [{"song": None, "ts": 1}, {"song": "Missing", "ts": 2}]
    log = log_rows(spark, *rows)
    hot = star.hot_titles(star.filter_plays(log), parts=6)
    assert hot == {"Intro": 6}
    plays = star.distinct_plays(log)
    split = star.match_titles(plays, catalog, ["song_id"], hot=hot).select("ts", "userId", "song_id")
    plain = star.match_titles(plays, catalog, ["song_id"]).select("ts", "userId", "song_id")
    assert split.count() == 620
    assert sorted(split.collect()) == sorted(plain.collect())
    facts = star.fact_songplays(log, catalog, parts=6)
    assert facts.count() == 620 and facts.select("songplay_id").distinct().count() == 620


def test_dynamic_overwrite_replaces_only_written_partitions(spark, scratch):
    from encore.sources.storage import read_table, write_table

    first = spark.createDataFrame([(2023, 11, "a"), (2023, 12, "b")], "year int, month int, v string")
    write_table(first, f"{scratch}/t", ["year", "month"])
    second = spark.createDataFrame([(2023, 12, "c")], "year int, month int, v string")
    write_table(second, f"{scratch}/t", ["year", "month"], dynamic=True)
    rows = sorted((r.year, r.month, r.v) for r in read_table(spark, f"{scratch}/t").collect())
    assert rows == [(2023, 11, "a"), (2023, 12, "c")]
