"""JSON file-tree readers, raw-text parsing, quarantine reasons and the catalog merge."""

from __future__ import annotations

import pytest

import json
import os
from encore.sources.json_files import read_catalog_files, read_log_files
from encore.sources.storage import write_table


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_catalog_tree_reads_every_file_with_declared_schema(spark, scratch):
    # Made-up catalog files: one good, one with a word for year, one truncated.
    good = {"artist_id": "AR1", "duration": 1.5, "song_id": "SO1", "title": "Café", "year": 1999, "num_songs": 1}
    _write(f"{scratch}/song_data/A/B/C/TRABC1.json", json.dumps(good))
    _write(f"{scratch}/song_data/A/B/D/TRABD2.json", json.dumps({**good, "song_id": "SO2", "year": "nineteen"}))
    _write(f"{scratch}/song_data/X/Y/Z/TRXYZ3.json", '{"artist_id": "AR3", "dura')
    rows = {r.track_id: r for r in read_catalog_files(spark, scratch).collect()}
    assert set(rows) == {"TRABC1", "TRABD2", "TRXYZ3"}
    assert rows["TRABC1"].title == "Café" and rows["TRABC1"].year == 1999
    assert rows["TRABD2"].year is None and rows["TRABD2"].song_id == "SO2"
    assert all(v is None for k, v in rows["TRXYZ3"].asDict().items() if k != "track_id")


def test_log_layouts_read_the_same_rows(spark, scratch):
    line = json.dumps({"userId": "7", "page": "NextSong", "ts": 1700000000000, "userAgent": '"Mozilla"'})
    _write(f"{scratch}/flat/log_data/2023-11-14-events.json", line + "\n" + line.replace('"7"', '"8"') + "\n")
    _write(f"{scratch}/nested/log_data/2023/11/2023-11-14-events.json", line + "\n" + line.replace('"7"', '"8"') + "\n")
    flat = read_log_files(spark, f"{scratch}/flat", "flat")
    nested = read_log_files(spark, f"{scratch}/nested", "nested")
    assert sorted(r.userId for r in flat.collect()) == sorted(r.userId for r in nested.collect()) == ["7", "8"]
    assert {r.log_file for r in nested.collect()} == {"log_data/2023/11/2023-11-14-events.json"}
    assert flat.first().userAgent == '"Mozilla"'
    inferred = read_log_files(spark, f"{scratch}/flat", "flat", infer=True)
    assert set(inferred.columns) >= {"userId", "page", "ts", "log_file"}


def test_a_failed_publication_leaves_the_old_version(spark, scratch):
    from pyspark.sql import functions as F

    from encore.sources.storage import publish, read_published

    root = f"{scratch}/catalog"
    assert publish(spark.range(3), root).count() == 3
    with pytest.raises(Exception, match="broken"):
        publish(spark.range(5).select(F.when(F.col("id") > 2, F.raise_error(F.lit("broken"))).otherwise(F.col("id")).alias("id")), root)
    assert read_published(spark, root).count() == 3
    assert publish(spark.range(4), root).count() == 4


def test_a_heavy_folder_is_written_by_several_tasks(spark, scratch):
    rows = spark.range(4000).selectExpr("id", "if(id < 3000, NULL, 'AR' || id % 50) AS artist_id", "if(id < 3000, 0, 1990) AS year")
    write_table(rows, f"{scratch}/songs", ["year", "artist_id"], folder_tasks=16, split_rows=100)

    def files(folder: str) -> int:
        return sum(name.endswith(".parquet") for name in os.listdir(f"{scratch}/songs/{folder}"))

    assert files("year=0/artist_id=__HIVE_DEFAULT_PARTITION__") > 4
    assert files("year=1990/artist_id=AR7") == 1
    assert spark.read.parquet(f"{scratch}/songs").count() == 4000
