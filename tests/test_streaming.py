"""Streaming jobs over small hand-made deliveries: exact results and restarts without double counting."""

from __future__ import annotations

import json
import os
import re

from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators import activity, star
from encore.streaming import log_streams as LS
from encore.streaming.batches import ensure_table, only_values, read_batches, write_batch
from tests.helpers import sortable
from tests.rows import catalog_rows, log_rows

DAY = 86_400_000
BASE = 1_700_000_000_000  # 2023-11-14


def _deliver(spark, landing: str, day: int, rows: list[dict], order: int) -> None:
    """Write one daily file of made-up log rows into the landing folder, newer than the ones before."""
    log_file = f"log_data/2023/11/2023-11-{14 + day:02d}-events.json"
    folder = os.path.join(landing, f"log_file={log_file.replace('/', '%2F')}")
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, "part-0.json")
    fields = [f.name for f in log_rows(spark, {}).schema.fields if f.name != "log_file"]
    with open(path, "w") as fh:
        for r in log_rows(spark, *rows).drop("log_file").collect():
            fh.write(json.dumps({k: r[k] for k in fields}) + "\n")
    stamp = 1_600_000_000 + order
    os.utime(path, (stamp, stamp))


def _days():
    return [
        [{"ts": BASE + 1000, "userId": "1", "level": "free"}, {"ts": BASE + 2000, "userId": "2"}],
        [{"ts": BASE + DAY + 5, "userId": "1", "level": "paid"}, {"ts": BASE + 3000, "userId": "2", "song": "Other"}],
        [{"ts": BASE + 2 * DAY, "userId": "1", "level": "free", "sessionId": 0},  # late relative to nothing
         {"ts": BASE + DAY + 5, "userId": "1", "level": "paid"},  # a repeated play, delivered again
         {"ts": None, "userId": "3"}],
    ]


def test_hourly_counts_survive_a_restart(spark, scratch):
    landing, out, cp = (os.path.join(scratch, n) for n in ("landing", "out", "cp"))
    days = _days()
    for i, rows in enumerate(days[:2]):
        _deliver(spark, landing, i, rows, i)
    LS.run_hourly_plays(LS.read_log_stream(spark, landing), out, cp)
    _deliver(spark, landing, 2, days[2], 2)
    final = LS.run_hourly_plays(LS.read_log_stream(spark, landing), out, cp)
    all_rows = log_rows(spark, *[r for d in days for r in d])
    want = (
        star.filter_plays(all_rows).where("ts IS NOT NULL")
        .groupBy(F.window(F.timestamp_millis("ts"), "1 hour").start.alias("window_start"))
        .count()
    )
    assert sorted((r.window_start, r.plays) for r in final.collect()) == sorted(tuple(r) for r in want.collect())


def test_latest_level_never_regresses_and_matches_batch(spark, scratch):
    landing, out, cp = (os.path.join(scratch, n) for n in ("landing", "out", "cp"))
    days = _days()
    for i, rows in enumerate(days):
        _deliver(spark, landing, i, rows, i)
        final = LS.run_latest_levels(LS.read_log_stream(spark, landing), out, cp)
    all_rows = log_rows(spark, *[r for d in days for r in d])
    want = activity.user_latest_level(all_rows)
    assert sortable(final.collect()) == sortable(want.collect())


def test_log_to_star_dedups_across_batches(spark, scratch):
    landing, out, cp = (os.path.join(scratch, n) for n in ("landing", "out", "cp"))
    days = _days()
    catalog = catalog_rows(spark, {"title": "Song A"})
    for i, rows in enumerate(days):
        _deliver(spark, landing, i, rows, i)
        facts = LS.run_log_to_star(LS.read_log_stream(spark, landing), catalog, out, cp)
    all_rows = log_rows(spark, *[r for d in days for r in d])
    want = star.fact_songplays(all_rows, catalog).drop("songplay_id")
    assert sortable(facts.drop("songplay_id").collect()) == sortable(want.collect())
    assert facts.select("songplay_id").distinct().count() == facts.count()
    time_rows = spark.read.parquet(os.path.join(out, "time")).count()
    assert time_rows == star.dim_time(all_rows).count()


def test_one_hour_watermark_drops_only_late_rows(spark, scratch):
    landing, out, cp = (os.path.join(scratch, n) for n in ("landing", "out", "cp"))
    # Day 3 carries a row three days late.  Spark drops a row once it is older than the watermark
    # the previous batch started with, so it is dropped here; rows within the watermark are counted.
    days = [
        [{"ts": BASE + 1000}, {"ts": BASE + 2000}],
        [{"ts": BASE + DAY}],
        [{"ts": BASE + 2 * DAY}],
        [{"ts": BASE + 3 * DAY}, {"ts": BASE + 5000}, {"ts": BASE + 3 * DAY - 1000}],
    ]
    for i, rows in enumerate(days):
        _deliver(spark, landing, i, rows, i)
    final = {r.window_start: r.plays for r in LS.run_hourly_plays(LS.read_log_stream(spark, landing), out, cp, "1 hour").collect()}
    exact = {r.window_start: r.plays for r in LS.run_hourly_plays(
        LS.read_log_stream(spark, landing), os.path.join(scratch, "out2"), os.path.join(scratch, "cp2"), "3 days").collect()}
    assert set(final) <= set(exact)
    assert all(final[h] <= exact[h] for h in final)
    assert sum(exact.values()) == 7 and sum(final.values()) == 6


def _stream_lines(spark, landing: str, order: int, lines: list[tuple]) -> None:
    """Deliver raw lines (log_file, line_no, line) as one more Parquet file."""
    folder = os.path.join(landing, f"{order:03d}")
    spark.createDataFrame(lines, LS.RAW_LINES).coalesce(1).write.parquet(folder)


def _line(**fields) -> str:
    return json.dumps({"page": "NextSong", "song": "Song A", "ts": BASE, "userId": "1"} | fields)


def test_late_and_repeated_plays_are_kept_once(spark, scratch):
    landing, out, cp = (os.path.join(scratch, n) for n in ("landing", "out", "cp"))
    catalog = catalog_rows(spark, {"title": "Song A"})
    days = [[{"ts": BASE + 9 * DAY}], [{"ts": BASE + 3 * DAY}, {"ts": BASE + 9 * DAY}], [{"ts": BASE + 40 * DAY}, {"ts": None}]]
    for i, rows in enumerate(days):  # the second day brings a play six days late and one again
        _deliver(spark, landing, i, rows, i)
        facts = LS.run_log_to_star(LS.read_log_stream(spark, landing), catalog, out, cp)
    again = LS.run_log_to_star(LS.read_log_stream(spark, landing), catalog, out, cp)
    assert facts.count() == again.count() == 4
    LS.add_plays(log_rows(spark, *days[1]), catalog, out, 1)  # the second batch runs again
    LS.add_plays(log_rows(spark, {"ts": BASE + 50 * DAY}), catalog, out, 2**21)
    ids = [r.songplay_id for r in spark.read.parquet(os.path.join(out, "songplays")).collect()]
    assert len(ids) == len(set(ids)) == 5 and min(ids) >= 0


def test_latest_levels_survive_restarts_without_new_files(spark, scratch):
    landing, out, cp = (os.path.join(scratch, n) for n in ("landing", "out", "cp"))
    _deliver(spark, landing, 0, [{"userId": "1"}, {"userId": "2"}], 0)
    _deliver(spark, landing, 1, [{"userId": "2", "ts": BASE + DAY, "level": "paid"}], 1)
    results = [sortable(LS.run_latest_levels(LS.read_log_stream(spark, landing), out, cp).collect()) for _ in range(3)]
    assert len(results[0]) == 2 and results[0] == results[1] == results[2]
    assert spark.read.parquet(out).where("batch = 1").count() == 1  # only the changed listener is written


def test_a_file_listed_again_adds_only_new_lines(spark, scratch):
    catalog = catalog_rows(spark, {"title": "Song A"})
    landing, records, star_root = (os.path.join(scratch, n) for n in ("landing", "records", "star"))
    first = [("a", 1, _line()), ("a", 2, _line(ts=BASE + 1)), ("a", 3, "{broken")]
    deliveries = [first, first + [("a", 4, _line(ts=BASE + 2)), ("a", 5, _line())], [("b", 1, _line())]]  # file b repeats a play of file a
    for i, lines in enumerate(deliveries):
        _stream_lines(spark, landing, i, lines)
        parsed = LS.run_line_ingest(LS.read_line_stream(spark, landing + "/*"), records, os.path.join(scratch, "cp1"))
        files = LS.run_incremental_ingest(LS.read_line_stream(spark, landing + "/*"), catalog, star_root, os.path.join(scratch, "cp2"))
    assert parsed.count() == 6
    assert sorted(tuple(r) for r in files.collect()) == [("a", 5, 1, 3, 3), ("b", 1, 0, 1, 1)]  # the play on lines 1 and 5 counts once
    assert spark.read.parquet(os.path.join(star_root, "songplays")).count() == 3
    assert spark.read.parquet(os.path.join(star_root, "time")).count() == 5


def test_stored_plays_are_read_for_the_months_of_a_batch_only(spark, scratch):
    schema = T.StructType([T.StructField(n, T.IntegerType()) for n in ("k", "year", "month")])
    rows = spark.createDataFrame([(1, 2023, 11), (2, 2023, 12), (3, 2024, 1), (4, None, None)], schema)
    ensure_table(spark, scratch + "/t", schema, ["year", "month"])
    write_batch(rows, scratch + "/t", 0, ["year", "month"])
    stored = read_batches(spark, scratch + "/t", schema, ["year", "month"])
    for batch, kept in (("k = 2", [2]), ("k IN (1, 4)", [1, 4]), ("k > 9", []), ("k > 0", [1, 2, 3, 4])):
        part = only_values(stored, rows.where(batch), ["year", "month"])
        assert sorted(r.k for r in part.collect()) == kept
    plan = only_values(stored, rows.where("k = 2"), ["year", "month"])._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*month#\d+ = 12", plan)


def test_sessions_survive_restarts_and_late_plays(spark, scratch):
    landing = os.path.join(scratch, "landing")
    minute, start = 60_000, BASE - BASE % DAY
    at = lambda day, minutes: {"ts": start + day * DAY + minutes * minute, "userId": "1"}
    days = [  # made-up plays; later files bring late ones that join, lengthen or repeat sessions
        [at(0, 0), at(0, 10), at(0, 70), {**at(0, 1439), "userId": "2"}],
        [at(0, 40), at(1, 5), {**at(1, 1), "userId": "2"}, at(0, 40), {"ts": None, "userId": "3"}, {**at(1, 7), "userId": ""}],
        [{**at(2, 0), "page": "Home"}],
        [at(0, 1000), at(3, 0), at(3, 30), at(1, 36)],
        [at(1, 35), at(4, 0)],
        [at(5, 0), at(5, 31)],
    ]
    rows = log_rows(spark, *[{**r, "log_file": f"log_data/2023/11/2023-11-{14 + d:02d}-events.json"} for d, day in enumerate(days) for r in day])
    want = sorted((r.user_id, r.started, r.ended, r.plays) for r in activity.sessionize_by_gap(rows).collect())
    assert len(want) == 8
    for stops in ([6], [1, 2, 3, 4, 5, 6]):
        landing, out, cp = (os.path.join(scratch, f"{name}{len(stops)}") for name in ("landing", "out", "cp"))
        done = 0
        for stop in stops:
            for day in range(done, stop):
                _deliver(spark, landing, day, days[day], day)
            done = stop
            found = LS.run_gap_sessions(LS.read_log_stream(spark, landing, 2), out, cp)
        assert sorted(tuple(r) for r in found.collect()) == want
    closed = spark.read.parquet(os.path.join(out, "closed")).count()
    assert closed == 4  # plays of the last three days can still change


def test_each_batch_finds_its_sessions_once(spark, scratch, monkeypatch):
    plans = {}

    def write(df, root, batch_id, *parts):
        plans[os.path.basename(root)] = df._jdf.queryExecution().optimizedPlan().toString()
        write_batch(df, root, batch_id, *parts)

    monkeypatch.setattr(LS, "write_batch", write)
    _deliver(spark, scratch + "/landing", 0, [{"ts": BASE, "userId": "1"}], 0)
    found = LS.run_gap_sessions(LS.read_log_stream(spark, scratch + "/landing"), scratch + "/out", scratch + "/cp")
    assert found.count() == 1
    assert "Window" in plans["closed"] and "Window" not in plans["open"]


def test_months_of_a_batch_are_found_without_telling_plays_apart(spark, scratch, monkeypatch):
    plans = []

    def values(stored, rows, columns):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return only_values(stored, rows, columns)

    monkeypatch.setattr(LS, "only_values", values)
    _deliver(spark, scratch + "/landing", 0, [{"ts": BASE, "userId": "1", "song": "Song A"}], 0)
    LS.run_log_to_star(LS.read_log_stream(spark, scratch + "/landing"), catalog_rows(spark, {"title": "Song A"}), scratch + "/out", scratch + "/cp")
    assert plans and not any("Aggregate" in plan for plan in plans)


def test_a_batch_of_many_parts_is_written_as_few_files(spark, scratch):
    write_batch(spark.range(1000).repartition(50), scratch, 3)
    files = [name for name in os.listdir(f"{scratch}/batch=3") if name.endswith(".parquet")]
    assert len(files) <= spark.sparkContext.defaultParallelism
    assert spark.read.parquet(scratch).where("batch = 3").distinct().count() == 1000
