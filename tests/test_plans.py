"""Plan shape: native expressions, pushdown into the scan, pruned partitions, bucketed windows."""

from __future__ import annotations

import re

import pytest

from encore.operators import activity, star
from encore.plans import fact_jobs, star_jobs
from encore.sources.storage import read_slice, write_star_table
from encore.sources.tables import catalog_records, listen_events


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_star_builders_run_no_python(spark, sf001):
    for df in (star_jobs.fact_songplays(spark, sf001), star_jobs.dim_time(spark, sf001)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_year_filter_reaches_the_scan_and_columns_are_pruned(spark, sf001):
    plan = _plan(fact_jobs.plays_per_song(spark, sf001, 2023))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(ts,", plan)
    scan = [line for line in plan.splitlines() if "listen_events" in line and "ReadSchema" in line]
    assert scan and all("registration" not in s and "method" not in s for s in scan)


def test_slices_prune_partitions(spark, sf001, scratch):
    write_star_table(star.dim_time(listen_events(spark, sf001)), scratch, "time")
    plan = _plan(read_slice(spark, scratch, "time", 2024, 1))
    assert re.search(r"PartitionFilters: \[[^\]]*year", plan)


def test_per_listener_windows_are_bucketed(spark, sf001):
    plan = _plan(activity.sessionize_by_gap(listen_events(spark, sf001)))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    big = [w for w in windows if "lag(" in w]
    assert big and all("__seq_bucket" in w for w in big)


def test_catalog_is_not_forced_into_a_broadcast(spark, sf001):
    df = star.fact_songplays(listen_events(spark, sf001), catalog_records(spark, sf001))
    logical = df._jdf.queryExecution().analyzed().toString()
    assert "broadcast" not in logical.lower()


def test_hot_titles_take_the_salted_join(spark, sf001):
    log, catalog = listen_events(spark, sf001), catalog_records(spark, sf001)
    hot = star.hot_titles(star.filter_plays(log), parts=400)
    assert hot
    plan = _plan(star.match_titles(star.distinct_plays(log), catalog, ["song_id"], hot=hot))
    joins = [line for line in plan.splitlines() if "Join" in line and "__part" in line]
    assert joins, "the hot titles are joined on (title, part)"
    assert "Union" not in plan and plan.count("listen_events.parquet") == 1


@pytest.mark.parametrize("report", [activity.exact_duplicate_events, activity.log_quality_report, activity.approx_session_length_quantiles, activity.listening_seconds_per_user, activity.session_summary, activity.back_to_back_repeats, activity.gap_sessions])
def test_whole_rows_are_grouped_where_equal_ones_have_met(spark, sf001, report):
    plan = _plan(report(listen_events(spark, sf001)))
    scan_side = plan[plan.rindex("Aggregate(") :]
    assert "REPARTITION_BY_COL" in scan_side
