"""The star builders against DuckDB statements of the same results, over the sample tables."""

from __future__ import annotations

import pytest

from encore.plans import star_jobs
from tests.helpers import assert_same

CASES = [
    (star_jobs.dim_songs, star_jobs.DIM_SONGS_SQL, ()),
    (star_jobs.dim_artists, star_jobs.DIM_ARTISTS_SQL, ()),
    (star_jobs.dim_users, star_jobs.DIM_USERS_SQL, ()),
    (star_jobs.dim_time, star_jobs.DIM_TIME_SQL, ()),
    (star_jobs.fact_songplays, star_jobs.FACT_SONGPLAYS_SQL, ("songplay_id",)),
    (star_jobs.filter_plays, star_jobs.FILTER_PLAYS_SQL, ()),
    (star_jobs.join_plays_to_catalog, star_jobs.JOIN_PLAYS_TO_CATALOG_SQL, ()),
    (star_jobs.epoch_millis_to_timestamp_job, star_jobs.EPOCH_MILLIS_TO_TIMESTAMP_SQL, ()),
    (star_jobs.distinct_log_rows, star_jobs.DISTINCT_LOG_ROWS_SQL, ()),
    (star_jobs.songs_partition_folders, star_jobs.SONGS_PARTITION_FOLDERS_SQL, ()),
]


@pytest.mark.parametrize("job,sql,ignore", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql, ignore):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), sql, data_dir, ignore=ignore)


def test_songplay_ids_unique(spark, odd):
    df = star_jobs.fact_songplays(spark, odd)
    stats = df.selectExpr("count(*) AS n", "count(DISTINCT songplay_id) AS d").first()
    assert stats.n == stats.d > 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_fact_with_split_titles_matches_sql(spark, request, folder):
    from encore.operators import star
    from encore.sources.tables import catalog_records, listen_events

    data_dir = request.getfixturevalue(folder)
    log, catalog = listen_events(spark, data_dir), catalog_records(spark, data_dir)
    assert star.hot_titles(star.filter_plays(log), parts=100)
    facts = star.fact_songplays(log, catalog, parts=100)
    assert_same(facts, star_jobs.FACT_SONGPLAYS_SQL, data_dir, ignore=("songplay_id",))
    assert facts.select("songplay_id").distinct().count() == facts.count()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_unmatched_plays_match_sql(spark, request, folder):
    from encore.operators import facts
    from encore.plans import fact_jobs
    from encore.sources.tables import catalog_records, listen_events

    data_dir = request.getfixturevalue(folder)
    log, catalog = listen_events(spark, data_dir), catalog_records(spark, data_dir)
    got = facts.unmatched_plays(log, catalog)
    assert_same(got, fact_jobs.UNMATCHED_PLAYS_SQL, data_dir)
