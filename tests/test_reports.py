"""Catalog and fact reports against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from encore.plans import catalog_jobs as C
from encore.plans import fact_jobs as FJ
from tests.helpers import assert_same

CASES = [
    (C.artist_canonical, C.ARTIST_CANONICAL_SQL, ()),
    (C.catalog_quality_report, C.CATALOG_QUALITY_REPORT_SQL, ()),
    (C.songs_per_release_year, C.SONGS_PER_RELEASE_YEAR_SQL, ()),
    (C.artist_geo_cells, C.ARTIST_GEO_CELLS_SQL, ()),
    (FJ.plays_per_artist_month, FJ.PLAYS_PER_ARTIST_MONTH_SQL, ()),
    (FJ.top_songs_per_month, FJ.TOP_SONGS_PER_MONTH_SQL, ()),
    (FJ.top_artists_by_listeners, FJ.TOP_ARTISTS_BY_LISTENERS_SQL, ()),
    (FJ.plays_per_song, FJ.PLAYS_PER_SONG_SQL, ()),
    (FJ.users_by_level_gender, FJ.USERS_BY_LEVEL_GENDER_SQL, ()),
    (FJ.user_subtotals, FJ.USER_SUBTOTALS_SQL, ()),
    (FJ.unmatched_plays, FJ.UNMATCHED_PLAYS_SQL, ()),
    (FJ.ambiguous_titles, FJ.AMBIGUOUS_TITLES_SQL, ()),
    (FJ.match_title_and_artist, FJ.MATCH_TITLE_AND_ARTIST_SQL, ("songplay_id",)),
    (FJ.songplay_stable_id, FJ.SONGPLAY_STABLE_ID_SQL, ("songplay_id",)),
    (FJ.length_duration_mismatch, FJ.LENGTH_DURATION_MISMATCH_SQL, ()),
    (FJ.songplays_level_as_of, FJ.SONGPLAYS_LEVEL_AS_OF_SQL, ("songplay_id",)),
    (FJ.approx_top_songs, FJ.APPROX_TOP_SONGS_SQL, ()),
]

ORDERED = [
    (C.songs_overview, C.SONGS_OVERVIEW_SQL),
    (FJ.plays_per_song_level, FJ.PLAYS_PER_SONG_LEVEL_SQL),
]


@pytest.mark.parametrize("job,sql,ignore", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql, ignore):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), sql, data_dir, ignore=ignore)


@pytest.mark.parametrize("job,sql", ORDERED, ids=[c[0].__name__ for c in ORDERED])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql_in_order(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), sql, data_dir, ordered=True)


def test_facts_with_periods_keep_their_ids_apart(spark, odd):
    found = FJ.songplays_level_as_of(spark, odd)
    assert found.select("songplay_id").distinct().count() == found.count()
