"""Queries without an exact SQL statement, against brute force over the sample tables."""

from __future__ import annotations

import unicodedata

import pandas as pd

from encore.plans import activity_jobs, fact_jobs, star_jobs


def _plays(data_dir: str) -> pd.DataFrame:
    log = pd.read_parquet(f"{data_dir}/listen_events.parquet")
    return log[log["page"] == "NextSong"]


def test_approx_daily_listeners_within_bounds(spark, sf01):
    plays = _plays(sf01)
    plays = plays[plays["ts"].notna() & (plays["userId"].fillna("") != "")]
    day = pd.to_datetime(plays["ts"], unit="ms").dt.date
    exact = plays.groupby(day)["userId"].nunique()
    counts = plays.groupby(day).size()
    got = {r.event_date: r for r in activity_jobs.approx_daily_listeners(spark, sf01).collect()}
    assert set(got) == set(exact.index)
    for d, n in exact.items():
        est = got[d].listeners
        assert got[d].plays == counts[d]
        assert est <= got[d].plays
        assert abs(est - n) <= (5 if n < 100 else 0.05 * n)


def test_approx_session_quantiles_are_observed_values_near_their_rank(spark, sf01):
    plays = _plays(sf01).drop_duplicates()
    sizes = plays.groupby(["userId", "sessionId"], dropna=False).size().sort_values().to_list()
    n = len(sizes)
    got = {r.quantile: r.plays for r in activity_jobs.approx_session_length_quantiles(spark, sf01).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99]
    for q, v in got.items():
        assert v in sizes
        ranks = [i + 1 for i, s in enumerate(sizes) if s == v]
        assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def _norm(s):
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", s).casefold().split())


def test_title_normalized_match_against_brute_force(spark, odd):
    log = pd.read_parquet(f"{odd}/listen_events.parquet")
    plays = log[log["page"] == "NextSong"][
        ["ts", "userId", "level", "song", "artist", "sessionId", "location", "userAgent"]
    ].drop_duplicates()
    catalog = pd.read_parquet(f"{odd}/catalog_records.parquet")
    plays = plays[plays["song"].notna()].assign(key=lambda d: d["song"].map(_norm))
    cat = catalog[catalog["title"].notna()].assign(key=lambda d: d["title"].map(_norm))
    pairs = plays.merge(cat[["key", "title", "track_id"]], on="key")
    want = sorted(
        zip(pairs["track_id"], pairs["userId"].fillna(""), pairs["ts"].fillna(-1).astype("int64"),
            ["exact" if a == b else "normalized" for a, b in zip(pairs["song"], pairs["title"])])
    )
    got_df = fact_jobs.title_normalized_match(spark, odd)
    rows = got_df.selectExpr("track_id", "coalesce(user_id, '') u", "coalesce(unix_millis(start_time), -1) t", "match_kind").collect()
    got = sorted((r.track_id, r.u, r.t, r.match_kind) for r in rows)
    assert got == want
    assert got_df.select("songplay_id").distinct().count() == got_df.count()
    exact = star_jobs.fact_songplays(spark, odd).count()
    assert sum(1 for g in got if g[3] == "exact") == exact
