"""Reloading chosen months leaves every other partition as it was."""

from __future__ import annotations

import glob
import os

from encore.operators import star
from encore.plans import pipelines
from encore.sources.storage import read_star_table
from tests.rows import catalog_rows, log_rows

NOV = 1699000000000  # 2023-11-03
DEC = 1702000000000  # 2023-12-08
JAN = 1705000000000  # 2024-01-11


def _files(root: str, table: str, part: str) -> dict[str, tuple[int, float]]:
    out = {}
    for p in glob.glob(os.path.join(root, table, part, "*.parquet")):
        st = os.stat(p)
        out[os.path.basename(p)] = (st.st_size, st.st_mtime)
    return out


def test_only_listed_months_change(spark, scratch):
    catalog = catalog_rows(spark, {})
    log = log_rows(spark, {"ts": NOV}, {"ts": DEC}, {"ts": DEC + 1}, {"ts": JAN})
    root = os.path.join(scratch, "star")
    pipelines.write_activity_tables(log, catalog, root)
    before_nov = _files(root, "songplays", "year=2023/month=11")
    before_time_nov = _files(root, "time", "year=2023/month=11")
    assert before_nov
    # New delivery: December gains a play, January's plays are gone.
    newer = log_rows(spark, {"ts": NOV}, {"ts": DEC}, {"ts": DEC + 1}, {"ts": DEC + 2})
    pipelines.reload_months(spark, newer, catalog, root, [(2023, 12), (2024, 1)], os.path.join(scratch, "staging"))
    assert _files(root, "songplays", "year=2023/month=11") == before_nov
    assert _files(root, "time", "year=2023/month=11") == before_time_nov
    facts = read_star_table(spark, root, "songplays")
    months = sorted((r.year, r.month) for r in facts.collect())
    assert months == [(2023, 11), (2023, 12), (2023, 12), (2023, 12)]
    assert facts.select("songplay_id").distinct().count() == 4
    assert read_star_table(spark, root, "time").where("year = 2024").count() == 0
    assert star.dim_time(newer).count() == read_star_table(spark, root, "time").count()
