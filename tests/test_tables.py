"""Stored-table jobs and raw-delivery jobs against DuckDB statements of the same results."""

from __future__ import annotations

import pytest
from encore.plans import star_jobs
from encore.plans import table_jobs as TJ


def test_written_files_are_gzip(spark, sf001):
    rows = TJ.sink_gzip(spark, sf001).collect()
    assert [r.compression for r in rows] == ["gz"]
    assert rows[0].rows == star_jobs.dim_songs(spark, sf001).count()
