"""Delivered files, updates of a published star, erased listeners and the wide fact table."""

from __future__ import annotations

import os

from encore.plans import fact_jobs, table_jobs
from encore.plans.pipelines import apply_deliveries, publish_star
from encore.sources.storage import published_path
from encore.sources.tables import catalog_json, catalog_records, listen_events, log_json
from tests.helpers import assert_same


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_deliveries_applied_again_change_nothing(spark, sf001, scratch):
    log = listen_events(spark, sf001)
    first = publish_star(spark, log, catalog_records(spark, sf001), scratch)
    deliveries = catalog_json(spark, sf001), log_json(spark, sf001)
    changed = apply_deliveries(spark, log, *deliveries, scratch).collect()
    assert published_path(spark, scratch) != first and sum(r.rows_added for r in changed) > 0
    assert all(r.rows_after == r.rows_before + r.rows_added - r.rows_removed for r in changed)
    again = apply_deliveries(spark, log, *deliveries, scratch).collect()
    assert all((r.rows_added, r.rows_removed) == (0, 0) for r in again)
    assert {r.table_name: r.rows_after for r in again} == {r.table_name: r.rows_after for r in changed}


def test_cancelled_listeners_are_erased(spark, sf001):
    assert_same(table_jobs.erase_cancelled_listeners(spark, sf001), table_jobs.ERASE_CANCELLED_LISTENERS_SQL, sf001)


def test_enriched_facts(spark, odd):
    assert_same(fact_jobs.songplays_enriched(spark, odd), fact_jobs.SONGPLAYS_ENRICHED_SQL, odd, ignore=("songplay_id",))
