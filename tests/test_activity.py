"""Activity-log reports against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from encore.plans import activity_jobs as J
from tests.helpers import assert_same

CASES = [
    (J.plays_by_weekday_hour, J.PLAYS_BY_WEEKDAY_HOUR_SQL),
    (J.daily_active_listeners, J.DAILY_ACTIVE_LISTENERS_SQL),
    (J.monthly_active_listeners_by_level, J.MONTHLY_ACTIVE_LISTENERS_BY_LEVEL_SQL),
    (J.level_changes, J.LEVEL_CHANGES_SQL),
    (J.user_level_history, J.USER_LEVEL_HISTORY_SQL),
    (J.session_summary, J.SESSION_SUMMARY_SQL),
    (J.sessionize_by_gap, J.SESSIONIZE_BY_GAP_SQL),
    (J.listening_seconds_per_user, J.LISTENING_SECONDS_PER_USER_SQL),
    (J.log_quality_report, J.LOG_QUALITY_REPORT_SQL),
    (J.exact_duplicate_events, J.EXACT_DUPLICATE_EVENTS_SQL),
    (J.late_log_rows, J.LATE_LOG_ROWS_SQL),
    (J.anonymous_traffic_daily, J.ANONYMOUS_TRAFFIC_DAILY_SQL),
    (J.user_agent_families, J.USER_AGENT_FAMILIES_SQL),
    (J.page_counts_daily, J.PAGE_COUNTS_DAILY_SQL),
    (J.plays_by_location, J.PLAYS_BY_LOCATION_SQL),
    (J.user_latest_level, J.USER_LATEST_LEVEL_SQL),
    (J.time_distinct, J.TIME_DISTINCT_SQL),
    (J.first_last_play_per_user, J.FIRST_LAST_PLAY_PER_USER_SQL),
    (J.back_to_back_repeats, J.BACK_TO_BACK_REPEATS_SQL),
    (J.registration_cohort_activity, J.REGISTRATION_COHORT_ACTIVITY_SQL),
    (J.listener_retention_weekly, J.LISTENER_RETENTION_WEEKLY_SQL),
    (J.upgrade_funnel, J.UPGRADE_FUNNEL_SQL),
    (J.sessions_per_day_by_level, J.SESSIONS_PER_DAY_BY_LEVEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), sql, data_dir)
