"""Trip-level jobs checked against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from fareline.plans import trip_jobs, trip_sql
from tests.conftest import assert_same_rows, spark_rows

CASES = [
    (trip_jobs.project_trips, trip_sql.PROJECTED_TRIPS_SQL),
    (trip_jobs.union_months, trip_sql.UNION_OF_LAYOUTS_SQL),
    (trip_jobs.dedup_trips, trip_sql.DISTINCT_TRIPS_SQL),
    (trip_jobs.filter_not_null, trip_sql.KEPT_WITH_PASSENGERS_SQL),
    (trip_jobs.filter_date_window, trip_sql.KEPT_IN_WINDOW_SQL),
    (trip_jobs.filter_chronological, trip_sql.KEPT_CHRONOLOGICAL_SQL),
    (trip_jobs.filter_min_duration, trip_sql.KEPT_MIN_DURATION_SQL),
    (trip_jobs.filter_max_speed, trip_sql.KEPT_MAX_SPEED_SQL),
    (trip_jobs.filter_positive_distance, trip_sql.KEPT_POSITIVE_DISTANCE_SQL),
    (trip_jobs.filter_amount_range, trip_sql.KEPT_AMOUNT_RANGE_SQL),
    (trip_jobs.filter_positive_passengers, trip_sql.KEPT_POSITIVE_PASSENGERS_SQL),
    (trip_jobs.trip_duration, trip_sql.TRIP_DURATION_SQL),
    (trip_jobs.trip_speed, trip_sql.TRIP_SPEED_SQL),
    (trip_jobs.year_month, trip_sql.YEAR_MONTH_SQL),
    (trip_jobs.year_week_iso, trip_sql.ISO_WEEK_KEY_SQL),
    (trip_jobs.year_week_legacy, trip_sql.LEGACY_WEEK_KEY_SQL),
    (trip_jobs.year_month_day, trip_sql.YEAR_MONTH_DAY_SQL),
    (trip_jobs.day_type, trip_sql.DAY_TYPE_SQL),
    (trip_jobs.rate_code_cast, trip_sql.RATE_CODE_SQL),
    (trip_jobs.rate_category, trip_sql.RATE_CATEGORY_SQL),
    (trip_jobs.clean_trips, trip_sql.CLEAN_TRIPS_SQL),
    (trip_jobs.split_by_rate, trip_sql.OTHER_RATE_TRIPS_SQL),
    (trip_jobs.round_report, trip_sql.ROUNDED_TRIP_VALUES_SQL),
    (trip_jobs.rejection_counts, trip_sql.REJECTION_COUNTS_SQL),
    (trip_jobs.rejected_trips, trip_sql.REJECTED_COPIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, duck001, job, sql):
    actual = spark_rows(job(spark, sf001))
    expected = duck001.execute(sql).df()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("job,sql", CASES[:4] + CASES[20:21] + CASES[23:], ids=lambda c: getattr(c, "__name__", "sql"))
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    actual = spark_rows(job(spark, odd_dir))
    expected = duck_odd.execute(sql).df()
    assert_same_rows(actual, expected)
