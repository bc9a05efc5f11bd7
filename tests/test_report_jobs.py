"""Report jobs checked against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from fareline import storage
from fareline.plans import report_jobs, report_sql
from fareline.sources.tables import TRIP_SCHEMA_DDL
from tests.conftest import assert_same_rows, spark_rows

CASES = [
    (report_jobs.weekly_report, report_sql.WEEKLY_REPORT_SQL),
    (report_jobs.weekly_report_legacy, report_sql.LEGACY_WEEKLY_REPORT_SQL),
    (report_jobs.monthly_report, report_sql.MONTHLY_REPORT_SQL),
    (report_jobs.weekly_stats, report_sql.WEEKLY_STATS_SQL),
    (report_jobs.weekly_variation, report_sql.WEEKLY_VARIATION_SQL),
    (report_jobs.monthly_stats, report_sql.MONTHLY_STATS_SQL),
    (report_jobs.sort_weekly, report_sql.SORTED_WEEKLY_SQL),
    (report_jobs.sort_monthly, report_sql.SORTED_MONTHLY_SQL),
    (report_jobs.daily_trip_stats, report_sql.DAILY_TRIP_STATS_SQL),
    (report_jobs.zone_weekly_report, report_sql.ZONE_WEEKLY_REPORT_SQL),
    (report_jobs.weekly_report_by_category, report_sql.WEEKLY_REPORT_BY_CATEGORY_SQL),
    (report_jobs.compare_reports, report_sql.COMPARE_REPORT_SHAPES_SQL),
    (report_jobs.report_diff, report_sql.REPORT_DIFF_SQL),
    (report_jobs.month_boundary_trips, report_sql.MONTH_BOUNDARY_TRIPS_SQL),
    (report_jobs.legacy_week_collisions, report_sql.LEGACY_WEEK_COLLISIONS_SQL),
    (report_jobs.hourly_trip_profile, report_sql.HOURLY_TRIP_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, sf001, duck001, job, sql):
    actual = spark_rows(job(spark, sf001))
    expected = duck001.execute(sql).df()
    assert_same_rows(actual, expected)


def test_weekly_report_is_ordered_by_week(spark, sf001, duck001):
    actual = spark_rows(report_jobs.weekly_report(spark, sf001))
    expected = duck001.execute(report_sql.WEEKLY_REPORT_SQL).df()
    assert_same_rows(actual, expected, check_order=True)


def test_monthly_split_covers_every_row(spark, sf001):
    sheets = report_jobs.monthly_sheets(spark, sf001)
    assert list(sheets) == ["JFK", "Regular", "Others"]
    total = sum(df.count() for df in sheets.values())
    assert total == report_jobs.monthly_report(spark, sf001).count()
    for df in sheets.values():
        assert df.columns == ["year_month", "day_type", "services", "distances", "passengers"]


def test_zone_report_takes_the_smallest_zone_of_resends(spark):
    # Made-up trips: one sent three times with different zones, one in another zone, weeks apart.
    root = storage.output_dir(spark, "tests", f"zones-{uuid.uuid4().hex}")
    trip = lambda day, zone: (dt.datetime(2023, 5, day, 9), dt.datetime(2023, 5, day, 9, 30), 1.0, 2.0, 1.0, 10.0, zone)
    rows = [trip(2, 161), trip(2, 7), trip(2, 9), trip(3, 7), trip(16, 7), trip(4, 161)]
    schema = f"{TRIP_SCHEMA_DDL}, PULocationID BIGINT"
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/taxi_trips.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{root}/taxi_trips_legacy.parquet")
    report = report_jobs.zone_weekly_report(spark, root).collect()
    found = {(r.PULocationID, r.year_week): (r.total_services, r.percentage_variation) for r in report}
    assert found == {(7, "2023-18"): (2, None), (7, "2023-20"): (1, -50.0), (161, "2023-18"): (1, None)}
