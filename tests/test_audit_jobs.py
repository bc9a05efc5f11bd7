"""Audit and profile jobs checked against their reference SQL, on sf0.01 and on the odd rows."""

from __future__ import annotations

import datetime as dt

import pytest

from fareline.functions.trips import TRIP_COLUMNS
from fareline.operators import audits
from fareline.operators.cleaning import TripWindow
from fareline.plans import audit_jobs, audit_sql
from fareline.sources.report_files import WEEKLY_REPORT_SCHEMA
from fareline.streaming.incremental import MONTHLY_REPORT_SCHEMA
from tests.conftest import assert_same_rows, spark_rows

CASES = [
    (audit_jobs.audit_raw_trips, audit_sql.RAW_RULE_VIOLATIONS_SQL),
    (audit_jobs.audit_clean_trips, audit_sql.CLEAN_TRIP_CHECKS_SQL),
    (audit_jobs.audit_weekly_report, audit_sql.WEEKLY_REPORT_CHECKS_SQL),
    (audit_jobs.audit_monthly_report, audit_sql.MONTHLY_REPORT_CHECKS_SQL),
    (audit_jobs.report_reconciliation, audit_sql.RECONCILIATION_SQL),
    (audit_jobs.duplicate_profile, audit_sql.DUPLICATE_PROFILE_SQL),
    (audit_jobs.resend_conflicts, audit_sql.RESEND_CONFLICTS_SQL),
    (audit_jobs.rate_code_audit, audit_sql.RATE_CODE_PROFILE_SQL),
    (audit_jobs.out_of_span_trips, audit_sql.OUT_OF_SPAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_audit_matches_reference_sql(spark, sf001, duck001, job, sql):
    assert_same_rows(spark_rows(job(spark, sf001)), duck001.execute(sql).df())


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_audit_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same_rows(spark_rows(job(spark, odd_dir)), duck_odd.execute(sql).df())


def test_clean_trips_break_no_rule(spark, sf001):
    rows = audit_jobs.audit_clean_trips(spark, sf001).collect()
    assert len(rows) == 11
    assert all(r["violations"] == 0 for r in rows)
    assert len({r["rows"] for r in rows}) == 1


def test_reports_reconcile(spark, sf001):
    (row,) = audit_jobs.report_reconciliation(spark, sf001).collect()
    assert row["consistent"] and row["clean_rows"] > 0


def counts(audit) -> dict:
    return {r["check"]: r["violations"] for r in audit.collect() if r["violations"]}


def test_each_broken_trip_is_counted_once(spark):
    # Made-up clean trips, one for each check that it breaks.
    t = lambda h, m=0, day=2: dt.datetime(2023, 5, day, h, m)
    good = (t(9), t(9, 30), 1.0, 2.0, 1, 12.5, 1800.0, "2023-18", 1)
    change = lambda **new: tuple({**dict(zip(columns, good)), **new}.values())
    columns = [*TRIP_COLUMNS, "trip_time_in_seconds", "year_week", "day_type"]
    rows = [
        good,
        good,
        change(passenger_count=None),
        change(tpep_pickup_datetime=dt.datetime(2021, 1, 1), trip_distance=1.0),
        change(tpep_dropoff_datetime=t(9)),
        change(tpep_dropoff_datetime=t(9, 0) + dt.timedelta(seconds=30), trip_distance=0.1),
        change(trip_distance=90.0),
        change(trip_distance=-1.0),
        change(total_amount=0.0),
        change(passenger_count=0.0),
        change(year_week="2023-018", total_amount=13.0),
        change(day_type=3, total_amount=14.0),
    ]
    schema = (
        "tpep_pickup_datetime TIMESTAMP_NTZ, tpep_dropoff_datetime TIMESTAMP_NTZ, passenger_count DOUBLE, "
        "trip_distance DOUBLE, RatecodeID INT, total_amount DOUBLE, trip_time_in_seconds DOUBLE, year_week STRING, day_type INT"
    )
    found = counts(audits.audit_clean(spark.createDataFrame(rows, schema), TripWindow.of("2023-01-01", "2023-12-31")))
    # A missing passenger count also fails the passenger rule; an instant trip is short and has no speed.
    expected = {"repeat": 1, "F1": 1, "F2": 1, "F3": 1, "F4": 2, "F5": 2, "F6": 1, "F7": 1, "F8": 2}
    assert found == expected | {"week_key": 1, "day_type": 1}


def test_each_broken_weekly_figure_is_counted(spark):
    good = ("2023-18", *[1.0, 3.0, 2.0] * 3, 5, None)
    rows = [good, ("2023-018", *good[1:])]
    rows += [(*good[:i], 9.0, *good[i + 1 :]) for i in (1, 4, 7)] + [(*good[:10], 0, None)]
    report = spark.createDataFrame(rows, WEEKLY_REPORT_SCHEMA)
    once = ("week_key", "trip_time_order", "distance_order", "amount_order", "services")
    assert counts(audits.audit_weekly(report)) == dict.fromkeys(once, 1)
    assert counts(audits.audit_weekly(report.select(*reversed(report.columns))))["columns"] == 1


def test_each_broken_monthly_figure_is_counted(spark):
    rows = [
        ("regular", "2023-05", 1, 3, 2.0, 1.0),
        ("regular", "2023-05", 3, 3, 2.0, 1.0),
        ("regular", "2023-05", 2, 0, 2.0, 1.0),
        ("regular", "2023-5", 1, 3, 2.0, 1.0),
        ("night", "2023-05", 1, 3, 2.0, 1.0),
    ]
    found = counts(audits.audit_monthly(spark.createDataFrame(rows, MONTHLY_REPORT_SCHEMA)))
    assert found == {"day_type": 1, "services": 1, "month_key": 1, "category": 1, "empty_sheets": 2}
