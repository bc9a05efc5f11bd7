"""Invariants of one month's run: loading, cleaning, keys, both reports and both exports.

One month of trips (March 2023) of the current layout, as a user would run it for a monthly
close; every check is stated on the whole output.
"""

from __future__ import annotations

import uuid
import zipfile

import pytest
from pyspark.sql import functions as F

from fareline import storage
from fareline.functions.trips import speed_mph, trip_seconds
from fareline.operators import cleaning, reports
from fareline.operators.cleaning import TripWindow
from fareline.plans import output_jobs
from fareline.sources.tables import CURRENT_LAYOUT, read_table, read_trips

WINDOW = TripWindow.of("2023-03-01", "2023-03-31")


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return read_trips(spark, sf001, (CURRENT_LAYOUT,))


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.clean_trips(raw, WINDOW).cache()


@pytest.fixture(scope="module")
def weekly(clean):
    return reports.weekly_report(clean).cache()


@pytest.fixture(scope="module")
def sheets(clean):
    return reports.split_monthly(reports.monthly_stats(clean))


def test_load_is_not_empty(spark, sf001):
    assert read_table(spark, sf001, CURRENT_LAYOUT).limit(1).count() == 1


def test_cleaning_never_adds_rows(raw, clean):
    assert clean.count() <= raw.count()


def test_no_missing_critical_values(clean):
    c = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count"]
    assert clean.where(" OR ".join(f"{x} IS NULL" for x in c)).count() == 0


def test_rules_hold_on_every_clean_trip(clean):
    secs = trip_seconds()
    broken = clean.where(
        ~(
            (F.col("passenger_count") > 0)
            & (F.col("trip_distance") > 0)
            & (F.col("total_amount") > 0)
            & (F.col("total_amount") <= 5000)
            & (secs >= 60)
            & (speed_mph("trip_distance", secs) <= 100)
            & (F.col("tpep_pickup_datetime") >= F.lit("2023-03-01 00:00:00").cast("timestamp_ntz"))
            & (F.col("tpep_dropoff_datetime") <= F.lit("2023-03-31 00:00:00").cast("timestamp_ntz"))
        )
    )
    assert broken.count() == 0


def test_calendar_keys_exist_and_are_well_formed(clean):
    keyed = reports.with_calendar_columns(clean)
    for c in ("year_month", "year_week", "year_month_day"):
        assert keyed.where(F.col(c).isNull()).count() == 0
    assert keyed.where(~F.col("year_week").rlike(r"^20\d\d-[0-5]\d$")).count() == 0


def test_weekly_report_shape_and_invariants(weekly):
    assert weekly.count() > 0
    assert weekly.columns == reports.WEEKLY_REPORT_COLUMNS
    assert weekly.where(~((F.col("min_trip_time") <= F.col("mean_trip_time"))
                          & (F.col("mean_trip_time") <= F.col("max_trip_time")))).count() == 0
    assert weekly.where(F.col("total_services") <= 0).count() == 0


def test_monthly_sheets(sheets):
    assert list(sheets) == ["JFK", "Regular", "Others"]
    for df in sheets.values():
        assert df.count() > 0
        assert df.columns == ["year_month", "day_type", "services", "distances", "passengers"]
        assert {r[0] for r in df.select("day_type").distinct().collect()} <= {1, 2}


def test_full_run_reports_four_outputs(spark, sf001):
    out = storage.output_dir(spark, "tests", f"run-{uuid.uuid4().hex}")
    rows = {r["output"]: r["rows"] for r in output_jobs.trip_report_job(
        spark, sf001, start="2023-03-01", end="2023-03-31", out_dir=out).collect()}
    assert set(rows) == {"weekly_csv", "sheet_JFK", "sheet_Regular", "sheet_Others"}
    assert all(v > 0 for v in rows.values())
