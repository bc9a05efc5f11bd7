"""Hand-built trips on every cleaning threshold and calendar edge, with the reports they must give.

The rows are made up for the test: each sits exactly on a rule's boundary, on a year, ISO week,
month or daylight-saving edge, or carries NaN / NULL where a real export can. Expected values
follow the cleaning rules and report definitions; they are checked under two session time zones.
"""

from __future__ import annotations

import datetime as dt

import pytest

from fareline.operators import cleaning, reports
from fareline.operators.cleaning import TripWindow

NAN = float("nan")


def ts(text):
    return dt.datetime.fromisoformat(text) if text else None


# (label, pick-up, drop-off, passengers, miles, rate, amount, expected outcome)
ROWS = [
    (1, "2022-01-01 00:00:00", "2022-01-01 00:10:00", 1.0, 2.0, 1.0, 10.0, "clean"),
    (2, "2022-01-01 00:00:00", "2022-01-01 00:10:00", 1.0, 2.0, 1.0, 10.0, "A1"),
    (3, "2022-01-02 23:50:00", "2022-01-03 00:10:00", 2.0, 5.0, 2.0, 52.0, "clean"),
    (4, "2022-01-04 08:00:00", "2022-01-04 08:01:00", 1.0, 0.25, 1.0, 5.0, "clean"),
    (5, "2022-01-04 09:00:00", "2022-01-04 09:00:59", 1.0, 0.25, 1.0, 5.0, "F4"),
    (6, "2022-01-04 10:00:00", "2022-01-04 10:00:00", 1.0, 1.0, 1.0, 5.0, "F3"),
    (7, "2022-01-04 11:00:00", "2022-01-04 10:50:00", 1.0, 1.0, 1.0, 5.0, "F3"),
    (8, "2022-01-05 12:00:00", "2022-01-05 13:00:00", 3.0, 100.0, 5.0, 5000.0, "clean"),
    (9, "2022-01-05 12:00:00", "2022-01-05 13:00:00", 3.0, 100.25, 5.0, 300.0, "F5"),
    (10, "2022-01-06 08:00:00", "2022-01-06 08:10:00", 1.0, 2.0, 1.0, 5000.01, "F7"),
    (11, "2022-01-06 08:00:00", "2022-01-06 08:10:00", 1.0, 2.0, 1.0, 0.0, "F7"),
    (12, "2022-01-06 08:00:00", "2022-01-06 08:10:00", 1.0, 0.0, 1.0, 10.0, "F6"),
    (13, "2022-01-06 08:00:00", "2022-01-06 08:10:00", 0.0, 2.0, 1.0, 10.0, "F8"),
    (14, "2022-01-06 08:00:00", "2022-01-06 08:10:00", None, 2.0, None, 10.0, "F1"),
    (15, None, "2022-01-06 08:10:00", 1.0, 2.0, 1.0, 10.0, "F1"),
    (16, "2022-01-06 08:00:00", None, 1.0, 2.0, 1.0, 10.0, "F1"),
    (17, "2021-12-31 23:55:00", "2022-01-01 00:05:00", 1.0, 2.0, 1.0, 10.0, "F2"),
    (18, "2022-03-30 23:50:00", "2022-03-31 00:00:00", 1.0, 3.0, 1.0, 15.0, "clean"),
    (19, "2022-03-31 08:00:00", "2022-03-31 08:10:00", 1.0, 3.0, 1.0, 15.0, "F2"),
    (20, "2022-03-13 01:50:00", "2022-03-13 02:10:00", 2.0, 4.0, 99.0, 20.0, "clean"),
    (21, "2022-02-05 10:00:00", "2022-02-05 10:15:00", 1.0, 0.25, None, 12.0, "clean"),
    (22, "2022-01-07 08:00:00", "2022-01-07 08:10:00", NAN, 2.0, 1.0, 10.0, "F1"),
    (23, "2022-01-07 08:00:00", "2022-01-07 08:10:00", 1.0, None, 1.0, 10.0, "F5"),
    (24, "2022-01-07 08:00:00", "2022-01-07 08:10:00", 1.0, 2.0, 1.0, None, "F7"),
    (25, "2022-01-31 23:50:00", "2022-02-01 00:10:00", 4.0, 18.0, 2.0, 70.25, "clean"),
]

WINDOW = TripWindow.of("2022-01-01", "2022-03-31")

EXPECTED_WEEKLY = [
    ("2021-52", 600.0, 600.0, 600.0, 2.0, 2.0, 2.0, 10.0, 10.0, 10.0, 1, None),
    ("2022-01", 60.0, 3600.0, 1620.0, 0.25, 100.0, 35.08, 5.0, 5000.0, 1685.67, 3, 200.0),
    ("2022-05", 900.0, 1200.0, 1050.0, 0.25, 18.0, 9.12, 12.0, 70.25, 41.12, 2, -33.33),
    ("2022-10", 1200.0, 1200.0, 1200.0, 4.0, 4.0, 4.0, 20.0, 20.0, 20.0, 1, -50.0),
    ("2022-13", 600.0, 600.0, 600.0, 3.0, 3.0, 3.0, 15.0, 15.0, 15.0, 1, 0.0),
]

EXPECTED_LEGACY_KEYS = ["2022-001", "2022-005", "2022-010", "2022-013", "2022-052"]
EXPECTED_LEGACY_VARIATION = [None, -33.33, -50.0, 0.0, 0.0]

EXPECTED_MONTHLY = [
    ("jfk", "2022-01", 1, 1, 5.0, 2.0),
    ("jfk", "2022-02", 1, 1, 18.0, 4.0),
    ("other", "2022-01", 1, 1, 100.0, 3.0),
    ("other", "2022-02", 2, 1, 0.25, 1.0),
    ("other", "2022-03", 2, 1, 4.0, 2.0),
    ("regular", "2022-01", 1, 1, 0.25, 1.0),
    ("regular", "2022-01", 2, 1, 2.0, 1.0),
    ("regular", "2022-03", 1, 1, 3.0, 1.0),
]

SCHEMA = (
    "tpep_pickup_datetime TIMESTAMP_NTZ, tpep_dropoff_datetime TIMESTAMP_NTZ, passenger_count DOUBLE, "
    "trip_distance DOUBLE, RatecodeID DOUBLE, total_amount DOUBLE"
)


@pytest.fixture(params=["UTC", "America/New_York"])
def trips(request, spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    rows = [(ts(p), ts(d), n, m, r, a) for _, p, d, n, m, r, a, _ in ROWS]
    df = spark.createDataFrame(rows, SCHEMA)
    from fareline.sources.tables import project_trips

    yield project_trips(df)
    spark.conf.set("spark.sql.session.timeZone", previous)


def test_clean_keeps_the_eight_good_rows(trips):
    clean = cleaning.clean_trips(trips, WINDOW)
    assert clean.count() == sum(1 for r in ROWS if r[-1] == "clean")
    secs = {r["tpep_pickup_datetime"]: r["trip_time_in_seconds"] for r in clean.collect()}
    assert secs[ts("2022-03-13 01:50:00")] == 1200.0  # clock difference across the spring-forward gap


def test_each_dropped_row_gets_its_first_rule(trips):
    counts = {r["outcome"]: r["rows"] for r in cleaning.outcome_counts(trips, WINDOW).collect()}
    expected = {}
    for *_, outcome in ROWS:
        expected[outcome] = expected.get(outcome, 0) + 1
    assert counts["raw"] == len(ROWS)
    for outcome in cleaning.OUTCOMES[1:]:
        assert counts[outcome] == expected.get(outcome, 0), outcome
    rejected = sorted(r["rule"] for r in cleaning.rejected_copies(trips, WINDOW).collect())
    assert rejected == sorted(o for *_, o in ROWS if o != "clean")


def test_weekly_report_values(trips):
    report = reports.weekly_report(cleaning.clean_trips(trips, WINDOW))
    assert [tuple(r) for r in report.collect()] == EXPECTED_WEEKLY


def test_legacy_week_keys_and_variation(trips):
    report = reports.weekly_report(cleaning.clean_trips(trips, WINDOW), "legacy").collect()
    assert [r["year_week"] for r in report] == EXPECTED_LEGACY_KEYS
    assert [r["percentage_variation"] for r in report] == EXPECTED_LEGACY_VARIATION


def test_monthly_report_values(trips):
    report = reports.monthly_report(cleaning.clean_trips(trips, WINDOW))
    assert [tuple(r) for r in report.collect()] == EXPECTED_MONTHLY


def test_cube_gives_the_same_reports(trips):
    cube = reports.report_cube(cleaning.clean_trips(trips, WINDOW))
    assert [tuple(r) for r in reports.weekly_report_from_cube(cube).collect()] == EXPECTED_WEEKLY
    assert [tuple(r) for r in reports.monthly_report_from_cube(cube).collect()] == EXPECTED_MONTHLY


def test_reversed_window_is_rejected():
    with pytest.raises(ValueError):
        TripWindow.of("2022-03-31", "2022-01-01")
