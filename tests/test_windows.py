"""Window parsing and the months a window spans (no Spark needed)."""

from __future__ import annotations

import datetime as dt

import pytest

from fareline.operators.cleaning import TripWindow, parse_instant
from fareline.sources.monthly import month_folder, months_between


def test_dates_mean_midnight_and_times_are_kept():
    assert parse_instant("2024-09-01") == dt.datetime(2024, 9, 1)
    assert parse_instant(" 2024-09-01 12:30:00 ") == dt.datetime(2024, 9, 1, 12, 30)
    assert parse_instant(dt.date(2024, 2, 29)) == dt.datetime(2024, 2, 29)


@pytest.mark.parametrize("text", ["2023/07/01", "2023-02-30", "", "2023-13-01"])
def test_malformed_bounds_are_refused(text):
    with pytest.raises(ValueError):
        parse_instant(text)


def test_window_must_not_be_reversed():
    assert TripWindow.of("2023-01-01", "2023-01-01").start == dt.datetime(2023, 1, 1)
    with pytest.raises(ValueError):
        TripWindow.of("2023-01-02", "2023-01-01")


def test_every_overlapped_month_is_listed():
    assert months_between("2023-03-15", "2023-05-10") == ["2023-03", "2023-04", "2023-05"]
    assert months_between("2023-12-15", "2024-02-01") == ["2023-12", "2024-01", "2024-02"]
    assert months_between("2024-02-01 00:00:00", "2024-02-01") == ["2024-02"]
    with pytest.raises(ValueError):
        months_between("2024-03-01", "2024-02-01")


def test_month_folders():
    assert month_folder("/data/trips/", "2023-03") == "/data/trips/year_month=2023-03"
    assert month_folder("/data/trips", None) == "/data/trips/year_month=__HIVE_DEFAULT_PARTITION__"
