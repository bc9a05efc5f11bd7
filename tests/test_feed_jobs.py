"""Feed and fleet jobs against their reference SQL and on hand-made rows."""

from __future__ import annotations

import datetime as dt
import random
import uuid

import pytest

from fareline import storage
from fareline.operators import resends
from fareline.operators.cleaning import TripWindow
from fareline.plans import feed_jobs, feed_sql
from fareline.sources.tables import TRIP_SCHEMA_DDL
from tests.conftest import assert_same_rows, spark_rows

CASES = [
    (feed_jobs.report_as_published, feed_sql.REPORT_AS_PUBLISHED_SQL),
    (feed_jobs.late_arrival_profile, feed_sql.LATE_ARRIVALS_SQL),
    (feed_jobs.reversed_trip_report, feed_sql.REVERSED_TRIPS_SQL),
    (feed_jobs.daily_peak_trips, feed_sql.DAILY_PEAKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, job, sql):
    assert_same_rows(spark_rows(job(spark, sf001)), duck001.execute(sql).df())


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same_rows(spark_rows(job(spark, odd_dir)), duck_odd.execute(sql).df())


def test_long_trips_count_on_every_day(spark):
    # Made-up trips: one over three days, and two on the first day that meet but do not overlap.
    root = storage.output_dir(spark, "tests", f"peaks-{uuid.uuid4().hex}")
    at = lambda day, hour: dt.datetime(2023, 5, day, hour)
    rows = [(a, b, 1.0, 2.0, 1.0, 10.0) for a, b in ((at(1, 12), at(4, 0)), (at(1, 13), at(1, 14)), (at(1, 14), at(1, 15)))]
    spark.createDataFrame(rows, TRIP_SCHEMA_DDL).write.parquet(f"{root}/taxi_trips.parquet")
    spark.createDataFrame([], TRIP_SCHEMA_DDL).write.parquet(f"{root}/taxi_trips_legacy.parquet")
    found = [(r.day.day, r.peak_trips, r.first_at) for r in feed_jobs.daily_peak_trips(spark, root).orderBy("day").collect()]
    assert found == [(1, 2, at(1, 13)), (2, 1, at(2, 0)), (3, 1, at(3, 0))]


def test_first_publications_agree_with_late_arrivals(spark, sf001):
    published = feed_jobs.report_as_published(spark, sf001).collect()
    totals: dict[str, list[int]] = {}
    for row in sorted(published, key=lambda r: r.published_at):
        totals.setdefault(row.year_week, []).append(row.total_services)
    # Later publications of a week never have fewer trips.
    assert all(counts == sorted(counts) for counts in totals.values())
    late = {r.year_week: r.trips - r.late_trips for r in feed_jobs.late_arrival_profile(spark, sf001).collect()}
    assert {week: counts[0] for week, counts in totals.items()} == late


def test_corrected_trips_are_resolved(spark):
    # Made-up trips: chains of corrections, among trips that differ too much or in another column.
    chance = random.Random(7)
    start = dt.datetime(2024, 3, 5, 8)
    rows = []
    for _ in range(700):
        pickup = start + dt.timedelta(seconds=chance.randrange(9000))
        dropoff = pickup + dt.timedelta(seconds=600 + chance.randrange(90))
        rate = chance.choice([1.0, None])
        rows.append((chance.choice([1, 2]), 161, pickup, dropoff, 1.0, 2.5, rate, 10 + chance.randrange(200) / 100, 0, start))
    schema = "VendorID long, PULocationID long, " + TRIP_SCHEMA_DDL + ", file_id long, arrived_at timestamp_ntz"
    arrivals = spark.createDataFrame(rows + rows[:50], schema)
    versions = sorted({r[:8] for r in rows}, key=str)
    trip = list(range(len(versions)))
    near = lambda a, b: abs((a - b).total_seconds()) <= 60
    links = [
        (i, j)
        for i, a in enumerate(versions)
        for j, b in enumerate(versions[:i])
        if (a[0], a[6]) == (b[0], b[6]) and near(a[2], b[2]) and near(a[3], b[3]) and round(abs(a[7] - b[7]) * 100) <= 100
    ]
    while any(trip[i] != trip[j] for i, j in links):
        for i, j in links:
            trip[i] = trip[j] = min(trip[i], trip[j])
    groups: dict[int, list] = {}
    for version, group in zip(versions, trip):
        groups.setdefault(group, []).append(version)
    expected = [
        (g[0][0], 161, 1.0, 2.5, len(g), min(v[2] for v in g), max(v[3] for v in g), min(v[7] for v in g), max(v[7] for v in g))
        for g in groups.values()
        if len(g) > 1
    ]
    found = resends.corrected_resends(arrivals, TripWindow.of("2024-01-01", "2024-12-31"))
    assert max(row[4] for row in expected) > 4
    assert sorted(map(tuple, found.collect())) == sorted(expected)
