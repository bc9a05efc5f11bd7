"""Demand and fare jobs against their reference SQL and independent calculations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareline.functions.trips import rate_category
from fareline.operators import demand, fares
from fareline.plans import demand_jobs, demand_sql, request_jobs, request_sql, trip_jobs
from tests.conftest import assert_same_rows, spark_rows

CASES = [
    (demand_jobs.zone_busy_periods, demand_sql.ZONE_BUSY_PERIODS_SQL),
    (demand_jobs.report_subtotals, demand_sql.REPORT_SUBTOTALS_SQL),
    (demand_jobs.unusual_hours, demand_sql.UNUSUAL_HOURS_SQL),
    (demand_jobs.zone_pair_flows, demand_sql.ZONE_PAIR_FLOWS_SQL),
    (request_jobs.any_window_distinct_trips, request_sql.WINDOW_TRIP_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, job, sql):
    assert_same_rows(spark_rows(job(spark, sf001)), duck001.execute(sql).df())


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same_rows(spark_rows(job(spark, odd_dir)), duck_odd.execute(sql).df())


def test_outliers_match_a_least_squares_library(spark, sf001):
    clean = trip_jobs.load_clean(spark, sf001, "2022-09-01", "2024-12-31").withColumn("rate_category", rate_category())
    trips = clean.toPandas()
    expected = []
    for _, own in trips.groupby("rate_category"):
        terms = np.column_stack([np.ones(len(own)), own.trip_distance, own.trip_time_in_seconds])
        fit = terms @ np.linalg.lstsq(terms, own.total_amount, rcond=None)[0]
        off = (own.total_amount - fit).abs()
        outliers = own.assign(expected_amount=fit)[(off > 4 * np.sqrt((off**2).mean())) & (off >= 0.01)]
        expected += [(r.tpep_pickup_datetime, r.total_amount, round(r.expected_amount, 5)) for r in outliers.itertuples()]
    found = demand_jobs.fare_outliers(spark, sf001).collect()
    assert sorted((r.tpep_pickup_datetime, r.total_amount, round(r.expected_amount, 5)) for r in found) == sorted(expected)


def test_outliers_where_many_fits_are_equally_good(spark):
    # Made-up trips: duration always follows distance, and one category has a single trip.
    rows = [("regular", float(d), 60.0 * d, 5.0 + 2 * d) for d in range(1, 60)] + [("regular", 3.0, 180.0, 90.0)]
    rows += [("jfk", 10.0, 900.0, 70.0)]
    clean = spark.createDataFrame(rows, "rate_category string, trip_distance double, trip_time_in_seconds double, total_amount double")
    found = fares.fare_outliers(clean).collect()
    assert [(r.rate_category, r.total_amount) for r in found] == [("regular", 90.0)]


def region_score(flows: np.ndarray, region: np.ndarray) -> float:
    share = flows / flows.sum()
    ends = (share.sum(axis=0) + share.sum(axis=1)) / 2
    return sum(share[np.ix_(region == r, region == r)].sum() - ends[region == r].sum() ** 2 for r in set(region.tolist()))


def test_no_zone_fits_another_region_better():
    chance = np.random.default_rng(5)
    for n in (1, 2, 12, 30):
        block = chance.integers(4, size=n)
        flows = chance.poisson(1 + 6 * (block[:, None] == block)).astype(float)
        flows[0, 0] += 1
        region = demand.group_zones(flows)
        score = region_score(flows, region)
        assert score >= 0 and all(region[r] == r for r in region)
        for zone in range(n):
            for other in {*region.tolist(), -1}:
                moved = region.copy()
                moved[zone] = other
                assert region_score(flows, moved) <= score + 1e-9


def test_regions_cover_all_zones_and_trips(spark, sf001):
    regions = demand_jobs.zone_regions(spark, sf001).collect()
    flows = demand_jobs.zone_pair_flows(spark, sf001).groupBy("PULocationID", "DOLocationID").agg(F.sum("trips").alias("n")).collect()
    region = {r.zone: r.region for r in regions}
    assert len(region) == len(regions)
    for row in regions[::20]:
        own = [f for f in flows if row.zone in (f.PULocationID, f.DOLocationID)]
        inside = [f.n for f in own if region[f.PULocationID] == region[f.DOLocationID]]
        assert (row.trips, row.trips_inside) == (sum(f.n for f in own), sum(inside))


def test_forecast_beats_the_last_week_and_sees_no_later_trips(spark, sf001):
    rows = demand_jobs.zone_demand_forecast(spark, sf001).collect()
    last = dict(
        demand_jobs.load_clean_zones(spark, sf001, "2022-09-01", "2024-12-31")
        .where("tpep_dropoff_datetime >= '2024-11-25' AND tpep_dropoff_datetime < '2024-12-02'")
        .groupBy("PULocationID").count().collect()
    )
    error = sum((r.forecast_services - r.total_services) ** 2 for r in rows)
    assert error <= 0.8 * sum((last.get(r.PULocationID, 0) - r.total_services) ** 2 for r in rows)
    earlier = demand_jobs.zone_demand_forecast(spark, sf001, end="2024-12-02").collect()
    key = lambda r: (r.PULocationID, r.year_week)
    assert {key(r): r.forecast_services for r in earlier} == {key(r): r.forecast_services for r in rows}
