"""Approximate jobs checked against exact brute-force answers computed in DuckDB."""

from __future__ import annotations

from fareline.plans import report_jobs, trip_sql


def test_quantiles_are_actual_durations_close_in_rank(spark, sf001, duck001):
    got = {r["year_week"]: r for r in report_jobs.approx_weekly_trip_time_quantiles(spark, sf001).collect()}
    durations = duck001.execute(
        f"SELECT strftime(tpep_dropoff_datetime, '%G-%V') AS w, trip_time_in_seconds AS d FROM ({trip_sql.CLEAN_TRIPS_SQL})"
    ).df()
    weeks = durations.groupby("w")["d"]
    assert set(got) == set(weeks.groups)
    for week, values in weeks:
        row = got[week]
        n = len(values)
        assert row["trips"] == n
        for q, v in ((0.5, row["p50"]), (0.95, row["p95"])):
            assert v in set(values)
            assert (values <= v).sum() >= (q - 0.01) * n
            assert (values >= v).sum() >= (1 - q - 0.01) * n


def test_distinct_estimates_within_five_percent(spark, sf001, duck001):
    got = {r["year_month"]: r for r in report_jobs.approx_distinct_trips(spark, sf001).collect()}
    exact = duck001.execute(
        f"""SELECT strftime(tpep_dropoff_datetime, '%Y-%m') AS m, count(*) AS raw_rows,
                   count(DISTINCT (tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
                                   trip_distance, RatecodeID, total_amount)) AS d
            FROM ({trip_sql.UNION_OF_LAYOUTS_SQL}) GROUP BY 1"""
    ).df()
    assert len(got) == len(exact)
    for m, raw, d in exact.itertuples(index=False):
        row = got[None if m is None or m != m else m]
        assert row["raw_rows"] == raw
        assert row["distinct_estimate"] <= raw
        assert abs(row["distinct_estimate"] - d) <= 0.05 * d
