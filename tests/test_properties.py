"""Properties that hold for any input: partition independence, idempotence, totals that agree,
and plans that keep the work inside the JVM with the window pushed into the scan."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fareline.functions.trips import TRIP_COLUMNS
from fareline.operators import cleaning, reports
from fareline.operators.cleaning import TripWindow
from fareline.plans import report_jobs
from fareline.sources.tables import project_trips

WINDOW = TripWindow.of("2022-12-20", "2023-01-20")
SCHEMA = (
    "tpep_pickup_datetime TIMESTAMP_NTZ, tpep_dropoff_datetime TIMESTAMP_NTZ, passenger_count DOUBLE, "
    "trip_distance DOUBLE, RatecodeID DOUBLE, total_amount DOUBLE"
)
BASE = dt.datetime(2022, 12, 18)

# Made-up trips around New Year: small integer grids make repeats and boundary values common.
trip = st.tuples(
    st.one_of(st.none(), st.integers(0, 40 * 24).map(lambda h: BASE + dt.timedelta(hours=h))),
    st.integers(-2, 180).map(lambda m: dt.timedelta(minutes=m)),
    st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.0, float("nan")])),
    st.one_of(st.none(), st.sampled_from([0.0, 0.5, 2.25, 150.0])),
    st.one_of(st.none(), st.sampled_from([1.0, 2.0, 5.0, 99.0])),
    st.one_of(st.none(), st.sampled_from([0.0, 7.5, 5000.0, 5000.5])),
)
trips_strategy = st.lists(trip, min_size=1, max_size=40).flatmap(
    lambda rows: st.lists(st.sampled_from(rows), min_size=len(rows), max_size=len(rows) * 2)
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows, partitions=1):
    data = [(p, p + d if p is not None else None, n, m, r, a) for p, d, n, m, r, a in rows]
    return project_trips(spark.createDataFrame(data, SCHEMA).repartition(partitions))


def as_set(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


@SETTINGS
@given(rows=trips_strategy)
def test_reports_do_not_depend_on_partitioning(spark, rows):
    one = frame(spark, rows, 1)
    many = frame(spark, list(reversed(rows)), 5)
    for build in (
        lambda df: reports.weekly_report(cleaning.clean_trips(df, WINDOW)),
        lambda df: reports.monthly_report(cleaning.clean_trips(df, WINDOW)),
        lambda df: cleaning.outcome_counts(df, WINDOW),
    ):
        assert as_set(build(one)) == as_set(build(many))


@SETTINGS
@given(rows=trips_strategy)
def test_cleaning_is_idempotent_and_totals_agree(spark, rows):
    raw = frame(spark, rows, 3)
    clean = cleaning.clean_trips(raw, WINDOW)
    again = cleaning.clean_trips(project_trips(clean.select(*TRIP_COLUMNS)), WINDOW)
    assert as_set(clean) == as_set(again)
    n = clean.count()
    weekly = reports.weekly_stats(clean).agg({"total_services": "sum"}).first()[0] or 0
    monthly = reports.monthly_stats(clean).agg({"services": "sum"}).first()[0] or 0
    assert n == weekly == monthly
    rejected = cleaning.rejected_copies(raw, WINDOW).count()
    assert n + rejected == len(rows)


def test_weekly_plan_pushes_the_window_and_stays_in_the_jvm(spark, sf001):
    report = report_jobs.weekly_report(spark, sf001)
    plan = report._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2022-09-01T00:00)" in plan
    assert "LessThanOrEqual(tpep_dropoff_datetime,2024-12-31T00:00)" in plan
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,tpep_dropoff_datetime:timestamp_ntz," in plan
    assert "store_and_fwd_flag" not in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    # One shuffle moves trip rows (the dedup); the rest move per-week partial aggregates.
    assert plan.count("hashpartitioning(tpep_") == 1
