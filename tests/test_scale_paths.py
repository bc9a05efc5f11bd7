"""Paths taken at scale: thousands of requests, a row repeated a third of the table, monthly files
and their staging from a file server (exercised with file:// URLs)."""

from __future__ import annotations

import datetime as dt
import os
import re
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fareline import storage
from fareline.commands import report_run
from fareline.functions.trips import TRIP_COLUMNS, exact_sum
from fareline.operators import batch, cleaning, profiles
from fareline.operators.cleaning import TripWindow
from fareline.plans import feed_jobs, output_jobs
from fareline.sources import monthly
from fareline.sources.tables import project_trips, read_reconciled, read_trips

SCHEMA = (
    "tpep_pickup_datetime TIMESTAMP_NTZ, tpep_dropoff_datetime TIMESTAMP_NTZ, passenger_count DOUBLE, "
    "trip_distance DOUBLE, RatecodeID DOUBLE, total_amount DOUBLE"
)


def test_thousands_of_request_bounds(spark):
    # Made-up requests: 2,600 windows with 5,200 distinct bounds, and one trip an hour for three months.
    first = dt.datetime(2023, 1, 1)
    trips = [(first + dt.timedelta(hours=h), first + dt.timedelta(hours=h, minutes=30), 1.0, 2.0, 1.0, 12.5)
             for h in range(24 * 90)]
    windows = [(i, first + dt.timedelta(minutes=20 * i, seconds=1), first + dt.timedelta(minutes=20 * i + 9000), "iso")
               for i in range(2600)]
    clean = cleaning.with_clean_columns(spark.createDataFrame(trips, SCHEMA))
    requests = spark.createDataFrame(windows, "request_id BIGINT, start_ts TIMESTAMP_NTZ, end_ts TIMESTAMP_NTZ, style STRING")
    reports = batch.weekly_reports_for_requests(clean, requests)
    totals = {r.request_id: r.n for r in reports.groupBy("request_id").agg(F.sum("total_services").alias("n")).collect()}
    for request_id, start, end, _ in windows[::137]:
        assert totals[request_id] == sum(start <= pickup and dropoff <= end for pickup, dropoff, *_ in trips)


def test_requests_without_a_valid_window_give_no_report(spark):
    clean = cleaning.with_clean_columns(spark.createDataFrame([], SCHEMA))
    requests = spark.createDataFrame([], "request_id BIGINT, start_ts TIMESTAMP_NTZ, end_ts TIMESTAMP_NTZ, style STRING")
    assert batch.weekly_reports_for_requests(clean, requests).count() == 0


def test_quarantine_reads_the_trips_once(spark, sf0001):
    window = TripWindow.of("2023-01-01", "2023-12-31")
    plan = cleaning.copies_by_disposition(read_trips(spark, sf0001), window)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_quarantine_without_rejected_rows_is_empty(spark):
    root = storage.output_dir(spark, "tests", f"clean-only-{uuid.uuid4().hex}")
    good = [(dt.datetime(2023, 5, 2, h), dt.datetime(2023, 5, 2, h, 30), 1.0, 2.0, 2.0, 30.0) for h in range(5)]
    for table in ("taxi_trips", "taxi_trips_legacy"):
        spark.createDataFrame(good if table == "taxi_trips" else [], SCHEMA).write.parquet(f"{root}/{table}.parquet")
    assert output_jobs.quarantine_rejected_trips(spark, root, f"{root}/out").count() == 0


def test_monthly_totals_count_only_this_table(spark, sf001, sf0001):
    for tables in (sf001, sf0001):
        rows = output_jobs.write_monthly_trip_files(spark, tables).agg(F.sum("rows")).first()[0]
        assert rows == spark.read.parquet(f"{tables}/taxi_trips.parquet").count()


def test_small_digits_survive_sums_and_widening(spark):
    values = [0.12345678, 1.00000001, 2.5, 1e-9]
    df = spark.createDataFrame([(v,) for v in values], "v DOUBLE").repartition(3)
    assert df.select(exact_sum("v")).first()[0] == pytest.approx(sum(values), abs=1e-12)
    root = storage.output_dir(spark, "tests", f"widen-{uuid.uuid4().hex}")
    spark.createDataFrame([(16_777_217,)], "n BIGINT").write.parquet(f"{root}/a")
    spark.createDataFrame([(0.5,)], "n FLOAT").write.parquet(f"{root}/b")
    assert sorted(r.n for r in read_reconciled(spark, [f"{root}/a", f"{root}/b"]).collect()) == [0.5, 16_777_217.0]


def test_staging_keeps_sources_with_one_name_apart(spark):
    root = storage.output_dir(spark, "tests", f"names-{uuid.uuid4().hex}").removeprefix("file:")
    sources = []
    for i, month in enumerate(["2023-01", "2023-01", None]):
        row = (dt.datetime(2023, 1, 3, i), dt.datetime(2023, 1, 3, i, 30), 1.0, 2.0, 1.0, 12.5)
        os.makedirs(f"{root}/served/{i}")
        pq.write_table(pa.Table.from_pylist([dict(zip(TRIP_COLUMNS, row))]), f"{root}/served/{i}/trips.parquet")
        sources.append((month, f"file://{root}/served/{i}/trips.parquet"))
    # What an interrupted copy leaves behind is not read as data.
    os.makedirs(f"{root}/staged/year_month=2023-01")
    with open(f"{root}/staged/year_month=2023-01/.{monthly.staged_name(sources[0][1])}.part", "wb") as half:
        half.write(b"half a file")
    frame = spark.createDataFrame(sources, "year_month STRING, url STRING")
    manifest = monthly.stage_files(frame, f"{root}/staged", f"{root}/manifest")
    assert manifest.count() == 3
    assert monthly.scan_months(spark, f"{root}/staged", "2023-01-01", "2023-01-31").count() == 2
    assert os.path.isdir(monthly.month_folder(f"{root}/staged", None))


def test_report_command_reads_the_months_of_its_window(spark):
    root = storage.output_dir(spark, "tests", f"command-{uuid.uuid4().hex}")
    for month, kind in ((1, "BIGINT"), (2, "DOUBLE"), (4, "DOUBLE")):
        days = [(dt.datetime(2023, month, d, 9), dt.datetime(2023, month, d, 9, 30), 1, 2.0, 1, 12.5) for d in (10, 20)]
        schema = SCHEMA.replace("passenger_count DOUBLE", f"passenger_count {kind}").replace("RatecodeID DOUBLE", f"RatecodeID {kind}")
        rows = days if kind == "BIGINT" else [(*r[:2], 1.0, 2.0, 1.0, 12.5) for r in days]
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/trips_2023-{month:02d}.parquet")
    arguments = ["--input", f"{root}/trips_{{month}}.parquet", "--output", f"{root}/out"]
    written = report_run.run(spark, ["--start", "2023-01-15", "--end", "2023-02-28", *arguments])
    assert {r.output: r.rows for r in written.collect()} == {"weekly_csv": 3, "sheet_JFK": 0, "sheet_Regular": 2, "sheet_Others": 0}
    with pytest.raises(FileNotFoundError, match="2023-03"):
        report_run.run(spark, ["--start", "2023-02-01", "--end", "2023-04-30", *arguments])
    with pytest.raises(ValueError, match="after its end"):
        report_run.run(spark, ["--start", "2023-03-01", "--end", "2023-01-01", *arguments])


def test_hot_repeated_row_is_split_by_input_partition(spark):
    # Made-up trips: one row repeated as a third of the input, spread over several partitions.
    hot = (dt.datetime(2023, 5, 1, 8), dt.datetime(2023, 5, 1, 8, 20), 1.0, 3.0, 1.0, 20.0)
    others = [
        (dt.datetime(2023, 5, 2, h), dt.datetime(2023, 5, 2, h, 30), 1.0, 2.0, 2.0, 30.0 + i)
        for i, h in enumerate(range(24)) for _ in range(2)
    ]
    rows = [hot] * 24 + others
    trips = project_trips(spark.createDataFrame(rows, SCHEMA).repartition(6))
    window = TripWindow.of("2023-01-01", "2023-12-31")
    fates = cleaning.copies_by_disposition(trips, window)
    counts = {(r["output"], r["rule"]): r["count"] for r in fates.groupBy("output", "rule").count().collect()}
    assert counts[("clean", None)] == 25  # the hot trip once, plus 24 distinct others
    assert counts[("rejected", "A1")] == 23 + 24
    assert fates.count() == len(rows)
    outcome = {r["outcome"]: r["rows"] for r in cleaning.outcome_counts(trips, window).collect()}
    assert outcome["A1"] == 47 and outcome["clean"] == 25 and outcome["raw"] == len(rows)


def test_stage_files_copies_and_lists_them(spark):
    root = storage.output_dir(spark, "tests", f"stage-{uuid.uuid4().hex}")
    served = f"{root}/served"
    df = spark.createDataFrame(
        [(dt.datetime(2023, m, 3, 9), dt.datetime(2023, m, 3, 9, 30), 1.0, 2.0, 1.0, 12.5) for m in (1, 2, 3)], SCHEMA
    )
    monthly.write_monthly_files(df, served)
    files = (
        spark.read.parquet(served)
        .select(F.input_file_name().alias("url"), F.col("year_month").cast("string").alias("year_month"))
        .distinct()
    )
    manifest = monthly.stage_files(files, f"{root}/staged", f"{root}/manifest").collect()
    assert sorted(r["year_month"] for r in manifest) == ["2023-01", "2023-02", "2023-03"]
    for r in manifest:
        local = r["path"][len("file:"):] if r["path"].startswith("file:") else r["path"]
        assert os.path.getsize(local) == r["bytes"] > 0
    staged = monthly.scan_months(spark, f"{root}/staged", "2023-01-01", "2023-03-31")
    assert staged.count() == 3


def test_months_with_different_column_types_load_together(spark):
    # Made-up trips: March stores passenger_count and RatecodeID as integers, April as doubles.
    root = storage.output_dir(spark, "tests", f"types-{uuid.uuid4().hex}")
    march = spark.createDataFrame(
        [(dt.datetime(2023, 3, 5, 9), dt.datetime(2023, 3, 5, 9, 20), 2, 3.5, 1, 18.0)],
        "tpep_pickup_datetime TIMESTAMP_NTZ, tpep_dropoff_datetime TIMESTAMP_NTZ, passenger_count BIGINT, "
        "trip_distance DOUBLE, RatecodeID BIGINT, total_amount DOUBLE",
    )
    april = spark.createDataFrame(
        [(dt.datetime(2023, 4, 6, 9), dt.datetime(2023, 4, 6, 9, 25), 1.0, 2.0, 2.0, 52.0)], SCHEMA
    )
    monthly.write_monthly_files(march, root)
    monthly.write_monthly_files(april, root)
    scanned = monthly.scan_months(spark, root, "2023-03-01", "2023-04-30")
    types = dict(scanned.dtypes)
    assert types["passenger_count"] == "double" and types["RatecodeID"] == "double"
    assert sorted(r["passenger_count"] for r in scanned.collect()) == [1.0, 2.0]


def test_rows_are_dealt_out_before_they_are_sorted_or_grouped(spark, sf0001):
    trips = read_trips(spark, sf0001)
    for grouped in (cleaning.dedup_trips(trips), profiles.duplicate_profile(trips, "taxi_trips")):
        plan = grouped._jdf.queryExecution().executedPlan().toString()
        assert plan.index("FileScan") > plan.rindex("REPARTITION_BY_NUM") > plan.rindex("HashAggregate")
    # Every task of this input holds rows of all three months.
    months = [(dt.datetime(2023, 1 + i % 3, 2), dt.datetime(2023, 1 + i % 3, 3), 1.0, 2.0, 1.0, float(i)) for i in range(90)]
    mixed = spark.createDataFrame(months, SCHEMA).repartition(4)
    for single_files in (False, True):
        root = storage.output_dir(spark, "tests", f"mixed-{uuid.uuid4().hex}")
        monthly.write_monthly_files(mixed, root, single_files)
        for month in ("2023-01", "2023-02", "2023-03"):
            names = storage.list_names(spark, monthly.month_folder(root, month))
            assert len([n for n in names if n.startswith("part-")]) == 1
        assert monthly.rows_per_month(spark, root).agg(F.sum("rows")).first()[0] == 90


def test_trips_are_not_merged_into_large_tasks_before_they_are_grouped(spark, sf0001):
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert cleaning.dedup_trips(read_trips(spark, sf0001)).rdd.getNumPartitions() == parts
    plan = feed_jobs.daily_peak_trips(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for key in ("at", "day"):
        assert re.search(rf"hashpartitioning\({key}#\d+, {parts}\), REPARTITION_BY_NUM", plan)


def test_monthly_files_are_written_without_sorting(spark, monkeypatch):
    # A task that may keep several files open at once does not sort its rows by month.
    seen = []
    monkeypatch.setattr(monthly, "write_partitioned", lambda *_, **__: seen.append(spark.conf.get(monthly.OPEN_FILES_CONF)))
    trips = spark.createDataFrame([(dt.datetime(2023, 1, 2), dt.datetime(2023, 1, 3), 1.0, 2.0, 1.0, 9.0)], SCHEMA)
    for single_files in (False, True):
        monthly.write_monthly_files(trips, "unused", single_files)
    assert seen == [str(monthly.MOST_OPEN_FILES)] * 2
