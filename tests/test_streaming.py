"""Streaming jobs over small arrival files end where the batch jobs over all rows end.

The trips are made up for the test: repeats placed in different files, a late trip for a week
reported by an earlier file, and rows each cleaning rule rejects.
"""

from __future__ import annotations

import datetime as dt
import uuid

from fareline import storage
from fareline.operators import cleaning, reports
from fareline.operators.cleaning import TripWindow
from fareline.sources.tables import project_trips
from fareline.streaming import clean_stream, incremental, reversals, surges
from tests.conftest import assert_same_rows, spark_rows

SCHEMA = (
    "tpep_pickup_datetime TIMESTAMP_NTZ, tpep_dropoff_datetime TIMESTAMP_NTZ, passenger_count DOUBLE, "
    "trip_distance DOUBLE, RatecodeID DOUBLE, total_amount DOUBLE"
)
WINDOW = TripWindow.of("2023-01-01", "2023-03-01")


def t(day, hour, minute=0):
    return dt.datetime(2023, 1, day, hour, minute)


FIRST = [
    (t(2, 8), t(2, 8, 20), 1.0, 3.0, 1.0, 20.0),
    (t(2, 8), t(2, 8, 20), 1.0, 3.0, 1.0, 20.0),  # repeat within the file
    (t(9, 9), t(9, 9, 30), 2.0, 6.0, 2.0, 70.0),
    (t(9, 10), t(9, 10, 0), 1.0, 1.0, 1.0, 5.0),  # zero duration
    (t(16, 7), t(16, 7, 45), 1.0, 10.0, 99.0, 40.0),
]
SECOND = [
    (t(9, 9), t(9, 9, 30), 2.0, 6.0, 2.0, 70.0),  # repeat of a trip from the first file
    (t(3, 12), t(3, 12, 15), 3.0, 2.5, None, 15.0),  # late trip for an already reported week
    (t(23, 18), t(23, 18, 30), 1.0, 4.0, 1.0, 25.0),
    (t(23, 18), t(23, 18, 31), 0.0, 4.0, 1.0, 25.0),  # no passengers
]


def _land(spark, rows, folder, name, schema=SCHEMA):
    df = spark.createDataFrame(rows, schema).coalesce(1)
    tmp = f"{folder}/_{name}"
    df.write.parquet(tmp)
    part = [n for n in storage.list_names(spark, tmp) if n.startswith("part-")][0]
    storage.replace_file(spark, f"{tmp}/{part}", f"{folder}/arrivals/{name}.parquet")


def _run_in_two_waves(spark, start):
    root = storage.output_dir(spark, "tests", f"stream-{uuid.uuid4().hex}")
    storage.make_dirs(spark, f"{root}/arrivals")
    schema = spark.createDataFrame([], SCHEMA).schema
    for name, rows in (("first", FIRST), ("second", SECOND)):
        _land(spark, rows, root, name)
        start(f"{root}/arrivals", schema, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return f"{root}/out"


def test_clean_stream_matches_batch_cleaning(spark):
    out = _run_in_two_waves(
        spark, lambda src, schema, o, ck: clean_stream.start_clean_stream(spark, src, schema, o, ck, WINDOW)
    )
    everything = project_trips(spark.createDataFrame(FIRST + SECOND, SCHEMA))
    assert_same_rows(spark_rows(clean_stream.clean_output(spark, out)),
                     spark_rows(cleaning.clean_trips(everything, WINDOW)))
    assert_same_rows(spark_rows(clean_stream.quarantine_output(spark, out)),
                     spark_rows(cleaning.rejected_copies(everything, WINDOW)))


def test_incremental_weekly_report_matches_batch_and_logs_revisions(spark):
    out = _run_in_two_waves(
        spark,
        lambda src, schema, o, ck: incremental.start_weekly_report_stream(spark, src, schema, o, ck, WINDOW),
    )
    everything = project_trips(spark.createDataFrame(FIRST + SECOND, SCHEMA))
    expected = reports.weekly_report(cleaning.clean_trips(everything, WINDOW))
    assert_same_rows(spark_rows(incremental.current_weekly_report(spark, out)), spark_rows(expected))
    revised = {(r["year_week"], r["figure"]) for r in incremental.revision_log(spark, out).collect()}
    assert ("2023-01", "total_services") in revised  # the late trip of 3 January
    assert ("2023-02", "percentage_variation") in revised  # the following week's change moves with it


def test_incremental_monthly_report_matches_batch(spark):
    out = _run_in_two_waves(
        spark,
        lambda src, schema, o, ck: incremental.start_monthly_report_stream(spark, src, schema, o, ck, WINDOW),
    )
    everything = project_trips(spark.createDataFrame(FIRST + SECOND, SCHEMA))
    expected = reports.monthly_report(cleaning.clean_trips(everything, WINDOW))
    assert_same_rows(spark_rows(incremental.current_monthly_report(spark, out)), spark_rows(expected))


def test_report_versions_do_not_pile_up(spark):
    root = storage.output_dir(spark, "tests", f"versions-{uuid.uuid4().hex}")
    for batch_id in range(5):
        rows = spark.createDataFrame([(batch_id % 2, batch_id)], "k INT, v INT")
        incremental.upsert(spark, root, rows, ["k"], batch_id)
    assert [n for n in storage.list_names(spark, root) if n.startswith("v=")] == ["v=3", "v=4"]
    latest = {r["k"]: r["v"] for r in spark.read.parquet(f"{root}/v=4").collect()}
    assert latest == {0: 4, 1: 3}


def test_stored_report_tables_are_grouped_without_a_shuffle(spark):
    root = storage.output_dir(spark, "tests", f"small-{uuid.uuid4().hex}")
    for batch_id in range(2):
        rows = spark.createDataFrame([(batch_id, 1)], "k INT, v INT")
        previous, current = incremental.upsert(spark, root, rows, ["k"], batch_id)
    for stored in (previous, current):
        assert "Exchange" not in stored.groupBy("k").count()._jdf.queryExecution().executedPlan().toString()


def test_executor_functions_load_where_the_package_is_not_installed(tmp_path):
    import os
    import subprocess
    import sys

    from pyspark import cloudpickle

    from fareline.sinks.delimited import plain_decimal_udf

    payload = cloudpickle.dumps([plain_decimal_udf().func])
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    probe = "import pickle, sys; fns = pickle.loads(sys.stdin.buffer.read()); print(len(fns))"
    done = subprocess.run([sys.executable, "-c", probe], input=payload, cwd=tmp_path, env=env, capture_output=True)
    assert done.returncode == 0, done.stderr.decode()[-500:]


def test_reversals_find_their_trips_in_any_order(spark):
    root = storage.output_dir(spark, "tests", f"stream-{uuid.uuid4().hex}")
    storage.make_dirs(spark, f"{root}/arrivals")
    trip = lambda day, total, rate=1.0: (t(day, 8), t(day, 8, 20), 1.0, 3.0, rate, total)
    waves = [
        [(*trip(2, 20.0), t(5, 4)), (*trip(3, -30.0, None), t(5, 4)), (*trip(4, -9.0), t(5, 4))],
        [(*trip(2, 20.0), t(6, 4)), (*trip(3, 30.0, None), t(6, 4)), (*trip(4, 9.5), t(6, 4))],
        # The third trip has no passengers, so it is not a clean one.
        [(*trip(2, -20.0), t(7, 4)), (t(8, 8), t(8, 9), 0.0, 1.0, 1.0, 5.0, t(7, 4)), (t(8, 8), t(8, 9), 0.0, 1.0, 1.0, -5.0, t(7, 4))],
        [(*trip(2, -20.0), t(6, 9)), (*trip(3, -30.0, None), t(9, 4))],
    ]
    schema = f"{SCHEMA}, arrived_at TIMESTAMP_NTZ"
    typed = spark.createDataFrame([], schema).schema
    assert reversals.reversed_trips(spark, f"{root}/out").collect() == []
    for n, rows in enumerate(waves):
        _land(spark, rows, root, f"wave{n}", schema)
        reversals.start_reversal_stream(
            spark, f"{root}/arrivals", typed, f"{root}/out", f"{root}/checkpoint", WINDOW
        ).awaitTermination()
    found = sorted(map(tuple, reversals.reversed_trips(spark, f"{root}/out").collect()))
    assert found == [(*trip(2, 20.0), t(5, 4), t(6, 9)), (*trip(3, 30.0, None), t(6, 4), t(5, 4))]


def test_late_rows_complete_a_surge(spark):
    root = storage.output_dir(spark, "tests", f"stream-{uuid.uuid4().hex}")
    storage.make_dirs(spark, f"{root}/arrivals")
    trip = lambda day, hour, minute, zone=7: (t(day, hour, minute), t(day, hour + 1), 1.0, 3.0, 1.0, 20.0, zone)
    waves = [
        [trip(2, 8, 0), trip(2, 8, 1), trip(2, 8, 2), trip(12, 9, 0), trip(12, 9, 1), trip(12, 9, 1), trip(12, 10, 0, 8)],
        # The late trip makes three in the hour; the next hour has four and the copy changes nothing.
        [trip(12, 9, 5), trip(12, 9, 0), *[trip(12, 10, m) for m in range(4)], trip(12, 12, 0)],
    ]
    schema = f"{SCHEMA}, PULocationID BIGINT"
    typed = spark.createDataFrame([], schema).schema
    found = [surges.current_surges(spark, f"{root}/out").collect()]
    for n, rows in enumerate(waves):
        _land(spark, rows, root, f"wave{n}", schema)
        surges.start_surge_stream(
            spark, f"{root}/arrivals", typed, f"{root}/out", f"{root}/checkpoint", WINDOW
        ).awaitTermination()
        found.append([tuple(row) for row in surges.current_surges(spark, f"{root}/out").collect()])
    # The first week, with three trips in an hour, has nothing to compare with.
    assert found == [[], [], [(7, t(12, 9), t(12, 11), 7, 4, 0.0)]]


def test_a_batch_is_read_once_and_keeps_few_state_partitions(spark):
    for start in (incremental.start_weekly_report_stream, incremental.start_monthly_report_stream):
        root = storage.output_dir(spark, "tests", f"stream-{uuid.uuid4().hex}")
        storage.make_dirs(spark, f"{root}/arrivals")
        typed = spark.createDataFrame([], SCHEMA).schema
        partitions = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", "100")
        try:
            for n, rows in enumerate((FIRST, SECOND)):
                _land(spark, rows, root, f"wave{n}")
                query = start(spark, f"{root}/arrivals", typed, f"{root}/out", f"{root}/checkpoint", WINDOW)
                query.awaitTermination()
                batches = [p for p in query.recentProgress if p["numInputRows"]]
                assert sum(p["numInputRows"] for p in batches) == len(rows)
                most = 2 * spark.sparkContext.defaultParallelism
                assert all(s["numShufflePartitions"] <= most for p in batches for s in p["stateOperators"])
            assert spark.conf.get("spark.sql.shuffle.partitions") == "100"
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
