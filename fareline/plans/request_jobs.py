"""Jobs over the report request table: parsing, calendars and the batch of per-request reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline import storage
from fareline.functions.trips import DROPOFF, PICKUP, TRIP_COLUMNS
from fareline.operators import cleaning
from fareline.operators.batch import weekly_reports_for_requests
from fareline.operators.cleaning import TripWindow
from fareline.operators.requests import months_of_requests, parse_requests, sundays_of_requests, valid_requests
from fareline.sources.tables import TRIP_TABLES, read_table, read_trips

REQUESTS_TABLE = "report_requests"


def parse_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request with its parsed window, style, validity and first failing reason."""
    return parse_requests(read_table(spark, tables_dir, REQUESTS_TABLE))


def month_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid request's overlapped calendar months."""
    return months_of_requests(read_table(spark, tables_dir, REQUESTS_TABLE))


def week_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid request's Sundays, bounds included, with the ISO week each closes."""
    return sundays_of_requests(read_table(spark, tables_dir, REQUESTS_TABLE))


def write_daily_summaries(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Writes raw rows and distinct trips per pick-up and drop-off day of both layouts.

    All copies of a trip share both days, so distinct trips add up over days without being read again.
    """
    copies = read_trips(spark, tables_dir, TRIP_TABLES).groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    days = copies.groupBy(F.to_date(PICKUP).alias("pickup_day"), F.to_date(DROPOFF).alias("dropoff_day"))
    summary = days.agg(F.sum("copies").alias("raw_rows"), F.count(F.lit(1)).alias("distinct_trips"))
    summary.coalesce(1).write.mode("errorifexists").parquet(path)


def any_window_distinct_trips(spark: SparkSession, tables_dir: str, summary_dir: str | None = None) -> DataFrame:
    """Raw rows and distinct trips in the window of every valid request, to size a run before it starts.

    Answered from daily summaries, which are written to a new folder first; hand in ``summary_dir`` to use
    ones that ``write_daily_summaries`` has stored. Windows hold whole days: pick-up from the first day on, and drop-off before
    the last day.
    """
    if summary_dir is None:
        summary_dir = storage.new_run_dir(spark, "daily_summaries")
        write_daily_summaries(spark, tables_dir, summary_dir)
    schema = "pickup_day date, dropoff_day date, raw_rows bigint, distinct_trips bigint"
    days = spark.read.schema(schema).parquet(summary_dir)
    requests = valid_requests(read_table(spark, tables_dir, REQUESTS_TABLE)).select(
        "request_id", F.to_date("start_ts").alias("first"), F.to_date("end_ts").alias("end")
    )
    # Both tables are bounded by the calendar and the number of requests, not by the trips.
    inside = (F.col("pickup_day") >= F.col("first")) & (F.col("dropoff_day") < F.col("end"))
    return requests.join(days, inside, "left").groupBy("request_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("raw_rows", "distinct_trips")]
    )


def window_reports_batch(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """The weekly report of every valid request, each with its own window and week style.

    Invalid requests are written with their reason to ``log_dir`` (by default a
    new folder under the shared root; an explicit one must not exist yet) instead of
    failing the batch.
    """
    parsed = parse_requests(read_table(spark, tables_dir, REQUESTS_TABLE))
    log_dir = log_dir or storage.new_run_dir(spark, "window_reports_batch", "rejected_requests")
    parsed.where(~F.col("valid")).select("request_id", "reason").write.mode("errorifexists").parquet(log_dir)
    valid = parsed.where(F.col("valid")).select("request_id", "start_ts", "end_ts", "style")
    span = valid.agg(F.min("start_ts").alias("start"), F.max("end_ts").alias("end")).first()
    # Trips outside every window need not be read; each request's own window is applied in the batch.
    window = TripWindow(span["start"], span["end"]) if span["start"] else None
    trips = read_trips(spark, tables_dir, TRIP_TABLES)
    clean_any_window = cleaning.with_clean_columns(
        cleaning.dedup_trips(trips).where(cleaning.all_rules(cleaning.rule_predicates(window)))
    )
    return weekly_reports_for_requests(clean_any_window, valid)
