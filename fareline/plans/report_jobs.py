"""Report jobs over clean trips: weekly and monthly reports and the views derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.trips import (
    DROPOFF,
    TRIP_COLUMNS,
    PICKUP,
    day_type,
    exact_mean,
    exact_sum,
    exact_sum_partials,
    exact_total,
    iso_week_key,
    legacy_week_key,
    merge_exact_sum_partials,
    month_id,
    month_label,
    rate_category,
    year_month_day,
)
from fareline import storage
from fareline.operators import approx, cleaning, reports
from fareline.operators.cleaning import TripWindow
from fareline.operators.compare import compare_headers_and_counts, diff_weekly_reports
from fareline.plans.trip_jobs import CURRENT_END, CURRENT_START, FULL_END, FULL_START, load_clean, load_clean_zones
from fareline.sinks.tables import write_partitioned
from fareline.sources.tables import (
    CURRENT_LAYOUT,
    TRIP_TABLES,
    project_trips,
    read_table,
    read_trips,
    union_all,
)

ZONE = "PULocationID"


def weekly_report(spark: SparkSession, tables_dir: str, start: str = FULL_START, end: str = FULL_END,
                  style: str = "iso", tables=TRIP_TABLES) -> DataFrame:
    """Flagship report: per ISO week of drop-off, duration / distance / amount stats, count, change."""
    return reports.weekly_report(load_clean(spark, tables_dir, start, end, tables), style)


def weekly_report_legacy(spark: SparkSession, tables_dir: str, start: str = FULL_START,
                         end: str = FULL_END) -> DataFrame:
    """The weekly report keyed by calendar year and three-digit ISO week."""
    return weekly_report(spark, tables_dir, start, end, style="legacy")


def monthly_report(spark: SparkSession, tables_dir: str, start: str = FULL_START, end: str = FULL_END,
                   out_dir: str | None = None) -> DataFrame:
    """Trips, miles and passengers per rate category, drop-off month and day type.

    The report is written once as one output per category (``rate_category=jfk``, ``=regular``
    and ``=other``), each without the category column, and returned as stored.
    """
    report = reports.monthly_stats(load_clean(spark, tables_dir, start, end))
    out_dir = out_dir or storage.new_run_dir(spark, "monthly_report")
    write_partitioned(report.coalesce(1), out_dir, "rate_category")
    stored = spark.read.schema(report.schema).parquet(out_dir)
    return stored.select(*report.columns).orderBy(*reports.MONTHLY_KEYS)


def zone_weekly_report(spark: SparkSession, tables_dir: str, start: str = FULL_START, end: str = FULL_END) -> DataFrame:
    """The weekly measures of each pick-up zone, unrounded, with the change within the zone.

    Busy zones cost nothing extra: trips are shuffled by their six columns and
    reduced to one row per zone and day before zones meet.
    """
    clean = load_clean_zones(spark, tables_dir, start, end)
    return reports.with_variation(reports.weekly_stats(clean, by=(ZONE,)), by=(ZONE,))


def monthly_sheets(spark: SparkSession, tables_dir: str, start: str = FULL_START,
                   end: str = FULL_END) -> dict[str, DataFrame]:
    """The monthly report split into its three category outputs (JFK, Regular, Others)."""
    return reports.split_monthly(reports.monthly_stats(load_clean(spark, tables_dir, start, end)))


def weekly_stats(spark: SparkSession, tables_dir: str, start: str = CURRENT_START, end: str = CURRENT_END) -> DataFrame:
    """Unrounded weekly measures over the current layout."""
    return reports.weekly_stats(load_clean(spark, tables_dir, start, end, (CURRENT_LAYOUT,)))


def weekly_variation(spark: SparkSession, tables_dir: str, start: str = CURRENT_START,
                     end: str = CURRENT_END) -> DataFrame:
    """Weekly trip count and unrounded percent change against the previous reported week."""
    stats = weekly_stats(spark, tables_dir, start, end).select("year_week", "total_services")
    return reports.with_variation(stats)


def monthly_stats(spark: SparkSession, tables_dir: str, start: str = CURRENT_START,
                  end: str = CURRENT_END) -> DataFrame:
    """The monthly measures over the current layout alone."""
    return reports.monthly_stats(load_clean(spark, tables_dir, start, end, (CURRENT_LAYOUT,)))


def sort_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly report rows with their 1-based published position."""
    report = weekly_report(spark, tables_dir)
    return reports.with_position(report, "year_week").select("row_number", "year_week", "total_services")


def sort_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly report rows with their 1-based published position."""
    report = reports.monthly_stats(load_clean(spark, tables_dir, FULL_START, FULL_END))
    return reports.with_position(report, "rate_category", "year_month", "day_type").select(
        "row_number", "rate_category", "year_month", "day_type", "services"
    )


def daily_trip_stats(spark: SparkSession, tables_dir: str, start: str = FULL_START, end: str = FULL_END) -> DataFrame:
    """Per drop-off day: trips, miles, revenue and mean duration."""
    clean = load_clean(spark, tables_dir, start, end)
    return (
        clean.groupBy(F.to_date(DROPOFF).alias("_day"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            exact_sum("trip_distance").alias("distances"),
            exact_sum("total_amount").alias("amounts"),
            exact_mean("trip_time_in_seconds").alias("mean_trip_time"),
        )
        .select(year_month_day("_day").alias("year_month_day"), "trips", "distances", "amounts", "mean_trip_time")
    )


def weekly_report_by_category(spark: SparkSession, tables_dir: str, start: str = FULL_START,
                              end: str = FULL_END) -> DataFrame:
    """The weekly report per rate category; the change is taken within each category."""
    clean = load_clean(spark, tables_dir, start, end).withColumn("rate_category", rate_category("RatecodeID"))
    return reports.weekly_report(clean, "iso", by=("rate_category",))


def compare_reports(spark: SparkSession, tables_dir: str, start: str = FULL_START, end: str = FULL_END) -> DataFrame:
    """Header and row-count check of the ISO weekly report against the legacy-keyed one.

    Both reports come from one checkpointed (day x category) cube of the clean trips.
    """
    storage.ensure_checkpoint_dir(spark)
    cube = reports.report_cube(load_clean(spark, tables_dir, start, end)).checkpoint(eager=True)
    return compare_headers_and_counts(
        reports.weekly_report_from_cube(cube, "iso"), reports.weekly_report_from_cube(cube, "legacy")
    )


def report_diff(spark: SparkSession, tables_dir: str, start: str = FULL_START, end: str = FULL_END) -> DataFrame:
    """Week-by-week differences between the report of both layouts and of the current layout alone.

    Both sides come from one deduplication of the stacked layouts that also records
    whether each distinct trip has a copy in the current layout (the trips of the
    current layout alone are exactly those), then from one set of day partials
    split by that flag. The day partials are a small table; it is checkpointed and
    both weekly reports are derived from it: the left one merges both flags, the
    right one keeps the flagged rows.
    """
    window = TripWindow.of(start, end)
    tagged = union_all(
        [
            project_trips(read_table(spark, tables_dir, t)).withColumn("_current", F.lit(t == CURRENT_LAYOUT))
            for t in TRIP_TABLES
        ]
    )
    distinct = tagged.groupBy(*TRIP_COLUMNS).agg(F.max("_current").alias("_current"))
    kept = distinct.where(cleaning.all_rules(cleaning.rule_predicates(window)))
    clean = cleaning.with_clean_columns(kept, "_current")
    storage.ensure_checkpoint_dir(spark)
    days = reports.day_partials(clean, by=("_current",)).checkpoint(eager=True)
    left = reports.finish_weekly(reports.weekly_stats_from_days(days))
    right = reports.finish_weekly(reports.weekly_stats_from_days(days.where(F.col("_current"))))
    return diff_weekly_reports(left, right)


def month_boundary_trips(spark: SparkSession, tables_dir: str, start: str = FULL_START,
                         end: str = FULL_END) -> DataFrame:
    """Clean trips that start in one month and end in another, per month pair.

    Months are compared as integer ids per trip and written as text per pair.
    """
    clean = load_clean(spark, tables_dir, start, end)
    return (
        clean.select(month_id(PICKUP).alias("_from"), month_id(DROPOFF).alias("_to"))
        .where(F.col("_from") != F.col("_to"))
        .groupBy("_from", "_to")
        .agg(F.count(F.lit(1)).alias("trips"))
        .select(month_label("_from").alias("pickup_month"), month_label("_to").alias("dropoff_month"), "trips")
    )


def legacy_week_collisions(spark: SparkSession, tables_dir: str, start: str = FULL_START,
                           end: str = FULL_END) -> DataFrame:
    """Legacy week keys that gather trips of more than one ISO week.

    Trips are counted per drop-off day first; both week keys are derived from the
    day rows, which are then grouped per (legacy key, ISO key) and per legacy key.
    """
    clean = load_clean(spark, tables_dir, start, end)
    days = clean.groupBy(F.to_date(DROPOFF).alias("day")).agg(F.count(F.lit(1)).alias("trips"))
    per_pair = (
        days.select(legacy_week_key("day").alias("legacy_key"), iso_week_key("day").alias("iso_key"), "day", "trips")
        .groupBy("legacy_key", "iso_key")
        .agg(F.sum("trips").alias("trips"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    )
    return (
        per_pair.groupBy("legacy_key")
        .agg(
            F.count(F.lit(1)).alias("iso_weeks"),
            F.sum("trips").alias("trips"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
        .where(F.col("iso_weeks") >= 2)
    )


def approx_weekly_trip_time_quantiles(spark: SparkSession, tables_dir: str, start: str = FULL_START,
                                      end: str = FULL_END) -> DataFrame:
    """Approximate median and 95th percentile of trip duration per ISO week."""
    return approx.weekly_duration_quantiles(load_clean(spark, tables_dir, start, end))


def approx_distinct_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct raw trips of both layouts per drop-off month, with exact raw counts."""
    return approx.distinct_trips_per_month(read_trips(spark, tables_dir, TRIP_TABLES))


def hourly_trip_profile(spark: SparkSession, tables_dir: str, start: str = FULL_START, end: str = FULL_END) -> DataFrame:
    """Clean trips, mean duration and mean distance per day type and drop-off hour (0-23)."""
    clean = load_clean(spark, tables_dir, start, end)
    by_day_hour = clean.groupBy(F.to_date(DROPOFF).alias("_day"), F.hour(DROPOFF).alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        *exact_sum_partials("trip_time_in_seconds", "time"),
        *exact_sum_partials("trip_distance", "dist"),
    )
    return (
        by_day_hour.groupBy(day_type("_day").alias("day_type"), "hour")
        .agg(F.sum("trips").alias("trips"), *merge_exact_sum_partials("time"), *merge_exact_sum_partials("dist"))
        .select(
            "day_type",
            "hour",
            "trips",
            (exact_total("time") / F.col("trips")).alias("mean_trip_time"),
            (exact_total("dist") / F.col("trips")).alias("mean_trip_distance"),
        )
    )
