"""Trip-level jobs: projection, cleaning rules one at a time, derived keys, cleaning.

Each job takes a session and the folder holding the trip tables and returns a
lazy DataFrame. Defaults are the windows the published reports use: the full run
covers both export layouts from 2022-09-01 to 2024-12-31; jobs over the current
layout alone default to 2023-01-01 to 2024-12-31.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.trips import (
    DROPOFF,
    PICKUP,
    TRIP_COLUMNS,
    day_type as day_type_col,
    iso_week_key,
    legacy_week_key,
    rate_category as rate_category_col,
    rate_code,
    round_half_even_2,
    speed_mph,
    trip_seconds,
    year_month as year_month_col,
    year_month_day as year_month_day_col,
)
from fareline.operators import cleaning
from fareline.operators.cleaning import Thresholds, TripWindow
from fareline.sources.tables import (
    CURRENT_LAYOUT,
    TRIP_TABLES,
    read_table,
    read_trips,
    report_column_exprs,
    union_all,
)

FULL_START, FULL_END = "2022-09-01", "2024-12-31"
CURRENT_START, CURRENT_END = "2023-01-01", "2024-12-31"


def load_clean(spark: SparkSession, tables_dir: str, start: str, end: str,
               tables=TRIP_TABLES, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Clean trips of the given tables and window (the window is checked before reading)."""
    window = TripWindow.of(start, end)
    return cleaning.clean_trips(read_trips(spark, tables_dir, tables), window, thresholds)


def load_clean_zones(spark: SparkSession, tables_dir: str, start: str, end: str, zones=("PULocationID",)) -> DataFrame:
    """Clean trips of both layouts with their zones.

    A trip is still one distinct six-column row. Where its resends name different zones, the
    smallest first zone counts, and with it the smallest second one.
    """
    window = TripWindow.of(start, end)
    numbers = [F.col(zone).cast("bigint").alias(zone) for zone in zones]
    raw = union_all([read_table(spark, tables_dir, t).select(*report_column_exprs(), *numbers) for t in TRIP_TABLES])
    first = F.min(zones[0]) if len(zones) == 1 else F.min(F.struct(*zones))
    distinct = raw.groupBy(*TRIP_COLUMNS).agg(first.alias("zones"))
    passing = distinct.where(cleaning.all_rules(cleaning.rule_predicates(window)))
    if len(zones) == 1:
        return cleaning.with_clean_columns(passing.withColumnRenamed("zones", zones[0]), zones[0])
    return cleaning.with_clean_columns(passing, "zones.*")


def project_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six report columns of the current layout, typed, NaN as NULL, repeats kept."""
    return read_trips(spark, tables_dir, (CURRENT_LAYOUT,))


def union_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both export layouts stacked into the six report columns (UNION ALL)."""
    return read_trips(spark, tables_dir, TRIP_TABLES)


def dedup_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct six-column rows of the current layout across all months."""
    return cleaning.dedup_trips(project_trips(spark, tables_dir))


def _rule_filter(rule: str, window: TripWindow | None = None):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return cleaning.filter_by_rule(project_trips(spark, tables_dir), rule, window)

    return job


def filter_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with pick-up, drop-off and passenger count present."""
    return _rule_filter("F1")(spark, tables_dir)


def filter_date_window(spark: SparkSession, tables_dir: str, start: str = CURRENT_START,
                       end: str = CURRENT_END) -> DataFrame:
    """Trips starting at or after ``start`` and ending by midnight at the start of ``end``."""
    return _rule_filter("F2", TripWindow.of(start, end))(spark, tables_dir)


def filter_chronological(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose drop-off is strictly after pick-up."""
    return _rule_filter("F3")(spark, tables_dir)


def filter_min_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips lasting at least one minute."""
    return _rule_filter("F4")(spark, tables_dir)


def filter_max_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips averaging at most 100 mph; an uncomputable speed fails."""
    return _rule_filter("F5")(spark, tables_dir)


def filter_positive_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with a distance above zero."""
    return _rule_filter("F6")(spark, tables_dir)


def filter_amount_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose total is above 0 and at most 5000."""
    return _rule_filter("F7")(spark, tables_dir)


def filter_positive_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with at least one passenger."""
    return _rule_filter("F8")(spark, tables_dir)


def trip_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected trips plus wall-clock duration in seconds."""
    return project_trips(spark, tables_dir).withColumn("trip_time_in_seconds", trip_seconds())


def trip_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected trips plus average speed in mph (NULL when not computable)."""
    return project_trips(spark, tables_dir).withColumn("speed_mph", speed_mph("trip_distance", trip_seconds()))


def year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_trips(spark, tables_dir).withColumn("year_month", year_month_col())


def year_week_iso(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_trips(spark, tables_dir).withColumn("year_week", iso_week_key())


def year_week_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_trips(spark, tables_dir).withColumn("year_week", legacy_week_key())


def year_month_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_trips(spark, tables_dir).withColumn("year_month_day", year_month_day_col())


def day_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_trips(spark, tables_dir).withColumn("day_type", day_type_col())


def rate_code_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_trips(spark, tables_dir).withColumn("rate_code", rate_code("RatecodeID"))


def rate_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_trips(spark, tables_dir).withColumn("rate_category", rate_category_col("RatecodeID"))


def clean_trips(spark: SparkSession, tables_dir: str, start: str = FULL_START, end: str = FULL_END) -> DataFrame:
    """Distinct, plausible trips of both layouts within the window."""
    return load_clean(spark, tables_dir, start, end)


def split_by_rate(spark: SparkSession, tables_dir: str, category: str = "other",
                  start: str = CURRENT_START, end: str = CURRENT_END) -> DataFrame:
    """Clean trips (current layout) of one rate category: 'regular', 'jfk' or 'other'."""
    clean = load_clean(spark, tables_dir, start, end, (CURRENT_LAYOUT,))
    return clean.where(rate_category_col("RatecodeID") == F.lit(category))


def round_report(spark: SparkSession, tables_dir: str, start: str = CURRENT_START,
                 end: str = CURRENT_END) -> DataFrame:
    """Clean trips (current layout) with duration, distance, amount and speed rounded as reports round."""
    clean = load_clean(spark, tables_dir, start, end, (CURRENT_LAYOUT,))
    return clean.select(
        PICKUP,
        DROPOFF,
        round_half_even_2("trip_time_in_seconds").alias("trip_time_in_seconds"),
        round_half_even_2("trip_distance").alias("trip_distance"),
        round_half_even_2("total_amount").alias("total_amount"),
        round_half_even_2(speed_mph("trip_distance", "trip_time_in_seconds")).alias("speed_mph"),
    )


def rejection_counts(spark: SparkSession, tables_dir: str, start: str = FULL_START, end: str = FULL_END) -> DataFrame:
    """Raw row copies of both layouts per cleaning outcome."""
    window = TripWindow.of(start, end)
    return cleaning.outcome_counts(read_trips(spark, tables_dir, TRIP_TABLES), window)


def rejected_trips(spark: SparkSession, tables_dir: str, start: str = FULL_START, end: str = FULL_END) -> DataFrame:
    """Every raw row copy that cleaning drops, with its first failed rule (lazy, not written)."""
    window = TripWindow.of(start, end)
    return cleaning.rejected_copies(read_trips(spark, tables_dir, TRIP_TABLES), window)

