"""Reading written reports back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WEEKLY_REPORT_SCHEMA = (
    "year_week STRING, min_trip_time DOUBLE, max_trip_time DOUBLE, mean_trip_time DOUBLE, "
    "min_trip_distance DOUBLE, max_trip_distance DOUBLE, mean_trip_distance DOUBLE, "
    "min_trip_amount DOUBLE, max_trip_amount DOUBLE, mean_trip_amount DOUBLE, "
    "total_services BIGINT, percentage_variation DOUBLE"
)


def read_weekly_report(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """A pipe-delimited weekly report as typed rows; the header names the columns, empty is NULL."""
    return (
        spark.read.schema(WEEKLY_REPORT_SCHEMA)
        .option("header", True)
        .option("sep", sep)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
