"""Writes both reports for a window, straight from trip files named by month.

    spark-submit fareline/commands/report_run.py --start 2023-01-01 --end 2023-03-31 \\
        --input "/data/trips_{month}.parquet" --output /reports/2023-q1

``{month}`` in the input stands for 'YYYY-MM'. Only files of months that overlap the
window are read, and a month without a file is an error.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from fareline.operators.cleaning import TripWindow
from fareline.operators.reports import WEEK_STYLES
from fareline.plans.output_jobs import write_reports
from fareline.sources.monthly import scan_named_months
from fareline.sources.tables import project_trips


def parse_arguments(arguments: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description="Write the weekly and the monthly trip report for a window.")
    parser.add_argument("--start", required=True, help="first day, YYYY-MM-DD")
    parser.add_argument("--end", required=True, help="end, YYYY-MM-DD (midnight at its start) or with a time")
    parser.add_argument("--week-style", choices=WEEK_STYLES, default="iso")
    parser.add_argument("--input", required=True, help="path of the monthly trip files, with {month} for YYYY-MM")
    parser.add_argument("--output", required=True, help="folder for weekly_report.csv and monthly_report.xlsx")
    return parser.parse_args(arguments)


def run(spark: SparkSession, arguments: list[str] | None = None) -> DataFrame:
    """Runs the command in a session; returns the rows written per output."""
    given = parse_arguments(arguments)
    window = TripWindow.of(given.start, given.end)  # a reversed window fails before anything is read
    trips = project_trips(scan_named_months(spark, given.input, given.start, given.end))
    return write_reports(spark, trips, window, given.week_style, given.output.rstrip("/"))


if __name__ == "__main__":
    session = SparkSession.builder.appName("trip-reports").getOrCreate()
    run(session).show()
    session.stop()
