"""Jobs that write files: enriched trips, report files, monthly trip files, quarantine, the full run.

Outputs default to folders under the shared root (``spark.checkpoint.dir``);
every job also takes an explicit destination. Table outputs go to a new folder per
run (an explicit destination must not exist yet); the report files are replaced by
renaming the new file over the old one; monthly trip folders are replaced month by
month, as reloading a month requires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline import storage
from fareline.functions.trips import TRIP_COLUMNS, trip_seconds
from fareline.operators import cleaning, reports
from fareline.operators.cleaning import TripWindow
from fareline.plans import report_jobs
from fareline.plans.trip_jobs import FULL_END, FULL_START, load_clean
from fareline.sinks.delimited import read_lines, report_lines, write_single_file
from fareline.sinks.tables import write_partitioned
from fareline.sinks.workbook import write_workbook
from fareline.sources import monthly
from fareline.sources.tables import (
    CURRENT_LAYOUT,
    TRIP_SCHEMA_DDL,
    TRIP_TABLES,
    project_trips,
    read_table,
    read_trips,
    union_all,
)

ENRICHED_SCHEMA = (
    "tpep_pickup_datetime TIMESTAMP_NTZ, tpep_dropoff_datetime TIMESTAMP_NTZ, passenger_count DOUBLE, "
    "trip_distance DOUBLE, RatecodeID INT, total_amount DOUBLE, trip_time_in_seconds DOUBLE, "
    "year_month STRING, year_week STRING, year_month_day STRING, day_type INT, rate_category STRING"
)


def add_calendar_columns(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         start: str = FULL_START, end: str = FULL_END) -> DataFrame:
    """Writes clean trips with every report key as a table partitioned by month; returns the table.

    After deduplication every task holds trips of every month, which would write one
    small file per task and month; the rebalance hint lets adaptive execution regroup
    rows by month into partitions of the advisory size first, so each month gets a
    few files of a useful size.
    """
    out_dir = out_dir or storage.new_run_dir(spark, "enriched_trips")
    enriched = reports.with_calendar_columns(load_clean(spark, tables_dir, start, end))
    write_partitioned(enriched.hint("rebalance", "year_month"), out_dir, "year_month")
    stored = spark.read.schema(ENRICHED_SCHEMA).parquet(out_dir)
    return stored.select(*[c.split(" ")[0] for c in ENRICHED_SCHEMA.split(", ")])


def _weekly_lines(report: DataFrame) -> DataFrame:
    return report_lines(report, ["year_week"])


def weekly_report_csv(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Writes the weekly report as one pipe-delimited file and returns its lines."""
    target = target or storage.output_dir(spark, "reports", "weekly_report.csv")
    write_single_file(spark, _weekly_lines(report_jobs.weekly_report(spark, tables_dir)), target)
    return read_lines(spark, target)


def _sheet_rows(spark: SparkSession, written: dict[str, list[tuple]]) -> DataFrame:
    rows = [(sheet, i, *values) for sheet, sheet_rows in written.items() for i, values in enumerate(sheet_rows, 2)]
    return spark.createDataFrame(
        rows,
        "sheet STRING, row_number INT, year_month STRING, day_type INT, services BIGINT, "
        "distances DOUBLE, passengers DOUBLE",
    )


def monthly_workbook(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Writes the monthly report as a workbook (JFK, Regular, Others) and returns the sheet rows."""
    target = target or storage.output_dir(spark, "reports", "monthly_report.xlsx")
    storage.ensure_checkpoint_dir(spark)
    # The finished report is a few hundred rows; every sheet is cut from this one copy of it.
    monthly_rows = reports.monthly_stats(load_clean(spark, tables_dir, FULL_START, FULL_END)).checkpoint()
    sheets = reports.split_monthly(monthly_rows)
    return _sheet_rows(spark, write_workbook(spark, sheets, target, sort_by=["year_month", "day_type"]))


def trip_report_job(spark: SparkSession, tables_dir: str, start: str = FULL_START, end: str = FULL_END,
                    style: str = "iso", out_dir: str | None = None,
                    monthly_roots: dict[str, str] | None = None) -> DataFrame:
    """The full report run: clean both layouts in the window, write the weekly file and the workbook.

    The window is checked before anything is read. Trips come from the layout
    tables under ``tables_dir`` or, when ``monthly_roots`` maps layouts to monthly
    folder trees, from the month folders the window overlaps (a month no layout
    holds is an error). They are read,
    deduplicated and cleaned once, then reduced to a small calendar cube that is
    checkpointed; both reports come from the cube. Each output is written under a
    temporary name and renamed into place, so a rerun after a stop replaces partial
    outputs. Returns (output, rows) for the weekly file and each sheet.
    """
    window = TripWindow.of(start, end)
    out_dir = out_dir or storage.output_dir(spark, "trip_report_job")
    if monthly_roots:
        raw = monthly.scan_months_of_layouts(spark, list(monthly_roots.values()), start, end)
        trips = union_all([project_trips(df) for df in raw])
    else:
        trips = read_trips(spark, tables_dir, TRIP_TABLES)
    return write_reports(spark, trips, window, style, out_dir)


def write_reports(spark: SparkSession, trips: DataFrame, window: TripWindow, style: str, out_dir: str) -> DataFrame:
    """Cleans projected trips once and writes ``weekly_report.csv`` and ``monthly_report.xlsx``.

    Returns (output, rows) for the weekly file and each sheet.
    """
    storage.ensure_checkpoint_dir(spark)
    clean = cleaning.clean_trips(trips, window)
    cube = reports.report_cube(clean).checkpoint(eager=True)
    weekly = reports.weekly_report_from_cube(cube, style)
    write_single_file(spark, _weekly_lines(weekly), f"{out_dir}/weekly_report.csv")
    sheets = reports.split_monthly(reports.monthly_report_from_cube(cube))
    written = write_workbook(spark, sheets, f"{out_dir}/monthly_report.xlsx", sort_by=["year_month", "day_type"])
    weekly_rows = read_lines(spark, f"{out_dir}/weekly_report.csv").where(F.col("line_number") > 1)
    counts = weekly_rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("weekly_csv").alias("output"), "rows")
    sheet_counts = spark.createDataFrame(
        [(f"sheet_{name}", len(rows)) for name, rows in written.items()], "output STRING, rows BIGINT"
    )
    return counts.unionByName(sheet_counts)


def write_monthly_trip_files(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Writes every raw row of the current layout under its pick-up month; rows per month written."""
    root = root or storage.output_dir(spark, "monthly_trips")
    trips = read_table(spark, tables_dir, CURRENT_LAYOUT)
    monthly.write_monthly_files(trips, root)
    return monthly.rows_per_month(spark, root, monthly.months_of(trips))


def quarantine_rejected_trips(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              start: str = FULL_START, end: str = FULL_END) -> DataFrame:
    """Writes clean rows and rejected row copies as two outputs of one pass; returns the rejected rows.

    The clean output holds one row per distinct surviving trip; the rejected
    output holds every dropped raw copy with the first rule it fails. Both are
    partitions of one write (``output=clean`` and ``output=rejected``).
    """
    window = TripWindow.of(start, end)
    out_dir = out_dir or storage.new_run_dir(spark, "quarantine")
    trips = read_trips(spark, tables_dir, TRIP_TABLES)
    dispositions = cleaning.copies_by_disposition(trips, window)
    write_partitioned(dispositions.withColumn("trip_time_in_seconds", trip_seconds()), out_dir, "output")
    stored = spark.read.schema(f"{TRIP_SCHEMA_DDL}, rule STRING, output STRING").parquet(out_dir)
    return stored.where("output = 'rejected'").select(*TRIP_COLUMNS, "rule")
