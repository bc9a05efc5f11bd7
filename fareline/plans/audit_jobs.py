"""Audit and profile jobs over the raw tables, the clean trips and the finished reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline import storage
from fareline.operators import audits, profiles, reports
from fareline.operators.cleaning import TripWindow, parse_instant
from fareline.plans import report_jobs
from fareline.plans.trip_jobs import CURRENT_END, CURRENT_START, FULL_END, FULL_START, load_clean, project_trips
from fareline.sources.tables import CURRENT_LAYOUT, LEGACY_LAYOUT, read_table, read_trips, union_all

# The pick-up period each export table covers: [start, end).
COVERED_PERIODS = {
    CURRENT_LAYOUT: ("2023-01-01", "2025-01-01"),
    LEGACY_LAYOUT: ("2022-09-01", "2023-01-01"),
}


def audit_raw_trips(spark: SparkSession, tables_dir: str, start: str = CURRENT_START,
                    end: str = CURRENT_END) -> DataFrame:
    """Raw rows breaking each cleaning rule, every rule applied on its own."""
    return audits.audit_raw(project_trips(spark, tables_dir), TripWindow.of(start, end))


def audit_clean_trips(spark: SparkSession, tables_dir: str, start: str = FULL_START, end: str = FULL_END) -> DataFrame:
    """Confirms cleaned, keyed trips break no rule and carry well-formed keys."""
    enriched = reports.with_calendar_columns(load_clean(spark, tables_dir, start, end))
    return audits.audit_clean(enriched, TripWindow.of(start, end))


def audit_weekly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.audit_weekly(report_jobs.weekly_report(spark, tables_dir))


def audit_monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.audit_monthly(report_jobs.monthly_report(spark, tables_dir))


def report_reconciliation(spark: SparkSession, tables_dir: str, start: str = FULL_START,
                          end: str = FULL_END) -> DataFrame:
    """Clean trip count against the weekly, legacy weekly and monthly report totals.

    All four come from one checkpointed (day x category) cube of the clean trips, each
    through the code that derives the published report from it.
    """
    storage.ensure_checkpoint_dir(spark)
    cube = reports.report_cube(load_clean(spark, tables_dir, start, end)).checkpoint(eager=True)
    return audits.reconcile(
        cube,
        reports.weekly_report_from_cube(cube, "iso"),
        reports.weekly_report_from_cube(cube, "legacy"),
        reports.monthly_report_from_cube(cube),
    )


def duplicate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often whole rows repeat, per trip table."""
    return union_all(
        [profiles.duplicate_profile(read_table(spark, tables_dir, t), t) for t in (CURRENT_LAYOUT, LEGACY_LAYOUT)]
    )


def resend_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips of the current layout whose six report columns agree but whose other fields differ."""
    return profiles.resend_conflicts(read_table(spark, tables_dir, CURRENT_LAYOUT))


def rate_code_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips per rate code, flagged against the rate code list."""
    return profiles.rate_code_profile(read_trips(spark, tables_dir), read_table(spark, tables_dir, "rate_codes"))


def out_of_span_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose pick-up lies outside the period their table covers, per pick-up month."""
    return union_all(
        [
            profiles.out_of_span(read_table(spark, tables_dir, t), t, parse_instant(a), parse_instant(b))
            for t, (a, b) in COVERED_PERIODS.items()
        ]
    )
