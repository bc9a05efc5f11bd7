"""Data-quality audits: rule violations in raw and clean trips, and report invariants.

Every audit is one aggregate of ``count_if`` terms, unpivoted into one row per
check, so each check always appears (with 0 when nothing breaks it). A check
whose predicate meets NULL counts the row as broken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.functions.trips import TRIP_COLUMNS
from fareline.operators.cleaning import TripWindow, holds, rule_predicates
from fareline.operators.reports import SHEETS, WEEKLY_REPORT_COLUMNS

WEEK_KEY_PATTERN = r"^\d{4}-\d{2}$"
MONTH_KEY_PATTERN = r"^\d{4}-\d{2}$"


def _unpivot(totals: DataFrame, names: list[str], value: str, extra: list[str] = ()) -> DataFrame:
    stack = ", ".join(f"'{n}', coalesce(cast(`{n}` as bigint), 0L)" for n in names)
    return totals.selectExpr(f"stack({len(names)}, {stack}) as (name, {value})", *extra)


def broken(predicate: Column) -> Column:
    return ~holds(predicate)


def audit_raw(trips: DataFrame, window: TripWindow) -> DataFrame:
    """Per rule, raw row copies breaking it, each rule applied on its own; share of all rows.

    Rows are first collapsed to distinct six-column rows with their number of
    copies (a partial aggregate, so repeats never pile up in one task); every rule
    is a function of those six columns, so each copy breaks the same rules.
    """
    grouped = trips.groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    rules = rule_predicates(window)
    sums = [F.sum("copies").alias("_total"), F.sum(F.col("copies") - 1).alias("repeat")]
    sums += [F.sum(F.when(broken(p), F.col("copies")).otherwise(F.lit(0))).alias(n) for n, p in rules]
    totals = grouped.agg(*sums)
    names = ["repeat", *[n for n, _ in rules]]
    out = _unpivot(totals, names, "violations", ["_total"])
    return out.select(
        F.col("name").alias("rule"),
        "violations",
        F.try_divide(F.col("violations").cast("double"), F.col("_total").cast("double")).alias("share"),
    )


def audit_clean(enriched: DataFrame, window: TripWindow) -> DataFrame:
    """Checks that cleaned, keyed trips obey every rule and carry well-formed keys.

    'repeat' counts rows beyond the first copy of the same seven clean columns;
    with correct cleaning every count is 0. ``rows`` is the number of clean trips.
    """
    seven = [*TRIP_COLUMNS, "trip_time_in_seconds"]
    rules = rule_predicates(window)
    per_row = enriched.groupBy(*seven, "year_week", "day_type").agg(F.count(F.lit(1)).alias("copies"))
    # year_week and day_type are functions of the drop-off, so grouping by them does not split copies.
    sums = [F.sum("copies").alias("_rows"), F.sum(F.col("copies") - 1).alias("repeat")]
    sums += [F.sum(F.when(broken(p), F.col("copies")).otherwise(F.lit(0))).alias(n) for n, p in rules]
    sums.append(
        F.sum(F.when(broken(F.col("year_week").rlike(WEEK_KEY_PATTERN)), F.col("copies")).otherwise(0)).alias("week_key")
    )
    sums.append(F.sum(F.when(broken(F.col("day_type").isin(1, 2)), F.col("copies")).otherwise(0)).alias("day_type"))
    names = ["repeat", *[n for n, _ in rules], "week_key", "day_type"]
    out = _unpivot(per_row.agg(*sums), names, "violations", ["_rows"])
    return out.select(
        F.col("name").alias("check"), "violations", F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def audit_weekly(report: DataFrame) -> DataFrame:
    """Weekly report invariants: column order, key format, min <= mean <= max, positive counts."""
    columns_differ = 0 if list(report.columns) == WEEKLY_REPORT_COLUMNS else 1

    def order(m: str) -> Column:
        return broken((F.col(f"min_{m}") <= F.col(f"mean_{m}")) & (F.col(f"mean_{m}") <= F.col(f"max_{m}")))

    totals = report.agg(
        F.lit(columns_differ).alias("columns"),
        F.count_if(broken(F.col("year_week").rlike(WEEK_KEY_PATTERN))).alias("week_key"),
        F.count_if(order("trip_time")).alias("trip_time_order"),
        F.count_if(order("trip_distance")).alias("distance_order"),
        F.count_if(order("trip_amount")).alias("amount_order"),
        F.count_if(broken(F.col("total_services") > 0)).alias("services"),
    )
    names = ["columns", "week_key", "trip_time_order", "distance_order", "amount_order", "services"]
    return _unpivot(totals, names, "violations").withColumnRenamed("name", "check")


def audit_monthly(report: DataFrame) -> DataFrame:
    """Monthly report invariants: day types, positive counts, key formats, non-empty sheets."""
    categories = [c for _, c in SHEETS]
    present = [F.max(F.when(F.col("rate_category") == c, F.lit(1)).otherwise(F.lit(0))) for c in categories]
    empty = F.lit(len(categories)) - sum(present[1:], present[0])
    totals = report.agg(
        F.count_if(broken(F.col("day_type").isin(1, 2))).alias("day_type"),
        F.count_if(broken(F.col("services") > 0)).alias("services"),
        F.count_if(broken(F.col("year_month").rlike(MONTH_KEY_PATTERN))).alias("month_key"),
        F.count_if(broken(F.col("rate_category").isin(*categories))).alias("category"),
        F.coalesce(empty, F.lit(len(categories))).alias("empty_sheets"),
    )
    names = ["day_type", "services", "month_key", "category", "empty_sheets"]
    return _unpivot(totals, names, "violations").withColumnRenamed("name", "check")


def reconcile(trip_counts: DataFrame, weekly: DataFrame, legacy: DataFrame, monthly: DataFrame) -> DataFrame:
    """One row: clean trip count against the totals of the weekly, legacy and monthly reports.

    ``trip_counts`` holds clean trip counts in a ``trips`` column (one row per group
    of any grouping). The four totals come from one aggregate over a tagged union of
    small inputs.
    """
    parts = (
        trip_counts.select(F.lit("clean").alias("k"), F.col("trips").alias("v"))
        .unionByName(weekly.select(F.lit("weekly").alias("k"), F.col("total_services").alias("v")))
        .unionByName(legacy.select(F.lit("legacy").alias("k"), F.col("total_services").alias("v")))
        .unionByName(monthly.select(F.lit("monthly").alias("k"), F.col("services").alias("v")))
    )
    t = parts.agg(
        *[
            F.coalesce(F.sum(F.when(F.col("k") == k, F.col("v"))), F.lit(0)).cast("bigint").alias(name)
            for k, name in (
                ("clean", "clean_rows"),
                ("weekly", "weekly_total"),
                ("legacy", "legacy_total"),
                ("monthly", "monthly_total"),
            )
        ]
    )
    return t.withColumn(
        "consistent",
        (F.col("clean_rows") == F.col("weekly_total"))
        & (F.col("clean_rows") == F.col("legacy_total"))
        & (F.col("clean_rows") == F.col("monthly_total")),
    )

