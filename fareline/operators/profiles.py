"""Profiles of the raw trip tables: repeats, conflicting resends, rate codes, stray times.

All of them are two-level aggregates: the first level collapses identical rows
inside each map task, so a row or key holding a large share of the table never
concentrates in one reducer; the second level only sees the collapsed groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.trips import PICKUP, TRIP_COLUMNS, rate_category, year_month
from fareline.operators.cleaning import in_even_parts, ntz_literal
from fareline.sources.tables import report_column_exprs


def duplicate_profile(table: DataFrame, source_table: str) -> DataFrame:
    """Groups of identical whole rows by size: copies, groups with that size, rows they hold.

    Spark's grouping treats NULL as equal to NULL and NaN as equal to NaN.
    """
    return (
        in_even_parts(table)
        .groupBy(*table.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("copies")
        .agg(F.count(F.lit(1)).alias("groups"))
        .select(
            F.lit(source_table).alias("source_table"),
            "copies",
            "groups",
            (F.col("copies") * F.col("groups")).alias("rows"),
        )
    )


def resend_conflicts(table: DataFrame) -> DataFrame:
    """Six-column trips that arrive as two or more different whole rows.

    Deduplicating on the six report columns silently merges these resends; the
    profile shows how many variants and rows each merged trip had.
    """
    keyed = table.select(
        *[F.col(c).alias(f"_raw_{i}") for i, c in enumerate(table.columns)],
        *report_column_exprs(),
    )
    variants = keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        variants.groupBy(*TRIP_COLUMNS)
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("_n").alias("rows"))
        .where(F.col("variants") >= 2)
    )


def rate_code_profile(trips: DataFrame, rate_codes: DataFrame) -> DataFrame:
    """Raw trips per rate code value, whether the code is listed, its name and category.

    Trips are counted per code first (a handful of rows), so the lookup join is
    between two tiny tables whatever the trip volume.
    """
    counts = trips.groupBy("RatecodeID").agg(F.count(F.lit(1)).alias("trips"))
    codes = rate_codes.select(
        F.col("RatecodeID").cast("double").alias("_code"),
        F.lower(F.trim(F.col("rate_name"))).alias("_name"),
    )
    joined = counts.join(codes, counts["RatecodeID"] == codes["_code"], "left")
    return joined.select(
        "RatecodeID",
        "trips",
        F.col("_code").isNotNull().alias("known"),
        F.col("_name").alias("rate_name"),
        rate_category("RatecodeID").alias("category"),
    )


def out_of_span(table: DataFrame, source_table: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Raw rows whose pick-up lies outside [start, end), per pick-up month; NULL pick-ups as one group."""
    pickup = F.col(PICKUP)
    outside = pickup.isNull() | (pickup < ntz_literal(start)) | (pickup >= ntz_literal(end))
    return (
        table.where(outside)
        .groupBy(year_month(PICKUP).alias("pickup_month"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(source_table).alias("source_table"), "pickup_month", "rows")
    )
