"""Comparing two weekly reports: a shape check and a value-by-value diff."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.operators.reports import WEEKLY_REPORT_COLUMNS

VALUE_COLUMNS = [c for c in WEEKLY_REPORT_COLUMNS if c != "year_week"]


def compare_headers_and_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row: same header, both row counts, same count, and both together.

    Values are not compared; two reports with different numbers can pass. The two
    counts come from one aggregate over the tagged union of both sides.
    """
    same_header = list(left.columns) == list(right.columns)
    tagged = left.select(F.lit("l").alias("_side")).unionByName(right.select(F.lit("r").alias("_side")))
    counts = tagged.agg(
        F.count_if(F.col("_side") == "l").alias("left_rows"),
        F.count_if(F.col("_side") == "r").alias("right_rows"),
    )
    return counts.select(
        F.lit(same_header).alias("same_header"),
        "left_rows",
        "right_rows",
        (F.col("left_rows") == F.col("right_rows")).alias("same_row_count"),
        (F.lit(same_header) & (F.col("left_rows") == F.col("right_rows"))).alias("equal"),
    )


def diff_weekly_reports(left: DataFrame, right: DataFrame, key: str = "year_week") -> DataFrame:
    """Weeks present on one side only, or whose values differ (NULL equals NULL).

    A full outer join on the week key; both inputs are finished reports of about
    52 rows per year, so the join is small whatever the trip volume.
    """
    values = [c for c in left.columns if c != key]
    lsel = left.select(F.col(key), F.lit(True).alias("_l"), *[F.col(c).alias(f"l_{c}") for c in values])
    rsel = right.select(F.col(key), F.lit(True).alias("_r"), *[F.col(c).alias(f"r_{c}") for c in values])
    joined = lsel.join(rsel, on=key, how="full_outer")
    changed = sum(
        (F.when(~F.col(f"l_{c}").eqNullSafe(F.col(f"r_{c}")), F.lit(1)).otherwise(F.lit(0)) for c in values),
        F.lit(0),
    )
    status = (
        F.when(F.col("_r").isNull(), F.lit("left_only"))
        .when(F.col("_l").isNull(), F.lit("right_only"))
        .otherwise(F.lit("changed"))
    )
    both = F.col("_l").isNotNull() & F.col("_r").isNotNull()
    return (
        joined.select(
            F.col(key),
            status.alias("status"),
            F.col("l_total_services").alias("left_services"),
            F.col("r_total_services").alias("right_services"),
            F.when(both, changed).otherwise(F.lit(0)).cast("int").alias("changed_columns"),
        )
        .where((F.col("status") != "changed") | (F.col("changed_columns") > 0))
    )
