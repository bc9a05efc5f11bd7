"""The weekly and monthly trip reports.

Both reports aggregate clean trips by keys taken from the drop-off time. Trips are
first reduced to mergeable partial statistics per drop-off *day* (min, max, exact
sum, count): the day is a cheap integer to compute and group on, and Spark plans
the step as a partial aggregate in each map task followed by a small final one.
Week, month and day type are then derived from the few hundred day rows, never per
trip, and the day partials are merged into the report keys. The percent change is
a ``lag`` over the finished weekly rows (about 52 per year).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.trips import (
    DROPOFF,
    day_type,
    exact_sum_partials,
    exact_total,
    iso_week_id,
    iso_week_key,
    iso_week_label,
    legacy_week_id,
    legacy_week_label,
    merge_exact_sum_partials,
    month_id,
    month_label,
    rate_category,
    round_half_even_2,
    year_month,
    year_month_day,
)

WEEK_STYLES = ("iso", "legacy")

WEEKLY_MEASURES = (
    ("trip_time", "trip_time_in_seconds"),
    ("trip_distance", "trip_distance"),
    ("trip_amount", "total_amount"),
)

WEEKLY_STATS_COLUMNS = [
    "year_week",
    *[f"{agg}_{name}" for name, _ in WEEKLY_MEASURES for agg in ("min", "max", "mean")],
    "total_services",
]
WEEKLY_REPORT_COLUMNS = [*WEEKLY_STATS_COLUMNS, "percentage_variation"]
MONTHLY_REPORT_COLUMNS = ["rate_category", "year_month", "day_type", "services", "distances", "passengers"]
SHEET_COLUMNS = MONTHLY_REPORT_COLUMNS[1:]
MONTHLY_KEYS = ["rate_category", "year_month", "day_type"]

# Workbook sheet of each rate category, in sheet order.
SHEETS = (("JFK", "jfk"), ("Regular", "regular"), ("Others", "other"))

DAY = "_day"


def _check_style(style: str) -> None:
    if style not in WEEK_STYLES:
        raise ValueError(f"unknown week style {style!r}; expected one of {WEEK_STYLES}")


def week_id(style: str = "iso", ts: str | Column = DROPOFF) -> Column:
    """Integer week id of a report style (sorts like its label); see ``week_label``."""
    _check_style(style)
    return iso_week_id(ts) if style == "iso" else legacy_week_id(ts)


def week_label(week_id_col: str | Column, style: str = "iso") -> Column:
    """The week key text of an integer week id."""
    _check_style(style)
    return iso_week_label(week_id_col) if style == "iso" else legacy_week_label(week_id_col)


# ---- mergeable partial statistics -------------------------------------------------


def measure_partials() -> list[Column]:
    """Per-group partials of the weekly measures, computed from trip rows."""
    out = []
    for name, source in WEEKLY_MEASURES:
        out += [
            F.min(source).alias(f"min_{name}"),
            F.max(source).alias(f"max_{name}"),
            *exact_sum_partials(source, f"sum_{name}"),
            F.count(source).alias(f"n_{name}"),
        ]
    out.append(F.count("total_amount").alias("total_services"))
    return out


def merge_measure_partials() -> list[Column]:
    """The same partials merged over a coarser grouping."""
    out = []
    for name, _ in WEEKLY_MEASURES:
        out += [
            F.min(f"min_{name}").alias(f"min_{name}"),
            F.max(f"max_{name}").alias(f"max_{name}"),
            *merge_exact_sum_partials(f"sum_{name}"),
            F.sum(f"n_{name}").alias(f"n_{name}"),
        ]
    out.append(F.sum("total_services").alias("total_services"))
    return out


def measures_from_partials() -> list[Column]:
    """min, max and mean of each measure from merged partials, in report order."""
    out = []
    for name, _ in WEEKLY_MEASURES:
        out += [
            F.col(f"min_{name}"),
            F.col(f"max_{name}"),
            (exact_total(f"sum_{name}") / F.col(f"n_{name}")).alias(f"mean_{name}"),
        ]
    return out


def monthly_partials() -> list[Column]:
    return [
        F.count("trip_distance").alias("services"),
        *exact_sum_partials("trip_distance", "distances"),
        *exact_sum_partials("passenger_count", "passengers"),
    ]


def merge_monthly_partials() -> list[Column]:
    return [
        F.sum("services").alias("services"),
        *merge_exact_sum_partials("distances"),
        *merge_exact_sum_partials("passengers"),
    ]


def monthly_from_partials() -> list[Column]:
    return [
        F.col("services"),
        exact_total("distances").alias("distances"),
        exact_total("passengers").alias("passengers"),
    ]


def day_partials(clean: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Weekly-measure partials per drop-off day (and optional extra keys)."""
    return clean.groupBy(*by, F.to_date(DROPOFF).alias(DAY)).agg(*measure_partials())


# ---- weekly report --------------------------------------------------------------


def weekly_stats_from_days(days: DataFrame, style: str = "iso", by: tuple[str, ...] = ()) -> DataFrame:
    """Unrounded weekly measures from day partials."""
    weeks = days.groupBy(*by, week_id(style, DAY).alias("_week")).agg(*merge_measure_partials())
    return weeks.select(
        *by, week_label("_week", style).alias("year_week"), *measures_from_partials(), "total_services"
    )


def weekly_stats(clean: DataFrame, style: str = "iso", by: tuple[str, ...] = ()) -> DataFrame:
    """Per week (and optional extra keys): unrounded measures and the trip count."""
    return weekly_stats_from_days(day_partials(clean, by), style, by)


def with_variation(stats: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Adds percent change of ``total_services`` against the previous row in key order.

    The previous row is the previous *reported* week, however many weeks lie between;
    NULL on the first row (of each ``by`` group).
    """
    w = Window.partitionBy(*by).orderBy("year_week") if by else Window.orderBy("year_week")
    prev = F.lag("total_services").over(w)
    change = F.try_divide((F.col("total_services") - prev).cast("double"), prev.cast("double")) * F.lit(100.0)
    return stats.withColumn("percentage_variation", change)


def round_doubles(df: DataFrame) -> DataFrame:
    """Rounds every DOUBLE column to two decimals, ties to even."""
    return df.select(
        *[
            round_half_even_2(f.name).alias(f.name) if f.dataType.typeName() == "double" else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def finish_weekly(stats: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Percent change, rounding and key order of a weekly report."""
    report = round_doubles(with_variation(stats, by))
    return report.select(*by, *WEEKLY_REPORT_COLUMNS).orderBy(*by, "year_week")


def weekly_report(clean: DataFrame, style: str = "iso", by: tuple[str, ...] = ()) -> DataFrame:
    """The published weekly report: stats, percent change, rounding, in key order."""
    return finish_weekly(weekly_stats(clean, style, by), by)


# ---- monthly report -------------------------------------------------------------


def with_calendar_columns(clean: DataFrame) -> DataFrame:
    """Clean trips with every key the reports use, all taken from the drop-off."""
    return clean.withColumns(
        {
            "year_month": year_month(),
            "year_week": iso_week_key(),
            "year_month_day": year_month_day(),
            "day_type": day_type(),
            "rate_category": rate_category("RatecodeID"),
        }
    )



def monthly_stats_from_days(days: DataFrame) -> DataFrame:
    """The monthly report from (rate_category, day) partials."""
    months = days.groupBy(
        "rate_category", month_id(DAY).alias("_month"), day_type(DAY).alias("day_type")
    ).agg(*merge_monthly_partials())
    return months.select(
        "rate_category", month_label("_month").alias("year_month"), "day_type", *monthly_from_partials()
    )


def monthly_stats(clean: DataFrame) -> DataFrame:
    """Trips, miles and passengers per rate category, drop-off month and day type; unrounded."""
    days = clean.groupBy(rate_category("RatecodeID").alias("rate_category"), F.to_date(DROPOFF).alias(DAY)).agg(
        *monthly_partials()
    )
    return monthly_stats_from_days(days)


def monthly_report(clean: DataFrame) -> DataFrame:
    """The monthly report, ordered by category, month and day type."""
    return monthly_stats(clean).orderBy(*MONTHLY_KEYS)


def split_monthly(report: DataFrame) -> dict[str, DataFrame]:
    """One sheet frame per rate category, without the category column, keyed by sheet name."""
    return {
        sheet: report.where(F.col("rate_category") == F.lit(category))
        .select(*SHEET_COLUMNS)
        .orderBy("year_month", "day_type")
        for sheet, category in SHEETS
    }


def with_position(df: DataFrame, *order: str) -> DataFrame:
    """Adds a 1-based ``row_number`` in the given order.

    Used on finished reports only (a few hundred rows), where a single ordered
    partition is harmless.
    """
    return df.withColumn("row_number", F.row_number().over(Window.orderBy(*order)))


# ---- both reports from one pass -------------------------------------------------


def report_cube(clean: DataFrame) -> DataFrame:
    """Mergeable partial statistics per (drop-off day, rate category) for both reports.

    Its size depends on the calendar, not on the trip volume (about a thousand rows
    per year), so a run can compute it once, cut its lineage, and derive both
    reports -- in either week style -- without reading trips again.
    """
    return clean.groupBy(F.to_date(DROPOFF).alias(DAY), rate_category("RatecodeID").alias("rate_category")).agg(
        F.count(F.lit(1)).alias("trips"), *measure_partials(), *monthly_partials()
    )


def weekly_report_from_cube(cube: DataFrame, style: str = "iso") -> DataFrame:
    return finish_weekly(weekly_stats_from_days(cube, style))


def monthly_report_from_cube(cube: DataFrame) -> DataFrame:
    return monthly_stats_from_days(cube).orderBy(*MONTHLY_KEYS)
