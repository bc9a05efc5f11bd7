"""Weekly reports for many requested windows in one pass over the trips.

Cleaning does not depend on the window (repeats and plausibility are properties
of a trip), so trips are cleaned once. Each request then only differs by which
trips its window admits: pick-up at or after its start, drop-off at or before its
end. Instead of joining every trip with every request (a blow-up by the number
of overlapping windows), each trip is labelled with two small integers:

* ``p`` = how many distinct request starts lie at or before its pick-up, and
* ``d`` = how many distinct request ends lie strictly before its drop-off.

A request whose start is the j-th distinct start and whose end is the k-th
distinct end admits exactly the trips with ``p >= j`` and ``d < k``. Trips are
aggregated by (drop-off day, p, d) into mergeable partial statistics (min, max,
exact sum, count) -- a table of a few thousand rows whatever the trip volume --
and only that table is joined with the requests and merged by week.

The bounds are kept per calendar day: how many lie on earlier days, and the sorted ones
of that day. A trip therefore meets only the bounds of its own days, and a request is
spread over its days before it is joined with the aggregate, so every join is on the day.
The plan is the same for ten requests and for many thousands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.trips import DROPOFF, PICKUP, iso_week_id, iso_week_label, legacy_week_id, legacy_week_label
from fareline.operators.reports import (
    DAY,
    WEEKLY_MEASURES,
    WEEKLY_REPORT_COLUMNS,
    measure_partials,
    measures_from_partials,
    merge_measure_partials,
    round_doubles,
    with_variation,
)


def _bounds_by_day(requests: DataFrame, column: str, days: DataFrame, prefix: str) -> DataFrame:
    """Per calendar day: ``<prefix>_before``, the distinct bounds of earlier days, and ``<prefix>_here``, its own sorted."""
    own = requests.groupBy(F.to_date(column).alias("day")).agg(F.array_sort(F.collect_set(column)).alias("here"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return days.join(own, "day", "left").select(
        F.col("day").alias(f"{prefix}_day"),
        F.coalesce(F.sum(F.coalesce(F.size("here"), F.lit(0))).over(earlier), F.lit(0)).alias(f"{prefix}_before"),
        F.coalesce("here", F.array().cast("array<timestamp_ntz>")).alias(f"{prefix}_here"),
    )


def _week_of_style(day: Column) -> Column:
    return F.when(F.col("style") == "legacy", legacy_week_id(day)).otherwise(iso_week_id(day))


def _finish(partials: DataFrame) -> DataFrame:
    """Means from exact sums, week labels, then percent change per request and rounding."""
    label = F.when(F.col("style") == "legacy", legacy_week_label("_week")).otherwise(iso_week_label("_week"))
    stats = partials.select("request_id", label.alias("year_week"), *measures_from_partials(), "total_services")
    report = round_doubles(with_variation(stats, by=("request_id",)))
    return report.select("request_id", *WEEKLY_REPORT_COLUMNS)


def weekly_reports_for_requests(clean_any_window: DataFrame, requests: DataFrame) -> DataFrame:
    """One weekly report per valid request: request_id plus the twelve report columns.

    ``clean_any_window`` holds trips cleaned by every rule but the window;
    ``requests`` holds valid parsed requests (request_id, start_ts, end_ts, style).
    """
    span = requests.agg(F.to_date(F.min("start_ts")).alias("first"), F.to_date(F.max("end_ts")).alias("last"))
    days = span.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("day"))
    starts = _bounds_by_day(requests, "start_ts", days, "start")
    ends = _bounds_by_day(requests, "end_ts", days, "end")

    def rank(prefix: str, counts) -> Column:
        return (F.col(f"{prefix}_before") + F.size(F.filter(f"{prefix}_here", counts))).cast("long")

    labelled = (
        clean_any_window.withColumn("start_day", F.to_date(PICKUP))
        .withColumn("end_day", F.to_date(DROPOFF))
        .join(starts, "start_day")
        .join(ends, "end_day")
        .select(
            F.col("end_day").alias(DAY),
            rank("start", lambda b: b <= F.col(PICKUP)).alias("p"),
            rank("end", lambda b: b < F.col(DROPOFF)).alias("d"),
            *[F.col(source) for _, source in WEEKLY_MEASURES],
        )
    )
    buckets = labelled.groupBy(DAY, "p", "d").agg(*measure_partials())
    ranked = (
        requests.withColumn("start_day", F.to_date("start_ts"))
        .withColumn("end_day", F.to_date("end_ts"))
        .join(starts, "start_day")
        .join(ends, "end_day")
        .select(
            "request_id",
            "style",
            rank("start", lambda b: b <= F.col("start_ts")).alias("j_start"),
            rank("end", lambda b: b <= F.col("end_ts")).alias("j_end"),
            F.explode(F.sequence("start_day", "end_day")).alias(DAY),
        )
    )
    joined = buckets.join(ranked, DAY).where("p >= j_start AND d < j_end")
    weeks = joined.groupBy("request_id", "style", _week_of_style(F.col(DAY)).alias("_week")).agg(
        *merge_measure_partials()
    )
    return _finish(weeks)
