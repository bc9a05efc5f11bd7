"""Approximate aggregates for weeks and months of millions of trips.

Both use mergeable sketches that Spark combines map-side: a Greenwald-Khanna
quantile summary (``percentile_approx``) and HyperLogLog++
(``approx_count_distinct``). Neither needs a shuffle of trip rows or a full
deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.trips import TRIP_COLUMNS, iso_week_id, iso_week_label, month_id, month_label

# Rank error of the quantile summary is about 1 / QUANTILE_ACCURACY of a week's trips.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def weekly_duration_quantiles(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per ISO week: exact trip count and approximate median and 95th percentile of duration.

    Each returned quantile is one of the week's actual durations.
    """
    q = F.percentile_approx("trip_time_in_seconds", [0.5, 0.95], accuracy)
    return (
        clean.groupBy(iso_week_id().alias("_week"))
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
        .select(iso_week_label("_week").alias("year_week"), "trips", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


def distinct_trips_per_month(trips: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per drop-off month: exact raw row count and an estimate of distinct six-column rows.

    Rows without a drop-off form one group with NULL month. The six columns are
    sketched as one struct, so NULL fields take part (NULL equals NULL); the
    estimate is capped by the exact row count, which it can never exceed.
    """
    return (
        trips.groupBy(month_id().alias("_month"))
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.approx_count_distinct(F.struct(*TRIP_COLUMNS), rsd).alias("_estimate"),
        )
        .select(
            F.when(F.col("_month").isNotNull(), month_label("_month")).alias("year_month"),
            "raw_rows",
            F.least("_estimate", "raw_rows").cast("double").alias("distinct_estimate"),
        )
    )
