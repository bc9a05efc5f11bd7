"""When and where vehicles are busy: stretches under way, unusual hours, and regions of zones."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.trips import DROPOFF
from fareline.operators.cleaning import TripWindow


def merged_periods(periods: DataFrame, *by: str) -> DataFrame:
    """Joins periods (``busy_from, busy_to, trips``) of one group that overlap or touch."""
    order = Window.partitionBy(*by).orderBy("busy_from")
    latest = F.max("busy_to").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(latest.isNull() | (F.col("busy_from") > latest), 1).otherwise(0)
    nth = F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        periods.withColumn("starts", starts)
        .withColumn("nth", nth)
        .groupBy(*by, "nth")
        .agg(F.min("busy_from").alias("busy_from"), F.max("busy_to").alias("busy_to"), F.sum("trips").alias("trips"))
        .drop("nth")
    )


def hourly_deviations(clean: DataFrame, window: TripWindow, spreads: float = 5.0) -> DataFrame:
    """Trips per drop-off hour of the window, against the median of the same weekday and hour.

    Trips are counted per hour first, so medians are taken over a calendar of hours. Hours without
    trips count as well.
    """
    counts = clean.groupBy(F.to_date(DROPOFF).alias("day"), F.hour(DROPOFF).alias("of_day")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    days = clean.sparkSession.range(1).select(
        F.explode(F.sequence(window.start_lit().cast("date"), window.end_lit().cast("date"))).alias("day")
    )
    calendar = days.select("day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("of_day")).withColumn(
        "hour", F.col("day").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("of_day"))
    )
    listed = calendar.where((F.col("hour") >= window.start_lit()) & (F.col("hour") < window.end_lit()))
    hours = listed.join(counts, ["day", "of_day"], "left").fillna(0, ["trips"])
    alike = Window.partitionBy(F.weekday("day"), "of_day")
    apart = F.abs(F.col("trips") - F.col("usual_trips"))
    return (
        hours.withColumn("usual_trips", F.median("trips").over(alike))
        .withColumn("spread", F.median(apart).over(alike))
        .select("hour", "trips", "usual_trips", "spread", (apart > spreads * F.col("spread")).alias("unusual"))
    )


def group_zones(flows: np.ndarray) -> np.ndarray:
    """The region (smallest member) of each zone, given the trips from each zone to each other.

    A region scores its share of trips that stay inside, less the square of its share of all trip ends. Zones
    move one at a time to the region where the scores' sum gains most, until none gains.
    """
    between = (flows + flows.T) / max(flows.sum(), 1)
    ends = between.sum(axis=1) / 2
    np.fill_diagonal(between, 0)
    n = len(flows)

    def settle(region: np.ndarray) -> np.ndarray:
        moved = True
        while moved:
            moved = False
            for zone in range(n):
                own = region[zone]
                region[zone] = -1
                rest = region >= 0
                # One more region than zones, so that an empty one is always on offer.
                ties = np.bincount(region[rest], between[zone, rest], n + 1)
                load = np.bincount(region[rest], ends[rest], n + 1)
                gains = ties - 2 * ends[zone] * load
                best = int(gains.argmax())
                region[zone] = best if gains[best] > gains[own] + 1e-12 else own
                moved |= region[zone] != own
        return region

    def score(region: np.ndarray) -> float:
        inside = (region[:, None] == region) * (flows / max(flows.sum(), 1))
        return inside.sum() - (np.bincount(region, ends) ** 2).sum()

    region = settle(np.arange(n))
    if score(region) < 0:
        region = settle(np.zeros(n, np.int64))
    return np.array([np.flatnonzero(region == r)[0] for r in region], np.int64)
