"""Jobs that show where and when vehicles are needed, and charges worth checking."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline import storage
from fareline.functions.trips import DROPOFF, PICKUP, iso_week_key, month_id, month_label, rate_category
from fareline.operators import demand, fares, reports
from fareline.operators.cleaning import TripWindow
from fareline.plans.trip_jobs import FULL_END, FULL_START, load_clean, load_clean_zones

ZONE, TO_ZONE = "PULocationID", "DOLocationID"
MONTH = "_month"


def zone_busy_periods(spark: SparkSession, tables_dir: str, start: str = FULL_START, end: str = FULL_END) -> DataFrame:
    """Per pick-up zone, the stretches with trips under way without a break; the gaps are its idle times.

    Trips are merged per zone and day first, so a busy zone is spread over many tasks, and what is left
    of each day is merged per zone.
    """
    trips = load_clean_zones(spark, tables_dir, start, end)
    single = trips.select(
        ZONE, F.to_date(PICKUP).alias("day"), F.col(PICKUP).alias("busy_from"), F.col(DROPOFF).alias("busy_to"),
        F.lit(1).cast("bigint").alias("trips"),
    )
    return demand.merged_periods(demand.merged_periods(single, ZONE, "day").drop("day"), ZONE)


def report_subtotals(spark: SparkSession, tables_dir: str, start: str = FULL_START, end: str = FULL_END) -> DataFrame:
    """Trips, miles and passengers by zone, category and month with all subtotals, ready for a pivot table.

    A column that a row sums over is NULL. Trips are reduced to one row per finest group before
    the eight groupings repeat them.
    """
    trips = load_clean_zones(spark, tables_dir, start, end)
    finest = trips.groupBy(ZONE, rate_category().alias("rate_category"), month_id().alias(MONTH)).agg(
        *reports.monthly_partials()
    )
    keys = (ZONE, "rate_category", "year_month")
    subtotals = finest.withColumn("year_month", month_label(MONTH)).cube(*keys).agg(*reports.merge_monthly_partials())
    return subtotals.select(*keys, *reports.monthly_from_partials())


def unusual_hours(spark: SparkSession, tables_dir: str, start: str = FULL_START, end: str = FULL_END) -> DataFrame:
    """Every hour's trips against what is usual for its weekday and hour: storms, events, missing data."""
    return demand.hourly_deviations(load_clean(spark, tables_dir, start, end), TripWindow.of(start, end))


def fare_outliers(spark: SparkSession, tables_dir: str, start: str = FULL_START, end: str = FULL_END) -> DataFrame:
    """Clean trips whose charge does not fit their distance and duration, for billing checks."""
    storage.ensure_checkpoint_dir(spark)
    clean = load_clean(spark, tables_dir, start, end).withColumn("rate_category", rate_category())
    return fares.fare_outliers(clean.checkpoint())


def monthly_flows(spark: SparkSession, tables_dir: str, start: str, end: str) -> DataFrame:
    """Clean trips from each zone to each other zone per drop-off month."""
    trips = load_clean_zones(spark, tables_dir, start, end, (ZONE, TO_ZONE))
    flows = trips.groupBy(ZONE, TO_ZONE, month_id().alias(MONTH)).agg(F.count(F.lit(1)).alias("trips"))
    return flows.select(ZONE, TO_ZONE, month_label(MONTH).alias("year_month"), "trips")


def zone_pair_flows(spark: SparkSession, tables_dir: str, start: str = FULL_START, end: str = FULL_END) -> DataFrame:
    """Clean trips between zones per month with the trips back, to see where vehicles pile up.

    Each flow is listed under its own direction and, as trips back, under the other one; so one
    aggregation pairs them without a join.
    """
    flows = monthly_flows(spark, tables_dir, start, end)
    none = F.lit(0).cast("bigint")
    way = lambda *values: F.struct(*[F.col(v).alias(n) if isinstance(v, str) else v.alias(n) for v, n in zip(values, names)])
    names = (ZONE, TO_ZONE, "trips", "back")
    ways = F.array(way(ZONE, TO_ZONE, "trips", none), way(TO_ZONE, ZONE, none, "trips"))
    both = flows.select("year_month", F.explode(ways).alias("way")).select("year_month", "way.*")
    paired = both.groupBy(ZONE, TO_ZONE, "year_month").agg(F.sum("trips").alias("trips"), F.sum("back").alias("return_trips"))
    return paired.where("trips > 0")


def zone_regions(spark: SparkSession, tables_dir: str, start: str = FULL_START, end: str = FULL_END) -> DataFrame:
    """Zones grouped into regions that keep most of their trips, to plan vehicles by region.

    Spark reduces the trips to one count per pair of zones. A city has a few hundred zones, so that
    table is small at any number of trips, and the grouping works on it alone.
    """
    flows = monthly_flows(spark, tables_dir, start, end).groupBy(ZONE, TO_ZONE).agg(F.sum("trips")).collect()
    zones = sorted({zone for row in flows for zone in row[:2]})
    index = {zone: i for i, zone in enumerate(zones)}
    counts = np.zeros((len(zones), len(zones)))
    for from_zone, to_zone, n in flows:
        counts[index[from_zone], index[to_zone]] += n
    region = demand.group_zones(counts)
    either = counts + counts.T - np.diag(counts.diagonal())
    inside = (either * (region[:, None] == region)).sum(axis=1)
    rows = zip(zones, [zones[r] for r in region], either.sum(axis=1).astype(int).tolist(), inside.astype(int).tolist())
    return spark.createDataFrame(list(rows), "zone bigint, region bigint, trips bigint, trips_inside bigint")


def zone_demand_forecast(spark: SparkSession, tables_dir: str, start: str = FULL_START, end: str = FULL_END,
                         first_day: str = "2024-12-02", weeks: int = 4, recent_weeks: int = 8) -> DataFrame:
    """Each zone's weekly trips, forecast for ``weeks`` weeks from the Monday ``first_day`` on, with what came.

    All zones' trips are forecast together, as the level of the last ``recent_weeks`` weeks times what the
    same week a year ago was to the weeks before it. Each zone gets its share of the last
    year's trips. So the season follows a year of all trips, not a few of one zone; without
    a year of data the level stays. Only trips that ended before ``first_day`` are learned from.
    """
    monday = F.lit(first_day).cast("date")
    days = load_clean_zones(spark, tables_dir, start, end).groupBy(ZONE, F.to_date(DROPOFF).alias("day")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    week = F.floor(F.date_diff("day", monday) / 7)
    between = lambda first, last: F.coalesce(F.sum(F.when(week.between(first, last), F.col("trips"))), F.lit(0))
    zones = days.groupBy(ZONE).agg(
        F.min("day").alias("first"),
        between(-52, -1).alias("year"),
        between(-recent_weeks, -1).alias("recent"),
        between(-52 - recent_weeks, -53).alias("recent_then"),
        *[between(i - 52, i - 52).alias(f"then_{i}") for i in range(weeks)],
        *[between(i, i).alias(f"week_{i}") for i in range(weeks)],
    )
    # One row per zone.
    everywhere = lambda name: F.sum(name).over(Window.partitionBy())
    share = F.coalesce(F.try_divide(F.col("year"), everywhere("year")), F.lit(0.0))
    level = share * everywhere("recent") / recent_weeks
    season = lambda i: F.coalesce(
        F.when(everywhere(f"then_{i}") > 0, F.try_divide(everywhere(f"then_{i}") * recent_weeks, everywhere("recent_then"))),
        F.lit(1.0),
    )
    rows = F.array(*[
        F.struct(
            iso_week_key(F.date_add(monday, 7 * i)).alias("year_week"),
            (level * season(i)).alias("forecast_services"),
            F.col(f"week_{i}").alias("total_services"),
        )
        for i in range(weeks)
    ])
    return zones.select(ZONE, "first", rows.alias("rows")).where(F.col("first") < monday).select(ZONE, F.inline("rows"))
