"""Trips that were sent again with slightly changed times or amounts, resolved to one trip each.

Two versions of a trip agree in vendor, pick-up zone, passengers, distance and rate code, and
differ a little in their times and total. Versions are dealt to one-minute buckets of pick-up
time and meet those of their own and the next bucket only, so a busy zone is compared
minute by minute. A correction may itself be corrected, so what links directly or through
others is one trip.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline import storage
from fareline.functions.trips import DROPOFF, PICKUP, TRIP_COLUMNS, trip_seconds
from fareline.operators import cleaning
from fareline.operators.cleaning import TripWindow
from fareline.sources.tables import report_column_exprs

FEED_KEYS = ("VendorID", "PULocationID")
SAME = (*FEED_KEYS, "passenger_count", "trip_distance", "RatecodeID")


@dataclass(frozen=True)
class Tolerance:
    """How far two versions of one trip may lie apart."""

    seconds: int = 60
    cents: int = 100


def trip_versions(arrivals: DataFrame, window: TripWindow) -> DataFrame:
    """The different clean rows of a feed, told apart by vendor and pick-up zone as well."""
    rows = arrivals.select(*[F.col(c).cast("bigint").alias(c) for c in FEED_KEYS], *report_column_exprs())
    return rows.dropDuplicates().where(cleaning.all_rules(cleaning.rule_predicates(window)))


def version_links(versions: DataFrame, tolerance: Tolerance) -> DataFrame:
    """``a, b``: pairs of versions (by ``id``) within the tolerance, each pair once, the earlier pick-up first."""
    since = trip_seconds(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), PICKUP)
    bucket = F.floor(since / tolerance.seconds)
    cents = F.rint(F.col("total_amount") * 100)
    facts = versions.select("id", *SAME, PICKUP, DROPOFF, cents.alias("cents"), bucket.alias("bucket"))
    first = facts.withColumn("bucket", F.explode(F.array("bucket", F.col("bucket") + 1))).alias("x")
    x, y = (lambda c: F.col(f"x.{c}")), (lambda c: F.col(f"y.{c}"))
    same: Column = x("bucket") == y("bucket")
    for column in SAME:
        same = same & x(column).eqNullSafe(y(column))
    apart = trip_seconds(x(PICKUP), y(PICKUP))
    close = (
        ((apart > 0) | ((apart == 0) & (x("id") < y("id"))))
        & (apart <= tolerance.seconds)
        & (F.abs(trip_seconds(x(DROPOFF), y(DROPOFF))) <= tolerance.seconds)
        & (F.abs(x("cents") - y("cents")) <= tolerance.cents)
    )
    return first.join(facts.alias("y"), same & close).select(x("id").alias("a"), y("id").alias("b"))


def linked_groups(links: DataFrame) -> DataFrame:
    """``id, trip``: the smallest id that each linked one reaches over links.

    Every round takes the smallest label among neighbours and then that label's own label,
    so labels travel ever farther; it ends when a round changes nothing.
    """
    both = links.unionAll(links.select("b", "a")).checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least("a", F.min("b")).alias("trip")).checkpoint()
    while True:
        near = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("trip").alias("near"))
        lower = labels.join(near, labels["id"] == near["a"]).select("id", "trip", F.least("trip", "near").alias("lower"))
        above = labels.select(F.col("id").alias("lower"), F.col("trip").alias("above"))
        moved = lower.join(above, "lower", "left").select("id", "trip", F.least("lower", "above").alias("next")).checkpoint()
        labels = moved.select("id", F.col("next").alias("trip"))
        if moved.where("next < trip").isEmpty():
            return labels


def corrected_resends(arrivals: DataFrame, window: TripWindow, tolerance: Tolerance = Tolerance()) -> DataFrame:
    """One row per trip that came in two or more versions, with how far its times and amounts spread."""
    storage.ensure_checkpoint_dir(arrivals.sparkSession)
    versions = trip_versions(arrivals, window).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    trips = versions.join(linked_groups(version_links(versions, tolerance)), "id")
    return (
        trips.groupBy("trip", *SAME)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min(PICKUP).alias("first_pickup"),
            F.max(DROPOFF).alias("last_dropoff"),
            F.min("total_amount").alias("lowest_amount"),
            F.max("total_amount").alias("highest_amount"),
        )
        .drop("trip", "RatecodeID")
    )
