"""Bursts of pick-ups per zone while trip files arrive.

The stream keeps the distinct clean trips and counts them per zone and pick-up hour. Each batch
writes the hours whose counts grew to its own folder; a replayed batch writes the same folder
again. Trips are only ever added, so the largest count of an hour is its newest.

A burst is a stretch of hours that each have at least ``MIN_TRIPS`` pick-ups and ``MIN_RATIO`` times
the zone's hourly mean over the seven days before. Rows can come months late, so no burst is ever
closed: reading gives the bursts as the rows so far show them, and a late row can start, lengthen,
or, by raising what is usual, end one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareline import storage
from fareline.functions.trips import PICKUP, TRIP_COLUMNS
from fareline.operators.cleaning import TripWindow, all_rules, rule_predicates
from fareline.sources.tables import report_column_exprs
from fareline.streaming.state import start_with_state, use_disk_backed_state

ZONE = "PULocationID"
COUNT_SCHEMA = f"{ZONE} BIGINT, hour BIGINT, trips BIGINT"
USUAL_HOURS = 7 * 24
MIN_TRIPS = 3
MIN_RATIO = 3.0


def hourly_pickups(arrivals: DataFrame, window: TripWindow) -> DataFrame:
    """Distinct clean trips per zone and pick-up hour; hours are numbered from 1970."""
    trips = arrivals.select(*report_column_exprs(), F.col(ZONE).cast("long").alias(ZONE))
    distinct = trips.where(all_rules(rule_predicates(window))).dropDuplicates([*TRIP_COLUMNS, ZONE])
    hour = F.unix_date(F.to_date(PICKUP)).cast("long") * 24 + F.hour(PICKUP)
    return distinct.groupBy(ZONE, hour.alias("hour")).agg(F.count(F.lit(1)).alias("trips"))


def start_surge_stream(spark: SparkSession, source_dir: str, schema: StructType | str, out_dir: str,
                       checkpoint_dir: str, window: TripWindow, files_per_batch: int | None = None,
                       available_now: bool = True):
    """Starts counting over the Parquet files in ``source_dir``; rerun with the same checkpoint to continue."""
    use_disk_backed_state(spark)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/pickups/batch_id={batch_id}")

    counts = hourly_pickups(reader.parquet(source_dir), window)
    writer = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start_with_state(spark, writer)


def surges(counts: DataFrame, min_trips: int = MIN_TRIPS, min_ratio: float = MIN_RATIO) -> DataFrame:
    """The bursts in a table of pick-ups per zone and hour.

    ``usual_trips`` is the hourly mean before the burst's first hour. A zone's first seven days have
    nothing to compare with and hold no bursts.
    """
    of_zone = Window.partitionBy(ZONE)
    by_hour = of_zone.orderBy("hour")
    before = F.coalesce(F.sum("trips").over(by_hour.rangeBetween(-USUAL_HOURS, -1)), F.lit(0))
    known = counts.select("*", (before / USUAL_HOURS).alias("usual"), F.min("hour").over(of_zone).alias("first_hour"))
    busy = known.where(
        (F.col("hour") >= F.col("first_hour") + USUAL_HOURS)
        & (F.col("trips") >= min_trips)
        & (F.col("trips") >= min_ratio * F.col("usual"))
    )
    # Hours in a row keep the same distance to their rank.
    stretches = busy.withColumn("stretch", F.col("hour") - F.row_number().over(by_hour))
    found = stretches.groupBy(ZONE, "stretch").agg(
        F.min("hour").alias("start"),
        (F.max("hour") + 1).alias("end"),
        F.sum("trips").alias("trips"),
        F.max("trips").alias("peak_trips"),
        F.min_by("usual", "hour").alias("usual_trips"),
    )
    time_of = lambda hour: F.expr(f"timestampadd(HOUR, {hour}, TIMESTAMP_NTZ'1970-01-01 00:00:00')")
    return found.select(
        ZONE, time_of("start").alias("started_at"), time_of("end").alias("ended_at"), "trips", "peak_trips", "usual_trips"
    )


def current_surges(spark: SparkSession, out_dir: str, min_trips: int = MIN_TRIPS, min_ratio: float = MIN_RATIO) -> DataFrame:
    """The bursts that the rows which have arrived so far show."""
    if storage.exists(spark, f"{out_dir}/pickups"):
        stored = spark.read.schema(COUNT_SCHEMA).parquet(f"{out_dir}/pickups")
    else:
        stored = spark.createDataFrame([], COUNT_SCHEMA)
    return surges(stored.groupBy(ZONE, "hour").agg(F.max("trips").alias("trips")), min_trips, min_ratio)
