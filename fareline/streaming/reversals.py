"""Matching reversals to the trips they cancel while trip files arrive.

A reversal repeats its trip with the total negated. Both fall into one group of a streaming
aggregation, keyed by the trip with its total taken as positive, which remembers when either side
first came in. So either may arrive first, with any time between them, and copies change
nothing. The state holds one row per different trip and is kept on disk.

Each batch writes the matches it completed or brought forward to its own folder. A batch that
is replayed after a failure writes the same folder again, and reading takes the earliest times
per trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareline import storage
from fareline.functions.trips import TRIP_COLUMNS
from fareline.operators import cleaning
from fareline.operators.cleaning import TripWindow
from fareline.sources.tables import TRIP_SCHEMA_DDL, report_column_exprs
from fareline.streaming.state import start_with_state, use_disk_backed_state

SIDES = ("trip_arrived_at", "reversal_arrived_at")
MATCH_SCHEMA = f"{TRIP_SCHEMA_DDL}, {', '.join(f'{side} TIMESTAMP_NTZ' for side in SIDES)}"


def matches(arrivals: DataFrame, window: TripWindow) -> DataFrame:
    """Clean trips that a reversal cancels, with the time at which each side first arrived."""
    total = F.col("total_amount")
    rows = arrivals.select(*report_column_exprs(), F.col("arrived_at").cast("timestamp_ntz").alias("arrived_at"))
    sided = rows.select(
        *TRIP_COLUMNS[:-1],
        F.abs(total).alias("total_amount"),
        F.when(total > 0, F.col("arrived_at")).alias(SIDES[0]),
        F.when(total < 0, F.col("arrived_at")).alias(SIDES[1]),
    )
    # The rules are judged on the positive total, so reversals of clean trips pass as well.
    passing = sided.where(cleaning.all_rules(cleaning.rule_predicates(window)))
    return passing.groupBy(*TRIP_COLUMNS).agg(*[F.min(side).alias(side) for side in SIDES]).where(
        F.col(SIDES[0]).isNotNull() & F.col(SIDES[1]).isNotNull()
    )


def start_reversal_stream(spark: SparkSession, source_dir: str, schema: StructType | str, out_dir: str,
                          checkpoint_dir: str, window: TripWindow, files_per_batch: int | None = None,
                          available_now: bool = True):
    """Starts matching over the feed's Parquet files in ``source_dir``; rerun with the same checkpoint to continue."""
    use_disk_backed_state(spark)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/matches/batch_id={batch_id}")

    found = matches(reader.parquet(source_dir), window)
    writer = found.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start_with_state(spark, writer)


def reversed_trips(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every reversed trip found so far: its six columns, and when it and its reversal first arrived."""
    if not storage.exists(spark, f"{out_dir}/matches"):
        return spark.createDataFrame([], MATCH_SCHEMA)
    stored = spark.read.schema(MATCH_SCHEMA).parquet(f"{out_dir}/matches")
    return stored.groupBy(*TRIP_COLUMNS).agg(*[F.min(side).alias(side) for side in SIDES])
