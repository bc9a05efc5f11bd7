"""Cleaning trips continuously as trip files arrive.

A streaming aggregation keyed by the six report columns counts the copies of every trip seen so
far. Its state is one number per distinct trip, kept on disk by the state store and
partitioned by key; all copies of a trip in one task collapse before they are shuffled. The
cleaning rules are functions of those six columns, so each trip's outcome is known without
looking at any other row: the first copy of a clean trip is kept, and every other copy is rejected.

Each micro-batch writes the trips whose count has changed to its own ``batch_id=<n>`` folder with
overwrite, so a batch replayed after a failure rewrites its folder instead of adding
rows, and the checkpoint lets a restarted query resume after the last batch. Readers take
the highest count per trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareline import storage
from fareline.functions.trips import TRIP_COLUMNS
from fareline.operators import cleaning
from fareline.operators.cleaning import TripWindow, first_failed_rule, rule_predicates
from fareline.sources.tables import TRIP_SCHEMA_DDL, project_trips
from fareline.streaming.state import start_with_state, use_disk_backed_state

COUNTED_SCHEMA = f"{TRIP_SCHEMA_DDL}, copies BIGINT, rule STRING"


def _write_batch(out_dir: str, window: TripWindow):
    def write(batch: DataFrame, batch_id: int) -> None:
        judged = batch.withColumn("rule", first_failed_rule(rule_predicates(window)))
        judged.write.mode("overwrite").parquet(f"{out_dir}/batches/batch_id={batch_id}")

    return write


def start_clean_stream(spark: SparkSession, source_dir: str, schema: StructType | str, out_dir: str,
                       checkpoint_dir: str, window: TripWindow, files_per_batch: int | None = None,
                       available_now: bool = True):
    """Starts the cleaning stream over Parquet trip files arriving in ``source_dir``.

    With ``available_now`` the query processes every file present and stops; run
    it again (same checkpoint) after more files arrive to continue where it left off.
    """
    use_disk_backed_state(spark)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    counted = project_trips(reader.parquet(source_dir)).groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    writer = counted.writeStream.outputMode("update").foreachBatch(_write_batch(out_dir, window)).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start_with_state(spark, writer)


def _counted_trips(spark: SparkSession, out_dir: str) -> DataFrame:
    # The schema is given, so that nothing written yet is an empty result.
    if not storage.exists(spark, f"{out_dir}/batches"):
        return spark.createDataFrame([], COUNTED_SCHEMA)
    return spark.read.schema(COUNTED_SCHEMA).parquet(f"{out_dir}/batches")


def clean_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean trips seen so far, in the clean-trip shape."""
    kept = _counted_trips(spark, out_dir).where("rule IS NULL")
    return cleaning.with_clean_columns(cleaning.dedup_trips(kept))


def quarantine_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every rejected row copy seen so far, with its rule."""
    latest = _counted_trips(spark, out_dir).groupBy(*TRIP_COLUMNS, "rule").agg(F.max("copies").alias("copies"))
    return cleaning.expand_copies(latest).where("output = 'rejected'").select(*TRIP_COLUMNS, "rule")
