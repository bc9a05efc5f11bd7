"""Reports kept current while trip files arrive.

The stream projects and cleans arriving rows, drops trips already seen (Spark's
streaming deduplication keeps the distinct clean trips in the state store), and
maintains mergeable partials per drop-off day (and rate category) with a streaming
aggregation in update mode. Each micro-batch therefore carries only the days whose
partials changed, with their new totals; those rows are upserted by key into a
small table, and the report rows that change with them are upserted into the report
table, keyed by week or by category, month and day type.

The report table is versioned by batch: batch ``n`` merges its updates into the
latest version written by an earlier batch and writes ``v=<n>``. A batch replayed
after a failure rewrites its own version, and readers take the newest complete
version, so a restarted job neither loses nor double-counts trips.

The weekly job also logs revisions: every published figure of a week that was
already reported and changes in a later batch, with its old and new value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline import storage
from fareline.functions.trips import DROPOFF, TRIP_COLUMNS, rate_category
from fareline.operators import reports
from fareline.operators.cleaning import TripWindow, all_rules, rule_predicates, with_clean_columns
from fareline.operators.reports import MONTHLY_REPORT_COLUMNS, WEEKLY_REPORT_COLUMNS
from fareline.sources.report_files import WEEKLY_REPORT_SCHEMA
from fareline.sources.tables import report_column_exprs
from fareline.streaming.state import start_with_state, use_disk_backed_state

WEEKLY_KEYS = [reports.DAY]
MONTHLY_KEYS = ["rate_category", reports.DAY]


def clean_trip_stream(raw: DataFrame, window: TripWindow) -> DataFrame:
    """Distinct clean trips of a raw trip stream; a trip seen in an earlier batch is dropped."""
    projected = raw.select(*report_column_exprs())
    clean = projected.where(all_rules(rule_predicates(window))).dropDuplicates(list(TRIP_COLUMNS))
    return with_clean_columns(clean)


def weekly_partials(clean: DataFrame) -> DataFrame:
    """Weekly-measure partials per drop-off day; weeks of either style are derived on read."""
    return reports.day_partials(clean)


def monthly_partials(clean: DataFrame) -> DataFrame:
    """Monthly partials per (rate category, drop-off day)."""
    return clean.groupBy(
        rate_category("RatecodeID").alias("rate_category"), F.to_date(DROPOFF).alias(reports.DAY)
    ).agg(*reports.monthly_partials())


def weekly_report_from_partials(days: DataFrame, style: str = "iso") -> DataFrame:
    return reports.finish_weekly(reports.weekly_stats_from_days(days, style))


def monthly_report_from_partials(days: DataFrame) -> DataFrame:
    return reports.monthly_stats_from_days(days).select(*MONTHLY_REPORT_COLUMNS)


def _versions(spark: SparkSession, root: str) -> list[int]:
    done = []
    for name in storage.list_names(spark, root):
        if name.startswith("v=") and storage.exists(spark, f"{root}/{name}/_SUCCESS"):
            done.append(int(name[2:]))
    return sorted(done)


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The newest complete version of a versioned table (optionally older than ``before``)."""
    versions = [v for v in _versions(spark, root) if before is None or v < before]
    return spark.read.parquet(f"{root}/v={versions[-1]}") if versions else None


# Versions each table root received from this process; only these may be removed by it.
_WRITTEN_HERE: dict[str, set[int]] = {}


def upsert(spark: SparkSession, root: str, updates: DataFrame, keys: list[str], batch_id: int) -> tuple:
    """Merges updated rows by key into the newest earlier version and writes version ``batch_id``.

    Returns (previous version or None, new version), both small report tables in one
    partition, so that reports are made from them without shuffles. Once
    the new version is written, versions this process wrote before the previous one
    are removed; the previous version stays, as a replay of this batch merges into it.
    """
    earlier = [v for v in _versions(spark, root) if v < batch_id]
    previous_id = earlier[-1] if earlier else None
    read = lambda v: spark.read.schema(updates.schema).parquet(f"{root}/v={v}").coalesce(1)
    previous = read(previous_id) if previous_id is not None else None
    merged = updates if previous is None else previous.join(updates.select(*keys), keys, "left_anti").unionByName(updates)
    merged.coalesce(1).write.mode("overwrite").parquet(f"{root}/v={batch_id}")
    written = _WRITTEN_HERE.setdefault(root, set())
    written.add(batch_id)
    for v in sorted(written):
        if previous_id is not None and v < previous_id:
            storage.remove_own(spark, f"{root}/v={v}")
            written.discard(v)
    return previous, read(batch_id)


MONTHLY_REPORT_SCHEMA = (
    "rate_category STRING, year_month STRING, day_type INT, services BIGINT, distances DOUBLE, passengers DOUBLE"
)
REVISION_SCHEMA = "batch_id BIGINT, year_week STRING, figure STRING, old_value DOUBLE, new_value DOUBLE"


def revisions(before: DataFrame, after: DataFrame, batch_id: int) -> DataFrame:
    """Published weekly figures of already reported weeks whose value changed between two reports."""
    figures = [c for c in WEEKLY_REPORT_COLUMNS if c != "year_week"]
    stack = ", ".join(f"'{c}', cast(o_{c} as double), cast(n_{c} as double)" for c in figures)
    joined = before.select("year_week", *[F.col(c).alias(f"o_{c}") for c in figures]).join(
        after.select("year_week", *[F.col(c).alias(f"n_{c}") for c in figures]), "year_week"
    )
    long = joined.selectExpr("year_week", f"stack({len(figures)}, {stack}) as (figure, old_value, new_value)")
    return long.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(
        F.lit(batch_id).cast("bigint").alias("batch_id"), "year_week", "figure", "old_value", "new_value"
    )


def upsert_report(spark: SparkSession, root: str, report: DataFrame, keys: list[str], batch_id: int) -> tuple:
    """Upserts the rows of a finished report that are new or changed into its stored table, see ``upsert``."""
    stored = latest_version(spark, root, before=batch_id)
    changed = report if stored is None else report.subtract(stored.select(*report.columns).coalesce(1))
    return upsert(spark, root, changed, keys, batch_id)


def upsert_changes(spark: SparkSession, out_dir: str, updates: DataFrame, keys: list[str], batch_id: int) -> tuple:
    """Merges a micro-batch's changed partials into the stored ones, see ``upsert``.

    The changes are written once, by all tasks of the batch. Everything after that reads these few
    rows; a second use of ``updates`` would read the files and go through the state again.
    """
    changes = f"{out_dir}/changes/batch_id={batch_id}"
    updates.write.mode("overwrite").parquet(changes)
    stored = spark.read.schema(updates.schema).parquet(changes)
    versions = upsert(spark, f"{out_dir}/stats", stored, keys, batch_id)
    storage.remove_own(spark, changes)
    return versions


def _weekly_batch(spark: SparkSession, out_dir: str, style: str):
    def handle(updates: DataFrame, batch_id: int) -> None:
        _, days = upsert_changes(spark, out_dir, updates, WEEKLY_KEYS, batch_id)
        report = weekly_report_from_partials(days, style)
        before, after = upsert_report(spark, f"{out_dir}/report", report, ["year_week"], batch_id)
        if before is not None:
            log = revisions(before, after, batch_id)
            log.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/revisions/batch_id={batch_id}")

    return handle


def _monthly_batch(spark: SparkSession, out_dir: str):
    def handle(updates: DataFrame, batch_id: int) -> None:
        _, current = upsert_changes(spark, out_dir, updates, MONTHLY_KEYS, batch_id)
        report = monthly_report_from_partials(current)
        upsert_report(spark, f"{out_dir}/report", report, list(reports.MONTHLY_KEYS), batch_id)

    return handle


def _start(spark: SparkSession, source_dir: str, schema, partials, handler, checkpoint_dir: str,
           files_per_batch: int | None, available_now: bool):
    use_disk_backed_state(spark)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (
        partials(reader.parquet(source_dir))
        .writeStream.outputMode("update")
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start_with_state(spark, writer)


def start_weekly_report_stream(spark: SparkSession, source_dir: str, schema, out_dir: str, checkpoint_dir: str,
                               window: TripWindow, style: str = "iso", files_per_batch: int | None = None,
                               available_now: bool = True):
    """Starts the stream that keeps the weekly report (and its revision log) current."""
    return _start(
        spark, source_dir, schema, lambda raw: weekly_partials(clean_trip_stream(raw, window)),
        _weekly_batch(spark, out_dir, style), checkpoint_dir, files_per_batch, available_now,
    )


def start_monthly_report_stream(spark: SparkSession, source_dir: str, schema, out_dir: str, checkpoint_dir: str,
                                window: TripWindow, files_per_batch: int | None = None, available_now: bool = True):
    """Starts the stream that keeps the monthly report current."""
    return _start(
        spark, source_dir, schema, lambda raw: monthly_partials(clean_trip_stream(raw, window)),
        _monthly_batch(spark, out_dir), checkpoint_dir, files_per_batch, available_now,
    )


def current_weekly_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """The weekly report as of the newest complete batch; no rows before the first."""
    stored = latest_version(spark, f"{out_dir}/report")
    if stored is None:
        return spark.createDataFrame([], WEEKLY_REPORT_SCHEMA)
    return stored.select(*WEEKLY_REPORT_COLUMNS).orderBy("year_week")


def current_monthly_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """The monthly report as of the newest complete batch; no rows before the first."""
    stored = latest_version(spark, f"{out_dir}/report")
    if stored is None:
        return spark.createDataFrame([], MONTHLY_REPORT_SCHEMA)
    return stored.select(*MONTHLY_REPORT_COLUMNS).orderBy(*reports.MONTHLY_KEYS)


def revision_log(spark: SparkSession, out_dir: str) -> DataFrame:
    path = f"{out_dir}/revisions"
    if not storage.list_names(spark, path):
        return spark.createDataFrame([], REVISION_SCHEMA)
    return spark.read.schema(REVISION_SCHEMA).parquet(path)


