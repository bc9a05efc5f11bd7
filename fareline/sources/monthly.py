"""Monthly trip files: writing raw trips by pick-up month, loading the months of a window,
and staging monthly files from a remote file server onto shared storage.

The monthly layout is one Parquet folder per pick-up month, ``year_month=YYYY-MM``,
so a window's months are found by path instead of by scanning every file.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import urllib.parse
import urllib.request
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline import storage
from fareline.functions.trips import PICKUP
from fareline.operators.cleaning import parse_instant
from fareline.settings import session_settings
from fareline.sinks.tables import write_partitioned
from fareline.sources.tables import read_reconciled

MONTH_COLUMN = "year_month"
NULL_MONTH_FOLDER = "__HIVE_DEFAULT_PARTITION__"
# A task that writes to at most so many files at once need not sort its rows.
OPEN_FILES_CONF, MOST_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters", 100


def month_folder(root: str, month: str | None) -> str:
    return f"{root.rstrip('/')}/{MONTH_COLUMN}={month if month is not None else NULL_MONTH_FOLDER}"


def write_monthly_files(trips: DataFrame, root: str, single_files: bool = False) -> None:
    """Writes every raw row unchanged under its pick-up month; NULL pick-ups under the NULL month.

    A rerun replaces the months it writes and leaves other months in place. Rows are first
    regrouped by month into partitions of the advisory size, so a task has few months and
    writes them side by side, without sorting its rows. With ``single_files`` each month is
    one file, whatever its size.
    """
    keyed = trips.withColumn(MONTH_COLUMN, F.date_format(F.col(PICKUP), "yyyy-MM"))
    dealt = keyed.repartition(MONTH_COLUMN) if single_files else keyed.hint("rebalance", MONTH_COLUMN)
    with unsorted_writes(trips.sparkSession):
        write_partitioned(dealt, root, MONTH_COLUMN, replace_partitions_only=True)


def unsorted_writes(spark: SparkSession):
    """While this holds, tasks write rows of up to ``MOST_OPEN_FILES`` folders without sorting them first."""
    return session_settings(spark, {OPEN_FILES_CONF: str(MOST_OPEN_FILES)})


def rows_per_month(spark: SparkSession, root: str, months: list[str | None] | None = None) -> DataFrame:
    """(year_month, rows) of a monthly folder tree, read back from what is stored.

    With ``months`` only these are counted; others may have been written by earlier runs.
    """
    rows = _read_tree(spark, root).groupBy(MONTH_COLUMN).agg(F.count(F.lit(1)).alias("rows"))
    if months is None:
        return rows
    own = F.col(MONTH_COLUMN).isin([m for m in months if m is not None])
    return rows.where(F.coalesce(own, F.lit(None in months)))


def months_of(trips: DataFrame) -> list[str | None]:
    """The pick-up months that a trip table has rows of, a NULL month included."""
    return [r[0] for r in trips.select(F.date_format(F.col(PICKUP), "yyyy-MM")).distinct().collect()]


def _read_tree(spark: SparkSession, root: str) -> DataFrame:
    # Partition values are kept as text ('2023-03'), never inferred as dates.
    return (
        spark.read.option("recursiveFileLookup", "false")
        .option("basePath", root)
        .parquet(root)
        .withColumn(MONTH_COLUMN, F.col(MONTH_COLUMN).cast("string"))
    )


def months_between(start: str | dt.datetime, end: str | dt.datetime) -> list[str]:
    """Every calendar month from the start's month to the end's month, both included."""
    a, b = parse_instant(start), parse_instant(end)
    if a > b:
        raise ValueError(f"window start {a} is after its end {b}")
    months, y, m = [], a.year, a.month
    while (y, m) <= (b.year, b.month):
        months.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return months


def scan_months(spark: SparkSession, root: str, start: str, end: str) -> DataFrame:
    """All stored rows of every month overlapping the window; a missing month is an error.

    Only the listed month folders are read, so months outside the window cost
    nothing; rows are not filtered by day. Months stored with different column
    types are read per schema and widened to one schema.
    """
    folders = [month_folder(root, m) for m in months_between(start, end)]
    missing = [f for f in folders if not storage.exists(spark, f)]
    if missing:
        raise FileNotFoundError(f"no trip files for months: {', '.join(missing)}")
    return read_reconciled(spark, folders)


def scan_named_months(spark: SparkSession, template: str, start: str, end: str) -> DataFrame:
    """Like ``scan_months``, for files named by month: ``template`` holds ``{month}`` for 'YYYY-MM'."""
    paths = [template.format(month=m) for m in months_between(start, end)]
    missing = [p for p in paths if not storage.exists(spark, p)]
    if missing:
        raise FileNotFoundError(f"no trip files for months: {', '.join(missing)}")
    return read_reconciled(spark, paths)


def scan_months_of_layouts(spark: SparkSession, roots: list[str], start: str, end: str) -> list[DataFrame]:
    """Raw rows of every month the window overlaps, from several monthly trees (one per layout).

    A month may be stored by some layouts only; it is an error only when no tree
    holds it. Returns one DataFrame per tree that holds any of the months.
    """
    months = months_between(start, end)
    present = {root: [m for m in months if storage.exists(spark, month_folder(root, m))] for root in roots}
    missing = [m for m in months if not any(m in held for held in present.values())]
    if missing:
        raise FileNotFoundError(f"no trip files for months: {', '.join(missing)}")
    return [
        read_reconciled(spark, [month_folder(root, m) for m in held]) for root, held in present.items() if held
    ]


MANIFEST_SCHEMA = "year_month STRING, source STRING, path STRING, bytes BIGINT"


def staged_name(url: str) -> str:
    """A file name that no other source has: a digest of the URL, then its own name."""
    name = os.path.basename(urllib.parse.urlparse(url).path)
    return f"{hashlib.sha256(url.encode()).hexdigest()[:16]}-{name}"


def _copy_batches(staged_name):
    def copy(batches):
        from pyarrow import fs as pafs

        for pdf in batches:
            out = []
            for month, url, folder in zip(pdf["year_month"], pdf["url"], pdf["folder"]):
                filesystem, target_folder = pafs.FileSystem.from_uri(folder)
                filesystem.create_dir(target_folder, recursive=True)
                name = staged_name(url)
                # Readers skip names that start with a dot; a retry writes the same name again.
                tmp = f"{target_folder}/.{name}.part"
                size = 0
                with urllib.request.urlopen(url) as src, filesystem.open_output_stream(tmp) as dst:
                    while chunk := src.read(1 << 22):
                        dst.write(chunk)
                        size += len(chunk)
                filesystem.move(tmp, f"{target_folder}/{name}")
                out.append((month, url, f"{folder}/{name}", size))
            yield pd.DataFrame(out, columns=["year_month", "source", "path", "bytes"])

    return copy


def stage_files(sources: DataFrame, dest_root: str, manifest_path: str, parallelism: int | None = None) -> DataFrame:
    """Copies (year_month, url) files to ``dest_root/year_month=YYYY-MM/``; returns the manifest.

    Each file is one row, spread over tasks so many files download at once; a
    copy lands under a temporary name and is renamed into place, so a retried or
    restarted copy never leaves a partial file that a reader would pick up. Names carry
    a digest of the URL, so sources that share a file name stay apart. The manifest
    is written once, to a new ``run-<id>`` folder under ``manifest_path``, and read
    back, so later reads of it do not copy the files again.
    """
    spark = sources.sparkSession
    n = parallelism or max(1, spark.sparkContext.defaultParallelism)
    root = storage.qualified(spark, dest_root)
    month = F.coalesce(F.col(MONTH_COLUMN), F.lit(NULL_MONTH_FOLDER))
    placed = sources.select(MONTH_COLUMN, "url", F.concat(F.lit(f"{root}/{MONTH_COLUMN}="), month).alias("folder"))
    manifest = placed.repartition(n).mapInPandas(_copy_batches(staged_name), MANIFEST_SCHEMA)
    path = f"{manifest_path.rstrip('/')}/run-{uuid.uuid4().hex}"
    manifest.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def stage_window(spark: SparkSession, start: str, end: str, url_template: str, dest_root: str,
                 manifest_path: str) -> DataFrame:
    """Stages the file of every month that the window overlaps.

    ``url_template`` holds ``{month}`` for 'YYYY-MM'; a month that the server lacks fails the run.
    """
    sources = [(m, url_template.format(month=m)) for m in months_between(start, end)]
    return stage_files(spark.createDataFrame(sources, f"{MONTH_COLUMN} STRING, url STRING"), dest_root, manifest_path)
