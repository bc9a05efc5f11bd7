"""Pipe-delimited report files: one file, header first, no quoting, NULL as an empty field.

Spark's CSV writer prints large doubles in scientific notation and always writes
a folder of part files. Reports are small finished tables (one row per week), so
the lines are built as a DataFrame -- doubles formatted in their shortest
round-trip decimal form by a vectorised pandas function -- written by one task,
and the single part is renamed over the target file.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from fareline import storage


def plain_decimal_udf():
    """A vectorised UDF giving the shortest decimal text that reads back to the same double,
    with no exponent (600.0, 12345678.5). Built as a closure so it ships to executors by value."""

    def plain_decimal(values: pd.Series) -> pd.Series:
        return values.map(
            lambda v: None if v is None or (isinstance(v, float) and np.isnan(v))
            else np.format_float_positional(v, unique=True, trim="0")
        )

    return F.pandas_udf(plain_decimal, StringType())


def _field(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    text = plain_decimal_udf()(F.col(name)) if isinstance(dtype, DoubleType) else F.col(name).cast("string")
    return F.coalesce(text, F.lit(""))


def report_lines(report: DataFrame, order_by: list[str], sep: str = "|") -> DataFrame:
    """(line_number, line): the header as line 1, then one line per row in the given order."""
    header = sep.join(report.columns)
    body = report.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("_pos"),
        F.concat_ws(sep, *[_field(report, c) for c in report.columns]).alias("line"),
    )
    head = report.sparkSession.range(1).select(F.lit(0).alias("_pos"), F.lit(header).alias("line"))
    return head.unionByName(body).select((F.col("_pos") + 1).cast("int").alias("line_number"), "line")


def write_single_file(spark: SparkSession, lines: DataFrame, target: str) -> None:
    """Writes (line_number, line) rows as one text file at ``target``, replacing an earlier one.

    One task writes the part into a folder this call creates; the part is then
    renamed over the target, so readers never see a half-written report.
    """
    parent = target.rsplit("/", 1)[0]
    tmp = f"{parent}/_tmp-{uuid.uuid4().hex}"
    (
        lines.repartition(1)
        .sortWithinPartitions("line_number")
        .select("line")
        .write.mode("errorifexists")
        .option("lineSep", "\n")
        .text(tmp)
    )
    parts = [n for n in storage.list_names(spark, tmp) if n.startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {tmp}, found {parts}")
    storage.make_dirs(spark, parent)
    storage.replace_file(spark, f"{tmp}/{parts[0]}", target)
    storage.remove_own(spark, tmp)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a text file with their 1-based line numbers, in file order.

    Splits of one file are read in offset order and ``monotonically_increasing_id``
    grows with the split index, so ordering by it restores the file order.
    """
    raw = spark.read.option("lineSep", "\n").text(path).withColumn("_id", F.monotonically_increasing_id())
    return raw.select(F.row_number().over(Window.orderBy("_id")).cast("int").alias("line_number"), F.col("value").alias("line"))
