"""Reading the trip tables and bringing both export layouts to one shape.

Trip exports come in two layouts: the current one stores ``passenger_count`` and
``RatecodeID`` as DOUBLE, the older one as BIGINT and without ``airport_fee``.
A plain multi-path read of both fails on the type clash, so each layout is read
on its own, projected and cast to the report schema, then stacked with
``unionByName``. The projection happens right at the scan, so only the six report
columns are ever decoded.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StructType

from fareline.functions.trips import DROPOFF, NUMERIC_TRIP_COLUMNS, PICKUP, TRIP_COLUMNS, as_double

CURRENT_LAYOUT = "taxi_trips"
LEGACY_LAYOUT = "taxi_trips_legacy"
TRIP_TABLES = (CURRENT_LAYOUT, LEGACY_LAYOUT)

TRIP_SCHEMA_DDL = (
    "tpep_pickup_datetime TIMESTAMP_NTZ, tpep_dropoff_datetime TIMESTAMP_NTZ, "
    "passenger_count DOUBLE, trip_distance DOUBLE, RatecodeID DOUBLE, total_amount DOUBLE"
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table under a tables folder (``<dir>/<name>.parquet``)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def report_column_exprs() -> list:
    """Expressions for the six report columns: NTZ times, DOUBLE numbers, NaN as NULL."""
    return [
        F.col(PICKUP).cast("timestamp_ntz").alias(PICKUP),
        F.col(DROPOFF).cast("timestamp_ntz").alias(DROPOFF),
        *[as_double(c).alias(c) for c in NUMERIC_TRIP_COLUMNS],
    ]


def project_trips(df: DataFrame) -> DataFrame:
    """The six report columns with fixed types; integer layouts widen to DOUBLE, other columns drop."""
    return df.select(*report_column_exprs())


def read_trips(spark: SparkSession, tables_dir: str, tables: Iterable[str] = (CURRENT_LAYOUT,)) -> DataFrame:
    """Projected trips of one or more trip tables, stacked (repeats kept)."""
    frames = [project_trips(read_table(spark, tables_dir, t)) for t in tables]
    return union_all(frames)


_NUMERIC_RANK = {"byte": 1, "short": 2, "integer": 3, "long": 4, "float": 5, "double": 6}


def _wider(a: DataType, b: DataType) -> DataType:
    ra, rb = _NUMERIC_RANK.get(a.typeName()), _NUMERIC_RANK.get(b.typeName())
    if ra is None or rb is None:
        return a
    # A float holds only seven digits, so integers and floats meet in DOUBLE.
    if (ra < _NUMERIC_RANK["float"]) != (rb < _NUMERIC_RANK["float"]):
        return DoubleType()
    return a if ra >= rb else b


def read_reconciled(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Reads Parquet folders whose column types may differ (e.g. BIGINT in some months, DOUBLE
    in others), widening each numeric column to the widest type found.

    Folders are grouped by schema, so each group is one scan; the groups are cast to
    the common schema and stacked by name. A column missing from a group is NULL.
    """
    groups: dict[str, tuple[StructType, list[str]]] = {}
    for p in paths:
        schema = spark.read.parquet(p).schema
        groups.setdefault(schema.json(), (schema, []))[1].append(p)
    if len(groups) == 1:
        return spark.read.parquet(*paths)
    target: dict[str, DataType] = {}
    order: list[str] = []
    for schema, _ in groups.values():
        for f in schema.fields:
            if f.name not in target:
                order.append(f.name)
                target[f.name] = f.dataType
            else:
                target[f.name] = _wider(target[f.name], f.dataType)
    frames = []
    for schema, group_paths in groups.values():
        df = spark.read.parquet(*group_paths)
        frames.append(
            df.select(
                *[
                    (F.col(c).cast(target[c]) if c in schema.fieldNames() else F.lit(None).cast(target[c])).alias(c)
                    for c in order
                ]
            )
        )
    return union_all(frames)


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
