"""Partitioned Parquet tables written by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_partitioned(df: DataFrame, path: str, partition_by: str, replace_partitions_only: bool = False) -> None:
    """Writes ``df`` as Parquet partitioned by one column.

    With ``replace_partitions_only`` a rerun replaces just the partitions present
    in ``df`` (dynamic partition overwrite) and leaves the others in place.
    Otherwise the table must not exist yet: nothing already at ``path`` is removed.
    """
    if replace_partitions_only:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_by).parquet(path)
    else:
        df.write.mode("errorifexists").partitionBy(partition_by).parquet(path)
