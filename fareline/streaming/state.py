"""State store choice for the streaming jobs.

Both streaming jobs remember every distinct trip they have seen, which at scale is
far more than executor memory. The RocksDB provider keeps that state on local
disk of the executors (partitioned by key) and snapshots it to the checkpoint,
so it is used unless the session already names another provider. The provider is
fixed by a query's first run and recorded in its checkpoint.

Every batch saves the state of each partition. With a change log only the batch's own changes are
uploaded instead of the store's files, and rows are not counted, which would look up each key once more.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

PARTITIONS_CONF = "spark.sql.shuffle.partitions"
PARTITIONS_PER_CORE = 2
PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
IN_MEMORY_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

ROCKSDB_DEFAULTS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def use_disk_backed_state(spark: SparkSession) -> None:
    current = spark.conf.get(PROVIDER_CONF, IN_MEMORY_PROVIDER)
    if current == IN_MEMORY_PROVIDER:
        spark.conf.set(PROVIDER_CONF, ROCKSDB_PROVIDER)
    for key, value in ROCKSDB_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def start_with_state(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Starts a stream whose state has at most ``PARTITIONS_PER_CORE`` partitions for each core.

    Each partition's store is opened and saved in every batch, however few rows it gets, and one
    partition on disk holds many millions of trips. The number is fixed by a query's first run.
    """
    before = spark.conf.get(PARTITIONS_CONF)
    enough = PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    spark.conf.set(PARTITIONS_CONF, str(min(int(before), enough)))
    try:
        return writer.start()
    finally:
        spark.conf.set(PARTITIONS_CONF, before)
