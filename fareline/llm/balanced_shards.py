"""Dealing documents to shards of nearly equal bytes, equal texts always together.

Longest-processing-time scheduling: units that must stay together are taken from
the largest to the smallest, and each goes to the least-loaded shard, found with a
heap. A unit is a group of equal texts. Groups below a 65,536th of all bytes are
first bundled by hash, so the driver schedules at most 131,072 units at any size of
the input, and no shard is off by more than about one such bundle. Where a group is
larger than an even share of a shard, its shard is as large as that group.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.common import shuffle_width, text_rows, written

BUNDLES = 65_536
ROW_OVERHEAD = 8


def schedule(units: list[tuple[int, int]], n_shards: int) -> dict[int, int]:
    """Unit id to shard, for ``(unit id, bytes)``: largest first, to the least-loaded shard."""
    loads = [(0, shard) for shard in range(n_shards)]
    placed = {}
    for unit, size in sorted(units, key=lambda u: (-u[1], u[0])):
        load, shard = heapq.heappop(loads)
        placed[unit] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def deal_documents(docs: DataFrame, n_shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row; slots count from 0 in each shard.

    A size is the text's UTF-8 bytes plus 8. NULL counts as the empty text. Repeated
    rows are dealt as rows of their own, in the shard of their text.
    """
    spark = docs.sparkSession
    text = text_rows(docs, id_col, text_col)
    rows = written(
        text.select(
            "doc_id",
            (F.octet_length("text") + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
            F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
            F.md5(F.col("text").cast("binary")).alias("text_key"),
        ),
        "shard-sizes",
    )
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    # Fewer than BUNDLES groups can hold more than a BUNDLES-th of all bytes, which bounds this broadcast.
    large = (
        rows.groupBy("text_key")
        .agg(F.sum("size").alias("bytes"))
        .where(F.col("bytes") * BUNDLES > total)
        .select("text_key", F.xxhash64("text_key").alias("own_unit"))
    )
    in_units = rows.join(F.broadcast(large), "text_key", "left").select(
        "doc_id",
        "size",
        "text_crc32",
        F.coalesce("own_unit", F.pmod(F.xxhash64("text_key"), F.lit(BUNDLES))).alias("unit"),
    )
    units = [(r.unit, r.bytes) for r in in_units.groupBy("unit").agg(F.sum("size").alias("bytes")).collect()]
    placed = spark.createDataFrame(list(schedule(units, n_shards).items()), "unit long, shard int")
    dealt = in_units.join(F.broadcast(placed), "unit").withColumn(
        "chunk", F.pmod(F.xxhash64("doc_id"), F.lit(shuffle_width(spark)))
    )
    return with_slots(dealt).select("doc_id", "size", "text_crc32", "shard", "slot")


def with_slots(dealt: DataFrame) -> DataFrame:
    """Numbers the rows of each shard from 0: a rank inside each chunk plus the rows of the chunks before it."""
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy("shard", "chunk")
        .agg(F.count("*").alias("n"))
        .select("shard", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    )
    rank = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("doc_id"))
    return (
        dealt.withColumn("rank", rank)
        .join(starts, ["shard", "chunk"])
        .withColumn("slot", F.col("start") + F.col("rank") - 1)
    )
