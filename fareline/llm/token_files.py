"""Token ids of a corpus in ORC files, in the order of the document ids.

ORC stores the ids with integer run-length encoding, in stripes that tasks read side by
side. Row indexes and a Bloom filter on the document id let a reader that looks for a few
documents skip every other stripe and row group. Files are sorted by document id and hold
neighbouring id ranges, and each row knows its place within its file, so places
in the whole corpus follow from one total per file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline import storage
from fareline.llm.common import batch_of, kept_in_worker, slices, text_rows, written
from fareline.llm.packing import END_OF_DOCUMENT, WordEncoder

FILE_BYTES = 32 << 20
STORED = "doc_id long, start_in_file long, n_tokens long, ids array<int>"
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(8 << 20),
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    file_bytes: int = FILE_BYTES,
) -> str:
    """Writes ``doc_id, start_in_file, n_tokens, ids`` of every document to ORC files and returns their folder.

    Each document's ids end with the end-of-document id, so NULL and empty texts have that one
    alone. Rows that share an id, or have none, stay in the order of the input. A file
    takes about ``file_bytes`` of text. ``path`` must not exist; by default a new folder
    under the shared one is used.
    """
    path = path or storage.new_run_dir(docs.sparkSession, "corpus", "tokens")
    rows = text_rows(docs, id_col, text_col)
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    # The place in the input parts rows that share an id, so no file takes them all.
    placed = rows.withColumn("place", F.monotonically_increasing_id())
    ordered = placed.repartitionByRange(1 + size // file_bytes, "doc_id", "place").sortWithinPartitions("doc_id", "place")
    numbers = ("doc_id", "start_in_file", "n_tokens")
    fields = pa.schema([(name, pa.int64()) for name in numbers] + [("ids", pa.list_(pa.int32()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_in_worker(f"words {tokenizer_file}", lambda: WordEncoder(tokenizer_file))
        end = END_OF_DOCUMENT.to_bytes(4, "little")
        before = 0
        for batch in batches:
            for part in slices(batch):
                encoded = [encoder.encode(text) + end for text in part.column(1).to_pylist()]
                offsets = np.cumsum([0, *(len(ids) // 4 for ids in encoded)])
                ids = pa.array(np.frombuffer(b"".join(encoded), "<i4"), pa.int32())
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)
                yield batch_of(fields, [part.column(0), before + offsets[:-1], np.diff(offsets), lists])
                before += int(offsets[-1])

    tokens = ordered.select("doc_id", "text").mapInArrow(encode, STORED)
    tokens.write.options(**ORC_OPTIONS).orc(path)
    return path


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` from the files; ``start`` counts the ids of all documents before this one.

    A filter on ``doc_id`` reaches the files' indexes.
    """
    rows = spark.read.schema(STORED).orc(path).withColumn("file", F.col("_metadata.file_name"))
    totals = rows.groupBy("file").agg(F.max(F.col("start_in_file") + F.col("n_tokens")).alias("total"))
    # One row per file; their names are in the order of the ids.
    before = F.sum("total").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    starts = written(totals.select("file", F.coalesce(before, F.lit(0)).alias("before")), "token-file-starts")
    return rows.join(starts, "file").select("doc_id", (F.col("before") + F.col("start_in_file")).alias("start"), "ids")
