"""Shared helpers: text input with fixed column names, and intermediate tables in the shared folder."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from fareline import storage
from fareline.settings import session_settings

CLEANUP_CONF = "spark.sql.shuffleDependency.fileCleanup.enabled"
ARROW_ROWS_CONF, MOST_ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 1000


def text_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: bool = False) -> DataFrame:
    """The columns the operators work on: ``doc_id`` (long, NULL as -1) and ``text`` (string, NULL as empty).

    Other columns are not read, whatever their names. With ``carry`` they and the id travel
    along in one more column, the struct ``carried``.
    """
    rest = [docs[c] for c in docs.columns if c != text_col]
    return docs.select(
        F.coalesce(docs[id_col].cast("long"), F.lit(-1)).alias("doc_id"),
        F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"),
        *([F.struct(*rest).alias("carried")] if carry else []),
    )


def map_texts(
    rows: DataFrame, judge: Callable[..., list[tuple]], schema: str, inputs: int = 1, batch_rows: int = 1000
) -> DataFrame:
    """Applies ``judge`` to the texts of ``rows`` in short lists; it returns one tuple per text.

    The result has ``doc_id``, the columns of ``schema``, and ``carried`` if ``rows`` has it.
    ``inputs`` is how many columns after ``doc_id`` are handed over, the text first.
    """
    result = T.StructType([rows.schema["doc_id"], *T.StructType.fromDDL(schema), *rows.schema[inputs + 1 :]])
    fields = to_arrow_schema(result)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, batch_rows):
                found = zip(*judge(*(c.to_pylist() for c in part.columns[1 : inputs + 1])))
                yield batch_of(fields, [part.column(0), *found, *part.columns[inputs + 1 :]])

    return rows.mapInArrow(apply, result)


def written(df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """Writes ``df`` once to a new folder under the shared root and reads it back.

    This cuts the lineage: what follows reads files that every executor sees, so a
    lost executor costs only its own tasks. The shuffle files that the write
    needed are released as soon as it ends. Rows go to Python in batches of at most
    ``MOST_ARROW_ROWS``, as each may hold whole texts and a batch is in memory several times.
    """
    spark = df.sparkSession
    path = storage.new_run_dir(spark, "corpus", name)
    given = int(spark.conf.get(ARROW_ROWS_CONF))
    rows = min(given, MOST_ARROW_ROWS) if given > 0 else MOST_ARROW_ROWS
    with session_settings(spark, {CLEANUP_CONF: "true", ARROW_ROWS_CONF: str(rows)}):
        df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_width(spark: SparkSession) -> int:
    """How many parts keyed data is dealt to: the session's shuffle partitions."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def slices(batch: pa.RecordBatch, rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """A batch in short pieces, so that only few texts exist as Python objects at once."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def batch_of(fields: pa.Schema, columns: list) -> pa.RecordBatch:
    """A record batch from plain sequences or arrays, one for each field."""
    arrays = [
        (c if c.type == f.type else c.cast(f.type)) if isinstance(c, pa.Array) else pa.array(c, f.type)
        for c, f in zip(columns, fields, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=fields)


def kept_in_worker(name: str, make: Callable[[], object]) -> object:
    """An object that a Python worker makes once and keeps for the tasks that follow, such as a vocabulary."""
    kept = sys.modules.setdefault("fareline_kept_in_worker", types.ModuleType("fareline_kept_in_worker"))
    if name not in vars(kept):
        setattr(kept, name, make())
    return vars(kept)[name]
