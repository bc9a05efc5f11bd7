"""Corpus jobs over a tables folder: each applies one operator to its whole table.

Results carry ids, counts and digests; the operators themselves return texts, spans
and files.
"""

from __future__ import annotations

import os
import posixpath
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.llm import (
    balanced_shards,
    byte_bpe,
    centroid_clusters,
    license_scan,
    line_rules,
    packing,
    secret_tags,
    set_join,
    suffix_dedup,
    syncmer_prints,
    token_files,
    warc_archives,
    word_runs,
)
from fareline.llm.common import batch_of


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(tables_dir, f"{name}.parquet"))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, which defaults to the environment's ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError("name the folder of the vocabulary files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether line cleaning keeps it."""
    return line_rules.clean_lines(read_table(spark, tables_dir, "documents")).drop("clean_text")


def packed_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its ids."""
    pieces = packing.pack_documents(
        read_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    )
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the bytes they decode to."""
    encoded = byte_bpe.encode_documents(
        read_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of 24 and its slot there; shards hold nearly equal bytes."""
    dealt = balanced_shards.deal_documents(read_table(spark, tables_dir, "documents"), n_shards=24)
    return dealt.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in every document: counts per pattern, and all spans."""
    found = secret_tags.scan_secrets(read_table(spark, tables_dir, "documents"))
    counts = [secret_tags.count_kind("base_spans", kind).alias(f"n_{kind}") for kind in secret_tags.PATTERN_KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(F.array_join("base_spans", ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join("spans", ",").alias("spans"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as read back from the WARC archives it was written to."""
    index = warc_archives.write_archives(read_table(spark, tables_dir, "pages"))
    return warc_archives.read_records(index).drop("payload")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return set_join.linked_documents(read_table(spark, tables_dir, "documents"))


def unrepeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones, with a digest of what is left."""
    kept = suffix_dedup.remove_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprints of every document and of an edited version, and how alike they are."""
    compared = syncmer_prints.compare_with_edits(read_table(spark, tables_dir, "documents"))
    return compared.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        syncmer_prints.as_text(F.col("anchors")).alias("fingerprint"),
        syncmer_prints.as_text(F.col("edited_anchors")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def declared_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence families that each document declares, and how sure and how close its best notice is."""
    found = license_scan.scan_licenses(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        F.size("notices").cast("long").alias("n_notices"),
        F.array_max(F.transform("notices", lambda n: n["probability"])).alias("probability"),
        F.array_max(F.transform("notices", lambda n: n["similarity"])).alias("similarity"),
    )


def repeated_word_runs(docs: DataFrame) -> DataFrame:
    """The runs of repeated words in every document, its most repetitive one, and a digest of the text without them."""
    found = word_runs.collapse_runs(docs)
    ahead = "WHEN a.length * b.period > b.length * a.period THEN -1 WHEN a.length * b.period < b.length * a.period THEN 1"
    # Runs come sorted by start, then period, so the first one wins among equally repetitive ones.
    best = F.expr(
        f"array_sort(runs, (a, b) -> CASE {ahead} WHEN (a.start, a.period) < (b.start, b.period) THEN -1"
        " WHEN (a.start, a.period) > (b.start, b.period) THEN 1 ELSE 0 END)"
    )
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.withColumn("best", F.get(best, F.lit(0))).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def stored_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's token ids begin in the written token files, with a checksum of the ids read back."""
    path = token_files.write_tokens(
        read_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    )
    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
    fields = pa.schema([(name, pa.int64()) for name in names])

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = memoryview(batch.column(2).flatten().to_numpy().astype("<u4")).cast("B")
            ends = batch.column(2).value_lengths().to_numpy().cumsum().tolist()
            sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip([0, *ends], ends)]
            yield batch_of(fields, [batch.column(0), batch.column(1), batch.column(2).value_lengths(), sums])

    return token_files.read_tokens(spark, path).mapInArrow(checksums, ", ".join(f"{name} long" for name in names))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding of 64 numbers, its squared distance, and how tight the clusters are."""
    order = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    vectors, centroids = centroid_clusters.cluster_vectors(read_table(spark, tables_dir, "embeddings"), order)
    inertia = vectors.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    digests = centroids.select("cluster", F.sha2(F.array_join("centroid", ",").cast("binary"), 256).alias("centroid_sha256"))
    # One row per centroid.
    clusters = inertia.join(digests, "cluster").withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    return vectors.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
