"""Cleaning a document corpus for training, stage by stage.

Quality rules drop bad documents and bad lines, near-duplicates are reduced to one
document of each group, passages that an earlier document has are removed, secrets are
masked, and what is left is tokenised and packed into sequences. Every stage is written
as Parquet and read again before the next one starts, so a failure costs one stage.

Each stage takes ``(spark, docs, tables_dir)``. All but the last return the columns of
``docs``, with ``n_chars`` counting the characters of the new text. Rows are
told apart by id and text, so documents with a missing or shared id stay; NULL texts are empty ones, which the
first stage rejects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm import line_rules, packing, secret_tags, set_join, suffix_dedup
from fareline.llm.common import written
from fareline.llm.jobs import read_table, tokenizer_path


def _like(docs: DataFrame, changed: DataFrame, text: Column) -> DataFrame:
    """The columns of ``docs`` out of ``carried``, with a new text and its length."""
    new = {"text": F.col("new_text"), "n_chars": F.length("new_text").cast("long")}
    columns = [new.get(c, F.col("carried")[c]).alias(c) for c in docs.columns]
    return changed.select("carried", text.alias("new_text")).select(*columns)


def keep_good_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their failed lines."""
    return _like(docs, line_rules.clean_lines(docs, carry=True).where("kept"), F.col("clean_text"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Different texts under one id, or without one, are different documents.
    """
    row_key = F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text").alias("row_key")
    keyed = docs.select(row_key, F.struct(*docs.columns).alias("row"))
    groups = set_join.linked_documents(keyed.select("row_key", "row.text"), id_col="row_key")
    groups = groups.select(F.col("doc_id").alias("row_key"), "component_id")
    ids = keyed.select("row_key", "row.doc_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first = groups.join(ids, "row_key").groupBy("component_id").agg(F.min(order)["row_key"].alias("row_key"))
    return keyed.join(first, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of 50 bytes and more that an earlier one has; emptied ones go."""
    # Where a passage ended inside a character, its other bytes go too.
    left = suffix_dedup.remove_repeats(docs, carry=True, whole_characters=True)
    return _like(docs, left.where("n_removed < n_bytes OR n_bytes = 0"), F.col("kept").cast("string"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with every secret replaced by a placeholder."""
    return _like(docs, secret_tags.scan_secrets(docs, carry=True), F.col("masked_text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token pieces of all documents with their places in the training sequences."""
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", remove_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table and returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
