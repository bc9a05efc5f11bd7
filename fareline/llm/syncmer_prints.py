"""Fingerprints of documents from closed syncmers.

A text is read as short symbols that end after every character other than an ASCII
consonant, so they are about syllables and need no spaces. A k-mer of four symbols is
chosen when the smallest of its inner pairs is its first or its last one. That depends
on the k-mer alone, so two texts choose the same anchors wherever they agree, whatever
surrounds them. A fingerprint holds the 32 anchors with the smallest hashes and their
positions; the share of matching ones, at similar positions, estimates how much two texts
have in common. All of it is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.common import shuffle_width, text_rows, written

SYMBOL_END = r"(?<=[^b-df-hj-np-tv-zB-DF-HJ-NP-TV-Z])"
SYMBOLS = 4
KEPT_ANCHORS = 32
PLACE_BITS = 31
MASK = (1 << PLACE_BITS) - 1


def with_anchors(df: DataFrame, text_col: str, name: str) -> DataFrame:
    """Adds an array of anchors, each ``hash << 31 | position``, smallest hashes first.

    A text without a syncmer has one anchor, its whole content.
    """
    symbols, pairs, found = f"{name}_symbols", f"{name}_pairs", f"{name}_found"
    pair = lambda i: F.get(F.col(pairs), i)
    at_edge = lambda i: F.least(pair(i), pair(i + 2)) <= pair(i + 1)
    anchor = lambda i: F.shiftleft(F.xxhash64(pair(i), pair(i + 2)).bitwiseAND(MASK), PLACE_BITS).bitwiseOR(i)
    whole = F.shiftleft(F.xxhash64(text_col).bitwiseAND(MASK), PLACE_BITS)
    value = lambda i: F.shiftright(F.get(F.col(found), i), PLACE_BITS)
    n_kmers = F.size(symbols) - (SYMBOLS - 1)
    places = F.when(n_kmers > 0, F.sequence(F.lit(0), n_kmers - 1)).otherwise(F.array().cast("array<int>"))
    return (
        df.withColumn(symbols, F.split(text_col, SYMBOL_END))
        .withColumn(
            pairs,
            F.zip_with(symbols, F.slice(symbols, 2, F.greatest(F.size(symbols), F.lit(1))), lambda a, b: F.xxhash64(a, b)),
        )
        .withColumn(found, F.sort_array(F.transform(F.filter(places, at_edge), lambda i: anchor(i.cast("long")))))
        .withColumn(
            name,
            F.when(F.size(found) == 0, F.array(whole)).otherwise(
                F.slice(
                    F.filter(found, lambda x, i: (i == 0) | (F.shiftright(x, PLACE_BITS) != value(i - 1))), 1, KEPT_ANCHORS
                )
            ),
        )
        .drop(symbols, pairs, found)
    )


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of common content (0 to 1) from two anchor arrays.

    The smallest hashes of both together are a sample of their union. An anchor matches if
    both have it at positions that differ by at most 64 symbols and a quarter.
    """
    hash_of, place_of = lambda x: F.shiftright(x, PLACE_BITS), lambda x: x.bitwiseAND(MASK)
    union = F.slice(F.sort_array(F.array_distinct(F.transform(F.concat(a, b), hash_of))), 1, KEPT_ANCHORS)
    near = lambda x, y: F.abs(place_of(x) - place_of(y)) <= 64 + F.greatest(place_of(x), place_of(y)) / 4
    matches = F.filter(
        a,
        lambda x: (hash_of(x) <= F.array_max(union)) & F.exists(b, lambda y: (hash_of(x) == hash_of(y)) & near(x, y)),
    )
    jaccard = F.size(matches) / F.size(union)
    return 2 * jaccard / (1 + jaccard)


def as_text(anchors: Column) -> Column:
    """A fingerprint as text: hexadecimal anchors joined by dots."""
    return F.array_join(F.transform(anchors, lambda x: F.lower(F.hex(x))), ".")


def next_ids(ids: DataFrame) -> DataFrame:
    """``doc_id, next_id``: for every distinct id the next smaller one, and for the smallest the largest.

    Ids are sorted in ranges; only the largest id of each range crosses to its neighbour.
    """
    ranged = written(
        ids.select("doc_id").distinct().repartitionByRange(shuffle_width(ids.sparkSession), "doc_id").select(
            "doc_id", F.spark_partition_id().alias("part")
        ),
        "id-ranges",
    )
    order = Window.orderBy("part")
    tops = ranged.groupBy("part").agg(F.max("doc_id").alias("top"))
    last = F.max("top").over(Window.partitionBy())
    before = tops.select("part", F.coalesce(F.lag("top").over(order), last).alias("before"))
    inside = F.lag("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    return ranged.withColumn("inside", inside).join(F.broadcast(before), "part").select(
        "doc_id", F.coalesce("inside", "before").alias("next_id")
    )


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_chars, anchors`` of every row; equal texts have equal anchors, NULL counts as empty."""
    rows = text_rows(docs, id_col, text_col).withColumn("n_chars", F.length("text").cast("long"))
    return with_anchors(rows, "text", "anchors").drop("text")


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints every text and an edited version, and compares them.

    The edited text has its second half replaced by the beginning of the next document in
    descending id. Returns ``doc_id, n_chars, edited_text_sha256, anchors, edited_anchors,
    near_edited, near_next``. If ids repeat, one of the rows stands for the next document.
    """
    rows = text_rows(docs, id_col, text_col)
    following = written(next_ids(rows.where("doc_id IS NOT NULL")), "next-ids")
    half = F.floor(F.length("text") / 2).cast("int")
    lengths = rows.groupBy("doc_id").agg(F.max(half).alias("wanted"))
    wanted = following.join(lengths, "doc_id").select(F.col("doc_id").alias("for_id"), "next_id", "wanted")
    heads = (
        rows.join(wanted, rows["doc_id"] == wanted["next_id"])
        .select("for_id", F.substring("text", F.lit(1), F.col("wanted")).alias("head"))
        .groupBy(F.col("for_id").alias("doc_id"))
        .agg(F.min("head").alias("head"))
    )
    edited = F.concat(
        F.substring("text", F.lit(1), F.length("text") - half),
        F.substring(F.coalesce("head", F.lit("")), F.lit(1), half),
    )
    texts = rows.join(heads, "doc_id", "left").select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), "text", edited.alias("edited")
    )
    printed = with_anchors(with_anchors(texts, "text", "anchors"), "edited", "edited_anchors").select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "anchors",
        "edited_anchors",
    )
    printed = written(printed, "fingerprints")
    others = printed.groupBy(F.col("doc_id").alias("next_id")).agg(F.min("anchors").alias("next_anchors"))
    return (
        printed.join(following, "doc_id", "left")
        .join(others, "next_id", "left")
        .withColumn("near_edited", likeness(F.col("anchors"), F.col("edited_anchors")))
        .withColumn("near_next", F.coalesce(likeness(F.col("anchors"), F.col("next_anchors")), F.lit(0.0)))
        .drop("next_id", "next_anchors")
    )
