"""Exact duplicates: one row stays of all texts that are equal after normalisation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcost.llm.common import WHITE_SPACE, keep, maybe_among, read_table, rows_of, stamp


def without_white_space(text: Column) -> Column:
    """The text with every ASCII white-space character deleted."""
    return F.translate(text, WHITE_SPACE, "")


def hash_128(content: Column) -> Column:
    """The first 128 bits of the SHA-256 digest, as hexadecimal text."""
    return F.substring(F.sha2(content, 256), 1, 32)


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalise: Callable[[Column], Column] = without_white_space,
    content_hash: Callable[[Column], Column] = hash_128,
) -> DataFrame:
    """Group documents whose normalised texts are the same bytes and pick the one that stays.

    Of a group, the row with the longest original text stays, then the smallest
    id. Documents meet by a 128-bit content hash; inside groups of two or more,
    the smallest and largest text are compared byte by byte, and a group that
    holds different texts is split by the texts themselves. For that, each task first reduces
    the texts that share a hash to two for each hash; everything else moves hashes, lengths and ids.

    Returns one row per input row: ``id``, ``stamp`` (tells rows with one id apart),
    ``keep_id``, ``group_size``, ``kept``, ``sha256`` (of the normalised text).
    A null text counts as empty; all empty texts are one group. A null id sorts
    before any other. Of rows that are repeated exactly, one stays. No rows in, no
    rows out.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    content = normalise(text)
    texts = docs.select(content_hash(content).alias("hash"), content.alias("content")).withColumn("key", F.xxhash64("hash"))
    rows = keep(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).alias("id"),
            stamp(F.col(text_col)).alias("stamp"),
            F.length(text).alias("length"),
            content_hash(content).alias("hash"),
            F.sha2(content, 256).alias("sha256"),
        )
    )
    shared = rows.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.xxhash64("hash"))
    mixed = keep(
        maybe_among(texts, "key", shared)
        .where("maybe")
        .groupBy("hash")
        .agg(F.min("content").alias("least"), F.max("content").alias("most"))
        .where("least < most")
        .select("hash")
    )
    rows = rows.withColumn("split_by", F.lit(""))
    if not mixed.isEmpty():
        rows = _split_by_text(rows, docs, mixed, id_col, text_col, normalise, content_hash)
    groups = rows.groupBy("hash", "split_by").agg(
        F.min(F.struct(-F.col("length"), "id", "stamp", "row")).alias("best"), F.count(F.lit(1)).alias("group_size")
    )
    return rows.join(groups, ["hash", "split_by"]).select(
        "id",
        "stamp",
        F.col("best.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "sha256",
    )


def _split_by_text(rows, docs, mixed, id_col, text_col, normalise, content_hash) -> DataFrame:
    """Rows whose hash stands for several texts carry their text as a second key."""
    content = normalise(F.coalesce(F.col(text_col), F.lit("")))
    texts = (
        docs.select(stamp(F.col(text_col)).alias("stamp"), content_hash(content).alias("hash"), content.alias("own"))
        .join(mixed, "hash", "left_semi")
        .dropDuplicates(["hash", "stamp"])
    )
    return (
        rows.join(texts, ["hash", "stamp"], "left")
        .withColumn("split_by", F.coalesce("own", "split_by"))
        .drop("own")
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay when of equal texts only one is kept; all columns as they were."""
    return rows_of(docs, exact_duplicates(docs, id_col, text_col), id_col, text_col)


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stays for it, its group's size and its content digest."""
    return exact_duplicates(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("sha256").alias("text_sha256")
    )
