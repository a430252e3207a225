"""Prepare a training corpus from ``documents``: filter, deduplicate, mix and pack.

``STAGES`` lists the stages in order. Each takes (spark, docs, folder) and returns what it keeps as rows
like those of ``documents``; the last returns the packed sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rxcost.llm.common import read_table
from rxcost.llm.exact_dedup import drop_exact_duplicates
from rxcost.llm.language import keep_identified
from rxcost.llm.mixing import mixed_documents
from rxcost.llm.packing import pack_documents
from rxcost.llm.simhash import drop_near_duplicates
from rxcost.sources.store import shared_dir


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language the identifier accepts."""
    return keep_identified(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with equal text."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their places in packed sequences."""
    return pack_documents(docs)


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", drop_copies),
    ("near deduplication", drop_near_copies),
    ("source mixing", mix),
    ("sequence packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each stage's rows to the shared folder before the next reads them."""
    base = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    rows = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        target = f"{base}/{number}"
        stage(spark, rows, folder).write.parquet(target)
        rows = spark.read.parquet(target)
    return rows
