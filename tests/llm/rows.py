"""Small tables of invented texts for the tests, odd rows included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, row string"


def documents(spark: SparkSession, texts: list, ids: list | None = None, langs=None, sources=None) -> DataFrame:
    """Rows like those of the documents table, with two more columns whose names operators use themselves."""
    ids = range(1, len(texts) + 1) if ids is None else ids
    langs = langs or ["en"] * len(texts)
    sources = sources or ["a"] * len(texts)
    rows = [
        (i, t, la, s, None if t is None else len(t), None, "own") for i, t, la, s in zip(ids, texts, langs, sources)
    ]
    return spark.createDataFrame(rows, DOCUMENTS)
