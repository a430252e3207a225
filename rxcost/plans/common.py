"""Helpers shared by the jobs: opening the raw landing and the default layer store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxcost.sources.landing import Landing
from rxcost.sources.store import PathStore, default_store_dir, use_utc


class Skipped(Exception):
    """A job's input lacks what it needs; the refresh reports the table as skipped."""


# Session setting: false where no text in CSV landings holds a line break, so that Spark may split large files.
LINE_BREAKS_CONF = "rxcost.csv.line_breaks"


def landing(spark: SparkSession, raw_dir: str) -> Landing:
    """The raw landing at ``raw_dir``, with the session pinned to UTC."""
    use_utc(spark)
    return Landing(spark, raw_dir, line_breaks=spark.conf.get(LINE_BREAKS_CONF, "true").lower() != "false")


def store_for(spark: SparkSession, raw_dir: str) -> PathStore:
    """The layer store that jobs over ``raw_dir`` write to (under the shared folder)."""
    return PathStore(spark, default_store_dir(spark, raw_dir))


def publish(spark: SparkSession, raw_dir: str, df: DataFrame, layer: str, table: str, partition_by=()) -> DataFrame:
    """Replace ``layer.table`` in the default store with ``df`` and return the written table."""
    store = store_for(spark, raw_dir)
    store.write(df, layer, table, partition_by)
    return store.read(layer, table)
