"""CSV deliveries that may hold broken records: load what is readable, keep the rest aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxcost.schemas import LANDING_SCHEMAS
from rxcost.sources.landing import csv_options
from rxcost.sources.store import ensure_checkpoint_dir, use_utc


def read_csv_delivery(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Read a headed CSV under declared types and set unreadable records aside instead of failing.

    Columns are bound by name; undeclared ones are text. Returns the good rows and the rejected records: each one whole
    as delivered (``record``) with its ``reason``, ``fields`` for a wrong number of fields, ``number`` for a value that
    does not fit its column's type. All files of a delivery must share one header.
    """
    names = spark.read.options(**csv_options()).csv(path).columns
    declared = {f.name.lower(): f.dataType for f in schema.fields}
    fields = [T.StructField(n, declared.get(n.lower(), T.StringType())) for n in names]
    checked = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "__record"}
    record = T.StructField("__record", T.StringType())
    ensure_checkpoint_dir(spark)
    rows = (
        spark.read.options(**csv_options(), **checked, enforceSchema=False, columnPruning=False)
        .schema(T.StructType([*fields, record]))
        .csv(path)
        .checkpoint()  # parsed once and whole: Spark checks only values of columns that are read
    )
    as_text = ", ".join(f"c{i} STRING" for i in range(len(names))) + ", __record STRING"
    again = F.from_csv("__record", as_text, {**checked, "escape": '"'})
    reason = F.when(again["__record"].isNotNull(), "fields").otherwise("number")
    bad = F.col("__record").isNotNull()
    return rows.where(~bad).drop("__record"), rows.where(bad).select(F.col("__record").alias("record"), reason.alias("reason"))


def ingest_delivery(spark: SparkSession, path: str, store, table: str) -> DataFrame:
    """Load one CSV delivery of a raw table into bronze under its declared types, and return the loaded rows.

    Unreadable records go whole to ``<table>_rejected`` with their reason; ``<table>_delivery`` holds the number of
    loaded and rejected records. All three tables are replaced.
    """
    use_utc(spark)
    schema = LANDING_SCHEMAS[table]
    rows, rejected = read_csv_delivery(spark, path, schema)
    declared = [f.name for f in schema.fields if f.name in rows.columns]
    store.write(rows.select(*declared, *[c for c in rows.columns if c not in declared]), "bronze", table)
    store.write(rejected, "bronze", f"{table}_rejected")
    loaded = store.read("bronze", table)
    counts = [(name, store.read("bronze", t).count()) for name, t in (("loaded", table), ("rejected", f"{table}_rejected"))]
    store.write(spark.createDataFrame(counts, "outcome STRING, records BIGINT"), "bronze", f"{table}_delivery")
    return loaded
