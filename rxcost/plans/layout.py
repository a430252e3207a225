"""Silver quotes laid out in files so that looking up one plan, or one drug, reads only a few of them.

A table sorted by plan spreads every drug over all files. Here the rows are cut into slabs by plan and each slab into
files by drug, so a file covers a short range of both columns and readers skip the others by their stored minima and maxima.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxcost.plans.common import store_for
from rxcost.plans.silver import quotes_silver_from
from rxcost.sources.store import ensure_checkpoint_dir

TABLE = "quotes_by_plan_and_drug"
LOOKUPS = ("plan_id", "ndc")
FILES = 64
# A value's rows are numbered in this many parts, so that a common value keeps no single task busy.
PARTS = 64


def cut_evenly(rows: DataFrame, within: list[str], column: str, pieces: int, out: str) -> DataFrame:
    """Number ``pieces`` equal runs of the rows in order of ``column``, separately for each group of ``within``.

    Rows are counted per value and part first; only these counts are ordered as a whole.
    """
    parted = rows.withColumn("__part", F.pmod("__mark", F.lit(PARTS)))
    key = [*within, column, "__part"]
    counts = parted.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*within)
    before = F.sum("n").over(group.orderBy(column, "__part").rowsBetween(Window.unboundedPreceding, -1))
    places = counts.select(*[F.col(k).alias(f"__at_{k}") for k in key], F.coalesce(before, F.lit(0)).alias("__start"), F.sum("n").over(group).alias("__total"))
    numbered = parted.withColumn("__row", F.row_number().over(Window.partitionBy(*key).orderBy("__mark")) - 1)
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__at_{k}")) for k in key])
    place = F.floor((F.col("__start") + F.col("__row")) * pieces / F.col("__total")).cast("int")
    return numbered.join(places, same).withColumn(out, place).select(*rows.columns, out)


def laid_out(rows: DataFrame, files: int = FILES) -> DataFrame:
    """The same rows in ``files`` partitions, each with a short range of plans and of drugs. ``files`` is a square number."""
    side = math.isqrt(files)
    marked = rows.withColumn("__mark", F.xxhash64(*rows.columns))
    slabs = cut_evenly(marked.withColumn("__all", F.lit(0)), ["__all"], LOOKUPS[0], side, "__slab")
    cells = cut_evenly(slabs, ["__slab"], LOOKUPS[1], side, "__cell")
    return cells.repartitionById(files, F.col("__slab") * side + F.col("__cell")).select(*rows.columns)


def files_read(table: DataFrame) -> DataFrame:
    """For each lookup column: its distinct values, the table's files, and how many of them may hold a value on average."""
    ranges = [f(c).alias(f"{f.__name__}_{c}") for c in LOOKUPS for f in (F.min, F.max)]
    files = table.groupBy(F.input_file_name().alias("file")).agg(*ranges).collect()  # one row for each file
    reports = []
    for c in LOOKUPS:
        held = [(f[f"min_{c}"], f[f"max_{c}"]) for f in files if f[f"min_{c}"] is not None]
        reads = reduce(lambda a, b: a + b, [F.col(c).between(low, high).cast("int") for low, high in held], F.lit(0))
        values = table.where(F.col(c).isNotNull()).select(c).distinct()
        reports.append(
            values.agg(F.count(F.lit(1)).alias("lookup_values"), F.avg(reads).alias("avg_files_read")).select(
                F.lit(c).alias("lookup_column"), "lookup_values", F.lit(len(files)).alias("files"), "avg_files_read"
            )
        )
    return reduce(DataFrame.unionByName, reports)


def quote_lookup_layout(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Replace the silver table ``quotes_by_plan_and_drug`` and report how many files a lookup reads."""
    ensure_checkpoint_dir(spark)
    store = store_for(spark, raw_dir)
    store.write(laid_out(quotes_silver_from(spark, raw_dir).checkpoint()), "silver", TABLE)
    return files_read(store.read("silver", TABLE))
