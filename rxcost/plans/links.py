"""Which columns hold another table's keys, found by comparing values instead of names."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxcost.plans.common import landing
from rxcost.schemas import RAW_TABLES
from rxcost.sources.store import ensure_checkpoint_dir

# First letter of a value, so that text never equals a number while integers of any width compare by value.
KINDS = {"string": "t", "int": "n", "bigint": "n"}


def value_counts(df: DataFrame, numbers: Mapping[str, int]) -> DataFrame:
    """How often each value occurs in each of the columns ``numbers`` names: ``column`` (its number), ``value``, ``n``.

    All columns are counted in one scan; a value that fills a column collapses before the shuffle.
    """
    kinds = dict(df.dtypes)
    cells = [
        F.struct(
            F.lit(number).alias("column"),
            F.concat(F.lit(KINDS[kinds[name]]), F.col(f"`{name}`").cast("string")).alias("value"),
        )
        for name, number in numbers.items()
    ]
    return (
        df.select(F.explode(F.array(*cells)).alias("cell"))
        .select("cell.*")
        .where("value IS NOT NULL")
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def value_links(tables: Mapping[str, DataFrame], key_percent: int = 90, match_percent: int = 90) -> DataFrame:
    """Columns whose values are found in a key-like column of another table, best parent first.

    A column is key-like if its distinct values number at least ``key_percent`` of its non-null rows. A link needs
    ``match_percent`` of the child's non-null rows, and at least one, to hold a value of the parent. Parents of one
    child rank by the share of their values that the child uses, then by matched rows, then by name.

    Columns meet value by value, and each holds a value once there, so no value is hot however often it occurs.
    """
    ensure_checkpoint_dir(next(iter(tables.values())).sparkSession)
    columns = [(table, name) for table, df in tables.items() for name, kind in df.dtypes if kind in KINDS]
    numbers = {table: {c: i for i, (t, c) in enumerate(columns) if t == table} for table in tables}
    counted = [value_counts(df, numbers[table]) for table, df in tables.items() if numbers[table]]
    counts = reduce(DataFrame.unionByName, counted).checkpoint()

    def name_of(number: str, part: int) -> Column:
        return F.get(F.array(*[F.lit(c[part]) for c in columns]), F.col(number))

    # One row per column of the tables, so always small.
    sizes = counts.groupBy("column").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("values"))
    keys = sizes.where(F.col("values") * 100 >= F.col("rows") * key_percent)
    parents = counts.join(F.broadcast(keys), "column").select(F.col("column").alias("parent"), "value")
    met = (
        counts.withColumnRenamed("column", "child")
        .join(parents, "value")
        .where(name_of("child", 0) != name_of("parent", 0))
        .groupBy("child", "parent")
        .agg(F.sum("n").alias("matched_rows"), F.count(F.lit(1)).alias("shared"))
    )
    links = (
        met.join(F.broadcast(sizes.select(F.col("column").alias("child"), F.col("rows").alias("child_rows"))), "child")
        .join(F.broadcast(sizes.select(F.col("column").alias("parent"), "values")), "parent")
        .where(F.col("matched_rows") * 100 >= F.col("child_rows") * match_percent)
        .select(
            name_of("child", 0).alias("child_table"),
            name_of("child", 1).alias("child_column"),
            name_of("parent", 0).alias("parent_table"),
            name_of("parent", 1).alias("parent_column"),
            "child_rows",
            "matched_rows",
            (F.col("matched_rows") / F.col("child_rows")).alias("match_share"),
            (F.col("shared") / F.col("values")).alias("parent_share"),
        )
    )
    best = Window.partitionBy("child_table", "child_column").orderBy(
        F.desc("parent_share"), F.desc("match_share"), "parent_table", "parent_column"
    )
    return links.withColumn("link_rank", F.row_number().over(best))


def table_link_discovery(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Links between all raw tables, found from their values."""
    raw = landing(spark, raw_dir)
    return value_links({table: raw.read(table) for table in RAW_TABLES})
