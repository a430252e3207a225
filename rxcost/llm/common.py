"""What several training-data operators share: reading tables, keeping intermediate results, choosing rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcost.sources.store import ensure_checkpoint_dir

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
# Rows of the table of slots in ``maybe_among``, two to this power.
LANE_BITS = 18


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def keep(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder, where a lost executor cannot take it along."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stamp(text: str | Column) -> Column:
    """Tells apart the rows that share one document id."""
    return F.xxhash64(text)


def maybe_among(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Add ``maybe`` to ``rows``: false where ``key`` (a 64-bit hash) is surely not in the one column of ``keys``.

    ``keys`` becomes a table of 2^24 slots, so every task receives at most 2^18 short rows, whatever the number of keys.
    With very many keys most rows are marked, which costs time but loses nothing.
    """
    lane = lambda c: F.pmod(c, F.lit(1 << LANE_BITS))
    bit = lambda c: F.shiftrightunsigned(c, 58).cast("int")
    own = F.col(keys.columns[0])
    lanes = keys.select(lane(own).alias("__lane"), F.call_function("shiftleft", F.lit(1).cast("long"), bit(own)).alias("b"))
    lanes = lanes.groupBy("__lane").agg(F.bit_or("b").alias("__bits"))
    found = F.call_function("shiftright", F.col("__bits"), bit(F.col(key))).bitwiseAND(F.lit(1)) == 1
    return (
        rows.withColumn("__lane", lane(F.col(key)))
        .join(F.broadcast(lanes), "__lane", "left")
        .withColumn("maybe", F.coalesce(found, F.lit(False)))
        .drop("__lane", "__bits")
    )


def rows_of(docs: DataFrame, verdicts: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` that stay by ``verdicts`` (``id``, ``stamp`` and ``kept`` of every row), all columns kept.

    Rows repeated with the same id and text collapse to one; if their other
    columns differ, the row with the smallest hash stays, so reruns agree. Only rows that go or are repeated, and a
    few that look like them, are moved; all others stay where they are read.
    """
    own = keep(
        verdicts.groupBy("id", "stamp").agg(F.count(F.lit(1)).alias("n"), F.bool_or("kept").alias("kept")).where("n > 1 OR NOT kept")
    )
    whole = docs.select(
        F.struct("*").alias("row"), F.col(id_col).alias("id"), stamp(F.col(text_col)).alias("stamp")
    )
    marked = maybe_among(whole.withColumn("key", F.xxhash64("id", "stamp")), "key", own.select(F.xxhash64("id", "stamp")))
    gone = own.where("NOT kept").select(F.col("id").alias("gone_id"), F.col("stamp").alias("gone_stamp"))
    left = (
        marked.where("maybe")
        .join(gone, F.col("id").eqNullSafe(F.col("gone_id")) & (F.col("stamp") == F.col("gone_stamp")), "left_anti")
        .groupBy("id", "stamp")
        .agg(F.min_by("row", F.xxhash64("row")).alias("row"))
    )
    return marked.where("NOT maybe").select("row.*").unionByName(left.select("row.*"))


def with_counts(rows: DataFrame, counts: DataFrame, key: str, weight: str, common: int = 10_000) -> DataFrame:
    """Join ``rows`` with ``counts`` (one row per key) so that no key is hot, however often it occurs.

    ``weight`` tells how many rows hold a key. At most ``common`` keys can hold more than their ``common``-th part of all
    rows; these are sent to every task, and only the others meet by a shuffle. Both tables are read twice.
    """
    total = counts.agg(F.sum(weight)).first()[0] or 0
    frequent = F.broadcast(counts.where(F.col(weight) > total / common))
    rest = rows.join(frequent.select(key), key, "left_anti").join(counts.where(F.col(weight) <= total / common), key)
    return rows.join(frequent, key).unionByName(rest)
