"""Running totals that stay parallel when one key holds a large share of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[Column],
    value: str,
    out: str = "running_total",
) -> DataFrame:
    """Add ``out``: the cumulative sum of ``value`` per ``keys`` in ``order``.

    ``bucket`` must be non-decreasing along ``order`` (for example the month of
    the timestamp that leads the order). Rows are summed within (keys, bucket)
    in parallel; each bucket's offset is the sum of all earlier buckets of the
    key, taken from a per-bucket total table with one row per key and bucket.
    The result equals one window over each whole key.
    """
    keys = list(keys)
    b = df.withColumn("__bucket", bucket)
    local = Window.partitionBy(*keys, "__bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    b = b.withColumn("__local", F.sum(value).over(local))
    totals = b.groupBy(*keys, "__bucket").agg(F.sum(value).alias("__bucket_total"))
    earlier = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__offset", F.sum("__bucket_total").over(earlier)).drop("__bucket_total")
    joined = b.join(offsets, [*keys, "__bucket"], "inner")
    zero = F.lit(0).cast(joined.schema["__local"].dataType)
    return joined.withColumn(out, F.col("__local") + F.coalesce(F.col("__offset"), zero)).drop(
        "__bucket", "__local", "__offset"
    )
