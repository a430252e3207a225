"""Gap-based sessionization that stays parallel for a very active key.

A plain window over each key puts all of a key's events in one task. Here the
timeline is cut into fixed buckets (a UTC day by default): events are ordered
only within (key, bucket), and the one fact that crosses a bucket boundary (the
start of a session that goes on) comes from a per-bucket summary, which has at
most one row per key and day. The result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def assign_sessions(
    events: DataFrame,
    key: str,
    ts: str,
    gap_seconds: int,
    bucket_seconds: int = 86400,
    out: str = "session_start",
) -> DataFrame:
    """Add ``out``: the start time of each event's session.

    Per key in time order, a session starts at the first event and at every
    event more than ``gap_seconds`` after the previous one; a gap of exactly
    ``gap_seconds`` continues the session. Events with a null key or time must be
    filtered out beforehand.
    """
    gap = F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")
    e = events.withColumn("__b", F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_seconds * 1_000_000)))
    in_bucket = Window.partitionBy(key, "__b").orderBy(F.col(ts))
    prev = F.lag(F.col(ts)).over(in_bucket)
    begins = F.when(prev.isNull() | (F.col(ts) > prev + gap), F.col(ts))
    so_far = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    e = e.withColumn("__begins", begins).withColumn("__start", F.max("__begins").over(so_far))

    # A bucket's first session goes on from earlier buckets if it begins within the gap; its start is then the
    # last one found before that was not itself carried over.
    over_buckets = Window.partitionBy(key).orderBy("__b")
    ends = e.groupBy(key, "__b").agg(F.min(ts).alias("__first"), F.max(ts).alias("__last"), F.max("__start").alias("__latest"))
    carried = F.coalesce(F.col("__first") <= F.lag("__last").over(over_buckets) + gap, F.lit(False))
    ends = ends.withColumn("__carried", carried)
    known = F.when(~F.col("__carried") | (F.col("__latest") > F.col("__first")), F.col("__latest"))
    earlier = over_buckets.rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.withColumn("__carry", F.last(known, ignorenulls=True).over(earlier)).where("__carried")
    e = e.join(ends.select(key, "__b", "__first", "__carry"), [key, "__b"], "left")
    start = F.when(F.col("__start") == F.col("__first"), F.col("__carry")).otherwise(F.col("__start"))
    return e.withColumn(out, F.coalesce(start, F.col("__start"))).drop("__b", "__begins", "__start", "__first", "__carry")
