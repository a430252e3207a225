"""Audit call-log analytics: service latency percentiles and per-transaction trail completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcost.plans.common import landing

PERCENTILE_ACCURACY = 10000


def latency_percentiles(events: DataFrame) -> DataFrame:
    """Per (source_system, event_type): exact event count and max, approximate p50/p95/p99 latency.

    Copies of an event are removed first; percentiles come from Spark's
    mergeable quantile sketch (rank error about 1/10000), so no group is sorted
    in one task.
    """
    e = events.where(F.col("audit_event_id").isNotNull()).dropDuplicates(["audit_event_id"]).where(
        F.col("latency_ms").isNotNull()
    )
    pct = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    agg = e.groupBy("source_system", "event_type").agg(
        F.count(F.lit(1)).alias("events"), pct.alias("__p"), F.max("latency_ms").alias("max_ms")
    )
    return agg.select(
        "source_system",
        "event_type",
        "events",
        F.col("__p")[0].cast("int").alias("p50_ms"),
        F.col("__p")[1].cast("int").alias("p95_ms"),
        F.col("__p")[2].cast("int").alias("p99_ms"),
        F.col("max_ms").cast("int").alias("max_ms"),
    )


def trail_completeness(events: DataFrame) -> DataFrame:
    """Per transaction: request, response and error events, first and last time, elapsed ms, retries.

    Events are hash-partitioned by transaction once; removing copies (by
    transaction and event id, which equals removing them by event id since copies
    are identical) and the per-transaction aggregate then reuse that partitioning
    instead of shuffling twice.
    """
    e = (
        events.where(F.col("transaction_id").isNotNull())
        .repartition("transaction_id")
        .dropDuplicates(["transaction_id", "audit_event_id"])
    )
    t = F.col("event_type")
    agg = e.groupBy("transaction_id").agg(
        F.count_if(t == "REQUEST_RECEIVED").alias("received_events"),
        F.count_if(t == "RESPONSE_SENT").alias("response_events"),
        F.count_if(t == "ERROR").alias("error_events"),
        F.min("event_timestamp_utc").alias("first_event_ts"),
        F.max("event_timestamp_utc").alias("last_event_ts"),
        F.max("retry_count").alias("max_retry_count"),
    )
    elapsed = (F.unix_micros("last_event_ts") - F.unix_micros("first_event_ts")) / F.lit(1000)
    return agg.select(
        "transaction_id",
        "received_events",
        "response_events",
        "error_events",
        "first_event_ts",
        "last_event_ts",
        F.floor(elapsed).cast("bigint").alias("elapsed_ms"),
        "max_retry_count",
        ((F.col("received_events") >= 1) & (F.col("response_events") >= 1)).alias("complete"),
    )


def audit_latency_percentiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate latency percentiles per source system and event type."""
    return latency_percentiles(landing(spark, raw_dir).read("audit_event"))


def audit_trail_completeness(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Whether each transaction's audit trail shows both request and response."""
    return trail_completeness(landing(spark, raw_dir).read("audit_event"))


# --- reference SQL (DuckDB) -------------------------------------------------------------------

TRAIL_COMPLETENESS_SQL = """
WITH e AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY audit_event_id) AS rn FROM audit_event
  ) WHERE rn = 1 AND transaction_id IS NOT NULL
),
a AS (
  SELECT transaction_id,
    count(*) FILTER (WHERE event_type = 'REQUEST_RECEIVED') AS received_events,
    count(*) FILTER (WHERE event_type = 'RESPONSE_SENT') AS response_events,
    count(*) FILTER (WHERE event_type = 'ERROR') AS error_events,
    min(event_timestamp_utc AT TIME ZONE 'UTC') AS first_event_ts,
    max(event_timestamp_utc AT TIME ZONE 'UTC') AS last_event_ts,
    max(retry_count) AS max_retry_count
  FROM e GROUP BY transaction_id
)
SELECT transaction_id, received_events, response_events, error_events, first_event_ts, last_event_ts,
  (epoch_us(last_event_ts) - epoch_us(first_event_ts)) // 1000 AS elapsed_ms, max_retry_count,
  received_events >= 1 AND response_events >= 1 AS complete
FROM a
"""
