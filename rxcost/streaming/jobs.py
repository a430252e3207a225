"""Structured Streaming jobs over arriving quotes and audit events.

Each job reads its raw table as a stream of arriving files, keeps its progress
and operator state in a checkpoint under the shared folder, and runs until all
available input is processed (``availableNow``), so it can be scheduled like a
batch job yet resumes exactly where it stopped. Stopping and restarting at any
point yields the same final table:

* row-level sinks use the Parquet file sink, whose commit log makes each
  micro-batch's output visible exactly once;
* aggregate sinks get one folder per micro-batch with only the windows that
  changed in it; a replayed batch replaces its own folder, and readers take
  each window from its latest batch.

Dropping re-delivered copies "however late" needs state for every key ever
seen, so the RocksDB state store is used, keeping that state on executor disks
rather than in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcost.functions import high_cost_flag, mean_double, parse_iso_utc
from rxcost.plans.common import landing, store_for
from rxcost.plans.silver import ISO_UTC_PARSE_SQL, PRICE_QUOTE_SILVER_SQL, QUOTE_DEDUP_SQL, price_quote_silver
from rxcost.schemas import AUDIT_RAW_COLUMNS

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"

# Version of the jobs' state layout: checkpoints and sinks live in folders named with it, so a job whose
# state or output schema changes starts fresh instead of meeting incompatible state.
STATE_VERSION = 1
WINDOWS_VERSION = 2

# Lateness the windowed KPIs accept, plus a day of margin for arrival jitter.
QUOTE_LATENESS = "5 days"
AUDIT_LATENESS = "4 days"


def _prefer_rocksdb(spark: SparkSession) -> None:
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    if spark.conf.get(STATE_PROVIDER_CONF, default) == default:
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)


def _folders(
    spark: SparkSession, raw_dir: str, source: str, name: str, layer: str, table: str, layout: int = STATE_VERSION
) -> tuple[str, str]:
    """Folders of a job's result and of its state.

    A stream never reads a path twice, so a source that is rewritten as one file gets fresh folders with
    each delivery; a source that grows by files keeps its own.
    """
    version = f"v{layout}{landing(spark, raw_dir).version(source)}"
    store = store_for(spark, raw_dir)
    return f"{store.location(layer, table)}-{version}", f"{store.base}/_checkpoints/{name}-{version}"


def _run_file_sink(stream: DataFrame, target: str, checkpoint: str, name: str) -> None:
    query = (
        stream.writeStream.format("parquet")
        .queryName(name)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(target)
    )
    query.awaitTermination()


def _run_changed_windows(agg: DataFrame, target: str, checkpoint: str, name: str) -> DataFrame:
    """Store the windows each micro-batch changes, and return every window as it stands now.

    A batch changes few windows, however long the table's history, so each makes one small file.
    """
    def store_changes(batch: DataFrame, batch_id: int) -> None:
        batch.repartition(1).write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    query = (
        agg.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .foreachBatch(store_changes)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    changes = agg.sparkSession.read.parquet(target)
    window = changes.columns[:2]  # the window and what it is counted by
    latest = changes.groupBy(*window).agg(F.max_by(F.struct(*changes.columns[2:-1]), "batch").alias("now"))
    return latest.select(*window, "now.*")


# --- stream transforms ------------------------------------------------------------------------


def conform_quote_stream(quotes: DataFrame, plans: DataFrame, drugs: DataFrame) -> DataFrame:
    """Silver quotes from a quote stream: copies dropped by transaction id however late, then conformed."""
    first = quotes.where(F.col("transaction_id").isNotNull()).dropDuplicates(["transaction_id"])
    return price_quote_silver(first, plans, drugs)


def hourly_quote_kpis(quotes: DataFrame, lateness: str = QUOTE_LATENESS) -> DataFrame:
    """Hourly per-plan-type quote KPIs over a stream; copies count once, late quotes update their hour."""
    q = (
        quotes.withColumn("__ts", parse_iso_utc("response_timestamp_utc"))
        .where(F.col("__ts").isNotNull() & F.col("transaction_id").isNotNull())
        .withWatermark("__ts", lateness)
        .dropDuplicatesWithinWatermark(["transaction_id"])
    )
    return q.groupBy(F.window("__ts", "1 hour").alias("w"), "patient_plan_type").agg(
        F.count(F.lit(1)).alias("quotes"),
        mean_double("price_quote").alias("avg_price_quote"),
        F.count_if(high_cost_flag("price_quote") == "Y").alias("high_cost_quotes"),
    )


def first_audit_events(events: DataFrame) -> DataFrame:
    """The audit stream with re-delivered events dropped by id, however late the copy arrives."""
    return (
        events.where(F.col("audit_event_id").isNotNull())
        .dropDuplicates(["audit_event_id"])
        .select(*AUDIT_RAW_COLUMNS)
    )


def error_rate_windows(events: DataFrame, lateness: str = AUDIT_LATENESS) -> DataFrame:
    """Five-minute error counts per source system over an audit stream; copies count once."""
    e = (
        events.where(F.col("audit_event_id").isNotNull() & F.col("event_timestamp_utc").isNotNull())
        .withWatermark("event_timestamp_utc", lateness)
        .dropDuplicatesWithinWatermark(["audit_event_id"])
    )
    return e.groupBy(F.window("event_timestamp_utc", "5 minutes").alias("w"), "source_system").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_type") == "ERROR").alias("errors")
    )


# --- jobs over a raw landing ------------------------------------------------------------------


def quote_stream_to_silver(spark: SparkSession, raw_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuously conform arriving quotes into silver ``fact_price_quote_stream``; returns the table."""
    _prefer_rocksdb(spark)
    raw = landing(spark, raw_dir)
    stream = conform_quote_stream(
        raw.stream("fact_price_quote", max_files_per_trigger), raw.read("dim_plan"), raw.read("dim_drug")
    )
    target, state = _folders(spark, raw_dir, "fact_price_quote", "quote_stream_to_silver", "silver", "fact_price_quote_stream")
    _run_file_sink(stream, target, state, "quote_stream_to_silver")
    return spark.read.parquet(target)


def quote_stream_kpis(spark: SparkSession, raw_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly OOP KPIs per plan type maintained over the quote stream; returns gold ``hourly_quote_kpis``."""
    _prefer_rocksdb(spark)
    raw = landing(spark, raw_dir)
    agg = hourly_quote_kpis(raw.stream("fact_price_quote", max_files_per_trigger))
    target, state = _folders(spark, raw_dir, "fact_price_quote", "quote_stream_kpis", "gold", "hourly_quote_kpis", WINDOWS_VERSION)
    return _run_changed_windows(agg, target, state, "quote_stream_kpis").select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "patient_plan_type",
        "quotes",
        "avg_price_quote",
        "high_cost_quotes",
    )


def audit_stream_ingest(spark: SparkSession, raw_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Land the audit call log into silver ``audit_event_silver`` without copies; returns the table."""
    _prefer_rocksdb(spark)
    raw = landing(spark, raw_dir)
    stream = first_audit_events(raw.stream("audit_event", max_files_per_trigger))
    target, state = _folders(spark, raw_dir, "audit_event", "audit_stream_ingest", "silver", "audit_event_silver")
    _run_file_sink(stream, target, state, "audit_stream_ingest")
    return spark.read.parquet(target)


def audit_error_rate_windows(
    spark: SparkSession, raw_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Five-minute error rates per source system over the audit stream; returns gold ``audit_error_rates``."""
    _prefer_rocksdb(spark)
    raw = landing(spark, raw_dir)
    agg = error_rate_windows(raw.stream("audit_event", max_files_per_trigger))
    target, state = _folders(spark, raw_dir, "audit_event", "audit_error_rate_windows", "gold", "audit_error_rates", WINDOWS_VERSION)
    return _run_changed_windows(agg, target, state, "audit_error_rates").select(
        F.col("w.start").alias("window_start"),
        "source_system",
        "events",
        "errors",
        (F.col("errors").cast("double") / F.col("events").cast("double")).alias("error_rate"),
    )


# --- reference SQL (DuckDB) -------------------------------------------------------------------

AUDIT_STREAM_INGEST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY audit_event_id) AS rn FROM audit_event WHERE audit_event_id IS NOT NULL
) WHERE rn = 1
"""

AUDIT_ERROR_RATES_SQL = f"""
WITH e AS ({AUDIT_STREAM_INGEST_SQL}),
w AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, event_timestamp_utc AT TIME ZONE 'UTC') AS window_start, source_system,
    count(*) AS events, count(*) FILTER (WHERE event_type = 'ERROR') AS errors
  FROM e WHERE event_timestamp_utc IS NOT NULL GROUP BY 1, 2
)
SELECT window_start, source_system, events, errors, errors::DOUBLE / events AS error_rate FROM w
"""

QUOTE_STREAM_SILVER_SQL = PRICE_QUOTE_SILVER_SQL.replace(
    "FROM fact_price_quote q", f"FROM ({QUOTE_DEDUP_SQL}) q"
)

HOURLY_QUOTE_KPIS_SQL = f"""
WITH q AS (
  SELECT *, {ISO_UTC_PARSE_SQL.format(c='response_timestamp_utc')} AS ts FROM ({QUOTE_DEDUP_SQL})
)
SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
  patient_plan_type, count(*) AS quotes, sum(price_quote)::DOUBLE / count(price_quote) AS avg_price_quote,
  count(*) FILTER (WHERE price_quote >= 100) AS high_cost_quotes
FROM q WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""
