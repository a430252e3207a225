"""Streaming and incremental jobs: final tables, and restarts that neither lose nor repeat rows."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rxcost.plans import incremental
from rxcost.sources.landing import Landing
from rxcost.streaming import jobs
from tests.compare import assert_same


@pytest.fixture(scope="module")
def split_landing(spark, sf_dir):
    """A landing where quotes and audit events arrive as four files in arrival order, one per micro-batch."""
    base = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    for table in ("fact_price_quote", "audit_event"):
        df = spark.read.parquet(os.path.join(sf_dir, f"{table}.parquet")).withColumn(
            "__i", F.col("_metadata.row_index")
        )
        n = df.count()
        for part in range(4):
            chunk = df.where((F.col("__i") >= part * n // 4) & (F.col("__i") < (part + 1) * n // 4)).drop("__i")
            chunk.coalesce(1).write.mode("append").parquet(os.path.join(base, f"{table}.parquet"))
    for table in ("dim_plan", "dim_drug"):
        spark.read.parquet(os.path.join(sf_dir, f"{table}.parquet")).write.mode("overwrite").parquet(
            os.path.join(base, f"{table}.parquet")
        )
    return base


def test_quote_stream_to_silver(spark, sf_dir, duck):
    assert_same(jobs.quote_stream_to_silver(spark, sf_dir), duck, jobs.QUOTE_STREAM_SILVER_SQL)


def test_quote_stream_kpis(spark, sf_dir, duck):
    assert_same(jobs.quote_stream_kpis(spark, sf_dir), duck, jobs.HOURLY_QUOTE_KPIS_SQL)


def test_audit_stream_ingest(spark, sf_dir, duck):
    assert_same(jobs.audit_stream_ingest(spark, sf_dir), duck, jobs.AUDIT_STREAM_INGEST_SQL)


def test_audit_error_rate_windows(spark, sf_dir, duck):
    assert_same(jobs.audit_error_rate_windows(spark, sf_dir), duck, jobs.AUDIT_ERROR_RATES_SQL)


def test_stream_restart_after_each_file_gives_same_table(spark, duck, split_landing):
    """Stopping after every micro-batch and restarting ends with the table a single run gives."""
    for _ in range(5):
        out = jobs.quote_stream_to_silver(spark, split_landing, max_files_per_trigger=1)
    assert_same(out, duck, jobs.QUOTE_STREAM_SILVER_SQL)
    for _ in range(5):
        audit = jobs.audit_stream_ingest(spark, split_landing, max_files_per_trigger=1)
    assert_same(audit, duck, jobs.AUDIT_STREAM_INGEST_SQL)
    for _ in range(2):
        kpis = jobs.quote_stream_kpis(spark, split_landing, max_files_per_trigger=1)
        assert_same(kpis, duck, jobs.HOURLY_QUOTE_KPIS_SQL)


def test_upsert_matches_reference(spark, sf_dir, duck):
    assert_same(incremental.quote_incremental_upsert(spark, sf_dir), duck, incremental.UPSERT_TARGET_SQL)


def copy_part(spark, source, target, number):
    """Deliver one more file of the split landing."""
    os.makedirs(target, exist_ok=True)
    name = sorted(f for f in os.listdir(source) if f.endswith(".parquet"))[number]
    shutil.copy(os.path.join(source, name), os.path.join(target, f"{number}-{name}"))


def test_upsert_takes_new_files_and_any_batch_size(spark, duck, split_landing):
    """Files arrive between runs, the batch size changes half way, and a lost commit is taken again."""
    landed, base = (tempfile.mkdtemp(prefix="upsert-", dir="/tmp") for _ in range(2))
    source, table = (os.path.join(d, "fact_price_quote.parquet") for d in (split_landing, landed))

    def run(*options):
        return incremental.upsert_quotes(spark, Landing(spark, landed).read_with_origin("fact_price_quote"), base, *options)

    copy_part(spark, source, table, 0)
    first = run().count()
    for number in (1, 2):
        copy_part(spark, source, table, number)
    second = run(1, 1).count()
    assert first < second < run(2).count()
    copy_part(spark, source, table, 3)
    rows = incremental.conform_quotes(Landing(spark, landed).read_with_origin("fact_price_quote"))
    rows.limit(5).write.parquet(f"{base}/changes/batch=4")  # a run that stopped before its commit
    assert_same(run(), duck, incremental.UPSERT_TARGET_SQL)
    assert_same(run(1), duck, incremental.UPSERT_TARGET_SQL)


def test_stream_reads_a_rewritten_single_file(spark, sf_dir, duck):
    landed = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    for table in ("dim_plan", "dim_drug"):
        shutil.copy(os.path.join(sf_dir, f"{table}.parquet"), landed)
    file = os.path.join(landed, "fact_price_quote.parquet")
    pq.write_table(pq.read_table(os.path.join(sf_dir, "fact_price_quote.parquet")).slice(0, 50), file)
    first = jobs.quote_stream_to_silver(spark, landed).count()
    shutil.copy(os.path.join(sf_dir, "fact_price_quote.parquet"), file)
    rewritten = jobs.quote_stream_to_silver(spark, landed)
    assert 0 < first < rewritten.count()
    assert_same(rewritten, duck, jobs.QUOTE_STREAM_SILVER_SQL)
