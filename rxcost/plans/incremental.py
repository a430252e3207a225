"""Keyed incremental upsert of delivered quote files without a transactional table format.

Each run takes the files that no commit covers yet, writes their rows as one change set
(``changes/batch=N``) and then records the files in a commit log (``commits/batch=N``). The keyed target is
the latest delivery per transaction: the one in the newest file, then the last row there. It is kept as a snapshot;
later change sets are merged into the last snapshot, so older ones are not read again. Old snapshots and change sets
stay until the operator of the store removes them.

* A file is known by its path and modification time, so a rewritten file is a new delivery.
* A run that stops before its commit leaves the files uncommitted; the next run takes them again and
  replaces the unfinished change set.
* A run is one job over all new files, however many rows they hold; files can be taken in smaller batches,
  and the batch size may change at any time, because commits name files, not row numbers.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcost.functions import parse_iso_utc
from rxcost.plans.common import landing, store_for
from rxcost.plans.silver import ISO_UTC_PARSE_SQL, QUOTE_DEDUP_SQL
from rxcost.schemas import QUOTE_RAW_COLUMNS
from rxcost.sources.store import ensure_checkpoint_dir

# Version of the change-set and commit-log layout; a new layout starts a fresh folder.
LAYOUT_VERSION = 3
# Where a row was delivered, the later delivery last in order.
ORIGIN = ("__modified", "__file", "__row")
COMMIT_SCHEMA = "__file STRING, __modified TIMESTAMP, batch INT"

TARGET_SCHEMA = (
    "transaction_id STRING, patient_plan_type STRING, plan_id STRING, drug_ndc STRING, pharmacy_type STRING, "
    "requested_dosage STRING, requested_quantity INT, price_quote DECIMAL(12,2), prior_auth_required STRING, "
    "step_therapy_flag STRING, deductible_remaining DECIMAL(12,2), oop_remaining DECIMAL(12,2), "
    "response_timestamp_utc TIMESTAMP"
)


def conform_quotes(quotes: DataFrame) -> DataFrame:
    """Quote columns as in the target, the response time parsed as UTC, with each row's origin."""
    parsed = parse_iso_utc("response_timestamp_utc").alias("response_timestamp_utc")
    return quotes.select(*[parsed if c == "response_timestamp_utc" else F.col(c) for c in QUOTE_RAW_COLUMNS], *ORIGIN)


def latest_per_key(changes: DataFrame, key: str = "transaction_id") -> DataFrame:
    """The last delivery of each non-null key, with its origin: newest file, then file name, then place in the file."""
    values = [c for c in QUOTE_RAW_COLUMNS if c != key]
    best = changes.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.struct(*ORIGIN, *values)).alias("__r"))
    return best.select(*[F.col(c if c == key else f"__r.{c}").alias(c) for c in (*QUOTE_RAW_COLUMNS, *ORIGIN)])


def committed_files(spark: SparkSession, base: str) -> DataFrame:
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(f"{base}/commits")
    except AnalysisException:
        return spark.createDataFrame([], COMMIT_SCHEMA)


def upsert_quotes(
    spark: SparkSession, quotes: DataFrame, base: str, batch_files: int | None = None, stop_after: int | None = None
) -> DataFrame:
    """Upsert all quotes of files not yet committed under ``base`` and return the keyed target.

    ``quotes`` comes from ``Landing.read_with_origin``. ``batch_files`` limits the files of one batch; ``stop_after``
    ends the run after that many batches, and calling again goes on from there.
    """
    ensure_checkpoint_dir(spark)
    files = quotes.select("__file", "__modified").distinct()
    applied = 0
    while stop_after is None or applied < stop_after:
        log = committed_files(spark, base)
        new = files.join(log, ["__file", "__modified"], "left_anti")
        if batch_files is not None:
            new = new.orderBy("__modified", "__file").limit(batch_files)
        new = new.checkpoint()  # the files of this batch, whatever arrives meanwhile
        if new.isEmpty():
            break
        batch = (log.agg(F.max("batch")).first()[0] or 0) + 1
        rows = conform_quotes(quotes.join(new, ["__file", "__modified"], "left_semi"))
        rows.write.mode("overwrite").parquet(f"{base}/changes/batch={batch}")
        new.coalesce(1).write.mode("overwrite").parquet(f"{base}/commits/batch={batch}")
        applied += 1
    return compact(spark, base)


def snapshots(spark: SparkSession, base: str) -> list[int]:
    """The batches up to which snapshots exist, the last one first."""
    try:
        found = spark.read.parquet(f"{base}/snapshots").select("upto").distinct().collect()
    except AnalysisException:
        return []
    return sorted((row.upto for row in found), reverse=True)


def compact(spark: SparkSession, base: str) -> DataFrame:
    """The keyed target after all committed batches: the last snapshot with the change sets since then merged in."""
    last = committed_files(spark, base).agg(F.max("batch")).first()[0]
    if last is None:
        return spark.createDataFrame([], TARGET_SCHEMA)
    before = next(iter(snapshots(spark, base)), 0)
    if before < last:
        changes = spark.read.parquet(*[f"{base}/changes/batch={b}" for b in range(before + 1, last + 1)])
        if before:
            changes = changes.unionByName(spark.read.parquet(f"{base}/snapshots/upto={before}"))
        latest_per_key(changes).write.mode("overwrite").parquet(f"{base}/snapshots/upto={last}")
    return spark.read.parquet(f"{base}/snapshots/upto={last}").select(*QUOTE_RAW_COLUMNS)


def quote_incremental_upsert(spark: SparkSession, raw_dir: str, batch_files: int | None = None) -> DataFrame:
    """Merge newly delivered quote files into the keyed silver ``quote_upsert`` table and return it."""
    quotes = landing(spark, raw_dir).read_with_origin("fact_price_quote")
    base = f"{store_for(spark, raw_dir).location('silver', 'quote_upsert')}-v{LAYOUT_VERSION}"
    return upsert_quotes(spark, quotes, base, batch_files)


# --- reference SQL (DuckDB) -------------------------------------------------------------------

UPSERT_TARGET_SQL = f"""
SELECT * REPLACE ({ISO_UTC_PARSE_SQL.format(c='response_timestamp_utc')} AS response_timestamp_utc)
FROM ({QUOTE_DEDUP_SQL})
"""
