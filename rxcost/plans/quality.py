"""Data-quality checks over the raw tables: orphans, duplicate keys, schema drift, column profiles
and the identifier-column scrub.

Checks over many tables are built as one union of per-table aggregates, so a
single Spark job scans each table once and the driver only receives the small
report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcost.functions import drop_phi_columns, phi_columns
from rxcost.plans.common import landing, store_for
from rxcost.schemas import DOCUMENTED_SCHEMAS, RAW_TABLES

# (child table, child column, parent table, parent column) for each reference that should resolve.
REFERENCES = (
    ("fact_price_quote", "plan_id", "dim_plan", "plan_id"),
    ("fact_price_quote", "drug_ndc", "dim_drug", "ndc"),
    ("fact_price_quote", "transaction_id", "fact_rtpb_request", "transaction_id"),
    ("fact_covered_alternative", "transaction_id", "fact_price_quote", "transaction_id"),
    ("fact_covered_alternative", "alt_drug_ndc", "dim_drug", "ndc"),
    ("fact_rtpb_request", "member_sk", "dim_member", "member_sk"),
    ("fact_rtpb_request", "ndc", "dim_drug", "ndc"),
    ("fact_claim", "member_sk", "dim_member", "member_sk"),
    ("fact_claim", "plan_sk", "dim_plan", "plan_sk"),
    ("fact_claim", "pharmacy_sk", "dim_pharmacy", "pharmacy_sk"),
    ("fact_claim", "ndc", "dim_drug", "ndc"),
    ("pa_request", "transaction_id", "fact_price_quote", "transaction_id"),
    ("audit_event", "transaction_id", "fact_rtpb_request", "transaction_id"),
    ("dim_member", "plan_id", "dim_plan", "plan_id"),
)

# Natural and surrogate keys that each dimension promises to keep unique.
DIMENSION_KEYS = (
    ("dim_plan", "plan_sk"),
    ("dim_plan", "plan_id"),
    ("dim_drug", "drug_sk"),
    ("dim_drug", "ndc"),
    ("dim_member", "member_sk"),
    ("dim_member", "member_id"),
    ("dim_pharmacy", "pharmacy_sk"),
    ("dim_pharmacy", "pharmacy_id"),
    ("dim_prescriber", "prescriber_sk"),
    ("dim_prescriber", "prescriber_id"),
)

# Distinct-value sketches keep 2^13 buckets: about 1.15% relative standard error, so the 5% bound lies beyond four
# deviations; small counts are held exactly.
PROFILE_LG_K = 13


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def orphans_by_key(tables: dict[str, DataFrame], references) -> DataFrame:
    """Check ``references`` over one kind of key: rows and distinct non-null keys that match no parent row.

    Each column involved is read once. Its rows are counted per key, all columns side by side in one grouping,
    so every check is read off the same counts without a join.
    """
    columns = sorted({r[:2] for r in references} | {r[2:] for r in references})
    keys = _union([tables[t].select(F.col(c).alias("key"), F.lit(i).alias("place")) for i, (t, c) in enumerate(columns)])
    per_key = (
        keys.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(*[F.count_if(F.col("place") == i).alias(f"rows_{i}") for i in range(len(columns))])
    )
    rows = {column: F.col(f"rows_{i}") for i, column in enumerate(columns)}
    totals, checks = [], []
    for i, reference in enumerate(references):
        child, orphan = rows[reference[:2]], rows[reference[2:]] == 0
        totals += [
            F.coalesce(F.sum(child), F.lit(0)).alias(f"checked_{i}"),
            F.coalesce(F.sum(F.when(orphan, child)), F.lit(0)).alias(f"orphans_{i}"),
            F.count_if(orphan & (child > 0)).alias(f"keys_{i}"),
        ]
        checks.append(
            F.struct(
                F.lit(".".join(reference[:2])).alias("child"),
                F.lit(".".join(reference[2:])).alias("parent"),
                F.col(f"checked_{i}").alias("rows_checked"),
                F.col(f"orphans_{i}").alias("orphan_rows"),
                F.col(f"keys_{i}").alias("orphan_keys"),
            )
        )
    return per_key.agg(*totals).select(F.inline(F.array(*checks)))


def orphans(tables: dict[str, DataFrame], references=REFERENCES) -> DataFrame:
    """One row per reference check: rows checked, orphan rows and distinct orphan keys."""
    kinds = dict.fromkeys(parent_col for *_, parent_col in references)
    return _union([orphans_by_key(tables, [r for r in references if r[3] == kind]) for kind in kinds])


def key_duplicates(tables: dict[str, DataFrame], keys=DIMENSION_KEYS) -> DataFrame:
    """Key values occurring in two or more rows of a dimension, with their occurrence count."""
    frames = []
    for table, col in keys:
        frames.append(
            tables[table]
            .where(F.col(col).isNotNull())
            .groupBy(F.col(col).cast("string").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(col).alias("key_column"), "key_value", "occurrences")
        )
    return _union(frames)


def conformance_findings(delivered: dict[str, list[tuple[str, str]]]) -> list[tuple]:
    """Missing, extra and mistyped columns of each delivered schema against the documented one.

    ``delivered`` maps table names to (column, Spark SQL type name) pairs. Names
    compare case-insensitively; column order is not a finding.
    """
    findings = []
    for table in RAW_TABLES:
        if table not in delivered:
            continue
        declared = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in DOCUMENTED_SCHEMAS[table].fields}
        got = {name.lower(): (name, dtype) for name, dtype in delivered[table]}
        for low, (name, expected) in declared.items():
            if low not in got:
                findings.append((table, name, "missing", expected, None))
            elif got[low][1] != expected:
                findings.append((table, got[low][0], "type", expected, got[low][1]))
        for low, (name, found) in got.items():
            if low not in declared:
                findings.append((table, name, "extra", None, found))
    return findings


def profile(table_name: str, df: DataFrame, lg_k: int = PROFILE_LG_K) -> DataFrame:
    """Per column of one table: rows, nulls (empty text is not null) and approximate distinct values.

    Each row is unpivoted into (column, is-null, 64-bit hash of the value) and
    aggregated by column: a narrow, code-generated aggregate whose map-side
    partial results are one small sketch per column and task, whatever the
    table's width or size. Distinct values are estimated with Spark's
    DataSketches HLL sketches over the value hashes (exact text for strings;
    collisions are negligible at 64 bits), which merge across tasks.
    """
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"`{c}`").isNull().alias("is_null"),
                    F.when(F.col(f"`{c}`").isNotNull(), F.xxhash64(F.col(f"`{c}`"))).alias("h"),
                )
                for c in df.columns
            ]
        )
    )
    return (
        df.select(cells.alias("__c"))
        .select("__c.*")
        .groupBy("column_name")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if("is_null").alias("null_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg("h", lg_k)).alias("approx_distinct"),
        )
        .select(F.lit(table_name).alias("table_name"), "column_name", "row_count", "null_count", "approx_distinct")
    )


# --- jobs over a raw landing ------------------------------------------------------------------


def _tables(spark: SparkSession, raw_dir: str, names) -> dict[str, DataFrame]:
    raw = landing(spark, raw_dir)
    return {t: raw.read(t) for t in names}


def referential_orphans(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows and keys in each fact or dimension that point at nothing in their parent table."""
    names = sorted({r[0] for r in REFERENCES} | {r[2] for r in REFERENCES})
    return orphans(_tables(spark, raw_dir, names))


def dimension_key_duplicates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Natural and surrogate key values that occur more than once in a dimension."""
    return key_duplicates(_tables(spark, raw_dir, sorted({t for t, _ in DIMENSION_KEYS})))


def schema_conformance_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Missing, extra and mistyped columns of each raw table against the documented schema."""
    raw = landing(spark, raw_dir)
    delivered = {}
    for t in RAW_TABLES:
        delivered[t] = [(f.name, f.dataType.simpleString()) for f in raw.read_delivered(t).schema.fields]
    return spark.createDataFrame(
        conformance_findings(delivered),
        "table_name STRING, column_name STRING, issue STRING, expected_type STRING, found_type STRING",
    )


def column_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows, nulls and approximate distinct values for every column of every raw table."""
    raw = landing(spark, raw_dir)
    return _union([profile(t, raw.read_delivered(t)) for t in RAW_TABLES])


def phi_column_scrub(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write an identifier-scrubbed copy of every table to silver and list exactly which columns were dropped."""
    raw = landing(spark, raw_dir)
    store = store_for(spark, raw_dir)
    dropped = []
    for t in RAW_TABLES:
        df = raw.read(t)
        dropped.extend((t, c) for c in phi_columns(df.columns))
        store.write(drop_phi_columns(df), "silver", f"{t}_scrubbed")
    return spark.createDataFrame(dropped, "table_name STRING, column_name STRING")


# --- reference SQL (DuckDB) -------------------------------------------------------------------

ORPHANS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{ct}.{cc}' AS child, '{pt}.{pc}' AS parent, count(*) AS rows_checked,
  count(*) FILTER (WHERE p.k IS NULL) AS orphan_rows,
  count(DISTINCT c.{cc}::VARCHAR) FILTER (WHERE p.k IS NULL) AS orphan_keys
FROM {ct} c LEFT JOIN (SELECT DISTINCT {pc} AS k FROM {pt} WHERE {pc} IS NOT NULL) p ON c.{cc} = p.k
WHERE c.{cc} IS NOT NULL"""
    for ct, cc, pt, pc in REFERENCES
)

KEY_DUPLICATES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS key_column, {c}::VARCHAR AS key_value, count(*) AS occurrences
FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"""
    for t, c in DIMENSION_KEYS
)
