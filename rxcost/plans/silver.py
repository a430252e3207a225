"""Silver layer: conformed, flagged and enriched tables.

Input grain is stated per function. Lookups are left joins on exact text keys;
null keys never match, and a duplicated dimension key multiplies fact rows (the
dimension tables promise unique keys; ``dimension_key_duplicates`` reports
breaches rather than hiding them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcost.functions import (
    MissingColumnsError,
    conform,
    drop_phi_columns,
    parse_iso_utc,
    with_high_cost_flag,
    with_plan_flags,
)
from rxcost.operators.dedup import drop_copies
from rxcost.operators.enrich import detect_join_key, left_join_spread, left_join_suffixed
from rxcost.plans.common import landing, publish, store_for
from rxcost.schemas import (
    ALTERNATIVE_SILVER_COLUMNS,
    PROVIDER_ID_COLUMN_NAMES,
    REQUEST_SILVER_COLUMNS,
)


def require_columns(df: DataFrame, columns, what: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns {missing}; it has {df.columns}")


# --- quotes -----------------------------------------------------------------------------------


def dedup_quotes(quotes: DataFrame) -> DataFrame:
    """One row per distinct non-null transaction_id (re-delivered quotes are identical copies)."""
    return drop_copies(quotes, ["transaction_id"])


def price_quote_silver(quotes: DataFrame, plans: DataFrame, drugs: DataFrame) -> DataFrame:
    """Conformed quotes: plan-type and high-cost flags, plan metal tier, drug attributes, parsed time.

    Grain: one row per quote row per matching plan row per matching drug row.
    Both lookups are small fixed dimensions; Spark broadcasts them when their
    measured size is under the broadcast threshold and falls back to a shuffle
    join otherwise.
    """
    q = drop_phi_columns(quotes)
    require_columns(q, ["transaction_id", "patient_plan_type", "plan_id", "drug_ndc", "price_quote"], "quotes")
    plan_cols = plans.select("plan_id", "metal_tier")
    drug_cols = drugs.select(
        F.col("ndc").alias("__drug_ndc"), "drug_class", "therapeutic_area", "is_generic"
    )
    joined = with_high_cost_flag(with_plan_flags(q)).join(plan_cols, "plan_id", "left").join(
        drug_cols, q["drug_ndc"] == drug_cols["__drug_ndc"], "left"
    )
    return joined.select(
        "transaction_id",
        "patient_plan_type",
        "is_commercial",
        "is_dod",
        "plan_id",
        "metal_tier",
        F.col("drug_ndc").alias("ndc"),
        "drug_class",
        "therapeutic_area",
        "is_generic",
        "pharmacy_type",
        "requested_dosage",
        "requested_quantity",
        "price_quote",
        "prior_auth_required",
        "step_therapy_flag",
        "deductible_remaining",
        "oop_remaining",
        "high_cost_flag",
        parse_iso_utc("response_timestamp_utc").alias("response_timestamp_utc"),
    )


def covered_alternative_silver(alts: DataFrame) -> DataFrame:
    """Conformed alternatives: the thirteen columns in order, every row kept, values as delivered."""
    a = drop_phi_columns(alts)
    return conform(a, ALTERNATIVE_SILVER_COLUMNS)


def rtpb_request_silver(requests: DataFrame) -> DataFrame:
    """Conformed requests: fourteen fixed columns, request time parsed; tests and retries kept."""
    r = drop_phi_columns(requests)
    require_columns(r, REQUEST_SILVER_COLUMNS, "requests")
    return r.select(
        *[parse_iso_utc(c).alias(c) if c == "ts_request_utc" else F.col(c) for c in REQUEST_SILVER_COLUMNS]
    )


# --- member enrichment ------------------------------------------------------------------------


def price_member_silver(quotes: DataFrame, members: DataFrame) -> tuple[DataFrame, str, str]:
    """Quotes enriched with member attributes on the best shared key; returns (table, key, level).

    With the delivered columns the key resolves to ``plan_id``, so each quote
    repeats once per member of its plan (plan grain). That fan-out is quadratic
    on a popular plan, so each plan is spread over tasks by its measured share of the result.
    """
    q = drop_phi_columns(quotes)
    m = drop_phi_columns(members)
    key, level = detect_join_key(q.columns, m.columns)
    return left_join_spread(q, m, key, spread_by="transaction_id"), key, level


def enrich_if_keyed(fact: DataFrame, members: DataFrame, key: str, salt_by: str | None = None) -> DataFrame:
    """Left-join members on ``key`` when the fact carries it; otherwise pass the fact through."""
    f = drop_phi_columns(fact)
    if key not in f.columns:
        return f
    m = drop_phi_columns(members)
    return left_join_suffixed(f, m, key, salt_buckets=16, salt_by=salt_by)


def claims_with_members(claims: DataFrame, members: DataFrame) -> tuple[DataFrame, str, str]:
    """Claims enriched on their own best shared key (member_sk here); returns (table, key, level)."""
    c = drop_phi_columns(claims)
    m = drop_phi_columns(members)
    key, level = detect_join_key(c.columns, m.columns)
    return left_join_suffixed(c, m, key), key, level


def member_clean(members: DataFrame) -> DataFrame:
    """Member dimension without identifier-named columns (or an npi column); values unchanged."""
    return drop_phi_columns(members, PROVIDER_ID_COLUMN_NAMES)


def prescriber_clean(prescribers: DataFrame) -> DataFrame:
    """Prescriber dimension without the identifier number (npi) or identifier-named columns."""
    return drop_phi_columns(prescribers, PROVIDER_ID_COLUMN_NAMES)


def alternatives_with_context(alts_silver: DataFrame, quotes_silver: DataFrame) -> DataFrame:
    """Silver alternatives carrying their quote's plan, plan type and metal tier; quoteless ones kept.

    Quotes are first reduced to distinct context tuples per transaction, so
    repeated quote rows do not multiply alternatives.
    """
    ctx = quotes_silver.select(
        F.col("transaction_id").alias("__txn"), "plan_id", "patient_plan_type", "metal_tier"
    ).distinct()
    joined = alts_silver.join(ctx, alts_silver["transaction_id"] == ctx["__txn"], "left")
    return joined.select(*ALTERNATIVE_SILVER_COLUMNS, "plan_id", "patient_plan_type", "metal_tier")


# --- jobs over a raw landing ------------------------------------------------------------------


def quotes_silver_from(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = landing(spark, raw_dir)
    return price_quote_silver(raw.read("fact_price_quote"), raw.read("dim_plan"), raw.read("dim_drug"))


def alternatives_silver_from(spark: SparkSession, raw_dir: str) -> DataFrame:
    return covered_alternative_silver(landing(spark, raw_dir).read("fact_covered_alternative"))


def quote_dedup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw quotes without re-delivered copies: one row per transaction."""
    return dedup_quotes(landing(spark, raw_dir).read("fact_price_quote"))


def silver_price_quote(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build and replace silver ``fact_price_quote_silver``."""
    return publish(spark, raw_dir, quotes_silver_from(spark, raw_dir), "silver", "fact_price_quote_silver")


def silver_covered_alternative(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build and replace silver ``fact_covered_alternative_silver``."""
    return publish(
        spark, raw_dir, alternatives_silver_from(spark, raw_dir), "silver", "fact_covered_alternative_silver"
    )


def silver_rtpb_request(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build and replace silver ``fact_rtpb_request_silver``."""
    df = rtpb_request_silver(landing(spark, raw_dir).read("fact_rtpb_request"))
    return publish(spark, raw_dir, df, "silver", "fact_rtpb_request_silver")


def quote_member_key(spark: SparkSession, raw_dir: str) -> tuple[str, str]:
    """The member join key detected from the quotes, reused for alternatives and claims."""
    raw = landing(spark, raw_dir)
    q = drop_phi_columns(raw.read("fact_price_quote"))
    m = drop_phi_columns(raw.read("dim_member"))
    return detect_join_key(q.columns, m.columns)


def _record_key(spark: SparkSession, raw_dir: str, table: str, key: str, level: str) -> None:
    """Keep the detected member key of a silver table, and its level, beside the table."""
    row = spark.createDataFrame([(key, level)], "join_key STRING, key_level STRING")
    store_for(spark, raw_dir).write(row, "silver", f"{table}_join_key")


def silver_price_member(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build and replace silver ``price_silver`` (quotes at plan grain with member attributes) and ``price_silver_join_key``."""
    raw = landing(spark, raw_dir)
    df, key, level = price_member_silver(raw.read("fact_price_quote"), raw.read("dim_member"))
    _record_key(spark, raw_dir, "price_silver", key, level)
    return publish(spark, raw_dir, df, "silver", "price_silver")


def silver_alternative_member(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build and replace silver ``alt_silver``: alternatives enriched on the quotes' key if they carry it."""
    raw = landing(spark, raw_dir)
    key, _ = quote_member_key(spark, raw_dir)
    df = enrich_if_keyed(raw.read("fact_covered_alternative"), raw.read("dim_member"), key, "alt_row_id")
    return publish(spark, raw_dir, df, "silver", "alt_silver")


def silver_claim_member(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build and replace silver ``claims_silver``: claims enriched on the quotes' key if they carry it."""
    raw = landing(spark, raw_dir)
    key, _ = quote_member_key(spark, raw_dir)
    df = enrich_if_keyed(raw.read("fact_claim"), raw.read("dim_member"), key, "claim_id")
    return publish(spark, raw_dir, df, "silver", "claims_silver")


def silver_claims_with_members(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build and replace silver ``claims_member_silver``: claims on their own key (member_sk)."""
    raw = landing(spark, raw_dir)
    df, key, level = claims_with_members(raw.read("fact_claim"), raw.read("dim_member"))
    _record_key(spark, raw_dir, "claims_member_silver", key, level)
    return publish(spark, raw_dir, df, "silver", "claims_member_silver")


def silver_member_clean(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build and replace silver ``dim_member_silver``."""
    df = member_clean(landing(spark, raw_dir).read("dim_member"))
    return publish(spark, raw_dir, df, "silver", "dim_member_silver")


def silver_prescriber_clean(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build and replace silver ``dim_prescriber_silver``."""
    df = prescriber_clean(landing(spark, raw_dir).read("dim_prescriber"))
    return publish(spark, raw_dir, df, "silver", "dim_prescriber_silver")


def silver_alternative_context(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build and replace silver ``alt_with_context``."""
    df = alternatives_with_context(alternatives_silver_from(spark, raw_dir), quotes_silver_from(spark, raw_dir))
    return publish(spark, raw_dir, df, "silver", "alt_with_context")


# --- reference SQL (DuckDB, over the raw tables registered under their names) -----------------

# Strict ISO-8601 UTC parse: text of exactly yyyy-MM-ddTHH:mm:ssZ, otherwise null.
ISO_UTC_PARSE_SQL = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z') "
    "THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%SZ') END"
)

QUOTE_DEDUP_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id) AS rn
  FROM fact_price_quote WHERE transaction_id IS NOT NULL
) WHERE rn = 1
"""

PRICE_QUOTE_SILVER_SQL = f"""
SELECT q.transaction_id, q.patient_plan_type,
  CASE WHEN q.patient_plan_type = 'Commercial' THEN 'Y' ELSE 'N' END AS is_commercial,
  CASE WHEN q.patient_plan_type = 'DoD' THEN 'Y' ELSE 'N' END AS is_dod,
  q.plan_id, p.metal_tier, q.drug_ndc AS ndc, d.drug_class, d.therapeutic_area, d.is_generic,
  q.pharmacy_type, q.requested_dosage, q.requested_quantity, q.price_quote, q.prior_auth_required,
  q.step_therapy_flag, q.deductible_remaining, q.oop_remaining,
  CASE WHEN q.price_quote >= 100 THEN 'Y' ELSE 'N' END AS high_cost_flag,
  {ISO_UTC_PARSE_SQL.format(c='q.response_timestamp_utc')} AS response_timestamp_utc
FROM fact_price_quote q
LEFT JOIN dim_plan p ON q.plan_id = p.plan_id
LEFT JOIN dim_drug d ON q.drug_ndc = d.ndc
"""

COVERED_ALTERNATIVE_SILVER_SQL = """
SELECT alt_row_id, transaction_id, alt_rank, alt_drug_ndc, alt_drug_name, alt_drug_type, alt_dosage,
  alt_quantity, alt_pharmacy_type, alt_price_quote, alt_prior_auth_required, formulary_tier, is_preferred
FROM fact_covered_alternative
"""

RTPB_REQUEST_SILVER_SQL = f"""
SELECT transaction_id, {ISO_UTC_PARSE_SQL.format(c='ts_request_utc')} AS ts_request_utc, member_sk, plan_sk,
  prescriber_sk, pharmacy_sk, ndc, days_supply, quantity, channel, request_origin, is_test,
  correlation_id, request_status
FROM fact_rtpb_request
"""

_MEMBER_ATTRS = (
    "m.member_sk, m.member_id, m.gender, m.age_band, m.coverage_type, m.segment, "
    "m.enrollment_start_date, m.enrollment_end_date, m.is_active, m.risk_score, m.region_code"
)

PRICE_MEMBER_SILVER_SQL = f"""
SELECT q.*, {_MEMBER_ATTRS}
FROM fact_price_quote q LEFT JOIN dim_member m ON q.plan_id = m.plan_id
"""

ALTERNATIVE_MEMBER_SILVER_SQL = "SELECT * FROM fact_covered_alternative"

CLAIM_MEMBER_SILVER_SQL = "SELECT * FROM fact_claim"

CLAIMS_WITH_MEMBERS_SQL = """
SELECT c.*, m.member_id, m.gender, m.age_band, m.plan_id, m.coverage_type, m.segment,
  m.enrollment_start_date, m.enrollment_end_date, m.is_active, m.risk_score, m.region_code
FROM fact_claim c LEFT JOIN dim_member m ON c.member_sk = m.member_sk
"""

MEMBER_CLEAN_SQL = """
SELECT member_sk, member_id, gender, age_band, plan_id, coverage_type, segment, enrollment_start_date,
  enrollment_end_date, is_active, risk_score, region_code
FROM dim_member
"""

PRESCRIBER_CLEAN_SQL = """
SELECT prescriber_sk, prescriber_id, specialty, organization_type, practice_region, is_high_volume,
  network_status, npi_bucket, panel_flag, telehealth_flag, quality_score, prescribing_behavior_segment
FROM dim_prescriber
"""

ALTERNATIVES_WITH_CONTEXT_SQL = f"""
WITH s AS ({PRICE_QUOTE_SILVER_SQL}),
ctx AS (SELECT DISTINCT transaction_id, plan_id, patient_plan_type, metal_tier FROM s)
SELECT a.*, ctx.plan_id, ctx.patient_plan_type, ctx.metal_tier
FROM fact_covered_alternative a LEFT JOIN ctx ON a.transaction_id = ctx.transaction_id
"""
