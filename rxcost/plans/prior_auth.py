"""Prior-authorization analytics: volume, outcomes and turnaround per plan and per drug class."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcost.functions import mean_double, rate
from rxcost.plans.common import landing


def first_drug_per_ndc(drugs: DataFrame) -> DataFrame:
    """One drug row per ndc: the one with the smallest drug_sk (NDCs listed twice resolve repeatably)."""
    best = drugs.where(F.col("ndc").isNotNull()).groupBy("ndc").agg(
        F.min(F.struct(*["drug_sk"] + [c for c in drugs.columns if c not in ("drug_sk", "ndc")])).alias("__d")
    )
    return best.select("ndc", "__d.*")


def turnaround_by_plan(cases: DataFrame, plans: DataFrame) -> DataFrame:
    """Per plan_sk: cases, outcomes, approval rate and turnaround hours of decided cases."""
    s = F.col("decision_status")
    decided = s.isin("APPROVED", "DENIED")
    agg = cases.groupBy("plan_sk").agg(
        F.count(F.lit(1)).alias("cases"),
        F.count_if(s == "APPROVED").alias("approved"),
        F.count_if(s == "DENIED").alias("denied"),
        F.count_if(s == "PENDING").alias("pending"),
        F.count_if(s == "CANCELLED").alias("cancelled"),
        mean_double(F.when(decided, F.col("turnaround_hours"))).alias("avg_turnaround_hours"),
        F.max(F.when(decided, F.col("turnaround_hours"))).alias("max_turnaround_hours"),
    )
    p = plans.select(F.col("plan_sk").alias("__p_sk"), "plan_id")
    out = agg.join(p, agg["plan_sk"] == p["__p_sk"], "left")
    return out.select(
        "plan_sk",
        "plan_id",
        "cases",
        "approved",
        "denied",
        "pending",
        "cancelled",
        rate("approved", F.col("approved") + F.col("denied")).alias("approval_rate"),
        "avg_turnaround_hours",
        "max_turnaround_hours",
    )


def outcomes_by_drug_class(cases: DataFrame, drugs: DataFrame) -> DataFrame:
    """Per drug class (null when the ndc matches no drug): cases, approvals, denials, appeals and rates."""
    d = first_drug_per_ndc(drugs).select(F.col("ndc").alias("__d_ndc"), "drug_class")
    j = cases.join(d, cases["ndc"] == d["__d_ndc"], "left")
    s = F.col("decision_status")
    agg = j.groupBy("drug_class").agg(
        F.count(F.lit(1)).alias("cases"),
        F.count_if(s == "APPROVED").alias("approved"),
        F.count_if(s == "DENIED").alias("denied"),
        F.count_if(F.col("appeal_flag") == "Y").alias("appeals"),
    )
    return agg.select(
        "drug_class",
        "cases",
        "approved",
        "denied",
        rate("approved", F.col("approved") + F.col("denied")).alias("approval_rate"),
        "appeals",
        rate("appeals", "denied").alias("appeal_rate"),
    )


DECISION_PERCENTILE_ACCURACY = 10000


def decision_time_percentiles(cases: DataFrame) -> DataFrame:
    """Per (plan_sk, request_channel): decided cases with both times, approximate p50/p90 and max hours."""
    hours = (F.unix_seconds("decision_timestamp_utc") - F.unix_seconds("request_timestamp_utc")) / F.lit(3600.0)
    timed = cases.where(
        F.col("request_timestamp_utc").isNotNull() & F.col("decision_timestamp_utc").isNotNull()
    ).withColumn("__h", hours)
    agg = timed.groupBy("plan_sk", "request_channel").agg(
        F.count(F.lit(1)).alias("cases"),
        F.percentile_approx("__h", [0.5, 0.9], DECISION_PERCENTILE_ACCURACY).alias("__p"),
        F.max("__h").alias("max_hours"),
    )
    return agg.select(
        "plan_sk", "request_channel", "cases",
        F.col("__p")[0].alias("p50_hours"), F.col("__p")[1].alias("p90_hours"), "max_hours",
    )


def pa_decision_time_percentiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile hours from PA request to decision per plan and channel."""
    return decision_time_percentiles(landing(spark, raw_dir).read("pa_request"))


def pa_turnaround_by_plan(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Prior-authorization volume, outcomes, approval rate and turnaround per plan."""
    raw = landing(spark, raw_dir)
    return turnaround_by_plan(raw.read("pa_request"), raw.read("dim_plan"))


def pa_outcomes_by_drug_class(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Prior-authorization approvals, denials and appeals per drug class."""
    raw = landing(spark, raw_dir)
    return outcomes_by_drug_class(raw.read("pa_request"), raw.read("dim_drug"))


# --- reference SQL (DuckDB) -------------------------------------------------------------------

TURNAROUND_SQL = """
WITH a AS (
  SELECT plan_sk, count(*) AS cases,
    count(*) FILTER (WHERE decision_status = 'APPROVED') AS approved,
    count(*) FILTER (WHERE decision_status = 'DENIED') AS denied,
    count(*) FILTER (WHERE decision_status = 'PENDING') AS pending,
    count(*) FILTER (WHERE decision_status = 'CANCELLED') AS cancelled,
    sum(turnaround_hours) FILTER (WHERE decision_status IN ('APPROVED', 'DENIED'))::DOUBLE
      / count(turnaround_hours) FILTER (WHERE decision_status IN ('APPROVED', 'DENIED')) AS avg_turnaround_hours,
    max(turnaround_hours) FILTER (WHERE decision_status IN ('APPROVED', 'DENIED')) AS max_turnaround_hours
  FROM pa_request GROUP BY plan_sk
)
SELECT a.plan_sk, p.plan_id, a.cases, a.approved, a.denied, a.pending, a.cancelled,
  a.approved::DOUBLE / nullif(a.approved + a.denied, 0) AS approval_rate, a.avg_turnaround_hours,
  a.max_turnaround_hours
FROM a LEFT JOIN dim_plan p ON a.plan_sk = p.plan_sk
"""

OUTCOMES_BY_DRUG_CLASS_SQL = """
WITH d AS (
  SELECT ndc, drug_class FROM (
    SELECT ndc, drug_class, row_number() OVER (PARTITION BY ndc ORDER BY drug_sk) AS rn
    FROM dim_drug WHERE ndc IS NOT NULL
  ) WHERE rn = 1
),
a AS (
  SELECT d.drug_class, count(*) AS cases,
    count(*) FILTER (WHERE decision_status = 'APPROVED') AS approved,
    count(*) FILTER (WHERE decision_status = 'DENIED') AS denied,
    count(*) FILTER (WHERE appeal_flag = 'Y') AS appeals
  FROM pa_request r LEFT JOIN d ON r.ndc = d.ndc GROUP BY d.drug_class
)
SELECT drug_class, cases, approved, denied, approved::DOUBLE / nullif(approved + denied, 0) AS approval_rate,
  appeals, appeals::DOUBLE / nullif(denied, 0) AS appeal_rate
FROM a
"""
