"""Formulary checks: which rule versions applied to a quote, coverage gaps and flag consistency."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxcost.functions import parse_iso_utc, rate
from rxcost.operators.ranges import effective_join
from rxcost.plans.claims import stayed_paid
from rxcost.plans.common import landing
from rxcost.plans.silver import ISO_UTC_PARSE_SQL, QUOTE_DEDUP_SQL, dedup_quotes

# Rules that restrict a drug; changes are announced for one year to members with a fill in the days before.
RESTRICTIONS = ("PA", "STEP_THERAPY", "QUANTITY_LIMIT")
NOTICE_YEAR = (dt.date(2025, 1, 1), dt.date(2025, 12, 31))
NOTICE_DAYS = 90


def _dated_quotes(quotes_dedup: DataFrame) -> DataFrame:
    return quotes_dedup.withColumn("quote_date", F.to_date(parse_iso_utc("response_timestamp_utc")))


def rules_as_of_quote(quotes_dedup: DataFrame, rules: DataFrame) -> DataFrame:
    """Each quote paired with every rule of its plan and drug in force on the quote's UTC date.

    Quotes without a parsable time, or with no rule in force, are absent; is_active is ignored.
    """
    q = _dated_quotes(quotes_dedup).select("transaction_id", "plan_id", "drug_ndc", "quote_date")
    r = rules.select(
        "rule_id",
        F.col("plan_id").alias("__r_plan"),
        F.col("ndc").alias("__r_ndc"),
        "rule_type",
        "tier",
        "max_quantity",
        "effective_start_date",
        "effective_end_date",
    )
    joined = effective_join(q, r, [("plan_id", "__r_plan"), ("drug_ndc", "__r_ndc")], "quote_date")
    return joined.select("transaction_id", "rule_id", "rule_type", "tier", "max_quantity", "quote_date")


def coverage_gaps(quotes_dedup: DataFrame, rules: DataFrame) -> DataFrame:
    """Quoted (plan_id, drug_ndc) pairs with no formulary rule at all, any dates or status."""
    q = quotes_dedup.where(F.col("plan_id").isNotNull() & F.col("drug_ndc").isNotNull())
    keys = rules.select(F.col("plan_id").alias("__r_plan"), F.col("ndc").alias("__r_ndc")).distinct()
    uncovered = q.join(
        keys, (q["plan_id"] == keys["__r_plan"]) & (q["drug_ndc"] == keys["__r_ndc"]), "left_anti"
    )
    return uncovered.groupBy("plan_id", "drug_ndc").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.min("response_timestamp_utc").alias("first_quote_text"),
        F.max("response_timestamp_utc").alias("last_quote_text"),
    )


def flag_consistency(quotes_dedup: DataFrame, rules: DataFrame) -> DataFrame:
    """Per plan: quotes' prior-authorization flags against PA rules in force on the quote date."""
    q = _dated_quotes(quotes_dedup).where(F.col("plan_id").isNotNull() & F.col("quote_date").isNotNull())
    pa_rules = rules.where(F.col("rule_type") == "PA")
    with_rule = (
        rules_as_of_quote(quotes_dedup, pa_rules)
        .select(F.col("transaction_id").alias("__m_txn"))
        .distinct()
    )
    flagged = q.join(with_rule, q["transaction_id"] == with_rule["__m_txn"], "left").select(
        "plan_id",
        (F.col("prior_auth_required") == "Y").alias("__flag"),
        F.col("__m_txn").isNotNull().alias("__rule"),
    )
    agg = flagged.groupBy("plan_id").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count_if("__flag").alias("flagged_quotes"),
        F.count_if("__rule").alias("rule_quotes"),
        F.count_if(F.col("__flag") & ~F.col("__rule")).alias("flagged_without_rule"),
        F.count_if(~F.col("__flag") & F.col("__rule")).alias("rule_without_flag"),
    )
    agreed = F.col("quotes") - F.col("flagged_without_rule") - F.col("rule_without_flag")
    return agg.withColumn("agreement_rate", rate(agreed, "quotes"))


def version_overlaps(rules: DataFrame) -> DataFrame:
    """Rule versions whose effective range starts on or before the end of the previous version.

    Versions of one (plan_id, ndc, rule_type) are ordered by start date (then
    rule_id); each is compared with its predecessor only, so the work is linear
    in the number of versions. Overlapping versions make a quote match two rules.
    """
    w = Window.partitionBy("plan_id", "ndc", "rule_type").orderBy("effective_start_date", "rule_id")
    prev = rules.select(
        "plan_id",
        "ndc",
        "rule_type",
        "rule_id",
        "effective_start_date",
        "effective_end_date",
        F.lag("rule_id").over(w).alias("previous_rule_id"),
        F.lag("effective_end_date").over(w).alias("previous_end_date"),
    )
    return prev.where(F.col("effective_start_date") <= F.col("previous_end_date")).select(
        "plan_id",
        "ndc",
        "rule_type",
        "rule_id",
        "previous_rule_id",
        "effective_start_date",
        "previous_end_date",
        (F.datediff("previous_end_date", "effective_start_date") + 1).alias("overlap_days"),
    )


def new_restrictions(rules: DataFrame, start: dt.date = NOTICE_YEAR[0], end: dt.date = NOTICE_YEAR[1]) -> DataFrame:
    """Restricting rules that start between two dates where no rule of that plan, drug and type held the day before."""
    limits = rules.where(F.col("rule_type").isin(*RESTRICTIONS))
    earlier = limits.select(
        F.col("plan_id").alias("__plan"), F.col("ndc").alias("__ndc"), F.col("rule_type").alias("__type"),
        F.col("effective_start_date").alias("__from"), F.col("effective_end_date").alias("__to"),
    )
    same = (F.col("plan_id") == F.col("__plan")) & (F.col("ndc") == F.col("__ndc")) & (F.col("rule_type") == F.col("__type"))
    before = F.date_sub("effective_start_date", 1)
    return limits.where(F.col("effective_start_date").between(F.lit(start), F.lit(end))).join(
        earlier, same & before.between(F.col("__from"), F.col("__to")), "left_anti"
    )


def change_notices(rules: DataFrame, claims: DataFrame, plans: DataFrame, days: int = NOTICE_DAYS) -> DataFrame:
    """New restrictions with the members who filled the drug under that plan in the ``days`` before they start.

    Quantity limits concern only members who filled more than the limit at once. Rules and fills meet by plan and drug.
    """
    fills = (
        stayed_paid(claims)
        .join(plans.select("plan_sk", "plan_id"), "plan_sk")
        .select("plan_id", "ndc", "member_sk", "quantity", F.to_date("fill_date_utc").alias("fill_date"))
    )
    start = F.col("effective_start_date")
    recent = F.col("fill_date").between(F.date_sub(start, days), F.date_sub(start, 1))
    limited = (F.col("rule_type") != "QUANTITY_LIMIT") | (F.col("quantity") > F.col("max_quantity"))
    return (
        fills.join(new_restrictions(rules), ["plan_id", "ndc"])
        .where(recent & limited)
        .groupBy("rule_id", "member_sk", "rule_type", "plan_id", "ndc", "effective_start_date")
        .agg(F.count(F.lit(1)).alias("fills"), F.max("fill_date").alias("last_fill_date"))
    )


# --- jobs over a raw landing ------------------------------------------------------------------


def formulary_rule_as_of_quote(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every formulary rule of a quote's plan and drug in force on the quote date."""
    raw = landing(spark, raw_dir)
    return rules_as_of_quote(dedup_quotes(raw.read("fact_price_quote")), raw.read("formulary_rule"))


def formulary_coverage_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Quoted plan and drug pairs without any formulary rule."""
    raw = landing(spark, raw_dir)
    return coverage_gaps(dedup_quotes(raw.read("fact_price_quote")), raw.read("formulary_rule"))


def formulary_flag_consistency(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per plan, agreement between quotes' PA flags and the PA rules in force."""
    raw = landing(spark, raw_dir)
    return flag_consistency(dedup_quotes(raw.read("fact_price_quote")), raw.read("formulary_rule"))


def formulary_version_overlaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Formulary rule versions that overlap their predecessor, with the overlap in days."""
    return version_overlaps(landing(spark, raw_dir).read("formulary_rule"))


def formulary_change_notices(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Members to tell that a drug they filled lately becomes newly restricted under their plan in 2025."""
    raw = landing(spark, raw_dir)
    return change_notices(raw.read("formulary_rule"), raw.read("fact_claim"), raw.read("dim_plan"))


# --- reference SQL (DuckDB) -------------------------------------------------------------------

CHANGE_NOTICES_SQL = """
WITH new AS (
  SELECT * FROM formulary_rule r
  WHERE rule_type IN ('PA', 'STEP_THERAPY', 'QUANTITY_LIMIT') AND year(effective_start_date) = 2025
    AND NOT EXISTS (
      SELECT 1 FROM formulary_rule o WHERE o.plan_id = r.plan_id AND o.ndc = r.ndc AND o.rule_type = r.rule_type
        AND r.effective_start_date - 1 BETWEEN o.effective_start_date AND o.effective_end_date
    )
),
f AS (
  SELECT p.plan_id, c.ndc, c.member_sk, c.quantity, (c.fill_date_utc AT TIME ZONE 'UTC')::DATE AS day
  FROM fact_claim c JOIN dim_plan p USING (plan_sk) WHERE claim_status = 'PAID' AND reversal_flag = 'N'
    AND NOT EXISTS (SELECT 1 FROM fact_claim r WHERE r.claim_id = c.claim_id AND r.reversal_flag = 'Y')
)
SELECT rule_id, member_sk, rule_type, new.plan_id, new.ndc, effective_start_date, count(*) AS fills, max(day) AS last_fill_date
FROM new JOIN f ON f.plan_id = new.plan_id AND f.ndc = new.ndc
  AND day >= effective_start_date - 90 AND day < effective_start_date
WHERE rule_type <> 'QUANTITY_LIMIT' OR quantity > max_quantity
GROUP BY ALL
"""

_DATED_DEDUP = f"""WITH qd AS ({QUOTE_DEDUP_SQL}),
dq AS (SELECT *, ({ISO_UTC_PARSE_SQL.format(c='response_timestamp_utc')})::DATE AS quote_date FROM qd)"""

RULES_AS_OF_QUOTE_SQL = f"""{_DATED_DEDUP}
SELECT dq.transaction_id, r.rule_id, r.rule_type, r.tier, r.max_quantity, dq.quote_date
FROM dq JOIN formulary_rule r ON dq.plan_id = r.plan_id AND dq.drug_ndc = r.ndc
  AND r.effective_start_date <= dq.quote_date AND dq.quote_date <= r.effective_end_date
"""

COVERAGE_GAPS_SQL = f"""WITH qd AS ({QUOTE_DEDUP_SQL})
SELECT plan_id, drug_ndc, count(*) AS quotes, min(response_timestamp_utc) AS first_quote_text,
  max(response_timestamp_utc) AS last_quote_text
FROM qd WHERE plan_id IS NOT NULL AND drug_ndc IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM formulary_rule r WHERE r.plan_id = qd.plan_id AND r.ndc = qd.drug_ndc)
GROUP BY plan_id, drug_ndc
"""

FLAG_CONSISTENCY_SQL = f"""{_DATED_DEDUP},
m AS (
  SELECT DISTINCT dq.transaction_id FROM dq JOIN formulary_rule r
    ON dq.plan_id = r.plan_id AND dq.drug_ndc = r.ndc AND r.rule_type = 'PA'
    AND r.effective_start_date <= dq.quote_date AND dq.quote_date <= r.effective_end_date
),
f AS (
  SELECT dq.plan_id, dq.prior_auth_required = 'Y' AS flag, m.transaction_id IS NOT NULL AS rule
  FROM dq LEFT JOIN m ON dq.transaction_id = m.transaction_id
  WHERE dq.plan_id IS NOT NULL AND dq.quote_date IS NOT NULL
)
SELECT plan_id, count(*) AS quotes, count(*) FILTER (WHERE flag) AS flagged_quotes,
  count(*) FILTER (WHERE rule) AS rule_quotes,
  count(*) FILTER (WHERE flag AND NOT rule) AS flagged_without_rule,
  count(*) FILTER (WHERE NOT flag AND rule) AS rule_without_flag,
  (count(*) - count(*) FILTER (WHERE flag AND NOT rule) - count(*) FILTER (WHERE NOT flag AND rule))::DOUBLE
    / count(*) AS agreement_rate
FROM f GROUP BY plan_id
"""

VERSION_OVERLAPS_SQL = """
WITH v AS (
  SELECT plan_id, ndc, rule_type, rule_id, effective_start_date, effective_end_date,
    lag(rule_id) OVER w AS previous_rule_id, lag(effective_end_date) OVER w AS previous_end_date
  FROM formulary_rule
  WINDOW w AS (PARTITION BY plan_id, ndc, rule_type ORDER BY effective_start_date, rule_id)
)
SELECT plan_id, ndc, rule_type, rule_id, previous_rule_id, effective_start_date, previous_end_date,
  (previous_end_date - effective_start_date + 1)::INTEGER AS overlap_days
FROM v WHERE effective_start_date <= previous_end_date
"""
