"""What became of prescriptions: fills against quoted prices, the path of every request, adherence."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxcost.functions import parse_iso_utc, rate
from rxcost.operators.dedup import drop_copies
from rxcost.operators.ranges import nearest_join
from rxcost.plans.claims import (
    FILL_WINDOW_DAYS,
    QUOTE_MEMBER_SQL,
    paid_fills,
    quotes_with_member,
    stayed_paid,
)
from rxcost.plans.common import landing
from rxcost.plans.requests import TRANSACTION_COLLAPSE_SQL, collapse_retries
from rxcost.plans.silver import dedup_quotes

PERIOD = (dt.date(2025, 1, 1), dt.date(2025, 12, 31))
DAY = 86400


def price_offers(quotes_dedup: DataFrame, requests: DataFrame, alts: DataFrame) -> DataFrame:
    """Every drug a member was quoted: the quoted one and its alternatives, each with price and time.

    A transaction's alternatives are gathered first, so quotes meet their members once.
    """
    alternative = F.struct(
        F.col("alt_drug_ndc").alias("ndc"), F.col("alt_price_quote").alias("price"), F.lit(False).alias("requested"),
        "alt_rank", "alt_row_id",
    )
    a = alts.groupBy(F.col("transaction_id").alias("__a_txn")).agg(F.collect_set(alternative).alias("__alts"))
    types = dict(alts.dtypes)
    requested = F.struct(
        F.col("drug_ndc").alias("ndc"), F.col("price_quote").alias("price"), F.lit(True).alias("requested"),
        *[F.lit(None).cast(types[c]).alias(c) for c in ("alt_rank", "alt_row_id")],
    )
    q = quotes_with_member(quotes_dedup, requests)
    drugs = F.when(F.col("__alts").isNull(), F.array(requested)).otherwise(F.concat(F.array(requested), "__alts"))
    return (
        q.join(a, q["transaction_id"] == a["__a_txn"], "left")
        .select("transaction_id", "member_sk", F.col("__t").alias("quoted_at"), F.explode(drugs).alias("offer"))
        .select("transaction_id", "member_sk", "quoted_at", "offer.*")
        .where(F.col("price").isNotNull())
    )


def fill_prices(claims: DataFrame, offers: DataFrame, days: int = FILL_WINDOW_DAYS) -> DataFrame:
    """Each paid fill with the latest price its member was quoted for that drug in the ``days`` before.

    Offers of one moment: the larger transaction id wins, then the requested drug, then the better-ranked
    alternative. ``difference`` is what the member paid less what was quoted.
    """
    fills = drop_copies(claims.where((F.col("claim_status") == "PAID") & (F.col("reversal_flag") == "N")), ["claim_id"])
    prefer = [
        F.col("nearest.transaction_id").asc(), F.col("nearest.requested").asc(),
        F.col("nearest.alt_rank").desc_nulls_first(), F.col("nearest.alt_row_id").desc_nulls_first(),
    ]
    matched = nearest_join(
        fills.select("claim_id", "plan_sk", "member_sk", "ndc", "fill_date_utc", "member_oop_amount"),
        offers, ["member_sk", "ndc"], "fill_date_utc", "quoted_at", days * DAY, prefer,
    )
    return matched.select(
        "claim_id",
        "plan_sk",
        "nearest.transaction_id",
        F.col("nearest.price").alias("quoted_price"),
        "member_oop_amount",
        (F.col("member_oop_amount") - F.col("nearest.price")).alias("difference"),
    )


def journeys(
    requests: DataFrame,
    quotes_dedup: DataFrame,
    alts: DataFrame,
    authorizations: DataFrame,
    claims: DataFrame,
    days: int = FILL_WINDOW_DAYS,
) -> DataFrame:
    """One row per requested transaction: its quote, authorization, first fill within ``days``, and furthest stage.

    A fill counts if it is of the quoted drug or one of its alternatives. Quote, authorization and alternatives
    are at most one row per transaction when they meet the request, all on the same key.
    """
    q = quotes_dedup.select(
        F.col("transaction_id").alias("__q_txn"), parse_iso_utc("response_timestamp_utc").alias("quote_ts"),
        "price_quote", "drug_ndc",
    )
    first = F.min(F.struct("pa_request_id", "decision_status", "decision_timestamp_utc"))
    pa = authorizations.groupBy(F.col("transaction_id").alias("__p_txn")).agg(first.alias("__pa"))
    a = alts.groupBy(F.col("transaction_id").alias("__a_txn")).agg(F.collect_set("alt_drug_ndc").alias("__alts"))
    c = collapse_retries(requests).select("transaction_id", "member_sk", F.col("first_request_ts").alias("request_ts"))
    path = (
        c.join(q, c["transaction_id"] == q["__q_txn"], "left")
        .join(pa, c["transaction_id"] == pa["__p_txn"], "left")
        .join(a, c["transaction_id"] == a["__a_txn"], "left")
    )
    drugs = F.array_union(F.array("drug_ndc"), F.coalesce("__alts", F.array().cast("array<string>")))
    # Without a quote nothing can be filled; such a transaction keeps one row without a drug.
    asked = path.withColumn("ndc", F.explode(F.when(F.col("__q_txn").isNotNull(), drugs).otherwise(F.array("drug_ndc"))))
    fills = paid_fills(claims).select(
        F.col("__f_member").alias("member_sk"), F.col("__f_ndc").alias("ndc"), F.col("__fill").alias("fill_ts")
    )
    filled = nearest_join(asked.drop("__alts"), fills, ["member_sk", "ndc"], "quote_ts", "fill_ts", days * DAY, forward=True)
    carried = ("request_ts", "quote_ts", "price_quote", "__pa", "__q_txn")
    per = filled.groupBy("transaction_id").agg(
        *[F.any_value(c).alias(c) for c in carried], F.min("nearest.fill_ts").alias("fill_ts")
    )
    stage = (
        F.when(F.col("fill_ts").isNotNull(), "filled")
        .when(F.col("__pa").isNotNull(), "authorization")
        .when(F.col("__q_txn").isNotNull(), "quoted")
        .otherwise("requested")
    )
    return per.select(
        "transaction_id", "request_ts", "quote_ts", "price_quote",
        F.col("__pa.decision_status").alias("pa_status"),
        F.col("__pa.decision_timestamp_utc").alias("pa_decision_ts"),
        "fill_ts", stage.alias("stage"),
    )


def adherence(claims: DataFrame, drugs: DataFrame, start: dt.date = PERIOD[0], end: dt.date = PERIOD[1]) -> DataFrame:
    """Share of days with medication at hand, per member and drug class, from the first fill to the period's end.

    Fills are first reduced to the longest supply per start date, so a member's window holds at most one row per
    day of the period. A day is counted by the first supply that reaches it.
    """
    d = drugs.where(F.col("ndc").isNotNull()).groupBy(F.col("ndc").alias("__ndc")).agg(
        F.min(F.struct("drug_sk", "drug_class")).alias("__drug")
    )
    fills = stayed_paid(claims).withColumn("day", F.to_date("fill_date_utc"))
    fills = fills.where((F.col("days_supply") > 0) & F.col("day").between(F.lit(start), F.lit(end)))
    group = ["member_sk", "drug_class"]
    starts = (
        fills.join(d, fills["ndc"] == d["__ndc"])
        .groupBy("member_sk", F.col("__drug.drug_class").alias("drug_class"), "day")
        .agg(F.count(F.lit(1)).alias("fills"), F.max("days_supply").cast("int").alias("supply"))
        .withColumn("until", F.least(F.date_add("day", F.col("supply")), F.date_add(F.lit(end), 1)))
    )
    before = Window.partitionBy(*group).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.date_diff("until", F.greatest("day", F.max("until").over(before)))
    return (
        starts.withColumn("fresh", F.greatest(fresh, F.lit(0)))
        .groupBy(*group)
        .agg(
            F.sum("fills").alias("fills"),
            F.min("day").alias("first_fill_date"),
            (F.date_diff(F.lit(end), F.min("day")) + 1).alias("period_days"),
            F.sum("fresh").cast("int").alias("covered_days"),
        )
        .withColumn("adherence", rate("covered_days", "period_days"))
    )


# --- jobs over a raw landing ------------------------------------------------------------------


def fill_price_vs_quote(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What members paid per fill against the latest price they had been quoted for that drug."""
    raw = landing(spark, raw_dir)
    offers = price_offers(
        dedup_quotes(raw.read("fact_price_quote")), raw.read("fact_rtpb_request"), raw.read("fact_covered_alternative")
    )
    return fill_prices(raw.read("fact_claim"), offers)


def prescription_journey(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every price request followed through quote, prior authorization and fill."""
    raw = landing(spark, raw_dir)
    return journeys(
        raw.read("fact_rtpb_request"),
        dedup_quotes(raw.read("fact_price_quote")),
        raw.read("fact_covered_alternative"),
        raw.read("pa_request"),
        raw.read("fact_claim"),
    )


def medication_adherence(
    spark: SparkSession, raw_dir: str, start: dt.date = PERIOD[0], end: dt.date = PERIOD[1]
) -> DataFrame:
    """Share of days each member had medication at hand, per drug class."""
    raw = landing(spark, raw_dir)
    return adherence(raw.read("fact_claim"), raw.read("dim_drug"), start, end)


# --- reference SQL (DuckDB) -------------------------------------------------------------------

FILL_PRICES_SQL = f"""
WITH {QUOTE_MEMBER_SQL},
offers AS (
  SELECT transaction_id, member_sk, t, drug_ndc AS ndc, price_quote AS price, 0 AS alt, 0 AS alt_rank, '' AS alt_row_id FROM qm
  UNION ALL SELECT qm.transaction_id, qm.member_sk, qm.t, a.alt_drug_ndc, a.alt_price_quote, 1, a.alt_rank, a.alt_row_id
  FROM qm JOIN fact_covered_alternative a ON qm.transaction_id = a.transaction_id
),
paid AS (
  SELECT DISTINCT ON (claim_id) *, fill_date_utc AT TIME ZONE 'UTC' AS fill FROM fact_claim
  WHERE claim_status = 'PAID' AND reversal_flag = 'N' AND claim_id IS NOT NULL
),
ranked AS (
  SELECT p.claim_id, p.plan_sk, o.transaction_id, o.price AS quoted_price, p.member_oop_amount,
    row_number() OVER (PARTITION BY p.claim_id
      ORDER BY o.t DESC NULLS LAST, o.transaction_id DESC, o.alt, o.alt_rank, o.alt_row_id) AS rn
  FROM paid p LEFT JOIN offers o ON o.member_sk = p.member_sk AND o.ndc = p.ndc AND o.price IS NOT NULL
    AND p.fill >= o.t AND p.fill <= o.t + INTERVAL 30 DAY
)
SELECT claim_id, plan_sk, transaction_id, quoted_price, member_oop_amount,
  member_oop_amount - quoted_price AS difference
FROM ranked WHERE rn = 1
"""

JOURNEYS_SQL = f"""
WITH {QUOTE_MEMBER_SQL},
req AS ({TRANSACTION_COLLAPSE_SQL}),
cand AS (
  SELECT transaction_id, member_sk, t, drug_ndc AS ndc FROM qm
  UNION SELECT qm.transaction_id, qm.member_sk, qm.t, a.alt_drug_ndc FROM qm
    JOIN fact_covered_alternative a ON qm.transaction_id = a.transaction_id
),
conv AS (
  SELECT cand.transaction_id, min(fills.fill) AS fill_ts FROM cand JOIN fills ON cand.member_sk = fills.member_sk
    AND cand.ndc = fills.ndc AND fills.fill >= cand.t AND fills.fill <= cand.t + INTERVAL 30 DAY
  GROUP BY 1
),
pa AS (
  SELECT transaction_id, decision_status, decision_timestamp_utc AT TIME ZONE 'UTC' AS decided,
    row_number() OVER (PARTITION BY transaction_id ORDER BY pa_request_id) AS rn FROM pa_request
)
SELECT req.transaction_id, req.first_request_ts AS request_ts, qm.t AS quote_ts, qm.price_quote,
  pa.decision_status AS pa_status, pa.decided AS pa_decision_ts, conv.fill_ts,
  CASE WHEN conv.fill_ts IS NOT NULL THEN 'filled' WHEN pa.transaction_id IS NOT NULL THEN 'authorization'
    WHEN qm.transaction_id IS NOT NULL THEN 'quoted' ELSE 'requested' END AS stage
FROM req LEFT JOIN qm ON req.transaction_id = qm.transaction_id
LEFT JOIN pa ON req.transaction_id = pa.transaction_id AND pa.rn = 1
LEFT JOIN conv ON req.transaction_id = conv.transaction_id
"""

ADHERENCE_SQL = """
WITH f AS (
  SELECT c.member_sk, d.drug_class, (c.fill_date_utc AT TIME ZONE 'UTC')::DATE AS day, c.days_supply::INTEGER AS supply
  FROM fact_claim c JOIN (
    SELECT ndc, drug_class, row_number() OVER (PARTITION BY ndc ORDER BY drug_sk) AS rn FROM dim_drug
  ) d ON c.ndc = d.ndc AND d.rn = 1
  WHERE claim_status = 'PAID' AND reversal_flag = 'N' AND days_supply > 0
    AND NOT EXISTS (SELECT 1 FROM fact_claim r WHERE r.claim_id = c.claim_id AND r.reversal_flag = 'Y')
    AND (c.fill_date_utc AT TIME ZONE 'UTC')::DATE BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
),
g AS (
  SELECT member_sk, drug_class, count(*) AS fills, min(day) AS first_fill_date,
    (DATE '2025-12-31' - min(day) + 1)::INTEGER AS period_days
  FROM f GROUP BY 1, 2
),
days AS (
  SELECT member_sk, drug_class, unnest(generate_series(day, least(day + supply - 1, DATE '2025-12-31'), INTERVAL 1 DAY)) AS d
  FROM f
),
n AS (SELECT member_sk, drug_class, count(DISTINCT d)::INTEGER AS covered_days FROM days GROUP BY 1, 2)
SELECT g.*, n.covered_days, n.covered_days::DOUBLE / g.period_days AS adherence
FROM g JOIN n ON g.member_sk IS NOT DISTINCT FROM n.member_sk AND g.drug_class IS NOT DISTINCT FROM n.drug_class
"""
