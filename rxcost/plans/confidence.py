"""Rates per plan with confidence limits, so that small plans aren't compared on chance.

Quotes of one prescriber resemble each other, so whole prescribers are drawn again, not single quotes. Prescribers with
the same counts in a plan are interchangeable: how often a class of m of them is drawn follows a Poisson distribution
with mean m. So the draws cost time by the number of different counts, not by the number of prescribers.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcost.functions import is_generic_type
from rxcost.plans.common import landing
from rxcost.plans.silver import dedup_quotes

MEASURES = ("prior_auth", "step_therapy", "generic_opportunity")
DRAWS = 1000
# Fewer prescribers than this say too little about how prescribers differ.
MIN_PRESCRIBERS = 30
LIMITS = "plan_id string, measure string, lower double, upper double"


def measured_quotes(quotes: DataFrame, requests: DataFrame, alternatives: DataFrame) -> DataFrame:
    """Quotes that answer a known request: plan, prescriber, and 1 or 0 for each measure."""
    prescribers = (
        requests.where("transaction_id IS NOT NULL").groupBy("transaction_id").agg(F.min("prescriber_sk").alias("prescriber"))
    )
    generics = (
        alternatives.where(is_generic_type("alt_drug_type"))
        .groupBy("transaction_id")
        .agg(F.min("alt_price_quote").alias("cheapest_generic"))
    )
    holds = (
        F.col("prior_auth_required") == "Y",
        F.col("step_therapy_flag") == "Y",
        F.col("cheapest_generic") < F.col("price_quote"),
    )
    return (
        dedup_quotes(quotes)
        .join(prescribers, "transaction_id")
        .join(generics, "transaction_id", "left")
        .select("plan_id", "prescriber", *[F.coalesce(h, F.lit(False)).cast("long").alias(m) for m, h in zip(MEASURES, holds)])
    )


def drawn_limits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Limits of all plans in a partition, from classes of prescribers with equal counts; only sums are kept.

    The draws of a class are seeded by its plan and counts, so neither order nor partitioning changes them.
    """
    sums = defaultdict(lambda: np.zeros((DRAWS, 1 + len(MEASURES)), np.int64))
    for batch in batches:
        counts = batch[["quotes", *MEASURES]].to_numpy(np.int64)
        for plan, row, size in zip(batch["plan_id"], counts, batch["prescribers"]):
            plan = None if pd.isna(plan) else plan
            rng = np.random.default_rng([zlib.crc32((plan or "").encode()), *row])
            sums[plan] += rng.poisson(size, DRAWS)[:, None] * row
    for plan, drawn in sums.items():
        drawn = drawn[drawn[:, 0] > 0]
        lower, upper = np.percentile(drawn[:, 1:] / drawn[:, :1], [2.5, 97.5], axis=0)
        yield pd.DataFrame({"plan_id": plan, "measure": MEASURES, "lower": lower, "upper": upper})


def rates_with_limits(quotes: DataFrame) -> DataFrame:
    """Per plan and measure of ``measured_quotes``: the exact rate and its 95% limits."""
    counts = [F.sum(m).alias(m) for m in MEASURES]
    by_prescriber = quotes.groupBy("plan_id", "prescriber").agg(F.count(F.lit(1)).alias("quotes"), *counts)
    totals = by_prescriber.groupBy("plan_id").agg(
        F.sum("quotes").alias("quotes"), F.count("prescriber").alias("prescribers"), *counts
    )
    classes = by_prescriber.where("prescriber IS NOT NULL").groupBy("plan_id", "quotes", *MEASURES).agg(
        F.count(F.lit(1)).alias("prescribers")
    )
    limits = classes.repartition("plan_id").mapInPandas(drawn_limits, LIMITS)
    rates = totals.unpivot(["plan_id", "quotes", "prescribers"], list(MEASURES), "measure", "holding")
    same = rates["plan_id"].eqNullSafe(limits["plan_id"]) & (rates["measure"] == limits["measure"])
    enough = F.col("prescribers") >= MIN_PRESCRIBERS
    return rates.join(limits, same, "left").select(
        rates["plan_id"],
        rates["measure"],
        "quotes",
        "prescribers",
        (F.col("holding") / F.col("quotes")).alias("rate"),
        *[F.when(enough, F.col(c)).alias(c) for c in ("lower", "upper")],
    )


def plan_rate_confidence(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Prior-authorization, step-therapy and generic-opportunity rates per plan with 95% confidence limits."""
    raw = landing(spark, raw_dir)
    tables = [raw.read(t) for t in ("fact_price_quote", "fact_rtpb_request", "fact_covered_alternative")]
    return rates_with_limits(measured_quotes(*tables))


# Reference SQL (DuckDB) for all columns but the limits, which are drawn.
RATES_SQL = """
WITH quotes AS (
  SELECT DISTINCT q.*, prescriber, EXISTS (
    FROM fact_covered_alternative a
    WHERE a.transaction_id = q.transaction_id AND a.alt_price_quote < q.price_quote AND lower(a.alt_drug_type) = 'generic'
  ) AS cheaper_generic
  FROM fact_price_quote q
  JOIN (SELECT transaction_id, min(prescriber_sk) AS prescriber FROM fact_rtpb_request GROUP BY 1) r USING (transaction_id)
)
SELECT plan_id, measure, count(*) AS quotes, count(DISTINCT prescriber) AS prescribers, avg(CASE measure
  WHEN 'prior_auth' THEN (prior_auth_required = 'Y')::INT
  WHEN 'step_therapy' THEN (step_therapy_flag = 'Y')::INT
  ELSE cheaper_generic::INT END) AS rate
FROM quotes, unnest(['prior_auth', 'step_therapy', 'generic_opportunity']) AS m(measure)
GROUP BY ALL"""
