"""Which plan would have cost each member least, given the drugs they filled."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcost.operators.dedup import drop_copies
from rxcost.plans.claims import stayed_paid
from rxcost.plans.common import landing
from rxcost.plans.models import first_plan_per_id
from rxcost.plans.silver import QUOTE_DEDUP_SQL, dedup_quotes

YEAR = (dt.date(2025, 1, 1), dt.date(2025, 12, 31))

# Members and plans are compared in cells of one group of plans and one group of members, whatever their numbers.
PLAN_GROUPS, MEMBER_GROUPS = 32, 2


def unit_prices(quotes_dedup: DataFrame, alts: DataFrame) -> DataFrame:
    """Price of one unit of each drug under each plan: all offers' price over their quantity, to four decimals.

    A quote offers its drug and every alternative listed with it. Rounding is half up, in whole numbers, so that no
    digit depends on the precision of a division.
    """
    quotes = quotes_dedup.select("transaction_id", "plan_id", "drug_ndc", "price_quote", "requested_quantity")
    listed = drop_copies(alts, ["alt_row_id"]).select("transaction_id", "alt_drug_ndc", "alt_price_quote", "alt_quantity")
    others = quotes.select("transaction_id", "plan_id").join(listed, "transaction_id").drop("transaction_id")
    offers = quotes.drop("transaction_id").toDF("plan_id", "ndc", "price", "quantity").union(others)
    rounded = F.expr("(abs(cents) * 200 + quantity) div (quantity * 2) * IF(cents < 0, -1, 1)")
    return (
        offers.where("plan_id IS NOT NULL AND ndc IS NOT NULL AND price IS NOT NULL AND quantity > 0")
        .groupBy("plan_id", "ndc")
        .agg((F.sum("price") * 100).cast("bigint").alias("cents"), F.sum("quantity").alias("quantity"))
        .select("plan_id", "ndc", (rounded.cast("decimal(18,0)") * F.lit("0.0001").cast("decimal(4,4)")).alias("unit_price"))
    )


def cheapest_in_cell(wanted: pa.Table, offers: pa.Table) -> pa.Table:
    """Per member, the cheapest of the offered plans that price all drugs the member wants; of equal ones the smallest id."""
    wanted, offers = wanted.sort_by("member_sk"), offers.sort_by("plan_id")
    members, units = wanted["member_sk"].to_numpy(), wanted["units"].to_numpy()
    plans, unit_prices = offers["plan_id"].combine_chunks().dictionary_encode(), offers["unit_price"].to_numpy()
    member_starts = np.flatnonzero(np.diff(members, prepend=members[:1] - 1))
    rows = np.diff(member_starts, append=len(members))
    best_plan = np.full(len(rows), -1)
    best_cost = np.zeros(len(rows), np.int64)
    if len(members) and len(unit_prices):
        if float(np.abs(units).max()) * float(np.abs(unit_prices).max()) * int(rows.max()) >= 2**62:
            units, unit_prices, best_cost = (x.astype(object) for x in (units, unit_prices, best_cost))
        drugs = pc.unique(offers["ndc"])
        offered = pc.index_in(offers["ndc"], drugs).to_numpy()
        needed = pc.fill_null(pc.index_in(wanted["ndc"], drugs), len(drugs)).to_numpy()  # the last place: no plan has it
        plan_ends = np.cumsum(np.bincount(plans.indices.to_numpy()))
        for plan, (start, end) in enumerate(zip([0, *plan_ends], plan_ends)):
            price, priced = np.zeros(len(drugs) + 1, unit_prices.dtype), np.zeros(len(drugs) + 1, bool)
            price[offered[start:end]], priced[offered[start:end]] = unit_prices[start:end], True
            cost = np.add.reduceat(price[needed] * units, member_starts)
            better = np.logical_and.reduceat(priced[needed], member_starts) & ((best_plan < 0) | (cost < best_cost))
            best_plan[better], best_cost[better] = plan, cost[better]
    found = best_plan >= 0
    return pa.table(
        {
            "member_sk": pa.array(members[member_starts][found], pa.int64()),
            "plan_id": plans.dictionary.take(pa.array(best_plan[found])),
            "priced_drugs": pa.array(rows[found], pa.int64()),
            "cost": pa.array(best_cost[found].tolist(), pa.decimal128(26, 0)),
        }
    )


def cheapest_offers(drugs: DataFrame, prices: DataFrame) -> DataFrame:
    """Per member, the cheapest plan of their type in each group of plans, if one prices all their drugs.

    Each member's drugs go once to every group of plans and each price once to every group of members, so what is
    shuffled grows with the tables and not with the pairs of members and plans.
    """
    cell = ["kind", "plan_group", "member_group"]
    every = lambda groups: F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    dealt = lambda column, groups: F.pmod(F.xxhash64(column), F.lit(groups)).cast("int")
    wanted = drugs.where("plan_type IS NOT NULL").select(
        F.col("plan_type").alias("kind"), every(PLAN_GROUPS).alias("plan_group"),
        dealt("member_sk", MEMBER_GROUPS).alias("member_group"), "member_sk", "ndc", "units",
    )
    offers = prices.where("plan_type IS NOT NULL").select(
        F.col("plan_type").alias("kind"), dealt("plan_id", PLAN_GROUPS).alias("plan_group"),
        every(MEMBER_GROUPS).alias("member_group"), "plan_id", "ndc", (F.col("unit_price") * 10000).cast("bigint").alias("unit_price"),
    )
    found = wanted.groupBy(*cell).cogroup(offers.groupBy(*cell)).applyInArrow(
        cheapest_in_cell, "member_sk BIGINT, plan_id STRING, priced_drugs BIGINT, cost DECIMAL(26,0)"
    )
    return found.withColumn("cost", (F.col("cost") * F.lit("0.0001").cast("decimal(4,4)")).cast("decimal(26,4)"))


def cheapest_plans(
    claims: DataFrame, prices: DataFrame, members: DataFrame, plans: DataFrame, start: dt.date = YEAR[0], end: dt.date = YEAR[1]
) -> DataFrame:
    """Per member with fills: their cost under the current plan and under the cheapest plan of the same type.

    A cost is unknown (null) if the plan has no price for one of the member's drugs. Fills collapse to one row per
    member and drug first. Pairs of members and plans are never shuffled: there would be many more than either.
    """
    day = F.to_date("fill_date_utc")
    filled = (
        stayed_paid(claims)
        .where((F.col("quantity") > 0) & day.between(F.lit(start), F.lit(end)))
        .groupBy("member_sk", "ndc")
        .agg(F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("fills"))
    )
    types = first_plan_per_id(plans).select("plan_id", "plan_type")
    own = members.join(types, "plan_id", "left").select("member_sk", F.col("plan_id").alias("current_plan_id"), "plan_type")
    drugs = filled.join(own, "member_sk", "left")
    cost = F.sum(F.col("units").cast("decimal(12,0)") * F.col("unit_price")).cast("decimal(26,4)")
    priced = F.count("unit_price") == F.count(F.lit(1))
    current = (
        drugs.join(prices.withColumnRenamed("plan_id", "current_plan_id"), ["current_plan_id", "ndc"], "left")
        .groupBy("member_sk", "current_plan_id")
        .agg(F.sum("fills").alias("fills"), F.count(F.lit(1)).alias("drugs"), F.when(priced, cost).alias("current_cost"))
    )
    offered = cheapest_offers(drugs, prices.join(types, "plan_id"))
    best = (
        current.select("member_sk", "drugs")
        .join(offered, "member_sk")
        .where("priced_drugs = drugs")
        .groupBy("member_sk")
        .agg(F.min(F.struct("cost", "plan_id")).alias("best"))
    )
    return current.join(best, "member_sk", "left").select(
        "member_sk",
        "fills",
        "current_plan_id",
        "current_cost",
        F.col("best.plan_id").alias("best_plan_id"),
        F.col("best.cost").alias("best_cost"),
        (F.col("current_cost") - F.col("best.cost")).alias("saving"),
    )


# --- jobs over a raw landing ------------------------------------------------------------------


def cheapest_plan_per_member(spark: SparkSession, raw_dir: str) -> DataFrame:
    """For each member with fills in 2025, the plan of their type that would have cost least, and the saving."""
    raw = landing(spark, raw_dir)
    prices = unit_prices(dedup_quotes(raw.read("fact_price_quote")), raw.read("fact_covered_alternative"))
    return cheapest_plans(raw.read("fact_claim"), prices, raw.read("dim_member"), raw.read("dim_plan"))


# --- reference SQL (DuckDB) -------------------------------------------------------------------

CHEAPEST_PLAN_SQL = f"""
WITH q AS ({QUOTE_DEDUP_SQL}),
a AS (SELECT DISTINCT ON (alt_row_id) * FROM fact_covered_alternative WHERE alt_row_id IS NOT NULL),
offers AS (
  SELECT plan_id, drug_ndc AS ndc, price_quote AS price, requested_quantity AS n FROM q
  UNION ALL SELECT q.plan_id, a.alt_drug_ndc, a.alt_price_quote, a.alt_quantity FROM q JOIN a USING (transaction_id)
),
totals AS (
  SELECT plan_id, ndc, (sum(price) * 100)::BIGINT AS cents, sum(n)::BIGINT AS n
  FROM offers WHERE price IS NOT NULL AND n > 0 GROUP BY 1, 2
),
unit AS (SELECT plan_id, ndc, ((cents * 200 + n) // (2 * n))::BIGINT AS price FROM totals),
f AS (
  SELECT member_sk, ndc, quantity FROM fact_claim c
  WHERE claim_status = 'PAID' AND reversal_flag = 'N' AND quantity > 0
    AND year(fill_date_utc AT TIME ZONE 'UTC') = 2025
    AND NOT EXISTS (SELECT 1 FROM fact_claim r WHERE r.claim_id = c.claim_id AND r.reversal_flag = 'Y')
),
p AS (SELECT plan_id, arg_min(plan_type, plan_sk) AS plan_type FROM dim_plan GROUP BY 1),
m AS (SELECT member_sk, plan_id, plan_type FROM dim_member LEFT JOIN p USING (plan_id)),
cur AS (
  SELECT f.member_sk, m.plan_id, count(*) AS fills,
    CASE WHEN count(*) = count(u.price) THEN sum(f.quantity * u.price) END AS cost
  FROM f LEFT JOIN m ON f.member_sk = m.member_sk LEFT JOIN unit u ON u.plan_id = m.plan_id AND u.ndc = f.ndc GROUP BY 1, 2
),
alts AS (
  SELECT f.member_sk, p.plan_id, sum(f.quantity * u.price) AS cost
  FROM f JOIN m ON f.member_sk = m.member_sk JOIN p ON p.plan_type = m.plan_type
    LEFT JOIN unit u ON u.plan_id = p.plan_id AND u.ndc = f.ndc
  GROUP BY 1, 2 HAVING count(*) = count(u.price)
),
best AS (SELECT DISTINCT ON (member_sk) * FROM alts ORDER BY member_sk, cost, plan_id)
SELECT cur.member_sk, cur.fills, cur.plan_id AS current_plan_id, cur.cost / 10000 AS current_cost,
  best.plan_id AS best_plan_id, best.cost / 10000 AS best_cost, (cur.cost - best.cost) / 10000 AS saving
FROM cur LEFT JOIN best ON cur.member_sk = best.member_sk
"""
