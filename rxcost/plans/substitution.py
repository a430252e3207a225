"""Substitution groups: drugs connected by being offered as alternatives to one another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcost.operators.components import connected_components
from rxcost.plans.common import landing


def substitution_edges(quotes: DataFrame, alts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (every quoted or offered drug code) and distinct undirected quote-drug/alternative-drug edges.

    The edge list is distinct drug pairs, bounded by the drug dimension rather
    than by the number of quotes, so the iterative labelling works on a small graph
    even when building it scans every quote and alternative.
    """
    q = quotes.where(F.col("transaction_id").isNotNull() & F.col("drug_ndc").isNotNull()).select(
        F.col("transaction_id").alias("__q_txn"), "drug_ndc"
    ).distinct()
    a = alts.where(F.col("transaction_id").isNotNull() & F.col("alt_drug_ndc").isNotNull()).select(
        "transaction_id", "alt_drug_ndc"
    ).distinct()
    edges = (
        q.join(a, q["__q_txn"] == a["transaction_id"])
        .select(F.col("drug_ndc").alias("src"), F.col("alt_drug_ndc").alias("dst"))
        .distinct()
    )
    nodes = (
        quotes.select(F.col("drug_ndc").alias("id"))
        .unionByName(alts.select(F.col("alt_drug_ndc").alias("id")))
        .where(F.col("id").isNotNull())
        .distinct()
    )
    return nodes, edges


def substitution_group_table(quotes: DataFrame, alts: DataFrame) -> DataFrame:
    """One row per drug code: its group (smallest code of the component) and the group's size."""
    nodes, edges = substitution_edges(quotes, alts)
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy(F.col("label").alias("__g")).agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, labels["label"] == sizes["__g"]).select(
        F.col("id").alias("ndc"), F.col("label").alias("group_id"), "group_size"
    )


def substitution_groups(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Connected groups of drugs linked through covered-alternative offers."""
    raw = landing(spark, raw_dir)
    return substitution_group_table(raw.read("fact_price_quote"), raw.read("fact_covered_alternative"))


# --- reference SQL (DuckDB) -------------------------------------------------------------------

SUBSTITUTION_GROUPS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT q.drug_ndc AS src, a.alt_drug_ndc AS dst
  FROM fact_price_quote q JOIN fact_covered_alternative a ON q.transaction_id = a.transaction_id
  WHERE q.drug_ndc IS NOT NULL AND a.alt_drug_ndc IS NOT NULL
),
u AS (SELECT src, dst FROM e UNION SELECT dst, src FROM e),
nodes AS (
  SELECT drug_ndc AS id FROM fact_price_quote WHERE drug_ndc IS NOT NULL
  UNION SELECT alt_drug_ndc FROM fact_covered_alternative WHERE alt_drug_ndc IS NOT NULL
),
reach(id, r) AS (
  SELECT id, id FROM nodes
  UNION
  SELECT reach.id, u.dst FROM reach JOIN u ON reach.r = u.src
),
g AS (SELECT id, min(r) AS group_id FROM reach GROUP BY id)
SELECT id AS ndc, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g
"""
