"""Connected components of an undirected graph held as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxcost.sources.store import ensure_checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component (text ids compare as binary).

    ``nodes`` has one column ``id``; ``edges`` has ``src`` and ``dst``; edges with a
    null end link nothing. Alternating star contraction: each round hooks every
    node's larger neighbours, then its smaller ones, to the smallest node it knows,
    until the edges form stars around the components' smallest nodes. Distances
    shrink geometrically, so rounds grow with the logarithm of the graph, the
    number of edges never grows, and there is no limit on rounds. Each round's
    edges are checkpointed to the shared folder: a lost executor costs one round.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    stars = _ordered(edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))).checkpoint()
    before = None
    while (now := _signature(stars)) != before:
        before = now
        stars = _hook_smaller(_hook_larger(stars)).checkpoint()
    roots = stars.select(F.col("a").alias("__node"), F.col("b").alias("__root"))
    return (
        nodes.select("id")
        .distinct()
        .join(roots, F.col("id") == F.col("__node"), "left")
        .select("id", F.coalesce("__root", "id").alias("label"))
    )


def _ordered(pairs: DataFrame) -> DataFrame:
    """Distinct edges with the larger end first; loops and null ends drop out."""
    return (
        pairs.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _signature(edges: DataFrame) -> tuple:
    """A count and an order-free checksum: equal for two rounds only when the edges stopped changing."""
    checksum = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), checksum).first())


def _hook_larger(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node among it and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("__a"), F.least("a", "b").alias("__least"))
    larger = both.where(F.col("b") > F.col("a")).join(least, F.col("a") == F.col("__a"))
    return _ordered(larger.select(F.col("b").alias("a"), F.col("__least").alias("b")))


def _hook_smaller(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy(F.col("a").alias("__a")).agg(F.min("b").alias("__least"))
    smaller = edges.join(least, F.col("a") == F.col("__a")).select(F.col("b").alias("a"), F.col("__least").alias("b"))
    return _ordered(smaller.unionByName(least.select(F.col("__a").alias("a"), F.col("__least").alias("b"))))
