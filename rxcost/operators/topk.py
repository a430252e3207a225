"""Exact top-k per group that stays parallel when one group holds most rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    salt_buckets: int = 16,
    salt_by: str | None = None,
) -> DataFrame:
    """Keep the first ``k`` rows of each group under a total order, numbered 1..k in ``rank_col``.

    Two phases keep a hot group from landing in one task: rows are first ranked
    within (group, salt) sub-groups and only each sub-group's first ``k`` survive;
    the final ranking then sees at most ``k * salt_buckets`` rows per group. The
    overall first ``k`` of a group are always among the sub-groups' first ``k``,
    so the result is exact. ``order_cols`` must make the order total (add a
    unique tie-breaker) for the ranks to be repeatable.
    """
    group_cols = list(group_cols)
    if salt_buckets > 1:
        salt_src = [F.col(salt_by)] if salt_by else [F.col(f"`{c}`") for c in df.columns]
        salted = df.withColumn("__salt", F.pmod(F.xxhash64(*salt_src), F.lit(salt_buckets)))
        w1 = Window.partitionBy(*group_cols, "__salt").orderBy(*order_cols)
        df = salted.withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= k).drop("__r", "__salt")
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
