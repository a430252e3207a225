"""Dropping re-delivered copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_copies(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per distinct non-null ``key``; rows sharing a key are identical copies, so any one is kept.

    Shuffles once on the key. Idempotent: applying it to its own output changes nothing.
    """
    key = list(key)
    cond = None
    for k in key:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond).dropDuplicates(key)
