"""Reproducible Bernoulli sampling, independent of partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_UNIT = 1 << 40


def unit_hash(seed: int, key: str) -> F.Column:
    """A pseudo-random number in [0, 1) fixed by (seed, key): same input, same draw, on any cluster."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(_UNIT)) / F.lit(float(_UNIT))


def bernoulli_sample(
    df: DataFrame,
    stratum: str,
    key: str,
    fraction: float,
    seed: int,
    fractions: dict | None = None,
) -> DataFrame:
    """Keep each row independently with its stratum's probability (``fraction`` unless overridden).

    The draw is a hash of (seed, key) rather than a random stream, so a rerun,
    a retried task or a different partitioning keeps exactly the same rows, and
    a different seed gives a different sample. ``fractions`` maps stratum values
    to their own probability; strata not listed (null included) use ``fraction``.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    p = F.lit(float(fraction))
    if fractions:
        for value, f in fractions.items():
            cond = F.col(stratum).isNull() if value is None else F.col(stratum) == F.lit(value)
            p = F.when(cond, F.lit(float(f))).otherwise(p)
    return df.where(unit_hash(seed, key) < p)
