"""Column expressions shared by the silver and gold jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxcost.schemas import PHI_COLUMN_NAMES

# ISO-8601 UTC instants as the producing systems send them, e.g. 2025-03-01T10:00:02Z.
ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
_ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"

HIGH_COST_THRESHOLD = 100


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_utc(c: str | Column) -> Column:
    """Parse text of exactly the form yyyy-MM-ddTHH:mm:ssZ as a UTC instant.

    Anything else (junk, bare numbers, impossible dates, null) becomes null
    without failing the job, also under ANSI mode.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_UTC_PATTERN), F.try_to_timestamp(c, F.lit(_ISO_UTC_FORMAT)))


def yn_flag(condition: Column) -> Column:
    """'Y' where the condition holds, 'N' otherwise (a null condition gives 'N')."""
    return F.when(condition, F.lit("Y")).otherwise(F.lit("N"))


def plan_type_flag(plan_type: str | Column, value: str) -> Column:
    """'Y' when the plan type is exactly ``value`` (case and spaces count)."""
    return yn_flag(_col(plan_type) == F.lit(value))


def high_cost_flag(price: str | Column, threshold: int = HIGH_COST_THRESHOLD) -> Column:
    """'Y' when the price is at least the threshold (inclusive); a null price gives 'N'."""
    return yn_flag(_col(price) >= F.lit(threshold))


def is_generic_type(alt_type: str | Column) -> Column:
    """True when the alternative type lower-cases to exactly 'generic' (no trimming); never null."""
    return F.coalesce(F.lower(_col(alt_type)) == F.lit("generic"), F.lit(False))


def mean_double(c: str | Column) -> Column:
    """Mean of the non-null values as a double, null when there are none.

    The sum is taken exactly (decimal or long) before the division, so the result
    does not depend on the order in which partial sums are combined.
    """
    c = _col(c)
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def rate(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double; null when the denominator is 0 or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def phi_columns(columns: Iterable[str], extra: Iterable[str] = ()) -> list[str]:
    """Names among ``columns`` whose lower-cased form is exactly a denylisted identifier name."""
    deny = {n.lower() for n in PHI_COLUMN_NAMES} | {n.lower() for n in extra}
    return [c for c in columns if c.lower() in deny]


def drop_phi_columns(df: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """Drop identifier-named columns by name only; values are never inspected.

    This is a column-name filter, not de-identification: a column named
    ``patient_email`` or ``drug_name`` stays. Applying it twice equals once.
    """
    drop = phi_columns(df.columns, extra)
    return df.drop(*drop) if drop else df


# --- DataFrame-level helpers built on the rules above -----------------------------------------


class MissingColumnsError(Exception):
    """A table lacks columns that a fixed column list requires."""


def conform(df: DataFrame, columns: Iterable[str], renames: dict[str, str] | None = None) -> DataFrame:
    """Select ``columns`` in order, renaming per ``renames`` (source -> output); a missing column is an error."""
    renames = renames or {}
    cols = list(columns)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing columns {missing}; table has {df.columns}")
    return df.select(*[F.col(c).alias(renames.get(c, c)) for c in cols])


def with_plan_flags(quotes: DataFrame) -> DataFrame:
    """Add is_commercial / is_dod: 'Y' when patient_plan_type is exactly 'Commercial' / 'DoD'."""
    return quotes.withColumns(
        {
            "is_commercial": plan_type_flag("patient_plan_type", "Commercial"),
            "is_dod": plan_type_flag("patient_plan_type", "DoD"),
        }
    )


def with_high_cost_flag(quotes: DataFrame, threshold: int = HIGH_COST_THRESHOLD) -> DataFrame:
    """Add high_cost_flag: 'Y' when price_quote is at least ``threshold``."""
    return quotes.withColumn("high_cost_flag", high_cost_flag("price_quote", threshold))


def with_savings(pairs: DataFrame) -> DataFrame:
    """Add potential_savings = requested_price - alt_price_quote (negative or null allowed)."""
    return pairs.withColumn("potential_savings", F.col("requested_price") - F.col("alt_price_quote"))
