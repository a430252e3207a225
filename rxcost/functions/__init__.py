"""Column-level rules: flags, strict time parsing, identifier-name scrubbing, exact means and rates.

Everything here returns built-in Spark Column expressions, so it stays inside
whole-stage code generation; nothing is evaluated in Python per row.
"""

from rxcost.functions.columns import (
    ISO_UTC_PATTERN,
    MissingColumnsError,
    conform,
    drop_phi_columns,
    high_cost_flag,
    is_generic_type,
    mean_double,
    parse_iso_utc,
    phi_columns,
    plan_type_flag,
    rate,
    with_high_cost_flag,
    with_plan_flags,
    with_savings,
    yn_flag,
)

__all__ = [
    "ISO_UTC_PATTERN",
    "MissingColumnsError",
    "conform",
    "drop_phi_columns",
    "high_cost_flag",
    "is_generic_type",
    "mean_double",
    "parse_iso_utc",
    "phi_columns",
    "plan_type_flag",
    "rate",
    "with_high_cost_flag",
    "with_plan_flags",
    "with_savings",
    "yn_flag",
]
