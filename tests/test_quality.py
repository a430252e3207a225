"""Data-quality jobs and substitution groups over the sf0.01 tables."""

from __future__ import annotations

from rxcost.plans import quality, substitution
from tests.compare import assert_same


def test_referential_orphans(spark, sf_dir, duck):
    assert_same(quality.referential_orphans(spark, sf_dir), duck, quality.ORPHANS_SQL)


def test_dimension_key_duplicates(spark, sf_dir, duck):
    assert_same(quality.dimension_key_duplicates(spark, sf_dir), duck, quality.KEY_DUPLICATES_SQL)


def test_substitution_groups(spark, sf_dir, duck):
    assert_same(substitution.substitution_groups(spark, sf_dir), duck, substitution.SUBSTITUTION_GROUPS_SQL)


def test_schema_conformance_reports_drift(spark, sf_dir):
    rows = {(r.table_name, r.column_name): r for r in quality.schema_conformance_check(spark, sf_dir).collect()}
    assert rows[("dim_member", "DOB")].issue == "extra"
    assert rows[("dim_prescriber", "npi")].issue == "extra"
    assert rows[("fact_rtpb_request", "subscriber_id")].issue == "extra"
    t = rows[("fact_price_quote", "response_timestamp_utc")]
    assert (t.issue, t.expected_type, t.found_type) == ("type", "timestamp", "string")
    assert ("fact_claim", "claim_id") not in rows


def test_schema_conformance_finds_missing_and_is_case_insensitive():
    delivered = {"dim_plan": [("PLAN_SK", "bigint"), ("plan_id", "int")]}
    findings = {(c, i) for _, c, i, _, _ in quality.conformance_findings(delivered)}
    assert ("plan_id", "type") in findings
    assert ("plan_name", "missing") in findings
    assert not any(c == "PLAN_SK" for c, _ in findings)


def test_column_profile_within_tolerance(spark, sf_dir, duck):
    got = {(r.table_name, r.column_name): r for r in quality.column_profile(spark, sf_dir).collect()}
    for table in ("fact_price_quote", "dim_member", "audit_event"):
        cols = [c for c, in duck.sql(f"SELECT column_name FROM (DESCRIBE {table})").fetchall()]
        n = duck.sql(f"SELECT count(*) FROM {table}").fetchall()[0][0]
        for c in cols:
            nulls, distinct = duck.sql(
                f'SELECT count(*) FILTER (WHERE "{c}" IS NULL), count(DISTINCT "{c}") FROM {table}'
            ).fetchall()[0]
            r = got[(table, c)]
            assert r.row_count == n and r.null_count == nulls
            assert abs(r.approx_distinct - distinct) <= max(2, 0.05 * distinct), (table, c)


def test_phi_column_scrub_lists_exact_names(spark, sf_dir):
    got = {(r.table_name, r.column_name) for r in quality.phi_column_scrub(spark, sf_dir).collect()}
    assert got == {
        ("dim_member", "first_name"),
        ("dim_member", "last_name"),
        ("dim_member", "DOB"),
        ("dim_member", "zip"),
        ("dim_member", "Email"),
        ("fact_rtpb_request", "subscriber_id"),
    }
