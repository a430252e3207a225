"""Approximate queries checked against exact answers within their stated error bounds."""

from __future__ import annotations

import math

from rxcost.plans import audit
from rxcost.plans.silver import QUOTE_DEDUP_SQL, RTPB_REQUEST_SILVER_SQL


def _rank_ok(values, v, q, tol=0.01):
    """v is a value of the sorted list whose rank fraction lies within tol of q."""
    n = len(values)
    positions = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(p / n - q) <= tol + 1.0 / n for p in positions)


def test_audit_latency_percentiles(spark, sf_dir, duck):
    got = audit.audit_latency_percentiles(spark, sf_dir).collect()
    assert got
    for r in got:
        vals = sorted(
            v
            for v, in duck.sql(
                "SELECT latency_ms FROM (SELECT *, row_number() OVER (PARTITION BY audit_event_id) rn "
                "FROM audit_event) WHERE rn = 1 AND latency_ms IS NOT NULL "
                f"AND source_system = '{r.source_system}' AND event_type = '{r.event_type}'"
            ).fetchall()
        )
        assert r.events == len(vals) and r.max_ms == vals[-1]
        assert r.p50_ms <= r.p95_ms <= r.p99_ms
        assert _rank_ok(vals, r.p50_ms, 0.50) and _rank_ok(vals, r.p95_ms, 0.95) and _rank_ok(vals, r.p99_ms, 0.99)
