"""Claim, prior-authorization and audit jobs against their reference SQL over the sf0.01 tables."""

from __future__ import annotations

import pytest

from rxcost.plans import audit, prior_auth


def test_pa_decision_time_percentiles_within_rank_tolerance(spark, sf_dir, duck):
    got = prior_auth.pa_decision_time_percentiles(spark, sf_dir).collect()
    assert got
    for r in got:
        chan = "IS NULL" if r.request_channel is None else f"= '{r.request_channel}'"
        vals = sorted(
            v for v, in duck.sql(
                "SELECT (epoch(decision_timestamp_utc) - epoch(request_timestamp_utc)) / 3600.0 FROM pa_request "
                "WHERE request_timestamp_utc IS NOT NULL AND decision_timestamp_utc IS NOT NULL "
                f"AND plan_sk = {r.plan_sk} AND request_channel {chan}"
            ).fetchall()
        )
        n = len(vals)
        assert r.cases == n and abs(r.max_hours - vals[-1]) < 1e-9
        for value, q in ((r.p50_hours, 0.5), (r.p90_hours, 0.9)):
            ranks = [i + 1 for i, x in enumerate(vals) if abs(x - value) < 1e-9]
            assert any(abs(k / n - q) <= 0.01 + 1.0 / n for k in ranks)
