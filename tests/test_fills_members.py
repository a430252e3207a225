"""Fills against quotes, request journeys, adherence, weekly price changes and member keys."""

from __future__ import annotations

import collections
import datetime as dt
import hashlib
import hmac
import os
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from rxcost.plans import  members, plan_choice, silver
from rxcost.plans.common import landing, store_for
from tests.conftest import data_root


def test_release_has_one_token_per_member_and_no_identifiers(spark, small_dir):
    secret = "made up for this test"
    got = members.deidentified_release(spark, small_dir, secret)
    raw, store = landing(spark, small_dir), store_for(spark, small_dir)
    for table, counted in members.RELEASED.items():
        rows, written = raw.read(table), store.read("release", table)
        assert written.count() == rows.count()
        assert not {"member_sk", "member_id", "first_name", "dob", "email", "zip", "subscriber_id"} & {
            c.lower() for c in written.columns
        }
        if counted:
            assert got.agg(F.sum(counted)).first()[0] == rows.where("member_sk is not null").count()
    known = {r[0] for r in raw.read("dim_member").select("member_sk").collect() if r[0] is not None}
    tokens = {r.member_token for r in got.collect()}
    assert {hmac.new(secret.encode(), str(m).encode(), hashlib.sha256).hexdigest() for m in known} <= tokens
    assert got.count() == len(tokens)


def test_secret_stays_out_of_the_plan(spark, small_dir):
    secret = "made up for this test"
    rows = members.released(landing(spark, small_dir).read("dim_member"), secret)
    plan = rows._jdf.queryExecution().toString()
    for pad in (0, 0x36, 0x5C):
        key = bytes(b ^ pad for b in secret.encode())
        assert key.hex() not in plan.lower() and key.decode("latin-1") not in plan
        assert " ".join(f"{b:02x}" for b in key) not in plan.lower()


def test_member_key_is_kept_beside_the_enriched_table(spark, small_dir):
    silver.silver_claims_with_members(spark, small_dir)
    found = store_for(spark, small_dir).read("silver", "claims_member_silver_join_key").first()
    assert (found.join_key, found.key_level) == ("member_sk", "member")


def shortened_groups(rows, k):
    """Groups of (gender, age band, postal code) released with as many digits as keep ``k`` members together."""
    groups, left = {}, [(g, a, z or "") for g, a, z in rows]
    for digits in range(5, -1, -1):
        sizes = collections.Counter((g, a, z[:digits]) for g, a, z in left)
        groups |= {(*key, digits): n for key, n in sizes.items() if n >= k}
        left = [(g, a, z) for g, a, z in left if sizes[g, a, z[:digits]] < k]
    return groups, len(left)


@pytest.mark.parametrize("scale,k", [("sf0.001", 11), ("sf0.01", 40), ("odd", 11), ("odd", 10**6)])
def test_released_groups_hold_enough_members(spark, scale, k):
    folder = os.path.join(data_root(), scale)
    got = {tuple(r)[:4]: r.members for r in members.k_anonymous_members(spark, folder, k).collect()}
    rows = [tuple(r) for r in landing(spark, folder).read("dim_member").select("gender", "age_band", "zip").collect()]
    groups, withheld = shortened_groups(rows, k)
    assert got == groups
    store = store_for(spark, folder)
    assert tuple(store.read("release", "member_demographics_counts").first()) == (len(rows) - withheld, withheld)
    assert store.read("release", "member_demographics").columns == ["gender", "age_band", "zip_prefix", "zip_digits"]


@pytest.mark.parametrize("factor", [1, 10**15])
def test_cheapest_plan_prices_every_drug_and_ties_go_to_the_smallest_id(factor):
    prices = {"c": {"x": 1, "y": 5}, "b": {"x": 2, "y": 3}, "a": {"x": 3, "y": 3}, "d": {"x": 0}}
    wanted = {1: {"x": 7}, 2: {"x": 20000, "y": 10000}, 3: {"y": 4}, 4: {"x": 1, None: 1}, 5: {"z": 1}}
    got = plan_choice.cheapest_in_cell(
        pa.table(dict(zip(["member_sk", "ndc", "units"], zip(*[(m, d, n) for m, w in wanted.items() for d, n in w.items()])))),
        pa.table(dict(zip(["plan_id", "ndc", "unit_price"], zip(*[(p, d, n * factor) for p, o in prices.items() for d, n in o.items()])))),
    )
    assert [tuple(r.values()) for r in got.to_pylist()] == [
        (1, "d", 1, 0), (2, "b", 2, 70000 * factor), (3, "a", 1, 12 * factor)
    ]
