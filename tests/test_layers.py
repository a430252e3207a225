"""Silver and gold jobs against their reference SQL over the sf0.01 tables."""

from __future__ import annotations

import pytest

from rxcost.plans import silver
from tests.compare import assert_same
from tests.conftest import duck_over


def test_price_member_rows_on_small_tables(spark, small_dir):
    """Plan-grain enrichment is quadratic in size, so its full rows are compared on the smallest tables."""
    assert_same(silver.silver_price_member(spark, small_dir), duck_over(small_dir), silver.PRICE_MEMBER_SILVER_SQL)


def test_price_member_counts(spark, sf_dir, duck):
    got = silver.silver_price_member(spark, sf_dir).groupBy("plan_id").count()
    sql = f"SELECT plan_id, count(*) AS count FROM ({silver.PRICE_MEMBER_SILVER_SQL}) GROUP BY plan_id"
    assert_same(got, duck, sql)
