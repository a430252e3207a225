"""The five-quote worked example, with every value derived by hand."""

from __future__ import annotations

import pytest
from rxcost.plans.silver import price_member_silver, price_quote_silver
from tests.fixtures import worked_example


@pytest.fixture(scope="module")
def ex(spark):
    t = worked_example(spark)
    t["silver"] = price_quote_silver(t["fact_price_quote"], t["dim_plan"], t["dim_drug"])
    t["member_grain"], t["key"], t["level"] = price_member_silver(t["fact_price_quote"], t["dim_member"])
    return t


def rows(df, *key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def test_silver_shapes(ex):
    assert ex["silver"].count() == 5 and len(ex["silver"].columns) == 20
    assert [r.transaction_id for r in ex["silver"].where("high_cost_flag = 'Y'").collect()] == ["t2"]
    assert (ex["key"], ex["level"]) == ("plan_id", "plan")
    assert ex["member_grain"].count() == 9 and len(ex["member_grain"].columns) == 24
