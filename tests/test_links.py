"""Links between tables found by their values, against a plain search through all pairs of columns."""

from __future__ import annotations

import os

import pytest

from rxcost.plans import links
from rxcost.plans.common import landing
from rxcost.schemas import RAW_TABLES
from tests.conftest import data_root


def search(tables):
    """All links as (child table, column, parent table, column): (rows, matched, match share, parent share, rank)."""
    columns = {}
    for table, df in tables.items():
        names = [(c, kind) for c, kind in df.dtypes if kind in ("string", "int", "bigint")]
        rows = df.select(*[c for c, _ in names]).collect()
        for i, (c, _) in enumerate(names):
            columns[table, c] = [r[i] for r in rows if r[i] is not None]
    sets = {c: set(values) for c, values in columns.items()}
    found = {}
    for child, values in columns.items():
        near = []
        for parent, own in sets.items():
            matched = sum(v in own for v in values) if parent[0] != child[0] else 0
            if matched and 10 * len(own) >= 9 * len(columns[parent]) and 10 * matched >= 9 * len(values):
                near.append((-len(own & sets[child]) / len(own), -matched / len(values), parent, matched))
        for rank, (used, share, parent, matched) in enumerate(sorted(near), 1):
            found[(*child, *parent)] = (len(values), matched, -share, -used, rank)
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_links_agree_with_a_plain_search(spark, scale):
    folder = os.path.join(data_root(), scale)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in links.table_link_discovery(spark, folder).collect()}
    raw = landing(spark, folder)
    assert got == search({t: raw.read(t) for t in RAW_TABLES})
    assert got["fact_claim", "member_sk", "dim_member", "member_sk"][2] >= 0.9


def test_values_decide_not_names(spark):
    people = spark.createDataFrame([(i, str(i + 100)) for i in range(50)], "person long, code string")
    visits = spark.createDataFrame([(i % 40, str(i), i % 50 + 100) for i in range(90)], "who int, code string, number int")
    empty = spark.createDataFrame([], "person long, note string")
    got = {tuple(r)[:4] for r in links.value_links({"people": people, "visits": visits, "empty": empty}).collect()}
    assert ("visits", "who", "people", "person") in got
    assert not any(parent == "people" and column == "code" for _, _, parent, column in got)
