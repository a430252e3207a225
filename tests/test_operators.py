"""Operators against brute-force answers on small invented inputs, odd rows included."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from rxcost.operators.components import connected_components
from rxcost.operators.sessions import assign_sessions
from rxcost.operators.topk import top_k_per_group


def test_top_k_matches_sort_with_a_hot_group(spark):
    rng = random.Random(3)
    rows = [("hot", i, rng.randint(0, 50)) for i in range(400)] + [("cold", i, rng.randint(0, 50)) for i in range(7)]
    rows += [(None, 1000 + i, 5) for i in range(3)]
    df = spark.createDataFrame(rows, "g STRING, id INT, v INT")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 10, salt_by="id")
    got = {(r.g, r.rank): r.id for r in got.collect()}
    for g in ("hot", "cold", None):
        expect = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:10]
        assert [got[(g, i + 1)] for i in range(len(expect))] == [r[1] for r in expect]
        assert (g, len(expect) + 1) not in got


def _brute_sessions(events, gap):
    out = {}
    by_key = {}
    for k, t in events:
        by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        ts.sort()
        start = prev = None
        for t in ts:
            if prev is None or (t - prev).total_seconds() > gap:
                start = t
            out.setdefault((k, t), set()).add(start)
            prev = t
    return out


def test_sessions_match_a_sequential_scan_across_day_boundaries(spark):
    rng = random.Random(5)
    base = dt.datetime(2025, 1, 1, 23, 0, 0)
    events = []
    for k in (1, 2, 3):
        t = base
        for _ in range(120):
            t = t + dt.timedelta(seconds=rng.choice([0, 60, 1799, 1800, 1801, 3600, 20000]))
            events.append((k, t))
    events.append((1, events[5][1]))
    df = spark.createDataFrame(events, "k BIGINT, ts TIMESTAMP")
    got = {(r.k, r.ts, r.session_start) for r in assign_sessions(df, "k", "ts", 1800).collect()}
    expect = _brute_sessions(events, 1800)
    assert {(k, t): {s} for k, t, s in got} == expect


def test_connected_components_match_union_find(spark):
    edges = [("b", "a"), ("c", "b"), ("e", "d"), ("g", "g"), ("h", "i"), ("i", "j"), ("j", "h")]
    nodes = sorted({x for e in edges for x in e} | {"k"})
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    expect = {n: min(groups[find(n)]) for n in nodes}
    n_df = spark.createDataFrame([(n,) for n in nodes], "id STRING")
    e_df = spark.createDataFrame(edges, "src STRING, dst STRING")
    got = {r.id: r.label for r in connected_components(n_df, e_df).collect()}
    assert got == expect


def test_connected_components_follow_a_long_chain(spark):
    links = list(range(400))
    random.Random(1).shuffle(links)
    edges = spark.createDataFrame([(i, i + 1) for i in links], "src INT, dst INT")
    nodes = spark.range(402).select(F.col("id").cast("int").alias("id"))
    got = {r.id: r.label for r in connected_components(nodes, edges).collect()}
    assert got == {i: 0 for i in range(401)} | {401: 401}


def test_running_total_equals_whole_key_window(spark):
    from pyspark.sql import Window

    from rxcost.operators.running import running_total

    rng = random.Random(2)
    t0 = dt.datetime(2025, 1, 1)
    rows = [(rng.choice([1, 1, 1, 2]), t0 + dt.timedelta(hours=rng.randint(0, 24 * 360)), i, rng.randint(-5, 20))
            for i in range(300)]
    df = spark.createDataFrame(rows, "k INT, ts TIMESTAMP, id INT, v INT")
    got = running_total(df, ["k"], F.month("ts"), [F.col("ts"), F.col("id")], "v", "r")
    w = Window.partitionBy("k").orderBy("ts", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    expect = df.withColumn("r", F.sum("v").over(w))
    assert got.exceptAll(expect.select(*got.columns)).count() == 0
    assert got.count() == 300
