"""Dimension history: versions and deliveries follow from the stored changes. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from rxcost.plans.history import DimensionHistory
from rxcost.sources.store import PathStore

DATES = [dt.date(2025, month, 1) for month in range(1, 6)]


def test_versions_and_deliveries_follow_from_changes(spark):
    rng = random.Random(3)
    deliveries = [
        {key: (key, rng.choice(["a", "A", None]), rng.choice([1, None])) for key in range(12) if rng.random() < 0.7} for _ in DATES
    ]
    history = DimensionHistory(PathStore(spark, tempfile.mkdtemp(prefix="history-", dir="/tmp")), "dim", "id")
    frames = [spark.createDataFrame(list(d.values()), "id long, name string, size int") for d in deliveries]
    for date, frame in zip(DATES, frames):
        history.load(date, frame)
    versions = [tuple(r) for r in history.publish().collect()]
    history.load(DATES[-1], frames[-1].unionByName(frames[-1]))
    assert sorted(map(repr, versions)) == sorted(repr(tuple(r)) for r in history.publish().collect())
    for date, held in zip(DATES, deliveries):
        valid = [v[:3] for v in versions if v[3] <= date and (v[4] is None or v[4] > date)]
        assert {v[0]: v for v in valid} == held and len(valid) == len(held)
        assert {r["id"]: tuple(r["row"]) for r in history.as_of(date).collect()} == held
    expected = []
    for key in range(12):
        rows = [None] + [d.get(key) for d in deliveries]
        expected += [(date, key) for date, old, new in zip(DATES, rows, rows[1:]) if old != new]
    assert sorted((r["delivery"], r["id"]) for r in history.changes().collect()) == sorted(expected)
