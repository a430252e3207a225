"""KPIs of periods from stored days, rates with confidence limits, and the layout of the quote files."""

from __future__ import annotations

import datetime as dt
import os
import statistics
import tempfile
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxcost.plans import confidence, layout
from rxcost.plans.common import store_for
from rxcost.plans.silver import quotes_silver_from


def test_limits_equal_those_of_drawing_prescribers(spark):
    rng = np.random.default_rng(5)
    rows = [("P", p, int(rng.random() < 0.2 + 0.4 * (p % 4 == 0)), 0, 1) for p in range(80) for _ in range(1 + p % 6)]
    table = spark.createDataFrame(rows, f"plan_id string, prescriber long, {', '.join(f'{m} long' for m in confidence.MEASURES)}")
    first = {r.measure: r for r in confidence.rates_with_limits(table).collect()}
    again = {r.measure: r for r in confidence.rates_with_limits(table.repartition(7).orderBy(F.rand())).collect()}
    assert first == again
    counts = np.array([[sum(r[2] for r in rows if r[1] == p), sum(r[1] == p for r in rows)] for p in range(80)])
    sums = counts[rng.integers(0, 80, (20_000, 80))].sum(axis=1)
    lower, upper = np.percentile(sums[:, 0] / sums[:, 1], [2.5, 97.5])
    found = first["prior_auth"]
    assert abs(found.lower - lower) < (upper - lower) / 5 and abs(found.upper - upper) < (upper - lower) / 5
    assert (first["step_therapy"].upper, first["generic_opportunity"].lower) == (0, 1)


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_lookups_read_few_files(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    report = layout.quote_lookup_layout(spark, path).collect()
    stored, silver = store_for(spark, path).read("silver", layout.TABLE), quotes_silver_from(spark, path)
    assert stored.dtypes == silver.dtypes
    assert stored.exceptAll(silver).isEmpty() and silver.exceptAll(stored).isEmpty()
    sizes = [r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()]
    assert [r.lookup_column for r in report] == ["plan_id", "ndc"]
    assert {r.files for r in report} == {len(sizes)} == {min(64, sum(sizes))}
    if sum(sizes) >= 10_000:
        assert max(sizes) <= 3 * sum(sizes) / len(sizes)
        assert all(r.avg_files_read <= r.files * (0.25 + 1 / r.lookup_values) for r in report)
