"""Properties that must hold on any input, checked on the sf0.01 tables and on generated text."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rxcost.functions import drop_phi_columns, parse_iso_utc
from rxcost.plans.prior_auth import first_drug_per_ndc
from rxcost.plans.models import first_plan_per_id
from rxcost.plans.silver import price_quote_silver


def test_unique_dimension_keys_keep_quote_rows(spark, sf_dir):
    raw = spark.read.parquet(f"{sf_dir}/fact_price_quote.parquet")
    plans = first_plan_per_id(spark.read.parquet(f"{sf_dir}/dim_plan.parquet"))
    drugs = first_drug_per_ndc(spark.read.parquet(f"{sf_dir}/dim_drug.parquet"))
    assert price_quote_silver(raw, plans, drugs).count() == raw.count()


def test_scrub_is_idempotent(spark, sf_dir):
    members = spark.read.parquet(f"{sf_dir}/dim_member.parquet")
    once = drop_phi_columns(members)
    assert drop_phi_columns(once).columns == once.columns
    assert once.count() == members.count()


stamps = st.datetimes(min_value=dt.datetime(1970, 1, 1), max_value=dt.datetime(2199, 12, 31)).map(
    lambda d: d.replace(microsecond=0)
)


@settings(max_examples=30, deadline=None)
@given(st.lists(stamps, min_size=1, max_size=20), st.lists(st.text(max_size=25), max_size=10))
def test_parser_round_trips_iso_text_and_nulls_the_rest(spark, good, junk):
    text = [d.strftime("%Y-%m-%dT%H:%M:%SZ") for d in good]
    junk = [j for j in junk if not (len(j) == 20 and j.endswith("Z") and j[10:11] == "T")]
    df = spark.createDataFrame([(t,) for t in text + junk], "t STRING")
    got = [r.p for r in df.select(parse_iso_utc("t").alias("p")).collect()]
    assert got[: len(text)] == good
    assert all(p is None for p in got[len(text):])
    assert df.select(F.count(parse_iso_utc("t"))).first()[0] == len(text)
