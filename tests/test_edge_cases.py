"""Rule edge cases on small invented rows (all values made up for the tests)."""

from __future__ import annotations

import os
import tempfile

import pytest

from rxcost.functions import MissingColumnsError, conform, drop_phi_columns, is_generic_type, parse_iso_utc
from rxcost.plans.incremental import quote_incremental_upsert
from rxcost.plans.silver import price_quote_silver, rtpb_request_silver
from rxcost.sources.landing import Landing
from rxcost.sources.store import PathStore
from tests.fixtures import d, table


def q(tid, **kw):
    base = dict(transaction_id=tid, patient_plan_type="Commercial", plan_id="P1", drug_ndc="00001-0001-01",
                price_quote=d("10.00"), prior_auth_required="N", step_therapy_flag="N")
    base.update(kw)
    return base


@pytest.fixture(scope="module")
def dims(spark):
    plans = table(spark, "dim_plan", [dict(plan_sk=1, plan_id="P1", plan_type="Commercial", metal_tier="Gold", is_dod="N")])
    drugs = table(spark, "dim_drug", [dict(drug_sk=1, ndc="00001-0001-01", drug_name="x", drug_class="c", is_generic="Y")])
    return plans, drugs


def silver(spark, dims, quotes):
    return price_quote_silver(table(spark, "fact_price_quote", quotes), *dims)


def test_unknown_lookups_keep_the_row(spark, dims):
    s = silver(spark, dims, [q("a", plan_id="NOPE", drug_ndc="99999-9999-99")]).first()
    assert (s.metal_tier, s.drug_class, s.ndc) == (None, None, "99999-9999-99")


def test_identifier_scrub_is_exact_name_only(spark):
    df = spark.createDataFrame([(1, "x", "y", "z", "w")], "id INT, SSN STRING, Email STRING, patient_email STRING, drug_name STRING")
    out = drop_phi_columns(df)
    assert out.columns == ["id", "patient_email", "drug_name"]
    assert drop_phi_columns(out).columns == out.columns


def test_strict_time_parsing(spark):
    df = spark.createDataFrame(
        [("2025-03-01T10:00:02Z",), ("junk",), ("1735689600",), ("2025-02-30T10:00:00Z",), ("2025-03-01 10:00:02",), (None,)],
        "t STRING",
    )
    got = [r.p for r in df.select(parse_iso_utc("t").alias("p")).collect()]
    assert got[0] is not None and str(got[0]) == "2025-03-01 10:00:02"
    assert got[1:] == [None] * 5


def test_requests_in_quote_shape_report_missing_columns(spark):
    wrong = table(spark, "fact_price_quote", [q("a")])
    with pytest.raises(MissingColumnsError) as err:
        rtpb_request_silver(wrong)
    assert "ts_request_utc" in str(err.value)


def _csv_landing(spark, tables: dict) -> str:
    base = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    for name, (header, lines) in tables.items():
        with open(os.path.join(base, f"{name}.csv"), "w") as fh:
            fh.write(header + "\n" + "\n".join(lines) + "\n")
    return base


def test_csv_bound_by_name_keeps_leading_zeros(spark):
    base = _csv_landing(spark, {"dim_drug": ("ndc,drug_sk,tier,drug_name", ["00012,7,3,Alpha", "00345,8,,Beta"])})
    df = Landing(spark, base, "csv").read("dim_drug")
    rows = {r.ndc: r for r in df.collect()}
    assert set(rows) == {"00012", "00345"}
    assert rows["00012"].drug_sk == 7 and rows["00012"].tier == 3 and rows["00345"].tier is None
    assert dict(df.dtypes)["drug_sk"] == "bigint"


def test_csv_bad_time_is_null_and_undeclared_types_are_inferred(spark):
    lines = ["c1,2024-01-02T03:04:05Z", "c2,not a time"]  # the second time is made up to be invalid
    base = _csv_landing(spark, {"fact_claim": ("claim_id,fill_date_utc", lines), "notes": ("n,x", ["1,2.5"])})
    times = {r.claim_id: r.fill_date_utc for r in Landing(spark, base).read("fact_claim").collect()}
    assert times["c1"] is not None and times["c2"] is None
    assert Landing(spark, base).read("notes").dtypes == [("n", "int"), ("x", "double")]


def test_second_write_replaces_rows(spark):
    store = PathStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))
    store.write(spark.range(5), "gold", "t")
    store.write(spark.range(2), "gold", "t")
    assert store.read("gold", "t").count() == 2


def test_dataframe_flag_helpers(spark):
    pairs = spark.createDataFrame([(10.0, 5.0, "GENERIC"), (10.0, None, "generic"), (None, 1.0, "generic")],
                                  "price_quote DOUBLE, alt_price_quote DOUBLE, alt_drug_type STRING")
    kinds = spark.createDataFrame([("GENERIC",), ("generic ",), (None,)], "kind STRING").select(is_generic_type("kind"))
    assert [r[0] for r in kinds.collect()] == [True, False, False]
    assert conform(pairs, ["alt_drug_type", "price_quote"], {"price_quote": "p"}).columns == ["alt_drug_type", "p"]
    with pytest.raises(MissingColumnsError):
        conform(pairs, ["nope"])
