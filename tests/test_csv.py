"""CSV landings: awkward text survives in every job, and unreadable records are set aside."""

from __future__ import annotations

import os
import tempfile

import pytest

from rxcost.plans.incremental import quote_incremental_upsert, upsert_quotes
from rxcost.schemas import QUOTE_RAW_COLUMNS
from rxcost.sources.delivery import ingest_delivery
from rxcost.sources.landing import Landing, with_inferred_types
from rxcost.sources.store import PathStore
from rxcost.streaming.jobs import quote_stream_to_silver

# Invented dosages that need quotes in a CSV.
DOSAGES = ['5" needle, box', "two\nlines", ' "all", of\nit ', "plain", "a\rb", '""']


def write_quotes(path: str, dosages, end: str = "\n", price: str = "1.50", prefix: str = "t") -> None:
    names = list(reversed(QUOTE_RAW_COLUMNS))
    given = {"patient_plan_type": "DoD", "plan_id": "P1", "drug_ndc": "00012", "requested_quantity": "30", "price_quote": price}
    lines = [",".join(names)]
    for i, dosage in enumerate(dosages):
        values = given | {"transaction_id": f"{prefix}{i}", "requested_dosage": '"' + dosage.replace('"', '""') + '"'}
        lines.append(",".join(values.get(n, "") for n in names))
    with open(path, "w", newline="") as file:
        file.write(end.join(lines) + end)


def folder() -> str:
    return tempfile.mkdtemp(prefix="csv-", dir="/tmp")


@pytest.fixture()
def landed(spark, small_dir):
    base = folder()
    os.mkdir(f"{base}/fact_price_quote.csv")
    write_quotes(f"{base}/fact_price_quote.csv/one.csv", DOSAGES)
    for table in ("dim_plan", "dim_drug"):
        os.symlink(f"{small_dir}/{table}.parquet", f"{base}/{table}.parquet")
    return base


def dosages(df) -> list:
    return [r.requested_dosage for r in df.orderBy("transaction_id").collect()]


def test_files_with_carriage_returns(spark):
    base = folder()
    write_quotes(f"{base}/fact_price_quote.csv", ["x, y", "z"], end="\r\n")
    rows = Landing(spark, base).read("fact_price_quote")
    assert dosages(rows) == ["x, y", "z"] and rows.where("transaction_id IN ('t0', 't1')").count() == 2


def test_unreadable_records_are_set_aside_whole(spark):
    base, store = folder(), PathStore(spark, folder())
    path = f"{base}/delivery.csv"
    write_quotes(path, DOSAGES)
    surplus = ',,,N,N,1.5,7,"b""a,\nd",,,,DoD,t90,x'
    wrong = ',,,N,N,1.5,n/a,"b""a,\nd",,,,DoD,t91'
    with open(path, "a", newline="") as file:
        file.write(f"{surplus}\n{wrong}\n" + ",,,N,N,1.5,7,after,,,,DoD,t99\n")
    rows = ingest_delivery(spark, path, store, "fact_price_quote")
    assert tuple(rows.columns) == QUOTE_RAW_COLUMNS
    assert dosages(rows) == [*DOSAGES, "after"]
    rejected = {r.reason: r.record for r in store.read("bronze", "fact_price_quote_rejected").collect()}
    assert rejected == {"fields": surplus, "number": wrong}
    counts = {r.outcome: r.records for r in store.read("bronze", "fact_price_quote_delivery").collect()}
    assert counts == {"loaded": len(DOSAGES) + 1, "rejected": 2}


def test_the_later_delivery_wins_at_any_batch_size(spark):
    landed = f"{folder()}/fact_price_quote.csv"
    os.mkdir(landed)
    for name, price, age in (("b.csv", "1.00", 200), ("a.csv", "2.00", 100)):
        write_quotes(f"{landed}/{name}", ["x"], price=price)
        os.utime(f"{landed}/{name}", (1_700_000_000 - age,) * 2)
    bases = folder(), folder()

    def run(base, batch_files):
        quotes = Landing(spark, landed.rsplit("/", 1)[0]).read_with_origin("fact_price_quote")
        return {r.transaction_id: str(r.price_quote) for r in upsert_quotes(spark, quotes, base, batch_files).collect()}

    assert [run(base, n) for base, n in zip(bases, (None, 1))] == [{"t0": "2.00"}] * 2
    os.rename(f"{bases[0]}/changes/batch=1", f"{bases[0]}/aside")  # later runs read the snapshot instead
    write_quotes(f"{landed}/c.csv", ["x"], price="3.00", prefix="u")
    assert run(bases[0], None) == {"t0": "2.00", "u0": "3.00"}


def test_inferred_types_depend_on_every_value_whatever_it_starts_with(spark):
    values = {
        "int": ["+5", "-3", "007", "", None],
        "double": [".5", "-1e3", "+2.", "4", None],
        "boolean": ["TRUE", "false", "", None, "True"],
        "date": ["2025-01-31", None, "", "2024-02-29", "0001-01-01"],
        "string": [" 5", "٣", "-", "/1", ","],
    }
    df = spark.createDataFrame(list(zip(*values.values())), ", ".join(f"c_{kind} string" for kind in values))
    assert [(name, kind) for name, kind in with_inferred_types(df).dtypes] == [(f"c_{kind}", kind) for kind in values]
    for kind in ("int", "double", "boolean", "date"):
        mixed = df.select(f"c_{kind}").union(spark.createDataFrame([("x",)], "c string"))
        assert with_inferred_types(mixed).dtypes[0][1] == "string"
