"""Small invented tables for rule-level tests. All values are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from rxcost.schemas import LANDING_SCHEMAS


def table(spark: SparkSession, name: str, rows: list[dict], extra: dict | None = None) -> DataFrame:
    """A DataFrame under ``name``'s landing schema; columns not given in a row are null.

    ``extra`` adds undeclared string columns (name -> per-row values).
    """
    schema = LANDING_SCHEMAS[name]
    cols = [f.name for f in schema.fields]
    data = [tuple(r.get(c) for c in cols) for r in rows]
    df = spark.createDataFrame(data, schema)
    if extra:
        from pyspark.sql import functions as F

        for col, values in extra.items():
            mapping = F.create_map(*[x for i, v in enumerate(values) for x in (F.lit(rows[i]["transaction_id"]), F.lit(v))])
            df = df.withColumn(col, mapping[F.col("transaction_id")])
    return df


def d(x: str) -> Decimal:
    return Decimal(x)


def worked_example(spark: SparkSession) -> dict[str, DataFrame]:
    """Five quotes on three plans: two Commercial plans (C1 with two members, C2 with one) and a DoD plan M1."""
    quotes = [
        dict(transaction_id="t1", patient_plan_type="Commercial", plan_id="C1", drug_ndc="00001-0001-01",
             price_quote=d("25.00"), prior_auth_required="N", step_therapy_flag="N",
             response_timestamp_utc="2025-03-01T10:00:02Z"),
        dict(transaction_id="t2", patient_plan_type="Commercial", plan_id="C1", drug_ndc="00001-0002-01",
             price_quote=d("120.00"), prior_auth_required="Y", step_therapy_flag="N",
             response_timestamp_utc="2025-03-02T10:00:02Z"),
        dict(transaction_id="t3", patient_plan_type="Commercial", plan_id="C2", drug_ndc="00001-0003-01",
             price_quote=d("10.00"), prior_auth_required="N", step_therapy_flag="N",
             response_timestamp_utc="2025-03-03T10:00:02Z"),
        dict(transaction_id="t4", patient_plan_type="DoD", plan_id="M1", drug_ndc="00001-0004-01",
             price_quote=d("5.00"), prior_auth_required="Y", step_therapy_flag="Y",
             response_timestamp_utc="2025-03-04T10:00:02Z"),
        dict(transaction_id="t5", patient_plan_type="DoD", plan_id="M1", drug_ndc="00001-0005-01",
             price_quote=d("0.00"), prior_auth_required="N", step_therapy_flag="N",
             response_timestamp_utc="2025-03-05T10:00:02Z"),
    ]
    alts = [
        dict(alt_row_id="a1", transaction_id="t1", alt_rank=1, alt_drug_ndc="00002-0001-01",
             alt_drug_type="generic", alt_price_quote=d("5.00")),
        dict(alt_row_id="a2", transaction_id="t2", alt_rank=1, alt_drug_ndc="00002-0002-01",
             alt_drug_type="generic", alt_price_quote=d("20.00")),
        dict(alt_row_id="a3", transaction_id="t2", alt_rank=2, alt_drug_ndc="00002-0003-01",
             alt_drug_type="therapeutic", alt_price_quote=d("15.00")),
        dict(alt_row_id="a4", transaction_id="t3", alt_rank=1, alt_drug_ndc="00002-0004-01",
             alt_drug_type="generic", alt_price_quote=d("5.00")),
        dict(alt_row_id="a5", transaction_id="t4", alt_rank=1, alt_drug_ndc="00002-0005-01",
             alt_drug_type="preferred_brand", alt_price_quote=d("3.00")),
    ]
    plans = [
        dict(plan_sk=1, plan_id="C1", plan_type="Commercial", metal_tier="Silver", is_dod="N"),
        dict(plan_sk=2, plan_id="C2", plan_type="Commercial", metal_tier="Gold", is_dod="N"),
        dict(plan_sk=3, plan_id="M1", plan_type="DoD", metal_tier=None, is_dod="Y"),
    ]
    drugs = [
        dict(drug_sk=i, ndc=f"00001-000{i}-01", drug_name=f"Drug {i}", drug_class="c", is_generic="N")
        for i in range(1, 6)
    ]
    members = [
        dict(member_sk=1, member_id="m1", plan_id="C1", is_active="Y"),
        dict(member_sk=2, member_id="m2", plan_id="C1", is_active="Y"),
        dict(member_sk=3, member_id="m3", plan_id="C2", is_active="Y"),
        dict(member_sk=4, member_id="m4", plan_id="M1", is_active="Y"),
        dict(member_sk=5, member_id="m5", plan_id="M1", is_active="Y"),
    ]
    return {
        "fact_price_quote": table(spark, "fact_price_quote", quotes),
        "fact_covered_alternative": table(spark, "fact_covered_alternative", alts),
        "dim_plan": table(spark, "dim_plan", plans),
        "dim_drug": table(spark, "dim_drug", drugs),
        "dim_member": table(spark, "dim_member", members),
    }
