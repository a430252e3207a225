"""Held-out accuracy of the learned estimates."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from rxcost.plans import models
from rxcost.plans.silver import dedup_quotes


def test_price_model_beats_median_baseline(spark, sf_dir):
    pred = models.oop_price_model(spark, sf_dir)
    q = dedup_quotes(spark.read.parquet(f"{sf_dir}/fact_price_quote.parquet")).where("price_quote IS NOT NULL")
    median = q.where(~models.held_out("transaction_id")).approxQuantile("price_quote", [0.5], 0.0)[0]
    test = q.where(models.held_out("transaction_id")).select(
        "transaction_id", F.col("price_quote").cast("double").alias("y")
    )
    assert pred.count() == test.count() == pred.select("transaction_id").distinct().count()
    r = pred.join(test, "transaction_id").agg(
        F.avg(F.abs(F.col("predicted_price") - F.col("y"))).alias("mae"),
        F.avg(F.abs(F.lit(median) - F.col("y"))).alias("base"),
        F.min("predicted_price").alias("low"),
    ).first()
    assert r.low >= 0
    assert r.mae <= 0.6 * r.base


def test_pa_model_shape_and_ranking(spark, sf_dir):
    pred = models.pa_outcome_model(spark, sf_dir)
    cases = spark.read.parquet(f"{sf_dir}/pa_request.parquet").where(
        "decision_status IN ('APPROVED', 'DENIED')"
    ).select("pa_request_id", (F.col("decision_status") == "DENIED").cast("double").alias("label"))
    test = cases.where(models.held_out("pa_request_id"))
    assert pred.count() == test.count()
    assert pred.where("denial_probability < 0 OR denial_probability > 1").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="denial_probability", labelCol="label").evaluate(
        pred.join(test, "pa_request_id")
    )
    if test.count() >= 1000:
        assert auc >= 0.60


def test_trees_learn_from_one_partition_per_core(spark):
    """Every partition reports to the driver in each of hundreds of passes, so their number must not grow with the rows."""
    rows = spark.range(1000).selectExpr("CAST(id AS STRING) AS id")
    learned = models.learning_rows(rows.repartition(300), "id")
    assert learned.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert learned.count() == 800
