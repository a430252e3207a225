"""Learned estimates: a quote's out-of-pocket price, and whether a prior-authorization case is denied.

Both are Spark ML pipelines trained and scored on executors. Examples whose id
ends in 0 or 1 are held out: the model never sees them while learning, and the
jobs return predictions for exactly those rows, so held-out accuracy can be
measured against the known answers.

Plan and drug attributes come from one row per key (smallest surrogate key), so
duplicated dimension rows never multiply examples. High-cardinality codes (plan,
drug) enter as target encodings learned from the training rows only.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcost.plans.common import landing
from rxcost.plans.prior_auth import first_drug_per_ndc
from rxcost.plans.silver import dedup_quotes
from rxcost.sources.store import ensure_checkpoint_dir

SEED = 7
# Bins for numeric features; more are used where a categorical one has more values.
MIN_BINS = 64


def held_out(id_col: str) -> F.Column:
    """True for examples whose id ends in the digit 0 or 1 (the test set)."""
    return F.substring(F.col(id_col), -1, 1).isin("0", "1")


def first_plan_per_id(plans: DataFrame) -> DataFrame:
    """One plan row per plan_id: the one with the smallest plan_sk."""
    best = plans.where(F.col("plan_id").isNotNull()).groupBy("plan_id").agg(
        F.min(F.struct(*["plan_sk"] + [c for c in plans.columns if c not in ("plan_sk", "plan_id")])).alias("__p")
    )
    return best.select("plan_id", "__p.*")


def target_encode(train: DataFrame, df: DataFrame, key: str, label: str, name: str, prior: int = 20) -> DataFrame:
    """Add ``name``: the smoothed training mean of ``label`` for the row's ``key`` (the global mean if unseen).

    Smoothing pulls rare keys toward the global mean, so a key seen a few times
    cannot memorise its labels. The encoding table has one row per key.
    """
    overall = train.agg(F.avg(label)).first()[0] or 0.0
    stats = train.groupBy(key).agg(F.sum(label).alias("__s"), F.count(F.lit(1)).alias("__n"))
    enc = stats.select(
        F.col(key).alias("__k"),
        ((F.col("__s") + F.lit(prior * overall)) / (F.col("__n") + F.lit(prior))).alias(name),
    )
    out = df.join(enc, df[key].eqNullSafe(enc["__k"]), "left")
    return out.withColumn(name, F.coalesce(F.col(name), F.lit(overall))).drop("__k")


def _fill_numeric(df: DataFrame, cols) -> DataFrame:
    """Numeric features as doubles with -1 for missing (trees split it off; the assembler rejects nulls)."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) for c in cols})


def _indexers(train: DataFrame, cols):
    """Fitted indexers of ``cols`` and the bins that trees need to tell all their values apart."""
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}__ix", handleInvalid="keep") for c in cols]
    fitted = Pipeline(stages=stages).fit(train)
    return fitted, max(MIN_BINS, *(len(m.labels) + 1 for m in fitted.stages))


def learning_rows(encoded: DataFrame, id_col: str) -> DataFrame:
    """The rows that aren't held out, in one partition per core.

    Trees take hundreds of short passes over these rows, and every task of a pass reports to the driver. More
    partitions than cores would only add reports.
    """
    return encoded.where(~held_out(id_col)).coalesce(encoded.sparkSession.sparkContext.defaultParallelism)


def settled(result: DataFrame, *cached: DataFrame) -> DataFrame:
    """``result``, computed and stored while the frames it comes from are still cached; these are then released."""
    ensure_checkpoint_dir(result.sparkSession)
    stored = result.checkpoint()
    for df in cached:
        df.unpersist()
    return stored


# --- out-of-pocket price ----------------------------------------------------------------------

PRICE_CATEGORICAL = (
    "patient_plan_type", "pharmacy_type", "plan_type", "metal_tier", "network_type",
    "drug_class", "therapeutic_area", "is_generic", "dosage_form", "route", "is_specialty",
)
PRICE_NUMERIC = ("requested_quantity", "tier", "deductible_individual", "oop_max_individual")


def price_examples(quotes_dedup: DataFrame, plans: DataFrame, drugs: DataFrame) -> DataFrame:
    """Priced quotes with the plan and drug attributes that may inform the price."""
    q = quotes_dedup.where(F.col("price_quote").isNotNull()).select(
        "transaction_id", "plan_id", "patient_plan_type", "drug_ndc", "pharmacy_type", "requested_quantity",
        F.col("price_quote").cast("double").alias("label"),
    )
    p = first_plan_per_id(plans).select(
        F.col("plan_id").alias("__plan"), "plan_type", "metal_tier", "network_type",
        F.col("deductible_individual").cast("double").alias("deductible_individual"),
        F.col("oop_max_individual").cast("double").alias("oop_max_individual"),
    )
    d = first_drug_per_ndc(drugs).select(
        F.col("ndc").alias("__ndc"), "drug_class", "therapeutic_area", "is_generic", "tier", "dosage_form", "route",
        "is_specialty",
    )
    return (
        q.join(p, q["plan_id"] == p["__plan"], "left")
        .join(d, q["drug_ndc"] == d["__ndc"], "left")
        .drop("__plan", "__ndc")
    )


def price_model(examples: DataFrame) -> DataFrame:
    """Train on the non-held-out examples; return (transaction_id, predicted_price) for the held-out ones."""
    examples = examples.persist()
    train = examples.where(~held_out("transaction_id"))
    enc = examples
    for key in ("drug_ndc", "plan_id"):
        enc = target_encode(train, enc, key, "label", f"{key}__te")
    enc = enc.withColumn("plan_drug", F.concat_ws("|", "plan_id", "drug_ndc"))
    enc = target_encode(enc.where(~held_out("transaction_id")), enc, "plan_drug", "label", "plan_drug__te")
    enc = _fill_numeric(enc.fillna({c: "" for c in PRICE_CATEGORICAL}), PRICE_NUMERIC).persist()
    features = [f"{c}__ix" for c in PRICE_CATEGORICAL] + list(PRICE_NUMERIC) + [
        "drug_ndc__te", "plan_id__te", "plan_drug__te"
    ]
    train = learning_rows(enc, "transaction_id")
    indexers, bins = _indexers(train, PRICE_CATEGORICAL)
    pipeline = Pipeline(
        stages=[
            indexers,
            VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep"),
            GBTRegressor(labelCol="label", featuresCol="features", maxIter=40, maxDepth=5, maxBins=bins, seed=SEED),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(enc.where(held_out("transaction_id")))
    prices = scored.select("transaction_id", F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_price"))
    return settled(prices, enc, examples)


# --- prior-authorization denial ---------------------------------------------------------------

PA_CATEGORICAL = (
    "request_channel", "plan_type", "metal_tier", "network_type", "pbm_name", "is_dod",
    "drug_class", "therapeutic_area", "is_generic", "dosage_form", "route", "is_specialty",
)
PA_NUMERIC = ("requested_quantity", "tier", "deductible_individual", "oop_max_individual")


def pa_examples(cases: DataFrame, plans: DataFrame, drugs: DataFrame, quotes_dedup: DataFrame) -> DataFrame:
    """Decided cases (approved or denied) with the allowed features; label 1 for a denial."""
    c = cases.where(F.col("decision_status").isin("APPROVED", "DENIED")).select(
        "pa_request_id", "transaction_id", "plan_sk", "ndc", "request_channel",
        (F.col("decision_status") == "DENIED").cast("double").alias("label"),
    )
    p = plans.select(
        F.col("plan_sk").alias("__psk"), "plan_id", "plan_type", "metal_tier", "network_type", "pbm_name", "is_dod",
        F.col("deductible_individual").cast("double").alias("deductible_individual"),
        F.col("oop_max_individual").cast("double").alias("oop_max_individual"),
    )
    d = first_drug_per_ndc(drugs).select(
        F.col("ndc").alias("__ndc"), "drug_class", "therapeutic_area", "is_generic", "tier", "dosage_form", "route",
        "is_specialty",
    )
    q = quotes_dedup.select(F.col("transaction_id").alias("__txn"), "requested_quantity")
    return (
        c.join(p, c["plan_sk"] == p["__psk"], "left")
        .join(d, c["ndc"] == d["__ndc"], "left")
        .join(q, c["transaction_id"] == q["__txn"], "left")
        .drop("__psk", "__ndc", "__txn")
    )


def pa_model(examples: DataFrame) -> DataFrame:
    """Train on the non-held-out cases; return (pa_request_id, denial_probability) for the held-out ones."""
    examples = examples.persist()
    train = examples.where(~held_out("pa_request_id"))
    enc = examples
    for key in ("ndc", "plan_id"):
        enc = target_encode(train, enc, key, "label", f"{key}__te")
    enc = _fill_numeric(enc.fillna({c: "" for c in PA_CATEGORICAL}), PA_NUMERIC).persist()
    features = [f"{c}__ix" for c in PA_CATEGORICAL] + list(PA_NUMERIC) + ["ndc__te", "plan_id__te"]
    train = learning_rows(enc, "pa_request_id")
    indexers, bins = _indexers(train, PA_CATEGORICAL)
    pipeline = Pipeline(
        stages=[
            indexers,
            VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep"),
            GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, maxBins=bins, seed=SEED),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(enc.where(held_out("pa_request_id")))
    chances = scored.select("pa_request_id", vector_to_array("probability")[1].alias("denial_probability"))
    return settled(chances, enc, examples)


# --- jobs over a raw landing ------------------------------------------------------------------


def oop_price_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Predicted out-of-pocket price for each held-out quote."""
    raw = landing(spark, raw_dir)
    ex = price_examples(dedup_quotes(raw.read("fact_price_quote")), raw.read("dim_plan"), raw.read("dim_drug"))
    return price_model(ex)


def pa_outcome_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Predicted denial probability for each held-out decided prior-authorization case."""
    raw = landing(spark, raw_dir)
    ex = pa_examples(
        raw.read("pa_request"), raw.read("dim_plan"), raw.read("dim_drug"), dedup_quotes(raw.read("fact_price_quote"))
    )
    return pa_model(ex)
