import base64
import random

import numpy as np
from pyspark.sql import functions as F

from rxcost.llm.common import read_table
from rxcost.llm.language import (
    fit_language_model, for_learning, identify, keep_identified, language_report, subword_buckets,
)
from tests.llm.rows import documents


def test_held_out_accuracy(spark, sf_dir):
    truth = {r["doc_id"]: r["lang"] for r in read_table(spark, sf_dir, "documents").select("doc_id", "lang").collect()}
    rows = [r for r in language_report(spark, sf_dir).collect() if r["held_out"]]
    assert len(rows) > len(truth) / 4
    assert np.mean([r["lang_pred"] == truth[r["doc_id"]] for r in rows]) > 0.98
    assert np.mean([r["accepted"] for r in rows]) > 0.99


def test_texts_of_no_learned_language_are_rejected(spark, sf_dir):
    docs = read_table(spark, sf_dir, "documents").where(for_learning("doc_id"))
    rng = random.Random(8)
    noise = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz    ", k=k)) for k in (80, 300, 3000) for _ in range(40)]
    noise += ["Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.", "Όλοι οι άνθρωποι γεννιούνται ελεύθεροι"]
    noise += [base64.b64encode(rng.randbytes(400)).decode()]
    model = fit_language_model(docs)
    found = documents(spark, noise).select(identify("text", model)["accepted"].alias("a")).collect()
    assert np.mean([r["a"] for r in found]) < 0.05
    for left_out in ("de", "es"):
        model = fit_language_model(docs.where(F.col("lang") != left_out))
        rows = docs.select("lang", identify("text", model)["accepted"].alias("a")).where("lang IS NOT NULL").collect()
        assert np.mean([r["a"] for r in rows if r["lang"] == left_out]) < 0.05
        assert np.mean([r["a"] for r in rows if r["lang"] != left_out]) > 0.99


def test_long_texts_count_in_full():
    data = np.frombuffer(b"abcdefgh" * 10, np.uint8)
    whole, part = subword_buckets(data), subword_buckets(data[:40])
    assert (whole[:, :30] == part[:, :30]).all()


def test_odd_texts(spark, sf_dir):
    model = fit_language_model(read_table(spark, sf_dir, "documents").where(for_learning("doc_id")))
    english = "The and attion to that with the other for. "
    docs = documents(spark, [None, "", "12 !?", english, english * 20_000, "漢字かな交じり文", "é"])
    rows = [r["a"] for r in docs.select(identify("text", model).alias("a")).collect()]
    assert [r["language"] for r in rows[:3]] == ["und"] * 3 and not any(r["accepted"] for r in rows[:3])
    assert [r["language"] for r in rows[3:5]] == ["en"] * 2
    assert all(r["language"] in model.languages and 0 <= r["score"] <= 1 for r in rows[3:])


def test_stage_keeps_columns_and_clean_rows(spark):
    texts = ["the cat sat on the mat and the dog"] * 20 + ["le chat est sur la table avec les chiens"] * 20 + [None, "42"]
    docs = documents(spark, texts, langs=["en"] * 20 + ["fr"] * 20 + [None, "en"])
    kept = keep_identified(docs)
    assert kept.schema.names == docs.schema.names
    assert {r["doc_id"] for r in kept.collect()} == set(range(1, 41))


def test_without_labels_nothing_is_identified(spark):
    assert keep_identified(documents(spark, ["a b"], langs=[None])).count() == 0
    assert keep_identified(documents(spark, [])).count() == 0
