import numpy as np

from rxcost.llm.common import read_table
from rxcost.llm.quality import STATISTICS, Discriminant, quality_report, score_quality, text_statistics
from tests.llm.rows import documents


def test_held_out_accuracy(spark, sf_dir):
    truth = {r["doc_id"]: r["quality"] for r in read_table(spark, sf_dir, "labels").collect()}
    rows = [r for r in quality_report(spark, sf_dir).collect() if r["held_out"] and r["doc_id"] in truth]
    assert len(rows) > 50
    assert np.mean([r["predicted"] == truth[r["doc_id"]] for r in rows]) > 0.95


def test_differences_are_those_of_normal_log_densities():
    rng = np.random.default_rng(0)
    factors = [np.tril(rng.normal(size=(3, 3))) + 3 * np.eye(3) for _ in range(2)]
    means = rng.normal(size=(2, 3))
    model = Discriminant(means, np.array([np.linalg.inv(f) for f in factors]), np.array([-np.log(np.diag(f)).sum() for f in factors]))
    x = rng.normal(size=3)
    logs = []
    for mean, factor in zip(means, factors):
        covariance = factor @ factor.T
        logs.append(-0.5 * (x - mean) @ np.linalg.solve(covariance, x - mean) - 0.5 * np.log(np.linalg.det(covariance)))
    assert np.isclose(model.difference(x[None])[0], logs[1] - logs[0])


def test_statistics_are_finite_for_odd_texts():
    for text in (None, "", " ", "\n\n", "!!", "é", "a" * 300_000, "| |"):
        values = text_statistics(text)
        assert len(values) == len(STATISTICS) and np.isfinite(values).all()


def test_odd_tables(spark):
    docs = documents(spark, [None, "", "some text", "some text"], ids=[1, 2, 3, None])
    labels = spark.createDataFrame([(1, 1), (3, 0), (3, 1), (2, None), (None, 1)], "doc_id long, quality int")
    assert [r["score"] for r in score_quality(docs, labels).collect()] == [0.5] * 4
    assert score_quality(documents(spark, []), labels).count() == 0
