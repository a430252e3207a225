"""Text quality: a regularised quadratic discriminant over statistics of whole documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcost.llm.common import keep, read_table
from rxcost.llm.language import for_learning

STATISTICS = (
    "log characters",
    "capitals among letters",
    "signs",
    "punctuation",
    "digits",
    "white space",
    "non-ASCII bytes",
    "log word length",
    "distinct words",
    "words equal to the one before",
    "distinct lines",
    "log line length",
    "entropy of bytes",
    "words without a letter",
    "exclamation marks",
)
# How far each class covariance is drawn towards the diagonal of the common one.
SHRINKAGE = 0.1
# Density differences are counted in steps of this width, up to this size, to calibrate scores.
STEP, REACH = 0.5, 100.0

_CAPITALS = np.array([65 <= c <= 90 for c in range(256)])
_LETTERS = np.array([chr(c).isascii() and chr(c).isalpha() for c in range(256)])
_DIGITS = np.array([48 <= c <= 57 for c in range(256)])
_SPACE = np.array([c == 32 or 9 <= c <= 13 for c in range(256)])
_PUNCTUATION = np.isin(np.arange(256), np.frombuffer(b".,;:?'\"()-", np.uint8))
_SIGNS = np.isin(np.arange(256), np.frombuffer(b"#$%&*+/<=>@[\\]^_`{|}~", np.uint8))


def text_statistics(text: str | None) -> list[float]:
    """The values named in ``STATISTICS``, shares as square roots; a null or empty text has defined values too."""
    data = (text or "").encode("utf-8", "replace")
    size = max(1, len(data))
    seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    letters = int(seen[_LETTERS].sum())
    words, lines = data.split(), data.splitlines()
    n_words, n_lines = max(1, len(words)), max(1, len(lines))
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    bare = sum(not (w[0] > 127 or w[:1].isalpha() or any(c > 64 and chr(c).isalpha() for c in w)) for w in set(words))
    share = seen[seen > 0] / size
    return [
        np.log1p(len(data)),
        np.sqrt(seen[_CAPITALS].sum() / max(1, letters)),
        np.sqrt(seen[_SIGNS].sum() / size),
        np.sqrt(seen[_PUNCTUATION].sum() / size),
        np.sqrt(seen[_DIGITS].sum() / size),
        np.sqrt(seen[_SPACE].sum() / size),
        np.sqrt(seen[128:].sum() / size),
        np.log1p((len(data) - seen[_SPACE].sum()) / n_words),
        np.log1p(len(set(words))) / np.log1p(n_words),
        np.sqrt(repeats / n_words),
        np.sqrt(len(set(lines)) / n_lines),
        np.log1p(len(data) / n_lines),
        float(-(share * np.log2(share)).sum()),
        np.sqrt(bare / max(1, len(set(words)))),
        np.sqrt(seen[33] / size),
    ]


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with the array column ``statistics`` in its place."""

    @F.pandas_udf("array<double>")
    def statistics(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([[float(v) for v in text_statistics(t)] for t in batch], dtype=object)

    return docs.withColumn("statistics", statistics(F.col(text_col))).drop(text_col)


@dataclass
class Discriminant:
    """Two normal densities, each by its mean and the inverse of its covariance's Cholesky factor."""

    means: np.ndarray
    whiteners: np.ndarray
    log_scales: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def difference(self, rows: np.ndarray) -> np.ndarray:
        """Log density under class 1 less that under class 0."""
        densities = [
            log_scale - 0.5 * (((rows - mean) @ whitener.T) ** 2).sum(axis=1)
            for mean, whitener, log_scale in zip(self.means, self.whiteners, self.log_scales)
        ]
        return densities[1] - densities[0]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.difference(rows) + self.offset, -50, 50)))


def fit_discriminant(rows: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant | None:
    """Fit on all of ``rows`` (``label`` 0 or 1, ``statistics``) from sums that Spark gathers.

    Returns None if a class has no rows. The driver receives two rows of moments and a bounded histogram
    of density differences, on which a logistic curve turns differences into chances.
    """
    size = len(STATISTICS)
    x = [F.col("statistics")[i] for i in range(size)]
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = [F.sum(v) for v in x] + [F.sum(x[i] * x[j]) for i, j in pairs]
    found = {r[0]: np.array(r[1:], float) for r in rows.groupBy("label").agg(F.count(F.lit(1)), *sums).collect()}
    if not {0, 1} <= found.keys():
        return None
    means, covariances, counts = [], [], []
    for label in (0, 1):
        n, first, second = found[label][0], found[label][1 : size + 1], np.zeros((size, size))
        for (i, j), value in zip(pairs, found[label][size + 1 :]):
            second[i, j] = second[j, i] = value
        mean = first / n
        means.append(mean)
        covariances.append(second / n - np.outer(mean, mean))
        counts.append(n)
    common = np.average(covariances, axis=0, weights=counts)
    target = np.diag(np.maximum(np.diag(common), 1e-4))
    factors = [np.linalg.cholesky((1 - shrinkage) * c + shrinkage * target) for c in covariances]
    model = Discriminant(
        np.array(means),
        np.array([np.linalg.inv(f) for f in factors]),
        np.array([-np.log(np.diag(f)).sum() for f in factors]),
    )
    return _calibrated(model, rows)


def _calibrated(model: Discriminant, rows: DataFrame) -> Discriminant:
    @F.pandas_udf("double")
    def difference(batch: pd.Series) -> pd.Series:
        return pd.Series(model.difference(np.stack(batch.to_numpy())))

    step = F.round(F.greatest(F.lit(-REACH), F.least(F.lit(REACH), difference("statistics"))) / STEP) * STEP
    seen = rows.groupBy("label", step.alias("difference")).count().toPandas()
    x, y, n = seen["difference"].to_numpy(), seen["label"].to_numpy(float), seen["count"].to_numpy(float)
    design, fitted = np.stack([x, np.ones_like(x)], axis=1), np.array([0.1, 0.0])
    ridge = np.diag([1e-3, 1e-3])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(design @ fitted, -30, 30)))
        slope = design.T @ (n * (y - chance)) - ridge @ fitted
        bend = (design * (n * chance * (1 - chance))[:, None]).T @ design + ridge
        move = np.clip(np.linalg.solve(bend, slope), -1, 1)
        fitted = fitted + move
        if np.abs(move).max() < 1e-8:
            break
    model.slope, model.offset = max(float(fitted[0]), 1e-6), float(fitted[1])
    return model


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document for the chance that its ``quality`` label would be 1.

    ``labels`` has ``id_col`` and ``quality``; only labels of ids kept for learning are used. An id labelled both
    ways is left out, as are null labels. Returns ``id``, ``held_out`` and ``score`` for every input row; null and
    empty texts are scored by their statistics like others. Without labels of both classes all scores are 0.5.
    """
    rows = keep(with_statistics(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))))
    known = (
        labels.where(F.col("quality").isin(0, 1) & for_learning(id_col))
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.min("quality").alias("label"), F.max("quality").alias("most"))
        .where("label = most")
        .select("id", "label")
    )
    model = fit_discriminant(keep(rows.join(known, "id").select("label", "statistics")))

    @F.pandas_udf("double")
    def score(batch: pd.Series) -> pd.Series:
        if model is None:
            return pd.Series(np.full(len(batch), 0.5))
        return pd.Series(model.scores(np.stack(batch.to_numpy())))

    held_out = F.coalesce(~for_learning("id"), F.lit(False))
    return rows.select("id", held_out.alias("held_out"), score("statistics").alias("score"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score and the label it suggests."""
    scored = score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return scored.select(
        F.col("id").alias("doc_id"), "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
