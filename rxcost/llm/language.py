"""Language identification: averaged embeddings of hashed subwords under a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcost.llm.common import read_table

UNKNOWN = "und"
BUCKETS = 1 << 14
DIMENSIONS = 16
# Lengths in bytes of the subwords; a word's edges count as part of them.
SUBWORDS = (1, 2, 3, 4)
# The model is fitted on snippets of documents: about so many documents for each language, so many
# snippets of up to so many characters each.
ROWS_PER_LANGUAGE = 1500
SNIPPETS = 4
SNIPPET_CHARS = (12, 40, 120, 400)
EPOCHS = 6
BATCH = 64
LEARNING_RATE = 20.0
SEED = 5
# Text hashed in one step by a Python worker, in bytes.
STEP = 1 << 19
# Slots, for each language, that mark the four-byte subwords seen in training.
SEEN_BITS = 20
ABOVE_NOISE = 0.65


def subword_buckets(data: np.ndarray, buckets: int = BUCKETS) -> np.ndarray:
    """The hashed subwords of every length that begin at each byte, one row for each length."""
    padded = np.concatenate((data.astype(np.uint64), np.zeros(max(SUBWORDS) - 1, np.uint64)))
    out, code = np.empty((len(SUBWORDS), len(data)), np.int32), np.zeros(len(data), np.uint64)
    for i, length in enumerate(SUBWORDS):
        code = code << np.uint64(8) | padded[length - 1 : length - 1 + len(data)]
        mixed = (code + np.uint64(length << 40)) * np.uint64(0x9E3779B97F4A7C15)
        out[i] = mixed >> np.uint64(64 - int(buckets).bit_length() + 1)
    return out


def long_subwords(text: bytes) -> np.ndarray:
    """The slots of a text's longest subwords."""
    return subword_buckets(np.frombuffer(text, np.uint8), 1 << SEEN_BITS)[-1, : 1 - max(SUBWORDS)]


def scrambled(text: str, rng: np.random.Generator) -> str:
    """The text in no language: its words keep their lengths, their letters are drawn anew from all of its letters."""
    letters = np.array([c for c in text if c.isalpha()] or ["x"])
    drawn = iter(rng.choice(letters, len(text)))
    return "".join(next(drawn) if c.isalpha() else c for c in text)


def as_bytes(text: str) -> bytes:
    """Lower-cased text with single spaces between and around its words, digits and ASCII signs left out."""
    return b" " + b" ".join(text.lower().encode("utf-8", "replace").translate(None, _SIGNS).split()) + b" "


_SIGNS = bytes(c for c in range(33, 127) if not chr(c).isalpha())


@dataclass
class LanguageModel:
    """A fitted identifier. ``table`` holds every subword's share of the class scores, ``seen`` one bit for each
    language and slot of long subwords, ``least`` the share of them that a text in the language has at least."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    seen: np.ndarray | None = None
    least: np.ndarray | None = None

    def logits(self, texts: list[bytes]) -> np.ndarray:
        """Class scores of whole texts, hashed piece by piece."""
        out = np.zeros((len(texts), len(self.languages)))
        for i, text in enumerate(texts):
            data = np.frombuffer(text, np.uint8)
            for at in range(0, len(data), STEP):
                counts = np.bincount(subword_buckets(data[at : at + STEP]).ravel(), minlength=len(self.table))
                out[i] += counts @ self.table
            out[i] /= max(1, len(SUBWORDS) * len(data))
        return out + self.bias

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        return softmax(self.logits(texts) / self.temperature)

    def familiar(self, text: bytes, language: int) -> float:
        """The share of a text's long subwords that the language's training texts hold."""
        known, total = 0, max(1, len(text) - max(SUBWORDS) + 1)
        for at in range(0, len(text), STEP):
            slots = long_subwords(text[at : at + STEP + max(SUBWORDS) - 1])
            known += int((self.seen[language, slots >> 3] >> (slots & 7) & 1).sum())
        return known / total

    def accepts(self, text: bytes, language: int) -> bool:
        return self.least is not None and self.familiar(text, language) >= self.least[language]


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def fit(texts: list[str], languages: list[str], seed: int = SEED) -> LanguageModel:
    """Train on snippets by stochastic gradient descent; a fifth is held back to calibrate scores and rejection."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1)), np.zeros(1))
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(texts))
    held = max(1, len(texts) // 5) if len(texts) > 4 else 0
    features = [subword_buckets(np.frombuffer(as_bytes(texts[i]), np.uint8)).ravel() for i in order]
    labels = np.searchsorted(names, [languages[i] for i in order])
    train = np.arange(held, len(texts))
    share = np.bincount(labels[train], minlength=len(names))
    weight = len(train) / np.maximum(1, share) / len(names)
    embedding = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    classes = np.zeros((DIMENSIONS, len(names)), np.float32)
    classes += rng.normal(0, 0.1, classes.shape)
    bias = np.zeros(len(names), np.float32)
    steps = EPOCHS * -(-len(train) // BATCH)
    done = 0
    for _ in range(EPOCHS):
        shuffled = rng.permutation(train)
        for at in range(0, len(shuffled), BATCH):
            rows = shuffled[at : at + BATCH]
            mean = _means(features, rows)
            hidden = mean @ embedding
            error = softmax(hidden @ classes + bias)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error *= (weight[labels[rows]] / len(rows))[:, None]
            rate = LEARNING_RATE * (1 - done / steps)
            back = error @ classes.T
            classes -= rate * 0.1 * (hidden.T @ error)
            bias -= rate * 0.01 * error.sum(axis=0)
            embedding -= rate * (mean.T @ back)
            done += 1
    model = LanguageModel(names, (embedding @ classes).astype(np.float64), bias.astype(np.float64))
    mark_seen(model, [as_bytes(texts[i]) for i in order[held:]], labels[held:])
    return calibrate(model, [texts[i] for i in order[:held]], labels[:held], rng)


def _means(features: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
    return np.stack(
        [np.bincount(features[i], minlength=BUCKETS).astype(np.float32) / max(1, len(features[i])) for i in rows]
    )


def mark_seen(model: LanguageModel, texts: list[bytes], labels: np.ndarray) -> None:
    model.seen = np.zeros((len(model.languages), 1 << (SEEN_BITS - 3)), np.uint8)
    for text, language in zip(texts, labels):
        slots = long_subwords(text)
        np.bitwise_or.at(model.seen[language], slots >> 3, (1 << (slots & 7)).astype(np.uint8))


def calibrate(model: LanguageModel, texts: list[str], labels: np.ndarray, rng: np.random.Generator) -> LanguageModel:
    """Choose the temperature with the best likelihood on held-back snippets, so that scores are chances, and how
    familiar a text must look to be accepted.

    For every language, held-back snippets of its own are compared with texts that don't belong to it: those of each other
    language, as if it had been left out, and scrambled ones. The limit lies half way between its own texts and the most
    similar foreign ones, but at most ``ABOVE_NOISE`` of the way from scrambled texts to its own: documents that mix
    languages make foreign texts look familiar, and must not raise the bar for clean ones.
    """
    model.least = np.zeros(len(model.languages))
    if not len(texts):
        return model
    data = [as_bytes(t) for t in texts]
    scores = model.logits(data)
    right = np.arange(len(labels)), labels
    temperatures = np.geomspace(0.1, 10, 41)
    losses = [-np.log(softmax(scores / t)[right] + 1e-12).mean() for t in temperatures]
    model.temperature = float(temperatures[int(np.argmin(losses))])
    foreign = [as_bytes(scrambled(t, rng)) for t in texts]
    sizes = np.array([len(t) for t in data], float)
    for language in range(len(model.languages)):
        shares = np.array([model.familiar(t, language) for t in data])
        noise = np.array([model.familiar(t, language) for t in foreign])
        groups = [(shares, labels == k) for k in range(len(model.languages))] + [(noise, labels == language)]
        means = [np.average(v[rows], weights=sizes[rows]) if rows.any() else 0.0 for v, rows in groups]
        own, scramble = means.pop(language), means[-1]
        model.least[language] = min((own + max(means)) / 2, scramble + ABOVE_NOISE * (own - scramble))
    return model


def labelled_snippets(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text", rows_per_language: int = ROWS_PER_LANGUAGE
) -> DataFrame:
    """A bounded sample to fit on: snippets from seeded places of about ``rows_per_language`` documents a language."""
    rows = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    counts = rows.groupBy(F.col(lang_col).alias("language")).agg(F.count(F.lit(1)).alias("n"))
    draw = F.pmod(F.xxhash64(F.lit(SEED), F.col(text_col)), F.lit(1 << 30)) / (1 << 30)
    sample = (
        rows.select(F.col(lang_col).alias("language"), F.col(text_col).alias("text"), draw.alias("draw"))
        .join(F.broadcast(counts), "language")  # one row for each language
        .where(F.col("draw") < F.lit(rows_per_language) / F.col("n"))
    )
    sizes = F.array(*map(F.lit, SNIPPET_CHARS))
    size = F.element_at(sizes, F.pmod(F.col("nth") + F.xxhash64("draw"), F.lit(len(SNIPPET_CHARS))).cast("int") + 1)
    place = F.pmod(F.xxhash64("draw", "nth"), F.greatest(F.lit(1), F.length("text") - size + 1)).cast("int") + 1
    return (
        sample.withColumn("nth", F.explode(F.sequence(F.lit(1), F.lit(SNIPPETS))))
        .select("language", F.substring("text", place, size).alias("snippet"))
        .where(F.col("snippet").rlike(r"\p{L}"))
    )


def fit_language_model(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LanguageModel:
    """Fit on the labelled rows of ``docs``. Without any, the model knows no language and answers ``und``."""
    rows = labelled_snippets(docs, lang_col, text_col).toPandas().sort_values(["language", "snippet"])
    return fit(rows["snippet"].tolist(), rows["language"].tolist())


def identify(texts: str | Column, model: LanguageModel) -> Column:
    """A struct for each whole text: ``language``, ``score`` (0 to 1) and ``accepted``.

    A text that is null or has no letter is ``und`` with score 0 and not accepted.
    """
    text = F.col(texts) if isinstance(texts, str) else texts

    @F.pandas_udf("language string, score double, accepted boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array(model.languages, dtype=object)
        for batch in batches:
            known = batch.notna().to_numpy()
            best, score, accepted = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch)), np.zeros(len(batch), bool)
            for i in np.flatnonzero(known):
                text = as_bytes(batch.iat[i])
                chances = model.probabilities([text])[0]
                top = int(chances.argmax())
                best[i], score[i], accepted[i] = names[top], chances[top], model.accepts(text, top)
            yield pd.DataFrame({"language": best, "score": score, "accepted": accepted})

    return predict(F.when(text.rlike(r"\p{L}"), text))


def for_learning(doc_id: str | Column) -> Column:
    """Rows that models may learn from; the others stay unseen to measure them."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary") if isinstance(doc_id, str) else doc_id) % 3 != 1


def keep_identified(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose language the model, fitted on their own labels, accepts; all columns as they were."""
    model = fit_language_model(docs.where(for_learning("doc_id")), lang_col, text_col)
    rows = docs.select(F.struct("*").alias("row"), identify(text_col, model).alias("answer"))
    return rows.where("answer.accepted").select("row.*")


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language and score, and whether the model was kept from seeing it."""
    docs = read_table(spark, folder, "documents")
    model = fit_language_model(docs.where(for_learning("doc_id")))
    return docs.select("doc_id", (~for_learning("doc_id")).alias("held_out"), identify("text", model).alias("answer")).select(
        "doc_id",
        F.coalesce("held_out", F.lit(False)).alias("held_out"),
        F.col("answer.language").alias("lang_pred"),
        "answer.score",
        "answer.accepted",
    )
