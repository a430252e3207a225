"""Phrase collocations: word sequences that occur together far more often than their parts suggest.

Phrases are counted in counting quotient filters. The ids of a phrase's words, packed into one number, are permuted
without loss, which spreads phrases evenly. The top bits (the quotient) name a bucket, the other bits (the
remainder) are stored in full beside the count, sorted. Filters merge by adding up equal remainders, and every count
is exact. With many shards they merge in rounds: each merges a bounded number of filters bucket by bucket, and cuts what
comes out into finer buckets, so no merge ever holds more than about one shard's entries.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxcost.llm.common import keep, read_table
from rxcost.operators.topk import top_k_per_group

NO_LANGUAGE = "und"
MAX_WORDS = 4
MIN_COUNT = 30
# A phrase goes if a longer one around it has at least this percentage of its occurrences.
COVERED_PERCENT = 80
TOP = 2000
# Signs and line ends that no phrase crosses.
STOPS = b".,;:!?\n\x0b\x0c\r"
# Words after which a task closes its shard; a document is never cut.
SHARD_WORDS = 1 << 21
# One merge joins about this many filters, two to this power; a filter is cut into as many buckets.
MERGE_BITS = 9
# Slots that tell which shorter phrases are frequent; bounds what every task receives (16 MB).
SLOT_BITS = 27

FILTERS = "shard long, quotient long, entries binary"

_STOP = b"."
_TO_STOP = bytes.maketrans(STOPS, _STOP * len(STOPS))
_ROUNDS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)


def split_words(text: bytes) -> list[bytes]:
    """Words in order, A-Z lower-cased, with ``.`` between the pieces that no phrase crosses and at the end."""
    return (text.lower().translate(_TO_STOP).replace(_STOP, b" . ") + b" .").split()


def encode_shards(texts: DataFrame) -> DataFrame:
    """Texts (``lang``, ``text``) as numbers: one row per shard with its own vocabulary.

    ``ids`` holds 32-bit places in ``words``, counted from 1; 0 ends a piece. ``langs`` and ``counts`` belong to ``words``.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, filled = TaskContext.get().partitionId(), 0, 0
        vocabularies, runs = {}, defaultdict(list)

        def close() -> pa.RecordBatch:
            ids, langs, words = [], [], []
            for lang, vocabulary in vocabularies.items():
                run = np.concatenate(runs[lang])
                run[run > 0] += len(words)
                ids.append(run)
                words += list(vocabulary)[1:]
                langs += [lang] * (len(words) - len(langs))
            ids = np.concatenate(ids)
            counts = np.bincount(ids, minlength=len(words) + 1)[1:]
            vocabularies.clear()
            runs.clear()
            row = task << 32 | number, ids.tobytes(), langs, words, counts
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        names = ["shard", "ids", "langs", "words", "counts"]
        types = pa.int64(), pa.binary(), pa.list_(pa.string()), pa.list_(pa.binary()), pa.list_(pa.int64())
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"].cast(pa.binary())):
                lang, words = lang.as_py(), split_words(text.as_py())
                if lang not in vocabularies:
                    vocabulary = vocabularies[lang] = defaultdict(None, {_STOP: 0})
                    vocabulary.default_factory = vocabulary.__len__
                runs[lang].append(np.fromiter(map(vocabularies[lang].__getitem__, words), np.int32, len(words)))
                filled += len(words)
                if filled >= SHARD_WORDS:
                    yield close()
                    number, filled = number + 1, 0
        if vocabularies:
            yield close()

    schema = "shard long, ids binary, langs array<string>, words array<binary>, counts array<long>"
    return texts.mapInArrow(encode, schema)


def numbered(rows: DataFrame) -> DataFrame:
    """Number the rows of a kept table from 1 without gaps (column ``id``), every task its own."""
    place = F.monotonically_increasing_id()
    rows = rows.withColumns({"part": F.shiftright(place, 33), "place": place.bitwiseAND(F.lit((1 << 33) - 1))})
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each task
    offsets = rows.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    return rows.join(F.broadcast(offsets), "part").select(
        (F.col("offset") + F.col("place") + 1).cast("int").alias("id"), *rows.drop("part", "place").columns
    )


def frequent_runs(shards: DataFrame, words: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The shards' words as ids of ``dictionary``; 0 stands for everything between runs of frequent words."""
    renamed = (
        words.join(dictionary, ["lang", "word"])
        .groupBy("shard")
        .agg(F.collect_list(F.struct("place", "id")).alias("renamed"))
        .select("shard", F.col("renamed.place").alias("places"), F.col("renamed.id").alias("new"))
    )

    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for ids, places, new in zip(batch["ids"], batch["places"], batch["new"]):
                ids = np.frombuffer(ids.as_buffer(), np.int32)
                table = np.zeros(ids.max() + 1, np.int32)
                table[places.values.to_numpy() + 1] = new.values.to_numpy()
                run = np.pad(table[ids], 1)
                near = (run[1:-1] > 0) & ((run[:-2] > 0) | (run[2:] > 0))
                ends = (run[1:-1] == 0) & (run[:-2] > 0)
                out.append(run[1:-1][near | ends].tobytes())
            yield pa.RecordBatch.from_arrays([batch["shard"], pa.array(out, pa.binary())], ["shard", "ids"])

    return shards.select("shard", "ids").join(renamed, "shard").mapInArrow(rename, "shard long, ids binary")


@dataclass(frozen=True)
class Layout:
    """How phrases become filter entries. A phrase is two halves of ``2 * word_bits`` bits, two words in each."""

    word_bits: int
    quotient_bits: int = MERGE_BITS

    @property
    def half(self) -> int:
        return 2 * self.word_bits

    @property
    def widths(self) -> tuple[int, int, int]:
        """Bytes for the remainder of the left half, the right half and the count."""
        return -(-(self.half - self.quotient_bits) // 8), -(-self.half // 8), 5

    def _scramble(self, half: np.ndarray, factor: int) -> np.ndarray:
        return half * np.uint64(factor) >> np.uint64(64 - self.half)

    def permute(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Both halves of phrases (one row of word ids each, at most four), mixed so that every bit depends on all words."""
        full = np.zeros((len(words), MAX_WORDS), np.uint64)
        full[:, : words.shape[1]] = words
        left, right = (full[:, i] << np.uint64(self.word_bits) | full[:, i + 1] for i in (0, 2))
        for factor in _ROUNDS:
            left, right = right, left ^ self._scramble(right, factor)
        return left, right

    def restore(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The word ids that ``permute`` was given, filled up with zeros."""
        for factor in reversed(_ROUNDS):
            left, right = right ^ self._scramble(left, factor), left
        low = np.uint64((1 << self.word_bits) - 1)
        parts = [part for half in (left, right) for part in (half >> np.uint64(self.word_bits), half & low)]
        return np.stack(parts, axis=1).astype(np.int32)

    def slots(self, left: np.ndarray) -> np.ndarray:
        return (left >> np.uint64(self.half - SLOT_BITS)).astype(np.int64)

    def pack(self, left: np.ndarray, right: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Entries of equal width: remainder, right half, count; the quotient is left out."""
        rest = left & np.uint64((1 << (self.half - self.quotient_bits)) - 1)
        columns = [a.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :w] for a, w in zip((rest, right, counts), self.widths)]
        return np.concatenate(columns, axis=1)

    def unpack(self, quotient: int, entries: np.ndarray) -> list[np.ndarray]:
        out, at = [], 0
        for width in self.widths:
            whole = np.zeros((len(entries), 8), np.uint8)
            whole[:, :width] = entries[:, at : at + width]
            out.append(whole.view("<u8").ravel())
            at += width
        out[0] = out[0] | np.uint64(quotient << (self.half - self.quotient_bits))
        return out

    def buckets(self, shard: int, left: np.ndarray, right: np.ndarray, counts: np.ndarray) -> dict[str, pa.Array]:
        """Sorted entries as one row per bucket: ``shard``, ``quotient`` and ``entries``."""
        quotients = left >> np.uint64(self.half - self.quotient_bits)
        starts = np.flatnonzero(np.concatenate(([True], quotients[1:] != quotients[:-1])))[: len(left)]
        offsets = (np.append(starts, len(left)) * sum(self.widths)).astype(np.int32)
        packed = pa.py_buffer(self.pack(left, right, counts).tobytes())
        return {
            "shard": pa.array(np.full(len(starts), shard, np.int64)),
            "quotient": pa.array(quotients[starts].astype(np.int64)),
            "entries": pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets.tobytes()), packed]),
        }

    def merged(self, buckets: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The entries of several filters' buckets with one quotient, equal ones added up."""
        entries = np.frombuffer(b"".join(buckets["entries"].to_pylist()), np.uint8).reshape(-1, sum(self.widths))
        return add_up(*self.unpack(buckets["quotient"][0].as_py(), entries))


def add_up(left: np.ndarray, right: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort entries and add the counts of equal ones."""
    if not len(left):
        return left, right, counts
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    first = np.flatnonzero(np.concatenate(([True], (left[1:] != left[:-1]) | (right[1:] != right[:-1]))))
    return left[first], right[first], np.add.reduceat(counts[order], first)


def phrase_filters(runs: DataFrame, size: int, layout: Layout, shorter: np.ndarray | None) -> DataFrame:
    """Every shard's phrases of ``size`` words as filter buckets. ``shorter`` marks the slots of frequent phrases one
    word shorter: a phrase counts only if both that it contains may be frequent."""
    marked = None if shorter is None else runs.sparkSession.sparkContext.broadcast(shorter)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, ids in zip(batch["shard"], batch["ids"]):
                run = np.frombuffer(ids.as_buffer(), np.int32)
                if len(run) < size:
                    continue
                phrases = np.lib.stride_tricks.sliding_window_view(run, size)
                good = (phrases > 0).all(axis=1)
                if marked is not None:
                    parts = np.lib.stride_tricks.sliding_window_view(run, size - 1)
                    slots = layout.slots(layout.permute(parts)[0])
                    known = marked.value[slots >> 3] >> (slots & 7).astype(np.uint8) & 1 == 1
                    good &= known[:-1] & known[1:]
                left, right = layout.permute(phrases[good])
                entries = add_up(left, right, np.ones(len(left), np.uint64))
                yield pa.RecordBatch.from_pydict(layout.buckets(shard.as_py(), *entries))

    return runs.mapInArrow(count, FILTERS)


def merge_filters(filters: DataFrame, shards: int, size: int, layout: Layout, min_count: int) -> DataFrame:
    """Merge the filters of all shards; return phrases with at least ``min_count`` occurrences."""
    while shards > 1 << MERGE_BITS:
        shards = -(-shards >> MERGE_BITS)
        filters, layout = _merge_some(filters, shards, layout)

    def merge(buckets: pa.Table) -> pa.Table:
        left, right, counts = layout.merged(buckets)
        frequent = counts >= min_count
        left, right = left[frequent], right[frequent]
        words = layout.restore(left, right)[:, :size]
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(words) + 1, dtype=np.int32) * size), pa.array(words.ravel()))
        return pa.table({"phrase": lists, "f": counts[frequent].astype(np.int64), "slot": layout.slots(left)})

    return filters.groupBy("quotient").applyInArrow(merge, "phrase array<int>, f long, slot long")


def _merge_some(filters: DataFrame, groups: int, layout: Layout) -> tuple[DataFrame, Layout]:
    """One round: the filters of each group of shards become one filter, cut into finer buckets."""
    finer = replace(layout, quotient_bits=layout.quotient_bits + MERGE_BITS)

    def merge(buckets: pa.Table) -> pa.Table:
        return pa.table(finer.buckets(buckets["shard"][0].as_py(), *layout.merged(buckets)))

    grouped = filters.withColumn("shard", F.pmod(F.xxhash64("shard"), F.lit(groups)))
    return grouped.groupBy("quotient", "shard").applyInArrow(merge, FILTERS), finer


def occupied_slots(phrases: DataFrame) -> np.ndarray:
    """One bit per slot, set where a frequent phrase lies; at most ``2 ** SLOT_BITS`` bits reach the driver."""
    lanes = (
        phrases.groupBy(F.shiftright("slot", 6).alias("lane"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 AS int))")).alias("bits"))
        .toArrow()
    )
    slots = np.zeros(1 << (SLOT_BITS - 6), np.int64)
    slots[lanes["lane"].to_numpy()] = lanes["bits"].to_numpy()
    return slots.astype("<i8").view(np.uint8)


def frequent_phrases(runs: DataFrame, vocabulary: int, max_words: int, min_count: int) -> list[DataFrame]:
    """Phrases of 2 to ``max_words`` words with at least ``min_count`` occurrences, one table per size."""
    layout, shards = Layout(max(16, int(vocabulary).bit_length())), runs.count()
    found, shorter = [], None
    for size in range(2, max_words + 1):
        filters = phrase_filters(runs, size, layout, shorter)
        phrases = keep(merge_filters(filters, shards, size, layout, min_count))
        found.append(phrases.select("phrase", "f"))
        if size < max_words:
            shorter = occupied_slots(phrases)
    return found


def scored(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Every candidate (``phrase``, ``f``) with its weakest cut: parts counted ``l`` and ``r`` times, and ``score``."""
    cut = F.explode(F.sequence(F.lit(1), F.size("phrase") - 1))
    cuts = candidates.select("phrase", F.col("f").alias("a"), cut.alias("k")).select(
        "phrase", "a", "k", F.expr("slice(phrase, 1, k)").alias("first"), F.expr("slice(phrase, k + 1, size(phrase))").alias("rest")
    )
    part = lambda name, count: counts.select(F.col("phrase").alias(name), F.col("f").alias(count))
    score = F.expr("cast((2000000 * cast(a AS decimal(20, 0))) div (l + r) AS long)")
    return (
        cuts.join(part("first", "l"), "first")
        .join(part("rest", "r"), "rest")
        .groupBy("phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .select("phrase", "a", "cut.l", "cut.r", "cut.score")
    )


def covered(phrases: DataFrame, percent: int) -> DataFrame:
    """Shorter phrases (``phrase``) inside a longer one that has at least ``percent`` of their occurrences."""
    inner = F.expr(
        "flatten(transform(sequence(2, size(phrase) - 1), n -> "
        "transform(sequence(1, size(phrase) - n + 1), i -> slice(phrase, i, n))))"
    )
    longest = phrases.where(F.size("phrase") > 2).select(F.explode(inner).alias("phrase"), "f")
    longest = longest.groupBy("phrase").agg(F.max("f").alias("longer"))
    return phrases.join(longest, "phrase").where(100 * F.col("longer") >= percent * F.col("f")).select("phrase")


def collocations(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    covered_percent: int = COVERED_PERCENT,
    top: int = TOP,
) -> DataFrame:
    """The ``top`` phrases of every language whose words belong together most.

    A phrase has 2 to ``max_words`` (at most 4) words within one piece of text and at least ``min_count`` occurrences,
    overlapping ones included. Cut in two, its score is 2,000,000 x its count / the sum of its parts' counts, rounded
    down; the lowest-scoring cut counts. Phrases covered by a longer one are left out. Order: score, count, then text.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (occurrences), ``l`` and ``r`` (those of the parts), ``n`` (words of
    the language) and ``score``. A null text is empty, a null language ``und``; repeated rows count as often as they
    occur. Without frequent phrases, or without rows, the result is empty.
    """
    if not 2 <= max_words <= MAX_WORDS:
        raise ValueError(f"phrases have 2 to {MAX_WORDS} words")
    texts = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    shards = keep(encode_shards(texts))
    entry = F.posexplode(F.arrays_zip("langs", "words", "counts")).alias("place", "w")
    words = shards.select("shard", entry).select(
        "shard", "place", F.col("w.langs").alias("lang"), F.col("w.words").cast("string").alias("word"), F.col("w.counts").alias("n")
    )
    sizes = keep(words.groupBy("lang").agg(F.sum("n").alias("n")))
    frequent = keep(words.groupBy("lang", "word").agg(F.sum("n").alias("f")).where(F.col("f") >= min_count))
    dictionary = numbered(frequent)
    runs = keep(frequent_runs(shards, words, dictionary.select("lang", "word", "id")))
    phrases = reduce(DataFrame.unionByName, frequent_phrases(runs, frequent.count(), max_words, min_count))
    counts = phrases.unionByName(dictionary.select(F.array("id").alias("phrase"), "f"))
    candidates = scored(phrases.join(covered(phrases, covered_percent), "phrase", "left_anti"), counts)
    spelled = (
        candidates.select("*", F.posexplode("phrase").alias("place", "id"))
        .join(dictionary.select("id", "lang", "word"), "id")
        .groupBy("phrase", "lang", "a", "l", "r", "score")
        .agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
        .select("lang", F.array_join("words.word", " ").alias("phrase"), "a", "l", "r", "score")
    )
    order: list[Column] = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    best = top_k_per_group(spelled, ["lang"], order, top, rank_col="rank")
    return best.join(F.broadcast(sizes), "lang").select(  # one row for each language
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )


def collocation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of every language in ``documents``."""
    return collocations(read_table(spark, folder, "documents"))
