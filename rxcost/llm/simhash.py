"""Near duplicates by SimHash: fingerprints that differ in few bits link their documents."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcost.llm.common import keep, read_table, rows_of, stamp
from rxcost.operators.components import connected_components

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Shingles whose bits are summed in one step; bounds the memory of a long text.
STEP = 1 << 15
# Fingerprints that one step compares under a key; keys with more are cut into blocks.
BLOCK = 4096
# Crowded keys up to this number are sent to every task (12 bytes each), more are joined by a shuffle.
BROADCAST_KEYS = 1_000_000


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text: each bit is the majority over the hashes of its word shingles.

    Words are runs of characters other than ASCII white space, A-Z lower-cased. A text
    with fewer words than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    count = len(words) - width + 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], HASH_SEED) for a, b in zip(starts[:count].tolist(), ends[width - 1 :].tolist())),
        np.uint64,
        count,
    )
    ones = np.zeros(BITS, np.int64)
    for at in range(0, count, STEP):
        octets = hashes[at : at + STEP].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.add.reduce(np.unpackbits(octets, axis=1, bitorder="little"), axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id``, ``stamp`` and ``fingerprint`` (a signed 64-bit integer) of every row."""

    @F.pandas_udf("long")
    def fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            values = np.fromiter((simhash(t, shingle_words) for t in batch), np.uint64, len(batch))
            yield pd.Series(values.view(np.int64))

    return docs.select(
        F.col(id_col).alias("id"), stamp(F.col(text_col)).alias("stamp"), fingerprint(F.col(text_col)).alias("fingerprint")
    )


def segment_edges(max_distance: int) -> list[tuple[int, int]]:
    """First and last (exclusive) bit of each segment: few enough that one differs in at most one bit."""
    segments = max(2, max_distance // 2 + 1)
    edges = [BITS * i // segments for i in range(segments + 1)]
    return list(zip(edges, edges[1:]))


def blanked_keys(segment: Column, low: int, high: int) -> list[Column]:
    """One key per bit of a segment: the segment with this bit blanked out, tagged with the bit's position."""
    return [
        F.shiftleft(segment.bitwiseAND(F.lit(~(1 << bit))), 6).bitwiseOR(F.lit(low + bit)) for bit in range(high - low)
    ]


def _segment(low: int, high: int) -> Column:
    return F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1))


def crowded_keys(prints: DataFrame, max_distance: int) -> DataFrame:
    """Keys that more than about ``BLOCK`` fingerprints share, with the number of blocks to cut them into.

    A key's fingerprints have one of two segment values, so counting segments finds them all.
    """
    found = []
    for low, high in segment_edges(max_distance):
        counts = prints.groupBy(_segment(low, high).alias("segment")).agg(F.count(F.lit(1)).alias("n"))
        keys = F.explode(F.array(*blanked_keys(F.col("segment"), low, high)))
        found.append(counts.where(F.col("n") > BLOCK // 2).select(keys.alias("key"), "n"))
    return (
        reduce(DataFrame.unionByName, found)
        .groupBy("key")
        .agg(F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"))
        .where("blocks > 1")
    )


def keyed_blocks(prints: DataFrame, max_distance: int) -> DataFrame:
    """Every fingerprint under each of its keys; under crowded keys once for every pair of blocks it is in."""
    keys = [key for low, high in segment_edges(max_distance) for key in blanked_keys(_segment(low, high), low, high)]
    keyed = prints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    crowded = keep(crowded_keys(prints, max_distance))
    count = crowded.count()
    if not count:
        return keyed.withColumns({"low": F.lit(0), "high": F.lit(0)})
    if count <= BROADCAST_KEYS:
        crowded = F.broadcast(crowded)
    blocks = F.coalesce("blocks", F.lit(1))
    return (
        keyed.join(crowded, "key", "left")
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("fingerprint", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )


def links_within(groups: np.ndarray, prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is near within each run of equal ``groups``.

    Each fingerprint meets the next one of its run, then the one after, and so on, all runs at once. Links inside
    what is connected already are left out, so a crowd of near copies yields few links, not all pairs.
    """
    roots, found = np.arange(len(prints)), []
    step, at = 1, np.flatnonzero(groups[1:] == groups[:-1])
    while len(at):
        a = at[np.bitwise_count((prints[at] ^ prints[at + step]).view(np.uint64)) <= max_distance]
        a = a[roots[a] != roots[a + step]]
        if len(a):
            found.append((prints[a], prints[a + step]))
            one, two = roots[a], roots[a + step]
            np.minimum.at(roots, np.maximum(one, two), np.minimum(one, two))
            while (roots[roots] != roots).any():
                roots = roots[roots]
        step += 1
        at = at[at + step < len(prints)]
        at = at[groups[at + step] == groups[at]]
    if not found:
        return prints[:0], prints[:0]
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def linked_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Label distinct fingerprints with their component under "differs in at most ``max_distance`` bits".

    Cut into few enough segments, two such fingerprints differ by at most one bit in some segment, so they
    share the key that blanks this bit. Tasks receive whole keys (crowded ones in pairs of blocks),
    compare all fingerprints under each and return only links that connect them.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: np.ndarray) -> pa.RecordBatch:
            groups = np.cumsum(np.concatenate(([0], (rows[1:, :3] != rows[:-1, :3]).any(axis=1))))
            pairs = links_within(groups, rows[:, 3], max_distance)
            return pa.RecordBatch.from_arrays([pa.array(p) for p in pairs], ["src", "dst"])

        rest = np.empty((0, 4), np.int64)
        for batch in batches:
            new = np.stack([batch[c].to_numpy().astype(np.int64) for c in ("key", "low", "high", "fingerprint")], axis=1)
            rows = np.concatenate((rest, new))
            last = np.flatnonzero((rows[:, :3] != rows[-1, :3]).any(axis=1))
            whole = last[-1] + 1 if len(last) else 0
            yield links(rows[:whole])
            rest = rows[whole:]
        yield links(rest)

    group = ["key", "low", "high"]
    dealt = keyed_blocks(prints, max_distance).repartition(*group).sortWithinPartitions(*group)
    edges = keep(dealt.mapInArrow(link, "src long, dst long"))
    return connected_components(prints.select(F.col("fingerprint").alias("id")), edges).select(
        F.col("id").alias("fingerprint"), F.col("label").alias("component")
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Components of documents linked by fingerprints that differ in at most ``max_distance`` bits.

    Returns one row per input row: ``id``, ``stamp``, ``fingerprint``, ``component_id`` (the smallest id
    that links reach, its own included) and ``kept`` (true for one row of each component, that with the
    smallest id). Null and wordless texts have fingerprint 0 and link like any other. A null id
    gets its component's id like the others but never names one unless it is alone. Exact repeats of a
    row are all marked alike. No rows in, no rows out.
    """
    rows = keep(fingerprints(docs, id_col, text_col, shingle_words))
    labels = linked_fingerprints(rows.select("fingerprint").distinct(), max_distance)
    labels = keep(labels)
    best = (
        rows.groupBy("fingerprint")
        .agg(F.min("id").alias("id"), F.min(F.struct(F.col("id").isNull(), "id", "stamp")).alias("best"))
        .join(labels, "fingerprint")
        .groupBy("component")
        .agg(F.min("id").alias("component_id"), F.min("best").alias("best"))
    )
    named = labels.join(best, "component").select("fingerprint", "component_id", "best")
    return rows.join(named, "fingerprint").select(
        "id",
        "stamp",
        "fingerprint",
        "component_id",
        (F.col("id").eqNullSafe(F.col("best.id")) & (F.col("stamp") == F.col("best.stamp"))).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay when one document of each near-duplicate group is kept; all columns as they were."""
    return rows_of(docs, near_duplicates(docs, id_col, text_col), id_col, text_col)


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the smallest document id of its group."""
    return near_duplicates(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
