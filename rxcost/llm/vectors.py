"""Near-duplicate vectors: random-rotation binary codes find and sift the pairs, exact cosines decide."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxcost.llm.common import keep, read_table
from rxcost.operators.components import connected_components

MIN_COSINE = 0.98
# Chance that a pair exactly at the least cosine shares a bucket; closer pairs miss more rarely.
RECALL = 0.9999
# Standard deviations that an estimate may lie below the truth before the pair is given up.
CONFIDENCE = 5.0
LEAST_BITS = 256
# Vectors of a bucket that one step compares with each other or with as many others.
BLOCK = 512
PAIRS = 1 << 16
SEED = 11

LINKS = "node long, links long, root long"


def band_shape(vectors: int, min_cosine: float, recall: float = RECALL) -> tuple[int, int]:
    """Bits of a band and number of bands.

    Bands widen with the logarithm of the table, so that unrelated vectors stay rare in a bucket, and their
    number follows so that a pair at the least cosine still shares one with the wanted chance.
    """
    width = min(48, max(8, math.ceil(math.log2(vectors + 1))))
    agree = (1 - math.acos(min_cosine) / math.pi) ** width
    return width, math.ceil(math.log(1 - recall) / math.log1p(-agree))


@lru_cache(maxsize=8)
def rotations(size: int, bits: int, seed: int = SEED) -> np.ndarray:
    """Stacked random rotations, at least ``bits`` rows."""
    rng = np.random.default_rng((seed, size))
    return np.vstack([np.linalg.qr(rng.normal(size=(size, size)))[0] for _ in range(-(-bits // size))])


def encode(units: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Sign codes of unit vectors, and per rotation the factor that makes code products unbiased.

    The factor is the inner product of a vector with its own code: an estimate divides by it.
    """
    size = units.shape[1]
    rotated = units @ rotations(size, bits).T
    factors = np.abs(rotated).reshape(len(units), -1, size).sum(axis=2) / math.sqrt(size)
    return rotated > 0, factors


def estimates(codes: np.ndarray, factors: np.ndarray, units: np.ndarray, bits: int) -> np.ndarray:
    """Unbiased estimates of the inner products of coded vectors (rows) with whole ones (columns)."""
    size = units.shape[1]
    scale = 1 / (factors * math.sqrt(size) * factors.shape[1])
    signed = np.where(codes, 1.0, -1.0) * np.repeat(scale, size, axis=1)
    return signed.astype(np.float32) @ (units @ rotations(size, bits).T).T.astype(np.float32)


def slack(factors: np.ndarray, size: int, min_cosine: float) -> np.ndarray:
    """How far below the truth the estimate of a pair at the least cosine may lie, for each coded vector."""
    spread = np.sqrt(np.maximum(0, 1 / factors**2 - 1).mean(axis=1) / factors.shape[1] / max(1, size - 1))
    return CONFIDENCE * spread * math.sqrt(1 - min_cosine**2) + 1e-5


def compare(rows: pd.DataFrame, group: np.ndarray, bits: int, shape: tuple[int, int], min_cosine: float) -> pd.DataFrame:
    """Links within each group of ``rows``; a group is one block, or two different blocks, of a bucket.

    One product estimates every pair of rows, so many small buckets cost as much as a single large one. Pairs that
    already met in an earlier band are left to it, so every link counts once. Returns per vector the rows it links to
    and the smallest node it is connected with here.
    """
    units = np.stack(rows["vector"].to_numpy()).astype(np.float64)
    size = units.shape[1]
    units /= np.abs(units).max(axis=1, keepdims=True)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    codes = np.unpackbits(np.frombuffer(b"".join(rows["code"]), np.uint8).reshape(len(rows), -1), axis=1)
    codes = codes[:, : rotations(size, bits).shape[0]].astype(bool)
    factors = np.stack(rows["factors"].to_numpy()).astype(np.float64)
    wanted = estimates(codes, factors, units, bits) >= min_cosine - slack(factors, size, min_cosine)[:, None]
    a, b = np.nonzero(np.triu((wanted | wanted.T) & (group[:, None] == group), 1))
    own, across, band = (rows[c].to_numpy() for c in ("own", "across", "band"))
    apart = ~across[a] | (own[a] != own[b])
    a, b = a[apart], b[apart]
    keys, bands = band_keys(codes, shape), np.arange(shape[1])
    linked = np.zeros(len(a), bool)
    for at in range(0, len(a), PAIRS):
        i, j = a[at : at + PAIRS], b[at : at + PAIRS]
        met = ((keys[i] == keys[j]) & (bands < band[i, None])).any(axis=1)
        linked[at : at + PAIRS] = ~met & (np.einsum("ij,ij->i", units[i], units[j]) >= min_cosine)
    a, b = a[linked], b[linked]
    copies, nodes = rows["copies"].to_numpy(), rows["node"].to_numpy()
    links = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
    roots, before = nodes.copy(), None
    while before is None or (roots != before).any():
        before = roots.copy()
        least = np.minimum(roots[a], roots[b])
        np.minimum.at(roots, a, least)
        np.minimum.at(roots, b, least)
    found = links > 0
    return pd.DataFrame({"node": nodes[found], "links": links[found].astype(np.int64), "root": roots[found]})


def band_keys(codes: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    width, bands = shape
    return codes[:, : width * bands].reshape(len(codes), bands, width) @ (1 << np.arange(width, dtype=np.int64))


def linked_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``min_cosine``, and find what links connect.

    Equal vectors are compared once. Bands of the binary codes put vectors into buckets; the codes' estimates
    with their confidence bounds pick the pairs whose cosine is computed in double precision. Large
    buckets are compared in blocks. Only counts and one edge per vector and block leave a task, never pairs.

    Returns one row per input row: ``id``, ``n_links`` (other rows linked directly), ``component_id`` (the
    smallest id that links reach, its own included). Vectors that are null, empty, zero or hold null or
    non-finite parts link with nothing, like those without a label; vectors of different lengths do not
    link. Rows that share an id count as rows of their own. No rows in, no rows out.
    """
    vector = F.col(vector_col)
    if vectors.schema[vector_col].dataType.simpleString() != "array<float>":
        vector = vector.cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.col(label_col).isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), vector.alias("vector"), F.coalesce(usable, F.lit(False)).alias("usable")
    )
    distinct = keep(
        rows.where("usable")
        .groupBy("label", "vector")
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    shape = band_shape(distinct.count(), min_cosine)
    bits = max(LEAST_BITS, shape[0] * shape[1])

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby("size"):
                units = np.stack(part["vector"].to_numpy()).astype(np.float64)
                units /= np.abs(units).max(axis=1, keepdims=True)
                codes, factors = encode(units / np.linalg.norm(units, axis=1, keepdims=True), bits)
                yield part.assign(
                    code=[c.tobytes() for c in np.packbits(codes, axis=1)],
                    factors=list(factors.astype(np.float32)),
                    keys=list(band_keys(codes, shape)),
                )

    plain = distinct.select("node", "label", F.size("vector").alias("size"), "vector", "copies")
    added = StructType.fromDDL("code binary, factors array<float>, keys array<bigint>")
    schema = StructType(plain.schema.fields + added.fields)
    coded = keep(plain.mapInPandas(encoded, schema))
    bucket = ["label", "size", "band", "key"]
    members = coded.select("node", "label", "size", F.posexplode("keys").alias("band", "key"))
    shared = members.groupBy(*bucket).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    block = BLOCK
    blocks = F.ceil(F.col("n") / block)
    dealt = (
        members.join(shared, bucket)
        .withColumn("own", F.pmod(F.xxhash64("node"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("node", *bucket, "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    group = ["size", "label", "band", "key", "low", "high"]
    loaded = dealt.join(coded.select("node", "vector", "copies", "code", "factors"), "node").select(
        F.xxhash64(*group).alias("place"), *group, "own", (F.col("low") != F.col("high")).alias("across"),
        "node", "vector", "copies", "code", "factors",
    )

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, groups in whole_groups(batches, group, block):
            yield compare(rows, groups, bits, shape, min_cosine)

    found = keep(loaded.repartition("place").sortWithinPartitions(*group).mapInPandas(link, LINKS))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    parts = connected_components(
        distinct.select(F.col("node").alias("id")), found.select(F.col("node").alias("src"), F.col("root").alias("dst"))
    ).select(F.col("id").alias("node"), "label")
    known = distinct.join(parts.withColumnRenamed("label", "part"), "node").join(counts, "node", "left")
    least = known.groupBy("part").agg(F.min("id").alias("component_id"))
    answers = known.join(least, "part").select(
        F.col("label").alias("known_label"),
        F.col("vector").alias("known_vector"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        "component_id",
    )
    same = F.col("usable") & (F.col("label") == F.col("known_label")) & (F.col("vector") == F.col("known_vector"))
    return rows.join(answers, same, "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )


def whole_groups(
    batches: Iterator[pd.DataFrame], keys: list[str], least: int
) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Sorted rows in parts of whole groups, each with the number of every row's group.

    A part ends with the group that brings it to ``least`` rows, or where the first key changes.
    """
    rest: list[pd.DataFrame] = []
    waiting = 0
    for batch in batches:
        rest.append(batch)
        waiting += len(batch)
        if waiting >= 2 * least:
            rows = pd.concat(rest, ignore_index=True)
            done = yield from _parts(rows, keys, least, last=False)
            rest, waiting = [rows.iloc[done:]], len(rows) - done
    if waiting:
        yield from _parts(pd.concat(rest, ignore_index=True), keys, least, last=True)


def _parts(rows: pd.DataFrame, keys: list[str], least: int, last: bool):
    """Yield the parts that are surely whole; return how many rows they hold."""
    changed = np.zeros(len(rows), bool)
    for key in keys:
        values = rows[key].to_numpy()
        changed[1:] |= values[1:] != values[:-1]
    first = rows[keys[0]].to_numpy()
    groups = np.cumsum(changed)
    ends = np.append(np.flatnonzero(changed), len(rows) if last else [])
    breaks = np.append(np.flatnonzero(first[1:] != first[:-1]) + 1, len(rows))
    start = 0
    while start < len(rows):
        at = np.searchsorted(ends, start + least)
        stop = breaks[np.searchsorted(breaks, start, side="right")]
        if at < len(ends):
            stop = min(stop, ends[at])
        elif stop == len(rows) and not last:
            break
        stop = int(stop)
        yield rows.iloc[start:stop], groups[start:stop]
        start = stop
    return start


def vector_link_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of links, its group and whether it stands for the group."""
    return linked_vectors(read_table(spark, folder, "embeddings")).select(
        F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )
