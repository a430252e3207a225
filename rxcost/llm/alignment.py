"""Align the tokens of two tokenizers over the same texts and count which ids go together.

Most tokens have a twin with the same bytes in the other vocabulary. Where a group of tokens is one such pair, only
its first id is kept, and a task counts these ids in one vector as long as the vocabulary. Only pairs of the other,
irregular groups are counted one by one.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcost.llm.common import keep, read_table
from rxcost.llm.packing import RANK_FILE, encoder

PIECE_FILE = "piece_bpe_32k.model"
# Id pairs whose counts every task receives, the most frequent first (13 bytes each); rarer ones are joined.
SHARED_PAIRS = 1 << 21

ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "twins binary, pairs binary"
)


@dataclass(frozen=True)
class TokenPair:
    """Tokenizer A (byte-level ranks) and tokenizer B (sentence pieces), each with the bytes of its tokens."""

    rank_file: str
    piece_file: str

    @cached_property
    def a_bytes(self) -> list[bytes]:
        with open(self.rank_file, "rb") as lines:
            ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
        return [ranks.get(i, b"") for i in range(max(ranks) + 1)]

    @cached_property
    def pieces(self):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_file=self.piece_file)

    @cached_property
    def b_bytes(self) -> list[bytes]:
        names = map(self.pieces.id_to_piece, range(self.pieces.get_piece_size()))
        return [
            bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)
        ]

    @cached_property
    def twin(self) -> np.ndarray:
        """For every id of A, the id of B with the same bytes, or -1; whole pieces go before single-byte fallbacks."""
        ids = sorted(range(len(self.b_bytes)), key=lambda i: not self.pieces.is_byte(i))
        by_bytes = {self.b_bytes[i]: i for i in ids}
        return np.array([by_bytes.get(token, -1) for token in self.a_bytes], np.int64)

    @cached_property
    def lengths(self) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.fromiter(map(len, tokens), np.int64, len(tokens)) for tokens in (self.a_bytes, self.b_bytes))

    @cached_property
    def labels(self) -> list[str]:
        """Every id of A, then of B, as text: followed by a comma, or by what ends its side of a group."""
        return [f"{i}{end}" for tokens, last in ((self.a_bytes, "|"), (self.b_bytes, ";")) for i in range(len(tokens)) for end in (",", last)]

    @property
    def id_types(self) -> tuple[np.dtype, np.dtype]:
        """The smallest number types for an id of A and for a pair (id of A x size of B + id of B)."""
        return np.min_scalar_type(len(self.a_bytes)), np.min_scalar_type(len(self.a_bytes) * len(self.b_bytes))

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids by both tokenizers; none where either does not give back the text with a space before it."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not text:
            return none
        a, b = encoder(self.rank_file)(f" {text}"), self.pieces.encode(text)
        whole = f" {text}".encode()
        same = all(b"".join(map(t.__getitem__, ids)) == whole for t, ids in ((self.a_bytes, a), (self.b_bytes, b)))
        return (np.array(a, np.int64), np.array(b, np.int64)) if same else none

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[int, str, np.ndarray, np.ndarray]:
        """Number of groups, their digest, ids of A linked to their twin alone, and the other links as pairs.

        Wherever a token of either side ends, exactly one pair of overlapping tokens ends.
        """
        if not len(a):
            return 0, "", a, a
        a_ends, b_ends = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        ends = np.union1d(a_ends, b_ends)
        one, other = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        closing = (a_ends[one] == ends) & (b_ends[other] == ends)
        alone = closing & np.concatenate(([True], closing[:-1])) & (self.twin[a[one]] == b[other])
        pairs = a[one[~alone]] * len(self.b_bytes) + b[other[~alone]]
        groups = ends[closing]
        a_group, b_group = np.searchsorted(groups, a_ends), np.searchsorted(groups, b_ends)
        codes = np.concatenate(
            (2 * a + (groups[a_group] == a_ends), 2 * (len(self.a_bytes) + b) + (groups[b_group] == b_ends))
        )
        order = np.argsort(np.concatenate((a_group, b_group)), kind="stable")
        text = "".join(map(self.labels.__getitem__, codes[order].tolist()))[:-1]
        return len(groups), hashlib.sha256(text.encode()).hexdigest(), a[one[alone]], pairs


@lru_cache(maxsize=2)
def token_pair(rank_file: str, piece_file: str) -> TokenPair:
    """Loaded once for each Python worker."""
    return TokenPair(rank_file, piece_file)


def aligned_documents(docs: DataFrame, rank_file: str, piece_file: str) -> DataFrame:
    """Every document's token numbers, with its links as packed ids for counting."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_pair(rank_file, piece_file)
        a_type, pair_type = tokens.id_types
        for batch in batches:
            rows = []
            for text in batch["text"]:
                a, b = tokens.encode(text.as_py())
                groups, digest, twins, pairs = tokens.align(a, b)
                packed = twins.astype(a_type).tobytes(), pairs.astype(pair_type).tobytes()
                rows.append((len(a), len(b), groups, len(twins) + len(pairs), digest, *packed))
            columns = [pa.array(c) for c in zip(*rows)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *columns],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "twins", "pairs"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(align, ALIGNED)


def pair_counts(aligned: DataFrame, rank_file: str, piece_file: str) -> DataFrame:
    """How many links hold each id pair: ``pair`` (id of A x size of B + id of B), ``b`` and ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_pair(rank_file, piece_file)
        a_type, pair_type = tokens.id_types
        size, alone = len(tokens.b_bytes), np.zeros(len(tokens.a_bytes), np.int64)

        def rows(pairs: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            pairs = pairs.astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(pairs % size), pa.array(n)], ["pair", "b", "n"])

        for batch in batches:
            alone += np.bincount(joined(batch["twins"], a_type), minlength=len(alone))
            yield rows(*np.unique(joined(batch["pairs"], pair_type), return_counts=True))
        seen = np.flatnonzero(alone)
        yield rows(seen * size + tokens.twin[seen], alone[seen])

    counted = aligned.select("twins", "pairs").mapInArrow(count, "pair long, b long, n long")
    return counted.groupBy("pair", "b").agg(F.sum("n").alias("n"))


def joined(packed: pa.Array, kind: np.dtype) -> np.ndarray:
    """The numbers of a batch's packed values, one after the other."""
    return np.frombuffer(b"".join(packed.to_pylist()), kind)


def shared_from(counts: DataFrame, limit: int) -> int:
    """The least count from which on at most ``limit`` pairs exist: 0 if all do, else a power of two."""
    by_size = dict(counts.groupBy(F.length(F.bin("n")).alias("digits")).count().collect())
    for digits in sorted(by_size, reverse=True):
        limit -= by_size[digits]
        if limit < 0:
            return 1 << digits
    return 0


def align_tokenizers(
    docs: DataFrame, rank_file: str | None = None, piece_file: str | None = None, shared_pairs: int = SHARED_PAIRS
) -> DataFrame:
    """Align two tokenizers on every document, and weigh its links by how usual they are in all documents.

    Both tokenizers see the text with a space before it. Where tokens of both end at one byte, a group ends; tokens
    whose bytes overlap are linked. ``docs`` needs ``doc_id`` and ``text``. Returns one row per input row:
    ``doc_id``, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links whose id pair is the most
    frequent one of its B id, ties included), ``count_sum`` (over links, how often their id pair is linked in all documents)
    and ``groups_sha256`` (of the groups as text: ``a1,a2|b1;a3|b2``).

    A null or empty text, or one that a tokenizer changes, has no tokens: zeros and an empty digest. Repeated
    rows count as often as they occur. No rows in, no rows out. The files must be readable on every executor;
    they default to those in the folder that TOKENIZER_DIR names.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    piece_file = piece_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE)
    aligned = keep(aligned_documents(docs, rank_file, piece_file))
    counts = keep(pair_counts(aligned, rank_file, piece_file))
    best = counts.groupBy("b").agg(F.max("n").alias("top"))  # one row for each id of B
    counts = counts.join(F.broadcast(best), "b").select("pair", "n", (F.col("n") == F.col("top")).alias("best"))
    least = shared_from(counts, shared_pairs)
    pairs = counts.where(F.col("n") >= least).toArrow().sort_by("pair")
    known = docs.sparkSession.sparkContext.broadcast([pairs[c].to_numpy() for c in ("pair", "n", "best")])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_pair(rank_file, piece_file)
        a_type, pair_type = tokens.id_types
        names, n, best = known.value
        for batch in batches:
            rows = []
            for twins, others in zip(batch["twins"], batch["pairs"]):
                twins = np.frombuffer(twins.as_buffer(), a_type).astype(np.int64)
                links = np.concatenate((twins * len(tokens.b_bytes) + tokens.twin[twins], np.frombuffer(others.as_buffer(), pair_type)))
                at = np.searchsorted(names, links)
                found = at < len(names)
                found[found] = names[at[found]] == links[found]
                at = at[found]
                rows.append((int(best[at].sum()), int(n[at].sum()), links[~found]))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.list_(pa.int64())))]
            kept = [name for name in batch.schema.names if name not in ("twins", "pairs")]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *columns], [*kept, "n_best", "count_sum", "rare"])

    numbers = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    rows = aligned.select(F.monotonically_increasing_id().alias("row"), "*").mapInArrow(
        weigh, f"{numbers}, n_best long, count_sum long, rare array<long>"
    )
    if least:
        rows = _with_rare(keep(rows), counts.where(F.col("n") < least))
    return rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def _with_rare(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the links whose pairs are too rare to be sent to every task; so none of them is a hot key."""
    rare = (
        rows.select("row", F.explode("rare").alias("pair"))
        .join(counts, "pair")
        .groupBy("row")
        .agg(F.count_if("best").alias("more_best"), F.sum("n").alias("more"))
    )
    return rows.join(rare, "row", "left").withColumns(
        {
            "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)),
            "count_sum": F.col("count_sum") + F.coalesce("more", F.lit(0)),
        }
    )


def alignment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token numbers and links under both tokenizers."""
    return align_tokenizers(read_table(spark, folder, "documents"))
