"""Pack documents into fixed-length token sequences with little padding."""

from __future__ import annotations

import base64
import heapq
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxcost.llm.common import keep, read_table

SEQUENCE_TOKENS = 1024
END_ID = 0
RANK_FILE = "byte_bpe_50k.tiktoken"
# How the vocabulary splits text into groups before merging bytes.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
# White space before a word, so long that the splitter's look-ahead would exhaust its stack.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{4096,}")
# Rows with one length are ranked in parts of about this many.
RANK_ROWS = 50_000

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


@lru_cache(maxsize=2)
def encoder(rank_file: str) -> Callable[[str], list[int]]:
    """The text-to-ids function of a vocabulary, loaded once for each Python worker.

    Strings of special tokens count as ordinary text. A very long run of white space is cut before its last
    character, where the vocabulary begins a new group anyway.
    """
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    name = os.path.basename(rank_file)
    encode = tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode_any(text: str) -> list[int]:
        cuts = [run.end() - 1 for run in LONG_SPACE.finditer(text) if run.end() < len(text)]
        if not cuts:
            return encode(text)
        return [i for start, end in zip([0, *cuts], [*cuts, len(text)]) for i in encode(text[start:end])]

    return encode_any


def token_pieces(docs: DataFrame, rank_file: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut every document's ids (its end id included) into pieces of ``sequence_tokens`` and a shorter rest."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(rank_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*encode(text or ""), END_ID], "<u4")
                for start in range(0, len(ids), sequence_tokens):
                    piece = ids[start : start + sequence_tokens]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, PIECES)


def plan_packs(lengths: dict[int, int], sequence_tokens: int = SEQUENCE_TOKENS) -> pd.DataFrame:
    """Shortest-pack-first over a histogram: where the pieces of each length go, by their rank.

    Lengths are placed longest first. Packs filled alike are one pattern with a count; each length goes to
    the shortest pattern while it fits there, and else opens packs that hold as many copies as fit. The
    work follows the number of lengths and patterns, not of pieces.

    Returns one row per run of copies in a pattern: pieces of ``length`` ranked from ``rank`` on lie ``copies``
    to a pack, the first pack being ``sequence``, the first copy at ``offset``.
    """
    patterns = []  # (count, [(length, copies), ...]) of packs that nothing fits into any more
    open_packs = []  # heap of (used, order, count, pattern)
    order = 0
    for length in sorted(lengths, reverse=True):
        left = lengths[length]
        while left:
            if open_packs and open_packs[0][0] + length <= sequence_tokens:
                used, _, count, pattern = heapq.heappop(open_packs)
                placed = min(count, left)
                if count > placed:
                    order += 1
                    heapq.heappush(open_packs, (used, order, count - placed, pattern))
                copies = 1
            else:
                copies = min(left, sequence_tokens // length)
                used, placed, pattern = 0, left // copies, ()
            used += copies * length
            left -= placed * copies
            pattern = (*pattern, (length, copies))
            order += 1
            if used < sequence_tokens:
                heapq.heappush(open_packs, (used, order, placed, pattern))
            else:
                patterns.append((placed, pattern))
    patterns += [(count, pattern) for _, _, count, pattern in sorted(open_packs)]
    rows, ranks, sequence = [], dict.fromkeys(lengths, 0), 0
    for count, pattern in patterns:
        offset = 0
        for length, copies in pattern:
            rows.append((length, ranks[length], copies, sequence, offset))
            ranks[length] += count * copies
            offset += length * copies
        sequence += count
    return pd.DataFrame(rows, columns=["length", "rank", "copies", "sequence", "offset"], dtype="int64").sort_values(
        ["length", "rank"], ignore_index=True
    )


def ranked(pieces: DataFrame, rank_rows: int = RANK_ROWS) -> DataFrame:
    """Number the pieces of every length from 0, in parts, so that a frequent length spreads over tasks."""
    parts = max(1, -(-pieces.count() // rank_rows))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy("length", "part")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ranks_before"))
    )
    within = Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32", "doc_tokens")
    return (
        dealt.withColumn("place", F.row_number().over(within) - 1)
        .join(offsets, ["length", "part"])
        .withColumn("rank", F.col("ranks_before") + F.col("place"))
        .drop("part", "place", "ranks_before")
    )


def pack_documents(
    docs: DataFrame, rank_file: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Pack every document's tokens into sequences of at most ``sequence_tokens``.

    ``docs`` needs ``doc_id`` and ``text``. The driver sees only the histogram of piece lengths (at most
    ``sequence_tokens`` rows). Returns one row per piece: ``doc_id``, ``start`` (ids of its document before
    it), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id`` and
    ``offset``. A null or empty text is the end id alone. Repeated rows are packed as often as they occur.
    No rows in, no rows out. The vocabulary's rank file must be readable on every executor; it defaults to
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    pieces = keep(token_pieces(docs, path, sequence_tokens))
    plan = plan_packs(dict(pieces.groupBy("length").count().collect()), sequence_tokens)
    table = {c: plan[c].to_numpy() for c in plan}
    starts = table["length"] << 40 | table["rank"]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(), rank.to_numpy()
        run = np.searchsorted(starts, length << 40 | rank, side="right") - 1
        pack, copy = np.divmod(rank - table["rank"][run], table["copies"][run])
        return pd.DataFrame(
            {"sequence_id": table["sequence"][run] + pack, "offset": table["offset"][run] + copy * length}
        )

    return (
        ranked(pieces)
        .withColumn("at", place("length", "rank"))
        .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "at.sequence_id", "at.offset")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in the packed sequences."""
    return pack_documents(read_table(spark, folder, "documents"))
