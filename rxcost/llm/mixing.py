"""Mix sources to target weights: every source gets its share of words, in whole blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxcost.llm.common import keep, read_table

WORD = r"[^\x20\x09-\x0D]+"
# A word with the white space after it: joined again, such pieces give the text back.
WORD_AND_SPACE = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"
# Sources in code-point order weigh 1, 2, 3, 1, 2, 3, ...
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
BLOCK_WORDS = 16
SHARD_DOCS = 4096
# Sources that may be spread over all shards; so many can hold more than their part of the documents at most.
SPREAD_SOURCES = 10_000
SEED = 17


def count_words(text: str | Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The words each source should give, from one row per ``source`` with its ``source_size``.

    All words are shared out by weight; a source stops at ``max_repeats`` times its size and the others
    share what is left over by their weights. That is one common level (words per weight) with every
    source at the lesser of level x weight and its cap; the level is the highest that the sources give
    when they are filled up in the order of cap over weight. The table has one row per source name.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * max_repeats)
        .withColumn("room", F.col("cap") / F.col("weight"))
        .withColumn(
            "level",
            (F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
            / (F.sum("weight").over(Window.partitionBy()) - F.coalesce(F.sum("weight").over(before), F.lit(0))),
        )
        .withColumn("level", F.max("level").over(Window.partitionBy()))
        .select("source", "source_size", F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")).alias("target"))
    )


def apportion(claims: DataFrame) -> DataFrame:
    """Sainte-Lague apportionment in every shard: integer ``quota`` per line for its fractional ``claim``.

    A shard's blocks (its claims' sum, rounded) go one by one to the line with the highest quotient
    claim / (2 x blocks so far + 1), never beyond ``most``. Divisors a little above and below the mean
    bound every line's result from both sides, so only the few contested blocks are listed and ranked:
    at most two for each line.
    """
    shard = Window.partitionBy("shard")
    total, lines = F.sum("claim").over(shard), F.count(F.lit(1)).over(shard)
    bounded = (
        claims.where("claim > 0")
        .withColumn("blocks", F.round(total))
        .withColumn("sure", F.floor(F.greatest(F.lit(0), F.col("blocks") - lines / 2) * F.col("claim") / total + 0.5))
        .withColumn("possible", F.floor((F.col("blocks") + lines / 2) * F.col("claim") / total + 0.5))
        .withColumn("sure", F.least("sure", "most"))
        .withColumn("possible", F.least(F.col("possible"), F.col("most")))
        .withColumn("open", F.col("blocks") - F.sum("sure").over(shard))
    )
    contested = bounded.where("possible > sure").select(
        "shard", "line", "claim", "open", F.explode(F.sequence(F.col("sure") + 1, F.col("possible"))).alias("nth")
    )
    best = Window.partitionBy("shard").orderBy((F.col("claim") / (2 * F.col("nth") - 1)).desc(), "line", "nth")
    won = (
        contested.withColumn("place", F.row_number().over(best))
        .where("place <= open")
        .groupBy("shard", "line")
        .agg(F.count(F.lit(1)).alias("extra"))
    )
    return bounded.join(won, ["shard", "line"], "left").select(
        "shard", "line", (F.col("sure") + F.coalesce("extra", F.lit(0))).alias("quota")
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str = "size",
    weights: tuple[int, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    shard_docs: int = SHARD_DOCS,
    seed: int = SEED,
) -> DataFrame:
    """How much of every document a mix of sources by weight takes.

    Documents are dealt to shards of about ``shard_docs`` by a hash of their id, those of a small source all to one
    shard, so that it is rounded once. In a shard, each source's documents form a line in seeded order, cut into equal blocks of about ``block_words`` words. Every
    line claims blocks in proportion to its source's target, gets an integer quota by apportionment, and
    fills it with whole passes over the line and then a run of neighbouring blocks at a seeded place. A
    run keeps documents whole except where it begins and ends. Every size is an integer and every
    choice a hash, so reruns agree; a large source spreads over all shards.

    ``size_col`` holds words. Returns the rows and columns of ``docs`` with ``mix_source_size``,
    ``mix_target``, ``mix_taken``, ``mix_copies`` (whole takes), ``mix_from`` and ``mix_words`` (the further
    words taken and the place of the first). Null sources are a source of their own, last in order.
    Documents without words are taken zero times. No rows in, no rows out.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    counts = keep(docs.groupBy(name.alias("mix_line")).agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    shards = max(1, -(-total // shard_docs))
    large = counts.where(F.col("n") > max(shard_docs, total // SPREAD_SOURCES)).select("mix_line", F.lit(True).alias("mix_large"))
    by = F.when(F.col("mix_large"), F.xxhash64(F.lit(seed), F.col(id_col))).otherwise(F.xxhash64(F.lit(seed), "mix_line"))
    placed = (
        docs.withColumn("mix_line", name)
        .join(F.broadcast(large), "mix_line", "left")
        .withColumns({"mix_shard": F.pmod(by, F.lit(shards)), "mix_place": F.xxhash64(F.lit(seed + 1), F.col(id_col))})
        .drop("mix_large")
    )
    lines = keep(
        placed.groupBy(F.col("mix_shard").alias("shard"), F.col("mix_line").alias("line")).agg(
            F.sum(size_col).alias("line_size")
        )
    )
    source = F.when(F.col("line") != "", F.substring("line", 2, 1 << 30))
    sizes = lines.groupBy(source.alias("source")).agg(F.sum("line_size").alias("source_size"))
    targets = source_targets(sizes, weights, max_repeats).withColumn(
        "line", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    )
    blocks = F.ceil(F.col("line_size") / block_words)
    plan = keep(
        lines.join(targets.drop("source"), "line")
        .withColumn("line_blocks", blocks)
        .withColumn("most", blocks * max_repeats)
        .withColumn("claim", F.coalesce(blocks * F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0)))
    )
    spare = F.col("quota") % F.col("line_blocks")
    first = F.pmod(F.xxhash64(F.lit(seed + 2), "shard", "line"), F.col("line_blocks") - spare + 1)
    runs = plan.join(apportion(plan.select("shard", "line", "claim", "most")), ["shard", "line"], "left").select(
        F.col("shard").alias("mix_shard"),
        F.col("line").alias("mix_line"),
        F.col("source_size").alias("mix_source_size"),
        F.col("target").alias("mix_target"),
        F.coalesce(F.floor(F.col("quota") / F.col("line_blocks")), F.lit(0)).alias("mix_copies"),
        F.coalesce(F.floor(first * F.col("line_size") / F.col("line_blocks")), F.lit(0)).alias("run_from"),
        F.coalesce(F.floor((first + spare) * F.col("line_size") / F.col("line_blocks")), F.lit(0)).alias("run_to"),
    )
    in_line = Window.partitionBy("mix_shard", "mix_line").orderBy("mix_place", id_col, size_col)
    end = F.sum(size_col).over(in_line.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    size = F.col(size_col)
    begin = F.col("mix_end") - size
    low, high = F.greatest(F.col("run_from"), begin), F.least(F.col("run_to"), F.col("mix_end"))
    return (
        placed.withColumn("mix_end", end)
        .join(runs, ["mix_shard", "mix_line"])
        .withColumn("mix_words", F.greatest(high - low, F.lit(0)))
        .withColumn("mix_from", F.when(F.col("mix_words") > 0, low - begin).otherwise(0))
        .withColumn("mix_taken", F.col("mix_copies") * size + F.col("mix_words"))
        .drop("mix_line", "mix_shard", "mix_place", "mix_end", "run_from", "run_to")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, as rows like those of ``docs``: repeated ones repeat, cut ones are cut.

    A document taken whole keeps its text as it is. Where a run begins or ends inside a document, the words
    taken stay with the white space between them. ``n_chars`` follows the text.
    """
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source", count_words("text").alias("size"))
    pieces = F.regexp_extract_all("row.text", F.lit(WORD_AND_SPACE), F.lit(0))
    part = F.array_join(F.slice(pieces, (F.col("mix_from") + 1).cast("int"), F.col("mix_words").cast("int")), "")
    part = F.when(F.col("mix_words") == F.col("size"), F.col("row.text")).otherwise(part)
    whole = F.array_repeat(F.col("row.text"), F.col("mix_copies").cast("int"))
    taken = mix_sources(rows).where("mix_taken > 0")
    texts = taken.select("row", F.explode(F.when(F.col("mix_words") > 0, F.concat(whole, F.array(part))).otherwise(whole)).alias("taken"))
    changed = {"text": F.col("taken"), "n_chars": F.length("taken").cast("long")}
    return texts.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def source_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its size, its source's size and target, and the words that the mix takes of it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", count_words("text").alias("size"))
    return mix_sources(keep(docs)).select(
        "doc_id",
        "size",
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        F.col("mix_taken").alias("taken"),
    )
