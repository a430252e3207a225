"""URL filter: rules first, then a character language model of allowed URLs against one of blocked URLs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxcost.llm.common import keep, read_table

# (rule, verdict): a host and the beginning of a path, for the host and all its subdomains.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
# The longest run of characters counted: one character after at most ORDER - 1 others.
ORDER = 5
# Weight of the shorter context's estimate, in observations.
PRIOR = 4.0
START, END = "\x02", "\x03"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    known = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(known, pattern, 1), upper, lower), F.regexp_extract(known, pattern, 2)


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule whose host is the URL's or a parent of it and whose path begins the URL's; else null."""
    fits = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        rule_host, slash, rule_path = rule.partition("/")
        same = (host == rule_host) | host.endswith("." + rule_host)
        fits = F.when(same & path.startswith(slash + rule_path), rule).otherwise(fits)
    return fits


def grams(urls: DataFrame, order: int) -> DataFrame:
    """Every character of ``text`` with the up to ``order - 1`` characters before it; the end counts as one."""
    padded = F.concat(F.lit(START), "text", F.lit(END))
    last = F.explode(F.sequence(F.lit(2), F.length("text") + 2)).alias("last")
    first = F.greatest(F.lit(1), F.col("last") - order + 1)
    return urls.select("*", padded.alias("padded"), last).withColumn(
        "gram", F.substring("padded", first, F.col("last") - first + 1)
    ).drop("padded", "last")


def gram_scores(counts: DataFrame, order: int = ORDER, prior: float = PRIOR) -> DataFrame:
    """Per gram, the log ratio of its last character's chance among allowed and among blocked URLs.

    ``counts`` has ``gram``, ``allowed`` and ``blocked``: occurrences of every gram that is to be scored, 0 where
    unseen. Each estimate leans on that of the context one character shorter, down to an even chance, so how
    long a context counts depends on how often it was seen.
    """
    scored = counts.select("gram")
    chances = {"allowed": F.lit(1.0 / 256), "blocked": F.lit(1.0 / 256)}
    for length in range(1, order + 1):
        suffix = F.expr(f"right(gram, {length})")
        seen = (
            counts.where(F.length("gram") >= length)
            .groupBy(suffix.alias("suffix"))
            .agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))
        )
        context = Window.partitionBy(F.expr(f"left(suffix, {length - 1})"))
        seen = seen.select(
            "suffix",
            *[F.col(c).alias(f"{c}_{length}") for c in chances],
            *[F.sum(c).over(context).alias(f"{c}_context_{length}") for c in chances],
        )
        scored = scored.join(seen, (F.length("gram") >= length) & (suffix == F.col("suffix")), "left").drop("suffix")
        chances = {
            c: F.when(F.length("gram") < length, chance).otherwise(
                (F.col(f"{c}_{length}") + prior * chance) / (F.col(f"{c}_context_{length}") + prior)
            )
            for c, chance in chances.items()
        }
    return scored.select("gram", F.log(chances["allowed"] / chances["blocked"]).alias("ratio"))


def judge_urls(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    rules: tuple[tuple[str, str], ...] = RULES,
    order: int = ORDER,
) -> DataFrame:
    """Allow or block every URL: by the longest rule that fits, else by two character models.

    The models learn from the hosts and paths of the URLs that rules allow and block. A URL's score is the
    mean log ratio over its characters; it is allowed at or above the point between the two classes' mean
    scores where each is as many standard deviations away. ``rules`` is a short list.

    Returns one row per input row: ``id``, ``host``, ``path``, ``rule`` (null if none fits), ``score`` and
    ``verdict``. A URL that is null or has no ``://`` has an empty host and path and is judged by the models like
    any other. While rules allow or block nothing, the models cannot tell and what has no rule is allowed.
    """
    host, path = url_parts(F.col(url_col))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    verdict = reduce(lambda other, r: F.when(F.col("rule") == r[0], r[1]).otherwise(other), rules, F.lit(None))
    urls = (
        pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
        .withColumn("rule", rule)
        .withColumn("ruled", verdict.cast("string"))
        .withColumn("text", F.concat("host", "path"))
    )
    distinct = keep(urls.groupBy("text", "ruled").agg(F.count(F.lit(1)).alias("n")))
    parts = keep(
        grams(distinct, order).groupBy("text", "ruled", "n", "gram").agg(F.count(F.lit(1)).alias("times"))
    )
    occurrences = F.col("n") * F.col("times")
    counts = keep(
        parts.groupBy("gram").agg(
            F.sum(F.when(F.col("ruled") == "allow", occurrences).otherwise(0)).alias("allowed"),
            F.sum(F.when(F.col("ruled") == "block", occurrences).otherwise(0)).alias("blocked"),
        )
    )
    scores = keep(
        parts.join(gram_scores(counts, order), "gram")
        .groupBy("text", "ruled", "n")
        .agg((F.sum(F.col("times") * F.col("ratio")) / F.sum("times")).alias("score"))
    )
    threshold = calibrated_threshold(scores)
    texts = scores.select(F.col("text").alias("scored_text"), F.col("ruled").alias("scored_ruled"), "score")
    same = (F.col("text") == F.col("scored_text")) & F.col("ruled").eqNullSafe(F.col("scored_ruled"))
    by_model = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return urls.join(texts, same, "left").select(
        "id", "host", "path", "rule", "score", F.coalesce("ruled", by_model).alias("verdict")
    )


def calibrated_threshold(scores: DataFrame) -> float:
    """The score as many standard deviations below the allowed URLs' mean as above the blocked URLs' mean."""
    n, x = F.col("n"), F.col("score")
    rows = (
        scores.where("ruled is not null")
        .groupBy("ruled")
        .agg((F.sum(n * x) / F.sum(n)).alias("mean"), (F.sum(n * x * x) / F.sum(n)).alias("square"))
        .collect()
    )
    found = {r["ruled"]: (r["mean"], max(0.0, r["square"] - r["mean"] ** 2) ** 0.5 + 1e-9) for r in rows}
    if len(found) < 2:
        return float("-inf")
    (high, high_spread), (low, low_spread) = found["allow"], found["block"]
    return (high * low_spread + low * high_spread) / (high_spread + low_spread)


def url_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, fitting rule and verdict."""
    return judge_urls(read_table(spark, folder, "pages")).select(
        F.col("id").alias("page_id"), "host", "path", "rule", "verdict", "score"
    )
