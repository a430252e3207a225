"""Secrets in texts: credential-like strings, judged by how many owners in the whole corpus share them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxcost.llm.common import keep, read_table, with_counts


@dataclass(frozen=True)
class Kind:
    """One kind of candidate: its pattern, the group that holds the value, and the value's least length."""

    name: str
    pattern: str
    group: int = 0
    least: int = 1


# Kinds whose every span is reported.
KINDS = (
    Kind(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Kind("access", r"AKIA[A-Z0-9]{16,}"),
    Kind("hex", r"[0-9a-f]{24,}"),
)
# Random-looking strings of 20 to 100 characters with small and capital letters and digits. Alone they prove little:
# they are reported only outside the other spans, and only if their owner is the only one who has them.
OPAQUE = Kind(
    "opaque",
    r"(?<![A-Za-z0-9+/_=-])(?=[A-Z0-9+/_=-]*+[a-z])(?=[a-z0-9+/_=-]*+[A-Z])(?=[A-Za-z+/_=-]*+[0-9])"
    r"[A-Za-z0-9+/_=-]{20,100}+(?![A-Za-z0-9+/_=-])",
)
# A value that so many owners have is a copied example, not a credential.
EXAMPLE_OWNERS = 4


def matches(text: Column, kind: Kind) -> Column:
    """Every match of a kind as a struct: ``kind``, its ``nth`` place, ``gap`` (characters since the last match), ``length``, ``hash`` of the value and ``good``."""
    pattern = F.lit(kind.pattern)
    values = F.regexp_extract_all(text, pattern, F.lit(kind.group))
    found = F.arrays_zip(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
        values.alias("value"),
        F.slice(F.split(text, kind.pattern, -1), F.lit(1), F.size(values)).alias("before"),
    )
    described = F.transform(
        found,
        lambda m, i: F.struct(
            F.lit(kind.name).alias("kind"),
            i.alias("nth"),
            F.length(m["before"]).alias("gap"),
            F.length(m["whole"]).alias("length"),
            F.md5(m["value"]).alias("hash"),
            (F.length(m["value"]) >= kind.least).alias("good"),
        ),
    )
    return F.when(text.rlike(kind.pattern), described)


def candidates(docs: DataFrame, id_col: str, text_col: str, owner_col: str, repository_col: str) -> DataFrame:
    """One row per document with ``found``, all its matches (null if there are none)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = F.filter(F.array(*[matches(text, kind) for kind in (*KINDS, OPAQUE)]), lambda a: a.isNotNull())
    return docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("id"),
        F.col(owner_col).cast("string").alias("owner"),
        F.col(repository_col).cast("string").alias("repository"),
        F.nullif(F.flatten(found), F.expr("array()")).alias("found"),
    )


def placed(found: DataFrame) -> DataFrame:
    """Matches with ``start`` and ``end`` (exclusive), those with too short a value left out, and opaque ones inside others."""
    so_far = Window.partitionBy("row", "kind").orderBy("nth")
    earlier = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("row").orderBy("start", "end").rowsBetween(1, Window.unboundedFollowing)
    sure = F.col("kind") != OPAQUE.name
    spans = (
        found.select("row", "id", "owner", "repository", F.explode("found").alias("m"))
        .select("row", "id", "owner", "repository", "m.*")
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far))
        .withColumn("start", F.col("end") - F.col("length"))
        .where("good")
        .withColumn("reached", F.coalesce(F.max(F.when(sure, F.col("end"))).over(earlier), F.lit(0)))
        .withColumn("next", F.min(F.when(sure, F.col("start"))).over(later))
    )
    free = (F.col("reached") <= F.col("start")) & (F.col("next").isNull() | (F.col("next") >= F.col("end")))
    return spans.where(sure | free).select("row", "id", "owner", "repository", "kind", "start", "end", "hash")


def ownership(spans: DataFrame) -> DataFrame:
    """In how many places, repositories and owners every value (``hash``) occurs; counted in steps, so that none is hot."""
    return (
        spans.groupBy("hash", "owner", "repository")
        .agg(F.count(F.lit(1)).alias("places"))
        .groupBy("hash", "owner")
        .agg(F.count(F.lit(1)).alias("repositories"), F.sum("places").alias("places"))
        .groupBy("hash")
        .agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"), F.sum("places").alias("places"))
    )


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    owner_col: str = "source",
    repository_col: str = "doc_id",
    example_owners: int = EXAMPLE_OWNERS,
) -> tuple[DataFrame, DataFrame]:
    """Find credentials in whole texts and tell those of one owner from examples that everybody copies.

    Returns two tables. The first has one row per document: ``row`` and ``id``. The second has one row per span: ``row``,
    ``id``, ``kind``, ``start``, ``end`` (code points, exclusive), ``hash`` of the value, ``owners``, ``repositories`` and
    ``places`` that have the value, and ``live`` (fewer than ``example_owners`` owners). Spans of ``KINDS`` are all
    returned; opaque strings only if a single owner has them. A null text is empty; null owners, and null
    repositories of an owner, count as one. Repeated rows are documents of their own. No rows in, no rows out.
    """
    found = keep(candidates(docs, id_col, text_col, owner_col, repository_col))
    spans = keep(placed(found.where("found IS NOT NULL")))
    judged = with_counts(spans, keep(ownership(spans)), "hash", "places").where(
        (F.col("kind") != OPAQUE.name) | (F.col("owners") == 1)
    )
    live = (F.col("owners") < example_owners).alias("live")
    return found.select("row", "id"), judged.select(
        "row", "id", "kind", "start", "end", "hash", "owners", "repositories", "places", live
    )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its numbers of secrets, a digest of the sure spans, and all spans.

    ``n_live`` counts the spans whose value belongs to few owners, ``n_example`` the others.
    """
    rows, spans = find_secrets(read_table(spark, folder, "documents"))
    order = F.array_position(F.array(*[F.lit(k.name) for k in (*KINDS, OPAQUE)]), F.col("kind"))
    label = F.concat_ws(":", "kind", "start", "end")
    listed = spans.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", order.alias("order"), label.alias("label")))).alias("spans"),
        F.count_if("live").alias("n_live"),
        F.count_if(~F.col("live")).alias("n_example"),
    )
    joined = lambda spans: F.coalesce(F.array_join(spans["label"], ","), F.lit(""))
    sure = F.filter("spans", lambda s: s["order"] <= len(KINDS))
    number = lambda place: F.coalesce(F.size(F.filter("spans", lambda s: s["order"] == place)), F.lit(0)).cast("long")
    return rows.join(listed, "row", "left").select(
        F.col("id").alias("doc_id"),
        *[number(i).alias(f"n_{kind.name}") for i, kind in enumerate(KINDS, 1)],
        F.sha2(joined(sure), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_live", "n_example")],
    )
