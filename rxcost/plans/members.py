"""Member keys across tables: how each fact table would join to members, and a release without identities."""

from __future__ import annotations

import hashlib
import hmac
import secrets
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxcost.functions import drop_phi_columns
from rxcost.operators.enrich import NoSharedKey, detect_join_key
from rxcost.plans.common import landing, store_for
from rxcost.schemas import PROVIDER_ID_COLUMN_NAMES

FACT_TABLES = (
    "fact_rtpb_request", "fact_price_quote", "fact_covered_alternative", "fact_claim", "pa_request", "audit_event",
)

# Released tables, with the column that counts each one's rows per member.
RELEASED = {"dim_member": None, "fact_rtpb_request": "request_rows", "fact_claim": "claim_rows", "pa_request": "pa_rows"}
MEMBER_IDS = ("member_sk", "member_id")
# Digits of a postal code that a release may show at most.
ZIP_DIGITS = 5
# Session setting holding the secret that member tokens are made with.
SECRET_CONF = "rxcost.release.secret"


def join_report(name: str, fact: DataFrame, members: DataFrame) -> DataFrame:
    """One row: the key that joins ``fact`` to ``members``, its level, matched rows and the joined size.

    Both sides are counted per key value first, so the joined size is known without building the join.
    """
    try:
        key, level = detect_join_key(fact.columns, members.columns)
    except NoSharedKey:
        counts = fact.agg(F.count(F.lit(1)).alias("row_count"))
        key = level = None
        matched, joined = F.lit(0).cast("long"), F.col("row_count")
    else:
        f = fact.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("n"))
        m = members.groupBy(F.col(key).alias("member_key")).agg(F.count(F.lit(1)).alias("members"))
        counts = f.join(m, F.col("key") == F.col("member_key"), "left").agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(F.when(F.col("members").isNotNull(), F.col("n"))), F.lit(0)).alias("matched"),
            F.coalesce(F.sum(F.col("n") * F.coalesce("members", F.lit(1))), F.lit(0)).alias("joined"),
        )
        matched, joined = F.col("matched"), F.col("joined")
    return counts.select(
        F.lit(name).alias("table_name"), F.lit(key).cast("string").alias("join_key"),
        F.lit(level).cast("string").alias("key_level"), "row_count",
        matched.alias("matched_rows"), joined.alias("joined_rows"),
    )


def member_token(member: Column, secret: str) -> Column:
    """HMAC-SHA-256 of the member's key under ``secret``, as lower-case hexadecimal text; null stays null.

    Computed in a Python function that holds the secret: a built-in expression would show it in the query plan, which
    Spark writes to its event log.
    """
    key = secret.encode()

    @F.pandas_udf("string")
    def token(members: pd.Series) -> pd.Series:
        return members.map(lambda m: hmac.new(key, m.encode(), hashlib.sha256).hexdigest(), na_action="ignore")

    return token(member.cast("string"))


def released(df: DataFrame, secret: str) -> DataFrame:
    """All rows with ``member_token`` in place of the member's keys, and without identifier-named columns."""
    tokens = df.withColumn("member_token", member_token(F.col("member_sk"), secret)).drop(*MEMBER_IDS)
    return drop_phi_columns(tokens, PROVIDER_ID_COLUMN_NAMES)


def zip_levels(members: DataFrame, k: int) -> DataFrame:
    """How many digits of the postal code may be released, per ``gender``, ``age_band`` and first five digits (``area``).

    ``zip_digits`` is the largest number at which the members not yet released form a group of at least ``k``, null
    where even a group without postal code is smaller. Members are counted once; the levels work on the counts.
    """
    area = F.substring(F.coalesce("zip", F.lit("")), 1, ZIP_DIGITS)
    cells = members.groupBy("gender", "age_band", area.alias("area")).agg(F.count(F.lit(1)).alias("members"))
    cells = cells.withColumn("zip_digits", F.lit(None).cast("int"))
    left = F.when(F.col("zip_digits").isNull(), F.col("members"))
    for digits in range(ZIP_DIGITS, -1, -1):
        group = Window.partitionBy("gender", "age_band", F.substring("area", 1, digits))
        enough = F.sum(left).over(group) >= k
        cells = cells.withColumn("zip_digits", F.coalesce("zip_digits", F.when(enough, F.lit(digits))))
    return cells


def anonymous_members(members: DataFrame, levels: DataFrame) -> DataFrame:
    """One row per member that may be released: gender, age band and the postal code as far as ``levels`` allows."""
    known = levels.where("zip_digits IS NOT NULL").select(
        F.struct("gender", "age_band", "area").alias("cell"), F.expr("substring(area, 1, zip_digits)").alias("zip_prefix"), "zip_digits"
    )
    area = F.substring(F.coalesce("zip", F.lit("")), 1, ZIP_DIGITS).alias("area")
    rows = members.select("gender", "age_band", F.struct("gender", "age_band", area).alias("own"))
    # Structs are never null, and compare null fields as equal.
    return rows.join(known, F.col("own") == F.col("cell")).select("gender", "age_band", "zip_prefix", "zip_digits")


# --- jobs over a raw landing ------------------------------------------------------------------


def member_join_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Join key, level, match rate and joined size with members, for every fact table."""
    raw = landing(spark, raw_dir)
    members = raw.read("dim_member")
    return reduce(DataFrame.unionByName, [join_report(t, raw.read(t), members) for t in FACT_TABLES])


def deidentified_release(spark: SparkSession, raw_dir: str, secret: str | None = None) -> DataFrame:
    """Write the member tables to the ``release`` layer with a token for each member; count each token's rows.

    The secret comes from the argument, else from the session setting ``rxcost.release.secret``; without either
    a new one is drawn and forgotten, so that release joins within itself but to no other. It is never written.
    """
    raw, store = landing(spark, raw_dir), store_for(spark, raw_dir)
    secret = secret or spark.conf.get(SECRET_CONF, None) or secrets.token_hex(32)
    seen = []
    for table, counted in RELEASED.items():
        store.write(released(raw.read(table), secret), "release", table)
        rows = store.read("release", table).where(F.col("member_token").isNotNull())
        person = F.struct("gender", "age_band") if counted is None else F.lit(None).cast("struct<gender:string,age_band:string>")
        counts = [F.lit(int(c == counted)).cast("long").alias(c) for c in RELEASED.values() if c]
        seen.append(rows.select("member_token", person.alias("person"), *counts))
    return (
        reduce(DataFrame.unionByName, seen)
        .groupBy("member_token")
        .agg(F.min("person").alias("person"), *[F.sum(c).alias(c) for c in RELEASED.values() if c])
        .select("member_token", "person.gender", "person.age_band", *[c for c in RELEASED.values() if c])
    )


def k_anonymous_members(spark: SparkSession, raw_dir: str, k: int = 11) -> DataFrame:
    """Release member demographics so that no one stands in a group smaller than ``k``; returns the groups.

    Writes ``member_demographics`` to the ``release`` layer, and how many members it holds and withholds to
    ``member_demographics_counts``.
    """
    members, store = landing(spark, raw_dir).read("dim_member"), store_for(spark, raw_dir)
    store.write(zip_levels(members, k), "release_audit", "member_zip_levels")
    levels = store.read("release_audit", "member_zip_levels")
    store.write(anonymous_members(members, levels), "release", "member_demographics")
    held = F.col("zip_digits").isNull()
    counts = [F.coalesce(F.sum(F.when(c, F.col("members"))), F.lit(0)).alias(name) for name, c in (("released", ~held), ("withheld", held))]
    store.write(levels.agg(*counts), "release", "member_demographics_counts")
    return (
        store.read("release", "member_demographics")
        .groupBy("gender", "age_band", "zip_prefix", "zip_digits")
        .agg(F.count(F.lit(1)).alias("members"))
    )


# --- reference SQL (DuckDB) -------------------------------------------------------------------


def _keyed_sql(table: str, key: str, level: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{key}' AS join_key, '{level}' AS key_level, count(*) AS row_count,
  count(m.n) AS matched_rows, coalesce(sum(coalesce(m.n, 1)), 0)::BIGINT AS joined_rows
FROM {table} f LEFT JOIN (SELECT {key}, count(*) AS n FROM dim_member GROUP BY 1) m ON f.{key} = m.{key}"""


def _keyless_sql(table: str) -> str:
    return f"SELECT '{table}', NULL, NULL, count(*), 0, count(*) FROM {table}"


MEMBER_JOIN_SQL = "\nUNION ALL ".join(
    [
        _keyed_sql("fact_rtpb_request", "member_sk", "member"),
        _keyed_sql("fact_price_quote", "plan_id", "plan"),
        _keyless_sql("fact_covered_alternative"),
        _keyed_sql("fact_claim", "member_sk", "member"),
        _keyed_sql("pa_request", "member_sk", "member"),
        _keyless_sql("audit_event"),
    ]
)
