"""Gold tables kept up to date delivery by delivery, from stored partial results.

Every gold number is a sum over transactions, or a ratio of such sums: a transaction adds its prices, its rows, its
pairs with alternatives, and 1 to each count of transactions that it belongs to. So a delivery changes only the part
of the transactions it brings rows for. Their part before and after the delivery is computed, and the difference is
stored; the gold tables are the stored differences added up. A quote may come before or after its alternatives, and
copies of a row in different deliveries.

Folders under the base: ``quotes`` and ``alternatives`` (delivered rows, needed columns only), ``differences``, and the
log ``commits``, each with a subfolder ``delivery=N``. A delivery counts once its commit is written; one that stopped
before is taken again and replaces what it left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxcost.functions import is_generic_type, rate
from rxcost.plans.silver import covered_alternative_silver, price_quote_silver
from rxcost.sources.store import ensure_checkpoint_dir

QUOTE_COLUMNS = (
    "transaction_id", "patient_plan_type", "plan_id", "price_quote", "high_cost_flag", "prior_auth_required",
    "step_therapy_flag",
)
ALTERNATIVE_COLUMNS = ("transaction_id", "alt_drug_type", "alt_price_quote")
KEYS = ("grouping", "plan_id", "patient_plan_type", "alt_drug_type")
COMMIT_SCHEMA = "name STRING, delivery INT"


def _counts(**conditions: Column) -> list[Column]:
    return [F.count_if(c).alias(name) for name, c in conditions.items()]


def _total(name: str, value: str) -> list[Column]:
    """A sum and the number of values in it, so that means can be taken later."""
    return [F.coalesce(F.sum(value), F.lit(0)).alias(f"{name}_sum"), F.count(value).alias(f"{name}_cnt")]


def _transactions(**conditions: Column) -> list[Column]:
    return [F.count_distinct(F.when(c, F.col("transaction_id"))).alias(name) for name, c in conditions.items()]


def sums_by_plan_type(quotes: DataFrame) -> DataFrame:
    return quotes.groupBy("patient_plan_type").agg(
        *_counts(rows=F.lit(True), high_cost=F.col("high_cost_flag") == "Y", prior_auth=F.col("prior_auth_required") == "Y"),
        *_total("price", "price_quote"),
        *_transactions(
            transactions=F.lit(True),
            prior_auth_transactions=F.col("prior_auth_required") == "Y",
            step_therapy_transactions=F.col("step_therapy_flag") == "Y",
        ),
    )


def sums_by_plan(quotes: DataFrame, alternatives: DataFrame) -> DataFrame:
    """Quotes with both keys; ``switches`` counts pairs with a cheaper generic."""
    generics = (
        alternatives.where(is_generic_type("alt_drug_type") & F.col("alt_price_quote").isNotNull())
        .groupBy("transaction_id")
        .agg(F.collect_list("alt_price_quote").alias("generics"))  # the few alternatives of one quote
    )
    cheaper = F.size(F.filter("generics", lambda price: price < F.col("price_quote")))
    return (
        quotes.where("plan_id IS NOT NULL AND patient_plan_type IS NOT NULL")
        .join(generics, "transaction_id", "left")
        .withColumn("cheaper", F.coalesce(F.when(F.col("generics").isNotNull(), cheaper), F.lit(0)))
        .groupBy("plan_id", "patient_plan_type")
        .agg(
            *_counts(rows=F.lit(True)),
            *_total("price", "price_quote"),
            F.sum("cheaper").alias("switches"),
            *_transactions(transactions=F.lit(True), opportunities=F.col("cheaper") > 0),
        )
    )


def sums_by_alternative(quotes: DataFrame, alternatives: DataFrame) -> DataFrame:
    pairs = quotes.join(alternatives, "transaction_id").withColumn("saving", F.col("price_quote") - F.col("alt_price_quote"))
    return pairs.groupBy("patient_plan_type", "alt_drug_type").agg(
        *_counts(rows=F.lit(True), positive=F.col("saving") > 0),
        *_total("price", "price_quote"),
        *_total("alternative", "alt_price_quote"),
        *_total("saving", "saving"),
        *_transactions(transactions=F.lit(True)),
    )


def gold_sums(quotes: DataFrame, alternatives: DataFrame) -> DataFrame:
    """All sums that the gold tables rest on, one row per group of each ``grouping``."""
    tables = {
        "plan_type": sums_by_plan_type(quotes),
        "plan": sums_by_plan(quotes, alternatives),
        "alternative": sums_by_alternative(quotes, alternatives),
    }
    named = [df.withColumn("grouping", F.lit(name)) for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)


def added_up(sums: DataFrame) -> DataFrame:
    """One row per group that has rows; a sum that no part has is null."""
    return sums.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in sums.columns if c not in KEYS]).where("rows > 0")


# The gold tables: which sums each rests on, its keys, and its columns (a sum, or two sums to divide).
_MEAN = {"avg_price_quote": ("price_sum", "price_cnt")}
GOLD_TABLES = {
    "avg_oop_by_plan_type": (
        "plan_type",
        ("patient_plan_type",),
        _MEAN | {"high_cost_txn_cnt": "high_cost", "txn_cnt": "transactions"},
    ),
    "alt_savings_summary": (
        "alternative",
        ("patient_plan_type", "alt_drug_type"),
        {
            "avg_requested_price": ("price_sum", "price_cnt"),
            "avg_alt_price": ("alternative_sum", "alternative_cnt"),
            "avg_potential_savings": ("saving_sum", "saving_cnt"),
            "positive_savings_cases": "positive",
            "txn_cnt": "transactions",
        },
    ),
    "prior_auth_rates_by_plan_type": (
        "plan_type",
        ("patient_plan_type",),
        {"pa_required_cnt": "prior_auth", "txn_cnt": "transactions"},
    ),
    "avg_oop_by_plan": ("plan", ("plan_id", "patient_plan_type"), _MEAN),
    "dod_vs_commercial_oop": ("plan_type", ("patient_plan_type",), _MEAN),
    "generic_switch_rate_by_plan": (
        "plan",
        ("plan_id", "patient_plan_type"),
        {
            "total_txn": "transactions",
            "generic_switches": "switches",
            "generic_switch_rate": ("switches", "transactions"),
        },
    ),
    "restriction_rates": (
        "plan_type",
        ("patient_plan_type",),
        {
            "txn_cnt": "transactions",
            "pa_rate": ("prior_auth_transactions", "transactions"),
            "step_therapy_rate": ("step_therapy_transactions", "transactions"),
        },
    ),
    "generic_opportunity_rate": (
        "plan",
        ("plan_id", "patient_plan_type"),
        {
            "total_txn": "transactions",
            "txn_with_cheaper_generic": "opportunities",
            "generic_opportunity_rate": ("opportunities", "transactions"),
        },
    ),
}


def gold_table(sums: DataFrame, table: str) -> DataFrame:
    grouping, keys, measures = GOLD_TABLES[table]
    rows = sums.where(F.col("grouping") == grouping)
    if table == "dod_vs_commercial_oop":
        rows = rows.where("patient_plan_type IS NOT NULL")
    columns = {name: F.col(m) if isinstance(m, str) else rate(*m) for name, m in measures.items()}
    return rows.select(*keys, *[c.alias(name) for name, c in columns.items()])


class IncrementalGold:
    """Gold tables in ``store`` that follow deliveries of quotes and alternatives."""

    def __init__(self, store, plans: DataFrame, drugs: DataFrame):
        """The dimensions must stay the same between deliveries; after a change, start with a new store."""
        self.store, self.spark, self.plans, self.drugs = store, store.spark, plans, drugs
        self.base = store.location("gold", "partial_results")
        ensure_checkpoint_dir(self.spark)

    def _committed(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.base}/commits")
        except AnalysisException:
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def _before(self, part: str, delivery: int, transactions: DataFrame) -> DataFrame:
        """Rows of earlier deliveries for some transactions."""
        rows = self.spark.read.parquet(*[f"{self.base}/{part}/delivery={n}" for n in range(1, delivery)])
        return rows.join(transactions, "transaction_id", "left_semi").checkpoint()

    def apply(self, name: str, quotes: DataFrame, alternatives: DataFrame) -> bool:
        """Take in raw rows delivered under ``name`` and bring the gold tables up to date; False if they are in already."""
        log = self._committed()
        if not log.where(F.col("name") == name).isEmpty():
            return False
        delivery = (log.agg(F.max("delivery")).first()[0] or 0) + 1
        new = {
            "quotes": price_quote_silver(quotes, self.plans, self.drugs).select(*QUOTE_COLUMNS),
            "alternatives": covered_alternative_silver(alternatives).select(*ALTERNATIVE_COLUMNS),
        }
        for part, rows in new.items():
            path = f"{self.base}/{part}/delivery={delivery}"
            rows.write.mode("overwrite").parquet(path)
            new[part] = self.spark.read.parquet(path)
        change = gold_sums(**new)
        if delivery > 1:
            touched = new["quotes"].select("transaction_id").unionByName(new["alternatives"].select("transaction_id")).distinct()
            old = {part: self._before(part, delivery, touched) for part in new}
            before = gold_sums(**old)
            change = gold_sums(**{part: old[part].unionByName(new[part]) for part in new}).unionByName(
                before.select(*[c if c in KEYS else (-F.col(c)).alias(c) for c in before.columns])
            )
        change.write.mode("overwrite").parquet(f"{self.base}/differences/delivery={delivery}")
        self.refresh(delivery)
        commit = self.spark.createDataFrame([(name, delivery)], COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("overwrite").parquet(f"{self.base}/commits/delivery={delivery}")
        return True

    def refresh(self, delivery: int) -> None:
        """Replace the gold tables by what the differences up to ``delivery`` add up to."""
        parts = self.spark.read.parquet(*[f"{self.base}/differences/delivery={n}" for n in range(1, delivery + 1)])
        sums = added_up(parts).checkpoint()
        for table in GOLD_TABLES:
            self.store.write(gold_table(sums, table), "gold", table)

    def report(self) -> DataFrame:
        """Every number of the gold tables: one row per table, group and measure, the value as double."""
        tables = []
        for table, (_, keys, measures) in GOLD_TABLES.items():
            groups = [F.col(k) if k in keys else F.lit(None).cast("string").alias(k) for k in KEYS[1:]]
            values = [F.col(m).cast("double").alias(m) for m in measures]
            rows = self.store.read("gold", table).select(F.lit(table).alias("table_name"), *groups, *values)
            tables.append(rows.unpivot(["table_name", *KEYS[1:]], list(measures), "measure", "value"))
        return reduce(DataFrame.unionByName, tables)
