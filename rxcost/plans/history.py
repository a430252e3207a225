"""Dated history of a dimension, kept as the changes between its deliveries.

Each delivery is the whole dimension as of a date. Only what differs from the delivery before is stored: inserted and
changed rows with all columns, and the keys of deleted ones. Versions with their dates, and every delivery as it was, follow
from the changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxcost.sources.landing import is_path_not_found


class DimensionHistory:
    """The history of ``table``, whose rows are told apart by ``key``, under the silver layer of ``store``."""

    def __init__(self, store, table: str, key: str):
        self.store, self.table, self.key = store, table, key
        self.path = store.location("silver", f"{table}_changes")

    def changes(self) -> DataFrame | None:
        """All stored changes: ``delivery``, ``change`` (inserted, changed or deleted), the key and ``row``; None before any."""
        try:
            return self.store.spark.read.parquet(self.path)
        except AnalysisException as exc:
            if is_path_not_found(exc):
                return None
            raise

    def as_of(self, date: dt.date, inclusive: bool = True) -> DataFrame | None:
        """The rows that the last delivery on or before ``date`` held, each with its key; None before any delivery."""
        changes = self.changes()
        if changes is None:
            return None
        limit = F.lit(date).cast("date")
        earlier = F.col("delivery") <= limit if inclusive else F.col("delivery") < limit
        last = changes.where(earlier).groupBy(self.key).agg(F.max_by(F.struct("change", "row"), "delivery").alias("last"))
        return last.where("last.change != 'deleted'").select(self.key, "last.row")

    def load(self, delivery: dt.date, rows: DataFrame) -> None:
        """Store what ``rows`` changes against the delivery before. Deliveries come in order; the same one again changes nothing.

        Nulls are equal and text compares exactly. Rows without a key are left out; of rows that share one, the greatest counts.
        """
        after = rows.where(F.col(self.key).isNotNull()).groupBy(self.key).agg(F.max(F.struct(*rows.columns)).alias("row"))
        before = self.as_of(delivery, inclusive=False)
        if before is None:
            changed = after.select(F.lit("inserted").alias("change"), self.key, "row")
        else:
            kind = F.when(F.col("old").isNull(), "inserted").when(F.col("row").isNull(), "deleted").otherwise("changed")
            changed = (
                after.join(before.withColumnRenamed("row", "old"), self.key, "full")
                .where(~F.col("row").eqNullSafe(F.col("old")))
                .select(kind.alias("change"), self.key, "row")
            )
        changed.write.mode("overwrite").parquet(f"{self.path}/delivery={delivery.isoformat()}")

    def publish(self) -> DataFrame:
        """Replace silver ``<table>_history`` and return it: every version with all columns, ``valid_from`` and ``valid_to``.

        ``valid_to`` is the date of the first delivery that no longer held the version, null for current ones.
        """
        ahead = Window.partitionBy(self.key).orderBy("delivery")
        versions = (
            self.changes()
            .select("change", "row", F.col("delivery").alias("valid_from"), F.lead("delivery").over(ahead).alias("valid_to"))
            .where("change != 'deleted'")
            .select("row.*", "valid_from", "valid_to")
        )
        self.store.write(versions, "silver", f"{self.table}_history")
        return self.store.read("silver", f"{self.table}_history")
