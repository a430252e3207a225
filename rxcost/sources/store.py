"""Layer stores: where bronze, silver and gold tables live.

``PathStore`` keeps each table as a Parquet directory ``<base>/<layer>/<table>``;
``CatalogStore`` keeps managed catalog tables ``<namespace>.<table>`` with one
namespace per layer. Both offer the same ``read`` / ``write`` / ``exists``, and
every write replaces the table, so re-running a job leaves it unchanged.
"""

from __future__ import annotations

import hashlib
import re
import tempfile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rxcost.sources.landing import MissingInput, is_path_not_found

LAYERS = ("bronze", "silver", "gold")
DEFAULT_NAMESPACES = {"bronze": "rtpb_bronze", "silver": "rtpb_silver", "gold": "rtpb_gold"}

# Session setting naming a shared folder for the layer store; defaults to spark.checkpoint.dir.
STORE_DIR_CONF = "rxcost.store.dir"
# Session setting for the bucket count of catalog tables bucketed on their join key.
BUCKETS_CONF = "rxcost.buckets"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: calendar dates and months are UTC throughout."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder).
    A session running in local mode without one gets a fresh temporary folder
    (everything runs on this machine there); on a cluster the setting is
    required, because a machine-local folder would be lost with its executor.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not value:
        value = sc.getCheckpointDir()
    if not value:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rxcost-", dir=tempfile.gettempdir()))
        value = sc.getCheckpointDir()
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``Dataset.checkpoint()`` write under the shared folder and return that folder."""
    base = shared_dir(spark)
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base


def default_store_dir(spark: SparkSession, raw_dir: str) -> str:
    """A stable per-input folder under the shared store, so reruns replace their own tables."""
    base = spark.conf.get(STORE_DIR_CONF, None) or f"{shared_dir(spark)}/rxcost_store"
    tail = re.sub(r"[^A-Za-z0-9_.-]", "_", raw_dir.rstrip("/").rsplit("/", 1)[-1]) or "root"
    digest = hashlib.sha1(raw_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{base.rstrip('/')}/{tail}-{digest}"


class PathStore:
    """Tables as Parquet directories under one base path."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def location(self, layer: str, table: str) -> str:
        return f"{self.base}/{layer}/{table}"

    def write(
        self, df: DataFrame, layer: str, table: str, partition_by: tuple[str, ...] = (), bucket_by: str | None = None
    ) -> None:
        """Replace the table. ``bucket_by`` is accepted for symmetry and ignored: plain paths keep no bucketing."""
        w = df.write.mode("overwrite").format("parquet")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.save(self.location(layer, table))

    def read(self, layer: str, table: str) -> DataFrame:
        try:
            return self.spark.read.parquet(self.location(layer, table))
        except AnalysisException as exc:
            if is_path_not_found(exc):
                raise MissingInput(f"{layer} table {table!r} not found at {self.location(layer, table)}") from exc
            raise

    def exists(self, layer: str, table: str) -> bool:
        try:
            self.read(layer, table)
            return True
        except MissingInput:
            return False


class CatalogStore:
    """Managed catalog tables, one namespace per layer, created when absent."""

    def __init__(self, spark: SparkSession, namespaces: dict[str, str] | None = None, fmt: str = "parquet"):
        self.spark = spark
        self.namespaces = dict(DEFAULT_NAMESPACES if namespaces is None else namespaces)
        self.fmt = fmt

    def name(self, layer: str, table: str) -> str:
        return f"{self.namespaces[layer]}.{table}"

    def ensure_namespace(self, layer: str) -> None:
        self.spark.sql("CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:ns)", args={"ns": self.namespaces[layer]})

    def write(
        self, df: DataFrame, layer: str, table: str, partition_by: tuple[str, ...] = (), bucket_by: str | None = None
    ) -> None:
        """Replace the table; with ``bucket_by`` it is hash-bucketed and sorted on that column.

        Tables bucketed on the same column with the same bucket count join
        without shuffling either side. The bucket count is
        ``spark.sql.shuffle.partitions`` unless ``rxcost.buckets`` is set.
        """
        self.ensure_namespace(layer)
        w = df.write.mode("overwrite").format(self.fmt)
        if partition_by:
            w = w.partitionBy(*partition_by)
        if bucket_by:
            n = int(self.spark.conf.get(BUCKETS_CONF, None) or self.spark.conf.get("spark.sql.shuffle.partitions"))
            w = df.repartition(n, bucket_by).write.mode("overwrite").format(self.fmt)  # one file for each bucket
            w = (w.partitionBy(*partition_by) if partition_by else w).bucketBy(n, bucket_by).sortBy(bucket_by)
        keep = self._location_to_keep(layer, table)
        if keep:
            w = w.option("path", keep)
        w.saveAsTable(self.name(layer, table))

    def _location_to_keep(self, layer: str, table: str) -> str | None:
        """A folder the table must keep using: its own if registered as external, or an orphaned default folder.

        A catalog that does not persist between sessions forgets its tables while
        their folders remain; such a table is registered again at that folder and
        its contents replaced, instead of failing on the existing location.
        """
        if self.exists(layer, table):
            rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(layer, table)}").collect()
            info = {str(r[0]).strip().lower(): r[1] for r in rows}
            return info.get("location") if str(info.get("type", "")).upper() == "EXTERNAL" else None
        info = self.spark.sql("DESCRIBE NAMESPACE IDENTIFIER(:ns)", args={"ns": self.namespaces[layer]}).collect()
        base = next((r[1] for r in info if str(r[0]).strip().lower() == "location"), None)
        if not base:
            return None
        location = f"{base.rstrip('/')}/{table}"
        try:
            listed = self.spark.read.format("binaryFile").load(location).limit(1).count()
        except AnalysisException:
            return None
        return location if listed else None

    def read(self, layer: str, table: str) -> DataFrame:
        try:
            return self.spark.table(self.name(layer, table))
        except AnalysisException as exc:
            raise MissingInput(f"catalog table {self.name(layer, table)} not found") from exc

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(layer, table))


def read_optional(store, layer: str, table: str, schema) -> DataFrame:
    """A layer table, or an empty table of ``schema`` when it does not exist."""
    try:
        return store.read(layer, table)
    except MissingInput:
        return store.spark.createDataFrame([], schema)
