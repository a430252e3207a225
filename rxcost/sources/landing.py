"""Reading raw landing tables.

A landing location holds one dataset per table, named after it: ``<table>.parquet``
(a file or a directory of part files) or ``<table>.csv``. Parquet columns keep
their delivered types; CSV columns are read as text and cast by name, so a
reordered header can never swap columns and digits-only drug codes keep their
leading zeros.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxcost.schemas import LANDING_SCHEMAS

# Formats a table may have landed in; the first one found counts.
FORMATS = ("parquet", "csv")

# Types that columns of an undeclared CSV may get, in the order in which they are tried.
INFERRED_TYPES = ("int", "bigint", "double", "date", "timestamp", "boolean", "string")


class MissingInput(Exception):
    """A required input table or location does not exist."""


def is_path_not_found(exc: AnalysisException) -> bool:
    """True when Spark reports that a path does not exist (and nothing worse)."""
    cond = exc.getCondition() if hasattr(exc, "getCondition") else None
    return cond == "PATH_NOT_FOUND" or (cond is None and "PATH_NOT_FOUND" in str(exc))


def bind_by_name(df: DataFrame, schema: T.StructType | None) -> DataFrame:
    """Cast the declared columns to their declared types, matching names, keeping column order.

    Undeclared columns pass through unchanged; declared columns that are absent
    are left absent for the consuming job to report. A text that is no valid date
    or time becomes null; any other value that cannot be cast fails the job (ANSI).
    """
    if schema is None:
        return df
    declared = {f.name.lower(): f.dataType for f in schema.fields}
    out = []
    for name, dtype in df.dtypes:
        column, target = F.col(f"`{name}`"), declared.get(name.lower())
        if target is None or target.simpleString() == dtype:
            out.append(column)
        elif isinstance(target, (T.DateType, T.TimestampType)):
            out.append(column.try_cast(target).alias(name))
        else:
            out.append(column.cast(target).alias(name))
    return df.select(*out)


def _kind(text: Column) -> Column:
    """Position in ``INFERRED_TYPES`` of the first type that a non-empty text fits; null for null and empty text."""
    whole = text.rlike(r"^[+-]?\d+\z")
    fits = {
        "int": whole & text.try_cast("int").isNotNull(),
        "bigint": whole & text.try_cast("bigint").isNotNull(),
        "double": text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"),
        "date": text.rlike(r"^\d{4}-\d{2}-\d{2}\z") & text.try_cast("date").isNotNull(),
        "timestamp": text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z\z") & text.try_cast("timestamp").isNotNull(),
        "boolean": F.lower(text).isin("true", "false"),
        "string": F.lit(True),
    }
    may_be_number_or_date = F.substring(text, 1, 1).between("+", "9")  # spares most texts the patterns
    word = F.when(fits["boolean"], INFERRED_TYPES.index("boolean")).otherwise(INFERRED_TYPES.index("string"))
    found = F.when(text == "", None).when(~may_be_number_or_date, word)
    for name, fit in fits.items():
        found = found.when(fit, INFERRED_TYPES.index(name))
    return F.when(text.isNotNull(), found)


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast text columns to the first type of ``INFERRED_TYPES`` that every non-empty value fits, in one pass over the rows.

    Digits are a number even with leading zeros. Dates are yyyy-MM-dd and times ISO-8601 in UTC, nothing else.
    A column without values stays text.
    """
    # One row per cell keeps the generated code short; a test of every column side by side is too long to be compiled.
    cells = df.select(F.posexplode(F.array(*[F.col(f"`{c}`") for c in df.columns])).alias("column", "text"))
    kinds = cells.select("column", _kind(F.col("text")).alias("kind")).groupBy("column").agg(F.min("kind"), F.max("kind"))
    found = {column: (low, high) for column, low, high in kinds.collect()}
    out = []
    for i, name in enumerate(df.columns):
        low, high = found.get(i, (None, None))
        mixed = high is None or (low != high and high > INFERRED_TYPES.index("double"))
        column = F.col(f"`{name}`")
        out.append(column if mixed else column.try_cast(INFERRED_TYPES[high]).alias(name))
    return df.select(*out)


def csv_options(line_breaks: bool = True) -> dict[str, object]:
    """How CSV files are written: a header, text in quotes where needed, a quote inside it doubled.

    With ``line_breaks`` quoted text may hold line breaks; each file is then read by one task, so large tables
    should come in many files.
    """
    return {"header": True, "escape": '"', "multiLine": line_breaks}


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None, line_breaks: bool = True
) -> DataFrame:
    """Read a headed CSV (an empty field is null): declared columns cast by name, or all types inferred without a schema."""
    df = spark.read.options(**csv_options(line_breaks)).csv(path)
    return with_inferred_types(df) if schema is None else bind_by_name(df, schema)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def with_origin(df: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Add the delivered file of each row (``__file``, ``__modified``) and a number that grows with its place there (``__row``).

    Parquet files number their rows. In a CSV file the number is the offset of the row's block plus the row's
    number within the task; a block never has more rows than bytes, so later blocks keep higher numbers.
    """
    if fmt == "parquet":
        row = F.col("_metadata.row_index")
    else:
        row = F.col("_metadata.file_block_start") + F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.file_modification_time").alias("__modified"),
        row.alias("__row"),
    )


class Landing:
    """A raw landing location: ``<base>/<table>.parquet`` or ``<base>/<table>.csv`` per table; ``fmt`` admits only one.

    ``line_breaks`` tells whether text in CSV files may hold line breaks; without, Spark splits large files.
    """

    def __init__(self, spark: SparkSession, base: str, fmt: str | None = None, line_breaks: bool = True):
        if fmt not in (None, *FORMATS):
            raise ValueError(f"unsupported landing format {fmt!r}")
        self.spark = spark
        self.base = base.rstrip("/")
        self.formats = (fmt,) if fmt else FORMATS
        self.line_breaks = line_breaks

    def _open(self, table: str) -> tuple[DataFrame, str]:
        """A table as it lies there (CSV columns as text) and its format; raises MissingInput if absent."""
        for fmt in self.formats:
            path = f"{self.base}/{table}.{fmt}"
            try:
                if fmt == "parquet":
                    return read_parquet(self.spark, path), fmt
                if table in LANDING_SCHEMAS:
                    return self.spark.read.options(**csv_options(self.line_breaks)).csv(path), fmt
                return read_csv(self.spark, path, line_breaks=self.line_breaks), fmt
            except AnalysisException as exc:
                if not is_path_not_found(exc):
                    raise
                missing = exc
        raise MissingInput(f"raw table {table!r} not found at {self.base}/{table}.{' or .'.join(self.formats)}") from missing

    def path(self, table: str) -> str:
        return f"{self.base}/{table}.{self._open(table)[1]}"

    def read(self, table: str) -> DataFrame:
        """Read a raw table, bound by name to its landing schema; raises MissingInput if absent."""
        return bind_by_name(self._open(table)[0], LANDING_SCHEMAS.get(table))

    def read_delivered(self, table: str) -> DataFrame:
        """Like ``read``, but Parquet columns keep the types they were delivered with."""
        df, fmt = self._open(table)
        return df if fmt == "parquet" else bind_by_name(df, LANDING_SCHEMAS.get(table))

    def read_with_origin(self, table: str) -> DataFrame:
        """Like ``read``, plus the file each row was delivered in and its place there."""
        return bind_by_name(with_origin(*self._open(table)), LANDING_SCHEMAS.get(table))

    def version(self, table: str) -> str:
        """Tells deliveries of a table landed as one file apart; empty for a folder, whose files only add up."""
        path = self.path(table)
        if self._is_dir(path):
            return ""
        file = self.spark.read.format("binaryFile").load(path).select("length", "modificationTime").first()
        return f"-{file['length']}-{int(file['modificationTime'].timestamp() * 1000)}"

    def stream(self, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read a raw table as a stream of arriving files, in arrival order, under its landing schema.

        A table landed as a directory streams that directory's files; a table
        landed as one file streams its folder filtered to that file name. CSV files
        must share one header; a file with another one fails the stream.
        """
        df, fmt = self._open(table)
        reader = self.spark.readStream.format(fmt).schema(df.schema)
        if fmt == "csv":
            reader = reader.options(**csv_options(self.line_breaks), enforceSchema=False)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        path = f"{self.base}/{table}.{fmt}"
        if not self._is_dir(path):
            reader = reader.option("pathGlobFilter", path.rsplit("/", 1)[-1])
            path = self.base
        return bind_by_name(reader.load(path), LANDING_SCHEMAS.get(table))

    def _listing(self, path: str) -> DataFrame:
        """File paths under ``path`` (the path itself for a single file), listed by Spark's file index."""
        return self.spark.read.format("binaryFile").load(path).select("path")

    def _is_dir(self, path: str) -> bool:
        name = path.rstrip("/").rsplit("/", 1)[-1]
        first = self._listing(path).limit(1).collect()
        return not (first and first[0].path.rstrip("/").endswith("/" + name))

    def exists(self) -> bool:
        """True when the location itself exists (resolved by Spark's file system, not os.path)."""
        try:
            self.spark.read.format("binaryFile").option("pathGlobFilter", "*.absent-by-design").load(self.base)
            return True
        except AnalysisException as exc:
            if is_path_not_found(exc):
                return False
            raise
