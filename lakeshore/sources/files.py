"""File readers and writers: CSV and JSON, and dated CSV exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.sources.warehouse import list_children, making, remove_made


def scan_csv(spark: SparkSession, path: str, schema: str | None = None, infer: bool = False) -> DataFrame:
    """CSV with a header. With a schema no inference pass is made; columns bind by
    position, so give the schema in file order."""
    r = spark.read.option("header", "true")
    if schema:
        r = r.schema(schema)
    elif infer:
        r = r.option("inferSchema", "true")
    return r.csv(path)


def scan_csv_lenient(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """CSV read past bad values: a value that does not fit its type becomes NULL."""
    return (spark.read.option("header", "true").option("mode", "PERMISSIVE").schema(schema).csv(path))


def scan_json(spark: SparkSession, path: str, multiline: bool = False, schema: str | None = None) -> DataFrame:
    """JSON lines (or one document/array per file with ``multiline``)."""
    r = spark.read.option("multiLine", str(multiline).lower())
    if schema:
        r = r.schema(schema)
    return r.json(path)


CSV_WRITE_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header; a folder of part files. Text is written as it is
    (Spark would otherwise trim padding on write)."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


# Text that stands for an empty value while a CSV file is read, so that it is not taken for a missing one. It
# starts with a code point that no text uses.
EMPTY_TEXT = "\uffffempty"
EXACT_CSV_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
                     "ignoreTrailingWhiteSpace": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write_exact_csv(df: DataFrame, path: str) -> None:
    """CSV from which ``scan_exact_csv`` gets every value back unchanged: a missing value is an empty field, an empty
    text a pair of quotes, and times carry their microseconds and offset. In a table of a single column, a missing
    value would be a blank line, which readers skip, so give such a table a second column."""
    df.write.mode("overwrite").options(**EXACT_CSV_OPTIONS).csv(path)


def scan_exact_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV with a header without changing text: spaces, quotes and line breaks stay, and an empty text (in
    quotes) differs from a missing value. A value that does not fit its declared type fails the read."""
    df = (spark.read.options(**EXACT_CSV_OPTIONS).option("emptyValue", EMPTY_TEXT).option("multiLine", "true")
          .option("mode", "FAILFAST").schema(schema).csv(path))
    texts = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.withColumns({c: F.when(F.col(c) == EMPTY_TEXT, "").otherwise(F.col(c)) for c in texts})


def write_dated_csv(df: DataFrame, root: str, as_of, partition_col: str = "run_date") -> None:
    """One export per run date under ``root/run_date=<date>``; a rerun for the same
    date replaces that folder and no other, also when it has no rows."""
    write_csv(df, making(df.sparkSession, f"{root}/{partition_col}={as_of}"))


def vacuum_exports(spark: SparkSession, root: str, as_of, retention_days: int, partition_col: str = "run_date") -> list[str]:
    """Remove the exports of run dates more than ``retention_days`` before ``as_of``, as far as this process made them, and return
    their folders. The newest export always stays."""
    prefix, oldest = f"{partition_col}=", str(dt.date.fromisoformat(str(as_of)) - dt.timedelta(retention_days))
    dates = sorted(n[len(prefix):] for n in list_children(spark, root) if n.startswith(prefix))
    return [path for path in (f"{root}/{prefix}{d}" for d in dates[:-1] if d < oldest) if remove_made(spark, path)]


def latest_partition_value(spark: SparkSession, root: str, partition_col: str = "run_date") -> str | None:
    """The greatest partition value, from the folder listing alone (no data read)."""
    prefix = f"{partition_col}="
    values = [n[len(prefix):] for n in list_children(spark, root) if n.startswith(prefix)]
    return max(values) if values else None


def scan_latest_export(spark: SparkSession, root: str, schema: str,
                       partition_col: str = "run_date") -> DataFrame:
    """Read only the newest dated export; other run dates are pruned from the scan."""
    latest = latest_partition_value(spark, root, partition_col)
    df = spark.read.option("header", "true").schema(f"{schema}, {partition_col} DATE").csv(root)
    if latest is None:
        return df.where(F.lit(False)).drop(partition_col)
    return df.where(F.col(partition_col) == F.lit(latest).cast("date")).drop(partition_col)
