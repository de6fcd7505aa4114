"""A warehouse directory with raw, staging and mart layers.

Tables are Parquet directories under ``root/<layer>/<name>``; views are session
views. Writing and reading back a table also cuts the query lineage, so later
steps start from stored data instead of recomputing (and survive lost executors).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore.session import new_run_folder


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below a folder (a metadata listing)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


_MADE: set[str] = set()


def making(spark: SparkSession, path: str) -> str:
    """Note that this process is about to make the folder ``path``, unless something is there already."""
    if not path_exists(spark, path):
        _MADE.add(path)
    return path


def remove_made(spark: SparkSession, path: str) -> bool:
    """Remove a folder if this process made it or one that holds it, as :func:`making` noted. All else stays."""
    if not any(path == made or path.startswith(f"{made}/") for made in _MADE) or not path_exists(spark, path):
        return False
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def modified_at(spark: SparkSession, path: str) -> float:
    """When a folder last changed, in seconds since 1970."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).getModificationTime() / 1000


class Warehouse:
    """Layered table storage rooted at one shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None, job: str = "warehouse"):
        self.spark = spark
        self.root = (root or new_run_folder(spark, job)).rstrip("/")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def exists(self, layer: str, name: str) -> bool:
        return path_exists(self.spark, self.path(layer, name))

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))

    def replace(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Create or fully replace a table, register it as a view, return it read back."""
        w = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(layer, name))
        out = self.spark.read.schema(df.schema).parquet(self.path(layer, name))  # a partitioned table may have no file
        out.createOrReplaceTempView(name)
        return out

    def append(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Create the table if missing and append every row (a rerun appends again)."""
        df.write.mode("append").parquet(self.path(layer, name))
        out = self.read(layer, name)
        out.createOrReplaceTempView(name)
        return out

    def view(self, df: DataFrame, name: str) -> DataFrame:
        """Name a query without storing it."""
        df.createOrReplaceTempView(name)
        return self.spark.table(name)
