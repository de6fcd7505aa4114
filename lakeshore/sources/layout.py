"""Clustered Parquet layouts that let point lookups skip most of a table.

Instead of secondary indexes, a table is stored in two orders. ``by_date`` is partitioned by
year and sorted by date, so a date lookup opens one year folder and few row groups.
``by_key`` is cut into ranges of the key and sorted by it, so a key lookup opens the file
whose range holds the key. Parquet keeps least and greatest values per row group and page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.sources.warehouse import path_exists

ROW_GROUP_BYTES = 16 * 1024 * 1024


def write_clustered(df: DataFrame, path: str, date_col: str, key_col: str, partition_col: str = "part_year",
                    num_ranges: int | None = None, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Store ``df`` under ``path`` in both orders, for lookups on ``date_col`` and on ``key_col``."""
    n = num_ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def ordered(rows: DataFrame, *columns: str):
        return (rows.repartitionByRange(n, *columns).sortWithinPartitions(*columns)
                .write.mode("overwrite").option("partitionOverwriteMode", "static")
                .option("parquet.block.size", str(row_group_bytes)))

    ordered(df, key_col, date_col).parquet(f"{path}/by_key")
    ordered(df.withColumn(partition_col, F.year(date_col)), date_col, key_col).partitionBy(partition_col) \
        .parquet(f"{path}/by_date")


def is_clustered(spark: SparkSession, path: str) -> bool:
    """Whether both orders have been stored completely; ``by_date`` is written last."""
    return path_exists(spark, f"{path}/by_date/_SUCCESS")


def read_clustered(spark: SparkSession, path: str) -> DataFrame:
    """The whole stored table."""
    return spark.read.parquet(f"{path}/by_key")


def date_lookup(spark: SparkSession, path: str, date_col: str, value, partition_col: str = "part_year") -> DataFrame:
    """Rows with ``date_col == value``: the year folder is pruned first, then row groups by their statistics."""
    d = F.lit(value).cast("date")
    fields = read_clustered(spark, path).schema.add(partition_col, "integer")  # an empty table has no year folder to tell them
    return (spark.read.schema(fields).parquet(f"{path}/by_date")
            .where((F.col(partition_col) == F.year(d)) & (F.col(date_col) == d)).drop(partition_col))


def key_lookup(spark: SparkSession, path: str, key_col: str, value) -> DataFrame:
    """Rows with ``key_col == value``, read from the key range that holds it."""
    return read_clustered(spark, path).where(F.col(key_col) == F.lit(value))
