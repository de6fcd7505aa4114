"""Pages and the best rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def page_rows(df: DataFrame, order: Sequence[Column], offset: int, n: int) -> DataFrame:
    """Skip ``offset`` rows in a total order, then take ``n``."""
    return df.orderBy(*order).offset(offset).limit(n)


def top_n_per_group(df: DataFrame, partition: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Best n rows of every group; Spark plans a per-group limit before the window."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
