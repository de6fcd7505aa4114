"""Filters that depend on the rows themselves: the latest date, the size of a group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_recent(df: DataFrame, column: str, days: int = 365) -> DataFrame:
    """Rows within ``days`` of the column's own maximum, inclusive. The maximum is
    a scalar subquery, so it is computed once and never shuffled with the rows.
    A NULL maximum (no value at all) keeps every row."""
    latest = df.agg(F.max(column)).scalar()
    return df.where(latest.isNull() | (F.col(column) >= F.date_sub(latest, days)))


def filter_groups(df: DataFrame, size_col: str, minimum: int = 2) -> DataFrame:
    """Drop small groups after aggregation (HAVING)."""
    return df.where(F.col(size_col) >= minimum)
