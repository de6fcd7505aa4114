"""Joins that stay even when a few keys hold most rows, and row replication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replicate_rows(df: DataFrame, n: int, copy_col: str = "copy") -> DataFrame:
    """n copies of every row, numbered 1..n, generated in place (no join)."""
    return df.withColumn(copy_col, F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(n).cast("bigint"))))


def join_groups(rows: DataFrame, groups: DataFrame, on: Sequence[str], count_col: str, how: str = "inner", share: float = 0.001,
                least: int = 100_000) -> DataFrame:
    """Join ``rows`` with ``groups``, a stored table with one row per key that tells in ``count_col`` how many of the rows have it.

    A key with more than ``share`` of all rows, and more than ``least``, is crowded. There are at most ``1 / share`` of those, so
    their groups are broadcast and their rows stay in the tasks that read them. All other rows are shuffled by key as usual.
    Adaptive execution would not split such a key where the other side is an aggregate. ``how`` is ``inner`` or ``left``; null keys
    match nothing."""
    total = groups.agg(F.sum(count_col)).first()[0] or 0
    crowded = F.col(count_col) > max(least, int(total * share))
    if groups.where(crowded).isEmpty():
        return rows.join(groups, list(on), how)
    few = F.broadcast(groups.where(crowded))
    rest = rows.join(F.broadcast(groups.where(crowded).select(*on)), list(on), "left_anti")
    return rows.join(few, list(on)).unionByName(rest.join(groups.where(~crowded), list(on), how))
