"""Window measures. Every window is partitioned, so rows are spread over tasks by
the partition key; orders carry a tie-breaker so results are deterministic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _keys(k: Sequence[str] | str) -> list[str]:
    return [k] if isinstance(k, str) else list(k)


def number_rows(df: DataFrame, partition: Sequence[str] | str, order: Sequence[Column],
                name: str = "row_num") -> DataFrame:
    """Row numbers within each group under a (mixed-direction) order."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*_keys(partition)).orderBy(*order)))


def running_total(df: DataFrame, partition: Sequence[str] | str, order: Sequence[Column], column: str,
                  name: str = "running_total") -> DataFrame:
    """Cumulative sum over a row frame, so tied order values do not merge."""
    w = (Window.partitionBy(*_keys(partition)).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(name, F.sum(column).over(w))


def partition_total(df: DataFrame, partition: Sequence[str] | str, column: str, name: str) -> DataFrame:
    """The group total repeated on each row."""
    return df.withColumn(name, F.sum(column).over(Window.partitionBy(*_keys(partition))))


def lag_delta(df: DataFrame, partition: Sequence[str] | str, order: Sequence[Column], column: str,
              name: str = "change", first: str = "value") -> DataFrame:
    """Change from the previous row. ``first`` decides the first row's change:
    ``"value"`` gives its whole amount, ``"zero"`` gives 0."""
    w = Window.partitionBy(*_keys(partition)).orderBy(*order)
    prev = F.lag(column).over(w)
    fallback = F.col(column) if first == "zero" else F.lit(0)
    return df.withColumn(name, F.col(column) - F.coalesce(prev, fallback))


def moving_average(df: DataFrame, partition: Sequence[str] | str, order: Sequence[Column], column: str,
                   n: int = 3, name: str = "moving_avg") -> DataFrame:
    """Mean of this row and up to n - 1 preceding rows."""
    w = Window.partitionBy(*_keys(partition)).orderBy(*order).rowsBetween(-(n - 1), Window.currentRow)
    return df.withColumn(name, F.avg(column).over(w))


def _join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL, keeping the left key columns."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def number_rows_bucketed(df: DataFrame, partition: Sequence[str], bucket: str, within: Sequence[Column],
                         name: str = "row_num") -> DataFrame:
    """``row_number()`` over (partition ORDER BY bucket NULLS LAST, within...) without putting a
    whole partition in one task: rows are numbered inside each (partition, bucket)
    and shifted by the number of rows in earlier buckets, taken from a running sum
    over the small table of bucket counts."""
    keys = list(partition) + [bucket]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(*partition).orderBy(F.col(bucket).asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    rn = F.row_number().over(Window.partitionBy(*keys).orderBy(*within))
    return _join_null_safe(df, offsets, keys).withColumn(name, (F.col("_off") + rn).cast("int")).drop("_off")


def preceding_values_bucketed(df: DataFrame, partition: Sequence[str], bucket: str, within: Sequence[Column],
                              column: str, k: int, prefix: str = "_prev") -> DataFrame:
    """Add ``<prefix>1`` .. ``<prefix>k``: the values of ``column`` 1..k rows earlier
    in (partition ORDER BY bucket NULLS LAST, within...) order, NULL before the
    first row. Computed per (partition, bucket); the rows a bucket needs from
    earlier buckets (its halo) come from the last k values of each bucket, so
    only bounded arrays cross bucket boundaries."""
    keys = list(partition) + [bucket]
    wb = Window.partitionBy(*keys).orderBy(*within)
    ranked = df.withColumn("_rn", F.row_number().over(wb)).withColumn(
        "_size", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    tails = (ranked.where(F.col("_rn") > F.col("_size") - k)
             .groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("_rn", F.col(column).alias("_v"))))
                                 .alias("_tail")))
    prev = Window.partitionBy(*partition).orderBy(F.col(bucket).asc_nulls_last()).rowsBetween(-k, -1)
    halos = tails.select(*keys, F.flatten(F.transform(
        F.array_sort(F.collect_list(F.struct(F.col(bucket).isNull().alias("_null"), F.col(bucket).alias("_b"),
                                             F.col("_tail"))).over(prev)),
        lambda x: F.transform(x["_tail"], lambda t: t["_v"]))).alias("_halo"))
    out = _join_null_safe(ranked, halos, keys, "left")
    for i in range(1, k + 1):
        inside = F.lag(column, i).over(wb)
        outside = F.try_element_at(F.col("_halo"), -(F.lit(i) - F.col("_rn") + 1))
        out = out.withColumn(f"{prefix}{i}", F.when(F.col("_rn") > i, inside).otherwise(outside))
    return out.drop("_rn", "_size", "_halo")


def moving_average_bucketed(df: DataFrame, partition: Sequence[str], bucket: str, within: Sequence[Column],
                            column: str, n: int = 3, name: str = "moving_avg") -> DataFrame:
    """Mean of a row and up to n - 1 preceding rows in (partition ORDER BY bucket,
    within...) order, without putting a whole partition in one task. NULL values do not
    count; a mean of none is NULL."""
    with_prev = preceding_values_bucketed(df, partition, bucket, within, column, n - 1, "_ma")
    arr = F.filter(F.array(F.col(column), *[F.col(f"_ma{i}") for i in range(1, n)]), lambda x: x.isNotNull())
    mean = F.try_divide(F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x), F.size(arr))
    return with_prev.withColumn(name, mean).drop(*[f"_ma{i}" for i in range(1, n)])


def running_total_and_previous_bucketed(df: DataFrame, partition: Sequence[str], bucket: str,
                                        within: Sequence[Column], column: str, total_name: str = "running_total",
                                        previous_name: str = "previous") -> DataFrame:
    """Running total and previous value of ``column`` in (partition ORDER BY bucket
    NULLS LAST, within...) order, in one pass over (partition, bucket) groups.

    Inside each bucket one window gives the partial running sum and the previous
    value; a table with one row per bucket (its total and its last value) gives,
    through a window per partition, the sum of all earlier buckets and the last
    value of the bucket before. NULL values are skipped by the sums, as in a plain
    window."""
    keys = list(partition) + [bucket]
    wb = Window.partitionBy(*keys).orderBy(*within)
    rows = (df.withColumn("_rn", F.row_number().over(wb))
            .withColumn("_size", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
            .withColumn("_inside", F.sum(column).over(wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn("_lag", F.lag(column).over(wb)))
    buckets = (rows.where(F.col("_rn") == F.col("_size"))
               .select(*keys, F.col("_inside").alias("_t"), F.col(column).alias("_last")))
    order = Window.partitionBy(*partition).orderBy(F.col(bucket).asc_nulls_last())
    edges = buckets.select(*keys, F.sum("_t").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("_off"),
                           F.lag("_last").over(order).alias("_before"))
    off, inside = F.col("_off"), F.col("_inside")
    total = F.when(off.isNull(), inside).when(inside.isNull(), off).otherwise(off + inside)
    return (_join_null_safe(rows, edges, keys)
            .withColumn(total_name, total)
            .withColumn(previous_name, F.when(F.col("_rn") > 1, F.col("_lag")).otherwise(F.col("_before")))
            .drop("_rn", "_size", "_inside", "_lag", "_off", "_before"))
