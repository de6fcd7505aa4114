"""Aggregations. All but the exact quantiles are a single ``groupBy().agg()``, so Spark plans a
partial (map-side) aggregate before the shuffle; a hot key is combined inside
each map task and ships one row per task, not all of its rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUARTILES = [0.25, 0.5, 0.75]


def value_counts(df: DataFrame, column: str, name: str = "count", drop_null: bool = False) -> DataFrame:
    """Frequency table, most common first; NULL is its own group unless dropped."""
    src = df.where(F.col(column).isNotNull()) if drop_null else df
    return (src.groupBy(column).agg(F.count(F.lit(1)).alias(name))
               .orderBy(F.col(name).desc(), F.col(column).asc_nulls_last()))


def rate(flag: Column | str) -> Column:
    """Mean of a boolean as a fraction from 0 to 1; NULL flags are skipped."""
    f = F.col(flag) if isinstance(flag, str) else flag
    return F.avg(f.cast("double"))


def exact_quantiles(df: DataFrame, keys: Sequence[str], columns: Sequence[str], shares: Sequence[float] = (0.5,),
                    margin: float = 0.001) -> DataFrame:
    """Exact quantiles of number columns per group, without gathering a group or its distinct values in one task.

    Returns ``keys`` and, per column, an array with one DOUBLE for each of ``shares``, interpolated linearly between
    the closest ranks. NULLs are skipped; a column without values gives NULL, and a group without any has no row. NULL keys
    are a group.

    Sketches cut each group's values into ranges, with a narrow one (``margin`` to either side) around each quantile.
    Counting the rows per range tells which ranges hold the ranks asked for, and only those are sorted, each value once
    with its count. The counts are exact, so a poor sketch costs time, never a right result.
    """
    names = [f"k{i}" for i in range(len(keys))]
    group = [*names, "c"]
    # Keys become one struct each, so that NULL keys meet in joins too.
    rows = df.select(*[F.struct(F.col(k).alias("v")).alias(n) for k, n in zip(keys, names)], F.posexplode(
        F.array(*[F.col(c).cast("double") for c in columns])).alias("c", "x")).where("x IS NOT NULL")
    edges = sorted({min(1.0, max(0.0, q + side)) for q in shares for side in (-margin, margin)})
    cuts = rows.groupBy(*group).agg(F.count("x").alias("n"), F.percentile_approx("x", edges, int(4 / margin)).alias("cuts"))
    # The number of a value's range: how many cuts lie below it.
    piece = sum((F.col("x") > F.col("cuts")[i]).cast("int") for i in range(len(edges)))
    placed = rows.join(cuts, group).select(*group, "n", "x", piece.alias("piece"))
    so_far = Window.partitionBy(*group).orderBy("piece")
    ranges = (placed.groupBy(*group, "n", "piece").agg(F.count("x").alias("held"))
              .withColumn("before", F.sum("held").over(so_far) - F.col("held")))
    ranks = F.array(*[F.lit(float(q)) * (F.col("n") - 1) for q in shares])

    def wanted(before: str, held: str) -> Column:
        """Whether one of the ranks on either side of a quantile lies among ``held`` rows after the first ``before``."""
        return F.exists(ranks, lambda r: (F.ceil(r) >= F.col(before)) & (F.floor(r) < F.col(before) + F.col(held)))

    middle = ranges.where(wanted("before", "held")).select(*group, "piece", "before")
    values = placed.join(middle, [*group, "piece"]).groupBy(*group, "n", "piece", "before", "x").agg(F.count("x").alias("times"))
    in_range = Window.partitionBy(*group, "piece").orderBy("x")
    ranked = (values.withColumn("first", F.col("before") + F.sum("times").over(in_range) - F.col("times"))
              .where(wanted("first", "times")))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("first") <= rank) & (rank < F.col("first") + F.col("times")), F.col("x")))

    found = ranked.groupBy(*group).agg(F.first("n").alias("n"), *[
        at(closest(F.lit(float(q)) * (F.col("n") - 1))).alias(f"{side}{i}") for i, q in enumerate(shares)
        for side, closest in (("low", F.floor), ("high", F.ceil))])
    part = [F.lit(float(q)) * (F.col("n") - 1) % 1 for q in shares]
    result = found.select(*group, F.array(*[F.when(F.col(f"low{i}") == F.col(f"high{i}"), F.col(f"low{i}")).otherwise(
        F.col(f"low{i}") * (1 - p) + F.col(f"high{i}") * p) for i, p in enumerate(part)]).alias("q"))
    wide = result.groupBy(*names).agg(*[F.max(F.when(F.col("c") == i, F.col("q"))).alias(c) for i, c in enumerate(columns)])
    return wide.select(*[F.col(n)["v"].alias(k) for n, k in zip(names, keys)], *columns)


def describe_numeric(df: DataFrame, column: str, exact: bool = True, accuracy: int = 100000) -> DataFrame:
    """Count, mean, sample deviation, minimum, quartiles and maximum.
    Exact quartiles interpolate linearly between closest ranks; see :func:`exact_quantiles`."""
    c = F.col(column)
    approximate = [] if exact else [F.percentile_approx(c, QUARTILES, accuracy).alias("_q")]
    stats = df.agg(F.count(c).alias("n"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("stddev"),
                   F.min(c).alias("min"), F.max(c).alias("max"), *approximate)
    if exact:
        stats = stats.join(exact_quantiles(df, [], [column], QUARTILES).select(F.col(column).alias("_q")), how="left")
    return stats.select("n", "mean", "stddev", "min", *[F.col("_q")[i].cast("double").alias(p) for i, p in enumerate(
        ("p25", "p50", "p75"))], "max")


def pivot_sum(df: DataFrame, key: Sequence[str] | str, category: str, values: Sequence[str],
              amount: str, total_name: str = "amount", suffix: str = "_amount") -> DataFrame:
    """One conditional sum per listed category (0 when unused by a group) plus the
    total over all categories, listed or not. NULL amounts are skipped."""
    keys = [key] if isinstance(key, str) else list(key)
    sums = [F.sum(F.when(F.col(category) == F.lit(v), F.col(amount)).otherwise(F.lit(0))).alias(f"{v}{suffix}")
            for v in values]
    return df.groupBy(*keys).agg(*sums, F.sum(amount).alias(total_name))
