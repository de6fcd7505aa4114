"""Data-quality checks.

``check_*`` return the offending rows (an empty result passes). ``run_checks``
evaluates a list of declared tests into one report with a failure count per
test: all uniqueness, NOT NULL and accepted-values tests of one table share one
aggregation; each relationship test is one anti-join. The report is a
DataFrame, so a failing test never stops the others.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def check_unique(df: DataFrame, column: str, count_name: str = "n_rows") -> DataFrame:
    """Non-NULL values that occur in two or more rows, with their row counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) >= 2))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Rows whose value is outside the list (exact comparison); NULL passes."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))


def check_relationship(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows with a non-NULL foreign key that matches no parent key."""
    keys = parent.select(F.col(key).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return (child.where(F.col(column).isNotNull())
                 .join(keys, F.col(column) == F.col("_parent_key"), "left_anti"))


def unaccepted_value_counts(df: DataFrame, table_name: str, column: str, values: Sequence[str]) -> DataFrame:
    """One row per offending value with the number of rows holding it."""
    return (check_accepted_values(df, column, values).groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                    F.col(column).cast("string").alias("value"), "n_rows"))


@dataclass(frozen=True)
class Test:
    model: str
    column: str
    test: str  # unique | not_null | accepted_values | relationships
    values: tuple[str, ...] = field(default_factory=tuple)
    to_model: str | None = None
    to_column: str | None = None


REPORT_SCHEMA = "model STRING, column_name STRING, test STRING, failures BIGINT"


def _row_failure(t: Test):
    c = F.col(t.column)
    return c.isNull() if t.test == "not_null" else (c.isNotNull() & ~c.isin(list(t.values)))


def _report_rows(model: str, tests: Sequence[Test], wide: DataFrame) -> DataFrame:
    stack = ", ".join(f"'{t.column}', '{t.test}', `{t.column}|{t.test}`" for t in tests)
    return wide.selectExpr(f"'{model}' AS model", f"stack({len(tests)}, {stack}) AS (column_name, test, failures)")


def run_checks(spark: SparkSession, tables: Mapping[str, DataFrame], tests: Sequence[Test]) -> DataFrame:
    """Evaluate declared tests; one report row per test with ``failures`` and ``passed``.

    ``failures`` counts offending rows, except for ``unique`` where it counts the
    non-NULL values that occur twice or more. All tests of one model share one
    pass: when the model has a uniqueness test, rows are grouped by that column
    with partial counts of every row-level failure (map-side combined), and one
    small aggregate over the groups yields every count. Relationship tests are an
    anti-join each."""
    parts: list[DataFrame] = []
    models: dict[str, list[Test]] = {}
    for t in tests:
        if t.test != "relationships":
            models.setdefault(t.model, []).append(t)
    for model, ts in models.items():
        uniques = [t for t in ts if t.test == "unique"]
        rowwise = [t for t in ts if t.test in ("not_null", "accepted_values")]
        df = tables[model]
        if len(uniques) == 1:
            key = uniques[0].column
            groups = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"),
                                         *[F.count_if(_row_failure(t)).alias(f"{t.column}|{t.test}")
                                           for t in rowwise])
            wide = groups.agg(
                F.count_if(F.col(key).isNotNull() & (F.col("_n") >= 2)).alias(f"{key}|unique"),
                *[F.coalesce(F.sum(f"{t.column}|{t.test}"), F.lit(0)).alias(f"{t.column}|{t.test}") for t in rowwise])
            parts.append(_report_rows(model, [*uniques, *rowwise], wide))
            continue
        if rowwise:
            wide = df.agg(*[F.count_if(_row_failure(t)).alias(f"{t.column}|{t.test}") for t in rowwise])
            parts.append(_report_rows(model, rowwise, wide))
        for t in uniques:
            dup = check_unique(df, t.column)
            parts.append(dup.agg(F.count(F.lit(1)).alias("failures"))
                         .select(F.lit(t.model).alias("model"), F.lit(t.column).alias("column_name"),
                                 F.lit(t.test).alias("test"), "failures"))
    for t in tests:
        if t.test == "relationships":
            orphans = check_relationship(tables[t.model], t.column, tables[t.to_model], t.to_column)
            parts.append(orphans.agg(F.count(F.lit(1)).alias("failures"))
                         .select(F.lit(t.model).alias("model"), F.lit(t.column).alias("column_name"),
                                 F.lit(t.test).alias("test"), "failures"))
    report = reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], REPORT_SCHEMA)
    return report.select("model", "column_name", "test", F.col("failures").cast("bigint").alias("failures"),
                         (F.col("failures") == 0).alias("passed"))
