"""Taking landed data in: CSV seeds loaded into typed tables without changing a value, a
questionnaire export read past its bad values, and a profile of every raw table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.text import DECIMAL_TEXT, ISO_DATE_TEXT, coerce_numeric, parse_boolean, parse_iso_date, \
    strip_spaces
from lakeshore.sources.files import scan_exact_csv
from lakeshore.sources.raw import RAW_TABLES, SCHEMAS, SOCIAL_COLUMNS, SOCIAL_FLAGS, SOCIAL_MEASURES, read_table
from lakeshore.sources.warehouse import Warehouse

SHOP_SEEDS = ["raw_customers", "raw_orders", "raw_payments"]


# ---------------------------------------------------------------- seeds

def load_seed(warehouse: Warehouse, path: str, name: str, schema: str, layer: str = "raw") -> DataFrame:
    """Drop and recreate a warehouse table of the declared column types with the rows of a CSV seed file."""
    return warehouse.replace(scan_exact_csv(warehouse.spark, path, schema), layer, name)


def load_shop_seeds(warehouse: Warehouse, seed_dir: str) -> DataFrame:
    """Load ``<seed_dir>/<table>.csv`` of the three shop tables and return all loaded rows in one table;
    ``table_name`` says where a row is from, and columns that its table lacks are NULL."""
    loaded = [load_seed(warehouse, f"{seed_dir}/{name}.csv", name, SCHEMAS[name]).select(
        F.lit(name).alias("table_name"), "*") for name in SHOP_SEEDS]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), loaded)
    return together.select("table_name", "id", "first_name", "last_name", "user_id", "order_date", "status",
                           "updated_at", "order_id", "payment_method", "amount")


# ---------------------------------------------------------------- questionnaire export

def social_csv_intake(warehouse: Warehouse, path: str) -> DataFrame:
    """Store the questionnaire export typed, a bad value as NULL, and return each value that did not fit its column.

    The text is read once: every stored row also lists its own rejected values, so finding them later reads that
    one column instead of the export. Empty and blank text is missing, not bad."""
    landed = scan_exact_csv(warehouse.spark, path, SCHEMAS["social_users"])
    checked = ["last_login_date", *SOCIAL_FLAGS, *SOCIAL_MEASURES]
    kept = landed.withColumns({f"_text_{c}": F.col(c) for c in checked})
    typed = coerce_numeric(kept, SOCIAL_MEASURES).withColumns(
        {"last_login_date": parse_iso_date("last_login_date"), **{c: parse_boolean(c) for c in SOCIAL_FLAGS}})

    def rejected(c: str) -> Column:
        text = F.col(f"_text_{c}")
        return F.when(F.col(c).isNull() & (strip_spaces(text) != ""),
                      F.struct(F.lit(c).alias("column_name"), text.alias("value")))

    table = typed.select(*SOCIAL_COLUMNS, F.array_compact(F.array(*map(rejected, checked))).alias("rejected_values"))
    stored = warehouse.replace(table, "stage", "social_users")
    return stored.select("user_id", F.inline("rejected_values"))


# ---------------------------------------------------------------- profile of raw tables

TYPE_NAMES = {"bigint": "BIGINT", "int": "INT", "string": "STRING", "date": "DATE", "timestamp": "TIMESTAMP",
              "boolean": "BOOLEAN"}


def _as_text(df: DataFrame, column: str) -> Column:
    c = F.col(f"`{column}`")
    return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS") if dict(df.dtypes)[column] == "timestamp" else c.cast("string")


def profile_table(df: DataFrame, name: str) -> DataFrame:
    """One row per column: type, rows, NULLs, exact distinct values, least and greatest value.

    One scan gives counts and ranges. For the distinct values, rows are turned into (column, value) pairs that are
    made unique inside each task first, so a value that fills most of a column is shuffled once per task."""
    columns = df.columns
    stats = df.agg(F.count(F.lit(1)).alias("n_rows"), *[f(F.col(f"`{c}`")).alias(f"{p}{i}") for i, c in enumerate(columns)
                                                       for p, f in (("n", F.count), ("lo", F.min), ("hi", F.max))])
    types = dict(df.dtypes)
    ranges = stats.select("n_rows", F.inline(F.array(*[F.struct(
        F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.lit(TYPE_NAMES[types[c]]).alias("column_type"),
        F.col(f"n{i}").alias("filled"),
        _as_text(stats.select(F.col(f"lo{i}")), f"lo{i}").alias("min_value"),
        _as_text(stats.select(F.col(f"hi{i}")), f"hi{i}").alias("max_value")) for i, c in enumerate(columns)])))
    values = (df.select(F.inline(F.array(*[F.struct(F.lit(i).alias("position"), _as_text(df, c).alias("value"))
                                           for i, c in enumerate(columns)])))
              .where("value IS NOT NULL").distinct().groupBy("position").agg(F.count(F.lit(1)).alias("n_distinct")))
    return ranges.join(values, "position", "left").select(
        F.lit(name).alias("table_name"), "column_name", "column_type", "n_rows",
        (F.col("n_rows") - F.col("filled")).alias("n_nulls"),
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"), "min_value", "max_value")


# ---------------------------------------------------------------- jobs

def raw_table_profile_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
                          samples: int = 5) -> DataFrame:
    """Profile every raw table, and store a few sample rows of each as ``samples/<table>`` in the warehouse."""
    wh = warehouse or Warehouse(spark, job="profile")
    profiles = []
    for name in RAW_TABLES:
        df = read_table(spark, source_dir, name)
        df.limit(samples).write.mode("overwrite").parquet(wh.path("samples", name))
        profiles.append(profile_table(df, name))
    return wh.replace(reduce(DataFrame.unionByName, profiles), "audit", "raw_table_profile")


# ---------------------------------------------------------------- expected-result SQL (DuckDB)

SHOP_SEED_ROWS_SQL = """
SELECT 'raw_customers' AS table_name, id, first_name, last_name, NULL::BIGINT AS user_id, NULL::DATE AS order_date,
       NULL AS status, NULL::TIMESTAMP AS updated_at, NULL::BIGINT AS order_id, NULL AS payment_method,
       NULL::INTEGER AS amount FROM raw_customers
UNION ALL SELECT 'raw_orders', id, NULL, NULL, user_id, order_date, status, updated_at, NULL, NULL, NULL FROM raw_orders
UNION ALL SELECT 'raw_payments', id, NULL, NULL, NULL, NULL, NULL, NULL, order_id, payment_method, amount
FROM raw_payments
"""


def _rejected_sql(column: str) -> str:
    text = f"trim({column}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
    if column in SOCIAL_MEASURES:
        fits = f"regexp_matches({text}, '{DECIMAL_TEXT}') AND isfinite(try_cast({text} AS DOUBLE))"
    elif column in SOCIAL_FLAGS:
        fits = f"lower({text}) IN ('yes', 'no', 'true', 'false')"
    else:
        fits = f"regexp_matches({column}, '{ISO_DATE_TEXT}') AND try_strptime({column}, '%Y-%m-%d') IS NOT NULL"
    return (f"SELECT user_id, '{column}' AS column_name, {column} AS value FROM social_users "
            f"WHERE {text} <> '' AND NOT coalesce({fits}, false)")


REJECTED_SOCIAL_VALUES_SQL = " UNION ALL ".join(
    _rejected_sql(c) for c in ["last_login_date", *SOCIAL_FLAGS, *SOCIAL_MEASURES])


def _profile_sql(table: str, column: str, kind: str) -> str:
    def text(c: str) -> str:
        return f"strftime({c}, '%Y-%m-%d %H:%M:%S.%f')" if kind == "TIMESTAMP" else f"{c}::VARCHAR"

    c = f'"{column}"'
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{kind}' AS column_type, "
            f"count(*)::BIGINT AS n_rows, (count(*) - count({c}))::BIGINT AS n_nulls, "
            f"count(DISTINCT {c})::BIGINT AS n_distinct, {text(f'min({c})')} AS min_value, "
            f"{text(f'max({c})')} AS max_value FROM {table}")


RAW_TABLE_PROFILE_SQL = " UNION ALL ".join(
    _profile_sql(table, *column.split()) for table in RAW_TABLES for column in SCHEMAS[table].split(", "))
