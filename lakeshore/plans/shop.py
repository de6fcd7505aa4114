"""Shop warehouse: staging views, order and customer models, and marts.

Raw tables land from the web shop: customers, an order change feed (several
versions per order) and payments in cents. Staging renames keys, removes exact
repeats, keeps each order's latest version and converts cents to currency.
Models and marts are aggregated before they are joined, so every join is on a
unique key and no key's rows are multiplied.

Scale notes: every aggregation here has a map-side partial step, so the hot
customer (one id holding a tenth of the orders) is combined inside each task.
The order-keyed aggregates (latest version, payments per order) share the
order-id partitioning, so their join needs no extra shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.numeric import cents_to_units
from lakeshore.operators.aggregates import pivot_sum
from lakeshore.sources.raw import read_table
from lakeshore.sources.warehouse import Warehouse

# Declared value lists of the shop models.
ORDER_STATUSES = ["placed", "shipped", "completed", "return_pending", "returned"]
PAYMENT_METHODS = ["credit_card", "coupon", "bank_transfer", "gift_card"]


@dataclass
class Staged:
    customers: DataFrame
    orders: DataFrame
    payments: DataFrame


def stage_customers(raw_customers: DataFrame) -> DataFrame:
    """One row per distinct raw row (rows equal in id are copies, so one per id).
    ``distinct`` keys a hash aggregate on the whole row, which stays hash-based for
    text columns, unlike keeping the first value per id."""
    return (raw_customers.distinct()
            .select(F.col("id").alias("customer_id"), "first_name", "last_name"))


def stage_orders(raw_orders: DataFrame) -> DataFrame:
    """Latest landed version of each order (greatest updated_at), keys renamed.
    Rows are hash-partitioned by order id and the newest version is picked with a
    window; rows equal in id and updated_at are copies, so any one of them will do."""
    newest = Window.partitionBy("id").orderBy(F.col("updated_at").desc())
    latest = raw_orders.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") == 1)
    return latest.select(F.col("id").alias("order_id"), F.col("user_id").alias("customer_id"), "order_date",
                         "status")


def stage_payments(raw_payments: DataFrame) -> DataFrame:
    """One row per payment id; amount converted from cents to DECIMAL(20,2)."""
    return (raw_payments.distinct()
            .select(F.col("id").alias("payment_id"), "order_id", "payment_method",
                    cents_to_units("amount", 20).alias("amount")))


def stage_shop(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
               materialize: bool = False) -> Staged:
    """Read the raw shop tables with declared schemas and publish the staging views
    ``stg_customers``, ``stg_orders`` and ``stg_payments``. With ``materialize`` the
    staging layer is written once as tables, for runs in which many models and
    tests read it."""
    customers = stage_customers(read_table(spark, source_dir, "raw_customers"))
    orders = stage_orders(read_table(spark, source_dir, "raw_orders"))
    payments = stage_payments(read_table(spark, source_dir, "raw_payments"))
    staged = {"stg_customers": customers, "stg_orders": orders, "stg_payments": payments}
    for name, df in staged.items():
        if materialize:
            staged[name] = (warehouse or Warehouse(spark, job="shop")).replace(df, "staging", name)
        else:
            df.createOrReplaceTempView(name)
    return Staged(staged["stg_customers"], staged["stg_orders"], staged["stg_payments"])


def order_totals(payments: DataFrame) -> DataFrame:
    """Total staged payment amount per order (NULL amounts skipped)."""
    return payments.groupBy("order_id").agg(F.sum("amount").alias("order_total"))


def customer_lifetime_value(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Every customer with order count and lifetime value, zero-filled."""
    per_customer = (orders.join(order_totals(payments), "order_id", "left")
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("order_total").alias("lifetime_value")))
    return (customers.join(per_customer, "customer_id", "left")
            .select("customer_id", "first_name", "last_name",
                    F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
                    F.coalesce("lifetime_value", F.lit(0)).cast("decimal(38,2)").alias("lifetime_value")))


def customer_profile(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Every customer with first and latest order dates, order count and lifetime
    value; NULLs for a customer without orders (or without paid amounts)."""
    per_customer = (orders.join(order_totals(payments), "order_id", "left")
                    .groupBy("customer_id")
                    .agg(F.min("order_date").alias("first_order"), F.max("order_date").alias("most_recent_order"),
                         F.count(F.lit(1)).alias("number_of_orders"),
                         F.sum("order_total").alias("customer_lifetime_value")))
    return (customers.join(per_customer, "customer_id", "left")
            .select("customer_id", "first_name", "last_name", "first_order", "most_recent_order",
                    F.col("number_of_orders").cast("bigint").alias("number_of_orders"),
                    F.col("customer_lifetime_value").cast("decimal(38,2)").alias("customer_lifetime_value")))


def order_payment_breakdown(orders: DataFrame, payments: DataFrame,
                            methods: list[str] = PAYMENT_METHODS) -> DataFrame:
    """Every order with the amount paid by each listed method and the total paid."""
    per_order = pivot_sum(payments, "order_id", "payment_method", methods, "amount")
    cols = [F.col(f"{m}_amount").cast("decimal(38,2)").alias(f"{m}_amount") for m in methods]
    return (orders.join(per_order, "order_id", "left")
            .select("order_id", "customer_id", "order_date", "status", *cols,
                    F.col("amount").cast("decimal(38,2)").alias("amount")))


def daily_orders(orders: DataFrame) -> DataFrame:
    """Orders and distinct non-NULL customers per order date (NULL date its own row)."""
    return (orders.groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("daily_order_count"),
                 F.count_distinct("customer_id").alias("unique_customers")))


# ---------------------------------------------------------------- jobs

def stage_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_shop(spark, source_dir).customers


def stage_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_shop(spark, source_dir).orders


def stage_payments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_shop(spark, source_dir).payments


def customer_lifetime_value_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build the customer mart and replace its table."""
    wh = warehouse or Warehouse(spark, job="shop")
    s = stage_shop(spark, source_dir, wh)
    return wh.replace(customer_lifetime_value(s.customers, s.orders, s.payments), "marts", "customer_lifetime_value")


def customer_profile_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    wh = warehouse or Warehouse(spark, job="shop")
    s = stage_shop(spark, source_dir, wh)
    return wh.replace(customer_profile(s.customers, s.orders, s.payments), "models", "customers")


def order_payment_breakdown_job(spark: SparkSession, source_dir: str,
                                warehouse: Warehouse | None = None) -> DataFrame:
    wh = warehouse or Warehouse(spark, job="shop")
    s = stage_shop(spark, source_dir, wh)
    return wh.replace(order_payment_breakdown(s.orders, s.payments), "models", "orders")


def daily_orders_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    wh = warehouse or Warehouse(spark, job="shop")
    s = stage_shop(spark, source_dir, wh)
    return wh.replace(daily_orders(s.orders), "marts", "daily_orders")


# ---------------------------------------------------------------- expected-result SQL (DuckDB, over the raw tables)

STAGE_CUSTOMERS_SQL = """
SELECT DISTINCT id AS customer_id, first_name, last_name FROM raw_customers
"""

STAGE_ORDERS_SQL = """
SELECT id AS order_id, user_id AS customer_id, order_date, status
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM raw_orders)
WHERE rn = 1
"""

STAGE_PAYMENTS_SQL = """
SELECT DISTINCT id AS payment_id, order_id, payment_method,
       CAST(CAST(amount AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2)) AS amount
FROM raw_payments
"""

_STAGED_CTES = f"""
WITH stg_customers AS ({STAGE_CUSTOMERS_SQL}),
     stg_orders AS ({STAGE_ORDERS_SQL}),
     stg_payments AS ({STAGE_PAYMENTS_SQL}),
     order_totals AS (SELECT order_id, sum(amount) AS order_total FROM stg_payments GROUP BY order_id)
"""

CUSTOMER_LIFETIME_VALUE_SQL = _STAGED_CTES + """
, per_customer AS (
  SELECT o.customer_id, count(*) AS total_orders, sum(t.order_total) AS lifetime_value
  FROM stg_orders o LEFT JOIN order_totals t USING (order_id) GROUP BY o.customer_id)
SELECT c.customer_id, c.first_name, c.last_name,
       CAST(coalesce(p.total_orders, 0) AS BIGINT) AS total_orders,
       CAST(coalesce(p.lifetime_value, 0) AS DECIMAL(38,2)) AS lifetime_value
FROM stg_customers c LEFT JOIN per_customer p USING (customer_id)
"""

CUSTOMER_PROFILE_SQL = _STAGED_CTES + """
, per_customer AS (
  SELECT o.customer_id, min(o.order_date) AS first_order, max(o.order_date) AS most_recent_order,
         count(*) AS number_of_orders, sum(t.order_total) AS customer_lifetime_value
  FROM stg_orders o LEFT JOIN order_totals t USING (order_id) GROUP BY o.customer_id)
SELECT c.customer_id, c.first_name, c.last_name, p.first_order, p.most_recent_order,
       CAST(p.number_of_orders AS BIGINT) AS number_of_orders,
       CAST(p.customer_lifetime_value AS DECIMAL(38,2)) AS customer_lifetime_value
FROM stg_customers c LEFT JOIN per_customer p USING (customer_id)
"""

ORDER_PAYMENT_BREAKDOWN_SQL = _STAGED_CTES + """
, per_order AS (
  SELECT order_id,
    sum(CASE WHEN payment_method = 'credit_card' THEN amount ELSE 0 END) AS credit_card_amount,
    sum(CASE WHEN payment_method = 'coupon' THEN amount ELSE 0 END) AS coupon_amount,
    sum(CASE WHEN payment_method = 'bank_transfer' THEN amount ELSE 0 END) AS bank_transfer_amount,
    sum(CASE WHEN payment_method = 'gift_card' THEN amount ELSE 0 END) AS gift_card_amount,
    sum(amount) AS amount
  FROM stg_payments GROUP BY order_id)
SELECT o.order_id, o.customer_id, o.order_date, o.status,
  CAST(p.credit_card_amount AS DECIMAL(38,2)) AS credit_card_amount,
  CAST(p.coupon_amount AS DECIMAL(38,2)) AS coupon_amount,
  CAST(p.bank_transfer_amount AS DECIMAL(38,2)) AS bank_transfer_amount,
  CAST(p.gift_card_amount AS DECIMAL(38,2)) AS gift_card_amount,
  CAST(p.amount AS DECIMAL(38,2)) AS amount
FROM stg_orders o LEFT JOIN per_order p USING (order_id)
"""

DAILY_ORDERS_SQL = f"""
WITH stg_orders AS ({STAGE_ORDERS_SQL})
SELECT order_date, CAST(count(*) AS BIGINT) AS daily_order_count,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers
FROM stg_orders GROUP BY order_date
"""
