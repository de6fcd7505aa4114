"""Questions asked of the staged shop tables: how many customers come back month after
month, and where payments are lost on their way to a customer.

Orders and payments are summed per customer before the customer table is joined, so one
customer with a large share of all orders never weighs on a single join task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.plans.shop import STAGE_CUSTOMERS_SQL, STAGE_ORDERS_SQL, STAGE_PAYMENTS_SQL, order_totals, stage_orders, stage_shop
from lakeshore.sources.raw import read_table


def customer_retention(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per month of a customer's first order and month of a later order: the customers still ordering, their orders
    and what was paid for them. Orders without a date or without a known customer are left out."""
    per_month = (orders.where("order_date IS NOT NULL AND customer_id IS NOT NULL")
                 .join(order_totals(payments), "order_id", "left")
                 .groupBy("customer_id", F.trunc("order_date", "month").alias("order_month"))
                 .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("paid"))
                 .join(customers.select("customer_id"), "customer_id", "left_semi"))
    first = F.min("order_month").over(Window.partitionBy("customer_id"))
    cohorts = (per_month.withColumn("cohort_month", first).groupBy("cohort_month", "order_month")
               .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("orders").alias("n_orders"),
                    F.sum("paid").alias("revenue")))
    size = F.max(F.when(F.col("order_month") == F.col("cohort_month"), F.col("active_customers"))) \
        .over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", "order_month", "cohort_size", "active_customers", "n_orders",
        F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


def payment_reconciliation(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Count and sum payments by what becomes of them: attributed to a customer, or lost because the order is
    unknown, names no customer, or names one that does not exist."""
    per_customer = (payments.join(orders.select("order_id", "customer_id", F.lit(True).alias("_ordered")), "order_id",
                                  "left")
                    .groupBy("_ordered", "customer_id", "payment_method")
                    .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("amount").isNull()).alias("without"),
                         F.sum("amount").alias("paid")))
    outcome = (F.when(F.col("_ordered").isNull(), "unknown_order").when(F.col("customer_id").isNull(), "no_customer")
               .when(F.col("_known").isNull(), "unknown_customer").otherwise("attributed"))
    return (per_customer.join(customers.select("customer_id", F.lit(True).alias("_known")), "customer_id", "left")
            .groupBy(outcome.alias("outcome"), "payment_method")
            .agg(F.sum("n").alias("n_payments"), F.sum("without").alias("n_without_amount"),
                 F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(38,2)").alias("amount")))


# ---------------------------------------------------------------- jobs

def active_customers(orders: DataFrame, spans: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """Different customers with an order within the last n days, for every day between the first and last order and each n in
    ``spans``.

    After an order a customer is active until n days later or the next order day, whichever comes first. These periods never overlap,
    so starts minus ends add up to a count without looking at a customer again for each day. The running sum sees one row per day."""
    days = orders.where("order_date is not null and customer_id is not null").select("customer_id", "order_date").distinct()
    following = F.lead("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))

    def change(day: Column, sign: int, *which: int) -> Column:
        return F.struct(day.alias("day"), *[F.lit(sign if n in which else 0).alias(f"n_{n}") for n in spans])

    changes = days.withColumn("next", following).select(F.explode(F.array(
        change(F.col("order_date"), 1, *spans),
        *[change(F.least("next", F.date_add("order_date", n)), -1, n) for n in spans])).alias("c")).select("c.*").groupBy("day").agg(
        *[F.sum(f"n_{n}").alias(f"n_{n}") for n in spans])
    calendar = orders.agg(F.min("order_date").alias("a"), F.max("order_date").alias("b")).where("a is not null").select(
        F.explode(F.sequence("a", "b")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(changes, "day", "left").select(
        "day", *[F.coalesce(F.sum(f"n_{n}").over(so_far), F.lit(0)).cast("long").alias(f"active_{n}d") for n in spans])


def active_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers active within 1, 7 and 28 days, for every calendar day."""
    return active_customers(stage_orders(read_table(spark, source_dir, "raw_orders")))


def customer_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = stage_shop(spark, source_dir)
    return customer_retention(s.customers, s.orders, s.payments)


def payment_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = stage_shop(spark, source_dir)
    return payment_reconciliation(s.customers, s.orders, s.payments)


# ---------------------------------------------------------------- expected-result SQL (DuckDB)

_STAGED = (f"WITH c AS ({STAGE_CUSTOMERS_SQL}), o AS ({STAGE_ORDERS_SQL}), p AS ({STAGE_PAYMENTS_SQL}), ")

CUSTOMER_RETENTION_SQL = _STAGED + """
used AS (SELECT order_id, customer_id, date_trunc('month', order_date)::DATE AS m FROM o
         WHERE order_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM c)),
cohort AS (SELECT customer_id, min(m) AS first_m FROM used GROUP BY customer_id),
size AS (SELECT first_m, count(*) AS n FROM cohort GROUP BY first_m),
paid AS (SELECT order_id, sum(amount) AS amount FROM p GROUP BY order_id)
SELECT first_m AS cohort_month, m AS order_month, any_value(size.n)::BIGINT AS cohort_size,
       count(DISTINCT customer_id)::BIGINT AS active_customers, count(*)::BIGINT AS n_orders,
       coalesce(sum(paid.amount), 0)::DECIMAL(38,2) AS revenue,
       count(DISTINCT customer_id) / any_value(size.n)::DOUBLE AS retention
FROM used JOIN cohort USING (customer_id) JOIN size USING (first_m) LEFT JOIN paid USING (order_id)
GROUP BY first_m, m
"""

PAYMENT_RECONCILIATION_SQL = _STAGED + """
judged AS (SELECT p.*, CASE WHEN o.order_id IS NULL THEN 'unknown_order' WHEN o.customer_id IS NULL THEN 'no_customer'
                            WHEN c.customer_id IS NULL THEN 'unknown_customer' ELSE 'attributed' END AS outcome
           FROM p LEFT JOIN o USING (order_id) LEFT JOIN c ON c.customer_id = o.customer_id)
SELECT outcome, payment_method, count(*)::BIGINT AS n_payments,
       count(*) FILTER (WHERE amount IS NULL)::BIGINT AS n_without_amount,
       coalesce(sum(amount), 0)::DECIMAL(38,2) AS amount
FROM judged GROUP BY outcome, payment_method
"""

ACTIVE_CUSTOMERS_SQL = """
WITH o AS (SELECT r.order_date, r.customer_id FROM (
             SELECT arg_max({'order_date': order_date, 'customer_id': user_id}, updated_at) AS r FROM raw_orders GROUP BY id)
           WHERE r.order_date IS NOT NULL),
days AS (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day FROM o)
SELECT day, count(DISTINCT customer_id) FILTER (WHERE order_date = day)::BIGINT AS active_1d,
       count(DISTINCT customer_id) FILTER (WHERE order_date > day - 7)::BIGINT AS active_7d,
       count(DISTINCT customer_id)::BIGINT AS active_28d
FROM days LEFT JOIN (SELECT DISTINCT * FROM o) o ON order_date BETWEEN day - 27 AND day GROUP BY day
"""
