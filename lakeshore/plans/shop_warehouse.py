"""Shop warehouse maintenance: the incremental daily-orders mart, the order-status
snapshot (type-2 history), declared data tests, surrogate keys, a layered star
schema and the whole warehouse run.

Long histories of scheduled runs (monthly incremental runs, daily snapshot runs)
are caught up in one distributed pass that gives exactly what the runs would
have stored, and the newest run is then made for real against the persisted
table, so the stored state is the one the scheduled job keeps extending.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.operators.quality import Test, check_not_null, check_relationship, check_unique, run_checks, \
    unaccepted_value_counts
from lakeshore.operators.warehouse import KeyRegister, Scd2Table, assign_keys, incremental_refresh, repair_dates, \
    scd2_from_observations, timestamp_lit, write_period_partitions, year_key
from lakeshore.plans.shop import CUSTOMER_PROFILE_SQL, ORDER_PAYMENT_BREAKDOWN_SQL, ORDER_STATUSES, PAYMENT_METHODS, \
    STAGE_CUSTOMERS_SQL, STAGE_ORDERS_SQL, STAGE_PAYMENTS_SQL, Staged, customer_lifetime_value, customer_profile, \
    daily_orders, order_payment_breakdown, stage_orders, stage_shop
from lakeshore.sources.raw import RAW_TABLES, read_table
from lakeshore.sources.warehouse import Warehouse, path_exists

SNAPSHOT_COLUMNS = ["customer_id", "order_date", "status"]


# ---------------------------------------------------------------- incremental daily orders

def _months_between(a: dt.date, b: dt.date) -> int:
    return (b.year - a.year) * 12 + (b.month - a.month)


def monthly_cutoffs(raw_orders: DataFrame) -> tuple[dt.date | None, int]:
    """First month m0 of the change feed and the number of monthly runs K; run j
    (1..K) sees the rows with updated_at before the first day of month m0 + j. An empty feed has none."""
    m0, last = raw_orders.agg(*[F.to_date(F.trunc(f("updated_at"), "month")) for f in (F.min, F.max)]).first()
    return m0, _months_between(m0, last) + 1 if m0 else 0


def month_after(m0: dt.date, months: int) -> dt.date:
    """First day of the month ``months`` after ``m0``."""
    years, month = divmod(m0.month - 1 + months, 12)
    return dt.date(m0.year + years, month + 1, 1)


def order_version_runs(raw_orders: DataFrame, m0: dt.date, runs: int) -> DataFrame:
    """Each distinct landed order version with the runs a..b (of 1..runs) for which
    it is the order's latest version: from the first run after its updated_at up to
    the last run at or before the next version's updated_at. Versions no run sees
    are dropped. One shuffle by order id serves the de-duplication and the window."""
    def month_index(c):
        return F.months_between(F.trunc(c, "month"), F.lit(m0)).cast("int")

    versions = raw_orders.repartition("id").distinct()
    nxt = F.lead("updated_at").over(Window.partitionBy("id").orderBy("updated_at"))
    return (versions.withColumn("_next", nxt)
            .withColumn("a", month_index(F.col("updated_at")) + 1)
            .withColumn("b", F.when(F.col("_next").isNull(), F.lit(runs))
                        .otherwise(F.least(month_index(F.col("_next")), F.lit(runs))))
            .where(F.col("a") <= F.col("b"))
            .select("id", "user_id", "order_date", "a", "b"))


def daily_orders_from_version_runs(vv: DataFrame, runs: int) -> DataFrame:
    """The incremental daily-orders mart as it stands after monthly runs 1..runs,
    from ``order_version_runs``.

    Runs up to f (the first run after which the target holds a non-NULL date)
    rebuild fully; a later run j redoes dates >= M_j, the running maximum date seen
    before it. So a date d is last rewritten by the greatest run r <= r(d) whose
    source holds d, where r(d) = min(runs, max(f, A(d))) and A(d) is the first run
    that sees a later date. Each step is an aggregate keyed by date (a table bounded
    by the calendar) or a join back on the date; no run is replayed."""
    dated = vv.where(F.col("order_date").isNotNull())
    first_dated = dated.agg(F.min("a")).first()[0]
    f = runs if first_dated is None else min(first_dated, runs)

    per_date = dated.groupBy("order_date").agg(F.min("a").alias("_amin"))
    later = Window.orderBy(F.col("order_date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    reach = (per_date.withColumn("_A", F.min("_amin").over(later))
             .select("order_date", F.least(F.lit(runs), F.greatest(F.lit(f), F.coalesce("_A", F.lit(runs))))
                     .alias("_r")))
    last_touch = (dated.join(reach, "order_date")
                  .where((F.col("a") <= F.col("_r")) & (F.col("b") >= F.lit(f)))
                  .groupBy("order_date").agg(F.max(F.least("b", "_r")).alias("_run")))
    dated_rows = (dated.join(last_touch, "order_date")
                  .where((F.col("a") <= F.col("_run")) & (F.col("b") >= F.col("_run")))
                  .groupBy("order_date")
                  .agg(F.count(F.lit(1)).alias("daily_order_count"),
                       F.count_distinct("user_id").alias("unique_customers")))
    null_rows = (vv.where(F.col("order_date").isNull() & (F.col("a") <= f) & (F.col("b") >= f))
                 .groupBy("order_date")
                 .agg(F.count(F.lit(1)).alias("daily_order_count"),
                      F.count_distinct("user_id").alias("unique_customers")))
    return dated_rows.unionByName(null_rows)


def daily_orders_after_runs(raw_orders: DataFrame, m0: dt.date, runs: int) -> DataFrame:
    """The incremental daily-orders mart as it stands after monthly runs 1..runs."""
    return daily_orders_from_version_runs(order_version_runs(raw_orders, m0, runs), runs)


def daily_orders_incremental_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
                                 full_refresh: bool = False) -> DataFrame:
    """Monthly incremental runs of the daily-orders mart, ending at the month after
    the latest change.

    A new target catches up with all months but the last in one pass (the version
    table is stored once on the way, which also cuts the lineage). After that every
    call only makes the runs since the last one, each against the stored target; a log
    of run times says which those are, and a call without a new month changes nothing."""
    wh = warehouse or Warehouse(spark, job="shop_incremental")
    raw = read_table(spark, source_dir, "raw_orders")
    target = wh.path("marts", "daily_orders_incremental")
    m0, runs = monthly_cutoffs(raw)
    if m0 is None:
        return daily_orders(stage_orders(raw))
    log = wh.path("marts", "daily_orders_incremental_runs")
    done = 0
    if path_exists(spark, log) and not full_refresh:
        done = _months_between(m0, spark.read.parquet(log).agg(F.max("run_date")).first()[0])
    elif full_refresh:
        done = runs - 1
    elif runs > 1:
        staged = wh.path("staging", "order_version_runs")
        order_version_runs(raw, m0, runs - 1).write.mode("overwrite").parquet(staged)
        caught_up = daily_orders_from_version_runs(spark.read.parquet(staged), runs - 1)
        write_period_partitions(caught_up.withColumn("part_period", year_key(F.col("order_date"))), target,
                                "part_period")
        done = runs - 1
    for run in range(done + 1, runs + 1):
        cutoff = month_after(m0, run)
        source = stage_orders(raw.where(F.col("updated_at") < timestamp_lit(cutoff)))
        incremental_refresh(spark, target, source, daily_orders, "order_date", full_refresh=full_refresh)
        spark.createDataFrame([(cutoff,)], "run_date DATE").write.mode("append").parquet(log)
    out = spark.read.parquet(target).drop("part_period")
    out.createOrReplaceTempView("daily_orders_incremental")
    return out.select("order_date", "daily_order_count", "unique_customers")


def repair_daily_orders_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Find the dates that late changes left stale in the incremental mart, put them right, and report both counts of each. With
    the same warehouse again and no new changes, nothing is left to report."""
    wh = warehouse or Warehouse(spark, job="shop_repair")
    daily_orders_incremental_job(spark, source_dir, wh)
    truth = daily_orders(stage_orders(read_table(spark, source_dir, "raw_orders")))
    target = wh.path("marts", "daily_orders_incremental")
    if not path_exists(spark, target):
        report = truth.limit(0).select("order_date", *[F.col(c).alias(f"{side}_{c}") for side in ("stored", "true") for c in truth.columns[1:]])
    else:
        report = repair_dates(spark, target, truth, "order_date")
    return report.select("order_date", *[F.col(f"{side}_{c}").alias(f"{side}_{name}") for side in ("stored", "true") for c, name in (
        ("daily_order_count", "order_count"), ("unique_customers", "unique_customers"))])


# ---------------------------------------------------------------- order-status snapshot

def daily_observations(raw_orders: DataFrame) -> DataFrame:
    """What each daily snapshot run sees change: per order and UTC day with a landed
    version, the day's latest version, seen at the following midnight."""
    day = F.to_date("updated_at")
    newest = Window.partitionBy("id", day).orderBy(F.col("updated_at").desc())
    per_day = raw_orders.repartition("id").withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") == 1)
    return per_day.select(F.col("id").alias("order_id"), F.col("user_id").alias("customer_id"), "order_date",
                          "status", F.date_add(day, 1).cast("timestamp").alias("seen_at"))


def orders_status_snapshot_table(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> Scd2Table:
    """Run the status snapshot at every midnight after a day with changes that has not had
    its run yet: all but the last are caught up in one pass, the last is a real run."""
    wh = warehouse or Warehouse(spark, job="shop_snapshot")
    raw = read_table(spark, source_dir, "raw_orders")
    table = Scd2Table(spark, wh.path("snapshots", "orders_snapshot"), "order_id", SNAPSHOT_COLUMNS, ["status"])
    obs = daily_observations(raw)
    # The last two runs. There is no need to find each day's latest version for this.
    days = raw.where("updated_at is not null").select(F.date_add(F.to_date("updated_at"), 1).alias("day")).distinct()
    runs = days.select("day", F.col("day").cast("timestamp").cast("string").alias("midnight")).orderBy(F.col("day").desc()).limit(2).collect()
    if not runs:
        return table
    last = runs[0].day
    if len(runs) > 1:
        table.extend(obs.where(F.col("seen_at") < timestamp_lit(last)), "seen_at", runs[1].midnight)
    table.run(stage_orders(raw.where(F.col("updated_at") < timestamp_lit(last))), last)
    return table


def orders_status_snapshot_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The status history after all runs. Pass the same warehouse again to go on from the stored history."""
    table = orders_status_snapshot_table(spark, source_dir, warehouse)
    history = table.history() if table.last_run()[0] else table.no_versions(stage_orders(read_table(spark, source_dir, "raw_orders")))
    return history.select(
        "order_id", "customer_id", "order_date", "status", "scd_id", "updated_at", "valid_from", "valid_to")


def orders_snapshot_current_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The open version of every order after all runs."""
    table = orders_status_snapshot_table(spark, source_dir, warehouse)
    current = table.current() if table.last_run()[0] else table.no_versions(stage_orders(read_table(spark, source_dir, "raw_orders")))
    return current.select(
        "order_id", "customer_id", "order_date", "status", "valid_from")


def order_status_transitions(history: DataFrame) -> DataFrame:
    """Status changes seen in a type-2 order history: per (from_status, to_status)
    pair, the number of transitions and the mean days spent in the earlier status.
    One window per order pairs each version with the next; the pair counts combine
    map-side, so the most common transition is never one task's worth of rows."""
    w = Window.partitionBy("order_id").orderBy("valid_from")
    pairs = history.select(F.lag("status").over(w).alias("from_status"), F.col("status").alias("to_status"),
                           F.lag("valid_from").over(w).alias("_since"), "valid_from",
                           F.row_number().over(w).alias("_n"))
    days = (F.unix_timestamp("valid_from") - F.unix_timestamp("_since")) / F.lit(86400.0)
    return (pairs.where(F.col("_n") > 1).groupBy("from_status", "to_status")
            .agg(F.count(F.lit(1)).alias("n_transitions"), F.avg(days).alias("avg_days_in_status")))


def order_status_transitions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transitions over the full daily snapshot history of the orders, built in one
    pass from the change feed (the history the snapshot runs store)."""
    raw = read_table(spark, source_dir, "raw_orders")
    history = scd2_from_observations(daily_observations(raw), "order_id", SNAPSHOT_COLUMNS, ["status"], "seen_at")
    return order_status_transitions(history)


def order_backlog(history: DataFrame) -> DataFrame:
    """Orders in each status at the start of every month of a type-2 order history, with the mean days since they got there.

    Versions are first added up by the first and last month start at which they hold, so that only those few sums are spread over
    the months, not the versions."""
    def month(c: str) -> Column:
        return F.year(c) * 12 + F.month(c) - 1

    def on_start(c: str) -> Column:
        return F.col(c) == F.date_trunc("month", c)

    span = history.agg(F.min("valid_from").alias("valid_from"), F.max("valid_from").alias("end")).select(month("end").alias("last"))
    since = F.col("valid_from").cast("timestamp").cast("long")
    first = month("valid_from") + F.when(on_start("valid_from"), 0).otherwise(1)
    until = F.when(F.col("valid_to").isNotNull(), month("valid_to") - F.when(on_start("valid_to"), 1).otherwise(0))
    sums = history.select("status", first.alias("a"), until.alias("b"), "valid_from", since.alias("since")).groupBy("status", "a", "b").agg(
        F.count("*").alias("n"), F.sum("since").alias("since"), F.min("valid_from").alias("oldest"))
    held = sums.join(F.broadcast(span)).withColumn("b", F.least("b", "last")).where("a <= b").select(
        "status", "n", "since", "oldest", F.explode(F.sequence("a", "b")).alias("m"))
    as_of = F.make_date(F.floor(F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int"), F.lit(1))
    totals = held.groupBy(as_of.alias("as_of"), "status").agg(F.sum("n").alias("n_orders"), F.sum("since").alias("since"), F.min("oldest").alias("oldest_since"))
    return totals.select("as_of", "status", "n_orders", (
        (F.col("as_of").cast("timestamp").cast("long") - F.col("since") / F.col("n_orders")) / 86400).alias("avg_days_in_status"), "oldest_since")


def order_backlog_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders by status at every month start, as the daily snapshots knew them then."""
    raw = read_table(spark, source_dir, "raw_orders")
    return order_backlog(scd2_from_observations(daily_observations(raw), "order_id", SNAPSHOT_COLUMNS, ["status"], "seen_at"))


# ---------------------------------------------------------------- data tests

SHOP_TESTS = [
    Test("customers", "customer_id", "unique"), Test("customers", "customer_id", "not_null"),
    Test("orders", "order_id", "unique"), Test("orders", "order_id", "not_null"),
    Test("orders", "customer_id", "not_null"),
    Test("orders", "customer_id", "relationships", to_model="customers", to_column="customer_id"),
    Test("orders", "status", "accepted_values", tuple(ORDER_STATUSES)),
    Test("orders", "amount", "not_null"), Test("orders", "credit_card_amount", "not_null"),
    Test("orders", "coupon_amount", "not_null"), Test("orders", "bank_transfer_amount", "not_null"),
    Test("orders", "gift_card_amount", "not_null"),
    Test("stg_customers", "customer_id", "unique"), Test("stg_customers", "customer_id", "not_null"),
    Test("stg_orders", "order_id", "unique"), Test("stg_orders", "order_id", "not_null"),
    Test("stg_orders", "status", "accepted_values", tuple(ORDER_STATUSES)),
    Test("stg_payments", "payment_id", "unique"), Test("stg_payments", "payment_id", "not_null"),
    Test("stg_payments", "payment_method", "accepted_values", tuple(PAYMENT_METHODS)),
]


def shop_data_tests(spark: SparkSession, staged: Staged, customers: DataFrame, orders: DataFrame) -> DataFrame:
    tables = {"customers": customers, "orders": orders, "stg_customers": staged.customers,
              "stg_orders": staged.orders, "stg_payments": staged.payments}
    return run_checks(spark, tables, SHOP_TESTS)


def shop_data_tests_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build the two models, evaluate the 20 declared tests and write the report.
    The staging layer is written once and read by both models and the tests."""
    wh = warehouse or Warehouse(spark, job="shop")
    s = stage_shop(spark, source_dir, wh, materialize=True)
    customers = wh.replace(customer_profile(s.customers, s.orders, s.payments), "models", "customers")
    orders = wh.replace(order_payment_breakdown(s.orders, s.payments), "models", "orders")
    return wh.replace(shop_data_tests(spark, s, customers, orders), "audit", "shop_data_tests")


def duplicate_payment_ids_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_unique(read_table(spark, source_dir, "raw_payments"), "id")


def orders_missing_customer_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_not_null(read_table(spark, source_dir, "raw_orders"), "user_id")


def unaccepted_shop_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return unaccepted_value_counts(read_table(spark, source_dir, "raw_orders"), "raw_orders", "status",
                                   ORDER_STATUSES).unionByName(
        unaccepted_value_counts(read_table(spark, source_dir, "raw_payments"), "raw_payments", "payment_method",
                                PAYMENT_METHODS))


def orphan_payments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    payments = read_table(spark, source_dir, "raw_payments")
    return check_relationship(payments, "order_id", read_table(spark, source_dir, "raw_orders"), "id") \
        .select(*payments.columns)


def table_row_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of every raw table (repeats included); Parquet footers answer
    most of it, since no column is read."""
    parts = [read_table(spark, source_dir, t).agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(t).alias("table_name"), "n_rows") for t in RAW_TABLES]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- surrogate keys

def assign_order_keys_job(spark: SparkSession, source_dir: str, start: int = 1,
                          loaded_at: str = "2026-01-31 00:00:00") -> DataFrame:
    orders = stage_orders(read_table(spark, source_dir, "raw_orders"))
    return assign_keys(orders, "order_date", "order_id", start, loaded_at, sk_col="order_sk") \
        .select("order_id", "order_sk", "loaded_at")


def order_key_register_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Monthly loads that give each new order the next surrogate key; no later load changes it. An order is new at the first of the
    month after its first change, and is numbered by the date that it had then. All loads since the last one are made in one
    pass. Pass the same warehouse again to go on from the stored register."""
    wh = warehouse or Warehouse(spark, job="order_keys")
    register = KeyRegister(spark, wh.path("registers", "order_keys"), "order_id", "order_sk")
    order = Window.partitionBy("id")
    first_load = F.add_months(F.trunc(F.min("updated_at").over(order), "month"), 1).cast("timestamp")
    raw = read_table(spark, source_dir, "raw_orders").select("id", "order_date", "updated_at").withColumn("first_load", first_load)
    newest = F.row_number().over(order.orderBy(F.col("updated_at").desc()))
    then = raw.where(F.col("updated_at") < F.col("first_load")).withColumn("_rn", newest).where("_rn = 1")
    return register.load(then.select(F.col("id").alias("order_id"), "order_date", "first_load"), "order_date", "first_load")


# ---------------------------------------------------------------- layered star schema

def layered_star_build_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Raw, stage and mart layers over the shop sources.

    raw: the landed tables as they are. stage: standardised values (trimmed and
    lower-cased status and method, trimmed names) and every landed version of each order.
    mart: ``dim_order`` and ``dim_customer`` as type-2 dimensions, and ``fact_payments``
    at payment grain. An order gets a version for each change of its status or customer, valid from the time of
    that change. Customers carry no times, so a changed name starts a version with the next build into the same
    warehouse. Payments carry none either and refer to the version that is open now; those of
    unknown orders are dropped. Returns the fact table."""
    wh = warehouse or Warehouse(spark, job="star")
    raw = {t: read_table(spark, source_dir, t) for t in ("raw_customers", "raw_orders", "raw_payments")}
    for t, df in raw.items():
        wh.replace(df, "raw", t)
    def clean(c):
        return F.regexp_replace(F.col(c), r"^\s+|\s+$", "")

    stg_customers = wh.replace(raw["raw_customers"].distinct().select(
        F.col("id").alias("customer_id"), clean("first_name").alias("first_name"),
        clean("last_name").alias("last_name")), "stage", "customers")
    stg_orders = wh.replace(raw["raw_orders"].distinct().select(
        F.col("id").alias("order_id"), F.col("user_id").alias("customer_id"), "order_date",
        F.lower(clean("status")).alias("status"), "updated_at"), "stage", "order_changes")
    stg_payments = wh.replace(raw["raw_payments"].distinct().select(
        F.col("id").alias("payment_id"), "order_id", F.lower(clean("payment_method")).alias("payment_method"),
        (F.col("amount").cast("decimal(18,0)") / 100).cast("decimal(20,2)").alias("amount")), "stage", "payments")
    as_of = raw["raw_orders"].agg(F.max("updated_at").cast("string")).first()[0] or "1970-01-01"
    dim_customer = Scd2Table(spark, wh.path("mart", "dim_customer"), "customer_id", ["first_name", "last_name"],
                             ["first_name", "last_name"])
    dim_customer.run(stg_customers, as_of)
    dim_order = Scd2Table(spark, wh.path("mart", "dim_order"), "order_id", ["customer_id", "order_date", "status"],
                          ["status", "customer_id"])
    dim_order.extend(stg_orders, "updated_at", as_of)
    cust = dim_customer.current().select("customer_id", F.col("scd_id").alias("customer_sk"))
    orders = dim_order.current().select("order_id", "customer_id", "order_date",
                                        F.col("scd_id").alias("order_sk"))
    fact = (stg_payments.join(orders, "order_id").join(cust, "customer_id", "left")
            .select("payment_id", "order_id", "order_sk", "customer_id", "customer_sk", "order_date",
                    "payment_method", "amount"))
    return wh.replace(fact, "mart", "fact_payments")


# ---------------------------------------------------------------- whole warehouse run

def shop_warehouse_build_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stage, build models and marts, extend the incremental mart, take one snapshot
    at the latest change time and write the data-test report. Rerunning on the
    same input rewrites identical tables and adds no snapshot version."""
    wh = warehouse or Warehouse(spark, job="shop_build")
    s = stage_shop(spark, source_dir, wh, materialize=True)
    customers = wh.replace(customer_profile(s.customers, s.orders, s.payments), "models", "customers")
    orders = wh.replace(order_payment_breakdown(s.orders, s.payments), "models", "orders")
    mart = wh.replace(customer_lifetime_value(s.customers, s.orders, s.payments), "marts", "customer_lifetime_value")
    incremental_refresh(spark, wh.path("marts", "daily_orders"), s.orders, daily_orders, "order_date")
    raw_orders = read_table(spark, source_dir, "raw_orders")
    latest = raw_orders.agg(F.max("updated_at").cast("string")).first()[0]
    if latest is not None:
        Scd2Table(spark, wh.path("snapshots", "orders_snapshot"), "order_id", SNAPSHOT_COLUMNS, ["status"]) \
            .run(s.orders, latest)
    wh.replace(shop_data_tests(spark, s, customers, orders), "audit", "shop_data_tests")
    return mart


# ---------------------------------------------------------------- expected-result SQL (DuckDB)

DUPLICATE_PAYMENT_IDS_SQL = """
SELECT id, count(*)::BIGINT AS n_rows FROM raw_payments WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
"""

ORDERS_MISSING_CUSTOMER_SQL = "SELECT * FROM raw_orders WHERE user_id IS NULL"

UNACCEPTED_SHOP_VALUES_SQL = f"""
SELECT 'raw_orders' AS table_name, 'status' AS column_name, status AS value, count(*)::BIGINT AS n_rows
FROM raw_orders WHERE status IS NOT NULL AND status NOT IN ({", ".join(f"'{s}'" for s in ORDER_STATUSES)})
GROUP BY status
UNION ALL
SELECT 'raw_payments', 'payment_method', payment_method, count(*)::BIGINT
FROM raw_payments WHERE payment_method IS NOT NULL
  AND payment_method NOT IN ({", ".join(f"'{m}'" for m in PAYMENT_METHODS)})
GROUP BY payment_method
"""

ORPHAN_PAYMENTS_SQL = """
SELECT p.* FROM raw_payments p
WHERE p.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.id = p.order_id)
"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS n_rows FROM {t}" for t in RAW_TABLES)

ORDER_KEY_REGISTER_SQL = """
WITH v AS (SELECT id, order_date, updated_at,
                  date_trunc('month', min(updated_at) OVER (PARTITION BY id)) + INTERVAL 1 MONTH AS loaded_at FROM raw_orders),
o AS (SELECT id AS order_id, loaded_at, arg_max({'d': order_date}, updated_at).d AS order_date
      FROM v WHERE updated_at < loaded_at GROUP BY id, loaded_at)
SELECT order_id, row_number() OVER (ORDER BY loaded_at, order_date ASC NULLS LAST, order_id)::BIGINT AS order_sk,
       loaded_at::TIMESTAMP AS loaded_at
FROM o
"""

ASSIGN_ORDER_KEYS_SQL = """
WITH o AS (SELECT id AS order_id, arg_max({'d': order_date}, updated_at).d AS order_date
           FROM raw_orders GROUP BY id)
SELECT order_id, row_number() OVER (ORDER BY order_date ASC NULLS LAST, order_id)::BIGINT AS order_sk,
       TIMESTAMP '2026-01-31 00:00:00' AS loaded_at
FROM o
"""

_OBSERVATIONS_SQL = """
WITH v AS (SELECT DISTINCT * FROM raw_orders),
obs AS (SELECT id AS order_id,
          arg_max({'c': user_id, 'd': order_date, 's': status}, updated_at) AS r,
          (CAST(updated_at AS DATE) + 1)::TIMESTAMP AS seen_at
        FROM v GROUP BY id, CAST(updated_at AS DATE)),
ch AS (SELECT order_id, r.c AS customer_id, r.d AS order_date, r.s AS status, seen_at,
         lag(r.s) OVER (PARTITION BY order_id ORDER BY seen_at) AS prev,
         row_number() OVER (PARTITION BY order_id ORDER BY seen_at) AS rn
       FROM obs),
ver AS (SELECT * FROM ch WHERE rn = 1 OR status IS DISTINCT FROM prev)
"""

ORDERS_STATUS_SNAPSHOT_SQL = _OBSERVATIONS_SQL + """
SELECT order_id, customer_id, order_date, status,
       md5(order_id::VARCHAR || '|' || seen_at::VARCHAR) AS scd_id, seen_at AS updated_at, seen_at AS valid_from,
       lead(seen_at) OVER (PARTITION BY order_id ORDER BY seen_at) AS valid_to
FROM ver
"""

ORDERS_SNAPSHOT_CURRENT_SQL = _OBSERVATIONS_SQL + """
SELECT order_id, customer_id, order_date, status, seen_at AS valid_from
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY seen_at DESC) AS k FROM ver) WHERE k = 1
"""

ORDER_STATUS_TRANSITIONS_SQL = f"""
WITH h AS ({ORDERS_STATUS_SNAPSHOT_SQL}),
p AS (SELECT lag(status) OVER (PARTITION BY order_id ORDER BY valid_from) AS from_status, status AS to_status,
             lag(valid_from) OVER (PARTITION BY order_id ORDER BY valid_from) AS since, valid_from,
             row_number() OVER (PARTITION BY order_id ORDER BY valid_from) AS n
      FROM h)
SELECT from_status, to_status, count(*)::BIGINT AS n_transitions,
       avg((epoch(valid_from) - epoch(since)) / 86400.0) AS avg_days_in_status
FROM p WHERE n > 1 GROUP BY from_status, to_status
"""


ORDER_BACKLOG_SQL = f"""
WITH h AS ({ORDERS_STATUS_SNAPSHOT_SQL}),
c AS (SELECT unnest(generate_series(date_trunc('month', min(valid_from)), max(valid_from), INTERVAL 1 MONTH))::TIMESTAMP AS c FROM h)
SELECT c::DATE AS as_of, status, count(*)::BIGINT AS n_orders, avg(epoch(c) - epoch(valid_from)) / 86400 AS avg_days_in_status,
       min(valid_from) AS oldest_since
FROM c JOIN h ON valid_from <= c AND (valid_to IS NULL OR valid_to > c) GROUP BY c, status
"""


def _test_sql(t: Test) -> str:
    c = t.column
    if t.test == "unique":
        failures = (f"(SELECT count(*) FROM (SELECT {c} FROM {t.model} WHERE {c} IS NOT NULL "
                    f"GROUP BY {c} HAVING count(*) >= 2))")
    elif t.test == "not_null":
        failures = f"(SELECT count(*) FROM {t.model} WHERE {c} IS NULL)"
    elif t.test == "accepted_values":
        values = ", ".join(f"'{v}'" for v in t.values)
        failures = f"(SELECT count(*) FROM {t.model} WHERE {c} IS NOT NULL AND {c} NOT IN ({values}))"
    else:
        failures = (f"(SELECT count(*) FROM {t.model} m WHERE m.{c} IS NOT NULL AND NOT EXISTS "
                    f"(SELECT 1 FROM {t.to_model} p WHERE p.{t.to_column} = m.{c}))")
    return (f"SELECT '{t.model}' AS model, '{c}' AS column_name, '{t.test}' AS test, "
            f"{failures}::BIGINT AS failures, {failures} = 0 AS passed")


SHOP_DATA_TESTS_SQL = (
    f"WITH stg_customers AS ({STAGE_CUSTOMERS_SQL}), stg_orders AS ({STAGE_ORDERS_SQL}), "
    f"stg_payments AS ({STAGE_PAYMENTS_SQL}), customers AS ({CUSTOMER_PROFILE_SQL}), "
    f"orders AS ({ORDER_PAYMENT_BREAKDOWN_SQL}) "
    + " UNION ALL ".join(_test_sql(t) for t in SHOP_TESTS))
