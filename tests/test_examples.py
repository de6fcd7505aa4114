"""Worked examples with known answers, on small tables built by each test."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from lakeshore.operators.filters import filter_recent
from lakeshore.operators.aggregates import value_counts
from lakeshore.plans import activity, catalog, hr, payloads, shop


def _d(s):
    return dt.date.fromisoformat(s)


def test_interesting_films(spark):
    cinema = spark.createDataFrame(
        [(1, "War", "great 3D", 8.9), (2, "Science", "fiction", 8.5), (3, "irish", "boring", 6.2),
         (4, "Ice song", "Fantacy", 8.6), (5, "House card", "Interesting", 9.1),
         (7, "Grey", "Boring", 7.0), (9, "Blank", None, 7.5)],
        "id BIGINT, movie STRING, description STRING, rating DOUBLE")
    assert [r.id for r in catalog.interesting_films(cinema).collect()] == [5, 1]


def test_trip_cancellation_rates(spark):
    trips = spark.createDataFrame([
        (1, 1, 10, "completed", "2013-10-01"), (2, 2, 11, "cancelled_by_driver", "2013-10-01"),
        (3, 3, 12, "completed", "2013-10-01"), (4, 4, 13, "cancelled_by_client", "2013-10-01"),
        (5, 1, 10, "completed", "2013-10-02"), (6, 2, 11, "completed", "2013-10-02"),
        (7, 3, 12, "completed", "2013-10-02"), (8, 2, 12, "completed", "2013-10-03"),
        (9, 3, 10, "completed", "2013-10-03"), (10, 4, 13, "cancelled_by_driver", "2013-10-03")],
        "id INT, client_id INT, driver_id INT, status STRING, day STRING").withColumn(
        "request_at", F.to_date("day"))
    users = spark.createDataFrame(
        [(1, "No", "client"), (2, "Yes", "client"), (3, "No", "client"), (4, "No", "client"),
         (10, "No", "driver"), (11, "No", "driver"), (12, "No", "driver"), (13, "No", "driver")],
        "users_id INT, banned STRING, role STRING")
    out = {r.day: float(r.cancellation_rate)
           for r in catalog.cancellation_rate(trips, users, "2013-10-01", "2013-10-03").collect()}
    assert out == {_d("2013-10-01"): 0.33, _d("2013-10-02"): 0.0, _d("2013-10-03"): 0.5}


def test_rate_rounds_half_up(spark):
    trips = spark.createDataFrame([(1, 10, "cancelled" if i < 29 else "completed") for i in range(200)],
                                  "client_id INT, driver_id INT, status STRING").withColumn(
        "request_at", F.lit("2024-01-01").cast("date"))
    users = spark.createDataFrame([(1, None), (10, "no")], "users_id INT, banned STRING")
    assert float(catalog.cancellation_rate(trips, users, "2024-01-01", "2024-01-01").first()[1]) == 0.15


def test_daily_sales_windows(spark):
    rows = [(1, "2025-01-01", "North", 1, 100.0), (2, "2025-01-01", "North", 2, 150.0),
            (3, "2025-01-02", "North", 1, 200.0), (4, "2025-01-02", "North", 2, 50.0),
            (5, "2025-01-03", "North", 1, 120.0), (6, "2025-01-01", "South", 3, 80.0),
            (7, "2025-01-02", "South", 3, 90.0), (8, "2025-01-03", "South", 4, 300.0)]
    sales = spark.createDataFrame(rows, "sale_id BIGINT, d STRING, region STRING, customer_id BIGINT, amount DOUBLE") \
        .withColumn("sale_date", F.to_date("d")).drop("d")
    out = {r.sale_id: r for r in catalog.daily_sales_windows(sales).collect()}
    assert [out[i].row_num for i in range(1, 9)] == [2, 1, 3, 4, 5, 1, 2, 3]
    assert [out[i].running_total for i in range(1, 9)] == [100, 150, 300, 200, 420, 80, 170, 300]
    assert [out[i].region_day_total for i in range(1, 9)] == [250, 250, 250, 250, 120, 80, 90, 300]
    assert [out[i].change for i in range(1, 9)] == [100, 150, 100, -100, -80, 80, 10, 300]
    assert [round(out[i].moving_avg_3, 2) for i in range(1, 9)] == [100, 125, 150, 133.33, 123.33, 80, 85, 156.67]


def test_bucketed_windows_across_sparse_days(spark):
    # Many one-row days force the moving-average halo to reach two buckets back.
    rows = [(i, _d("2024-01-01") + dt.timedelta(days=i // 2), "R" if i % 3 else None, i % 4, float(i * 7 % 11))
            for i in range(40)]
    sales = spark.createDataFrame(rows, "sale_id BIGINT, sale_date DATE, region STRING, customer_id BIGINT, "
                                        "amount DOUBLE")
    got = {r.sale_id: (r.row_num, round(r.moving_avg_3, 9)) for r in catalog.daily_sales_windows(sales).collect()}
    from pyspark.sql import Window
    w = Window.partitionBy("region").orderBy(F.col("sale_date").asc_nulls_last(), "sale_id")
    w2 = Window.partitionBy("region").orderBy(F.col("sale_date").asc_nulls_last(), F.col("amount").desc(), "sale_id")
    plain = sales.select("sale_id", F.row_number().over(w2).alias("rn"),
                         F.avg("amount").over(w.rowsBetween(-2, 0)).alias("ma"))
    assert got == {r.sale_id: (r.rn, round(r.ma, 9)) for r in plain.collect()}


def test_session_event_counts(spark):
    sessions = spark.createDataFrame(
        [(1, 1, ["view", "click", "view"]), (1, 2, ["view", "purchase"]), (2, 3, ["click", "view"]),
         (3, 4, []), (4, 5, ["view"])], "user_id INT, session_id INT, event_types ARRAY<STRING>")
    got = sorted(tuple(r) for r in activity.user_event_counts(sessions).collect())
    assert got == [(1, 5, 1), (2, 2, 1), (4, 1, 0)]


def test_flatten_payloads_example(spark):
    # Made-up payloads in the landed order-document shape.
    docs = [(1, '{"order_id": 1, "customer": {"id": 101, "name": "Alice"}, '
                '"items": [{"sku": "A", "qty": 2, "price": 10.0}, {"sku": "B", "qty": 1, "price": 6.0}], "total": 26.0}'),
            (2, '{"order_id": 2, "customer": {"id": 102, "name": "Bob"}, '
                '"items": [{"sku": "C", "qty": 1, "price": 10.5}], "total": "10.50"}'),
            (3, '{"order_id": 3, "customer": {"id": 101, "name": "Alice"}, '
                '"items": [{"sku": "A", "qty": 1, "price": 21.0}], "total": 21}')]
    df = spark.createDataFrame(docs, "order_id BIGINT, raw_payload STRING")
    got = sorted(tuple(r) for r in payloads.flatten_order_payloads(df).collect())
    assert got == [(1, "Alice", 101, 26.0), (2, "Bob", 102, 10.5), (3, "Alice", 101, 21.0)]
    msgs = [r.message for r in payloads.payload_item_messages(df).orderBy("order_id", "item_index").collect()]
    assert msgs == ["Alice ordered 2 x A", "Alice ordered 1 x B", "Bob ordered 1 x C", "Alice ordered 1 x A"]


def test_recent_window_and_null_groups(spark):
    df = spark.createDataFrame([("a", _d("2025-01-01")), ("a", _d("2024-01-02")), (None, _d("2024-01-01"))],
                               "k STRING, d DATE")
    kept = {r.d for r in filter_recent(df, "d", 365).collect()}
    assert kept == {_d("2025-01-01"), _d("2024-01-02")}
    counts = {r.k: r["count"] for r in value_counts(df, "k").collect()}
    assert counts == {"a": 2, None: 1}
    assert {r.k for r in value_counts(df, "k", drop_null=True).collect()} == {"a"}


def test_customer_without_orders(spark):
    customers = spark.createDataFrame([(1, "A", "B"), (2, "C", "D")], "id BIGINT, first_name STRING, last_name STRING")
    orders = spark.createDataFrame([(10, 1, _d("2024-01-01"), "placed", dt.datetime(2024, 1, 1))],
                                   "id BIGINT, user_id BIGINT, order_date DATE, status STRING, updated_at TIMESTAMP")
    payments = spark.createDataFrame([(100, 10, "coupon", 500)],
                                     "id BIGINT, order_id BIGINT, payment_method STRING, amount INT")
    c, o, p = shop.stage_customers(customers), shop.stage_orders(orders), shop.stage_payments(payments)
    prof = {r.customer_id: r for r in shop.customer_profile(c, o, p).collect()}
    mart = {r.customer_id: r for r in shop.customer_lifetime_value(c, o, p).collect()}
    assert prof[2].number_of_orders is None and prof[2].customer_lifetime_value is None
    assert (mart[2].total_orders, float(mart[2].lifetime_value)) == (0, 0.0)
    assert (mart[1].total_orders, float(mart[1].lifetime_value)) == (1, 5.0)


def test_rollup_multiplies_department_and_salary_rows(spark):
    emp = spark.createDataFrame([(1, _d("1970-01-01"), "A", "B", "M", _d("2000-01-01"))],
                                "emp_no BIGINT, birth_date DATE, first_name STRING, last_name STRING, gender STRING, "
                                "hire_date DATE")
    depts = spark.createDataFrame([("d1", "One"), ("d2", "Two")], "dept_no STRING, dept_name STRING")
    de = spark.createDataFrame([(1, "d1", _d("2000-01-01"), _d("2005-01-01")), (1, "d2", _d("2005-01-01"),
                                                                              _d("9999-01-01"))],
                               "emp_no BIGINT, dept_no STRING, from_date DATE, to_date DATE")
    sal = spark.createDataFrame([(1, s, _d(f"200{i}-01-01"), _d(f"200{i + 1}-01-01")) for i, s in
                                 enumerate([100, 120, 90])], "emp_no BIGINT, salary INT, from_date DATE, to_date DATE")
    r = hr.employee_rollup(emp, depts, de, sal).first()
    assert (r.salary_records, r.departments_worked, r.first_dept_no, r.salary_growth) == (6, 2, "d1", 30)
    assert hr.employee_history(emp, depts, de, sal).count() == 6


def test_bucketed_customer_measures_match_plain_windows(spark):
    from pyspark.sql import Window
    rows = [(i, _d("2024-01-01") + dt.timedelta(days=(i * 5) % 9) if i % 7 else None, "R", i % 3 if i % 11 else None,
             float((i * 13) % 17) if i % 5 else None) for i in range(60)]
    sales = spark.createDataFrame(rows, "sale_id BIGINT, sale_date DATE, region STRING, customer_id BIGINT, "
                                        "amount DOUBLE")
    got = {r.sale_id: (r.running_total, r.change) for r in catalog.daily_sales_windows(sales).collect()}
    w = Window.partitionBy("customer_id").orderBy(F.col("sale_date").asc_nulls_last(), "sale_id")
    plain = sales.select("sale_id", F.sum("amount").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("rt"),
                         (F.col("amount") - F.coalesce(F.lag("amount").over(w), F.lit(0.0))).alias("ch"))
    assert got == {r.sale_id: (r.rt, r.ch) for r in plain.collect()}
