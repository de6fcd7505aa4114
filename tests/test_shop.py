"""Shop staging, models and marts against their expected-result SQL, on regular and
odd (nulls, repeats, repeated keys) tables."""

from __future__ import annotations

import pytest

from lakeshore.plans import shop
from tests.oracle import check_against_sql

SHOP = ["raw_customers", "raw_orders", "raw_payments"]

CASES = [
    (shop.stage_customers_job, shop.STAGE_CUSTOMERS_SQL),
    (shop.stage_orders_job, shop.STAGE_ORDERS_SQL),
    (shop.stage_payments_job, shop.STAGE_PAYMENTS_SQL),
    (shop.customer_lifetime_value_job, shop.CUSTOMER_LIFETIME_VALUE_SQL),
    (shop.customer_profile_job, shop.CUSTOMER_PROFILE_SQL),
    (shop.order_payment_breakdown_job, shop.ORDER_PAYMENT_BREAKDOWN_SQL),
    (shop.daily_orders_job, shop.DAILY_ORDERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_shop_matches_expected_sql(spark, request, which, job, sql):
    source = request.getfixturevalue(which)
    check_against_sql(job(spark, source), sql, source, SHOP)


def test_lifetime_value_law(spark, odd_dir):
    s = shop.stage_shop(spark, odd_dir)
    mart = shop.customer_lifetime_value(s.customers, s.orders, s.payments)
    total = mart.agg({"total_orders": "sum"}).first()[0]
    known = s.orders.join(s.customers, "customer_id", "left_semi").count()
    assert total == known


def test_breakdown_rules(spark):
    # Made-up orders: one paid 10.00 by coupon, one unpaid, one with a NULL amount.
    orders = spark.createDataFrame(
        [(1, 7, None, "placed"), (2, 7, None, "placed"), (3, 8, None, "shipped")],
        "order_id BIGINT, customer_id BIGINT, order_date DATE, status STRING")
    payments = spark.createDataFrame(
        [(10, 1, "coupon", 1000), (11, 3, "coupon", None), (12, 3, "paypal", 500)],
        "id BIGINT, order_id BIGINT, payment_method STRING, amount INT")
    out = {r.order_id: r for r in shop.order_payment_breakdown(orders, shop.stage_payments(payments)).collect()}
    assert [float(out[1][c]) for c in ("credit_card_amount", "coupon_amount", "bank_transfer_amount",
                                       "gift_card_amount", "amount")] == [0, 10.0, 0, 0, 10.0]
    assert all(out[2][c] is None for c in ("credit_card_amount", "coupon_amount", "amount"))
    # the paypal row adds 0 to coupon_amount and the NULL coupon amount is skipped
    assert float(out[3].coupon_amount) == 0 and float(out[3].amount) == 5.0
