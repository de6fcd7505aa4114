"""Incremental marts, type-2 history, data checks and surrogate keys.

The catch-up computations are checked against the same runs made one by one.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from lakeshore.operators.warehouse import Scd2Table, assign_keys, incremental_refresh, scd2_from_observations
from lakeshore.plans import shop_warehouse as sw
from lakeshore.plans.shop import daily_orders, stage_orders
from lakeshore.sources.raw import SCHEMAS, read_table
from tests.oracle import assert_same_rows, check_against_sql

SHOP = ["raw_customers", "raw_orders", "raw_payments"]


def _folder() -> str:
    return tempfile.mkdtemp(prefix="lakeshore-wh-", dir="/tmp")


def _orders(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["raw_orders"])


def _d(s):
    return dt.date.fromisoformat(s)


def _t(s):
    return dt.datetime.fromisoformat(s)


def _rows(df):
    rows = df.select("order_date", "daily_order_count", "unique_customers").collect()
    return sorted((tuple(r) for r in rows), key=lambda r: (r[0] is None, r[0] or dt.date.min))


def test_high_water_boundary(spark):
    # Made-up orders: the target is loaded up to day 5; new rows arrive for days 4, 5 and 6.
    target = _folder() + "/daily"
    first = _orders(spark, [(1, 10, _d("2024-01-04"), "placed", _t("2024-01-04 10:00:00")),
                            (2, 11, _d("2024-01-05"), "placed", _t("2024-01-05 10:00:00"))])
    incremental_refresh(spark, target, stage_orders(first), daily_orders, "order_date")
    more = first.unionByName(_orders(spark, [
        (3, 12, _d("2024-01-04"), "placed", _t("2024-01-06 10:00:00")),
        (4, 13, _d("2024-01-05"), "placed", _t("2024-01-06 11:00:00")),
        (5, 14, _d("2024-01-06"), "placed", _t("2024-01-06 12:00:00"))]))
    out = _rows(incremental_refresh(spark, target, stage_orders(more), daily_orders, "order_date"))
    assert out == [(_d("2024-01-04"), 1, 1), (_d("2024-01-05"), 2, 2), (_d("2024-01-06"), 1, 1)]
    again = _rows(incremental_refresh(spark, target, stage_orders(more), daily_orders, "order_date"))
    assert again == out
    full = incremental_refresh(spark, target, stage_orders(more), daily_orders, "order_date", full_refresh=True)
    assert _rows(full) == _rows(daily_orders(stage_orders(more)))


def _sequential_monthly(spark, raw, m0, runs):
    target = _folder() + "/seq"
    out = None
    for j in range(1, runs + 1):
        y, m = divmod(m0.month - 1 + j, 12)
        cutoff = dt.datetime(m0.year + y, m + 1, 1)
        out = _rows(incremental_refresh(spark, target, stage_orders(raw.where(F.col("updated_at") < F.lit(cutoff))),
                                        daily_orders, "order_date"))
    return out


def test_catch_up_equals_monthly_runs_made_up(spark):
    # Made-up change feed: a date that moves back, a late version for an old date,
    # a NULL date, repeated rows and a month without changes.
    rows = [(1, 1, _d("2024-01-10"), "placed", _t("2024-01-10 08:00:00")),
            (1, 1, _d("2024-01-10"), "placed", _t("2024-01-10 08:00:00")),
            (2, 2, None, "placed", _t("2024-01-11 08:00:00")),
            (3, None, _d("2024-02-20"), "placed", _t("2024-02-20 08:00:00")),
            (3, None, _d("2024-02-02"), "shipped", _t("2024-03-05 08:00:00")),
            (4, 4, _d("2024-01-15"), "shipped", _t("2024-04-02 08:00:00")),
            (5, 5, _d("2024-05-01"), "placed", _t("2024-05-01 08:00:00")),
            (6, 1, _d("2024-05-01"), None, _t("2024-06-30 23:59:59")),
            (2, 2, _d("2024-06-15"), "shipped", _t("2024-07-01 00:00:00"))]
    raw = _orders(spark, rows)
    m0, runs = sw.monthly_cutoffs(raw)
    for k in range(1, runs + 1):
        expected = _sequential_monthly(spark, raw, m0, k)
        assert _rows(sw.daily_orders_after_runs(raw, m0, k)) == expected, k


def test_catch_up_equals_monthly_runs_on_odd_slice(spark, odd_dir):
    raw = read_table(spark, odd_dir, "raw_orders").where(F.col("updated_at") < F.lit("2018-07-01"))
    m0, runs = sw.monthly_cutoffs(raw)
    assert _rows(sw.daily_orders_after_runs(raw, m0, runs)) == _sequential_monthly(spark, raw, m0, runs)


def test_incremental_job_last_run_is_real(spark, sf_mid):
    out = sw.daily_orders_incremental_job(spark, sf_mid)
    raw = read_table(spark, sf_mid, "raw_orders")
    m0, runs = sw.monthly_cutoffs(raw)
    assert _rows(out) == _rows(sw.daily_orders_after_runs(raw, m0, runs))
    full = sw.daily_orders_incremental_job(spark, sf_mid, full_refresh=True)
    assert _rows(full) == _rows(daily_orders(stage_orders(raw)))


def _src(spark, rows):
    return spark.createDataFrame(rows, "order_id BIGINT, customer_id BIGINT, order_date DATE, status STRING")


def test_snapshot_versions_and_rules(spark):
    # Made-up snapshots: key 1 changes status, key 2 changes only its date,
    # key 3 disappears from the source, key 4 is new on the second run.
    t = Scd2Table(spark, _folder() + "/snap", "order_id", sw.SNAPSHOT_COLUMNS, ["status"])
    t.run(_src(spark, [(1, 1, _d("2024-01-01"), "placed"), (2, 2, _d("2024-01-01"), "placed"),
                       (3, 3, _d("2024-01-01"), "placed")]), "2024-01-02 00:00:00")
    t.run(_src(spark, [(1, 1, _d("2024-01-01"), "shipped"), (2, 2, _d("2024-01-09"), "placed"),
                       (4, 4, _d("2024-01-02"), None)]), "2024-01-03 00:00:00")
    h = t.history()
    counts = {r.order_id: r["count"] for r in h.groupBy("order_id").count().collect()}
    assert counts == {1: 2, 2: 1, 3: 1, 4: 1}
    assert h.where("valid_to IS NULL").groupBy("order_id").count().where("count > 1").count() == 0
    assert t.run(_src(spark, [(1, 1, _d("2024-01-01"), "shipped")]), "2024-01-03 00:00:00") == 0
    assert t.history().count() == h.count()
    with pytest.raises(ValueError):
        t.run(_src(spark, [(1, 1, None, "x")]), "2024-01-01 00:00:00")
    with pytest.raises(ValueError):
        t.run(_src(spark, [(1, 1, None, "x"), (1, 1, None, "y")]), "2024-01-05 00:00:00")


def test_snapshot_catch_up_equals_daily_runs(spark, odd_dir):
    full = read_table(spark, odd_dir, "raw_orders")
    days = sorted(r.seen_at for r in sw.daily_observations(full).select("seen_at").distinct().collect())
    raw = full.where(F.col("updated_at") < F.lit(days[11]))
    obs = sw.daily_observations(raw)
    cutoffs = sorted(r.seen_at for r in obs.select("seen_at").distinct().collect())
    assert len(cutoffs) == 12
    t = Scd2Table(spark, _folder() + "/daily", "order_id", sw.SNAPSHOT_COLUMNS, ["status"])
    for c in cutoffs:
        t.run(stage_orders(raw.where(F.col("updated_at") < F.lit(c))), c)
    cols = ["order_id", "customer_id", "order_date", "status", "scd_id", "updated_at", "valid_from", "valid_to"]
    seq = sorted(tuple(r) for r in t.history().select(*cols).collect())
    once = sorted(tuple(r) for r in scd2_from_observations(obs, "order_id", sw.SNAPSHOT_COLUMNS, ["status"],
                                                           "seen_at").select(*cols).collect())
    assert seq == once


CHECKS = [
    (sw.duplicate_payment_ids_job, sw.DUPLICATE_PAYMENT_IDS_SQL),
    (sw.orders_missing_customer_job, sw.ORDERS_MISSING_CUSTOMER_SQL),
    (sw.unaccepted_shop_values_job, sw.UNACCEPTED_SHOP_VALUES_SQL),
    (sw.orphan_payments_job, sw.ORPHAN_PAYMENTS_SQL),
    (sw.assign_order_keys_job, sw.ASSIGN_ORDER_KEYS_SQL),
    (sw.orders_status_snapshot_job, sw.ORDERS_STATUS_SNAPSHOT_SQL),
    (sw.orders_snapshot_current_job, sw.ORDERS_SNAPSHOT_CURRENT_SQL),
    (sw.order_status_transitions_job, sw.ORDER_STATUS_TRANSITIONS_SQL),
    (sw.shop_data_tests_job, sw.SHOP_DATA_TESTS_SQL),
]


@pytest.mark.parametrize("job,sql", CHECKS, ids=[c[0].__name__ for c in CHECKS])
def test_checks_match_expected_sql(spark, odd_dir, job, sql):
    check_against_sql(job(spark, odd_dir), sql, odd_dir, SHOP)


def test_row_counts(spark, odd_dir):
    from lakeshore.sources.raw import RAW_TABLES
    check_against_sql(sw.table_row_counts_job(spark, odd_dir), sw.TABLE_ROW_COUNTS_SQL, odd_dir, RAW_TABLES)


def test_keys_are_consecutive_in_order(spark):
    rows = [(i, _d("2024-01-01") + dt.timedelta(days=i % 3) if i % 5 else None) for i in range(40, 0, -1)]
    df = spark.createDataFrame(rows, "order_id BIGINT, order_date DATE")
    out = assign_keys(df, "order_date", "order_id", start=100, block_size=4, sk_col="order_sk").collect()
    expected = sorted(rows, key=lambda r: (r[1] is None, r[1] or dt.date.min, r[0]))
    got = sorted(out, key=lambda r: r.order_sk)
    assert [r.order_sk for r in got] == list(range(100, 140))
    assert [r.order_id for r in got] == [r[0] for r in expected]


def test_data_tests_report(spark, odd_dir):
    report = {(r.model, r.column_name, r.test): r for r in sw.shop_data_tests_job(spark, odd_dir).collect()}
    assert len(report) == 20
    assert report[("stg_orders", "order_id", "unique")].passed
    assert not report[("orders", "customer_id", "not_null")].passed
    from tests.oracle import duck_rows
    _, rows = duck_rows("SELECT count(*) FROM (" + sw.ORPHAN_PAYMENTS_SQL + ")", odd_dir, SHOP)
    assert report[("stg_payments", "payment_method", "accepted_values")].failures > 0
    assert rows[0][0] >= 0


def test_warehouse_build_is_idempotent(spark, odd_dir):
    from lakeshore.sources.warehouse import Warehouse
    wh = Warehouse(spark, root=_folder())
    first = sorted(tuple(r) for r in sw.shop_warehouse_build_job(spark, odd_dir, wh).collect())
    snap = Scd2Table(spark, wh.path("snapshots", "orders_snapshot"), "order_id", sw.SNAPSHOT_COLUMNS, ["status"])
    versions = snap.history().count()
    second = sorted(tuple(r) for r in sw.shop_warehouse_build_job(spark, odd_dir, wh).collect())
    assert first == second and snap.history().count() == versions
    assert_same_rows(first, second)


def test_layered_star_fact_matches_brute_force(spark, odd_dir):
    from lakeshore.sources.warehouse import Warehouse
    wh = Warehouse(spark, root=_folder())
    fact = sw.layered_star_build_job(spark, odd_dir, wh)
    payments = read_table(spark, odd_dir, "raw_payments").distinct()
    orders = read_table(spark, odd_dir, "raw_orders").select("id").distinct()
    expected = payments.join(orders, payments.order_id == orders.id, "left_semi").count()
    assert fact.count() == expected
    assert fact.where("order_sk IS NULL").count() == 0
    versions = sw.Scd2Table(spark, wh.path("mart", "dim_order"), "order_id", ["customer_id", "order_date", "status"],
                            ["status", "customer_id"]).history()
    assert versions.groupBy("order_id").count().where("count > 1").count() > 0
    current = versions.where("valid_to IS NULL").select("order_id", "scd_id")
    assert fact.join(current, "order_id").where("order_sk <> scd_id").count() == 0
    assert fact.groupBy("payment_id").count().where("count > 1").count() == 0
