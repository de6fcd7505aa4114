"""Physical plans: filters reach the Parquet scan and scans read only the columns
a job needs."""

from __future__ import annotations

from lakeshore.functions.json import allow_repeated_names
from lakeshore.plans import hr, payloads, police, shop


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_column_pruning(spark, sf_mid):
    assert "ReadSchema: struct<violation:string>" in _plan(police.stop_violation_counts_job(spark, sf_mid))
    flat = _plan(payloads.flatten_order_payloads_job(spark, sf_mid))
    assert "ReadSchema: struct<order_id:bigint,raw_payload:string>" in flat
    s = shop.stage_shop(spark, sf_mid)
    clv = _plan(shop.customer_lifetime_value(s.customers, s.orders, s.payments))
    assert "status" not in clv.split("raw_orders.parquet")[1].split("\n")[0]


def test_open_row_filter_reaches_the_scan(spark, sf_mid):
    plan = _plan(hr.department_salary_benchmark_job(spark, sf_mid))
    assert plan.count("EqualTo(to_date,9999-01-01)") == 2


def test_payloads_are_cut_once(spark):
    """The payloads are made up for the test: repeated ids, missing ones, and objects without a list of items."""
    allow_repeated_names(spark)
    rows = [(1, '{"items": [{"p": 5.0}]}'), (1, '{"items": [{"p": 5.0}]}'), (2, None), (3, '{"a": 1}'), (4, '{"items": null}'), (None, '{"items": "1.0"}')]
    kinds = payloads.payload_json_kinds(spark.createDataFrame(rows, "order_id long, raw_payload string"))
    assert _plan(kinds).count("get_json_object") == 1
    assert sorted(map(tuple, kinds.collect()), key=str) == sorted([
        (1, "OBJECT", '[{"p":5.0}]', 1), (1, "OBJECT", '[{"p":5.0}]', 1), (2, None, None, None), (3, "OBJECT", None, None),
        (4, "OBJECT", "null", None), (None, "OBJECT", '"1.0"', None)], key=str)
