"""Activity, backlog, concurrency and baskets over whole tables, against reference SQL."""

from __future__ import annotations

import pytest

from lakeshore.plans import activity, episodes, hr, payloads, shop_analysis, shop_warehouse, workforce
from lakeshore.sources.warehouse import Warehouse
from tests.oracle import check_against_sql
from tests.test_reruns import folder, texts

CASES = [
    (shop_analysis.active_customers_job, shop_analysis.ACTIVE_CUSTOMERS_SQL, ["raw_orders"]),
    (shop_warehouse.order_backlog_job, shop_warehouse.ORDER_BACKLOG_SQL, ["raw_orders"]),
    (episodes.episode_concurrency_job, episodes.EPISODE_CONCURRENCY_SQL, ["episodes"]),
    (activity.user_sessions_job, activity.USER_SESSIONS_SQL, ["events"]),
    (workforce.employee_timeline_job, workforce.EMPLOYEE_TIMELINE_SQL, ["dept_emp", "titles", "salaries"]),
    (payloads.load_payloads_job, payloads.LOAD_PAYLOADS_SQL, ["order_payloads"]),
    (payloads.products_bought_together_job, payloads.PRODUCTS_BOUGHT_TOGETHER_SQL, ["order_payloads"]),
]


@pytest.mark.parametrize("job,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql, tables):
    source = request.getfixturevalue(which)
    check_against_sql(job(spark, source), sql, source, tables)


def test_payload_tables_hold_every_order_once(spark, odd_dir):
    wh = Warehouse(spark, root=folder())
    first = texts(payloads.load_payloads_job(spark, odd_dir, wh))
    assert first == texts(payloads.load_payloads_job(spark, odd_dir, wh))
    assert wh.read("intake", "orders").count() + wh.read("intake", "quarantine").count() == len(first)


def test_items_named_twice_are_the_same_everywhere(spark):
    """Made up for the test: an object that names its items twice, with one item and then two."""
    twice = spark.createDataFrame([(1, '{"items": [{"sku": "a"}], "items": [{"sku": "b"}, {"sku": "c"}]}')], "order_id long, raw_payload string")
    payloads.allow_repeated_names(spark)
    assert payloads.payload_json_kinds(twice).first().n_items == payloads.payload_line_items(twice).count() == 2


def test_timelines_are_built_in_tasks_of_bounded_size(spark, monkeypatch):
    held = spark.range(300).selectExpr("id emp_no", "'d1' dept_no", "'Engineer' title", "100 salary", "date'2020-01-01' from_date", "date'2021-01-01' to_date")
    monkeypatch.setattr(hr, "ROWS_PER_TASK", 100)
    timeline = workforce.employee_timeline(*(held.select("emp_no", c, "from_date", "to_date") for c in ("dept_no", "title", "salary")))
    assert timeline.rdd.getNumPartitions() == 10
    assert timeline.count() == 300
