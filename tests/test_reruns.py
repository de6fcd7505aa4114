"""Jobs that keep state, run again with new data, nothing new, or the driver in another time zone; and values that
once broke a job. All rows here are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from lakeshore.functions.json import allow_repeated_names
from lakeshore.operators.windows import moving_average_bucketed
from lakeshore.operators.warehouse import Scd2Table
from lakeshore.plans import shop_warehouse as sw
from lakeshore.plans.payloads import flatten_order_payloads, payload_json_kinds
from lakeshore.plans.shop import daily_orders, stage_orders
from lakeshore.sources.raw import SCHEMAS
from lakeshore.sources.warehouse import Warehouse
from lakeshore.streaming import stream_daily_orders
from lakeshore.streaming.loads import vacuum_daily_orders

FEED = [(1, 1, "2024-01-01", "placed", "2024-01-01 23:30:00"), (2, 2, "2024-01-01", "placed", "2024-01-02 08:00:00"),
        (1, 1, "2024-01-01", "shipped", "2024-01-05 00:10:00"), (1, 1, "2024-01-01", "completed", "2024-02-06 08:00:00"),
        (3, 1, "2024-02-06", None, "2024-02-06 09:00:00"), (1, 1, "2024-01-01", "returned", "2024-03-07 08:00:00"),
        (3, 1, "2024-02-06", "placed", "2024-03-31 23:59:00")]


def folder():
    return tempfile.mkdtemp(prefix="lakeshore-reruns-", dir="/tmp")


def feed(spark, rows):
    return spark.createDataFrame(rows, "id long, user_id long, order_date string, status string, updated_at string").select(
        "id", "user_id", F.col("order_date").cast("date").alias("order_date"), "status", F.col("updated_at").cast("timestamp").alias("updated_at"))


def land(spark, rows):
    source = folder()
    feed(spark, rows).write.parquet(f"{source}/raw_orders.parquet")
    return source


def texts(df):
    return sorted(map(str, (tuple(r) for r in df.select(*[F.col(c).cast("string") for c in df.columns]).collect())))


@pytest.fixture(params=["UTC", "Asia/Tokyo"])
def driver_zone(request):
    before = os.environ.get("TZ")
    os.environ["TZ"] = request.param
    time.tzset()
    yield
    if before is None:
        del os.environ["TZ"]
    else:
        os.environ["TZ"] = before
    time.tzset()


def test_snapshot_makes_missed_runs(spark, driver_zone):
    kept = Warehouse(spark, root=folder())
    for part in (2, 3, len(FEED), len(FEED)):
        got = texts(sw.orders_status_snapshot_job(spark, land(spark, FEED[:part]), kept))
    assert got == texts(sw.orders_status_snapshot_job(spark, land(spark, FEED)))
    assert len(got) == 7 and sum("returned" in r for r in got) == 1
    current = sw.orders_snapshot_current_job(spark, land(spark, FEED), kept)
    assert {(r.order_id, r.status) for r in current.collect()} == {(1, "returned"), (2, "placed"), (3, "placed")}


def test_incremental_mart_makes_new_runs_only(spark, driver_zone):
    root = folder()
    old = [(9, 1, "2022-05-01", "placed", "2022-05-01 08:00:00")]
    kept = Warehouse(spark, root=root)
    sw.daily_orders_incremental_job(spark, land(spark, old + FEED[:3]), kept)

    def files():
        top = f"{root}/marts/daily_orders_incremental"
        return {f: os.stat(f"{d}/{f}").st_mtime_ns for d, _, names in os.walk(top) for f in names if "part_period=2022" in d}

    before = files()
    got = texts(sw.daily_orders_incremental_job(spark, land(spark, old + FEED), kept))
    assert got == texts(sw.daily_orders_incremental_job(spark, land(spark, old + FEED)))
    assert before and files() == before
    assert texts(sw.daily_orders_incremental_job(spark, land(spark, old + FEED), kept)) == got and files() == before


@pytest.mark.parametrize("merge_batches", [16, 2])
def test_stream_survives_any_batch(spark, merge_batches):
    rows = [(1, 1, "2023-05-01", "placed", "2023-05-01 08:00:00"), (2, 2, None, "placed", "2023-05-02 08:00:00")]
    batches = [rows, rows, [], [(1, 1, "2024-01-01", "placed", "2024-01-01 08:00:00"), (2, 2, "2024-01-01", "placed", "2024-01-01 08:00:00")],
               [(3, 1, "2023-06-01", "placed", "2024-02-01 08:00:00"), (4, None, None, "placed", "2024-02-01 08:00:00")], rows]
    root, seen, removed = folder(), [], []
    for batch in batches:
        feed(spark, batch).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        seen += batch
        got = stream_daily_orders(spark, f"{root}/landing", f"{root}/state", f"{root}/checkpoint", schema=SCHEMAS["raw_orders"],
                                  merge_batches=merge_batches)
        assert texts(got) == texts(daily_orders(stage_orders(feed(spark, seen))))
        removed += vacuum_daily_orders(spark, f"{root}/state", float("inf"))
        assert vacuum_daily_orders(spark, f"{root}/state", float("inf")) == []
    assert any("/latest/new=" in path for path in removed) == (merge_batches == 2)


KINDS = [('{"items": [1]} trailing', "INVALID", None, None), ('{"a":1}{"b":2}', "INVALID", None, None), ("1,2", "INVALID", None, None),
         ("", "INVALID", None, None), ('1,"~end"', "INVALID", None, None), ('{"a":1,"a":2,"items":[]}', "OBJECT", "[]", 0),
         ('{"items": [ {"p": 15.790, "q": 1e3, "s": "a 1.50 \\" 2.0"}, -0.0 ]}', "OBJECT", '[{"p":15.790,"q":1e3,"s":"a 1.50 \\" 2.0"},-0.0]', 2),
         ('{"items": null}', "OBJECT", "null", None), ('{"items": "[1,2]"}', "OBJECT", '"[1,2]"', None), ('{"items": 5.0}', "OBJECT", "5.0", None),
         ('{"x": 1}', "OBJECT", None, None), ("[1]", "ARRAY", None, None), (" 1.5 ", "DOUBLE", None, None), ("null", "NULL", None, None), (None, None, None, None)]


def test_json_kinds_and_fragments(spark):
    allow_repeated_names(spark)
    df = spark.createDataFrame([(i, k[0]) for i, k in enumerate(KINDS)], "order_id long, raw_payload string")
    got = [tuple(r)[1:] for r in payload_json_kinds(df).orderBy("order_id").collect()]
    assert got == [k[1:] for k in KINDS]
    bad = spark.createDataFrame([(1, '{"total": 5} x')], "order_id long, raw_payload string")
    assert flatten_order_payloads(bad).first().total_amount is None


def test_moving_average_of_nulls(spark):
    df = spark.createDataFrame([("a", 1, i, v) for i, v in enumerate([None, None, None, 4.0, 2.0])], "r string, d int, i int, v double")
    got = moving_average_bucketed(df, ["r"], "d", [F.col("i")], "v").orderBy("i").collect()
    assert [r.moving_avg for r in got] == [None, None, None, 4.0, 3.0]


def test_open_versions_are_joined_only_with_closed_ones(spark):
    history = Scd2Table(spark, folder(), "id", ["status"], ["status"])
    history.run(spark.createDataFrame([(1, "placed"), (2, None), (None, "placed")], "id long, status string"), "2024-01-01")
    assert "Join" not in history.current()._jdf.queryExecution().executedPlan().toString()
    history.run(spark.createDataFrame([(1, "shipped"), (2, None)], "id long, status string"), "2024-01-02")
    assert sorted(map(str, ((r.id, r.status) for r in history.current().collect()))) == ["(1, 'shipped')", "(2, None)", "(None, 'placed')"]
    assert history.history().count() == 4
