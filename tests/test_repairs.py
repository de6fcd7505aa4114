"""Marts that are repaired, keys that last, history that is merged on read, and jobs on empty tables. All rows here are made up for the test."""

from __future__ import annotations

import ast
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lakeshore.operators.warehouse import Scd2Table, repair_dates, write_period_partitions, year_key
from lakeshore.plans import hr
from lakeshore.plans import shop_warehouse as sw
from lakeshore.plans.shop import daily_orders, stage_orders
from lakeshore.sources.raw import read_table
from lakeshore.sources.warehouse import Warehouse
from tests.oracle import check_against_sql
from tests.test_reruns import FEED, folder, land, texts


@pytest.fixture(scope="module")
def empty_dir(spark, odd_dir):
    """The landed tables without any row."""
    path = tempfile.mkdtemp(prefix="lakeshore-empty-", dir="/tmp")
    for name in os.listdir(odd_dir):
        spark.read.parquet(f"{odd_dir}/{name}").limit(0).write.parquet(f"{path}/{name}")
    return path


@pytest.mark.parametrize("job", [
    hr.salary_date_lookup_job, sw.daily_orders_incremental_job, sw.orders_status_snapshot_job, sw.orders_snapshot_current_job,
    sw.repair_daily_orders_job, sw.order_key_register_job, sw.layered_star_build_job, sw.shop_warehouse_build_job], ids=lambda job: job.__name__)
def test_jobs_on_empty_tables(spark, empty_dir, odd_dir, job):
    empty = job(spark, empty_dir)
    assert empty.collect() == [] and empty.columns == job(spark, odd_dir).columns


def by_date(rows):
    return {date: rest for date, *rest in map(ast.literal_eval, rows)}


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_repaired_mart_equals_the_daily_orders(spark, request, which):
    source, wh = request.getfixturevalue(which), Warehouse(spark, root=folder())
    stored = by_date(texts(sw.daily_orders_incremental_job(spark, source, wh)))
    truth = texts(daily_orders(stage_orders(read_table(spark, source, "raw_orders"))))
    report, true = by_date(texts(sw.repair_daily_orders_job(spark, source, wh))), by_date(truth)
    assert report == {d: [*stored.get(d, [None] * 2), *true.get(d, [None] * 2)] for d in stored.keys() | true.keys() if stored.get(d) != true.get(d)}
    assert report and texts(sw.daily_orders_incremental_job(spark, source, wh)) == truth
    assert sw.repair_daily_orders_job(spark, source, wh).count() == 0


def test_repair_touches_stale_periods_only(spark):
    """A wrong row, a missing date, one that should be gone and leaves its year empty, and a year that is right."""
    target = folder() + "/mart"

    def make(rows):
        return spark.createDataFrame(rows, "d string, n long").select(F.col("d").cast("date").alias("d"), "n")

    def files():
        return {f for f in os.listdir(f"{target}/part_period=2020") if f.endswith("parquet")}

    write_period_partitions(make([("2020-01-01", 1), ("2021-01-01", 2), ("2022-01-01", 3), (None, 4)]).withColumn(
        "part_period", year_key(F.col("d"))), target, "part_period")
    before = files()
    truth = make([("2020-01-01", 1), ("2021-01-01", 5), ("2021-02-01", 6), (None, 7)])
    report = repair_dates(spark, target, truth, "d")
    assert texts(report) == sorted(map(str, [("2021-01-01", "2", "5"), ("2021-02-01", None, "6"), ("2022-01-01", "3", None), (None, "4", "7")]))
    assert texts(spark.read.parquet(target).select("d", "n")) == texts(truth) and files() == before
    assert repair_dates(spark, target, truth, "d").count() == 0


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_order_keys(spark, request, which):
    source = request.getfixturevalue(which)
    check_against_sql(sw.order_key_register_job(spark, source), sw.ORDER_KEY_REGISTER_SQL, source, ["raw_orders"])


def test_later_loads_keep_order_keys(spark):
    wh = Warehouse(spark, root=folder())
    for part in (2, 4, 4, len(FEED)):
        got = texts(sw.order_key_register_job(spark, land(spark, FEED[:part]), wh))
    assert got == texts(sw.order_key_register_job(spark, land(spark, FEED)))
    assert [ast.literal_eval(r)[1] for r in got] == ["1", "2", "3"]


def test_history_run_writes_its_changes_only(spark):
    """A hundred keys; then runs that change two, none and three of them. The fourth run merges."""
    table = Scd2Table(spark, folder() + "/h", "k", ["v"], ["v"], merge_runs=3)

    def rows(changed):
        return spark.range(100).select(F.col("id").alias("k"), F.when(F.col("id") < changed, changed).otherwise(0).alias("v"))

    def written(run):
        return spark.read.parquet(f"{table.root}/versions/run_seq={run}").count()

    assert table.run(rows(0), "2024-01-01") == 100 and table.run(rows(2), "2024-01-02") == 2 and table.run(rows(2), "2024-01-03") == 0
    assert (written(2), table.current().count(), table.history().count()) == (4, 100, 102)
    assert table.run(rows(3), "2024-01-04") == 3
    assert written(4) == 103 and table.last_run()[2] == 4
    assert table.run(rows(1), "2024-01-05") == 3
    history = table.history()
    assert table.current().count() == 100 and history.count() == 108 and history.where("valid_to is null").count() == 100
    assert texts(history.where("k = 1").select("v", "valid_from", "valid_to")) == sorted(map(str, [
        ("0", "2024-01-01 00:00:00", "2024-01-02 00:00:00"), ("2", "2024-01-02 00:00:00", "2024-01-04 00:00:00"),
        ("3", "2024-01-04 00:00:00", "2024-01-05 00:00:00"), ("0", "2024-01-05 00:00:00", None)]))
    before = texts(history)
    with pytest.raises(ValueError, match="duplicate"):
        table.run(rows(1).union(rows(1).limit(1)), "2024-01-06")
    gone = table.vacuum(float("inf"))
    assert [g[-20:] for g in gone] == ["run_seq=1/state=open", "run_seq=2/state=open"] and texts(table.history()) == before
    assert table.vacuum(float("inf")) == []
