"""Readers and writers: round trips keep values and types; exports and layouts
read only what they should."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import uuid

from pyspark.sql import functions as F

from lakeshore.sources.external import scan_external
from lakeshore.sources.files import (latest_partition_value, scan_csv, scan_csv_lenient, scan_json,
                                     scan_latest_export, write_csv, write_dated_csv)
from lakeshore.sources.layout import date_lookup, key_lookup, write_clustered
from lakeshore.sources.warehouse import Warehouse


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="lakeshore-src-", dir="/tmp")


def test_csv_round_trip_keeps_padding_and_nulls(spark):
    df = spark.createDataFrame([(1, "  padded ", None), (2, "", "x,y"), (3, 'quote "q"', "z")],
                               "id BIGINT, a STRING, b STRING")
    path = _tmp() + "/out"
    write_csv(df, path)
    back = scan_csv(spark, path, "id BIGINT, a STRING, b STRING")
    # CSV keeps padding, commas and quotes; empty text reads back as NULL, like a missing value.
    expected = [(1, "  padded ", None), (2, None, "x,y"), (3, 'quote "q"', "z")]
    assert sorted(tuple(r) for r in back.collect()) == expected


def test_lenient_csv_turns_bad_values_into_null(spark):
    path = _tmp() + "/stops.csv"
    with open(path, "w") as f:
        f.write("stop_date,n,flag\n2024-01-01,5,true\nnot a date,x,maybe\n2024-02-30,7,false\n")
    df = scan_csv_lenient(spark, path, "stop_date DATE, n INT, flag BOOLEAN")
    rows = [tuple(r) for r in df.collect()]
    assert rows[0] == (dt.date(2024, 1, 1), 5, True)
    assert rows[1] == (None, None, None)
    assert rows[2][1:] == (7, False)


def test_json_lines_and_multiline(spark):
    folder = _tmp()
    with open(f"{folder}/lines.json", "w") as f:
        f.write('{"order_id": 1, "customer": {"id": 5, "name": "A"}, "items": [{"sku": "s", "qty": 2}]}\n')
    with open(f"{folder}/doc.json", "w") as f:
        json.dump([{"order_id": 2, "customer": {"id": 6, "name": "B"}, "items": []}], f, indent=2)
    one = scan_json(spark, f"{folder}/lines.json").first()
    assert one.customer.name == "A" and one.items[0].qty == 2
    many = scan_json(spark, f"{folder}/doc.json", multiline=True).first()
    assert many.order_id == 2 and many["items"] == []


def test_dated_exports_rerun_and_latest(spark):
    root = _tmp() + "/exports"
    df = spark.createDataFrame([("Kyiv", 3, "10.00")], "city STRING, paid_orders_cnt BIGINT, v STRING") \
        .withColumn("paid_revenue_usd", F.col("v").cast("decimal(20,2)")).drop("v")
    for d in ("2024-01-01", "2024-01-02"):
        write_dated_csv(df.withColumn("as_of_date", F.lit(d).cast("date")), root, d)
    write_dated_csv(df.withColumn("paid_orders_cnt", F.lit(9).cast("bigint"))
                    .withColumn("as_of_date", F.lit("2024-01-01").cast("date")), root, "2024-01-01")
    assert sorted(n for n in os.listdir(root) if n.startswith("run_date=")) == [
        "run_date=2024-01-01", "run_date=2024-01-02"]
    assert latest_partition_value(spark, root) == "2024-01-02"
    schema = "city STRING, paid_orders_cnt BIGINT, paid_revenue_usd DECIMAL(20,2), as_of_date DATE"
    latest = scan_latest_export(spark, root, schema)
    assert [tuple(r)[:2] for r in latest.collect()] == [("Kyiv", 3)]
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(run_date" in plan
    older = spark.read.option("header", "true").schema(schema).csv(f"{root}/run_date=2024-01-01")
    assert older.first().paid_orders_cnt == 9


def test_external_relation_by_name(spark):
    uri = "file://" + _tmp() + "/bucket/customers"
    write_csv(spark.createDataFrame([(1, "Ann"), (2, "Bo")], "id BIGINT, name STRING"), uri)
    scan_external(spark, "ext_customers", uri, schema="id BIGINT, name STRING")
    assert spark.sql("SELECT name FROM ext_customers WHERE id = 2").first()[0] == "Bo"


def test_clustered_layout_lookups(spark):
    rows = [(i, 1000 + i, dt.date(2000 + i % 5, 1 + i % 12, 1), dt.date(9999, 1, 1)) for i in range(500)]
    df = spark.createDataFrame(rows, "emp_no BIGINT, salary INT, from_date DATE, to_date DATE")
    path = _tmp() + "/clustered"
    write_clustered(df, path, "from_date", "emp_no", partition_col="from_year", num_ranges=4)
    got = date_lookup(spark, path, "from_date", "2003-04-01", partition_col="from_year")
    expected = [r for r in rows if r[2] == dt.date(2003, 4, 1)]
    assert sorted(tuple(r) for r in got.select("emp_no", "salary", "from_date", "to_date").collect()) == sorted(expected)
    assert key_lookup(spark, path, "emp_no", 42).count() == 1
    years = sorted(n for n in os.listdir(f"{path}/by_date") if n.startswith("from_year="))
    assert years == [f"from_year={y}" for y in range(2000, 2005)]


def test_warehouse_replace_and_append(spark):
    wh = Warehouse(spark, root=_tmp())
    df = spark.createDataFrame([(1,), (2,)], "x INT")
    wh.replace(df, "marts", "t")
    assert wh.replace(df, "marts", "t").count() == 2
    wh.append(df, "raw", "a")
    assert wh.append(df, "raw", "a").count() == 4
    assert spark.table("a").count() == 4


def test_seed_table(spark):
    from lakeshore.plans.intake import load_seed
    wh = Warehouse(spark, root=_tmp())
    seed = _tmp() + "/raw_customers.csv"
    with open(seed, "w") as f:
        f.write("id,first_name,last_name\n1,Ann,Lee\n2, Bo ,\n")
    loaded = load_seed(wh, seed, "raw_customers", "id BIGINT, first_name STRING, last_name STRING")
    assert sorted(tuple(r) for r in loaded.collect()) == [(1, "Ann", "Lee"), (2, " Bo ", None)]
