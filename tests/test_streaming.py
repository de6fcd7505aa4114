"""Streaming loads: exactly once across reruns and restarts, and the same result
as the batch job whatever the batch boundaries."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from lakeshore.plans.shop import daily_orders, stage_orders
from lakeshore.sources.raw import SCHEMAS
from lakeshore.streaming import loads, stream_append_load, stream_daily_orders


def _root() -> str:
    return tempfile.mkdtemp(prefix="lakeshore-stream-", dir="/tmp")


def _land(df, landing):
    df.coalesce(1).write.mode("append").parquet(landing)


def test_append_load_is_exactly_once(spark):
    root = _root()
    schema = "id BIGINT, name STRING, price DOUBLE"
    batch = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0)], schema)

    def double(df):
        return df.withColumn("price", F.col("price") * 2)

    _land(batch, f"{root}/landing")
    stream_append_load(spark, f"{root}/landing", schema, f"{root}/t", f"{root}/ck", double)
    stream_append_load(spark, f"{root}/landing", schema, f"{root}/t", f"{root}/ck", double)
    _land(spark.createDataFrame([(3, "c", 3.0)], schema), f"{root}/landing")
    out = stream_append_load(spark, f"{root}/landing", schema, f"{root}/t", f"{root}/ck", double,
                             max_files_per_trigger=1)
    assert sorted((r.id, r.price) for r in out.collect()) == [(1, 2.0), (2, 4.0), (3, 6.0)]


def test_stream_daily_orders_matches_batch(spark):
    # Made-up change rows: a date that moves, an exact repeat across files, a NULL
    # date and a NULL customer, landed in four files and processed with a restart.
    t = dt.datetime
    rows = [(1, 1, dt.date(2024, 1, 1), "placed", t(2024, 1, 1, 9)),
            (2, 2, dt.date(2024, 1, 1), "placed", t(2024, 1, 1, 10)),
            (1, 1, dt.date(2024, 1, 3), "shipped", t(2024, 1, 3, 9)),
            (1, 1, dt.date(2024, 1, 3), "shipped", t(2024, 1, 3, 9)),
            (3, None, None, "placed", t(2024, 1, 4, 9)),
            (2, 2, dt.date(2024, 1, 2), "returned", t(2024, 1, 5, 9)),
            (4, 2, dt.date(2024, 1, 2), None, t(2024, 1, 6, 9))]
    df = spark.createDataFrame(rows, SCHEMAS["raw_orders"])
    root = _root()
    slices = [rows[0:2], rows[2:4], rows[4:6], rows[6:]]
    for s in slices[:2]:
        _land(spark.createDataFrame(s, SCHEMAS["raw_orders"]), f"{root}/landing")
    stream_daily_orders(spark, f"{root}/landing", f"{root}/state", f"{root}/ck", max_files_per_trigger=1)
    for s in slices[2:]:
        _land(spark.createDataFrame(s, SCHEMAS["raw_orders"]), f"{root}/landing")
    out = stream_daily_orders(spark, f"{root}/landing", f"{root}/state", f"{root}/ck", max_files_per_trigger=1)
    again = stream_daily_orders(spark, f"{root}/landing", f"{root}/state", f"{root}/ck")
    expected = sorted((tuple(r) for r in daily_orders(stage_orders(df)).collect()), key=str)
    assert sorted((tuple(r) for r in out.collect()), key=str) == expected
    assert sorted((tuple(r) for r in again.collect()), key=str) == expected


def test_state_in_one_folder_is_not_merged_again(spark, monkeypatch):
    """The order changes are made up for the test: a repeated row, and one without date or customer."""
    merged, logs = [], loads.order_state

    def noted(*args):
        latest, counts = logs(*args)
        merge = counts.merge
        counts.merge = lambda rows: merged.append(rows) or merge(rows)
        return latest, counts

    monkeypatch.setattr(loads, "order_state", noted)
    root, t = _root(), dt.datetime
    first = [(1, 1, dt.date(2024, 1, 1), "placed", t(2024, 1, 1, 9))] * 2 + [(2, None, None, "placed", t(2024, 1, 1, 10))]
    moved = [(1, 1, dt.date(2024, 1, 3), "shipped", t(2024, 1, 3, 9))]
    process, seen = loads.daily_orders_batch(spark, root), []
    for batch, (rows, merges) in enumerate([(first, 0), (moved, 1)]):
        process(spark.createDataFrame(rows, SCHEMAS["raw_orders"]), batch)
        seen += rows
        expected = daily_orders(stage_orders(spark.createDataFrame(seen, SCHEMAS["raw_orders"])))
        assert sorted(map(str, loads.read_mart(spark, f"{root}/mart").collect())) == sorted(map(str, expected.collect()))
        assert len(merged) == merges
