"""Keeping a warehouse small: expired exports and superseded state go, current results stay.

Only folders that the running process has made itself are ever removed, so a wrong root or a folder
that someone else put there is never at risk.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.warehouse import Scd2Table
from lakeshore.sources.files import vacuum_exports
from lakeshore.sources.warehouse import Warehouse, list_children
from lakeshore.streaming.loads import read_mart, vacuum_daily_orders


def vacuum_warehouse(exports: str, stream_root: str, history: Scd2Table, as_of, retention_days: int = 30,
                     state_days: float | None = None) -> list[str]:
    """Remove exports that have expired at ``as_of``, and state of the daily-orders stream and the order history that was superseded
    more than ``state_days`` ago (``retention_days``, if not given). Returns the folders that are gone. Closed order versions are
    history, not state, and stay, and so do landed batches and stream progress."""
    before = time.time() - 86400 * (retention_days if state_days is None else state_days)
    return vacuum_exports(history.spark, exports, as_of, retention_days) + vacuum_daily_orders(history.spark, stream_root, before) + history.vacuum(before)


def remaining_rows(warehouse: Warehouse, exports: str, stream_root: str, history: Scd2Table) -> DataFrame:
    """What a warehouse holds, ``(store, run_date, n_rows)``: a row per export, one for the mart and one for the order history."""
    spark = warehouse.spark
    dates = [n.removeprefix("run_date=") for n in list_children(spark, exports) if n.startswith("run_date=")]
    made = spark.createDataFrame([(d,) for d in dates], "run_date string").select(F.col("run_date").cast("date").alias("run_date"))
    rows = spark.read.option("header", "true").schema("city string, run_date date").csv(exports) if dates else made
    counts = rows.groupBy("run_date").agg(F.count("*").alias("n"))
    found = made.join(counts, "run_date", "left").select(F.lit("city_export").alias("store"), "run_date", F.coalesce("n", F.lit(0).cast("long")).alias("n_rows"))
    for store, table in (("daily_orders", read_mart(spark, f"{stream_root}/mart") if list_children(spark, f"{stream_root}/mart") else None),
                         ("orders_history", history.history() if history.last_run()[0] else None)):
        count = F.count("*") if table is not None else F.lit(0).cast("long")
        found = found.union((table if table is not None else made.limit(0)).agg(count.alias("n_rows")).select(
            F.lit(store), F.lit(None).cast("date"), "n_rows"))
    return found
