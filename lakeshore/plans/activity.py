"""Array-shaped activity data: per-session event arrays and per-order product
arrays, unnested and counted. Unnesting is a generator inside the scan stage;
the only shuffle is the final per-user aggregation, with partial combine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.operators.arrays import unnest
from lakeshore.sources.raw import read_table


def user_event_counts(user_events: DataFrame) -> DataFrame:
    """Per user: all events and click events over the session arrays (an empty
    array contributes nothing)."""
    events = unnest(user_events.select("user_id", "event_types"), "event_types", "event_type")
    return events.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_events"),
                                         F.count_if(F.col("event_type") == "click").alias("click_events"))


def unnest_order_items(orders_items: DataFrame) -> DataFrame:
    """One row per product id of each order's array, repeats kept."""
    return unnest(orders_items.select("order_id", "customer_id", "product_ids"), "product_ids", "product_id")


def user_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each user: a new one starts after more than ``gap_minutes`` without an event.

    Events are looked at a day at a time, so the log of a very active user is many windows, not one. The last event before a day
    and the sessions so far come from one row per user and day."""
    rows = events.where("user_id is not null and ts is not null").select("user_id", "ts", "event_id", "event_type", F.to_date("ts").alias("day"))
    days = rows.groupBy("user_id", "day").agg(F.max("ts").alias("last"))
    by_day, in_day = Window.partitionBy("user_id").orderBy("day"), Window.partitionBy("user_id", "day").orderBy("ts", "event_id", F.col("event_type").asc_nulls_last())
    before = days.select("user_id", "day", F.lag("last").over(by_day).alias("before"))
    previous = F.coalesce(F.lag("ts").over(in_day), F.col("before"))
    starts = F.coalesce(F.unix_micros("ts") - F.unix_micros(previous) > gap_minutes * 60_000_000, F.lit(True)).cast("int")
    flagged = rows.join(before, ["user_id", "day"]).withColumn("starts", starts)
    so_far = F.sum("n").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    earlier = flagged.groupBy("user_id", "day").agg(F.sum("starts").alias("n")).select("user_id", "day", F.coalesce(so_far, F.lit(0)).alias("earlier"))
    number = F.col("earlier") + F.sum("starts").over(in_day.rowsBetween(Window.unboundedPreceding, 0))
    numbered = flagged.join(earlier, ["user_id", "day"]).withColumn("session_no", number)
    event = F.struct("ts", "event_id", F.col("event_type").isNull().alias("none"), "event_type")
    return numbered.groupBy("user_id", "session_no").agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count("*").alias("n_events"),
        F.transform(F.sort_array(F.collect_list(event)), lambda e: e["event_type"]).alias("event_types"))


def user_sessions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return user_sessions(read_table(spark, source_dir, "events"))


USER_SESSIONS_SQL = """
WITH e AS (SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000, true)::INT AS s FROM events
           WHERE user_id IS NOT NULL AND ts IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id, event_type NULLS LAST)),
n AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY ts, event_id, event_type NULLS LAST ROWS UNBOUNDED PRECEDING) AS session_no FROM e)
SELECT user_id, session_no::BIGINT AS session_no, min(ts)::TIMESTAMP AS started_at, max(ts)::TIMESTAMP AS ended_at, count(*)::BIGINT AS n_events,
       list(event_type ORDER BY ts, event_id, event_type NULLS LAST) AS event_types
FROM n GROUP BY user_id, session_no
"""
