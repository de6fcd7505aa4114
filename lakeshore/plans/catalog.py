"""Small catalogue and marketplace reports: films worth watching, ride
cancellation rates, daily sales window measures and benefit variance counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.functions.numeric import rounded_ratio
from lakeshore.operators.windows import moving_average_bucketed, number_rows_bucketed, \
    running_total_and_previous_bucketed


def interesting_films(cinema: DataFrame) -> DataFrame:
    """Films with an odd id whose description is not 'boring' (compared without
    regard to case; a NULL description is dropped), best rating first."""
    desc = F.collate(F.col("description"), "UTF8_LCASE")
    return (cinema.where((F.col("id") % 2 != 0) & (desc != F.lit("boring")))
            .select("id", "movie", "description", "rating")
            .orderBy(F.col("rating").desc(), F.col("id")))


def cancellation_rate(trips: DataFrame, users: DataFrame, lo, hi) -> DataFrame:
    """Per day in [lo, hi], the share of trips not completed among trips whose
    client and driver both exist and are not banned (NULL banned is not banned).
    A NULL status counts in the denominator only. Rounded half up to 2 places."""
    allowed = users.where(F.coalesce(F.lower("banned"), F.lit("no")) != "yes").select(
        F.col("users_id").alias("_uid"))
    kept = (trips.where(F.col("request_at").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
            .join(allowed, F.col("client_id") == F.col("_uid"), "left_semi")
            .join(allowed, F.col("driver_id") == F.col("_uid"), "left_semi"))
    cancelled = F.count_if(F.lower("status") != "completed")
    return (kept.groupBy(F.col("request_at").alias("day"))
            .agg(rounded_ratio(cancelled, F.count(F.lit(1)), 2, 3).alias("cancellation_rate")))


def daily_sales_windows(sales: DataFrame) -> DataFrame:
    """Window measures over daily sales.

    Every measure is computed per (group, day) bucket, with offsets and halos from
    earlier days, so neither a region (a fifth of all sales) nor a hot customer is
    ever one task: row numbers and the three-row moving average per region, the
    region-day total, and the running total and change from the previous sale per
    customer."""
    out = number_rows_bucketed(sales, ["region"], "sale_date", [F.col("amount").desc(), F.col("sale_id")], "row_num")
    out = out.withColumn("region_day_total", F.sum("amount").over(Window.partitionBy("region", "sale_date")))
    out = moving_average_bucketed(out, ["region"], "sale_date", [F.col("sale_id")], "amount", 3, "moving_avg_3")
    out = running_total_and_previous_bucketed(out, ["customer_id"], "sale_date", [F.col("sale_id")], "amount",
                                              "running_total", "_prev")
    out = out.withColumn("change", F.col("amount") - F.coalesce(F.col("_prev"), F.lit(0.0)))
    return out.select("sale_id", "sale_date", "region", "customer_id", "amount", "row_num", "running_total",
                      "region_day_total", "change", "moving_avg_3")


def benefit_counts(benefits: DataFrame) -> DataFrame:
    """Rows per business year and variance reason, newest year and largest count first."""
    return (benefits.groupBy("BusinessYear", "EHBVarReason").agg(F.count(F.lit(1)).alias("n_rows"))
            .orderBy(F.col("BusinessYear").desc(), F.col("n_rows").desc(), F.col("EHBVarReason").asc_nulls_last()))
