"""Traffic-stop analysis: typed stops, violation counts, arrest rates by race and
stops by hour of day. Dates and times arrive as separate texts and are parsed
leniently: a NULL part, an impossible date or a bad time gives a NULL timestamp.
Each output is one aggregation with a map-side partial step."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.dates import combine_date_time
from lakeshore.operators.aggregates import rate, value_counts
from lakeshore.sources.files import scan_csv_lenient
from lakeshore.sources.raw import SCHEMAS, read_table


def typed_police_stops(stops: DataFrame) -> DataFrame:
    """All input columns plus stop_datetime and stop_hour."""
    ts = combine_date_time("stop_date", "stop_time", "yyyy-MM-dd HH:mm")
    return stops.withColumns({"stop_datetime": ts, "stop_hour": F.hour(ts).cast("int")})


def stop_violation_counts(stops: DataFrame) -> DataFrame:
    """Stops per exact violation text (NULL its own row), most frequent first."""
    return value_counts(stops, "violation", "n_stops")


def arrest_rate_by_race(stops: DataFrame) -> DataFrame:
    """Share of stops with a known outcome that ended in arrest, highest first."""
    return (stops.groupBy("driver_race").agg(rate("is_arrested").alias("arrest_rate"))
            .orderBy(F.col("arrest_rate").desc_nulls_last(), F.col("driver_race").asc_nulls_last()))


def stops_by_hour(stops: DataFrame) -> DataFrame:
    """Stops per hour of day; unparseable stops form the NULL hour."""
    return (typed_police_stops(stops).groupBy("stop_hour").agg(F.count(F.lit(1)).alias("n_stops"))
            .orderBy(F.col("stop_hour").asc_nulls_last()))


def police_stops_report(stops: DataFrame) -> DataFrame:
    """The three analyses as one long table (section, label, value), ready for
    charting: top violations, arrest rate by race and stops by hour."""
    parts = [
        stop_violation_counts(stops).select(F.lit("top_violations").alias("section"),
                                            F.col("violation").alias("label"),
                                            F.col("n_stops").cast("double").alias("value")),
        arrest_rate_by_race(stops).select(F.lit("arrest_rate_by_race").alias("section"),
                                          F.col("driver_race").alias("label"), F.col("arrest_rate").alias("value")),
        stops_by_hour(stops).select(F.lit("stops_by_hour").alias("section"),
                                    F.col("stop_hour").cast("string").alias("label"),
                                    F.col("n_stops").cast("double").alias("value")),
    ]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- jobs

def _stops(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "police_stops")


def typed_police_stops_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a stop export in CSV with the declared schema in permissive mode (a value
    that does not fit its column, such as ``maybe`` in a boolean, becomes NULL
    instead of failing the read), then add the stop timestamp and hour."""
    return typed_police_stops(scan_csv_lenient(spark, path, SCHEMAS["police_stops"]))


def typed_police_stops_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return typed_police_stops(_stops(spark, source_dir))


def stop_violation_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stop_violation_counts(_stops(spark, source_dir))


def arrest_rate_by_race_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return arrest_rate_by_race(_stops(spark, source_dir))


def stops_by_hour_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stops_by_hour(_stops(spark, source_dir))


def police_stops_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return police_stops_report(_stops(spark, source_dir))


# ---------------------------------------------------------------- expected-result SQL (DuckDB)

_STOP_TS = "try_strptime(stop_date || ' ' || stop_time, '%Y-%m-%d %H:%M')"

TYPED_POLICE_STOPS_SQL = f"""
SELECT *, {_STOP_TS} AS stop_datetime, hour({_STOP_TS})::INTEGER AS stop_hour FROM police_stops
"""

STOP_VIOLATION_COUNTS_SQL = "SELECT violation, count(*)::BIGINT AS n_stops FROM police_stops GROUP BY violation"

ARREST_RATE_BY_RACE_SQL = """
SELECT driver_race, avg(is_arrested::DOUBLE) AS arrest_rate FROM police_stops GROUP BY driver_race
"""

STOPS_BY_HOUR_SQL = f"""
SELECT hour({_STOP_TS})::INTEGER AS stop_hour, count(*)::BIGINT AS n_stops FROM police_stops GROUP BY 1
"""
