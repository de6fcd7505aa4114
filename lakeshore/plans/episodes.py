"""Simulation-episode profiling: typed episodes with durations, counts per type,
duration statistics (exact or approximate quartiles), episodes per day and per
competition.

Start and end times are month/day/year texts with or without zero padding;
anything else gives NULL. Negative durations (an end before the start) are kept.
The typed table is written once as Parquet, so later profiling reads columns
instead of re-parsing text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.dates import duration_seconds, parse_timestamp
from lakeshore.functions.text import normalize_text
from lakeshore.operators.aggregates import describe_numeric, exact_quantiles, value_counts
from lakeshore.sources.raw import read_table
from lakeshore.sources.warehouse import Warehouse

EPISODE_TIME_FORMAT = "M/d/yyyy H:mm:ss"


def typed_episodes(episodes: DataFrame) -> DataFrame:
    start = parse_timestamp("CreateTime", EPISODE_TIME_FORMAT)
    end = parse_timestamp("EndTime", EPISODE_TIME_FORMAT)
    return episodes.select("Id", "Type", "CompetitionId", start.alias("create_ts"), end.alias("end_ts"),
                           duration_seconds(start, end).cast("bigint").alias("duration_sec"))


def episode_type_counts(episodes: DataFrame) -> DataFrame:
    return value_counts(episodes, "Type", "n_episodes")


def episode_duration_stats(typed: DataFrame, exact: bool = True, accuracy: int = 100000) -> DataFrame:
    """n, mean, sample stddev, min, quartiles, max of the non-NULL durations. Exact
    quartiles interpolate between closest ranks; only durations near them are sorted."""
    d = describe_numeric(typed, "duration_sec", exact=exact, accuracy=accuracy)
    return d.select(F.col("n").cast("bigint"), "mean", "stddev", F.col("min").cast("bigint").alias("min"),
                    "p25", "p50", "p75", F.col("max").cast("bigint").alias("max"))


def episodes_per_day(typed: DataFrame, k: int = 10) -> DataFrame:
    """Episodes per creation date for the earliest k days; unparseable times form a
    NULL day sorted after every date."""
    return (typed.groupBy(F.to_date("create_ts").alias("day")).agg(F.count(F.lit(1)).alias("n_episodes"))
            .orderBy(F.col("day").asc_nulls_last()).limit(k))


def episodes_per_competition(typed: DataFrame) -> DataFrame:
    """Per competition: episodes, public and validation episodes (type compared
    trimmed and lower-cased), median duration in seconds (exact, NULL durations
    skipped) and the first and last start. Counts and extremes combine map-side, and
    the median is found by counting per range of durations, so the competition holding a
    tenth of all episodes is never gathered in one task."""
    kind = normalize_text("Type")
    medians = exact_quantiles(typed, ["CompetitionId"], ["duration_sec"]).select(
        F.col("CompetitionId").alias("id"), F.col("duration_sec")[0].alias("median_duration_sec"))
    counts = typed.groupBy("CompetitionId").agg(
        F.count(F.lit(1)).alias("n_episodes"),
        F.count_if(kind == "public").alias("public_episodes"),
        F.count_if(kind == "validation").alias("validation_episodes"),
        F.min("create_ts").alias("first_created"), F.max("create_ts").alias("last_created"))
    return counts.join(medians, F.col("CompetitionId").eqNullSafe(F.col("id")), "left").select(
        "CompetitionId", "n_episodes", "public_episodes", "validation_episodes", "median_duration_sec", "first_created", "last_created")


def episode_concurrency(typed: DataFrame) -> DataFrame:
    """Per day with running episodes: how many start, the greatest number running at once and when that is first reached, and the
    seconds that all of them run.

    Starts and ends are added up per second, then per day for what is carried over, so no window sees more than the seconds of
    one day or the days of the calendar. An episode has ended at its end time."""
    ran = typed.where("create_ts < end_ts")
    changes = ran.select(F.explode(F.array(F.struct(F.col("create_ts").alias("ts"), F.lit(1).alias("d"), F.lit(1).alias("s")),
                                           F.struct(F.col("end_ts").alias("ts"), F.lit(-1).alias("d"), F.lit(0).alias("s")))).alias("c")).select("c.*")
    moments = changes.groupBy("ts").agg(F.sum("d").alias("d"), F.sum("s").alias("s")).withColumn("day", F.to_date("ts"))
    per_day = moments.groupBy("day").agg(F.sum("d").alias("d"))
    calendar = per_day.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a is not null").select(F.explode(F.sequence("a", "b")).alias("day"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = calendar.join(per_day, "day", "left").select("day", F.coalesce(F.sum("d").over(earlier), F.lit(0)).alias("carried"))
    midnights = carried.select(F.col("day").cast("timestamp").alias("ts"), F.col("carried").alias("d"), F.lit(0).cast("long").alias("s"), "day")
    in_day = Window.partitionBy("day").orderBy("ts")
    steps = moments.unionByName(midnights).groupBy("day", "ts").agg(F.sum("d").alias("d"), F.sum("s").alias("s")).select(
        "day", "ts", "s", F.sum("d").over(in_day).alias("running"),
        F.coalesce(F.lead("ts").over(in_day), F.date_add("day", 1).cast("timestamp")).alias("next"))
    seconds = F.col("running") * (F.col("next").cast("long") - F.col("ts").cast("long"))
    return steps.groupBy("day").agg(
        F.sum("s").alias("started"), F.max("running").alias("peak"), F.min(F.struct(-F.col("running"), F.col("ts").alias("ts")))["ts"].alias("peak_at"),
        F.sum(seconds).alias("running_seconds")).where("running_seconds > 0")


def episode_concurrency_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return episode_concurrency(typed_episodes(read_table(spark, source_dir, "episodes")))


def episode_analysis_report(typed: DataFrame, k: int = 10, samples: int = 5) -> DataFrame:
    """The profiling run as one long table (section, label, value): the schema, a few
    sample rows (the episode's id and the row as JSON), row count, counts per type, the duration summary and the earliest days."""
    spark = typed.sparkSession
    schema = spark.createDataFrame([(f.name, f.dataType.simpleString()) for f in typed.schema.fields],
                                   "label STRING, value STRING").select(F.lit("schema").alias("section"), "*")
    stats = episode_duration_stats(typed)
    stat_cols = [c for c in stats.columns]
    parts = [
        schema,
        typed.limit(samples).select(F.lit("sample_rows").alias("section"), F.col("Id").cast("string").alias("label"),
                                    F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("value")),
        typed.agg(F.count(F.lit(1)).cast("string").alias("value")).select(
            F.lit("row_count").alias("section"), F.lit("rows").alias("label"), "value"),
        episode_type_counts(typed).select(F.lit("type_counts").alias("section"), F.col("Type").alias("label"),
                                          F.col("n_episodes").cast("string").alias("value")),
        stats.select(F.lit("duration_summary").alias("section"),
                     F.explode(F.create_map(*[x for c in stat_cols for x in (F.lit(c), F.col(c).cast("string"))]))
                     .alias("label", "value")),
        episodes_per_day(typed, k).select(F.lit("earliest_days").alias("section"),
                                          F.col("day").cast("string").alias("label"),
                                          F.col("n_episodes").cast("string").alias("value")),
    ]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- jobs

def typed_episodes_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Parse the export once and store it as a columnar table."""
    wh = warehouse or Warehouse(spark, job="episodes")
    return wh.replace(typed_episodes(read_table(spark, source_dir, "episodes")), "stage", "typed_episodes")


def episode_type_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return episode_type_counts(read_table(spark, source_dir, "episodes"))


def episode_duration_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return episode_duration_stats(typed_episodes(read_table(spark, source_dir, "episodes")))


def episode_duration_stats_approx_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return episode_duration_stats(typed_episodes(read_table(spark, source_dir, "episodes")), exact=False)


def episodes_per_day_job(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return episodes_per_day(typed_episodes(read_table(spark, source_dir, "episodes")), k)


def episodes_per_competition_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return episodes_per_competition(typed_episodes(read_table(spark, source_dir, "episodes")))


def episode_analysis_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return episode_analysis_report(typed_episodes_job(spark, source_dir))


# ---------------------------------------------------------------- expected-result SQL (DuckDB)

_TS = "CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}}') " \
      "THEN try_strptime({c}, '%m/%d/%Y %H:%M:%S') END"

TYPED_EPISODES_SQL = f"""
SELECT Id, Type, CompetitionId, {_TS.format(c='CreateTime')} AS create_ts, {_TS.format(c='EndTime')} AS end_ts,
       (epoch({_TS.format(c='EndTime')}) - epoch({_TS.format(c='CreateTime')}))::BIGINT AS duration_sec
FROM episodes
"""

EPISODE_TYPE_COUNTS_SQL = "SELECT Type, count(*)::BIGINT AS n_episodes FROM episodes GROUP BY Type"

EPISODE_DURATION_STATS_SQL = f"""
SELECT count(duration_sec)::BIGINT AS n, avg(duration_sec) AS mean, stddev_samp(duration_sec) AS stddev,
       min(duration_sec)::BIGINT AS min, quantile_cont(duration_sec, 0.25) AS p25,
       quantile_cont(duration_sec, 0.5) AS p50, quantile_cont(duration_sec, 0.75) AS p75,
       max(duration_sec)::BIGINT AS max
FROM ({TYPED_EPISODES_SQL})
"""

EPISODES_PER_DAY_SQL = f"""
SELECT create_ts::DATE AS day, count(*)::BIGINT AS n_episodes FROM ({TYPED_EPISODES_SQL})
GROUP BY 1 ORDER BY 1 ASC NULLS LAST LIMIT 10
"""

EPISODES_PER_COMPETITION_SQL = f"""
SELECT CompetitionId, count(*)::BIGINT AS n_episodes,
       count(*) FILTER (WHERE lower(trim(Type)) = 'public')::BIGINT AS public_episodes,
       count(*) FILTER (WHERE lower(trim(Type)) = 'validation')::BIGINT AS validation_episodes,
       median(duration_sec)::DOUBLE AS median_duration_sec, min(create_ts) AS first_created,
       max(create_ts) AS last_created
FROM ({TYPED_EPISODES_SQL}) GROUP BY CompetitionId
"""

EPISODE_CONCURRENCY_SQL = f"""
WITH r AS (SELECT create_ts AS a, end_ts AS b FROM ({TYPED_EPISODES_SQL}) WHERE create_ts < end_ts),
days AS (SELECT unnest(generate_series(min(a)::DATE, max(b)::DATE, INTERVAL 1 DAY))::DATE AS day FROM r),
parts AS (SELECT day, greatest(a, day::TIMESTAMP) AS x, least(b, day + INTERVAL 1 DAY) AS y, a::DATE = day AS own
          FROM days JOIN r ON a < day + INTERVAL 1 DAY AND b > day),
moment AS (SELECT p.day, p.x, count(*) AS n FROM (SELECT DISTINCT day, x FROM parts) p JOIN parts q
       ON p.day = q.day AND q.x <= p.x AND q.y > p.x GROUP BY p.day, p.x),
top AS (SELECT day, max(n) AS peak, arg_min(x, (-n, x)) AS peak_at FROM moment GROUP BY day)
SELECT day, count(*) FILTER (WHERE own)::BIGINT AS started, any_value(peak)::BIGINT AS peak, any_value(peak_at)::TIMESTAMP AS peak_at,
       sum(epoch(y) - epoch(x))::BIGINT AS running_seconds
FROM parts JOIN top USING (day) GROUP BY day
"""
