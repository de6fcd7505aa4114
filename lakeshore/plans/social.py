"""Social-app questionnaire export: cleaning, derived user features and cohort rankings.

Every column lands as text. Cleaning turns numbers held as text into DOUBLE
(anything that is not a finite decimal number becomes NULL), yes/no and
true/false flags into BOOLEAN, and ISO login dates into DATE. Cohort keys stay
raw text, so padded or differently cased variants are separate cohorts.

All of it is column expressions plus one aggregation per output. Exact medians read the
users again to sort only the values near the middle; the approximate variant reads them once.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.numeric import bucketize, classify, flag_any, weighted_score
from lakeshore.functions.text import coerce_numeric, parse_boolean, parse_iso_date
from lakeshore.operators.aggregates import exact_quantiles, rate
from lakeshore.operators.filters import filter_groups, filter_recent
from lakeshore.sources.files import write_csv
from lakeshore.sources.raw import SOCIAL_FLAGS, SOCIAL_KEYS, SOCIAL_MEASURES, read_table
from lakeshore.sources.warehouse import Warehouse

COHORT_KEYS = ["country", "gender", "income_level"]
RANK_WEIGHTS = {  # weights of the cohort rank score, applied to cohort means
    "avg_stress_adjusted_engagement": 0.60,
    "avg_engagement": 0.25,
    "avg_stress": -0.10,
    "avg_happiness": 0.05,
}


def clean_social_users(raw: DataFrame) -> DataFrame:
    """Typed users: raw keys, ISO login date, four flags and 37 measures."""
    typed = raw.select(*SOCIAL_KEYS, parse_iso_date("last_login_date").alias("last_login_date"),
                       *[parse_boolean(c).alias(c) for c in SOCIAL_FLAGS], *SOCIAL_MEASURES)
    return coerce_numeric(typed, SOCIAL_MEASURES)


def social_user_features(raw: DataFrame) -> DataFrame:
    """Cleaned users plus heavy_usage, activity_level, bp_category and
    stress_adjusted_engagement."""
    u = clean_social_users(raw)
    sys_, dia = F.col("blood_pressure_systolic"), F.col("blood_pressure_diastolic")
    sleep_gap = F.greatest(F.lit(7.0) - F.col("sleep_hours_per_night"), F.lit(0.0))
    penalty = (F.lit(0.15) * F.coalesce(F.col("perceived_stress_score"), F.lit(0.0))
               + F.lit(0.10) * F.coalesce(sleep_gap, F.lit(0.0)))
    return u.withColumns({
        "heavy_usage": flag_any([F.col("daily_active_minutes_instagram") >= 120, F.col("sessions_per_day") >= 10,
                                 F.col("reels_watched_per_day") >= 150]),
        "activity_level": bucketize("daily_steps_count", [-1, 4999, 9999], ["low", "moderate", "high"]),
        "bp_category": classify([((sys_ >= 140) | (dia >= 90), "high"),
                                 (((sys_ >= 120) & (sys_ < 140)) | ((dia >= 80) & (dia < 90)), "elevated")],
                                "normal"),
        "stress_adjusted_engagement": F.col("user_engagement_score") - penalty,
    })


def social_cohort_summary(raw: DataFrame, k: int = 10) -> DataFrame:
    """Top k (country, income_level) cohorts by mean engagement."""
    u = clean_social_users(raw)
    heavy = flag_any([F.col("daily_active_minutes_instagram") >= 120, F.col("sessions_per_day") >= 10])
    agg = (u.groupBy("country", "income_level")
           .agg(F.count(F.lit(1)).alias("users"), F.avg("daily_active_minutes_instagram").alias("avg_minutes"),
                rate("uses_premium_features").alias("pct_premium"), rate(heavy).alias("pct_heavy_usage"),
                F.avg("user_engagement_score").alias("avg_engagement")))
    return agg.orderBy(F.col("avg_engagement").desc_nulls_last(), F.col("users").desc(),
                       F.col("country").asc_nulls_last(), F.col("income_level").asc_nulls_last()).limit(k)


def recent_cohort_rows(features: DataFrame, days: int = 365) -> DataFrame:
    """Users who logged in within ``days`` of the latest login, with all three keys."""
    return filter_recent(features, "last_login_date", days).dropna(subset=COHORT_KEYS)


def social_cohort_ranking(raw: DataFrame) -> DataFrame:
    """Recent-user cohorts of two or more, with 17 measures and the weighted score,
    best first."""
    f = recent_cohort_rows(social_user_features(raw))
    low = F.when(F.col("activity_level").isNotNull(), (F.col("activity_level") == "low").cast("double"))
    agg = (f.groupBy(*COHORT_KEYS).agg(
        F.count(F.lit(1)).alias("cohort_size"), F.avg("age").alias("avg_age"),
        rate("uses_premium_features").alias("pct_premium"),
        F.avg("daily_active_minutes_instagram").alias("avg_daily_minutes"),
        F.avg("sessions_per_day").alias("avg_sessions"), rate("heavy_usage").alias("pct_heavy_usage"),
        F.avg("perceived_stress_score").alias("avg_stress"), F.avg("self_reported_happiness").alias("avg_happiness"),
        F.avg("body_mass_index").alias("avg_bmi"), rate(F.col("bp_category") == "high").alias("pct_high_bp"),
        F.avg(low).alias("pct_low_activity"), F.avg("user_engagement_score").alias("avg_engagement"),
        F.avg("stress_adjusted_engagement").alias("avg_stress_adjusted_engagement"),
        F.avg("ads_clicked_per_day").alias("avg_ads_clicked"),
        F.avg("notification_response_rate").alias("avg_notification_response")))
    medians = exact_quantiles(f, COHORT_KEYS, ["followers_count", "following_count"])
    ranked = filter_groups(agg, "cohort_size", 2).join(medians, COHORT_KEYS, "left")
    return (ranked.select(*[c for c in agg.columns if c not in ("avg_ads_clicked", "avg_notification_response")],
                          F.col("followers_count")[0].alias("median_followers"), F.col("following_count")[0].alias("median_following"),
                          "avg_ads_clicked", "avg_notification_response")
            .withColumn("rank_score", weighted_score(RANK_WEIGHTS))
            .orderBy(F.col("rank_score").desc(), F.col("cohort_size").desc(), *[F.col(k) for k in COHORT_KEYS]))


def social_cohort_medians_approx(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Follower and following medians per recent cohort from bounded-size sketches."""
    f = recent_cohort_rows(social_user_features(raw))
    agg = f.groupBy(*COHORT_KEYS).agg(
        F.count(F.lit(1)).alias("cohort_size"),
        F.percentile_approx("followers_count", 0.5, accuracy).cast("double").alias("median_followers"),
        F.percentile_approx("following_count", 0.5, accuracy).cast("double").alias("median_following"))
    return filter_groups(agg, "cohort_size", 2)


# ---------------------------------------------------------------- segments

def scaled_measures(raw: DataFrame) -> DataFrame:
    """``user_id`` and ``features``: all measures as one array, each less its mean and divided by its population standard
    deviation. A missing value counts as the mean; a measure without values or spread is 0 for everyone."""
    users = clean_social_users(raw)
    stats = users.agg(F.count(F.lit(1)).alias("n"), *[F.struct(
        F.avg(c).alias("mean"), F.stddev_pop(c).alias("spread"), F.count(c).alias("n"), (F.min(c) < F.max(c)).alias("varies")).alias(c)
        for c in SOCIAL_MEASURES]).first()

    def scaled(c: str) -> Column:
        s = stats[c]
        if not s.varies:
            return F.lit(0.0)
        return F.coalesce((F.col(c) - s.mean) / (s.spread * math.sqrt(s.n / stats.n)), F.lit(0.0))

    return users.select("user_id", F.array(*map(scaled, SOCIAL_MEASURES)).alias("features"))


def nearest_centres(scaled: DataFrame, k: int, attempts: int = 10) -> DataFrame:
    """Add ``group``, found by k-means. There are ``k`` groups, or one for each different user if those are fewer. A run that
    leaves a group empty is repeated from other starting points: that many different users."""
    points = scaled.withColumn("point", array_to_vector("features"))
    different = points.groupBy("features").agg(F.count(F.lit(1)).cast("double").alias("n"))
    # A few rows mostly show that there are enough different users; only otherwise are all compared.
    if points.limit(100 * k).select("features").distinct().count() < k:
        k = different.limit(k).count()
    if k == 1:
        return scaled.withColumn("group", F.lit(0))
    settings = {"k": k, "featuresCol": "point", "predictionCol": "group", "maxIter": 100, "tol": 1e-3}
    grouped = KMeans(seed=1, **settings).fit(points).transform(points)
    for seed in range(attempts):
        if grouped.select("group").distinct().count() == k:
            break
        weighted = different.withColumn("point", array_to_vector("features"))
        grouped = KMeans(seed=seed, initMode="random", weightCol="n", **settings).fit(weighted).transform(points)
    return grouped.drop("point")


def social_user_segments(scaled: DataFrame, k: int = 8) -> DataFrame:
    """Users grouped by all their measures: segment 1 is the largest, and ``distance`` is that from the segment's centre,
    the mean of its users. ``scaled`` comes from :func:`scaled_measures` and is read several times, so store it first."""
    if scaled.isEmpty():
        return scaled.select("user_id", F.lit(0).alias("segment"), F.lit(0.0).alias("distance"))
    grouped = nearest_centres(scaled, k)
    size = len(SOCIAL_MEASURES)
    centres = grouped.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.array(*[
        F.avg(F.col("features")[i]) for i in range(size)]).alias("centre"))
    # One row per segment, so numbering them in one window is no burden.
    numbered = centres.withColumn("segment", F.row_number().over(Window.orderBy(F.col("n").desc(), "group")))
    squares = F.zip_with("features", "centre", lambda a, b: (a - b) * (a - b))
    return grouped.join(F.broadcast(numbered), "group").select(
        "user_id", "segment", F.sqrt(F.aggregate(squares, F.lit(0.0), lambda a, b: a + b)).alias("distance"))


# ---------------------------------------------------------------- jobs

def social_user_segments_job(spark: SparkSession, source_dir: str, k: int = 8) -> DataFrame:
    """Clean and scale the users once, then group them into ``k`` segments."""
    users = scaled_measures(read_table(spark, source_dir, "social_users"))
    return social_user_segments(Warehouse(spark, job="social_segments").replace(users, "stage", "scaled_users"), k)


def social_cohort_summary_job(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return social_cohort_summary(read_table(spark, source_dir, "social_users"), k)


def social_user_features_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Clean the users and export them as CSV with a header."""
    wh = warehouse or Warehouse(spark, job="social")
    out = social_user_features(read_table(spark, source_dir, "social_users"))
    write_csv(out, wh.path("exports", "social_user_features"))
    return out


def social_cohort_ranking_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Rank cohorts and export them as CSV, best first. The cohort table (one row
    per cohort) is stored once, so the export and the returned rows do not scan
    the users again."""
    wh = warehouse or Warehouse(spark, job="social")
    stored = wh.replace(social_cohort_ranking(read_table(spark, source_dir, "social_users")), "marts",
                        "social_cohort_ranking")
    ranked = stored.orderBy(F.col("rank_score").desc(), F.col("cohort_size").desc(),
                            *[F.col(k) for k in COHORT_KEYS])
    write_csv(ranked, wh.path("exports", "social_cohort_ranking"))
    return ranked


def social_cohort_medians_approx_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return social_cohort_medians_approx(read_table(spark, source_dir, "social_users"))


# ---------------------------------------------------------------- expected-result SQL (DuckDB)

def _num_sql(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END AS {c}")


def _flag_sql(c: str) -> str:
    t = f"lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"
    return f"CASE WHEN {t} IN ('yes', 'true') THEN true WHEN {t} IN ('no', 'false') THEN false END AS {c}"


CLEAN_SOCIAL_USERS_SQL = (
    "SELECT user_id, country, gender, income_level, "
    "CASE WHEN regexp_full_match(last_login_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN TRY_CAST(last_login_date AS DATE) END AS last_login_date, "
    + ", ".join(_flag_sql(c) for c in SOCIAL_FLAGS) + ", "
    + ", ".join(_num_sql(c) for c in SOCIAL_MEASURES) + " FROM social_users")

SOCIAL_USER_FEATURES_SQL = f"""
SELECT *,
  coalesce(daily_active_minutes_instagram >= 120, false) OR coalesce(sessions_per_day >= 10, false)
    OR coalesce(reels_watched_per_day >= 150, false) AS heavy_usage,
  CASE WHEN daily_steps_count > -1 AND daily_steps_count <= 4999 THEN 'low'
       WHEN daily_steps_count > 4999 AND daily_steps_count <= 9999 THEN 'moderate'
       WHEN daily_steps_count > 9999 THEN 'high' END AS activity_level,
  CASE WHEN blood_pressure_systolic >= 140 OR blood_pressure_diastolic >= 90 THEN 'high'
       WHEN (blood_pressure_systolic >= 120 AND blood_pressure_systolic < 140)
         OR (blood_pressure_diastolic >= 80 AND blood_pressure_diastolic < 90) THEN 'elevated'
       ELSE 'normal' END AS bp_category,
  user_engagement_score - 0.15 * coalesce(perceived_stress_score, 0)
    - 0.10 * coalesce(greatest(7 - sleep_hours_per_night, 0), 0) AS stress_adjusted_engagement
FROM ({CLEAN_SOCIAL_USERS_SQL})
"""

SOCIAL_COHORT_SUMMARY_SQL = f"""
SELECT country, income_level, count(*)::BIGINT AS users, avg(daily_active_minutes_instagram) AS avg_minutes,
  avg(uses_premium_features::DOUBLE) AS pct_premium,
  avg((coalesce(daily_active_minutes_instagram >= 120, false) OR coalesce(sessions_per_day >= 10, false))::DOUBLE)
    AS pct_heavy_usage,
  avg(user_engagement_score) AS avg_engagement
FROM ({CLEAN_SOCIAL_USERS_SQL})
GROUP BY country, income_level
ORDER BY avg_engagement DESC NULLS LAST, users DESC, country ASC NULLS LAST, income_level ASC NULLS LAST
LIMIT 10
"""

_RECENT_SQL = f"""
WITH f AS ({SOCIAL_USER_FEATURES_SQL}), l AS (SELECT max(last_login_date) AS latest FROM f)
SELECT f.* FROM f, l
WHERE (l.latest IS NULL OR f.last_login_date >= l.latest - INTERVAL 365 DAY)
  AND country IS NOT NULL AND gender IS NOT NULL AND income_level IS NOT NULL
"""

SOCIAL_COHORT_RANKING_SQL = f"""
WITH g AS (
  SELECT country, gender, income_level, count(*)::BIGINT AS cohort_size, avg(age) AS avg_age,
    avg(uses_premium_features::DOUBLE) AS pct_premium, avg(daily_active_minutes_instagram) AS avg_daily_minutes,
    avg(sessions_per_day) AS avg_sessions, avg(heavy_usage::DOUBLE) AS pct_heavy_usage,
    avg(perceived_stress_score) AS avg_stress, avg(self_reported_happiness) AS avg_happiness,
    avg(body_mass_index) AS avg_bmi, avg((bp_category = 'high')::DOUBLE) AS pct_high_bp,
    avg((activity_level = 'low')::DOUBLE) AS pct_low_activity, avg(user_engagement_score) AS avg_engagement,
    avg(stress_adjusted_engagement) AS avg_stress_adjusted_engagement,
    median(followers_count)::DOUBLE AS median_followers, median(following_count)::DOUBLE AS median_following,
    avg(ads_clicked_per_day) AS avg_ads_clicked, avg(notification_response_rate) AS avg_notification_response
  FROM ({_RECENT_SQL}) r GROUP BY country, gender, income_level HAVING count(*) >= 2)
SELECT *, 0.60 * coalesce(avg_stress_adjusted_engagement, 0) + 0.25 * coalesce(avg_engagement, 0)
          - 0.10 * coalesce(avg_stress, 0) + 0.05 * coalesce(avg_happiness, 0) AS rank_score
FROM g ORDER BY rank_score DESC, cohort_size DESC
"""
