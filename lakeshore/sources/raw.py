"""Declared schemas of the landed raw tables and a reader that applies them.

Reading with a declared schema skips inference and fixes column types for every
job; Parquet column pruning and filter pushdown still apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SOCIAL_KEYS = ["user_id", "country", "gender", "income_level"]
SOCIAL_FLAGS = ["uses_premium_features", "two_factor_auth_enabled", "biometric_login_used", "has_children"]
# The 37 numeric questionnaire measures, in export order.
SOCIAL_MEASURES = [
    "age", "exercise_hours_per_week", "sleep_hours_per_night", "perceived_stress_score",
    "self_reported_happiness", "body_mass_index", "blood_pressure_systolic", "blood_pressure_diastolic",
    "daily_steps_count", "weekly_work_hours", "hobbies_count", "social_events_per_month",
    "books_read_per_year", "volunteer_hours_per_month", "travel_frequency_per_year",
    "daily_active_minutes_instagram", "sessions_per_day", "posts_created_per_week", "reels_watched_per_day",
    "stories_viewed_per_day", "likes_given_per_day", "comments_written_per_day", "dms_sent_per_week",
    "dms_received_per_week", "ads_viewed_per_day", "ads_clicked_per_day", "time_on_feed_per_day",
    "time_on_explore_per_day", "time_on_messages_per_day", "time_on_reels_per_day", "followers_count",
    "following_count", "notification_response_rate", "account_creation_year",
    "average_session_length_minutes", "linked_accounts_count", "user_engagement_score",
]
SOCIAL_COLUMNS = SOCIAL_KEYS + ["last_login_date"] + SOCIAL_FLAGS + SOCIAL_MEASURES

SCHEMAS: dict[str, str] = {
    "raw_customers": "id BIGINT, first_name STRING, last_name STRING",
    "raw_orders": "id BIGINT, user_id BIGINT, order_date DATE, status STRING, updated_at TIMESTAMP",
    "raw_payments": "id BIGINT, order_id BIGINT, payment_method STRING, amount INT",
    "departments": "dept_no STRING, dept_name STRING",
    "employees": "emp_no BIGINT, birth_date DATE, first_name STRING, last_name STRING, gender STRING, hire_date DATE",
    "dept_emp": "emp_no BIGINT, dept_no STRING, from_date DATE, to_date DATE",
    "titles": "emp_no BIGINT, title STRING, from_date DATE, to_date DATE",
    "salaries": "emp_no BIGINT, salary INT, from_date DATE, to_date DATE",
    "social_users": ", ".join(f"{c} STRING" for c in SOCIAL_COLUMNS),
    "police_stops": ("stop_date STRING, stop_time STRING, driver_gender STRING, driver_race STRING, "
                     "violation STRING, search_conducted BOOLEAN, stop_outcome STRING, is_arrested BOOLEAN, "
                     "stop_duration STRING"),
    "episodes": "Id BIGINT, Type STRING, CompetitionId BIGINT, CreateTime STRING, EndTime STRING",
    "order_payloads": "order_id BIGINT, raw_payload STRING",
    "region": "r_regionkey INT, r_name STRING",
    "nation": "n_nationkey INT, n_name STRING, n_regionkey INT",
    "customer": "c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, c_mktsegment STRING",
    "supplier": "s_suppkey BIGINT, s_name STRING, s_nationkey INT, s_acctbal DOUBLE",
    "part": "p_partkey BIGINT, p_name STRING, p_brand STRING, p_type STRING, p_size INT, p_retailprice DOUBLE",
    "orders": ("o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, "
               "o_orderdate TIMESTAMP, o_orderpriority STRING"),
    "lineitem": ("l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, l_quantity DOUBLE, "
                 "l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE, l_returnflag STRING, "
                 "l_linestatus STRING, l_shipdate TIMESTAMP"),
    "events": "event_id BIGINT, ts TIMESTAMP, user_id BIGINT, event_type STRING, value DOUBLE, props STRING",
}

RAW_TABLES = ["raw_customers", "raw_orders", "raw_payments", "departments", "employees", "dept_emp",
              "titles", "salaries", "social_users", "police_stops", "episodes", "order_payloads"]


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema (no inference pass)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))
