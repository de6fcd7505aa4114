"""Social cohorts, traffic stops, episodes and JSON payloads against expected-result
SQL, plus hand-made edge cases for the cleaning rules."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeshore.functions.numeric import bucketize
from lakeshore.functions.text import parse_boolean, parse_double
from lakeshore.plans import episodes, payloads, police, social
from tests.oracle import check_against_sql, duck_rows

CASES = [
    (social.social_user_features_job, social.SOCIAL_USER_FEATURES_SQL, ["social_users"]),
    (social.social_cohort_summary_job, social.SOCIAL_COHORT_SUMMARY_SQL, ["social_users"]),
    (social.social_cohort_ranking_job, social.SOCIAL_COHORT_RANKING_SQL, ["social_users"]),
    (police.typed_police_stops_job, police.TYPED_POLICE_STOPS_SQL, ["police_stops"]),
    (police.stop_violation_counts_job, police.STOP_VIOLATION_COUNTS_SQL, ["police_stops"]),
    (police.arrest_rate_by_race_job, police.ARREST_RATE_BY_RACE_SQL, ["police_stops"]),
    (police.stops_by_hour_job, police.STOPS_BY_HOUR_SQL, ["police_stops"]),
    (episodes.typed_episodes_job, episodes.TYPED_EPISODES_SQL, ["episodes"]),
    (episodes.episode_type_counts_job, episodes.EPISODE_TYPE_COUNTS_SQL, ["episodes"]),
    (episodes.episode_duration_stats_job, episodes.EPISODE_DURATION_STATS_SQL, ["episodes"]),
    (episodes.episodes_per_day_job, episodes.EPISODES_PER_DAY_SQL, ["episodes"]),
    (episodes.episodes_per_competition_job, episodes.EPISODES_PER_COMPETITION_SQL, ["episodes"]),
    (payloads.flatten_order_payloads_job, payloads.FLATTEN_ORDER_PAYLOADS_SQL, ["order_payloads"]),
    (payloads.payload_json_kinds_job, payloads.PAYLOAD_JSON_KINDS_SQL, ["order_payloads"]),
    (payloads.payload_line_items_job, payloads.PAYLOAD_LINE_ITEMS_SQL, ["order_payloads"]),
    (payloads.payload_item_messages_job, payloads.PAYLOAD_ITEM_MESSAGES_SQL, ["order_payloads"]),
]


@pytest.mark.parametrize("job,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_expected_sql(spark, request, which, job, sql, tables):
    source = request.getfixturevalue(which)
    check_against_sql(job(spark, source), sql, source, tables)


def test_flag_and_number_rules(spark):
    df = spark.createDataFrame([(" Yes ", "120"), ("FALSE", "NaN"), ("y", " 3.5 "), (None, "n/a"),
                                ("maybe", ""), ("1", "1e400")], "f STRING, x STRING")
    got = [(r[0], r[1]) for r in df.select(parse_boolean("f"), parse_double("x")).collect()]
    assert got == [(True, 120.0), (False, None), (None, 3.5), (None, None), (None, None), (None, None)]


def test_activity_bins(spark):
    df = spark.createDataFrame([(4999.0,), (5000.0,), (9999.0,), (10000.0,), (-1.0,), (None,)], "s DOUBLE")
    got = [r[0] for r in df.select(bucketize("s", [-1, 4999, 9999], ["low", "moderate", "high"])).collect()]
    assert got == ["low", "moderate", "moderate", "high", None, None]


def test_heavy_usage_and_pressure(spark):
    from lakeshore.sources.raw import SOCIAL_COLUMNS
    base = {c: None for c in SOCIAL_COLUMNS}

    def row(**kw):
        r = dict(base, **kw)
        return tuple(r[c] for c in SOCIAL_COLUMNS)

    rows = [row(user_id="1", daily_active_minutes_instagram="120", sessions_per_day="0",
                blood_pressure_systolic="150", blood_pressure_diastolic="85"),
            row(user_id="2", daily_active_minutes_instagram="119", sessions_per_day="9",
                blood_pressure_systolic="120", blood_pressure_diastolic="70"),
            row(user_id="3", sessions_per_day="3", blood_pressure_systolic="119", blood_pressure_diastolic="79"),
            row(user_id="4", daily_active_minutes_instagram="NaN", sessions_per_day="3")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} STRING" for c in SOCIAL_COLUMNS))
    out = {r.user_id: r for r in social.social_user_features(df).collect()}
    assert [out[k].heavy_usage for k in "1234"] == [True, False, False, False]
    assert [out[k].bp_category for k in "1234"] == ["high", "elevated", "normal", "normal"]


def test_exact_quartiles(spark):
    df = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 4)], "duration_sec DOUBLE")
    r = episodes.episode_duration_stats(df).first()
    assert (r.p25, r.p50, r.p75) == (1.75, 2.5, 3.25)


def test_approx_quartiles_within_rank_tolerance(spark, sf_mid):
    approx = episodes.episode_duration_stats_approx_job(spark, sf_mid).first()
    _, rows = duck_rows("SELECT duration_sec FROM (" + episodes.TYPED_EPISODES_SQL + ") "
                        "WHERE duration_sec IS NOT NULL ORDER BY 1", sf_mid, ["episodes"])
    values = [r[0] for r in rows]
    n = len(values)
    tol = max(1, math.ceil(n * 0.0001))
    for q, got in ((0.25, approx.p25), (0.5, approx.p50), (0.75, approx.p75)):
        target = q * (n - 1)
        ranks = [i for i, v in enumerate(values) if v == got]
        assert ranks and min(abs(i - target) for i in ranks) <= tol + 1


def test_json_kinds_made_up(spark):
    # Made-up payloads covering each kind, invalid text and NULL.
    rows = [(1, '{"items": [{"sku": "a", "qty": 2, "price": 5.0}]}'), (2, "[1, 2]"), (3, '"n/a"'), (4, "3.5"),
            (5, "true"), (6, "null"), (7, '{"items": [1,'), (8, None), (9, '{"items": []}')]
    df = spark.createDataFrame(rows, "order_id BIGINT, raw_payload STRING")
    got = {r.order_id: (r.json_kind, r.items_json, r.n_items) for r in payloads.payload_json_kinds(df).collect()}
    assert got[1] == ("OBJECT", '[{"sku":"a","qty":2,"price":5.0}]', 1)
    assert [got[i][0] for i in range(2, 9)] == ["ARRAY", "VARCHAR", "DOUBLE", "BOOLEAN", "NULL", "INVALID", None]
    assert got[9] == ("OBJECT", "[]", 0)
    items = payloads.payload_line_items(df).collect()
    assert [(r.order_id, r.item_index, r.sku, r.qty, r.price) for r in items] == [(1, 1, "a", 2, 5.0)]


def test_line_item_law(spark, odd_dir):
    kinds = payloads.payload_json_kinds_job(spark, odd_dir)
    expected = kinds.where("json_kind = 'OBJECT'").agg(F.sum("n_items")).first()[0]
    assert payloads.payload_line_items_job(spark, odd_dir).count() == expected


def test_approx_cohort_medians_within_rank_tolerance(spark, sf_mid):
    got = {(r.country, r.gender, r.income_level): r for r in social.social_cohort_medians_approx_job(spark, sf_mid).collect()}
    _, rows = duck_rows("SELECT country, gender, income_level, followers_count, following_count FROM ("
                        + social._RECENT_SQL + ")", sf_mid, ["social_users"])
    cohorts = {}
    for r in rows:
        cohorts.setdefault(r[:3], []).append(r[3:])
    sizes = {k: len(v) for k, v in cohorts.items() if len(v) >= 2}
    assert set(got) == set(sizes)
    for key, vals in cohorts.items():
        if key not in got:
            continue
        assert got[key].cohort_size == sizes[key]
        for i, name in enumerate(("median_followers", "median_following")):
            xs = sorted(v[i] for v in vals if v[i] is not None)
            value = getattr(got[key], name)
            if not xs:
                assert value is None
                continue
            tol = max(1, math.ceil(len(xs) * 0.01))
            middle = (len(xs) - 1) / 2
            ranks = [j for j, x in enumerate(xs) if x == value]
            assert ranks and min(abs(j - middle) for j in ranks) <= tol, (key, name)


def test_police_report_sections_match_their_queries(spark, odd_dir):
    report = police.police_stops_report_job(spark, odd_dir).collect()
    sections = {}
    for r in report:
        sections.setdefault(r.section, {})[r.label] = r.value
    assert sections["top_violations"] == {r.violation: float(r.n_stops)
                                          for r in police.stop_violation_counts_job(spark, odd_dir).collect()}
    assert sections["arrest_rate_by_race"] == {r.driver_race: r.arrest_rate
                                               for r in police.arrest_rate_by_race_job(spark, odd_dir).collect()}
    assert sections["stops_by_hour"] == {None if r.stop_hour is None else str(r.stop_hour): float(r.n_stops)
                                         for r in police.stops_by_hour_job(spark, odd_dir).collect()}


def test_episode_report_sections_match_their_queries(spark, odd_dir):
    report = episodes.episode_analysis_report_job(spark, odd_dir).collect()
    sections = {}
    for r in report:
        sections.setdefault(r.section, {})[r.label] = r.value
    assert sections["row_count"]["rows"] == str(spark.read.parquet(f"{odd_dir}/episodes.parquet").count())
    assert sections["type_counts"] == {r.Type: str(r.n_episodes)
                                       for r in episodes.episode_type_counts_job(spark, odd_dir).collect()}
    stats = episodes.episode_duration_stats_job(spark, odd_dir).first().asDict()
    assert sections["duration_summary"] == {k: None if v is None else str(v) for k, v in stats.items()}
    days = episodes.episodes_per_day_job(spark, odd_dir).collect()
    assert sections["earliest_days"] == {None if r.day is None else str(r.day): str(r.n_episodes) for r in days}
    assert len([r for r in report if r.section == "sample_rows"]) == 5
    assert set(sections["schema"]) == {"Id", "Type", "CompetitionId", "create_ts", "end_ts", "duration_sec"}


def test_police_stops_from_lenient_csv(spark, tmp_path):
    # Made-up stop export with a bad boolean, an impossible date and a bad time.
    path = tmp_path / "stops.csv"
    path.write_text(
        "stop_date,stop_time,driver_gender,driver_race,violation,search_conducted,stop_outcome,is_arrested,stop_duration\n"
        "2015-10-10,13:28,F,White,Speeding,false,Citation,false,0-15 Min\n"
        "2015-02-30,24:10,M,Black,Speeding,maybe,Arrest,true,30+ Min\n")
    rows = police.typed_police_stops_from_csv(spark, str(path)).collect()
    assert rows[0].stop_hour == 13 and rows[0].search_conducted is False
    assert rows[1].stop_datetime is None and rows[1].search_conducted is None and rows[1].is_arrested is True


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_users_are_nearest_to_their_own_segment(spark, request, which):
    source = request.getfixturevalue(which)
    got = {r.user_id: r for r in social.social_user_segments_job(spark, source).collect()}
    columns = ", ".join(social.SOCIAL_MEASURES)
    _, rows = duck_rows(f"SELECT user_id, {columns} FROM ({social.CLEAN_SOCIAL_USERS_SQL})", source, ["social_users"])
    x = np.array([r[1:] for r in rows], "f8")
    x = np.where(np.isnan(x), np.nanmean(x, 0), x)
    x = (x - x.mean(0)) / np.where(x.std(0) > 0, x.std(0), 1)
    segment = np.array([got[r[0]].segment for r in rows])
    sizes = np.bincount(segment)[1:]
    assert len(sizes) == 8 and sizes.min() > 0 and (np.diff(sizes) <= 0).all()
    far = np.stack([np.linalg.norm(x - x[segment == s].mean(0), axis=1) for s in range(1, 9)], 1)
    own = far[np.arange(len(x)), segment - 1]
    assert np.allclose(own, [got[r[0]].distance for r in rows]) and (far.min(1) < own - 1e-9).mean() <= 0.01


def test_segments_of_few_different_users(spark):
    rows = [(str(i), [float(i % 5 % 3)] * 37) for i in range(40)]
    users = spark.createDataFrame(rows, "user_id string, features array<double>")
    got = social.social_user_segments(users, 3).collect()
    assert {r.segment for r in got} == {1, 2, 3} and max(r.distance for r in got) < 1e-9
    assert {r.segment for r in social.social_user_segments(users, 8).collect()} == {1, 2, 3}
    assert social.social_user_segments(users.limit(0)).count() == 0
