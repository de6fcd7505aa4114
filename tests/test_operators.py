"""Operators on small tables built by each test, checked against plain Python."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from lakeshore.functions import cents_to_units, clip_lower, combine_date_time, duration_seconds, fill_null, \
    json_kind, map_values, parse_timestamp, rounded_ratio, tenure_days, tenure_years, weighted_score
from lakeshore.operators import aggregates as agg
from lakeshore.operators import filters, joins, ordering, windows
from lakeshore.operators.arrays import expand_records, unnest
from lakeshore.operators.quality import check_accepted_values, check_relationship, check_unique


def _people(spark):
    return spark.createDataFrame(
        [(1, "a", 10.0, dt.date(2024, 1, 1)), (1, "b", 30.0, dt.date(2024, 1, 3)), (1, "c", 20.0, dt.date(2024, 1, 3)),
         (2, "a", None, dt.date(2024, 1, 2)), (2, None, 5.0, dt.date(2024, 1, 5)), (3, "z", 7.0, None)],
        "k BIGINT, label STRING, v DOUBLE, d DATE")


def test_filters_and_copies(spark):
    df = _people(spark)
    assert filters.filter_groups(agg.value_counts(df, "k"), "count", 2).count() == 2
    rep = joins.replicate_rows(df.limit(2), 3)
    assert rep.count() == 6 and sorted({r.copy for r in rep.collect()}) == [1, 2, 3]


def test_aggregates(spark):
    df = _people(spark)
    flags = spark.createDataFrame([("x", True), ("x", False), ("x", None), ("y", None)], "g STRING, f BOOLEAN")
    assert {r.g: r.rate for r in flags.groupBy("g").agg(agg.rate("f").alias("rate")).collect()} == {"x": 0.5, "y": None}
    piv = {r.k: (r.a_amount, r.b_amount, r.amount) for r in agg.pivot_sum(df, "k", "label", ["a", "b"], "v").collect()}
    assert piv[1] == (10.0, 30.0, 60.0) and piv[3] == (0.0, 0.0, 7.0)


def test_describe_matches_python(spark):
    values = [3.0, -1.0, 10.0, 4.0, 4.0, 8.5, None]
    df = spark.createDataFrame([(v,) for v in values], "x DOUBLE")
    r = agg.describe_numeric(df, "x").first()
    xs = sorted(v for v in values if v is not None)
    q = statistics.quantiles(xs, n=4, method="inclusive")
    assert r.n == 6 and abs(r.mean - statistics.mean(xs)) < 1e-9 and abs(r.stddev - statistics.stdev(xs)) < 1e-9
    assert (r.min, r.max) == (-1.0, 10.0) and [r.p25, r.p50, r.p75] == q


def test_exact_quantiles_of_crowded_groups(spark):
    """Half of all rows in one group, many equal values, NULL keys and values; also where the sketch is too coarse to help."""
    x = F.when(F.col("id") % 7 > 0, F.pmod(F.hash("id"), F.lit(9000)))
    df = spark.range(60000).select(F.when(F.col("id") % 2 == 0, "hot").when(F.col("id") % 3 == 0, (F.col("id") % 11).cast("string")).alias("k"), x.alias("x"),
                                   F.floor(F.sqrt(F.col("id") % 50)).alias("y"), F.lit(None).cast("int").alias("z"))
    shares = [0.0, 0.25, 0.5, 0.999, 1.0]
    want = df.groupBy("k").agg(*[F.percentile(c, shares).alias(c) for c in "xyz"]).collect()
    for margin in (0.001, 0.2):
        got = {r.k: r for r in agg.exact_quantiles(df, ["k"], ["x", "y", "z"], shares, margin).collect()}
        assert len(got) == len(want)
        for r in want:
            assert got[r.k].x == pytest.approx(r.x) and got[r.k].y == pytest.approx(r.y) and got[r.k].z is None
    assert agg.exact_quantiles(df.limit(0), [], ["x"]).first().x is None
    one = spark.createDataFrame([(1.0,), (None,)], "x DOUBLE")
    assert agg.exact_quantiles(one, [], ["x"], [0.3]).first().x == [1.0]


def test_windows(spark):
    df = _people(spark).where("d IS NOT NULL")
    order = [F.col("d"), F.col("label").asc_nulls_last()]
    n = {(r.k, r.label): r.row_num for r in windows.number_rows(df, "k", order).collect()}
    assert n[(1, "a")] == 1 and n[(1, "b")] == 2 and n[(1, "c")] == 3
    rt = {(r.k, r.label): r.running_total for r in windows.running_total(df, "k", order, "v").collect()}
    assert rt[(1, "c")] == 60.0
    pt = {r.k: r.t for r in windows.partition_total(df, "k", "v", "t").collect()}
    assert pt[1] == 60.0
    first_value = {(r.k, r.label): r.change for r in windows.lag_delta(df, "k", order, "v").collect()}
    first_zero = {(r.k, r.label): r.change for r in windows.lag_delta(df, "k", order, "v", first="zero").collect()}
    assert first_value[(1, "a")] == 10.0 and first_zero[(1, "a")] == 0.0 and first_value[(1, "c")] == -10.0
    ma = {(r.k, r.label): r.moving_avg for r in windows.moving_average(df, "k", order, "v", 2).collect()}
    assert ma[(1, "b")] == 20.0


def test_ordering(spark):
    df = spark.range(1, 21).withColumn("g", F.col("id") % 3)
    assert [r.id for r in ordering.page_rows(df, [F.col("id")], 5, 3).collect()] == [6, 7, 8]
    top = ordering.top_n_per_group(df, ["g"], [F.col("id").desc()], 2)
    assert sorted((r.g, r.id) for r in top.collect()) == [(0, 15), (0, 18), (1, 16), (1, 19), (2, 17), (2, 20)]


def test_arrays(spark):
    df = spark.createDataFrame([(1, [5, 5, 7]), (2, []), (3, None)], "order_id INT, ids ARRAY<INT>")
    out = unnest(df, "ids", "id", position="pos").collect()
    assert sorted((r.order_id, r.pos, r.id) for r in out) == [(1, 1, 5), (1, 2, 5), (1, 3, 7)]
    crew = spark.createDataFrame([(
        12, '[' + ",".join('{"craft": "%s", "name": "P%d"}' % ("ISS" if i < 9 else "Tiangong", i)
                           for i in range(12)) + ']')], "number INT, people STRING")
    rows = expand_records(crew, "people", "craft STRING, name STRING", "{name} is on {craft}").collect()
    assert len(rows) == 12 and sum(r.message.endswith("ISS") for r in rows) == 9


def test_checks(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, None), (3, "X")], "id INT, v STRING")
    assert [(r.id, r.n_rows) for r in check_unique(df, "id").collect()] == [(1, 2)]
    assert [r.v for r in check_accepted_values(df, "v", ["a", "b", "c"]).collect()] == ["X"]
    parent = spark.createDataFrame([(1,), (None,)], "id INT")
    assert sorted(r.id for r in check_relationship(df, "id", parent, "id").collect()) == [2, 3]


def test_functions(spark):
    df = spark.createDataFrame([("2024-01-05", "09:30", "1/3/2021 9:08:01", "1/3/2021 9:07:01", 1250, 29, 200, None)],
                               "d STRING, t STRING, s STRING, e STRING, cents INT, num INT, den INT, n INT")
    r = df.select(combine_date_time("d", "t").alias("ts"), duration_seconds(parse_timestamp("s"),
                                                                            parse_timestamp("e")).alias("dur"),
                  cents_to_units("cents").alias("units"), rounded_ratio("num", "den").alias("ratio"),
                  fill_null("n", 4).alias("filled"), clip_lower(F.lit(-3), 0).alias("clipped"),
                  clip_lower("n", 0).alias("clipped_null"),
                  tenure_years(tenure_days(F.lit("1994-12-25").cast("date"), "2026-01-31")).alias("years"),
                  weighted_score({"num": 0.5, "n": 2.0}).alias("score"),
                  map_values("t", {"09:30": 1}, "int").alias("mapped"),
                  json_kind(F.lit('{"a": 1}')).alias("kind")).first()
    assert r.ts == dt.datetime(2024, 1, 5, 9, 30) and r.dur == -60
    assert str(r.units) == "12.50" and str(r.ratio) == "0.15"
    assert (r.filled, r.clipped, r.clipped_null) == (4, 0, None)
    assert str(r.years) == "31.10" and r.score == 14.5 and r.mapped == 1 and r.kind == "OBJECT"


def test_run_checks_single_pass_matches_single_checks(spark):
    from lakeshore.operators.quality import Test, check_not_null, run_checks
    df = spark.createDataFrame([(1, "a", None), (1, "b", 2), (None, "zz", 3), (2, None, None), (3, "a", 1)],
                               "id INT, v STRING, w INT")
    parent = spark.createDataFrame([(1,), (2,)], "id INT")
    tests = [Test("t", "id", "unique"), Test("t", "id", "not_null"), Test("t", "v", "accepted_values", ("a", "b")),
             Test("t", "w", "not_null"), Test("t", "id", "relationships", to_model="p", to_column="id"),
             Test("p", "id", "not_null")]
    report = {(r.model, r.column_name, r.test): r.failures for r in run_checks(spark, {"t": df, "p": parent},
                                                                                 tests).collect()}
    assert report == {("t", "id", "unique"): check_unique(df, "id").count(),
                      ("t", "id", "not_null"): check_not_null(df, "id").count(),
                      ("t", "v", "accepted_values"): check_accepted_values(df, "v", ["a", "b"]).count(),
                      ("t", "w", "not_null"): 2, ("t", "id", "relationships"): 1, ("p", "id", "not_null"): 0}


def test_date_helpers_and_lookups(spark):
    from lakeshore.functions import parse_date, shift_date, time_parts
    df = spark.createDataFrame([("2024-03-05", "05/03/2024", "x")], "iso STRING, dmy STRING, k STRING")
    r = df.select(parse_date("iso").alias("a"), parse_date("dmy", ("yyyy-MM-dd", "dd/MM/yyyy")).alias("b"),
                  parse_date("k").alias("c"), shift_date(F.to_date("iso"), 365).alias("d"),
                  *[c.alias(n) for c, n in zip(time_parts(F.to_timestamp(F.lit("2024-03-05 17:45:00"))),
                                               ("hour", "day"))],
                  map_values("k", {"y": 1}, "int").alias("unmatched")).first()
    assert (r.a, r.b, r.c) == (dt.date(2024, 3, 5), dt.date(2024, 3, 5), None)
    assert r.d == dt.date(2023, 3, 6) and (r.hour, r.day) == (17, dt.date(2024, 3, 5)) and r.unmatched is None


def test_crowded_keys_are_joined_where_they_are(spark):
    """Half of the rows share a key, and are not brought together for it."""
    rows = spark.range(0, 4000, 1, 8).select((F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 50)).alias("k"), "id")
    counts = rows.groupBy("k").agg(F.count("*").alias("n")).where("k <> 7")
    joined = joins.join_groups(rows, counts, ["k"], "n", least=1000)
    where = joined.where("k = 0").groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert len(where) == 8 and max(r["count"] for r in where) == 250
    assert sorted(joined.collect()) == sorted(rows.join(counts, "k").collect())
    left = joins.join_groups(rows, counts, ["k"], "n", "left", least=1000)
    assert left.count() == 4000 and left.where("n is null").count() == rows.where("k = 7").count()
