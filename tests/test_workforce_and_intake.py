"""Workforce history, shop analysis and data intake against expected-result SQL, and the rules
that the landed tables exercise too rarely."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from lakeshore.plans import hr, intake, shop_analysis, workforce
from lakeshore.sources.files import scan_exact_csv, write_exact_csv
from lakeshore.sources.raw import RAW_TABLES, SCHEMAS, read_table
from lakeshore.sources.warehouse import Warehouse
from tests.oracle import check_against_sql

CASES = [
    (workforce.salary_history_overlap_job, workforce.SALARY_HISTORY_OVERLAP_SQL),
    (workforce.workforce_by_month_job, workforce.WORKFORCE_BY_MONTH_SQL),
    (workforce.workforce_star_build_job, workforce.WORKFORCE_STAR_SQL),
    (shop_analysis.customer_retention_job, shop_analysis.CUSTOMER_RETENTION_SQL),
    (shop_analysis.payment_reconciliation_job, shop_analysis.PAYMENT_RECONCILIATION_SQL),
    (intake.raw_table_profile_job, intake.RAW_TABLE_PROFILE_SQL),
]


def _folder() -> str:
    return tempfile.mkdtemp(prefix="lakeshore-intake-", dir="/tmp")


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_expected_sql(spark, request, which, job, sql):
    source = request.getfixturevalue(which)
    check_against_sql(job(spark, source), sql, source, RAW_TABLES)


def test_promotion_leaves_earlier_salary_facts_alone(spark):
    """Employee and history made up for the test: promoted and moved in 2021, with a salary from before."""
    def rows(name, *values):
        df = spark.createDataFrame([tuple(map(str, v)) for v in values],
                                   [c.split()[0] for c in SCHEMAS[name].split(", ")])
        return df.select(*[F.col(c.split()[0]).cast(c.split()[1]) for c in SCHEMAS[name].split(", ")])

    wh = Warehouse(spark, root=_folder())
    out = workforce.workforce_star_build({
        "employees": rows("employees", (1, "1990-01-01", "Ann", "Lee", "F", "2020-01-01")),
        "departments": rows("departments", ("d1", "One"), ("d2", "Two")),
        "dept_emp": rows("dept_emp", (1, "d1", "2020-01-01", "2021-01-01"), (1, "d2", "2021-01-01", "9999-01-01")),
        "titles": rows("titles", (1, "Junior", "2020-01-01", "2021-01-01"), (1, "Senior", "2021-01-01", "9999-01-01")),
        "salaries": rows("salaries", (1, 10, "2020-06-01", "2021-06-01"), (1, 20, "2021-06-01", "9999-01-01"),
                         (1, 5, "2019-06-01", "2020-06-01")),
    }, wh)
    got = {r.salary: (r.dept_no, r.dept_name, r.title) for r in out.collect()}
    assert got == {5: (None, None, None), 10: ("d1", "One", "Junior"), 20: ("d2", "Two", "Senior")}
    assert wh.read("mart", "dim_title").count() == 2 and wh.read("mart", "dim_department").count() == 2


def test_seeds_keep_every_value(spark):
    """Text made up for the test, to break a careless CSV round trip."""
    texts = [None, "", " ", "  padded ", 'say "hi"', '"', "a,b", "two\nlines", "mac\rline", "dos\r\nline", "back\\slash",
             '\\"', "Zoë", "#no comment", "NULL", "'", "\t"]
    df = spark.createDataFrame([(i, a, texts[-1 - i]) for i, a in enumerate(texts)] * 2, SCHEMAS["raw_customers"])
    path = _folder() + "/raw_customers.csv"
    write_exact_csv(df, path)
    wh = Warehouse(spark, root=_folder())
    for _ in range(2):
        loaded = intake.load_seed(wh, path, "raw_customers", SCHEMAS["raw_customers"])
        assert sorted(map(repr, loaded.collect())) == sorted(map(repr, df.collect()))
    times = spark.createDataFrame([(1, "2024-03-31 01:30:00.123456"), (2, None)], "id INT, t STRING").select(
        "id", F.to_timestamp("t").alias("t"))
    write_exact_csv(times, path + "2")
    assert set(scan_exact_csv(spark, path + "2", "id INT, t TIMESTAMP").collect()) == set(times.collect())


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_exported_tables_load_back(spark, request, which):
    source, seeds = request.getfixturevalue(which), _folder()
    for name in intake.SHOP_SEEDS:
        write_exact_csv(read_table(spark, source, name), f"{seeds}/{name}.csv")
    check_against_sql(intake.load_shop_seeds(Warehouse(spark, root=_folder()), seeds), intake.SHOP_SEED_ROWS_SQL, source,
                      RAW_TABLES)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_questionnaire_is_stored_past_its_bad_values(spark, request, which):
    source, path = request.getfixturevalue(which), _folder() + "/social.csv"
    landed = read_table(spark, source, "social_users")
    write_exact_csv(landed, path)
    wh = Warehouse(spark, root=_folder())
    check_against_sql(intake.social_csv_intake(wh, path), intake.REJECTED_SOCIAL_VALUES_SQL, source, RAW_TABLES)
    stored = wh.read("stage", "social_users")
    assert stored.count() == landed.count()
    assert (dict(stored.dtypes)["last_login_date"], dict(stored.dtypes)["age"]) == ("date", "double")


def test_profile_delivers_sample_rows(spark, sf_small):
    wh = Warehouse(spark, root=_folder())
    intake.raw_table_profile_job(spark, sf_small, wh)
    assert wh.read("samples", "episodes").count() == 5


def test_months_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    rows = [(e, 100, "2020-01-15", "2020-03-15") for e in range(200)]
    salaries = spark.createDataFrame(rows, "emp_no long, salary int, f string, t string").selectExpr(
        "emp_no", "salary", "date(f) from_date", "date(t) to_date")
    staff = salaries.selectExpr("emp_no", "'d1' dept_no", "from_date", "to_date")
    monkeypatch.setattr(hr, "ROWS_PER_TASK", 20)
    months = workforce.workforce_by_month(staff.union(staff), salaries.union(salaries))
    assert "hashpartitioning(emp_no" in (plan := months._jdf.queryExecution().executedPlan().toString()) and ", 21), REPARTITION_BY_NUM" in plan
    assert sorted((str(r.month_end), r.headcount, r.payroll) for r in months.collect()) == [
        ("2020-01-31", 200, 20000), ("2020-02-29", 200, 20000), ("2020-03-31", 0, 0)]
