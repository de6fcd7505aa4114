"""Employee analytics against expected-result SQL, plus the documented edge rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeshore.plans import hr
from tests.oracle import check_against_sql

HR = ["employees", "departments", "dept_emp", "titles", "salaries"]

CASES = [
    (hr.department_salary_benchmark_job, hr.DEPARTMENT_SALARY_BENCHMARK_SQL),
    (hr.salary_raises_job, hr.SALARY_RAISES_SQL),
    (hr.employee_snapshot_job, hr.EMPLOYEE_SNAPSHOT_SQL),
    (hr.employee_lookup_job, hr.EMPLOYEE_LOOKUP_SQL),
    (hr.employee_history_job, hr.EMPLOYEE_HISTORY_SQL),
    (hr.employee_rollup_job, hr.EMPLOYEE_ROLLUP_SQL),
    (hr.cluster_salaries_job, hr.CLUSTER_SALARIES_SQL),
    (hr.salary_date_lookup_job, hr.SALARY_DATE_LOOKUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_hr_matches_expected_sql(spark, request, which, job, sql):
    source = request.getfixturevalue(which)
    check_against_sql(job(spark, source), sql, source, HR)


def test_replicated_page_matches_sql(spark, odd_dir):
    from tests.oracle import duck_rows
    cols, expected = duck_rows(hr.REPLICATED_SALARY_PAGE_SQL, odd_dir, HR)
    got = [tuple(r) for r in hr.replicated_salary_page_job(spark, odd_dir).collect()]
    assert got == expected


def test_raises_example(spark):
    rows = [(1, s, f"200{i}-01-01", f"200{i + 1}-01-01") for i, s in enumerate([100, 120, 110, 110, 150])]
    rows.append(rows[0])  # an exact repeat counts once
    df = spark.createDataFrame(rows, "emp_no BIGINT, salary INT, from_date STRING, to_date STRING").select(
        "emp_no", "salary", F.to_date("from_date").alias("from_date"), F.to_date("to_date").alias("to_date"))
    r = hr.salary_raises(df).first()
    assert (r.amount_of_salary_raises, r.sum_of_salary_raises) == (2, 60)


def test_lookup_equals_snapshot_for_single_open_rows(spark, sf_mid):
    snap = hr.employee_snapshot_job(spark, sf_mid)
    single = snap.groupBy("emp_no").count().where("count = 1").select("emp_no")
    look = hr.employee_lookup_job(spark, sf_mid).join(single, "emp_no", "left_semi")
    assert snap.join(single, "emp_no", "left_semi").exceptAll(look).count() == 0


def test_leaver_in_lookup_not_in_snapshot(spark, sf_mid):
    snap_ids = {r.emp_no for r in hr.employee_snapshot_job(spark, sf_mid).select("emp_no").collect()}
    look = hr.employee_lookup_job(spark, sf_mid)
    leavers = look.where(F.col("current_department").isNull()).collect()
    assert leavers and all(r.emp_no not in snap_ids and r.avg_salary_of_department is None for r in leavers)


def test_date_lookup_prunes_partitions(spark, sf_mid):
    df = hr.salary_date_lookup_job(spark, sf_mid, d="2020-03-01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(from_year" in plan and "from_date" in plan


def test_lookups_read_little_and_write_once(spark, data_dir):
    """Counts the rows of every stored file whose statistics admit the value looked up."""
    import glob
    import os
    import tempfile

    import pyarrow.parquet as pq
    from lakeshore.sources.warehouse import Warehouse

    def share_read(folder: str, column: str, value) -> float:
        groups = [m.row_group(i) for f in glob.glob(f"{folder}/**/*.parquet", recursive=True)
                  for m in [pq.read_metadata(f)] for i in range(m.num_row_groups)]
        position = pq.read_schema(glob.glob(f"{folder}/**/*.parquet", recursive=True)[0]).names.index(column)
        hit = [g.num_rows for g in groups if g.column(position).statistics.min <= value <= g.column(position).statistics.max]
        return sum(hit) / sum(g.num_rows for g in groups)

    source, root = f"{data_dir}/sf0.1", tempfile.mkdtemp(prefix="lakeshore-layout-", dir="/tmp")
    wh = Warehouse(spark, root=root)
    latest = hr.salary_date_lookup_job(spark, source, warehouse=wh).first()
    stored = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{root}/**/*.parquet", recursive=True)}
    mine = hr.salary_employee_lookup_job(spark, source, latest.emp_no, wh)
    assert mine.count() == hr.read_table(spark, source, "salaries").where(F.col("emp_no") == latest.emp_no).count()
    assert hr.salary_date_lookup_job(spark, source, latest.from_date, wh).count() > 0
    assert stored == {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{root}/**/*.parquet", recursive=True)}
    layout = f"{root}/clustered/salaries"
    assert share_read(f"{layout}/by_key", "emp_no", latest.emp_no) < 0.2
    assert share_read(f"{layout}/by_date", "from_date", latest.from_date) < 0.1


def test_lookup_list_reaches_the_scan(spark, sf_mid):
    df = hr.employee_lookup_job(spark, sf_mid, emp_nos=[10001, 10002])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(emp_no, [10001,10002])" in plan or "In(emp_no" in plan
    whole = {r.emp_no: r for r in hr.employee_lookup_job(spark, sf_mid).collect()}
    for r in df.collect():
        assert r == whole[r.emp_no]


def test_tasks_grow_with_the_rows(spark, monkeypatch):
    rows = [(e, 100 + y, f"200{y}-01-01", f"200{y + 1}-01-01") for e in range(100) for y in range(5)]
    salaries = spark.createDataFrame(rows, "emp_no long, salary int, from_date string, to_date string").selectExpr(
        "emp_no", "salary", "date(from_date) from_date", "date(to_date) to_date")
    monkeypatch.setattr(hr, "ROWS_PER_TASK", 50)
    raises = hr.salary_raises(salaries)
    assert raises.rdd.getNumPartitions() == 11
    assert {tuple(r)[1:] for r in raises.collect()} == {(4, 4)}
