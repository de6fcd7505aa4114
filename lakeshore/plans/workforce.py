"""Workforce history over time: salary and department periods that overlap, monthly
headcount and payroll, and a star schema that keeps every department and title
an employee ever had.

A validity row holds from its ``from_date`` up to, but not including, its ``to_date``;
exact repeated rows count once. Histories are shuffled by ``emp_no`` once, into tasks of
bounded size, and every step that looks at an employee's own rows reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.plans.hr import DEFAULT_AS_OF, by_employee, employee_tasks
from lakeshore.sources.raw import read_table
from lakeshore.sources.warehouse import Warehouse

STAR_SOURCES = ["employees", "departments", "dept_emp", "titles", "salaries"]


def salary_history_overlap(dept_emp: DataFrame, salaries: DataFrame) -> DataFrame:
    """Each department row with each salary row of the employee that is in force on at
    least one common day, and the period they share."""
    tasks = employee_tasks(salaries)
    d = by_employee(dept_emp, tasks).where("from_date < to_date").select(
        "emp_no", "dept_no", F.col("from_date").alias("dept_from_date"), F.col("to_date").alias("dept_to_date"))
    s = by_employee(salaries, tasks).where("from_date < to_date").select(
        F.col("emp_no").alias("_emp"), "salary", F.col("from_date").alias("salary_from_date"),
        F.col("to_date").alias("salary_to_date"))
    common = ((F.col("emp_no") == F.col("_emp")) & (F.col("dept_from_date") < F.col("salary_to_date"))
              & (F.col("salary_from_date") < F.col("dept_to_date")))
    return d.join(s, common).select(
        "emp_no", "dept_no", "dept_from_date", "dept_to_date", "salary", "salary_from_date", "salary_to_date",
        F.greatest("dept_from_date", "salary_from_date").alias("overlap_from"),
        F.least("dept_to_date", "salary_to_date").alias("overlap_to"))


def employee_timeline(dept_emp: DataFrame, titles: DataFrame, salaries: DataFrame) -> DataFrame:
    """One type-2 history per employee out of three: a row for each longest period in which department, title and salary stay the
    same. Of several rows in force the latest one counts, then the least name or the highest salary."""
    def rows(df: DataFrame, kind: str, value: str, rank: Column) -> DataFrame:
        newest = F.struct((-F.unix_date("from_date")).alias("age"), rank.alias("rank"), F.col(value).cast("string").alias("value"))
        return df.where("from_date < to_date").select("emp_no", F.lit(kind).alias("kind"), "from_date", "to_date", newest.alias("newest"))

    held = rows(dept_emp, "dept", "dept_no", F.col("dept_no")).union(rows(titles, "title", "title", F.col("title"))).union(
        rows(salaries, "salary", "salary", F.lpad((F.lit(1 << 31) - F.col("salary")).cast("string"), 10, "0"))).repartition(employee_tasks(dept_emp, titles, salaries), "emp_no")
    per_employee = Window.partitionBy("emp_no").orderBy("valid_from")
    edges = held.select("emp_no", F.explode(F.array("from_date", "to_date")).alias("valid_from")).distinct()
    spans = edges.withColumn("valid_to", F.lead("valid_from").over(per_employee)).where("valid_to is not null")
    values = spans.join(held, "emp_no").where("from_date <= valid_from and valid_from < to_date").groupBy("emp_no", "valid_from", "valid_to").agg(
        *[F.min(F.when(F.col("kind") == kind, F.col("newest")))["value"].alias(kind) for kind in ("dept", "title", "salary")])
    same = F.lag("valid_to").over(per_employee) == F.col("valid_from")
    for c in ("dept", "title", "salary"):
        same = same & F.col(c).eqNullSafe(F.lag(c).over(per_employee))
    runs = values.withColumn("new", F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1)).withColumn("run", F.sum("new").over(per_employee))
    return runs.groupBy("emp_no", "run").agg(
        F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"), F.first("dept").alias("dept_no"), F.first("title").alias("title"),
        F.first("salary").cast("int").alias("salary")).drop("run")


def employee_timeline_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return employee_timeline(*(read_table(spark, source_dir, t) for t in ("dept_emp", "titles", "salaries")))


# ---------------------------------------------------------------- monthly headcount and payroll

def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def _month_end(number: str) -> Column:
    n = F.col(number)
    return F.last_day(F.make_date(F.floor(n / 12).cast("int"), (n % 12 + 1).cast("int"), F.lit(1)))


def _month_spans(history: DataFrame, last: Column) -> DataFrame:
    """The month ends on which each row is in force, as month numbers ``_a`` to ``_b``; rows without any are
    left out. A row holds on the end of its first month, and last on the month end before its ``to_date``."""
    return (history.withColumns({"_a": _month_number(F.col("from_date")),
                                 "_b": F.least(_month_number(F.col("to_date")) - 1, last)})
            .where("_a <= _b"))


def workforce_by_month(dept_emp: DataFrame, salaries: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Headcount, joiners, leavers and payroll per department and month end up to ``as_of``.

    Assignments that touch or overlap are merged into stays, so headcount is a running balance of stays begun and
    ended. Only payroll looks at single months, because the salary that counts (the latest begun, then the
    highest) can change in each; its months are summed per department before they are shuffled. Repeated rows
    change neither a stay nor the salary that counts."""
    tasks = employee_tasks(salaries)
    last = _month_number(F.date_add(F.lit(as_of).cast("date"), 1)) - 1
    earlier = Window.partitionBy("emp_no", "dept_no").orderBy("_a", "_b")
    reach = F.max("_b").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    stays = (_month_spans(dept_emp.repartition(tasks, "emp_no"), last)
             .withColumn("_new", F.when(F.col("_a") <= reach + 1, 0).otherwise(1))
             .withColumn("_stay", F.sum("_new").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("emp_no", "dept_no", "_stay").agg(F.min("_a").alias("_a"), F.max("_b").alias("_b")))

    moves = (stays.select("dept_no", F.explode(F.array(
        F.struct(F.col("_a").alias("month"), F.lit(1).alias("joined"), F.lit(0).alias("gone")),
        F.struct((F.col("_b") + 1).alias("month"), F.lit(0).alias("joined"), F.lit(1).alias("gone")))).alias("_m"))
        .select("dept_no", "_m.*").where(F.col("month") <= last)
        .groupBy("dept_no", "month").agg(F.sum("joined").alias("joiners"), F.sum("gone").alias("leavers")))
    months = Window.partitionBy("dept_no").orderBy("month")
    balance = moves.select("dept_no", "month", "joiners", "leavers",
                           F.sum(F.col("joiners") - F.col("leavers")).over(months).alias("headcount"),
                           F.coalesce(F.lead("month").over(months) - 1, last).alias("_until"))
    moved = F.col("_month") == F.col("month")
    heads = (balance.withColumn("_month", F.explode(F.sequence("month", "_until")))
             .select("dept_no", "_month", "headcount", F.when(moved, F.col("joiners")).otherwise(0).alias("joiners"),
                     F.when(moved, F.col("leavers")).otherwise(0).alias("leavers"))
             .where("headcount > 0 OR leavers > 0"))

    pay = _month_spans(salaries.repartition(tasks, "emp_no"), last).select(
        F.col("emp_no").alias("_emp"), F.struct("from_date", "salary").alias("_pay"), F.col("_a").alias("_pa"),
        F.col("_b").alias("_pb"))
    paid = (stays.join(pay, (F.col("emp_no") == F.col("_emp")) & (F.col("_a") <= F.col("_pb"))
                       & (F.col("_pa") <= F.col("_b")))
            .select("emp_no", "dept_no", "_pay",
                    F.explode(F.sequence(F.greatest("_a", "_pa"), F.least("_b", "_pb"))).alias("_month"))
            .groupBy("emp_no", "dept_no", "_month").agg(F.max("_pay").alias("_pay"))
            .groupBy("dept_no", "_month").agg(F.sum("_pay.salary").alias("payroll")))
    return heads.join(paid, ["dept_no", "_month"], "left").select(
        _month_end("_month").alias("month_end"), "dept_no", F.col("headcount").cast("bigint").alias("headcount"),
        F.col("joiners").cast("bigint").alias("joiners"), F.col("leavers").cast("bigint").alias("leavers"),
        F.coalesce("payroll", F.lit(0)).cast("bigint").alias("payroll"))


# ---------------------------------------------------------------- star schema

def _version_key(*columns: str) -> Column:
    """A key that stays the same from build to build: a digest of what makes the version."""
    return F.sha2(F.to_json(F.struct(*columns)), 256)


def department_versions(dept_emp: DataFrame, departments: DataFrame) -> DataFrame:
    """Every department assignment of every employee with its validity dates and its own key."""
    return (dept_emp.join(departments, "dept_no", "left")
            .select(_version_key("emp_no", "dept_no", "from_date", "to_date").alias("department_key"), "emp_no",
                    "dept_no", "dept_name", F.col("from_date").alias("valid_from"), F.col("to_date").alias("valid_to")))


def title_versions(titles: DataFrame) -> DataFrame:
    """Every title of every employee with its validity dates and its own key."""
    return titles.select(_version_key("emp_no", "title", "from_date", "to_date").alias("title_key"), "emp_no", "title",
                         F.col("from_date").alias("valid_from"), F.col("to_date").alias("valid_to"))


def with_version_key(facts: DataFrame, versions: DataFrame, key: str, value: str) -> DataFrame:
    """Add the key of the version in force on each fact's ``from_date``: the latest begun, then the least value.
    Facts without a version keep a NULL key; none is dropped or doubled."""
    v = versions.select(F.col("emp_no").alias("_emp"), F.struct(
        (-F.unix_date("valid_from")).alias("begun"), F.col(value).alias("value"), "valid_to", key).alias("_v"),
        F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"))
    in_force = ((F.col("emp_no") == F.col("_emp")) & (F.col("_from") <= F.col("from_date"))
                & (F.col("from_date") < F.col("_to")))
    return (facts.join(v, in_force, "left").groupBy(*facts.columns).agg(F.min("_v").alias("_v"))
            .select(*facts.columns, F.col(f"_v.{key}").alias(key)))


def workforce_star_build(sources: dict[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Store the raw, staging and mart layers, and return the salary facts as they read through their dimensions.

    raw: the landed tables. staging: the same without repeated rows. mart: ``dim_department`` and ``dim_title`` hold
    every version with its validity dates, ``dim_employee`` the names, and ``fact_salaries`` one row per salary with the
    keys of the versions in force when it began, so a later move or promotion leaves it as it was."""
    stage = {}
    for name, df in sources.items():
        raw = warehouse.replace(df, "raw", name)
        stage[name] = warehouse.replace(raw.distinct(), "staging", f"stg_{name}")
    people = warehouse.replace(stage["employees"].select("emp_no", "first_name", "last_name"), "mart", "dim_employee")
    departments = warehouse.replace(department_versions(stage["dept_emp"], stage["departments"]), "mart",
                                    "dim_department")
    titles = warehouse.replace(title_versions(stage["titles"]), "mart", "dim_title")
    keyed = with_version_key(stage["salaries"], departments, "department_key", "dept_no")
    facts = warehouse.replace(with_version_key(keyed, titles, "title_key", "title"), "mart", "fact_salaries")
    return (facts.join(people, "emp_no", "left")
            .join(departments.select("department_key", "dept_no", "dept_name"), "department_key", "left")
            .join(titles.select("title_key", "title"), "title_key", "left")
            .select("emp_no", "first_name", "last_name", "dept_no", "dept_name", "title", "salary", "from_date",
                    "to_date"))


# ---------------------------------------------------------------- jobs

def salary_history_overlap_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return salary_history_overlap(read_table(spark, source_dir, "dept_emp"), read_table(spark, source_dir, "salaries"))


def workforce_by_month_job(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return workforce_by_month(read_table(spark, source_dir, "dept_emp"), read_table(spark, source_dir, "salaries"),
                              as_of)


def workforce_star_build_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    sources = {name: read_table(spark, source_dir, name) for name in STAR_SOURCES}
    return workforce_star_build(sources, warehouse or Warehouse(spark, job="workforce"))


# ---------------------------------------------------------------- expected-result SQL (DuckDB)

SALARY_HISTORY_OVERLAP_SQL = """
SELECT d.emp_no, d.dept_no, d.from_date AS dept_from_date, d.to_date AS dept_to_date, s.salary,
       s.from_date AS salary_from_date, s.to_date AS salary_to_date,
       greatest(d.from_date, s.from_date) AS overlap_from, least(d.to_date, s.to_date) AS overlap_to
FROM (SELECT DISTINCT * FROM dept_emp) d JOIN (SELECT DISTINCT * FROM salaries) s USING (emp_no)
WHERE greatest(d.from_date, s.from_date) < least(d.to_date, s.to_date)
"""

WORKFORCE_BY_MONTH_SQL = f"""
WITH ends AS (SELECT last_day(m::DATE) AS m, last_day((m - INTERVAL 1 MONTH)::DATE) AS before
              FROM generate_series((SELECT date_trunc('month', min(from_date)) FROM dept_emp)::TIMESTAMP,
                                   TIMESTAMP '{DEFAULT_AS_OF}', INTERVAL 1 MONTH) t(m)
              WHERE last_day(m::DATE) <= DATE '{DEFAULT_AS_OF}'),
staff AS (SELECT DISTINCT m, emp_no, dept_no FROM ends JOIN dept_emp ON from_date <= m AND m < to_date),
pay AS (SELECT m, emp_no, arg_max(salary, (from_date, salary)) AS salary
        FROM ends JOIN salaries ON from_date <= m AND m < to_date GROUP BY m, emp_no),
here AS (SELECT s.m, s.dept_no, count(*) AS headcount, count(*) FILTER (WHERE p.emp_no IS NULL) AS joiners,
                coalesce(sum(pay.salary), 0) AS payroll
         FROM staff s JOIN ends USING (m)
         LEFT JOIN staff p ON p.m = ends.before AND p.emp_no = s.emp_no AND p.dept_no = s.dept_no
         LEFT JOIN pay ON pay.m = s.m AND pay.emp_no = s.emp_no GROUP BY s.m, s.dept_no),
gone AS (SELECT ends.m, p.dept_no, count(*) AS leavers FROM ends JOIN staff p ON p.m = ends.before
         LEFT JOIN staff s ON s.m = ends.m AND s.emp_no = p.emp_no AND s.dept_no = p.dept_no
         WHERE s.emp_no IS NULL GROUP BY ends.m, p.dept_no)
SELECT m AS month_end, dept_no, coalesce(headcount, 0)::BIGINT AS headcount, coalesce(joiners, 0)::BIGINT AS joiners,
       coalesce(leavers, 0)::BIGINT AS leavers, coalesce(payroll, 0)::BIGINT AS payroll
FROM here FULL JOIN gone USING (m, dept_no)
"""

WORKFORCE_STAR_SQL = """
WITH s AS (SELECT DISTINCT * FROM salaries),
d AS (SELECT s.*, dept_no FROM s JOIN dept_emp v ON v.emp_no = s.emp_no AND v.from_date <= s.from_date
                                                 AND s.from_date < v.to_date
      QUALIFY row_number() OVER (PARTITION BY s.emp_no, s.salary, s.from_date, s.to_date
                                 ORDER BY v.from_date DESC, dept_no) = 1),
t AS (SELECT s.*, title FROM s JOIN titles v ON v.emp_no = s.emp_no AND v.from_date <= s.from_date
                                             AND s.from_date < v.to_date
      QUALIFY row_number() OVER (PARTITION BY s.emp_no, s.salary, s.from_date, s.to_date
                                 ORDER BY v.from_date DESC, title) = 1)
SELECT s.emp_no, e.first_name, e.last_name, d.dept_no, n.dept_name, t.title, s.salary, s.from_date, s.to_date
FROM s LEFT JOIN (SELECT DISTINCT * FROM employees) e USING (emp_no)
LEFT JOIN d USING (emp_no, salary, from_date, to_date) LEFT JOIN t USING (emp_no, salary, from_date, to_date)
LEFT JOIN (SELECT DISTINCT * FROM departments) n ON n.dept_no = d.dept_no
"""

EMPLOYEE_TIMELINE_SQL = """
WITH e AS (SELECT emp_no, from_date AS d FROM dept_emp UNION SELECT emp_no, to_date FROM dept_emp UNION SELECT emp_no, from_date FROM titles
           UNION SELECT emp_no, to_date FROM titles UNION SELECT emp_no, from_date FROM salaries UNION SELECT emp_no, to_date FROM salaries),
s AS (SELECT emp_no, d, lead(d) OVER (PARTITION BY emp_no ORDER BY d) AS z FROM e),
v AS (SELECT *, (SELECT dept_no FROM dept_emp t WHERE t.emp_no = s.emp_no AND from_date <= d AND d < to_date ORDER BY from_date DESC, dept_no LIMIT 1) AS dept_no,
                (SELECT title FROM titles t WHERE t.emp_no = s.emp_no AND from_date <= d AND d < to_date ORDER BY from_date DESC, title LIMIT 1) AS title,
                (SELECT salary FROM salaries t WHERE t.emp_no = s.emp_no AND from_date <= d AND d < to_date ORDER BY from_date DESC, salary DESC LIMIT 1) AS salary
      FROM s WHERE z IS NOT NULL),
g AS (SELECT *, row_number() OVER (PARTITION BY emp_no ORDER BY d) - row_number() OVER (PARTITION BY emp_no, dept_no, title, salary ORDER BY d) AS run FROM v)
SELECT emp_no, min(d) AS valid_from, max(z) AS valid_to, dept_no, title, salary FROM g
WHERE dept_no IS NOT NULL OR title IS NOT NULL OR salary IS NOT NULL GROUP BY emp_no, dept_no, title, salary, run
"""
