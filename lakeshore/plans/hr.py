"""Employee history analytics: department salary benchmarks, salary raises,
current-employee snapshots and lookups, the department x salary history view and
its per-employee roll-up, and lookups served from a clustered salary layout.

Open rows of a validity history have ``to_date = 9999-01-01``. Exact repeated
rows are removed before any measure is taken.

Scale notes: everything is keyed by ``emp_no``, so the employee-level joins run on
one hash partitioning, whose number of tasks grows with the rows so that the memory of
a task does not; department-level inputs (a dozen rows) are joined last so
adaptive execution can broadcast them after measuring them. The roll-up is built
from one aggregate per side and never materialises the department x salary pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.dates import OPEN_END, is_open, tenure_days, tenure_years
from lakeshore.operators.joins import replicate_rows
from lakeshore.operators.ordering import page_rows
from lakeshore.sources.jdbc import key_bounds, scan_jdbc
from lakeshore.sources.layout import date_lookup, is_clustered, key_lookup, read_clustered, write_clustered
from lakeshore.sources.raw import read_table
from lakeshore.sources.warehouse import Warehouse

DEFAULT_AS_OF = "2026-01-31"
SNAPSHOT_COLUMNS = ["emp_no", "first_name", "last_name", "current_department", "current_title", "hire_date",
                    "days_working", "years_working", "current_salary", "amount_of_salary_raises",
                    "sum_of_salary_raises", "avg_salary_of_department", "delta_vs_dept_avg"]


ROWS_PER_TASK = 250_000


def employee_tasks(*histories: DataFrame) -> int:
    """How many tasks share the employees, so that each gets about ``ROWS_PER_TASK`` rows of these histories. For stored tables
    the count reads only the file footers."""
    return 1 + sum(df.count() for df in histories) // ROWS_PER_TASK


def by_employee(df: DataFrame, tasks: int) -> DataFrame:
    """Exact repeats removed after one shuffle by emp_no; the hash partitioning also
    serves every later join and window on emp_no, so each input moves once. A fixed number
    of tasks is never merged into fewer, larger ones."""
    return df.repartition(tasks, "emp_no").distinct()


def _open_distinct(df: DataFrame, tasks: int) -> DataFrame:
    return by_employee(df.where(is_open("to_date")), tasks)


def department_salary_benchmark(dept_emp: DataFrame, salaries: DataFrame, tasks: int | None = None) -> DataFrame:
    """Mean current salary of each department's current staff. Every (open
    department row, open salary row) pair of an employee counts once; the pairs
    are summed per employee first, so no pair is materialised."""
    tasks = tasks or employee_tasks(salaries)
    pay = (_open_distinct(salaries, tasks).groupBy("emp_no")
           .agg(F.sum("salary").alias("pay_sum"), F.count(F.lit(1)).alias("pay_n")))
    return (_open_distinct(dept_emp, tasks).join(pay, "emp_no", "inner")
            .groupBy("dept_no")
            .agg((F.sum("pay_sum") / F.sum("pay_n")).cast("double").alias("avg_dept_salary")))


def salary_raises(salaries: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per employee: number of raises and their total; cuts and equal salaries add 0.
    Rows are hash-partitioned by emp_no once; the lag window and the final aggregate
    reuse that partitioning. A repeated row follows its equal, so it adds 0 too."""
    s = salaries.repartition(tasks or employee_tasks(salaries), "emp_no")
    w = Window.partitionBy("emp_no").orderBy("from_date", "to_date", "salary")
    change = F.col("salary") - F.coalesce(F.lag("salary").over(w), F.col("salary"))
    return (s.withColumn("change", change)
            .groupBy("emp_no")
            .agg(F.count_if(F.col("change") > 0).cast("bigint").alias("amount_of_salary_raises"),
                 F.sum(F.when(F.col("change") > 0, F.col("change")).otherwise(F.lit(0)))
                  .cast("bigint").alias("sum_of_salary_raises")))


def _snapshot_columns(df: DataFrame, as_of) -> DataFrame:
    days = tenure_days("hire_date", as_of)
    return df.select(
        "emp_no", "first_name", "last_name", F.col("dept_name").alias("current_department"),
        F.col("title").alias("current_title"), "hire_date", days.cast("int").alias("days_working"),
        tenure_years(days).alias("years_working"), F.col("salary").cast("int").alias("current_salary"),
        F.coalesce("amount_of_salary_raises", F.lit(0)).cast("bigint").alias("amount_of_salary_raises"),
        F.coalesce("sum_of_salary_raises", F.lit(0)).cast("bigint").alias("sum_of_salary_raises"),
        F.col("avg_dept_salary").alias("avg_salary_of_department"),
        (F.col("salary") - F.col("avg_dept_salary")).cast("double").alias("delta_vs_dept_avg"))


def employee_snapshot(employees: DataFrame, departments: DataFrame, dept_emp: DataFrame, titles: DataFrame,
                      salaries: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per current employee x open department x open title x open salary."""
    tasks = employee_tasks(salaries)
    de = _open_distinct(dept_emp, tasks).select("emp_no", "dept_no")
    t = _open_distinct(titles, tasks).select("emp_no", "title")
    s = _open_distinct(salaries, tasks).select("emp_no", "salary")
    people = (by_employee(employees, tasks).join(de, "emp_no").join(t, "emp_no").join(s, "emp_no")
              .join(salary_raises(salaries, tasks), "emp_no", "left"))
    out = (people.join(departments.distinct(), "dept_no")
           .join(department_salary_benchmark(dept_emp, salaries, tasks), "dept_no", "left"))
    return _snapshot_columns(out, as_of)


def employee_lookup(employees: DataFrame, departments: DataFrame, dept_emp: DataFrame, titles: DataFrame,
                    salaries: DataFrame, emp_nos, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The snapshot columns for chosen employees (a list or a DataFrame of emp_no),
    leavers included: current values come from the open row with the greatest
    from_date and are NULL without one. Department means use all staff.

    A list becomes an ``IN`` filter that reaches every Parquet scan; a DataFrame of keys picks the
    employees, to whom the other tables are joined."""
    tasks = employee_tasks(salaries)
    if isinstance(emp_nos, DataFrame):
        people = by_employee(employees, tasks).join(by_employee(emp_nos.select("emp_no"), tasks), "emp_no", "left_semi")

        def chosen(df: DataFrame) -> DataFrame:
            return df
    else:
        wanted = [int(e) for e in emp_nos]

        def chosen(df: DataFrame) -> DataFrame:
            return df.where(F.col("emp_no").isin(wanted))

        people = by_employee(chosen(employees), tasks)

    def latest_open(df: DataFrame, value: str) -> DataFrame:
        return (chosen(df).where(is_open("to_date")).repartition(tasks, "emp_no").groupBy("emp_no")
                .agg(F.max_by(value, F.struct("from_date", value)).alias(value)))

    people = (people.join(latest_open(dept_emp, "dept_no"), "emp_no", "left")
              .join(latest_open(titles, "title"), "emp_no", "left")
              .join(latest_open(salaries, "salary"), "emp_no", "left")
              .join(salary_raises(chosen(salaries), tasks), "emp_no", "left"))
    out = (people.join(departments.distinct(), "dept_no", "left")
           .join(department_salary_benchmark(dept_emp, salaries, tasks), "dept_no", "left"))
    return _snapshot_columns(out, as_of)


def employee_history(employees: DataFrame, departments: DataFrame, dept_emp: DataFrame,
                     salaries: DataFrame) -> DataFrame:
    """Each department row of an employee paired with each of their salary rows,
    whatever the dates; employees and departments must exist."""
    tasks = employee_tasks(salaries)
    de = by_employee(dept_emp, tasks).select("emp_no", "dept_no")
    s = by_employee(salaries, tasks).select("emp_no", "salary", F.col("from_date").alias("salary_from_date"),
                                            F.col("to_date").alias("salary_to_date"))
    return (by_employee(employees, tasks).join(de, "emp_no").join(s, "emp_no")
            .join(departments.distinct(), "dept_no")
            .select("emp_no", "birth_date", "first_name", "last_name", "gender", "hire_date", "dept_no",
                    "dept_name", "salary", "salary_from_date", "salary_to_date"))


def employee_rollup(employees: DataFrame, departments: DataFrame, dept_emp: DataFrame,
                    salaries: DataFrame, tasks: int | None = None) -> DataFrame:
    """One summary row per employee of the history view. Every salary row occurs once
    per department row, so counts multiply and the mean is the salary mean; both
    sides are aggregated separately and joined one-to-one."""
    tasks = tasks or employee_tasks(salaries)
    dept_side = (by_employee(dept_emp, tasks).join(departments.distinct(), "dept_no")
                 .groupBy("emp_no")
                 .agg(F.count(F.lit(1)).alias("_dept_rows"), F.count_distinct("dept_no").alias("departments_worked"),
                      F.min("dept_no").alias("first_dept_no"), F.min("dept_name").alias("first_dept_name")))
    pay_side = (by_employee(salaries, tasks).groupBy("emp_no")
                .agg(F.count(F.lit(1)).alias("_pay_rows"), F.min("from_date").alias("first_salary_from_date"),
                     F.max("to_date").alias("last_salary_to_date"), F.min("salary").alias("min_salary"),
                     F.max("salary").alias("max_salary"), F.avg("salary").alias("avg_salary")))
    return (by_employee(employees, tasks).join(dept_side, "emp_no").join(pay_side, "emp_no")
            .select("emp_no", "birth_date", "first_name", "last_name", "gender", "hire_date",
                    F.col("departments_worked").cast("bigint").alias("departments_worked"),
                    "first_dept_no", "first_dept_name", "first_salary_from_date", "last_salary_to_date",
                    (F.col("_dept_rows") * F.col("_pay_rows")).cast("bigint").alias("salary_records"),
                    F.col("min_salary").cast("int").alias("min_salary"),
                    F.col("max_salary").cast("int").alias("max_salary"),
                    F.col("avg_salary").cast("double").alias("avg_salary"),
                    (F.col("max_salary") - F.col("min_salary")).cast("int").alias("salary_growth")))


def replicated_page(salaries: DataFrame, emp_no, n: int = 25, offset: int = 0, page: int = 100) -> DataFrame:
    """Rows of the n-fold salary table for one employee, one page at a time. The key
    filter is applied before the copies are generated and reaches the scan."""
    one = salaries.where(F.col("emp_no") == emp_no)
    return page_rows(replicate_rows(one, n, "copy"),
                     [F.col("from_date"), F.col("salary"), F.col("copy"), F.col("to_date")], offset, page)


# ---------------------------------------------------------------- jobs

def _hr(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, source_dir, n) for n in names]


def department_salary_benchmark_job(spark: SparkSession, source_dir: str) -> DataFrame:
    de, s = _hr(spark, source_dir, "dept_emp", "salaries")
    out = department_salary_benchmark(de, s)
    out.createOrReplaceTempView("department_salary_benchmark")
    return out


def salary_raises_job(spark: SparkSession, source_dir: str) -> DataFrame:
    (s,) = _hr(spark, source_dir, "salaries")
    out = salary_raises(s)
    out.createOrReplaceTempView("salary_raises")
    return out


def employee_snapshot_job(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    e, d, de, t, s = _hr(spark, source_dir, "employees", "departments", "dept_emp", "titles", "salaries")
    out = employee_snapshot(e, d, de, t, s, as_of)
    out.createOrReplaceTempView("employee_snapshot")
    return out


def employee_lookup_job(spark: SparkSession, source_dir: str, emp_nos=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Lookup for the listed employees; without a list, for every employee."""
    e, d, de, t, s = _hr(spark, source_dir, "employees", "departments", "dept_emp", "titles", "salaries")
    return employee_lookup(e, d, de, t, s, e.select("emp_no") if emp_nos is None else emp_nos, as_of)


def employee_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    e, d, de, s = _hr(spark, source_dir, "employees", "departments", "dept_emp", "salaries")
    out = employee_history(e, d, de, s)
    out.createOrReplaceTempView("employee_history")
    return out


def employee_rollup_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Summarise the employee history and fully replace the ``emp_rollup`` table."""
    wh = warehouse or Warehouse(spark, job="hr")
    e, d, de, s = _hr(spark, source_dir, "employees", "departments", "dept_emp", "salaries")
    return wh.replace(employee_rollup(e, d, de, s), "marts", "emp_rollup")


def employee_rollup_from_database(spark: SparkSession, url: str, warehouse: Warehouse | None = None,
                                  num_partitions: int = 8, properties: dict[str, str] | None = None,
                                  quote: str = '"') -> DataFrame:
    """Extract the HR tables from a database and replace the ``emp_rollup`` table.

    Each table keyed by employee is read in ``num_partitions`` key ranges of emp_no
    (bounds asked of the database), so the extract runs as parallel range queries
    instead of one cursor; the small departments table is read whole."""
    wh = warehouse or Warehouse(spark, job="hr")

    def extract(table: str) -> DataFrame:
        lo, hi = key_bounds(spark, url, table, f"{quote}emp_no{quote}", properties)
        return scan_jdbc(spark, url, table, "emp_no", lo, hi, num_partitions, properties)

    departments = scan_jdbc(spark, url, "departments", properties=properties)
    return wh.replace(employee_rollup(extract("employees"), departments, extract("dept_emp"), extract("salaries"),
                                      num_partitions), "marts", "emp_rollup")


def _clustered_salaries(spark: SparkSession, source_dir: str, warehouse: Warehouse | None) -> str:
    """Path of the laid-out salaries, written only if this warehouse does not hold them yet."""
    path = (warehouse or Warehouse(spark, job="hr")).path("clustered", "salaries")
    if not is_clustered(spark, path):
        write_clustered(read_table(spark, source_dir, "salaries"), path, "from_date", "emp_no", "from_year")
    return path


def cluster_salaries_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Store salaries laid out anew for from_date and emp_no lookups; return the copy."""
    path = (warehouse or Warehouse(spark, job="hr")).path("clustered", "salaries")
    write_clustered(read_table(spark, source_dir, "salaries"), path, "from_date", "emp_no", "from_year")
    return read_clustered(spark, path)


def salary_date_lookup_job(spark: SparkSession, source_dir: str, d=None,
                           warehouse: Warehouse | None = None) -> DataFrame:
    """Salary rows starting on ``d`` (default: the latest start date), read from the
    clustered layout so only the matching year folder and row groups are scanned. With
    the same warehouse, later lookups write nothing; ``cluster_salaries_job`` refreshes it."""
    path = _clustered_salaries(spark, source_dir, warehouse)
    if d is None:
        d = read_clustered(spark, path).agg(F.max("from_date")).first()[0]
    return date_lookup(spark, path, "from_date", d, partition_col="from_year")


def salary_employee_lookup_job(spark: SparkSession, source_dir: str, emp_no: int,
                               warehouse: Warehouse | None = None) -> DataFrame:
    """All salary rows of one employee, read from the range of employees that holds them."""
    return key_lookup(spark, _clustered_salaries(spark, source_dir, warehouse), "emp_no", emp_no)


def replicated_salary_page_job(spark: SparkSession, source_dir: str, emp_no=None, n: int = 25,
                               offset: int = 10, page: int = 100) -> DataFrame:
    """Page of one employee's rows in the n-fold table (default: the smallest emp_no)."""
    (s,) = _hr(spark, source_dir, "salaries")
    key = s.agg(F.min("emp_no")).scalar() if emp_no is None else F.lit(emp_no)
    return replicated_page(s, key, n, offset, page)


# ---------------------------------------------------------------- expected-result SQL (DuckDB)

_OPEN = f"DATE '{OPEN_END}'"

DEPARTMENT_SALARY_BENCHMARK_SQL = f"""
WITH de AS (SELECT DISTINCT * FROM dept_emp WHERE to_date = {_OPEN}),
     s AS (SELECT DISTINCT * FROM salaries WHERE to_date = {_OPEN})
SELECT de.dept_no, avg(s.salary)::DOUBLE AS avg_dept_salary
FROM de JOIN s USING (emp_no) GROUP BY de.dept_no
"""

SALARY_RAISES_SQL = """
WITH s AS (SELECT DISTINCT * FROM salaries),
     c AS (SELECT emp_no, salary - coalesce(lag(salary) OVER (PARTITION BY emp_no ORDER BY from_date, to_date, salary),
                                            salary) AS change FROM s)
SELECT emp_no, count(*) FILTER (WHERE change > 0)::BIGINT AS amount_of_salary_raises,
       sum(CASE WHEN change > 0 THEN change ELSE 0 END)::BIGINT AS sum_of_salary_raises
FROM c GROUP BY emp_no
"""

_SNAPSHOT_SELECT = """
SELECT p.emp_no, p.first_name, p.last_name, d.dept_name AS current_department, p.title AS current_title,
       p.hire_date, (DATE '{as_of}' - p.hire_date)::INTEGER AS days_working,
       round((DATE '{as_of}' - p.hire_date)::DECIMAL(12,0) / 365.25, 2)::DECIMAL(10,2) AS years_working,
       p.salary::INTEGER AS current_salary,
       coalesce(r.amount_of_salary_raises, 0)::BIGINT AS amount_of_salary_raises,
       coalesce(r.sum_of_salary_raises, 0)::BIGINT AS sum_of_salary_raises,
       b.avg_dept_salary AS avg_salary_of_department, (p.salary - b.avg_dept_salary)::DOUBLE AS delta_vs_dept_avg
"""

EMPLOYEE_SNAPSHOT_SQL = f"""
WITH bench AS ({DEPARTMENT_SALARY_BENCHMARK_SQL}), raises AS ({SALARY_RAISES_SQL}),
     de AS (SELECT DISTINCT * FROM dept_emp WHERE to_date = {_OPEN}),
     t AS (SELECT DISTINCT * FROM titles WHERE to_date = {_OPEN}),
     s AS (SELECT DISTINCT * FROM salaries WHERE to_date = {_OPEN}),
     p AS (SELECT e.*, de.dept_no, t.title, s.salary FROM (SELECT DISTINCT * FROM employees) e
           JOIN de USING (emp_no) JOIN t USING (emp_no) JOIN s USING (emp_no))
{_SNAPSHOT_SELECT.format(as_of=DEFAULT_AS_OF)}
FROM p JOIN (SELECT DISTINCT * FROM departments) d USING (dept_no)
LEFT JOIN raises r USING (emp_no) LEFT JOIN bench b ON b.dept_no = p.dept_no
"""

EMPLOYEE_LOOKUP_SQL = f"""
WITH bench AS ({DEPARTMENT_SALARY_BENCHMARK_SQL}), raises AS ({SALARY_RAISES_SQL}),
     de AS (SELECT emp_no, arg_max(dept_no, (from_date, dept_no)) AS dept_no
            FROM (SELECT DISTINCT * FROM dept_emp WHERE to_date = {_OPEN}) GROUP BY emp_no),
     t AS (SELECT emp_no, arg_max(title, (from_date, title)) AS title
           FROM (SELECT DISTINCT * FROM titles WHERE to_date = {_OPEN}) GROUP BY emp_no),
     s AS (SELECT emp_no, arg_max(salary, (from_date, salary)) AS salary
           FROM (SELECT DISTINCT * FROM salaries WHERE to_date = {_OPEN}) GROUP BY emp_no),
     p AS (SELECT e.*, de.dept_no, t.title, s.salary FROM (SELECT DISTINCT * FROM employees) e
           LEFT JOIN de USING (emp_no) LEFT JOIN t USING (emp_no) LEFT JOIN s USING (emp_no))
{_SNAPSHOT_SELECT.format(as_of=DEFAULT_AS_OF)}
FROM p LEFT JOIN (SELECT DISTINCT * FROM departments) d ON d.dept_no = p.dept_no
LEFT JOIN raises r ON r.emp_no = p.emp_no LEFT JOIN bench b ON b.dept_no = p.dept_no
"""

EMPLOYEE_HISTORY_SQL = """
SELECT e.emp_no, e.birth_date, e.first_name, e.last_name, e.gender, e.hire_date, de.dept_no, d.dept_name,
       s.salary, s.from_date AS salary_from_date, s.to_date AS salary_to_date
FROM (SELECT DISTINCT * FROM employees) e
JOIN (SELECT DISTINCT * FROM dept_emp) de ON de.emp_no = e.emp_no
JOIN (SELECT DISTINCT * FROM departments) d ON d.dept_no = de.dept_no
JOIN (SELECT DISTINCT * FROM salaries) s ON s.emp_no = e.emp_no
"""

EMPLOYEE_ROLLUP_SQL = f"""
SELECT emp_no, birth_date, first_name, last_name, gender, hire_date,
       count(DISTINCT dept_no)::BIGINT AS departments_worked, min(dept_no) AS first_dept_no,
       min(dept_name) AS first_dept_name, min(salary_from_date) AS first_salary_from_date,
       max(salary_to_date) AS last_salary_to_date, count(*)::BIGINT AS salary_records,
       min(salary)::INTEGER AS min_salary, max(salary)::INTEGER AS max_salary, avg(salary)::DOUBLE AS avg_salary,
       (max(salary) - min(salary))::INTEGER AS salary_growth
FROM ({EMPLOYEE_HISTORY_SQL}) h
GROUP BY emp_no, birth_date, first_name, last_name, gender, hire_date
"""

CLUSTER_SALARIES_SQL = "SELECT emp_no, salary, from_date, to_date FROM salaries"

SALARY_DATE_LOOKUP_SQL = """
SELECT emp_no, salary, from_date, to_date FROM salaries
WHERE from_date = (SELECT max(from_date) FROM salaries)
"""

REPLICATED_SALARY_PAGE_SQL = """
SELECT s.emp_no, s.salary, s.from_date, s.to_date, c.copy
FROM salaries s, (SELECT range::BIGINT AS copy FROM range(1, 26)) c
WHERE s.emp_no = (SELECT min(emp_no) FROM salaries)
ORDER BY s.from_date, s.salary, c.copy, s.to_date
LIMIT 100 OFFSET 10
"""
