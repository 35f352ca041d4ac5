"""Staff and department jobs: joins, subqueries, per-department extremes,
reports, key audits and a mapped column update written as a new snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import relational as R
from kestrel.session import run_dir
from kestrel.sources.sinks import write_table
from kestrel.sources.tables import read_table


def _staff(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "staff")


def _departments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "departments")


def join_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees with their department name, salary at least 50,000."""
    return R.inner_join_filtered(_staff(spark, base_dir), _departments(spark, base_dir))


JOIN_INNER_SQL = """
SELECT s.emp_id, s.emp_name, d.dept_name, s.salary
FROM staff s JOIN departments d ON s.dept_id = d.dept_id
WHERE s.salary >= 50000
"""


def join_left(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every employee with the department name when it exists."""
    return R.left_join_names(_staff(spark, base_dir), _departments(spark, base_dir))


JOIN_LEFT_SQL = """
SELECT s.emp_id, s.emp_name, s.dept_id, d.dept_name
FROM staff s LEFT JOIN departments d ON s.dept_id = d.dept_id
"""


def join_right(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headcount and mean salary for every department, staffed or not."""
    return R.department_averages(_staff(spark, base_dir), _departments(spark, base_dir))


JOIN_RIGHT_SQL = """
SELECT d.dept_id, d.dept_name, count(s.emp_id)::BIGINT AS headcount, avg(s.salary) AS avg_salary
FROM staff s RIGHT JOIN departments d ON s.dept_id = d.dept_id
GROUP BY d.dept_id, d.dept_name
"""


def join_anti(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departments without staff and staff with unknown department codes."""
    return R.unmatched_keys(_staff(spark, base_dir), _departments(spark, base_dir))


JOIN_ANTI_SQL = """
SELECT 'department_without_staff' AS side, d.dept_id::BIGINT AS id
FROM departments d WHERE NOT EXISTS (SELECT 1 FROM staff s WHERE s.dept_id = d.dept_id)
UNION ALL
SELECT 'staff_without_department', s.emp_id
FROM staff s WHERE s.dept_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM departments d WHERE d.dept_id = s.dept_id)
"""


def above_global_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees paid above the company mean, plus the count at or below it."""
    return R.above_global_mean(_staff(spark, base_dir))


ABOVE_GLOBAL_MEAN_SQL = """
WITH m AS (SELECT avg(salary) AS mean FROM staff)
SELECT emp_id, salary, mean, NULL::BIGINT AS at_or_below FROM staff, m WHERE salary > mean
UNION ALL
SELECT NULL::BIGINT, NULL::DOUBLE, mean, count(*) FILTER (WHERE salary <= mean)
FROM staff, m GROUP BY mean
"""


def above_group_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees earning more than their department's mean salary."""
    return R.above_group_mean(_staff(spark, base_dir))


ABOVE_GROUP_MEAN_SQL = """
SELECT emp_id, dept_id, salary, dept_mean FROM (
  SELECT *, avg(salary) OVER (PARTITION BY dept_id) AS dept_mean FROM staff WHERE dept_id IS NOT NULL
) WHERE salary > dept_mean
"""


def above_named_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees paid more than the reference employee (smallest emp_id)."""
    return R.above_named_row(_staff(spark, base_dir))


ABOVE_NAMED_ROW_SQL = """
WITH r AS (SELECT salary AS ref_salary FROM staff WHERE emp_id = (SELECT min(emp_id) FROM staff))
SELECT emp_id, salary, ref_salary FROM staff, r WHERE salary > ref_salary
"""


def nested_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The highest department mean salary and the department holding it."""
    return R.max_group_mean(_staff(spark, base_dir), _departments(spark, base_dir))


NESTED_AGGREGATE_SQL = """
WITH m AS (
  SELECT d.dept_id, d.dept_name, avg(s.salary) AS m
  FROM staff s JOIN departments d ON s.dept_id = d.dept_id GROUP BY d.dept_id, d.dept_name
)
SELECT dept_name, m AS max_avg_salary FROM m WHERE m IS NOT NULL
ORDER BY m DESC, dept_id LIMIT 1
"""


def arg_extreme(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per department the best-paid employee (ties: smaller emp_id)."""
    return R.best_paid(_staff(spark, base_dir))


ARG_EXTREME_SQL = """
SELECT dept_id, emp_id, emp_name, salary AS max_salary FROM staff
WHERE dept_id IS NOT NULL AND salary IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dept_id ORDER BY salary DESC, emp_id) = 1
"""


def share_of_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each department's share of the salary bill, in percent."""
    return R.salary_share(_staff(spark, base_dir))


SHARE_OF_TOTAL_SQL = """
WITH g AS (SELECT dept_id, coalesce(sum(salary), 0)::DOUBLE AS salary_total FROM staff GROUP BY dept_id)
SELECT dept_id, salary_total, 100.0 * salary_total / NULLIF(sum(salary_total) OVER (), 0) AS pct FROM g
"""


def second_largest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Second-highest distinct salary per department."""
    return R.second_largest(_staff(spark, base_dir))


SECOND_LARGEST_SQL = """
WITH d AS (SELECT DISTINCT dept_id FROM staff WHERE dept_id IS NOT NULL),
r AS (
  SELECT dept_id, salary, dense_rank() OVER (PARTITION BY dept_id ORDER BY salary DESC) AS k
  FROM (SELECT DISTINCT dept_id, salary FROM staff WHERE dept_id IS NOT NULL AND salary IS NOT NULL)
)
SELECT d.dept_id, r.salary AS second_salary FROM d LEFT JOIN r ON d.dept_id = r.dept_id AND r.k = 2
"""


def staff_department_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-department headcount, pay, newest joiner, gender mix and pay rank."""
    return R.department_report(_staff(spark, base_dir), _departments(spark, base_dir))


STAFF_DEPARTMENT_REPORT_SQL = """
WITH p AS (
  SELECT dept_id, count(*) AS headcount, avg(salary) AS avg_salary, max(salary) AS max_salary,
    max(doj) AS latest_doj,
    count(*) FILTER (WHERE upper(trim(gender)) = 'F') AS female,
    count(*) FILTER (WHERE upper(trim(gender)) = 'M') AS male
  FROM staff GROUP BY dept_id
),
r AS (
  SELECT d.dept_id, d.dept_name, coalesce(headcount, 0)::BIGINT AS headcount, avg_salary, max_salary,
    latest_doj, coalesce(female, 0)::BIGINT AS female, coalesce(male, 0)::BIGINT AS male
  FROM departments d LEFT JOIN p ON d.dept_id = p.dept_id
)
SELECT *, CASE WHEN avg_salary IS NOT NULL THEN
  dense_rank() OVER (PARTITION BY avg_salary IS NULL ORDER BY avg_salary DESC) END::INT AS salary_rank
FROM r
"""


def table_add_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the staff table as snapshot 1, add the pay band from the
    department mapping as snapshot 2, and return (emp_id, dept_id, band)
    from snapshot 2.  Snapshot 1 stays readable beside it."""
    root = run_dir(spark, "staff_snapshots")
    v1 = write_table(_staff(spark, base_dir), f"{root}/version=1")
    v2 = write_table(R.add_band(v1, _departments(spark, base_dir)), f"{root}/version=2")
    return v2.select("emp_id", "dept_id", "band")


TABLE_ADD_UPDATE_SQL = """
SELECT s.emp_id, s.dept_id,
  CASE d.dept_name WHEN 'Engineering' THEN 'B3' WHEN 'Research' THEN 'B3' WHEN 'Sales' THEN 'B2'
    WHEN 'Marketing' THEN 'B2' WHEN 'Finance' THEN 'B1' END AS band
FROM staff s LEFT JOIN departments d ON s.dept_id = d.dept_id
"""


def key_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated primary keys and staff rows pointing at missing departments."""
    return R.key_violations(
        _staff(spark, base_dir), "emp_id", "staff", _departments(spark, base_dir),
        "dept_id", "departments", "dept_id",
    )


KEY_AUDIT_SQL = """
SELECT 'duplicate_key' AS kind, 'staff' AS "table", emp_id::BIGINT AS key_value, count(*) AS n
FROM staff GROUP BY emp_id HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_key', 'departments', dept_id::BIGINT, count(*)
FROM departments GROUP BY dept_id HAVING count(*) > 1
UNION ALL
SELECT 'orphan', 'staff', s.dept_id::BIGINT, count(*)
FROM staff s WHERE s.dept_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM departments d WHERE d.dept_id = s.dept_id)
GROUP BY s.dept_id
"""


def map_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gender codes through the exact mapping M -> 1, F -> 0."""
    return R.encode_map(_staff(spark, base_dir), "emp_id", "gender", {"M": 1, "F": 0})


MAP_ENCODE_SQL = """
SELECT emp_id, gender, CASE gender WHEN 'M' THEN 1 WHEN 'F' THEN 0 END::INT AS gender_code FROM staff
"""
