"""Jobs for department comparisons and drill-downs."""

from pyspark.sql import DataFrame, SparkSession

from taktline.plans import sql_parts as sql
from taktline.reports import departments
from taktline.sources.plant import Plant


def department_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare departments by on-time rate, task duration, throughput and utilization."""
    return departments.department_scorecard(Plant.read(spark, data_dir))


DEPARTMENT_SCORECARD_SQL = f"""
SELECT dept_id, dept_name, count(*) AS tasks_logged, {sql.ON_TIME_PCT} AS on_time_pct,
       {sql.AVG_DURATION} AS avg_duration, {sql.AVG_VARIANCE} AS avg_variance,
       {sql.rounded("count(*)", "count(DISTINCT task_date)")} AS avg_daily_tasks,
       {sql.UTILIZATION_PCT} AS utilization_pct
FROM {sql.DEPT_ROWS} GROUP BY dept_id, dept_name
"""


def department_bottleneck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by utilization within each week to identify the line's bottleneck."""
    return departments.department_bottleneck(Plant.read(spark, data_dir))


DEPARTMENT_BOTTLENECK_SQL = f"""
SELECT {sql.start_of("week")} AS week_start, dept_id, dept_name, {sql.SHIFT_COUNT} AS staffed_shifts,
       {sql.UTILIZATION_PCT} AS utilization_pct, {sql.ON_TIME_PCT} AS on_time_pct,
       row_number() OVER (
           PARTITION BY week_start ORDER BY {sql.ACTIVE_MINUTES} / {sql.SHIFT_COUNT} DESC, {sql.ON_TIME_COUNT} / count(*), dept_id
       ) AS bottleneck_rank
FROM {sql.DEPT_ROWS} GROUP BY week_start, dept_id, dept_name
"""


def department_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return task counts by department and task, flagging each task's primary department."""
    return departments.department_tasks(Plant.read(spark, data_dir))


DEPARTMENT_TASKS_SQL = f"""
SELECT dept_id, task_id, dept_name, task_name, count(*) AS tasks_logged,
       {sql.rounded("100 * count(*)", "sum(count(*)) OVER (PARTITION BY task_id)")} AS share_pct,
       row_number() OVER (PARTITION BY task_id ORDER BY count(*) DESC, dept_id) = 1 AS is_main
FROM {sql.DEPT_TASK_ROWS} GROUP BY dept_id, task_id, dept_name, task_name
"""

_WORST = f"""(
    SELECT dept_id, {sql.ON_TIME_PCT} AS dept_on_time_pct FROM {sql.DEPT_ROWS}
    GROUP BY dept_id ORDER BY {sql.ON_TIME_COUNT} / count(*), dept_id LIMIT 1
)"""
_PUNCTUALITY = f"count(*) AS tasks_logged, {sql.LATE_COUNT} AS late_tasks, {sql.ON_TIME_PCT} AS on_time_pct"


def worst_department_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank employees by late task count in the department with the lowest on-time rate."""
    return departments.worst_department_employees(Plant.read(spark, data_dir))


WORST_DEPARTMENT_EMPLOYEES_SQL = f"""
SELECT employee_id, first_name, last_name, dept_id, dept_name, dept_on_time_pct, {_PUNCTUALITY},
       row_number() OVER (ORDER BY {sql.LATE_COUNT} DESC, {sql.ON_TIME_COUNT} / count(*), employee_id) AS delay_rank
FROM {sql.DEPT_ROWS} JOIN {_WORST} USING (dept_id)
GROUP BY employee_id, first_name, last_name, dept_id, dept_name, dept_on_time_pct
"""


def worst_department_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-task metrics for the department with the lowest on-time rate."""
    return departments.worst_department_tasks(Plant.read(spark, data_dir))


WORST_DEPARTMENT_TASKS_SQL = f"""
SELECT task_id, task_name, dept_id, dept_name, dept_on_time_pct, {_PUNCTUALITY},
       row_number() OVER (ORDER BY {sql.ON_TIME_COUNT} / count(*), task_id) AS task_rank
FROM {sql.DEPT_TASK_ROWS} JOIN {_WORST} USING (dept_id)
GROUP BY task_id, task_name, dept_id, dept_name, dept_on_time_pct
"""


def approx_bikes_handled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of bikes and employees per department by week, month, quarter and year."""
    return departments.approx_bikes_handled(Plant.read(spark, data_dir))


# Exact distinct counts that approx_bikes_handled estimates.
BIKES_HANDLED_SQL = "\nUNION ALL\n".join(
    f"""SELECT dept_id, '{grain}' AS grain, {sql.start_of(grain)} AS period_start, count(*) AS tasks_logged,
               count(DISTINCT bike_unit_id) AS bikes, count(DISTINCT employee_id) AS employees
        FROM {sql.DEPT_ROWS} GROUP BY dept_id, period_start"""
    for grain in ("week", "month", "quarter", "year")
)
