"""Jobs for employee performance and workforce demographics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from taktline.plans import REPORTING_DAY
from taktline.plans import sql_parts as sql
from taktline.reports import employees, workforce
from taktline.sources.plant import Plant

_EMPLOYEE_ROWS = "task_log JOIN employee USING (employee_id)"


def employee_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return productivity, speed and schedule adherence metrics for each employee."""
    return employees.employee_scorecard(Plant.read(spark, data_dir))


EMPLOYEE_SCORECARD_SQL = f"""
SELECT employee_id, first_name, last_name, department_id, count(*) AS tasks_logged,
       count(DISTINCT task_date) AS active_days, {sql.rounded("tasks_logged", "active_days")} AS tasks_per_day,
       count(DISTINCT bike_unit_id) AS bikes_handled, {sql.AVG_DURATION} AS avg_duration,
       {sql.ON_TIME_PCT} AS on_time_pct
FROM {_EMPLOYEE_ROWS} GROUP BY employee_id, first_name, last_name, department_id
"""


def employee_daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's daily task count and shift utilization, flagging utilization under 60%."""
    return employees.daily_utilization(Plant.read(spark, data_dir))


EMPLOYEE_DAILY_UTILIZATION_SQL = f"""
SELECT employee_id, task_date, count(*) AS tasks_logged, {sql.ACTIVE_MINUTES} AS active_minutes,
       {sql.UTILIZATION_PCT} AS utilization_pct, 100 * active_minutes < 60 * 540 AS breached
FROM {_EMPLOYEE_ROWS} GROUP BY employee_id, task_date
"""


def employee_monthly_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each employee's monthly utilization with their department's."""
    return employees.utilization_by_period(Plant.read(spark, data_dir), "month")


EMPLOYEE_MONTHLY_UTILIZATION_SQL = f"""
WITH months AS (
    SELECT employee_id, {sql.start_of("month")} AS month_start, dept_id, count(DISTINCT task_date) AS active_days,
           {sql.ACTIVE_MINUTES} AS active_minutes, {sql.UTILIZATION_PCT} AS utilization_pct
    FROM {_EMPLOYEE_ROWS} LEFT JOIN department ON dept_id = department_id
    GROUP BY employee_id, month_start, dept_id
), departments AS (
    SELECT dept_id, month_start,
           {sql.rounded("100 * sum(active_minutes)", "540 * sum(active_days)")} AS dept_utilization_pct
    FROM months GROUP BY dept_id, month_start
)
SELECT months.*, dept_utilization_pct FROM months LEFT JOIN departments USING (dept_id, month_start)
"""


def top_employees_by_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five employees who logged the most tasks."""
    return employees.top_employees_by_tasks(Plant.read(spark, data_dir))


TOP_EMPLOYEES_BY_TASKS_SQL = f"""
SELECT employee_id, first_name, last_name, count(*) AS tasks_logged,
       row_number() OVER (ORDER BY count(*) DESC, employee_id) AS task_rank
FROM {_EMPLOYEE_ROWS} GROUP BY employee_id, first_name, last_name QUALIFY task_rank <= 5
"""


def employee_speed_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fastest and ten slowest employees in each department."""
    return employees.employee_speed_ranking(Plant.read(spark, data_dir))


EMPLOYEE_SPEED_RANKING_SQL = f"""
WITH people AS (
    SELECT dept_id, dept_name, employee_id, first_name, last_name, count(*) AS finished_tasks,
           {sql.AVG_DURATION} AS avg_duration, unnest(['fastest', 'slowest']) AS list_name,
           unnest([1, -1]) * sum({sql.DURATION}) / count(*) AS pace
    FROM {sql.DEPT_ROWS} WHERE actual_end_time IS NOT NULL
    GROUP BY dept_id, dept_name, employee_id, first_name, last_name
)
SELECT dept_id, list_name, row_number() OVER (PARTITION BY dept_id, list_name ORDER BY pace, employee_id) AS speed_rank,
       dept_name, employee_id, first_name, last_name, finished_tasks, avg_duration
FROM people QUALIFY speed_rank <= 10
"""


def employees_below_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees with an on-time rate under 80%."""
    return employees.employees_below_on_time(Plant.read(spark, data_dir))


EMPLOYEES_BELOW_ON_TIME_SQL = f"""
SELECT employee_id, first_name, last_name, department_id, count(*) AS tasks_logged, {sql.LATE_COUNT} AS late_tasks,
       {sql.ON_TIME_PCT} AS on_time_pct
FROM {_EMPLOYEE_ROWS} GROUP BY employee_id, first_name, last_name, department_id
HAVING 100 * {sql.ON_TIME_COUNT} < 80 * count(*)
"""


def task_adjusted_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's pace, adjusted for task mix."""
    return employees.task_adjusted_pace(Plant.read(spark, data_dir))


TASK_ADJUSTED_PACE_SQL = f"""
WITH timed AS (
    SELECT employee_id, actual_end_time - start_time AS seconds, sum(seconds) OVER task // count(*) OVER task AS usual
    FROM {sql.TASK_ROWS} WHERE seconds >= 0 WINDOW task AS (PARTITION BY task_id)
)
SELECT employee_id, first_name, last_name, count(*) AS timed_tasks, sum(seconds)::BIGINT AS actual_seconds,
       sum(usual)::BIGINT AS expected_seconds, {sql.rounded("100 * sum(seconds)", "sum(usual)")} AS pace_pct
FROM timed JOIN employee USING (employee_id) GROUP BY employee_id, first_name, last_name
"""


def workforce_by_department(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Return each department's headcount and mean age."""
    return workforce.workforce_by_department(Plant.read(spark, data_dir), as_of)


WORKFORCE_BY_DEPARTMENT_SQL = f"""
SELECT dept_id, dept_name, count(*) AS headcount,
       {sql.rounded("100 * count(*)", f"SELECT count(*) FROM {sql.STAFF}")} AS share_pct,
       {sql.rounded("sum(2024 - year(birthday))", "count(birthday)")} AS avg_age,
       row_number() OVER (ORDER BY avg(2024 - year(birthday)) DESC NULLS LAST, dept_id) AS age_rank
FROM {sql.STAFF} GROUP BY dept_id, dept_name
"""


def gender_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gender distribution of each department."""
    return workforce.gender_distribution(Plant.read(spark, data_dir))


GENDER_DISTRIBUTION_SQL = f"""
SELECT dept_id, gender, dept_name, count(*) AS headcount,
       {sql.rounded("100 * count(*)", "sum(count(*)) OVER (PARTITION BY dept_id)")} AS share_pct
FROM {sql.STAFF} GROUP BY dept_id, gender, dept_name
"""
