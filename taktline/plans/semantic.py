"""Jobs for the semantic layer."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from taktline.plans import REPORTING_DAY
from taktline.plans import sql_parts as sql
from taktline.semantic import cube
from taktline.semantic.query import metric_query
from taktline.semantic.sql import register_fact_view, register_views, run_select
from taktline.sources.plant import Plant

_NAMED_METRICS = f"""
count(DISTINCT bike_unit_id) AS distinct_bikes, {sql.AVG_DURATION} AS avg_duration,
{sql.DURATION_STDEV} AS duration_stdev, max({sql.VARIANCE}) AS max_overrun, {sql.AVG_DELAY} AS avg_delay_late_only,
{sql.rounded(f"nullif({sql.ON_TIME_COUNT}, 0)", "count(*)")} AS on_time_rate
"""


def task_fact_table(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Register and return ``task_facts``: the log enriched with task, employee, department and row-level measures."""
    return register_fact_view(Plant.read(spark, data_dir), as_of)


TASK_FACT_TABLE_SQL = f"""
SELECT task_date, start_time, bike_unit_id, task_id, task_name, employee_id,
       (2024 - year(birthday))::INT AS employee_age,
       dept_id, dept_name, actual_end_time - start_time AS duration_seconds, {sql.DURATION} AS task_duration,
       {sql.VARIANCE} AS schedule_variance_min, actual_end_time <= scheduled_end_time AS on_time, NOT on_time AS late
FROM {sql.DEPT_TASK_ROWS}
"""


def metric_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the named metrics over a cube of department, task and month."""
    return cube.metric_cube(Plant.read(spark, data_dir))


METRIC_CUBE_SQL = f"""
SELECT grouping(d, t, m)::INT AS grain_code, coalesce(d, 'ALL') AS dept_id, coalesce(t, 'ALL') AS task_id,
       coalesce(m, 'ALL') AS log_month, if(t IS NULL, NULL, min(task_name)) AS task_name, count(*) AS tasks_logged,
       {_NAMED_METRICS}
FROM (SELECT *, dept_id AS d, task_id AS t, strftime(task_date, '%Y-%m') AS m FROM {sql.DEPT_TASK_ROWS})
GROUP BY CUBE (d, t, m) HAVING count(*) > 0
"""


def weeks_under_on_time_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query metrics for the (department, task, week) groups with an on-time rate below 90%."""
    return metric_query(
        Plant.read(spark, data_dir),
        [
            "distinct_bikes",
            "avg_duration",
            "duration_stdev",
            "max_overrun",
            "avg_delay_late_only",
            "on_time_rate",
        ],
        by=["department", "task"],
        grain="week",
        having={"on_time_rate": lambda rate: rate.isNull() | (rate < 0.9)},
    )


WEEKS_UNDER_ON_TIME_TARGET_SQL = f"""
SELECT dept_id, task_id, {sql.start_of("week")} AS week_start, dept_name, task_name, {_NAMED_METRICS}
FROM {sql.DEPT_TASK_ROWS} GROUP BY dept_id, task_id, week_start, dept_name, task_name
HAVING 10 * {sql.ON_TIME_COUNT} < 9 * count(*)
"""

# Example ad hoc query that counts late executions per task. Valid in both Spark and DuckDB.
LATE_TASKS_SQL = """
WITH work AS (
    SELECT task_id, employee_id, count(*) AS tasks,
           count(CASE WHEN actual_end_time > scheduled_end_time THEN 1 END) AS late
    FROM task_log GROUP BY task_id, employee_id
)
SELECT t.task_id, t.description AS task_name, CAST(sum(w.tasks) AS BIGINT) AS tasks_logged,
       CAST(sum(w.late) AS BIGINT) AS late_tasks,
       count(DISTINCT CASE WHEN w.late > 0 THEN d.dept_id END) AS late_departments
FROM work w
JOIN assembly_task t ON t.task_id = w.task_id
LEFT JOIN employee e ON e.employee_id = w.employee_id
LEFT JOIN department d ON d.dept_id = e.department_id
GROUP BY t.task_id, t.description
"""


def readonly_sql_answer(
    spark: SparkSession, data_dir: str, statement: str = f"{LATE_TASKS_SQL};"
) -> DataFrame:
    """Run one read-only SQL statement against the base tables, the fact view and the four time series."""
    register_views(Plant.read(spark, data_dir), REPORTING_DAY)
    return run_select(spark, statement)
