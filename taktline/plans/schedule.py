"""Jobs for schedule adherence and task duration reports."""

from pyspark.sql import DataFrame, SparkSession

from taktline.plans import sql_parts as sql
from taktline.reports import durations, schedule
from taktline.sources.plant import Plant


def schedule_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-time percentage, average delay and maximum overrun per task and overall."""
    return schedule.schedule_adherence(Plant.read(spark, data_dir))


_ADHERENCE_AGGREGATES = f"""
count(*) AS tasks_logged, {sql.LATE_COUNT} AS late_tasks, count(*) - count(actual_end_time) AS unfinished_tasks,
{sql.ON_TIME_PCT} AS on_time_pct, {sql.AVG_DELAY} AS avg_delay_late_only, max({sql.VARIANCE}) AS max_overrun
"""
SCHEDULE_ADHERENCE_SQL = f"""
SELECT 'task' AS row_kind, task_id, task_name, {_ADHERENCE_AGGREGATES} FROM {sql.TASK_ROWS} GROUP BY task_id, task_name
UNION ALL
SELECT 'overall', 'ALL', NULL, {_ADHERENCE_AGGREGATES} FROM task_log HAVING count(*) > 0
"""


def schedule_variance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each task's weekly mean schedule variance and its week-over-week change."""
    return schedule.schedule_variance_trend(Plant.read(spark, data_dir))


SCHEDULE_VARIANCE_TREND_SQL = f"""
WITH weeks AS (
    SELECT task_id, {sql.start_of("week")} AS week_start, task_name, sum({sql.VARIANCE}) AS v,
           count(actual_end_time) AS n
    FROM {sql.TASK_ROWS} GROUP BY ALL
)
SELECT w.task_id, w.week_start, w.task_name, {sql.rounded("w.v", "w.n")} AS avg_variance,
       {sql.rounded("w.v * p.n - p.v * w.n", "w.n * p.n")} AS change_minutes
FROM weeks w LEFT JOIN weeks p ON p.task_id = w.task_id AND p.week_start = w.week_start - 7
"""


def on_time_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month trend in on-time percentage."""
    return schedule.on_time_trend(Plant.read(spark, data_dir))


ON_TIME_TREND_SQL = f"""
WITH months AS (
    SELECT {sql.start_of("month")} AS month_start, count(*) AS n, 100 * {sql.ON_TIME_COUNT} AS k FROM task_log GROUP BY ALL
)
SELECT m.month_start, m.n AS tasks_logged, {sql.rounded("m.k", "m.n")} AS on_time_pct,
       {sql.rounded("m.k * p.n - p.k * m.n", "m.n * p.n")} AS change_points,
       CASE sign(m.k * p.n - p.k * m.n)
           WHEN 1 THEN 'improving' WHEN -1 THEN 'declining' WHEN 0 THEN 'flat'
       END AS direction
FROM months m LEFT JOIN months p ON p.month_start = m.month_start - INTERVAL 1 MONTH
"""


def task_duration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tasks by the mean and by the standard deviation of their duration."""
    return durations.task_duration_profile(Plant.read(spark, data_dir))


TASK_DURATION_PROFILE_SQL = f"""
SELECT task_id, task_name, count(actual_end_time) AS finished_tasks, {sql.AVG_DURATION} AS avg_duration,
       {sql.DURATION_STDEV} AS duration_stdev, max({sql.DURATION}) AS max_duration,
       row_number() OVER (ORDER BY avg({sql.DURATION}) DESC NULLS LAST, task_id) AS length_rank,
       row_number() OVER (ORDER BY round(stddev_samp({sql.DURATION}), 9) DESC NULLS LAST, task_id) AS inconsistency_rank
FROM {sql.TASK_ROWS} GROUP BY task_id, task_name
"""


def duration_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each task's monthly mean duration with its baseline."""
    return durations.duration_vs_baseline(Plant.read(spark, data_dir))


DURATION_VS_BASELINE_SQL = f"""
SELECT task_id, {sql.start_of("month")} AS month_start, task_name, {sql.AVG_DURATION} AS avg_duration, baseline_min,
       if(baseline_min > 0, {sql.rounded(f"100 * {sql.ACTIVE_MINUTES}", "baseline_min * count(actual_end_time)")}, NULL)
           AS pct_of_baseline,
       if(baseline_min > 0, count(*) FILTER (5 * {sql.DURATION} > 6 * baseline_min), NULL) AS tasks_over_limit
FROM {sql.TASK_ROWS} LEFT JOIN task_baseline USING (task_id)
GROUP BY task_id, month_start, task_name, baseline_min
"""


def duration_vs_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean actual and scheduled duration per task and month, for plants without defined baselines."""
    return durations.duration_vs_schedule(Plant.read(spark, data_dir))


DURATION_VS_SCHEDULE_SQL = f"""
SELECT task_id, {sql.start_of("month")} AS month_start, task_name, count(*) AS finished_tasks,
       {sql.rounded("sum(taken)", "60 * count(*)")} AS avg_duration,
       {sql.rounded("sum(planned)", "60 * count(*)")} AS avg_scheduled,
       {sql.rounded("100 * sum(taken)", "sum(planned)")} AS pct_of_schedule
FROM (
    SELECT *, (actual_end_time - start_time + 86400) % 86400 AS taken,
           (scheduled_end_time - start_time + 86400) % 86400 AS planned
    FROM {sql.TASK_ROWS} WHERE actual_end_time IS NOT NULL
) GROUP BY task_id, month_start, task_name
"""


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p50, p90 and p99 duration per task and month."""
    return durations.duration_percentiles(Plant.read(spark, data_dir))


DURATION_PERCENTILES_SQL = f"""
SELECT task_id, month_start, task_name, len(s) AS finished_tasks, s[(50 * len(s) + 99) // 100] AS p50_seconds,
       s[(90 * len(s) + 99) // 100] AS p90_seconds, s[(99 * len(s) + 99) // 100] AS p99_seconds
FROM (
    SELECT task_id, {sql.start_of("month")} AS month_start, task_name,
           list_sort(list(actual_end_time - start_time)) AS s
    FROM {sql.TASK_ROWS} WHERE actual_end_time IS NOT NULL GROUP BY ALL
)
"""


def on_time_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the month-over-month change in on-time rate to each task, department and employee."""
    return schedule.on_time_change_drivers(Plant.read(spark, data_dir))


ON_TIME_CHANGE_DRIVERS_SQL = f"""
WITH logged AS (
    SELECT {sql.start_of("month")} AS month, coalesce(actual_end_time > scheduled_end_time, true) AS missed,
           unnest(['task', 'department', 'employee']) AS dimension,
           unnest([t.task_id, d.dept_id, e.employee_id]) AS member_id,
           unnest([t.description, d.description, NULL]) AS member_name
    FROM task_log l LEFT JOIN assembly_task t ON t.task_id = l.task_id
    LEFT JOIN employee e ON e.employee_id = l.employee_id LEFT JOIN department d ON dept_id = department_id
), months AS (
    SELECT {sql.start_of("month")} AS month, count(*) AS n FROM task_log GROUP BY ALL
)
SELECT b.month AS month_start, dimension, member_id, member_name,
       count(*) FILTER (l.month = b.month) AS tasks_logged,
       count(*) FILTER (l.month = b.month AND missed) AS missed_tasks,
       count(*) FILTER (l.month = a.month) AS prior_tasks,
       count(*) FILTER (l.month = a.month AND missed) AS prior_missed,
       100 * prior_missed / a.n - 100 * missed_tasks / b.n AS contribution_points
FROM months a JOIN months b ON b.month = a.month + INTERVAL 1 MONTH JOIN logged l ON l.month IN (a.month, b.month)
GROUP BY b.month, dimension, member_id, member_name, a.n, b.n
"""
