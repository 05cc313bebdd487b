"""Jobs for production output and cycle time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from taktline.plans import REPORTING_DAY
from taktline.plans import sql_parts as sql
from taktline.reports import production
from taktline.sources.plant import Plant


def plant_summary(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """How are we doing? Output, punctuality and workforce use over five look-back periods."""
    return production.plant_summary(Plant.read(spark, data_dir), as_of)


PLANT_SUMMARY_SQL = f"""
WITH periods(period_name, first_day, last_day) AS (
    SELECT 'prior_business_day', max(task_date), max(task_date) FROM task_log WHERE task_date < DATE '2024-01-01'
    UNION ALL SELECT 'last_week', DATE '2023-12-25', DATE '2023-12-31'
    UNION ALL SELECT 'trailing_30', DATE '2023-12-02', DATE '2023-12-31'
    UNION ALL SELECT 'last_month', DATE '2023-12-01', DATE '2023-12-31'
    UNION ALL SELECT 'year_to_date', DATE '2023-01-01', DATE '2023-12-31'
)
SELECT period_name, count(task_id) AS tasks_logged, {sql.BIKES_COMPLETED} AS bikes_completed,
       count(DISTINCT employee_id) AS active_employees,
       if(tasks_logged > 0, {sql.ON_TIME_PCT}, NULL) AS on_time_pct,
       if(tasks_logged > 0, {sql.UTILIZATION_PCT}, NULL) AS utilization_pct
FROM periods LEFT JOIN task_log ON task_date BETWEEN first_day AND last_day
GROUP BY period_name
"""


def output_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed bikes and logged tasks per day, week, month, quarter and year."""
    return production.output_by_period(Plant.read(spark, data_dir))


OUTPUT_BY_PERIOD_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{grain}' AS grain, {sql.start_of(grain)} AS period_start,
               {sql.BIKES_COMPLETED} AS bikes_completed, count(*) AS tasks_logged
        FROM task_log GROUP BY period_start"""
    for grain in ("day", "week", "month", "quarter", "year")
)


def peak_output_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest- and lowest-output day, week, month and quarter."""
    return production.peak_output_periods(Plant.read(spark, data_dir))


PEAK_OUTPUT_PERIODS_SQL = f"""
WITH periods AS (
    SELECT *, sum(bikes_completed) OVER (PARTITION BY grain) AS total, count(*) OVER (PARTITION BY grain) AS n
    FROM ({OUTPUT_BY_PERIOD_SQL}) WHERE grain != 'year'
)
SELECT grain, extreme, period_start, bikes_completed,
       {sql.rounded("100 * (n * bikes_completed - total)", "total")} AS gap_pct
FROM (SELECT *, unnest(['highest', 'lowest']) AS extreme, unnest([-1, 1]) AS direction FROM periods)
QUALIFY row_number() OVER (PARTITION BY grain, extreme ORDER BY direction * bikes_completed, period_start) = 1
"""


def weekly_output_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed bikes per week and the week-over-week change."""
    return production.output_trend(Plant.read(spark, data_dir), "week")


WEEKLY_OUTPUT_TREND_SQL = f"""
WITH weeks AS (SELECT {sql.start_of("week")} AS week_start, {sql.BIKES_COMPLETED} AS bikes FROM task_log GROUP BY week_start)
SELECT w.week_start, w.bikes AS bikes_completed, w.bikes - p.bikes AS change_bikes,
       {sql.rounded("100 * (w.bikes - p.bikes)", "p.bikes")} AS change_pct
FROM weeks w LEFT JOIN weeks p ON p.week_start = w.week_start - 7
"""


def day_of_week_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean output and task volume per weekday."""
    return production.day_of_week_pattern(Plant.read(spark, data_dir))


DAY_OF_WEEK_PATTERN_SQL = f"""
SELECT isodow(task_date)::INT AS iso_weekday, count(*) AS working_days,
       {sql.rounded("sum(bikes)", "count(*)")} AS avg_bikes, {sql.rounded("sum(tasks)", "count(*)")} AS avg_tasks
FROM (SELECT task_date, {sql.BIKES_COMPLETED} AS bikes, count(*) AS tasks FROM task_log GROUP BY task_date)
GROUP BY iso_weekday
"""


def bike_cycle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bike's cycle time, both as a time-of-day span and as elapsed time across days."""
    return production.bike_cycle_time(Plant.read(spark, data_dir))


BIKE_CYCLE_TIME_SQL = """
SELECT bike_unit_id,
       (floor(max(actual_end_time) / 60) - floor(min(start_time) / 60))::INT AS clock_minutes,
       min(task_date + to_seconds(start_time)) FILTER (task_id = 'T1') AS started_at,
       max(task_date + to_seconds(actual_end_time)) FILTER (task_id = 'T14') AS completed_at,
       date_diff('minute', started_at, completed_at) AS cycle_minutes,
       count(DISTINCT task_date) AS days_worked
FROM task_log GROUP BY bike_unit_id
"""


def cycle_time_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean and maximum cycle time per completion month, ranked by the mean."""
    return production.cycle_time_by_period(Plant.read(spark, data_dir), "month")


CYCLE_TIME_BY_MONTH_SQL = f"""
SELECT {sql.start_of("month", "completed_at")} AS month_start, count(*) AS bikes,
       {sql.rounded("sum(cycle_minutes)", "count(*)")} AS avg_cycle_minutes, max(cycle_minutes) AS max_cycle_minutes,
       row_number() OVER (ORDER BY avg(cycle_minutes), month_start) AS month_rank
FROM ({BIKE_CYCLE_TIME_SQL}) WHERE cycle_minutes IS NOT NULL GROUP BY month_start
"""


def quarter_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare metrics for every pair of quarters in the task log."""
    return production.quarter_comparison(Plant.read(spark, data_dir))


# Map each comparison metric to its (numerator, denominator) SQL expressions.
_TOTAL_METRICS = {
    "tasks_logged": ("count(task_id)", "1"),
    "bikes_completed": (sql.BIKES_COMPLETED, "1"),
    "on_time_pct": (f"100 * {sql.ON_TIME_COUNT}", "count(task_id)"),
    "avg_duration": (sql.ACTIVE_MINUTES, "count(actual_end_time)"),
}
_PER_DAY_METRICS = {
    "tasks_per_day": ("count(task_id)", "count(DISTINCT task_date)"),
    "bikes_per_day": (sql.BIKES_COMPLETED, "count(DISTINCT task_date)"),
}


def _build_comparison_sql(
    label: str,
    source_sql: str,
    pair_filter: str,
    metrics: dict[str, tuple[str, str]] = _TOTAL_METRICS,
) -> str:
    """Build SQL comparing periods in column ``p`` of ``source_sql`` where ``a.p`` and ``b.p`` match ``pair_filter``."""
    numerators, denominators = (", ".join(exprs) for exprs in zip(*metrics.values()))
    return f"""
    WITH figures AS (
        SELECT p, unnest({list(metrics)}) AS metric_name, unnest([{numerators}])::HUGEINT AS n,
               nullif(unnest([{denominators}]), 0)::HUGEINT AS d
        FROM ({source_sql}) GROUP BY p
    )
    SELECT a.p AS {label}_a, b.p AS {label}_b, metric_name,
           {sql.rounded("a.n", "a.d")} AS value_a, {sql.rounded("b.n", "b.d")} AS value_b,
           {sql.rounded("b.n * a.d - a.n * b.d", "a.d * b.d")} AS difference,
           {sql.rounded("100 * (b.n * a.d - a.n * b.d)", "a.n * b.d")} AS change_pct
    FROM figures a JOIN figures b USING (metric_name) WHERE {pair_filter}
    """


QUARTER_COMPARISON_SQL = _build_comparison_sql(
    "quarter",
    "SELECT *, printf('%04d-Q%d', year(task_date), quarter(task_date)) AS p FROM task_log",
    "a.p < b.p",
)


def compare_periods(
    spark: SparkSession,
    data_dir: str,
    first: str = "year_to_date",
    second: str = "last_month",
    as_of: date = REPORTING_DAY,
) -> DataFrame:
    """Compare metrics for two named periods, by default last month against the year to date."""
    return production.compare_periods(Plant.read(spark, data_dir), first, second, as_of)


COMPARE_PERIODS_SQL = _build_comparison_sql(
    "period",
    """FROM (VALUES ('year_to_date', '2023-'), ('last_month', '2023-12-')) periods(p, prefix)
       LEFT JOIN task_log ON starts_with(task_date::VARCHAR, prefix)""",
    "a.p = 'year_to_date' AND b.p = 'last_month'",
    _TOTAL_METRICS | _PER_DAY_METRICS,
)
