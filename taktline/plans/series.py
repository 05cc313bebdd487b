"""Jobs for the four time series. Each series is sorted and registered as a SQL view named after its job."""

from pyspark.sql import DataFrame, SparkSession

from taktline.plans import sql_parts as sql
from taktline.reports.series import flag_outliers, register_series_view, series_points
from taktline.sources.plant import Plant


def daily_bike_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed bikes per day."""
    return register_series_view(Plant.read(spark, data_dir), "bike_output")


DAILY_BIKE_OUTPUT_SQL = f"SELECT task_date AS ds, {sql.BIKES_COMPLETED} AS y FROM task_log GROUP BY ds HAVING y > 0"


def weekly_on_time_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the on-time percentage per week."""
    return register_series_view(Plant.read(spark, data_dir), "on_time_rate")


WEEKLY_ON_TIME_RATE_SQL = f"SELECT {sql.start_of('week')} AS ds, {sql.ON_TIME_PCT} AS y FROM task_log GROUP BY ds"


def daily_task_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean duration per task and day."""
    return register_series_view(Plant.read(spark, data_dir), "task_duration")


DAILY_TASK_DURATION_SQL = f"""
SELECT task_date AS ds, task_id AS series_id, {sql.AVG_EXACT_DURATION} AS y FROM task_log GROUP BY ds, series_id
"""


def daily_dept_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged tasks per department and day."""
    return register_series_view(Plant.read(spark, data_dir), "dept_throughput")


DAILY_DEPT_THROUGHPUT_SQL = f"""
SELECT task_date AS ds, dept_id AS series_id, count(*) AS y FROM {sql.DEPT_ROWS} GROUP BY ds, series_id
"""


def series_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points from all four series that are more than three standard deviations from their series mean."""
    return (
        flag_outliers(series_points(Plant.read(spark, data_dir)))
        .where("outlier")
        .drop("outlier")
    )


SERIES_OUTLIERS_SQL = f"""
SELECT *,
       avg(y) OVER series AS series_mean,
       (y - series_mean) / nullif(stddev_samp(y) OVER series, 0) AS z_score,
       100 * (y - series_mean) / nullif(abs(series_mean), 0) AS gap_pct
FROM {sql.SERIES_POINTS}
WINDOW series AS (PARTITION BY topic, series_id)
QUALIFY round(abs(z_score), 12) > 3
"""
