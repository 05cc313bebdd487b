"""Jobs that train models, generate forecasts, and store and query forecast runs.

Jobs that write data accept a ``store_dir``. Reuse the same directory to accumulate run history; if it is omitted,
they write to a new scratch directory under the session's shared directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from taktline.forecasting import evaluation, outlook, runs
from taktline.forecasting.model import FORECAST_COLUMNS
from taktline.forecasting.store import ForecastStore
from taktline.forecasting.topics import TOPICS
from taktline.plans import REPORTING_DAY
from taktline.plans import sql_parts as sql
from taktline.reports.series import register_series_view, series_points
from taktline.session import new_scratch_folder
from taktline.sources.plant import Plant, read_table


def _open_store(spark: SparkSession, store_dir: str | None) -> ForecastStore:
    return ForecastStore(spark, store_dir or new_scratch_folder(spark, "forecasts"))


def _train_and_forecast(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    topic: str,
    periods: int,
    series_id: str | None = None,
) -> DataFrame:
    store = _open_store(spark, store_dir)
    store.train(Plant.read(spark, data_dir), topic)
    forecast_df = store.record(store.forecast(topic, periods, series_id)).select(
        "series_id", "ts", *FORECAST_COLUMNS
    )
    return forecast_df.drop("series_id") if TOPICS[topic].single_series else forecast_df


def forecast_bike_output(
    spark: SparkSession, data_dir: str, periods: int = 30, store_dir: str | None = None
) -> DataFrame:
    """Forecast completed bikes per working day, with an 80% prediction interval."""
    return _train_and_forecast(spark, data_dir, store_dir, "bike_output", periods)


def forecast_on_time_rate(
    spark: SparkSession, data_dir: str, periods: int = 12, store_dir: str | None = None
) -> DataFrame:
    """Forecast the weekly on-time percentage, with an 80% prediction interval."""
    return _train_and_forecast(spark, data_dir, store_dir, "on_time_rate", periods)


def forecast_task_duration(
    spark: SparkSession,
    data_dir: str,
    periods: int = 30,
    task_id: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Forecast mean duration per working day for one or all tasks, with an 80% prediction interval."""
    return _train_and_forecast(
        spark, data_dir, store_dir, "task_duration", periods, task_id
    )


def forecast_dept_throughput(
    spark: SparkSession,
    data_dir: str,
    periods: int = 30,
    dept_id: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Forecast task count per working day for one or all departments, with an 80% prediction interval."""
    return _train_and_forecast(
        spark, data_dir, store_dir, "dept_throughput", periods, dept_id
    )


def forecast_employee_throughput(
    spark: SparkSession, data_dir: str, periods: int = 30, store_dir: str | None = None
) -> DataFrame:
    """Forecast each employee's tasks per day worked for upcoming working days, with an 80% prediction interval."""
    store = _open_store(spark, store_dir)
    store.train_employees(Plant.read(spark, data_dir))
    return store.forecast_employees(periods)


def forecast_models_train(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Create series views and result tables, train and save models, and summarize the training data per series."""
    plant = Plant.read(spark, data_dir)
    store = _open_store(spark, store_dir)
    for topic in TOPICS:
        register_series_view(plant, topic)
    store.create_result_tables()
    store.register_views()
    store.train(plant)
    return store.list_models()


# SQL equivalent of the forecast_models_train output, excluding the training error.
TRAINING_DATA_SQL = f"""
SELECT topic, series_id, count(*) AS n_points, min(ds) AS first_ds, max(ds) AS last_ds, avg(y) AS mean_y,
       count(*) >= 10 AS fitted
FROM {sql.SERIES_POINTS} GROUP BY topic, series_id
"""


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecasting model on a holdout period at the end of each series."""
    return evaluation.backtest(series_points(Plant.read(spark, data_dir)))


def next_month_outlook(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Return last month's actuals and the next month's forecast for all four topics."""
    return outlook.next_month_outlook(Plant.read(spark, data_dir), as_of)


def forecast_latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored run for each topic."""
    return runs.latest_runs(read_table(spark, data_dir, "forecast_history"))


FORECAST_LATEST_RUN_SQL = """
SELECT DISTINCT topic, run_timestamp, series_id, ts, forecast, lower_bound, upper_bound
FROM forecast_history QUALIFY run_timestamp = max(run_timestamp) OVER (PARTITION BY topic)
"""


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean value, mean bounds, next month's total and trend of each stored forecast."""
    return runs.summarize_runs(read_table(spark, data_dir, "forecast_history"))


FORECAST_SUMMARY_SQL = f"""
SELECT * EXCLUDE (change),
       CASE WHEN change = 0 OR abs(change) < 0.01 * abs(avg_forecast) THEN 'flat'
            WHEN change > 0 THEN 'upward' ELSE 'downward' END AS trend
FROM (
    SELECT topic, run_timestamp, series_id, count(*) AS n_periods, avg(forecast) AS avg_forecast,
           avg(lower_bound) AS avg_lower_bound, avg(upper_bound) AS avg_upper_bound,
           sum(forecast) FILTER (
               topic IN ('bike_output', 'dept_throughput') AND date_diff('month', run_timestamp, ts) = 1
           ) AS next_month_total,
           if(max(ts) = min(ts), 0, regr_slope(forecast, ts - DATE '2023-01-01') * (max(ts) - min(ts))) AS change
    FROM {sql.STORED_FORECASTS} GROUP BY topic, run_timestamp, series_id
)
"""


def forecast_accuracy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate stored forecasts against actuals from the task log."""
    plant = Plant.read(spark, data_dir)
    return evaluation.accuracy_audit(
        plant.table("forecast_history"), series_points(plant)
    )


FORECAST_ACCURACY_AUDIT_SQL = f"""
SELECT topic, series_id, {sql.start_of("month", "run_timestamp")} AS run_month, count(*) AS n_compared,
       avg(forecast - y) AS mean_error, avg(abs(forecast - y)) AS mean_abs_error,
       100 * count(*) FILTER (y BETWEEN lower_bound AND upper_bound) / count(*) AS coverage_pct
FROM {sql.STORED_FORECASTS} JOIN {sql.SERIES_POINTS} USING (topic, series_id) WHERE ts = ds GROUP BY topic, series_id, run_month
"""


def forecast_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report health check threshold breaches predicted by the latest forecasts, with the first breach dates."""
    plant = Plant.read(spark, data_dir)
    return outlook.forecast_warnings(plant.table("forecast_history"), plant)


FORECAST_WARNINGS_SQL = f"""
WITH limits AS (
    SELECT *, CASE topic
        WHEN 'bike_output' THEN 25
        WHEN 'on_time_rate' THEN 90
        WHEN 'task_duration' THEN (
            SELECT max(baseline_min) * 120 / 100 FROM task_baseline WHERE task_id = series_id AND baseline_min > 0
        )
        WHEN 'dept_throughput' THEN (
            SELECT count(*) / nullif(count(DISTINCT task_date), 0) * 85 / 100 FROM {sql.DEPT_ROWS}
            WHERE dept_id = series_id AND {sql.start_of("week")} + 7 = {sql.start_of("week", "run_timestamp")}
        )
    END::DOUBLE AS threshold
    FROM ({FORECAST_LATEST_RUN_SQL})
), periods AS (
    SELECT *, if(topic = 'task_duration', forecast > threshold, forecast < threshold) AS expected,
           if(topic = 'task_duration', upper_bound > threshold, lower_bound < threshold) AS possible
    FROM limits
)
SELECT topic, run_timestamp, coalesce(series_id, 'ALL') AS series_id, threshold, count(*) AS n_periods,
       count(*) FILTER (expected) AS periods_expected, count(*) FILTER (possible) AS periods_possible,
       min(ts) FILTER (expected) AS first_expected, min(ts) FILTER (possible) AS first_possible,
       CASE WHEN bool_or(expected) THEN 'expected' WHEN bool_or(possible) THEN 'possible'
            WHEN threshold IS NOT NULL THEN 'clear' END AS outlook
FROM periods GROUP BY topic, run_timestamp, 3, threshold
"""
