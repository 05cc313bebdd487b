"""Forecast reports: next month compared with last month, and predicted threshold breaches."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.forecasting.model import DEFAULT_INTERVAL, fit, predict
from taktline.forecasting.runs import RUN_KEYS, latest_runs, mean_bounds, trend
from taktline.forecasting.topics import topic_setting
from taktline.operators.filters import next_business_day
from taktline.operators.stacking import union_with_label
from taktline.reports.series import (
    SERIES_KEY,
    WHOLE_PLANT,
    daily_dept_throughput,
    series_points,
)
from taktline.session import materialize
from taktline.sources.plant import Plant
from taktline.standards import Thresholds


def next_month_outlook(
    plant: Plant, as_of: date | None = None, interval: float = DEFAULT_INTERVAL
) -> DataFrame:
    """Return each series' mean for the last complete month before ``as_of`` and its forecast for the following month.

    Only series active in that complete month are included, and later log records are ignored.
    """
    forecast_month = (as_of or next_business_day(plant.log)).replace(day=1)
    last_month = (forecast_month - timedelta(days=1)).replace(day=1)
    points = materialize(
        series_points(
            plant.with_log(plant.log.where(F.col("task_date") < forecast_month))
        )
    )
    actuals = (
        points.where(F.col("ds") >= last_month)
        .groupBy(*SERIES_KEY)
        .agg(F.avg("y").alias("last_month_avg"))
    )
    dated_models = (
        fit(points, SERIES_KEY, topic_setting("horizon"))
        .withColumn(
            "ts",
            F.explode(
                F.sequence(F.lit(forecast_month), F.last_day(F.lit(forecast_month)))
            ),
        )
        .where(F.weekday("ts") <= F.when(topic_setting("weekly"), 0).otherwise(4))
    )
    forecasts = (
        predict(dated_models, interval, topic_setting("ceiling"))
        .groupBy(*SERIES_KEY)
        .agg(*mean_bounds(), trend())
    )
    return actuals.join(forecasts, SERIES_KEY)


def _daily_limits(runs: DataFrame, plant: Plant, thresholds: Thresholds) -> DataFrame:
    """Derive task duration limits from baselines, and department throughput limits from the full week before the run."""
    run_week = (
        runs.where("topic = 'dept_throughput'")
        .selectExpr("trunc(date(max(run_timestamp)), 'week')")
        .first()[0]
    )
    week_start = F.lit(run_week).cast("date")
    prior_week_log = plant.log.where(
        F.col("task_date").between(week_start - 7, week_start - 1)
    )
    min_throughput = F.sum("y") / F.count("*") * thresholds.throughput_pct / 100
    dept_limits = (
        daily_dept_throughput(plant.with_log(prior_week_log))
        .groupBy("series_id")
        .agg(min_throughput.alias("own_limit"))
    )
    max_duration = F.col("baseline_min") * thresholds.duration_pct / 100
    task_limits = (
        plant.baselines.where("baseline_min > 0")
        .select("task_id", max_duration)
        .toDF("series_id", "own_limit")
    )
    return union_with_label(
        "topic", {"dept_throughput": dept_limits, "task_duration": task_limits}
    )


def forecast_warnings(
    history: DataFrame, plant: Plant, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compare each series in the latest forecast runs with its health check threshold.

    ``outlook`` is ``expected`` if a point forecast breaches the threshold, ``possible`` if only a prediction interval
    does, and ``clear`` otherwise. It is null for a series with no threshold. ``first_expected`` and ``first_possible``
    are the earliest breach dates.
    """
    runs = latest_runs(history).fillna(WHOLE_PLANT, "series_id")
    topic = F.col("topic")
    threshold = (
        F.when(topic == "bike_output", float(thresholds.daily_bikes))
        .when(topic == "on_time_rate", float(thresholds.on_time_pct))
        .otherwise(F.col("own_limit"))
    )
    breach_expected = (
        "if(topic = 'task_duration', forecast > threshold, forecast < threshold)"
    )
    breach_possible = (
        "if(topic = 'task_duration', upper_bound > threshold, lower_bound < threshold)"
    )
    outlook = f"CASE bool_or({breach_possible}) WHEN true THEN 'possible' WHEN false THEN 'clear' END"
    return (
        runs.join(_daily_limits(runs, plant, thresholds), SERIES_KEY, "left")
        .withColumn("threshold", threshold)
        .groupBy(*RUN_KEYS, "series_id", "threshold")
        .agg(
            F.count("*").alias("n_periods"),
            F.expr(f"count_if({breach_expected}) AS periods_expected"),
            F.expr(f"count_if({breach_possible}) AS periods_possible"),
            F.expr(f"min(if({breach_expected}, ts, NULL)) AS first_expected"),
            F.expr(f"min(if({breach_possible}, ts, NULL)) AS first_possible"),
            F.expr(f"if(bool_or({breach_expected}), 'expected', {outlook}) AS outlook"),
        )
    )
