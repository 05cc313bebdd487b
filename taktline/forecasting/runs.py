"""Query stored forecast runs, keyed by topic and ``run_timestamp``. Rows repeated by retries are deduplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taktline.forecasting.model import FORECAST_COLUMNS
from taktline.operators.joins import lookup
from taktline.reports.series import WHOLE_PLANT
from taktline.session import materialize

RUN_KEYS = ["topic", "run_timestamp"]

# Counts can be summed over a month; rates and mean durations cannot.
_ADDITIVE_TOPICS = ("bike_output", "dept_throughput")
_FLAT_TREND_THRESHOLD = 0.01


def deduplicate_history(history: DataFrame) -> DataFrame:
    """Drop duplicate rows and fill the null ``series_id`` of single-series topics with ``ALL``."""
    return history.distinct().fillna(WHOLE_PLANT, "series_id")


def mean_bounds() -> list[Column]:
    """Return aggregate expressions that average the forecast and its bounds."""
    return [F.expr(f"avg({name}) AS avg_{name}") for name in FORECAST_COLUMNS]


def trend(value_col: str = "forecast", date_col: str = "ts") -> Column:
    """Classify a group's trend as ``upward``, ``downward`` or ``flat`` (fitted change under 1% of the mean)."""
    change = F.expr(
        f"coalesce(regr_slope({value_col}, unix_date({date_col})) * datediff(max({date_col}), min({date_col})), 0)"
    )
    is_flat = (change == 0) | (
        F.abs(change) < _FLAT_TREND_THRESHOLD * F.abs(F.avg(value_col))
    )
    return (
        F.when(is_flat, "flat")
        .when(change > 0, "upward")
        .otherwise("downward")
        .alias("trend")
    )


def _newest(history: DataFrame) -> DataFrame:
    return materialize(
        history.groupBy("topic").agg(F.max("run_timestamp").alias("run_timestamp"))
    )


def latest_runs(history: DataFrame) -> DataFrame:
    """Return the rows of each topic's latest run. Missing rows are not backfilled from older runs."""
    return lookup(history, _newest(history), RUN_KEYS).distinct()


def list_runs(history: DataFrame) -> DataFrame:
    """Return one row per run with its row and series counts, date range, and whether it is its topic's latest."""
    runs = history.groupBy(*RUN_KEYS).agg(
        F.count("*").alias("rows_stored"),
        F.count_distinct(F.struct("series_id")).alias("n_series"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    flagged_runs = runs.join(
        _newest(history).withColumn("is_latest", F.lit(True)), RUN_KEYS, "left"
    )
    return flagged_runs.fillna(False, "is_latest")


def summarize_runs(history: DataFrame) -> DataFrame:
    """Compute the mean forecast, mean bounds, trend and next month's total for each series in each run.

    The total has no prediction interval because daily bounds are not additive.
    """
    is_next_month = F.expr(
        "trunc(ts, 'month') = add_months(trunc(date(run_timestamp), 'month'), 1)"
    )
    additive_forecast = F.when(
        is_next_month & F.col("topic").isin(*_ADDITIVE_TOPICS), F.col("forecast")
    )
    return (
        deduplicate_history(history)
        .groupBy(*RUN_KEYS, "series_id")
        .agg(
            F.count("*").alias("n_periods"),
            *mean_bounds(),
            F.sum(additive_forecast).alias("next_month_total"),
            trend(),
        )
    )
