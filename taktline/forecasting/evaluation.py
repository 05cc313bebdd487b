"""Evaluate forecast accuracy with holdout backtests and by comparing stored runs with actuals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taktline.forecasting.model import FORECAST_COLUMNS, DEFAULT_INTERVAL, fit, predict
from taktline.forecasting.runs import deduplicate_history
from taktline.forecasting.topics import topic_setting
from taktline.operators.joins import broadcast_if_small
from taktline.reports.series import SERIES_KEY
from taktline.session import materialize


def backtest(points: DataFrame, interval: float = DEFAULT_INTERVAL) -> DataFrame:
    """Hold out each series' last horizon and forecast it from earlier points. Skip series shorter than two horizons."""
    series_window = Window.partitionBy(*SERIES_KEY)
    horizon = topic_setting("horizon")
    is_holdout = F.row_number().over(series_window.orderBy(F.desc("ds"))) <= horizon
    has_min_points = F.count("*").over(series_window) >= 2 * horizon
    split = materialize(
        points.withColumns(
            {"held_out": is_holdout, "long_enough": has_min_points}
        ).where("long_enough")
    )
    models = fit(split.where("NOT held_out"), SERIES_KEY, horizon)
    actuals = split.where("held_out").selectExpr(*SERIES_KEY, "ds AS ts", "y AS actual")
    forecasts = predict(
        actuals.join(models, SERIES_KEY), interval, topic_setting("ceiling")
    )
    return forecasts.select(*SERIES_KEY, "ts", "actual", *FORECAST_COLUMNS)


def accuracy_audit(history: DataFrame, points: DataFrame) -> DataFrame:
    """Compute bias, mean absolute error and interval coverage of stored runs by series and run month.

    Forecasts with no matching actual are excluded.
    """
    actuals = materialize(points.selectExpr(*SERIES_KEY, "ds AS ts", "y AS actual"))
    return (
        deduplicate_history(history)
        .join(broadcast_if_small(actuals), [*SERIES_KEY, "ts"])
        .groupBy(
            *SERIES_KEY, F.expr("trunc(date(run_timestamp), 'month') AS run_month")
        )
        .agg(
            F.count("*").alias("n_compared"),
            F.expr("avg(forecast - actual) AS mean_error"),
            F.expr("avg(abs(forecast - actual)) AS mean_abs_error"),
            F.expr(
                "100 * count_if(lower_bound <= actual AND actual <= upper_bound) / count(*) AS coverage_pct"
            ),
        )
    )
