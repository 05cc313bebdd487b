"""Persist trained models for reuse and retain every forecast run for auditing."""

from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taktline.forecasting.model import (
    FORECAST_COLUMNS,
    DEFAULT_INTERVAL,
    MODEL_DDL,
    fit,
    predict,
    weekdays_after,
    weeks_after,
)
from taktline.forecasting.topics import TOPICS, topic_setting
from taktline.operators.joins import with_employee
from taktline.operators.tally import aggregate_log
from taktline.reports.series import SERIES_KEY, series_points
from taktline.sources.folder import Folder
from taktline.sources.plant import Plant
from taktline.sources.schemas import SCHEMAS, column_names
from taktline.sources.stored_table import StoredTable

RUN_DDL = SCHEMAS["forecast_history"]
RUN_COLUMNS = column_names(RUN_DDL)


def _validate_horizon(periods: int) -> int:
    if periods < 1:
        raise ValueError("the horizon must be at least one period")
    return periods


def _resolve_topics(topic: str | None) -> tuple[str, ...]:
    if topic is not None and topic not in TOPICS:
        raise ValueError(f"unknown topic {topic!r}; choose from {', '.join(TOPICS)}")
    return (topic,) if topic else tuple(TOPICS)


class ForecastStore:
    """Storage for the current models and one append-only result table per topic.

    The result tables are the partitions of ``forecast_history`` under ``path``. The store can therefore share a
    warehouse directory, making its runs available to every job that reads forecast history from that warehouse.
    """

    def __init__(self, spark: SparkSession, path: str):
        get_table = partial(StoredTable.named, Folder(spark, path))
        self.models = get_table(
            "forecast_models",
            f"topic string, series_id string, {MODEL_DDL}",
            partition="topic",
        )
        self.employee_models = get_table(
            "employee_models", f"employee_id string, log_end date, {MODEL_DDL}"
        )
        self.runs = get_table("forecast_history", RUN_DDL, partition="topic")

    def create_result_tables(self) -> None:
        """Create the four result tables if they do not exist, preserving stored runs."""
        for topic in TOPICS:
            (self.runs.folder / f"topic={topic}").make()

    def register_views(self) -> None:
        """Register the currently stored runs as ``forecast_<topic>`` temp views."""
        runs = self.runs.read()
        for topic in TOPICS:
            runs.where(F.col("topic") == topic).drop("topic").createOrReplaceTempView(
                f"forecast_{topic}"
            )

    def train(self, plant: Plant, topic: str | None = None) -> None:
        """Fit each series of ``topic`` (all four topics by default) on its full history and overwrite the saved models.

        The existing models are preserved if training fails.
        """
        models = fit(
            series_points(plant, _resolve_topics(topic)),
            SERIES_KEY,
            topic_setting("horizon"),
        )
        self.models.replace_where(F.col("topic").isin(*_resolve_topics(topic)), models)

    def list_models(self) -> DataFrame:
        """Return training data statistics and the in-sample RMSE for each saved model."""
        return self.models.read().select(
            *SERIES_KEY,
            "n_points",
            "first_ds",
            "last_ds",
            "mean_y",
            "fitted",
            "fit_rmse",
        )

    def forecast(
        self,
        topic: str | None = None,
        periods: int | None = None,
        series_id: str | None = None,
        interval: float = DEFAULT_INTERVAL,
    ) -> DataFrame:
        """Forecast ``periods`` business days or weeks past each series' last point, using only the saved models."""
        models = select_forecast(
            self.models.read().where(F.col("topic").isin(*_resolve_topics(topic))),
            series_id,
        )
        horizon = (
            topic_setting("horizon")
            if periods is None
            else F.lit(_validate_horizon(periods))
        )
        dates = F.when(
            topic_setting("weekly"), weeks_after("last_ds", "horizon")
        ).otherwise(weekdays_after("last_ds", "horizon"))
        dated_models = models.withColumn("horizon", horizon).withColumn(
            "ts", F.explode(dates)
        )
        stored_id = F.when(~topic_setting("single_series"), F.col("series_id")).alias(
            "series_id"
        )
        return predict(dated_models, interval, topic_setting("ceiling")).select(
            "topic", stored_id, "ts", *FORECAST_COLUMNS
        )

    def record(self, forecast: DataFrame, at: datetime | None = None) -> DataFrame:
        """Append a forecast as a run with timestamp ``at`` (current UTC time by default) and return the stored run."""
        run_timestamp = F.lit(
            (at or datetime.now(UTC)).replace(tzinfo=None).isoformat()
        ).cast("timestamp_ntz")
        run_filter = F.col("run_timestamp") == run_timestamp
        self.create_result_tables()
        self.runs.append(
            forecast.withColumn("run_timestamp", run_timestamp),
            RUN_COLUMNS if at else (),
            among=run_filter,
        )
        return self.runs.read().where(run_filter).orderBy(*SERIES_KEY, "ts")

    def append_runs(self, runs: DataFrame) -> None:
        """Append runs that already have a ``run_timestamp``, skipping duplicate and previously stored rows."""
        runs = runs.where(F.col("topic").isin(*TOPICS)).select(*RUN_COLUMNS)
        min_ts, max_ts = (
            runs.agg(agg_func("run_timestamp")).scalar() for agg_func in (F.min, F.max)
        )
        self.create_result_tables()
        self.runs.append(
            runs.distinct(),
            RUN_COLUMNS,
            among=F.col("run_timestamp").between(min_ts, max_ts),
        )

    def train_employees(self, plant: Plant) -> None:
        """Fit one model per known employee on task counts per day worked, and overwrite the saved models."""
        daily_totals = with_employee(
            aggregate_log(plant.log, "employee_id", "task_date"), plant
        )
        models = fit(
            daily_totals.selectExpr(
                "employee_id", "task_date AS ds", "tasks_logged AS y"
            ),
            ["employee_id"],
        )
        self.employee_models.overwrite(
            models.withColumn("log_end", plant.log.agg(F.max("task_date")).scalar())
        )

    def forecast_employees(
        self, periods: int = 30, interval: float = DEFAULT_INTERVAL
    ) -> DataFrame:
        """Forecast all employees over the same ``periods`` business days after the end of the training log."""
        dates = weekdays_after("log_end", f"{_validate_horizon(periods):d}")
        dated_models = self.employee_models.read().withColumn("ts", F.explode(dates))
        return predict(dated_models, interval).select(
            "employee_id", "ts", "n_points", *FORECAST_COLUMNS
        )


def select_forecast(
    forecast: DataFrame,
    series_id: str | None = None,
    on: date | tuple[date, date] | None = None,
) -> DataFrame:
    """Filter a forecast by task or department and by date or inclusive date range. Interval columns are always kept."""
    if series_id is not None:
        forecast = forecast.where(F.col("series_id") == series_id)
    if on is not None:
        forecast = forecast.where(
            F.col("ts").between(*(on if isinstance(on, tuple) else (on, on)))
        )
    return forecast
