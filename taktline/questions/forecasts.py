"""Answer forecast requests from stored runs or from the log, using only data available at request time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.forecasting.model import fit, predict
from taktline.forecasting.runs import RUN_KEYS, deduplicate_history, mean_bounds, trend
from taktline.forecasting.topics import topic_setting
from taktline.functions.periods import future_period
from taktline.operators.joins import lookup
from taktline.operators.running import as_of_join
from taktline.reports.series import SERIES_KEY, series_points
from taktline.session import materialize
from taktline.sources.plant import Plant

_IS_REQUESTED_SERIES = "coalesce(question.wanted = series_id, true)"


def _parse_forecast_requests(requests: DataFrame) -> DataFrame:
    requested_series = "CASE topic WHEN 'task_duration' THEN task_id WHEN 'dept_throughput' THEN dept_id END AS wanted"
    return (
        requests.withColumn("period", future_period("period_name", "date(asked_at)"))
        .where("topic IS NOT NULL AND period IS NOT NULL")
        .selectExpr(
            "request_id",
            "asked_at",
            "topic",
            f"struct({requested_series}, period.*) AS question",
        )
    )


def answer_forecast_requests(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Return the mean forecast, mean bounds and trend over the requested period, per request and series.

    Uses the latest run as of the request time. A request that precedes every run of its topic, or whose run has no data
    for its period, produces no row. Identical questions against the same run are computed once.
    """
    requests_with_run = as_of_join(
        _parse_forecast_requests(requests),
        history,
        on="topic",
        at="asked_at",
        version="run_timestamp",
        row_id="request_id",
    )
    matched_requests = materialize(requests_with_run.where("run_timestamp IS NOT NULL"))
    join_keys = [*RUN_KEYS, "question"]
    requested_runs = materialize(
        deduplicate_history(history).join(
            matched_requests.select(*RUN_KEYS).distinct(), RUN_KEYS, "left_semi"
        )
    )
    answers = (
        lookup(matched_requests.select(*join_keys).distinct(), requested_runs, RUN_KEYS)
        .where(
            f"{_IS_REQUESTED_SERIES} AND ts BETWEEN question.first_day AND question.last_day"
        )
        .groupBy(*join_keys, "series_id")
        .agg(F.count("*").alias("n_periods"), *mean_bounds(), trend())
    )
    metric_columns = [
        name for name in answers.columns if name not in (*join_keys, "series_id")
    ]
    return lookup(matched_requests, materialize(answers), join_keys).select(
        "request_id", "series_id", *RUN_KEYS, *metric_columns
    )


def forecast_from_log(requests: DataFrame, plant: Plant) -> DataFrame:
    """Answer requests like ``answer_forecast_requests``, using models fitted on log data before each request date.

    Each series is fitted once per request date. Requests without a period use the topic's default horizon.
    """
    parsed_requests = materialize(
        _parse_forecast_requests(requests).withColumn(
            "asked_on", F.expr("date(asked_at)")
        )
    )
    join_keys = ["topic", "asked_on", "question"]
    model_keys = [*SERIES_KEY, "asked_on"]
    questions = parsed_requests.select(*join_keys).distinct()
    requested_series = questions.selectExpr(
        "topic", "asked_on", "struct(question.wanted) AS question"
    ).distinct()
    training_data = lookup(
        requested_series, materialize(series_points(plant)), ["topic"]
    ).where(f"{_IS_REQUESTED_SERIES} AND ds < asked_on")
    models = materialize(
        fit(
            training_data.drop("question").distinct(),
            model_keys,
            topic_setting("horizon"),
        )
    )

    default_end = F.date_add(
        "asked_on",
        (
            topic_setting("horizon")
            * F.when(topic_setting("weekly"), 7).otherwise(7 / 5)
        ).cast("int"),
    )
    start_date = F.greatest("question.first_day", "asked_on")
    end_date = F.when(F.year("question.last_day") == 9999, default_end).otherwise(
        F.col("question.last_day")
    )
    prediction_rows = (
        lookup(questions, models, ["topic", "asked_on"])
        .where(_IS_REQUESTED_SERIES)
        .withColumn(
            "ts",
            F.explode(F.when(start_date <= end_date, F.sequence(start_date, end_date))),
        )
        .where(F.weekday("ts") <= F.when(topic_setting("weekly"), 0).otherwise(4))
    )
    answers = (
        predict(prediction_rows, ceiling=topic_setting("ceiling"))
        .groupBy(*join_keys, "series_id")
        .agg(*mean_bounds(), trend())
    )
    return lookup(parsed_requests, materialize(answers), join_keys).drop(
        "asked_at", "asked_on", "question"
    )
