"""Compare answers with the daily history for the same filters and flag high or low outliers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taktline.functions.exact import Ratio
from taktline.functions.metrics import AVG_DURATION, ON_TIME_PCT
from taktline.operators.joins import shuffled_lookup
from taktline.questions.requests import DailyAggregates, answer, parse_history_requests
from taktline.session import materialize
from taktline.sources.plant import Plant

# Metrics normalized to be comparable with a single day.
DAILY_METRICS = {
    "tasks_logged": Ratio("tasks_logged", "days"),
    "bikes_completed": Ratio("bikes_completed", "days"),
    "on_time_pct": ON_TIME_PCT,
    "avg_duration": AVG_DURATION,
}


def _explode_metrics() -> Column:
    structs = (
        F.struct(F.lit(name).alias("metric_name"), metric.value.alias("value"))
        for name, metric in DAILY_METRICS.items()
    )
    return F.inline(F.array(*structs))


def flag_metric_outliers(
    requests: DataFrame,
    daily_aggs: DailyAggregates,
    log_date_range: tuple,
    deviations: float = 3,
) -> DataFrame:
    """Return the value, historical statistics and outlier ``flag`` per distinct ``question`` and ``metric_name``.

    Questions with a breakdown are excluded. ``log_date_range`` is the log's first and last date. A multi-day mean
    varies less than a single day, so the threshold is ``deviations`` historical standard deviations divided by the
    square root of the answer's day count. An on-time percentage of 0 is always flagged low.
    """
    questions = requests.select("question").where("question IS NOT NULL").distinct()
    history_question = F.col("question").withField("breakdown", F.lit("day"))
    for field, day in zip(("first_day", "last_day"), log_date_range):
        history_question = history_question.withField(field, F.lit(day).cast("date"))
    filters = F.expr(
        "struct(question.task_id, question.employee_id, question.dept_id) AS filters"
    )
    all_questions = materialize(
        questions.select(
            F.explode(F.array("question", history_question)).alias("question")
        )
    )
    values = materialize(
        answer(all_questions, daily_aggs)
        .select("question", filters, "days", _explode_metrics())
        .where("value IS NOT NULL")
    )
    history_stats = (
        values.where("question.breakdown = 'day'")
        .groupBy("filters", "metric_name")
        .agg(
            F.avg("value").alias("history_mean"),
            F.expr(
                "if(min(value) < max(value), stddev_samp(value), NULL) AS history_stdev"
            ),
        )
    )
    delta = F.expr("value - history_mean")
    threshold = deviations * F.col("history_stdev") / F.sqrt("days")
    is_low = F.expr("metric_name = 'on_time_pct' AND value = 0") | (delta < -threshold)
    note_sql = """if(flag = 'normal', NULL, format_string(
        'At %.2f a day, %s is extremely %s; with these filters it averages %.2f.',
        value, metric_name, flag, history_mean
    ))"""
    answers = values.where("question.breakdown IS NULL")
    return (
        shuffled_lookup(
            answers,
            materialize(history_stats),
            ["filters", "metric_name"],
            salt=F.col("question"),
        )
        .withColumn(
            "flag",
            F.when(is_low, "low").when(delta > threshold, "high").otherwise("normal"),
        )
        .selectExpr(
            *(
                "question",
                "metric_name",
                "days AS answer_days",
                "value AS answer_value",
            ),
            *("history_mean", "history_stdev", "flag", f"{note_sql} AS note"),
        )
    )


def get_log_date_range(plant: Plant) -> tuple:
    return tuple(plant.log.agg(F.min("task_date"), F.max("task_date")).first())


def flag_extreme_answers(
    requests: DataFrame, plant: Plant, deviations: float = 3
) -> DataFrame:
    """Apply ``flag_metric_outliers`` to every descriptive request that has metric values, keyed by ``request_id``."""
    parsed_requests = parse_history_requests(requests, plant)
    flagged = flag_metric_outliers(
        parsed_requests,
        DailyAggregates.of(plant),
        get_log_date_range(plant),
        deviations,
    )
    return shuffled_lookup(
        parsed_requests, materialize(flagged), ["question"], salt=F.col("request_id")
    ).drop("question")
