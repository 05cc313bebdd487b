"""Task duration reports: averages, variability, percentiles and comparisons with schedule and baseline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taktline.functions.exact import Ratio, percent
from taktline.functions.facts import SECONDS_PER_DAY, duration_seconds, task_duration
from taktline.functions.metrics import AVG_DURATION, DURATION_STDEV, PCT_OF_BASELINE
from taktline.functions.periods import period_start
from taktline.operators.joins import with_baseline, with_task_name
from taktline.operators.ranking import position
from taktline.operators.tally import roll_up, aggregate_log
from taktline.sources.plant import Plant
from taktline.standards import Thresholds


def task_duration_profile(plant: Plant) -> DataFrame:
    """Return the mean, standard deviation and maximum of each task's duration, ranked by mean and by variability."""
    return with_task_name(aggregate_log(plant.log, "task_id"), plant).select(
        "task_id",
        "task_name",
        "finished_tasks",
        AVG_DURATION.rounded.alias("avg_duration"),
        DURATION_STDEV.rounded.alias("duration_stdev"),
        "max_duration",
        position([AVG_DURATION.value.desc_nulls_last(), "task_id"]).alias(
            "length_rank"
        ),
        position([DURATION_STDEV.value.desc_nulls_last(), "task_id"]).alias(
            "inconsistency_rank"
        ),
    )


def duration_vs_schedule(plant: Plant, grain: str = "month") -> DataFrame:
    """Compare mean actual and scheduled duration per task and period, using finished rows only.

    Baselines are not required. Both durations are measured to the second, and an end time earlier than the start time
    is treated as falling on the next day.
    """
    period_col = f"{grain}_start"
    actual_sql, scheduled_sql = (
        f"sum(pmod({prefix}_end_time - start_time, {SECONDS_PER_DAY}))"
        for prefix in ("actual", "scheduled")
    )
    grouped = plant.log.where("actual_end_time IS NOT NULL").groupBy(
        "task_id", period_start(grain).alias(period_col)
    )
    metrics_df = grouped.agg(
        F.count("*").alias("finished_tasks"),
        Ratio(actual_sql, "60 * count(*)").rounded.alias("avg_duration"),
        Ratio(scheduled_sql, "60 * count(*)").rounded.alias("avg_scheduled"),
        percent(actual_sql, scheduled_sql).rounded.alias("pct_of_schedule"),
    )
    return with_task_name(metrics_df, plant).select(
        "task_id", period_col, "task_name", *metrics_df.columns[2:]
    )


def duration_vs_baseline(
    plant: Plant, grain: str = "month", thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compare mean duration with the baseline per task and period, and count rows above the duration threshold."""
    period_col = f"{grain}_start"
    durations_df = aggregate_log(
        plant.log,
        "task_id",
        period_start(grain).alias(period_col),
        task_duration().alias("minutes"),
    )
    over_limit = (
        F.expr("try_divide(100 * minutes, baseline_min)") > thresholds.duration_pct
    )
    evaluated_df = with_baseline(with_task_name(durations_df, plant), plant).withColumn(
        "over_limit", over_limit
    )
    period_totals_df = roll_up(
        evaluated_df,
        "task_id",
        period_col,
        "task_name",
        "baseline_min",
        also=["sum(if(over_limit, tasks_logged, 0)) AS overruns"],
    )
    return period_totals_df.select(
        "task_id",
        period_col,
        "task_name",
        AVG_DURATION.rounded.alias("avg_duration"),
        "baseline_min",
        PCT_OF_BASELINE.rounded.alias("pct_of_baseline"),
        F.expr("if(baseline_min > 0, overruns, NULL) AS tasks_over_limit"),
    )


def duration_percentiles(
    plant: Plant, grain: str = "month", percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return exact duration percentiles per task and period, in seconds.

    Percentiles are computed from a histogram whose size is bounded by the number of seconds in a day, regardless of
    log size. It is mergeable like a quantile sketch but has no approximation error.
    """
    period_col = f"{grain}_start"
    histogram_df = (
        plant.log.where("actual_end_time IS NOT NULL")
        .groupBy(
            "task_id",
            period_start(grain).alias(period_col),
            duration_seconds().alias("seconds"),
        )
        .agg(F.count("*").alias("tasks"))
    )
    window = Window.partitionBy("task_id", period_col)
    cumulative_df = histogram_df.withColumns(
        {
            "reached": F.sum("tasks").over(window.orderBy("seconds")),
            "finished_tasks": F.sum("tasks").over(window),
        }
    )
    percentile_exprs = (
        F.expr(
            f"min(if(100 * reached >= {p:d} * finished_tasks, seconds, NULL)) AS p{p}_seconds"
        )
        for p in percentiles
    )
    grouped = with_task_name(cumulative_df, plant).groupBy(
        "task_id", period_col, "task_name", "finished_tasks"
    )
    return grouped.agg(*percentile_exprs)
