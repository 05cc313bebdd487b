"""Production reports: bike output, cycle times and trends over time."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taktline.functions.exact import Ratio
from taktline.functions.facts import (
    completed_bike,
    minutes_between,
    task_epoch_seconds,
    from_epoch_seconds,
    with_facts,
)
from taktline.functions.metrics import AVG_DURATION, ON_TIME_PCT, utilization_pct
from taktline.functions.periods import (
    GRAINS,
    PRIOR_BUSINESS_DAY,
    period_start,
    periods_of,
)
from taktline.operators.comparison import with_group_totals, with_prior_period
from taktline.operators.filters import completed_units, in_period, next_business_day
from taktline.operators.ranking import position, top_and_bottom
from taktline.operators.stacking import union_by_name
from taktline.operators.tally import roll_up, tally_aggregates, aggregate_log
from taktline.sources.plant import Plant

LOOK_BACK_PERIODS = (
    PRIOR_BUSINESS_DAY,
    "last_week",
    "trailing_30",
    "last_month",
    "year_to_date",
)

_COMPARED_METRICS = {
    "tasks_logged": Ratio("tasks_logged"),
    "bikes_completed": Ratio("bikes_completed"),
    "on_time_pct": ON_TIME_PCT,
    "avg_duration": AVG_DURATION,
}


def aggregate_output(plant: Plant, *keys: Column | str) -> DataFrame:
    """Compute log aggregates and ``bikes_completed`` per group in one scan, shuffling only final-task bike IDs."""
    bikes_completed = F.count_distinct(completed_bike(plant.line.final_task)).alias(
        "bikes_completed"
    )
    return (
        with_facts(plant.log).groupBy(*keys).agg(*tally_aggregates(), bikes_completed)
    )


def output_by_period(plant: Plant, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Count completed bikes and logged tasks per period at each grain.

    A reworked bike counts once in every period in which it reached the final task. Bikes are shuffled once for all
    grains by collecting each bike's completion dates and deriving its periods from that set.
    """
    daily_df = aggregate_log(plant.log, "task_date").select(
        F.inline(periods_of(grains)), "tasks_logged"
    )
    completion_periods = F.array_distinct(
        F.flatten(F.transform("dates", lambda day: periods_of(grains, day)))
    )
    bikes_df = (
        completed_units(plant)
        .groupBy("bike_unit_id")
        .agg(F.collect_set("task_date").alias("dates"))
        .select(F.inline(completion_periods), F.lit(1).alias("bike"))
    )
    return (
        union_by_name([daily_df, bikes_df])
        .groupBy("grain", "period_start")
        .agg(
            F.count("bike").alias("bikes_completed"),
            F.sum("tasks_logged").alias("tasks_logged"),
        )
    )


def peak_output_periods(
    plant: Plant, grains: Sequence[str] = ("day", "week", "month", "quarter")
) -> DataFrame:
    """Return each grain's highest- and lowest-output periods (earliest on ties) and their deviation from the mean."""
    output_df = with_group_totals(
        output_by_period(plant, grains), ["bikes_completed"], ["grain"]
    )
    gap_pct = Ratio("bikes_completed").percent_change_from(
        Ratio("total_bikes_completed", "group_size")
    )
    return top_and_bottom(
        output_df, 1, "bikes_completed", "period_start", ["grain"]
    ).select(
        "grain",
        F.col("end").alias("extreme"),
        "period_start",
        "bikes_completed",
        gap_pct.rounded.alias("gap_pct"),
    )


def output_trend(plant: Plant, grain: str = "week") -> DataFrame:
    """Return completed bikes per period with the period-over-period change."""
    period_col = f"{grain}_start"
    output_df = with_prior_period(
        aggregate_output(plant, period_start(grain).alias(period_col)),
        period_col,
        grain,
        ["bikes_completed"],
    )
    return output_df.select(
        period_col,
        "bikes_completed",
        F.expr("bikes_completed - prior_bikes_completed AS change_bikes"),
        Ratio("bikes_completed")
        .percent_change_from(Ratio("prior_bikes_completed"))
        .rounded.alias("change_pct"),
    )


def day_of_week_pattern(plant: Plant) -> DataFrame:
    """Return mean output and task volume per working day, grouped by ISO weekday (Monday is 1)."""
    return (
        aggregate_output(plant, "task_date")
        .groupBy(F.expr("weekday(task_date) + 1 AS iso_weekday"))
        .agg(
            F.count("*").alias("working_days"),
            Ratio("sum(bikes_completed)", "count(*)").rounded.alias("avg_bikes"),
            Ratio("sum(tasks_logged)", "count(*)").rounded.alias("avg_tasks"),
        )
    )


def bike_cycle_time(plant: Plant) -> DataFrame:
    """Return two measures of cycle time for each bike.

    ``clock_minutes`` runs from the earliest start to the latest end by time of day only, which suits bikes built
    within a day. ``cycle_minutes`` runs from the first task's start to the final task's end, including overnight gaps.
    """
    task_id = F.col("task_id")
    bikes_df = plant.log.groupBy("bike_unit_id").agg(
        minutes_between("min(start_time)", "max(actual_end_time)")
        .cast("int")
        .alias("clock_minutes"),
        F.min(
            F.when(task_id == plant.line.first_task, task_epoch_seconds("start_time"))
        ).alias("started"),
        F.max(
            F.when(
                task_id == plant.line.final_task, task_epoch_seconds("actual_end_time")
            )
        ).alias("completed"),
        F.count_distinct("task_date").alias("days_worked"),
    )
    return bikes_df.select(
        "bike_unit_id",
        "clock_minutes",
        from_epoch_seconds("started").alias("started_at"),
        from_epoch_seconds("completed").alias("completed_at"),
        minutes_between("started", "completed").alias("cycle_minutes"),
        "days_worked",
    )


def compute_cycle_times(plant: Plant) -> DataFrame:
    """Return ``completed_at`` and non-null ``cycle_minutes`` per bike, reading only the first and final tasks."""
    boundary_tasks_df = plant.log.where(
        F.col("task_id").isin(plant.line.first_task, plant.line.final_task)
    )
    cycle_times_df = bike_cycle_time(plant.with_log(boundary_tasks_df))
    return cycle_times_df.where("cycle_minutes IS NOT NULL").select(
        "completed_at", "cycle_minutes"
    )


def cycle_time_by_period(plant: Plant, grain: str | None = "month") -> DataFrame:
    """Return mean and max cycle time by completion period, ranked fastest first, or overall if ``grain`` is None."""
    cycle_times_df = compute_cycle_times(plant)
    avg_cycle_time = Ratio("sum(cycle_minutes)", "count(*)")
    agg_exprs = [
        F.count("*").alias("bikes"),
        avg_cycle_time.rounded.alias("avg_cycle_minutes"),
        F.max("cycle_minutes").alias("max_cycle_minutes"),
    ]
    if grain is None:
        return cycle_times_df.agg(*agg_exprs)
    period_col = f"{grain}_start"
    grouped = cycle_times_df.groupBy(
        period_start(grain, F.col("completed_at").cast("date")).alias(period_col)
    )
    ranked_df = grouped.agg(*agg_exprs, avg_cycle_time.value.alias("mean")).withColumn(
        f"{grain}_rank", position(["mean", period_col])
    )
    return ranked_df.drop("mean")


def _compare_period_pairs(
    periods_df: DataFrame, label_col: str, order_col: str, metrics: dict[str, Ratio]
) -> DataFrame:
    """Compare each period's metrics with those of every preceding period, as ordered by ``order_col``."""
    metric_structs = F.array(
        *(
            F.expr(
                f"struct('{name}' AS metric_name, bigint({m.numerator}) AS top, bigint({m.denominator}) AS bottom)"
            )
            for name, m in metrics.items()
        )
    )
    preceding_window = (
        Window.partitionBy("metric_name")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    pairs_df = (
        periods_df.select("*", F.inline(metric_structs))
        .withColumn(
            "earlier",
            F.collect_list(F.struct(label_col, "top", "bottom")).over(preceding_window),
        )
        .withColumn("earlier", F.explode("earlier"))
    )
    value_a = Ratio("earlier.top", "earlier.bottom")
    value_b = Ratio("top", "bottom")
    return pairs_df.select(
        F.col(f"earlier.{label_col}").alias(f"{label_col}_a"),
        F.col(label_col).alias(f"{label_col}_b"),
        "metric_name",
        value_a.rounded.alias("value_a"),
        value_b.rounded.alias("value_b"),
        (value_b - value_a).rounded.alias("difference"),
        value_b.percent_change_from(value_a).rounded.alias("change_pct"),
    )


def quarter_comparison(plant: Plant) -> DataFrame:
    """Compare task volume, output, on-time percentage and mean duration for every pair of quarters in the log."""
    quarters_df = aggregate_output(plant, period_start("quarter").alias("start"))
    labeled_df = quarters_df.withColumn(
        "quarter", F.expr("format_string('%04d-Q%d', year(start), quarter(start))")
    )
    return _compare_period_pairs(labeled_df, "quarter", "quarter", _COMPARED_METRICS)


def _with_period_name(df: DataFrame, period_predicates: dict[str, Column]) -> DataFrame:
    """Explode each row into one row per matching period, labeled with ``period_name``. Periods may overlap."""
    period_names = F.array(
        *(F.when(predicate, name) for name, predicate in period_predicates.items())
    )
    filtered_df = df.where(reduce(or_, period_predicates.values()))
    return filtered_df.withColumn("period_name", F.explode(period_names)).where(
        "period_name IS NOT NULL"
    )


def compare_periods(
    plant: Plant, first: str, second: str, as_of: date | None = None
) -> DataFrame:
    """Compare metrics for two named periods, such as ``2023-Q1`` and ``last_month``.

    Metrics per working day make periods of different lengths comparable. Empty periods have zero totals and null means.
    """
    as_of = as_of or next_business_day(plant.log)
    period_predicates = {
        "first": in_period(plant.log, first, as_of),
        "second": in_period(plant.log, second, as_of),
    }
    daily_df = _with_period_name(
        aggregate_log(plant.log, "task_date"), period_predicates
    )
    bikes_df = (
        _with_period_name(completed_units(plant), period_predicates)
        .select("period_name", "bike_unit_id")
        .distinct()
    )
    count_exprs = ["count(bike_unit_id) AS bikes_completed", "count(task_date) AS days"]
    totals_df = roll_up(
        union_by_name([daily_df, bikes_df, _period_names(plant, period_predicates)]),
        "period_name",
        also=count_exprs,
    )
    totals_df = totals_df.fillna(0, "tasks_logged")
    labeled_df = totals_df.withColumn(
        "period", F.when(F.col("period_name") == "first", first).otherwise(second)
    )
    daily_metrics = {
        "tasks_per_day": Ratio("tasks_logged", "days"),
        "bikes_per_day": Ratio("bikes_completed", "days"),
    }
    return _compare_period_pairs(
        labeled_df, "period", "period_name", _COMPARED_METRICS | daily_metrics
    )


def _period_names(plant: Plant, names: Iterable[str]) -> DataFrame:
    """Return one placeholder row per period name so that empty periods appear in the result."""
    return plant.log.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(names))).alias("period_name")
    )


def plant_summary(
    plant: Plant, as_of: date | None = None, periods: Sequence[str] = LOOK_BACK_PERIODS
) -> DataFrame:
    """Summarize output, on-time percentage and utilization for each look-back period, including empty periods."""
    as_of = as_of or next_business_day(plant.log)
    period_predicates = {name: in_period(plant.log, name, as_of) for name in periods}
    shifts_df = _with_period_name(
        aggregate_log(plant.log, "employee_id", "task_date"), period_predicates
    )
    employees_df = roll_up(
        shifts_df, "period_name", "employee_id", also=["count(*) AS shifts"]
    )
    bikes_df = (
        _with_period_name(completed_units(plant), period_predicates)
        .select("period_name", "bike_unit_id")
        .distinct()
    )
    totals_df = roll_up(
        union_by_name(
            [employees_df, bikes_df, _period_names(plant, period_predicates)]
        ),
        "period_name",
        also=[
            "count(bike_unit_id) AS bikes_completed",
            "count(employee_id) AS active_employees",
            "sum(shifts) AS shifts",
        ],
    )
    return totals_df.select(
        "period_name",
        F.expr("coalesce(tasks_logged, 0) AS tasks_logged"),
        "bikes_completed",
        "active_employees",
        ON_TIME_PCT.rounded.alias("on_time_pct"),
        utilization_pct(plant.line.shift_minutes, "shifts").rounded.alias(
            "utilization_pct"
        ),
    )
