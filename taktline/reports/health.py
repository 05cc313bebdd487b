"""Five threshold checks on recent work. Each result has a severity tier and, if flagged, a suggestion.

Suggestions cite the metric value and threshold, are advisory only, and say nothing about an employee beyond their
logged work. Each check reads only the date range it evaluates.
"""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taktline.functions.exact import Ratio, percent
from taktline.functions.metrics import ON_TIME_PCT, PCT_OF_BASELINE, utilization_pct
from taktline.functions.periods import PRIOR_BUSINESS_DAY
from taktline.operators.filters import (
    in_period,
    next_business_day,
    period_filter,
    trailing_week,
)
from taktline.operators.joins import (
    department_names,
    with_baseline,
    with_employee,
    with_task_name,
)
from taktline.operators.stacking import union_with_label
from taktline.operators.tally import aggregate_log
from taktline.reports.production import aggregate_output
from taktline.sources.plant import Plant
from taktline.standards import Thresholds

TIERS = ("CRITICAL", "WARNING", "HEALTHY")


def evaluate_threshold(
    metric: Ratio, threshold: float, thresholds: Thresholds, is_maximum: bool = False
) -> list[Column]:
    """Return ``metric_value``, ``threshold``, ``breached`` and ``tier`` columns for a minimum or maximum check."""

    def breaches_by(relative_gap: float) -> Column:
        margin = Decimal(str(threshold)) * Decimal(str(relative_gap))
        if is_maximum:
            return metric.value > float(Decimal(str(threshold)) + margin)
        return metric.value < float(Decimal(str(threshold)) - margin)

    breaches_warning = breaches_by(thresholds.warning_gap)
    tier = (
        F.when(breaches_by(thresholds.critical_gap), "CRITICAL")
        .when(breaches_warning, "WARNING")
        .when(~breaches_warning, "HEALTHY")
    )
    return [
        metric.rounded.alias("metric_value"),
        F.lit(float(threshold)).alias("threshold"),
        breaches_by(0).alias("breached"),
        tier.alias("tier"),
    ]


def _build_findings(
    df: DataFrame,
    entity_id: str,
    entity_name: str,
    result_cols: list[Column],
    template: str,
) -> DataFrame:
    """Build check results, formatting ``template`` with the entity ID, name, value and threshold, in that order."""
    results_df = df.select(
        F.expr(entity_id).alias("entity_id"),
        F.expr(entity_name).alias("entity_name"),
        *result_cols,
    )
    formatted_values = [
        F.expr(f"format_number({col_name}, '0.##')")
        for col_name in ("metric_value", "threshold")
    ]
    suggestion = F.format_string(
        template, "entity_id", "entity_name", *formatted_values
    )
    return results_df.withColumn(
        "suggestion", F.when(F.col("tier") != "HEALTHY", suggestion)
    )


def _aggregate_trailing_week_tasks(plant: Plant, as_of: date) -> DataFrame:
    return with_task_name(
        aggregate_log(trailing_week(plant.log, as_of), "task_id"), plant
    )


def check_task_on_time(
    plant: Plant, as_of: date, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Check each task's on-time percentage over the seven days before ``as_of``."""
    return _build_findings(
        _aggregate_trailing_week_tasks(plant, as_of),
        "task_id",
        "task_name",
        evaluate_threshold(ON_TIME_PCT, thresholds.on_time_pct, thresholds),
        "%1$s (%2$s) ended on time in %3$s%% of runs over the past 7 days, against a minimum of %4$s%%. "
        "Consider comparing the people assigned to it and pairing them up.",
    )


def check_task_duration(
    plant: Plant, as_of: date, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Check each task's mean duration over the seven days before ``as_of`` as a percentage of its baseline."""
    return _build_findings(
        with_baseline(_aggregate_trailing_week_tasks(plant, as_of), plant),
        "task_id",
        "task_name",
        evaluate_threshold(
            PCT_OF_BASELINE, thresholds.duration_pct, thresholds, is_maximum=True
        ),
        "%1$s (%2$s) took %3$s%% of its baseline over the past 7 days, against a maximum of %4$s%%. "
        "This may indicate a tooling or parts issue; consider reviewing the station.",
    )


def check_utilization(
    plant: Plant, as_of: date, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Check each employee's shift utilization on the last working day before ``as_of``."""
    return _build_findings(
        with_employee(
            aggregate_log(
                period_filter(plant.log, PRIOR_BUSINESS_DAY, as_of), "employee_id"
            ),
            plant,
        ),
        "employee_id",
        "concat_ws(' ', first_name, last_name)",
        evaluate_threshold(
            utilization_pct(plant.line.shift_minutes),
            thresholds.utilization_pct,
            thresholds,
        ),
        "Tasks logged under badge %1$s filled %3$s%% of the last shift, against a minimum of %4$s%%. "
        "Consider checking how that day's work was assigned and logged.",
    )


def check_dept_throughput(
    plant: Plant,
    as_of: date,
    thresholds: Thresholds = Thresholds(),
    per_working_day: bool = False,
) -> DataFrame:
    """Check each department's task count in the last complete week as a percentage of the prior week's.

    Holidays reduce weekly totals; set ``per_working_day`` to compare tasks per day worked instead.
    """
    in_last_week = in_period(plant.log, "last_week", as_of)
    in_prior_week = in_period(plant.log, "last_week", as_of - timedelta(days=7))
    shifts_df = with_employee(
        aggregate_log(
            plant.log.where(in_last_week | in_prior_week), "employee_id", "task_date"
        ),
        plant,
    )
    dept_totals_df = (
        shifts_df.withColumn("latest", in_last_week)
        .groupBy(F.col("department_id").alias("dept_id"))
        .agg(
            F.expr("sum(if(latest, tasks_logged, 0)) AS tasks"),
            F.expr("sum(if(latest, 0, tasks_logged)) AS prior_tasks"),
            F.expr("size(collect_set(if(latest, task_date, NULL))) AS days"),
            F.expr("size(collect_set(if(latest, NULL, task_date))) AS prior_days"),
        )
    )
    daily_throughput_pct = percent(
        "tasks * prior_days", "prior_tasks * greatest(days, 1)"
    )
    return _build_findings(
        department_names(plant).join(dept_totals_df, "dept_id", "left"),
        "dept_id",
        "dept_name",
        evaluate_threshold(
            (
                daily_throughput_pct
                if per_working_day
                else percent("tasks", "prior_tasks")
            ),
            thresholds.throughput_pct,
            thresholds,
        ),
        "%2$s logged %3$s%% of the tasks of the week before, against a minimum of %4$s%%. "
        "Consider checking whether holidays, staffing or supply explain it.",
    )


def check_daily_output(
    plant: Plant, as_of: date, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Check completed bikes per working day in the seven days before ``as_of``; no completions counts as 0."""
    return _build_findings(
        aggregate_output(plant.with_log(trailing_week(plant.log, as_of)), "task_date"),
        "string(task_date)",
        "concat('Output on ', dayname(task_date), ' ', task_date)",
        evaluate_threshold(
            Ratio("bikes_completed"), thresholds.daily_bikes, thresholds
        ),
        "The line completed %3$s bikes on %1$s, against a target of %4$s. "
        "Consider checking whether a department was short of people that day.",
    )


CHECKS = {
    "T-1": check_task_on_time,
    "T-2": check_task_duration,
    "T-3": check_utilization,
    "T-4": check_dept_throughput,
    "T-5": check_daily_output,
}


def severity_order() -> Column:
    return F.array_position(F.lit(list(TIERS)), F.col("tier")).asc_nulls_last()


def health_check(
    plant: Plant, as_of: date | None = None, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Run all five checks and union the results, sorted from critical to healthy with null tiers last."""
    as_of = as_of or next_business_day(plant.log)
    findings_df = union_with_label(
        "check_id",
        {
            check_id: check(plant, as_of, thresholds)
            for check_id, check in CHECKS.items()
        },
    )
    return findings_df.orderBy(severity_order(), "check_id", "entity_id")
