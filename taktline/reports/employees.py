"""Productivity, speed, punctuality and utilization of individual employees."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.functions.exact import Ratio, percent
from taktline.functions.metrics import AVG_DURATION, ON_TIME_PCT, utilization_pct
from taktline.functions.periods import period_start
from taktline.operators.joins import (
    lookup,
    join_department,
    with_employee,
    left_join_department,
    with_task_name,
)
from taktline.operators.ranking import top_and_bottom, top_k
from taktline.operators.stacking import union_by_name
from taktline.operators.tally import roll_up, aggregate_log
from taktline.session import materialize
from taktline.sources.plant import Plant
from taktline.standards import Thresholds

_EMPLOYEE_COLUMNS = ("employee_id", "first_name", "last_name")


def employee_scorecard(plant: Plant) -> DataFrame:
    """Return task count, active days, bikes handled, mean duration and on-time percentage per employee in the log.

    Days and bikes are deduplicated separately, each on a composite key that spreads a skewed employee ID across
    partitions.
    """
    employee_days_df = aggregate_log(plant.log, "employee_id", "task_date")
    employee_bikes_df = plant.log.select("employee_id", "bike_unit_id").distinct()
    count_exprs = [
        "count(task_date) AS active_days",
        "count(bike_unit_id) AS bikes_handled",
    ]
    return with_employee(
        roll_up(
            union_by_name([employee_days_df, employee_bikes_df]),
            "employee_id",
            also=count_exprs,
        ),
        plant,
    ).select(
        *_EMPLOYEE_COLUMNS,
        "department_id",
        "tasks_logged",
        "active_days",
        Ratio("tasks_logged", "active_days").rounded.alias("tasks_per_day"),
        "bikes_handled",
        AVG_DURATION.rounded.alias("avg_duration"),
        ON_TIME_PCT.rounded.alias("on_time_pct"),
    )


def daily_utilization(plant: Plant, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Return task count and utilization per employee and day worked; ``breached`` flags days below the threshold."""
    utilization = utilization_pct(plant.line.shift_minutes)
    return with_employee(
        aggregate_log(plant.log, "employee_id", "task_date"), plant
    ).select(
        "employee_id",
        "task_date",
        "tasks_logged",
        "active_minutes",
        utilization.rounded.alias("utilization_pct"),
        (utilization.value < thresholds.utilization_pct).alias("breached"),
    )


def utilization_by_period(plant: Plant, grain: str = "month") -> DataFrame:
    """Return each employee's utilization over the shifts worked in each period, alongside their department's."""
    period_col = f"{grain}_start"
    shift_minutes = plant.line.shift_minutes
    employee_days_df = aggregate_log(plant.log, "employee_id", "task_date")
    period_totals_df = roll_up(
        employee_days_df,
        "employee_id",
        period_start(grain).alias(period_col),
        also=["count(*) AS active_days"],
    )
    enriched_df = left_join_department(with_employee(period_totals_df, plant), plant)
    employees_df = materialize(
        enriched_df.select(
            "employee_id", period_col, "dept_id", "active_days", "active_minutes"
        )
    )
    departments_df = employees_df.groupBy("dept_id", period_col).agg(
        utilization_pct(
            shift_minutes, "sum(active_days)", "sum(active_minutes)"
        ).rounded.alias("dept_utilization_pct")
    )
    return lookup(
        employees_df, materialize(departments_df), ["dept_id", period_col], "left"
    ).select(
        *employees_df.columns,
        utilization_pct(shift_minutes, "active_days").rounded.alias("utilization_pct"),
        "dept_utilization_pct",
    )


def top_employees_by_tasks(plant: Plant, k: int = 5) -> DataFrame:
    """Return the ``k`` employees with the most log rows."""
    employees_df = with_employee(aggregate_log(plant.log, "employee_id"), plant).select(
        *_EMPLOYEE_COLUMNS, "tasks_logged"
    )
    return top_k(
        employees_df, k, [F.desc("tasks_logged"), "employee_id"], name="task_rank"
    )


def employee_speed_ranking(plant: Plant, k: int = 10) -> DataFrame:
    """Return the ``k`` fastest and ``k`` slowest employees in each department by mean task duration."""
    employees_df = join_department(
        aggregate_log(plant.log, "employee_id").where("finished_tasks > 0"), plant
    )
    pace_df = employees_df.withColumn("pace", AVG_DURATION.value)
    return top_and_bottom(
        pace_df, k, "pace", "employee_id", ["dept_id"], labels=("slowest", "fastest")
    ).select(
        "dept_id",
        F.col("end").alias("list_name"),
        F.col("rank").alias("speed_rank"),
        "dept_name",
        *_EMPLOYEE_COLUMNS,
        "finished_tasks",
        AVG_DURATION.rounded.alias("avg_duration"),
    )


def employees_below_on_time(plant: Plant, limit_pct: float = 80) -> DataFrame:
    """Return employees whose on-time percentage is below ``limit_pct``, with no minimum sample size."""
    below_limit_df = aggregate_log(plant.log, "employee_id").where(
        ON_TIME_PCT.value < limit_pct
    )
    return with_employee(below_limit_df, plant).select(
        *_EMPLOYEE_COLUMNS,
        "department_id",
        "tasks_logged",
        "late_tasks",
        ON_TIME_PCT.rounded.alias("on_time_pct"),
    )


def task_adjusted_pace(plant: Plant) -> DataFrame:
    """Return each employee's task time as a percentage of the plant average for the same tasks (100 is average).

    An unadjusted mean duration mostly reflects the employee's task mix. Rows that cross midnight are excluded, because
    a single negative duration would outweigh weeks of work.
    """
    valid_log_df = plant.log.where("actual_end_time >= start_time")
    employee_tasks_df = materialize(
        aggregate_log(valid_log_df, "employee_id", "task_id").select(
            "employee_id", "task_id", "finished_tasks", "active_seconds"
        )
    )
    task_averages_df = employee_tasks_df.groupBy("task_id").agg(
        F.expr("sum(active_seconds) div sum(finished_tasks) AS usual_seconds")
    )
    employees_df = (
        lookup(
            employee_tasks_df,
            materialize(with_task_name(task_averages_df, plant)),
            ["task_id"],
        )
        .groupBy("employee_id")
        .agg(
            F.sum("finished_tasks").alias("timed_tasks"),
            F.sum("active_seconds").alias("actual_seconds"),
            F.expr("sum(finished_tasks * usual_seconds) AS expected_seconds"),
        )
    )
    pace_pct = percent("actual_seconds", "expected_seconds").rounded.alias("pace_pct")
    return with_employee(employees_df, plant).select(
        *_EMPLOYEE_COLUMNS,
        "timed_tasks",
        "actual_seconds",
        "expected_seconds",
        pace_pct,
    )
