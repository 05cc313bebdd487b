"""Schedule adherence reports: on-time performance and its trend over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.functions.exact import Ratio, percent
from taktline.functions.metrics import AVG_DELAY_LATE_ONLY, AVG_VARIANCE, ON_TIME_PCT
from taktline.functions.periods import period_start
from taktline.operators.comparison import with_prior_period
from taktline.operators.joins import (
    broadcast_if_small,
    department_names,
    with_task_name,
)
from taktline.operators.tally import roll_up, aggregate_log
from taktline.session import materialize
from taktline.sources.plant import Plant


def schedule_adherence(plant: Plant) -> DataFrame:
    """Return the on-time percentage, average delay and maximum overrun per known task and overall.

    The overall row includes unknown tasks.
    """
    grouping_keys_expr = """stack(2,
        if(task_name IS NULL, NULL, 'task'), task_id, task_name,
        'overall', 'ALL', NULL
    ) AS (row_kind, row_id, row_name)"""
    tasks = with_task_name(
        aggregate_log(plant.log, "task_id"), plant, "left"
    ).selectExpr("*", grouping_keys_expr)
    return roll_up(
        tasks.where("row_kind IS NOT NULL"), "row_kind", "row_id", "row_name"
    ).select(
        "row_kind",
        F.col("row_id").alias("task_id"),
        F.col("row_name").alias("task_name"),
        "tasks_logged",
        "late_tasks",
        F.expr("tasks_logged - finished_tasks AS unfinished_tasks"),
        ON_TIME_PCT.rounded.alias("on_time_pct"),
        AVG_DELAY_LATE_ONLY.rounded.alias("avg_delay_late_only"),
        "max_overrun",
    )


def schedule_variance_trend(plant: Plant, grain: str = "week") -> DataFrame:
    """Return the mean schedule variance per task and period, with its change from the prior period."""
    period_col = f"{grain}_start"
    periods = with_task_name(
        aggregate_log(plant.log, "task_id", period_start(grain).alias(period_col)),
        plant,
    )
    change = AVG_VARIANCE - Ratio("prior_variance_minutes", "prior_finished_tasks")
    return with_prior_period(
        periods, period_col, grain, ["variance_minutes", "finished_tasks"], ["task_id"]
    ).select(
        "task_id",
        period_col,
        "task_name",
        AVG_VARIANCE.rounded.alias("avg_variance"),
        change.rounded.alias("change_minutes"),
    )


def on_time_trend(plant: Plant, grain: str = "month") -> DataFrame:
    """Return the on-time percentage per period, with the change in points and direction versus the prior period."""
    period_col = f"{grain}_start"
    periods = aggregate_log(plant.log, period_start(grain).alias(period_col))
    change = ON_TIME_PCT - percent("prior_on_time_tasks", "prior_tasks_logged")
    sign = F.signum(change.value)
    return with_prior_period(
        periods, period_col, grain, ["on_time_tasks", "tasks_logged"]
    ).select(
        period_col,
        "tasks_logged",
        ON_TIME_PCT.rounded.alias("on_time_pct"),
        change.rounded.alias("change_points"),
        F.when(sign > 0, "improving")
        .when(sign < 0, "declining")
        .when(sign == 0, "flat")
        .alias("direction"),
    )


def on_time_change_drivers(plant: Plant) -> DataFrame:
    """Attribute the month-over-month change in on-time percentage to each task, department and employee.

    A dimension member's contribution is its missed (unfinished or late) rows as a percentage of all rows in the prior
    month, minus the same percentage in the current month. Each dimension's contributions therefore sum to the
    plant-wide change. Unknown members are grouped under a null ID.
    """
    monthly = aggregate_log(
        plant.log, period_start("month").alias("month"), "task_id", "employee_id"
    )
    aggs = "sum(tasks_logged) AS tasks", "sum(tasks_logged - on_time_tasks) AS missed"
    grouping_sets = [["month", "task_id"], ["month", "employee_id"]]
    sums = monthly.groupingSets(grouping_sets, "month", "task_id", "employee_id").agg(
        *map(F.expr, aggs), F.grouping("task_id")
    )
    sums = materialize(sums.toDF(*sums.columns[:-1], "of_person"))

    employee_lookup = plant.employees.selectExpr(
        "employee_id", "employee_id AS badge", "department_id AS dept_id"
    )
    employee_sums = sums.where("of_person = 1").join(
        broadcast_if_small(employee_lookup), "employee_id", "left"
    )
    employee_sums = employee_sums.join(
        broadcast_if_small(department_names(plant)), "dept_id", "left"
    ).selectExpr(
        *("month", "tasks", "missed"),
        "stack(2, 'employee', badge, string(NULL), 'department', nvl2(dept_name, dept_id, NULL), dept_name)",
    )
    task_sums = with_task_name(sums.where("of_person = 0"), plant, "left").selectExpr(
        "month",
        "tasks",
        "missed",
        "'task' AS dimension",
        "nvl2(task_name, task_id, NULL) AS member_id",
        "task_name",
    )
    current_and_prior_expr = """stack(2, month, tasks, missed, 0L, 0L, add_months(month, 1), 0L, 0L, tasks, missed)
        AS (month_start, tasks_logged, missed_tasks, prior_tasks, prior_missed)"""
    member_aggs = [
        F.sum(name).alias(name)
        for name in ("tasks_logged", "missed_tasks", "prior_tasks", "prior_missed")
    ]
    members = (
        task_sums.union(employee_sums)
        .selectExpr(
            "dimension", "member_id", "task_name AS member_name", current_and_prior_expr
        )
        .groupBy("month_start", "dimension", "member_id", "member_name")
        .agg(*member_aggs)
    )
    # The totals have one row per month, so they are safe to broadcast.
    totals = (
        task_sums.selectExpr(current_and_prior_expr)
        .groupBy("month_start")
        .sum("tasks_logged", "prior_tasks")
    )
    totals = totals.toDF("month_start", "total", "prior_total").where(
        "total > 0 AND prior_total > 0"
    )
    contribution = percent("prior_missed", "prior_total") - percent(
        "missed_tasks", "total"
    )
    return members.join(F.broadcast(totals), "month_start").select(
        *members.columns, contribution.value.alias("contribution_points")
    )
