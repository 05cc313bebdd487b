"""Department comparison reports, and drill-downs into the worst-performing department.

Tasks are attributed to the department of the employee who performed them; rows without a known employee and department
are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.functions.exact import Ratio, percent
from taktline.functions.metrics import (
    AVG_DURATION,
    AVG_VARIANCE,
    ON_TIME_PCT,
    utilization_pct,
)
from taktline.functions.periods import period_start, periods_of
from taktline.operators.comparison import with_group_totals
from taktline.operators.joins import (
    join_log_with_department,
    join_department,
    with_task_name,
)
from taktline.operators.ranking import drill_down, with_row_number, position
from taktline.operators.tally import roll_up, aggregate_log
from taktline.sources.plant import Plant

_DEPARTMENT_COLUMNS = ("dept_id", "dept_name")
_ON_TIME_COLUMNS = ("tasks_logged", "late_tasks", "on_time_tasks")


def _aggregate_shifts(plant: Plant) -> DataFrame:
    return join_department(aggregate_log(plant.log, "employee_id", "task_date"), plant)


def _aggregate_by_department_and_task(plant: Plant) -> DataFrame:
    return roll_up(
        join_department(aggregate_log(plant.log, "employee_id", "task_id"), plant),
        *_DEPARTMENT_COLUMNS,
        "task_id",
    )


def department_scorecard(plant: Plant) -> DataFrame:
    """Compute on-time rate, duration, variance, daily throughput and utilization per department.

    Averages are over log rows, not over employees.
    """
    count_exprs = ["count(*) AS shifts", "count(DISTINCT task_date) AS days"]
    return roll_up(
        _aggregate_shifts(plant), *_DEPARTMENT_COLUMNS, also=count_exprs
    ).select(
        *_DEPARTMENT_COLUMNS,
        "tasks_logged",
        ON_TIME_PCT.rounded.alias("on_time_pct"),
        AVG_DURATION.rounded.alias("avg_duration"),
        AVG_VARIANCE.rounded.alias("avg_variance"),
        Ratio("tasks_logged", "days").rounded.alias("avg_daily_tasks"),
        utilization_pct(plant.line.shift_minutes, "shifts").rounded.alias(
            "utilization_pct"
        ),
    )


def department_bottleneck(plant: Plant, grain: str = "week") -> DataFrame:
    """Rank departments as bottlenecks within each period, by highest utilization and then lowest on-time rate."""
    period_col = f"{grain}_start"
    utilization = utilization_pct(plant.line.shift_minutes, "staffed_shifts")
    period_totals = roll_up(
        _aggregate_shifts(plant),
        period_start(grain).alias(period_col),
        *_DEPARTMENT_COLUMNS,
        also=["count(*) AS staffed_shifts"],
    )
    return period_totals.select(
        period_col,
        *_DEPARTMENT_COLUMNS,
        "staffed_shifts",
        utilization.rounded.alias("utilization_pct"),
        ON_TIME_PCT.rounded.alias("on_time_pct"),
        position(
            [utilization.value.desc(), ON_TIME_PCT.value, "dept_id"], [period_col]
        ).alias("bottleneck_rank"),
    )


def department_tasks(plant: Plant) -> DataFrame:
    """List the known tasks each department performs, its share of each, and whether it is the task's main department."""
    task_totals = with_group_totals(
        with_task_name(_aggregate_by_department_and_task(plant), plant),
        ["tasks_logged"],
        ["task_id"],
    )
    return task_totals.select(
        "dept_id",
        "task_id",
        "dept_name",
        "task_name",
        "tasks_logged",
        percent("tasks_logged", "total_tasks_logged").rounded.alias("share_pct"),
        (position([F.desc("tasks_logged"), "dept_id"], ["task_id"]) == 1).alias(
            "is_main"
        ),
    )


def _filter_least_punctual_department(aggregates: DataFrame) -> DataFrame:
    on_time_rate = percent("sum(on_time_tasks)", "sum(tasks_logged)")
    return drill_down(aggregates, "dept_id", on_time_rate, name="dept_on_time_pct")


def worst_department_employees(plant: Plant) -> DataFrame:
    """Rank the employees who worked in the department with the lowest on-time rate by late task count."""
    employee_cols = ("employee_id", "first_name", "last_name", *_DEPARTMENT_COLUMNS)
    employee_totals = join_department(
        aggregate_log(plant.log, "employee_id"), plant
    ).select(*employee_cols, *_ON_TIME_COLUMNS)
    order = [F.desc("late_tasks"), ON_TIME_PCT.value, "employee_id"]
    return with_row_number(
        _filter_least_punctual_department(employee_totals), order, name="delay_rank"
    ).select(
        *employee_cols,
        "dept_on_time_pct",
        "tasks_logged",
        "late_tasks",
        ON_TIME_PCT.rounded.alias("on_time_pct"),
        "delay_rank",
    )


def worst_department_tasks(plant: Plant) -> DataFrame:
    """Rank the known tasks of the least punctual department by ascending on-time rate."""
    task_totals = _aggregate_by_department_and_task(plant).select(
        "task_id", *_DEPARTMENT_COLUMNS, *_ON_TIME_COLUMNS
    )
    return with_task_name(_filter_least_punctual_department(task_totals), plant).select(
        "task_id",
        "task_name",
        *_DEPARTMENT_COLUMNS,
        "dept_on_time_pct",
        "tasks_logged",
        "late_tasks",
        ON_TIME_PCT.rounded.alias("on_time_pct"),
        position([ON_TIME_PCT.value, "task_id"], ["dept_id"]).alias("task_rank"),
    )


def approx_bikes_handled(
    plant: Plant,
    grains: Sequence[str] = ("week", "month", "quarter", "year"),
    precision_bits: int = 14,
) -> DataFrame:
    """Estimate distinct bike and employee counts per department and period using HyperLogLog sketches.

    Sketches are built once, over date buckets that never cross a period boundary, and only sketches are shuffled. The
    default precision has a standard error of 0.8%.
    """
    bucket_start = (
        period_start("day")
        if "day" in grains
        else F.greatest(period_start("week"), period_start("month"))
    )
    sketches = (
        join_log_with_department(plant)
        .groupBy("dept_id", bucket_start.alias("first_day"))
        .agg(
            F.count("*").alias("tasks_logged"),
            # Hash the ids first, because a sketch would skip empty strings.
            F.hll_sketch_agg(F.xxhash64("bike_unit_id"), precision_bits).alias("bikes"),
            F.hll_sketch_agg(F.xxhash64("employee_id"), precision_bits).alias(
                "employees"
            ),
        )
    )
    return (
        sketches.select("*", F.inline(periods_of(grains, "first_day")))
        .groupBy("dept_id", "grain", "period_start")
        .agg(
            F.sum("tasks_logged").alias("tasks_logged"),
            F.hll_sketch_estimate(F.hll_union_agg("bikes")).alias("approx_bikes"),
            F.hll_sketch_estimate(F.hll_union_agg("employees")).alias(
                "approx_employees"
            ),
        )
    )
