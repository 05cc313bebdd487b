"""The fact table and a cube of metrics precomputed for every combination of department, task and month."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.functions.facts import employee_age, log_facts
from taktline.functions.metrics import (
    AVG_DELAY_LATE_ONLY,
    AVG_DURATION,
    DURATION_STDEV,
    ON_TIME_RATE,
)
from taktline.functions.periods import period_start
from taktline.operators.joins import (
    broadcast_if_small,
    join_log_with_department,
    join_log_with_employee,
    task_names,
    with_employee,
    with_task_name,
)
from taktline.operators.slots import aggregate_by_slot, with_slot_index
from taktline.operators.stacking import union_by_name
from taktline.operators.tally import rollup_aggregates, roll_up, aggregate_log
from taktline.sources.plant import Plant


def task_facts(plant: Plant, as_of: date | None = None) -> DataFrame:
    """Return log rows with a known task, employee and department, enriched with names and row-level facts."""
    return with_task_name(join_log_with_department(plant, "birthday"), plant).select(
        "task_date",
        "start_time",
        "bike_unit_id",
        "task_id",
        "task_name",
        "employee_id",
        employee_age(as_of).alias("employee_age"),
        "dept_id",
        "dept_name",
        *(fact.alias(name) for name, fact in log_facts().items()),
    )


def _build_task_masks(df: DataFrame, num_departments: int, num_tasks: int) -> DataFrame:
    """Build a bitmask (``mask``) of the tasks performed on each bike, per ``month`` and ``dept_slot``.

    Subtotal rows across all months or all departments have null in that column and hold the bitwise OR of the masks
    they cover. Each mask is an array of 64-bit words with one bit per task.
    """
    num_words = (num_tasks - 1) // 64 + 1
    num_slots = num_departments * num_words
    indexed_df = df.withColumn(
        "slot", F.expr(f"int(dept_slot * {num_words} + task_slot div 64)")
    )
    task_bit = F.expr("shiftleft(1L, task_slot % 64)")
    bikes = (
        aggregate_by_slot(
            indexed_df,
            ["bike_unit_id", "month"],
            num_slots,
            {"bits": (F.bit_or, task_bit)},
        )
        .withColumn("month", F.expr("explode(array(month, NULL))"))
        .groupBy("bike_unit_id", "month")
        .agg(
            *(
                F.expr(f"coalesce(bit_or(bits[{slot}]), 0) AS bits{slot}")
                for slot in range(num_slots)
            )
        )
    )
    word_cols = [F.col(f"bits{slot}") for slot in range(num_slots)]
    masks = {
        dept: word_cols[dept * num_words : (dept + 1) * num_words]
        for dept in range(num_departments)
    }
    masks[None] = [
        reduce(lambda a, b: a.bitwiseOR(b), aligned_words)
        for aligned_words in zip(*masks.values())
    ]
    structs = [
        F.struct(F.lit(dept).alias("dept_slot"), F.array(*mask).alias("mask"))
        for dept, mask in masks.items()
    ]
    return bikes.select("month", F.inline(F.array(*structs)))


def _count_distinct_bikes(
    df: DataFrame, num_departments: int, num_tasks: int
) -> DataFrame:
    """Return partial counts (``bikes``) that sum to the exact distinct count per ``(dept_slot, task_slot, month)``.

    Most bikes follow one of a few routes, so identical masks are aggregated before their bits are exploded into rows.
    """
    task_slots = F.expr(
        f"filter(sequence(0, {num_tasks - 1}), task -> getbit(mask[int(task div 64)], task % 64) = 1)"
    )
    return (
        _build_task_masks(df, num_departments, num_tasks)
        .groupBy("month", "dept_slot", "mask")
        .agg(F.count("*").alias("bikes"))
        .withColumn("done", task_slots)
        .withColumn(
            "task_slot",
            F.expr("explode(if(size(done) > 0, array_append(done, NULL), done))"),
        )
        .drop("mask", "done")
    )


def metric_cube(plant: Plant) -> DataFrame:
    """Cube the metrics by department, task and month: one row per non-empty group, rolled-up dimensions as ``ALL``.

    A plain cube with a distinct count would shuffle eight copies of the log. Instead, the log is pre-aggregated before
    it is joined and cubed. Raw rows are joined to employees only for the distinct bike count, which then shuffles one
    row per bike.
    """
    departments = with_slot_index(
        plant.departments.select("dept_id"), "dept_id", "dept_slot"
    )
    tasks = with_slot_index(task_names(plant), "task_id", "task_slot")
    month = period_start("month").alias("month")
    cube_keys = ["dept_slot", "task_slot", "month"]

    def join_slots(df: DataFrame) -> DataFrame:
        joined_df = df.join(
            broadcast_if_small(departments), F.expr("department_id = dept_id")
        )
        return joined_df.join(broadcast_if_small(tasks), "task_id")

    employee_totals = join_slots(
        with_employee(aggregate_log(plant.log, "employee_id", "task_id", month), plant)
    )
    cube_totals = (
        roll_up(employee_totals, *cube_keys).cube(*cube_keys).agg(*rollup_aggregates())
    )
    indexed_log = join_slots(join_log_with_employee(plant, "department_id")).withColumn(
        "month", month
    )
    bike_counts = _count_distinct_bikes(
        indexed_log, max(plant.departments.count(), 1), max(plant.tasks.count(), 1)
    )
    cube_df = (
        roll_up(
            union_by_name([cube_totals, bike_counts]),
            *cube_keys,
            also=["sum(bikes) AS distinct_bikes"],
        )
        .where("tasks_logged > 0")
        .join(broadcast_if_small(departments), "dept_slot", "left")
        .join(broadcast_if_small(tasks), "task_slot", "left")
    )
    return cube_df.select(
        F.expr(
            "4 * int(dept_id IS NULL) + 2 * int(task_id IS NULL) + int(month IS NULL) AS grain_code"
        ),
        F.expr("coalesce(dept_id, 'ALL') AS dept_id"),
        F.expr("coalesce(task_id, 'ALL') AS task_id"),
        F.expr("coalesce(left(string(month), 7), 'ALL') AS log_month"),
        "task_name",
        "tasks_logged",
        "distinct_bikes",
        AVG_DURATION.rounded.alias("avg_duration"),
        DURATION_STDEV.rounded.alias("duration_stdev"),
        "max_overrun",
        AVG_DELAY_LATE_ONLY.rounded.alias("avg_delay_late_only"),
        ON_TIME_RATE.rounded.alias("on_time_rate"),
    )
