"""Conformance checks of each bike's logged tasks against the required assembly order.

Each report aggregates a bike's rows into arrays with one slot per task and runs its checks on those arrays. The log is
shuffled as one row per bike and is never self-joined.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taktline.functions.facts import duration_seconds, task_epoch_seconds
from taktline.operators.joins import broadcast_if_small, task_names
from taktline.operators.repeats import copies_on_suspect_bikes
from taktline.operators.slots import aggregate_by_slot, with_slot_index
from taktline.operators.stacking import union_by_name
from taktline.reports.process import transitive_dependencies, precedence_edges
from taktline.session import run_concurrently
from taktline.sources.plant import Plant
from taktline.sources.schemas import TASK_LOG


def _index_tasks(plant: Plant) -> DataFrame:
    return with_slot_index(task_names(plant), "task_id")


def _collect_as_array(df: DataFrame) -> Column:
    """Collect task catalog rows into an array-valued scalar subquery that every bike can be checked against."""
    return df.agg(F.collect_list(F.struct("*"))).scalar()


def _aggregate_per_bike(log: DataFrame, plant: Plant, **aggregations) -> DataFrame:
    """Return one row per bike with the ``aggregations`` of its known tasks and the final task's index, ``final_slot``."""
    task_slots = _index_tasks(plant).drop("task_name")
    bikes = aggregate_by_slot(
        log.join(broadcast_if_small(task_slots), "task_id"),
        ["bike_unit_id"],
        plant.tasks.count(),
        aggregations,
    )
    return bikes.withColumn(
        "final_slot",
        task_slots.where(F.col("task_id") == plant.line.final_task)
        .select("slot")
        .scalar(),
    )


def precedence_violations(plant: Plant) -> DataFrame:
    """Find tasks first started on a bike too ``early``, or with a direct prerequisite ``missing`` or ``unfinished``."""
    prerequisite_slots = _index_tasks(plant).selectExpr(
        "task_id AS prerequisite_id", "slot AS needed"
    )
    rules = (
        precedence_edges(plant)
        .join(_index_tasks(plant), "task_id")
        .join(prerequisite_slots, "prerequisite_id")
    )
    bikes = _aggregate_per_bike(
        plant.log,
        plant,
        begun=(F.min, task_epoch_seconds("start_time")),
        done=(F.min, task_epoch_seconds("actual_end_time")),
    )
    violations = (
        bikes.withColumn("rules", _collect_as_array(rules))
        .select("bike_unit_id", "begun", "done", F.inline("rules"))
        .where("begun[slot] IS NOT NULL AND coalesce(done[needed] > begun[slot], true)")
    )
    return violations.selectExpr(
        "bike_unit_id",
        "task_id",
        "prerequisite_id",
        "task_name",
        "if(begun[needed] IS NULL, 'missing', if(done[needed] IS NULL, 'unfinished', 'early')) AS reason",
        "done[needed] - begun[slot] AS early_seconds",
    )


def completed_bikes_missing_steps(plant: Plant) -> DataFrame:
    """Find direct or transitive prerequisites of the final task that are missing or unfinished on a completed bike."""
    dependencies = (
        transitive_dependencies(plant)
        .where(F.col("task_id") == plant.line.final_task)
        .where("task_id != prerequisite_id")
    )
    required_tasks = _index_tasks(plant).join(
        dependencies.selectExpr("prerequisite_id AS task_id"), "task_id"
    )
    bikes = _aggregate_per_bike(
        plant.log,
        plant,
        first_date=(F.min, F.col("task_date")),
        finished=(F.max, F.expr("actual_end_time IS NOT NULL")),
    )
    missing_steps = (
        bikes.withColumns(
            {
                "completed_on": F.expr("first_date[final_slot]"),
                "required": _collect_as_array(required_tasks),
            }
        )
        .select("bike_unit_id", "completed_on", "finished", F.inline("required"))
        .where("completed_on IS NOT NULL AND finished[slot] IS NOT TRUE")
    )
    return missing_steps.selectExpr(
        "bike_unit_id",
        "task_id",
        "task_name",
        "completed_on",
        "if(finished[slot] IS NULL, 'missing', 'unfinished') AS reason",
    )


def _build_required_route(plant: Plant) -> Column:
    """Return the final task and its dependencies as an array of ``(slot, after)``, or null if they contain a cycle.

    A task has more dependencies than any of its prerequisites, so sorting by dependency count gives a topological
    order. ``after`` holds the array indices of a step's direct prerequisites.
    """
    self_edges = _index_tasks(plant).selectExpr(
        "task_id", "task_id AS prerequisite_id", "0 AS depth", "slot"
    )
    closure = union_by_name([transitive_dependencies(plant), self_edges])
    required_tasks = closure.where(
        F.col("task_id") == plant.line.final_task
    ).selectExpr("prerequisite_id AS task_id")
    sorted_steps = (
        closure.join(required_tasks, "task_id", "left_semi")
        .groupBy("task_id")
        .agg(
            F.count("*").alias("needs"),
            F.max("slot").alias("slot"),
            F.expr("collect_list(if(depth = 1, prerequisite_id, NULL)) AS direct"),
            F.expr("bool_or(depth > 0 AND prerequisite_id = task_id) AS cyclic"),
        )
        .selectExpr(
            "if(NOT bool_or(cyclic), sort_array(collect_list(struct(needs, task_id, slot, direct))), NULL) AS steps"
        )
    )
    prerequisite_indices = (
        "transform(step.direct, id -> int(array_position(steps.task_id, id) - 1))"
    )
    return sorted_steps.selectExpr(
        f"transform(steps, step -> named_struct('slot', step.slot, 'after', {prerequisite_indices}))"
    ).scalar()


def bike_critical_path(plant: Plant) -> DataFrame:
    """Compute each completed bike's total work time, critical path duration and potential saving from parallel work.

    Rework adds to a task's time; duplicate, unfinished and negative-duration rows do not. Returns no rows if the route
    contains a cycle.
    """
    log = plant.log.select(*TASK_LOG.columns)
    copy_counts, route = run_concurrently(
        log.sparkSession,
        partial(copies_on_suspect_bikes, log),
        partial(_build_required_route, plant),
    )
    # Deduplicate by weighting: sum every row, then cancel out the extra copies with negative weights.
    duplicate_offsets = copy_counts.where("copies > 1").withColumn(
        "times", F.expr("1 - copies")
    )
    weighted_log = union_by_name(
        [log.withColumn("times", F.lit(1).cast("bigint")), duplicate_offsets]
    )
    weighted_seconds = F.col("times") * F.greatest(duration_seconds(), F.lit(0))
    bikes = _aggregate_per_bike(
        weighted_log, plant, seconds=(F.sum, weighted_seconds)
    ).withColumn("route", route)
    paths = bikes.where(
        "seconds[final_slot] IS NOT NULL AND route IS NOT NULL"
    ).selectExpr(
        "bike_unit_id",
        "aggregate(route, 0L, (total, step) -> total + coalesce(seconds[step.slot], 0)) AS work_seconds",
        """aggregate(
            route,
            CAST(array() AS ARRAY<BIGINT>),
            (ends, step) -> array_append(
                ends,
                aggregate(step.after, 0L, (ready, at) -> greatest(ready, ends[at])) + coalesce(seconds[step.slot], 0)
            ),
            ends -> element_at(ends, -1)
        ) AS critical_seconds""",
    )
    return paths.withColumn("saving_seconds", F.expr("work_seconds - critical_seconds"))
