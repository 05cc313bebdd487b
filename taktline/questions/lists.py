"""Compute metric values for list members, pruning to the top and bottom when there are many long employee lists.

The number of questions such as "who there is late most often?" grows with headcount, so the total number of members
grows quadratically. Every member's value is still computed and counted, but within the partition that holds the
employee's daily rows. Only members near the top or bottom of a list are shuffled.
"""

from collections.abc import Collection
from math import ceil, isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.functions.metrics import AGGREGATES
from taktline.functions.periods import period_start
from taktline.operators.stacking import union_by_name
from taktline.operators.tally import roll_up
from taktline.questions.requests import (
    DailyAggregates,
    aggregate_daily_cells,
    add_rollup_rows,
    answer,
    count_completed_bikes,
    join_questions,
    explode_months,
)
from taktline.questions.vocabulary import METRIC_SPECS
from taktline.session import materialize, get_target_partitions
from taktline.sources.plant import Plant

# Questions that share this key have the same members in the same order.
LIST_KEY = ["question", "metric", "sign", "cutoff"]
# Sort expression for members; ties are broken by member id.
SORT_VALUE = "sign * value + 0"

_LISTS_ALL_EMPLOYEES = (
    "question.breakdown <=> 'employee' AND question.employee_id IS NULL"
)
_AGGREGATE_COLUMNS = (*AGGREGATES, "days", "bikes_completed", "daily_bikes")
_BIKE_METRICS = ("bikes_completed", "bikes_per_day")
# Up to this many lists are no larger than their source daily aggregates, so they are materialized in full.
_LIST_COUNT_THRESHOLD = 16
_LISTS_PER_BROADCAST = 2**14
_MEMBERS_PER_TASK = 2**21


def compute_list_members(
    requests: DataFrame, plant: Plant, daily_aggs: DailyAggregates
) -> DataFrame:
    """Return each ``member`` that passes the ``cutoff``, with ``value``, ``shown`` and ``step``, per ``LIST_KEY``.

    An employee list may omit members ranked between the largest requested ``places`` and the last member. ``step`` is
    1 plus the number of members omitted immediately before a member. A null ``places`` requests all members.
    """
    max_places = F.expr("if(bool_and(places IS NOT NULL), max(places), NULL) AS places")
    lists = (
        requests.where("question.first_day <= question.last_day")
        .groupBy(*LIST_KEY)
        .agg(max_places)
    )
    lists = materialize(lists.withColumn("list", F.monotonically_increasing_id()))
    is_prunable = F.expr(f"{_LISTS_ALL_EMPLOYEES} AND places IS NOT NULL")
    num_prunable = lists.where(is_prunable).count()
    if (
        num_prunable <= _LIST_COUNT_THRESHOLD
        or num_prunable * plant.employees.count() <= _MEMBERS_PER_TASK
    ):
        return _compute_full_lists(lists, plant, daily_aggs)
    num_batches = ceil(num_prunable / _LISTS_PER_BROADCAST)
    batches = (
        lists.where(is_prunable & (F.pmod(F.hash("list"), num_batches) == n))
        for n in range(num_batches)
    )
    return union_by_name(
        [
            _compute_full_lists(lists.where(~is_prunable), plant, daily_aggs),
            *(_compute_top_and_bottom(batch, plant, daily_aggs) for batch in batches),
        ]
    )


def _with_metric_values(
    aggregates: DataFrame, plant: Plant, metrics: Collection[str] = tuple(METRIC_SPECS)
) -> DataFrame:
    """Add the ``value`` of each row's ``metric`` and its rounded form ``shown``, then filter by ``cutoff``."""
    value_columns = {
        column: F.coalesce(
            *(
                F.when(
                    F.col("metric") == name, getattr(METRIC_SPECS[name].figure, attr)
                )
                for name in metrics
            )
        )
        for column, attr in (("value", "value"), ("shown", "rounded"))
    }
    return (
        aggregates.withColumn("shift_minutes", F.lit(plant.line.shift_minutes))
        .withColumns(value_columns)
        .where(
            "value IS NOT NULL AND coalesce(value < cutoff.below, true) AND coalesce(value > cutoff.above, true)"
        )
    )


def _compute_full_lists(
    lists: DataFrame, plant: Plant, daily_aggs: DailyAggregates
) -> DataFrame:
    aggregates = answer(lists, daily_aggs, needs_bikes=f"metric IN {_BIKE_METRICS}")
    members = _with_metric_values(
        join_questions(
            lists.select(*LIST_KEY), aggregates, ["question"], _LISTS_ALL_EMPLOYEES
        ),
        plant,
    )
    return materialize(
        members.selectExpr(*LIST_KEY, "member", "value", "shown", "1L AS step")
    )


def _compute_top_and_bottom(
    lists: DataFrame, plant: Plant, daily_aggs: DailyAggregates
) -> DataFrame:
    """Compute the exact top and bottom members of each list.

    A sample of employees is ranked first to find pruning bounds. A member that sorts after the sample's top ``places``
    and before its last member cannot be at either end, so it only counts towards that last member's ``step``. The
    choice of sample does not affect any rank.
    """
    num_lists, metrics = lists.agg(
        F.count("*"), F.sort_array(F.collect_set("metric"))
    ).first()
    headcount = plant.employees.count()
    num_partitions = ceil(
        (num_lists * headcount + 4 * daily_aggs.tallies.count()) / _MEMBERS_PER_TASK
    )
    if not set(metrics) & set(_BIKE_METRICS):
        daily_aggs = daily_aggs._replace(completions=daily_aggs.completions.limit(0))
    list_months = lists.withColumn("month", explode_months("question")).select(
        "list", "month", "question.*"
    )
    list_months = list_months.selectExpr(
        "list", "month", "struct(task_id, dept_id) AS scope", "first_day", "last_day"
    )

    def compute_members(list_specs: DataFrame, sample_modulus: int) -> DataFrame:
        employee_days = _sample_employee_days(
            plant,
            daily_aggs,
            sample_modulus,
            max(
                num_partitions // sample_modulus,
                get_target_partitions(lists.sparkSession),
            ),
        )
        days_in_range = employee_days.join(
            F.broadcast(list_months), ["scope", "month"]
        ).where("task_date BETWEEN first_day AND last_day")
        aggregates = aggregate_daily_cells(
            days_in_range, "first_day", "list", "employee_id"
        ).withColumnRenamed("employee_id", "member")
        return _with_metric_values(
            aggregates.join(F.broadcast(list_specs), "list"),
            plant,
            metrics or METRIC_SPECS,
        )

    sort_key = f"struct({SORT_VALUE} AS standing, member)"
    bounds = (
        compute_members(lists, sample_modulus=isqrt(headcount) // 8 + 2)
        .groupBy("list", "places")
        .agg(F.expr(f"sort_array(collect_list({sort_key})) AS entries"))
        .selectExpr(
            "list",
            "entries[int(least(places, size(entries))) - 1] AS front",
            "array_max(entries) AS back",
        )
    )
    is_pruned = F.expr(f"coalesce({sort_key} > front AND {sort_key} < back, false)")
    top_and_bottom = (
        compute_members(
            materialize(lists.join(bounds, "list", "left")), sample_modulus=1
        )
        .groupBy(
            "list",
            F.when(is_pruned, F.col("back.member"))
            .otherwise(F.col("member"))
            .alias("member"),
        )
        .agg(
            *(
                F.max(F.when(~is_pruned, F.col(name))).alias(name)
                for name in _AGGREGATE_COLUMNS
            ),
            F.count("*").alias("step"),
        )
    )
    # Exact rounding is slow, so defer it until after pruning.
    members = _with_metric_values(
        top_and_bottom.join(F.broadcast(lists), "list"), plant, metrics or METRIC_SPECS
    )
    return materialize(members.select(*LIST_KEY, "member", "value", "shown", "step"))


def _sample_employee_days(
    plant: Plant, daily_aggs: DailyAggregates, sample_modulus: int, num_partitions: int
) -> DataFrame:
    """Return daily aggregates per ``scope`` for a hash sample of 1 in ``sample_modulus`` known employees.

    The result is partitioned by employee.
    """
    is_sampled = F.pmod(F.xxhash64("employee_id"), sample_modulus) == 0
    daily_rows, employees = (
        union_by_name(dfs).where(is_sampled).repartition(num_partitions, "employee_id")
        for dfs in (
            [
                daily_aggs.tallies,
                count_completed_bikes(daily_aggs.completions, "task_id", "employee_id"),
            ],
            [daily_aggs.staff, plant.employees.select("employee_id")],
        )
    )
    employees = employees.groupBy("employee_id").agg(F.max("dept_id").alias("dept_id"))
    matched_rows = add_rollup_rows(
        daily_rows.join(employees.hint("shuffle_hash"), "employee_id"), "task_id"
    )
    group_keys = "employee_id", "dept_id", "task_id", "task_date", "previous_date"
    employee_days = add_rollup_rows(
        roll_up(matched_rows, *group_keys, also=["sum(bikes) AS bikes"]), "dept_id"
    )
    return employee_days.withColumns(
        {"scope": F.struct("task_id", "dept_id"), "month": period_start("month")}
    )
