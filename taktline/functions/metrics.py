"""Plant metrics, each defined once over mergeable aggregates so that it can be computed at any grain."""

from typing import NamedTuple

from taktline.functions.exact import StandardDeviation, Ratio, percent


class MergeableAggregate(NamedTuple):
    """An aggregate over log rows with fact columns, and the function that rolls it up to a coarser grain."""

    of_rows: str
    merge: str = "sum"


AGGREGATES = {
    "tasks_logged": MergeableAggregate("count(*)"),
    "finished_tasks": MergeableAggregate("count(actual_end_time)"),
    "on_time_tasks": MergeableAggregate("count(if(on_time, 1, NULL))"),
    "late_tasks": MergeableAggregate("count(if(late, 1, NULL))"),
    "active_seconds": MergeableAggregate("sum(duration_seconds)"),
    "active_minutes": MergeableAggregate("sum(coalesce(task_duration, 0))"),
    "squared_minutes": MergeableAggregate("sum(bigint(task_duration) * task_duration)"),
    "variance_minutes": MergeableAggregate("sum(schedule_variance_min)"),
    "late_minutes": MergeableAggregate("sum(if(late, schedule_variance_min, 0))"),
    "max_duration": MergeableAggregate("max(task_duration)", "max"),
    "max_overrun": MergeableAggregate("max(schedule_variance_min)", "max"),
}

AVG_DURATION = Ratio("active_minutes", "finished_tasks")
AVG_EXACT_DURATION = Ratio("active_seconds", "60 * finished_tasks")
AVG_VARIANCE = Ratio("variance_minutes", "finished_tasks")
AVG_DELAY_LATE_ONLY = Ratio("late_minutes", "late_tasks")
DURATION_STDEV = StandardDeviation(
    "finished_tasks", "active_minutes", "squared_minutes"
)

# Both denominators include unfinished tasks. The rate is null for a group with no on-time tasks; reports and alerts
# use the percentage, which is 0 in that case, so that the group is still ranked and flagged.
ON_TIME_RATE = Ratio("nullif(on_time_tasks, 0)", "tasks_logged")
ON_TIME_PCT = percent("on_time_tasks", "tasks_logged")

# Requires the task's ``baseline_min`` column alongside the aggregates; null unless the baseline is positive.
PCT_OF_BASELINE = percent(
    "active_minutes", "finished_tasks * if(baseline_min > 0, baseline_min, NULL)"
)


def utilization_pct(
    shift_minutes: int, shift_count: str = "1", active_minutes: str = "active_minutes"
) -> Ratio:
    """Return task minutes as a percentage of ``shift_count`` full shifts. Overlapping tasks can push it above 100."""
    return percent(active_minutes, f"{shift_minutes:d} * {shift_count}")
