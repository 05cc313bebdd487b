"""Registry of the reports, jobs and streaming monitors that can be run by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from taktline import plans
from taktline.forecasting.outlook import next_month_outlook
from taktline.ingest import audit
from taktline.reports import (
    conformance,
    departments,
    durations,
    employees,
    evidence,
    findings,
    health,
    process,
    production,
    schedule,
    series,
    workforce,
)
from taktline.semantic import cube
from taktline.streaming import feed_monitors, log_monitors

# Each report takes a ``Plant``.
REPORTS = {
    report.__name__: report
    for report in (
        production.plant_summary,
        production.output_by_period,
        production.peak_output_periods,
        production.output_trend,
        production.day_of_week_pattern,
        production.bike_cycle_time,
        production.cycle_time_by_period,
        production.quarter_comparison,
        production.compare_periods,
        schedule.schedule_adherence,
        schedule.schedule_variance_trend,
        schedule.on_time_trend,
        schedule.on_time_change_drivers,
        durations.task_duration_profile,
        durations.duration_vs_baseline,
        durations.duration_vs_schedule,
        durations.duration_percentiles,
        employees.employee_scorecard,
        employees.daily_utilization,
        employees.utilization_by_period,
        employees.top_employees_by_tasks,
        employees.employee_speed_ranking,
        employees.employees_below_on_time,
        employees.task_adjusted_pace,
        departments.department_scorecard,
        departments.department_bottleneck,
        departments.department_tasks,
        departments.worst_department_employees,
        departments.worst_department_tasks,
        departments.approx_bikes_handled,
        workforce.workforce_by_department,
        workforce.gender_distribution,
        process.process_steps,
        process.task_prerequisites,
        process.parallel_tasks,
        conformance.precedence_violations,
        conformance.completed_bikes_missing_steps,
        conformance.bike_critical_path,
        health.health_check,
        findings.findings_with_evidence,
        findings.performance_alert,
        evidence.task_alert_history,
        evidence.dept_throughput_alert_history,
        evidence.staffing_evidence,
        evidence.task_peer_evidence,
        evidence.peer_pairings,
        *series.SERIES.values(),
        next_month_outlook,
        cube.task_facts,
        cube.metric_cube,
        audit.column_audit,
        audit.key_audit,
        audit.orphan_audit,
    )
}


def _discover_jobs() -> Iterator[tuple[str, Callable]]:
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            if not name.startswith("_") and function.__module__ == module.name:
                if "data_dir" in inspect.signature(function).parameters:
                    yield name, function


# All jobs in ``taktline.plans``. Each takes a SparkSession and a data directory.
JOBS = dict(_discover_jobs())

# Maps each name to (monitor, source table). Each monitor takes a stream and a target directory.
MONITORS = {
    monitor.__name__: (monitor, table)
    for monitor, table in (
        (log_monitors.daily_output, "task_log"),
        (log_monitors.task_on_time, "task_log"),
        (log_monitors.bike_progress, "task_log"),
        (feed_monitors.dept_throughput, "task_feed"),
        (feed_monitors.employee_utilization, "task_feed"),
        (feed_monitors.open_tasks, "task_feed"),
    )
}
