"""Compute the headline metric of eight reports for any number of periods at once.

The log is pre-aggregated by day, so the cost per period is bounded by the number of days and departments.
"""

from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taktline.functions.exact import Ratio
from taktline.functions.metrics import ON_TIME_PCT, utilization_pct
from taktline.operators.joins import lookup, with_dept_name
from taktline.operators.ranking import position
from taktline.operators.stacking import union_by_name
from taktline.operators.tally import roll_up
from taktline.questions.requests import DailyAggregates, answer, explode_months
from taktline.reports.process import process_steps
from taktline.reports.production import compute_cycle_times
from taktline.reports.workforce import workforce_by_department
from taktline.session import materialize, materialize_all
from taktline.sources.plant import Plant


class ReportSpec(NamedTuple):
    """Source report and display settings for a headline metric."""

    source: str
    label: str
    unit: str = ""
    per_department: bool = False


REPORT_SPECS = {
    "utilization": ReportSpec(
        "utilization_by_period", "Utilization", "%", per_department=True
    ),
    "bottleneck": ReportSpec(
        "department_bottleneck", "Bottleneck rank", per_department=True
    ),
    "weekday": ReportSpec("day_of_week_pattern", "Mean daily output", " bikes"),
    "quarter": ReportSpec("quarter_comparison", "Output", " bikes"),
    "cycle time": ReportSpec("cycle_time_by_period", "Mean cycle time", " minutes"),
    "headcount": ReportSpec(
        "workforce_by_department", "Headcount", per_department=True
    ),
    "age": ReportSpec(
        "workforce_by_department", "Mean age", " years", per_department=True
    ),
    "process": ReportSpec("process_steps", "Step number"),
}
UNDATED_REPORTS = ("headcount", "age", "process")
REPORT_KEY = ["report", "dates"]


def compute_report_metrics(
    requests: DataFrame,
    plant: Plant,
    daily_aggs: DailyAggregates,
    as_of: date | None = None,
) -> DataFrame:
    """Return ``subject``, ``subject_name`` and ``figure`` rows for each distinct ``report`` and ``dates`` range.

    Headcount, age (in the year of ``as_of``) and process do not depend on the date range.
    """
    requests = materialize(
        requests.where("dates IS NOT NULL").select(*REPORT_KEY).distinct()
    )
    metric_dfs = (
        _compute_department_metrics(requests, plant, daily_aggs),
        _compute_output_metrics(requests, daily_aggs),
        _compute_cycle_time(requests, plant),
        _compute_undated_metrics(requests, plant, as_of),
    )
    return union_by_name(materialize_all(*metric_dfs))


def _select_report_rows(
    df: DataFrame, subject_expr: str, name_expr: str, metric: Column
) -> DataFrame:
    subject_columns = F.expr(f"string({subject_expr}) AS subject"), F.expr(
        f"{name_expr} AS subject_name"
    )
    return df.select(
        *REPORT_KEY, *subject_columns, metric.cast("double").alias("figure")
    )


def _join_requested_ranges(
    daily_rows: DataFrame, requests: DataFrame, reports: Collection[str]
) -> DataFrame:
    """Join each daily row to every date range requested for ``reports`` that contains its ``task_date``."""
    ranges = requests.where(
        F.col("report").isin(*reports) & F.expr("dates.first_day <= dates.last_day")
    )
    rows_with_month = daily_rows.withColumn("month", F.trunc("task_date", "month"))
    joined = ranges.withColumn("month", explode_months("dates")).join(
        rows_with_month, "month"
    )
    return joined.where("task_date BETWEEN dates.first_day AND dates.last_day")


def _compute_department_metrics(
    requests: DataFrame, plant: Plant, daily_aggs: DailyAggregates
) -> DataFrame:
    shifts = roll_up(daily_aggs.tallies, "employee_id", "task_date").join(
        daily_aggs.staff, "employee_id"
    )
    daily_totals = roll_up(shifts, "dept_id", "task_date", also=["count(*) AS shifts"])
    days_in_range = _join_requested_ranges(
        daily_totals, requests, ["utilization", "bottleneck"]
    )
    departments = with_dept_name(
        roll_up(days_in_range, *REPORT_KEY, "dept_id", also=["sum(shifts) AS shifts"]),
        plant,
    )
    utilization = utilization_pct(plant.line.shift_minutes, "shifts")
    rank = position(
        [utilization.value.desc(), ON_TIME_PCT.value, "dept_id"], REPORT_KEY
    )
    metric = F.when(F.col("report") == "bottleneck", rank).otherwise(
        utilization.rounded
    )
    return _select_report_rows(departments, "dept_id", "dept_name", metric)


def _compute_output_metrics(
    requests: DataFrame, daily_aggs: DailyAggregates
) -> DataFrame:
    """Compute mean daily output per weekday and total output per quarter within each date range."""
    question = """struct(
        string(NULL) AS task_id, string(NULL) AS employee_id, string(NULL) AS dept_id,
        if(report = 'weekday', 'day', 'quarter') AS breakdown, dates.*
    ) AS question"""
    output_by_period = answer(
        requests.where("report IN ('weekday', 'quarter')").selectExpr(question),
        daily_aggs,
    ).selectExpr(
        "if(question.breakdown = 'day', 'weekday', 'quarter') AS report",
        "struct(question.first_day, question.last_day) AS dates",
        "if(report = 'weekday', string(weekday(member) + 1), member) AS subject",
        "if(report = 'weekday', dayname(member), 'Q' || quarter(member) || ' ' || year(member)) AS name",
        "bikes_completed",
    )
    mean = Ratio("sum(bikes_completed)", "count(*)").rounded.alias("mean")
    return _select_report_rows(
        output_by_period.groupBy(*REPORT_KEY, "subject", "name").agg(mean),
        "subject",
        "name",
        F.col("mean"),
    )


def _compute_cycle_time(requests: DataFrame, plant: Plant) -> DataFrame:
    by_completion_date = compute_cycle_times(plant).groupBy(
        F.expr("date(completed_at) AS task_date")
    )
    daily_totals = by_completion_date.agg(
        F.sum("cycle_minutes").alias("minutes"), F.count("*").alias("bikes")
    )
    mean = Ratio("sum(minutes)", "sum(bikes)").rounded.alias("mean")
    return _select_report_rows(
        _join_requested_ranges(daily_totals, requests, ["cycle time"])
        .groupBy(*REPORT_KEY)
        .agg(mean),
        "'ALL'",
        "'all bikes'",
        F.col("mean"),
    )


def _compute_undated_metrics(
    requests: DataFrame, plant: Plant, as_of: date | None
) -> DataFrame:
    workforce = workforce_by_department(plant, as_of).selectExpr(
        "stack(2, 'headcount', double(headcount), 'age', avg_age) AS (report, value)",
        "dept_id AS id",
        "dept_name AS name",
    )
    steps = process_steps(plant).selectExpr(
        "'process'", "step_no", "task_id", "task_name"
    )
    return _select_report_rows(
        lookup(requests, materialize(workforce.union(steps)), ["report"]),
        "id",
        "name",
        F.col("value"),
    )
