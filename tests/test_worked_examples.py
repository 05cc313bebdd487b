"""Tests comparing reports on a small synthetic plant with hand-calculated results."""

from datetime import date, datetime

import pytest

from taktline import Plant, Thresholds
from taktline.forecasting.outlook import forecast_warnings
from taktline.questions.extremes import flag_extreme_answers
from taktline.reports import (
    departments,
    durations,
    employees,
    evidence,
    findings,
    production,
    schedule,
)
from tests.support import frame, make_log_row, make_plant, rows_of

NOVEMBER = date(2023, 11, 6)
WEDNESDAY = date(2023, 12, 27)
THURSDAY = date(2023, 12, 28)
AS_OF = date(2024, 1, 1)
DEPARTMENT_BY_EMPLOYEE = {
    "ann": "FRM",
    "bob": "FRM",
    "cem": None,
    "desk": "FRM",
    "eva": "BOX",
}


@pytest.fixture(scope="module")
def plant(spark) -> Plant:
    return make_plant(
        spark,
        department=[("FRM", "Frame Shop"), ("BOX", "Boxing")],
        employee=[
            (emp_id, emp_id, "Test", "", None, None, dept)
            for emp_id, dept in DEPARTMENT_BY_EMPLOYEE.items()
        ],
        assembly_task=[("T1", "Welding", None), ("T14", "Packing", "T1")],
        task_baseline=[("T1", 30)],
        task_log=[
            make_log_row("T1", due="09:00", end="08:30", day=NOVEMBER, employee="ann"),
            make_log_row("T14", end=None, day=NOVEMBER, employee="nobody"),
            make_log_row("T1", end="08:20", day=WEDNESDAY, employee="ann"),
            make_log_row("T1", end="08:50", day=WEDNESDAY, employee="bob"),
            make_log_row("T1", end="08:35", day=WEDNESDAY, employee="cem"),
            make_log_row("T1", end="08:55", day=THURSDAY, employee="desk"),
            make_log_row("T14", day=WEDNESDAY, employee="eva", bike="B2"),
            make_log_row("T14", day=WEDNESDAY, employee="eva", bike="B3"),
        ],
    )


def test_findings_identify_contributing_employees_and_underperforming_departments(
    plant,
):
    rows = findings.findings_with_evidence(
        plant, AS_OF, Thresholds(daily_bikes=1)
    ).collect()
    assert [row[:-1] for row in rows] == [
        *(
            ("T-1", "T1", emp_id, "CRITICAL", 25, 90, 0, 90)
            for emp_id in ("bob", "cem", "desk")
        ),
        ("T-3", "desk", None, "CRITICAL", 10.19, 60, None, None),
        ("T-5", "2023-12-28", "BOX", "CRITICAL", 0, 1, 0, 0.5),
        ("T-5", "2023-12-28", "FRM", "CRITICAL", 0, 1, 1, 1.5),
        ("T-2", "T1", "bob", "WARNING", 133.33, 120, 166.67, 120),
        ("T-2", "T1", "desk", "WARNING", 133.33, 120, 183.33, 120),
    ]
    assert all(
        substring in rows[-1].suggestion
        for substring in ("Welding", "133.33%", "120%", "desk", "183.33%")
    )
    assert "Frame Shop had 1 " in rows[5].suggestion and "1.5" in rows[5].suggestion


def test_alert_without_findings_reports_healthy(plant):
    lenient_thresholds = Thresholds(
        on_time_pct=1, duration_pct=500, utilization_pct=1, daily_bikes=0
    )
    alert_df = findings.performance_alert(plant, AS_OF, lenient_thresholds)
    assert set(rows_of(alert_df, "tier", "suggestion")) == {
        ("HEALTHY", "All items are healthy; no action is suggested.")
    }


def test_peer_pairings_include_employees_without_department_and_exclude_shared_badges(
    plant,
):
    pairs_df = evidence.peer_pairings(plant, AS_OF, shared_badges=["desk"])
    assert rows_of(pairs_df, "employee_id", "partner_id") == [
        ("bob", "ann"),
        ("cem", None),
    ]


def test_monthly_duration_is_compared_with_same_month_schedule(plant):
    welding_df = durations.duration_vs_schedule(plant).where("task_id = 'T1'")
    assert rows_of(welding_df, "avg_duration", "avg_scheduled", "pct_of_schedule") == [
        (30, 60, 50),
        (40, 30, 133.33),
    ]


def test_compare_periods_handles_empty_period(plant):
    comparison_df = production.compare_periods(plant, "2022", "2023-12", AS_OF)
    assert rows_of(
        comparison_df, "metric_name", "value_a", "value_b", "difference"
    ) == [
        ("avg_duration", None, 36.67, None),
        ("bikes_completed", 0, 2, 2),
        ("bikes_per_day", None, 1, None),
        ("on_time_pct", None, 50, None),
        ("tasks_logged", 0, 6, 6),
        ("tasks_per_day", None, 3, None),
    ]


def test_contributions_sum_to_zero_when_on_time_rate_is_unchanged(plant):
    drivers_df = schedule.on_time_change_drivers(plant).where("dimension != 'employee'")
    assert rows_of(
        drivers_df,
        "dimension",
        "member_id",
        "missed_tasks",
        "prior_missed",
        "contribution_points",
    ) == [
        ("department", None, 1, 1, pytest.approx(100 / 3)),
        ("department", "BOX", 0, 0, 0),
        ("department", "FRM", 2, 0, pytest.approx(-100 / 3)),
        ("task", "T1", 3, 0, -50),
        ("task", "T14", 0, 1, 50),
    ]


def test_department_forecast_warning_uses_own_prior_week_as_baseline(spark, plant):
    run_timestamp = datetime(2024, 1, 2)
    days = [date(2024, 1, day) for day in (3, 4, 5)]
    predictions = [(1.5, 1.3, 2.0), (1.4, 1.2, 2.0), (1.2, 1.0, 2.0)]
    forecast_rows = [
        (run_timestamp, "dept_throughput", "FRM", day, *values)
        for day, values in zip(days, predictions)
    ]
    forecast_rows += [
        (run_timestamp, "task_duration", task, days[0], 30.0, 20.0, 40.0)
        for task in ("T1", "T14")
    ]
    warnings_df = forecast_warnings(
        frame(spark, forecast_rows, "forecast_history"), plant
    )
    assert rows_of(
        warnings_df,
        "series_id",
        "threshold",
        "first_possible",
        "first_expected",
        "outlook",
    ) == [
        ("FRM", 1.275, days[1], days[2], "expected"),
        ("T1", 36, days[0], None, "possible"),
        ("T14", None, None, None, None),
    ]


def test_extreme_answers_are_flagged_against_history_with_same_filters(spark, plant):
    request_rows = [
        (1, datetime(2024, 1, 1), "history", "prior_business_day", "T1", None, None)
    ]
    flags_df = flag_extreme_answers(
        frame(spark, request_rows, "manager_request"), plant, deviations=1
    )
    assert rows_of(flags_df, "metric_name", "answer_value", "history_mean", "flag") == [
        ("avg_duration", 55, 40, "high"),
        ("bikes_completed", 0, 0, "normal"),
        ("on_time_pct", 0, pytest.approx(400 / 9), "low"),
        ("tasks_logged", 1, pytest.approx(5 / 3), "normal"),
    ]
    notes = dict(rows_of(flags_df, "metric_name", "note"))
    assert (
        "55.00" in notes["avg_duration"]
        and "40.00" in notes["avg_duration"]
        and notes["bikes_completed"] is None
    )


def test_schedule_adherence_reports_late_tasks_and_delays(plant):
    welding_df = schedule.schedule_adherence(plant).where("task_id = 'T1'")
    assert rows_of(
        welding_df, "on_time_pct", "late_tasks", "avg_delay_late_only", "max_overrun"
    ) == [(40, 3, 16.67, 25)]


def test_task_duration_profile_reports_mean_stdev_and_rank(plant):
    profile_df = durations.task_duration_profile(plant)
    assert rows_of(
        profile_df, "task_id", "avg_duration", "duration_stdev", "length_rank"
    ) == [
        ("T1", 38, 14.4, 1),
        ("T14", 30, 0, 2),
    ]


def test_department_scorecard_metrics(plant):
    scorecard_df = departments.department_scorecard(plant)
    assert rows_of(
        scorecard_df, "dept_id", "on_time_pct", "avg_daily_tasks", "utilization_pct"
    ) == [
        ("BOX", 100, 2, 11.11),
        ("FRM", 50, 1.33, 7.18),
    ]


def test_lists_employees_below_on_time_threshold(plant):
    assert rows_of(employees.employees_below_on_time(plant), "employee_id") == [
        ("bob",),
        ("cem",),
        ("desk",),
    ]


def test_day_of_week_pattern_averages_bikes_and_tasks(plant):
    pattern_df = production.day_of_week_pattern(plant)
    assert rows_of(pattern_df, "iso_weekday", "avg_bikes", "avg_tasks") == [
        (1, 1, 2),
        (3, 2, 5),
        (4, 0, 1),
    ]
