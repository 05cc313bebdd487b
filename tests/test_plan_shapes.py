"""Tests for the physical plan properties that the reports need in order to scale."""

import re
from datetime import date, datetime

import pytest

from taktline import narrow
from taktline.catalog import REPORTS
from taktline.questions import requests
from taktline.questions.extremes import flag_extreme_answers
from taktline.reports import employees, health, series
from taktline.semantic.cube import metric_cube
from taktline.semantic.query import metric_query
from taktline.semantic.sql import register_views
from tests.support import (
    get_broadcast_columns,
    frame,
    get_physical_plan,
    rows_of,
    capture_parquet_writes,
)


def find_log_scans(plan: str) -> list[str]:
    return [
        node
        for node in plan.split("\n\n")
        if "Scan parquet" in node and "task_log.parquet" in node
    ]


@pytest.mark.parametrize("name", sorted(REPORTS.keys() - {"compare_periods"}))
def test_reports_avoid_cross_joins_and_python_udfs(odd_plant, name):
    plan = get_physical_plan(REPORTS[name](odd_plant))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)


def test_daily_output_prunes_columns_and_pushes_down_final_task_filter(odd_plant):
    (scan,) = find_log_scans(get_physical_plan(series.daily_bike_output(odd_plant)))
    assert "EqualTo(task_id,T14)" in scan
    assert "struct<task_date:date,task_id:string,bike_unit_id:string>" in scan


def test_health_checks_push_down_date_filters_on_filtered_plant(
    odd_plant, like_a_cluster
):
    scans = find_log_scans(
        get_physical_plan(
            health.health_check(narrow(odd_plant, dept="A"), date(2024, 1, 1))
        )
    )
    assert len(scans) == len(health.CHECKS)
    assert all(
        re.search(r"PushedFilters:.*Equal\w*\(task_date,2023-12-", scan)
        for scan in scans
    )


def test_metric_query_filters_log_before_salted_join(odd_plant, like_a_cluster):
    plan = get_physical_plan(
        metric_query(odd_plant, ["tasks_logged"], ["gender"], where={"task_id": "T2"})
    )
    assert "_salt" in plan
    assert all(
        "EqualTo(task_id,T2)" in scan and "bike_unit_id" not in scan
        for scan in find_log_scans(plan)
    )


def test_employee_rankings_apply_limit_before_shuffle_without_broadcast(
    odd_plant, like_a_cluster
):
    ranking_plan = get_physical_plan(employees.employee_speed_ranking(odd_plant))
    assert "WindowGroupLimit" in ranking_plan and "Broadcast" not in ranking_plan
    assert "TakeOrderedAndProject" in get_physical_plan(
        employees.top_employees_by_tasks(odd_plant)
    )


def test_metric_cube_shuffles_raw_log_rows_once(odd_plant, like_a_cluster):
    exchanges = [
        node
        for node in get_physical_plan(metric_cube(odd_plant)).split("\n\n")
        if re.match(r"\(\d+\) Exchange", node)
    ]
    assert sum("_salt" in node and "task_date" in node for node in exchanges) == 1
    assert not any("actual_end_time" in node for node in exchanges)


def test_register_views_triggers_no_spark_jobs(spark, odd_plant, like_a_cluster):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "views")
    register_views(odd_plant)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("views") == []


def test_series_points_scans_log_three_times(odd_plant):
    assert len(find_log_scans(get_physical_plan(series.series_points(odd_plant)))) == 3


def test_extreme_answers_avoid_question_broadcast_and_aggregate_only_requested_scopes(
    spark, odd_plant, monkeypatch
):
    def cells_spy(*args):
        captured_cells.append(original_cells(*args))
        return captured_cells[-1]

    captured_cells = []
    original_cells = requests._cells
    written_dfs = capture_parquet_writes(monkeypatch)
    monkeypatch.setattr(requests, "_cells", cells_spy)
    filters = [(None, "E1", None), ("T1", "E2", "A")]
    request_rows = [
        (n, datetime(2024, 1, 1), "history", None, *values)
        for n, values in enumerate(filters)
    ]
    flags_df = flag_extreme_answers(
        frame(spark, request_rows, "manager_request"), odd_plant
    )
    assert not {"question", "filters"} & get_broadcast_columns(flags_df, *written_dfs)
    scopes_df = (
        captured_cells[0]
        .where("crew.employee_id = 'E1'")
        .select("task_id", "crew.dept_id")
        .distinct()
    )
    assert rows_of(scopes_df) == [(None, None)]
