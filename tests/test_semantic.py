"""Tests for metric queries and read-only SQL."""

from datetime import date

import pytest

from taktline.semantic.model import UnknownNameError, plant_model
from taktline.semantic.query import metric_query
from taktline.semantic.sql import StatementError, register_views, run_select
from tests.support import make_log_row, make_plant, rows_of

LOG = [
    make_log_row("T1", "08:00:00", "08:30:00", "08:30:00"),
    make_log_row("T2", "08:23:59", "08:24:00", "08:24:01"),
    make_log_row("T3", "08:10:00", "08:32:08", "08:31:47", employee="E2"),
    make_log_row("T4", "09:00:00", "09:15:00", "09:25:30", employee="E2"),
    make_log_row("T5", "09:30:00", "10:00:00", None, employee="E404"),
]


@pytest.fixture(scope="module")
def plant(spark):
    return make_plant(
        spark,
        task_log=LOG,
        assembly_task=[(f"T{n}", f"Step {n}", None) for n in range(1, 6)],
        employee=[
            ("E1", "A", "A", "a", "Female", date(1990, 6, 1), "D"),
            ("E2", "B", "B", "b", None, None, None),
        ],
        department=[("D", "Dock")],
    )


def test_named_metrics_for_single_bike_require_only_task_log(spark):
    expected = {
        "avg_delay_late_only": 5.0,
        "avg_duration": 19.25,
        "bike_cycle_time": 85,
        "distinct_bikes": 1,
        "bikes_completed": 0,
        "max_overrun": 10,
        "on_time_rate": 0.4,
        "on_time_pct": 40.0,
        "duration_stdev": 12.71,
        "utilization_pct": 4.75,
    }
    assert (
        metric_query(make_plant(spark, task_log=LOG), list(expected)).first().asDict()
        == expected
    )


def test_always_late_task_has_null_on_time_rate_and_zero_on_time_pct(plant):
    result_df = metric_query(
        plant,
        ["on_time_rate", "on_time_pct", "duration_stdev"],
        ["task"],
        where={"task_id": "T4"},
    )
    assert rows_of(result_df) == [("T4", "Step 4", None, 0.0, None)]


def test_synonyms_resolve_in_every_clause(plant):
    result_df = metric_query(
        plant,
        ["MAX_OVER_RUN_BY_TASK"],
        ["Dept Info", "worker_age"],
        grain="quarter",
        where={"task_length": lambda minutes: minutes > 1},
        having={"avg_duration_by_task": [30]},
        order=["-staff_age"],
        model=plant_model(as_of=date(2024, 1, 1)),
    )
    assert [row.asDict() for row in result_df.collect()] == [
        {
            "dept_name": "Dock",
            "employee_age": 34,
            "quarter_start": date(2023, 1, 1),
            "max_overrun": 0,
        }
    ]


def test_order_and_limit_return_top_n(plant):
    slowest_df = metric_query(
        plant, ["avg_duration"], ["task_id"], order=["-avg_duration"], limit=2
    )
    assert [tuple(row) for row in slowest_df.collect()] == [
        ("T1", "Step 1", 30.0),
        ("T4", "Step 4", 25.0),
    ]


def test_null_employee_attribute_filter_excludes_unmatched_employees(plant):
    assert rows_of(metric_query(plant, ["tasks_logged"], where={"gender": None})) == [
        (2,)
    ]


def test_model_supports_custom_facts_and_metrics(plant):
    model = (
        plant_model(as_of=date(2024, 1, 1))
        .with_fact("start_hour", "start_time div 3600", synonyms=["hour"])
        .with_metric("thirds", "sum(task_duration) / 3")
        .with_metric("oldest", "max(employee_age)", uses=["staff_age"])
    )
    assert rows_of(
        metric_query(plant, ["thirds", "oldest"], ["hour"], model=model)
    ) == [
        (8, 17.33, 34),
        (9, 8.33, None),
    ]
    with pytest.raises(ValueError, match="already defined"):
        model.with_metric("thirds", "count(*)")


@pytest.mark.parametrize(
    "query",
    [
        {"metrics": ["profit"]},
        {"metrics": ["gender"]},
        {"metrics": ["tasks_logged"], "by": ["colour"]},
        {"metrics": ["tasks_logged"], "where": {"avg_duration": 1}},
        {"metrics": ["tasks_logged"], "order": ["late_tasks"]},
    ],
)
def test_rejects_unknown_names(plant, query):
    with pytest.raises(UnknownNameError):
        metric_query(plant, **query)


@pytest.fixture
def views(plant):
    register_views(plant)


@pytest.mark.parametrize(
    ("statement", "wanted"),
    [
        ("SELECT 'a;b';", [("a;b",)]),
        ("SELECT '; --' ; -- a note\n", [("; --",)]),
        (
            "SELECT task_id FROM task_facts ORDER BY task_duration -- shortest first",
            [("T2",), ("T1",)],
        ),
        ("WITH w AS (SELECT y FROM weekly_on_time_rate) SELECT * FROM w", [(40.0,)]),
        (
            "SELECT count(*) FROM daily_bike_output FULL JOIN daily_dept_throughput USING (ds)",
            [(1,)],
        ),
    ],
)
def test_queries_run_against_registered_views(spark, views, statement, wanted):
    assert [tuple(row) for row in run_select(spark, statement).collect()] == wanted


@pytest.mark.parametrize(
    "statement",
    [
        "DROP VIEW task_log",
        "CREATE TEMP VIEW extra AS SELECT 1",
        "WITH t AS (SELECT 1) INSERT INTO task_log SELECT * FROM t",
        "SELECT 1; DROP VIEW task_log",
        "SELECT 1); DROP VIEW task_log; SELECT (1",
        "SELECT 1 a) UNION ALL (SELECT 2",
        "SET spark.sql.ansi.enabled = false",
        "SELECT missing FROM task_log",
        "",
    ],
)
def test_rejects_all_but_single_valid_select_without_side_effects(
    spark, views, statement
):
    with pytest.raises(StatementError):
        run_select(spark, statement)
    assert spark.catalog.tableExists("task_log") and not spark.catalog.tableExists(
        "extra"
    )


@pytest.mark.parametrize(
    "statement",
    ["SELECT ';'; -- the manager's query", "SELECT /* a; b */ ';' -- c; d\n;;"],
)
def test_semicolons_in_comments_and_literals_do_not_terminate_query(spark, statement):
    assert rows_of(run_select(spark, statement)) == [(";",)]


def test_resolves_multi_word_synonym(spark):
    model = plant_model().with_metric(
        "hours", "sum(task_duration) / 60", synonyms=["Time Spent"]
    )
    assert model.resolve("time  spent", model.metrics) == "hours"
