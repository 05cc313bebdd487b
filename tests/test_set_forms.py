"""Tests comparing template question answers with equivalent reports and metric queries, on synthetic conversations."""

from datetime import date, datetime

import pytest

from taktline import Plant, narrow
from taktline.questions import members
from taktline.questions.english import answer_conversations
from taktline.questions.set_forms import (
    answer_rows,
    parse_template_questions,
    report_rows,
)
from taktline.reports import departments, process, production, workforce
from taktline.semantic.query import metric_query
from tests.support import (
    get_broadcast_columns,
    frame,
    make_log_row,
    make_plant,
    rows_of,
    capture_parquet_writes,
)

ASKED_ON = date(2023, 7, 10)


def make_conversation(spark, *texts: str | None):
    return frame(
        spark,
        [(1, 2 * n, datetime(2023, 7, 10, 9), text) for n, text in enumerate(texts)],
        "manager_question",
    )


@pytest.fixture(scope="module")
def plant(spark, sample_dir) -> Plant:
    return Plant.read(spark, sample_dir)


def test_follow_up_is_parsed_only_directly_after_single_value_question(
    spark, odd_plant
):
    questions_df = make_conversation(
        spark,
        "And for task T1?",
        "  WHAT was the  on-time rate for task t2 for department idle in March 2023??",
        "And for task T404 on 2023-05-04.",
        "Break that down by employee",
        "Break that down by task",
        "What was the task count from 2023-02-30 to 2023-03-01?",
        "Break that down by task",
        "What was the bike output for task T1 for task T2?",
        None,
        "What was the bike output in the last 2 months",
    )
    parsed_df = parse_template_questions(questions_df, odd_plant)
    assert rows_of(
        parsed_df, "turn", "metric", "period_name", "task_id", "dept_id", "breakdown"
    ) == [
        (2, "on_time_pct", "2023-03", "T2", "IDLE", None),
        (4, "on_time_pct", "2023-05-04", "T404", "IDLE", None),
        (6, "on_time_pct", "2023-05-04", "T404", "IDLE", "employee"),
        (18, "bikes_completed", "last_2_months", None, None, None),
    ]


def test_ranked_lists_are_not_truncated_and_break_ties_by_lowest_id(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(members, "_PAGE", 40)
    task_counts = {f"E{n:03d}": 1 + n % 5 for n in range(150)}
    large_plant = make_plant(
        spark,
        department=[],
        assembly_task=[],
        employee=[(emp_id, "A", "B", "", None, None, None) for emp_id in task_counts],
        task_log=[
            make_log_row(employee=emp_id)
            for emp_id, count in (task_counts | {"unknown": 9}).items()
            for _ in range(count)
        ],
    )
    questions_df = make_conversation(
        spark,
        "Show the top 100 employees by task count",
        f"show the bottom {10**30} employees by task count",
        "Which employees have task count below 3?",
        "Which employees have task count above 4.5%",
    )
    rows = rows_of(
        answer_rows(questions_df, large_plant),
        "turn",
        "member_rank",
        "member_id",
        "metric_value",
    )
    ascending, descending = (
        sorted(
            task_counts,
            key=lambda emp_id, sign=sign: (sign * task_counts[emp_id], emp_id),
        )
        for sign in (1, -1)
    )
    ids_by_turn = {
        0: descending[:100],
        2: ascending,
        4: ascending[:60],
        6: descending[:30],
    }
    assert rows == [
        (turn, rank, emp_id, task_counts[emp_id])
        for turn in ids_by_turn
        for rank, emp_id in enumerate(ids_by_turn[turn], start=1)
    ]


def test_questions_and_members_are_not_broadcast_even_when_small(
    spark, odd_plant, monkeypatch
):
    written_dfs = capture_parquet_writes(monkeypatch)
    answers_df = answer_rows(
        make_conversation(spark, "Which employees have task count above 0?"), odd_plant
    )
    assert not {"question", "member"} & get_broadcast_columns(answers_df, *written_dfs)
    assert not answers_df.isEmpty()


def test_breakdown_matches_metric_query(spark, plant):
    questions_df = make_conversation(
        spark,
        "What was the average duration for department GEAR last month?",
        "Break that down by task.",
    )
    expected_df = metric_query(
        narrow(plant, period="2023-06", dept="GEAR"), ["avg_duration"], ["task_id"]
    )
    actual = rows_of(answer_rows(questions_df, plant), "member_id", "metric_value")
    assert actual == rows_of(expected_df, "task_id", "avg_duration") != []


def test_report_rows_match_source_reports_for_requested_period(spark, plant):
    spring_plant, week_plant = (
        narrow(plant, period=period, as_of=ASKED_ON)
        for period in ("last_4_months", "2023-05-08..2023-05-14")
    )
    workforce_df = workforce.workforce_by_department(plant, ASKED_ON)
    june_cycle_time_df = (
        production.cycle_time_by_period(plant)
        .where("month_start = '2023-06-01'")
        .selectExpr("'ALL' AS whole", "*")
    )
    reports = {
        "utilization report in the last 4 months": (
            departments.department_scorecard(spring_plant),
            "dept_id",
            "utilization_pct",
        ),
        "bottleneck report from 2023-05-08 to 2023-05-14": (
            departments.department_bottleneck(week_plant),
            "dept_id",
            "bottleneck_rank",
        ),
        "weekday report": (
            production.day_of_week_pattern(plant),
            "iso_weekday",
            "avg_bikes",
        ),
        "quarter report in the last 4 months": (
            production.output_by_period(spring_plant, ["quarter"]),
            "period_start",
            "bikes_completed",
        ),
        "cycle time report last month": (
            june_cycle_time_df,
            "whole",
            "avg_cycle_minutes",
        ),
        "headcount report in May 1999": (workforce_df, "dept_id", "headcount"),
        "age report": (workforce_df, "dept_id", "avg_age"),
        "process report on 2023-03-01": (
            process.process_steps(plant),
            "task_id",
            "step_no",
        ),
    }
    requested_reports = [
        *reports,
        "cycle time report in May 1999",
        "age report on 2023-02-30",
    ]
    result_df = report_rows(
        make_conversation(spark, *(f"Show the {text}." for text in requested_reports)),
        plant,
        ASKED_ON,
    )
    expected = [
        (2 * n, str(subject), value)
        for n, spec in enumerate(reports.values())
        for subject, value in rows_of(*spec)
    ]
    assert rows_of(result_df, "turn", "subject", "metric_value") == sorted(expected)


def test_conversation_answers_include_all_template_question_rows(plant):
    questions_df = plant.table("manager_question")
    answers = answer_conversations(questions_df, plant, ASKED_ON)
    key_cols = ("conversation_id", "turn")
    actual = set(rows_of(answers.rows, *key_cols, "member_id", "metric_value"))
    assert (
        actual
        > set(
            rows_of(
                answer_rows(questions_df, plant), *key_cols, "member_id", "metric_value"
            )
        )
        > set()
    )
    assert (
        actual
        > set(
            rows_of(
                report_rows(questions_df, plant, ASKED_ON),
                *key_cols,
                "subject",
                "metric_value",
            )
        )
        > set()
    )
    assert rows_of(
        answers.replies.where("part = 1 AND answer != ''"), *key_cols
    ) == rows_of(questions_df, *key_cols)
