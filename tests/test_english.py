"""Tests for natural-language question answering. All conversations and people are synthetic."""

from datetime import date, datetime

import pytest

from taktline.questions.english import Answers, answer_conversations
from taktline.questions.forecasts import forecast_from_log
from taktline.questions.members import ranked_members
from tests.support import frame, make_log_row, make_plant, rows_of

MARCH = date(2023, 3, 1)
DECEMBER = date(2023, 12, 28)
ASKED_AT = datetime(2024, 1, 1, 9)

TABLES = {
    "department": [("FRM", "Frame Shop"), ("PACK", "Packing and Dispatch")],
    "employee": [
        ("100-1", "Ines", "Okafor", "a", None, None, "FRM"),
        ("100-2", "Marek", "Larsen", "b", None, None, "PACK"),
        ("100-3", "Marek", "Duval", "c", None, None, "PACK"),
    ],
    "assembly_task": [
        ("T1", "Frame Welding", None),
        ("T13", "Quality Check", "T1"),
        ("T14", "Boxing", "T13"),
    ],
    "entity_alias": [("QC", "task", "T13")],
    "task_log": [
        make_log_row("T1", end="08:20", day=MARCH, employee="100-1"),
        make_log_row("T1", end="08:10", day=DECEMBER, employee="100-1"),
        make_log_row("T13", end="08:50", day=MARCH, employee="100-2"),
        make_log_row("T13", end="08:40", day=DECEMBER, employee="100-2"),
        make_log_row("T14", end="08:30", day=MARCH, employee="100-3", bike="B1"),
        make_log_row("T14", end="08:30", day=MARCH, employee="100-3", bike="B2"),
        make_log_row("T14", end="08:36", day=DECEMBER, employee="100-3", bike="B2"),
        make_log_row("MISC", end=None, day=DECEMBER, employee="999-9"),
    ],
}
FORECAST_RUNS = [
    *[
        (
            datetime(2023, 12, 31),
            "bike_output",
            None,
            date(2024, 1, day),
            26.0 - day,
            20.0,
            27.0,
        )
        for day in (2, 3, 4)
    ],
    (
        datetime(2023, 12, 31),
        "task_duration",
        "T13",
        date(2024, 1, 2),
        45.0,
        40.0,
        50.0,
    ),
    (datetime(2023, 12, 31), "task_duration", "T1", date(2024, 1, 2), 15.0, 10.0, 20.0),
]

# Each conversation lists its questions with the expected status, subject and value of the reply.
CONVERSATIONS = [
    [
        ("How many bikes did we complete in March?", "answered", None, 2),
        ("What about last month?", "answered", None, 1),
        ("How many bikes did we complete in 2023?", "answered", None, 2),
        ("Which month had the lowest output?", "answered", "2023-12-01", 1),
    ],
    [
        ("Which department has the worst on-time rate?", "answered", "PACK", 40),
        ("Break that down by task", "answered", "T14", 66.67),
        ("Which task is the slowest there?", "answered", "T13", 45),
        ("Who was late on it most often?", "answered", "100-2", 2),
        ("What was the on-time rate?", "answered", None, 50),
    ],
    [
        (
            "What's the average duration for the quality chek task in Q4?",
            "answered",
            None,
            40,
        )
    ],
    [("How long does QC take?", "answered", None, 45)],
    [("What is Ines Okafor's on-time rate?", "answered", None, 100)],
    [
        (
            "How many tasks were logged by employee 100-3 over the past 2 weeks?",
            "answered",
            None,
            1,
        )
    ],
    [("Why is the Packing and Dispatch team late so often?", "answered", None, 3)],
    [("What was the mean duration of T14 for Duval?", "answered", None, 32)],
    [("Who are the top 2 fastest employees?", "answered", "100-1", 15)],
    [("Which employees have on-time rates below 50%?", "answered", "100-2", 0)],
    [("How many bikes are we likely to produce next week?", "answered", None, 23)],
    [
        ("Which task takes the longest?", "answered", "T13", 45),
        ("Will it get faster?", "answered", None, 45),
    ],
    [
        ("Which task was the slowest in 2019?", "no_data", None, None),
        ("Who did it fastest?", "no_data", None, None),
    ],
    [("Will Ines be on time next month?", "which_forecast", None, None)],
    [
        ("How late is Marek?", "which_name", None, None),
        ("And in March?", "which_name", None, None),
        ("Marek Larsen", "answered", None, 20),
    ],
    [("What is the throughput of the welders team?", "unknown_name", None, None)],
    [("What was the output in Q5?", "which_period", None, None)],
    [
        ("How are we doing?", "which_metric", None, None),
        ("Is T13 a problem?", "which_metric", None, None),
        ("The on-time rate, please.", "answered", None, 0),
    ],
    [
        ("Which department is the bottleneck?", "answered", "PACK", 1),
        ("And in 2019?", "no_data", None, None),
    ],
    [("How did Q3 compare to Q1 in output?", "answered", "2023-01-01", 2)],
    [("What was the utilization of the Frame Shop in March?", "answered", "FRM", 3.7)],
    [
        (
            "How much of the shift did Duval spend on tasks in March?",
            "answered",
            None,
            11.11,
        )
    ],
    [("How many people work in PACK?", "answered", "PACK", 2)],
    [("Do we finish fewer bikes on Thursdays than on Wednesdays?", "answered", "3", 2)],
    [
        ("Show the process report.", "answered", "T1", 1),
        ("Run a health check for me", "see_report", None, None),
    ],
    [("How many bikes did we complete today?", "no_data", None, None)],
    [
        ("How many tasks were logged since March?", "answered", None, 8),
        ("What about after March?", "answered", None, 4),
        ("What about before March?", "no_data", None, None),
        ("What about on March 1?", "answered", None, 4),
        ("What about on March 14?", "no_data", None, None),
        ("What about on Feb 30?", "which_period", None, None),
        ("What about in the last 3 months?", "answered", None, 4),
        ("What about from 2023-02-01 to 2023-03-01?", "answered", None, 4),
    ],
    [("What is the maximum duration of T13?", "answered", None, 50)],
    [("What is the longest that Boxing took?", "answered", None, 36)],
    [("What is the average daily output?", "answered", None, 1.5)],
    [("How many tasks were not on time in December?", "answered", None, 3)],
    [
        (
            "Is our on-time rate improving or getting worse over the year?",
            "answered",
            "downward",
            -50,
        )
    ],
    [("Is T13 duration trending up or down?", "answered", "downward", -10)],
    [("Show me employees with on-time rates below 80%", "answered", "100-2", 0)],
    [("Who are the 5 slowest employees?", "answered", "100-2", 45)],
    [("Show the top 100 employees by task count", "answered", "100-3", 3)],
    [
        ("NAME THE 2 QUICKEST PEOPLE IN PACK", "answered", "100-3", 32),
        ("Any news on FRM?", "which_metric", None, None),
    ],
    [("What is the median duration?", "unread_words", None, None)],
    [("What was the on-time rate except in March?", "unread_words", None, None)],
    [("What was the output last monh?", "unread_words", None, None)],
    [("How many tasks were never late?", "unread_words", None, None)],
    [("What is the duration of late tasks?", "which_metric", None, None)],
    [
        ("What was the on-time rate for task T13?", "answered", None, 0),
        ("And is that unusual?", "answered", None, 0),
    ],
    [("Was output higher in March or in December?", "which_period", None, None)],
    [("What tasks need to be done before Quality Check?", "see_report", None, None)],
    [("Please delete the late tasks", "read_only", None, None)],
    [("Will it rain?", "out_of_scope", None, None), (None, "out_of_scope", None, None)],
]
COMPOUND_QUESTION = "Which department has the worst on-time rate and who in that department has the most delays?"


@pytest.fixture(scope="module")
def answers(spark) -> Answers:
    turns = [
        (n, turn, ASKED_AT, case[0])
        for n, conversation in enumerate(CONVERSATIONS)
        for turn, case in enumerate(conversation)
    ]
    turns += [
        (-1, 0, ASKED_AT, COMPOUND_QUESTION),
        (-2, 0, ASKED_AT, "Show both output and on-time rate for March."),
    ]
    questions_df = frame(
        spark,
        turns,
        "conversation_id int, turn int, asked_at timestamp_ntz, question string",
    )
    return answer_conversations(
        questions_df, make_plant(spark, **TABLES, forecast_history=FORECAST_RUNS)
    )


@pytest.fixture(scope="module")
def replies(answers) -> list:
    return sorted(answers.replies.collect())


@pytest.mark.parametrize(
    "number",
    range(len(CONVERSATIONS)),
    ids=[conversation[0][0] for conversation in CONVERSATIONS],
)
def test_conversation(replies, number):
    actual = [
        (row.status, row.subject, row.value)
        for row in replies
        if row.conversation_id == number
    ]
    assert actual == [case[1:] for case in CONVERSATIONS[number]]


def test_compound_question_filters_second_part_by_first_answer(replies):
    actual = [
        (row.part, row.dept_id, row.subject)
        for row in replies
        if row.conversation_id == -1
    ]
    assert actual == [(1, None, "PACK"), (2, "PACK", "100-2")]


def test_two_metric_question_returns_both_for_same_period(replies):
    actual = [
        (row.metric, row.period_name, row.value)
        for row in replies
        if row.conversation_id == -2
    ]
    assert actual == [("bikes_completed", "2023-03", 2), ("on_time_pct", "2023-03", 75)]


def test_report_reference_preserves_requested_entity(replies):
    assert ("task_prerequisites", "T13") in {
        (row.report, row.task_id) for row in replies
    }


def test_replies_include_value_unit_scope_and_dates(replies):
    answers = {row.question: row.answer for row in replies}
    assert all(answers.values())
    assert answers["How long does QC take?"] == (
        "The mean duration was 45 minutes for Quality Check (T13) from 2023-03-01 to 2023-12-28."
    )
    assert answers["Who are the top 2 fastest employees?"] == (
        "Ines Okafor (100-1) had the lowest mean duration, 15 minutes, from 2023-03-01 to 2023-12-28. "
        "Next came Marek Duval (100-3) at 32 minutes. Last of the 3 was Marek Larsen (100-2) at 45 minutes."
    )
    assert answers["How many bikes are we likely to produce next week?"] == (
        "The daily output of the plant is projected at 23 bikes, likely between 20 bikes and 27 bikes; "
        "the trend is downward. These are statistical estimates, not facts."
    )
    assert (
        "but not why" in answers["Why is the Packing and Dispatch team late so often?"]
    )
    assert "extremely low" in answers["And is that unusual?"]
    assert answers["What was the utilization of the Frame Shop in March?"] == (
        "Utilization from 2023-03-01 to 2023-03-31: Frame Shop at 3.7%."
    )


def test_detail_rows_include_all_listed_members(answers):
    detail_df = answers.rows.join(
        answers.replies, ["conversation_id", "turn", "part"]
    ).where("question RLIKE 'top|80%'")
    assert [
        row[1:]
        for row in rows_of(
            detail_df, "question", "member_rank", "member_id", "metric_value"
        )
    ] == [
        *[(1, "100-2", 0), (2, "100-3", 66.67)],
        *[(1, "100-3", 3), (2, "100-1", 2), (3, "100-2", 2)],
        *[(1, "100-1", 15), (2, "100-3", 32)],
    ]


def test_forecast_without_stored_run_uses_log_before_request_time(spark):
    days = [date(2023, 12, day) for day in range(1, 31)]
    log_rows = [
        make_log_row("T14", day=day, bike=f"B{n}")
        for day in days
        for n in range(7 if day.day < 20 else 30)
    ]
    requests_df = frame(
        spark,
        [(1, datetime(2023, 12, 20), "bike_output", "next_month", None, None, None)],
        "manager_request",
    )
    forecast_df = forecast_from_log(
        requests_df, make_plant(spark, **TABLES | {"task_log": log_rows})
    )
    assert rows_of(forecast_df, "request_id", "series_id", "avg_forecast", "trend") == [
        (1, "ALL", 7, "flat")
    ]


def test_ranking_follow_ups_read_materialized_data_instead_of_log(spark, monkeypatch):
    def rank_without_log(requests_df, plant, materialized_dfs):
        calls.append(requests_df)
        assert all(df.inputFiles() for df in materialized_dfs)
        return ranked_members(requests_df, plant.with_log(None), materialized_dfs)

    calls = []
    monkeypatch.setattr("taktline.questions.english.ranked_members", rank_without_log)
    conversation = [
        "Which department is the slowest?",
        "Who there is the slowest?",
        "How many bikes will we build next month?",
    ]
    log_rows = TABLES["task_log"] + [
        make_log_row("T14", day=date(2023, 11, day), employee="0")
        for day in range(1, 20)
    ]
    questions_df = frame(
        spark,
        [(1, turn, ASKED_AT, text) for turn, text in enumerate(conversation)],
        "manager_question",
    )
    replies_df = answer_conversations(
        questions_df,
        make_plant(spark, **TABLES | {"task_log": log_rows}, forecast_history=[]),
    ).replies
    assert rows_of(replies_df, "turn", "status", "subject") == [
        (0, "answered", "PACK"),
        (1, "answered", "100-2"),
        (2, "answered", None),
    ]
    assert len(calls) == 2
