"""Tests for computing many rankings of all employees in one batch. Employees, logs and questions are synthetic."""

import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from taktline import Plant
from taktline.questions.english import answer_conversations
from taktline.questions.members import ranked_members
from taktline.questions.requests import DailyAggregates
from taktline.questions.vocabulary import METRIC_SPECS
from tests.support import (
    frame,
    make_log_row,
    make_plant,
    rows_of,
    capture_parquet_writes,
)

EMPLOYEE_COUNT = 300


@pytest.fixture
def crowd(spark, monkeypatch) -> Plant:
    """Build a plant where every employee, plus ten unknown employee IDs, logs work on March 1.

    The data includes many ties and repeated completions of the same bikes.
    """
    monkeypatch.setattr("taktline.questions.lists._MEMBERS_PER_TASK", 4000)
    rng = random.Random(1)
    log = [
        make_log_row(
            rng.choice(["T1", "T14"]),
            end=end,
            day=date(2023, 3, day),
            employee=f"E{n}",
            bike=rng.choice("AB"),
        )
        for n in range(EMPLOYEE_COUNT + 10)
        for day in (1, *rng.choices(range(1, 25), k=n % 7))
        for end in rng.sample(["08:10", "08:30", "08:50", None], 2)
    ]
    return make_plant(
        spark,
        department=[("A", "Frames")],
        assembly_task=[("T1", "Welding", None), ("T14", "Boxing", "T1")],
        employee=[
            (f"E{n}", "Ann", "Lee", "", None, None, "A" if n % 3 else None)
            for n in range(EMPLOYEE_COUNT)
        ],
        task_log=log,
        entity_alias=[],
        forecast_history=[],
    )


def test_truncated_rankings_keep_top_and_last_rows_of_full_rankings(
    spark, crowd, monkeypatch
):
    monkeypatch.setattr("taktline.questions.lists._LISTS_PER_BROADCAST", 30)
    scopes = [
        (None, None, 1, 1, None),
        ("T14", None, 4, -1, None),
        (None, "A", 2, -1, 1.0),
        ("T1", "A", 24, 1, None),
    ]
    ddl = (
        "metric string, task_id string, dept_id string, day int, sign int, above double"
    )
    requests_df = frame(
        spark, [(metric, *scope) for metric in METRIC_SPECS for scope in scopes], ddl
    ).selectExpr(
        *("metric", "sign", "struct(double(NULL) AS below, above) AS cutoff"),
        """struct(task_id, string(NULL) AS employee_id, dept_id, 'employee' AS breakdown,
            make_date(2023, 3, day) AS first_day, DATE '2023-04-30' AS last_day) AS question""",
    )

    def collect_rankings(top_n: int | None) -> list[tuple]:
        ranked_df = ranked_members(
            requests_df.withColumn("places", F.lit(top_n).cast("long")),
            crowd,
            DailyAggregates.of(crowd),
        )
        return rows_of(
            ranked_df,
            "metric",
            "question.first_day",
            "place",
            "member",
            "name",
            "value",
            "shown",
        )

    full = collect_rankings(None)
    truncated = collect_rankings(3)
    last_rows = {row[:2]: row for row in full}
    assert (
        {row for row in full if row[2] <= 3} | set(last_rows.values())
        <= set(truncated)
        <= set(full)
    )
    assert len(set(truncated)) == len(truncated) < len(full) / 5


def test_replies_count_all_members_without_materializing_full_rankings(
    spark, crowd, monkeypatch
):
    texts = [
        f"Show the top 2 employees by task count from 2023-03-01 to 2023-03-{day:02d}"
        for day in range(1, 21)
    ]
    questions_df = frame(
        spark,
        [(n, 1, datetime(2023, 7, 1), text) for n, text in enumerate(texts)],
        "manager_question",
    )
    written_dfs = capture_parquet_writes(monkeypatch)
    answers = rows_of(answer_conversations(questions_df, crowd).replies, "answer")
    assert [f"Last of the {EMPLOYEE_COUNT} was" in answer for (answer,) in answers] == [
        True
    ] * len(texts)
    assert (
        max(df.count() for df in written_dfs if "place" in df.columns)
        < len(texts) * EMPLOYEE_COUNT / 4
    )
