"""End-to-end CLI tests, from loading staged files to querying results."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from taktline.catalog import REPORTS
from taktline.cli import main
from taktline.questions.report_figures import REPORT_SPECS
from taktline.questions.vocabulary import REPORT_CUES
from tests.support import write_files

DAYS = [date(2023, 3, 6) + timedelta(days=n) for n in range(12) if n % 7 < 5]

# Synthetic staged files: one employee packs one bike per day and finishes late on the first day.
FILES = {
    "department/all.csv": "header\nD,Dock",
    "employee/all.csv": "header\nE1,Ada,Example,ada@plant.example,,,D",
    "assembly_task/all.csv": "header\nT14,Boxing,",
    "task_log/all.csv": "\n".join(
        [
            "header",
            *(
                f"{day},08:00:00,08:30:00,08:{40 if n == 0 else 20}:00,T14,E1,B{n}"
                for n, day in enumerate(DAYS)
            ),
        ]
    ),
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    def run_command(*arguments: str) -> list[tuple]:
        output_path = tmp_path_factory.mktemp("out") / "result"
        main([*arguments, "--out", str(output_path)])
        return [tuple(row.values()) for row in pq.read_table(output_path).to_pylist()]

    return run_command


@pytest.fixture(scope="module")
def warehouse(run, tmp_path_factory) -> str:
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    load_summary = run(
        "load",
        "--staging",
        write_files(tmp_path_factory.mktemp("staging"), FILES),
        "--warehouse",
        warehouse_dir,
    )
    assert ("task_log/all.csv", "task_log", 10, 0) in load_summary
    return warehouse_dir


def test_report_accepts_filters_and_options(run, warehouse):
    options = ["--grain", "week", "--period", "2023-03", "--dept", "D"]
    assert run("report", "on_time_trend", "--data", warehouse, *options) == [
        (DAYS[0], 5, 80.0, None, None),
        (DAYS[5], 5, 100.0, 20.0, "improving"),
    ]


def test_job_runs_on_warehouse_without_baselines(run, warehouse):
    findings = run("job", "health_check", "--data", warehouse, "--as-of", "2023-03-13")
    assert {row[0]: row[3] for row in findings if row[1] == "T14"} == {
        "T-1": 80.0,
        "T-2": None,
    }


def test_metrics_and_sql(run, warehouse):
    query = [
        "late_tasks",
        "--by",
        "department",
        "--where",
        "task_date<2023-03-08",
        "--having",
        "on_time_pct<90.5",
    ]
    assert run("metrics", *query, "--data", warehouse) == [("D", "Dock", 1)]
    assert run(
        "sql", "SELECT sum(y) AS bikes FROM daily_bike_output;", "--data", warehouse
    ) == [(10,)]


def test_train_then_forecast(run, warehouse, tmp_path):
    run("train", "--data", warehouse, "--store", str(tmp_path))
    forecast = run(
        "forecast",
        "--store",
        str(tmp_path),
        "--topic",
        "dept_throughput",
        "--periods",
        "1",
    )
    assert [row[2:] for row in forecast] == [("D", date(2023, 3, 20), 1.0, 1.0, 1.0)]


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["report", "key_audit", "--grain", "week"], "grain"),
        (["report", "health_check", "--threshold", "mood=1"], "mood"),
        (["metrics", "profit"], "unknown name"),
        (["sql", "DROP VIEW task_log"], "single well-formed query"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    warehouse, capsys, arguments, message
):
    with pytest.raises(SystemExit, match="2"):
        main([*arguments, "--data", warehouse])
    assert message in capsys.readouterr().err


def test_replies_reference_only_registered_reports():
    sources = {spec.source for spec in REPORT_SPECS.values()}
    assert (REPORT_CUES.keys() - REPORT_SPECS.keys()) | sources <= REPORTS.keys()
