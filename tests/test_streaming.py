"""Tests comparing streaming monitors with plain Python reference results across a crash and restart."""

import re
from collections import defaultdict
from dataclasses import replace
from datetime import date, datetime, time, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from taktline import Plant
from taktline.sources import revised_table
from taktline.sources.arrivals import read_inbox_stream
from taktline.sources.schemas import SCHEMAS
from taktline.streaming import feed_monitors, log_monitors
from tests.odd_plant import DEPARTMENTS, EMPLOYEES, TASKS, make_edge_case_tables
from tests.support import Stop, make_arrow_table, make_log_row, rows_of, write_tables

TABLES = make_edge_case_tables()


@pytest.fixture
def run(spark, tmp_path):
    """Run a monitor over three micro-batches. The second fails once, after writing its output but before committing."""

    def run_monitor(monitor_factory, table: str, rows: list[tuple]) -> list[tuple]:
        def create_monitor():
            return monitor_factory(
                read_inbox_stream(spark, str(tmp_path / "inbox"), table),
                str(tmp_path / "monitor"),
            )

        def write_input_batch(index: int) -> None:
            pq.write_table(
                make_arrow_table(rows[index::3], SCHEMAS[table]),
                tmp_path / f"inbox/{index}.parquet",
            )

        def process_batch_then_fail(batch_df, batch_id: int) -> None:
            initial_monitor.step(batch_df, batch_id)
            raise Stop

        initial_monitor = create_monitor()
        write_input_batch(0)
        initial_monitor.catch_up()
        write_input_batch(1)
        with pytest.raises(Exception, match="Stop"):
            replace(initial_monitor, step=process_batch_then_fail).catch_up()
        write_input_batch(2)
        create_monitor().catch_up()
        return rows_of(create_monitor().result())

    return run_monitor


def group_rows(rows, key) -> list[tuple]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return sorted(groups.items())


def records(table: str) -> list[dict]:
    return make_arrow_table(TABLES[table], SCHEMAS[table]).to_pylist()


def get_latest_reports() -> list[dict]:
    executions = group_rows(
        records("task_feed"),
        lambda r: (r["bike_unit_id"], r["task_id"], r["task_date"], r["start_time"]),
    )
    return [
        max(reports, key=lambda r: (r["reported_at"], r["report_id"]))
        for _, reports in executions
    ]


def at(row: dict, column: str) -> datetime:
    return datetime.combine(row["task_date"], time()) + timedelta(seconds=row[column])


def finished(rows: list[dict]) -> list[dict]:
    return [row for row in rows if row["actual_end_time"] is not None]


def late(rows: list[dict]) -> list[dict]:
    return [
        row
        for row in finished(rows)
        if row["actual_end_time"] > row["scheduled_end_time"]
    ]


def test_daily_output(run):
    expected = []
    for day, rows in group_rows(records("task_log"), lambda r: r["task_date"]):
        bike_count = len({r["bike_unit_id"] for r in rows if r["task_id"] == "T14"})
        expected.append((day, bike_count, bike_count < 25, 4.0 * (bike_count - 25)))
    assert run(log_monitors.daily_output, "task_log", TABLES["task_log"]) == expected


def test_task_on_time(run, odd_plant):
    task_names = {task: name for task, name, _ in TASKS}
    expected = []
    window_rows = [
        r | {"as_of": r["task_date"] + timedelta(days=n)}
        for r in records("task_log")
        for n in range(1, 8)
    ]
    for (as_of, task), rows in group_rows(
        window_rows, lambda r: (r["as_of"], r["task_id"])
    ):
        rate = (
            100
            * sum(
                r["actual_end_time"] <= r["scheduled_end_time"] for r in finished(rows)
            )
            / len(rows)
        )
        if task in task_names:
            expected.append(
                (
                    as_of,
                    task,
                    task_names[task],
                    len(rows),
                    pytest.approx(rate, abs=0.00501),
                    rate < 90,
                )
            )
    assert (
        run(
            partial(log_monitors.task_on_time, plant=odd_plant),
            "task_log",
            TABLES["task_log"],
        )
        == expected
    )


def test_bike_progress(run):
    expected = []
    for bike, rows in group_rows(records("task_log"), lambda r: r["bike_unit_id"]):
        starts = sorted((at(r, "start_time"), r["task_id"]) for r in rows)
        started_ids, finished_ids = (
            {r["task_id"] for r in subset} for subset in (rows, finished(rows))
        )
        expected.append(
            (
                bike,
                starts[0][0],
                *starts[-1],
                len(started_ids),
                len(finished_ids),
                "T14" in started_ids,
            )
        )
    assert run(log_monitors.bike_progress, "task_log", TABLES["task_log"]) == expected


def test_dept_throughput(run, odd_plant):
    dept_by_employee = {
        row[0]: row[-1] for row in EMPLOYEES if row[-1] in dict(DEPARTMENTS)
    }
    matched_reports = [
        r for r in get_latest_reports() if r["employee_id"] in dept_by_employee
    ]
    expected = [
        (*key, len(rows), len(finished(rows)), len(late(rows)))
        for key, rows in group_rows(
            matched_reports,
            lambda r: (
                r["task_date"],
                r["start_time"] // 3600,
                dept_by_employee[r["employee_id"]],
            ),
        )
    ]
    assert (
        run(
            partial(feed_monitors.dept_throughput, plant=odd_plant),
            "task_feed",
            TABLES["task_feed"],
        )
        == expected
    )


def test_correction_reassigns_task_to_another_employee(run, odd_plant, like_a_cluster):
    feed_rows = [
        (1, datetime(2023, 3, 1, 9), *make_log_row(employee="E1", end="14:00")),
        (3, datetime(2023, 3, 1, 9), *make_log_row(employee="E2", end="13:24")),
        (2, datetime(2023, 3, 1, 9), *make_log_row(employee="E3", end=None)),
        (4, datetime(2023, 3, 1, 9), *make_log_row("T2", employee="E2")),
        (5, datetime(2023, 3, 1, 9), *make_log_row("T2", employee="E404")),
        (6, datetime(2023, 3, 1, 9), *make_log_row("T3", employee="E5", end=None)),
    ]
    day = feed_rows[0][2]
    assert run(
        partial(feed_monitors.employee_utilization, plant=odd_plant),
        "task_feed",
        feed_rows,
    ) == [
        ("E2", day, 1, 324, 60.0, False),
        ("E5", day, 1, 0, 0.0, True),
    ]


def test_correction_retracts_task_from_original_department(spark, tmp_path):
    def assign_department(department: str) -> str:
        return write_tables(
            tmp_path,
            department=DEPARTMENTS,
            employee=[(*EMPLOYEES[0][:-1], department)],
        )

    feed_stream = read_inbox_stream(spark, str(tmp_path / "inbox"), "task_feed")
    monitor = feed_monitors.dept_throughput(
        feed_stream,
        str(tmp_path / "monitor"),
        Plant.read(spark, assign_department("A")),
    )
    for index, department in enumerate(["A", "IDLE"]):
        assign_department(department)
        report = (index, datetime(2023, 3, 1, 9), *make_log_row())
        pq.write_table(
            make_arrow_table([report], SCHEMAS["task_feed"]),
            tmp_path / f"inbox/{index}.parquet",
        )
        monitor.catch_up()
        assert rows_of(monitor.result(), "dept_id", "tasks_started") == [
            (department, 1)
        ]


def test_open_tasks(run):
    now = max(r["reported_at"] for r in records("task_feed"))
    expected = []
    for r in get_latest_reports():
        overdue_seconds = (now - at(r, "scheduled_end_time")) // timedelta(seconds=1)
        if r["actual_end_time"] is None:
            output_cols = (
                "bike_unit_id",
                "task_id",
                "task_date",
                "start_time",
                "employee_id",
                "scheduled_end_time",
            )
            expected.append(
                (
                    *(r[name] for name in output_cols),
                    overdue_seconds,
                    overdue_seconds > 0,
                )
            )
    assert run(feed_monitors.open_tasks, "task_feed", TABLES["task_feed"]) == expected


def test_uses_rocksdb_state_store_on_cluster(run, tmp_path, monkeypatch):
    monkeypatch.setattr("taktline.streaming.monitor.is_local", lambda spark: False)
    log_rows = [make_log_row("T14", bike=bike) for bike in "AABBAC"]
    assert [
        row[0] for row in run(log_monitors.bike_progress, "task_log", log_rows)
    ] == ["A", "B", "C"]
    assert "RocksDB" in (tmp_path / "monitor/progress/offsets/0").read_text()


def test_clock_rollback_does_not_double_count_bikes(spark, tmp_path):
    def fail_batch(batch_df, batch_id: int) -> None:
        raise Stop

    monitor = log_monitors.daily_output(
        read_inbox_stream(spark, str(tmp_path / "inbox"), "task_log"), str(tmp_path)
    )
    duplicate_batch = make_arrow_table([make_log_row("T14")], SCHEMAS["task_log"])
    pq.write_table(duplicate_batch, tmp_path / "inbox/0.parquet")
    monitor.catch_up()
    pq.write_table(duplicate_batch, tmp_path / "inbox/1.parquet")
    with pytest.raises(Exception, match="Stop"):
        replace(monitor, step=fail_batch).catch_up()
    offset_file = tmp_path / "progress/offsets/1"
    offset_file.write_text(
        re.sub(r'(?<="batchTimestampMs":)\d+', "1000", offset_file.read_text())
    )
    offset_file.with_name(".1.crc").unlink()
    monitor.catch_up()
    assert rows_of(monitor.result(), "bikes_completed") == [(1,)]


def test_single_day_batch_after_snapshot_reads_and_writes_only_its_partition(
    spark, tmp_path, odd_plant, monkeypatch
):
    monkeypatch.setattr(revised_table, "SNAPSHOT_EVERY", 1)
    old_day = date(2023, 2, 1)
    new_day = date(2023, 3, 1)
    feed_stream = read_inbox_stream(spark, str(tmp_path / "inbox"), "task_feed")
    monitor = feed_monitors.employee_utilization(feed_stream, str(tmp_path), odd_plant)
    for index, row in enumerate(
        [
            make_log_row(day=old_day),
            make_log_row(day=new_day),
            make_log_row(day=new_day, employee="E2"),
        ]
    ):
        report = make_arrow_table(
            [(index, datetime(2023, 3, 1, 9), *row)], SCHEMAS["task_feed"]
        )
        pq.write_table(report, tmp_path / f"inbox/{index}.parquet")
        monitor.catch_up()
    assert rows_of(monitor.result(), "employee_id", "task_date", "tasks_started") == [
        ("E1", old_day, 1),
        ("E2", new_day, 1),
    ]
    assert [folder.name for folder in tmp_path.glob("*/days=2/day=*")] == [
        f"day={new_day}"
    ] * 2
    assert {
        file.split("/")[-2]
        for file in monitor.table.find(None, 3, [new_day]).inputFiles()
    } == {f"day={new_day}"}
