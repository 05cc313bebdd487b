"""Tests for loading staged CSV files. All records, valid and malformed, are synthetic."""

import csv
import io
import os
import re
from datetime import date

import pytest

from taktline.ingest.audit import column_audit
from taktline.ingest.load import bulk_load, load_new_log_files, loaded_days
from taktline.ingest.roster import merge_roster
from taktline.session import session_settings
from taktline.sources.folder import Folder
from taktline.sources.schemas import EMPLOYEE, TASK_LOG
from taktline.sources.staging import (
    get_valid_records,
    validate_lines,
    read_visible_lines,
    read_delivery,
    build_staged_batch,
)
from taktline.sources.stored_table import StoredTable
from taktline.sources.warehouse import Warehouse
from tests.odd_plant import EMPLOYEES, LOG_LINES, STAGED_FILES
from tests.support import (
    Stop,
    frame,
    make_log_row,
    get_physical_plan,
    make_plant,
    rows_of,
    write_files,
)

GOOD, BAD = LOG_LINES[0], "2024-01-02,08:00:00"


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def odd_staging(tmp_path) -> str:
    return write_files(
        tmp_path / "staged files",
        {name: "\n".join(lines) for name, lines in STAGED_FILES.items()},
    )


def test_line_numbers_are_preserved_across_input_splits(
    spark, tmp_path, like_a_cluster
):
    lines = [f"line {n}" * (n % 4) for n in range(1, 1500)]
    staging = write_files(
        tmp_path,
        {
            "task_log/unix.csv": "\n".join(lines),
            "task_log/ö dos.csv": "\r\n".join(lines),
        },
    )
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        actual = rows_of(
            read_delivery(Folder(spark, staging), TASK_LOG).records,
            "file_name",
            "line_no",
            "line_text",
        )
    names = ["task_log/unix.csv", "task_log/ö dos.csv"]
    assert actual == [
        (name, n, text)
        for name in names
        for n, text in enumerate(lines[1:], start=2)
        if text
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_writer_output_round_trips(spark, quoting):
    employees = [
        ("E1", 'Al "The Wrench"', "Smith, Jr.", '",",', " ", date(1900, 1, 1), None),
        ("E2", "\\", " Null ", '""', None, None, "n/a"),
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows([EMPLOYEE.columns, *employees])
    lines = [
        ("employee/x.csv", n, line)
        for n, line in enumerate(buffer.getvalue().splitlines(), start=1)
    ]
    assert (
        rows_of(
            get_valid_records(
                validate_lines(frame(spark, lines, "staged_csv"), EMPLOYEE)
            ),
            *EMPLOYEE.columns,
        )
        == employees
    )


def test_invalid_line_reports_all_violations(spark):
    lines = [
        ("task_log/x.csv", n, line)
        for n, line in enumerate([GOOD, LOG_LINES[6], BAD], start=2)
    ]
    assert rows_of(
        validate_lines(frame(spark, lines, "staged_csv"), TASK_LOG), "line_no", "reason"
    ) == [
        (2, None),
        (
            3,
            "task_date:bad_format,start_time:bad_format,scheduled_end_time:bad_format,actual_end_time:bad_format,"
            "task_id:too_long,employee_id:not_null,bike_unit_id:not_null",
        ),
        (4, "*:field_count"),
    ]


def test_bulk_load_populates_tables_and_is_idempotent(spark, warehouse, odd_staging):
    def load_and_snapshot() -> list:
        summary = rows_of(bulk_load(warehouse, odd_staging, namespace="loaded"))
        tables = [
            *warehouse.tables.values(),
            warehouse.rejected_lines,
            warehouse.repeated_keys,
        ]
        return [summary, *(rows_of(table.read()) for table in tables)]

    first_snapshot = load_and_snapshot()
    assert first_snapshot[0] == [
        ("assembly_task/t.csv", "assembly_task", 2, 1),
        ("department/d.csv", "department", 2, 2),
        ("employee/a.csv", "employee", 4, 1),
        ("employee/b.csv", "employee", 1, 1),
        ("task_log/2024/blank_header.csv", "task_log", 1, 0),
        ("task_log/hall 1+2 100%.csv", "task_log", 4, 8),
        ("task_log/header_only.csv", "task_log", 0, 0),
    ]
    assert (
        "department/d.csv",
        4,
        "MAINTENANCE,Upkeep",
        "dept_id:too_long",
    ) in first_snapshot[-2]
    assert first_snapshot[-1] == [
        ("department", "A", "", 2),
        ("employee", "E2", "", 2),
        ("employee", "E9", "", 2),
        ("task_log", "B1", "T1", 3),
    ]
    assert load_and_snapshot() == first_snapshot
    assert rows_of(
        spark.table("loaded.task_log").where("task_id = 'T14'"), *TASK_LOG.columns
    ) == [(date(2024, 1, 2), 28_800, 30_600, None, "T14", " E1", 'B,"2"')]


def test_hidden_files_are_loaded_exactly_once(spark, tmp_path):
    names = [
        "a.csv",
        "_x.csv",
        ".x.csv",
        "_dir/x.csv",
        "deep/.er/_x.csv",
        "_day=1/x.csv",
        "n" * 196 + ".csv",
    ]
    files = {f"task_log/{name}": f"header\n{GOOD}\n{BAD}" for name in names}
    expected = sorted((name, "task_log", 1, 1) for name in files)
    files |= {
        f"employee/{name}": f"header\nE{n},A,B,{n}@plant.example,,,"
        for n, name in enumerate(names)
    }
    staging = write_files(tmp_path / "staging", files | {"task_log/_SUCCESS": ""})
    bulk_warehouse, incremental_warehouse = (
        Warehouse(spark, str(tmp_path / name)) for name in ("at once", "one by one")
    )

    assert rows_of(bulk_load(bulk_warehouse, staging, ["task_log"])) == expected
    for warehouse in (bulk_warehouse, incremental_warehouse, incremental_warehouse):
        load_new_log_files(warehouse, staging)
        assert rows_of(warehouse.loaded_files.read()) == expected
        assert rows_of(warehouse.log.read(), "file_name", "line_no") == [
            (row[0], 2) for row in expected
        ]
    assert merge_roster(incremental_warehouse, staging).count() == len(names)


def test_lines_are_parsed_once_and_never_shuffled_by_file(
    spark, odd_staging, like_a_cluster
):
    staging = Folder(spark, odd_staging)
    loaded_files_df = frame(
        spark, [("task_log/2024/blank_header.csv",)], "file_name string"
    )
    records_df, files_df = build_staged_batch(
        read_visible_lines(spark.read, staging, TASK_LOG),
        staging,
        TASK_LOG,
        skip=loaded_files_df,
    )
    assert not re.search(
        r"Scan text|regexp_extract_all|hashpartitioning\(file_name",
        get_physical_plan(records_df),
    )
    assert (records_df.count(), files_df.count()) == (12, 2)


def test_missing_staging_folder_raises_without_truncating_tables(
    warehouse, odd_plant, tmp_path
):
    warehouse.copy_from(odd_plant, "employee")
    with pytest.raises(FileNotFoundError):
        bulk_load(warehouse, str(tmp_path / "nowhere"))
    assert warehouse.plant().employees.count() == len(EMPLOYEES)


def test_publish_does_not_overwrite_managed_table(spark, warehouse):
    spark.sql("CREATE DATABASE precious")
    spark.range(3).write.saveAsTable("precious.department")
    with pytest.raises(ValueError, match="another namespace"):
        warehouse.publish("precious")
    assert spark.table("precious.department").count() == 3


def test_new_files_are_loaded_once_regardless_of_modification_time(warehouse, tmp_path):
    staging = write_files(
        tmp_path / "staging", {"task_log/a.csv": f"header\n{GOOD}\n{BAD}"}
    )
    bulk_load(warehouse, staging, ["task_log"])
    load_new_log_files(warehouse, staging)
    write_files(
        tmp_path / "staging", {"task_log/resent.csv": f"header\n{GOOD}\n{GOOD}"}
    )
    os.utime(f"{staging}/task_log/resent.csv", (1e9, 1e9))
    load_new_log_files(warehouse, staging)
    load_new_log_files(warehouse, staging)
    assert rows_of(loaded_days(warehouse)) == [(date(2024, 1, 2), 3, 0, 2)]
    assert rows_of(warehouse.rejected_lines.read()) == [
        ("task_log/a.csv", 3, BAD, "*:field_count")
    ]


@pytest.mark.parametrize("table", ["task_log", "rejected_lines", "loaded_files"])
def test_interrupted_load_resumes_without_data_loss_or_duplicates(
    warehouse, tmp_path, monkeypatch, table
):
    staging = write_files(
        tmp_path / "staging", {"task_log/a.csv": f"header\n{GOOD}\n{GOOD}\n{BAD}"}
    )
    original_append = StoredTable.append

    def append_then_fail(self, *args):
        original_append(self, *args)
        if self.folder.path.endswith(f"/{table}.parquet"):
            raise Stop

    with monkeypatch.context() as patch, pytest.raises(Exception, match="Stop"):
        patch.setattr(StoredTable, "append", append_then_fail)
        load_new_log_files(warehouse, staging)
    load_new_log_files(warehouse, staging)
    assert rows_of(warehouse.log.read(), "line_no") == [(2,), (3,)]
    assert rows_of(warehouse.rejected_lines.read(), "line_no") == [(4,)]
    assert rows_of(warehouse.loaded_files.read()) == [
        ("task_log/a.csv", "task_log", 2, 1)
    ]


def test_roster_merge_upserts_one_row_per_employee_and_is_idempotent(
    warehouse, odd_plant, odd_staging
):
    warehouse.copy_from(odd_plant, "employee")
    merged_df = merge_roster(warehouse, odd_staging)
    assert rows_of(merged_df.where("outcome != 'unchanged'")) == [
        (
            "E2",
            "Anna",
            "Lindqvist",
            "anna@plant.example",
            None,
            date(1900, 1, 1),
            "A",
            "updated",
        ),
        (
            "E9",
            "New",
            "Second, Jr.",
            "new@plant.example",
            None,
            date(1500, 1, 1),
            "B",
            "inserted",
        ),
    ]
    stored_rows = rows_of(warehouse.tables["employee"].read())
    assert [row[:7] for row in stored_rows] == rows_of(merged_df.drop("outcome"))
    assert len(stored_rows) == len(EMPLOYEES) + 1

    assert set(rows_of(merge_roster(warehouse, odd_staging), "outcome")) == {
        ("unchanged",)
    }
    assert rows_of(warehouse.tables["employee"].read()) == stored_rows
    assert rows_of(warehouse.rejected_lines.read(), "reason") == [
        ("birthday:bad_format",),
        ("email:not_null",),
    ]


def test_roster_merge_deduplicates_ids_from_bulk_load(warehouse, odd_staging):
    bulk_load(warehouse, odd_staging, ["employee"])
    merge_roster(warehouse, odd_staging)
    stored_rows = rows_of(warehouse.plant().employees, "employee_id", "last_name")
    assert stored_rows == [
        ("E1", "Lindqvist"),
        ("E2", "Lindqvist"),
        ("E9", "Second, Jr."),
    ]


def test_column_audit_reports_null_and_length_violations(spark):
    plant = make_plant(
        spark,
        department=[("A", None)],
        employee=[],
        assembly_task=[("T123456789", "Ten characters fit", None)],
        task_log=[make_log_row(task="T1234567890", end=None)] * 2,
    )
    assert rows_of(column_audit(plant).where("violations > 0")) == [
        ("department", "description", "not_null", 1),
        ("task_log", "task_id", "too_long", 2),
    ]
