"""Explicit schemas. Nothing is inferred: CSV fields are mapped by position and Parquet is read with these types."""

import re
from dataclasses import dataclass
from typing import Literal


@dataclass(frozen=True)
class Field:
    """A column of a base table. A ``time`` is stored as whole seconds since midnight."""

    name: str
    kind: Literal["text", "date", "time"] = "text"
    length: int | None = None
    required: bool = True

    @property
    def spark_type(self) -> str:
        return {"text": "string", "date": "date", "time": "int"}[self.kind]


@dataclass(frozen=True)
class Table:
    """A base table definition: its fields in file order and the key columns that should uniquely identify a row."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.spark_type}" for field in self.fields)


DEPARTMENT = Table(
    "department",
    (Field("dept_id", length=10), Field("description", length=100)),
    key=("dept_id",),
)

EMPLOYEE = Table(
    "employee",
    (
        Field("employee_id", length=20),
        Field("first_name", length=50),
        Field("last_name", length=50),
        Field("email", length=100),
        Field("gender", length=10, required=False),
        Field("birthday", "date", required=False),
        Field("department_id", length=10, required=False),
    ),
    key=("employee_id",),
)

ASSEMBLY_TASK = Table(
    "assembly_task",
    (
        Field("task_id", length=10),
        Field("description", length=500),
        Field("precedence", length=500, required=False),
    ),
    key=("task_id",),
)

TASK_LOG = Table(
    "task_log",
    (
        Field("task_date", "date"),
        Field("start_time", "time"),
        Field("scheduled_end_time", "time"),
        Field("actual_end_time", "time", required=False),
        Field("task_id", length=10),
        Field("employee_id", length=20),
        Field("bike_unit_id", length=20),
    ),
    key=("bike_unit_id", "task_id"),
)

# An execution is one run of a task on a bike. The start time comes first because sorting is faster when the leading
# column resolves most comparisons, and bike IDs all share a common prefix.
EXECUTION_KEY = ["start_time", "task_date", "task_id", "bike_unit_id"]
REPORT_ORDER = ["reported_at", "report_id"]

BASE_TABLES = {
    table.name: table for table in (DEPARTMENT, EMPLOYEE, ASSEMBLY_TASK, TASK_LOG)
}

SCHEMAS = {
    **{name: table.ddl for name, table in BASE_TABLES.items()},
    "task_baseline": "task_id string, baseline_min int",
    "task_feed": f"report_id bigint, reported_at timestamp_ntz, {TASK_LOG.ddl}",
    "staged_csv": "file_name string, line_no bigint, line_text string",
    "forecast_history": (
        "run_timestamp timestamp_ntz, topic string, series_id string, ts date, "
        "forecast double, lower_bound double, upper_bound double"
    ),
    "manager_request": (
        "request_id bigint, asked_at timestamp_ntz, topic string, period_name string, "
        "task_id string, employee_id string, dept_id string"
    ),
    "manager_question": "conversation_id bigint, turn int, asked_at timestamp_ntz, question string",
    "mention": "mention_id bigint, entity_kind string, phrase string",
    "entity_alias": "alias_text string, entity_kind string, entity_id string",
}

# A plant may not have any baselines, aliases or forecasts yet.
OPTIONAL_TABLES = ("task_baseline", "entity_alias", "forecast_history")


def column_names(ddl: str) -> list[str]:
    """Return the top-level column names of a DDL schema such as ``"a int, b struct<c int, d date>"``."""
    return [field.split()[0] for field in re.sub(r"<[^<>]*>", "", ddl).split(",")]
