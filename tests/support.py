"""Test helpers for building small tables and comparing results with reference SQL."""

import io
import math
import re
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from taktline.sources.plant import Plant
from taktline.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


class Stop(Exception):
    """Raised to simulate a crash in the middle of a job."""


def get_physical_plan(result: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        result.explain("formatted")
    return buffer.getvalue()


def capture_parquet_writes(monkeypatch) -> list[DataFrame]:
    """Patch the Parquet writer and return a list that records every DataFrame it subsequently writes."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return written_dfs


def get_broadcast_columns(*dfs: DataFrame) -> set[str]:
    """Return the names of all columns broadcast in the DataFrames' physical plans."""
    nodes = (node for df in dfs for node in get_physical_plan(df).split("\n\n"))
    broadcast_nodes = " ".join(
        node for node in nodes if re.match(r"\(\d+\) BroadcastExchange", node)
    )
    return set(re.findall(r"(\w+)#\d+", broadcast_nodes))


def write_files(folder: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def make_arrow_table(rows: Iterable[Sequence], ddl: str) -> pa.Table:
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in (field.split() for field in ddl.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def frame(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a DataFrame from rows; ``ddl`` is a flat DDL schema or a table name in ``SCHEMAS``."""
    return spark.createDataFrame(
        make_arrow_table(rows, SCHEMAS.get(ddl, ddl)), SCHEMAS.get(ddl, ddl)
    )


def make_plant(spark: SparkSession, **tables: Iterable[Sequence]) -> Plant:
    return Plant.of(**{name: frame(spark, rows, name) for name, rows in tables.items()})


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write every table in ``SCHEMAS`` as Parquet, empty unless rows are given for it."""
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), ddl), folder / f"{name}.parquet"
        )
    return str(folder)


def seconds(time_str: str | None) -> int | None:
    """Convert a time such as ``"08:30"`` or ``"08:30:15"`` to seconds since midnight."""
    return time_str and sum(
        int(part) * unit for part, unit in zip(time_str.split(":"), (3600, 60, 1))
    )


def make_log_row(
    task: str = "T1",
    start: str = "08:00",
    due: str = "08:30",
    end: str | None = "08:30",
    day: date = date(2023, 3, 1),
    employee: str = "E1",
    bike: str = "B1",
) -> tuple:
    return day, seconds(start), seconds(due), seconds(end), task, employee, bike


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    return _sort_rows((result.select(*columns) if columns else result).collect())


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path}')")
        return pa.table(connection.sql(statement))


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as the DuckDB query, ignoring row order."""
    actual = result.toArrow()
    expected = run_sql(statement, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows, expected_rows = (
        _sort_rows(zip(*(column.to_pylist() for column in table.columns)))
        for table in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {list(set(actual_rows) ^ set(expected_rows))[:5]}"
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or all(
            map(_is_close, left, right)
        ), f"{left} instead of {right}"


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
