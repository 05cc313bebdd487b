"""Table readers and ``Plant``, which bundles a plant's tables into a single argument for reports."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from taktline.sources.corrections import (
    CORRECTIONS_TABLE,
    CORRECTIONS_DDL,
    apply_corrections,
)
from taktline.sources.folder import Folder
from taktline.sources.schemas import OPTIONAL_TABLES, SCHEMAS, TASK_LOG, column_names
from taktline.standards import Line


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read a Parquet file or folder with the given schema, keeping its column order regardless of partitioning."""
    return spark.read.schema(ddl).parquet(path).selectExpr(*column_names(ddl))


def empty_dataframe(spark: SparkSession, ddl: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.read.schema(ddl).parquet().where("false")


def with_corrections(log: DataFrame, data_dir: str) -> DataFrame:
    """Apply any live-report corrections in ``data_dir`` that have not yet been compacted into the log."""
    corrections_dir = Folder(log.sparkSession, table_path(data_dir, CORRECTIONS_TABLE))
    if not any(name.startswith("origin=") for name in corrections_dir.names()):
        return log
    return apply_corrections(
        log, read_parquet(log.sparkSession, corrections_dir.path, CORRECTIONS_DDL)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, returning an empty DataFrame if an optional table is missing."""
    path = table_path(data_dir, name)
    if name in OPTIONAL_TABLES and not Folder(spark, path).exists():
        return empty_dataframe(spark, SCHEMAS[name])
    df = read_parquet(spark, path, SCHEMAS[name])
    return with_corrections(df, data_dir) if name == TASK_LOG.name else df


@dataclass(frozen=True)
class Plant:
    """A plant's tables by name. Tables are loaded lazily, so only those a report uses need to exist."""

    open_table: Callable[[str], DataFrame]
    line: Line = Line()
    _opened: dict[str, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, line: Line = Line()) -> Plant:
        """Create a plant backed by the Parquet tables in ``data_dir``."""
        return cls(partial(read_table, spark, data_dir), line)

    @classmethod
    def of(cls, line: Line = Line(), **tables: DataFrame) -> Plant:
        """Create a plant from existing DataFrames, keyed by table name."""
        return cls(tables.__getitem__, line)

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self.open_table(name)
        return self._opened[name]

    def reopened(self) -> Plant:
        """Return a copy that refreshes its file listings, for long-running jobs whose tables may be replaced."""
        return replace(self)

    def with_tables(self, **tables: DataFrame) -> Plant:
        """Return a copy with the given tables replaced."""
        return replace(
            self,
            open_table=lambda name: (
                tables[name] if name in tables else self.table(name)
            ),
        )

    def with_log(self, log: DataFrame) -> Plant:
        """Return a copy with the log replaced, typically by a filtered one."""
        return self.with_tables(task_log=log)

    @property
    def log(self) -> DataFrame:
        return self.table("task_log")

    @property
    def tasks(self) -> DataFrame:
        return self.table("assembly_task")

    @property
    def employees(self) -> DataFrame:
        return self.table("employee")

    @property
    def departments(self) -> DataFrame:
        return self.table("department")

    @property
    def baselines(self) -> DataFrame:
        return self.table("task_baseline")

    @property
    def aliases(self) -> DataFrame:
        return self.table("entity_alias")
