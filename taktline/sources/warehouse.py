"""Persistent storage for a plant: the four base tables and the ingestion audit tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taktline.operators.filters import collect_dates
from taktline.session import run_concurrently
from taktline.sources.corrections import CORRECTIONS_TABLE, CORRECTIONS_DDL
from taktline.sources.folder import Folder
from taktline.sources.plant import Plant, table_path, with_corrections
from taktline.sources.schemas import BASE_TABLES, TASK_LOG
from taktline.sources.stored_table import StoredTable
from taktline.standards import Line

# Every stored row records its lineage: a line of a staged file or, in the task log, a live report.
LINE_KEY = ["file_name", "line_no"]
_FILE_LINEAGE_DDL = "file_name string, line_no bigint"
_REPORT_LINEAGE_DDL = "origin string, reported_at timestamp_ntz, report_id bigint"


class StoredLog(StoredTable):
    """The task log, partitioned by date, with ``corrections`` merged on read."""

    def __init__(self, data: Folder):
        folder = Folder(data.spark, table_path(data.path, TASK_LOG.name))
        super().__init__(
            folder,
            f"{TASK_LOG.ddl}, {_FILE_LINEAGE_DDL}, {_REPORT_LINEAGE_DDL}",
            partition="task_date",
        )
        self.corrections = StoredTable.named(
            data, CORRECTIONS_TABLE, CORRECTIONS_DDL, partition="origin"
        )
        self._data = data

    def read(self) -> DataFrame:
        return with_corrections(super().read(), self._data.path)

    def overwrite(self, df: DataFrame) -> None:
        super().overwrite(df)
        self._forget_corrections()

    def compact(self) -> None:
        """Merge the corrections into the affected date partitions. Run this before they grow too large to broadcast.

        Applying corrections is idempotent, so compaction can safely be interrupted at any point.
        """
        self.recover()
        self.corrections.recover()
        if self.corrections.folder.exists() and (
            dates := collect_dates(self.corrections.read())
        ):
            self.rewrite(self.read().where(F.col("task_date").isin(dates)))
            self._forget_corrections()

    def _forget_corrections(self) -> None:
        if self.corrections.folder.exists():
            self.corrections.overwrite(self.corrections.read().limit(0))


class Warehouse:
    """A directory of Parquet tables in the layout that ``Plant.read`` expects, with the log partitioned by date."""

    def __init__(self, spark: SparkSession, path: str, line: Line = Line()):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.line = line
        make_table = partial(StoredTable.named, self.folder)
        self.log = StoredLog(self.folder)
        self.tables = {
            name: (
                self.log
                if base_table is TASK_LOG
                else make_table(name, f"{base_table.ddl}, {_FILE_LINEAGE_DDL}")
            )
            for name, base_table in BASE_TABLES.items()
        }
        self.rejected_lines = make_table(
            "rejected_lines", f"{_FILE_LINEAGE_DDL}, line_text string, reason string"
        )
        self.loaded_files = make_table(
            "loaded_files",
            "file_name string, table_name string, rows_loaded bigint, rows_rejected bigint",
        )
        self.repeated_keys = make_table(
            "repeated_keys",
            "table_name string, key_a string, key_b string, n_rows bigint",
        )

    def plant(self) -> Plant:
        """Read the current base tables as a ``Plant``. Tables that were never loaded are empty."""
        for table in self.tables.values():
            table.folder.make()
        return Plant.read(self.spark, self.folder.path, self.line)

    def copy_from(self, plant: Plant, *table_names: str) -> None:
        """Overwrite the named base tables (all by default) with the already typed tables from ``plant``."""
        copy_jobs = (
            partial(self.tables[name].overwrite, plant.table(name))
            for name in table_names or BASE_TABLES
        )
        run_concurrently(self.spark, *copy_jobs)

    def publish(self, namespace: str) -> None:
        """Create or replace the base tables in a namespace of the session's catalog. Call this again after each load.

        The tables are external, so replacing their definitions leaves the data files untouched. Catalog reads do not
        apply corrections, so the log is compacted first.
        """
        self.log.compact()
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?",
            [namespace, self.folder.uri()],
        )
        for name, table in self.tables.items():
            qualified_name = f"{namespace}.{name}"
            if self.spark.catalog.tableExists(qualified_name):
                if self.spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
                    raise ValueError(
                        f"{qualified_name} holds data of its own; choose another namespace"
                    )
                self.spark.sql("DROP TABLE IDENTIFIER(?)", [qualified_name])
            partition_clause = (
                f"PARTITIONED BY ({table.partition[0]})" if table.partition else ""
            )
            definition = (
                f"({BASE_TABLES[name].ddl}) USING parquet {partition_clause} LOCATION ?"
            )
            self.spark.sql(
                f"CREATE TABLE IDENTIFIER(?) {definition}",
                [qualified_name, table.folder.make().uri()],
            )
            if table.partition:
                self.spark.catalog.recoverPartitions(qualified_name)
