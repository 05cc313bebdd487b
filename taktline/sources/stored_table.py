"""A plain Parquet table with in-place updates and crash recovery. Supports only one writer at a time."""

import secrets
from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from taktline.sources.folder import Folder, TempFolder
from taktline.sources.plant import read_parquet, table_path
from taktline.sources.schemas import column_names


class StoredTable:
    """A Parquet directory with an explicit schema and at most one partition column."""

    def __init__(self, folder: Folder, ddl: str, partition: str | None = None):
        self.folder = folder
        self.ddl = ddl
        self.partition = [partition] if partition else []
        self._rewrites = Folder(folder.spark, f"{folder.path}.rewrites")

    @classmethod
    def named(
        cls, data_dir: Folder, name: str, ddl: str, partition: str | None = None
    ) -> Self:
        """Return the named table in ``data_dir``, at the path that ``read_table`` expects."""
        return cls(
            Folder(data_dir.spark, table_path(data_dir.path, name)), ddl, partition
        )

    def read(self) -> DataFrame:
        """Read the table, creating an empty one if it does not exist."""
        return self._stored()

    def _stored(self) -> DataFrame:
        return read_parquet(self.folder.spark, self.folder.make().path, self.ddl)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. The existing rows are preserved if computing ``df`` fails."""
        self.recover()
        if self.folder.names():
            self._swap_in(df, whole=True)
        else:
            self._writer(df).mode("append").parquet(self.folder.path)

    def append(
        self,
        df: DataFrame,
        unless_stored: Sequence[str] = (),
        among: Column | str = "true",
    ) -> None:
        """Append rows. Given key columns in ``unless_stored``, skip existing keys so that retries are idempotent.

        ``among`` is a predicate that limits which existing rows are scanned for duplicates.
        """
        self.recover()
        if unless_stored:
            key = F.struct(*unless_stored)
            existing_keys_df = self._stored().where(among).select(key.alias("_held"))
            df = df.join(existing_keys_df, key == F.col("_held"), "left_anti")
        # A unique attempt ID prevents the commit from picking up task output left behind by a killed append.
        writer = self._writer(df).option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.mode("append").parquet(self.folder.path)

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, or the whole table if it is unpartitioned."""
        self._swap_in(df, whole=False)

    def _swap_in(self, df: DataFrame, whole: bool) -> None:
        """Stage ``df`` in a temporary directory next to the table, then publish it.

        Staging is needed because ``df`` may read from the table and replacing directories is not atomic. If publishing
        is interrupted, ``recover`` replays it from the staged copy.
        """
        rewrite_dir = TempFolder(self._rewrites)
        self._conform(df).write.parquet((rewrite_dir / "rows").path)
        if whole:
            rewrite_dir.mark("whole")
        rewrite_dir.mark("ready")
        self._publish(rewrite_dir)
        rewrite_dir.discard(first="ready")

    def replace_where(self, condition: Column, df: DataFrame) -> None:
        """Replace the rows matching ``condition`` with ``df``. Rewrites all rows, so use it only on small tables."""
        self.recover()
        self.overwrite(self.read().where(~condition).unionByName(df))

    def recover(self) -> None:
        """Complete any interrupted rewrite. Call this before reading rows that will be rewritten."""
        for name in self._rewrites.names():
            rewrite_dir = self._rewrites / name
            if (rewrite_dir / "ready").exists() and not (
                rewrite_dir / "published"
            ).exists():
                self._publish(rewrite_dir)

    def _publish(self, rewrite_dir: Folder) -> None:
        df = read_parquet(self.folder.spark, (rewrite_dir / "rows").path, self.ddl)
        overwrite_mode = "static" if (rewrite_dir / "whole").exists() else "dynamic"
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        ).parquet(self.folder.path)
        rewrite_dir.mark("published")

    def _conform(self, df: DataFrame) -> DataFrame:
        """Select the schema's columns. Any that are missing from ``df`` are not written and read back as null."""
        return df.select(
            *(name for name in column_names(self.ddl) if name in df.columns)
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Build the writer. Rebalancing coalesces a small partition into one file and splits a large one across tasks."""
        df = self._conform(df)
        if not self.partition:
            return df.write
        return df.hint("rebalance", *self.partition).write.partitionBy(*self.partition)
