"""A versioned Parquet table that is updated incrementally by writing only the changed rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.operators.filters import collect_dates
from taktline.operators.stacking import union_by_name
from taktline.sources.folder import Folder
from taktline.sources.plant import empty_dataframe
from taktline.sources.schemas import column_names

# Number of revisions between snapshots. Snapshots bound the number of directories that a reader has to merge.
SNAPSHOT_EVERY = 20


class VersionedTable:
    """A merge-on-read table stored in ``revision=N`` directories. Reads return the latest row for each ``key``.

    Without a key, each revision holds the full table. A row that fails the SQL predicate ``live`` is a tombstone.
    A revision becomes visible once committed, and writing it again overwrites it, so retries are idempotent.
    Directories older than the latest snapshot are no longer read.
    """

    def __init__(
        self, folder: Folder, ddl: str, key: Sequence[str] = (), live: str = "true"
    ):
        self.folder = folder
        self.ddl = ddl
        self.key = list(key)
        self.live = live
        self.columns = column_names(ddl)

    def next_revision(self) -> int:
        revisions = [
            int(name.removeprefix("revision="))
            for name in self.folder.names()
            if name.startswith("revision=")
        ]
        committed = (
            rev
            for rev in sorted(revisions, reverse=True)
            if self._is_complete(f"revision={rev}")
        )
        return next(committed, -1) + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the rows as they were just prior to revision ``before``."""
        subdirs = self._parts(self.next_revision() if before is None else before)
        return self._newest(self._scan(subdirs), len(subdirs))

    def _newest(self, rows: DataFrame, num_subdirs: int) -> DataFrame:
        if num_subdirs > 1:
            values = F.struct(*(name for name in self.columns if name not in self.key))
            rows = (
                rows.groupBy(*self.key)
                .agg(F.max_by(values, "revision").alias("newest"))
                .select(*self.key, "newest.*")
            )
        return rows.where(self.live).selectExpr(*self.columns)

    def changed_in(self, revision: int) -> DataFrame:
        return self._scan([f"revision={revision}"]).drop("revision")

    def write(self, changes_df: DataFrame, revision: int) -> None:
        """Write the changed rows as a revision. Revisions must be numbered consecutively from 0."""
        self._save(changes_df.selectExpr(*self.columns), f"revision={revision}")
        if self.key and revision and revision % SNAPSHOT_EVERY == 0:
            self._snapshot(revision)

    def _snapshot(self, revision: int) -> None:
        if not self._is_complete(f"snapshot={revision}"):
            self._save(self.read(revision + 1), f"snapshot={revision}")

    def _parts(self, before: int) -> list[str]:
        """List the subdirectories needed to reconstruct the table just prior to revision ``before``."""
        subdirs = []
        for rev in reversed(range(before)):
            if (
                rev
                and rev % SNAPSHOT_EVERY == 0
                and self._is_complete(f"snapshot={rev}")
            ):
                return [*subdirs, f"snapshot={rev}"]
            subdirs.append(f"revision={rev}")
            if not self.key:
                break
        return subdirs

    def _is_complete(self, subdir: str) -> bool:
        return (self.folder / subdir / "_SUCCESS").exists()

    def _save(self, rows: DataFrame, subdir: str) -> None:
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.mode("overwrite").parquet((self.folder / subdir).path)

    def _scan(self, subdirs: list[str]) -> DataFrame:
        if not subdirs:
            return empty_dataframe(self.folder.spark, self.ddl)
        reader = self.folder.spark.read.schema(self.ddl)
        return union_by_name(
            reader.parquet((self.folder / subdir).path).withColumn(
                "revision", F.lit(int(subdir.partition("=")[2]))
            )
            for subdir in subdirs
        )


class DailyVersionedTable(VersionedTable):
    """A versioned table whose key includes ``task_date``. Cost scales with the affected dates, not the full history.

    A snapshot rewrites only the dates that have changed since the previous one, each into its own partition. The
    snapshot directory itself holds only an index that maps each date to its partition directory.
    """

    def read(self, before: int | None = None) -> DataFrame:
        return self.find(None, self.next_revision() if before is None else before)

    def find(
        self,
        keys_df: DataFrame | None,
        before: int,
        dates: Sequence[date] | None = None,
    ) -> DataFrame:
        """Read the table like ``read``, optionally filtered to the given keys and dates."""
        subdirs = self._parts(before)
        date_filter = (
            F.lit(True) if dates is None else F.col("task_date").isin(list(dates))
        )
        rows = self._scan(
            [subdir for subdir in subdirs if subdir.startswith("revision=")]
        ).where(date_filter)
        if self._has_index(subdirs):
            paths = (
                (self.folder / entry.folder).path
                for entry in self._index(subdirs).where(date_filter).collect()
            )
            snapshot_df = self.folder.spark.read.schema(self.ddl).parquet(*paths)
            rows = union_by_name([rows, snapshot_df.withColumn("revision", F.lit(-1))])
        if keys_df is not None:
            rows = rows.join(
                keys_df.select(*self.key).distinct(), self.key, "left_semi"
            )
        return self._newest(rows, len(subdirs))

    def write(self, changes_df: DataFrame, revision: int) -> None:
        """Write a revision sorted by date, which enables data skipping when later batches filter on date."""
        super().write(changes_df.sortWithinPartitions("task_date"), revision)

    @staticmethod
    def _has_index(subdirs: list[str]) -> bool:
        return bool(subdirs) and subdirs[-1].startswith("snapshot=")

    def _index(self, subdirs: list[str]) -> DataFrame:
        paths = [(self.folder / subdirs[-1]).path] if self._has_index(subdirs) else []
        return self.folder.spark.read.schema("task_date date, folder string").parquet(
            *paths
        )

    def _snapshot(self, revision: int) -> None:
        if self._is_complete(f"snapshot={revision}"):
            return
        subdirs = self._parts(revision + 1)
        data_dir = f"days={revision}"
        dates = collect_dates(
            self._scan([subdir for subdir in subdirs if subdir.startswith("revision=")])
        )
        rows = self.find(None, revision + 1, dates).withColumn(
            "day", F.col("task_date")
        )
        rows.hint("rebalance", "day").write.mode("overwrite").partitionBy(
            "day"
        ).parquet((self.folder / data_dir).path)
        written_df = self.folder.spark.read.schema(self.ddl).parquet(
            (self.folder / data_dir).path
        )
        new_entries_df = written_df.selectExpr(
            "task_date", f"'{data_dir}/day=' || task_date AS folder"
        ).distinct()
        self._save(
            self._index(subdirs)
            .where(~F.col("task_date").isin(dates))
            .union(new_entries_df),
            f"snapshot={revision}",
        )
