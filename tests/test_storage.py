"""Tests for stored table recovery after failures and retries, and for the location of intermediate results."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from taktline import session
from taktline.ingest.feed import DurationSeries, merge_feed
from taktline.sources import revised_table
from taktline.sources.corrections import apply_corrections
from taktline.sources.folder import Folder
from taktline.sources.revised_table import VersionedTable
from taktline.sources.stored_table import StoredTable
from taktline.sources.warehouse import Warehouse
from tests.support import (
    Stop,
    make_arrow_table,
    frame,
    make_log_row,
    make_plant,
    rows_of,
)

QUIET_DAY = date(2023, 2, 1)
BUSY_DAY = date(2023, 3, 1)
LOG = [
    make_log_row(day=QUIET_DAY),
    make_log_row(),
    make_log_row(),
    make_log_row("T2"),
    make_log_row("T2"),
]


def report(report_id: int, hour: int, **overrides) -> tuple:
    return report_id, datetime(2023, 3, 1, hour), *make_log_row(**overrides)


OLDER_REPORTS = [report(1, 9, end="08:10"), report(2, 9, task="T3", end=None)]
NEWER_REPORTS = [
    report(3, 10, end=None, employee="E2"),
    report(4, 10, task="T3", end="08:40"),
]
EXPECTED_MERGED_LOG = [
    (QUIET_DAY, "T1", "E1", 30_600, None),
    (BUSY_DAY, "T1", "E2", None, "replaced"),
    (BUSY_DAY, "T2", "E1", 30_600, None),
    (BUSY_DAY, "T2", "E1", 30_600, None),
    (BUSY_DAY, "T3", "E1", 31_200, "inserted"),
]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    seeded_warehouse = Warehouse(spark, str(tmp_path))
    seeded_warehouse.copy_from(make_plant(spark, task_log=LOG), "task_log")
    return seeded_warehouse


def collect_stored_log(warehouse: Warehouse) -> list[tuple]:
    return rows_of(
        warehouse.log.read(),
        "task_date",
        "task_id",
        "employee_id",
        "actual_end_time",
        "origin",
    )


@pytest.mark.parametrize(
    "feeds",
    [(OLDER_REPORTS, NEWER_REPORTS, NEWER_REPORTS), (NEWER_REPORTS, OLDER_REPORTS)],
)
def test_merge_feed_is_idempotent_and_order_independent(spark, warehouse, feeds):
    files_before = sorted(Path(warehouse.log.folder.path).rglob("*"))
    for feed in feeds:
        merge_feed(warehouse, frame(spark, feed, "task_feed"))
    assert collect_stored_log(warehouse) == EXPECTED_MERGED_LOG
    assert rows_of(warehouse.plant().log, "task_date", "task_id", "employee_id") == [
        row[:3] for row in EXPECTED_MERGED_LOG
    ]
    assert sorted(Path(warehouse.log.folder.path).rglob("*")) == files_before


def test_compaction_rewrites_only_corrected_partitions_and_stale_reports_stay_ignored(
    spark, warehouse
):
    unchanged_partition = Path(warehouse.log.folder.path, f"task_date={QUIET_DAY}")
    files_before = sorted(unchanged_partition.iterdir())
    merge_feed(warehouse, frame(spark, NEWER_REPORTS, "task_feed"))
    warehouse.log.compact()
    assert not any(
        "corrections" in file.rpartition("/task_log")[2]
        for file in warehouse.plant().log.inputFiles()
    )
    merge_feed(warehouse, frame(spark, OLDER_REPORTS, "task_feed"))
    assert collect_stored_log(warehouse) == EXPECTED_MERGED_LOG
    assert sorted(unchanged_partition.iterdir()) == files_before


def test_corrections_above_broadcast_threshold_do_not_shuffle_unaffected_rows(
    spark, like_a_cluster
):
    log_df = frame(
        spark, [make_log_row(bike=f"B{n}") for n in range(500)], "task_log"
    ).coalesce(1)
    merged_df = apply_corrections(log_df, frame(spark, NEWER_REPORTS, "task_feed"))
    rows = rows_of(
        merged_df.withColumn("partition", F.spark_partition_id()),
        "actual_end_time",
        "partition",
    )
    assert [end for end, _ in rows] == [None, *[30_600] * 499, 31_200]
    assert len({partition for end, partition in rows if end == 30_600}) == 1


def test_reload_discards_previous_corrections(spark, warehouse):
    merge_feed(warehouse, frame(spark, NEWER_REPORTS, "task_feed"))
    warehouse.copy_from(make_plant(spark, task_log=LOG[:1]), "task_log")
    assert collect_stored_log(warehouse) == EXPECTED_MERGED_LOG[:1]


def test_next_merge_recovers_compaction_interrupted_during_partition_swap(
    spark, warehouse, monkeypatch
):
    def delete_partition_files_then_fail(table, _change):
        for file in Path(table.folder.path, f"task_date={BUSY_DAY}").iterdir():
            file.unlink()
        raise Stop

    merge_feed(warehouse, frame(spark, NEWER_REPORTS, "task_feed"))
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(StoredTable, "_publish", delete_partition_files_then_fail)
        warehouse.log.compact()
    assert collect_stored_log(warehouse) == [
        row for row in EXPECTED_MERGED_LOG if row[1] != "T2"
    ]
    merge_feed(warehouse, frame(spark, NEWER_REPORTS, "task_feed"))
    assert collect_stored_log(warehouse) == EXPECTED_MERGED_LOG


def test_incremental_refresh_writes_only_affected_points(spark, tmp_path):
    series = DurationSeries(Folder(spark, str(tmp_path)))
    log_df = frame(spark, LOG, "task_log")
    series.build(log_df)
    expected = [
        (QUIET_DAY, "T1", 1, 30.0, False),
        (BUSY_DAY, "T1", 1, None, True),
        (BUSY_DAY, "T2", 2, 30.0, False),
        (BUSY_DAY, "T3", 1, 40.0, True),
    ]
    for revision in (1, 2):
        series.refresh(log_df, frame(spark, NEWER_REPORTS + OLDER_REPORTS, "task_feed"))
        assert rows_of(series.read()) == expected
        assert rows_of(series.table.changed_in(revision)) == expected[1::2]


def test_append_ignores_temporary_files_from_aborted_write(spark, tmp_path):
    stale_task_dir = tmp_path / "_temporary/0/task_202401010000001234_0001_m_000000"
    stale_task_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table([(1,)], "n int"), stale_task_dir / "part-00000.parquet"
    )
    table = StoredTable(Folder(spark, str(tmp_path)), "n int")
    table.append(frame(spark, [(1,)], "n int"))
    assert rows_of(table.read()) == [(1,)]


def test_versioned_table_merges_revisions_across_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(revised_table, "SNAPSHOT_EVERY", 2)
    table = VersionedTable(
        Folder(spark, str(tmp_path)), "key string, n int", ["key"], live="n > 0"
    )
    assert rows_of(table.read()) == []
    for revision, rows in enumerate(
        [[("a", 1), ("b", 1), ("c", 1)], [("a", 2), ("b", 0)], [("d", 1)], [("a", 3)]]
    ):
        table.write(frame(spark, rows, table.ddl), revision)
    assert rows_of(table.read(before=2)) == [("a", 2), ("c", 1)]
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "snapshot=2",
        "revision=3",
    }

    (tmp_path / "revision=4").mkdir()
    pq.write_table(
        make_arrow_table([("unfinished", 1)], table.ddl),
        tmp_path / "revision=4/part-00000.parquet",
    )
    assert rows_of(table.read()) == [("a", 3), ("c", 1), ("d", 1)]


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with session.session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session.session_settings(
            spark, {session.CHECKPOINT_DIR_KEY: str(tmp_path)}
        ):
            files = session.materialize(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_KEY):
        session.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_completed_rewrite_leaves_no_staging_files(spark, warehouse):
    merge_feed(warehouse, frame(spark, NEWER_REPORTS, "task_feed"))
    assert Folder(spark, f"{warehouse.log.folder.path}.rewrites").names() == []
