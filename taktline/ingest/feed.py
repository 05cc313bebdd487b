"""Upsert live shop floor reports into the stored log and incrementally refresh the duration series.

An execution is one run of a task on a bike. Each report carries the execution's full state and the latest report wins,
so out-of-order and duplicate deliveries do not affect the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.functions.metrics import AVG_EXACT_DURATION
from taktline.operators.filters import date_predicate
from taktline.operators.joins import fits_broadcast, lookup
from taktline.operators.sieve import sieve
from taktline.operators.stacking import union_by_name
from taktline.operators.tally import aggregate_log
from taktline.session import materialize
from taktline.sources.corrections import get_latest_reports, latest_state
from taktline.sources.folder import Folder
from taktline.sources.revised_table import VersionedTable
from taktline.sources.schemas import EXECUTION_KEY
from taktline.sources.warehouse import Warehouse

_POINT_KEYS = ["task_date", "task_id"]


def _split_by_reports(
    log_df: DataFrame, reports_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the log into rows that match a report's execution key and rows that do not."""
    keys_df = reports_df.select(*EXECUTION_KEY, F.lit(True).alias("reported"))
    skipped_dfs = []
    if not fits_broadcast(keys_df, sparing=log_df):
        candidates_df, unmatched_df = sieve(log_df, keys_df, EXECUTION_KEY)
        log_df = materialize(candidates_df)
        skipped_dfs = [unmatched_df]
    joined_df = lookup(log_df, keys_df, EXECUTION_KEY, "left")
    return joined_df.where("reported"), union_by_name(
        [*skipped_dfs, joined_df.where("reported IS NULL").drop("reported")]
    )


def _resolve_latest_rows(matched_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Return the latest row for each reported execution, with ``origin`` set to ``replaced`` or ``inserted``.

    A stored row from a later report takes precedence, and an execution keeps the origin from its first merge.
    """
    versions_df = union_by_name(
        [reports_df.withColumn("origin", F.lit(None).cast("string")), matched_df]
    )
    origin = F.expr(
        "coalesce(max(origin), if(bool_or(reported), 'replaced', 'inserted')) AS origin"
    )
    return (
        versions_df.groupBy(*EXECUTION_KEY)
        .agg(latest_state(reports_df), origin)
        .select(*EXECUTION_KEY, "state.*", "origin")
    )


def apply_reports(log_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Return the log with the latest reports in ``reports_df`` upserted, leaving one row per reported execution."""
    matched_df, unmatched_df = _split_by_reports(log_df, reports_df)
    return union_by_name([unmatched_df, _resolve_latest_rows(matched_df, reports_df)])


def merge_feed(warehouse: Warehouse, feed_df: DataFrame) -> None:
    """Upsert a feed into the stored log, reading only the affected dates and writing only the reported executions."""
    warehouse.log.recover()
    warehouse.log.corrections.recover()
    reports_df = materialize(get_latest_reports(feed_df))
    matched_df, _ = _split_by_reports(
        warehouse.log.read().where(date_predicate(reports_df)), reports_df
    )
    warehouse.log.corrections.append(_resolve_latest_rows(matched_df, reports_df))


class DurationSeries:
    """A stored time series of mean duration per date and task, refreshed incrementally from reports."""

    def __init__(self, folder: Folder):
        ddl = "ds date, series_id string, tasks_logged bigint, y double, refreshed boolean"
        self.table = VersionedTable(folder, ddl, key=["ds", "series_id"])

    def read(self) -> DataFrame:
        return self.table.read()

    def build(self, log_df: DataFrame) -> None:
        """Write the initial series from the full log. Fail if a series already exists."""
        if self.table.next_revision():
            raise FileExistsError(f"{self.table.folder.path} already holds a series")
        self.table.write(
            _to_series_points(aggregate_log(log_df, *_POINT_KEYS), refreshed=False),
            revision=0,
        )

    def refresh(self, log_df: DataFrame, feed_df: DataFrame) -> None:
        """Recompute only the points affected by the feed.

        ``log_df`` must include all earlier feeds; it may or may not include this one.
        """
        reports_df = materialize(get_latest_reports(feed_df))
        aggregates_df = aggregate_log(
            apply_reports(log_df.where(date_predicate(reports_df)), reports_df),
            *_POINT_KEYS,
        )
        changed_df = aggregates_df.join(
            reports_df.select(*_POINT_KEYS).distinct(), _POINT_KEYS, "left_semi"
        )
        self.table.write(
            _to_series_points(changed_df, refreshed=True), self.table.next_revision()
        )


def _to_series_points(aggregates_df: DataFrame, refreshed: bool) -> DataFrame:
    return aggregates_df.select(
        F.col("task_date").alias("ds"),
        F.col("task_id").alias("series_id"),
        "tasks_logged",
        AVG_EXACT_DURATION.rounded.alias("y"),
        F.lit(refreshed).alias("refreshed"),
    )
