"""Merge-on-read corrections: a small side table applied to the log at read time until it is compacted into the log.

A feed may touch every date in the log while changing a fraction of a percent of its rows. Appending only the corrected
rows keeps the merge cost proportional to the feed size and avoids rewriting any log files.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taktline.operators.joins import fits_broadcast
from taktline.operators.sieve import sieve
from taktline.operators.stacking import union_by_name
from taktline.sources.schemas import EXECUTION_KEY, REPORT_ORDER, TASK_LOG

CORRECTIONS_TABLE = "task_log_corrections"
CORRECTIONS_DDL = (
    f"{TASK_LOG.ddl}, origin string, reported_at timestamp_ntz, report_id bigint"
)


def latest_state(reports: DataFrame) -> Column:
    value_cols = (
        name for name in reports.columns if name not in EXECUTION_KEY + REPORT_ORDER
    )
    return F.max(F.struct(*REPORT_ORDER, *value_cols)).alias("state")


def get_latest_reports(feed: DataFrame) -> DataFrame:
    """Return the latest report for each execution. Uses an aggregation so that hot keys are reduced map-side."""
    return (
        feed.groupBy(*EXECUTION_KEY)
        .agg(latest_state(feed))
        .select(*EXECUTION_KEY, "state.*")
    )


def apply_corrections(log: DataFrame, corrections: DataFrame) -> DataFrame:
    """Replace all log rows of each corrected execution with its latest correction, preserving predicate pushdown.

    If the corrections are too large to broadcast, only log rows that might match one are shuffled.
    """
    corrected_keys = corrections.select(*EXECUTION_KEY)
    candidates = log
    passthrough_dfs = []
    if not fits_broadcast(corrected_keys):
        candidates, uncorrected = sieve(log, corrected_keys, EXECUTION_KEY)
        passthrough_dfs = [uncorrected]
    unmatched = candidates.join(corrected_keys, EXECUTION_KEY, "left_anti")
    return union_by_name(
        [*passthrough_dfs, unmatched, get_latest_reports(corrections)]
    ).select(*log.columns)
