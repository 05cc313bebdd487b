"""Monitors for the live feed, where a later report for an execution supersedes earlier ones."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taktline.functions.facts import task_epoch_seconds, to_epoch_seconds, with_facts
from taktline.functions.metrics import utilization_pct
from taktline.operators.filters import collect_dates
from taktline.operators.joins import lookup, left_join_department
from taktline.operators.stacking import union_by_name
from taktline.sources.corrections import get_latest_reports
from taktline.sources.folder import Folder
from taktline.sources.plant import Plant, read_parquet
from taktline.sources.revised_table import DailyVersionedTable, VersionedTable
from taktline.sources.schemas import EXECUTION_KEY, SCHEMAS, column_names
from taktline.standards import Thresholds
from taktline.streaming.monitor import Monitor

_EXECUTION_DDL = "bike_unit_id string, task_id string, task_date date, start_time int"
_REPORT_DDL = "reported_at timestamp_ntz, report_id bigint, scheduled_end_time int, actual_end_time int, owner string"


class _LatestReportStore:
    """Stores the latest report for each execution and converts batches of reports into a signed changelog.

    A correction must retract the execution from its previous group, and streaming aggregations do not support
    retractions. ``owner``, the employee or department that a report is attributed to, is stored with the report so
    that the retraction applies to the same owner even if the employee table has since changed.
    """

    def __init__(self, folder: Folder):
        ddl = f"{_EXECUTION_DDL}, report struct<{_REPORT_DDL}>, previous struct<{_REPORT_DDL}>"
        self.table = DailyVersionedTable(folder, ddl, key=EXECUTION_KEY)

    def record(
        self, reports_df: DataFrame, batch_id: int, dates: list[date]
    ) -> DataFrame:
        """Upsert the reports and return each execution's new state (``sign`` 1) and previous state (``sign`` -1)."""
        existing_df = self.table.find(reports_df, batch_id, dates).withColumn(
            "previous", F.col("report")
        )
        merged_df = (
            union_by_name(
                [
                    existing_df,
                    reports_df.select(
                        *EXECUTION_KEY,
                        F.struct(*column_names(_REPORT_DDL)).alias("report"),
                    ),
                ]
            )
            .groupBy(*EXECUTION_KEY)
            .agg(F.max("report").alias("report"), F.max("previous").alias("previous"))
        )
        self.table.write(merged_df, batch_id)
        changelog_df = self.table.changed_in(batch_id).selectExpr(
            *EXECUTION_KEY, "stack(2, 1, report, -1, previous) AS (sign, state)"
        )
        return with_facts(changelog_df.select(*EXECUTION_KEY, "sign", "state.*")).where(
            "owner IS NOT NULL"
        )


def _build_totals_monitor(
    feed: DataFrame,
    folder: Folder,
    totals: DailyVersionedTable,
    with_owner: Callable[[DataFrame], DataFrame],
    delta_exprs: list[str],
    derived: dict[str, Column],
) -> Monitor:
    """Build a monitor that incrementally updates the affected groups in ``totals`` on each micro-batch.

    ``delta_exprs`` holds the SQL expressions for the grouping key and the signed deltas.
    """
    report_store = _LatestReportStore(folder / "ledger")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        dates = collect_dates(batch_df)
        deltas_df = report_store.record(
            with_owner(batch_df), batch_id, dates
        ).selectExpr(*delta_exprs)
        sums = (
            F.sum(name).alias(name)
            for name in deltas_df.columns
            if name not in totals.key
        )
        updated_df = (
            union_by_name([deltas_df, totals.find(deltas_df, batch_id, dates)])
            .groupBy(*totals.key)
            .agg(*sums)
        )
        totals.write(updated_df.withColumns(derived), batch_id)

    return Monitor(feed, process_batch, totals, folder, output_mode="append")


def dept_throughput(feed: DataFrame, target: str, plant: Plant) -> Monitor:
    """Monitor the number of started, finished and late tasks per department, date and start hour."""
    folder = Folder(feed.sparkSession, target)
    totals = DailyVersionedTable(
        folder / "result",
        "task_date date, start_hour int, dept_id string, "
        "tasks_started bigint, tasks_finished bigint, tasks_late bigint",
        key=["task_date", "start_hour", "dept_id"],
        live="tasks_started > 0",
    )

    def with_owner(df: DataFrame) -> DataFrame:
        current_plant = plant.reopened()
        joined_df = lookup(
            df,
            current_plant.employees.select("employee_id", "department_id"),
            ["employee_id"],
            "left",
        )
        return left_join_department(joined_df, current_plant).withColumnRenamed(
            "dept_id", "owner"
        )

    delta_exprs = [
        "task_date",
        "int(floor(start_time / 3600)) AS start_hour",
        "owner AS dept_id",
        "sign AS tasks_started",
        "if(actual_end_time IS NULL, 0, sign) AS tasks_finished",
        "if(late, sign, 0) AS tasks_late",
    ]
    return _build_totals_monitor(
        feed, folder, totals, with_owner, delta_exprs, derived={}
    )


def employee_utilization(
    feed: DataFrame, target: str, plant: Plant, thresholds: Thresholds = Thresholds()
) -> Monitor:
    """Monitor each known employee's running daily shift utilization. ``breached`` flags values below the threshold."""
    folder = Folder(feed.sparkSession, target)
    totals = DailyVersionedTable(
        folder / "result",
        "employee_id string, task_date date, tasks_started bigint, active_minutes bigint, "
        "utilization_pct double, breached boolean",
        key=["employee_id", "task_date"],
        live="tasks_started > 0",
    )

    def with_owner(df: DataFrame) -> DataFrame:
        employees_df = plant.reopened().employees.selectExpr(
            "employee_id", "employee_id AS owner"
        )
        return lookup(df, employees_df, ["employee_id"], "left")

    delta_exprs = [
        "owner AS employee_id",
        "task_date",
        "sign AS tasks_started",
        "sign * coalesce(task_duration, 0) AS active_minutes",
    ]
    utilization = utilization_pct(plant.line.shift_minutes)
    derived = {
        "utilization_pct": utilization.rounded,
        "breached": utilization.value < thresholds.utilization_pct,
    }
    return _build_totals_monitor(feed, folder, totals, with_owner, delta_exprs, derived)


def open_tasks(feed: DataFrame, target: str) -> Monitor:
    """Monitor executions that have started but not finished, and how far past their scheduled end they are.

    Uses event time: the current time is the feed's latest ``reported_at``. Each execution's latest report stays in the
    state store, so a start report that arrives after the finish report does not reopen it. Overdue durations change as
    event time advances, so each micro-batch rewrites the full result.
    """
    folder = Folder(feed.sparkSession, target)
    last_batch_path = (folder / "last_batch").path
    event_time_table = VersionedTable(folder / "clock", "reported_at timestamp_ntz")
    table = VersionedTable(
        folder / "result",
        f"{_EXECUTION_DDL}, employee_id string, scheduled_end_time int, overdue_seconds bigint, overdue boolean",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch: it is read three times, and each read would otherwise rerun the stateful aggregation.
        batch_df.write.mode("overwrite").parquet(last_batch_path)
        changes_df = read_parquet(folder.spark, last_batch_path, SCHEMAS["task_feed"])
        event_time_table.write(
            union_by_name([changes_df, event_time_table.read(batch_id)]).agg(
                F.max("reported_at").alias("reported_at")
            ),
            batch_id,
        )
        max_event_time = (
            event_time_table.read(batch_id + 1)
            .select(to_epoch_seconds("reported_at"))
            .scalar()
        )
        unchanged_df = table.read(batch_id).join(changes_df, EXECUTION_KEY, "left_anti")
        open_df = union_by_name(
            [unchanged_df, changes_df.where("actual_end_time IS NULL")]
        )
        result_df = open_df.withColumn(
            "overdue_seconds", max_event_time - task_epoch_seconds("scheduled_end_time")
        )
        table.write(
            result_df.withColumn("overdue", F.expr("overdue_seconds > 0")), batch_id
        )

    return Monitor(get_latest_reports(feed), process_batch, table, folder)
