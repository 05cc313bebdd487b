"""Monitors for the append-only task log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.functions.facts import (
    completed_bike,
    task_epoch_seconds,
    on_time,
    from_epoch_seconds,
)
from taktline.functions.metrics import ON_TIME_PCT
from taktline.operators.filters import TRAILING_DAYS, collect_dates
from taktline.operators.joins import with_task_name
from taktline.operators.stacking import union_by_name
from taktline.sources.folder import Folder
from taktline.sources.plant import Plant
from taktline.sources.revised_table import DailyVersionedTable, VersionedTable
from taktline.standards import Line, Thresholds
from taktline.streaming.monitor import Monitor


def daily_output(
    log: DataFrame,
    target: str,
    line: Line = Line(),
    thresholds: Thresholds = Thresholds(),
) -> Monitor:
    """Monitor the number of completed bikes against the daily target for each date in the log.

    Each completion is stored with the ID of the first batch that contained it, and only that batch counts it.
    Deduplication has no time limit, and map-side aggregation reduces large volumes of duplicates before the shuffle.
    """
    folder = Folder(log.sparkSession, target)
    daily_target = thresholds.daily_bikes
    key = ["task_date", "bike"]
    table = VersionedTable(
        folder / "result",
        "task_date date, bikes_completed bigint, breached boolean, gap_pct double",
    )
    completions = DailyVersionedTable(
        folder / "completions", "task_date date, bike string, batch_id int", key
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        completed_df = batch_df.where("bike IS NOT NULL").distinct()
        first_seen_df = completed_df.join(
            completions.find(None, batch_id, collect_dates(batch_df)), key, "left_anti"
        )
        completions.write(
            first_seen_df.withColumn("batch_id", F.lit(batch_id)), batch_id
        )
        changes_df = union_by_name(
            [completions.changed_in(batch_id), batch_df.select("task_date")]
        )
        bike_count = F.coalesce(F.sum("bikes_completed"), F.lit(0)) + F.count("bike")
        gap_pct = F.try_divide(100 * (bike_count - daily_target), F.lit(daily_target))
        metrics = (
            bike_count.alias("bikes_completed"),
            (bike_count < daily_target).alias("breached"),
            gap_pct.alias("gap_pct"),
        )
        table.write(
            union_by_name([changes_df, table.read(batch_id)])
            .groupBy("task_date")
            .agg(*metrics),
            batch_id,
        )

    stream_df = log.select("task_date", completed_bike(line.final_task).alias("bike"))
    return Monitor(stream_df, process_batch, table, folder, output_mode="append")


def task_on_time(
    log: DataFrame, target: str, plant: Plant, thresholds: Thresholds = Thresholds()
) -> Monitor:
    """Monitor each known task's on-time percentage over the seven days before each ``as_of`` date.

    The state holds two counts per task and day, from which the sliding windows are aggregated.
    """
    folder = Folder(log.sparkSession, target)
    table = VersionedTable(
        folder / "result",
        "as_of date, task_id string, task_name string, tasks_logged bigint, on_time_pct double, breached boolean",
    )
    daily_counts_df = log.groupBy("task_date", "task_id").agg(
        F.count("*").alias("tasks_logged"), F.count_if(on_time()).alias("on_time_tasks")
    )

    def process_batch(counts_df: DataFrame, batch_id: int) -> None:
        windowed_df = (
            counts_df.withColumn(
                "ahead", F.explode(F.sequence(F.lit(1), F.lit(TRAILING_DAYS)))
            )
            .groupBy(F.expr("task_date + ahead AS as_of"), "task_id")
            .agg(
                F.sum("tasks_logged").alias("tasks_logged"),
                F.sum("on_time_tasks").alias("on_time_tasks"),
            )
            .withColumns(
                {
                    "on_time_pct": ON_TIME_PCT.rounded,
                    "breached": ON_TIME_PCT.value < thresholds.on_time_pct,
                }
            )
        )
        table.write(with_task_name(windowed_df, plant.reopened()), batch_id)

    return Monitor(
        daily_counts_df, process_batch, table, folder, output_mode="complete"
    )


def bike_progress(log: DataFrame, target: str, line: Line = Line()) -> Monitor:
    """Monitor each bike's progress along the assembly line. Each micro-batch upserts only the bikes it contains.

    A bike's state is its first and last start times and its sets of task IDs, so duplicate rows do not grow the state.
    """
    folder = Folder(log.sparkSession, target)
    table = VersionedTable(
        folder / "result",
        "bike_unit_id string, first_started_at timestamp_ntz, last_started_at timestamp_ntz, last_task_id string, "
        "tasks_seen bigint, tasks_finished bigint, completed boolean",
        key=["bike_unit_id"],
    )
    state_df = log.groupBy("bike_unit_id").agg(
        F.min(task_epoch_seconds("start_time")).alias("first_start"),
        F.max(
            F.struct(task_epoch_seconds("start_time").alias("start"), "task_id")
        ).alias("latest"),
        F.collect_set("task_id").alias("seen"),
        F.expr("collect_set(if(actual_end_time IS NULL, NULL, task_id)) AS finished"),
    )
    progress_df = state_df.select(
        "bike_unit_id",
        from_epoch_seconds("first_start").alias("first_started_at"),
        from_epoch_seconds("latest.start").alias("last_started_at"),
        F.col("latest.task_id").alias("last_task_id"),
        F.expr("bigint(size(seen)) AS tasks_seen"),
        F.expr("bigint(size(finished)) AS tasks_finished"),
        F.array_contains("seen", line.final_task).alias("completed"),
    )
    return Monitor(progress_df, table.write, table, folder)
