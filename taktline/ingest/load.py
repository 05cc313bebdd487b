"""Load staged CSV files into the warehouse, either in bulk or incrementally as log files arrive."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.ingest.audit import repeated_primary_keys
from taktline.operators.filters import date_predicate
from taktline.operators.stacking import union_by_name
from taktline.session import run_concurrently
from taktline.sources.arrivals import FILES_PER_BATCH, create_file_stream_reader
from taktline.sources.folder import Folder
from taktline.sources.schemas import BASE_TABLES, TASK_LOG
from taktline.sources.staging import (
    get_valid_records,
    list_hidden_files,
    read_hidden_lines,
    read_visible_lines,
    read_delivery,
    build_staged_batch,
    rejected,
)
from taktline.sources.warehouse import LINE_KEY, Warehouse


def bulk_load(
    warehouse: Warehouse,
    staging_dir: str,
    tables: Sequence[str] = tuple(BASE_TABLES),
    namespace: str | None = None,
) -> DataFrame:
    """Overwrite ``tables`` with the valid records from their staged files, and return the load result for each file.

    Invalid lines are written to ``rejected_lines``. Duplicate keys are loaded and also listed in ``repeated_keys``.
    If ``namespace`` is given, the tables are also published to the catalog.
    """
    spark = warehouse.spark
    staging = Folder(warehouse.spark, staging_dir)
    table_filter = F.substring_index("file_name", "/", 1).isin(*tables)
    record_dfs, file_dfs = zip(
        *run_concurrently(
            spark,
            *(partial(read_delivery, staging, BASE_TABLES[name]) for name in tables),
        )
    )
    run_concurrently(
        spark,
        *(
            partial(warehouse.tables[name].overwrite, get_valid_records(df))
            for name, df in zip(tables, record_dfs)
        ),
        partial(
            warehouse.rejected_lines.replace_where,
            table_filter,
            union_by_name(map(rejected, record_dfs)),
        ),
    )
    run_concurrently(
        spark,
        partial(
            warehouse.loaded_files.replace_where, table_filter, union_by_name(file_dfs)
        ),
        lambda: warehouse.repeated_keys.overwrite(
            repeated_primary_keys(warehouse.plant())
        ),
    )
    if namespace:
        warehouse.publish(namespace)
    return warehouse.loaded_files.read().where(table_filter)


def load_new_log_files(
    warehouse: Warehouse, staging_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> None:
    """Append each log file that has arrived since the last call exactly once, and return when all are loaded.

    Files are identified by name and recorded in ``loaded_files`` as the final step. An interrupted batch is replayed
    and appends only the lines that were not already written.
    """
    staging = Folder(warehouse.spark, staging_dir)
    checkpoint_dir = warehouse.folder / "log_load_progress"

    def load_batch(batch_df: DataFrame, is_replay: bool) -> None:
        records_df, files_df = build_staged_batch(
            batch_df, staging, TASK_LOG, skip=warehouse.loaded_files.read()
        )
        dedup_key, date_filter = (
            (LINE_KEY, date_predicate(get_valid_records(records_df)))
            if is_replay
            else ((), "true")
        )
        run_concurrently(
            batch_df.sparkSession,
            partial(
                warehouse.log.append,
                get_valid_records(records_df),
                dedup_key,
                date_filter,
            ),
            partial(warehouse.rejected_lines.append, rejected(records_df), dedup_key),
        )
        warehouse.loaded_files.append(files_df)

    (staging / TASK_LOG.name).make()
    stream_df = read_visible_lines(
        create_file_stream_reader(warehouse.spark, files_per_batch), staging, TASK_LOG
    )
    writer = stream_df.writeStream.option(
        "checkpointLocation", (checkpoint_dir / "stream").path
    )
    writer = writer.foreachBatch(
        lambda df, batch_id: load_batch(
            df, not (checkpoint_dir / "begun").mark(str(batch_id))
        )
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    if hidden_files := list_hidden_files(staging, TASK_LOG):
        loaded_rows = (
            warehouse.loaded_files.read()
            .where(F.col("file_name").isin(hidden_files))
            .collect()
        )
        if pending_files := sorted(
            set(hidden_files) - {row.file_name for row in loaded_rows}
        ):
            load_batch(read_hidden_lines(staging, pending_files), is_replay=True)


def loaded_days(warehouse: Warehouse) -> DataFrame:
    """Count the rows, unfinished rows and distinct source files for each date in the stored log."""
    return (
        warehouse.log.read()
        .groupBy("task_date")
        .agg(
            F.count("*").alias("rows_loaded"),
            F.expr("count(*) - count(actual_end_time) AS unfinished_rows"),
            F.count_distinct("file_name").alias("source_files"),
        )
    )
