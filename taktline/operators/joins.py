"""Skew-safe lookups and the plant's three joins: log to task, log to employee and employee to department.

All three are inner joins, so rows with unmatched ids are dropped. ``ingest.audit.orphan_audit`` reports those rows.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taktline.session import materialize, get_shuffle_partitions

if TYPE_CHECKING:
    from taktline.sources.plant import Plant

BROADCAST_SETTING = "spark.taktline.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 10 * 1024 * 1024
# Allow broadcasts up to this multiple of the threshold to avoid shuffling a table at least _MIN_SIZE_RATIO times larger.
_MAX_BROADCAST_MULTIPLIER = 16
_MIN_SIZE_RATIO = 1000
_BUCKETS_PER_PARTITION = 16


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame, sparing: DataFrame | None = None) -> bool:
    """Check whether ``rows`` fits the broadcast threshold, relaxed to avoid shuffling a much larger ``sparing``."""
    threshold = int(
        rows.sparkSession.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
    size_bytes = estimated_bytes(rows)
    if (
        threshold < size_bytes <= _MAX_BROADCAST_MULTIPLIER * threshold
        and sparing is not None
    ):
        return _MIN_SIZE_RATIO * size_bytes <= estimated_bytes(sparing)
    return size_bytes <= threshold


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` fits the threshold; otherwise fall back to a shuffle join."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def lookup(
    rows: DataFrame,
    dim_df: DataFrame,
    join_keys: list[str],
    how: str = "inner",
    salt: Column | None = None,
) -> DataFrame:
    """Join raw rows to a dimension of any size without sending a hot key to one task; ``how`` is inner or left.

    Above the broadcast threshold, keys are counted eagerly, and filters on the result are not pushed down to that scan.
    Passing ``salt``, a column that varies within each key, keeps the join lazy and allows filter pushdown.
    """
    if fits_broadcast(dim_df, sparing=rows):
        return rows.join(F.broadcast(dim_df), join_keys, how)
    salted_df, replicated_df = _salt_skewed_keys(rows, dim_df, join_keys, salt)
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def shuffled_lookup(
    rows: DataFrame,
    dim_df: DataFrame,
    join_keys: list[str],
    how: str = "inner",
    salt: Column | None = None,
) -> DataFrame:
    """Like ``lookup``, but force a sort-merge join, for tables whose file size understates their in-memory size.

    Long, repeated keys compress very well in Parquet but expand to full size on the driver and every executor.
    """
    salted_df, replicated_df = _salt_skewed_keys(rows, dim_df, join_keys, salt)
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def semi_join(rows: DataFrame, keys_df: DataFrame, salt: Column) -> DataFrame:
    """Keep the rows whose key appears in the much smaller ``keys_df``, without an extra scan of ``rows``.

    Above the broadcast threshold, every key is salted using ``salt``. There is one salt value per shuffle partition,
    or fewer if the replicated keys would otherwise be larger than ``rows``.
    """
    if fits_broadcast(keys_df, sparing=rows):
        return rows.join(F.broadcast(keys_df), keys_df.columns, "left_semi").select(
            *rows.columns
        )
    num_salts = min(
        estimated_bytes(rows) // (estimated_bytes(keys_df) + 1) + 1,
        get_shuffle_partitions(rows.sparkSession),
    )
    replicated_df = keys_df.withColumn(
        "_salt", F.expr(f"explode(sequence(0, {num_salts - 1}))")
    )
    salted_df = rows.withColumn("_salt", F.pmod(F.hash(salt), num_salts))
    return salted_df.join(replicated_df, replicated_df.columns, "left_semi").select(
        *rows.columns
    )


def join_key_hash(left: DataFrame, right: DataFrame, join_keys: list[str]) -> str:
    """Return SQL that hashes ``join_keys`` identically on both sides, casting to the join's common type if needed."""
    key_dfs = left.select(*join_keys), right.select(*join_keys)
    if key_dfs[0].dtypes != key_dfs[1].dtypes:
        join_keys = [
            f"CAST({name} AS {dtype})"
            for name, dtype in key_dfs[0].union(key_dfs[1]).dtypes
        ]
    return f"xxhash64({', '.join(join_keys)})"


def _salt_skewed_keys(
    rows: DataFrame, dim_df: DataFrame, join_keys: list[str], salt: Column | None
) -> tuple[DataFrame, DataFrame]:
    """Salt each key that would overload a shuffle partition, and replicate its dimension row for every salt value.

    Rows are counted per key hash bucket, so skew detection shuffles very little data and also covers null keys. A
    bucket is hot if it has more rows than the average partition. There are fewer hot buckets than partitions, which
    bounds the broadcast. Every salt value matches the same dimension row, so salt assignment cannot affect the result.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    bucket = F.expr(
        f"pmod({join_key_hash(rows, dim_df, join_keys)}, {_BUCKETS_PER_PARTITION * num_partitions})"
    )
    bucket_counts = rows.groupBy(bucket.alias("_bucket")).count()
    num_salts = F.ceil(
        F.col("count") * num_partitions / F.sum("count").over(Window.partitionBy())
    )
    hot_buckets = bucket_counts.select("_bucket", num_salts.alias("_slices")).where(
        "_slices > 1"
    )
    hot_buckets = F.broadcast(materialize(hot_buckets) if salt is None else hot_buckets)

    def with_salt_count(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_bucket", bucket)
            .join(hot_buckets, "_bucket", "left")
            .fillna(1, "_slices")
            .drop("_bucket")
        )

    # Salting by input partition distributes even exact duplicates and is deterministic across task retries.
    salt_source = F.spark_partition_id() if salt is None else F.xxhash64(salt)
    salted_df = with_salt_count(rows).withColumn(
        "_salt", F.pmod(salt_source, "_slices")
    )
    replicated_df = with_salt_count(dim_df).withColumn(
        "_salt", F.expr("explode(sequence(0, _slices - 1))")
    )
    return salted_df.drop("_slices"), replicated_df.drop("_slices")


def task_names(plant: Plant) -> DataFrame:
    return plant.tasks.selectExpr("task_id", "description AS task_name")


def department_names(plant: Plant) -> DataFrame:
    return plant.departments.selectExpr("dept_id", "description AS dept_name")


def with_task_name(rows: DataFrame, plant: Plant, how: str = "inner") -> DataFrame:
    """Add ``task_name``, which all task-level results include."""
    return rows.join(broadcast_if_small(task_names(plant)), "task_id", how)


def with_dept_name(rows: DataFrame, plant: Plant) -> DataFrame:
    return rows.join(broadcast_if_small(department_names(plant)), "dept_id")


def with_baseline(rows: DataFrame, plant: Plant) -> DataFrame:
    """Add the task's ``baseline_min``, or null if it has no baseline."""
    return rows.join(broadcast_if_small(plant.baselines), "task_id", "left")


def in_known_department(employees: DataFrame, plant: Plant) -> DataFrame:
    """Inner join to departments on the employee's ``department_id``, adding ``dept_id`` and ``dept_name``."""
    return with_dept_name(
        employees.withColumn("dept_id", F.col("department_id")), plant
    )


def staff(plant: Plant) -> DataFrame:
    """Return the employees in known departments, with ``dept_id`` and ``dept_name``."""
    return in_known_department(plant.employees, plant)


def with_employee(agg_df: DataFrame, plant: Plant) -> DataFrame:
    """Add employee columns to aggregated rows, which are no longer skewed by employee."""
    return agg_df.join(broadcast_if_small(plant.employees), "employee_id")


def join_department(agg_df: DataFrame, plant: Plant) -> DataFrame:
    """Add employee and department columns to aggregated rows. Work is attributed to the employee's department."""
    return in_known_department(with_employee(agg_df, plant), plant)


def left_join_department(rows: DataFrame, plant: Plant) -> DataFrame:
    """Left join on ``department_id`` to add ``dept_id``, which is null for unmatched rows."""
    departments = plant.departments.selectExpr("dept_id AS department_id", "dept_id")
    return rows.join(broadcast_if_small(departments), "department_id", "left")


def join_log_with_employee(plant: Plant, *columns: str) -> DataFrame:
    """Add the given employee columns to the raw log, for queries that cannot pre-aggregate. Triggers no Spark job."""
    employees = plant.employees.select("employee_id", *columns)
    return lookup(plant.log, employees, ["employee_id"], salt=F.col("start_time"))


def join_log_with_department(plant: Plant, *columns: str) -> DataFrame:
    """Add ``dept_id``, ``dept_name`` and the given employee columns to the raw log."""
    return in_known_department(
        join_log_with_employee(plant, "department_id", *columns), plant
    )
