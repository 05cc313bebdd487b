"""Running aggregates over groups that are too large for one task, and the as-of join built on them."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taktline.session import materialize


def cumulative_aggregate(
    df: DataFrame,
    columns: Sequence[str],
    agg_func: Callable[[str], Column],
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Replace each of ``columns`` with its running ``agg_func`` (sum, max or min). ``order_by`` must be a total order.

    A plain window would sort each group in one task. Instead, groups are range-partitioned evenly, and each partition
    is seeded with a carry-over row holding the aggregate of the preceding partitions.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*partition_by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    preceding_window = (
        Window.partitionBy(*partition_by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over_df = (
        partitioned_df.groupBy(*partition_by, "_slice")
        .agg(*(agg_func(name).alias(name) for name in columns))
        .withColumns(
            {
                **{name: agg_func(name).over(preceding_window) for name in columns},
                "_carried": F.lit(True),
            }
        )
    )
    running_window = (
        Window.partitionBy(*partition_by, "_slice")
        .orderBy(F.asc_nulls_last("_carried"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned_df.unionByName(carry_over_df, allowMissingColumns=True)
        .withColumns({name: agg_func(name).over(running_window) for name in columns})
        .where("_carried IS NULL")
        .drop("_slice", "_carried")
    )


def as_of_join(
    df: DataFrame, versions: DataFrame, *, on: str, at: str, version: str, row_id: str
) -> DataFrame:
    """Add the latest ``version`` of each row's ``on`` key at or before its ``at`` value, or null if there is none.

    Rows and versions are unioned into one timeline to avoid a range join. ``row_id`` distributes rows with the same
    timestamp across partitions.
    """
    version_events = versions.select(on, version, F.col(version).alias(at)).distinct()
    timeline = df.withColumn("_asks", F.lit(True)).unionByName(
        version_events, allowMissingColumns=True
    )
    order_by = [at, F.asc_nulls_first("_asks"), row_id]
    return (
        cumulative_aggregate(timeline, [version], F.max, order_by, [on])
        .where("_asks")
        .drop("_asks")
    )
