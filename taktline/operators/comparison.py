"""Compare aggregated rows with the prior period or with their group totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taktline.functions.periods import previous_period_start


def with_prior_period(
    df: DataFrame,
    start_col: str,
    grain: str,
    columns: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``prior_<column>`` from the immediately preceding period, or null if that period has no row.

    Expects one row per group and period, so the number of periods bounds the window size.
    """
    window = Window.partitionBy(*partition_by).orderBy(start_col)
    is_consecutive = F.lag(start_col).over(window) == previous_period_start(
        grain, start_col
    )
    return df.withColumns(
        {
            f"prior_{name}": F.when(is_consecutive, F.lag(name).over(window))
            for name in columns
        }
    )


def with_group_totals(
    df: DataFrame, columns: Sequence[str], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``group_size`` and each ``total_<column>``, for computing shares and deviations from the mean.

    Intended for small groups (tasks, departments or periods). For employees, aggregate and join back instead.
    """
    window = Window.partitionBy(*partition_by)
    totals = {f"total_{name}": F.sum(name).over(window) for name in columns}
    return df.withColumns({"group_size": F.count("*").over(window), **totals})
