"""Union multiple DataFrames so that a single action computes them in parallel."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Like ``union_by_name``, with a leading ``label_col`` column that identifies each row's source DataFrame."""
    return union_by_name(
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )
