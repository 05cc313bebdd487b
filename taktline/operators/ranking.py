"""Rankings. Every ``order`` should end in an id, so that the outcome does not depend on how rows arrive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taktline.functions.exact import Ratio
from taktline.operators.joins import lookup
from taktline.operators.running import cumulative_aggregate
from taktline.operators.stacking import union_with_label
from taktline.session import materialize

SortOrder = Sequence[Column | str]


def position(order: SortOrder, within: Sequence[str] = ()) -> Column:
    """Number rows from 1 with a plain window: for groups of tasks, departments or periods, which stay small."""
    return (
        F.row_number().over(Window.partitionBy(*within).orderBy(*order)).cast("bigint")
    )


def top_k(
    rows: DataFrame,
    k: int,
    order: SortOrder,
    within: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """The first ``k`` rows overall or per group, numbered from 1. Each task passes on only its own first ``k``."""
    if not within:
        return rows.orderBy(*order).limit(k).withColumn(name, position(order))
    numbered = rows.withColumn(
        name, F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    )
    return numbered.where(F.col(name) <= k).withColumn(name, F.col(name).cast("bigint"))


def top_and_bottom(
    rows: DataFrame,
    k: int,
    metric: str,
    tie_break: str,
    within: Sequence[str] = (),
    labels: tuple[str, str] = ("highest", "lowest"),
) -> DataFrame:
    """Both ends of a ranking, told apart by ``end`` and numbered by ``rank``. A row can be at both ends."""
    directions = F.desc_nulls_last(metric), F.asc_nulls_last(metric)
    ends = {
        label: top_k(rows, k, [first, tie_break], within)
        for label, first in zip(labels, directions)
    }
    return union_with_label("end", ends)


def with_row_number(
    rows: DataFrame,
    order: SortOrder,
    within: Sequence[str] = (),
    name: str = "rank",
    step: str = "1",
) -> DataFrame:
    """Number the rows of groups of any size from 1. A row that also stands for some before it has a larger ``step``."""
    return cumulative_aggregate(
        rows.withColumn(name, F.expr(step).cast("bigint")), [name], F.sum, order, within
    )


def rank_with_ties(
    rows: DataFrame, metric: str, within: Sequence[str] = (), name: str = "rank"
) -> DataFrame:
    """Rank groups of any size by a non-null ``metric``, ascending; ties share a rank and leave a gap.

    Only the distinct values are sorted, so a value that most rows share does not make a slow task.
    """
    ties = rows.groupBy(*within, metric).agg(
        F.count("*").alias("_ties"), F.count("*").alias("_reached")
    )
    ranks = cumulative_aggregate(ties, ["_reached"], F.sum, [metric], within)
    shared = ranks.select(*within, metric, F.expr("_reached - _ties + 1").alias(name))
    return lookup(rows, materialize(shared), [*within, metric])


def drill_down(
    children: DataFrame, parent: str, metric: Ratio, name: str, lowest: bool = True
) -> DataFrame:
    """Keep the children of the parent with the lowest (or highest) ``metric``, which is added as ``name``.

    ``metric`` is a quotient of aggregates over the children; ties go to the smaller parent. The children are computed
    once and serve both steps.
    """
    children = materialize(children)
    parents = children.groupBy(parent).agg(
        metric.value.alias("_exact"), metric.rounded.alias(name)
    )
    first = F.asc_nulls_last("_exact") if lowest else F.desc_nulls_last("_exact")
    return children.join(
        F.broadcast(parents.orderBy(first, parent).limit(1).drop("_exact")), parent
    )
