"""Pre-aggregate the log before any other processing.

The aggregates combine map-side, so a badge or task with a third of all rows shuffles no more data than any other.
Reports aggregate first, then join, roll up and rank the much smaller result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taktline.functions.facts import with_facts
from taktline.functions.metrics import AGGREGATES


def tally_aggregates() -> list[Column]:
    """Return the aggregate expressions for log rows with fact columns. Catalyst prunes any a report does not use."""
    return [F.expr(f"{agg.of_rows} AS {name}") for name, agg in AGGREGATES.items()]


def rollup_aggregates() -> list[Column]:
    """Return the expressions that merge partial aggregates to a coarser grain."""
    return [
        F.expr(f"{agg.merge}({name}) AS {name}") for name, agg in AGGREGATES.items()
    ]


def aggregate_log(log: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate the log to one row per combination of ``keys``."""
    return with_facts(log).groupBy(*keys).agg(*tally_aggregates())


def roll_up(
    agg_df: DataFrame, *keys: Column | str, also: Sequence[str] = ()
) -> DataFrame:
    """Roll up aggregated rows to a coarser grain. ``also`` lists extra SQL aggregates over the input rows."""
    return agg_df.groupBy(*keys).agg(*rollup_aggregates(), *map(F.expr, also))
