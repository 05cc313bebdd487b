"""Aggregate each group's rows into arrays with one slot per catalog entry, such as each task on the line.

A bike's rows are clustered in the log, so grouping by bike alone gives about a 14x map-side reduction before the
shuffle, while grouping by bike and task gives almost none. The arrays have a fixed size, so the aggregation state does
not grow with a bike's row count.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taktline.operators.ranking import position

# Maximum slots per aggregation. Every row is checked against each slot, and generated code has a size limit.
SLOTS_PER_BLOCK = 32


def with_slot_index(
    catalog: DataFrame, key: str, output_col: str = "slot"
) -> DataFrame:
    """Add a zero-based slot index to the catalog entries, ordered by ``key``."""
    return catalog.withColumn(output_col, position([key]).cast("int") - 1)


def aggregate_by_slot(
    df: DataFrame,
    keys: Sequence[str],
    num_slots: int,
    aggs: Mapping[str, tuple[Callable[[Column], Column], Column]],
) -> DataFrame:
    """Build one array per group for each ``name: (agg_func, value)`` in ``aggs``, indexed by the ``slot`` column.

    Slots with no rows are null. Large catalogs are aggregated in blocks, which a second aggregation concatenates.
    """
    block_size = max(min(num_slots, SLOTS_PER_BLOCK), 1)
    values_df = df.select(
        *keys,
        F.expr(f"int(slot div {block_size}) AS block"),
        F.expr(f"slot % {block_size} AS place"),
        *(value.alias(name) for name, (_, value) in aggs.items()),
    )
    array_exprs = [
        F.array(
            *(
                agg_func(F.expr(f"if(place = {offset}, {name}, NULL)"))
                for offset in range(block_size)
            )
        ).alias(name)
        for name, (agg_func, _) in aggs.items()
    ]
    if num_slots <= block_size:
        return values_df.groupBy(*keys).agg(*array_exprs)
    blocks_df = (
        values_df.groupBy(*keys, "block")
        .agg(*array_exprs)
        .groupBy(*keys)
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("block", F.struct(*aggs)))
            ).alias("blocks")
        )
    )
    block_indices = f"sequence(0, {(num_slots - 1) // block_size})"
    concat_template = "flatten(transform({0}, n -> coalesce(blocks[n].{1}, array_repeat(NULL, {2})))) AS {1}"
    return blocks_df.selectExpr(
        *keys,
        *(concat_template.format(block_indices, name, block_size) for name in aggs),
    )
