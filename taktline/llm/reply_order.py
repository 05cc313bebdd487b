"""Depth-first ordering of reply trees: small threads are sorted within a single row, large ones by Euler tour."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.llm.tasks import settle
from taktline.operators.joins import lookup
from taktline.operators.running import as_of_join


def in_reply_order(tree: DataFrame, short: int = 512) -> DataFrame:
    """Add ``position`` (1-based), ``depth`` (0-based) and ``reply_to`` (the parent's turn) to a materialized tree.

    Input rows have a ``thread``, a ``turn``, a 1-based ``message`` number and a ``parent`` (an earlier message number,
    or 0 for the root). Positions follow a preorder traversal, earliest reply first. Only threads of at most ``short``
    messages are collected into a single row; this threshold does not affect the result.
    """
    overflow_rows = tree.where(F.col("message") > short)
    if not overflow_rows.count():
        return _order_by_paths(tree)
    tour_lengths = overflow_rows.groupBy("thread").agg(
        F.expr("2 * max(message) AS length")
    )
    with_lengths = settle(lookup(tree, settle(tour_lengths), ["thread"], "left"))
    return _order_by_paths(
        with_lengths.where("length IS NULL").drop("length")
    ).unionByName(_order_by_euler_tour(with_lengths.where("length > 0")))


def _order_by_paths(tree: DataFrame) -> DataFrame:
    """Compute the depth-first order by sorting the paths from the root to each message."""
    sorted_rows = F.sort_array(
        F.collect_list(
            F.struct("message", *(name for name in tree.columns if name != "message"))
        )
    )
    paths_expr = """aggregate(
        rows, cast(array(array()) AS array<array<int>>),
        (paths, row) -> array_append(paths, array_append(paths[row.parent], int(row.message)))
    )"""
    row_expr = "rows[element_at(path, -1) - 1]"
    positions_expr = f"""transform(slice(sort_array({paths_expr}), 2, size(rows)), (path, place) -> struct(
        {row_expr} AS row, place + 1L AS position, size(path) - 1L AS depth,
        get(rows, int({row_expr}.parent) - 1).turn AS reply_to
    ))"""
    ordered = (
        tree.groupBy("thread")
        .agg(sorted_rows.alias("rows"))
        .selectExpr(f"inline({positions_expr})")
    )
    return ordered.select("row.*", "position", "depth", "reply_to")


def _order_by_euler_tour(tree: DataFrame) -> DataFrame:
    """Rank the ``length`` steps of each Euler tour by pointer jumping, quadrupling the jump distance per iteration."""
    max_length = tree.agg(F.max("length")).first()[0]
    steps = _build_euler_tour(tree.select("thread", "length", "message", "parent"))
    finished = []
    distance = 1
    while distance < max_length:
        steps = settle(steps)
        finished.append(steps.where(F.col("length") <= distance))
        steps = _pointer_jump(_pointer_jump(steps.where(F.col("length") > distance)))
        distance = 4 * distance
    entry_steps = reduce(DataFrame.unionByName, finished, steps).where("step % 2 = 0")
    positions = entry_steps.selectExpr(
        "thread", "step div 2 AS message", "entered AS position", "open - 1 AS depth"
    )
    parent_turns = tree.selectExpr("thread", "message AS parent", "turn AS reply_to")
    return (
        lookup(tree, parent_turns, ["thread", "parent"], "left")
        .join(positions, ["thread", "message"])
        .drop("length")
    )


def _build_euler_tour(tree: DataFrame) -> DataFrame:
    """Build a tour that enters message m at step 2m and exits at step 2m + 1. ``back`` points to the previous step."""
    children = tree.selectExpr(
        "*", "struct(thread, parent) AS family", "message - 1 AS before"
    )
    siblings = children.selectExpr("family", "message AS sibling")
    entry_steps = as_of_join(
        children,
        siblings,
        on="family",
        at="before",
        version="sibling",
        row_id="message",
    ).selectExpr(
        *("thread", "length", "2 * message AS step"),
        *(
            "nvl(2 * sibling + 1, nullif(2 * parent, 0)) AS back",
            "1L AS entered",
            "1L AS open",
        ),
    )
    last_children = tree.groupBy("thread", F.col("parent").alias("message")).agg(
        F.max("message").alias("child")
    )
    with_last_child = tree.join(last_children, ["thread", "message"], "left")
    return entry_steps.union(
        with_last_child.selectExpr(
            "thread",
            "length",
            "2 * message + 1",
            "nvl(2 * child + 1, 2 * message)",
            "0L",
            "-1L",
        )
    )


def _pointer_jump(steps: DataFrame) -> DataFrame:
    """Double the range covered by each step's partial sums. Steps that have reached the start get no join match."""
    predecessors = steps.selectExpr(
        "thread", "step AS target", "struct(back, entered, open) AS earlier"
    )
    joined = steps.withColumn("target", F.expr("nvl(back, -step)")).join(
        predecessors, ["thread", "target"], "left"
    )
    return joined.selectExpr(
        *("thread", "length", "step", "earlier.back AS back"),
        *(
            "entered + nvl(earlier.entered, 0) AS entered",
            "open + nvl(earlier.open, 0) AS open",
        ),
    )
