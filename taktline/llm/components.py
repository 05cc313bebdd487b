"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.llm.tasks import settle
from taktline.operators.joins import lookup


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, the smallest reachable node, from a two-column edge list.

    The smallest node of each component is omitted from the result. The number of iterations is logarithmic in the size
    of the largest component. Neighbours are aggregated with ``min`` and never collected, so node degree is unlimited.
    """
    node_cols = pairs.columns
    edges = pairs.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    ).where("high > low")
    edges = settle(edges.distinct())
    while not _is_star_forest(edges):
        edges = _small_star_step(_large_star_step(edges))
    return edges.selectExpr("high AS node", "low AS component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that has a smaller neighbour has no other neighbour."""
    nodes = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        not nodes.groupBy("node")
        .agg(F.expr("bool_or(is_high) AND count(*) > 1 AS open"))
        .where("open")
        .count()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup(
        edges, _min_neighbours(edges).withColumnRenamed("high", "low"), ["low"], "left"
    )
    return settle(joined.selectExpr("high", "nvl(smallest, low) AS low").distinct())


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    joined = lookup(edges, _min_neighbours(edges), ["high"])
    return settle(
        joined.selectExpr(
            "if(low = smallest, high, low) AS high", "smallest AS low"
        ).distinct()
    )
