"""Reachability in a directed graph that may contain cycles."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from taktline.session import materialize


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return ``(source, target, depth)`` for every pair connected by a path of ``(source, target)`` edges.

    ``depth`` is the shortest path length. A node on a cycle is reachable from itself. Each iteration self-joins the
    known paths, doubling the search depth, so a chain of n nodes takes about log2(n) iterations.
    """
    paths = edges.selectExpr("source", "target", "1 AS depth")
    search_depth = 1
    while True:
        # Any longer shortest path has a prefix of exactly search_depth edges, so only those paths need extending.
        frontier = paths.where(F.col("depth") == search_depth).selectExpr(
            "source", "target AS via"
        )
        suffixes = paths.selectExpr(
            "source AS via", "target", f"depth + {search_depth} AS depth"
        )
        extended_paths = frontier.join(suffixes, "via").drop("via")
        shortest = (
            paths.unionByName(extended_paths)
            .groupBy("source", "target")
            .agg(F.min("depth").alias("depth"))
        )
        depth_observation = Observation()
        paths = materialize(
            shortest.observe(depth_observation, F.max("depth").alias("depth"))
        )
        search_depth *= 2
        if (depth_observation.get.get("depth") or 0) < search_depth:
            return paths
