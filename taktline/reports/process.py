"""Assembly order and task dependencies, parsed from each task's free-text precedence field."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.operators.graph import shortest_paths
from taktline.operators.joins import task_names, with_task_name
from taktline.operators.ranking import position
from taktline.sources.plant import Plant


def precedence_edges(plant: Plant) -> DataFrame:
    """Return a ``(task_id, prerequisite_id)`` edge for each direct prerequisite.

    IDs are parsed from the precedence text before the first parenthesis, as in ``T4 and T8 (cables first)``. Tokens
    that do not match another task's ID are ignored.
    """
    tokens = F.expr(
        "array_distinct(regexp_extract_all(substring_index(precedence, '(', 1), '[A-Za-z0-9]+', 0))"
    )
    candidates_df = plant.tasks.select(
        "task_id", F.explode(tokens).alias("prerequisite_id")
    ).where("prerequisite_id != task_id")
    edges_df = candidates_df.join(
        plant.tasks.selectExpr("task_id AS prerequisite_id"),
        "prerequisite_id",
        "left_semi",
    )
    return edges_df.select("task_id", "prerequisite_id")


def transitive_dependencies(plant: Plant) -> DataFrame:
    """Return the transitive closure as ``(task_id, prerequisite_id, depth)``; a task in a cycle depends on itself."""
    paths_df = shortest_paths(precedence_edges(plant).toDF("source", "target"))
    return paths_df.selectExpr(
        "source AS task_id", "target AS prerequisite_id", "depth"
    )


def process_steps(plant: Plant) -> DataFrame:
    """Return tasks and their direct prerequisites, both sorted by task number (T2 before T10)."""
    task_number = F.expr(
        r"try_cast(regexp_extract(task_id, r'\AT([0-9]+)\z') AS DECIMAL(38, 0))"
    )
    steps_df = plant.tasks.withColumn(
        "step_no", position([task_number.asc_nulls_last(), "task_id"])
    )
    prerequisites_df = (
        precedence_edges(plant)
        .join(
            steps_df.selectExpr("task_id AS prerequisite_id", "step_no"),
            "prerequisite_id",
        )
        .groupBy("task_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("step_no", "prerequisite_id"))).alias(
                "earlier"
            )
        )
    )
    return (
        steps_df.join(prerequisites_df, "task_id", "left")
        .orderBy("step_no")
        .selectExpr(
            "task_id",
            "step_no",
            "description AS task_name",
            "precedence",
            "concat_ws(',', earlier.prerequisite_id) AS prerequisites",
        )
    )


def task_prerequisites(plant: Plant) -> DataFrame:
    """Return each task's direct and indirect prerequisites, with the shortest path length as ``depth``."""
    dependencies_df = transitive_dependencies(plant).where("task_id != prerequisite_id")
    names_df = task_names(plant).toDF("prerequisite_id", "prerequisite_name")
    enriched_df = with_task_name(dependencies_df, plant).join(
        names_df, "prerequisite_id"
    )
    return enriched_df.select(
        "task_id", "prerequisite_id", "task_name", "prerequisite_name", "depth"
    )


def parallel_tasks(plant: Plant) -> DataFrame:
    """Return pairs of tasks where neither depends on the other.

    Each task is paired only with those that sort before it, so every candidate pair is a dependency or an output row.
    """
    numbered_df = task_names(plant).withColumn("number", position(["task_id"]))
    task_a_df = numbered_df.toDF("task_a", "name_a", "number")
    task_b_df = numbered_df.where("number > 1").selectExpr(
        "task_id AS task_b",
        "task_name AS name_b",
        "explode(sequence(1, number - 1)) AS number",
    )
    dependent_pairs_df = transitive_dependencies(plant).selectExpr(
        "least(task_id, prerequisite_id) AS task_a",
        "greatest(task_id, prerequisite_id) AS task_b",
    )
    independent_pairs_df = task_b_df.join(task_a_df, "number").join(
        dependent_pairs_df, ["task_a", "task_b"], "left_anti"
    )
    return independent_pairs_df.select("task_a", "task_b", "name_a", "name_b")
