"""Jobs for assembly task dependencies and process conformance."""

from pyspark.sql import DataFrame, SparkSession

from taktline.plans import sql_parts as sql
from taktline.reports import conformance, process
from taktline.sources.plant import Plant

_GRAPH = """
WITH RECURSIVE edges AS (
    SELECT t.task_id, p.task_id AS prerequisite_id
    FROM assembly_task t JOIN assembly_task p ON p.task_id != t.task_id
     AND list_contains(regexp_extract_all(split_part(t.precedence, '(', 1), '[A-Za-z0-9]+'), p.task_id)
), walks AS (
    SELECT *, 1 AS depth FROM edges
    UNION
    SELECT w.task_id, e.prerequisite_id, depth + 1 FROM walks w JOIN edges e ON e.task_id = w.prerequisite_id
    WHERE depth < (SELECT count(*) FROM assembly_task)
), paths AS (SELECT task_id, prerequisite_id, min(depth) AS depth FROM walks GROUP BY ALL)
"""


def process_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assembly steps in order, each with its direct prerequisites."""
    return process.process_steps(Plant.read(spark, data_dir))


PROCESS_STEPS_SQL = f"""{_GRAPH}, steps AS (
    SELECT task_id,
           row_number() OVER (
               ORDER BY try_cast(regexp_extract(task_id, '^T([0-9]+)$', 1) AS HUGEINT) NULLS LAST, task_id
           ) AS step_no,
           description AS task_name, precedence
    FROM assembly_task
)
SELECT s.*, coalesce(string_agg(p.task_id, ',' ORDER BY p.step_no), '') AS prerequisites
FROM steps s LEFT JOIN edges e USING (task_id) LEFT JOIN steps p ON p.task_id = e.prerequisite_id GROUP BY ALL
"""


def task_prerequisites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct and transitive prerequisites of each task."""
    return process.task_prerequisites(Plant.read(spark, data_dir))


TASK_PREREQUISITES_SQL = f"""{_GRAPH}
SELECT paths.task_id, prerequisite_id, t.description AS task_name, p.description AS prerequisite_name, depth
FROM paths JOIN assembly_task t USING (task_id) JOIN assembly_task p ON p.task_id = prerequisite_id
WHERE paths.task_id != prerequisite_id
"""


def parallel_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of tasks that can run in parallel."""
    return process.parallel_tasks(Plant.read(spark, data_dir))


PARALLEL_TASKS_SQL = f"""{_GRAPH}
SELECT a.task_id AS task_a, b.task_id AS task_b, a.description AS name_a, b.description AS name_b
FROM assembly_task a JOIN assembly_task b ON a.task_id < b.task_id
ANTI JOIN paths p
  ON least(p.task_id, p.prerequisite_id) = a.task_id AND greatest(p.task_id, p.prerequisite_id) = b.task_id
"""


def precedence_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tasks started on a bike before a direct prerequisite was finished."""
    return conformance.precedence_violations(Plant.read(spark, data_dir))


PRECEDENCE_VIOLATIONS_SQL = f"""{_GRAPH}, firsts AS (
    SELECT bike_unit_id, task_id, min(task_date + to_seconds(start_time)) AS begun,
           min(task_date + to_seconds(actual_end_time)) AS done
    FROM task_log GROUP BY ALL
)
SELECT t.bike_unit_id, t.task_id, prerequisite_id, task_name,
       CASE WHEN p.begun IS NULL THEN 'missing' WHEN p.done IS NULL THEN 'unfinished' ELSE 'early' END AS reason,
       date_diff('second', t.begun, p.done) AS early_seconds
FROM firsts t JOIN edges USING (task_id) JOIN {sql.TASKS} USING (task_id)
LEFT JOIN firsts p ON p.bike_unit_id = t.bike_unit_id AND p.task_id = prerequisite_id
WHERE p.done IS NULL OR p.done > t.begun
"""


def completed_bikes_missing_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bikes counted as completed despite a missing or unfinished required step."""
    return conformance.completed_bikes_missing_steps(Plant.read(spark, data_dir))


COMPLETED_BIKES_MISSING_STEPS_SQL = f"""{_GRAPH}, required AS (
    SELECT bike_unit_id, prerequisite_id AS task_id, completed_on
    FROM (SELECT bike_unit_id, task_id, min(task_date) AS completed_on FROM task_log WHERE task_id = 'T14' GROUP BY ALL)
    JOIN paths USING (task_id) WHERE prerequisite_id != 'T14'
)
SELECT bike_unit_id, task_id, task_name, completed_on, if(count(task_date) = 0, 'missing', 'unfinished') AS reason
FROM required JOIN {sql.TASKS} USING (task_id) LEFT JOIN task_log USING (bike_unit_id, task_id)
GROUP BY bike_unit_id, task_id, task_name, completed_on HAVING count(actual_end_time) = 0
"""


def bike_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the working time that running independent tasks in parallel could save on each completed bike."""
    return conformance.bike_critical_path(Plant.read(spark, data_dir))


BIKE_CRITICAL_PATH_SQL = f"""{_GRAPH}, route AS (
    SELECT task_id FROM assembly_task WHERE task_id = 'T14' UNION SELECT prerequisite_id FROM paths
    WHERE task_id = 'T14'
), chains AS (
    SELECT [task_id] AS chain FROM route
    WHERE task_id = 'T14' AND NOT EXISTS (FROM paths JOIN route USING (task_id) WHERE task_id = prerequisite_id)
    UNION ALL
    SELECT list_append(chain, prerequisite_id) FROM chains JOIN edges ON task_id = chain[-1]
), weights AS (
    SELECT bike_unit_id, task_id, sum(greatest(actual_end_time - start_time, 0)) AS seconds
    FROM (SELECT DISTINCT * FROM task_log) JOIN route USING (task_id) GROUP BY ALL
), totals AS (
    SELECT bike_unit_id, sum(seconds)::BIGINT AS work_seconds FROM weights GROUP BY ALL HAVING bool_or(task_id = 'T14')
), lengths AS (
    SELECT bike_unit_id, chain, sum(seconds)::BIGINT AS seconds
    FROM weights JOIN (SELECT chain, unnest(chain) AS task_id FROM chains) USING (task_id) GROUP BY ALL
)
SELECT bike_unit_id, work_seconds, max(seconds) AS critical_seconds, work_seconds - max(seconds) AS saving_seconds
FROM totals JOIN lengths USING (bike_unit_id) GROUP BY bike_unit_id, work_seconds
"""
