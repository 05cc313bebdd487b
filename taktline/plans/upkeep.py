"""Jobs for data quality audits and incremental updates from the live feed."""

from pyspark.sql import DataFrame, SparkSession

from taktline.ingest import audit
from taktline.ingest.feed import DurationSeries, merge_feed
from taktline.plans import sql_parts as sql
from taktline.session import new_scratch_folder
from taktline.sources.folder import Folder
from taktline.sources.plant import Plant, read_table
from taktline.sources.schemas import BASE_TABLES, TASK_LOG
from taktline.sources.warehouse import Warehouse


def csv_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count schema violations in the staged CSV lines."""
    return audit.csv_column_audit(read_table(spark, data_dir, "staged_csv"))


_DECLARED = ", ".join(
    f"('{table.name}', {len(table.fields)}, {position}, "
    f"'{field.name}', '{field.kind}', {field.length or 'NULL'}, {field.required})"
    for table in BASE_TABLES.values()
    for position, field in enumerate(table.fields, start=1)
)

# CTEs that parse each staged record into fields and list its rule violations.
STAGED_RECORDS_SQL = rf"""
WITH declared(table_name, width, place, column_name, kind, longest, required) AS (VALUES {_DECLARED}),
records AS (
    SELECT file_name, line_no, regexp_extract(file_name, '^([^/]*)/', 1) AS table_name,
           [if(f IN ('', 'NULL', 'null'), NULL, f) FOR f IN
               [if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw)
                FOR raw IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]] AS fields
    FROM staged_csv WHERE line_no != 1 AND line_text != ''
), faults AS (
    SELECT DISTINCT file_name, line_no, table_name, if(len(fields) = width, column_name, '*') AS column_name,
        CASE WHEN len(fields) != width THEN 'field_count'
             WHEN fields[place] IS NULL THEN if(required, 'not_null', NULL)
             WHEN length(fields[place]) > longest THEN 'too_long'
             WHEN kind = 'date' AND fields[place] IS DISTINCT FROM strftime(try_cast(fields[place] AS DATE), '%Y-%m-%d')
                 THEN 'bad_format'
             WHEN kind = 'time' AND NOT regexp_full_match(fields[place], '([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?')
                 THEN 'bad_format'
        END AS rule_name
    FROM records JOIN declared USING (table_name) WHERE rule_name IS NOT NULL
)
"""
CSV_COLUMN_AUDIT_SQL = f"""{STAGED_RECORDS_SQL}
SELECT table_name, column_name, rule_name, count(*) AS violations FROM faults GROUP BY ALL
"""


def column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each not-null and length constraint in the typed base tables."""
    return audit.column_audit(Plant.read(spark, data_dir))


COLUMN_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table.name}' AS table_name, '{field.name}' AS column_name, '{rule}' AS rule_name,
               count(*) AS violations
        FROM {table.name} WHERE {violation_condition}"""
    for table in BASE_TABLES.values()
    for field in table.fields
    for rule, applies, violation_condition in (
        ("not_null", field.required, f"{field.name} IS NULL"),
        ("too_long", field.length, f"length({field.name}) > {field.length}"),
    )
    if applies
)


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate emails and (bike, task) keys, distinguishing exact duplicate rows from rework."""
    return audit.key_audit(Plant.read(spark, data_dir))


KEY_AUDIT_SQL = """
SELECT 'task_log' AS table_name, bike_unit_id AS key_a, task_id AS key_b, count(*) AS n_rows,
       count(DISTINCT task_log) AS n_distinct_rows
FROM task_log GROUP BY key_a, key_b HAVING count(*) > 1
UNION ALL
SELECT 'employee', email, '', count(*), count(DISTINCT employee) FROM employee GROUP BY email HAVING count(*) > 1
"""


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values that have no parent row."""
    return audit.orphan_audit(Plant.read(spark, data_dir))


ORPHAN_AUDIT_SQL = """
SELECT *, count(*) AS n_rows FROM (
    SELECT 'employee' AS table_name, 'department_id' AS column_name, department_id AS missing_id
    FROM employee ANTI JOIN department ON dept_id = department_id WHERE department_id IS NOT NULL
    UNION ALL SELECT 'task_log', 'task_id', task_id FROM task_log ANTI JOIN assembly_task USING (task_id)
    UNION ALL SELECT 'task_log', 'employee_id', employee_id FROM task_log ANTI JOIN employee USING (employee_id)
) GROUP BY ALL
"""


def task_log_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a scratch copy of the task log and return every row with its ``origin``."""
    plant = Plant.read(spark, data_dir)
    warehouse = Warehouse(spark, new_scratch_folder(spark, "warehouse"))
    warehouse.copy_from(plant, TASK_LOG.name)
    merge_feed(warehouse, plant.table("task_feed"))
    return (
        warehouse.log.read()
        .select(*TASK_LOG.columns, "origin")
        .fillna("kept", "origin")
    )


TASK_LOG_UPSERT_SQL = f"""
SELECT *, 'kept' AS origin FROM task_log ANTI JOIN task_feed USING ({sql.EXECUTION_KEY})
UNION ALL BY NAME
SELECT * EXCLUDE (report_id, reported_at), 'replaced' AS origin
FROM {sql.LATEST_REPORTS} SEMI JOIN task_log USING ({sql.EXECUTION_KEY})
UNION ALL BY NAME
SELECT * EXCLUDE (report_id, reported_at), 'inserted' AS origin
FROM {sql.LATEST_REPORTS} ANTI JOIN task_log USING ({sql.EXECUTION_KEY})
"""


def series_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily duration series from the log, then incrementally refresh the points affected by the feed."""
    plant = Plant.read(spark, data_dir)
    series = DurationSeries(Folder(spark, new_scratch_folder(spark, "series")))
    series.build(plant.log)
    series.refresh(plant.log, plant.table("task_feed"))
    return series.read()


SERIES_INCREMENTAL_REFRESH_SQL = f"""
SELECT task_date AS ds, task_id AS series_id, count(*) AS tasks_logged, {sql.AVG_EXACT_DURATION} AS y,
       bool_or(origin != 'kept') AS refreshed
FROM ({TASK_LOG_UPSERT_SQL}) GROUP BY ds, series_id
"""
