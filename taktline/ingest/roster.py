"""Upsert staged employee files into the employee table, keeping one row per employee."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.session import materialize
from taktline.sources.folder import Folder
from taktline.sources.schemas import EMPLOYEE
from taktline.sources.staging import get_valid_records, read_delivery, rejected
from taktline.sources.warehouse import LINE_KEY, Warehouse


def merge_roster(warehouse: Warehouse, staging_dir: str) -> DataFrame:
    """Upsert the staged employee files, and return every employee with the ``outcome`` of this merge.

    Each employee's last valid record, ordered by file name and line number, replaces the entire existing row
    (``updated``, or ``unchanged`` if identical) or adds a new one (``inserted``). Invalid lines are written to
    ``rejected_lines``. Duplicate IDs left by a bulk load are deduplicated using the same ordering.
    """
    table = warehouse.tables[EMPLOYEE.name]
    table.recover()
    records_df = read_delivery(Folder(warehouse.spark, staging_dir), EMPLOYEE).records
    warehouse.rejected_lines.append(
        rejected(records_df), unless_stored=[*LINE_KEY, "line_text"]
    )

    record = F.struct(*LINE_KEY, F.struct(*EMPLOYEE.columns).alias("fields"))
    staged_df = (
        get_valid_records(records_df)
        .groupBy("employee_id")
        .agg(F.max(record).alias("staged"))
    )
    stored_df = table.read().groupBy("employee_id").agg(F.max(record).alias("stored"))
    outcome_expr = """CASE
        WHEN stored IS NULL THEN 'inserted'
        WHEN staged IS NULL OR staged.fields <=> stored.fields THEN 'unchanged'
        ELSE 'updated'
    END AS outcome"""
    merged_df = materialize(
        stored_df.join(staged_df, "employee_id", "full")
        .selectExpr(outcome_expr, "if(outcome = 'unchanged', stored, staged) AS kept")
        .select("kept.fields.*", "outcome", *(f"kept.{name}" for name in LINE_KEY))
    )
    table.rewrite(merged_df)
    return merged_df.drop(*LINE_KEY)
