"""Audit schema constraints that Parquet does not enforce: required fields, lengths, unique keys and foreign keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taktline.operators.repeats import copies_on_suspect_bikes, count_duplicates
from taktline.operators.stacking import union_by_name, union_with_label
from taktline.sources.plant import Plant
from taktline.sources.schemas import BASE_TABLES, TASK_LOG, Table
from taktline.sources.staging import validate_lines

# Each entry is (child table, foreign key column, parent table).
FOREIGN_KEYS = (
    ("employee", "department_id", "department"),
    ("task_log", "task_id", "assembly_task"),
    ("task_log", "employee_id", "employee"),
)


def csv_column_audit(lines_df: DataFrame) -> DataFrame:
    """Count violations of each rule in staged ``(file_name, line_no, line_text)`` rows before loading."""
    reasons = {
        name: validate_lines(lines_df, table).select("reason")
        for name, table in BASE_TABLES.items()
    }
    return (
        union_with_label("table_name", reasons)
        .selectExpr("table_name", "explode(split(reason, ',')) AS fault")
        .selectExpr(
            "table_name",
            "split_part(fault, ':', 1) AS column_name",
            "split_part(fault, ':', 2) AS rule_name",
        )
        .groupBy("table_name", "column_name", "rule_name")
        .agg(F.count("*").alias("violations"))
    )


def column_audit(plant: Plant) -> DataFrame:
    """Count violations of each not-null and length rule in already typed tables, including zero counts."""

    def count_violations(table: Table) -> DataFrame:
        rules = [
            (field.name, "not_null", f"{field.name} IS NULL")
            for field in table.fields
            if field.required
        ]
        rules += [
            (f.name, "too_long", f"length({f.name}) > {f.length}")
            for f in table.fields
            if f.length
        ]
        count_exprs = ", ".join(
            f"struct('{column}' AS column_name, '{rule}' AS rule_name, count_if({condition}) AS violations)"
            for column, rule, condition in rules
        )
        return (
            plant.table(table.name)
            .selectExpr(f"array({count_exprs}) AS counts")
            .select(F.inline("counts"))
        )

    return union_with_label(
        "table_name",
        {name: count_violations(table) for name, table in BASE_TABLES.items()},
    )


def _key_columns(key: Sequence[str]) -> list[Column]:
    return [
        F.col(key[0]).alias("key_a"),
        (F.col(key[1]) if len(key) > 1 else F.lit("")).alias("key_b"),
    ]


def repeated_primary_keys(plant: Plant) -> DataFrame:
    """Return the duplicate primary key values in each base table."""

    def count_rows_per_key(table: Table) -> DataFrame:
        keys_df = plant.table(table.name).select(*table.key)
        counts_df = (
            copies_on_suspect_bikes(keys_df)
            if table is TASK_LOG
            else count_duplicates(keys_df)
        )
        return counts_df.select(
            *_key_columns(table.key), F.col("copies").alias("n_rows")
        )

    duplicates = {
        name: count_rows_per_key(table).where("n_rows > 1")
        for name, table in BASE_TABLES.items()
    }
    return union_with_label("table_name", duplicates)


def key_audit(plant: Plant) -> DataFrame:
    """Find duplicate emails and tasks logged more than once for the same bike.

    A single distinct row indicates redelivery; several indicate rework. Exact duplicates are counted before grouping
    by key, so neither aggregation has a hot key.
    """

    def count_rows_per_key(distinct_df: DataFrame, key: Sequence[str]) -> DataFrame:
        grouped = distinct_df.groupBy(*_key_columns(key))
        return grouped.agg(
            F.sum("copies").alias("n_rows"), F.count("*").alias("n_distinct_rows")
        )

    key_counts = {
        "task_log": count_rows_per_key(
            copies_on_suspect_bikes(plant.log), TASK_LOG.key
        ),
        "employee": count_rows_per_key(count_duplicates(plant.employees), ["email"]),
    }
    return union_with_label("table_name", key_counts).where("n_rows > 1")


def orphan_audit(plant: Plant) -> DataFrame:
    """Return foreign key values with no parent row, and how many rows each one drops from joined reports."""

    def find_orphans(child: str, column: str, parent: str) -> DataFrame:
        child_keys_df = (
            plant.table(child)
            .groupBy(F.col(column).alias("missing_id"))
            .agg(F.count("*").alias("n_rows"))
        )
        parent_keys_df = plant.table(parent).select(
            F.col(BASE_TABLES[parent].key[0]).alias("missing_id")
        )
        orphans_df = child_keys_df.where("missing_id IS NOT NULL").join(
            parent_keys_df, "missing_id", "left_anti"
        )
        return orphans_df.select(
            F.lit(child).alias("table_name"), F.lit(column).alias("column_name"), "*"
        )

    return union_by_name(find_orphans(*foreign_key) for foreign_key in FOREIGN_KEYS)
