"""Read CSV files from a staging folder as numbered lines and validate them against the declared schemas.

Each file is stored under its table's name (``task_log/monday.csv``) and has one header line followed by one record per
line. Spark's CSV reader cannot report why a line is invalid, accepts only one null marker and drops blank lines, so
lines are read as text and parsed with column expressions.

A file is identified by its path relative to the staging folder. A producer whose file names are not valid in a path may
stage them under other names and map ``staged_name`` to ``file_name`` in a ``file_names.parquet`` table in that folder.
"""

import re
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from taktline.operators.joins import broadcast_if_small
from taktline.session import materialize
from taktline.sources.folder import Folder
from taktline.sources.plant import read_parquet
from taktline.sources.schemas import Field, Table

# Field values that are parsed as null, whether quoted or not.
NULL_TEXTS = ("", "NULL", "null")

NAME_TABLE = "file_names.parquet"

# Spark's file listing skips files and directories with these prefixes.
_HIDDEN_PREFIX_PATTERN = "[_.]"
_QUOTED_FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+"'
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?\z"


class StagedBatch(NamedTuple):
    """Parsed records and per-file row counts for one table's staged files."""

    records: DataFrame
    """Same as the output of ``validate_lines``, except that only invalid lines retain their ``line_text``."""
    files: DataFrame
    """``(file_name, table_name, rows_loaded, rows_rejected)``, including header-only files."""


def _relative_file_path(folder: Folder) -> Column:
    path = F.expr(
        "url_decode(replace(regexp_replace(_metadata.file_path, '^[^/]*(//[^/]*)?', ''), '+', '%2B'))"
    )
    return F.substr(path, F.lit(len(folder.absolute_path().rstrip("/")) + 2))


def _scan(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str], name_col: Column
) -> DataFrame:
    return reader.text(paths, lineSep="\n", recursiveFileLookup=True).select(
        name_col.alias("staged_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.expr(
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text"
        ),
    )


def read_visible_lines(
    reader: DataFrameReader | DataStreamReader, staging: Folder, table: Table
) -> DataFrame:
    """Read the lines of a table's non-hidden files, each with its ``staged_name`` and ``split``."""
    table_dir = staging / table.name
    text = _scan(
        reader,
        table_dir.path if table_dir.exists() else [],
        _relative_file_path(staging),
    )
    return text.where(~F.col("staged_name").rlike(f"/{_HIDDEN_PREFIX_PATTERN}"))


def list_hidden_files(staging: Folder, table: Table) -> list[str]:
    """List the table's files that Spark treats as hidden, as paths relative to the staging folder."""
    return [
        f"{table.name}/{name}"
        for name in (staging / table.name).files_through(f"{_HIDDEN_PREFIX_PATTERN}*")
    ]


def read_hidden_lines(staging: Folder, staged_names: list[str]) -> DataFrame:
    """Read the lines of hidden files, returning the same columns as ``read_visible_lines``.

    Tasks read the files in place through non-hidden links in a Hadoop ViewFs mount table. Each link name is the
    hex-encoded file path plus the file extension, from which Spark infers the compression codec.
    """
    mount_table = uuid.uuid4().hex
    reader = staging.spark.read.option("fs.viewfs.enable.inner.cache", False)
    links = []
    for name in staged_names:
        link = name.encode().hex() + re.search(r"(\.\w+)?\Z", name, re.ASCII)[0]
        reader = reader.option(
            f"fs.viewfs.mounttable.{mount_table}.link./{link}",
            (staging / name).escaped_uri(),
        )
        links.append(f"viewfs://{mount_table}/{link}")
    return _scan(
        reader,
        links,
        F.expr("string(unhex(substring_index(_metadata.file_name, '.', 1)))"),
    )


def build_staged_batch(
    text: DataFrame, staging: Folder, table: Table, skip: DataFrame | None = None
) -> StagedBatch:
    """Validate and number the lines of ``text``, excluding files whose ``file_name`` is in ``skip``.

    The text is read and parsed once. Each input split is read sequentially by one task, so a line's number is its
    position in the split plus the line count of the preceding splits. Files of any size can therefore be read in
    parallel, and only the per-split statistics need sorting.
    """
    parsed_df = _parse_lines(
        text.withColumn("position", F.monotonically_increasing_id()), table
    )
    lines_df = materialize(
        parsed_df.withColumn("line_text", F.expr("if(reason IS NULL, NULL, line_text)"))
    )

    def count_excluding_header(condition: str) -> Column:
        return F.expr(
            f"count_if({condition}) - int(split = 0 AND min_by({condition}, position))"
        )

    preceding_splits = (
        Window.partitionBy("staged_name")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    splits_df = (
        lines_df.groupBy("staged_name", "split")
        .agg(
            F.min("position").alias("first"),
            F.count("*").alias("lines"),
            count_excluding_header("reason IS NULL").alias("good"),
            count_excluding_header("nvl(line_text != '', false)").alias("bad"),
        )
        .withColumn(
            "offset",
            F.coalesce(F.sum("lines").over(preceding_splits), F.lit(0))
            + 1
            - F.col("first"),
        )
    )
    splits_df = _with_file_name(splits_df, staging)
    splits_df = materialize(
        splits_df if skip is None else splits_df.join(skip, "file_name", "left_anti")
    )
    numbered_df = lines_df.join(
        broadcast_if_small(splits_df), ["staged_name", "split"]
    ).selectExpr(
        "file_name",
        "position + offset AS line_no",
        "line_text",
        *table.columns,
        "reason",
    )
    count_exprs = F.sum("good").alias("rows_loaded"), F.sum("bad").alias(
        "rows_rejected"
    )
    return StagedBatch(
        records=numbered_df.where("line_no != 1 AND NOT line_text <=> ''"),
        files=splits_df.groupBy("file_name", F.lit(table.name).alias("table_name")).agg(
            *count_exprs
        ),
    )


def _with_file_name(df: DataFrame, staging: Folder) -> DataFrame:
    if not (staging / NAME_TABLE).exists():
        return df.withColumn("file_name", F.col("staged_name"))
    names_df = read_parquet(
        staging.spark,
        (staging / NAME_TABLE).path,
        "staged_name string, file_name string",
    ).distinct()
    return df.join(names_df, "staged_name", "left").withColumn(
        "file_name", F.coalesce("file_name", "staged_name")
    )


def read_delivery(staging: Folder, table: Table) -> StagedBatch:
    """Read all of a table's currently staged files, including hidden ones."""
    if not staging.exists():
        raise FileNotFoundError(f"there is no staging folder {staging.path}")
    text = read_visible_lines(staging.spark.read, staging, table)
    hidden = list_hidden_files(staging, table)
    return build_staged_batch(
        text.union(read_hidden_lines(staging, hidden)) if hidden else text,
        staging,
        table,
    )


def _split_fields_sql() -> str:
    """Build SQL that splits a line into unquoted fields. Most lines have no quotes and skip the regex extraction."""
    unquote_sql = rf"""if(f RLIKE r'\A{_QUOTED_FIELD_PATTERN}\z', replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    extract_sql = f"transform(regexp_extract_all(concat(line_text, ','), '({_QUOTED_FIELD_PATTERN}|[^,]*),'), f -> {unquote_sql})"
    return f"""if(contains(line_text, '"'), {extract_sql}, split(line_text, ','))"""


def _cast_field_sql(field: Field, text: str) -> str:
    """Build SQL that casts the raw column ``text`` to the field's type. Null or malformed input yields null."""
    if field.kind == "date":
        return f"if({text} RLIKE r'{_DATE_PATTERN}', try_cast({text} AS DATE), NULL)"
    if field.kind == "time":
        seconds_sql = f"int(substr({text}, 1, 2)) * 3600 + int(substr({text}, 4, 2)) * 60 + int(substr({text}, 7, 2))"
        return f"if({text} RLIKE r'{_TIME_PATTERN}', {seconds_sql}, NULL)"
    return text


def _rule_violation_sql(field: Field, text: str) -> str:
    """Build SQL that returns the validation rule a field violates, or null if it is valid.

    ``text`` names the raw string column and ``field.name`` names the typed column.
    """
    rules = {
        f"{text} IS NULL": "'not_null'" if field.required else "NULL",
        f"{field.name} IS NULL": "'bad_format'",
    }
    if field.length:
        rules[f"length({text}) > {field.length}"] = "'too_long'"
    return f"CASE {' '.join(f'WHEN {condition} THEN {rule}' for condition, rule in rules.items())} END"


def _parse_lines(lines_df: DataFrame, table: Table) -> DataFrame:
    """Parse ``line_text``, adding the table's typed columns and the rejection ``reason``."""
    raw_cols = {field: f"_{field.name}" for field in table.fields}
    violations_sql = ", ".join(
        f"'{field.name}:' || {_rule_violation_sql(field, col)}"
        for field, col in raw_cols.items()
    )
    reason_sql = f"if(size(fields) = {len(raw_cols)}, nullif(concat_ws(',', {violations_sql}), ''), '*:field_count')"
    return (
        lines_df.selectExpr("*", f"{_split_fields_sql()} AS fields")
        .selectExpr("*", *(f"get(fields, {i}) AS _{i}" for i in range(len(raw_cols))))
        .selectExpr(
            "*",
            *(
                f"if(_{i} IN {NULL_TEXTS}, NULL, _{i}) AS {col}"
                for i, col in enumerate(raw_cols.values())
            ),
        )
        .selectExpr(
            "*",
            *(
                f"{_cast_field_sql(field, col)} AS {field.name}"
                for field, col in raw_cols.items()
            ),
        )
        # The generator blocks predicate pushdown. Without it, a filter on the reason would re-parse the line for
        # every field reference.
        .selectExpr(
            *lines_df.columns, *table.columns, f"explode(array({reason_sql})) AS reason"
        )
    )


def validate_lines(lines_df: DataFrame, table: Table) -> DataFrame:
    """Parse and validate one table's lines, adding its typed columns and a ``reason`` that is null for valid lines.

    The reason lists every ``column:rule`` that the line violates, or is ``*:field_count``. Headers and empty lines are
    skipped.
    """
    is_table_record = F.col("file_name").startswith(f"{table.name}/") & F.expr(
        "line_no != 1 AND line_text != ''"
    )
    return _parse_lines(
        lines_df.where(is_table_record).select("file_name", "line_no", "line_text"),
        table,
    )


def get_valid_records(checked: DataFrame) -> DataFrame:
    return checked.where("reason IS NULL").drop("line_text", "reason")


def rejected(checked: DataFrame) -> DataFrame:
    return checked.where("reason IS NOT NULL").select(
        "file_name", "line_no", "line_text", "reason"
    )
