"""Query the semantic model's metrics, grouped by any dimensions."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from taktline.functions.periods import period_start
from taktline.operators.joins import (
    broadcast_if_small,
    in_known_department,
    lookup,
    with_dept_name,
    with_task_name,
)
from taktline.operators.tally import tally_aggregates
from taktline.semantic.model import Metric, SemanticModel, plant_model
from taktline.sources.plant import Plant

# A scalar (equality), a list of values (IN), None (IS NULL), or a function that builds a predicate from the column.
Filter = Any | Sequence[Any] | Callable[[Column], Column]
# Filters keyed by name. Use pairs instead of a mapping to apply several filters to the same name.
Filters = Mapping[str, Filter] | Sequence[tuple[str, Filter]]


def _normalize_filters(filters: Filters) -> list[tuple[str, Filter]]:
    return list(filters.items() if isinstance(filters, Mapping) else filters)


def _build_predicate(column: Column, spec: Filter) -> Column:
    if callable(spec):
        return spec(column)
    if isinstance(spec, (list, tuple, set)):
        return column.isin(list(spec))
    return column.isNull() if spec is None else column == spec


def _build_filtered_facts(
    plant: Plant,
    model: SemanticModel,
    required_attrs: set[str],
    filters: list[tuple[str, Filter]],
) -> DataFrame:
    """Join the log to only the tables needed by ``required_attrs``, add their derived facts and apply the filters."""

    def with_facts_and_filters(df: DataFrame, tables: set[str]) -> DataFrame:
        for name, attribute in model.attributes.items():
            if attribute.expression is not None and attribute.table in tables:
                df = df.withColumn(name, attribute.expression)
        for name, spec in filters:
            if model.attributes[name].table in tables:
                df = df.where(_build_predicate(F.col(name), spec))
        return df

    df = with_facts_and_filters(plant.log, {"task_log"})
    dim_tables = {model.attributes[name].table for name in required_attrs} - {
        "task_log"
    }
    if dim_tables & {"employee", "department"}:
        employees = (
            plant.employees
            if "employee" in dim_tables
            else plant.employees.select("employee_id", "department_id")
        )
        df = lookup(df, employees, ["employee_id"])
    if "department" in dim_tables:
        df = in_known_department(df, plant)
    if "assembly_task" in dim_tables:
        df = df.join(
            broadcast_if_small(
                plant.tasks.withColumnRenamed("description", "task_name")
            ),
            "task_id",
        )
    return with_facts_and_filters(df, dim_tables)


def _exact(metric: Metric) -> Column:
    return (
        F.col(metric.figure) if isinstance(metric.figure, str) else metric.figure.value
    )


def _metric_output_column(metric: Metric, agg_df: DataFrame) -> Column:
    if not isinstance(metric.figure, str):
        return metric.figure.rounded
    is_fractional = isinstance(agg_df.schema[metric.figure].dataType, FractionalType)
    return F.round(metric.figure, 2) if is_fractional else F.col(metric.figure)


def metric_query(
    plant: Plant,
    metrics: Sequence[str],
    by: Sequence[str] = (),
    *,
    grain: str | None = None,
    where: Filters = (),
    having: Filters = (),
    order: Sequence[str] = (),
    limit: int | None = None,
    model: SemanticModel | None = None,
) -> DataFrame:
    """Compute ``metrics`` grouped by the dimensions in ``by`` and, if ``grain`` is set, by calendar period.

    ``where`` filters rows by attribute and ``having`` filters groups by metric. ``order`` lists the result columns to
    sort by, with a leading ``-`` for descending. Filtering and sorting use unrounded values, and ties are broken by the
    dimensions. Synonyms are accepted everywhere; an unknown name raises ``UnknownNameError``. Grouping by task or
    department also adds the corresponding name column.
    """
    model = model or plant_model(plant.line)
    output_metrics = list(
        dict.fromkeys(model.resolve(name, model.metrics) for name in metrics)
    )
    dimensions = list(
        dict.fromkeys(model.resolve(name, model.attributes) for name in by)
    )
    row_filters = [
        (model.resolve(name, model.attributes), spec)
        for name, spec in _normalize_filters(where)
    ]
    group_filters = [
        (model.resolve(name, model.metrics), spec)
        for name, spec in _normalize_filters(having)
    ]
    required_metrics = [
        model.metrics[name] for name in [*output_metrics, *dict(group_filters)]
    ]

    required_attrs = {
        *dimensions,
        *dict(row_filters),
        *(name for metric in required_metrics for name in metric.uses),
    }
    facts_df = _build_filtered_facts(plant, model, required_attrs, row_filters)
    if grain:
        facts_df = facts_df.withColumn(f"{grain}_start", period_start(grain))
        dimensions.append(f"{grain}_start")

    aggregates = {
        name: column.alias(name)
        for metric in required_metrics
        for name, column in metric.aggregates.items()
    }
    agg_df = facts_df.groupBy(*dimensions).agg(
        *tally_aggregates(), *aggregates.values()
    )
    for name, spec in group_filters:
        agg_df = agg_df.where(_build_predicate(_exact(model.metrics[name]), spec))

    labels = []
    for key, label, add_label in (
        ("dept_id", "dept_name", with_dept_name),
        ("task_id", "task_name", with_task_name),
    ):
        if key in dimensions and label not in dimensions:
            agg_df = add_label(agg_df, plant)
            labels.append(label)

    def parse_sort_key(sort_spec: str) -> Column:
        name = model.resolve(
            sort_spec.removeprefix("-"), [*dimensions, *labels, *output_metrics]
        )
        column = _exact(model.metrics[name]) if name in output_metrics else F.col(name)
        return (
            column.desc_nulls_last()
            if sort_spec.startswith("-")
            else column.asc_nulls_last()
        )

    if order or (dimensions and limit is not None):
        agg_df = agg_df.orderBy(*map(parse_sort_key, order), *dimensions)
    result = agg_df.select(
        *dimensions,
        *labels,
        *(
            _metric_output_column(model.metrics[name], agg_df).alias(name)
            for name in output_metrics
        ),
    )
    return result if limit is None else result.limit(limit)
