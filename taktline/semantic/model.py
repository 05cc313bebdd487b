"""Definitions of the attributes, metrics and synonyms available to metric queries."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from taktline.functions import facts
from taktline.functions.exact import StandardDeviation, Ratio
from taktline.functions.metrics import (
    AVG_DELAY_LATE_ONLY,
    AVG_DURATION,
    AVG_VARIANCE,
    DURATION_STDEV,
    ON_TIME_PCT,
    ON_TIME_RATE,
    utilization_pct,
)
from taktline.semantic.synonyms import SYNONYMS
from taktline.sources.schemas import BASE_TABLES, TASK_LOG
from taktline.standards import Line


class UnknownNameError(ValueError):
    """A query used a name that the model does not define."""


@dataclass(frozen=True)
class Attribute:
    """A dimension or row-level fact, defined by its source table and, for derived columns, an expression."""

    table: str = TASK_LOG.name
    expression: Column | None = None


@dataclass(frozen=True)
class Metric:
    """A measure computed per group.

    ``figure`` is an exact expression over the standard log aggregates and ``aggregates``, or the name of one of them.
    """

    figure: Ratio | StandardDeviation | str
    aggregates: Mapping[str, Column] = field(default_factory=dict)
    uses: tuple[str, ...] = ()


@dataclass(frozen=True)
class SemanticModel:
    """An immutable registry of attributes and metrics. Adding a definition returns a new model."""

    attributes: Mapping[str, Attribute]
    metrics: Mapping[str, Metric]
    synonyms: Mapping[str, str]

    def resolve(self, name: str, candidates: Iterable[str]) -> str:
        """Resolve a name or synonym to one of ``candidates``, ignoring case and treating spaces as underscores."""
        candidates = list(candidates)
        normalized = _normalize_name(name)
        resolved = (
            normalized if normalized in candidates else self.synonyms.get(normalized)
        )
        if resolved not in candidates:
            raise UnknownNameError(
                f"unknown name {name!r}; choose from {', '.join(sorted(candidates))}"
            )
        return resolved

    def with_fact(
        self,
        name: str,
        expression: Column | str,
        table: str = TASK_LOG.name,
        synonyms: Iterable[str] = (),
    ) -> SemanticModel:
        """Add a row-level fact, which may reference the log's columns and facts and the columns of ``table``."""
        if table not in BASE_TABLES:
            raise UnknownNameError(
                f"unknown table {table!r}; choose from {', '.join(BASE_TABLES)}"
            )
        new_attributes = {name.lower(): Attribute(table, _column(expression))}
        return replace(
            self._naming(name, synonyms),
            attributes={**self.attributes, **new_attributes},
        )

    def with_metric(
        self,
        name: str,
        aggregate: Column | str,
        uses: Iterable[str] = (),
        synonyms: Iterable[str] = (),
    ) -> SemanticModel:
        """Add an aggregate metric. ``uses`` lists the attributes it requires from tables other than the log."""
        dependencies = tuple(
            self.resolve(attribute_name, self.attributes) for attribute_name in uses
        )
        new_metrics = {
            name.lower(): Metric(
                f"_{name}", {f"_{name}": _column(aggregate)}, dependencies
            )
        }
        return replace(
            self._naming(name, synonyms), metrics={**self.metrics, **new_metrics}
        )

    def _naming(self, name: str, synonyms: Iterable[str]) -> SemanticModel:
        if name.lower() in {*self.attributes, *self.metrics}:
            raise ValueError(f"{name!r} is already defined")
        return replace(
            self,
            synonyms={
                **self.synonyms,
                **{_normalize_name(alias): name.lower() for alias in synonyms},
            },
        )


def _normalize_name(name: str) -> str:
    return "_".join(name.lower().split())


def _column(expression: Column | str) -> Column:
    return F.expr(expression) if isinstance(expression, str) else expression


def plant_model(line: Line = Line(), as_of: date | None = None) -> SemanticModel:
    """Build the default model over the four base tables. Ages are computed at ``as_of``, which defaults to today."""
    employee_cols = (
        "first_name",
        "last_name",
        "email",
        "gender",
        "birthday",
        "department_id",
    )
    attributes = {
        **dict.fromkeys(TASK_LOG.columns, Attribute()),
        **dict.fromkeys(("task_name", "precedence"), Attribute("assembly_task")),
        **dict.fromkeys(employee_cols, Attribute("employee")),
        **dict.fromkeys(("dept_id", "dept_name"), Attribute("department")),
        **{
            name: Attribute(expression=fact) for name, fact in facts.log_facts().items()
        },
        "employee_age": Attribute("employee", facts.employee_age(as_of)),
    }
    extra_aggregates = {
        "distinct_bikes": F.count_distinct("bike_unit_id"),
        "bikes_completed": F.count_distinct(facts.completed_bike(line.final_task)),
        "bike_cycle_time": facts.minutes_between(
            "min(start_time)", "max(actual_end_time)"
        ).cast("int"),
    }
    shift_aggregates = {"shifts": F.count_distinct("employee_id", "task_date")}
    metrics = {
        **{
            name: Metric(name)
            for name in ("tasks_logged", "late_tasks", "max_duration", "max_overrun")
        },
        **{
            name: Metric(name, {name: aggregate})
            for name, aggregate in extra_aggregates.items()
        },
        "avg_duration": Metric(AVG_DURATION),
        "duration_stdev": Metric(DURATION_STDEV),
        "avg_variance": Metric(AVG_VARIANCE),
        "avg_delay_late_only": Metric(AVG_DELAY_LATE_ONLY),
        "on_time_rate": Metric(ON_TIME_RATE),
        "on_time_pct": Metric(ON_TIME_PCT),
        "utilization_pct": Metric(
            utilization_pct(line.shift_minutes, "shifts"), shift_aggregates
        ),
    }
    synonyms = {
        alias: name for name, aliases in SYNONYMS.items() for alias in aliases.split()
    }
    return SemanticModel(attributes, metrics, synonyms)
