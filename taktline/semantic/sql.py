"""Read-only SQL over the plant's tables, facts and series."""

from contextlib import suppress
from datetime import date

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession

from taktline.reports.series import SERIES, register_series_view
from taktline.semantic.cube import task_facts
from taktline.sources.plant import Plant
from taktline.sources.schemas import BASE_TABLES

FACT_VIEW = "task_facts"


class StatementError(ValueError):
    """A SQL statement is invalid or not allowed. No changes were made."""


def register_fact_view(plant: Plant, as_of: date | None = None) -> DataFrame:
    """Register the fact table as the ``task_facts`` temp view and return it."""
    facts = task_facts(plant, as_of)
    facts.createOrReplaceTempView(FACT_VIEW)
    return facts


def register_views(plant: Plant, as_of: date | None = None) -> None:
    """Register the four base tables, the fact table and the four series as temp views in the plant's session."""
    for name in BASE_TABLES:
        plant.table(name).createOrReplaceTempView(name)
    register_fact_view(plant, as_of)
    for topic in SERIES:
        register_series_view(plant, topic)


def run_select(spark: SparkSession, statement: str) -> DataFrame:
    """Run a single read-only query against the registered views.

    Spark's parser must accept the full text as a single statement, and either the full text or a prefix ending before
    a semicolon as a query. This rejects writes, DDL and SET commands. The check guards against mistakes and is not a
    substitute for storage-level access control.
    """
    try:
        parser = spark._jsparkSession.sessionState().sqlParser()
        parser.parsePlan(statement)
        for end in (index for index, char in enumerate(statement) if char == ";"):
            with suppress(ParseException):
                parser.parseQuery(statement[:end])
                break
        else:
            parser.parseQuery(statement)
        return spark.sql(statement)
    except ParseException as error:
        raise StatementError(
            f"only a single well-formed query is accepted: {error.getMessage()}"
        ) from error
    except AnalysisException as error:
        raise StatementError(error.getMessage()) from error
