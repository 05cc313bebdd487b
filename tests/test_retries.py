"""Tests that multi-step jobs produce the same results when Spark tasks fail midway and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from taktline.ingest.audit import key_audit
from taktline.ingest.feed import merge_feed
from taktline.reports.departments import worst_department_employees
from taktline.semantic.cube import task_facts
from taktline.sources.warehouse import Warehouse
from tests.support import rows_of


def unreliable(rows: DataFrame) -> DataFrame:
    """Return the same rows, but make each Spark task fail its first attempt after emitting all of its output."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of a task")

    return rows.repartition(2, "bike_unit_id").mapInArrow(
        fail_first_attempt, rows.schema
    )


@pytest.fixture(autouse=True)
def quiet(spark):
    spark.sparkContext.setLogLevel("OFF")
    yield
    spark.sparkContext.setLogLevel("ERROR")


@pytest.mark.parametrize("report", [worst_department_employees, task_facts, key_audit])
def test_reports_are_unaffected_by_task_retries(odd_plant, like_a_cluster, report):
    assert rows_of(report(odd_plant.with_log(unreliable(odd_plant.log)))) == rows_of(
        report(odd_plant)
    )


def test_writes_are_unaffected_by_task_retries(spark, odd_plant, tmp_path):
    def append_and_merge(name: str, transform) -> list[tuple]:
        warehouse = Warehouse(spark, str(tmp_path / name))
        warehouse.log.append(transform(odd_plant.log))
        merge_feed(warehouse, transform(odd_plant.table("task_feed")))
        return rows_of(warehouse.log.read())

    assert append_and_merge("unreliable", unreliable) == append_and_merge(
        "sound", lambda rows: rows
    )
