"""Test that every job with a SQL definition exactly matches the result of running that SQL in DuckDB."""

import inspect

import pytest

from taktline.catalog import JOBS
from taktline.plans import alerts, departments, forecasts, questions, semantic
from tests.support import assert_matches_sql, run_sql

# Map each job to the SQL constant named after it, e.g. ``KEY_AUDIT_SQL`` for ``key_audit``.
SQL_BY_JOB = {
    name: getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None)
    for name, job in JOBS.items()
}


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "name", [name for name, statement in SQL_BY_JOB.items() if statement]
)
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(JOBS[name](spark, data_dir), SQL_BY_JOB[name], data_dir)


def test_analyst_query_matches_in_spark_and_duckdb(spark, data_dir):
    assert_matches_sql(
        semantic.readonly_sql_answer(spark, data_dir), semantic.LATE_TASKS_SQL, data_dir
    )


def test_health_check_tiers(spark, data_dir):
    tiers_df = alerts.health_check(spark, data_dir).drop("entity_name", "suggestion")
    assert_matches_sql(tiers_df, alerts.HEALTH_TIERS_SQL, data_dir)


def test_health_findings_evidence(spark, data_dir):
    evidence_df = alerts.health_findings_evidence(spark, data_dir).drop("suggestion")
    assert_matches_sql(evidence_df, alerts.FINDING_FIGURES_SQL, data_dir)


def test_extreme_answer_flags(spark, data_dir):
    assert_matches_sql(
        questions.extreme_answer_flags(spark, data_dir).drop("note"),
        questions.ANSWER_FLAGS_SQL,
        data_dir,
    )


def test_models_are_trained_on_full_series(spark, data_dir):
    models_df = forecasts.forecast_models_train(spark, data_dir)
    assert models_df.where("fitted = (fit_rmse IS NULL)").isEmpty()
    assert_matches_sql(
        models_df.drop("fit_rmse"), forecasts.TRAINING_DATA_SQL, data_dir
    )


def test_approx_distinct_counts_are_close_to_exact_counts(spark, data_dir):
    expected = {
        tuple(row.values())[:3]: row
        for row in run_sql(departments.BIKES_HANDLED_SQL, data_dir).to_pylist()
    }
    estimates = {
        row[:3]: row
        for row in departments.approx_bikes_handled(spark, data_dir).collect()
    }
    assert estimates.keys() == expected.keys()
    for key, row in estimates.items():
        assert row.tasks_logged == expected[key]["tasks_logged"]
        assert row.approx_bikes == pytest.approx(expected[key]["bikes"], rel=0.03)
        assert row.approx_employees == pytest.approx(
            expected[key]["employees"], rel=0.03
        )
