"""Report tests covering hand-calculated cases and options that the predefined jobs leave at their defaults."""

import re
from datetime import date

import pytest

from taktline import Line, Plant, Thresholds
from taktline.functions.exact import Ratio
from taktline.plans import departments, process, questions, semantic, series, upkeep
from taktline.reports import conformance, health, production, workforce
from taktline.reports.series import flag_outliers
from tests.odd_plant import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    frame,
    make_log_row,
    make_plant,
    rows_of,
    write_tables,
)


@pytest.mark.parametrize(
    ("limit", "is_maximum", "wanted"),
    [
        (
            90,
            False,
            {
                7649: (True, "CRITICAL"),
                7650: (True, "WARNING"),
                9000: (False, "WARNING"),
                9180: (False, "HEALTHY"),
            },
        ),
        (
            120,
            True,
            {
                11760: (False, "HEALTHY"),
                12000: (False, "WARNING"),
                13800: (True, "WARNING"),
                None: (None, None),
            },
        ),
    ],
)
def test_tier_boundaries_are_exact(spark, limit, is_maximum, wanted):
    values_df = frame(spark, zip(wanted), "hundredths int")
    tiers_df = values_df.select(
        "*",
        *health.evaluate_threshold(
            Ratio("hundredths", "100"), limit, Thresholds(), is_maximum
        ),
    )
    assert {
        row.hundredths: (row.breached, row.tier) for row in tiers_df.collect()
    } == wanted


def test_findings_are_sorted_by_severity_and_suggestions_include_value_and_threshold(
    spark, sample_dir
):
    findings = health.health_check(
        Plant.read(spark, sample_dir), thresholds=Thresholds(daily_bikes=2.5)
    ).collect()
    tiers = [row.tier for row in findings]
    assert set(tiers) >= set(health.TIERS)
    assert tiers == sorted(tiers, key=[*health.TIERS, None].index)
    for row in findings:
        assert (row.suggestion is not None) == (row.tier in ("CRITICAL", "WARNING"))
        if row.suggestion:
            assert {row.metric_value, row.threshold} <= set(
                map(float, re.findall(r"-?\d+(?:\.\d+)?", row.suggestion))
            )
            assert "consider" in row.suggestion.lower()
            assert row.check_id != "T-3" or row.entity_name not in row.suggestion


def test_short_week_does_not_reduce_throughput_per_working_day(spark):
    plant = make_plant(
        spark,
        task_log=[
            make_log_row(day=date(2023, 12, day))
            for day in (18, 19, 20, 21, 22, 27, 28, 29)
        ],
        employee=[("E1", "A", "A", "a", None, None, "D")],
        department=[("D", "Dock")],
    )
    midweek = date(2024, 1, 3)
    assert rows_of(
        health.check_dept_throughput(plant, midweek), "metric_value", "tier"
    ) == [(60.0, "CRITICAL")]
    assert rows_of(
        health.check_dept_throughput(plant, midweek, per_working_day=True),
        "metric_value",
    ) == [(100.0,)]


def test_overnight_cycle_time_with_custom_first_and_final_tasks(spark):
    log_rows = [
        make_log_row("CUT", "16:00", "16:30", "16:30"),
        make_log_row("BOX", "08:40", "09:00", "09:00", date(2023, 3, 2)),
    ]
    plant = Plant.of(
        Line(first_task="CUT", final_task="BOX"),
        task_log=frame(spark, log_rows, "task_log"),
    )
    cycle_times_df = production.bike_cycle_time(plant)
    assert rows_of(cycle_times_df, "clock_minutes", "cycle_minutes", "days_worked") == [
        (470, 1020, 2)
    ]
    assert rows_of(production.cycle_time_by_period(plant, grain=None)) == [
        (1, 1020.0, 1020)
    ]


def test_plant_wide_gender_distribution(odd_plant):
    assert rows_of(workforce.gender_distribution(odd_plant, by_department=False))[
        :2
    ] == [
        (None, 2, 33.33),
        ("Female", 1, 16.67),
    ]


def test_flags_outliers_against_baseline(spark):
    points = [
        ("output", "ALL", date(2023, 1, day), 19.0 if day == 14 else 25.0)
        for day in range(1, 29)
    ]
    scored_df = flag_outliers(
        frame(spark, points, "topic string, series_id string, ds date, y double"),
        baseline=25,
    )
    assert rows_of(scored_df.where("outlier"), "ds", "gap_pct") == [
        (date(2023, 1, 14), -24.0)
    ]


def test_series_is_sorted_and_registered_as_view(spark, odd_dir):
    rows = series.daily_task_duration(spark, odd_dir).collect()
    assert (
        rows
        == sorted(rows, key=lambda row: row[:2])
        == spark.table("daily_task_duration").collect()
    )


DIAMOND_DAG_TASKS = [
    ("T1", "Frame", None),
    ("T2", "Fork", "T1"),
    ("T3", "Seat", "T1"),
    ("T14", "Box", "T2, T3"),
]
SINGLE_BIKE_LOG = [
    make_log_row("T1", end="08:10"),
    *[make_log_row("T2", end="08:05")] * 3,
    make_log_row("T2", "09:00", end="09:02"),
    make_log_row("T3", end="08:06"),
    make_log_row("T3", "23:59", end="00:10"),
    make_log_row("T14", end=None),
]


def test_critical_path_includes_rework_and_ignores_duplicate_rows(spark):
    paths_df = conformance.bike_critical_path(
        make_plant(spark, assembly_task=DIAMOND_DAG_TASKS, task_log=SINGLE_BIKE_LOG)
    )
    assert rows_of(paths_df) == [("B1", 23 * 60, 17 * 60, 6 * 60)]


@pytest.mark.parametrize(
    "tasks",
    [[("T1", "Frame", "T3"), *DIAMOND_DAG_TASKS[1:]], DIAMOND_DAG_TASKS[:3]],
    ids=["cycle", "no final task"],
)
def test_invalid_task_graph_has_no_critical_path(spark, tasks):
    assert conformance.bike_critical_path(
        make_plant(spark, assembly_task=tasks, task_log=SINGLE_BIKE_LOG)
    ).isEmpty()


@pytest.fixture(scope="module")
def long_line_dir(tmp_path_factory) -> str:
    """Write the edge-case tables with the log spread over more tasks than fit in one slot block or bitmask word."""
    tables = make_edge_case_tables()
    steps = [f"S{n}" for n in range(70)] + ["T14"]
    tables["assembly_task"] = [
        (step, f"Step {step}", predecessor)
        for step, predecessor in zip(steps, [None, *steps])
    ]
    tables["task_log"] = [
        (*row[:4], steps[-(n % 71) * (n % 5 > 0) - 1], *row[5:])
        for n, row in enumerate(tables["task_log"])
    ]
    return write_tables(tmp_path_factory.mktemp("long_line"), **tables)


@pytest.mark.parametrize(
    ("module", "job"),
    [
        (process, "precedence_violations"),
        (process, "completed_bikes_missing_steps"),
        (process, "bike_critical_path"),
        (semantic, "metric_cube"),
        (semantic, "task_fact_table"),
        (departments, "worst_department_employees"),
        (questions, "request_batch_answers"),
        (questions, "request_forecast_answers"),
        (questions, "resolve_employees"),
        (upkeep, "key_audit"),
        (upkeep, "task_log_upsert"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_jobs_match_reference_sql_on_long_line_with_broadcast_disabled(
    spark, long_line_dir, like_a_cluster, module, job
):
    assert_matches_sql(
        getattr(module, job)(spark, long_line_dir),
        getattr(module, f"{job.upper()}_SQL"),
        long_line_dir,
    )
