"""Tests for the forecaster on series with known patterns, and for the model and forecast run lifecycle."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from taktline import Plant
from taktline.forecasting.evaluation import backtest
from taktline.forecasting.model import FORECAST_COLUMNS, fit, predict, weekdays_after
from taktline.forecasting.refresh import load_and_retrain
from taktline.forecasting.runs import list_runs
from taktline.forecasting.store import ForecastStore, select_forecast
from taktline.plans import forecasts
from taktline.reports.series import series_points
from taktline.sources.warehouse import Warehouse
from tests.support import (
    frame,
    make_log_row,
    make_plant,
    rows_of,
    write_files,
    write_tables,
)

START = date(2023, 1, 2)
WEEKDAYS = [
    day for day in (START + timedelta(days=n) for n in range(500)) if day.weekday() < 5
]
POINTS_DDL = "name string, ds date, y double"


def pattern(day: date) -> float:
    return 50 + 0.25 * (day - START).days + (4, -3, 0, 9, -10)[day.weekday()]


def line(day: date) -> float:
    return 5 + 2 * (day - START).days


def noise(seed: int, days: list[date], level: float = 100) -> dict[date, float]:
    rng = random.Random(seed)
    return {day: rng.gauss(level, 5) for day in days}


SERIES = {
    "constant": dict.fromkeys(WEEKDAYS[:12], 21.3),
    "shortest pattern": {day: pattern(day) for day in WEEKDAYS[:10]},
    "pattern with gaps": {
        day: pattern(day) for n, day in enumerate(WEEKDAYS[:90]) if n % 7
    },
    "mondays only": {day: line(day) for day in WEEKDAYS[:60:5]},
    "falling": {day: 300 - line(day) for day in WEEKDAYS[:100]},
    "odd day": noise(1, WEEKDAYS[:120]) | {WEEKDAYS[110]: -2000},
    "new level": noise(2, WEEKDAYS[:270]) | noise(3, WEEKDAYS[270:300], level=160),
    "noisy pattern": {
        day: pattern(day) + y / 10
        for day, y in noise(5, WEEKDAYS[:100], level=0).items()
    },
    "too short": dict.fromkeys(WEEKDAYS[:9], 1.0) | {WEEKDAYS[9]: None},
}


@pytest.fixture(scope="module")
def points(spark):
    return frame(
        spark,
        [(name, *point) for name, series in SERIES.items() for point in series.items()],
        POINTS_DDL,
    )


@pytest.fixture(scope="module")
def ahead(points) -> dict[str, list]:
    rows = predict(
        fit(points, ["name"]).withColumn(
            "ts", F.explode(weekdays_after("last_ds", "30"))
        )
    ).collect()
    return {name: [row for row in rows if row.name == name] for name in SERIES}


def test_series_with_at_least_ten_points_are_forecast_for_thirty_weekdays(ahead):
    assert ahead["too short"] == []
    for name in SERIES.keys() - {"too short"}:
        assert [row.ts for row in ahead[name]] == [
            day for day in WEEKDAYS if day > max(SERIES[name])
        ][:30]
        assert all(
            0 <= row.lower_bound <= row.forecast <= row.upper_bound
            for row in ahead[name]
        )


def test_weekdays_after_skips_weekends(spark):
    days_df = frame(
        spark,
        [(date(2023, 1, 6),), (date(2023, 1, 7),), (date(2023, 1, 8),)],
        "day date",
    )
    assert (
        rows_of(days_df.select(weekdays_after("day", "1")))
        == [([date(2023, 1, 9)],)] * 3
    )


@pytest.mark.parametrize(
    ("name", "truth"),
    [
        ("constant", lambda day: 21.3),
        ("shortest pattern", pattern),
        ("pattern with gaps", pattern),
        ("mondays only", line),
        ("falling", lambda day: max(300 - line(day), 0)),
    ],
)
def test_noise_free_pattern_is_extrapolated_exactly(ahead, name, truth):
    for row in ahead[name]:
        assert [row[column] for column in FORECAST_COLUMNS] == pytest.approx(
            [truth(row.ts)] * 3, abs=1e-3
        )


def test_strong_pattern_forecast_matches_least_squares(ahead):
    def build_design_matrix(days) -> np.ndarray:
        return np.array(
            [[(day - START).days, *np.eye(5)[day.weekday()]] for day in days]
        )

    history = SERIES["noisy pattern"]
    rows = ahead["noisy pattern"]
    weights = np.linalg.lstsq(
        build_design_matrix(history), np.array(list(history.values()))
    )[0]
    assert [row.forecast for row in rows] == pytest.approx(
        build_design_matrix(row.ts for row in rows) @ weights, rel=2e-3
    )


def test_forecast_and_interval_are_robust_to_outlier(ahead):
    assert all(
        95 < row.forecast < 105 and row.upper_bound - row.lower_bound < 20
        for row in ahead["odd day"]
    )


def test_forecast_adapts_to_sustained_level_shift(ahead):
    assert np.mean([row.forecast for row in ahead["new level"]]) == pytest.approx(
        160, abs=6
    )


def test_fit_rmse_is_not_much_worse_than_mean_baseline(spark, points):
    # Excluding the low Saturday would make the two high ones look like a day-of-week effect.
    saturdays = {
        date(2023, 1, 7): 1500.0,
        date(2023, 2, 4): 0.0,
        date(2023, 3, 4): 1500.0,
    }
    erratic_df = frame(
        spark,
        [
            ("erratic", *p)
            for p in (dict.fromkeys(WEEKDAYS[:45], 1000.0) | saturdays).items()
        ],
        POINTS_DDL,
    )
    combined_df = points.union(erratic_df)
    models_df = (
        fit(combined_df, ["name"])
        .join(combined_df.groupBy("name").agg(F.stddev("y").alias("spread")), "name")
        .where("fitted")
    )
    assert all(
        rmse <= 1.05 * stddev + 1e-9
        for rmse, stddev in rows_of(models_df, "fit_rmse", "spread")
    )


def test_reported_rmse_matches_model_residuals(points):
    positive_df = points.where("name IN ('new level', 'noisy pattern')")
    fitted_df = predict(
        positive_df.withColumnRenamed("ds", "ts").join(
            fit(positive_df, ["name"]), "name"
        )
    )
    for reported, measured in rows_of(
        fitted_df.groupBy("fit_rmse").agg(F.expr("sqrt(avg(power(y - forecast, 2)))"))
    ):
        assert reported == pytest.approx(measured, abs=1e-3)


@pytest.mark.parametrize("interval", [0.5, 0.8])
def test_prediction_intervals_have_nominal_coverage_on_holdout(spark, interval):
    rows = [
        ("task_duration", f"S{seed}", day, pattern(day) + y)
        for seed in range(60)
        for day, y in noise(seed, WEEKDAYS[:150]).items()
    ]
    backtest_df = backtest(
        frame(spark, rows, "topic string, series_id string, ds date, y double"),
        interval,
    )
    coverage = backtest_df.selectExpr(
        "count(*)", "avg(int(actual BETWEEN lower_bound AND upper_bound))"
    ).first()
    assert tuple(coverage) == (60 * 30, pytest.approx(interval, abs=0.04))


def test_holdout_values_do_not_leak_into_forecast(spark):
    def run_backtest(scale: int) -> list[tuple]:
        mondays = enumerate(WEEKDAYS[:120:5])
        rows = [
            ("on_time_rate", "ALL", day, 80.0 + n % 3 * (scale if n >= 12 else 1))
            for n, day in mondays
        ]
        rows += [("bike_output", "ALL", day, 1.0) for day in WEEKDAYS[:59]]
        return rows_of(
            backtest(
                frame(spark, rows, "topic string, series_id string, ds date, y double")
            ),
            "ts",
            *FORECAST_COLUMNS,
        )

    baseline = run_backtest(1)
    assert len(baseline) == 12
    assert run_backtest(9) == baseline


def test_backtest_on_real_data_is_calibrated_and_no_worse_than_mean_baseline(
    spark, sample_dir
):
    backtest_pdf = forecasts.forecast_backtest(spark, sample_dir).toPandas()
    history = (
        series_points(Plant.read(spark, sample_dir))
        .toPandas()
        .groupby(["topic", "series_id"])
    )
    mae_ratios = []
    for key, holdout in backtest_pdf.groupby(["topic", "series_id"]):
        train = history.get_group(key).loc[lambda pdf: pdf.ds < holdout.ts.min()]
        mae_ratios.append(
            (holdout.forecast - holdout.actual).abs().mean()
            / (train.y.mean() - holdout.actual).abs().mean()
        )
    assert (
        0.7
        <= backtest_pdf.actual.between(
            backtest_pdf.lower_bound, backtest_pdf.upper_bound
        ).mean()
        <= 0.9
    )
    assert np.median(mae_ratios) <= 1.02


def make_constant_output_log(days: list[date], bikes_per_day: int) -> list[tuple]:
    return [
        make_log_row("T14", day=day, bike=f"{day}/{n}")
        for day in days
        for n in range(bikes_per_day)
    ]


STAFF_TABLES = {
    "employee": [("E1", "A", "B", "c", None, None, "D")],
    "department": [("D", "Dock")],
}


def test_saved_models_forecast_without_log_and_are_replaced_on_retraining(
    spark, tmp_path
):
    store = ForecastStore(spark, str(tmp_path))
    store.train(
        make_plant(
            spark, task_log=make_constant_output_log(WEEKDAYS[:50], 2), **STAFF_TABLES
        )
    )
    reopened = ForecastStore(spark.newSession(), str(tmp_path))
    assert rows_of(
        reopened.forecast()
        .groupBy("topic", "series_id", "forecast")
        .agg(F.count("*"), F.max("ts"))
    ) == [
        ("bike_output", None, 2.0, 30, WEEKDAYS[79]),
        ("dept_throughput", "D", 2.0, 30, WEEKDAYS[79]),
        ("on_time_rate", None, 100.0, 12, WEEKDAYS[105]),
        ("task_duration", "T14", 30.0, 30, WEEKDAYS[79]),
    ]
    assert rows_of(
        select_forecast(store.forecast(series_id="T14"), on=WEEKDAYS[52]),
        *FORECAST_COLUMNS,
    ) == [(30.0, 30.0, 30.0)]

    store.train(
        make_plant(spark, task_log=make_constant_output_log(WEEKDAYS[:10], 5)),
        "bike_output",
    )
    store.train(make_plant(spark, task_log=[]), "task_duration")
    assert rows_of(store.forecast(periods=1), "topic", "forecast") == [
        ("bike_output", 5.0),
        ("dept_throughput", 2.0),
        ("on_time_rate", 100.0),
    ]
    with pytest.raises(ValueError, match="horizon"):
        store.forecast(periods=0)


def test_each_forecast_appends_run_and_preserves_history(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, task_log=make_constant_output_log(WEEKDAYS[:10], 3)
    )
    store_dir = str(tmp_path / "store")
    first_run = forecasts.forecast_bike_output(
        spark, data_dir, periods=2, store_dir=store_dir
    ).collect()
    assert [tuple(row) for row in first_run] == [
        (day, 3.0, 3.0, 3.0) for day in WEEKDAYS[10:12]
    ]
    forecasts.forecast_bike_output(spark, data_dir, periods=5, store_dir=store_dir)
    store = ForecastStore(spark, store_dir)
    assert rows_of(
        list_runs(store.runs.read()), "rows_stored", "n_series", "is_latest"
    ) == [
        (2, 1, False),
        (5, 1, True),
    ]
    store.register_views()
    assert (
        spark.table("forecast_bike_output").count(),
        spark.table("forecast_on_time_rate").count(),
    ) == (7, 0)


def test_append_runs_inserts_only_missing_rows(spark, odd_plant, tmp_path):
    history_df = odd_plant.table("forecast_history")
    store = ForecastStore(spark, str(tmp_path))
    for batch_df in (history_df.where("forecast = 2"), history_df, history_df):
        store.append_runs(batch_df)
    assert rows_of(store.runs.read()) == rows_of(
        history_df.where("topic != 'payroll'").distinct()
    )


def test_load_and_retrain_ingests_batch_once_and_updates_forecasts(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.copy_from(
        make_plant(
            spark, task_log=make_constant_output_log(WEEKDAYS[:9], 1), **STAFF_TABLES
        ),
        "task_log",
        *STAFF_TABLES,
    )
    staging = write_files(
        tmp_path / "staging",
        {"task_log/new.csv": f"header\n{WEEKDAYS[9]},08:00:00,08:30:00,,T14,E1,B"},
    )
    for _ in range(2):
        forecast_df = load_and_retrain(warehouse, staging).where(
            "topic = 'dept_throughput'"
        )
        assert rows_of(forecast_df, "ts", "n_points", "forecast") == [
            (day, 10, 1.0) for day in WEEKDAYS[10:40]
        ]
    runs_df = list_runs(warehouse.plant().table("forecast_history"))
    assert (
        rows_of(runs_df, "topic") == [("bike_output",)] * 2 + [("dept_throughput",)] * 2
    )


def test_outlook_labels_trend_and_excludes_forecast_month_actuals(spark, tmp_path):
    december_days = [day for day in WEEKDAYS if (day.year, day.month) == (2023, 12)]
    log = [
        row for day in december_days for row in make_constant_output_log([day], day.day)
    ] + make_constant_output_log([date(2024, 1, 2)], 500)
    outlook_df = forecasts.next_month_outlook(
        spark, write_tables(tmp_path, task_log=log)
    )
    january_avg = np.mean(
        [31 + day.day for day in WEEKDAYS if (day.year, day.month) == (2024, 1)]
    )
    assert rows_of(outlook_df, "topic", "last_month_avg", "avg_forecast", "trend") == [
        (
            "bike_output",
            pytest.approx(np.mean([day.day for day in december_days])),
            pytest.approx(january_avg),
            "upward",
        ),
        ("task_duration", 30.0, 30.0, "flat"),
    ]


def test_recording_run_with_same_timestamp_is_idempotent(spark, tmp_path):
    store = ForecastStore(spark, str(tmp_path))
    store.train(
        make_plant(spark, task_log=make_constant_output_log(WEEKDAYS[:10], 1)),
        "bike_output",
    )
    for _ in range(2):
        store.record(store.forecast(periods=3), at=datetime(2023, 3, 12, 2, 30))
    assert (
        rows_of(store.runs.read(), "run_timestamp")
        == [(datetime(2023, 3, 12, 2, 30),)] * 3
    )


def make_series_with_gap(seed: int, days: list[date], points: int) -> dict[date, int]:
    """Generate a noisy trend, a gap, then a few points at the trend's midpoint level or a very different one."""
    rng = random.Random(seed)
    slope = rng.uniform(-30, 30) / points
    resume_index = points + rng.randrange(len(days) - points - 5)
    before_gap = {
        day: 45 + slope * n + rng.gauss(0, seed % 3)
        for n, day in enumerate(days[:points])
    }
    level = rng.choice([45 + slope * points / 2, 5, 90])
    after_gap = {
        day: level + rng.gauss(0, 1)
        for day in days[resume_index : resume_index + rng.randint(1, 5)]
    }
    return {day: max(round(y), 1) for day, y in (before_gap | after_gap).items()}


def assert_stays_near_its_recent_level(
    rows: list, series: dict[date, float], horizon: int
) -> None:
    values = [series[day] for day in sorted(series)]
    assert len(rows) == horizon and all(
        0 <= row.lower_bound <= row.forecast <= row.upper_bound for row in rows
    )
    assert abs(
        np.mean([row.forecast for row in rows]) - np.mean(values[-horizon:])
    ) <= 2 * np.std(values)
    interval_width = np.mean([row.upper_bound - row.lower_bound for row in rows])
    assert interval_width <= 4 * np.std(values) and (interval_width > 0) == (
        len(set(values)) > 1
    )


def test_output_forecast_uses_new_level_after_gap(spark, tmp_path):
    series = {day: 100 + n for n, day in enumerate(WEEKDAYS[:100])} | dict.fromkeys(
        WEEKDAYS[230:233], 150
    )
    log = [
        make_log_row("T14", day=day, bike=f"B{n}")
        for day, bikes in series.items()
        for n in range(bikes)
    ]
    rows = forecasts.forecast_bike_output(
        spark, write_tables(tmp_path, task_log=log)
    ).collect()
    assert_stays_near_its_recent_level(rows, series, 30)
    assert [row.forecast for row in rows] == pytest.approx([150] * 30, abs=5)


def test_single_week_after_long_gap_resets_trend(spark, tmp_path):
    mondays = WEEKDAYS[::5]
    series = {day: 50 + n for n, day in enumerate(mondays[:30])} | {mondays[50]: 65}
    log = [
        make_log_row(day=day, end="08:30" if n < pct else None)
        for day, pct in series.items()
        for n in range(100)
    ]
    rows = forecasts.forecast_on_time_rate(
        spark, write_tables(tmp_path, task_log=log)
    ).collect()
    assert_stays_near_its_recent_level(rows, series, 12)


def test_duration_forecast_is_robust_to_gaps_and_level_shifts(spark, tmp_path):
    series_by_task = {
        f"T{seed}": make_series_with_gap(seed, WEEKDAYS, 60 + seed % 50)
        for seed in range(200)
    }
    log = [
        (day, 0, 60, 60 * y, task, "E1", "B1")
        for task, series in series_by_task.items()
        for day, y in series.items()
    ]
    rows = forecasts.forecast_task_duration(
        spark, write_tables(tmp_path, task_log=log)
    ).collect()
    for task, series in series_by_task.items():
        assert_stays_near_its_recent_level(
            [row for row in rows if row.series_id == task], series, 30
        )


def test_throughput_forecast_filters_by_department(spark, tmp_path):
    series_by_dept = {
        name: make_series_with_gap(seed, WEEKDAYS, 60) for seed, name in enumerate("AB")
    }
    data_dir = write_tables(
        tmp_path,
        department=[(name, name) for name in series_by_dept],
        employee=[(name, "", "", "", None, None, name) for name in series_by_dept],
        task_log=[
            make_log_row(day=day, employee=name)
            for name in series_by_dept
            for day, y in series_by_dept[name].items()
            for _ in range(y)
        ],
    )
    rows = forecasts.forecast_dept_throughput(spark, data_dir, dept_id="B").collect()
    assert {row.series_id for row in rows} == {"B"}
    assert_stays_near_its_recent_level(rows, series_by_dept["B"], 30)


def test_employee_forecasts_start_after_global_max_log_date(spark, tmp_path):
    series_by_employee = {
        "steady": dict.fromkeys(WEEKDAYS[188:200], 4),
        "rising": {day: (day - WEEKDAYS[180]).days for day in WEEKDAYS[181:195]},
        "new": dict.fromkeys(WEEKDAYS[191:200], 2),
        "left": {day: 5 + n // 4 + n % 3 for n, day in enumerate(WEEKDAYS[:40])},
    }
    log = [
        make_log_row(day=day, employee=name)
        for name in series_by_employee
        for day, y in series_by_employee[name].items()
        for _ in range(y)
    ]
    data_dir = write_tables(
        tmp_path,
        task_log=log,
        employee=[(name, "", "", "", None, None, None) for name in series_by_employee],
    )
    rows = sorted(forecasts.forecast_employee_throughput(spark, data_dir).collect())
    rows_by_employee = {
        name: [row for row in rows if row.employee_id == name]
        for name in series_by_employee
    }
    assert rows_by_employee["new"] == []
    assert all(
        [row.ts for row in rows_by_employee[name]] == WEEKDAYS[200:230]
        for name in ("steady", "rising", "left")
    )
    assert {row[2:] for row in rows_by_employee["steady"]} == {(12, 4, 4, 4)}
    assert [row.forecast for row in rows_by_employee["rising"]] == [
        (day - WEEKDAYS[180]).days for day in WEEKDAYS[200:230]
    ]
    assert_stays_near_its_recent_level(
        rows_by_employee["left"], series_by_employee["left"], 30
    )


def test_failed_retraining_preserves_existing_models(spark, tmp_path):
    store = ForecastStore(spark, str(tmp_path))
    plant = make_plant(spark, task_log=[make_log_row("T14")])
    store.train(plant, "bike_output")
    models_before = rows_of(store.list_models())
    failing_log_df = plant.log.withColumn(
        "bike_unit_id", F.expr("raise_error('made-up failure on ' || bike_unit_id)")
    )
    with pytest.raises(Exception, match="made-up failure"):
        store.train(plant.with_log(failing_log_df), "bike_output")
    assert rows_of(store.list_models()) == models_before != []
