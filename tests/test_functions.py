"""Tests for exact arithmetic, row-level derived columns and period parsing."""

import random
import statistics
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from taktline.functions.exact import StandardDeviation, Ratio
from taktline.functions.facts import employee_age, with_facts
from taktline.functions.periods import future_period, past_period, period_start
from tests.support import frame, make_log_row, rows_of


def round_to_two_decimals(value: Fraction) -> float:
    hundredths = (200 * abs(value) + 1) // 2
    return (hundredths if value >= 0 else -hundredths) / 100


def test_ratios_round_half_away_from_zero(spark):
    rng = random.Random(1)
    pairs = [
        (201, 200),
        (-201, 200),
        (201, -200),
        (1, 8),
        (-1, 1000),
        (1005 * 10**15 - 1, 10**18),
    ]
    pairs += [
        (rng.randint(-5000, 5000), rng.choice([3, 8, 40, 200, -200]))
        for _ in range(300)
    ]
    result_df = frame(spark, pairs, "n bigint, d bigint").withColumn(
        "shown", Ratio("n", "d").rounded
    )
    assert rows_of(result_df) == sorted(
        (n, d, round_to_two_decimals(Fraction(n, d))) for n, d in pairs
    )


def test_undefined_ratios_are_null(spark):
    operands_df = frame(spark, [(1, 0), (None, 2), (1, None)], "n int, d int")
    ratio = Ratio("n", "d")
    result_df = operands_df.select(
        ratio.value, ratio.rounded, Ratio("5").percent_of(ratio).rounded
    )
    assert set(rows_of(result_df)) == {(None, None, None)}


def test_ratio_differences_are_exact_for_large_sums(spark):
    a = 7 * 10**14 + 1
    b = 3 * 10**12
    c = 5 * 10**14 - 1
    d = 7 * 10**12
    current = Ratio("a", "b")
    previous = Ratio("c", "d")
    sums_df = frame(spark, [(a, b, c, d)], "a bigint, b bigint, c bigint, d bigint")
    difference = Fraction(a, b) - Fraction(c, d)
    assert rows_of(
        sums_df.select(
            (current - previous).rounded, current.percent_change_from(previous).rounded
        )
    ) == [
        (
            round_to_two_decimals(difference),
            round_to_two_decimals(100 * difference / Fraction(c, d)),
        )
    ]


def test_standard_deviation_rounds_half_up(spark):
    samples = [[1] + [0] * 63, [1] + [0] * 1599, [30, 1, 21, 25], [-1400, 3], [4, 4]]
    sums = [(len(s), sum(s), sum(x * x for x in s)) for s in [*samples, [9]]]
    actual = (
        frame(spark, sums, "n bigint, s bigint, q bigint")
        .select(StandardDeviation("n", "s", "q").rounded)
        .collect()
    )
    expected = [
        statistics.stdev(map(Decimal, s)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for s in samples
    ]
    assert [row[0] for row in actual] == [*map(float, expected), None]


def test_with_facts_counts_minute_boundaries_and_flags_lateness_at_second_precision(
    spark,
):
    log = [
        make_log_row("T1", "08:00:00", "08:30:00", "08:30:00"),
        make_log_row("T2", "08:23:59", "08:24:00", "08:24:01"),
        make_log_row("T3", "08:10:00", "08:32:08", "08:31:47"),
        make_log_row("T4", "23:50:00", "23:59:00", "00:10:00"),
        make_log_row("T5", "09:30:00", "10:00:00", None),
    ]
    facts_df = with_facts(frame(spark, log, "task_log"))
    columns = [
        "task_id",
        "duration_seconds",
        "task_duration",
        "schedule_variance_min",
        "on_time",
        "late",
    ]
    assert rows_of(facts_df, *columns) == [
        ("T1", 1800, 30, 0, True, False),
        ("T2", 2, 1, 0, False, True),
        ("T3", 1307, 21, -1, True, False),
        ("T4", -85200, -1420, -1429, True, False),
        ("T5", None, None, None, None, None),
    ]


def test_age_counts_year_boundaries(spark):
    birthdays_df = frame(spark, [(date(1999, 12, 31),), (None,)], "birthday date")
    assert rows_of(birthdays_df.select(employee_age(date(2024, 1, 1)))) == [
        (None,),
        (25,),
    ]


def test_weeks_start_on_monday_and_invalid_grain_raises(spark):
    sunday_df = frame(spark, [(date(2023, 1, 1),)], "task_date date")
    assert rows_of(sunday_df.select(period_start("week"))) == [(date(2022, 12, 26),)]
    with pytest.raises(ValueError, match="fortnight"):
        period_start("fortnight")


def _collect_date_ranges(spark, period_names, parse_period) -> dict:
    periods_df = frame(
        spark,
        [(name, date(2024, 1, 1)) for name in period_names],
        "name string, day date",
    )
    return {
        name: bounds and tuple(map(str, bounds))
        for name, bounds in periods_df.select(
            "name", parse_period("name", "day")
        ).collect()
    }


def test_past_periods(spark):
    expected = {
        "2023": ("2023-01-01", "2023-12-31"),
        "2023-Q3": ("2023-07-01", "2023-09-30"),
        "2024-02": ("2024-02-01", "2024-02-29"),
        "last_week": ("2023-12-25", "2023-12-31"),
        "last_month": ("2023-12-01", "2023-12-31"),
        "year_to_date": ("2023-01-01", "2023-12-31"),
        "trailing_30": ("2023-12-02", "2023-12-31"),
        **dict.fromkeys(["2023-Q5", "2023-13", "trailing_0", "LAST_WEEK", "next_7"]),
    }
    assert _collect_date_ranges(spark, expected, past_period) == expected


def test_future_periods(spark):
    expected = {
        "next_month": ("2024-02-01", "2024-02-29"),
        "next_7": ("2024-01-02", "2024-01-08"),
        "2024-03-05": ("2024-03-05", "2024-03-05"),
        **dict.fromkeys(["2023-02-29", "next_0", "2024-03"]),
    }
    assert _collect_date_ranges(spark, expected, future_period) == expected
