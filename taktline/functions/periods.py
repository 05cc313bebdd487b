"""Calendar grains, and date ranges for period names such as ``2023-Q3``, ``last_week`` or ``next_28``."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("day", "week", "month", "quarter", "year")

# The only period that depends on the log rather than the calendar: the last logged date before the request date.
PRIOR_BUSINESS_DAY = "prior_business_day"

_GRAIN_INTERVALS = {
    "day": "1 DAY",
    "week": "7 DAYS",
    "month": "1 MONTH",
    "quarter": "3 MONTHS",
    "year": "1 YEAR",
}
_ALL_TIME = ("DATE '0001-01-01'", "DATE '9999-12-31'")


def _validate_grain(grain: str) -> str:
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; choose from {', '.join(GRAINS)}")
    return grain


def period_start(grain: str, date_col: Column | str = "task_date") -> Column:
    """Return the first calendar day of the period containing ``date_col``. Weeks start on Monday."""
    return (
        F.to_date(date_col)
        if _validate_grain(grain) == "day"
        else F.trunc(date_col, grain)
    )


def previous_period_start(grain: str, start: str) -> Column:
    return F.expr(
        f"date({start} - INTERVAL {_GRAIN_INTERVALS[_validate_grain(grain)]})"
    )


def periods_of(grains: Sequence[str], date_col: Column | str = "task_date") -> Column:
    """Return an array of ``(grain, period_start)`` structs for ``date_col``, one per grain."""
    return F.array(
        *(
            F.struct(
                F.lit(grain).alias("grain"),
                period_start(grain, date_col).alias("period_start"),
            )
            for grain in grains
        )
    )


def _first_matching_range(ranges: dict[str, tuple[str, str]]) -> Column:
    when_clauses = " ".join(
        f"WHEN {condition} THEN named_struct('first_day', {first_day}, 'last_day', {last_day})"
        for condition, (first_day, last_day) in ranges.items()
    )
    return F.expr(f"CASE {when_clauses} END")


def _month_range(first_day: str, months: int) -> tuple[str, str]:
    return first_day, f"add_months({first_day}, {months}) - 1"


def _full_match_sql(name: str, pattern: str) -> str:
    return rf"{name} RLIKE r'\A{pattern}\z'"


def _custom_ranges(name: str, asked_on: str) -> dict[str, tuple[str, str]]:
    date_re = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    bounds = (f"substring_index({name}, '..', {side})" for side in (1, -1))
    start, end = (
        f"if({bound} = '', {default}, try_cast({bound} AS DATE))"
        for bound, default in zip(bounds, _ALL_TIME)
    )
    month_start = f"trunc({asked_on}, 'month')"
    return {
        _full_match_sql(name, rf"({date_re}|({date_re})?\.\.({date_re})?)")
        + f" AND datediff({end}, {start}) IS NOT NULL": (start, end),
        _full_match_sql(name, "last_[1-9][0-9]{0,3}_months"): (
            f"add_months({month_start}, -int(split_part({name}, '_', 2)))",
            f"{month_start} - 1",
        ),
    }


def past_period(
    name: str, asked_on: str, prior_business_day: str = "date(NULL)", free: bool = True
) -> Column:
    """Resolve a lookback period to an inclusive ``(first_day, last_day)``, or null if the name is not recognized.

    The string arguments are SQL expressions. A null name means all time. Relative periods always exclude the request
    date, ``asked_on``. ``free`` also allows a single date, an optionally open-ended range ``first..last``, and
    ``last_N_months``, which covers whole calendar months.
    """
    year = f"int(substr({name}, 1, 4))"
    week_start = f"trunc({asked_on}, 'week')"
    return _first_matching_range(
        {
            f"{name} IS NULL": _ALL_TIME,
            _full_match_sql(name, "[0-9]{4}"): _month_range(
                f"make_date({year}, 1, 1)", 12
            ),
            _full_match_sql(name, "[0-9]{4}-Q[1-4]"): _month_range(
                f"make_date({year}, 3 * int(substr({name}, 7)) - 2, 1)", 3
            ),
            _full_match_sql(name, "[0-9]{4}-(0[1-9]|1[0-2])"): _month_range(
                f"make_date({year}, int(substr({name}, 6)), 1)", 1
            ),
            f"{name} = 'last_week'": (f"{week_start} - 7", f"{week_start} - 1"),
            f"{name} = 'last_month'": _month_range(
                f"add_months(trunc({asked_on}, 'month'), -1)", 1
            ),
            f"{name} = 'year_to_date'": (
                f"trunc({asked_on} - 1, 'year')",
                f"{asked_on} - 1",
            ),
            _full_match_sql(name, "trailing_[1-9][0-9]{0,2}"): (
                f"{asked_on} - int(substr({name}, 10))",
                f"{asked_on} - 1",
            ),
            f"{name} = '{PRIOR_BUSINESS_DAY}'": (
                prior_business_day,
                prior_business_day,
            ),
            **(_custom_ranges(name, asked_on) if free else {}),
        }
    )


def future_period(name: str, asked_on: str) -> Column:
    """Like ``past_period``, but for forecasts: ``next_month``, ``next_N`` days after ``asked_on``, or a single date."""
    parsed_date = f"try_cast({name} AS DATE)"
    return _first_matching_range(
        {
            f"{name} IS NULL": _ALL_TIME,
            f"{name} = 'next_month'": _month_range(
                f"add_months(trunc({asked_on}, 'month'), 1)", 1
            ),
            _full_match_sql(name, "next_[1-9][0-9]{0,2}"): (
                f"{asked_on} + 1",
                f"{asked_on} + int(substr({name}, 6))",
            ),
            f"{_full_match_sql(name, '[0-9]{4}-[0-9]{2}-[0-9]{2}')} AND {parsed_date} IS NOT NULL": (
                parsed_date,
                parsed_date,
            ),
        }
    )
