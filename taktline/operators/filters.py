"""Filter the log by period, task, employee or department. Filters compose and are pushed down to the scan."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taktline.functions.periods import PRIOR_BUSINESS_DAY, past_period
from taktline.operators.joins import semi_join
from taktline.sources.plant import Plant

Ids = str | Iterable[str] | None

TRAILING_DAYS = 7


def completed_units(plant: Plant) -> DataFrame:
    """Return the log rows of the final task. A bike that reached it counts as completed, even if the row is open."""
    return plant.log.where(F.col("task_id") == plant.line.final_task)


def next_business_day(log: DataFrame) -> date:
    """Return the default as-of date: the first weekday after the last logged date, or today if the log is empty."""
    last_date = log.agg(F.max("task_date")).first()[0]
    if last_date is None:
        return date.today()
    return last_date + timedelta(days={4: 3, 5: 2}.get(last_date.weekday(), 1))


def prior_business_day(log: DataFrame, as_of: date) -> date | None:
    """Return the last logged date before ``as_of``, checking the previous 14 days first to avoid a full scan."""
    history_df = log.where(F.col("task_date") < as_of)
    recent_df = history_df.where(F.col("task_date") >= as_of - timedelta(days=14))
    return (
        recent_df.agg(F.max("task_date")).first()[0]
        or history_df.agg(F.max("task_date")).first()[0]
    )


def in_period(log: DataFrame, period: str, as_of: date) -> Column:
    """Build a ``task_date`` predicate for a named period, with literal bounds for partition and row group pruning."""
    if period == PRIOR_BUSINESS_DAY:
        return F.col("task_date") == F.lit(prior_business_day(log, as_of)).cast("date")
    params_df = log.sparkSession.sql(
        "VALUES (:name, :as_of) AS asked(name, as_of)", {"name": period, "as_of": as_of}
    )
    bounds = params_df.select(past_period("name", "as_of")).first()[0]
    if bounds is None:
        raise ValueError(f"unknown period {period!r}")
    return F.col("task_date").between(bounds.first_day, bounds.last_day)


def collect_dates(rows: DataFrame) -> list[date]:
    """Collect the distinct dates in ``rows``. The result is small, with at most one value per calendar day."""
    return rows.agg(F.collect_set("task_date")).first()[0]


def date_predicate(rows: DataFrame) -> Column:
    """Build a predicate matching the dates in ``rows``, using literals so that scans can be pruned."""
    return F.col("task_date").isin(collect_dates(rows))


def period_filter(log: DataFrame, period: str, as_of: date | None = None) -> DataFrame:
    """Filter to a year, quarter, month or day (``2023``, ``2023-Q3``, ``2023-03``, ``2023-03-14``), a date range
    (``2023-03-01..2023-04-15``, where either bound may be omitted) or a relative period ending before ``as_of``.

    The relative periods are ``last_week``, ``last_month``, ``last_N_months``, ``year_to_date``, ``trailing_N`` and
    ``prior_business_day``.
    """
    return log.where(in_period(log, period, as_of or next_business_day(log)))


def trailing_week(log: DataFrame, as_of: date) -> DataFrame:
    """Return the rows from the seven days before ``as_of``, the lookback window for threshold checks."""
    return period_filter(log, f"trailing_{TRAILING_DAYS}", as_of)


def entity_filter(
    rows: DataFrame, *, task: Ids = None, employee: Ids = None, dept: Ids = None
) -> DataFrame:
    """Keep the rows that match every given id or list of ids."""
    for column, ids in {
        "task_id": task,
        "employee_id": employee,
        "dept_id": dept,
    }.items():
        if ids is not None:
            rows = rows.where(
                F.col(column).isin([ids] if isinstance(ids, str) else list(ids))
            )
    return rows


def narrow(
    plant: Plant,
    *,
    period: str | None = None,
    as_of: date | None = None,
    task: Ids = None,
    employee: Ids = None,
    dept: Ids = None,
) -> Plant:
    """Return the plant with a filtered log. The result can be passed to any report or filtered further."""
    log = plant.log if period is None else period_filter(plant.log, period, as_of)
    log = entity_filter(log, task=task, employee=employee)
    if dept is not None:
        dept_employees = entity_filter(
            plant.employees.withColumnRenamed("department_id", "dept_id"), dept=dept
        )
        valid_dept_ids = (
            entity_filter(plant.departments, dept=dept)
            .agg(F.collect_set("dept_id"))
            .scalar()
        )
        dept_employees = dept_employees.where(
            F.array_contains(valid_dept_ids, F.col("dept_id"))
        ).select("employee_id")
        log = semi_join(log, dept_employees, salt=F.col("start_time"))
    return plant.with_log(log)
