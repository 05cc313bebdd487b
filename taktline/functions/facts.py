"""Row-level derived columns (facts) for the task log.

Times of day are seconds since midnight with no wraparound: a task that runs past midnight has a negative duration.
Facts that depend on the actual end time are null for unfinished tasks.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def minutes_between(start: str, end: str) -> Column:
    """Count the minute boundaries between two times given in seconds, so 08:23:59 to 08:24:01 is one minute."""
    return F.expr(f"floor({end} / 60) - floor({start} / 60)")


def duration_seconds() -> Column:
    return F.expr("actual_end_time - start_time")


def task_duration() -> Column:
    """Return the whole minutes from start to actual end."""
    return minutes_between("start_time", "actual_end_time").cast("int")


def schedule_variance() -> Column:
    """Return the whole minutes from scheduled end to actual end; positive means late."""
    return minutes_between("scheduled_end_time", "actual_end_time").cast("int")


def on_time() -> Column:
    return F.expr("actual_end_time <= scheduled_end_time")


def late() -> Column:
    """Flag late tasks. Times are compared in seconds, so a late task can have a schedule variance of zero."""
    return F.expr("actual_end_time > scheduled_end_time")


def completed_bike(final_task_id: str) -> Column:
    """Return ``bike_unit_id`` if the row is for the final task, otherwise null."""
    return F.when(F.col("task_id") == final_task_id, F.col("bike_unit_id"))


def employee_age(as_of: date | None = None) -> Column:
    """Return the age an employee reaches in the year of ``as_of``, which defaults to today."""
    return F.year(F.lit(as_of) if as_of else F.current_date()) - F.year("birthday")


def task_epoch_seconds(time_of_day: str) -> Column:
    """Convert a time of day on the row's ``task_date`` to epoch seconds, for comparison across days."""
    return F.expr(f"bigint(unix_date(task_date)) * {SECONDS_PER_DAY} + {time_of_day}")


def to_epoch_seconds(timestamp: str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to epoch seconds, rounded down and comparable with ``task_epoch_seconds``."""
    seconds_of_day = (
        f"hour({timestamp}) * 3600 + minute({timestamp}) * 60 + second({timestamp})"
    )
    return F.expr(
        f"bigint(unix_date(date({timestamp}))) * {SECONDS_PER_DAY} + {seconds_of_day}"
    )


def from_epoch_seconds(seconds: str) -> Column:
    """Convert a ``task_epoch_seconds`` value to a ``TIMESTAMP_NTZ``, regardless of the session time zone."""
    return F.expr(
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL '1' SECOND * {seconds}"
    )


def log_facts() -> dict[str, Column]:
    """Return the facts derived from a log row alone, keyed by the column names used in metrics and SQL."""
    return {
        "duration_seconds": duration_seconds(),
        "task_duration": task_duration(),
        "schedule_variance_min": schedule_variance(),
        "on_time": on_time(),
        "late": late(),
    }


def with_facts(log_df: DataFrame) -> DataFrame:
    return log_df.withColumns(log_facts())
