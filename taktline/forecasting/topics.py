"""Forecast topics and their frequency and horizon settings."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Topic(NamedTuple):
    horizon: int = 30
    weekly: bool = False
    ceiling: float | None = None
    single_series: bool = False


TOPICS = {
    "bike_output": Topic(single_series=True),
    "on_time_rate": Topic(horizon=12, weekly=True, ceiling=100.0, single_series=True),
    "task_duration": Topic(),
    "dept_throughput": Topic(),
}


def topic_setting(name: str) -> Column:
    """Look up a ``Topic`` field by each row's ``topic``, so that all topics can share one query plan."""
    values = {topic: getattr(settings, name) for topic, settings in TOPICS.items()}
    cases = " ".join(
        f"WHEN '{topic}' THEN {value}"
        for topic, value in values.items()
        if value is not None
    )
    return F.expr(f"CASE topic {cases} END")
