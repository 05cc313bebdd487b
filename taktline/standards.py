"""The plant's operating standards: assembly line configuration and alert thresholds."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Line:
    """Assembly line configuration. A bike enters at ``first_task`` and is completed once ``final_task`` is logged."""

    first_task: str = "T1"
    final_task: str = "T14"
    shift_minutes: int = 540


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the five health checks, and the relative gap past a threshold where each severity tier starts."""

    on_time_pct: float = 90
    duration_pct: float = 120
    utilization_pct: float = 60
    throughput_drop_pct: float = 15
    daily_bikes: float = 25
    critical_gap: float = 0.15
    warning_gap: float = -0.02

    @property
    def throughput_pct(self) -> float:
        """Minimum department throughput, as a percentage of the previous week's task count."""
        return 100 - self.throughput_drop_pct
