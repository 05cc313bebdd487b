"""Exact integer arithmetic for metrics, with rounding deferred until output.

Every mean and percentage in the reports is a ratio of two integer sums. Keeping the numerator and denominator lets a
report compare and rank on the unrounded value and round only once, so results do not depend on partitioning or row
order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def _cast_to_decimal(int_expr: str) -> str:
    """Cast an integer SQL expression to decimal, since products of sums over trillions of rows overflow 64 bits."""
    return f"CAST({int_expr} AS DECIMAL(38, 0))"


def _decimal_product(left: str, right: str) -> str:
    return f"{_cast_to_decimal(left)} * {_cast_to_decimal(right)}"


@dataclass(frozen=True)
class Ratio:
    """A ratio of two integer SQL expressions; null if the denominator is zero or either operand is null."""

    numerator: str
    denominator: str = "1"

    @property
    def value(self) -> Column:
        """The ratio as the nearest double. Equal ratios give equal doubles, so tie and threshold checks are safe."""
        return F.expr(
            f"try_divide(double({self.numerator}), double({self.denominator}))"
        )

    @property
    def rounded(self) -> Column:
        """The ratio rounded to two decimal places, with ties rounded away from zero."""
        num = _cast_to_decimal(self.numerator)
        denom = _cast_to_decimal(f"nullif({self.denominator}, 0)")
        return F.expr(
            f"(200 * {num} + if({num} < 0, -1, 1) * abs({denom})) div (2 * {denom}) / 100"
        )

    def __sub__(self, other: Ratio) -> Ratio:
        return Ratio(
            f"{_decimal_product(self.numerator, other.denominator)} - {_decimal_product(other.numerator, self.denominator)}",
            _decimal_product(self.denominator, other.denominator),
        )

    def percent_of(self, total: Ratio) -> Ratio:
        return Ratio(
            f"100 * {_decimal_product(self.numerator, f'nullif({total.denominator}, 0)')}",
            _decimal_product(self.denominator, total.numerator),
        )

    def percent_change_from(self, previous: Ratio) -> Ratio:
        return self.percent_of(previous) - Ratio("100")


def percent(part: str, total: str) -> Ratio:
    """Return ``part`` as a percentage of ``total``. Both are integer SQL expressions."""
    return Ratio(f"100 * ({part})", total)


@dataclass(frozen=True)
class StandardDeviation:
    """The sample standard deviation of integers, computed from their count, sum and sum of squares."""

    count: str
    total: str
    squares: str

    @property
    def _variance(self) -> Ratio:
        numerator = f"{_decimal_product(self.count, self.squares)} - {_decimal_product(self.total, self.total)}"
        return Ratio(numerator, _decimal_product(self.count, f"{self.count} - 1"))

    @property
    def value(self) -> Column:
        return F.sqrt(self._variance.value)

    @property
    def rounded(self) -> Column:
        """The standard deviation rounded half up to two decimals, using an integer square root in units of 0.005."""
        variance = self._variance
        scaled_variance = (
            f"(40000 * ({variance.numerator})) div nullif({variance.denominator}, 0)"
        )
        return F.expr(f"(floor(sqrt({scaled_variance})) + 1) div 2 / 100")
