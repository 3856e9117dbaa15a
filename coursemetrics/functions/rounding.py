"""Rounding of doubles that matches Python and NumPy.

Spark's ``round`` and ``bround`` round the shortest decimal representation of a double, which differs
from both on values such as 2.675. This matters because findings compare rounded values with thresholds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Multiplying by 2**27 + 1 splits a double into high and low parts whose products are exact.
_SPLITTER = 2.0**27 + 1
# Doubles of at least this magnitude have no fractional part.
_INTEGRAL_THRESHOLD = 2.0**52
# Measures have at most five decimal places, so rounding at this scale recovers their exact sums.
_SUM_ROUNDING_SCALE = 1e7


def round_exact(value: Column, digits: int) -> Column:
    """Round the exact binary value, ties to even: 2.675 becomes 2.67.

    Scaling can produce a tie even when the original value is not one. Such ties are resolved by
    the sign of the product's rounding error, computed as in Dekker (1971), "A floating-point
    technique for extending the available precision".
    """
    scale = 10.0**digits
    scaled = value * scale
    nearest = F.rint(scaled)
    split_product = value * _SPLITTER
    high_part = split_product - (split_product - value)
    error = (high_part * scale - scaled) + (value - high_part) * scale
    return (
        F.when(F.abs(scaled) >= _INTEGRAL_THRESHOLD, value)
        .when(
            F.abs(scaled - nearest) == 0.5,
            F.rint(scaled + F.signum(error) * 0.5) / scale,
        )
        .otherwise(nearest / scale)
    )


def round_scaled(value: Column, digits: int) -> Column:
    """Scale first and then round, ties to even: 2.675 becomes 2.68. Used for means and medians."""
    scale = 10.0**digits
    return F.rint(value * scale) / scale


def rounded_mean(total: Column, count: Column, digits: int) -> Column:
    """Return ``total / count`` rounded to ``digits`` places, or null if the count is 0.

    Floating-point summation error is removed from the total first, so that ties round the same
    way regardless of how the rows were partitioned.
    """
    return round_scaled(
        F.try_divide(F.rint(total * _SUM_ROUNDING_SCALE) / _SUM_ROUNDING_SCALE, count),
        digits,
    )


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is 0."""
    return F.try_divide(numerator * 100.0, denominator)


def rounded_percentage(numerator: Column, denominator: Column) -> Column:
    """Return the percentage rounded to one decimal place, as used in reports and findings."""
    return round_exact(percentage(numerator, denominator), 1)


def share_pct(flag: Column) -> Column:
    """Aggregate to the percentage of non-null flags that are true, or null if there are no non-null flags."""
    return percentage(F.count_if(flag), F.count(flag))
