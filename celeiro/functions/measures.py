"""Decimal-accurate arithmetic on measures, implemented with doubles for speed.

The feeds contain decimal values that reports round or compare with thresholds. For example, 500 daily
readings of 0.1 mm must sum to exactly 50 mm, regardless of partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from celeiro.functions.text import ColumnOrName, as_column

FIXED_POINT_SCALE = 1e6
_MAX_FIXED_POINT_VALUE = 1e9
_RELATIVE_TOLERANCE = 4e-15


def split_fixed_point(value: ColumnOrName) -> tuple[Column, Column]:
    """Split a value into an integer number of millionths and a remainder.

    Integer-valued doubles add without rounding error. The remainder is 0 for values with up to six decimal
    places; it holds any extra precision, or an out-of-range value, at ordinary floating-point accuracy.
    """
    value = as_column(value)
    scaled = F.when(
        F.abs(value) < _MAX_FIXED_POINT_VALUE, F.rint(value * FIXED_POINT_SCALE)
    ).otherwise(0.0)
    return scaled, value - scaled / FIXED_POINT_SCALE


def exact_sum(value: ColumnOrName) -> Column:
    """Return the decimal-accurate sum of a group, or null if it has no non-null values."""
    scaled, remainder = split_fixed_point(value)
    return F.sum(scaled) / FIXED_POINT_SCALE + F.sum(remainder)


def exact_mean(value: ColumnOrName) -> Column:
    """Return the decimal-accurate mean of a group, or null if it has no non-null values."""
    scaled, remainder = split_fixed_point(value)
    return F.try_divide(F.sum(scaled), F.count(value) * FIXED_POINT_SCALE) + F.avg(
        remainder
    )


def round2(value: ColumnOrName) -> Column:
    """Round half away from zero to two decimal places, treating values within floating-point error of a tie as ties."""
    hundredths = F.abs(value) * (100 * (1 + _RELATIVE_TOLERANCE)) + 1e-10
    return F.signum(value) * F.rint(hundredths) / 100 + 0.0


def below(value: ColumnOrName, threshold: ColumnOrName) -> Column:
    """Check ``value < threshold``, treating values within floating-point tolerance as equal."""
    return (
        as_column(value) < as_column(threshold) - F.abs(threshold) * _RELATIVE_TOLERANCE
    )


def null_if_zero(value: ColumnOrName) -> Column:
    return F.nullif(value, F.lit(0.0))


def per_hectare(amount: ColumnOrName, area: ColumnOrName) -> Column:
    """Return ``amount / area``, or null if the area is not positive."""
    return F.when(as_column(area) > 0, F.try_divide(amount, area))


def bin_by_lower_bounds(
    value: ColumnOrName, lower_bounds: Sequence[tuple[float, str]], default_label: str
) -> Column:
    """Return the label of the first bin where ``value >= bound``, else ``default_label``. Nulls are preserved."""
    value = as_column(value)
    cases = [F.when(value >= bound, label) for bound, label in lower_bounds]
    return F.coalesce(*cases, F.when(value.isNotNull(), default_label))


def bin_by_upper_bounds(
    value: ColumnOrName, upper_bounds: Sequence[tuple[float, str]], default_label: str
) -> Column:
    """Return the label of the first bin where ``value <= bound``, else ``default_label``. Nulls are preserved."""
    return bin_by_lower_bounds(
        -as_column(value),
        [(-bound, label) for bound, label in upper_bounds],
        default_label,
    )
