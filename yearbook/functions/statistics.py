"""Bivariate aggregates that return null instead of floating-point noise for constant input.

In each row, the two arguments must be either both non-null or both null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_distinct_values(column: Column | str) -> Column:
    """Return whether the group has at least two distinct values. Exact, unlike comparing the variance to zero."""
    return F.min(column) < F.max(column)


def slope(x: Column | str, y: Column | str) -> Column:
    """Return the slope of the least-squares regression of ``y`` on ``x``, or null if ``x`` is constant."""
    fitted_slope = F.try_divide(F.covar_pop(x, y), F.var_pop(x))
    return F.when(
        has_distinct_values(x),
        F.when(has_distinct_values(y), fitted_slope).otherwise(0.0),
    )


def intercept(x: Column | str, y: Column | str) -> Column:
    """Return the intercept of the least-squares regression of ``y`` on ``x``, or null if ``x`` is constant."""
    return F.avg(y) - slope(x, y) * F.avg(x)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation, or null if either column is constant (where ``corr`` would raise)."""
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        has_distinct_values(x) & has_distinct_values(y), clip(coefficient, -1.0, 1.0)
    )


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clamp the value to ``[lower, upper]``, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)
