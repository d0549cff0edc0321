"""Aggregate expressions shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def weighted_mean(value: str, weight: str) -> Column:
    """Return the weighted mean of the non-null values, or null if there are none."""
    effective_weight = F.when(F.col(value).isNotNull(), F.col(weight))
    return F.try_divide(F.sum(F.col(value) * effective_weight), F.sum(effective_weight))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def has_multiple_values(value: str) -> Column:
    """Check whether a column has more than one distinct value.

    Compares min and max because rounding error can give a constant column a nonzero variance.
    """
    return F.min(value) < F.max(value)


def spread(value: str) -> Column:
    """Return the population standard deviation, which is exactly 0 for a constant column."""
    return F.when(has_multiple_values(value), F.stddev_pop(value)).otherwise(0.0)
