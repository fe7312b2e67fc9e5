"""Null-aware sum and ratio expressions shared by the reports."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column. Columns are returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def add(*cols: Column | str) -> Column:
    """Add columns row-wise. The result is null if any operand is null."""
    return reduce(operator.add, map(as_column, cols))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def totals(*names: str) -> list[Column]:
    """Return the :func:`total` of each column, aliased to its original name."""
    return [total(name).alias(name) for name in names]


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null unless the denominator is positive."""
    divisor = as_column(denominator)
    return F.when(divisor > 0, as_column(numerator) / divisor)


def pooled_rate(numerator: str, denominator: str) -> Column:
    """Compute the ratio of sums over rows where both columns are non-null.

    Rows that predate a measure would otherwise dilute its rate.
    """
    return ratio(
        F.sum(F.when(F.isnotnull(denominator), F.col(numerator))),
        F.sum(F.when(F.isnotnull(numerator), F.col(denominator))),
    )
