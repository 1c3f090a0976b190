"""Shared column expressions for typed prices, weights and ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INFINITY = float("inf")


def is_positive_finite(column: str) -> Column:
    """Check whether a price or weight is positive and finite. Never returns null.

    Spark orders NaN above infinity, so the upper bound excludes both.
    """
    value = F.col(column)
    return value.isNotNull() & (value > 0) & (value < _INFINITY)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < _INFINITY, value)


def geometric_mean(value: Column | str) -> Column:
    """Aggregate the non-null values, which must be positive, to their geometric mean."""
    return F.exp(F.avg(F.ln(value)))


def ratio_of_sums(numerator: Column | str, denominator: Column | str) -> Column:
    """Aggregate to ``sum(numerator) / sum(denominator)``, or null on division by zero."""
    return F.try_divide(F.sum(numerator), F.sum(denominator))


def round_float(value: Column, decimals: int = 6) -> Column:
    """Round in floating point so that numerical error from logarithms does not affect comparisons.

    ``F.round`` would allocate a ``BigDecimal`` for every row.
    """
    scale = 10.0**decimals
    return F.rint(value * scale) / scale


def round_to_significant_digits(value: Column, digits: int) -> Column:
    """Round a positive value to a number of significant digits."""
    scale = F.pow(F.lit(10.0), digits - 1 - F.floor(F.log10(value)))
    return F.try_divide(F.rint(value * scale), scale)


def is_late_arriving() -> Column:
    """Check whether a price observation was loaded more than one day after its ``change_date``."""
    return F.datediff(F.col("load_time").cast("date"), "change_date") > 1
