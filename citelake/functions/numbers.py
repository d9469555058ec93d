"""Null-safe sums and ratios, and score rounding for deterministic ordering."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(column), lit(0))


def safe_ratio(
    numerator: Column, denominator: Column, decimals: int | None = None
) -> Column:
    """Return ``numerator / denominator``, or 0 if either is null or the denominator is zero.

    If ``decimals`` is set, both operands must be integers. They are divided as decimals so that ties
    always round away from zero, which binary floating point can't guarantee.
    """
    if decimals is None:
        return coalesce(try_divide(numerator, denominator), lit(0.0))
    decimal_ratio = try_divide(
        numerator.cast("decimal(20,0)"), denominator.cast("decimal(20,0)")
    )
    return coalesce(F.round(decimal_ratio, decimals).cast("double"), lit(0.0))


def percent(
    numerator: Column, denominator: Column, decimals: int | None = None
) -> Column:
    return safe_ratio(numerator * 100, denominator, decimals)


def round_score(score: Column | str) -> Column:
    """Round a score to six decimals so that floating-point summation order doesn't affect rankings."""
    return F.round(score, 6)
