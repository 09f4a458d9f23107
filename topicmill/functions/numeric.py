"""Numeric expressions and aggregates that are not built into Spark."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO_TOLERANCE = 1e-9
"""Differences below this are treated as floating-point summation error and reported as 0."""

TIE_DECIMALS = 9
"""Scores that are equal to this many decimal places are tied. Ties are broken by id."""

_FIXED_POINT_SCALE = float(2**40)

# Coefficients of 1/x, 1/x^3, 1/x^5 and so on in Stirling's series for the logarithm of the gamma function.
_STIRLING_COEFFICIENTS = (1 / 12, -1 / 360, 1 / 1260, -1 / 1680, 1 / 1188)
_STIRLING_THRESHOLD = 10


def snap_to_zero(value: Column) -> Column:
    """Return ``value``, or 0 if it is within :data:`ZERO_TOLERANCE` of 0."""
    return F.when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def to_fixed_point(fraction: Column) -> tuple[Column, Column]:
    """Encode a fraction between 0 and 1 as high and low fixed-point integers of 40 fractional bits each.

    Integer sums are order-independent, unlike floating-point sums. Summing the two parts therefore gives words with
    equal counts exactly equal weights, regardless of partitioning. Eight million values can be summed without overflow.
    """
    scaled = fraction * _FIXED_POINT_SCALE
    high = F.floor(scaled)
    return high, F.floor((scaled - high) * _FIXED_POINT_SCALE)


def from_fixed_point(high: Column, low: Column) -> Column:
    """Convert summed :func:`to_fixed_point` parts back to a double."""
    return (high + low / _FIXED_POINT_SCALE) / _FIXED_POINT_SCALE


def log_gamma(x: Column) -> Column:
    """Compute the natural logarithm of the gamma function for ``x > 0``, accurate to about 13 digits."""
    product = x
    for offset in range(1, _STIRLING_THRESHOLD):
        product = product * (x + offset)
    return F.when(x >= _STIRLING_THRESHOLD, _stirling(x)).otherwise(
        _stirling(x + _STIRLING_THRESHOLD) - F.log(product)
    )


def _stirling(x: Column) -> Column:
    series = F.lit(0.0)
    for coefficient in reversed(_STIRLING_COEFFICIENTS):
        series = series / (x * x) + coefficient
    return (x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + series / x


def zero_filled_min(column: str, size: Column) -> Column:
    """Aggregate: return the minimum of ``size`` non-negative values, treating missing rows as 0."""
    return F.when(F.count(column) < size, 0.0).otherwise(F.min(column))


def zero_filled_variance(column: str, size: Column) -> Column:
    """Aggregate: return the sample variance of ``size`` values, treating missing rows as 0.

    The result is null for a single value and exactly 0 if all values are equal.
    """
    n_rows = F.count(column)
    sum_of_squares = (
        n_rows * F.var_pop(column)
        + F.pow(F.avg(column), 2) * n_rows * (size - n_rows) / size
    )
    is_constant = zero_filled_min(column, size) == F.max(column)
    return F.when(
        size > 1, F.when(is_constant, 0.0).otherwise(sum_of_squares / (size - 1))
    )


def uniform_hash(seed: int, *columns: str) -> Column:
    """Hash the seed and columns to a pseudorandom number strictly between 0 and 1.

    Unlike ``rand``, the result is deterministic across repartitioning and task retries.
    """
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) + 0.5) / float(
        2**52
    )


def bitmap_bucket(column: str) -> Column:
    """Return a value's bucket of 64 consecutive integers. Group by it to use :func:`count_distinct_in_bucket`."""
    return F.shiftright(column, 6)


def count_distinct_in_bucket(column: str) -> Column:
    """Aggregate: count the distinct values in one :func:`bitmap_bucket`. They are shuffled as one 64-bit bitmap."""
    return F.bit_count(F.bit_or(F.expr(f"shiftleft(1L, int({column} & 63))")))


def jaccard(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity (intersection over union) of two non-empty arrays."""
    return F.size(F.array_intersect(left, right)) / F.size(F.array_union(left, right))


def decade_of(date_column: str) -> Column:
    """Return the year of a date, rounded down to a multiple of 10."""
    return F.year(date_column) - F.pmod(F.year(date_column), F.lit(10))
