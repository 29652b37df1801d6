"""Averages and integer division."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def average(total_col: str, count_col: str) -> Column:
    """Return the unrounded total / count, or 0.0 if the count is zero or either value is null."""
    return F.coalesce(F.try_divide(total_col, count_col), F.lit(0.0))


def rounded_average(total_col: str, count_col: str) -> Column:
    """Return total / count rounded half up to two decimals, or 0.00 if the count is zero or null.

    Both columns must be non-negative. Integer arithmetic keeps ties and totals above 2^53 exact,
    which a double would not.
    """
    divisor = F.col(count_col).cast("decimal(19,0)")
    numerator = F.col(total_col).cast("decimal(19,0)") * 200 + divisor
    quotient = (numerator - numerator % (divisor * 2)) / (divisor * 200)
    return F.when(divisor > 0, quotient).otherwise(0).cast("decimal(21,2)")


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division without converting to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def compute_chunk_size(total: int, num_chunks: int) -> int:
    """Return `total` divided by `num_chunks`, rounded up, with a minimum of 1."""
    return max(1, (total + num_chunks - 1) // num_chunks)
