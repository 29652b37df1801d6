"""Exact order statistics of groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmetrics.operators.ordering import with_running_total

# Each scan in `nth_smallest` determines this many bits of the result.
_BITS_PER_SCAN = 13

_BANDS_PER_DOUBLING = 1024
_LOWEST_BAND_OF_COUNTS = 2**16


def build_histogram(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Count the occurrences of each value per key as `weight`."""
    return df.groupBy(*keys, value_column).agg(F.count("*").alias("weight"))


def weighted_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
    lowest_band: float = _LOWEST_BAND_OF_COUNTS,
) -> DataFrame:
    """Per key, return the smallest value whose cumulative `weight` reaches each named percentile.

    There is no interpolation, so a median is the lower of two middle values.

    A key's values are sorted in bands that can go to different tasks: one for values up to
    `lowest_band`, then logarithmic bands, each 0.07% wide. The default suits integers: below
    about 90 million, a band holds at most 65,536 values, and a key has under 50,000 bands.
    """
    band = F.floor(
        F.log2(F.greatest(value_column, F.lit(lowest_band))) * _BANDS_PER_DOUBLING
    )
    cumulative = with_running_total(
        histogram, keys, [value_column], F.col("weight"), band
    )

    def percentile_agg(percent: int) -> Column:
        is_reached = F.col("running_total") * 100 >= F.col("key_total") * percent
        return F.min(F.when(is_reached, F.col(value_column)))

    return cumulative.groupBy(*keys).agg(
        *(percentile_agg(percent).alias(name) for name, percent in percentiles.items())
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute exact percentiles per key for a column of non-negative integers."""
    return weighted_percentiles(
        build_histogram(df, keys, value_column), keys, value_column, percentiles
    )


def nth_smallest(df: DataFrame, column: str, rank: int) -> int:
    """Return the value at the 1-based `rank` of an integer column in ascending order.

    The data is not sorted: each scan splits the remaining range into a few thousand buckets, counts
    them and narrows to the bucket containing the rank. Five scans cover any 64-bit range.
    """
    value = F.col(column)
    low, high, count = df.agg(F.min(value), F.max(value), F.count(value)).first()
    if not 1 <= rank <= count:
        raise ValueError(f"no place {rank} among {count} values")
    while low < high:
        shift = max(0, (high - low).bit_length() - _BITS_PER_SCAN)
        bucket_counts = (
            df.filter(value.between(low, high))
            .groupBy(F.shiftright(value, shift))
            .count()
        )
        for bucket, size in sorted(bucket_counts.collect()):
            if rank <= size:
                low = bucket << shift
                high = ((bucket + 1) << shift) - 1
                break
            rank -= size
    return low
