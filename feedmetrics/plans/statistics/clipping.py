"""Region averages that are robust to counter glitches, using iterative sigma clipping.

The feed is scanned once to build a histogram of visitors per region. A region's retained values
always form one range, so each iteration only joins that histogram with one summary row per region.
Regions that have converged are excluded from later iterations.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.operators.lookup import Lookup
from feedmetrics.operators.percentiles import build_histogram
from feedmetrics.sources.tables import read_accepted
from feedmetrics.sources.workspace import checkpoint

DEFAULT_SIGMA_THRESHOLD = 4

# Values exactly on the threshold are retained, e.g. the only differing value out of 17 (4 sigma).
# This tolerance prevents rounding error in the square root from clipping them.
_TOLERANCE_FACTOR = 1 + 1e-13

_HALF_RANGE = 2**32


def compute_sigma_clipped_averages(
    accepted: DataFrame, sigmas: float = DEFAULT_SIGMA_THRESHOLD
) -> DataFrame:
    """Average visitors per region, iteratively dropping values beyond `sigmas` standard deviations.

    The `rounds` column counts the iterations that dropped at least one value in the region.
    """
    if sigmas < 1:
        raise ValueError(f"{sigmas} standard deviations could clip a whole region away")

    def is_outlier(col_name: str) -> Column:
        distance = F.abs(F.col(col_name) - F.col("mean_whole") - F.col("mean_fraction"))
        return distance > F.col("deviation") * (sigmas * _TOLERANCE_FACTOR)

    has_outliers = is_outlier("min_kept") | is_outlier("max_kept")
    in_retained_range = F.col("visitors").between(F.col("min_kept"), F.col("max_kept"))
    is_inlier = in_retained_range & ~is_outlier("visitors")

    moments = _moments()
    initial_aggs = [
        F.sum("weight").alias("record_count"),
        F.lit(0).alias("rounds"),
        *moments,
    ]
    iteration_aggs = [
        F.max("record_count").alias("record_count"),
        (F.max("rounds") + 1).alias("rounds"),
        *moments,
    ]

    histogram = checkpoint(build_histogram(accepted, ["region"], "visitors"))
    summary = Lookup(histogram.groupBy("region").agg(*initial_aggs), ["region"])
    iteration_summaries = [summary.table]
    while not summary.table.filter(has_outliers).isEmpty():
        inliers = summary.attach_to(histogram).filter(has_outliers & is_inlier)
        summary.refresh(inliers.groupBy("region").agg(*iteration_aggs))
        iteration_summaries.append(summary.table)

    mean = (F.col("mean_whole") + F.col("mean_fraction")).alias("clipped_avg")
    converged = reduce(DataFrame.union, iteration_summaries).filter(~has_outliers)
    return converged.select(
        "region", "record_count", "kept_records", mean, "max_kept", "rounds"
    )


def _moments() -> list[Column]:
    """Return count, min, max, mean and standard deviation aggregates for a visitors histogram."""
    count = F.sum("weight")
    total = _exact_weighted_sum(F.col("visitors"))
    mean_whole = F.call_function("div", total, count)
    mean_fraction = (total % count).cast("double") / count
    return [
        count.alias("kept_records"),
        F.min("visitors").alias("min_kept"),
        F.max("visitors").alias("max_kept"),
        mean_whole.alias("mean_whole"),
        mean_fraction.alias("mean_fraction"),
        F.sqrt(
            _sum_squared_deviations(mean_whole) / count - mean_fraction * mean_fraction
        ).alias("deviation"),
    ]


def _exact_weighted_sum(value: Column) -> Column:
    return F.sum(value.cast("decimal(20,0)") * F.col("weight"))


def _sum_squared_deviations(centre: Column) -> Column:
    """Return the weighted sum of (visitors - centre) squared, accurate to double precision.

    Summing two squared 64-bit values overflows even a decimal, and doubles suffer catastrophic
    cancellation on large, close values. Instead, products of the 32-bit halves are summed exactly.
    The partial sums are also combined exactly, unless the result is so large that rounding is safe.
    """

    def split_high_low(value: Column) -> list[Column]:
        return [
            part.cast("decimal(10,0)")
            for part in (F.shiftright(value, 32), value % _HALF_RANGE)
        ]

    value_parts = split_high_low(F.col("visitors"))
    centre_parts = split_high_low(centre)

    def sum_products(i: int, j: int) -> Column:
        cross_terms = centre_parts[i] * _exact_weighted_sum(
            value_parts[j]
        ) + centre_parts[j] * _exact_weighted_sum(value_parts[i])
        return (
            _exact_weighted_sum(value_parts[i] * value_parts[j])
            - cross_terms
            + centre_parts[i] * centre_parts[j] * F.sum("weight")
        )

    high = sum_products(0, 0)
    mixed = sum_products(0, 1)
    low = sum_products(1, 1)
    scale = F.lit(_HALF_RANGE)
    exact_sum = F.try_add(
        F.try_multiply(F.try_add(F.try_multiply(high, scale), mixed * 2), scale), low
    )
    return F.coalesce(
        exact_sum.cast("double"),
        (high.cast("double") * scale + mixed * 2) * scale + low,
    )


def clipped_region_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's average visitors after removing outliers."""
    return compute_sigma_clipped_averages(read_accepted(spark, data_dir))
