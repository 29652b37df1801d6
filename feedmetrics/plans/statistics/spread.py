"""Visitor distributions per region and outlier detection per store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.operators.lookup import join_lookup
from feedmetrics.operators.percentiles import (
    build_histogram,
    exact_percentiles,
    weighted_percentiles,
)
from feedmetrics.operators.validation import filter_valid_records
from feedmetrics.sources.tables import read_table
from feedmetrics.sources.workspace import checkpoint

PERCENTILES = {"p25": 25, "p50": 50, "p75": 75, "p99": 99}
OUTLIER_FACTOR = 5


def describe_visitors(records: DataFrame) -> DataFrame:
    """Return visitor min, max, exact percentiles and population standard deviation per region.

    The records are scanned once to build a histogram, from which all statistics are derived.
    """
    histogram = checkpoint(
        build_histogram(filter_valid_records(records), ["region"], "visitors")
    )
    percentiles = weighted_percentiles(histogram, ["region"], "visitors", PERCENTILES)

    # Centre on the median for numerical stability: it is within one standard deviation of the mean.
    offset = (F.col("visitors") - F.col("p50")).cast("double")
    weight = F.col("weight")
    mean_offset = F.sum(weight * offset) / F.sum(weight)
    variance = F.sum(weight * offset**2) / F.sum(weight) - mean_offset**2
    return (
        join_lookup(histogram, percentiles, ["region"])
        .groupBy("region")
        .agg(
            F.sum(weight).alias("record_count"),
            F.min("visitors").alias("min_visitors"),
            *(F.any_value(name).alias(name) for name in PERCENTILES),
            F.max("visitors").alias("max_visitors"),
            F.sqrt(variance).alias("stddev_visitors"),
        )
    )


def visitor_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact visitor distribution statistics per region to complement the average."""
    return describe_visitors(read_table(spark, data_dir, "store_records"))


def find_outliers(records: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Return deduplicated records with more than `factor` times their store's median visitors.

    Only stores whose maximum exceeds that threshold are joined back to the records.
    """
    valid_records = filter_valid_records(records)
    visits = valid_records.select("record_id", "store_id", "visitors").distinct()
    store_stats = exact_percentiles(
        visits, ["store_id"], "visitors", {"median_visitors": 50, "peak": 100}
    )
    # The threshold is null on 64-bit overflow, so no record exceeds it.
    threshold = F.try_multiply("median_visitors", F.lit(factor))
    columns = ["record_id", "store_id", "region", "business_date", "visitors"]
    return (
        join_lookup(
            valid_records.select(*columns),
            store_stats.filter(F.col("peak") > threshold),
            ["store_id"],
        )
        .filter(F.col("visitors") > threshold)
        .select(*columns, "median_visitors")
        .distinct()
    )


def visitor_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid records that are far above their store's median visitors and distort averages."""
    return find_outliers(read_table(spark, data_dir, "store_records"))
