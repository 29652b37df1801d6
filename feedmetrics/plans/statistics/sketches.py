"""Approximate statistics from mergeable sketches, in one scan and without shuffling raw records.

Each scan task builds its own sketches. They are merged in two stages, first within buckets (`lane`),
so that no single task has to merge a large region's sketches from the whole cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.operators.aggregation import rollup_grain, sum_aggs
from feedmetrics.session import overridden
from feedmetrics.sources.tables import read_accepted
from feedmetrics.sources.workspace import checkpoint

DEFAULT_PERCENTILES = (50, 90, 99)
# Midpoint between 0.5%, where a store must be reported, and 0.4%, below which it must not be.
HOT_STORE_MIN_SHARE = 0.0045

_NUM_BUCKETS = 256
# With 2^14 registers, the standard error of a distinct count is 0.8%.
_REGISTER_BITS = 14
# At this size, a quantile's rank error is below 0.04% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192
# With this many counters, the error in a store's count is at most 0.035% of a bucket's records,
# and an unreported store accounts for at most 0.025% of them.
_MAX_TRACKED_STORES = 10_000
_MAX_REPORTED_STORES = 4_000
# A task with more groups than this falls back to sort-based aggregation; Spark's default is 128.
_SKETCH_AGG_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024"
}


def _build_partial_sketches(
    records: DataFrame, keys: Sequence[str], sketch_agg: Column
) -> DataFrame:
    """Compute a `sketch` and exact `record_count` per key and bucket."""
    buckets = records.groupBy(
        *keys, (F.spark_partition_id() % _NUM_BUCKETS).alias("lane")
    )
    with overridden(records.sparkSession, _SKETCH_AGG_SETTINGS):
        return checkpoint(
            buckets.agg(sketch_agg.alias("sketch"), F.count("*").alias("record_count"))
        )


def estimate_distinct_stores(accepted: DataFrame) -> DataFrame:
    """Count records and estimate distinct stores (HyperLogLog) at MONTH, REGION and ALL grains.

    Undated lines are included only in REGION and ALL.
    """
    records = accepted.withColumn("month_start", F.trunc("feed_date", "month"))
    keys = ["region", "month_start"]
    grain = rollup_grain("MONTH", "REGION", "ALL")
    approx_stores = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        _build_partial_sketches(
            records, keys, F.hll_sketch_agg("store_id", _REGISTER_BITS)
        )
        .rollup(*keys)
        .agg(grain, *sum_aggs("record_count"), approx_stores.alias("approx_stores"))
        .filter(F.col("month_start").isNotNull() | (F.col("grain") != "MONTH"))
        .select("grain", *keys, "record_count", "approx_stores")
    )


def approx_distinct_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct stores in each region, per month and overall."""
    return estimate_distinct_stores(read_accepted(spark, data_dir))


def estimate_quantiles(
    accepted: DataFrame, percentiles: Sequence[int] = DEFAULT_PERCENTILES
) -> DataFrame:
    """Estimate visitor percentiles per region (KLL). Each estimate is an observed value."""
    sketch_agg = F.kll_sketch_agg_bigint("visitors", _QUANTILE_SKETCH_SIZE)
    quantiles = F.kll_sketch_get_quantile_bigint(
        F.kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE),
        F.lit([pct / 100 for pct in percentiles]),
    )
    percentile_map = F.map_from_arrays(F.lit([*percentiles]), "quantiles")
    return (
        _build_partial_sketches(accepted, ["region"], sketch_agg)
        .groupBy("region")
        .agg(*sum_aggs("record_count"), quantiles.alias("quantiles"))
        .select("*", F.explode(percentile_map).alias("pct", "approx_visitors"))
        .select("region", "pct", "record_count", "approx_visitors")
    )


def approx_visitor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of visitors per region from the raw feed."""
    return estimate_quantiles(read_accepted(spark, data_dir))


def find_hot_stores(
    accepted: DataFrame, min_share: float = HOT_STORE_MIN_SHARE
) -> DataFrame:
    """Return stores estimated to have at least `min_share` of all records (frequent items)."""
    top_k_args = F.lit(_MAX_REPORTED_STORES), F.lit(_MAX_TRACKED_STORES)
    top_k_agg = F.call_function("approx_top_k", F.col("store_id"), *top_k_args)
    partial_sketches = _build_partial_sketches(accepted, [], top_k_agg)
    return (
        partial_sketches.select(F.inline("sketch").alias("store_id", "approx_records"))
        .groupBy("store_id")
        .agg(*sum_aggs("approx_records"))
        .withColumn(
            "total_records", partial_sketches.agg(F.sum("record_count")).scalar()
        )
        .filter(F.col("approx_records") >= F.col("total_records") * min_share)
    )


def approx_hot_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-volume stores that would cause skew when partitioning by store."""
    return find_hot_stores(read_accepted(spark, data_dir))
