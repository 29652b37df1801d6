"""Compute final metrics from subtotals that were pre-aggregated upstream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.operators.aggregation import (
    merge_sum_count_aggs,
    rollup_grain,
    with_average,
)
from feedmetrics.operators.validation import filter_valid_subtotals
from feedmetrics.sources.region_warnings import warn_of_empty_regions
from feedmetrics.sources.tables import read_table, write_table
from feedmetrics.sources.workspace import new_scratch_path


def merge_by_region(subtotals: DataFrame, output: str) -> DataFrame:
    """Overwrite `output` with merged subtotals per region, and warn about zero-count regions."""
    merged = (
        filter_valid_subtotals(subtotals)
        .groupBy("region")
        .agg(*merge_sum_count_aggs(), F.count("*").alias("subtotal_count"))
    )
    metrics = write_table(with_average(merged), output)
    warn_of_empty_regions(metrics, output)
    return metrics


def merge_subtotals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the franchises' subtotals into final region metrics."""
    subtotals = read_table(spark, data_dir, "region_subtotals")
    return merge_by_region(subtotals, output or new_scratch_path(spark, "metrics"))


def roll_up(subtotals: DataFrame) -> DataFrame:
    """Roll up to DAY, MONTH, REGION and ALL grains. Undated rows count only in REGION and ALL."""
    region = F.col("region")
    day = F.col("business_date")
    rolled_up = (
        filter_valid_subtotals(subtotals)
        .groupBy(region, day)
        .agg(*merge_sum_count_aggs())
        .withColumn("month", F.trunc(day, "month"))
        .rollup(region, "month", day)
        .agg(rollup_grain("DAY", "MONTH", "REGION", "ALL"), *merge_sum_count_aggs())
        .filter(F.col("month").isNotNull() | F.col("grain").isin("REGION", "ALL"))
    )
    period_start = F.coalesce(day, "month").alias("period_start")
    return with_average(
        rolled_up.select("grain", region, period_start, "total_visitors", "store_count")
    )


def subtotal_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the daily subtotals to months, regions and a grand total."""
    return roll_up(read_table(spark, data_dir, "region_subtotals"))
