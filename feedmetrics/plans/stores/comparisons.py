"""Store comparisons within each region: top stores by visitors and cohorts by opening year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.operators.aggregation import sum_count_aggs, top_per_key
from feedmetrics.operators.validation import filter_valid_records
from feedmetrics.sources.tables import read_accepted, read_table


def rank_stores(accepted: DataFrame, places: int) -> DataFrame:
    """Return each region's top `places` stores by total visitors, breaking ties by lowest id."""
    store_totals = accepted.groupBy("region", "store_id").agg(
        *sum_count_aggs("record_count")
    )
    sort_cols = [F.desc("total_visitors"), "store_id"]
    return top_per_key(
        store_totals, ["region"], sort_cols, places, "store_rank"
    ).select("region", "store_rank", "store_id", "total_visitors", "record_count")


def top_stores(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return the stores with the most visitors in each region (top ten by default)."""
    return rank_stores(read_accepted(spark, data_dir), places)


def compare_cohorts(records: DataFrame) -> DataFrame:
    """Aggregate visitors and revenue by region and opening year; null years form their own cohort.

    Revenue per visitor uses only records with non-null, non-negative revenue.
    """
    has_revenue = F.col("daily_revenue") >= 0
    revenue = F.sum(F.when(has_revenue, F.col("daily_revenue")).otherwise(0))
    visitors_with_revenue = F.sum(F.when(has_revenue, F.col("visitors")))
    return (
        filter_valid_records(records)
        .groupBy("region", F.year("opening_date").alias("opening_year"))
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("store_id").alias("distinct_stores"),
            F.sum("visitors").alias("total_visitors"),
            (F.sum("visitors") / F.count("*")).alias("avg_visitors"),
            revenue.alias("total_revenue"),
            F.try_divide(revenue, visitors_with_revenue).alias("revenue_per_visitor"),
        )
    )


def opening_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report visitors and revenue per visitor by region and store opening year."""
    return compare_cohorts(read_table(spark, data_dir, "store_records"))
