"""Daily visitor trends per region."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmetrics.operators.aggregation import sum_count_aggs
from feedmetrics.operators.validation import filter_dated_records
from feedmetrics.sources.tables import read_table


def compute_daily_trends(records: DataFrame) -> DataFrame:
    """Return each region's daily sum and count, 7-day rolling average and week-over-week change."""
    daily_totals = (
        filter_dated_records(records)
        .groupBy("region", "business_date")
        .agg(*sum_count_aggs())
    )
    # Range frames span calendar days rather than rows, so a day without records is a gap.
    date_window = Window.partitionBy("region").orderBy(F.unix_date("business_date"))
    rolling_7d = date_window.rangeBetween(-6, 0)
    lag_7d = date_window.rangeBetween(-7, -7)
    visitor_sum = F.sum("total_visitors")
    return daily_totals.withColumns(
        {
            "avg_visitors_7d": visitor_sum.over(rolling_7d)
            / F.sum("store_count").over(rolling_7d),
            "week_change": F.col("total_visitors") - visitor_sum.over(lag_7d),
        }
    )


def region_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily visitors per region with a 7-day rolling average and week-over-week change."""
    return compute_daily_trends(read_table(spark, data_dir, "store_records"))
