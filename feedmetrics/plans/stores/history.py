"""Region history and reporting gaps for each store."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmetrics.operators.aggregation import latest_per_key
from feedmetrics.operators.validation import filter_dated_records
from feedmetrics.sources.tables import read_table, write_table
from feedmetrics.sources.workspace import new_scratch_path


def build_region_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a new version each time a store's region changes.

    Each day's region comes from its latest record. Days without records do not close a version.
    `valid_to` is the start of the next version, or null for the current one.
    """
    daily_latest = latest_per_key(
        filter_dated_records(records),
        ["store_id", "business_date"],
        ["sent_at", "record_id"],
    )
    # Each store now has at most one row per day, regardless of how many records it sent.
    store_window = Window.partitionBy("store_id")
    date_window = store_window.orderBy("business_date")
    version_starts = daily_latest.withColumns(
        {
            "day_no": F.row_number().over(date_window),
            "day_count": F.count("*").over(store_window),
            "region_before": F.lag("region").over(date_window),
        }
    ).filter(~F.col("region").eqNullSafe(F.col("region_before")))
    next_start = F.coalesce(F.lead("day_no").over(date_window), F.col("day_count") + 1)
    return version_starts.select(
        "store_id",
        F.row_number().over(date_window).alias("version_no"),
        "region",
        F.col("business_date").alias("valid_from"),
        F.lead("business_date").over(date_window).alias("valid_to"),
        (next_start - F.col("day_no")).alias("days_reported"),
    )


def store_region_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the effective-dated history of each store's reported region."""
    history = build_region_history(read_table(spark, data_dir, "store_records"))
    return write_table(history, output or new_scratch_path(spark, "history"))


def find_gaps(records: DataFrame, min_days: int) -> DataFrame:
    """Find gaps of at least `min_days` missing days between a store's valid records."""
    reported_days = (
        filter_dated_records(records).select("store_id", "business_date").distinct()
    )
    date_window = Window.partitionBy("store_id").orderBy("business_date")
    previous_date = F.lag("business_date").over(date_window)
    return reported_days.select(
        "store_id",
        F.date_add(previous_date, 1).alias("first_missing_date"),
        F.date_sub("business_date", 1).alias("last_missing_date"),
        (F.date_diff("business_date", previous_date) - 1).alias("missing_days"),
    ).filter(F.col("missing_days") >= min_days)


def store_reporting_gaps(
    spark: SparkSession, data_dir: str, min_days: int = 3
) -> DataFrame:
    """Find each store's reporting gaps, during which its region's totals are understated."""
    return find_gaps(read_table(spark, data_dir, "store_records"), min_days)
