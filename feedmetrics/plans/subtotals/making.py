"""Per-file and per-store subtotals for deriving region metrics without rereading raw lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.operators.aggregation import sum_count_aggs
from feedmetrics.operators.lookup import join_lookup
from feedmetrics.sources.tables import read_accepted, write_table
from feedmetrics.sources.workspace import checkpoint, new_scratch_path

# Display format for inspecting a subtotal.
SUBTOTAL_FORMAT = "{totalVisitors=%d, storeCount=%d}"


def compute_file_subtotals(accepted: DataFrame) -> DataFrame:
    """Return one subtotal per file and region, along with its text representation."""
    subtotals = accepted.groupBy("file_id", "region").agg(*sum_count_aggs())
    return subtotals.withColumn(
        "pair_text", F.format_string(SUBTOTAL_FORMAT, "total_visitors", "store_count")
    )


def file_subtotals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each file's subtotals per region so that later runs can skip rereading its lines."""
    subtotals = compute_file_subtotals(read_accepted(spark, data_dir))
    return write_table(subtotals, output or new_scratch_path(spark, "pairs"))


def compute_store_subtotals(accepted: DataFrame) -> DataFrame:
    """Return subtotals per region and store, with region totals and the store's visitor share."""
    store_totals = checkpoint(
        accepted.groupBy("region", "store_id").agg(*sum_count_aggs("record_count"))
    )
    region_totals = store_totals.groupBy("region").agg(
        F.sum("total_visitors").alias("region_visitors"),
        F.sum("record_count").alias("region_records"),
    )
    return join_lookup(store_totals, region_totals, ["region"]).withColumn(
        "visitor_share", F.try_divide("total_visitors", "region_visitors")
    )


def store_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each region's breakdown by store alongside the region totals."""
    return compute_store_subtotals(read_accepted(spark, data_dir))
