"""Incrementally update daily region metrics by merging in only new lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.functions.dates import year_month
from feedmetrics.operators.aggregation import (
    merge_sum_count_aggs,
    sum_count_aggs,
    with_average,
)
from feedmetrics.operators.id_sets import ID_SET_SCHEMA, build_id_set, exclude_known_ids
from feedmetrics.operators.validation import get_accepted_lines
from feedmetrics.sources.tables import read_table
from feedmetrics.sources.versioned import VersionedTable
from feedmetrics.sources.workspace import checkpoint, new_scratch_path

_SCHEMA = """
    feed_date date, region string, total_visitors bigint, store_count bigint, avg_visitors double,
    last_received_at timestamp_ntz"""
_APPLIED_IDS = "applied_ids"


def daily_metrics_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of metrics per feed date and region, partitioned by month."""
    return VersionedTable(spark, path, _SCHEMA, section=year_month("feed_date"))


def merge_new_lines(table: VersionedTable, lines: DataFrame) -> None:
    """Merge unprocessed lines into the table, with one commit per arrival month.

    Each commit also logs the line IDs it processed, so the load is idempotent and order-independent,
    and an interrupted load resumes from its last commit. Only new lines are parsed. Late-arriving
    lines are counted under their original feed date.
    """
    if table.version() >= 0:
        processed_ids = table.read_log(_APPLIED_IDS, ID_SET_SCHEMA)
        if processed_ids.isEmpty():
            raise ValueError(
                "the table does not say which lines it has counted; load a new one"
            )
        lines = exclude_known_ids(lines, "line_id", processed_ids)
    arrival_month = year_month("received_at").alias("arrival_month")
    line_ids = checkpoint(build_id_set(lines, "line_id", arrival_month))
    increments = checkpoint(
        get_accepted_lines(lines)
        .groupBy(arrival_month, "feed_date", "region")
        .agg(*sum_count_aggs(), F.max("received_at").alias("last_received_at"))
    )
    for (month,) in sorted(line_ids.select("arrival_month").distinct().collect()):
        increment, applied_ids = (
            df.filter(F.col("arrival_month") == month).drop("arrival_month")
            for df in (increments, line_ids)
        )
        table.merge(increment, _merge_increment, logs={_APPLIED_IDS: applied_ids})


def _merge_increment(stored: DataFrame, increment: DataFrame) -> DataFrame:
    grouped = (
        stored.drop("avg_visitors")
        .unionByName(increment)
        .groupBy("feed_date", "region")
    )
    last_received_at = F.max("last_received_at").alias("last_received_at")
    return with_average(grouped.agg(*merge_sum_count_aggs(), last_received_at))


def incremental_daily_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the stored daily region metrics from the feed, including late-arriving files."""
    table = daily_metrics_table(spark, output or new_scratch_path(spark, "daily"))
    merge_new_lines(table, read_table(spark, data_dir, "feed_lines"))
    return table.read()
