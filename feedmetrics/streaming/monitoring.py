"""Streaming monitoring of the incoming feed for rejected lines and unknown regions.

Each micro-batch is aggregated to a few rows and committed to a table, versioned by batch ID. The
table is the only state, and writes are idempotent: a batch replayed after a restart is skipped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedmetrics.functions.dates import truncate_to_hour
from feedmetrics.operators.aggregation import sum_aggs
from feedmetrics.operators.lookup import broadcast_if_small
from feedmetrics.operators.validation import (
    get_accepted_lines,
    classify,
    outcome_counters,
    skip_rate_exceeds,
)
from feedmetrics.sources.tables import read_table
from feedmetrics.sources.versioned import LayeredTable, VersionedTable
from feedmetrics.sources.workspace import cached, new_scratch_path
from feedmetrics.streaming.batches import write_batch
from feedmetrics.streaming.inputs import replay_table
from feedmetrics.streaming.running import start

ALERT_SKIP_PERCENT = 10

_HOURLY_COUNTERS_SCHEMA = """
    hour_start timestamp_ntz, records_processed bigint, records_skipped bigint,
    records_ignored bigint, is_alert boolean"""
_UNKNOWN_REGIONS_SCHEMA = """
    sender string, region string, first_seen_at timestamp_ntz, last_seen_at timestamp_ntz,
    record_count bigint"""
_UNKNOWN_REGION_KEYS = ["sender", "region"]


def get_hourly_counters_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the hourly counters table that `start_hourly_counters` maintains in `output`."""
    return VersionedTable(spark, f"{output}/hours", _HOURLY_COUNTERS_SCHEMA)


def start_hourly_counters(
    lines: DataFrame, output: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that counts lines per arrival hour and flags hours with a high skip rate."""
    table = get_hourly_counters_table(lines.sparkSession, output)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        by_hour = classify(batch).groupBy(
            truncate_to_hour("received_at").alias("hour_start")
        )
        table.merge(
            by_hour.agg(*outcome_counters()), _merge_hourly_counters, version=batch_id
        )

    writer = lines.select("received_at", "line").writeStream.foreachBatch(process_batch)
    return start(lines.sparkSession, writer, output, trigger_interval)


def _merge_hourly_counters(stored: DataFrame, batch: DataFrame) -> DataFrame:
    return (
        stored.drop("is_alert")
        .unionByName(batch)
        .groupBy("hour_start")
        .agg(*sum_aggs("records_processed", "records_skipped", "records_ignored"))
        .withColumn("is_alert", skip_rate_exceeds(ALERT_SKIP_PERCENT))
    )


def stream_hourly_counters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the feed and return processed, skipped and ignored counts per arrival hour."""
    output = output or new_scratch_path(spark, "stream")
    lines = replay_table(spark, data_dir, "feed_lines", output)
    start_hourly_counters(lines, output).awaitTermination()
    return get_hourly_counters_table(spark, output).read()


def get_unknown_regions_table(spark: SparkSession, output: str) -> LayeredTable:
    """Return the (sender, region) stats table maintained by `start_unknown_region_alerts`."""
    return LayeredTable(
        spark, f"{output}/sightings", _UNKNOWN_REGIONS_SCHEMA, _merge_unknown_regions
    )


def start_unknown_region_alerts(
    lines: DataFrame,
    routes: DataFrame,
    output: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that alerts once per sender and region missing from `routes`.

    Each batch writes to its own directory under `output/alerts` before committing its stats, so
    a retry writes the same alerts to the same path.
    """
    table = get_unknown_regions_table(lines.sparkSession, output)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if table.version() >= batch_id:
            return
        unknown_regions = (
            get_accepted_lines(batch)
            .groupBy(*_UNKNOWN_REGION_KEYS)
            .agg(
                F.min("received_at").alias("first_seen_at"),
                F.max("received_at").alias("last_seen_at"),
                F.count("*").alias("record_count"),
            )
            .join(routes, "region", "left_anti")
        )
        with cached(unknown_regions):
            keys = broadcast_if_small(unknown_regions.select(*_UNKNOWN_REGION_KEYS))
            seen_before = table.read_unresolved().join(
                keys, _UNKNOWN_REGION_KEYS, "left_semi"
            )
            alerts = unknown_regions.join(
                seen_before, _UNKNOWN_REGION_KEYS, "left_anti"
            )
            write_batch(
                alerts.select(*_UNKNOWN_REGION_KEYS, "first_seen_at"),
                f"{output}/alerts",
                batch_id,
            )
            table.add(unknown_regions, version=batch_id)

    writer = lines.select("sender", "received_at", "line").writeStream.foreachBatch(
        process_batch
    )
    return start(lines.sparkSession, writer, output, trigger_interval)


def _merge_unknown_regions(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(*_UNKNOWN_REGION_KEYS).agg(
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
        *sum_aggs("record_count"),
    )


def stream_unknown_region_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the feed and alert once per sender and region missing from the route table."""
    output = output or new_scratch_path(spark, "stream")
    lines = replay_table(spark, data_dir, "feed_lines", output)
    routes = read_table(spark, data_dir, "region_routes")
    start_unknown_region_alerts(lines, routes, output).awaitTermination()
    return get_unknown_regions_table(spark, output).read()
