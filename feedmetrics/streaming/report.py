"""Streaming queries that update the region report and route records as feed files arrive."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedmetrics.operators.aggregation import sum_aggs, with_average
from feedmetrics.operators.routing import FIXED_ROUTING, Routing
from feedmetrics.operators.validation import (
    ACCEPTED,
    IGNORED,
    REJECTED,
    classify,
    has_outcome,
    rejected_text,
)
from feedmetrics.plans.report.job import publish_totals, select_rejects, aggregate_lines
from feedmetrics.sources.deliveries import DAMAGED, READ, unpacked
from feedmetrics.sources.reports import read_report
from feedmetrics.sources.tables import read_table, write_table
from feedmetrics.sources.versioned import LayeredTable
from feedmetrics.sources.workspace import cached, new_scratch_path, staging_folder
from feedmetrics.streaming.batches import write_batch
from feedmetrics.streaming.inputs import replay_as_text, replay_table
from feedmetrics.streaming.running import start

_TOTALS_SCHEMA = """
    outcome string, region string, reject_reason string,
    total_visitors bigint, line_count bigint, file_count bigint"""
_OUTCOME_KEYS = ("outcome", "region", "reject_reason")
_ROUTED_SCHEMA = """
    line_id bigint, route int, store_id string, region string, visitors bigint,
    reject_reason string, line string, destination string"""

_log = logging.getLogger(__name__)


def get_running_totals_table(spark: SparkSession, output: str) -> LayeredTable:
    """Return the table of visitor, line and file totals by outcome, region and reject reason."""

    def merge_totals(totals: DataFrame) -> DataFrame:
        return totals.groupBy(*_OUTCOME_KEYS).agg(
            *sum_aggs("total_visitors", "line_count", "file_count")
        )

    return LayeredTable(spark, f"{output}/totals", _TOTALS_SCHEMA, merge_totals)


def start_region_report(
    lines: DataFrame,
    output: str,
    trigger_interval: str | None = None,
    routing: Routing = FIXED_ROUTING,
) -> StreamingQuery:
    """Start a query that maintains `output/report` and its counters, matching the batch job.

    `lines` comes from `read_feed_stream`. Rejected lines are appended to `output/quarantine`. The
    query is stateless: each batch adds its aggregates to the table from `get_running_totals_table`.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        _process_report_batch(
            batch, "source_file", totals_table, output, batch_id, routing
        )

    totals_table = get_running_totals_table(lines.sparkSession, output)
    return start(
        lines.sparkSession,
        lines.writeStream.foreachBatch(process_batch),
        output,
        trigger_interval,
    )


def start_delivery_audit(
    deliveries: DataFrame,
    output: str,
    trigger_interval: str | None = None,
    routing: Routing = FIXED_ROUTING,
) -> StreamingQuery:
    """Start a query like `start_region_report` on whole files, e.g. from `read_deliveries_stream`.

    Corrupt archives do not fail the query; they are recorded in `output/unread_files` along with
    skipped files. The quarantine includes the delivery path and line number of each rejected line.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with unpacked(batch) as extracted:
            unread_files = extracted.files.filter(F.col("status") != READ).drop(
                "line_count"
            )
            unread_files = write_batch(unread_files, f"{output}/unread_files", batch_id)
            if damaged_count := unread_files.filter(F.col("status") == DAMAGED).count():
                _log.warning(
                    "Damaged files: %d; see %s/unread_files", damaged_count, output
                )
            _process_report_batch(
                extracted.lines, "file_id", totals_table, output, batch_id, routing
            )

    spark = deliveries.sparkSession
    totals_table = get_running_totals_table(spark, output)
    return start(
        spark,
        deliveries.writeStream.foreachBatch(process_batch),
        output,
        trigger_interval,
    )


def _process_report_batch(
    lines: DataFrame,
    file_col: str,
    totals_table: LayeredTable,
    output: str,
    batch_id: int,
    routing: Routing,
) -> None:
    """Quarantine a batch's rejected lines, commit its totals and publish the report.

    Files never span batches, so distinct file counts are additive.
    """
    if totals_table.version() < batch_id:
        with staging_folder(lines.sparkSession, "tally") as staging_dir:
            aggregated = write_table(aggregate_lines(lines, per_file=True), staging_dir)
            # Count skipped lines from the written quarantine so the two stay consistent.
            quarantined = write_batch(
                select_rejects(aggregated), f"{output}/quarantine", batch_id
            )
            combined = aggregated.filter(~has_outcome(REJECTED)).unionByName(
                quarantined.withColumn("outcome", F.lit(REJECTED)),
                allowMissingColumns=True,
            )
            file_count = F.count_distinct(file_col).alias("file_count")
            batch_totals = combined.groupBy(*_OUTCOME_KEYS).agg(
                *sum_aggs("total_visitors", "line_count"), file_count
            )
            totals_table.add(batch_totals, version=batch_id)

    # Materialize the totals first so the previous report stays available while they are computed.
    running_totals = totals_table.read()
    with cached(running_totals):
        running_totals.count()
        publish_totals(running_totals, f"{output}/report", routing)


def stream_region_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the feed as text files into the region report and return the final report."""
    output = output or new_scratch_path(spark, "stream")
    lines = replay_as_text(read_table(spark, data_dir, "feed_lines"), output)
    start_region_report(lines, output).awaitTermination()
    report = read_report(spark, f"{output}/report")
    return with_average(
        report.select("region", "file_index", "total_visitors", "store_count")
    )


def stream_delivery_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the delivered files into the report and return totals for all lines by outcome."""
    output = output or new_scratch_path(spark, "stream")
    deliveries = replay_table(spark, data_dir, "feed_files", output)
    start_delivery_audit(deliveries, output).awaitTermination()
    detail = F.coalesce("region", "reject_reason", F.lit("")).alias("detail")
    totals = get_running_totals_table(spark, output).read()
    return totals.select(
        "outcome", detail, "line_count", "file_count", "total_visitors"
    )


def start_routing(
    lines: DataFrame, output: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends lines to `output/lines`, partitioned by `destination`.

    The `route-N` and `quarantine` partitions share one file sink, whose metadata log commits each
    batch atomically across all of them.
    """
    route = F.when(has_outcome(ACCEPTED), F.col("route"))
    destination = F.coalesce(
        F.concat(F.lit("route-"), route.cast("string")), F.lit("quarantine")
    )
    routed = FIXED_ROUTING.assign(classify(lines).filter(~has_outcome(IGNORED))).select(
        "line_id",
        route.alias("route"),
        "store_id",
        "region",
        "visitors",
        "reject_reason",
        rejected_text().alias("line"),
        destination.alias("destination"),
    )
    writer = routed.writeStream.format("parquet").option("path", f"{output}/lines")
    return start(
        lines.sparkSession, writer.partitionBy("destination"), output, trigger_interval
    )


def read_routed(spark: SparkSession, output: str) -> DataFrame:
    """Read the rows committed by `start_routing`. Filter on `destination` to read one partition."""
    return spark.read.schema(_ROUTED_SCHEMA).parquet(f"{output}/lines")


def stream_route_and_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream valid records to their routes and rejected lines to quarantine, and return both."""
    output = output or new_scratch_path(spark, "stream")
    start_routing(
        replay_table(spark, data_dir, "feed_lines", output), output
    ).awaitTermination()
    routed = read_routed(spark, output)
    return routed.select("line_id", "route", "region", "visitors", "reject_reason")
