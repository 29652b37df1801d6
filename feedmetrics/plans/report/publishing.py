"""Publish a report from delivered files, quarantining entire files that look corrupt.

The output folder matches the report job's, plus `_audit/files`: a manifest of every file with its
path, counters and status (USED, HELD, DAMAGED or SKIPPED). `_audit/held` contains the per-region
totals of the quarantined (HELD) files. The rejects cover all files, including quarantined ones,
while `counters.json` covers only the files that were used.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.operators.aggregation import sum_aggs
from feedmetrics.operators.lookup import join_lookup
from feedmetrics.operators.routing import FIXED_ROUTING, Routing
from feedmetrics.operators.validation import (
    ACCEPTED,
    IGNORED,
    REJECTED,
    has_outcome,
    skip_rate_exceeds,
)
from feedmetrics.plans.report.job import (
    REJECTS_TABLE,
    ReconciliationError,
    ReportSummary,
    publish_totals,
    select_rejects,
    aggregate_lines,
    warn_of_unknown_regions,
)
from feedmetrics.sources.deliveries import READ, SKIPPED, unpacked
from feedmetrics.sources.reports import read_report
from feedmetrics.sources.storage import replacing
from feedmetrics.sources.tables import read_table, write_table
from feedmetrics.sources.workspace import new_scratch_path, staging_folder

USED, HELD = "USED", "HELD"
MANIFEST_TABLE = "_audit/files"
HELD_TABLE = "_audit/held"

MAX_REJECT_PERCENT = 20

_COUNTERS = {
    "records_processed": ACCEPTED,
    "records_skipped": REJECTED,
    "records_ignored": IGNORED,
}


def publish_deliveries(
    deliveries: DataFrame,
    output: str,
    routing: Routing = FIXED_ROUTING,
    hold_above_percent: int = MAX_REJECT_PERCENT,
) -> ReportSummary:
    """Replace `output` with a report of the files whose reject rate is within the threshold.

    The report and its audit are staged next to `output`, read back, reconciled with the manifest,
    and only then renamed. If anything fails, or there are no files other than skipped ones, the
    previous report stays in place. Otherwise it is backed up as `OUTPUT.replaced-...`.
    """
    spark = deliveries.sparkSession
    with unpacked(deliveries) as feed, staging_folder(spark, "publishing") as staging:
        by_file = write_table(
            aggregate_lines(feed.lines, per_file=True), f"{staging}/tally", ["outcome"]
        )
        manifest = write_table(
            _manifest(feed.files, by_file, hold_above_percent), f"{staging}/files"
        )
        counts = dict(manifest.groupBy("status").sum("records_processed").collect())
        if not counts.keys() - {SKIPPED}:
            raise FileNotFoundError("there is no delivered file to report on")

        totals = write_table(
            join_lookup(by_file, manifest.select("file_id", "status"), ["file_id"])
            .groupBy("status", "outcome", "region", "reject_reason")
            .agg(*sum_aggs("total_visitors", "line_count")),
            f"{staging}/totals",
        )
        used = totals.filter(F.col("status") == USED)
        held = totals.filter((F.col("status") == HELD) & has_outcome(ACCEPTED)).select(
            "region",
            F.col("total_visitors").alias("held_visitors"),
            F.col("line_count").alias("held_records"),
        )
        audit = {
            MANIFEST_TABLE: manifest,
            HELD_TABLE: held,
            REJECTS_TABLE: select_rejects(by_file),
        }
        with replacing(spark, output) as draft_path:
            summary = publish_totals(used, draft_path, routing, audit, is_draft=True)
            if (counters := summary.counters).stores_written != counts.get(USED, 0):
                raise ReconciliationError(
                    f"the manifest has {counts}, but the report {counters}"
                )
    warn_of_unknown_regions(spark, output)
    return replace(summary, output=output)


def _manifest(
    files: DataFrame, totals: DataFrame, hold_above_percent: int
) -> DataFrame:
    counter_aggs = [
        F.sum(F.when(has_outcome(outcome), F.col("line_count"))).alias(name)
        for name, outcome in _COUNTERS.items()
    ]
    status = F.when(skip_rate_exceeds(hold_above_percent), HELD).otherwise(USED)
    return (
        files.join(totals.groupBy("file_id").agg(*counter_aggs), "file_id", "left")
        .fillna(0, [*_COUNTERS])
        .withColumn(
            "status", F.when(F.col("status") == READ, status).otherwise(F.col("status"))
        )
    )


def publish_checked_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    hold_above_percent: int = MAX_REJECT_PERCENT,
) -> DataFrame:
    """Publish the report from valid deliveries and return published and held totals per region."""
    output = output or new_scratch_path(spark, "report")
    deliveries = read_table(spark, data_dir, "feed_files")
    publish_deliveries(deliveries, output, hold_above_percent=hold_above_percent)
    published = read_report(spark, output).select(
        "region", "total_visitors", "store_count"
    )
    return published.join(
        spark.read.parquet(f"{output}/{HELD_TABLE}"), "region", "full"
    ).fillna(0)
