"""The report job, which reads raw store lines and writes one numbered text report per route.

The output folder contains the report files `part-r-00000`, `part-r-00001`, ... and `_audit/`, which
report readers ignore:

* `_audit/rejects`: every rejected line with its reason, lineage and occurrence count.
* `_audit/unknown_regions`: the regions that fell back to the default route.
* `_audit/counters.json`: written last, so it exists only after a complete, reconciled run.
"""

import json
from collections.abc import Mapping
from dataclasses import asdict, astuple, dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.operators.aggregation import (
    sum_count_aggs,
    aggregate_by_region,
    with_average,
)
from feedmetrics.operators.report_text import parse_report_lines
from feedmetrics.operators.routing import FIXED_ROUTING, Routing
from feedmetrics.operators.validation import (
    ACCEPTED,
    IGNORED,
    REJECTED,
    STORE_FEED_LAYOUT,
    FeedLayout,
    classify,
    has_outcome,
    rejected_text,
)
from feedmetrics.sources.numbered_files import read_numbered_files, scan_numbered_files
from feedmetrics.sources.region_warnings import log_regions
from feedmetrics.sources.reports import read_report, write_report
from feedmetrics.sources.storage import (
    StoragePath,
    validate_no_path_overlap,
    warn_if_overwriting,
)
from feedmetrics.sources.tables import (
    read_accepted,
    read_table,
    create_small_dataframe,
    write_table,
)
from feedmetrics.sources.text import read_feed, write_feed
from feedmetrics.sources.workspace import new_scratch_path, staging_folder

REJECTS_TABLE = "_audit/rejects"
UNKNOWN_REGIONS_TABLE = "_audit/unknown_regions"
COUNTERS_FILE = "_audit/counters.json"

# Optional lineage columns. Rejected lines retain whichever are present in the input.
_FILE_LINEAGE_COLUMNS = ("source_file", "path", "file_id")
_LINE_LINEAGE_COLUMNS = ("line_no", "line_id")


class ReconciliationError(RuntimeError):
    """Raised when a job's output counts do not match its input counts."""


@dataclass(frozen=True)
class Counters:
    """Counters that account for every input line. The last two come from the written report."""

    lines_read: int
    records_processed: int
    records_skipped: int
    records_ignored: int
    unknown_region_records: int
    regions_written: int
    stores_written: int


@dataclass(frozen=True)
class ReportFile:
    """Statistics for a non-empty report file; `main_region` is its region with the most records."""

    file_index: int
    main_region: str
    regions: int
    records: int


@dataclass(frozen=True)
class ReportSummary:
    """Summary of a completed run. `reject_reasons` counts the skipped lines by reason."""

    output: str
    counters: Counters
    files: list[ReportFile]
    reject_reasons: dict[str, int]


def run_report_job(
    spark: SparkSession,
    input_path: str,
    output: str,
    routing: Routing = FIXED_ROUTING,
    layout: FeedLayout = STORE_FEED_LAYOUT,
) -> ReportSummary:
    """Run the report on a text file, glob or folder tree. `output` must not overlap the input."""
    validate_no_path_overlap(spark, input_path, output)
    lines = read_feed(spark, input_path)
    if lines.isEmpty() and not lines.inputFiles():
        raise FileNotFoundError(f"there is no file to report on in {input_path}")
    return write_report_from_lines(lines, output, routing, layout)


def write_report_from_lines(
    lines: DataFrame,
    output: str,
    routing: Routing = FIXED_ROUTING,
    layout: FeedLayout = STORE_FEED_LAYOUT,
) -> ReportSummary:
    """Overwrite `output` with the report and audit for a DataFrame with a `line` column.

    The lines are scanned once, and any existing report is kept until that scan has succeeded.
    The counters are sums over committed rows, not accumulators, so retries cannot inflate them.
    """
    with staging_folder(lines.sparkSession, "tally") as staging:
        totals = write_table(aggregate_lines(lines, layout), staging, ["outcome"])
        warn_if_overwriting(lines.sparkSession, output)
        return publish_totals(
            totals, output, routing, {REJECTS_TABLE: select_rejects(totals)}
        )


def read_counters(spark: SparkSession, output: str) -> Counters:
    """Read the counters from the output folder of a completed run."""
    return Counters(
        **json.loads(StoragePath(spark, f"{output}/{COUNTERS_FILE}").read_text())
    )


def aggregate_lines(
    lines: DataFrame, layout: FeedLayout = STORE_FEED_LAYOUT, *, per_file: bool = False
) -> DataFrame:
    """Compute the aggregates for the report and its audit in a single scan.

    Return one row with `total_visitors` and `line_count` per accepted region, one per rejected line
    with its lineage, and one for all ignored lines. With `per_file`, also group by file.
    """
    lineage_cols = [
        F.when(
            has_outcome(REJECTED) | (per_file and name in _FILE_LINEAGE_COLUMNS),
            F.col(name),
        ).alias(name)
        for name in (*_FILE_LINEAGE_COLUMNS, *_LINE_LINEAGE_COLUMNS)
        if name in lines.columns
    ]
    keys = [
        "outcome",
        "region",
        "reject_reason",
        rejected_text().alias("line"),
        *lineage_cols,
    ]
    return classify(lines, layout).groupBy(*keys).agg(*sum_count_aggs("line_count"))


def select_rejects(totals: DataFrame) -> DataFrame:
    """Select rejected lines, with their reasons and lineage, from `aggregate_lines` output."""
    return totals.filter(has_outcome(REJECTED)).drop(
        "outcome", "region", "total_visitors"
    )


def publish_totals(
    totals: DataFrame,
    output: str,
    routing: Routing,
    audit_tables: Mapping[str, DataFrame] | None = None,
    *,
    is_draft: bool = False,
) -> ReportSummary:
    """Write the report, then the audit tables, and finally the counters once they reconcile.

    `totals` holds line aggregates with one row per accepted region. `is_draft` suppresses warnings.
    """
    spark = totals.sparkSession
    by_region = totals.filter(has_outcome(ACCEPTED)).select(
        "region", "total_visitors", F.col("line_count").alias("store_count")
    )
    write_report(by_region, output, routing)

    unknown = (
        routing.assign(by_region)
        .filter(~F.col("is_known_region"))
        .drop("is_known_region")
    )
    for name, df in {**(audit_tables or {}), UNKNOWN_REGIONS_TABLE: unknown}.items():
        write_table(df, f"{output}/{name}")
    if not is_draft:
        warn_of_unknown_regions(spark, output)

    summary = _reconcile(routing.assign(totals), output)
    StoragePath(spark, f"{output}/{COUNTERS_FILE}").create(
        json.dumps(asdict(summary.counters))
    )
    return summary


def warn_of_unknown_regions(spark: SparkSession, output: str) -> None:
    """Log the regions that fell back to the default route in the report at `output`."""
    path = f"{output}/{UNKNOWN_REGIONS_TABLE}"
    log_regions(
        spark.read.schema("region string").parquet(path),
        path,
        "Regions without a route",
    )


def describe_report(spark: SparkSession, path: str) -> DataFrame:
    """Compute `ReportFile` statistics for each written file. Only aggregates are shuffled."""
    return (
        parse_report_lines(scan_numbered_files(spark, path))
        .groupBy("file_index")
        .agg(
            F.max_by("region", "store_count").alias("main_region"),
            F.count("*").alias("regions"),
            F.sum(_reported_record_count()).alias("records"),
        )
    )


def _reported_record_count() -> Column:
    """Extract a line's record count, even if its region was a lone BOM that the scan stripped."""
    return F.regexp_extract("line", r"\tStores: ([0-9]+)\t[^\t]*\z", 1).try_cast(
        "bigint"
    )


def _reconcile(routed_totals: DataFrame, output: str) -> ReportSummary:
    file_stats = describe_report(routed_totals.sparkSession, output).collect()
    files = [ReportFile(**row.asDict()) for row in sorted(file_stats)]

    is_unrouted = has_outcome(ACCEPTED) & ~F.col("is_known_region")
    category = F.coalesce(F.when(is_unrouted, "UNROUTED"), "reject_reason", "outcome")
    line_counts = dict(routed_totals.groupBy(category).sum("line_count").collect())
    lines_read = sum(line_counts.values())
    known, unknown, ignored = (
        line_counts.pop(name, 0) for name in (ACCEPTED, "UNROUTED", IGNORED)
    )
    counters = Counters(
        lines_read=lines_read,
        records_processed=known + unknown,
        records_skipped=sum(line_counts.values()),
        records_ignored=ignored,
        unknown_region_records=unknown,
        regions_written=sum(file.regions for file in files),
        stores_written=sum(file.records for file in files),
    )
    if counters.stores_written != counters.records_processed:
        raise ReconciliationError(
            f"the report does not hold every accepted record: {counters}"
        )
    return ReportSummary(output, counters, files, reject_reasons=line_counts)


def region_report_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the feed as text files, run the report job on them and return the report's lines.

    The files are kept in `output/feed` because the rejects in `output/report` reference them.
    """
    output = output or new_scratch_path(spark, "job")
    write_feed(read_table(spark, data_dir, "feed_lines"), f"{output}/feed")
    run_report_job(spark, f"{output}/feed", f"{output}/report")
    return read_numbered_files(spark, f"{output}/report").withColumnRenamed(
        "line", "report_line"
    )


def job_counters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the report on the feed and return the counters that account for every line."""
    output = output or new_scratch_path(spark, "report")
    write_report_from_lines(read_table(spark, data_dir, "feed_lines"), output)
    schema = ", ".join(f"{counter.name} bigint" for counter in fields(Counters))
    return create_small_dataframe(
        spark, [astuple(read_counters(spark, output))], schema
    )


def route_by_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    default_route: int = 0,
    outputs: int = 8,
) -> DataFrame:
    """Write the report using the `region_routes` table and return each region's report position."""
    output = output or new_scratch_path(spark, "report")
    routing = Routing(
        read_table(spark, data_dir, "region_routes"), default_route, outputs
    )
    by_region = aggregate_by_region(read_accepted(spark, data_dir))
    write_report(by_region, output, routing, keep_empty=False)
    report = routing.assign(read_report(spark, output)).select(
        "region",
        "is_known_region",
        "file_index",
        "line_no",
        "total_visitors",
        "store_count",
    )
    return with_average(report)
