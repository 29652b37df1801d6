"""Load tests on a feed scaled up by replicating its lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.functions.numbers import compute_chunk_size
from feedmetrics.operators.percentiles import nth_smallest
from feedmetrics.plans.report.job import (
    ReconciliationError,
    ReportSummary,
    run_report_job,
)
from feedmetrics.sources.reports import read_report
from feedmetrics.sources.tables import read_table
from feedmetrics.sources.text import MAX_LINES_PER_FILE, write_feed
from feedmetrics.sources.workspace import new_scratch_path

# Maximum copies of a line per batch. Larger counts are first split into batches and repartitioned
# across the cluster.
_COPIES_PER_BATCH = 100


def repeat_lines(lines: DataFrame, target_lines: int) -> DataFrame:
    """Return `target_lines` rows by cycling through the feed in `line_id` order.

    Output order is not guaranteed. To avoid sorting the feed, each line is copied once per full
    cycle, and lines up to the cutoff ID of the final partial cycle get one extra copy.
    """
    min_id, max_id, line_count = lines.agg(
        F.min("line_id"), F.max("line_id"), F.count("*")
    ).first()
    if target_lines < 0 or (target_lines and not line_count):
        raise ValueError(f"cannot repeat {line_count} lines up to {target_lines}")
    full_cycles, remainder = divmod(target_lines, max(line_count, 1))
    copy_count = F.lit(full_cycles).cast("bigint")
    if remainder:
        has_gaps = max_id - min_id >= line_count
        cutoff_id = (
            nth_smallest(lines, "line_id", remainder)
            if has_gaps
            else min_id + remainder - 1
        )
        copy_count += (F.col("line_id") <= cutoff_id).cast("bigint")
    lines_with_counts = lines.select("line", copy_count.alias("copies"))

    if full_cycles > _COPIES_PER_BATCH:
        remaining_copies = F.explode(
            F.sequence("copies", F.lit(1), F.lit(-_COPIES_PER_BATCH))
        )
        lines_with_counts = (
            lines_with_counts.withColumn("copies", remaining_copies)
            .withColumn("copies", F.least("copies", F.lit(_COPIES_PER_BATCH)))
            .repartition(compute_chunk_size(target_lines, MAX_LINES_PER_FILE))
        )
    exploded_copies = F.explode(
        F.array_repeat(F.lit(True), F.col("copies").cast("int"))
    )
    return lines_with_counts.select("line", exploded_copies).select("line")


def run_load_test(
    lines: DataFrame, target_lines: int, feed_path: str, report_path: str
) -> ReportSummary:
    """Write the scaled-up feed to `feed_path` and run the report job on it.

    The job's input counter is used to verify the written line count without an extra scan.
    """
    write_feed(repeat_lines(lines, target_lines), feed_path)
    summary = run_report_job(lines.sparkSession, feed_path, report_path)
    if summary.counters.lines_read != target_lines:
        raise ReconciliationError(
            f"{feed_path} holds {summary.counters.lines_read} lines instead of {target_lines}"
        )
    return summary


def load_test_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target_lines: int | None = None,
) -> DataFrame:
    """Run the report job on the feed scaled to `target_lines` (default: 2.5x its line count)."""
    output = output or new_scratch_path(spark, "load")
    lines = read_table(spark, data_dir, "feed_lines")
    if target_lines is None:
        target_lines = lines.count() * 5 // 2
    summary = run_load_test(lines, target_lines, f"{output}/feed", f"{output}/report")
    printed_average = F.col("printed_average").cast("double").alias("avg_visitors")
    report = read_report(spark, summary.output)
    return report.select("region", "total_visitors", "store_count", printed_average)
