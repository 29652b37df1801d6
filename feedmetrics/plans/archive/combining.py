"""Consolidate archived reports across sites and compare consecutive runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.operators.aggregation import (
    first_per_key,
    latest_per_key,
    merge_sum_count_aggs,
    with_average,
)
from feedmetrics.operators.lookup import join_lookup
from feedmetrics.operators.ordering import with_previous_row
from feedmetrics.operators.report_text import parse_report_lines
from feedmetrics.sources.region_warnings import warn_of_empty_regions
from feedmetrics.sources.reports import write_report
from feedmetrics.sources.storage import warn_if_overwriting
from feedmetrics.sources.tables import read_table
from feedmetrics.sources.workspace import checkpoint, new_scratch_path


def _deduplicate_readable_lines(report_lines: DataFrame, group_col: str) -> DataFrame:
    """Keep the first parseable line for each combination of `group_col` and region."""
    readable_lines = parse_report_lines(report_lines).filter("is_readable")
    return first_per_key(readable_lines, [group_col, "region"], ["report_line_id"])


def get_latest_site_totals(report_lines: DataFrame) -> DataFrame:
    """Return the visitor sum and record count per site and region from each site's latest run.

    Malformed lines are dropped. If a region appears more than once in a run, its first line is used.
    """
    runs = report_lines.groupBy("site_id", "run_id").agg(
        F.max("finished_at").alias("finished_at")
    )
    latest_runs = latest_per_key(runs, ["site_id"], ["finished_at", "run_id"]).drop(
        "finished_at"
    )
    lines = report_lines.select("report_line_id", "site_id", "run_id", "line")
    return _deduplicate_readable_lines(
        join_lookup(lines, latest_runs, ["site_id", "run_id"]), "site_id"
    )


def consolidate(report_lines: DataFrame, output: str) -> DataFrame:
    """Overwrite `output` with a report aggregating each site's latest run and return its metrics.

    Averages are recomputed from the totals; printed averages are ignored. Warns about regions with
    a record count of zero.
    """
    by_region = get_latest_site_totals(report_lines).groupBy("region")
    totals = checkpoint(
        by_region.agg(*merge_sum_count_aggs(), F.count("*").alias("site_count"))
    )
    warn_if_overwriting(totals.sparkSession, output)
    write_report(totals, output)
    warn_of_empty_regions(totals, output)
    return with_average(totals)


def consolidate_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge every site's latest report into one text report for all sites."""
    report_lines = read_table(spark, data_dir, "report_lines")
    return consolidate(report_lines, output or new_scratch_path(spark, "report"))


def compare_runs(report_lines: DataFrame) -> DataFrame:
    """Return metrics per run and region, with deltas since the site last reported that region.

    Runs are ordered by finish time, then by ID, skipping runs that do not include the region. The
    deltas are null the first time a site reports a region.
    """
    report_cols = ["run_id", "region", "site_id", "total_visitors", "store_count"]
    runs = with_previous_row(
        _deduplicate_readable_lines(report_lines, "run_id").select(
            *report_cols, "finished_at"
        ),
        keys=["site_id", "region"],
        order=["finished_at", "run_id"],
    )
    return runs.select(
        *report_cols,
        F.col("previous.run_id").alias("previous_run_id"),
        (F.col("total_visitors") - F.col("previous.total_visitors")).alias(
            "visitors_change"
        ),
        (F.col("store_count") - F.col("previous.store_count")).alias("count_change"),
    )


def report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each region's metrics between a site's consecutive reports."""
    return compare_runs(read_table(spark, data_dir, "report_lines"))
