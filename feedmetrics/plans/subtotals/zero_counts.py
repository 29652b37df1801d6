"""Detect zero-count subtotals, whose average of 0 is only a placeholder."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.operators.validation import filter_valid_subtotals
from feedmetrics.plans.archive.combining import get_latest_site_totals
from feedmetrics.sources.region_warnings import warn_of_regions
from feedmetrics.sources.tables import read_table, write_table
from feedmetrics.sources.workspace import new_scratch_path


def warn_of_zero_counts(sources: Mapping[str, DataFrame], output: str) -> DataFrame:
    """Overwrite `output` with the regions in each source that have a zero-count subtotal.

    A region is flagged `is_empty` if its total count is also 0. Empty regions are logged, and the
    full list is written to `_audit/SOURCE`.
    """
    tagged_subtotals = (
        subtotals.select(F.lit(name).alias("pair_source"), "region", "store_count")
        for name, subtotals in sources.items()
    )
    by_source_region = reduce(DataFrame.union, tagged_subtotals).groupBy(
        "pair_source", "region"
    )
    counts = by_source_region.agg(
        F.count_if(F.col("store_count") == 0).alias("zero_pairs"),
        F.count("*").alias("pair_count"),
        F.sum("store_count").alias("merged_count"),
        (F.sum("store_count") == 0).alias("is_empty"),
    )
    flagged_regions = write_table(counts.filter(F.col("zero_pairs") > 0), output)
    for name in sources:
        empty_regions = flagged_regions.filter(
            F.col("is_empty") & (F.col("pair_source") == name)
        )
        warn_of_regions(
            empty_regions,
            f"{output}/_audit/{name}",
            f"Regions with a count of 0 in {name}",
        )
    return flagged_regions


def zero_count_warnings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Warn about regions with zero counts in the subtotals or the sites' latest reports."""
    sources = {
        "SUBTOTALS": filter_valid_subtotals(
            read_table(spark, data_dir, "region_subtotals")
        ),
        "REPORTS": get_latest_site_totals(read_table(spark, data_dir, "report_lines")),
    }
    return warn_of_zero_counts(sources, output or new_scratch_path(spark, "warnings"))
