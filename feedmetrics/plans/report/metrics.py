"""Visitor totals, record counts and averages per region, as typed tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmetrics.functions.numbers import average
from feedmetrics.functions.text import ascii_title
from feedmetrics.operators.aggregation import (
    TASK_COLUMN,
    repartition_lines,
    group_both_ways,
    is_hot,
    merge_sum_count_aggs,
    aggregate_by_region,
    aggregate_by_region_salted,
    sum_aggs,
    with_average,
)
from feedmetrics.operators.routing import FIXED_ROUTING, Routing
from feedmetrics.operators.validation import (
    ACCEPTED,
    OPENING_FIELD,
    REVENUE_FIELD,
    FeedLayout,
    integer_field,
    split_fields,
    text_field,
    filter_valid_records,
    filter_valid_subtotals,
    verdict,
)
from feedmetrics.sources.region_warnings import warn_of_empty_regions
from feedmetrics.sources.tables import read_accepted, read_table, write_table
from feedmetrics.sources.workspace import new_scratch_path

ALTERNATIVE_LAYOUTS = {
    "revenue_by_region": FeedLayout(measure_field=REVENUE_FIELD),
    "visitors_by_opening": FeedLayout(group_field=OPENING_FIELD),
    "visitors_short_lines": FeedLayout(min_fields=3),
}


def compute_region_metrics(
    accepted: DataFrame, routing: Routing = FIXED_ROUTING
) -> DataFrame:
    """Compute each region's visitor total, record count, average and route from accepted lines."""
    return routing.assign(with_average(aggregate_by_region(accepted)))


def region_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each region's visitor total, record count and average, partitioned by route."""
    metrics = compute_region_metrics(read_accepted(spark, data_dir))
    return write_table(metrics, output or new_scratch_path(spark, "metrics"), ["route"])


def salted_region_metrics(
    spark: SparkSession, data_dir: str, salts: int = 64
) -> DataFrame:
    """Measure each region's skew when its stores are distributed across salt buckets.

    A `largest_salt_share` far above 1 / `salts` means that individual stores dominate, so adding
    consumers for the region would not reduce the load on the busiest one.
    """
    metrics = with_average(
        aggregate_by_region_salted(read_accepted(spark, data_dir), salts)
    )
    share = (F.col("largest_salt_records") / F.col("store_count")).alias(
        "largest_salt_share"
    )
    metric_cols = ["total_visitors", "store_count", "avg_visitors"]
    return metrics.select(
        "region", *metric_cols, "salts_used", "largest_salt_records", share
    )


def merge_case_variants(pairs: DataFrame) -> DataFrame:
    """Merge (sum, count) pairs by title-cased region name and assign routes.

    Aggregated input lets each spelling be normalized once instead of once per line.
    """
    merged = pairs.groupBy(ascii_title(F.col("region")).alias("region")).agg(
        *merge_sum_count_aggs(), F.count("*").alias("spelling_count")
    )
    return FIXED_ROUTING.assign(with_average(merged)).select(
        "region",
        "total_visitors",
        "store_count",
        "avg_visitors",
        "spelling_count",
        "route",
    )


def normalized_region_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute region metrics with normalized case, so "north" and "NORTH" count as North."""
    return merge_case_variants(aggregate_by_region(read_accepted(spark, data_dir)))


def compute_layout_metrics(
    lines: DataFrame, layouts: Mapping[str, FeedLayout]
) -> DataFrame:
    """Compute the total, count and average per group for each named layout in a single scan."""
    parsed_cols, stack_args = {}, []
    for name, layout in layouts.items():
        group_col = f"text_{layout.group_field}"
        measure_col = f"number_{layout.measure_field}"
        parsed_cols[group_col] = text_field(layout.group_field)
        parsed_cols[measure_col] = integer_field(layout.measure_field)
        stack_args += [
            F.lit(name),
            group_col,
            measure_col,
            verdict(group_col, measure_col, layout),
        ]
    stack_expr = F.stack(F.lit(len(layouts)), *stack_args)
    return (
        split_fields(lines)
        .withColumns(parsed_cols)
        .select(stack_expr.alias("setting_name", "group_value", "measure", "verdict"))
        .filter(F.col("verdict") == ACCEPTED)
        .groupBy("setting_name", "group_value")
        .agg(
            F.sum("measure").alias("measure_total"), F.count("*").alias("record_count")
        )
        .withColumn("measure_avg", average("measure_total", "record_count"))
    )


def configured_feed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue by region, visitors by opening date, and visitors including short lines."""
    return compute_layout_metrics(
        read_table(spark, data_dir, "feed_lines"), ALTERNATIVE_LAYOUTS
    )


def compute_deduplicated_metrics(accepted: DataFrame) -> DataFrame:
    """Compute region metrics from the latest line per store and day, keeping all undated lines.

    The most recently received line is kept regardless of region, so a region may have only dropped
    records. The lines are shuffled once, then aggregated both by store and by region.
    """
    groups = group_both_ways(
        _flag_latest_lines(accepted),
        ["kept_store", "settled_region", "open_day"],
        ["region"],
        partial=[F.count("*").alias("line_count"), *sum_aggs("kept_visitors")],
        merged=[
            F.max("contender").alias("last"),
            *sum_aggs("line_count", "kept_visitors"),
        ],
        carried=["contender"],
    )
    is_kept = F.col("kept_store").isNotNull()
    line_count = F.col("line_count")
    record_count = F.when(F.col("open_day").isNull(), line_count).otherwise(1)
    visitors = F.coalesce("last.visitors", "kept_visitors")
    kept_count = F.sum(F.when(is_kept, record_count).otherwise(0))
    total_count = F.sum(F.when(F.col("region").isNotNull(), line_count))
    return (
        groups.groupBy(
            F.coalesce("region", "settled_region", "last.region").alias("region")
        )
        .agg(
            kept_count.alias("kept_records"),
            (total_count - kept_count).alias("dropped_records"),
            F.count_distinct("kept_store").alias("distinct_stores"),
            F.sum(F.when(is_kept, visitors).otherwise(0)).alias("total_visitors"),
        )
        .withColumn("avg_visitors", average("total_visitors", "kept_records"))
    )


def _flag_latest_lines(accepted: DataFrame) -> DataFrame:
    """Repartition by store and flag the lines to keep within each partition.

    Hot stores are spread across all partitions instead. For these, each partition marks its latest
    line per day as a candidate (`contender`), resolved downstream. Flags are null if not applicable.
    """
    is_hot_store = is_hot(accepted, "store_id")
    is_dated = F.col("feed_date").isNotNull()
    lines = repartition_lines(
        accepted, together=F.when(~is_hot_store, F.col("store_id"))
    )
    keys = ["store_id", "feed_date"]
    order_cols = ["received_at", "line_id", "region", "visitors"]
    window = Window.partitionBy(F.xxhash64(*keys), TASK_COLUMN, *keys)
    row_number = F.row_number().over(window.orderBy(*map(F.desc, order_cols)))
    is_latest = ~is_dated | (F.col("place") == 1)
    is_candidate = is_latest & is_dated & is_hot_store
    return lines.withColumn("place", row_number).withColumns(
        {
            "kept_store": F.when(is_latest, F.col("store_id")),
            "kept_visitors": F.when(is_latest & ~is_candidate, F.col("visitors")),
            "settled_region": F.when(~is_candidate, F.col("region")),
            "open_day": F.when(is_candidate, F.col("feed_date")),
            "contender": F.when(is_candidate, F.struct(*order_cols)),
        }
    )


def deduplicated_region_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute region metrics deduplicated by store and day, and count the dropped duplicates."""
    return compute_deduplicated_metrics(read_accepted(spark, data_dir))


def combine_sources(
    accepted: DataFrame, records: DataFrame, subtotals: DataFrame
) -> DataFrame:
    """Aggregate raw lines, typed records and subtotals by region, and count each region's sources.

    Duplicate lines and records are all counted, as in the report; retried subtotals count once.
    """
    source_totals = (
        aggregate_by_region(accepted)
        .unionByName(aggregate_by_region(filter_valid_records(records)))
        .unionByName(
            filter_valid_subtotals(subtotals)
            .groupBy("region")
            .agg(*merge_sum_count_aggs())
        )
    )
    merged = source_totals.groupBy("region").agg(
        *merge_sum_count_aggs(), F.count("*").cast("int").alias("source_count")
    )
    return with_average(merged).select(
        *source_totals.columns, "avg_visitors", "source_count"
    )


def combined_region_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write chain-wide region metrics combining the feed, the store records and the subtotals."""
    output = output or new_scratch_path(spark, "metrics")
    records = read_table(spark, data_dir, "store_records")
    subtotals = read_table(spark, data_dir, "region_subtotals")
    combined = combine_sources(read_accepted(spark, data_dir), records, subtotals)
    metrics = write_table(combined, output)
    warn_of_empty_regions(metrics, output)
    return metrics
