"""Decomposition of each region's week-over-week change in visitors."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmetrics.operators.validation import filter_dated_records
from feedmetrics.sources.tables import read_table
from feedmetrics.sources.workspace import checkpoint


def decompose_weekly_change(records: DataFrame) -> DataFrame:
    """Break down each region's week-over-week change in visitors by store activity.

    A store that reported under the region in both weeks counts towards `same_store_change`. One
    present only in the current week counts as `moved_in` if it reported elsewhere the week before,
    otherwise as `started`; likewise for `moved_out` and `stopped`. Weeks start on Monday. The first
    week of data has no baseline and is omitted. Redelivered records are deduplicated.
    """
    visits = filter_dated_records(records).select(
        "record_id",
        "store_id",
        "region",
        "visitors",
        F.date_sub("business_date", F.weekday("business_date")).alias("week"),
    )
    by_store_week = visits.distinct().groupBy("store_id", "region", "week")
    weekly_totals = by_store_week.agg(F.sum("visitors").alias("sum"))

    # Emit each total twice: as `after` for its own week and as `before` for the following week.
    stack_expr = F.expr(
        "stack(2, week, NULL, sum, week + 7, sum, NULL) AS (week_start, before, after)"
    )
    store_comparisons = (
        weekly_totals.select("store_id", "region", stack_expr)
        .repartition("store_id", "week_start")
        .groupBy("store_id", "week_start", "region")
        .agg(F.max("before").alias("before"), F.max("after").alias("after"))
    )
    store_week_window = Window.partitionBy("store_id", "week_start")
    activity_flags = {
        f"any_{period}": F.count(period).over(store_week_window) > 0
        for period in ("before", "after")
    }
    by_region_week = store_comparisons.withColumns(activity_flags).groupBy(
        "region", "week_start"
    )
    changes = checkpoint(by_region_week.agg(*_change_components()))

    min_week, max_week = changes.agg(F.min("week_start"), F.max("week_start")).first()
    return changes.filter(
        (F.col("week_start") > min_week) & (F.col("week_start") < max_week)
    )


def _change_components() -> list[Column]:
    before, after = F.col("before"), F.col("after")
    components = {
        "previous_visitors": before,
        "total_visitors": after,
        "same_store_change": after - before,
        "moved_in": F.when(before.isNull() & F.col("any_before"), after),
        "started": F.when(~F.col("any_before"), after),
        "moved_out": F.when(after.isNull() & F.col("any_after"), before),
        "stopped": F.when(~F.col("any_after"), before),
    }
    return [
        F.zeroifnull(F.sum(value)).alias(name) for name, value in components.items()
    ]


def same_store_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly visitor change per region by stores that stayed, moved, started or stopped."""
    return decompose_weekly_change(read_table(spark, data_dir, "store_records"))
