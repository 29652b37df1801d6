"""Line-level data quality metrics per sender."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmetrics.functions.text import parse_date
from feedmetrics.operators.validation import (
    OPENING_FIELD,
    REVENUE_FIELD,
    STORE_FEED_LAYOUT,
    get_accepted_lines,
    integer_field,
    get_rejected_lines,
    text_field,
)
from feedmetrics.sources.tables import read_table


def summarize_rejects(lines: DataFrame) -> DataFrame:
    """Count rejected lines per sender and reason; a null sender marks the total for all senders.

    `reject_share` is the reason's share of that sender's rejects. `example_line_id` identifies the
    first matching line, for lookup in the quarantine.
    """
    by_sender = (
        get_rejected_lines(lines)
        .groupBy("sender", "reject_reason")
        .agg(F.count("*").alias("line_count"), F.min("line_id").alias("line_id"))
    )
    grouping_sets = [["sender", "reject_reason"], ["reject_reason"]]
    counts = by_sender.groupingSets(grouping_sets, "sender", "reject_reason").agg(
        F.sum("line_count").alias("line_count"),
        F.min("line_id").alias("example_line_id"),
    )
    # Window partitions are small: a sender has at most one row per reason here.
    share = F.col("line_count") / F.sum("line_count").over(Window.partitionBy("sender"))
    return counts.select(
        "sender",
        "reject_reason",
        "line_count",
        share.alias("reject_share"),
        "example_line_id",
    )


def reject_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected lines by reason, per sender and overall, to help prioritize fixes."""
    return summarize_rejects(read_table(spark, data_dir, "feed_lines"))


def audit_unchecked_fields(lines: DataFrame) -> DataFrame:
    """Count each sender's accepted lines with an empty or invalid revenue or date, or extra fields.

    A valid revenue is a non-negative integer, and a valid date is a real calendar date in
    YYYY-MM-DD format. A line can be counted in several columns.
    """
    revenue = F.col("revenue")
    opening = F.col("opening")
    is_valid_revenue = F.coalesce(integer_field(REVENUE_FIELD) >= 0, F.lit(False))
    return (
        get_accepted_lines(lines)
        .withColumns(
            {"revenue": text_field(REVENUE_FIELD), "opening": text_field(OPENING_FIELD)}
        )
        .groupBy("sender")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(revenue == "").alias("revenue_empty"),
            F.count_if((revenue != "") & ~is_valid_revenue).alias("revenue_bad"),
            F.count_if(opening == "").alias("date_empty"),
            F.count_if((opening != "") & parse_date(opening).isNull()).alias(
                "date_bad"
            ),
            F.count_if(F.size("fields") > STORE_FEED_LAYOUT.min_fields).alias(
                "with_extra_fields"
            ),
        )
    )


def unchecked_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each sender's revenue and opening date fields, which validation does not check."""
    return audit_unchecked_fields(read_table(spark, data_dir, "feed_lines"))
