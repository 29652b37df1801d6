"""Checks for corrupt, late or missing file deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.functions.dates import days_since
from feedmetrics.operators.validation import (
    classify,
    outcome_counters,
    skip_rate_exceeds,
)
from feedmetrics.sources.tables import read_table
from feedmetrics.sources.workspace import checkpoint

SUSPECT_SKIP_PERCENT = 20
LATE_AFTER_DAYS = 1


def audit_files(lines: DataFrame) -> DataFrame:
    """Count line outcomes per file and flag files with no accepted records or too many rejects.

    `skip_rate` is the share of non-ignored lines that were rejected, or null if all were ignored.
    """
    processed = F.col("records_processed")
    skipped = F.col("records_skipped")
    return (
        classify(lines)
        .groupBy("file_id")
        .agg(F.count("*").alias("lines_read"), *outcome_counters())
        .withColumn("skip_rate", F.try_divide(skipped, processed + skipped))
        .withColumn(
            "is_suspect", (processed == 0) | skip_rate_exceeds(SUSPECT_SKIP_PERCENT)
        )
    )


def file_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count processed, skipped and ignored lines per delivered file, and flag suspect files."""
    return audit_files(read_table(spark, data_dir, "feed_lines"))


def check_deliveries(lines: DataFrame) -> DataFrame:
    """Label each sender and day in the feed's date range as MISSING, LATE or ON_TIME.

    A day's first file is due by the end of the next day. Undated files are excluded, and line
    content is not validated.
    """
    delivered = checkpoint(
        lines.filter(F.col("feed_date").isNotNull())
        .groupBy("sender", "feed_date")
        .agg(
            F.count_distinct("file_id").alias("file_count"),
            F.count("*").alias("line_count"),
            F.min("received_at").alias("first_received_at"),
        )
    )
    date_spine = delivered.agg(
        F.sequence(F.min("feed_date"), F.max("feed_date"))
    ).scalar()
    expected = (
        delivered.select("sender")
        .distinct()
        .withColumn("feed_date", F.explode(date_spine))
    )
    delay_days = days_since("first_received_at", "feed_date")
    status = F.when(delay_days.isNull(), "MISSING").when(
        delay_days > LATE_AFTER_DAYS, "LATE"
    )
    return (
        expected.join(delivered, ["sender", "feed_date"], "left")
        .fillna(0)
        .withColumn("delivery_status", status.otherwise("ON_TIME"))
    )


def delivery_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every sender delivered every day, so that no report is silently incomplete."""
    return check_deliveries(read_table(spark, data_dir, "feed_lines"))
