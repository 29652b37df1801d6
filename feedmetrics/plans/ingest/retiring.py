"""Limit the size of the stored feed by rolling up expired lines into sum/count aggregates.

Raw lines are partitioned by arrival date, so expiring one day does not rewrite any other partition.
The aggregates and quarantined lines from expired days are stored as logs of the same table. Each
line is therefore moved in a single commit and is always counted exactly once.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.operators.aggregation import (
    merge_sum_count_aggs,
    sum_count_aggs,
    aggregate_by_region,
)
from feedmetrics.operators.id_sets import ID_SET_SCHEMA, build_id_set, exclude_known_ids
from feedmetrics.operators.validation import get_accepted_lines, get_rejected_lines
from feedmetrics.sources.tables import SCHEMAS, read_table
from feedmetrics.sources.versioned import VersionedTable
from feedmetrics.sources.workspace import new_scratch_path

RETENTION_DAYS = 30

_PAIRS_SCHEMA = (
    "feed_date date, region string, total_visitors bigint, store_count bigint"
)


def stored_feed_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the stored feed table. Reading it returns only unexpired lines."""
    return VersionedTable(spark, path, SCHEMAS["feed_lines"], section=_arrival_day())


def insert_new_lines(table: VersionedTable, lines: DataFrame) -> None:
    """Insert lines that have never been stored. Expired lines are not reinserted."""
    if table.version() >= 0:
        lines = exclude_known_ids(
            lines, "line_id", table.read_log("stored_ids", ID_SET_SCHEMA)
        )
    if not lines.isEmpty():
        table.merge(
            lines,
            DataFrame.unionByName,
            logs={"stored_ids": build_id_set(lines, "line_id")},
        )


def expire_old_lines(table: VersionedTable, keep_days: int = RETENTION_DAYS) -> None:
    """Remove lines that arrived more than `keep_days` calendar days before the latest arrival.

    Accepted lines are rolled up into totals, rejected lines are quarantined, and ignored lines are
    dropped.
    """
    if keep_days < 0:
        raise ValueError(f"cannot keep {keep_days} days")
    lines = table.read()
    first_day, last_day = lines.agg(
        F.min(_arrival_day()), F.max(_arrival_day())
    ).first()
    if last_day is None or first_day >= last_day - keep_days:
        return
    retention_cutoff = F.date_from_unix_date(F.lit(last_day - keep_days)).cast(
        "timestamp_ntz"
    )
    expired = lines.filter(F.col("received_at") < retention_cutoff)
    log_entries = {
        "pairs": get_accepted_lines(expired)
        .groupBy("feed_date", "region")
        .agg(*sum_count_aggs()),
        "quarantine": get_rejected_lines(expired),
    }
    expired_days = expired.select(
        F.to_date("received_at").alias("received_at")
    ).distinct()
    table.merge(expired_days, lambda stored, _: stored.limit(0), logs=log_entries)


def read_expired_totals(table: VersionedTable) -> DataFrame:
    """Return the visitor sum and count of expired accepted lines per feed date and region."""
    return (
        table.read_log("pairs", _PAIRS_SCHEMA)
        .groupBy("feed_date", "region")
        .agg(*merge_sum_count_aggs())
    )


def read_expired_rejects(table: VersionedTable) -> DataFrame:
    """Return expired rejected lines with their source metadata and `reject_reason`."""
    return table.read_log(
        "quarantine", f"{SCHEMAS['feed_lines']}, reject_reason string"
    )


def _arrival_day() -> Column:
    return F.unix_date(F.col("received_at").cast("date"))


def retire_old_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    keep_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Store the feed, apply retention, and return expired and retained totals for reconciliation."""
    table = stored_feed_table(spark, output or new_scratch_path(spark, "feed"))
    insert_new_lines(table, read_table(spark, data_dir, "feed_lines"))
    expire_old_lines(table, keep_days)
    expired_totals = (
        read_expired_totals(table).groupBy("region").agg(*merge_sum_count_aggs())
    )
    retained_totals = aggregate_by_region(get_accepted_lines(table.read()))
    total_visitors = F.col("retired_visitors") + F.col("kept_visitors")
    return (
        expired_totals.toDF("region", "retired_visitors", "retired_records")
        .join(
            retained_totals.toDF("region", "kept_visitors", "kept_records"),
            "region",
            "full",
        )
        .fillna(0)
        .withColumn(
            "avg_visitors",
            total_visitors / (F.col("retired_records") + F.col("kept_records")),
        )
    )
