"""Tables updated incrementally from a store record stream with late and duplicate records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedmetrics.functions.dates import days_since, year_month
from feedmetrics.operators.aggregation import (
    latest_per_key,
    merge_sum_count_aggs,
    sum_aggs,
    with_average,
)
from feedmetrics.operators.validation import filter_dated_records
from feedmetrics.sources.versioned import LayeredTable, VersionedTable
from feedmetrics.sources.workspace import new_scratch_path
from feedmetrics.streaming.batches import insert_new_records, write_batch
from feedmetrics.streaming.inputs import replay_table
from feedmetrics.streaming.running import start

LATE_AFTER_DAYS = 3

_DAILY_METRICS_SCHEMA = """
    business_date date, region string, total_visitors bigint, store_count bigint,
    avg_visitors double, late_records bigint"""
_LATEST_RECORDS_SCHEMA = """
    store_id string, record_id bigint, business_date date, region string, visitors bigint,
    daily_revenue bigint, sent_at timestamp_ntz"""


def get_daily_metrics_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the daily region metrics table that `start_daily_metrics` maintains in `output`."""
    return VersionedTable(
        spark, f"{output}/days", _DAILY_METRICS_SCHEMA, year_month("business_date")
    )


def start_daily_metrics(
    records: DataFrame, output: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that aggregates deduplicated records by business date and region.

    `output/records` holds the deduplicated records. A record sent more than three days after its
    business date counts only toward `late_records` and is also written to `output/late`.
    """
    table = get_daily_metrics_table(records.sparkSession, output)
    is_late = days_since("sent_at", "business_date") > LATE_AFTER_DAYS

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_records = insert_new_records(batch, f"{output}/records", batch_id)
        write_batch(new_records.filter(is_late), f"{output}/late", batch_id)
        daily_metrics = new_records.groupBy("business_date", "region").agg(
            F.sum(F.when(is_late, 0).otherwise(F.col("visitors"))).alias(
                "total_visitors"
            ),
            F.count_if(~is_late).alias("store_count"),
            F.count_if(is_late).alias("late_records"),
        )
        table.merge(daily_metrics, _merge_daily_metrics, version=batch_id)

    writer = filter_dated_records(records).writeStream.foreachBatch(process_batch)
    return start(records.sparkSession, writer, output, trigger_interval)


def _merge_daily_metrics(stored: DataFrame, batch: DataFrame) -> DataFrame:
    grouped = (
        stored.drop("avg_visitors")
        .unionByName(batch)
        .groupBy("business_date", "region")
    )
    return with_average(grouped.agg(*merge_sum_count_aggs(), *sum_aggs("late_records")))


def stream_daily_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the store records into daily region metrics, excluding duplicate and late records."""
    output = output or new_scratch_path(spark, "stream")
    records = replay_table(spark, data_dir, "store_records", output)
    start_daily_metrics(records, output).awaitTermination()
    return get_daily_metrics_table(spark, output).read()


def get_latest_records_table(spark: SparkSession, output: str) -> LayeredTable:
    """Return the latest records table that `start_latest_per_store` maintains in `output`."""
    return LayeredTable(spark, f"{output}/stores", _LATEST_RECORDS_SCHEMA, _keep_latest)


def start_latest_per_store(
    records: DataFrame, output: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts the latest record per store, by business date and then send time.

    Each batch writes one row per store in that batch and leaves other stores untouched.
    """
    table = get_latest_records_table(records.sparkSession, output)
    columns = StructType.fromDDL(_LATEST_RECORDS_SCHEMA).names
    writer = (
        filter_dated_records(records)
        .select(*columns)
        .writeStream.foreachBatch(table.add)
    )
    return start(records.sparkSession, writer, output, trigger_interval)


def _keep_latest(records: DataFrame) -> DataFrame:
    return latest_per_key(
        records, ["store_id"], ["business_date", "sent_at", "record_id"]
    )


def stream_latest_per_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the store records and return the latest record for each store."""
    output = output or new_scratch_path(spark, "stream")
    records = replay_table(spark, data_dir, "store_records", output)
    start_latest_per_store(records, output).awaitTermination()
    return get_latest_records_table(spark, output).read().drop("sent_at")
