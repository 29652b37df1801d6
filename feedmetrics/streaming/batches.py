"""Idempotent micro-batch writes and record deduplication across batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmetrics.sources.storage import StoragePath
from feedmetrics.sources.tables import write_table


def write_batch(
    batch_df: DataFrame,
    table_path: str,
    batch_id: int,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write a micro-batch to its own table partition, which is overwritten on retry."""
    return write_table(batch_df, f"{table_path}/batch={batch_id}", partition_by)


def insert_new_records(
    batch_df: DataFrame, table_path: str, batch_id: int
) -> DataFrame:
    """Deduplicate a micro-batch, then insert and return the records not seen in earlier batches.

    Duplicates can arrive arbitrarily late, so streaming `dropDuplicates` would keep every id in
    executor state forever. It would also shuffle all duplicates of a record to one task. Here each
    task deduplicates locally first. Since duplicates share the same `sent_at`, the remaining rows
    are only compared with stored records sent on the same days. The table is partitioned as
    `sent_day=D/batch=N`, so no other days are listed or read, however long the stream has run.
    """
    spark = batch_df.sparkSession
    dated_df = batch_df.withColumn(
        "sent_day", F.unix_date(F.col("sent_at").cast("date"))
    )
    sent_days = [
        row.sent_day for row in dated_df.select("sent_day").distinct().collect()
    ]
    incoming_df = dated_df.withColumn("batch", F.lit(batch_id).cast("bigint"))

    def read_affected_partitions() -> DataFrame:
        partition_paths = (f"{table_path}/sent_day={day}" for day in sent_days)
        existing_paths = [
            path for path in partition_paths if StoragePath(spark, path).exists()
        ]
        reader = spark.read.schema(incoming_df.schema).option("basePath", table_path)
        return (
            reader.parquet(*existing_paths) if existing_paths else incoming_df.limit(0)
        )

    seen_ids_df = (
        read_affected_partitions().filter(F.col("batch") < batch_id).select("record_id")
    )
    new_df = incoming_df.dropDuplicates(["record_id"]).join(
        seen_ids_df, "record_id", "left_anti"
    )
    writer = new_df.hint("rebalance", "sent_day").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(table_path, mode="overwrite", partitionBy=["sent_day", "batch"])
    return (
        read_affected_partitions()
        .filter(F.col("batch") == batch_id)
        .select(*batch_df.columns)
    )
