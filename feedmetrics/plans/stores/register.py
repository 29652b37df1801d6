"""Reconcile the feed with head office's store register, and upsert changes into the register."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.operators.aggregation import count_records, latest_per_key
from feedmetrics.operators.lookup import join_lookup
from feedmetrics.operators.validation import filter_valid_records
from feedmetrics.sources.tables import read_accepted, SCHEMAS, read_table
from feedmetrics.sources.versioned import VersionedTable
from feedmetrics.sources.workspace import checkpoint, new_scratch_path


def find_mismatches(accepted: DataFrame, register: DataFrame) -> DataFrame:
    """Classify mismatches with the register as UNLISTED, SILENT, NO_REGION or OTHER_REGION.

    A SILENT store is registered but has no accepted lines. Other findings are per reported region.
    Two joins are needed because a full outer join cannot split a skewed store with many regions.
    """
    feed_counts = checkpoint(count_records(accepted, "store_id", "region"))
    registered_stores = register.select(
        "store_id",
        F.col("region").alias("register_region"),
        F.lit(True).alias("is_listed"),
    )
    missing_from_feed = registered_stores.join(
        feed_counts.select("store_id").distinct(), "store_id", "left_anti"
    )
    finding = (
        F.when(F.col("record_count").isNull(), "SILENT")
        .when(F.col("is_listed").isNull(), "UNLISTED")
        .when(F.col("register_region").isNull(), "NO_REGION")
        .when(F.col("register_region") != F.col("region"), "OTHER_REGION")
    )
    return (
        join_lookup(feed_counts, registered_stores, ["store_id"], "left")
        .unionByName(missing_from_feed, allowMissingColumns=True)
        .select(
            "store_id",
            "region",
            finding.alias("finding"),
            "register_region",
            "record_count",
        )
        .dropna(subset="finding")
        .fillna(0)
    )


def register_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report store and region mismatches between the feed and the store register."""
    register = read_table(spark, data_dir, "store_register")
    return find_mismatches(read_accepted(spark, data_dir), register)


def get_register_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned copy of the store register at `path`."""
    return VersionedTable(spark, path, SCHEMAS["store_register"])


def upsert_stores(register: VersionedTable, records: DataFrame) -> DataFrame:
    """Upsert each store's latest valid record into the register in a single commit.

    A row is updated only if `sent_at` is later than its `updated_at`, so the merge is idempotent.
    Returns the new register with each store's `merge_action`: INSERTED, UPDATED or KEPT.
    """
    latest_records = latest_per_key(
        filter_valid_records(records), ["store_id"], ["sent_at", "record_id"]
    )
    updates = latest_records.select(
        "store_id", F.struct("region", "opening_date", "sent_at").alias("record")
    )
    merge_action = (
        F.when(F.col("updated_at").isNull(), "INSERTED")
        .when(F.col("record.sent_at") > F.col("updated_at"), "UPDATED")
        .otherwise("KEPT")
    )

    def merge_column(name: str, new_value: Column) -> Column:
        return (
            F.when(merge_action == "KEPT", F.col(name)).otherwise(new_value).alias(name)
        )

    merged = checkpoint(
        register.read()
        .join(updates, "store_id", "full")
        .select(
            "store_id",
            merge_column("region", F.col("record.region")),
            merge_column(
                "opening_date", F.coalesce("record.opening_date", "opening_date")
            ),
            merge_column("updated_at", F.col("record.sent_at")),
            merge_action.alias("merge_action"),
        )
    )
    register.replace(merged.drop("merge_action"))
    return merged


def store_register_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each store's latest reported region and opening date into a copy of the register."""
    register = get_register_table(spark, output or new_scratch_path(spark, "register"))
    register.initialize(read_table(spark, data_dir, "store_register"))
    return upsert_stores(register, read_table(spark, data_dir, "store_records"))
