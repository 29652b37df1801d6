"""Write accepted records to per-route outputs for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.functions.numbers import compute_chunk_size, integer_divide
from feedmetrics.operators.aggregation import sum_count_aggs, sum_aggs
from feedmetrics.operators.ordering import number_rows
from feedmetrics.operators.routing import FIXED_ROUTING, Routing
from feedmetrics.operators.task_sizes import estimate_sort_partitions
from feedmetrics.sources.tables import read_accepted, write_table
from feedmetrics.sources.workspace import new_scratch_path, staging_folder


def _assign_routes(accepted: DataFrame, routing: Routing) -> DataFrame:
    records = accepted.select("line_id", "region", "store_id", "visitors")
    return routing.assign(records).drop("is_known_region")


def write_by_route(
    accepted: DataFrame, output: str, routing: Routing = FIXED_ROUTING
) -> DataFrame:
    """Overwrite `output` with sorted files partitioned by route, and read the records back.

    Read in file name order, a route's records are sorted by region, store and line id.
    The number of write tasks scales with the data size rather than the number of routes.
    """
    sort_cols = ["region", "store_id", "line_id"]
    records = _assign_routes(accepted, routing)
    written = number_rows(
        records, sort_cols, ["route"], output, estimate_sort_partitions(accepted)
    ).rows
    sort_position = F.col("position").alias("sort_position")
    return written.select(
        "line_id", "route", sort_position, "region", "store_id", "visitors"
    )


def route_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every accepted record to its route's output, sorted by region and store."""
    return write_by_route(
        read_accepted(spark, data_dir), output or new_scratch_path(spark, "routes")
    )


def write_shards(
    accepted: DataFrame, output: str, shards: int, routing: Routing = FIXED_ROUTING
) -> DataFrame:
    """Overwrite `output`, partitioned by route and shard, and read the records back.

    Each route is sorted by store and line id, then split into shards sized at 1/`shards` of all
    records. A hot store can span several shards.
    """
    records = _assign_routes(accepted, routing)
    sort_cols = ["store_id", "line_id"]
    num_partitions = estimate_sort_partitions(accepted)
    with staging_folder(accepted.sparkSession, "sorted") as staging_path:
        numbered, record_count = number_rows(
            records, sort_cols, ["route"], staging_path, num_partitions
        )
        shard_no = integer_divide(
            F.col("position") - 1, compute_chunk_size(record_count, shards)
        )
        sharded = numbered.withColumn("shard_no", shard_no.cast("int")).drop("position")
        return write_table(sharded, output, ["route", "shard_no"])


def describe_shards(records: DataFrame) -> DataFrame:
    """Return each shard's record count, visitor total and store id range."""
    # Min/max on a string column requires a sort, so pre-aggregate by store first.
    store_totals = records.groupBy("route", "shard_no", "store_id").agg(
        *sum_count_aggs("record_count")
    )
    return store_totals.groupBy("route", "shard_no").agg(
        *sum_aggs("record_count", "total_visitors"),
        F.min("store_id").alias("first_store_id"),
        F.max("store_id").alias("last_store_id"),
    )


def balanced_route_shards(
    spark: SparkSession, data_dir: str, output: str | None = None, shards: int = 32
) -> DataFrame:
    """Split the routes into equal-sized shards to balance the load across consumers."""
    output = output or new_scratch_path(spark, "shards")
    return describe_shards(write_shards(read_accepted(spark, data_dir), output, shards))
