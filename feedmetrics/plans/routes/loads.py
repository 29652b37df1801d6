"""Load and skew metrics per region and output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmetrics.functions.text import byte_hash
from feedmetrics.operators.aggregation import count_records, sum_aggs
from feedmetrics.operators.routing import FIXED_ROUTING
from feedmetrics.operators.validation import get_accepted_lines
from feedmetrics.sources.tables import read_accepted, read_table
from feedmetrics.sources.workspace import checkpoint

OUTPUT_COUNTS = (1, 2, 3, 4, 8)


def count_by_route(accepted: DataFrame) -> DataFrame:
    """Return `region_count` and `record_count` per fixed route, with zeros for empty routes."""
    region_counts = FIXED_ROUTING.assign(count_records(accepted, "region"))
    all_routes = accepted.sparkSession.range(
        0, FIXED_ROUTING.outputs, numPartitions=1
    ).select(F.col("id").cast("int").alias("route"), F.lit(0).alias("record_count"))
    return (
        region_counts.unionByName(all_routes, allowMissingColumns=True)
        .groupBy("route")
        .agg(F.count("region").alias("region_count"), *sum_aggs("record_count"))
    )


def compute_output_loads(
    accepted: DataFrame, output_counts: Sequence[int] = OUTPUT_COUNTS
) -> DataFrame:
    """Return each output's region count, record count and record share, per number of outputs.

    With n outputs, a route maps to output `route % n`. Empty outputs are reported with zeros.
    """
    route_outputs = (
        count_by_route(accepted)
        .withColumn("output_count", F.explode(F.lit([*output_counts])))
        .withColumn(
            "output_no", F.explode(F.sequence(F.lit(0), F.col("output_count") - 1))
        )
    )
    is_assigned = F.pmod("route", "output_count") == F.col("output_no")
    loads = route_outputs.groupBy("output_count", "output_no").agg(
        *(
            F.sum(F.when(is_assigned, F.col(name)).otherwise(0)).alias(name)
            for name in ("region_count", "record_count")
        )
    )
    total_records = F.sum("record_count").over(Window.partitionBy("output_count"))
    return loads.withColumn(
        "record_share", F.zeroifnull(F.try_divide("record_count", total_records))
    )


def route_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load per output when routes are mapped to 1, 2, 3, 4 and 8 outputs."""
    return compute_output_loads(read_accepted(spark, data_dir))


def estimate_route_loads(
    lines: DataFrame, scale_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate records per route from a 1/`scale_factor` sample. Only sampled lines are parsed."""
    return count_by_route(
        get_accepted_lines(lines.sample(1 / scale_factor, seed))
    ).select(
        "route",
        F.col("record_count").alias("sampled_records"),
        (F.col("record_count") * scale_factor).alias("approx_records"),
    )


def sampled_route_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each route's load from a 10% random sample of the lines."""
    return estimate_route_loads(read_table(spark, data_dir, "feed_lines"))


def compare_hash_routing(accepted: DataFrame) -> DataFrame:
    """Compare each region's default hash route with its fixed route, and count collisions.

    `regions_on_route` and `records_on_route` are totals per `hash_route`. They show why the routes
    are fixed: hashing can put two large regions on one output.
    """
    region_routes = checkpoint(
        FIXED_ROUTING.assign(count_records(accepted, "region"))
        .withColumn("hash_value", byte_hash(F.col("region")))
        .withColumn(
            "hash_route", (F.col("hash_value") % FIXED_ROUTING.outputs).cast("int")
        )
    )
    hash_route_loads = region_routes.groupBy("hash_route").agg(
        F.count("*").alias("regions_on_route"),
        F.sum("record_count").alias("records_on_route"),
    )
    return region_routes.join(F.broadcast(hash_route_loads), "hash_route").select(
        "region",
        "record_count",
        "hash_value",
        "hash_route",
        F.col("route").alias("fixed_route"),
        "regions_on_route",
        "records_on_route",
    )


def hash_route_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which regions would share an output under hash routing, and the resulting load."""
    return compare_hash_routing(read_accepted(spark, data_dir))


def measure_skew(accepted: DataFrame) -> DataFrame:
    """Return each region's record share, ratio to the mean record count, and busiest store."""
    store_counts = count_records(accepted, "region", "store_id")
    sort_key = F.struct(-F.col("record_count"), "store_id")
    region_stats = checkpoint(
        store_counts.groupBy("region").agg(
            *sum_aggs("record_count"),
            F.min(sort_key)["store_id"].alias("busiest_store_id"),
            F.max("record_count").alias("busiest_store_records"),
        )
    )
    record_count = F.col("record_count")
    return region_stats.select(
        "region",
        record_count,
        (record_count / region_stats.agg(F.sum(record_count)).scalar()).alias(
            "record_share"
        ),
        (record_count / region_stats.agg(F.avg(record_count)).scalar()).alias(
            "ratio_to_mean"
        ),
        "busiest_store_id",
        "busiest_store_records",
    )


def region_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report processed records per region to identify skew and the store contributing most."""
    return measure_skew(read_accepted(spark, data_dir))
