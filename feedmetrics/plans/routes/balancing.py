"""Build a route table that balances the observed load.

The algorithm is greedy: assign each region, largest first, to the least-loaded route. This is
sequential, but regions of equal size are interchangeable, and N records have fewer than sqrt(2N)
distinct region sizes. So only the sizes are planned on the driver; the regions, whose number is
unbounded, stay distributed and look up their route by rank.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.operators.aggregation import count_records
from feedmetrics.operators.lookup import join_lookup
from feedmetrics.operators.ordering import number_rows
from feedmetrics.operators.routing import FIXED_ROUTING
from feedmetrics.sources.tables import (
    read_accepted,
    create_small_dataframe,
    write_table,
)
from feedmetrics.sources.workspace import checkpoint, new_scratch_path


class RouteAllocation(NamedTuple):
    """A round-robin assignment of equal-sized regions, ranked `first` to `last`, to `routes`."""

    record_count: int
    first: int
    last: int
    routes: list[int]


_ALLOCATION_SCHEMA = "record_count bigint, first bigint, last bigint, routes array<int>"


def plan_allocations(
    size_counts: Iterable[tuple[int, int]], outputs: int
) -> tuple[list[RouteAllocation], list[int]]:
    """Return the allocations and route loads for (records per region, region count) pairs."""
    loads, allocations, offset = [0] * outputs, [], 0
    for size, remaining in sorted(size_counts, reverse=True):
        while remaining:
            # Measure load in whole regions of this size, and fill the least-loaded routes
            # round-robin until they reach the next load level.
            lowest, *higher = sorted({load // size for load in loads})
            routes_by_load = sorted(range(outputs), key=loads.__getitem__)
            routes = [
                route for route in routes_by_load if loads[route] // size == lowest
            ]
            batch_size = (
                min(remaining, (higher[0] - lowest) * len(routes))
                if higher
                else remaining
            )
            allocations.append(
                RouteAllocation(size, offset + 1, offset + batch_size, routes)
            )
            for route_index, route in enumerate(routes):
                loads[route] += size * len(range(route_index, batch_size, len(routes)))
            offset += batch_size
            remaining -= batch_size
    return allocations, loads


def plan_routes(
    region_counts: DataFrame, outputs: int = FIXED_ROUTING.outputs
) -> DataFrame:
    """Assign each `region` a `route` by `record_count`, with the route's load as `route_records`.

    Equal-sized regions are assigned in byte order, and load ties go to the lowest route number.
    """
    regions = checkpoint(region_counts)
    allocations, loads = plan_allocations(
        regions.groupBy("record_count").count().collect(), outputs
    )
    ranked = number_rows(regions, [F.desc("record_count"), "region"]).rows
    route_index = (F.col("position") - F.col("first")) % F.size("routes")
    return (
        join_lookup(
            ranked,
            create_small_dataframe(
                regions.sparkSession, allocations, _ALLOCATION_SCHEMA
            ),
            ["record_count"],
        )
        .filter(F.col("position").between(F.col("first"), F.col("last")))
        .select(
            "region",
            "record_count",
            F.get("routes", route_index.cast("int")).alias("route"),
        )
        .withColumn("route_records", F.get(F.lit(loads), "route").cast("bigint"))
    )


def balanced_route_plan(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    outputs: int = FIXED_ROUTING.outputs,
) -> DataFrame:
    """Write a route table for the report job that keeps unknown regions off the busiest output."""
    regions = count_records(read_accepted(spark, data_dir), "region")
    plan = write_table(
        plan_routes(regions, outputs), output or new_scratch_path(spark, "routes")
    )
    return plan.withColumnRenamed("route", "planned_route")
