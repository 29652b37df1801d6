"""Extend a route table so that misspelt regions are routed to the intended consumer."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.functions.text import ascii_lower, pushdown_barrier
from feedmetrics.operators.routing import KNOWN_ROUTES, is_known_region
from feedmetrics.sources.tables import read_accepted, read_table, write_table
from feedmetrics.sources.workspace import new_scratch_path


def extend_routes(routes: DataFrame, accepted: DataFrame) -> DataFrame:
    """Add each new, unambiguous misspelling to `routes` with the route of its `suggested_region`.

    A wrong route sends records to the wrong consumer, so a spelling is added only if exactly one
    known name is within one edit of it. "Sorth" matches both North and South, so it gets no route.
    Existing routes are unchanged and have no suggestion. Spellings stay separate in the report.
    """
    known_routes = routes.filter(is_known_region()).select(
        F.col("region").alias("suggested_region"), "route"
    )
    candidates = F.array_compact(
        F.array(*(F.when(_is_typo_of(name), name) for name in KNOWN_ROUTES))
    )
    suggested_region = F.when(F.size(candidates) == 1, F.get(candidates, 0)).alias(
        "suggested_region"
    )
    unknown_regions = accepted.filter(~is_known_region()).select("region").distinct()
    new_routes = (
        unknown_regions.select("region", pushdown_barrier(suggested_region))
        .join(F.broadcast(known_routes), "suggested_region")
        .join(routes, "region", "left_anti")
        .select("region", "route", "suggested_region")
    )
    return routes.select("region", "route").unionByName(
        new_routes, allowMissingColumns=True
    )


def _is_typo_of(name: str) -> Column:
    """Check if `region` is within one edit or adjacent swap of `name`, ignoring ASCII case."""
    region, name = ascii_lower(F.col("region")), name.lower()
    transpositions = [
        name[:i] + name[i + 1] + name[i] + name[i + 2 :] for i in range(len(name) - 1)
    ]
    return region.isin(transpositions) | (F.levenshtein(region, F.lit(name)) <= 1)


def extended_route_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the operator's route table with the feed's misspelt regions added to it."""
    routes = read_table(spark, data_dir, "region_routes")
    extended = extend_routes(routes, read_accepted(spark, data_dir))
    return write_table(extended, output or new_scratch_path(spark, "routes"))
