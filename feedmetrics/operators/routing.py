"""Routing of regions to numbered outputs."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmetrics.operators.lookup import Lookup

# The known regions and their routes. Matching is exact and case-sensitive: "north" is unknown.
KNOWN_ROUTES = {"North": 0, "South": 1, "East": 2, "West": 3}


def is_known_region() -> Column:
    """Return whether `region` is one of the built-in regions."""
    return F.col("region").isin(*KNOWN_ROUTES)


@dataclass(frozen=True)
class Routing:
    """A route table, a default route for unmatched regions, and the number of outputs.

    `routes` is a mapping, or a DataFrame with a unique `region` and its `route`. A region goes to
    its route modulo `outputs`, so several routes may share an output.
    """

    routes: Mapping[str, int] | DataFrame = field(default_factory=KNOWN_ROUTES.copy)
    default_route: int = 0
    outputs: int = len(KNOWN_ROUTES)

    def __post_init__(self) -> None:
        if self.outputs < 1:
            raise ValueError(f"there must be at least one output, not {self.outputs}")

    def assign(self, df: DataFrame) -> DataFrame:
        """Add `route` (the output number) and `is_known_region` based on `region`."""
        listed_route = F.col("_listed_route")
        route = F.pmod(
            F.coalesce(listed_route, F.lit(self.default_route)), self.outputs
        ).cast("int")
        columns = {"route": route, "is_known_region": listed_route.isNotNull()}
        return self._with_listed_route(df).withColumns(columns).drop("_listed_route")

    def _with_listed_route(self, df: DataFrame) -> DataFrame:
        if isinstance(self.routes, DataFrame):
            return self._route_table.attach_to(df, "left")
        matches = [
            F.when(F.col("region") == name, route)
            for name, route in self.routes.items()
        ]
        return df.withColumn(
            "_listed_route", F.coalesce(*matches, F.lit(None).cast("int"))
        )

    @cached_property
    def _route_table(self) -> Lookup:
        """A snapshot of the route table at first use, so all steps of a job route consistently."""
        routes_df = self.routes.select("region", F.col("route").alias("_listed_route"))
        return Lookup(routes_df, ["region"])


FIXED_ROUTING = Routing()
