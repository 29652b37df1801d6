"""Generate synthetic store feeds of any size for load tests."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.operators.routing import KNOWN_ROUTES
from feedmetrics.sources.text import MAX_LINES_PER_FILE

HEADER = "store_id,region,visitors,daily_revenue,opening_date"


@dataclass(frozen=True)
class FeedConfig:
    """Settings for a generated feed. Each pair is an inclusive (min, max) range to sample from."""

    id_digits: int = 8
    regions: tuple[str, ...] = tuple(KNOWN_ROUTES)
    visitors: tuple[int, int] = (100, 5000)
    revenue_per_visitor: tuple[int, int] = (4, 8)
    years: tuple[int, int] = (2018, 2023)
    months: tuple[int, int] = (1, 12)
    days: tuple[int, int] = (1, 28)
    header: bool = True


FEED_PRESETS = {
    "varied": FeedConfig(),
    "plain": FeedConfig(
        id_digits=7,
        visitors=(100, 2000),
        revenue_per_visitor=(5, 5),
        years=(2020, 2020),
        months=(1, 1),
        days=(1, 1),
        header=False,
    ),
}


def generate_feed(
    spark: SparkSession,
    stores: int,
    seed: int = 0,
    recipe: FeedConfig = FEED_PRESETS["varied"],
) -> DataFrame:
    """Generate one valid `line` per store. `line_id` is the store number, or 0 for the header."""
    if stores < 0:
        raise ValueError(f"cannot generate {stores} stores")
    store_number = F.col("id")
    line = F.when(store_number == 0, HEADER).otherwise(
        synthetic_line(store_number, seed, recipe)
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, stores // MAX_LINES_PER_FILE + 1
    )
    ids_df = spark.range(
        0 if recipe.header else 1, stores + 1, numPartitions=num_partitions
    )
    return ids_df.select(store_number.alias("line_id"), line.alias("line"))


def synthetic_line(
    store_number: Column, seed: int, recipe: FeedConfig, region: Column | None = None
) -> Column:
    """Build the CSV line for a store, sampling its region unless one is given.

    Values are sampled by hashing the seed and store number. Unlike `rand`, this is deterministic
    regardless of partitioning or task retries.
    """

    def sample_int(field_name: str, bounds: tuple[int, int]) -> Column:
        low, high = bounds
        return low + F.pmod(
            F.xxhash64(F.lit(f"{seed}:{field_name}"), store_number), high - low + 1
        )

    if region is None:
        region_index = sample_int("region", (0, len(recipe.regions) - 1))
        region = F.get(F.lit([*recipe.regions]), region_index.cast("int"))
    digits = store_number.cast("string")
    padding = F.repeat(F.lit("0"), recipe.id_digits - F.length(digits))
    visitors = sample_int("visitors", recipe.visitors)
    revenue = visitors * sample_int("revenue", recipe.revenue_per_visitor)
    opening_date = F.make_date(
        sample_int("year", recipe.years),
        sample_int("month", recipe.months),
        sample_int("day", recipe.days),
    )
    return F.concat_ws(
        ",",
        F.concat(F.lit("S"), padding, digits),
        region,
        visitors,
        revenue,
        opening_date,
    )
