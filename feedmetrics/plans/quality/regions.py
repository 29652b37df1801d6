"""Detection of region names without a route, and spelling suggestions for them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.functions.text import ascii_lower
from feedmetrics.operators.aggregation import count_records
from feedmetrics.operators.routing import KNOWN_ROUTES, is_known_region
from feedmetrics.sources.tables import read_accepted

MAX_EDIT_DISTANCE = 2


def list_unknown_regions(accepted: DataFrame) -> DataFrame:
    """Return record, visitor and sender counts and the first line ID for each unknown region."""
    return (
        accepted.filter(~is_known_region())
        .groupBy("region")
        .agg(
            F.count("*").alias("record_count"),
            F.sum("visitors").alias("total_visitors"),
            F.count_distinct("sender").alias("sender_count"),
            F.min("line_id").alias("example_line_id"),
        )
    )


def unknown_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List regions other than the four known ones; they fall back to the default route."""
    return list_unknown_regions(read_accepted(spark, data_dir))


def suggest_spellings(
    accepted: DataFrame, max_edits: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Fuzzy-match each unknown region to the closest known name within `max_edits`.

    Matching uses Levenshtein distance and ignores ASCII case. Ties go to the lowest route number.
    """
    candidates = [
        F.struct(
            F.levenshtein(ascii_lower(F.col("region")), F.lit(name.lower())).alias(
                "edits"
            ),
            F.lit(route).alias("route"),
            F.lit(name).alias("name"),
        )
        for name, route in KNOWN_ROUTES.items()
    ]
    suggestion = F.when(F.col("nearest.edits") <= max_edits, F.col("nearest"))
    region_counts = count_records(accepted.filter(~is_known_region()), "region")
    return region_counts.withColumn("nearest", F.least(*candidates)).select(
        "region",
        "record_count",
        suggestion["name"].alias("suggested_region"),
        suggestion["edits"].alias("edit_distance"),
    )


def region_spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a known region for each unknown spelling, to help extend the route table."""
    return suggest_spellings(read_accepted(spark, data_dir))
