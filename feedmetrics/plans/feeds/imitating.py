"""Generate a synthetic version of the real feed for load tests outside production.

Uniformly distributed data hides the skew that makes the real feed hard to partition: one dominant
region and a long tail of unusual names. The synthetic feed preserves that distribution but none of
the original store IDs, metrics or dates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.operators.validation import get_accepted_lines
from feedmetrics.plans.report.metrics import compute_region_metrics
from feedmetrics.sources.generator import FEED_PRESETS, FeedConfig, synthetic_line
from feedmetrics.sources.tables import read_accepted
from feedmetrics.sources.text import read_feed, write_feed
from feedmetrics.sources.workspace import new_scratch_path


def synthesize_feed(accepted: DataFrame, seed: int, recipe: FeedConfig) -> DataFrame:
    """Generate one synthetic `line` per accepted line, preserving its region."""
    line = synthetic_line(F.col("line_id"), seed, recipe, region=F.col("region"))
    return accepted.select(line.alias("line"))


def synthetic_feed_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = 0,
    recipe: str = "varied",
) -> DataFrame:
    """Write a synthetic text feed with the real per-region record counts and return its metrics."""
    output = output or new_scratch_path(spark, "feed")
    write_feed(
        synthesize_feed(read_accepted(spark, data_dir), seed, FEED_PRESETS[recipe]),
        output,
    )
    return compute_region_metrics(get_accepted_lines(read_feed(spark, output)))
