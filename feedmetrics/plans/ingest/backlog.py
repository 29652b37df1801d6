"""Track repair progress and the outstanding backlog of rejected lines per sender."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.operators.validation import (
    ACCEPTED,
    IGNORED,
    REJECTED,
    classify,
    has_outcome,
    get_rejected_lines,
)
from feedmetrics.plans.ingest.fixes import latest_fixes
from feedmetrics.sources.tables import read_table


def summarize_reject_backlog(lines: DataFrame, fixes: DataFrame) -> DataFrame:
    """Count each sender's rejected lines by the validation outcome of their latest fix.

    A fix whose text is null, blank or a header withdraws the line. `waiting_since` is the arrival
    time of the oldest line that has no fix or still fails validation.
    """
    fix_outcomes = classify(latest_fixes(fixes)).select("line_id", "outcome")
    is_unfixed = F.col("outcome").isNull()
    is_still_rejected = has_outcome(REJECTED)
    return (
        get_rejected_lines(lines)
        .join(fix_outcomes, "line_id", "left")
        .groupBy("sender")
        .agg(
            F.count("*").alias("lines_rejected"),
            F.count_if(has_outcome(ACCEPTED)).alias("lines_repaired"),
            F.count_if(has_outcome(IGNORED)).alias("lines_withdrawn"),
            F.count_if(is_still_rejected).alias("lines_still_bad"),
            F.count_if(is_unfixed).alias("lines_unfixed"),
            F.min(F.when(is_unfixed | is_still_rejected, F.col("received_at"))).alias(
                "waiting_since"
            ),
        )
    )


def quarantine_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sender's rejected lines that are repaired, withdrawn or still pending."""
    lines = read_table(spark, data_dir, "feed_lines")
    return summarize_reject_backlog(lines, read_table(spark, data_dir, "line_fixes"))
