"""Apply line-level corrections to a previously loaded feed.

The ledger has one row per feed line. ACCEPTED rows are the stored records and REJECTED rows are the
quarantine, so a single commit atomically moves a repaired line from the quarantine to the records.
Ignored and withdrawn lines keep a placeholder row that a later fix can still replace.

The ledger is merge-on-read: delivered lines are never rewritten. Corrected rows are stored
separately and override them at read time, so applying fixes writes only the corrected rows.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.operators.aggregation import latest_per_key, aggregate_by_region
from feedmetrics.operators.id_sets import build_id_set, exclude_known_ids
from feedmetrics.operators.lookup import broadcast_if_small
from feedmetrics.operators.validation import (
    ACCEPTED,
    REJECTED,
    classify,
    has_outcome,
    rejected_text,
)
from feedmetrics.sources.tables import read_table
from feedmetrics.sources.versioned import LayeredTable
from feedmetrics.sources.workspace import checkpoint, new_scratch_path

_SCHEMA = """
    line_id bigint, outcome string, store_id string, region string, visitors bigint,
    reject_reason string, line string"""
_FIX_ORDER = ["fixed_at", "fix_id"]


class Ledger(NamedTuple):
    """Validated source lines (`delivered`) and the rows that override them (`corrected`)."""

    delivered: LayeredTable
    corrected: LayeredTable

    def read(self) -> DataFrame:
        """Return the current row for each line, with corrections applied."""
        corrected = self.corrected.read().drop(*_FIX_ORDER)
        corrected_ids = broadcast_if_small(corrected.select("line_id"))
        return (
            self.delivered.read()
            .join(corrected_ids, "line_id", "left_anti")
            .unionByName(corrected)
        )


def open_line_ledger(spark: SparkSession, path: str) -> Ledger:
    """Return a handle to the ledger at `path`, which may not exist yet."""
    corrected_schema = f"{_SCHEMA}, fixed_at timestamp_ntz, fix_id bigint"
    return Ledger(
        LayeredTable(spark, f"{path}/delivered", _SCHEMA),
        LayeredTable(spark, f"{path}/corrected", corrected_schema, latest_fixes),
    )


def append_new_lines(ledger: Ledger, lines: DataFrame) -> None:
    """Validate and append lines that are not yet in the ledger."""
    if ledger.delivered.version() >= 0:
        lines = exclude_known_ids(
            lines, "line_id", build_id_set(ledger.delivered.read(), "line_id")
        )
    if not lines.isEmpty():
        ledger.delivered.add(_build_ledger_rows(lines))


def latest_fixes(fixes: DataFrame) -> DataFrame:
    """Return the latest fix for each line, breaking ties by highest `fix_id`."""
    return latest_per_key(fixes, ["line_id"], _FIX_ORDER)


def apply_fixes(ledger: Ledger, fixes: DataFrame) -> None:
    """Replace each line with its latest fix and revalidate it; a null fix withdraws the line.

    Each corrected row records its fix and is superseded only by a newer one, so the operation is
    idempotent and order-independent. Fixes for lines that are not in the ledger are ignored.
    """
    candidate_fixes = broadcast_if_small(latest_fixes(fixes))
    applied_fixes = ledger.corrected.read().select(
        "line_id", F.struct(*_FIX_ORDER).alias("applied")
    )
    pending_fixes = checkpoint(
        ledger.delivered.read()
        .select("line_id")
        .join(candidate_fixes, "line_id")
        .join(applied_fixes, "line_id", "left")
        .filter(F.col("applied").isNull() | (F.struct(*_FIX_ORDER) > F.col("applied")))
    )
    if not pending_fixes.isEmpty():
        ledger.corrected.add(_build_ledger_rows(pending_fixes, *_FIX_ORDER))


def read_accepted_records(ledger: Ledger) -> DataFrame:
    """Return the accepted records with all fixes applied."""
    accepted = ledger.read().filter(has_outcome(ACCEPTED))
    return accepted.select("line_id", "store_id", "region", "visitors")


def read_quarantined_lines(ledger: Ledger) -> DataFrame:
    """Return lines that still fail validation, with their current text and reject reason."""
    return (
        ledger.read()
        .filter(has_outcome(REJECTED))
        .select("line_id", "line", "reject_reason")
    )


def _build_ledger_rows(lines: DataFrame, *extra_cols: str) -> DataFrame:
    parsed_cols = ["outcome", "store_id", "region", "visitors", "reject_reason"]
    return classify(lines).select(
        "line_id", *parsed_cols, rejected_text().alias("line"), *extra_cols
    )


def replay_line_fixes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the feed, apply the line fixes and compare each region's totals before and after."""
    ledger = open_line_ledger(spark, output or new_scratch_path(spark, "ledger"))
    append_new_lines(ledger, read_table(spark, data_dir, "feed_lines"))
    apply_fixes(ledger, read_table(spark, data_dir, "line_fixes"))
    totals_before = aggregate_by_region(
        ledger.delivered.read().filter(has_outcome(ACCEPTED))
    )
    totals_after = aggregate_by_region(read_accepted_records(ledger))
    return (
        totals_before.toDF("region", "visitors_before", "records_before")
        .join(
            totals_after.toDF("region", "visitors_after", "records_after"),
            "region",
            "full",
        )
        .fillna(0)
    )
