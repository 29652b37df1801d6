"""Input validation rules.

A raw line is `store_id,region,visitors,daily_revenue,opening_date`. It is split at every comma
(quotes have no special meaning, so a CSV reader is unsuitable) and has one of three outcomes:

* IGNORED: a blank line, or a header anywhere in the input.
* REJECTED, for the first failed check: FIELDS, STORE_ID, REGION, VISITORS_NAN, VISITORS_NEGATIVE.
* ACCEPTED: everything else. Revenue, opening date and extra fields are never validated.

Invalid UTF-8 is not an error. It is replaced with U+FFFD, both in fields and in rejected lines.
"""

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmetrics.functions.text import pushdown_barrier, parse_integer, trim

ACCEPTED = "ACCEPTED"
REJECTED = "REJECTED"
IGNORED = "IGNORED"

HEADER_PREFIX = "store_id"

# 1-based field positions within a line.
STORE_FIELD, REGION_FIELD, VISITORS_FIELD, REVENUE_FIELD, OPENING_FIELD = range(1, 6)

_PARSED_COLUMNS = ("store_id", "region", "visitors")


@dataclass(frozen=True)
class FeedLayout:
    """The field to group by, the field to sum (both counted from 1) and the fields required."""

    group_field: int = REGION_FIELD
    measure_field: int = VISITORS_FIELD
    min_fields: int = 5

    def __post_init__(self) -> None:
        if min(self.group_field, self.measure_field, self.min_fields) < 1:
            raise ValueError(f"fields are counted from 1: {self}")


STORE_FEED_LAYOUT = FeedLayout()


def split_fields(lines: DataFrame) -> DataFrame:
    """Split `line` into the array `fields`, and add the trimmed `store_id`."""
    with_fields = lines.withColumn("fields", F.split("line", ","))
    return with_fields.withColumn("store_id", text_field(STORE_FIELD))


# The next three expressions are cached because building them takes hundreds of JVM calls.
@cache
def text_field(number: int) -> Column:
    """Return a trimmed field of a split line, or null if the line has too few fields."""
    return trim(F.get("fields", number - 1))


@cache
def integer_field(number: int) -> Column:
    """Parse a field of a split line as a 64-bit integer, or return null if it is not one."""
    return parse_integer(F.get("fields", number - 1))


@cache
def verdict(group_column: str, measure_column: str, layout: FeedLayout) -> Column:
    """Validate a parsed line, returning IGNORED, ACCEPTED or the first failed check's code."""
    group = F.col(group_column)
    measure = F.col(measure_column)
    store_id = F.col("store_id")
    field_count = F.size("fields")
    is_blank = store_id.isNull() | ((field_count == 1) & (store_id == ""))
    required_count = max(layout.min_fields, layout.group_field, layout.measure_field)
    return (
        F.when(is_blank | store_id.startswith(HEADER_PREFIX), IGNORED)
        .when(field_count < required_count, "FIELDS")
        .when(store_id == "", "STORE_ID")
        .when(group == "", "REGION")
        .when(measure.isNull(), "VISITORS_NAN")
        .when(measure < 0, "VISITORS_NEGATIVE")
        .otherwise(ACCEPTED)
    )


def _with_validation_result(lines: DataFrame, layout: FeedLayout) -> DataFrame:
    parsed = split_fields(lines).withColumns(
        {
            "region": text_field(layout.group_field),
            "visitors": integer_field(layout.measure_field),
        }
    )
    result = verdict("region", "visitors", layout).alias("verdict")
    return parsed.select(
        *lines.columns, "fields", pushdown_barrier(*_PARSED_COLUMNS, result)
    )


def classify(lines: DataFrame, layout: FeedLayout = STORE_FEED_LAYOUT) -> DataFrame:
    """Add `fields`, `outcome` and `reject_reason` to every line. A null line is treated as blank.

    `store_id`, `region` and `visitors` are populated for accepted lines only.
    """
    result = F.col("verdict")
    is_rejected = ~result.isin(ACCEPTED, IGNORED)
    columns = {
        name: F.when(result == ACCEPTED, F.col(name)) for name in _PARSED_COLUMNS
    }
    columns["outcome"] = F.when(is_rejected, REJECTED).otherwise(result)
    columns["reject_reason"] = F.when(is_rejected, result)
    return _with_validation_result(lines, layout).withColumns(columns).drop("verdict")


def get_accepted_lines(
    lines: DataFrame, layout: FeedLayout = STORE_FEED_LAYOUT
) -> DataFrame:
    """Return the accepted lines with their `fields`, `store_id`, `region` and `visitors`."""
    return (
        _with_validation_result(lines, layout)
        .filter(F.col("verdict") == ACCEPTED)
        .drop("verdict")
    )


def get_rejected_lines(
    lines: DataFrame, layout: FeedLayout = STORE_FEED_LAYOUT
) -> DataFrame:
    """Return the rejected lines, trimmed, with their `reject_reason`."""
    rejected = classify(lines, layout).filter(has_outcome(REJECTED))
    return rejected.withColumn("line", rejected_text()).select(
        *lines.columns, "reject_reason"
    )


def has_outcome(outcome: str) -> Column:
    """Return whether a classified line has the given outcome."""
    return F.col("outcome") == outcome


def rejected_text() -> Column:
    """Return the trimmed text of a classified line if it was rejected, otherwise null."""
    return F.when(has_outcome(REJECTED), trim(F.make_valid_utf8("line")))


def outcome_counters() -> list[Column]:
    """Return aggregates that count classified lines as processed, skipped and ignored."""
    return [
        F.count_if(has_outcome(ACCEPTED)).alias("records_processed"),
        F.count_if(has_outcome(REJECTED)).alias("records_skipped"),
        F.count_if(has_outcome(IGNORED)).alias("records_ignored"),
    ]


def skip_rate_exceeds(percent: int) -> Column:
    """Return whether the outcome counters show over `percent` of non-ignored lines as skipped."""
    skipped = F.col("records_skipped")
    return skipped * 100 > (F.col("records_processed") + skipped) * percent


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Keep typed store records with non-null `store_id` and `region` and non-negative visitors."""
    has_keys = F.col("store_id").isNotNull() & F.col("region").isNotNull()
    return records.filter(has_keys & (F.col("visitors") >= 0))


def filter_dated_records(records: DataFrame) -> DataFrame:
    """Keep valid store records that have a business date."""
    return filter_valid_records(records).filter(F.col("business_date").isNotNull())


def filter_valid_subtotals(subtotals: DataFrame) -> DataFrame:
    """Keep subtotals with a region and non-null, non-negative metrics; deduplicate redeliveries."""
    has_valid_metrics = (F.col("total_visitors") >= 0) & (F.col("store_count") >= 0)
    return (
        subtotals.filter(F.col("region").isNotNull() & has_valid_metrics)
        .select(
            "subtotal_id", "region", "business_date", "total_visitors", "store_count"
        )
        .distinct()
    )
