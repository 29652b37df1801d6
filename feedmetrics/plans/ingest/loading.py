"""Load raw lines into typed tables: outcomes, store records, quarantine and regional extracts."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.functions.text import parse_date
from feedmetrics.operators.routing import KNOWN_ROUTES, is_known_region
from feedmetrics.operators.validation import (
    ACCEPTED,
    IGNORED,
    OPENING_FIELD,
    REJECTED,
    REVENUE_FIELD,
    classify,
    has_outcome,
    integer_field,
    get_rejected_lines,
    rejected_text,
    text_field,
)
from feedmetrics.sources.storage import StoragePath
from feedmetrics.sources.tables import read_accepted, read_table, write_table
from feedmetrics.sources.workspace import new_scratch_path

QUARANTINE_COLUMNS = ("line_id", "file_id", "line_no", "line", "reject_reason")

_OTHER_REGIONS = "other"
_BY_REGION_SCHEMA = """
    line_id bigint, feed_date date, store_id string, visitors bigint, region string,
    region_group string"""


class LoadedFeed(NamedTuple):
    """DataFrames over a loaded feed. Downstream jobs can use `accepted` to avoid reparsing."""

    accepted: DataFrame
    quarantine: DataFrame

    @property
    def records(self) -> DataFrame:
        """Each accepted line's ID, feed date and five typed fields, without source metadata."""
        fields = ["store_id", "region", "visitors", "daily_revenue", "opening_date"]
        return self.accepted.select("line_id", "feed_date", *fields)


def classify_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw line's validation outcome, first error (if any) and parsed fields."""
    n_fields = F.when(~has_outcome(IGNORED), F.size("fields")).alias("n_fields")
    return classify(read_table(spark, data_dir, "feed_lines")).select(
        "line_id",
        n_fields,
        "outcome",
        "reject_reason",
        "store_id",
        "region",
        "visitors",
    )


def write_quarantine(lines: DataFrame, output: str) -> DataFrame:
    """Overwrite `output` with the rejected lines, their reject reasons and source metadata."""
    return write_table(get_rejected_lines(lines).select(*QUARANTINE_COLUMNS), output)


def quarantine_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the full text of each rejected line to a quarantine table for later repair."""
    lines = read_table(spark, data_dir, "feed_lines")
    return write_quarantine(lines, output or new_scratch_path(spark, "quarantine"))


def load_feed(lines: DataFrame, output: str) -> LoadedFeed:
    """Overwrite `output` with typed records (`outcome=ACCEPTED`) and rejects (`outcome=REJECTED`).

    Both partitions come from a single scan and commit, so they always belong to the same run. An
    unparseable revenue or opening date becomes null and does not cause the line to be rejected.
    """
    derived_cols = {
        "daily_revenue": integer_field(REVENUE_FIELD),
        "opening_date": parse_date(text_field(OPENING_FIELD)),
        "line": rejected_text(),
    }
    parsed = (
        classify(lines)
        .filter(~has_outcome(IGNORED))
        .withColumns(derived_cols)
        .drop("fields")
    )
    stored = write_table(parsed, output, ["outcome"])
    return LoadedFeed(
        accepted=stored.filter(has_outcome(ACCEPTED)).drop(
            "outcome", "line", "reject_reason"
        ),
        quarantine=stored.filter(has_outcome(REJECTED)).select(*QUARANTINE_COLUMNS),
    )


def load_store_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the feed into a typed table with all five fields and quarantine rejected lines."""
    lines = read_table(spark, data_dir, "feed_lines")
    return load_feed(lines, output or new_scratch_path(spark, "stores")).records


def write_by_region(accepted: DataFrame, output: str) -> None:
    """Overwrite `output` with the accepted records, using one partition per known region.

    All other regions share one partition, because they are free text that may have high cardinality
    and may not be valid directory names.
    """
    region_group = F.when(is_known_region(), F.col("region")).otherwise(_OTHER_REGIONS)
    records = accepted.select(
        "line_id",
        "feed_date",
        "store_id",
        "visitors",
        "region",
        region_group.alias("region_group"),
    )
    write_table(records, output, ["region_group"])


def read_region(spark: SparkSession, path: str, region: str) -> DataFrame:
    """Read one region from a table written by `write_by_region`, scanning only its partition."""
    region_group = region if region in KNOWN_ROUTES else _OTHER_REGIONS
    partition_path = f"{path}/region_group={region_group}"
    # Reading the partition directly also avoids listing the others. It may not exist if the region
    # has no records.
    source_path = (
        partition_path if StoragePath(spark, partition_path).exists() else path
    )
    stored = (
        spark.read.schema(_BY_REGION_SCHEMA)
        .option("basePath", path)
        .parquet(source_path)
    )
    region_filter = (F.col("region_group") == region_group) & (
        F.col("region") == region
    )
    return stored.filter(region_filter).drop("region", "region_group")


def read_one_region(
    spark: SparkSession, data_dir: str, output: str | None = None, region: str = "North"
) -> DataFrame:
    """Write the accepted records partitioned by region, then read back a single region."""
    output = output or new_scratch_path(spark, "regions")
    write_by_region(read_accepted(spark, data_dir), output)
    return read_region(spark, output, region)
