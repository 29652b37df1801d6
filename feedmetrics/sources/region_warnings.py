"""Region warnings that log only the first few names and write the full list to a table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmetrics.sources.tables import write_table

MAX_LOGGED_REGIONS = 10
EMPTY_REGIONS_TABLE = "_audit/regions_without_records"

_log = logging.getLogger(__name__)


def warn_of_regions(regions_df: DataFrame, path: str, message: str) -> None:
    """Write `regions_df` to a table, and log the first few region names with the table's path."""
    log_regions(write_table(regions_df, path), path, message)


def log_regions(regions_df: DataFrame, path: str, message: str) -> None:
    """Log the first few region names, if any, from a table already written to `path`."""
    rows = regions_df.select("region").orderBy("region").take(MAX_LOGGED_REGIONS + 1)
    if rows:
        names = ", ".join(repr(row.region) for row in rows[:MAX_LOGGED_REGIONS])
        suffix = " and more" if len(rows) > MAX_LOGGED_REGIONS else ""
        _log.warning("%s: %s%s; all are listed in %s", message, names, suffix, path)


def warn_of_empty_regions(totals_df: DataFrame, output_dir: str) -> None:
    """Warn about regions with a `store_count` of 0 and list them in a table under `output_dir`."""
    warn_of_regions(
        totals_df.filter(F.col("store_count") == 0),
        f"{output_dir}/{EMPTY_REGIONS_TABLE}",
        "Regions with a count of 0, whose average is given as 0",
    )
