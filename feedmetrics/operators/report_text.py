"""Formatting and parsing of region metrics reports: one tab-separated line per region."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmetrics.functions.numbers import rounded_average
from feedmetrics.functions.text import pushdown_barrier

# Format string and regex for the metrics that follow the region and its tab in a report line.
METRICS_FORMAT = "Total Visitors: %d\tStores: %d\tAverage Daily Visitors: %s"
METRICS_PATTERN = r"\ATotal Visitors: [0-9]++\tStores: [0-9]++\tAverage Daily Visitors: [0-9]++[.,][0-9]{2}\z"


def format_report_line() -> Column:
    """Format a region's metrics as a line, with the average rounded half up to two decimals."""
    formatted_average = rounded_average("total_visitors", "store_count").cast("string")
    metrics_text = F.format_string(
        METRICS_FORMAT, "total_visitors", "store_count", formatted_average
    )
    return F.concat_ws("\t", "region", metrics_text)


def parse_report_lines(lines: DataFrame) -> DataFrame:
    """Parse `line` into `region`, `total_visitors`, `store_count` and `printed_average`.

    Lines are parsed from the right, because a region may contain tabs. The average stays a string,
    with a decimal comma normalized to a point. Also adds `is_readable`; all four parsed values are
    null if the line is malformed.
    """
    suffix = F.substring_index("line", "\t", -3)
    metrics_text = F.col("_figures")

    def extract_metric(position: int) -> Column:
        return F.substring_index(
            F.substring_index(metrics_text, "\t", position), " ", -1
        )

    parsed_columns = {
        "region": F.substring("line", 1, F.length("line") - F.length(metrics_text) - 1),
        "total_visitors": extract_metric(1).try_cast("bigint"),
        "store_count": extract_metric(2).try_cast("bigint"),
        "printed_average": F.replace(extract_metric(3), F.lit(","), F.lit(".")),
    }
    in_range = F.col("total_visitors").isNotNull() & F.col("store_count").isNotNull()
    return (
        lines.withColumn("_figures", F.when(suffix.rlike(METRICS_PATTERN), suffix))
        .withColumns(parsed_columns)
        .withColumn("is_readable", pushdown_barrier(in_range & (F.col("region") != "")))
        .withColumns(
            {name: F.when(F.col("is_readable"), F.col(name)) for name in parsed_columns}
        )
        .drop("_figures")
    )
