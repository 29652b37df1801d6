"""Parse and validate archived report lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.functions.numbers import rounded_average
from feedmetrics.operators.lookup import join_lookup
from feedmetrics.operators.report_text import parse_report_lines
from feedmetrics.operators.routing import FIXED_ROUTING, Routing
from feedmetrics.sources.tables import read_table


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archived report lines into typed metrics, flagging malformed lines without failing."""
    return parse_report_lines(read_table(spark, data_dir, "report_lines")).select(
        "report_line_id",
        "run_id",
        "file_index",
        "is_readable",
        "region",
        "total_visitors",
        "store_count",
        F.col("printed_average").cast("double").alias("avg_visitors"),
    )


def find_report_errors(
    report_lines: DataFrame, routing: Routing = FIXED_ROUTING
) -> DataFrame:
    """Return one row per line and error: UNREADABLE, WRONG_AVERAGE, WRONG_FILE or REPEATED_REGION.

    A line is valid if its average matches its sum and count, it is in its region's file, and it is
    the first line for that region in its run. Malformed lines are reported only as UNREADABLE.
    """
    parsed_lines = parse_report_lines(
        report_lines.select("report_line_id", "run_id", "file_index", "line")
    )
    duplicates = (
        parsed_lines.filter("is_readable")
        .groupBy("run_id", "region")
        .agg(
            F.min("report_line_id").alias("first_line_id"),
            F.count("*").alias("line_count"),
        )
        .filter(F.col("line_count") > 1)
    )
    joined = join_lookup(
        routing.assign(parsed_lines.drop("line")),
        duplicates,
        ["run_id", "region"],
        "left",
    )

    # Compare averages as strings, because a printed average can have any number of digits.
    expected_average = rounded_average("total_visitors", "store_count").cast("string")
    zero_char = F.lit("0")
    error_checks = {
        "UNREADABLE": ~F.col("is_readable"),
        "WRONG_AVERAGE": F.ltrim("printed_average", zero_char)
        != F.ltrim(expected_average, zero_char),
        "WRONG_FILE": F.col("is_readable") & (F.col("file_index") != F.col("route")),
        "REPEATED_REGION": F.col("report_line_id") > F.col("first_line_id"),
    }
    error_code = F.explode(
        F.array(*(F.when(condition, code) for code, condition in error_checks.items()))
    )
    return joined.select("report_line_id", error_code.alias("fault"), "run_id").dropna(
        subset="fault"
    )


def report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check archived reports for malformed lines, wrong averages or files, and duplicate regions."""
    return find_report_errors(read_table(spark, data_dir, "report_lines"))
