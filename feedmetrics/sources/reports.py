"""Read and write the region report: one numbered text file per route, regions in byte order."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.operators.report_text import parse_report_lines, format_report_line
from feedmetrics.operators.routing import FIXED_ROUTING, Routing
from feedmetrics.sources.numbered_files import read_numbered_files, write_numbered_files
from feedmetrics.sources.storage import StoragePath

_PART_FILE_PATTERN = re.compile(r"part-(\d+)-")


def report_file_name(route: int) -> str:
    """Return a route's file name. It is stable across runs, so consumers can rely on it."""
    return f"part-r-{route:05d}"


def write_report(
    totals_df: DataFrame,
    path: str,
    routing: Routing = FIXED_ROUTING,
    *,
    keep_empty: bool = True,
) -> None:
    """Overwrite `path` with the report built from one (sum, count) row per region.

    Regions are routed after aggregation, so the number of output files never limits the
    parallelism of record processing. With `keep_empty`, routes with no regions get an empty file.
    """
    lines_df = routing.assign(totals_df).select(
        F.col("route").alias("file_index"), "region", format_report_line().alias("line")
    )
    write_numbered_files(lines_df, path, routing.outputs, ["region"])

    report_dir = StoragePath(totals_df.sparkSession, path)
    empty_routes = set(range(routing.outputs)) - _rename_files_by_route(report_dir)
    if keep_empty:
        for route in empty_routes:
            (report_dir / report_file_name(route)).create("")


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse a report directory or file, with each line's file index and line number."""
    return parse_report_lines(read_numbered_files(spark, path))


def _rename_files_by_route(report_dir: StoragePath) -> set[int]:
    """Rename newly written part files to their stable names and return the non-empty routes."""
    routes = set()
    for name, size in report_dir.sizes().items():
        part_match = _PART_FILE_PATTERN.match(name)
        if part_match and size:
            route = int(part_match[1])
            (report_dir / name).rename(report_dir / report_file_name(route))
            routes.add(route)
        elif part_match:
            # The first task of a write creates a file even if it has no rows.
            (report_dir / name).discard()
    return routes
