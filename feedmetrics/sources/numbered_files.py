"""Read and write directories of text files whose file index is meaningful, such as a route."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.sources.text import (
    BYTE_ORDER_MARK,
    line_bytes,
    number_lines,
    position_in_file,
)


def write_numbered_files(
    lines_df: DataFrame, path: str, file_count: int, sort_cols: Sequence[str]
) -> None:
    """Overwrite a directory with one file of `line` values per `file_index`, in `sort_cols` order.

    Task k writes file k, which Spark names `part-0000k-...`. Hash partitioning could instead send
    two indices to the same partition.
    """
    partitioned_df = lines_df.repartitionById(
        file_count, F.col("file_index").cast("int")
    )
    writer = (
        partitioned_df.sortWithinPartitions(*sort_cols)
        .select("line")
        .write.mode("overwrite")
    )
    writer.option("maxRecordsPerFile", 0).text(path)


def read_numbered_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each `line` of the numbered files with its `file_index` and 1-based `line_no`."""
    line, line_no = F.col("line"), F.col("line_no")
    first_line = _restore_bom(line, F.col("unread_bytes"))
    return number_lines(_scan(spark, path)).select(
        _file_index(F.substring_index("uri", "/", -1)),
        line_no,
        F.when(line_no == 1, first_line).otherwise(line).alias("line"),
    )


def scan_numbered_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each `line` with its `file_index`, without a shuffle.

    Like any text reader, this strips a byte order mark at the start of a file.
    """
    file_index = _file_index(F.col("_metadata.file_name"))
    return _scan(spark, path).select(file_index, F.col("value").alias("line"))


def describe_numbered_files(spark: SparkSession, path: str) -> DataFrame:
    """Return `line_count`, `byte_count`, `first_line` and `last_line` for each `file_index`."""
    lines_df = _scan(spark, path).select(
        F.col("value").alias("line"),
        "_metadata.file_name",
        F.col("_metadata.file_size").alias("byte_count"),
        position_in_file().alias("place"),
    )
    unread_bytes = F.col("byte_count") - F.sum(line_bytes())
    file_stats_df = lines_df.groupBy("byte_count", "file_name").agg(
        F.count("*").alias("line_count"),
        _restore_bom(F.min_by("line", "place"), unread_bytes).alias("first_line"),
        F.max_by("line", "place").alias("last_line"),
    )
    file_index = _file_index(F.col("file_name"))
    return file_stats_df.select(
        file_index, "line_count", "byte_count", "first_line", "last_line"
    )


def _scan(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n")


def _file_index(file_name: Column) -> Column:
    return F.regexp_extract(file_name, r"\d+", 0).cast("int").alias("file_index")


def _restore_bom(line: Column, unread_bytes: Column) -> Column:
    """Restore the byte order mark on a file's first line if the reader stripped one."""
    had_bom = unread_bytes == len(BYTE_ORDER_MARK.encode())
    return F.when(had_bom, F.concat(F.lit(BYTE_ORDER_MARK), line)).otherwise(line)
