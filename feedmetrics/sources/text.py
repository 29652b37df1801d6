"""Read and write raw feeds as text files."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MAX_LINES_PER_FILE = 1_000_000

# Text readers strip this character (three bytes in UTF-8) from the start of a file.
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def feed_columns() -> list[Column]:
    """Return the `line` and `source_file` columns to select from a text scan."""
    return [
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("source_file"),
    ]


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a text file, a glob, or a directory and all its subdirectories."""
    return spark.read.text(path, recursiveFileLookup=True).select(*feed_columns())


def write_feed(
    lines_df: DataFrame, path: str, lines_per_file: int = MAX_LINES_PER_FILE
) -> None:
    """Write the `line` column as files of at most `lines_per_file` lines, without a shuffle."""
    # Prefix a leading BOM with a space so readers do not strip it. Validation trims the space.
    line = F.col("line")
    escaped = F.when(
        line.startswith(BYTE_ORDER_MARK), F.concat(F.lit(" "), line)
    ).otherwise(line)
    writer = lines_df.select(escaped.alias("line")).write.mode("overwrite")
    writer.option("maxRecordsPerFile", lines_per_file).text(path)


def line_bytes() -> Column:
    """Return the on-disk size of `line`: its UTF-8 bytes plus one line feed."""
    return F.octet_length("line").cast("bigint") + 1


def position_in_file() -> Column:
    """Return a sort key for the lines of a file. Select it directly after a text scan.

    Each split is read sequentially, so its start offset and an increasing id give the line order.
    """
    split_start = F.col("_metadata.file_block_start").alias("split_start")
    return F.struct(split_start, F.monotonically_increasing_id().alias("row_id"))


def number_lines(scan_df: DataFrame, files_df: DataFrame | None = None) -> DataFrame:
    """Return each `line` of a text scan with its file's `uri` and its 1-based `line_no`.

    Lines are numbered per split, so only a file's split sizes are shuffled to a single task.
    `unread_bytes` is the file size minus the size of its lines, counting one line feed each.
    If given, `files_df` must have one row per `uri`, and its columns are joined onto the lines.
    """
    lines_df = scan_df.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("uri"),
        "_metadata.file_size",
        position_in_file().alias("place"),
    ).select("line", "uri", "file_size", "place.*")
    split_keys = ["uri", "split_start"]
    file_window = Window.partitionBy("uri")
    count = F.count("*")
    splits_df = lines_df.groupBy(*split_keys).agg(
        (F.sum(count).over(file_window.orderBy("split_start")) - count).alias(
            "lines_before"
        ),
        (F.max("file_size") - F.sum(F.sum(line_bytes())).over(file_window)).alias(
            "unread_bytes"
        ),
    )
    line_no_in_split = F.row_number().over(
        Window.partitionBy(*split_keys).orderBy("row_id")
    )
    return (
        lines_df.join(
            splits_df if files_df is None else splits_df.join(files_df, "uri"),
            split_keys,
        )
        .withColumn("line_no", F.col("lines_before") + line_no_in_split)
        .drop("split_start", "row_id", "file_size", "lines_before")
    )
