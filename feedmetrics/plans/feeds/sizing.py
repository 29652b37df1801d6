"""Profile the size of a feed and split it into files with equal line counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmetrics.functions.numbers import compute_chunk_size, integer_divide
from feedmetrics.operators.lookup import join_lookup
from feedmetrics.operators.ordering import with_running_total
from feedmetrics.sources.numbered_files import (
    describe_numbered_files,
    write_numbered_files,
)
from feedmetrics.sources.storage import warn_if_overwriting
from feedmetrics.sources.tables import read_table
from feedmetrics.sources.text import MAX_LINES_PER_FILE, line_bytes
from feedmetrics.sources.workspace import checkpoint, new_scratch_path

_LINE_ORDER_COLUMNS = ("line_no", "line_id")
_BAND_BITS = 20


def profile_files(lines: DataFrame) -> DataFrame:
    """Return line and byte counts per `file_id`, plus a grand total row with a null `file_id`.

    A rollup is not used because the total row must be present even for an empty feed.
    """
    file_stats = lines.groupBy("file_id").agg(
        F.count("*").alias("line_count"),
        F.sum(line_bytes()).alias("byte_count"),
        F.max(line_bytes()).alias("max_line_bytes"),
    )
    feed_stats = file_stats.agg(
        F.zeroifnull(F.sum("line_count")).alias("line_count"),
        F.zeroifnull(F.sum("byte_count")).alias("byte_count"),
        F.max("max_line_bytes").alias("max_line_bytes"),
    )
    return file_stats.unionByName(feed_stats, allowMissingColumns=True).withColumn(
        "mean_line_bytes", F.try_divide("byte_count", "line_count")
    )


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line and byte counts per delivered file and in total, for capacity planning."""
    return profile_files(read_table(spark, data_dir, "feed_lines"))


def split_feed(
    lines: DataFrame, output: str, pieces: int = 8, max_lines: int = MAX_LINES_PER_FILE
) -> None:
    """Overwrite `output` with the feed split into equal chunks, preserving file and line order.

    The chunk size is the line count divided by `pieces`, rounded up and capped at `max_lines`.
    Chunk k is written to `part-0000k-...`. Files keep their Spark-generated names because there
    may be millions of them.
    """
    assigned_lines, file_count = assign_output_files(lines, pieces, max_lines)
    warn_if_overwriting(lines.sparkSession, output)
    write_numbered_files(
        assigned_lines, output, file_count, ["file_id", *_LINE_ORDER_COLUMNS]
    )


def assign_output_files(
    lines: DataFrame, pieces: int, max_lines: int
) -> tuple[DataFrame, int]:
    """Return the lines with their output `file_index`, and the file count, without sorting text.

    Lines are bucketed by source file and line number range. Cumulative bucket sizes determine the
    output file in which each bucket starts. Line numbers are sorted only in buckets that span an
    output file boundary, which keeps the split points exact even if the numbering has gaps.
    """
    bucket_keys = ["file_id", "band"]
    bucketed = lines.withColumn("band", F.shiftright("line_no", _BAND_BITS))
    bucket_sizes = bucketed.groupBy(*bucket_keys).agg(F.count("*").alias("size"))
    buckets = checkpoint(
        with_running_total(
            bucket_sizes,
            [],
            bucket_keys,
            F.col("size"),
            F.shiftright("file_id", _BAND_BITS),
        )
    )
    line_count = next((row.key_total for row in buckets.take(1)), 0)
    chunk_size = min(max_lines, compute_chunk_size(line_count, pieces))

    bucket_offset = F.col("running_total") - F.col("size")
    first_file_index = integer_divide(bucket_offset, chunk_size)
    boundary_buckets = buckets.filter(
        first_file_index != integer_divide(F.col("running_total") - 1, chunk_size)
    )
    row_index = (
        F.row_number().over(
            Window.partitionBy(*bucket_keys).orderBy(*_LINE_ORDER_COLUMNS)
        )
        - 1
    )
    sort_key = F.struct(*_LINE_ORDER_COLUMNS)
    split_points = (
        join_lookup(
            bucketed.select(*bucket_keys, *_LINE_ORDER_COLUMNS),
            boundary_buckets,
            bucket_keys,
        )
        .withColumn(
            "starts_piece",
            (row_index > 0) & ((bucket_offset + row_index) % chunk_size == 0),
        )
        .filter("starts_piece")
        .groupBy(*bucket_keys)
        .agg(F.collect_list(sort_key).alias("cuts"))
    )
    split_plan = buckets.select(
        *bucket_keys, first_file_index.alias("first_piece")
    ).join(split_points, bucket_keys, "left")
    preceding_splits = F.zeroifnull(
        F.array_size(F.filter("cuts", lambda point: point <= sort_key))
    )
    file_index = (F.col("first_piece") + preceding_splits).alias("file_index")
    assigned_lines = join_lookup(bucketed, split_plan, bucket_keys).select(
        "file_id", *_LINE_ORDER_COLUMNS, "line", file_index
    )
    return assigned_lines, compute_chunk_size(line_count, chunk_size)


def split_feed_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pieces: int = 8,
    max_lines: int = MAX_LINES_PER_FILE,
) -> DataFrame:
    """Split the feed into numbered text files of equal line count and return a summary of each."""
    output = output or new_scratch_path(spark, "pieces")
    split_feed(read_table(spark, data_dir, "feed_lines"), output, pieces, max_lines)
    file_stats = describe_numbered_files(spark, output).withColumnRenamed(
        "file_index", "piece_no"
    )
    return file_stats.withColumn("piece_no", F.col("piece_no").cast("bigint"))
