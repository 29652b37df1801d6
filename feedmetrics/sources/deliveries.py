"""Read delivered files from a directory or the `feed_files` table and split them into lines.

A delivery is a row of file_id, path (relative, slash-separated), modified_at and content. The path
encodes its origin: in `relay-7/stores_2024-01-10.csv.gz`, the top-level directory is the sender
and the date is the business date. A file's modification time is used as its received time.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.functions.text import parse_date
from feedmetrics.sources.archives import detect_corruption, iter_text_blocks
from feedmetrics.sources.storage import StoragePath
from feedmetrics.sources.tables import create_small_dataframe, write_table
from feedmetrics.sources.text import number_lines
from feedmetrics.sources.workspace import distribute_package, staging_folder

READ = "READ"
SKIPPED = "SKIPPED"
DAMAGED = "DAMAGED"

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Uncompressed files larger than this are read in parallel splits when loaded from a directory.
MAX_WHOLE_FILE_BYTES = 128 * 2**20

# File extensions that Spark's text reader treats as compressed.
_CODEC_SUFFIX_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"

_FILE_COLUMNS = ("file_id", "path", "modified_at")
_BLOCK_ARROW_SCHEMA = pa.schema(
    {
        "problem": pa.string(),
        "first_line_no": pa.int64(),
        "line_count": pa.int64(),
        "text": pa.string(),
    }
)
_BLOCKS_SCHEMA = """
    file_id bigint, path string, modified_at timestamp_ntz,
    problem string, first_line_no bigint, line_count bigint, text string"""
_HIDDEN_PATH_REASON = "a name in the path starts with . or _"
_CHARACTERS_PER_BATCH = 8 * 2**20


class UnpackedDeliveries(NamedTuple):
    """The per-file status and decoded lines of a set of deliveries.

    `files`: file_id, path, modified_at, status (READ, SKIPPED or DAMAGED), problem and line_count.
    `lines`: file_id, path, line_no, sender, feed_date, received_at and line.
    """

    files: DataFrame
    lines: DataFrame


def read_deliveries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory recursively as deliveries. Hidden paths are listed but not read."""
    scan_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(input_dir)
    )
    visible_df = as_deliveries(scan_df, input_dir)

    # Spark's file listing excludes hidden paths, so glob for them at each depth in use.
    root = StoragePath(spark, input_dir)
    depths = range(visible_df.agg(F.max(F.size(F.split("path", "/")))).first()[0] or 1)
    matches = (
        path for depth in depths for path in (root / ("*/" * depth + "[._]*")).matches()
    )
    rows = [(str(path).removeprefix(f"{root}/"),) for path in matches]
    hidden_df = create_small_dataframe(spark, rows, "path string").withColumn(
        "file_id", F.xxhash64("path")
    )
    return visible_df.unionByName(hidden_df, allowMissingColumns=True)


def as_deliveries(scan_df: DataFrame, input_dir: str) -> DataFrame:
    """Convert a `binaryFile` scan of `input_dir` to deliveries.

    `file_id` is a hash of the path and modification time. Large uncompressed files get a `uri`
    instead of `content`. Spark's scan skips empty files.
    """
    modified_at = F.col("_metadata.file_modification_time")
    path = F.substr(
        "path", F.lit(len(str(StoragePath(scan_df.sparkSession, input_dir))) + 2)
    )
    file_cols = [
        F.xxhash64(path, modified_at).alias("file_id"),
        path.alias("path"),
        modified_at.cast("timestamp_ntz").alias("modified_at"),
    ]
    is_uncompressed = ~F.col("_metadata.file_name").rlike(_CODEC_SUFFIX_PATTERN)
    is_split = (F.col("_metadata.file_size") > MAX_WHOLE_FILE_BYTES) & is_uncompressed
    whole_df = scan_df.filter(~is_split).select(*file_cols, "content")
    split_df = scan_df.filter(is_split).select(
        *file_cols, F.col("_metadata.file_path").alias("uri")
    )
    return whole_df.unionByName(split_df, allowMissingColumns=True)


@contextmanager
def unpacked(deliveries: DataFrame) -> Iterator[UnpackedDeliveries]:
    """Decompress and decode each file once. The result is only valid inside the `with` block.

    Paths with a component starting with "." or "_" are skipped. Files ending in .gz or .bz2 are
    archives and yield no lines if any part is corrupt. The text is staged in blocks so that even
    a single archive's lines can be processed in parallel.
    """
    spark = deliveries.sparkSession
    distribute_package(spark)
    is_hidden = F.col("path").rlike(r"(\A|/)[._]")
    blocks_df = deliveries.select(
        *_FILE_COLUMNS,
        F.when(is_hidden, _HIDDEN_PATH_REASON).alias("problem"),
        "content",
    ).mapInArrow(_unpack, _BLOCKS_SCHEMA)
    if "uri" in deliveries.columns:
        blocks_df = _append_large_file_blocks(
            blocks_df, deliveries.filter(F.col("uri").isNotNull())
        )

    status = (
        F.when(is_hidden, SKIPPED)
        .when(F.col("problem").isNull(), READ)
        .otherwise(DAMAGED)
    )
    with staging_folder(spark, "blocks") as staging_path:
        blocks_df = write_table(blocks_df, staging_path)
        files_df = blocks_df.groupBy(
            *_FILE_COLUMNS, status.alias("status"), "problem"
        ).agg(F.sum("line_count").alias("line_count"))
        yield UnpackedDeliveries(files_df, _explode_lines(blocks_df))


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one status row (with null text) per file, plus one row per block of lines."""

    def to_record_batch(
        file_batch: pa.RecordBatch, blocks: list[tuple]
    ) -> pa.RecordBatch:
        row_indices, *columns = zip(*blocks)
        result = file_batch.select(_FILE_COLUMNS).take([*row_indices])
        for field, values in zip(_BLOCK_ARROW_SCHEMA, columns):
            result = result.append_column(field, pa.array(values, field.type))
        return result

    for file_batch in batches:
        blocks, char_count = [], 0
        for row_index, path in enumerate(file_batch["path"].to_pylist()):
            content = file_batch["content"][row_index].as_py() or b""
            problem = file_batch["problem"][row_index].as_py() or detect_corruption(
                path, content
            )
            blocks.append((row_index, problem, None, 0, None))
            line_no = 1
            for text in () if problem else iter_text_blocks(path, content):
                line_count = text.count("\n") + 1
                blocks.append((row_index, None, line_no, line_count, text))
                line_no = line_no + line_count
                char_count = char_count + len(text)
                if char_count > _CHARACTERS_PER_BATCH:
                    yield to_record_batch(file_batch, blocks)
                    blocks, char_count = [], 0
        if blocks:
            yield to_record_batch(file_batch, blocks)


def _append_large_file_blocks(
    blocks_df: DataFrame, large_files_df: DataFrame
) -> DataFrame:
    """Append one block per line of each large file. Spark's listing already holds their URIs."""
    spark, large_files_df = blocks_df.sparkSession, large_files_df.select(
        *_FILE_COLUMNS, "uri"
    )
    uris = [row.uri for row in large_files_df.select("uri").collect()]
    if not uris:
        return blocks_df
    escaped_paths = [re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", unquote(uri)) for uri in uris]
    lines_df = number_lines(spark.read.text(escaped_paths), large_files_df).select(
        *_FILE_COLUMNS,
        F.col("line_no").alias("first_line_no"),
        F.lit(1).alias("line_count"),
        F.make_valid_utf8("line").alias("text"),
    )
    return blocks_df.unionByName(lines_df, allowMissingColumns=True)


def _explode_lines(blocks_df: DataFrame) -> DataFrame:
    enriched_df = blocks_df.withColumns(
        {"sender": _sender(), "feed_date": _feed_date()}
    )
    return enriched_df.select(
        "*", F.posexplode(F.split("text", "\n")).alias("place", "line")
    ).select(
        "file_id",
        "path",
        (F.col("first_line_no") + F.col("place")).alias("line_no"),
        "sender",
        "feed_date",
        F.col("modified_at").alias("received_at"),
        "line",
    )


def _sender() -> Column:
    return F.regexp_extract("path", r"\A([^/]*)/", 1)


def _feed_date() -> Column:
    file_name = F.substring_index("path", "/", -1)
    return parse_date(F.regexp_extract(file_name, r"[0-9]{4}-[0-9]{2}-[0-9]{2}", 0))
