"""Streaming file sources, and helpers to replay stored tables as streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from feedmetrics.functions.numbers import compute_chunk_size
from feedmetrics.sources.deliveries import BINARY_FILE_SCHEMA, as_deliveries
from feedmetrics.sources.storage import StoragePath
from feedmetrics.sources.tables import SCHEMAS, read_table, table_path
from feedmetrics.sources.text import feed_columns, write_feed

REPLAY_BATCHES = 3

_MIN_ROWS_PER_FILE = 50_000

# By default, Spark ignores files over a week older than the newest one. A moved file keeps its
# modification time, so it could otherwise be skipped.
_UNLIMITED_FILE_AGE = "3650000d"


def read_feed_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from existing and new text files in a directory and its subdirectories."""
    reader = _file_reader(spark, files_per_batch).option("recursiveFileLookup", True)
    return reader.text(input_dir).select(*feed_columns())


def read_deliveries_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new files in a directory and its subdirectories as deliveries."""
    reader = _file_reader(spark, files_per_batch).option("recursiveFileLookup", True)
    return as_deliveries(
        reader.load(input_dir, "binaryFile", BINARY_FILE_SCHEMA), input_dir
    )


def read_table_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from Parquet files arriving in a directory, using an input table's schema."""
    return (
        _file_reader(spark, files_per_batch)
        .schema(SCHEMAS[table_name])
        .parquet(input_dir)
    )


def replay_table(
    spark: SparkSession, data_dir: str, table_name: str, output_dir: str
) -> DataFrame:
    """Replay an input table as a stream of several micro-batches.

    A table with enough files is streamed in place. Otherwise it is first split into smaller files
    under `output_dir`, and that copy is reused when the stream restarts.
    """
    df = read_table(spark, data_dir, table_name)
    input_dir = table_path(data_dir, table_name)
    if len(df.inputFiles()) < REPLAY_BATCHES:
        input_dir = f"{output_dir}/replayed"
        if not _is_complete(spark, input_dir):
            writer = df.write.option("maxRecordsPerFile", _compute_rows_per_file(df))
            writer.mode("overwrite").parquet(input_dir)
        df = spark.read.schema(df.schema).parquet(input_dir)
    return read_table_stream(spark, input_dir, table_name, _compute_files_per_batch(df))


def replay_as_text(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Write `line` to text files under `output_dir` and stream them in several micro-batches."""
    spark = lines_df.sparkSession
    replay_dir = f"{output_dir}/replayed"
    if not _is_complete(spark, replay_dir):
        write_feed(lines_df, replay_dir, _compute_rows_per_file(lines_df))
    return read_feed_stream(
        spark, replay_dir, _compute_files_per_batch(spark.read.text(replay_dir))
    )


def _file_reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _is_complete(spark: SparkSession, path: str) -> bool:
    return StoragePath(spark, f"{path}/_SUCCESS").exists()


def _compute_rows_per_file(df: DataFrame) -> int:
    """Return a row limit that gives each batch a file, or one per core if there are enough rows."""
    rows_per_batch = compute_chunk_size(df.count(), REPLAY_BATCHES)
    rows_per_core = compute_chunk_size(
        rows_per_batch, df.sparkSession.sparkContext.defaultParallelism
    )
    return min(rows_per_batch, max(rows_per_core, _MIN_ROWS_PER_FILE))


def _compute_files_per_batch(df: DataFrame) -> int:
    return max(1, round(len(df.inputFiles()) / REPLAY_BATCHES))
