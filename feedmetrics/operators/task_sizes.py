"""Partition counts that scale with input size, so that the data per task stays bounded."""

from urllib.parse import unquote

from pyspark.sql import DataFrame

from feedmetrics.functions.numbers import compute_chunk_size
from feedmetrics.sources.storage import StoragePath

# Session config: the target on-disk input bytes per sort task. Compressed lines expand roughly
# 20x during a sort.
TASK_INPUT_BYTES_CONF = "spark.feedmetrics.sort.taskInputBytes"
_DEFAULT_TASK_INPUT_BYTES = 8 * 2**20


def estimate_sort_partitions(df: DataFrame) -> int:
    """Estimate the partition count for sorting `df` from its input file sizes, without a scan.

    Returns at least one partition per core, or `spark.sql.shuffle.partitions` if `df` has no files.
    """
    spark = df.sparkSession
    files = [unquote(uri).rsplit("/", 1) for uri in df.inputFiles()]
    if not files:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    directories = {directory for directory, _ in files}
    sizes = {
        directory: StoragePath(spark, f"{directory}/").sizes()
        for directory in directories
    }
    input_bytes = sum(sizes[directory].get(name, 0) for directory, name in files)
    bytes_per_task = int(
        spark.conf.get(TASK_INPUT_BYTES_CONF, str(_DEFAULT_TASK_INPUT_BYTES))
    )
    return max(
        spark.sparkContext.defaultParallelism,
        compute_chunk_size(input_bytes, bytes_per_task),
    )
