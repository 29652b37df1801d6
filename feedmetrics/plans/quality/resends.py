"""Detection of duplicate and redundant file deliveries, which inflate the report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.operators.aggregation import group_both_ways, sum_count_aggs, sum_aggs
from feedmetrics.operators.lookup import join_lookup
from feedmetrics.operators.ordering import with_running_total
from feedmetrics.sources.tables import read_accepted, read_table
from feedmetrics.sources.workspace import checkpoint


def find_resent_files(lines: DataFrame) -> DataFrame:
    """Find line-for-line duplicate files and map each to the earliest file with that content.

    A cheap order-independent checksum rules out most files without shuffling their lines. Only the
    remaining candidates are sorted and compared by SHA-256. Files are grouped by digest rather than
    compared pairwise, so this scales to any number of copies of a file.
    """
    candidates = join_lookup(
        lines.select("file_id", "line_no", "line_id", "received_at", "line"),
        _find_candidate_duplicates(lines),
        ["file_id"],
    )
    file_digests = checkpoint(_compute_content_digests(candidates))
    content_keys = ["digest", "line_count"]
    originals = file_digests.groupBy(*content_keys).agg(
        F.min(F.struct("arrival", "file_id"))["file_id"].alias("original_file_id")
    )
    return (
        join_lookup(file_digests, originals, content_keys)
        .filter(F.col("file_id") != F.col("original_file_id"))
        .select("file_id", "original_file_id", "line_count")
    )


def _find_candidate_duplicates(lines: DataFrame) -> DataFrame:
    checksum_keys = ["line_count", "checksum"]
    file_checksums = checkpoint(
        lines.groupBy("file_id").agg(
            F.count("*").alias("line_count"),
            F.bit_xor(F.xxhash64("line")).alias("checksum"),
        )
    )
    duplicate_checksums = (
        file_checksums.groupBy(*checksum_keys).count().filter(F.col("count") > 1)
    )
    return join_lookup(file_checksums, duplicate_checksums, checksum_keys).select(
        "file_id"
    )


def _compute_content_digests(lines: DataFrame) -> DataFrame:
    """Compute file digests in parallel by XORing 240 bits of each (position, line) SHA-256 hash.

    Lines are renumbered so that gaps in `line_no` do not affect the digest.
    """
    numbered = with_running_total(
        lines,
        ["file_id"],
        ["line_no", "line_id"],
        F.lit(1),
        band=F.shiftright("line_no", 16),
    )
    hashed = numbered.withColumn(
        "hash", F.sha2(F.concat_ws(":", "running_total", "line"), 256)
    )
    hash_chunks = [
        F.conv(F.substring("hash", start, 15), 16, 10) for start in (1, 16, 31, 46)
    ]
    return hashed.groupBy("file_id").agg(
        F.array(*(F.bit_xor(chunk.cast("bigint")) for chunk in hash_chunks)).alias(
            "digest"
        ),
        F.count("*").alias("line_count"),
        F.min("received_at").alias("arrival"),
    )


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List files that were delivered more than once and would inflate the report."""
    return find_resent_files(read_table(spark, data_dir, "feed_lines"))


def find_redundant_files(accepted: DataFrame) -> DataFrame:
    """Return record and visitor totals for files whose records all appear in earlier files.

    Records are matched on date, store, region and visitors, so this also finds truncated or
    reordered copies. Undated records are never treated as duplicates. A single pass groups the
    lines both by record, to find its earliest file, and by file. The number of tasks grows with
    the feed, while task size does not.
    """
    record_keys = ["store_id", "feed_date", "region", "visitors"]
    metric_cols = ("record_count", "total_visitors", "dated_records")
    partial_aggs = [
        F.min(F.struct("received_at", "file_id")).alias("first"),
        *sum_count_aggs("record_count"),
        F.count("feed_date").alias("dated_records"),
    ]
    merge_aggs = [
        F.min("first")["file_id"].alias("first_file_id"),
        *sum_aggs(*metric_cols),
    ]
    groups = group_both_ways(
        accepted, record_keys, ["file_id"], partial_aggs, merge_aggs
    )
    # A file is redundant if only its file-level group references it: no record first appears in it.
    return (
        groups.groupBy(F.col("first_file_id").alias("file_id"))
        .agg(
            F.count("*").alias("groups"),
            *(F.max(name).alias(name) for name in metric_cols)
        )
        .filter(
            (F.col("groups") == 1) & (F.col("dated_records") == F.col("record_count"))
        )
        .select("file_id", "record_count", "total_visitors")
    )


def redundant_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List files that contain no new records, such as truncated or reordered copies."""
    return find_redundant_files(read_accepted(spark, data_dir))
