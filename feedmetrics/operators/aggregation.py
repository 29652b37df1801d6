"""Aggregations that combine map-side before the shuffle, so that hot keys do not cause skew.

All metrics derive from the sum/count pair (`total_visitors`, `store_count`). Pairs can be merged in
any order and in any number of stages; the average is computed last, never from other averages.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmetrics.functions.numbers import average
from feedmetrics.operators.task_sizes import estimate_sort_partitions

# The column holding the partition id that `repartition_lines` assigns to each line.
TASK_COLUMN = "_task"

# A key with more lines than this is hot. A partition holds roughly ten times as many lines.
_HOT_KEY_LINE_THRESHOLD = 50_000
# Only this many of the most frequent keys count as hot. Any other has under 1/10,000 of the lines.
_MAX_HOT_KEYS = 10_000
_LINES_PER_SAMPLE = 500


def sum_count_aggs(count_alias: str = "store_count") -> list[Column]:
    """Return aggregates for the visitor sum and the count of records (not distinct stores)."""
    return [F.sum("visitors").alias("total_visitors"), F.count("*").alias(count_alias)]


def sum_aggs(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in columns]


def merge_sum_count_aggs() -> list[Column]:
    """Return aggregates that merge partial sums and counts."""
    return sum_aggs("total_visitors", "store_count")


def with_average(totals: DataFrame) -> DataFrame:
    """Add the unrounded `avg_visitors`, which is 0.0 where the count is 0."""
    return totals.withColumn("avg_visitors", average("total_visitors", "store_count"))


def aggregate_by_region(records: DataFrame) -> DataFrame:
    """Compute the sum and count per region. Each task shuffles only one row per region."""
    return records.groupBy("region").agg(*sum_count_aggs())


def aggregate_by_region_salted(records: DataFrame, num_salts: int) -> DataFrame:
    """Compute `aggregate_by_region` in two stages, salting by store into `num_salts` buckets.

    Adds `salts_used` and `largest_salt_records`. The salt is the first 32 bits of the MD5 of the
    store id, modulo `num_salts`, so that other systems can reproduce the bucket assignment.
    """
    salt = (
        F.conv(F.substring(F.md5("store_id"), 1, 8), 16, 10).cast("bigint") % num_salts
    )
    partial_totals = records.groupBy("region", salt).agg(*sum_count_aggs())
    return partial_totals.groupBy("region").agg(
        *merge_sum_count_aggs(),
        F.count("*").alias("salts_used"),
        F.max("store_count").alias("largest_salt_records"),
    )


def count_records(records: DataFrame, *keys: str) -> DataFrame:
    """Count the records per key as `record_count`."""
    return records.groupBy(*keys).agg(F.count("*").alias("record_count"))


def is_hot(lines: DataFrame, key: str) -> Column:
    """Return whether a line's `key` is null or too frequent for a single partition.

    Frequencies are estimated from a 1-in-500 sample, which Spark takes before parsing. Use this
    only for partitioning; results must never depend on it.
    """
    key_hash = F.xxhash64(key)
    sample = lines.filter(F.pmod(F.xxhash64("line_id"), _LINES_PER_SAMPLE) == 0)
    hot_keys = (
        sample.groupBy(key_hash)
        .count()
        .filter(F.col("count") * _LINES_PER_SAMPLE > _HOT_KEY_LINE_THRESHOLD)
    )
    hot_hashes = [
        row[0] for row in hot_keys.orderBy(F.desc("count")).take(_MAX_HOT_KEYS)
    ]
    return F.col(key).isNull() | key_hash.isin(hot_hashes)


def repartition_lines(lines: DataFrame, together: Column | None = None) -> DataFrame:
    """Repartition lines into fixed-size partitions, recording the partition id in `TASK_COLUMN`.

    Grouping by keys that include `TASK_COLUMN` then needs no shuffle. Lines with the same value of
    `together` are co-located. Those without one are distributed by `line_id` to avoid hot key skew.
    """
    num_partitions = estimate_sort_partitions(lines)
    # Keep consecutive lines in the same partition for better compression.
    partition_hash = F.xxhash64(F.shiftright("line_id", 10))
    if together is not None:
        partition_hash = F.when(together.isNull(), partition_hash).otherwise(
            F.xxhash64(together)
        )
    return lines.withColumn(
        TASK_COLUMN, F.pmod(partition_hash, num_partitions).cast("int")
    ).repartitionById(num_partitions, TASK_COLUMN)


def group_both_ways(
    lines: DataFrame,
    fine: Sequence[str],
    coarse: Sequence[str],
    partial: Sequence[Column],
    merged: Sequence[Column],
    carried: Sequence[str] = (),
) -> DataFrame:
    """Aggregate over two grouping sets in one pass. Each row has nulls for the other set's keys.

    Each partition is pre-aggregated with `partial`, and `merged` combines the results. The
    `carried` columns are extra fine-grained keys in the first stage only, available to `merged`.
    Fine-grained groups can be almost as numerous as lines, so both stages use fixed-size
    partitions: `repartition_lines` is applied unless the input has already been through it.
    """
    num_partitions = estimate_sort_partitions(lines)
    keys = ["_is_fine", *fine, *coarse]
    partitioned = lines if TASK_COLUMN in lines.columns else repartition_lines(lines)

    is_fine = F.col("_is_fine")
    masked_keys = [F.when(is_fine, F.col(key)).alias(key) for key in (*fine, *carried)]
    masked_keys += [F.when(~is_fine, F.col(key)).alias(key) for key in coarse]
    # In a sort-based aggregation, the leading hash alone resolves most comparisons.
    return (
        partitioned.withColumn("_is_fine", F.explode(F.lit([True, False])))
        .groupBy(F.xxhash64(*masked_keys), TASK_COLUMN, is_fine, *masked_keys)
        .agg(*partial)
        .repartition(num_partitions, *keys)
        .groupBy(F.xxhash64(*fine, *coarse).alias("_hash"), *keys)
        .agg(*merged)
        .drop("_hash", "_is_fine")
    )


def rollup_grain(*level_names: str) -> Column:
    """Return the `grain` of each rollup row, given level names from finest to coarsest."""
    rollup_level = F.bit_count(F.grouping_id())
    return F.get(F.lit([*level_names]), rollup_level).alias("grain")


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the top `limit` rows per key by `order`, numbered from 1 in `rank_column`.

    Spark applies the limit within each partition before the shuffle (up to
    `spark.sql.optimizer.windowGroupLimitThreshold`), so no task receives all rows of a key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by `order`. Each task shuffles at most one row per key."""
    return top_per_key(df, keys, order, 1, "_rank").drop("_rank")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order` values for each key."""
    return first_per_key(df, keys, [F.desc(name) for name in order])
