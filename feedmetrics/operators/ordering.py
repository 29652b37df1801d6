"""Row numbers, lags and running totals, without sorting a whole group in one task."""

import re
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from feedmetrics.functions.numbers import integer_divide
from feedmetrics.sources.tables import create_small_dataframe, write_table
from feedmetrics.sources.workspace import new_scratch_path

# Captures the partition id and the per-task file counter from a part file name.
_PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*[.-]c(\d+)\.")


class NumberedRows(NamedTuple):
    """Rows with a consecutive 1-based `position`, and the total row count."""

    rows: DataFrame
    row_count: int


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    path: str | None = None,
    num_partitions: int | None = None,
) -> NumberedRows:
    """Write rows as sorted Parquet files, and read them back with their `position`.

    Rows are range-partitioned by `order`, which should end in a unique column so that hot values
    spread over many tasks. Each value of `partition_by`, which should have low cardinality, gets
    its own directory and numbering. A row's position is its index in its file plus the row count of
    the preceding files. It is derived from the committed files, so it is stable under task failures
    and retries. `num_partitions` sets the number of ranges, and defaults to the session's setting.
    """
    keys = [*partition_by, *order]
    partitioned = (
        df.repartitionByRange(num_partitions, *keys)
        if num_partitions
        else df.repartitionByRange(*keys)
    )
    sorted_df = partitioned.sortWithinPartitions(*keys)
    path = path or new_scratch_path(df.sparkSession, "sorted")
    stored_df = write_table(sorted_df, path, partition_by, is_sorted=True)
    stored_df = stored_df.select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )

    offsets, row_count = _compute_file_offsets(stored_df, partition_by)
    position = (F.col("_row") + F.col("_offset")).alias("position")
    numbered = stored_df.join(F.broadcast(offsets), [*partition_by, "_file"])
    return NumberedRows(numbered.select(*df.columns, position), row_count)


def _compute_file_offsets(
    stored_df: DataFrame, partition_by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the position of each file's first row, and the total row count."""

    def file_sort_key(file: Row) -> list[int]:
        return [*map(int, _PART_FILE_PATTERN.match(file["_file"]).groups())]

    file_counts = stored_df.groupBy(*partition_by, "_file").count()
    running_counts, offsets = Counter(), []
    for *partition, file_name, row_count in sorted(
        file_counts.collect(), key=file_sort_key
    ):
        offsets.append((*partition, file_name, running_counts[tuple(partition)] + 1))
        running_counts[tuple(partition)] += row_count
    key_schema = "".join(f"{name} {dtype}, " for name, dtype in file_counts.dtypes[:-1])
    offsets_df = create_small_dataframe(
        stored_df.sparkSession, offsets, f"{key_schema}_offset bigint"
    )
    return offsets_df, running_counts.total()


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], block_size: int = 1024
) -> DataFrame:
    """Add the struct `previous`: the preceding row by `order` with the same keys, or null.

    Rows are numbered globally and split into equal-sized blocks regardless of key. The last row of
    each block is replicated into the next, so the lag also works across block boundaries.
    """
    position = F.col("position")
    block_id = integer_divide(position, block_size)
    next_row_block_id = integer_divide(position + 1, block_size)
    previous_row = F.lag(F.struct(*df.columns)).over(
        Window.partitionBy("_block").orderBy(position)
    )
    is_same_key = F.struct(
        *(F.col("previous")[key].alias(key) for key in keys)
    ) == F.struct(*keys)
    numbered = number_rows(df, [*keys, *order]).rows
    return (
        numbered.withColumn(
            "_block", F.explode(F.sequence(block_id, next_row_block_id))
        )
        .withColumn("previous", previous_row)
        .filter(F.col("_block") == block_id)
        .select(*df.columns, F.when(is_same_key, F.col("previous")).alias("previous"))
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    weight: Column,
    band: Column,
) -> DataFrame:
    """Add the `running_total` of `weight` by `order` within each key, and its `key_total`.

    `band` splits a key into ranges and must be non-decreasing along `order`. Bands are summed
    independently, and only their totals go to a single task. Keys and bands must not be null.

    `df` is used twice. If it is an aggregate, both branches reuse the same shuffle.
    """
    # With a nullable band, the join would push a filter down into one of the two branches, which
    # would prevent exchange reuse.
    banded = df.withColumns({"_band": F.coalesce(band, F.lit(0)), "_weight": weight})
    key_window = Window.partitionBy(*keys)
    band_total = F.sum("_weight")
    band_offsets = banded.groupBy(*keys, "_band").agg(
        (F.sum(band_total).over(key_window.orderBy("_band")) - band_total).alias(
            "_before"
        ),
        F.sum(band_total).over(key_window).alias("key_total"),
    )
    running_window = (
        Window.partitionBy(*keys, "_band")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        banded.join(band_offsets, [*keys, "_band"])
        .withColumn(
            "running_total", F.col("_before") + F.sum("_weight").over(running_window)
        )
        .drop("_band", "_weight", "_before")
    )
