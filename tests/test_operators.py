"""Test the distributed operators against plain Python on skewed data with one hot key."""

from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from feedmetrics.operators.lookup import (
    BROADCAST_BYTES_CONF,
    ROWS_PER_SALT_CONF,
    join_lookup,
)
from feedmetrics.operators.ordering import (
    number_rows,
    with_previous_row,
    with_running_total,
)
from feedmetrics.operators.percentiles import exact_percentiles, nth_smallest
from feedmetrics.session import overridden
from feedmetrics.sources.tables import create_small_dataframe
from tests.support import physical_plan, sorted_rows


def generate_skewed_rows():
    rng = Random(3)
    keys = ["hot"] * 30 + [f"k{i}" for i in range(30)]
    ids = rng.sample(range(-(2**61), 2**61), 3000)
    return [
        (rng.choice(keys), row_id, rng.getrandbits(rng.choice([2, 17, 63])))
        for row_id in ids
    ]


ROWS = generate_skewed_rows()


def group_rows_by_key():
    groups = defaultdict(list)
    for row in sorted(ROWS):
        groups[row[0]].append(row)
    return groups


@pytest.fixture
def rows(spark):
    """Yield `ROWS` as a DataFrame, keeping all eight shuffle partitions to simulate large input."""
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield create_small_dataframe(spark, ROWS, "key string, id bigint, value bigint")


def largest_task_share(df):
    sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


def test_rows_are_numbered_per_partition_key_and_hot_key_is_split(rows, tmp_path):
    numbered_df, count = number_rows(rows, ["id"], ["key"], f"{tmp_path}/sorted rows")
    expected = [
        (*row, i)
        for group in group_rows_by_key().values()
        for i, row in enumerate(group, 1)
    ]
    assert (sorted_rows(numbered_df), count) == (expected, len(ROWS))
    assert len(list(tmp_path.glob("*/key=hot/*.parquet"))) >= 4


def test_row_numbers_are_contiguous_when_task_writes_multiple_files(spark, rows):
    with overridden(spark, {"spark.sql.files.maxRecordsPerFile": "100"}):
        numbered_df = number_rows(rows, [F.desc("id")]).rows.select("position", "id")
    assert sorted_rows(numbered_df) == list(
        enumerate(sorted((r[1] for r in ROWS), reverse=True), 1)
    )


@pytest.mark.parametrize("block_rows", [1, 7, 10_000])
def test_previous_row_is_found_across_block_boundaries(rows, block_rows):
    actual_df = with_previous_row(rows, ["key"], ["id"], block_rows).select(
        "id", "previous.id"
    )
    expected = {}
    for group in group_rows_by_key().values():
        ids = [row[1] for row in group]
        expected.update(zip(ids, [None, *ids]))
    assert dict(actual_df.collect()) == expected


@pytest.mark.parametrize(
    ("column", "place"), [("id", 1), ("id", 1234), ("value", 3000), ("value", 500)]
)
def test_nth_smallest(rows, column, place):
    values = sorted(row[rows.columns.index(column)] for row in ROWS)
    assert nth_smallest(rows, column, place) == values[place - 1]


def test_nth_smallest_rejects_out_of_range_rank(rows):
    with pytest.raises(ValueError, match="no place"):
        nth_smallest(rows, "id", len(ROWS) + 1)


def test_running_totals_accumulate_across_range_buckets(rows):
    totals_df = with_running_total(
        rows, ["key"], ["id"], F.col("value") % 9, F.shiftright("id", 56)
    )
    expected = []
    for group in group_rows_by_key().values():
        totals = list(accumulate(row[2] % 9 for row in group))
        expected += [(*row, total, totals[-1]) for row, total in zip(group, totals)]
    assert (
        sorted_rows(totals_df.select(*rows.columns, "running_total", "key_total"))
        == expected
    )
    assert largest_task_share(totals_df) < 0.25


def test_percentiles_are_exact_over_full_value_range(rows):
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    expected = []
    for key, group in group_rows_by_key().items():
        values = sorted(row[2] for row in group)
        expected.append(
            (key, *(values[(p * len(values) - 1) // 100] for p in percentiles.values()))
        )
    assert (
        sorted_rows(exact_percentiles(rows, ["key"], "value", percentiles)) == expected
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_salts_hot_key_when_lookup_is_too_large_to_broadcast(spark, rows, how):
    labels = [("hot", "a"), ("k1", "b"), ("k1", "c"), ("absent", "d"), (None, "e")]
    lookup_df = create_small_dataframe(spark, labels, "key string, label string")
    expected = sorted_rows(rows.join(lookup_df, "key", how))
    assert sorted_rows(join_lookup(rows, lookup_df, ["key"], how)) == expected

    no_broadcast = {
        BROADCAST_BYTES_CONF: "100",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, no_broadcast | {ROWS_PER_SALT_CONF: "10"}):
        joined_df = join_lookup(rows, lookup_df, ["key"], how)
        assert "SortMergeJoin" in physical_plan(joined_df)
        assert sorted_rows(joined_df) == expected
        assert largest_task_share(joined_df) < 0.25


def test_salted_join_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(3200, numPartitions=32).select(
        F.repeat(F.lit("k"), F.col("id") % 1 + 1)
    )
    lookup_df = create_small_dataframe(
        spark, [("k", "label")], "key string, label string"
    )
    settings = {
        BROADCAST_BYTES_CONF: "0",
        ROWS_PER_SALT_CONF: "10",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, settings):
        joined_df = join_lookup(duplicates_df.toDF("key"), lookup_df, ["key"])
        assert sorted_rows(joined_df) == [("k", "label")] * 3200
        assert largest_task_share(joined_df) < 0.35
