"""Deduplication shuffles the feed once and gives the same results regardless of partitioning."""

from datetime import timedelta
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from feedmetrics.operators.aggregation import group_both_ways
from feedmetrics.operators.validation import get_accepted_lines
from feedmetrics.plans.report import metrics
from feedmetrics.session import overridden
from tests.support import (
    ARRIVAL_TIME,
    DAY,
    assert_same_rows,
    expected_rows,
    line,
    sorted_rows,
    table,
    write_tables,
)

NUM_LINES = 160_000


@pytest.fixture(scope="module")
def feed_dir(spark, tmp_path_factory):
    """Write a skewed feed: half the lines share one store and day; the rest span 500 stores and 200 days."""
    rng, rows = Random(1), []
    for i in range(NUM_LINES):
        store, day_offset = (
            ("hot", 0) if i % 2 else (f"S{rng.randrange(500)}", rng.randrange(200))
        )
        text = line(store, rng.choice(["North", "South"]), i)
        arrival_time = ARRIVAL_TIME + timedelta(hours=rng.randrange(9))
        rows.append(
            (i, 1, i + 1, "relay", DAY + timedelta(days=day_offset), arrival_time, text)
        )
    return write_tables(tmp_path_factory.mktemp("repeats"), {"feed_lines": rows})


def count_shuffled_rows(node):
    """Return the total shuffle records written by an executed plan. Assumes the plan has no branches."""
    metric = node.metrics().get("shuffleRecordsWritten")
    upstream_count = (
        count_shuffled_rows(node.children().head()) if node.children().nonEmpty() else 0
    )
    return upstream_count + (metric.get().value() if metric.isDefined() else 0)


def test_deduplication_shuffles_lines_once(spark, feed_dir):
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = metrics.deduplicated_region_metrics(spark, feed_dir)
        assert_same_rows(
            result_df, expected_rows(metrics.deduplicated_region_metrics, feed_dir)
        )
    assert (
        NUM_LINES
        <= count_shuffled_rows(result_df._jdf.queryExecution().executedPlan())
        < 1.05 * NUM_LINES
    )


def test_hot_store_is_spread_across_partitions(spark, feed_dir):
    with (
        overridden(spark, {"spark.feedmetrics.sort.taskInputBytes": "300000"}),
        patch.object(metrics, "group_both_ways", wraps=group_both_ways) as group_spy,
    ):
        metrics.deduplicated_region_metrics(spark, feed_dir)
    partition_counts_df = (
        group_spy.call_args.args[0].groupBy(F.spark_partition_id()).count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < NUM_LINES / 4


@pytest.mark.parametrize("hot_stores", [[], ["S1"], ["S1", "S2", "S3"]])
def test_skew_handling_preserves_results_with_nulls_and_duplicate_ids(
    spark, hot_stores
):
    # Space the IDs so they go to different tasks. The dropped duplicates would overflow the visitor sum.
    def make_row(line_no, day, arrival_time, text):
        return line_no * 5000, 1, line_no, "relay", day, arrival_time, text

    rows = [
        make_row(line_no, DAY, None, line("S1", "West", 2**63 - 1))
        for line_no in range(10, 30)
    ]
    rows += [
        make_row(1, DAY, ARRIVAL_TIME, line("S1", region, 1))
        for region in ("North", "East", "North")
    ]
    rows += [make_row(2, None, None, line("S1", "North", 10))] * 2
    rows += [
        make_row(3, DAY, None, line("S2", "East", 7)),
        make_row(4, DAY, None, line("S2", "North", 100)),
    ]
    rows += [
        make_row(5, None, ARRIVAL_TIME, line("S3", "East", 0)),
        make_row(6, DAY, ARRIVAL_TIME, None),
    ]
    with patch.object(
        metrics, "is_hot", return_value=F.col("store_id").isin(hot_stores)
    ):
        result_df = metrics.compute_deduplicated_metrics(
            get_accepted_lines(table(spark, "feed_lines", rows))
        )
    assert sorted_rows(result_df) == [
        ("East", 1, 2, 1, 0, 0.0),
        ("North", 4, 1, 2, 121, 30.25),
        ("West", 0, 20, 0, 0, 0.0),
    ]
