"""Per-task memory usage stays bounded as the feed grows."""

import re
from datetime import timedelta
from math import ceil
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from feedmetrics.plans.ingest.loading import load_store_table
from feedmetrics.plans.ingest.retiring import (
    expire_old_lines,
    read_expired_totals,
    insert_new_lines,
    stored_feed_table,
)
from feedmetrics.plans.quality.resends import redundant_files
from feedmetrics.plans.report.metrics import deduplicated_region_metrics
from feedmetrics.plans.routes.delivery import balanced_route_shards, route_records
from feedmetrics.session import overridden
from feedmetrics.sources.tables import read_table, write_table
from tests.support import (
    ARRIVAL_TIME,
    DAY,
    assert_matches_sql,
    assert_same_rows,
    expected_rows,
    line,
    physical_plan,
    list_parquet_files,
    table,
    write_tables,
)

TASK_INPUT_BYTES_KEY = "spark.feedmetrics.sort.taskInputBytes"


@pytest.fixture(scope="module")
def feed_dir(spark, tmp_path_factory):
    """Write a six-file feed whose last two files duplicate the first two. One store has half the lines."""
    rows = []
    for line_id in range(6000):
        file_id, offset = divmod(line_id, 1000)
        store = "hot" if offset % 2 else f"S{offset}"
        text = (
            line(store, ("North", "South", "Isles")[offset % 3], file_id % 4)
            if offset
            else "cut,short"
        )
        day = None if file_id == 3 else DAY
        arrival_time = ARRIVAL_TIME + timedelta(hours=file_id)
        rows.append((line_id, file_id, offset + 1, "relay", day, arrival_time, text))
    tables_dir = tmp_path_factory.mktemp("feed") / "the tables"
    write_tables(tables_dir, {"feed_lines": rows})
    return tables_dir


@pytest.fixture(params=[2, 4])
def tasks(request, spark, feed_dir):
    """Lower the per-task input size to simulate a large feed and yield the expected task count."""
    feed_bytes = (feed_dir / "feed_lines.parquet").stat().st_size
    task_bytes = feed_bytes // (
        request.param * max(8, spark.sparkContext.defaultParallelism)
    )
    with overridden(spark, {TASK_INPUT_BYTES_KEY: str(task_bytes)}):
        yield ceil(feed_bytes / task_bytes)


def get_sort_task_counts(df):
    """Return each sort's upstream shuffle partition count, or None if it reads from a scan."""
    sort_subplans = physical_plan(df).split("Sort [")[1:]
    shuffles = [
        re.search(r"Exchange \w+\(.*, (\d+)\), [A-Z]", subplan)
        for subplan in sort_subplans
    ]
    return [shuffle and int(shuffle[1]) for shuffle in shuffles]


def test_deduplication_task_count_scales_with_feed_size(spark, feed_dir, tasks):
    assert get_sort_task_counts(deduplicated_region_metrics(spark, str(feed_dir))) == [
        tasks,
        tasks,
    ]
    assert_matches_sql(spark, deduplicated_region_metrics, str(feed_dir))


def test_file_comparison_task_count_scales_with_feed_size(spark, feed_dir, tasks):
    redundant_df = redundant_files(spark, str(feed_dir))
    assert get_sort_task_counts(redundant_df) == [tasks, tasks]
    assert sorted(redundant_df.collect()) == [(4, 999, 0), (5, 999, 999)]


def get_last_physical_plan(spark):
    """Return the physical plan of the session's most recent action, such as a write."""
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    return executions.last().physicalPlanDescription()


def test_feed_load_avoids_sort_and_shuffle(spark, feed_dir):
    original_conf = spark.conf.getAll
    records_df = load_store_table(spark, str(feed_dir))
    plan = get_last_physical_plan(spark)
    assert "WriteFiles" in plan and not re.search(r"\bSort\b|Exchange", plan)
    assert records_df.count() == 6 * 999
    assert spark.conf.getAll == original_conf


def test_date_partitioned_write_avoids_sort_and_shuffle(spark, feed_dir, tmp_path):
    original_conf = spark.conf.getAll
    feed_table = stored_feed_table(spark, str(tmp_path))
    insert_new_lines(feed_table, read_table(spark, str(feed_dir), "feed_lines"))
    plan = get_last_physical_plan(spark)
    assert (
        "WriteFiles" in plan
        and "section" in plan
        and not re.search(r"\bSort\b|Exchange", plan)
    )
    assert feed_table.read().count() == 6000
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("days", [5, 270])
def test_insert_preserves_unsorted_rows_duplicates_and_nulls_for_any_day_count(
    spark, tmp_path, days
):
    rows = [
        (i, 1, i, "relay", DAY, ARRIVAL_TIME - timedelta(days=i % days), line())
        for i in range(2 * days)
    ]
    rows += [
        rows[0],
        (-1, 1, 1, None, None, None, line()),
        (None, 1, 1, "", DAY, ARRIVAL_TIME, None),
    ]
    feed_table = stored_feed_table(spark, str(tmp_path))
    insert_new_lines(feed_table, table(spark, "feed_lines", rows).coalesce(1))
    assert_same_rows(feed_table.read(), rows)

    expire_old_lines(feed_table, keep_days=0)
    assert_same_rows(feed_table.read(), [rows[0], rows[days], *rows[-3:]])
    assert_same_rows(
        read_expired_totals(feed_table),
        [(DAY, "North", 10 * (days - 1), 2 * (days - 1))],
    )


def test_shard_write_avoids_second_sort(spark, feed_dir):
    balanced_route_shards(spark, str(feed_dir))
    plan = get_last_physical_plan(spark)
    assert (
        "WriteFiles" in plan and "shard_no" in plan and not re.search(r"\bSort\b", plan)
    )


def test_shard_range_partition_count_scales_with_feed_size(spark, feed_dir, tasks):
    with patch(
        "feedmetrics.operators.ordering.write_table", wraps=write_table
    ) as write_spy:
        assert_matches_sql(spark, balanced_route_shards, str(feed_dir))
    assert get_sort_task_counts(write_spy.call_args.args[0]) == [tasks]


def test_route_sort_task_count_scales_with_feed_size(spark, feed_dir, tasks, tmp_path):
    records_df = route_records(spark, str(feed_dir), str(tmp_path))
    assert_same_rows(records_df, expected_rows(route_records, str(feed_dir)))
    row_counts = [
        pq.read_metadata(file).num_rows for file in list_parquet_files(tmp_path)
    ]
    assert len(row_counts) >= tasks and max(row_counts) < 2 * sum(row_counts) / tasks
