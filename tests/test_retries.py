"""Retrying tasks that fail partway through does not change the results."""

from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from feedmetrics.operators.validation import get_accepted_lines
from feedmetrics.plans.feeds.sizing import split_feed
from feedmetrics.plans.ingest.loading import load_feed, load_store_table
from feedmetrics.plans.report.job import Counters, job_counters, write_report_from_lines
from feedmetrics.plans.routes.delivery import write_by_route, route_records
from feedmetrics.session import overridden
from feedmetrics.sources.tables import read_table
from tests.support import assert_same_rows, expected_rows, read_visible_files


@pytest.fixture
def flaky_lines(spark, awkward_dir, tmp_path):
    """Yield the feed with a UDF that fails each task's first attempt after 250 lines."""
    failure_marker = tmp_path / "failed"
    lines_per_attempt = Counter()

    def fail_first_attempt(text):
        context = TaskContext.get()
        lines_per_attempt[context.taskAttemptId()] += 1
        if (
            context.attemptNumber() == 0
            and lines_per_attempt[context.taskAttemptId()] > 250
        ):
            failure_marker.touch()
            raise RuntimeError("the executor is lost")
        return text

    lines_df = read_table(spark, awkward_dir, "feed_lines")
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        yield lines_df.withColumn("line", F.udf(fail_first_attempt)("line"))
    assert failure_marker.exists()


def test_retries_do_not_double_count_lines(flaky_lines, awkward_dir, tmp_path):
    (expected,) = expected_rows(job_counters, awkward_dir)
    assert write_report_from_lines(
        flaky_lines, f"{tmp_path}/report"
    ).counters == Counters(*expected)


def test_retries_do_not_write_duplicate_records(flaky_lines, awkward_dir, tmp_path):
    records_df = load_feed(flaky_lines, f"{tmp_path}/stores").records
    assert_same_rows(records_df, expected_rows(load_store_table, awkward_dir))


def test_retries_keep_positions_contiguous(flaky_lines, awkward_dir, tmp_path):
    records_df = write_by_route(get_accepted_lines(flaky_lines), f"{tmp_path}/routes")
    assert_same_rows(records_df, expected_rows(route_records, awkward_dir))


def test_split_files_concatenate_to_original_feed_after_retries(
    spark, flaky_lines, awkward_dir, tmp_path
):
    split_feed(flaky_lines, f"{tmp_path}/pieces")
    ordered_rows = (
        read_table(spark, awkward_dir, "feed_lines")
        .orderBy("file_id", "line_no")
        .collect()
    )
    concatenated = "".join(read_visible_files(tmp_path / "pieces").values())
    assert concatenated == "".join(f"{row.line}\n" for row in ordered_rows)
