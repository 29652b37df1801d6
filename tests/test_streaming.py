"""Streaming queries keep exactly-once semantics across failures and restarts."""

import os
import time
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from feedmetrics.sources.reports import read_report
from feedmetrics.streaming import monitoring, records, report
from feedmetrics.streaming.inputs import read_feed_stream, read_table_stream
from tests.support import (
    ARRIVAL_TIME,
    DAY,
    assert_same_rows,
    expected_rows,
    line,
    sorted_rows,
    fail_at_version,
    list_parquet_files,
    table,
    write_tables,
)


def delete_last_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash between writing and committing a batch."""
    commits_dir = output_dir / "checkpoint/commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    assert last_batch_id > 0
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "query",
    [
        monitoring.stream_hourly_counters,
        monitoring.stream_unknown_region_alerts,
        records.stream_daily_metrics,
        records.stream_latest_per_store,
        report.stream_region_report,
    ],
)
def test_table_recovers_from_failures_before_and_after_commit(
    spark, awkward_dir, tmp_path, query
):
    for committed in (False, True):
        injected_failure = fail_at_version(1, committed=committed)
        with injected_failure, pytest.raises(StreamingQueryException, match="Stop"):
            query(spark, awkward_dir, str(tmp_path))
    expected = expected_rows(query, awkward_dir)
    assert_same_rows(query(spark, awkward_dir, str(tmp_path)), expected)

    if query is monitoring.stream_unknown_region_alerts:
        alerts_df = spark.read.parquet(f"{tmp_path}/alerts")
        assert_same_rows(
            alerts_df.select("sender", "region"), [row[:2] for row in expected]
        )
        assert alerts_df.select("batch").distinct().count() > 1
    if query is records.stream_daily_metrics:
        late_df = spark.read.parquet(f"{tmp_path}/late").select("record_id")
        assert (
            late_df.count()
            == late_df.distinct().count()
            == sum(row[-1] for row in expected)
        )


@pytest.mark.parametrize(
    "query", [report.stream_region_report, report.stream_route_and_quarantine]
)
def test_file_output_is_idempotent_on_batch_replay(spark, awkward_dir, tmp_path, query):
    query(spark, awkward_dir, str(tmp_path))
    delete_last_commit(tmp_path)
    assert_same_rows(
        query(spark, awkward_dir, str(tmp_path)), expected_rows(query, awkward_dir)
    )


def test_report_updates_on_new_files_and_resumes_from_checkpoint(spark, tmp_path):
    input_dir = tmp_path / "arrivals"
    output_dir = f"{tmp_path}/output"
    input_dir.mkdir()

    def add_input_file(name, visitors):
        (tmp_path / name).write_text(line(visitors=visitors))
        (tmp_path / name).rename(input_dir / name)

    def read_report_totals():
        report_df = read_report(spark, f"{output_dir}/report")
        return sorted_rows(report_df.select("region", "total_visitors", "store_count"))

    stream = report.start_region_report(
        read_feed_stream(spark, str(input_dir)), output_dir, "0 seconds"
    )
    try:
        for name, visitors, expected in [
            ("a", 1, ("North", 1, 1)),
            ("b", 10, ("North", 11, 2)),
        ]:
            add_input_file(name, visitors)
            stream.processAllAvailable()
            assert read_report_totals() == [expected]
    finally:
        stream.stop()

    add_input_file("c", 100)
    report.start_region_report(
        read_feed_stream(spark, str(input_dir)), output_dir
    ).awaitTermination()
    assert read_report_totals() == [("North", 111, 3)]


def test_deduplicates_year_old_record_after_restart(spark, tmp_path):
    year = timedelta(days=366)
    first_record = (1, "S1", "North", 5, 20, None, DAY, ARRIVAL_TIME)
    next_year_record = (2, "S1", "North", 7, 20, None, DAY + year, ARRIVAL_TIME + year)
    for record in (first_record, next_year_record, first_record):
        table(spark, "store_records", [record]).write.parquet(
            f"{tmp_path}/in", mode="append"
        )
        stream_df = read_table_stream(spark, f"{tmp_path}/in", "store_records")
        records.start_daily_metrics(stream_df, f"{tmp_path}/out").awaitTermination()
    assert sorted_rows(
        records.get_daily_metrics_table(spark, f"{tmp_path}/out").read()
    ) == [
        (DAY, "North", 5, 1, 5.0, 0),
        (DAY + year, "North", 7, 1, 7.0, 0),
    ]


def test_multi_file_table_is_replayed_in_place(spark, awkward_dir, tmp_path):
    records_df = spark.read.parquet(f"{awkward_dir}/store_records.parquet")
    records_df.repartition(6).write.parquet(f"{tmp_path}/tables/store_records.parquet")
    query = records.stream_latest_per_store
    result_df = query(spark, f"{tmp_path}/tables", f"{tmp_path}/out")
    assert_same_rows(result_df, expected_rows(query, awkward_dir))
    assert records.get_latest_records_table(spark, f"{tmp_path}/out").version() == 2
    assert not (tmp_path / "out/replayed").exists()


def make_store_rows(store_numbers):
    """Build one feed line and one record per store, with a distinct region for each store."""
    return {
        "feed_lines": [
            (n, n, 1, "relay", DAY, ARRIVAL_TIME, line(f"S{n}", f"R{n}", n))
            for n in store_numbers
        ],
        "store_records": [
            (n, f"S{n}", f"R{n}", n, 1, None, DAY, ARRIVAL_TIME) for n in store_numbers
        ],
    }


def resume_with_old_file(spark, query, tmp_path):
    """Run a stream on 30 stores, add a file for one more with a 30-day-old mtime, and resume."""
    table_name = (
        "store_records" if query.__module__ == records.__name__ else "feed_lines"
    )
    tables_dir = write_tables(tmp_path / "first", make_store_rows(range(30)))
    output_dir = tmp_path / "out"
    query(spark, tables_dir, str(output_dir))
    files_before = list_parquet_files(output_dir) - list_parquet_files(
        output_dir / "report"
    )

    late_file = output_dir / "replayed/late"
    late_rows = make_store_rows([30])
    if query is report.stream_region_report:
        late_file.write_text(late_rows[table_name][0][-1])
    else:
        write_tables(tmp_path / "late", late_rows)
        late_file.write_bytes((tmp_path / f"late/{table_name}.parquet").read_bytes())
    os.utime(late_file, (time.time() - 30 * 86_400,) * 2)
    return query(spark, tables_dir, str(output_dir)), files_before


@pytest.mark.parametrize(
    "query",
    [
        monitoring.stream_hourly_counters,
        monitoring.stream_unknown_region_alerts,
        records.stream_daily_metrics,
        records.stream_latest_per_store,
        report.stream_region_report,
        report.stream_route_and_quarantine,
    ],
)
def test_file_with_old_mtime_is_processed_incrementally(spark, tmp_path, query):
    result_df, files_before = resume_with_old_file(spark, query, tmp_path)
    full_input_dir = write_tables(tmp_path / "all", make_store_rows(range(31)))
    assert_same_rows(result_df, expected_rows(query, full_input_dir))

    assert files_before < list_parquet_files(tmp_path / "out")
    for state_table in ("sightings", "stores", "totals", "records"):
        new_files = list_parquet_files(tmp_path / "out" / state_table) - files_before
        assert sum(pq.read_metadata(file).num_rows for file in new_files) <= 1


def test_batch_prunes_stored_records_by_arrival_date(spark, tmp_path):
    for i in range(2):
        record = (i, "S1", "North", 5, 20, None, DAY, ARRIVAL_TIME + timedelta(days=i))
        table(spark, "store_records", [record]).write.parquet(
            f"{tmp_path}/in", mode="append"
        )
        stream_df = read_table_stream(spark, f"{tmp_path}/in", "store_records")
        records.start_daily_metrics(stream_df, f"{tmp_path}/out").awaitTermination()
        for file in list_parquet_files(tmp_path / "out/records"):
            file.write_text("spoilt for the test: reading this file would fail")
    metrics_df = records.get_daily_metrics_table(spark, f"{tmp_path}/out").read()
    assert sorted_rows(metrics_df) == [(DAY, "North", 10, 2, 5.0, 0)]
