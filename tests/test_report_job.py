"""End-to-end tests for the report job, from text input to text output."""

import gzip
from fractions import Fraction
from random import Random

import pytest

from feedmetrics.operators.aggregation import (
    aggregate_by_region,
    aggregate_by_region_salted,
)
from feedmetrics.operators.routing import FIXED_ROUTING, Routing
from feedmetrics.operators.validation import get_accepted_lines
from feedmetrics.plans.report import job
from feedmetrics.plans.report.job import Counters, ReconciliationError, run_report_job
from feedmetrics.session import overridden
from feedmetrics.sources.generator import HEADER, generate_feed
from feedmetrics.sources.reports import read_report, write_report
from feedmetrics.sources.tables import create_small_dataframe
from tests.support import (
    ARRIVAL_TIME,
    DAY,
    feed,
    line,
    sorted_rows,
    read_visible_files,
    write_tables,
)

REGION_TOTALS_SCHEMA = "region string, total_visitors bigint, store_count bigint"

# Sample feed with eight stores and its expected report.
EIGHT_STORES_FEED = f"""\
{HEADER}
S001,North,500,2500,2020-01-15
S002,North,600,3000,2020-02-20
S003,South,400,2000,2020-03-10
S004,East,700,3500,2020-04-05
S005,West,550,2750,2020-05-12
S006,North,580,2900,2020-06-18
S007,South,450,2250,2020-07-22
S008,East,720,3600,2020-08-30
"""
EIGHT_STORES_REPORT = {
    "part-r-00000": "North\tTotal Visitors: 1680\tStores: 3\tAverage Daily Visitors: 560.00\n",
    "part-r-00001": "South\tTotal Visitors: 850\tStores: 2\tAverage Daily Visitors: 425.00\n",
    "part-r-00002": "East\tTotal Visitors: 1420\tStores: 2\tAverage Daily Visitors: 710.00\n",
    "part-r-00003": "West\tTotal Visitors: 550\tStores: 1\tAverage Daily Visitors: 550.00\n",
}


@pytest.fixture
def stores_file(tmp_path):
    path = tmp_path / "stores.txt"
    path.write_text(EIGHT_STORES_FEED)
    return path


def regions_by_file(report_dir):
    files = read_visible_files(report_dir)
    return {
        name: [row.split("\t")[0] for row in text.splitlines()]
        for name, text in files.items()
    }


def test_report_matches_expected_and_overwrites_stale_output(
    spark, stores_file, tmp_path
):
    output_dir = tmp_path / "report"
    (output_dir / "_temporary").mkdir(parents=True)
    (output_dir / "part-r-00007").write_text("stale")
    for _ in range(2):
        summary = run_report_job(spark, str(stores_file), str(output_dir))
        assert read_visible_files(output_dir) == EIGHT_STORES_REPORT
    assert [file.main_region for file in summary.files] == [
        "North",
        "South",
        "East",
        "West",
    ]
    assert not (output_dir / "_temporary").exists()


def test_audits_directory_with_malformed_lines(spark, tmp_path, caplog):
    input_dir = tmp_path / "in put"
    output_dir = tmp_path / "report"
    input_dir.mkdir()
    # The malformed lines are synthetic test data.
    (input_dir / "a.txt").write_text(
        f"{HEADER}\r\n{line()}\r\n\r\n short \r\nshort\r\n", "utf-8-sig"
    )
    invalid_utf8 = b"S2,Central,9,1,d\nS3,East,-1,1,\xff\nS4,\xff,1,1,d\nS5,\xfe,2,1,d"
    (input_dir / "b.txt").write_bytes(invalid_utf8)

    summary = run_report_job(spark, str(input_dir), str(output_dir))

    assert summary.counters == Counters(9, 4, 3, 2, 3, 3, 4)
    assert summary.counters == job.read_counters(spark, str(output_dir))
    assert summary.reject_reasons == {"FIELDS": 2, "VISITORS_NEGATIVE": 1}
    assert regions_by_file(output_dir) == {
        "part-r-00000": ["Central", "North", "\N{REPLACEMENT CHARACTER}"],
        **{f"part-r-0000{route}": [] for route in (1, 2, 3)},
    }
    rejects_df = spark.read.parquet(f"{output_dir}/{job.REJECTS_TABLE}").selectExpr(
        "validate_utf8(line)", "reject_reason", "right(source_file, 5)", "line_count"
    )
    assert sorted_rows(rejects_df) == [
        ("S3,East,-1,1,\N{REPLACEMENT CHARACTER}", "VISITORS_NEGATIVE", "b.txt", 1),
        ("short", "FIELDS", "a.txt", 2),
    ]
    assert spark.read.parquet(f"{output_dir}/{job.UNKNOWN_REGIONS_TABLE}").count() == 2
    assert "'Central'" in caplog.text


@pytest.mark.parametrize("source", ["stores.txt", "*.txt", "."])
def test_rejects_output_dir_containing_input(spark, stores_file, tmp_path, source):
    with pytest.raises(ValueError, match="holds the input"):
        run_report_job(spark, f"{tmp_path}/{source}", f"file:{tmp_path}/")
    assert stores_file.read_text() == EIGHT_STORES_FEED


def test_bigint_overflow_fails_job_and_preserves_previous_report(spark, tmp_path):
    job.write_report_from_lines(
        feed(spark, EIGHT_STORES_FEED.splitlines()), str(tmp_path)
    )
    with pytest.raises(Exception, match="ARITHMETIC_OVERFLOW"):
        job.write_report_from_lines(
            feed(spark, [line(visitors=2**62)] * 2), str(tmp_path)
        )
    assert read_visible_files(tmp_path) == EIGHT_STORES_REPORT


def test_incomplete_report_fails_reconciliation_and_writes_no_counters(
    spark, tmp_path, monkeypatch
):
    def write_report_without_north(totals_df, *args):
        write_report(totals_df.filter("region <> 'North'"), *args)

    monkeypatch.setattr(job, "write_report", write_report_without_north)
    with pytest.raises(ReconciliationError):
        job.write_report_from_lines(
            feed(spark, EIGHT_STORES_FEED.splitlines()), str(tmp_path)
        )
    assert not (tmp_path / job.COUNTERS_FILE).exists()


@pytest.mark.parametrize(
    ("routing", "expected"),
    [
        (
            Routing(outputs=3),
            {0: ["North", "West", "north"], 1: ["South"], 2: ["East"]},
        ),
        (
            Routing({"North": 9, "West": -1}, default_route=5, outputs=8),
            {1: ["North"], 5: ["East", "South", "north"], 7: ["West"]},
        ),
    ],
)
def test_routes_map_to_files_modulo_output_count(spark, tmp_path, routing, expected):
    totals = [(region, 1, 1) for region in ("north", "West", "South", "North", "East")]
    write_report(
        create_small_dataframe(spark, totals, REGION_TOTALS_SCHEMA),
        str(tmp_path),
        routing,
        keep_empty=False,
    )
    expected_by_file = {
        f"part-r-0000{index}": regions for index, regions in expected.items()
    }
    assert regions_by_file(tmp_path) == expected_by_file


def test_report_round_trips_with_averages_rounded_half_up(spark, tmp_path):
    rng = Random(2)
    totals = [
        (f"r\t{i}", rng.getrandbits(rng.choice([9, 63])), 200) for i in range(500)
    ]
    totals += [
        ("North", 10207035327, 4001463),
        ("South", 2**63 - 1, 1),
        ("East", 1, 2**63 - 1),
    ]
    write_report(
        create_small_dataframe(spark, totals, REGION_TOTALS_SCHEMA), str(tmp_path)
    )

    def format_average(total, count):
        hundredths = int(Fraction(100 * total, count) + Fraction(1, 2))
        return f"{hundredths // 100}.{hundredths % 100:02}"

    columns = ["region", "total_visitors", "store_count", "printed_average"]
    report_df = read_report(spark, str(tmp_path)).select(*columns)
    assert sorted_rows(report_df) == sorted(
        (*row, format_average(*row[1:])) for row in totals
    )
    single_file_df = read_report(spark, f"{tmp_path}/part-r-00002").select(
        "file_index", "region"
    )
    assert sorted_rows(single_file_df) == [(2, "East")]


def test_large_totals_are_written_with_full_precision(spark, tmp_path):
    # Metrics from a generated feed of 16 million records: (total, record count, formatted average).
    region_metrics = {
        "North": (10207035327, 4001463, "2550.83"),
        "South": (10204246197, 4001265, "2550.26"),
        "East": (10199796501, 3999090, "2550.53"),
        "West": (10192357382, 3998182, "2549.25"),
    }
    totals = [
        (region, total, count) for region, (total, count, _) in region_metrics.items()
    ]
    write_report(
        create_small_dataframe(spark, totals, REGION_TOTALS_SCHEMA), str(tmp_path)
    )
    assert list(read_visible_files(tmp_path).values()) == [
        f"{region}\tTotal Visitors: {total}\tStores: {count}\tAverage Daily Visitors: {average}\n"
        for region, (total, count, average) in region_metrics.items()
    ]


def test_reads_mixed_compressed_and_uncompressed_files(spark, tmp_path):
    first_half, second_half = EIGHT_STORES_FEED.split("S005")
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(first_half.encode()))
    (tmp_path / "b.csv").write_text(f"S005{second_half}")
    run_report_job(spark, f"{tmp_path}/*.csv*", f"{tmp_path}/report")
    assert read_visible_files(tmp_path / "report") == EIGHT_STORES_REPORT


def test_preserves_leading_byte_order_mark_in_region(spark, tmp_path):
    region = "\N{ZERO WIDTH NO-BREAK SPACE}North"
    write_report(
        create_small_dataframe(spark, [(region, 0, 0)], REGION_TOTALS_SCHEMA),
        str(tmp_path),
    )
    report_df = read_report(spark, str(tmp_path)).select("region", "printed_average")
    assert sorted_rows(report_df) == [(region, "0.00")]


def test_salting_or_repartitioning_by_route_preserves_aggregates(spark):
    records_df = get_accepted_lines(generate_feed(spark, 5000))
    routed_df = FIXED_ROUTING.assign(records_df).repartitionById(4, "route")
    expected = sorted_rows(aggregate_by_region(records_df))
    assert [
        row[:3] for row in sorted_rows(aggregate_by_region_salted(records_df, 7))
    ] == expected
    assert sorted_rows(aggregate_by_region(routed_df)) == expected


def test_rejects_output_dir_inside_input_dir(spark, stores_file, tmp_path):
    with pytest.raises(ValueError, match="for a delivery"):
        run_report_job(spark, str(tmp_path), f"{tmp_path}/reports/today")


def test_input_dir_without_files_fails_and_preserves_previous_report(
    spark, stores_file, tmp_path, caplog
):
    for previous_runs in range(2):
        run_report_job(spark, str(stores_file), f"{tmp_path}/report")
        assert caplog.text.count("Replacing the existing output") == previous_runs
    (tmp_path / "in/relay").mkdir(parents=True)
    with pytest.raises(FileNotFoundError):
        run_report_job(spark, f"{tmp_path}/in", f"{tmp_path}/report")
    assert read_visible_files(tmp_path / "report") == EIGHT_STORES_REPORT


def test_rejects_include_source_lineage(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path, {"feed_lines": [(70, 7, 3, "relay", DAY, ARRIVAL_TIME, "bad")]}
    )
    job.job_counters(spark, tables_dir, f"{tmp_path}/counted")
    (reject,) = spark.read.parquet(f"{tmp_path}/counted/{job.REJECTS_TABLE}").collect()
    assert (reject.line_id, reject.file_id, reject.line_no) == (70, 7, 3)

    job.region_report_job(spark, tables_dir, f"{tmp_path}/exported")
    (reject,) = spark.read.parquet(
        f"{tmp_path}/exported/report/{job.REJECTS_TABLE}"
    ).collect()
    assert spark.read.text(reject.source_file).collect() == [("bad",)]


def test_report_line_numbers_are_sequential_across_input_splits(spark, tmp_path):
    totals = [(f"\ufeff{i:03}", i, 1) for i in range(1, 200)]
    write_report(
        create_small_dataframe(spark, totals, REGION_TOTALS_SCHEMA), str(tmp_path)
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "999"}):
        actual = sorted_rows(
            read_report(spark, str(tmp_path)).select("region", "line_no")
        )
    assert actual == [row[:2] for row in totals]
