"""Tests for CLI commands, their output and their exit codes."""

import subprocess
import sys
from pathlib import Path

import pytest

import feedmetrics
from feedmetrics.catalog import QUERIES
from feedmetrics.cli import main
from feedmetrics.plans.report.job import Counters, read_counters
from feedmetrics.session import build_session, overridden
from feedmetrics.sources.generator import HEADER
from tests.support import ARRIVAL_TIME, DAY, line, read_visible_files, write_tables

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def small_data_dir(tmp_path):
    regions = ["North", "North", "North", "Central", "Central", "East"]
    lines = [line(region=region) for region in regions]
    rows = [(i, 1, i, "relay", DAY, ARRIVAL_TIME, text) for i, text in enumerate(lines)]
    return write_tables(tmp_path / "tables", {"feed_lines": rows})


def test_missing_path_argument_prints_usage_and_fails():
    command = [sys.executable, "-m", "feedmetrics", "report", "only-input"]
    project_root = Path(feedmetrics.__file__).parents[1]
    result = subprocess.run(
        command, capture_output=True, text=True, cwd=project_root, timeout=120
    )
    assert result.returncode == 1
    assert result.stderr.startswith("usage: feedmetrics report")


def test_failed_job_preserves_existing_report(tmp_path):
    (tmp_path / "report").mkdir()
    (tmp_path / "report/part-r-00000").write_text("earlier")
    assert main(["report", f"{tmp_path}/nowhere", f"{tmp_path}/report"]) == 1
    assert read_visible_files(tmp_path / "report") == {"part-r-00000": "earlier"}


def test_batch_and_streaming_reports_match_on_generated_feed(tmp_path, capsys):
    assert main(["generate", f"{tmp_path}/feed", "--stores", "500"]) == 0
    assert main(["report", f"{tmp_path}/feed", f"{tmp_path}/report"]) == 0
    stdout = capsys.readouterr().out
    assert f"Report written to {tmp_path}/report\n" in stdout
    assert "part-r-00002: East\n" in stdout
    assert "records_processed: 500\nrecords_skipped: 0\nrecords_ignored: 1\n" in stdout

    assert main(["watch", f"{tmp_path}/feed", f"{tmp_path}/stream"]) == 0
    assert read_visible_files(tmp_path / "stream/report") == read_visible_files(
        tmp_path / "report"
    )


def test_batch_and_resumed_stream_counters_match_on_flat_and_nested_files(
    spark, tmp_path
):
    # The malformed lines are synthetic test data.
    edge_cases = [
        "",
        HEADER,
        "S1,North,5",
        line(visitors=-1),
        line(visitors="x"),
        line(region="Central"),
    ]
    (tmp_path / "in/relay/day=1").mkdir(parents=True)
    for n_files, name in enumerate(["a.csv", "relay/b.csv", "relay/day=1/c.csv"], 1):
        (tmp_path / "in" / name).write_text("\n".join([*edge_cases, line()]))
        assert main(["report", f"{tmp_path}/in", f"{tmp_path}/report"]) == 0
        assert main(["watch", f"{tmp_path}/in", f"{tmp_path}/stream"]) == 0
        expected = Counters(
            7 * n_files, 2 * n_files, 3 * n_files, 2 * n_files, n_files, 2, 2 * n_files
        )
        assert read_counters(spark, f"{tmp_path}/report") == expected
        assert read_counters(spark, f"{tmp_path}/stream/report") == expected

    rejects_df = spark.read.parquet(f"{tmp_path}/report/_audit/rejects")
    quarantine_df = spark.read.parquet(f"{tmp_path}/stream/quarantine").drop("batch")
    assert sorted(quarantine_df.collect()) == sorted(rejects_df.collect())


def test_session_defaults_do_not_override_user_config(spark):
    with overridden(spark, {"spark.sql.files.openCostInBytes": "123"}):
        assert (
            build_session("again").conf.get("spark.sql.files.openCostInBytes") == "123"
        )


def test_report_uses_planned_route_table(small_data_dir, tmp_path):
    plan_dir = f"{tmp_path}/plan"
    assert (
        main(
            [
                "run",
                "balanced_route_plan",
                small_data_dir,
                plan_dir,
                "--set",
                "outputs=2",
            ]
        )
        == 0
    )
    (tmp_path / "feed.txt").write_text(line(region="Central"))
    options = [
        "--routes",
        f"{plan_dir}/stored",
        "--outputs",
        "2",
        "--measure-field",
        "4",
    ]
    assert main(["report", f"{tmp_path}/feed.txt", f"{tmp_path}/report", *options]) == 0
    assert read_visible_files(tmp_path / "report") == {
        "part-r-00000": "",
        "part-r-00001": "Central\tTotal Visitors: 25\tStores: 1\tAverage Daily Visitors: 25.00\n",
    }


def test_query_accepts_command_line_parameters(spark, small_data_dir, tmp_path):
    command = ["run", "read_one_region", small_data_dir, f"{tmp_path}/out", "--set"]
    assert main([*command, "region=Central"]) == 0
    assert spark.read.parquet(f"{tmp_path}/out/result").count() == 2
    assert main([*command, "colour=red"]) == 1


def test_every_query_is_listed_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        row.split(": ", 1) for row in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys()


def test_every_query_is_documented():
    guide = (Path(feedmetrics.__file__).parents[1] / "docs/jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"| `{name}`" not in guide] == []
