"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from feedmetrics.operators.percentiles import exact_percentiles
from feedmetrics.operators.validation import filter_valid_records
from feedmetrics.plans.feeds.sizing import feed_profile, assign_output_files
from feedmetrics.plans.ingest.loading import read_one_region
from feedmetrics.plans.quality.lines import reject_breakdown
from feedmetrics.plans.quality.regions import unknown_regions
from feedmetrics.plans.quality.resends import redundant_files
from feedmetrics.plans.report.job import describe_report
from feedmetrics.plans.report.metrics import (
    configured_feed_metrics,
    deduplicated_region_metrics,
    compute_region_metrics,
)
from feedmetrics.plans.routes.loads import route_loads, sampled_route_loads
from feedmetrics.plans.statistics.trend import region_daily_trend
from feedmetrics.plans.stores.comparisons import top_stores
from feedmetrics.session import overridden
from feedmetrics.sources.tables import read_accepted, read_table
from tests.support import physical_plan


@pytest.fixture(autouse=True)
def full_static_plans(spark):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with overridden(spark, settings):
        yield


def metrics(spark, data_dir):
    return compute_region_metrics(read_accepted(spark, data_dir))


def plan_before_first_shuffle(df):
    return physical_plan(df).rpartition("Exchange")[2]


def test_metrics_read_one_column_and_shuffle_only_partial_sums(spark, data_dir):
    metrics_df = metrics(spark, data_dir)
    assert physical_plan(metrics_df).count("Exchange") == 1
    assert "partial_sum(visitors" in plan_before_first_shuffle(metrics_df)
    assert "ReadSchema: struct<line:string>" in plan_before_first_shuffle(metrics_df)


@pytest.mark.parametrize(
    "query",
    [
        metrics,
        configured_feed_metrics,
        deduplicated_region_metrics,
        redundant_files,
        reject_breakdown,
        route_loads,
        top_stores,
        unknown_regions,
    ],
)
def test_lines_are_parsed_once_without_python_udfs(spark, data_dir, query):
    plan = physical_plan(query(spark, data_dir))
    assert plan.count("split(line") == 1
    assert "Python" not in plan


def test_top_stores_applies_partial_window_limit_before_region_shuffle(spark, data_dir):
    plan = physical_plan(top_stores(spark, data_dir))
    assert re.search(
        r"hashpartitioning\(region#\d+, \d+\).*\n.*WindowGroupLimit.*Partial", plan
    )


def test_percentiles_scan_input_once(spark, data_dir):
    records_df = filter_valid_records(
        read_table(spark, data_dir, "store_records")
    ).distinct()
    visits_df = records_df.withColumn("day", F.weekday("business_date"))
    medians_df = exact_percentiles(
        visits_df, ["store_id", "day"], "visitors", {"median": 50}
    )
    assert physical_plan(medians_df).count("FileScan") == 1


def test_feed_profile_scans_input_once(spark, data_dir):
    assert physical_plan(feed_profile(spark, data_dir)).count("FileScan") == 1


def test_lines_are_sampled_before_parsing(spark, data_dir):
    plan = physical_plan(sampled_route_loads(spark, data_dir))
    assert plan.rindex("split(line") < plan.index("Sample")


def test_record_validation_filters_are_pushed_down_to_scan(spark, data_dir):
    plan = physical_plan(region_daily_trend(spark, data_dir))
    assert "GreaterThanOrEqual(visitors,0)" in plan.partition("PushedFilters")[2]


def test_read_one_region_uses_partition_pruning(spark, data_dir):
    plan = physical_plan(read_one_region(spark, data_dir))
    assert re.search(r"PartitionFilters: \[[^]]*region_group#\d+ = North", plan)


def test_assign_output_files_does_not_shuffle_lines(spark, data_dir):
    assigned_df, _ = assign_output_files(
        read_table(spark, data_dir, "feed_lines"), 8, 10**6
    )
    plan_nodes = re.findall(r"\w*Exchange|FileScan", physical_plan(assigned_df))
    assert plan_nodes == ["FileScan", "BroadcastExchange"]


def test_report_reconciliation_shuffles_only_partial_sums(spark, tmp_path):
    (tmp_path / "part-r-00000").touch()
    plan = physical_plan(describe_report(spark, str(tmp_path)))
    assert "Window" not in plan and plan.count("Exchange") == 1
    assert "partial_sum" in plan.partition("Exchange")[2]
