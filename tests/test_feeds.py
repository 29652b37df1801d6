"""Tests for generating, scaling up, splitting and importing feeds."""

import re
from collections import Counter, defaultdict
from itertools import cycle, islice

import pytest

from feedmetrics.plans.feeds import enlarging
from feedmetrics.plans.feeds.enlarging import repeat_lines, run_load_test
from feedmetrics.plans.feeds.imitating import synthetic_feed_job
from feedmetrics.plans.feeds.sizing import split_feed
from feedmetrics.plans.report.job import ReconciliationError
from feedmetrics.plans.report.metrics import region_metrics
from feedmetrics.session import overridden
from feedmetrics.sources.generator import HEADER, FEED_PRESETS, generate_feed
from feedmetrics.sources.numbered_files import describe_numbered_files
from feedmetrics.sources.text import write_feed
from tests.support import (
    ARRIVAL_TIME,
    DAY,
    expected_rows,
    feed,
    line,
    sorted_rows,
    table,
    read_visible_files,
)


def collect_generated_lines(spark, n_stores, **options):
    return [text for _, text in sorted_rows(generate_feed(spark, n_stores, **options))]


def test_varied_feed_samples_uniformly_from_its_ranges(spark):
    header, *lines = collect_generated_lines(spark, 60_000)
    stores, regions, visitors, revenues, dates = zip(
        *(text.split(",") for text in lines)
    )
    years, months, days = (
        set(map(int, part)) for part in zip(*(d.split("-") for d in dates))
    )

    assert header == HEADER
    assert list(stores) == [f"S{i:08}" for i in range(1, 60_001)]
    assert Counter(regions) == pytest.approx(
        dict.fromkeys(["North", "South", "East", "West"], 15_000), rel=0.04
    )
    assert (min(map(int, visitors)), max(map(int, visitors))) == (100, 5000)
    rates = {int(revenue) / int(count) for revenue, count in zip(revenues, visitors)}
    assert rates == {*range(4, 9)}
    assert (years, months, days) == (
        {*range(2018, 2024)},
        {*range(1, 13)},
        {*range(1, 29)},
    )


def test_plain_feed_has_fixed_rate_and_date_and_no_header(spark):
    for text in collect_generated_lines(spark, 200, recipe=FEED_PRESETS["plain"]):
        match = re.fullmatch(r"S\d{7},\w+,(\d+),(\d+),2020-01-01", text)
        visitors, revenue = map(int, match.groups())
        assert 100 <= visitors <= 2000
        assert revenue == 5 * visitors


def test_generated_line_depends_only_on_seed_and_store(spark):
    assert (
        collect_generated_lines(spark, 30, seed=1)
        == collect_generated_lines(spark, 1000, seed=1)[:31]
    )
    assert collect_generated_lines(spark, 30, seed=1) != collect_generated_lines(
        spark, 30, seed=2
    )


@pytest.mark.parametrize("target", [0, 3, 8, 20, 1600, 2405])
def test_repeat_lines_cycles_input_to_target_count(spark, target):
    lines = [line(store=f"S{i}") for i in range(7)] + [""]
    repeated_df = repeat_lines(feed(spark, lines), target)
    assert Counter(row.line for row in repeated_df.collect()) == Counter(
        islice(cycle(lines), target)
    )


def test_repeat_lines_rejects_empty_feed(spark):
    with pytest.raises(ValueError, match="cannot repeat"):
        repeat_lines(feed(spark, []), 5)


def test_load_test_detects_line_count_mismatch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(enlarging, "repeat_lines", lambda lines, target: lines)
    with pytest.raises(ReconciliationError, match="1 lines instead of 5"):
        run_load_test(
            feed(spark, [line()]), 5, f"{tmp_path}/feed", f"{tmp_path}/report"
        )


def test_write_feed_respects_lines_per_file(spark, tmp_path):
    write_feed(feed(spark, [line()] * 25).coalesce(1), str(tmp_path), lines_per_file=10)
    assert [text.count("\n") for text in read_visible_files(tmp_path).values()] == [
        10,
        10,
        5,
    ]


def test_split_feed_preserves_content_and_overwrites_existing_files(spark, tmp_path):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    lines = [f"{bom}first", "", " padded\t", "é\x00", bom, *map(str, range(5))]
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        split_feed(feed(spark, lines), str(tmp_path), pieces=10)
        split_feed(
            feed(spark, lines).repartition(3), str(tmp_path), pieces=2, max_lines=4
        )

    part_files = read_visible_files(tmp_path)
    assert [name[:11] for name in part_files] == [
        "part-00000-",
        "part-00001-",
        "part-00002-",
    ]
    assert "".join(part_files.values()) == "".join(f"{text}\n" for text in lines)
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "7"}):
        assert sorted_rows(describe_numbered_files(spark, str(tmp_path))) == [
            (0, 4, 23, lines[0], lines[3]),
            (1, 4, 10, bom, "2"),
            (2, 2, 4, "3", "4"),
        ]


@pytest.mark.parametrize("max_lines", [1, 3, 7])
def test_split_boundaries_are_exact_when_line_numbers_have_gaps(
    spark, tmp_path, max_lines
):
    line_numbers = [1, 2, 2, 9, 2**20 - 1, 2**20, 2**20 + 5, 2**40]
    positions = [
        (file_id, line_no) for file_id in (-5, 3, 2**50) for line_no in line_numbers
    ]
    rows = [
        (i, *pos, "relay", DAY, ARRIVAL_TIME, str(i)) for i, pos in enumerate(positions)
    ]
    split_feed(table(spark, "feed_lines", rows[::-1]), str(tmp_path), 1, max_lines)
    lines = [row[-1] for row in rows]
    expected = [
        lines[start : start + max_lines] for start in range(0, len(lines), max_lines)
    ]
    assert [
        content.split() for content in read_visible_files(tmp_path).values()
    ] == expected


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "empty_dir"])
def test_synthetic_feed_preserves_only_source_region_distribution(
    spark, request, tmp_path, tables
):
    input_dir = request.getfixturevalue(tables)
    metrics_df = synthetic_feed_job(spark, input_dir, str(tmp_path))

    visitors, seen_stores = defaultdict(list), set()
    for text in "".join(read_visible_files(tmp_path).values()).split("\n")[:-1]:
        store, region, count, _revenue, _opening_date = text.split(",")
        assert 100 <= int(count) <= 5000 and store not in seen_stores
        visitors[region].append(int(count))
        seen_stores.add(store)
    output_totals = sorted(
        (region, sum(counts), len(counts)) for region, counts in visitors.items()
    )
    assert [row[:3] for row in sorted_rows(metrics_df)] == output_totals
    source_counts = {row[0]: row[2] for row in expected_rows(region_metrics, input_dir)}
    assert {region: count for region, _, count in output_totals} == source_counts
