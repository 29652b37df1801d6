"""Check sketch and sampling estimates against exact results, within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import product
from math import sqrt
from random import Random

import pytest

from feedmetrics.catalog import load_expected_sql
from feedmetrics.operators.routing import KNOWN_ROUTES
from feedmetrics.plans.ingest.loading import load_store_table
from feedmetrics.plans.routes.loads import sampled_route_loads
from feedmetrics.plans.statistics import sketches
from feedmetrics.session import overridden
from tests.support import ARRIVAL_TIME, DAY, connect_duckdb, line, write_tables


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write data exceeding sketch capacity, with stores above and below the hot-key threshold."""
    rng = Random(4)
    stores = ["flood"] * 40_000 + ["just hot"] * 600 + ["not quite"] * 479
    stores += [f"S{i}" for i in range(120_000 - len(stores))]
    rng.shuffle(stores)
    rows = [
        (i, 1, i, "relay", DAY, ARRIVAL_TIME, line(store, visitors=rng.getrandbits(63)))
        for i, store in enumerate(stores)
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), {"feed_lines": rows})


@pytest.fixture(
    scope="module", params=["data_dir", "awkward_dir", "crowded_dir", "empty_dir"]
)
def tables(spark, request):
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "512k"}):
        yield request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def records(tables):
    """Return (feed_date, store_id, region, visitors) for every accepted line."""
    with connect_duckdb(tables) as connection:
        accepted = connection.sql(load_expected_sql(load_store_table))
        return accepted.select("feed_date, store_id, region, visitors").fetchall()


def test_approx_distinct_stores_are_within_five_percent(spark, tables, records):
    groups = defaultdict(list)
    for day, store, region, _ in records:
        groups["ALL", None, None].append(store)
        groups["REGION", region, None].append(store)
        if day:
            groups["MONTH", region, day.replace(day=1)].append(store)

    rows = sketches.approx_distinct_stores(spark, tables).collect()
    assert Counter(row[:3] for row in rows) == Counter(groups.keys())
    for row in rows:
        stores = groups[row[:3]]
        assert row.record_count == len(stores)
        assert row.approx_stores == pytest.approx(len(set(stores)), rel=0.05, abs=2)


def test_approx_quantiles_are_observed_values_within_rank_error_bound(
    spark, tables, records
):
    sorted_visitors = defaultdict(list)
    for *_, region, visitors in sorted(records, key=lambda record: record[-1]):
        sorted_visitors[region].append(visitors)

    rows = sorted(sketches.approx_visitor_quantiles(spark, tables).collect())
    assert [row[:2] for row in rows] == list(
        product(sorted(sorted_visitors), (50, 90, 99))
    )
    assert rows == sorted(rows, key=lambda row: (row.region, row.approx_visitors))
    for region, percentile, count, estimate in rows:
        values = sorted_visitors[region]
        tolerance = count / 1000 + 1
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        assert count == len(values)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= percentile * count / 100 <= max_rank + tolerance


def test_approx_hot_stores_finds_all_heavy_hitters_without_false_positives(
    spark, tables, records
):
    counts = Counter(record[1] for record in records)
    total = len(records)
    rows = sketches.approx_hot_stores(spark, tables).collect()
    hot_stores = {row.store_id for row in rows}
    assert len(hot_stores) == len(rows)
    assert hot_stores >= {
        store for store, count in counts.items() if count >= 0.005 * total
    }
    for store, estimate, total_records in rows:
        assert counts[store] >= 0.004 * total
        assert abs(estimate - counts[store]) <= 0.001 * total
        assert total_records == total


def test_sampled_loads_are_within_five_standard_errors(spark, tables, records):
    exact_loads = Counter(KNOWN_ROUTES.get(record[2], 0) for record in records)
    rows = sorted(sampled_route_loads(spark, tables).collect())
    assert [row.route for row in rows] == [0, 1, 2, 3]
    for route, sample_count, estimate in rows:
        assert estimate == 10 * sample_count
        assert abs(estimate - exact_loads[route]) <= 15 * sqrt(exact_loads[route]) + 20
