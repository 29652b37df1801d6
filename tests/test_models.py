"""Test fitted models and iterative algorithms against brute-force results and held-out data."""

from collections import defaultdict
from datetime import timedelta
from fractions import Fraction
from random import Random
from statistics import median_low

import numpy as np
import pytest

from feedmetrics.plans.models.forecast import backtest, visitor_forecast
from feedmetrics.plans.models.revenue import estimate_missing_revenue
from feedmetrics.plans.models.segments import (
    cluster_profiles,
    store_segments,
    build_weekly_profiles,
)
from feedmetrics.plans.routes.balancing import plan_allocations
from feedmetrics.plans.statistics.clipping import compute_sigma_clipped_averages
from feedmetrics.session import overridden
from feedmetrics.sources.tables import create_small_dataframe
from tests.support import (
    ARRIVAL_TIME,
    DAY,
    assert_same_rows,
    connect_duckdb,
    sorted_rows,
    table,
)


def query_daily_visits(data_dir):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(
            """SELECT DISTINCT record_id, store_id, business_date, visitors FROM store_records
               WHERE COLUMNS('store_id|region|business_date') IS NOT NULL AND visitors >= 0"""
        ).fetchall()


def make_visit_records(spark, visits):
    """Build a `store_records` DataFrame from (store, day offset, visitors) tuples."""
    rows = [
        (
            i,
            store,
            "North",
            visitors,
            None,
            None,
            DAY + timedelta(days=offset),
            ARRIVAL_TIME,
        )
        for i, (store, offset, visitors) in enumerate(visits)
    ]
    return table(spark, "store_records", rows)


def test_forecast_outperforms_store_median_on_held_out_days(spark, data_dir):
    visits = query_daily_visits(data_dir)
    last_training_day = max(visit[2] for visit in visits) - timedelta(days=14)
    history = defaultdict(list)
    for _, store, day, visitors in visits:
        if day <= last_training_day:
            history[store].append(visitors)
    held_out = [
        visit
        for visit in visits
        if visit[2] > last_training_day and visit[1] in history
    ]

    rows = visitor_forecast(spark, data_dir).collect()
    expected = [(*visit, median_low(history[visit[1]])) for visit in held_out]
    assert_same_rows([row[:5] for row in rows], expected)
    assert all(0 <= row.predicted_visitors < float("inf") for row in rows)
    error = median_low(abs(row.visitors - row.predicted_visitors) for row in rows)
    assert error <= 0.8 * median_low(
        abs(row.visitors - row.baseline_visitors) for row in rows
    )


@pytest.mark.parametrize("held_out_visitors", [0, 10**12])
def test_forecast_has_no_data_leakage_from_held_out_days(spark, held_out_visitors):
    training = [
        ("S1", 0, 10),
        ("S1", 1, 30),
        ("S1", 8, 30),
        ("S1", 2, -1),
        (None, 0, 1),
    ]
    held_out = [
        (store, day, held_out_visitors)
        for store in ("S1", "new")
        for day in (9, 21, 22)
    ]
    forecasts_df = backtest(make_visit_records(spark, training + held_out))
    actual_df = forecasts_df.select(
        "record_id", "baseline_visitors", "predicted_visitors"
    )
    assert sorted_rows(actual_df) == [(5, 30, 30.0), (6, 30, 10.0), (7, 30, 30.0)]


def test_segments_explain_at_least_75_percent_of_variance(spark, data_dir):
    weeks = defaultdict(lambda: [[] for _ in range(7)])
    for _, store, day, visitors in query_daily_visits(data_dir):
        weeks[store][day.weekday()].append(visitors)
    medians = {
        store: [*map(median_low, week)] for store, week in weeks.items() if all(week)
    }
    profiles = {
        store: np.divide(week, sum(week))
        for store, week in medians.items()
        if sum(week)
    }

    rows = store_segments(spark, data_dir).collect()
    assert sorted(row.store_id for row in rows) == sorted(profiles)
    points = np.array([profiles[row.store_id] for row in rows])
    segments = np.array([row.segment_no for row in rows])
    centers = np.array(
        [points[segments == segment_no].mean(axis=0) for segment_no in range(4)]
    )
    distances = np.linalg.norm(points - centers[segments], axis=1)
    assert [row.center_distance for row in rows] == pytest.approx(distances)
    assert [row.weekend_share for row in rows] == pytest.approx(
        points[:, 5:].sum(axis=1)
    )
    assert (distances**2).sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 4


def test_identical_profiles_share_segment_and_partial_weeks_are_excluded(spark):
    weeks = {
        "small": range(7),
        "large": range(0, 70, 10),
        "closed": [0] * 7,
        "partial": [1] * 6,
    }
    visits = [
        (store, *visit) for store, week in weeks.items() for visit in enumerate(week)
    ]
    large, small = sorted(
        cluster_profiles(
            build_weekly_profiles(make_visit_records(spark, visits))
        ).collect()
    )
    assert (large.store_id, small.store_id) == ("large", "small")
    assert large[1:] == small[1:]
    assert large.center_distance == 0


@pytest.mark.parametrize("query", [visitor_forecast, store_segments])
def test_models_return_no_rows_for_empty_input(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_revenue_rate_is_smallest_rate_minimising_absolute_error(spark):
    rng = Random(5)
    points_by_region = {
        f"R{i}": [
            (1, 2),
            *((rng.randint(0, 4), rng.randint(0, 9)) for _ in range(i % 6)),
        ]
        for i in range(60)
    }
    samples = [
        (region, *point)
        for region, points in points_by_region.items()
        for point in points
    ]
    rows = [
        (i, "S1", *sample, None, DAY, ARRIVAL_TIME) for i, sample in enumerate(samples)
    ]

    def fit_brute_force(points):
        rates = {
            Fraction(revenue, visitors) for visitors, revenue in points if visitors
        }
        error, rate = min(
            (sum(abs(y - rate * x) for x, y in points), rate) for rate in rates
        )
        return float(rate), float(error / len(points))

    fitted_df = estimate_missing_revenue(
        table(spark, "store_records", rows + rows[:20])
    )
    assert_same_rows(
        fitted_df.select("region", "revenue_rate", "mean_abs_error"),
        [
            (region, *fit_brute_force(points))
            for region, points in points_by_region.items()
        ],
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_sigma_clipping_matches_exact_arithmetic(spark, ansi):
    values_by_region = {
        "alone": [7],
        "just beyond the limit": [3] * 17 + [1000],
        "several passes": [*range(100), 10**3, 10**5, 10**7, 10**18],
        "large and close": [0, *(10**15 + i % 3 for i in range(60)), 10**15 + 50],
        "two of the largest glitch": [500] * 100 + [2**63 - 1] * 2,
        "all near the largest": [*(2**63 - 1 - i % 3 for i in range(60)), 2**63 - 50],
        "both extremes": [0, 2**63 - 1] * 40,
        "around a power of two": [*(2**62 - 1 + i % 3 for i in range(60)), 2**62 + 9],
        **{
            f"on the limit {outlier}": [3] * 16 + [outlier]
            for outlier in (0, 4, 10, 977, 10**18 + 7)
        },
        "largest on the limit": [3] * 16 + [2**63 - 1],
    }

    def sigma_clip(values):
        retained, passes = values, 0
        while True:
            mean = Fraction(sum(retained), len(retained))
            variance = sum((value - mean) ** 2 for value in retained) / len(retained)
            inliers = [
                value for value in retained if (value - mean) ** 2 <= 16 * variance
            ]
            if inliers == retained:
                return len(values), len(retained), float(mean), max(retained), passes
            retained, passes = inliers, passes + 1

    rows = [
        (region, value)
        for region, values in values_by_region.items()
        for value in values
    ]
    with overridden(spark, {"spark.sql.ansi.enabled": ansi}):
        clipped_df = compute_sigma_clipped_averages(
            create_small_dataframe(spark, rows, "region string, visitors bigint")
        )
        assert_same_rows(
            clipped_df,
            [
                (region, *sigma_clip(values))
                for region, values in values_by_region.items()
            ],
        )


@pytest.mark.parametrize("outputs", [1, 2, 4, 7])
def test_allocations_match_sequential_greedy_assignment(outputs):
    rng = Random(outputs)
    for _ in range(200):
        n_sizes = rng.randint(0, 6)
        counts_by_size = {
            rng.randint(1, 40): rng.choice([1, 2, 30]) for _ in range(n_sizes)
        }
        loads, routes = [0] * outputs, []
        for size in sorted(counts_by_size, reverse=True):
            for _ in range(counts_by_size[size]):
                routes.append(loads.index(min(loads)))
                loads[routes[-1]] += size

        allocations, planned_loads = plan_allocations(counts_by_size.items(), outputs)
        planned_routes = {
            rank: allocation.routes[(rank - allocation.first) % len(allocation.routes)]
            for allocation in allocations
            for rank in range(allocation.first, allocation.last + 1)
        }
        assert (planned_routes, planned_loads) == (dict(enumerate(routes, 1)), loads)
