"""Tests for the utilities shared by document, line and vector deduplication."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from feedmetrics.llm.components import connected_components
from feedmetrics.llm.near_dedup import WordShingles
from feedmetrics.llm.rare_shingles import group_by_rare_shingles
from feedmetrics.llm.shingles import (
    ShingleBag,
    probability_jaccard,
    merge_similar_clusters,
)
from feedmetrics.llm.staging import staging
from feedmetrics.sources.tables import create_small_dataframe
from tests.llm.support import collect_by_id, find_connected_components, random_text


def random_bags(count, max_weight):
    rng = np.random.default_rng(max_weight)
    shingles = (
        np.flatnonzero(rng.random(14) < 0.75).astype(np.uint64) for _ in range(count)
    )
    return [
        ShingleBag(hashes, rng.integers(1, max_weight + 1, len(hashes)))
        for hashes in shingles
    ]


@pytest.mark.parametrize("most_weight", [1, 2, 9])
def test_probability_jaccard_matches_definition(most_weight):
    for left, right in combinations(random_bags(20, most_weight), 2):
        x, y = dict(zip(*left)), dict(zip(*right))
        expected = sum(
            1 / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in x | y)
            for i in x.keys() & y.keys()
        )
        assert probability_jaccard(left, right) == pytest.approx(expected)


@pytest.mark.parametrize(("most_weight", "threshold"), [(1, 0.9), (2, 0.8), (9, 0.75)])
def test_candidate_pruning_preserves_connected_components(most_weight, threshold):
    bags = random_bags(80, most_weight)
    expected = find_connected_components(
        bags, lambda a, b: probability_jaccard(a, b) >= threshold - 1e-12
    )
    assert 1 < len(set(expected)) < 80
    assert (
        merge_similar_clusters(bags, np.arange(80), 80, threshold).tolist() == expected
    )


def test_rare_shingles_group_only_near_duplicates_among_templated_texts(spark):
    rng = Random(2)
    template = random_text(rng, 90)
    texts = [f"{template} {random_text(rng, 15)}" for _ in range(300)]
    texts.append(f"{texts[7]} again")
    texts_df = create_small_dataframe(
        spark, [*enumerate(texts)], "node bigint, text string"
    )
    with staging(spark, "test") as tables:
        groups = group_by_rare_shingles(
            texts_df, WordShingles().bags, 0.8, tables
        ).collect()
    assert sorted(groups) == [(7, 7), (7, 300)]


def test_connected_components_merge_across_tasks(spark, as_if_large):
    rng = Random(1)
    shuffled_path = rng.sample(range(300), 300)
    ascending_path = range(300, 500)
    edges = [
        pair for path in (shuffled_path, ascending_path) for pair in zip(path, path[1:])
    ]
    edges += [(2**63 - 1, leaf) for leaf in range(-100, 0)] + [
        (7, 7),
        (900, 900),
        *edges[:20],
    ]
    edges_df = create_small_dataframe(
        spark, rng.sample(edges, len(edges)), "node bigint, other bigint"
    )
    with staging(spark, "test") as tables:
        roots = collect_by_id(
            connected_components(edges_df, tables, links_per_task=150),
            "root",
            key="node",
        )
    assert roots == {
        **dict.fromkeys(range(1, 300), 0),
        **dict.fromkeys(range(301, 500), 300),
        **dict.fromkeys([*range(-99, 0), 2**63 - 1], -100),
    }
