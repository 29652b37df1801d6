from collections import Counter
from math import inf, nan

import duckdb
import numpy as np

from feedmetrics.llm.embedding_dedup import (
    VECTOR_GROUPS_SQL,
    embedding_dedup,
    cluster_similar_vectors,
)
from feedmetrics.llm.projections import ProjectionSearchConfig
from feedmetrics.llm.staging import staging
from feedmetrics.llm.tables import read_corpus_table
from feedmetrics.llm.vectors import find_cross_group_edges
from feedmetrics.sources.tables import create_small_dataframe
from feedmetrics.sources.workspace import distribute_package
from tests.llm.support import collect_by_id, with_dirty_data, find_connected_components


def make_embeddings(spark, embeddings, labels):
    rows = [
        (vec_id, *row)
        for vec_id, row in enumerate(zip(embeddings, labels, strict=True))
    ]
    return create_small_dataframe(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    )


def collect_components(result):
    return collect_by_id(result, "n_links", "component_id", "kept", key="vec_id")


def brute_force_components(matrix, labels):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & np.equal.outer(labels, labels)
    roots = find_connected_components(range(len(matrix)), lambda i, j: adjacency[i, j])
    return {
        vec_id: (adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in enumerate(roots)
    }


def run_reference_sql(embeddings):
    with duckdb.connect() as connection:
        connection.register("embeddings", embeddings.toArrow())
        return {row[0]: row[1:] for row in connection.sql(VECTOR_GROUPS_SQL).fetchall()}


def test_handles_edge_case_vectors_null_labels_and_dirty_rows(spark):
    connected = [[1.0, 0.0], [1.0, 0.0], [1e300, 3.9e299], [1e-300, 9e-301]]
    isolated = [[1.0, -0.4], [1.0, 0.0, 0.0]]
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 0.0]]
    embeddings = [*connected, *isolated, *invalid * 2, *[[1.0, 0.0]] * 3]
    labels = [1] * (len(embeddings) - 3) + [2, None, None]
    df = with_dirty_data(make_embeddings(spark, embeddings, labels), "vec_id")
    assert collect_components(cluster_similar_vectors(df)) == {
        0: (2, 0, True),
        1: (2, 0, False),
        2: (3, 0, False),
        3: (1, 0, False),
        **{vec_id: (0, vec_id, True) for vec_id in range(4, len(embeddings))},
    }


def test_small_windows_count_each_edge_exactly_once(spark, as_if_large):
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((500, 32))
    neighbors = np.repeat(centroids[:203], [12, 12, 25] + [1] * 200, axis=0)
    neighbors += rng.uniform(0.05, 0.45, (len(neighbors), 1)) * rng.standard_normal(
        neighbors.shape
    )
    matrix = rng.permutation(
        np.concatenate([centroids, neighbors, np.tile(centroids[0], (300, 1))])
    )
    labels = (matrix[:, 0] > 1).astype(int)

    config = ProjectionSearchConfig(window=16)
    actual = collect_components(
        cluster_similar_vectors(
            make_embeddings(spark, matrix.tolist(), labels.tolist()), config
        )
    )
    assert actual == brute_force_components(matrix, labels)


def test_finds_all_edges_in_clusters_much_larger_than_window(spark, as_if_large):
    rng = np.random.default_rng(2)
    dense_cluster = 1 + 0.05 * rng.standard_normal((300, 16))
    cluster_with_outliers = -1 + rng.uniform(0.02, 0.3, (400, 1)) * rng.standard_normal(
        (400, 16)
    )
    matrix = np.concatenate(
        [dense_cluster, cluster_with_outliers, cluster_with_outliers[:100]]
    )
    df = make_embeddings(spark, matrix.tolist(), [0] * 800)
    actual = collect_components(
        cluster_similar_vectors(df, ProjectionSearchConfig(window=16))
    )
    assert actual == brute_force_components(matrix, [0] * 800)


def test_bridge_edges_merge_clusters_much_larger_than_window(spark):
    # Four dense clusters lie on a circle, with adjacent ones just below the similarity threshold.
    # Shifting two pairs of vectors toward each other adds bridge edges that connect the first three.
    rng = np.random.default_rng(5)
    angles = np.repeat(np.arange(4) * (np.arccos(0.93) + 0.002), 300)
    angles[[150, 450, 451, 750]] += [0.0012, -0.0012, 0.0012, -0.0012]
    noise = 1e-4 * rng.standard_normal((1200, 14))
    clusters = np.column_stack([np.cos(angles), np.sin(angles), noise])
    matrix = np.concatenate([clusters, clusters[[150, 150]], clusters[300:600]])
    labels = [0] * 1202 + [1] * 300
    df = make_embeddings(spark, matrix.tolist(), labels)
    actual = collect_components(
        cluster_similar_vectors(df, ProjectionSearchConfig(window=16))
    )
    assert sorted(vec_id for vec_id, (*_, is_kept) in actual.items() if is_kept) == [
        0,
        900,
        1202,
    ]
    assert actual == brute_force_components(matrix, labels)


def test_cross_group_edges_are_counted_once_across_tiles(spark, as_if_large):
    # The last group's vectors sum to zero, so its centroid has no direction.
    rng = np.random.default_rng(6)
    noisy_clusters = np.repeat(rng.standard_normal((12, 3)), 10, axis=0) + rng.normal(
        0, 0.2, (120, 3)
    )
    matrix = np.concatenate([noisy_clusters, np.eye(3), -np.eye(3)])
    roots = np.arange(126) // 10 * 10
    copy_counts = rng.integers(1, 4, 126)
    rows = [
        *zip(
            range(126), roots.tolist(), [0] * 126, matrix.tolist(), copy_counts.tolist()
        )
    ]
    schema = (
        "node bigint, root bigint, label int, embedding array<double>, copies bigint"
    )
    distribute_package(spark)
    with staging(spark, "groups") as tables:
        edges = find_cross_group_edges(
            create_small_dataframe(spark, rows, schema), ["label"], 0.93, 4, tables
        ).collect()

    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    actual, expected = Counter(), Counter()
    for edge in edges:
        actual[edge.node, edge.other] += edge.partners
    for i, j in np.argwhere(
        (unit_vectors @ unit_vectors.T >= 0.93) & (roots[:, None] != roots)
    ):
        expected[i, roots[j]] += copy_counts[j]
    assert actual == expected
    assert any(other_root == 120 for _, other_root in actual)


def test_finds_all_edges_in_label_groups_near_window_size(spark, as_if_large):
    rng = np.random.default_rng(3)
    labels = np.repeat(np.arange(21), [1, 2, 15, 16, 17] * 4 + [90])
    matrix = 1 + 0.3 * rng.standard_normal((len(labels), 16))
    df = make_embeddings(spark, matrix.tolist(), labels.tolist())
    actual = collect_components(
        cluster_similar_vectors(df, ProjectionSearchConfig(window=16))
    )
    assert actual == brute_force_components(matrix, labels)


def test_finds_all_edges_in_anisotropic_embeddings(spark):
    # Unrelated vectors have cosine similarity ~0.86. The larger label needs a second round of passes.
    rng = np.random.default_rng(4)
    base_vectors = 1 + 0.4 * rng.standard_normal((1400, 256))
    matrix = np.concatenate(
        [base_vectors, base_vectors[:200] + 0.39 * rng.standard_normal((200, 256))]
    )
    labels = (np.arange(len(matrix)) % 4 == 0).astype(int)
    df = make_embeddings(spark, matrix.tolist(), labels.tolist())
    actual = collect_components(
        cluster_similar_vectors(df, ProjectionSearchConfig(window=16))
    )
    assert actual == brute_force_components(matrix, labels)
    assert sum(not is_kept for *_, is_kept in actual.values()) > 150


def test_pass_count_grows_with_label_group_size():
    passes = [
        ProjectionSearchConfig().passes_for(size) for size in (0, 5000, 10**6, 10**9)
    ]
    assert passes[0] == passes[1] < passes[2] < passes[3] < 150


def test_empty_input_returns_no_rows(spark):
    assert cluster_similar_vectors(make_embeddings(spark, [], [])).collect() == []


def test_sample_embeddings_match_brute_force(spark, data_dir):
    rows = sorted(read_corpus_table(spark, data_dir, "embeddings").collect())
    expected = brute_force_components(
        np.array([row.embedding for row in rows]), [row.label for row in rows]
    )
    assert [row.vec_id for row in rows] == list(expected)
    assert collect_components(embedding_dedup(spark, data_dir)) == expected
    assert (
        run_reference_sql(read_corpus_table(spark, data_dir, "embeddings")) == expected
    )
