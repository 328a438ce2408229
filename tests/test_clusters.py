"""Tests that compare clustering results with brute-force, all-pairs reference implementations."""

import numpy as np
import pytest
from picmill.learning.components import connected_components
from picmill.learning.density import density_clusters
from picmill.queries import dataset
from picmill.runtime import checkpoint, save_scratch, session_settings
from tests.support.compare import collect_rows


def collect_ordered_columns(result_df, paths, *columns):
    rows = sorted(collect_rows(result_df), key=lambda row: row["path"])
    assert [row["path"] for row in rows] == paths
    return [np.array([row[column] for row in rows], object) for column in columns]


def find_connected_components(adjacency):
    """Label each node with the smallest node ID in its connected component."""
    labels = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if labels[start] < 0 else []
        while len(frontier):
            labels[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def compute_converged_kmeans_cost(matrix, seed, num_clusters=20):
    centroids = np.random.default_rng(seed).choice(matrix, num_clusters, replace=False)
    labels = None
    while not np.array_equal(
        labels, labels := ((centroids**2).sum(1) - 2 * matrix @ centroids.T).argmin(1)
    ):
        for label in set(labels):
            centroids[label] = matrix[labels == label].mean(axis=0)
    return ((matrix - centroids[labels]) ** 2).sum()


def check_themes_and_get_cost(result_df, paths, matrix, num_clusters):
    labels, distances = collect_ordered_columns(
        result_df, paths, "cluster_id", "distance"
    )
    assert set(labels) == set(range(num_clusters))
    centroids = [matrix[labels == label].mean(axis=0) for label in range(num_clusters)]
    centroid_distances = np.column_stack(
        [np.linalg.norm(matrix - centroid, axis=1) for centroid in centroids]
    )
    assigned_distances = centroid_distances[np.arange(len(matrix)), labels.astype(int)]
    assert np.abs(assigned_distances - distances).max() < 1e-6
    assert np.mean(assigned_distances <= centroid_distances.min(axis=1) + 1e-6) >= 0.98
    return (assigned_distances**2).sum()


def assert_valid_density_clusters(result_df, paths, matrix, subreddits, min_recall):
    is_core, labels = collect_ordered_columns(
        result_df, paths, "is_core", "cluster_path"
    )
    is_core = is_core.astype(bool)
    groups = np.unique(list(map(repr, subreddits)), return_inverse=True)[1]
    is_neighbor = (
        (matrix @ matrix.T >= 0.75)
        & (groups[:, None] == groups)
        & ~np.eye(len(matrix), dtype=bool)
    )
    expected_core = is_neighbor.sum(axis=1) >= 4
    core_adjacency = is_neighbor & expected_core & expected_core[:, None]
    expected_labels = find_connected_components(core_adjacency)

    assert (
        not (is_core & ~expected_core).any()
        and is_core.sum() >= min_recall * expected_core.sum()
    )
    left, right = np.nonzero(core_adjacency)
    assert ((labels[left] == labels[right]) & is_core[left]).sum() >= min_recall * len(
        left
    )
    assert None not in labels[is_core]
    for label in set(labels) - {None}:
        core_mask = (labels == label) & is_core
        assert (
            len(set(expected_labels[core_mask])) == 1
            and label == paths[core_mask.argmax()]
        )
        assert is_neighbor[(labels == label) & ~is_core][:, core_mask].any(axis=1).all()
    if min_recall == 1:
        assert [label is not None for label in labels] == list(
            expected_core | is_neighbor[:, expected_core].any(axis=1)
        )


@pytest.mark.parametrize("edges_per_step", [150, 10_000])
def test_connected_components(spark, edges_per_step):
    rng = np.random.default_rng(0)
    chain = [(n, n + 1) for n in range(600)]
    star = [(700, n) for n in range(701, 1100)]
    sparse = rng.integers(1100, 1500, (150, 2)).tolist()
    edges = rng.permutation(1500)[np.array([*chain, *star, *sparse, (650, 650)])]
    adjacency = np.zeros((1500, 1500), bool)
    adjacency[tuple(edges.T)] = True

    edges_df = spark.createDataFrame(
        rng.permutation(edges).tolist(), "node long, other long"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = dict(connected_components(edges_df, edges_per_step).collect())
    assert [
        actual.get(node, node) for node in range(1500)
    ] == find_connected_components(adjacency | adjacency.T).tolist()
