import math

import numpy as np
import pytest

from picmill.llm import queries
from picmill.llm.embedding_dedup import HyperplaneLSH, dedup_embeddings
from picmill.llm.tiles import TILE_KEY, assign_tiles
from tests.llm import support
from tests.support.compare import assert_same_rows, run_sql

SCHEMA = "vec_id long, label int, embedding array<double>"


def collect_dedup_results(df):
    rows = support.collect_sorted_by_id(
        df.select("vec_id", "n_links", "component_id", "kept"), "vec_id"
    )
    return [tuple(row.values()) for row in rows]


def test_matches_brute_force_on_duplicates_dense_clusters_and_chains(spark):
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((3, 24))
    angles = np.arange(12)[:, None] * 0.3
    matrix = np.concatenate(
        [
            rng.standard_normal((150, 24)),
            centroids[0] + 0.08 * rng.standard_normal((150, 24)),
            centroids[1] + 0.25 * rng.standard_normal((120, 24)),
            np.tile(centroids[0], (30, 1)),
            np.tile(centroids[2], (5, 1)),
            np.cos(angles) * np.eye(24)[0] + np.sin(angles) * np.eye(24)[1],
        ]
    )[rng.permutation(467)]
    labels = (rng.random(467) < 0.1).astype(int)
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(467, dtype=bool)
    )
    component_ids = support.find_connected_components(
        range(467), np.argwhere(adjacency).tolist()
    )

    vectors = spark.createDataFrame(
        list(zip(range(467), labels.tolist(), matrix.tolist())), SCHEMA
    )
    with support.multi_partition_settings(spark):
        actual = collect_dedup_results(
            dedup_embeddings(vectors, miss_rate=1e-9, block_size=40)
        )
    assert actual == [
        (i, adjacency[i].sum(), component_ids[i], component_ids[i] == i)
        for i in range(467)
    ]


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(i, 1, vector) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, None, [1.0, 2.0]),
        (21, None, [1.0, 2.0]),
        (22, 1, [1.0, 2.0, 0.0]),
        (None, 1, [1.0, 2.0]),
    ]
    rows += [
        (30, 1, [1.0, 2.0]),
        (30, 1, [1.0, 2.0]),
        (31, 1, [1e200, 2e200]),
        (32, 1, [1e-200, 2e-200]),
    ]
    result = dedup_embeddings(
        support.with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    )
    singletons = [(i, 0, i, True) for i in (None, *range(12), 20, 21, 22)]
    assert collect_dedup_results(result) == singletons + [
        (i, 2, 30, i == 30) for i in (30, 30, 31, 32)
    ]
    support.assert_conflicting_columns_preserved(
        support.collect_sorted_by_id(result, "vec_id")
    )


def test_vectors_with_same_id_are_treated_as_one_node(spark):
    rows = [
        (1, 0, [1.0, 0.0]),
        (1, 0, [1.0, 0.01]),
        (1, 0, None),
        (2, 0, [1.0, 0.02]),
        (3, 1, [1.0, 0.0]),
    ]
    actual = collect_dedup_results(
        dedup_embeddings(spark.createDataFrame(rows, SCHEMA))
    )
    assert actual == [(1, 1, 1, True)] * 3 + [(2, 1, 1, False), (3, 0, 3, True)]


def test_empty_table(spark):
    assert dedup_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("vectors", [0, 10**4, 10**9])
def test_lsh_meets_target_miss_rate_at_any_corpus_size(vectors):
    lsh = HyperplaneLSH.sized_for(vectors, 0.93, 0.01, seed=0)
    base, orthogonal = np.linalg.qr(
        np.random.default_rng(2).standard_normal((2000, 64, 2))
    )[0].transpose(2, 0, 1)
    similar = 0.93 * base + math.sqrt(1 - 0.93**2) * orthogonal
    code_diffs, sketch_diffs = (
        left ^ right for left, right in zip(lsh.hashes(base), lsh.hashes(similar))
    )
    is_candidate = (code_diffs == 0).any(axis=1) & (
        np.bitwise_count(sketch_diffs).sum(axis=1) <= lsh.max_flips
    )
    assert is_candidate.mean() > 0.98 and lsh.max_flips < 64


def test_large_cluster_is_tiled_only_against_non_members(spark):
    members = spark.range(3000).selectExpr(
        "7L AS bucket", "id", "1 AS size", "if(id < 5, NULL, 1L) AS clan"
    )
    tile_sizes = [
        row["count"]
        for row in assign_tiles(members, 50).groupBy(*TILE_KEY).count().collect()
    ]
    assert max(tile_sizes) < 100 and sum(tile_sizes) < 3400


def test_query_matches_reference_sql(spark, datasets):
    expected = run_sql(datasets["medium"], queries.EMBEDDING_DUPLICATES_SQL).to_pylist()
    assert_same_rows(queries.embedding_duplicates(spark, datasets["medium"]), expected)
