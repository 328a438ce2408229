"""Test exact and approximate search against brute-force pairwise cosine similarity."""

from collections import defaultdict

import numpy as np
import pytest

from picmill.learning import index
from picmill.queries import dataset
from picmill.queries.dataset import DIMENSION
from tests.support import brute_force
from tests.support.compare import get_physical_plan, read_rows, collect_rows
from tests.support.vectors import l2_normalize, valid_records


def check_top_k_and_get_recall(
    rows, query_column, get_exact_scores, get_candidate_index, query_keys
):
    """Check that each query has five ranked, correctly scored results and return recall@5."""
    results_by_query = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["result_rank"]):
        results_by_query[row[query_column]].append(row)
    assert set(results_by_query) == set(query_keys)
    hits = []
    for key, results in results_by_query.items():
        exact_scores = get_exact_scores(key)
        top_scores = np.sort(exact_scores[np.isfinite(exact_scores)])[-5:]
        indices = [get_candidate_index(row) for row in results]
        scores = [row["score"] for row in results]
        assert [row["result_rank"] for row in results] == list(
            range(1, len(top_scores) + 1)
        )
        assert len(set(indices)) == len(top_scores) and scores == sorted(
            scores, reverse=True
        )
        assert np.abs(exact_scores[indices] - scores).max() < 1e-5
        hits.extend(exact_scores[indices] >= top_scores[0] - 1e-5)
    return np.mean(hits) if hits else 1.0


def compute_search_recall(result, folder):
    records, embeddings = valid_records(folder)
    index_by_key = {
        (record["path"], record["detection_id"]): i for i, record in enumerate(records)
    }
    query_texts = {
        row["query_id"]: row["query_text"]
        for row in read_rows(folder, "search_queries")
    }
    query_vectors = {
        key: np.array(brute_force.embed(folder, text))
        for key, text in query_texts.items()
    }
    return check_top_k_and_get_recall(
        collect_rows(result),
        "query_id",
        lambda key: l2_normalize(embeddings) @ query_vectors[key],
        lambda row: index_by_key[row["path"], row["detection_id"]],
        [key for key, vector in query_vectors.items() if vector.any()],
    )


def compute_neighbor_recall(result, paths, embeddings):
    index_by_path = {path: i for i, path in enumerate(paths)}
    similarities = embeddings @ embeddings.T
    np.fill_diagonal(similarities, -np.inf)
    return check_top_k_and_get_recall(
        collect_rows(result),
        "path",
        lambda path: similarities[index_by_path[path]],
        lambda row: index_by_path[row["neighbor_path"]],
        paths,
    )


def test_persisted_index_meets_min_recall_and_prunes_partitions(
    spark, datasets, tmp_path
):
    folder = datasets["small"]
    index_path = str(tmp_path)
    index.build_index(dataset.feature_records(spark, folder), index_path, DIMENSION)
    queries = dataset.table(spark, folder, "search_queries")
    encoder = dataset.encoder(spark, folder)
    assert (
        compute_search_recall(
            index.search_index(spark, index_path, queries, encoder), folder
        )
        >= 0.9
    )

    cells = spark.read.parquet(f"{index_path}/cells")
    assert cells.first().probes < cells.count()
    plan = get_physical_plan(
        index.search_index(spark, index_path, queries.limit(1), encoder)
    )
    assert "PartitionFilters: [isnotnull(shelf" in plan and "(cell," in plan
