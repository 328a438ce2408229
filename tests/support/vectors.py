"""Helpers for loading embeddings as NumPy matrices and generating vectors with known structure."""

import functools

import numpy as np
import pyarrow as pa

from picmill.queries.dataset import DIMENSION
from tests.support.compare import read_rows


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


@functools.cache
def valid_records(folder):
    """Return the records with a valid embedding and the corresponding embedding matrix."""
    records = [
        r
        for r in read_rows(folder, "feature_records")
        if len(r["embedding"] or []) == DIMENSION
    ]
    matrix = np.array([record["embedding"] for record in records], float).reshape(
        -1, DIMENSION
    )
    valid_mask = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
    return [
        record for record, is_valid in zip(records, valid_mask) if is_valid
    ], matrix[valid_mask]


@functools.cache
def image_matrix(folder):
    """Return sorted image paths and their pooled, L2-normalized embeddings, skipping zero sums."""
    sums_by_path = {}
    for record, embedding in zip(*valid_records(folder)):
        sums_by_path[record["path"]] = sums_by_path.get(
            record["path"], 0
        ) + l2_normalize(embedding)
    paths = sorted(path for path, total in sums_by_path.items() if total.any())
    return paths, l2_normalize(
        np.array([sums_by_path[path] for path in paths]).reshape(-1, DIMENSION)
    )


def make_blobs(sizes, spreads, dimension=16, seed=0):
    """Return unit vectors in randomly centered clusters of the given sizes, and their labels."""
    rng = np.random.default_rng(seed)
    labels = np.repeat(np.arange(len(sizes)), sizes)
    centers = l2_normalize(rng.normal(size=(len(sizes), dimension)))
    noise = rng.normal(size=(len(labels), dimension)) / np.sqrt(dimension)
    return (
        l2_normalize(
            centers[labels] + noise * np.broadcast_to(spreads, len(sizes))[labels, None]
        ),
        labels,
    )


def create_image_embeddings_df(spark, matrix, subreddits=None):
    """Return synthetic paths that sort in ``matrix`` row order and a DataFrame of their vectors."""
    paths = [f"{index:06}" for index in range(len(matrix))]
    columns = {
        "path": paths,
        "subreddit": pa.array(subreddits or [None] * len(paths), pa.string()),
        "vector": pa.array(list(matrix.astype(np.float32))),
    }
    return paths, spark.createDataFrame(pa.table(columns)).repartition(4)


def roc_area(labels, probabilities):
    labels = np.array(labels)
    probabilities = np.array(probabilities)
    margins = probabilities[labels][:, None] - probabilities[~labels]
    return (np.sign(margins).mean() + 1) / 2
