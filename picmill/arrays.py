"""Moves vector columns between Arrow and NumPy inside tasks."""

import numpy as np
import pyarrow as pa


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """A column of equally long, non-null vectors as a matrix with one row each."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False)
    return values.reshape(len(vectors), -1) if len(vectors) else values.reshape(0, 0)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, np.ascontiguousarray(matrix).ravel())


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """The squared length of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Each row scaled to length 1; zero rows stay zero."""
    lengths = np.sqrt(squared_norms(matrix))
    return matrix / np.where(lengths > 0, lengths, 1)[:, None]


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The squared Euclidean distance from each row of ``left`` to each row of ``right``."""
    distances = (-2 * left) @ right.T
    distances += squared_norms(left)[:, None]
    distances += squared_norms(right)
    return np.maximum(distances, 0, out=distances)


def argsort_smallest_k(values: np.ndarray, count: int) -> np.ndarray:
    """The columns of the ``count`` smallest values of each row, smallest first."""
    if count == 1:
        return values.argmin(axis=1)[:, None]
    if count >= values.shape[1]:
        return values.argsort(axis=1, kind="stable")
    chosen = values.argpartition(count - 1, axis=1)[:, :count]
    order = np.take_along_axis(values, chosen, axis=1).argsort(axis=1, kind="stable")
    return np.take_along_axis(chosen, order, axis=1)


def row_block_slices(rows: int, columns: int, cells: int = 2**21) -> list[slice]:
    """Slices of ``rows`` whose blocks of a rows x columns matrix hold about ``cells`` values."""
    step = max(1, cells // max(columns, 1))
    return [slice(start, min(start + step, rows)) for start in range(0, rows, step)]


def sum_by_group(matrix: np.ndarray, codes: np.ndarray, count: int) -> np.ndarray:
    """For each code from 0 to ``count`` - 1, the sum of the rows that carry it."""
    width = matrix.shape[1]
    places = (codes.astype(np.int64)[:, None] * width + np.arange(width)).ravel()
    return np.bincount(places, matrix.ravel(), count * width).reshape(count, width)
