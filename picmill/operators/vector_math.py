"""Arithmetic on high-dimensional vectors.

Spark interprets higher-order array functions element by element. For embeddings with hundreds of
dimensions, processing whole batches in NumPy is several times faster, even with transfer overhead.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from picmill.arrays import from_matrix, sum_by_group, to_matrix, normalize_rows
from picmill.runtime import map_batches, ship_package

# An array of non-null keys and a matrix with one row per array element.
KeyedVectors = tuple[pa.Array, np.ndarray]


def map_vectors(
    df: DataFrame,
    input_col: str,
    output_col: str,
    func: Callable[[np.ndarray], np.ndarray],
    result_type: str,
) -> DataFrame:
    """Add ``output_col`` by applying ``func`` to batches of ``input_col`` vectors.

    ``func`` takes a matrix with one vector per row and returns a scalar or vector for each row.
    """

    def apply_to_matrix(vectors: pa.Array) -> pa.Array:
        result = func(to_matrix(vectors))
        return pa.array(result) if result.ndim == 1 else from_matrix(result)

    ship_package(df.sparkSession)
    # Mark the UDF nondeterministic; otherwise Spark may re-evaluate it for every use of its result.
    return df.withColumn(
        output_col,
        F.arrow_udf(apply_to_matrix, result_type).asNondeterministic()(input_col),
    )


def _sum_by_key(batches: Iterable[KeyedVectors]) -> Iterator[KeyedVectors]:
    """Sum vectors by key within each batch, carrying the last key's sum over to the next batch."""
    carryover = None
    for keys, matrix in batches:
        if carryover:
            keys = pa.concat_arrays([carryover[0], keys])
            matrix = np.vstack([carryover[1], matrix])
        dict_encoded = keys.dictionary_encode()
        sums = sum_by_group(
            matrix, dict_encoded.indices.to_numpy(), len(dict_encoded.dictionary)
        )
        carryover = dict_encoded.dictionary[-1:], sums[-1:]
        if len(sums) > 1:
            yield dict_encoded.dictionary[:-1], sums[:-1]
    if carryover:
        yield carryover


def sum_vectors(
    df: DataFrame,
    key_type: str,
    extract_vectors: Callable[[Iterator[pa.RecordBatch]], Iterable[KeyedVectors]],
    unit_length: bool = False,
) -> DataFrame:
    """Sum vectors by key in double precision, returning one ``key`` and ``vector`` row per key.

    ``extract_vectors`` converts a task's batches of ``df`` into keyed vectors. Partial sums are
    computed before the shuffle and merged incrementally after it, so a hot key's vectors are never
    all in memory. With ``unit_length``, each sum is L2-normalised and returned in single precision.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys, sums in _sum_by_key(
            extract_vectors(batch for batch in batches if len(batch))
        ):
            yield pa.record_batch({"key": keys, "vector": from_matrix(sums)})

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keyed_vectors = (
            (batch["key"], to_matrix(batch["vector"]))
            for batch in batches
            if len(batch)
        )
        for keys, sums in _sum_by_key(keyed_vectors):
            vectors = normalize_rows(sums).astype(np.float32) if unit_length else sums
            yield pa.record_batch({"key": keys, "vector": from_matrix(vectors)})

    partial_sums = map_batches(
        df, compute_partial_sums, f"key {key_type}, vector array<double>"
    )
    sorted_sums = partial_sums.repartition("key").sortWithinPartitions("key")
    element_type = "float" if unit_length else "double"
    return map_batches(
        sorted_sums, merge_partial_sums, f"key {key_type}, vector array<{element_type}>"
    )
