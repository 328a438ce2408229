"""A persistent inverted file (IVF) index for repeated searches over a large embedding table."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from picmill.arrays import from_matrix, to_matrix, normalize_rows
from picmill.learning.cells import (
    cells_holding,
    probes_needed,
    train_centres,
    trial_searches,
    with_closest_cells,
)
from picmill.learning.search import (
    MAX_BROADCAST_QUERIES,
    best_matches,
    encode_queries,
    searchable,
)
from picmill.models.base import TextEncoder
from picmill.operators.vector_math import map_vectors
from picmill.runtime import checkpoint
from picmill.schema import INT, LONG, RECORD_KEY, STRING, VECTOR, struct
from picmill.sources.tables import read_table, write_table

_CELL_SCHEMA = struct(cell=LONG, centre=VECTOR, records=LONG, probes=INT)
_ENTRY_SCHEMA = struct(
    path=STRING, detection_id=INT, vector=VECTOR, cell=LONG, shelf=LONG
)
_CELLS_PER_PARTITION = 64
_ENTRIES_PER_FILE = 50_000


def _unit(df: DataFrame) -> DataFrame:
    def normalize(vectors: np.ndarray) -> np.ndarray:
        return normalize_rows(vectors).astype(np.float32)

    return map_vectors(df, "vector", "vector", normalize, "array<float>")


def build_index(
    records: DataFrame, location: str, dimension: int, recall: float = 0.98
) -> None:
    """Write the valid embeddings by cell, along with the number of cells a search should probe.

    Entries are partitioned by cell ID range and sorted by cell, so a search skips most data through
    partition pruning and most of the rest through Parquet statistics.
    """
    spark = records.sparkSession
    entries = checkpoint(_unit(searchable(records, dimension)))
    num_entries = entries.count()
    if not num_entries:
        write_table(
            spark.createDataFrame([], _ENTRY_SCHEMA), f"{location}/entries", ["shelf"]
        )
        write_table(spark.createDataFrame([], _CELL_SCHEMA), f"{location}/cells")
        return

    points = entries.withColumns({"id": F.xxhash64(*RECORD_KEY), "group": F.lit(0)})
    centroids = train_centres(points, num_entries, math.isqrt(num_entries) // 2 + 1)
    assigned = checkpoint(
        with_closest_cells(points, centroids, 1).withColumn("home", F.col("cells")[0])
    )
    partition_col = F.floor(F.col("home") / _CELLS_PER_PARTITION).alias("shelf")
    # Range partitioning balances row counts, splitting cells skewed by duplicate vectors.
    num_files = max(
        spark.sparkContext.defaultParallelism, num_entries // _ENTRIES_PER_FILE
    )
    repartitioned = assigned.repartitionByRange(num_files, "home", "id")
    index_entries = repartitioned.select(
        *RECORD_KEY, "vector", F.col("home").alias("cell"), partition_col
    )
    write_table(
        index_entries.sortWithinPartitions("shelf", "cell"),
        f"{location}/entries",
        ["shelf"],
    )

    num_probes = probes_needed(
        _blend_trial_queries(trial_searches(assigned, num_entries)),
        assigned,
        centroids,
        5,
        recall,
    )
    cell_sizes = dict(assigned.groupBy("home").count().collect())
    cells = {
        "cell": np.arange(len(centroids)),
        "centre": from_matrix(centroids),
        "records": [cell_sizes.get(cell, 0) for cell in range(len(centroids))],
        "probes": np.full(len(centroids), num_probes, np.int32),
    }
    write_table(spark.createDataFrame(pa.table(cells)).coalesce(1), f"{location}/cells")


def _blend_trial_queries(queries: pa.Table) -> pa.Table:
    """Blend each trial query with another, since real queries rarely match an indexed vector exactly."""
    vectors = to_matrix(queries["vector"])
    blended = normalize_rows(vectors + 0.7 * np.roll(vectors, 1, axis=0))
    return queries.drop_columns("vector").append_column("vector", from_matrix(blended))


def search_index(
    spark: SparkSession,
    location: str,
    queries: DataFrame,
    encoder: TextEncoder,
    top_k: int = 5,
) -> DataFrame:
    """Return the top matches for each ``query_text`` from its nearest cells, with exact cosine scores."""
    cells = (
        read_table(spark, f"{location}/cells", _CELL_SCHEMA).toArrow().sort_by("cell")
    )
    query_vectors = _unit(encode_queries(queries, encoder)).withColumn(
        "cells", F.array().cast("array<long>")
    )
    num_probes = 0
    if len(cells):
        num_probes = max(
            cells["probes"][0].as_py(),
            cells_holding(cells["records"].to_numpy(), top_k),
        )
        query_vectors = with_closest_cells(
            query_vectors, to_matrix(cells["centre"], np.float32), num_probes
        )

    def build_cell_filter(cell_ids: list[int]) -> Column:
        partition_ids = sorted(
            {cell_id // _CELLS_PER_PARTITION for cell_id in cell_ids}
        )
        return F.col("shelf").isin(partition_ids) & F.col("cell").isin(cell_ids)

    entries = read_table(spark, f"{location}/entries", _ENTRY_SCHEMA)
    # Each query row includes its cell list, so lower the broadcast limit as the probe count grows.
    max_broadcast = MAX_BROADCAST_QUERIES // (1 + num_probes // 256)
    return best_matches(
        query_vectors,
        entries,
        top_k,
        in_cells=build_cell_filter,
        max_broadcast=max_broadcast,
    )
