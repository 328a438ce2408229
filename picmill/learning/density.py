"""Density-based clustering (DBSCAN) by cosine similarity within each community.

Neighbour pairs grow quadratically in a dense group, so they are never materialised. The first pass
over the tiles only counts neighbours; the second reduces each tile's edges between core points to a
spanning forest, whose connected components are the clusters. Both passes read the same stored
vectors; only one flag per point is written between them.
"""

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from picmill.arrays import to_matrix
from picmill.learning.components import (
    EDGES_PER_STEP,
    connected_components,
    label_components,
    compute_star_edges,
)
from picmill.learning.neighbors import Tiles, assign_cells, meet_in_cells
from picmill.learning.points import Collapsed
from picmill.operators.side_tables import SideTable, save_side_table
from picmill.operators.skew import salted_lookup_join
from picmill.runtime import checkpoint
from picmill.schema import BOOLEAN, LONG, struct

# Number of cells whose core point IDs a task keeps in memory at a time.
CELLS_PER_FLAG_GROUP = 256


def _build_edges(src: np.ndarray, dst: np.ndarray, is_core: bool) -> pa.Table:
    edges = pa.table({"node": src, "other": dst, "is_core": np.full(len(src), is_core)})
    return edges.filter(pa.array(src != dst))


def _make_core_lookup(
    flags: SideTable, cells: np.ndarray, cells_per_group: int
) -> Callable:
    """Build a function that flags core points. Each point's ``home`` must be in the sorted ``cells``."""

    @functools.lru_cache(maxsize=1)
    def load_core_ids(group: int) -> np.ndarray:
        batches = flags.rows(
            cells[group * cells_per_group : (group + 1) * cells_per_group]
        )
        id_chunks = [batch["id"].filter(batch["is_core"]) for batch in batches]
        return np.sort(pa.chunked_array(id_chunks, pa.int64()).to_numpy())

    def get_core_mask(points: pa.Table | pa.RecordBatch) -> np.ndarray:
        ids = points["id"].to_numpy()
        groups = cells.searchsorted(points["home"].to_numpy()) // cells_per_group
        is_core = np.zeros(len(ids), bool)
        for core_ids in map(load_core_ids, np.unique(groups)):
            is_core |= core_ids.searchsorted(ids) < core_ids.searchsorted(ids, "right")
        return is_core

    return get_core_mask


def density_clusters(
    images: DataFrame,
    min_cosine: float = 0.75,
    min_neighbors: int = 4,
    recall: float = 0.995,
) -> DataFrame:
    """Add ``is_core`` and ``cluster_path`` to images with ``path``, ``subreddit`` and unit ``vector``.

    An image with at least ``min_neighbors`` neighbours is a core point. Each cluster is labelled with
    the minimum path of its core points. Border points join the cluster of a core neighbour, and noise
    points get a null label. The search may miss neighbours but returns no false positives.
    """

    def compute_similarities(
        vectors: np.ndarray, candidates: pa.RecordBatch
    ) -> np.ndarray:
        return vectors @ to_matrix(candidates["vector"]).T

    def flag_core_points(queries: pa.Table, tiles: Tiles) -> Iterator[pa.Table]:
        vectors = to_matrix(queries["vector"])
        counts = np.zeros(len(queries), np.int64)
        for rows, candidates in tiles:
            # Skip points already known to be core, since more neighbours cannot change the result.
            rows = rows[counts[rows] <= min_neighbors]
            counts[rows] += (
                compute_similarities(vectors[rows], candidates) >= min_cosine
            ) @ candidates["weight"].to_numpy()
        # Use a strict comparison because each count includes the point itself.
        yield queries.append_column("is_core", pa.array(counts > min_neighbors))

    def generate_edges(queries: pa.Table, tiles: Tiles) -> Iterator[pa.Table]:
        vectors = to_matrix(queries["vector"])
        probed_cells = np.unique(queries["cells"].combine_chunks().flatten().to_numpy())
        get_core_mask = _make_core_lookup(stored_flags, probed_cells, cells_per_group)
        query_ids = queries["id"].to_numpy()
        is_core = get_core_mask(queries)
        forests, num_buffered = [], 0
        for rows, candidates in tiles:
            core_points = candidates.filter(pa.array(get_core_mask(candidates)))
            if not len(core_points):
                continue
            scores = compute_similarities(vectors[rows], core_points)
            is_neighbor = scores >= min_cosine
            ids = np.concatenate([core_points["id"].to_numpy(), query_ids[rows]])
            border = np.flatnonzero(~is_core[rows] & is_neighbor.any(axis=1))
            if len(border):
                yield _build_edges(
                    ids[border + len(core_points)],
                    ids[scores[border].argmax(axis=1)],
                    is_core=False,
                )
            src, dst = np.nonzero(is_neighbor & is_core[rows, None])
            roots = ids[label_components(len(ids), src + len(core_points), dst)]
            forests.append(np.stack([ids, roots])[:, ids != roots])
            num_buffered += forests[-1].shape[1]
            if num_buffered > EDGES_PER_STEP:
                yield _build_edges(
                    *compute_star_edges(*np.hstack(forests)), is_core=True
                )
                forests, num_buffered = [], 0
        if num_buffered:
            yield _build_edges(*compute_star_edges(*np.hstack(forests)), is_core=True)

    deduplicated = Collapsed(images, within=["subreddit"])
    points = deduplicated.points.withColumnRenamed("subreddit", "group")
    points = assign_cells(points, 2 * min_neighbors, recall, min_cosine)
    base_schema = points.select("home", "id", "fingerprint", "least_path").schema
    flag_schema = struct(
        **{field.name: field.dataType for field in base_schema}, is_core=BOOLEAN
    )
    flags = save_side_table(
        meet_in_cells(points, ["vector", "weight"], flag_core_points, flag_schema)
    )
    stored_flags = SideTable(flags, "home", ["id", "is_core"])
    cells_per_group = CELLS_PER_FLAG_GROUP

    edge_schema = struct(node=LONG, other=LONG, is_core=BOOLEAN)
    queries = points.select("id", "vector", "home", "cells")
    edges = checkpoint(
        meet_in_cells(queries, ["id", "vector"], generate_edges, edge_schema)
    )
    border_groups = edges.filter(~F.col("is_core")).groupBy(F.col("node").alias("id"))
    with_nodes = flags.join(
        border_groups.agg(F.min("other").alias("host")), "id", "left"
    ).select(
        "fingerprint", "least_path", "is_core", F.coalesce("host", "id").alias("node")
    )
    assignments = salted_lookup_join(
        with_nodes, connected_components(edges.filter("is_core")), "node"
    )
    assignments = checkpoint(
        assignments.withColumn("component", F.coalesce("component", "node"))
    )
    labels = (
        assignments.filter("is_core")
        .groupBy("component")
        .agg(F.min("least_path").alias("cluster_path"))
    )
    labeled = salted_lookup_join(
        assignments, labels, "component", scatter_by=["fingerprint"]
    )
    return deduplicated.expand(labeled.select("fingerprint", "is_core", "cluster_path"))
