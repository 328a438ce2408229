"""Connected components by iterative graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from picmill.runtime import checkpoint, map_batches

# Number of edges a task contracts at a time, which bounds its memory usage.
EDGES_PER_STEP = 1_000_000
_EDGE_SCHEMA = "node long, other long"


def compute_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the minimum node ID in each node's component."""
    ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    return (
        ids,
        ids[label_components(len(ids), endpoints[: len(src)], endpoints[len(src) :])],
    )


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node from 0 to ``num_nodes`` - 1 with the minimum node ID in its component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots


def _make_star_contractor(edges_per_step: int):
    """Build a mapper that contracts about ``edges_per_step`` edges at a time into equivalent star graphs."""

    def flush(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        edges = pa.Table.from_batches(buffer)
        nodes, roots = compute_star_edges(
            edges["node"].to_numpy(), edges["other"].to_numpy()
        )
        return pa.record_batch(
            {"node": nodes[nodes != roots], "other": roots[nodes != roots]}
        )

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) > edges_per_step:
                yield flush(buffer)
                buffer = []
        if buffer:
            yield flush(buffer)

    return contract_edges


def connected_components(
    edges: DataFrame, edges_per_step: int = EDGES_PER_STEP
) -> DataFrame:
    """Return (``node``, ``component``) assignments for a (``node``, ``other``) edge list.

    The component ID is its minimum node ID, and that root node has no output row. Iterations
    alternate the two steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014):
    connect the smaller neighbours of each node, then point each node to its grandparent. The
    algorithm converges when only star graphs remain. No step collects a whole component, and
    adaptive query execution splits the skewed join for a very large one.
    """
    contract_edges = _make_star_contractor(edges_per_step)
    edges = map_batches(edges.select("node", "other"), contract_edges, _EDGE_SCHEMA)
    while True:
        by_node = edges.repartition("node").sortWithinPartitions("node")
        edges = checkpoint(map_batches(by_node, contract_edges, _EDGE_SCHEMA))
        endpoints = edges.selectExpr(
            "stack(2, node, other, other, NULL) AS (other, parent)"
        )
        node_stats = endpoints.groupBy("other").agg(
            F.min("parent").alias("parent"), F.count("*").alias("mentions")
        )
        # In a star graph, every node with a parent has degree 1.
        unconverged = checkpoint(
            node_stats.filter("parent IS NOT NULL AND mentions > 1")
        )
        if unconverged.isEmpty():
            return edges.toDF("node", "component")
        with_grandparents = edges.join(unconverged, "other", "left")
        edges = with_grandparents.select(
            "node", F.coalesce("parent", "other").alias("other")
        )
