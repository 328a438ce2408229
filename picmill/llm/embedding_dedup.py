"""Finds near-duplicate vectors using random-hyperplane LSH and exact cosine similarity."""

import functools
import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from picmill.arrays import from_matrix, to_matrix, normalize_rows
from picmill.learning.components import connected_components, label_components
from picmill.llm.frames import (
    Columns,
    map_groups,
    prefilter_by_keys,
    unique_column_name,
)
from picmill.llm.tiles import TILE_KEY, assign_tiles
from picmill.runtime import checkpoint, map_batches, save_scratch

_VECTORS_PER_BUCKET = 128
_SKETCH_BITS = 256
_FINGERPRINT_COLUMNS = ["print_1", "print_2"]
# Exact duplicates share this key. They collapse into one point, identified by their minimum id.
_DEDUP_KEY = [*_FINGERPRINT_COLUMNS, "space"]
_POINT_COLUMNS = ["id", *_DEDUP_KEY]
_HASHED_SCHEMA = "id long, print_1 long, print_2 long, space long, patterns array<long>, sketch array<long>"
_BUCKETS_EXPR = (
    "transform(patterns, (pattern, place) -> xxhash64(space, place, pattern))"
)
_TILE_MEMBER_COLUMNS = ("id", "block", *TILE_KEY)


def dedup_embeddings(
    vectors: DataFrame,
    threshold: float = 0.93,
    miss_rate: float = 1e-4,
    block_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Link rows (``vec_id``, ``label``, ``embedding``) whose cosine similarity is at least ``threshold``.

    Adds ``n_links`` (the number of directly linked vectors), ``component_id`` (the minimum id in the
    connected component) and ``kept`` (whether the row has that id). Only vectors with the same label
    and dimension are compared. Every link is verified in double precision; a pair exactly at the
    threshold is missed with probability ``miss_rate``, a more similar pair less often.

    Vectors are hashed map-side, and exact duplicates collapse into one point. Bucket members are
    first compared by 32-byte sketches, so a vector is only shuffled if it has a candidate match.
    Tasks compare blocks of about ``block_size`` vectors and return counts and spanning edges, never
    the full list of pairs.

    A vector has no links if its label is null, or if it is null, empty, zero or contains a null or
    non-finite value. A row with a null id is kept, with a null component. Rows that share an id all
    get the result of one of their valid vectors, chosen by hash. The threshold is inclusive. Other
    columns pass through, and empty input gives an empty result.
    """
    if not 0 < threshold < 1 or not 0 < miss_rate < 1:
        raise ValueError("The threshold and the miss rate must lie between 0 and 1.")
    valid_vectors = _prepare_valid_vectors(vectors)
    max_key = F.max(F.struct(*_DEDUP_KEY)).alias("identity")
    keys_by_id = checkpoint(
        valid_vectors.groupBy("id").agg(max_key).select("id", "identity.*")
    )
    duplicate_groups = keys_by_id.groupBy(_DEDUP_KEY)
    deduped = checkpoint(
        duplicate_groups.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    max_space_size = (
        deduped.groupBy("space").count().agg(F.max("count")).first()[0] or 0
    )
    lsh = HyperplaneLSH.sized_for(max_space_size, threshold, miss_rate, seed)
    points = checkpoint(
        _join_deduplicated(
            map_batches(valid_vectors, lsh.hash_batches, _HASHED_SCHEMA), deduped
        )
    )
    edges = _find_similarity_edges(
        points, valid_vectors, threshold, lsh.max_flips, block_size
    )

    components = connected_components(edges.selectExpr("id AS node", "root AS other"))
    point_results = (
        deduped.select("id", "copies", *_FINGERPRINT_COLUMNS)
        .join(edges.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(components.toDF("id", "component"), "id", "left")
        .withColumn("links", F.expr("copies - 1 + coalesce(links, 0)"))
        .withColumn("component", F.coalesce("component", "id"))
    )
    linked = checkpoint(point_results.filter("links > 0").drop("id", "copies"))
    result_col = unique_column_name(vectors, "verdict")
    result = F.struct("links", "component").alias(result_col)
    results_by_id = checkpoint(
        keys_by_id.join(linked, _FINGERPRINT_COLUMNS).select(
            F.col("id").alias("vec_id"), result
        )
    )
    component = F.coalesce(F.col(result_col)["component"], F.col("vec_id").cast("long"))
    output_columns = {
        "n_links": F.coalesce(F.col(result_col)["links"], F.lit(0)),
        "component_id": component,
        "kept": component.eqNullSafe(F.col("vec_id")),
    }
    return (
        vectors.join(results_by_id, "vec_id", "left")
        .withColumns(output_columns)
        .drop(result_col)
    )


@dataclass(frozen=True)
class HyperplaneLSH:
    """LSH tables that bucket a vector by which side of each of ``bits`` random hyperplanes it is on.

    Additional hyperplanes produce a bit sketch. Candidate pairs must have sketches within Hamming
    distance ``max_flips``.
    """

    tables: int
    bits: int
    max_flips: int
    seed: int

    @classmethod
    def sized_for(
        cls, vectors: int, threshold: float, miss_rate: float, seed: int
    ) -> Self:
        """Choose enough bits to keep buckets small, and enough tables to meet the miss rate at any size."""
        bits = math.ceil(math.log2(max(vectors / _VECTORS_PER_BUCKET, 16)))
        p_flip = math.acos(threshold) / math.pi
        # Allocate 90% of the miss rate to the tables and 10% to the sketch filter.
        num_tables = math.ceil(
            math.log(0.9 * miss_rate) / math.log1p(-((1 - p_flip) ** bits))
        )
        probabilities = (
            math.comb(_SKETCH_BITS, equal_bits)
            * (1 - p_flip) ** equal_bits
            * p_flip ** (_SKETCH_BITS - equal_bits)
            for equal_bits in range(_SKETCH_BITS)
        )
        max_flips = sum(
            tail > 0.1 * miss_rate for tail in itertools.accumulate(probabilities)
        )
        return cls(num_tables, bits, max_flips, seed)

    def hashes(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's per-table sign patterns and its sketch."""
        shape = (matrix.shape[1], _SKETCH_BITS + self.tables * self.bits)
        signs = (
            _safe_normalize_rows(matrix)
            @ np.random.default_rng(self.seed).standard_normal(shape)
            > 0
        )
        table_signs = signs[:, _SKETCH_BITS:].reshape(-1, self.tables, self.bits)
        sketches = np.packbits(signs[:, :_SKETCH_BITS], axis=1).view(np.uint64)
        return table_signs @ (1 << np.arange(self.bits, dtype=np.uint64)), sketches

    def hash_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replace each ``vector`` with its sign ``patterns``, one per table, and its ``sketch``."""
        for batch in batches:
            dims = batch["vector"].value_lengths().to_numpy()
            patterns = np.zeros((len(batch), self.tables), np.uint64)
            sketches = np.zeros((len(batch), _SKETCH_BITS // 64), np.uint64)
            for mask in (dims == dim for dim in np.unique(dims)):
                patterns[mask], sketches[mask] = self.hashes(
                    to_matrix(batch["vector"].filter(mask))
                )
            hashed = batch.select(_POINT_COLUMNS)
            for name, values in (("patterns", patterns), ("sketch", sketches)):
                hashed = hashed.append_column(name, from_matrix(values.view(np.int64)))
            yield hashed


def _prepare_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Filter to valid vectors and add a fingerprint and ``space``, a hash of label and dimension."""
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    valid_vectors = vectors.select(
        F.col("vec_id").cast("long").alias("id"), "label", "embedding"
    ).filter(
        f"id IS NOT NULL AND label IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid_vectors.selectExpr(
        "id",
        "embedding AS vector",
        "xxhash64(label, size(embedding)) AS space",
        *(
            f"xxhash64('{name}', embedding, label) AS {name}"
            for name in _FINGERPRINT_COLUMNS
        ),
    )


def _join_deduplicated(df: DataFrame, points: DataFrame) -> DataFrame:
    """Deduplicate ``df`` on the join key and join it to ``points``."""
    return df.dropDuplicates(_POINT_COLUMNS).join(points, _POINT_COLUMNS)


def _with_vectors(
    df: DataFrame, points: DataFrame, valid_vectors: DataFrame
) -> DataFrame:
    """Join each ``id`` to its point, ``buckets`` and ``vector``, which is re-read from the input."""
    fetched = _join_deduplicated(prefilter_by_keys(valid_vectors, df, "id"), points)
    pruned = fetched.withColumn("buckets", F.expr(_BUCKETS_EXPR)).drop(
        *_DEDUP_KEY, "patterns", "sketch"
    )
    return df.join(pruned, "id")


def _explode_buckets(points: DataFrame, *columns: str) -> DataFrame:
    """Return one row of ``bucket``, ``id`` and ``columns`` per point and LSH table."""
    return points.selectExpr(f"explode({_BUCKETS_EXPR}) AS bucket", "id", *columns)


def _find_similarity_edges(
    points: DataFrame,
    valid_vectors: DataFrame,
    threshold: float,
    max_flips: int,
    block_size: int,
) -> DataFrame:
    """Return spanning edges from ``id`` to ``root``, each with a partial ``links`` count for that id."""
    # Saving the hot buckets as a table gives Spark their size, so it broadcasts them if there are few.
    hot_buckets = save_scratch(
        _explode_buckets(points)
        .groupBy("bucket")
        .count()
        .filter(F.col("count") > block_size)
    )
    points = _assign_cliques(points, hot_buckets, valid_vectors, threshold)
    filter_fn = functools.partial(_filter_tile_by_sketch, max_flips=max_flips)
    schema = ", ".join(f"{name} long" for name in _TILE_MEMBER_COLUMNS)
    candidates = checkpoint(
        map_groups(
            _build_sketch_tiles(points, hot_buckets, block_size),
            TILE_KEY,
            filter_fn,
            schema,
        )
    )

    link_fn = functools.partial(_link_tile, threshold=threshold)
    tiles = _with_vectors(candidates, points, valid_vectors)
    tile_edges = map_groups(tiles, TILE_KEY, link_fn, "id long, links long, root long")
    cliques = points.groupBy("clan").agg(
        F.sum("copies").alias("size"), F.min("id").alias("root")
    )
    clique_edges = points.join(checkpoint(cliques), "clan").selectExpr(
        "id", "size - copies AS links", "root"
    )
    return checkpoint(tile_edges.union(clique_edges))


def _build_sketch_tiles(
    points: DataFrame, hot_buckets: DataFrame, block_size: int
) -> DataFrame:
    """Return ``_TILE_MEMBER_COLUMNS``, ``clan`` and ``sketch`` per tile member. Only hot buckets are split."""
    single_block = dict.fromkeys(("block", *TILE_KEY[1:]), F.lit(0).cast("long"))
    unsplit = (
        _explode_buckets(points, "clan", "sketch")
        .join(hot_buckets, "bucket", "left_anti")
        .withColumns(single_block)
    )
    if hot_buckets.isEmpty():
        return unsplit
    hot_members = _explode_buckets(points, "clan", "1 AS size").join(
        hot_buckets, "bucket", "left_semi"
    )
    split = assign_tiles(hot_members, block_size).join(
        points.select("id", "clan", "sketch"), "id"
    )
    return unsplit.unionByName(split)


def _safe_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize the rows, scaling them first to avoid overflow when squaring."""
    return normalize_rows(matrix / np.abs(matrix).max(axis=1, keepdims=True))


def _assign_cliques(
    points: DataFrame,
    hot_buckets: DataFrame,
    valid_vectors: DataFrame,
    threshold: float,
) -> DataFrame:
    """Add the clique id ``clan``: the hot bucket whose centroid a point is close to, if any.

    Vectors within half the threshold angle of a centroid are all linked to each other by the triangle
    inequality, so a large group of near-duplicates is counted without pairwise comparison.
    """
    if hot_buckets.isEmpty():
        return points.withColumn("clan", F.lit(None).cast("long"))

    # A group lands in different buckets in each table; map all of them to the largest.
    bucket_sizes = hot_buckets.select(
        "bucket", F.struct("count", "bucket").alias("crowd")
    )
    hot_members = checkpoint(_explode_buckets(points).join(bucket_sizes, "bucket"))
    largest = F.max("crowd").alias("crowd")
    point_max = hot_members.drop("crowd").join(
        hot_members.groupBy("id").agg(largest), "id"
    )
    propagated = hot_members.drop("crowd").join(
        checkpoint(point_max.groupBy("bucket").agg(largest)), "bucket"
    )
    assignments = checkpoint(
        propagated.groupBy("id").agg(F.max("crowd")["bucket"].alias("clan"))
    )
    norm_expr = "aggregate(vector, 0D, (length, x) -> hypot(length, x))"
    candidates = checkpoint(
        _with_vectors(assignments, points, valid_vectors).selectExpr(
            "id",
            "clan",
            "vector",
            f"{norm_expr} AS length",
            "array_contains(buckets, clan) AS is_inside",
        )
    )
    coordinates = candidates.filter("is_inside").selectExpr(
        "clan", "length", "posexplode(vector) AS (axis, x)"
    )
    sums = coordinates.groupBy("clan", "axis").agg(F.expr("sum(x / length) AS x"))
    centroids = sums.groupBy("clan").agg(
        F.expr("sort_array(collect_list(struct(axis, x))).x AS centre"),
        F.expr("sqrt(sum(x * x)) AS scale"),
    )
    dot_product = F.expr(
        "aggregate(zip_with(vector, centre, (x, y) -> x / length * y), 0D, (a, b) -> a + b)"
    )
    # The margin sends borderline vectors, where rounding could change the result, to the exact comparison.
    is_close = (
        F.try_divide(dot_product, F.col("scale"))
        >= math.cos(math.acos(threshold) / 2) + 1e-9
    )
    clique_members = (
        candidates.join(checkpoint(centroids), "clan")
        .filter(is_close)
        .select("id", "clan")
    )
    return checkpoint(points.join(clique_members, "id", "left"))


def _find_tile_pairs(
    tile: pa.Table, predicate: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the row pairs set in the block-by-block mask from ``predicate``, excluding same-clique pairs."""
    blocks, (low, high) = tile["block"].to_numpy(), (
        tile[name][0].as_py() for name in TILE_KEY[1:]
    )
    rows_a = np.flatnonzero(blocks == low)
    rows_b = np.flatnonzero(blocks == high)
    left, right = np.nonzero(
        np.triu(predicate(rows_a, rows_b), 1)
        if low == high
        else predicate(rows_a, rows_b)
    )
    pairs = np.stack([rows_a[left], rows_b[right]])
    cliques = tile["clan"].fill_null(0).to_numpy()[pairs]
    has_clique = tile["clan"].is_valid().to_numpy()[pairs]
    return pairs[:, ~has_clique.all(axis=0) | (cliques[0] != cliques[1])]


def _filter_tile_by_sketch(tile: pa.Table, max_flips: int) -> Columns:
    """Keep the tile rows that are in a pair with sketches within Hamming distance ``max_flips``."""
    if len(tile) == 1:
        return dict.fromkeys(_TILE_MEMBER_COLUMNS, np.zeros(0, np.int64))
    words = to_matrix(tile["sketch"], np.int64).view(np.uint64).T

    def are_close(rows_a: np.ndarray, rows_b: np.ndarray) -> np.ndarray:
        flips = (
            np.bitwise_count(word[rows_a, None] ^ word[rows_b]).astype(np.int16)
            for word in words
        )
        return sum(flips) <= max_flips

    rows = np.unique(_find_tile_pairs(tile, are_close))
    return {name: tile[name].to_numpy()[rows] for name in _TILE_MEMBER_COLUMNS}


def _link_tile(tile: pa.Table, threshold: float) -> Columns:
    """Return the link count and local component root of each linked vector in a tile."""
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    normalized = _safe_normalize_rows(to_matrix(tile["vector"]))
    left, right = _find_tile_pairs(
        tile,
        lambda rows_a, rows_b: normalized[rows_a] @ normalized[rows_b].T >= threshold,
    )

    # Count each pair only in its first shared bucket.
    buckets = to_matrix(tile["buckets"], np.int64)
    for prior_buckets in buckets.T[
        : np.argmax(buckets[0] == tile["bucket"][0].as_py())
    ]:
        is_new = prior_buckets[left] != prior_buckets[right]
        left, right = left[is_new], right[is_new]

    links = np.bincount(left, copies[right], len(ids)) + np.bincount(
        right, copies[left], len(ids)
    )
    roots = ids[label_components(len(ids), left, right)]
    return {
        "id": ids[links > 0],
        "links": links[links > 0].astype(np.int64),
        "root": roots[links > 0],
    }
