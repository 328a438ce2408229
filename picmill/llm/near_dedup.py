"""Clusters near-duplicate documents using circulant MinHash, LSH banding and exact Jaccard verification."""

import functools
import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from picmill.learning.components import connected_components, label_components
from picmill.llm.frames import (
    Columns,
    annotate,
    map_groups,
    prefilter_by_keys,
    unique_column_name,
)
from picmill.llm.minhash import CirculantMinHash, shingle_hashes, similar_pairs
from picmill.llm.texts import TextBatch, sizes_to_offsets
from picmill.llm.tiles import TILE_KEY, assign_tiles
from picmill.runtime import checkpoint

_TEXTS_PER_BLOCK = 256


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-5,
    block_shingles: int = 2**18,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are split on ASCII whitespace and ASCII-lowercased. A document's shingle set contains its
    distinct n-grams of ``shingle_words`` words; a shorter document forms a single shingle. Documents
    are linked if the Jaccard similarity of their full sets is at least ``threshold``. ``miss_rate``
    is the LSH false negative rate for a pair exactly at the threshold. ``component_id`` is the
    minimum id in the connected component, and only that document is marked as ``kept``.

    Exact duplicates and repeated rows are compared once. Tasks compare blocks of about
    ``block_shingles`` shingles and return spanning edges rather than all pairs. In a bucket with
    several blocks, documents are first linked within each block; those outside the bucket's largest
    component are then compared with the rest.

    A text that is null or has no words has an empty set and matches nothing. Rows with a null id
    are kept, with a null component. Rows that share an id are treated as one document, linked
    through any of their texts. Texts are never truncated. Other columns are ignored, and empty input
    produces an empty result.
    """
    if not 0 < threshold <= 1 or not 0 < miss_rate < 1 or shingle_words < 1:
        raise ValueError(
            "The threshold and the miss rate must be shares, and shingles need a word."
        )
    corpus = docs.select(F.col("doc_id").cast("long"), "text")
    hash_batch = functools.partial(
        _compute_signatures,
        CirculantMinHash.sized_for(threshold, miss_rate),
        shingle_words,
    )
    signatures = annotate(corpus, hash_batch, "n_shingles long, bands array<long>")
    signatures = checkpoint(
        signatures.withColumn("digest", F.unhex(F.sha2("text", 256))).drop("text")
    )
    valid_docs = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    digest_groups = valid_docs.groupBy("digest").agg(
        F.min("doc_id").alias("other"), F.max("doc_id").alias("last")
    )
    with_canonical_id = valid_docs.join(
        checkpoint(digest_groups.filter("other < last")), "digest", "left"
    )
    with_canonical_id = checkpoint(with_canonical_id.drop("digest", "last"))
    exact_edges = with_canonical_id.filter("other < doc_id").select(
        F.col("doc_id").alias("node"), "other"
    )

    distinct = with_canonical_id.filter("other IS NULL OR other = doc_id")
    size = F.greatest("n_shingles", F.lit(block_shingles // _TEXTS_PER_BLOCK))
    members = checkpoint(
        _build_lsh_buckets(
            distinct.select(F.col("doc_id").alias("id"), size.alias("size"), "bands")
        )
    )
    candidate_ids = members.select(F.col("id").alias("doc_id"))
    candidates = prefilter_by_keys(corpus, candidate_ids).join(
        candidate_ids, "doc_id", "left_semi"
    )
    # Block sizes count duplicate rows once, so deduplicate the texts to match.
    texts = checkpoint(candidates.distinct().toDF("id", "text"))
    link_tile = functools.partial(
        _link_tile, shingle_words=shingle_words, threshold=threshold
    )

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        # Without the checkpoint, each task would start a second Python worker for connected components.
        return checkpoint(
            map_groups(
                tiles.join(texts, "id"), TILE_KEY, link_tile, "node long, other long"
            )
        )

    block_counts = members.groupBy("bucket").agg(
        F.ceil(F.sum("size") / block_shingles).alias("blocks")
    )
    large_buckets = checkpoint(block_counts.filter("blocks > 1"))
    components = connected_components(
        verify_tiles(_build_diagonal_tiles(members, large_buckets)).union(exact_edges)
    )
    if not large_buckets.isEmpty():
        labeled = members.join(large_buckets, "bucket").join(
            components.toDF("id", "component"), "id", "left"
        )
        clusters = checkpoint(
            labeled.select(
                "bucket", "id", "size", F.coalesce("component", "id").alias("clan")
            )
        )
        components = connected_components(
            verify_tiles(assign_tiles(clusters, block_shingles)).union(components)
        )

    component_id = F.coalesce("component", "doc_id")
    is_canonical = component_id.eqNullSafe(F.col("doc_id"))
    joined = signatures.join(components.toDF("doc_id", "component"), "doc_id", "left")
    return joined.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Drop the duplicates found by ``find_near_duplicates`` with ``options``, preserving all columns."""
    dropped_id_col = unique_column_name(docs, "dropped_id")
    duplicates = (
        find_near_duplicates(docs, **options)
        .filter("NOT kept")
        .select(F.col("doc_id").alias(dropped_id_col))
    )
    return docs.join(
        checkpoint(duplicates), F.col("doc_id") == F.col(dropped_id_col), "left_anti"
    )


def _compute_signatures(
    minhash: CirculantMinHash, shingle_words: int, column: pa.Array
) -> Columns:
    shingles, offsets = shingle_hashes(TextBatch.of(column), shingle_words)
    has_shingles = np.diff(offsets) > 0
    keys = minhash.band_keys(minhash.signatures(shingles, offsets[:-1][has_shingles]))
    sorted_shingles = (
        np.sort(shingles[start:end])
        for start, end in itertools.pairwise(offsets.tolist())
    )
    num_changes = np.fromiter(
        (np.count_nonzero(hashes[1:] != hashes[:-1]) for hashes in sorted_shingles),
        np.int64,
    )
    bands = pa.ListArray.from_arrays(
        sizes_to_offsets(has_shingles * minhash.bands).astype(np.int32), keys.ravel()
    )
    return {"n_shingles": num_changes + has_shingles, "bands": bands}


def _build_lsh_buckets(signatures: DataFrame) -> DataFrame:
    """Return ``bucket``, ``id`` and ``size`` for documents that share a band with another document.

    Buckets are keyed by their minimum id. This merges bands shared by the same documents, so each
    text is shuffled once or a few times instead of once per band.
    """
    bands = signatures.select("id", "size", F.explode("bands").alias("band"))
    band_buckets = bands.groupBy("band").agg(
        F.min("id").alias("bucket"), F.max("id").alias("last")
    )
    shared_bands = checkpoint(band_buckets.filter("bucket < last").drop("last"))
    return bands.join(shared_bands, "band").select("bucket", "id", "size").distinct()


def _build_diagonal_tiles(members: DataFrame, large_buckets: DataFrame) -> DataFrame:
    """Build single-block tiles, replicating each bucket's minimum-id document to all its blocks to link them."""
    with_block_counts = members.join(large_buckets, "bucket", "left").fillna(
        1, ["blocks"]
    )
    block_ids_expr = "if(id = bucket, sequence(0, blocks - 1), array(pmod(xxhash64(bucket, id), blocks)))"
    assignments = with_block_counts.selectExpr(
        "id", "bucket", f"explode({block_ids_expr}) AS low_block"
    )
    return assignments.withColumn("high_block", F.col("low_block"))


def _link_tile(tile: pa.Table, shingle_words: int, threshold: float) -> Columns:
    """Return spanning edges for the connected components of a tile's similarity graph."""
    ids = tile["id"].to_numpy()
    roots = ids[
        label_components(
            len(ids),
            *similar_pairs(TextBatch.of(tile["text"]), shingle_words, threshold),
        )
    ]
    return {"node": ids[ids != roots], "other": roots[ids != roots]}
