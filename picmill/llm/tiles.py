"""Partition candidate buckets into bounded-size tiles for pairwise comparison within a task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from picmill.runtime import checkpoint

TILE_KEY = ("bucket", "low_block", "high_block")


def assign_tiles(candidates: DataFrame, block_size: int) -> DataFrame:
    """Assign candidates to tiles, returning ``id``, ``block`` and the ``TILE_KEY`` columns.

    The input has ``bucket``, ``id``, ``size`` and ``clan`` columns. ``clan`` identifies a cluster of
    known duplicates and is null for unclustered rows. Any two rows in a bucket that do not share a
    cluster are co-located in the tile keyed by their two blocks. A bucket's largest cluster is not
    tiled against itself, so a large set of duplicates only incurs comparisons with rows outside it.
    The sizes in each block sum to about ``block_size``.
    """
    clusters = candidates.groupBy("bucket", "clan").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    )
    largest_cluster = F.max(F.when(F.isnotnull("clan"), F.struct("size", "clan")))
    largest_cluster_size = F.coalesce(largest_cluster["size"], F.lit(0))
    bucket_stats = clusters.groupBy("bucket").agg(
        largest_cluster["clan"].alias("largest"),
        F.ceil(largest_cluster_size / block_size).alias("inner_blocks"),
        F.ceil((F.sum("size") - largest_cluster_size) / block_size).alias(
            "outer_blocks"
        ),
        F.sum("rows").alias("rows"),
    )
    with_stats = candidates.join(
        checkpoint(bucket_stats.filter("rows > 1 AND outer_blocks > 0")), "bucket"
    )
    block_pairs = with_stats.selectExpr(
        "bucket",
        "id",
        "if(clan = largest, outer_blocks + pmod(xxhash64(id), inner_blocks),"
        " pmod(xxhash64(id), outer_blocks)) AS block",
        "explode(sequence(0, outer_blocks + if(clan = largest, 0, inner_blocks) - 1)) AS partner",
    )
    low_block = F.least("block", "partner")
    high_block = F.greatest("block", "partner")
    return block_pairs.select(
        "id",
        "block",
        "bucket",
        low_block.alias("low_block"),
        high_block.alias("high_block"),
    )
