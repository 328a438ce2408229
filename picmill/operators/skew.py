"""Salted joins for data with skewed join keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and
never splits the right side of a left join. These joins handle skew explicitly: they count rows per
key, spread each hot key over several salts and replicate the matching rows for every salt.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from picmill.runtime import fits_broadcast, ship_package

ROWS_PER_SALT = 200_000

# Caps the broadcast size. Any key beyond the limit accounts for under 1 / 100,000 of the rows.
MAX_HOT_KEYS = 100_000

SALTS = ("_left_salt", "_right_salt")


def _find_hot_keys(
    left: DataFrame, right: DataFrame | None, keys: Sequence[str], rows_per_salt: int
) -> DataFrame:
    """Return the keys with over ``rows_per_salt`` rows on either side, and each side's salt count."""
    tagged_keys = left.select(*keys, F.lit(True).alias("_is_left"))
    if right is not None:
        tagged_keys = tagged_keys.union(right.select(*keys, F.lit(False)))
    hot_key_cols = [f"_hot_{key}" for key in keys]
    salt_counts = tagged_keys.groupBy(*keys).agg(
        F.expr(f"ceil(count_if(_is_left) / {rows_per_salt})"),
        F.expr(f"ceil(count_if(NOT _is_left) / {rows_per_salt})"),
    )
    max_salts = F.greatest("_left_parts", "_right_parts")
    renamed = salt_counts.toDF(*hot_key_cols, "_left_parts", "_right_parts")
    return (
        renamed.where(max_salts > 1)
        .orderBy(max_salts.desc(), *hot_key_cols)
        .limit(MAX_HOT_KEYS)
    )


def _add_salts(
    df: DataFrame,
    hot_keys: DataFrame,
    keys: Sequence[str],
    this_side: str,
    other_side: str,
    salt_hash: Column,
) -> DataFrame:
    """Assign each row one salt for its own side and replicate it for every salt of the other side."""
    join_condition = F.expr(" AND ".join(f"`{key}` <=> `_hot_{key}`" for key in keys))
    num_salts, num_other_salts = (
        f"greatest(_{side}_parts, 1)" for side in (this_side, other_side)
    )
    return df.join(F.broadcast(hot_keys), join_condition, "left").select(
        df["*"],
        F.pmod(salt_hash, F.expr(num_salts)).alias(f"_{this_side}_salt"),
        F.expr(f"explode(sequence(0, {num_other_salts} - 1)) AS _{other_side}_salt"),
        F.expr(f"{num_other_salts} > 1 AS _{this_side}_repeated"),
    )


def _hash_with_partition_id(columns: Sequence[str]) -> Column:
    # The partition ID spreads even identical rows across salts and is stable across task retries.
    return F.xxhash64(F.spark_partition_id(), *columns)


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    scatter_by: Sequence[str] = (),
    keys_from: DataFrame | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join ``df`` to a lookup table with one or a few rows per key, salting hot keys if needed.

    ``scatter_by`` lists the columns hashed to assign salts; they should vary within a key.
    ``keys_from`` is a cheaper DataFrame with the same hot keys, for when ``df`` is expensive to
    compute twice.
    """
    if fits_broadcast(lookup_df):
        # Spark will broadcast the lookup table, so there is no shuffle and no need to salt.
        return df.join(lookup_df, key, how)
    hot_keys = _find_hot_keys(
        df if keys_from is None else keys_from, None, [key], rows_per_salt
    )
    salted_left = _add_salts(
        df, hot_keys, [key], "left", "right", _hash_with_partition_id(scatter_by)
    )
    salted_right = _add_salts(lookup_df, hot_keys, [key], "right", "left", F.lit(0))
    return salted_left.join(salted_right, [key, *SALTS], how).drop(
        *SALTS, "_left_repeated", "_right_repeated"
    )


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_scatter_by: Sequence[str] = (),
    right_scatter_by: Sequence[str] = (),
    rows_per_salt: int = ROWS_PER_SALT // 100,
) -> DataFrame:
    """Left join two DataFrames, salting keys that are hot on either or both sides.

    Each task produces at most about ``rows_per_salt`` squared output rows per key.
    """
    right = right.where(F.isnotnull(key))
    hot_keys = _find_hot_keys(left, right, [key], rows_per_salt)
    salted_left = _add_salts(
        left, hot_keys, [key], "left", "right", _hash_with_partition_id(left_scatter_by)
    )
    salted_right = _add_salts(
        right,
        hot_keys,
        [key],
        "right",
        "left",
        _hash_with_partition_id(right_scatter_by),
    )
    joined = salted_left.join(salted_right, [key, *SALTS], "left")
    # A replicated left row always matches under some salt, so drop its unmatched replicas.
    is_valid_row = F.isnotnull("_right_repeated") | ~F.col("_left_repeated")
    return joined.where(is_valid_row).drop(*SALTS, "_left_repeated", "_right_repeated")


def apply_to_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    scatter_by: Sequence[str],
    rows_per_tile: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Cogroup both sides into tiles by ``keys`` and salt, and apply ``func`` to each tile.

    A tile has up to about ``rows_per_tile`` rows per side. Every pair of left and right rows with
    the same key appears in exactly one tile. ``func`` reduces the tile, for example to each row's
    best matches, so the full cross product is never emitted.
    """
    arrow_schema = to_arrow_schema(schema)

    def process_tile(left_tile: pa.Table, right_tile: pa.Table) -> pa.Table:
        if len(left_tile) and len(right_tile):
            return func(left_tile, right_tile).select(schema.names).cast(arrow_schema)
        return arrow_schema.empty_table()

    ship_package(left.sparkSession)
    hot_keys = _find_hot_keys(left, right, keys, rows_per_tile)
    salt_hash = F.xxhash64(*scatter_by)
    left_tiles = _add_salts(left, hot_keys, keys, "left", "right", salt_hash).groupBy(
        *keys, *SALTS
    )
    # Re-alias the columns to avoid ambiguous references when both sides share the same lineage.
    right = right.toDF(*right.columns)
    right_tiles = _add_salts(right, hot_keys, keys, "right", "left", salt_hash).groupBy(
        *keys, *SALTS
    )
    return left_tiles.cogroup(right_tiles).applyInArrow(process_tile, schema)
