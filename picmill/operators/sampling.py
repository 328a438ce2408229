"""Small, deterministic samples for manual inspection. Each task keeps only its local top N rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from picmill.functions.paths import local_path
from picmill.operators.records import filter_detections, filter_nonblank_text
from picmill.schema import RECORD_KEY

_MAX_FILTER_VALUES = 10_000


def preview(df: DataFrame, n: int, key_cols: Sequence[str] = RECORD_KEY) -> DataFrame:
    """Return the first ``n`` rows ordered by ``key_cols``, nulls last."""
    return df.orderBy(*map(F.asc_nulls_last, key_cols)).limit(n)


def rank_top_n(
    df: DataFrame, n: int, order_by: Sequence[Column], rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, with a 1-based rank in ``rank_col``."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def sample_rows(
    df: DataFrame, n: int, seed: int, key_cols: Sequence[str] = RECORD_KEY
) -> DataFrame:
    """Sample ``n`` rows by hashing ``seed`` and the keys, independent of row order and partitioning."""
    key_hash = F.md5(F.concat_ws(":", F.lit(str(seed)), *key_cols))
    return df.orderBy(key_hash, *map(F.asc_nulls_last, key_cols)).limit(n)


def fetch_by_path(
    df: DataFrame, selected_paths: DataFrame, max_paths: int
) -> DataFrame:
    """Return the rows whose path is in ``selected_paths``, which must have at most ``max_paths`` rows.

    Small path sets become an IN predicate that is pushed down to the scan for data skipping.
    """
    paths = selected_paths.select("path")
    if max_paths > _MAX_FILTER_VALUES:
        return df.join(paths, "path", "semi")
    return df.filter(F.col("path").isin([row.path for row in paths.take(max_paths)]))


def sample_crops(records: DataFrame, n: int = 6, seed: int = 5) -> DataFrame:
    """Sample ``n`` records that have a crop."""
    return sample_rows(filter_detections(records, need_crop=True), n, seed)


def sample_text_crops(
    records: DataFrame, n: int = 6, seed: int = 7, max_chars: int = 50
) -> DataFrame:
    """Sample ``n`` crops with OCR text, using the first ``max_chars`` characters as a caption."""
    captioned = filter_nonblank_text(records).select(
        *RECORD_KEY,
        "crop_path",
        F.coalesce("label", F.lit("")).alias("label"),
        F.substring("ocr_text", 1, max_chars).alias("text_start"),
    )
    return sample_crops(captioned, n, seed)


def sample_image_detections(
    records: DataFrame, n: int = 6, seed: int = 30
) -> DataFrame:
    """Sample ``n`` images that have a detection and return all their records, adding ``local_path``."""
    image_paths = filter_detections(records).select("path").distinct()
    sampled = fetch_by_path(records, sample_rows(image_paths, n, seed, ["path"]), n)
    return sampled.withColumn("local_path", local_path("path"))


def annotation_sample(records: DataFrame, n: int = 500) -> DataFrame:
    """Return the first ``n`` records that have crop text, ordered by record key."""
    return preview(filter_nonblank_text(records), n)
