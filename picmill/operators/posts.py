"""Join images to their posts. The filename is the only join key and is not unique on either side."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from picmill.functions.text import WHITE_SPACE, lower_case, strip
from picmill.functions.values import fraction_where
from picmill.operators.records import get_latest_rows
from picmill.operators.skew import salted_left_join, salted_lookup_join
from picmill.runtime import checkpoint


def get_latest_visits(visits: DataFrame) -> DataFrame:
    """Return the most recently scraped row for each post."""
    return get_latest_rows(visits, ["post_id"], "scraped_at")


def normalize_columns(metadata: DataFrame) -> DataFrame:
    """Normalize column names the same way as CSV headers, raising ``ValueError`` if any collide."""
    names = [
        name.lower().strip(WHITE_SPACE).replace(" ", "_") for name in metadata.columns
    ]
    if len(set(names)) < len(names):
        raise ValueError(
            f"Some of these column names are equal once cleaned: {metadata.columns}"
        )
    return metadata.toDF(*names)


def join_metadata(
    images: DataFrame, metadata: DataFrame, on: str = "filename"
) -> DataFrame:
    """Left join images to all matching metadata rows.

    The metadata's column names are normalized and its ``subreddit`` column is dropped.
    """
    metadata = normalize_columns(metadata).drop("subreddit")
    id_cols = [
        name
        for name in ("post_id", "scraped_at", "post_title")
        if name in metadata.columns
    ]
    return salted_left_join(images, metadata, on, ["path"], id_cols)


def _materialize_image_keys(images: DataFrame) -> DataFrame:
    """Checkpoint the image keys, as joins scan them twice and listing packed images reads their bytes."""
    return checkpoint(images.select("path", "subreddit", "filename"))


def find_unmatched_images(images: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return images without metadata; ``near_match`` flags a match after trimming and lowercasing."""
    normalized_name = strip(lower_case("filename")).alias("loose_name")
    image_keys = _materialize_image_keys(images).select("*", normalized_name)
    filenames = metadata.select("filename").distinct()
    normalized_names = filenames.select(
        normalized_name, F.lit(True).alias("found")
    ).distinct()
    unmatched = salted_lookup_join(image_keys, filenames, "filename", "anti", ["path"])
    return salted_lookup_join(
        unmatched,
        normalized_names,
        "loose_name",
        "left",
        ["path"],
        keys_from=image_keys,
    ).select("path", "subreddit", "filename", F.isnotnull("found").alias("near_match"))


def match_report(images: DataFrame, metadata: DataFrame) -> DataFrame:
    """Report unmatched images and join fan-out per subreddit without running the full metadata join."""
    filename_stats = metadata.groupBy("filename").agg(
        F.count("*").alias("matches"),
        (F.min("post_id") < F.max("post_id")).alias("is_ambiguous"),
    )
    joined = salted_lookup_join(
        _materialize_image_keys(images), filename_stats, "filename", "left", ["path"]
    )
    return joined.groupBy("subreddit").agg(
        F.count("*").alias("images"),
        F.count_if(F.isnull("matches")).alias("unmatched"),
        F.count_if(F.col("matches") > 1).alias("multiplied"),
        F.count_if("is_ambiguous").alias("ambiguous"),
        F.sum(F.coalesce("matches", F.lit(1))).alias("joined_rows"),
        fraction_where(F.isnotnull("matches")).alias("match_share"),
    )
