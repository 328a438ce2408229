"""Image file discovery, layout planning and corpus statistics."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from picmill.functions import paths
from picmill.operators.sampling import preview, sample_rows
from picmill.operators.skew import salted_lookup_join
from picmill.runtime import checkpoint
from picmill.sources.fetch import fetch_files, fetch_packed, packed_row_locator
from picmill.sources.files import read_files, get_root_path
from picmill.storage import is_packed


def filter_images(files: DataFrame, any_case: bool = False) -> DataFrame:
    """Keep the files whose path ends in .jpg, .jpeg or .png."""
    return files.filter(paths.has_image_extension("path", any_case))


def with_path_keys(files: DataFrame, anchor: str = "images") -> DataFrame:
    """Add ``subreddit`` (the folder after ``anchor``) and ``filename`` columns parsed from the path."""
    keys = {
        "subreddit": paths.extract_subreddit("path", anchor),
        "filename": paths.file_name("path"),
    }
    return files.withColumns(keys)


def scan_images(
    files: DataFrame, root: str | None = None, any_case: bool = False
) -> DataFrame:
    """Return the files eligible for extraction: non-empty, not hidden, and with an image extension.

    A file is hidden if its name or any parent folder's starts with a dot or an underscore. Segments
    of ``root`` are not checked, so the root itself may be inside a hidden folder.
    """
    relative_path = (
        F.col("path")
        if root is None
        else F.coalesce(paths.relative_to("path", root), F.lit(""))
    )
    visible_files = files.filter(
        ~F.col("is_empty") & ~paths.has_segment_starting_with(relative_path, "._")
    )
    return with_path_keys(filter_images(visible_files, any_case)).select(
        "path",
        "subreddit",
        "filename",
        paths.local_path("path").alias("local_path"),
        "size_bytes",
        "modified_at",
        "content",
    )


def read_images(
    spark: SparkSession, location: str, any_case: bool = False
) -> DataFrame:
    """Read an image directory or packed dataset and apply ``scan_images``."""
    root = None if is_packed(location) else get_root_path(spark, location, None)
    return scan_images(read_files(spark, location), root, any_case)


def read_first_images(spark: SparkSession, location: str, size: int) -> DataFrame:
    """Return the first ``size`` rows of ``read_images``, ordered by path."""
    return _read_selected_images(
        spark, location, lambda listing: preview(listing, size, ["path"])
    )


def sample_images(
    spark: SparkSession, location: str, size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows of ``read_images`` deterministically, based only on ``seed`` and the paths."""
    return _read_selected_images(
        spark, location, lambda listing: sample_rows(listing, size, seed, ["path"])
    )


def _read_selected_images(
    spark: SparkSession, location: str, choose: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """List file metadata once, then fetch content directly from storage for the selected images only."""
    listing = read_images(spark, location).drop("content")
    if is_packed(location):
        return fetch_packed(
            location,
            checkpoint(choose(listing.select(*listing.columns, packed_row_locator()))),
        )
    return fetch_files(location, checkpoint(choose(listing)))


def images_per_subreddit(files: DataFrame, root: str) -> DataFrame:
    """Count the images in each top-level folder under ``root`` (non-recursively) and append a total row."""
    relative_path = paths.relative_to("path", root)
    is_direct_image = paths.has_image_extension(
        "path", any_case=True
    ) & ~relative_path.like("%/%/%")
    folder_counts = (
        files.groupBy(paths.top_level_folder(relative_path).alias("subreddit"))
        .agg(F.count_if(is_direct_image).alias("images"))
        .filter(F.isnotnull("subreddit"))
        .select(F.lit(False).alias("is_total"), "subreddit", "images")
    )
    total = folder_counts.agg(F.lit(True), F.lit(None), F.zeroifnull(F.sum("images")))
    return folder_counts.union(total)


def _count_images_by_folder(files: DataFrame, root: str) -> DataFrame:
    relative_path = paths.relative_to("path", root)
    images = filter_images(files, any_case=True).filter(relative_path.isNotNull())
    return images.groupBy(
        paths.top_level_folder(relative_path).alias("subreddit")
    ).count()


def corpus_size(files: DataFrame, root: str) -> DataFrame:
    """Return one row counting the ``source_images`` at any depth under ``root`` and their ``subreddits``."""
    return _count_images_by_folder(files, root).agg(
        F.zeroifnull(F.sum("count")).alias("source_images"),
        F.count("subreddit").alias("subreddits"),
    )


def corpus_inventory(files: DataFrame, root: str) -> DataFrame:
    """Return one row with the image count, subreddit count and sorted subreddit names under ``root``."""
    return _count_images_by_folder(files, root).agg(
        F.zeroifnull(F.sum("count")).alias("images"),
        F.count("subreddit").alias("subreddits"),
        F.sort_array(F.collect_list("subreddit")).alias("subreddit_names"),
    )


def validate_paths(files: DataFrame) -> DataFrame:
    """Count paths, grouped by whether a subreddit and an image file name can be parsed from them."""
    has_filename = paths.has_image_extension("path") & (paths.file_stem("path") != "")
    return files.groupBy(
        (paths.extract_subreddit("path") != "").alias("has_subreddit"),
        has_filename.alias("has_filename"),
    ).agg(F.count("*").alias("files"), F.min("path").alias("example_path"))


def plan_flat_layout(
    files: DataFrame, root: str, corrections: Mapping[str, str]
) -> DataFrame:
    """Plan a layout with one folder per subreddit, adding ``subreddit``, ``target_path`` and ``outcome``.

    The subreddit is the outermost folder with a non-empty cleaned name. The outcome is 'skipped' if
    there is none, 'collision' if another image has the same target path, and 'placed' otherwise.
    """
    relative_path = paths.relative_to("path", root)
    folders = F.regexp_extract_all(relative_path, F.lit("([^/]*+)/"), 1)
    cleaned_folders = F.transform(
        folders, lambda name: paths.clean_folder_name(name, corrections)
    )
    with_targets = (
        filter_images(files, any_case=True)
        .filter(~paths.has_segment_starting_with(relative_path, "."))
        .withColumn("subreddit", F.get(F.array_remove(cleaned_folders, ""), 0))
        .withColumn(
            "target_path", F.concat("subreddit", F.lit("/"), paths.file_name("path"))
        )
    )
    target_counts = with_targets.groupBy("target_path").agg(
        F.count("*").alias("claims")
    )
    collisions = target_counts.filter("claims > 1")
    outcome = (
        F.when(F.isnull("target_path"), "skipped")
        .when(F.isnotnull("claims"), "collision")
        .otherwise("placed")
    )
    joined = salted_lookup_join(
        with_targets, collisions, "target_path", scatter_by=["path"]
    )
    return joined.select(*with_targets.columns, outcome.alias("outcome"))
