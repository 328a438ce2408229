"""Queries on the image tree and the source archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from picmill.functions.paths import has_image_extension
from picmill.operators import catalog
from picmill.operators.visual import extract_image_properties
from picmill.plans import image_tree
from picmill.queries import dataset
from picmill.queries.dataset import IMAGE_ROOT, location
from picmill.queries.shared_sql import HAS_IMAGE_EXTENSION, TRIM_PATTERN
from picmill.runtime import make_scratch_path, ensure_min_partitions
from picmill.sources import archives
from picmill.sources.files import list_files_recursive

# Maps the dataset's misspelled subreddit folders to their correct names.
SUBREDDIT_CORRECTIONS = {"quillowispse": "quillowisps"}

_MEMBER_KEY = ("archive_name", "entry", "member")

_FILES_UNDER_ROOT_SQL = f"""
    SELECT path, string_split(substr(path, {len(IMAGE_ROOT) + 2}), '/') AS segments
    FROM image_files WHERE starts_with(path, '{IMAGE_ROOT}/')
"""


def _list_image_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    return list_files_recursive(spark, location(sf_dir, "image_files"))


def scan_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the input images for feature extraction, with subreddit and file name parsed from the path."""
    return dataset.images(spark, sf_dir).drop("content")


SCAN_IMAGES_SQL = r"""
    SELECT path, regexp_extract(path, '/images/([^/]+)/', 1) AS subreddit,
           string_split(path, '/')[-1] AS filename,
           replace(replace(path, 'file://', ''), 'file:', '') AS local_path, size_bytes, modified_at
    FROM image_files
    WHERE octet_length(content) > 0 AND regexp_matches(path, '\.(jpg|jpeg|png)$')
      AND NOT regexp_matches(path, '(^|/)[._]')
"""


def images_per_subreddit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the images directly under each subreddit folder, with a grand total."""
    return catalog.images_per_subreddit(_list_image_tree(spark, sf_dir), IMAGE_ROOT)


IMAGES_PER_SUBREDDIT_SQL = f"""
    SELECT grouping(segments[1]) = 1 AS is_total, segments[1] AS subreddit,
           count(*) FILTER (len(segments) = 2 AND {HAS_IMAGE_EXTENSION}) AS images
    FROM ({_FILES_UNDER_ROOT_SQL}) WHERE len(segments) > 1
    GROUP BY ROLLUP (segments[1])
"""


def corpus_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the image count and the subreddits that a run will process."""
    return catalog.corpus_inventory(_list_image_tree(spark, sf_dir), IMAGE_ROOT)


CORPUS_INVENTORY_SQL = f"""
    SELECT count(*) AS images, count(DISTINCT folder) AS subreddits,
           coalesce(list_sort(list(DISTINCT folder) FILTER (folder IS NOT NULL)), [])
               AS subreddit_names
    FROM (SELECT CASE WHEN len(segments) > 1 THEN segments[1] END AS folder
          FROM ({_FILES_UNDER_ROOT_SQL}) WHERE {HAS_IMAGE_EXTENSION})
"""


def validate_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the tree's paths by whether a subreddit and an image file name can be parsed from them."""
    return catalog.validate_paths(_list_image_tree(spark, sf_dir))


VALIDATE_PATHS_SQL = r"""
    SELECT regexp_matches(path, '/images/[^/]+/') AS has_subreddit,
           regexp_matches(path, '[^/]\.(jpg|jpeg|png)$') AS has_filename,
           count(*) AS files, min(path) AS example_path
    FROM image_files GROUP BY ALL
"""


def flatten_layout_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy the tree into one folder per subreddit and return each image's target path and outcome."""
    source = location(sf_dir, "image_files")
    target = make_scratch_path(spark, "flat-tree")
    result = image_tree.flatten_layout_job(
        spark, source, target, SUBREDDIT_CORRECTIONS, IMAGE_ROOT
    )
    return result.table.drop("stored_path")


FLAT_LAYOUT_SQL = f"""
    WITH cleaned AS (
        SELECT path, segments[-1] AS filename,
               list_filter([
                   regexp_replace(regexp_replace(
                       replace(replace(replace(folder, ' (1)', ''), ' (2)', ''), ' (3)', ''),
                       {TRIM_PATTERN}, '', 'g'), '_fil$', '')
                   FOR folder IN list_resize(segments, len(segments) - 1)
               ], lambda name: name <> '')[1] AS name
        FROM ({_FILES_UNDER_ROOT_SQL}) WHERE {HAS_IMAGE_EXTENSION} AND NOT contains(path, '/.')
    ), targeted AS (
        SELECT path, if(name = 'quillowispse', 'quillowisps', name) AS subreddit,
               subreddit || '/' || filename AS target_path
        FROM cleaned
    )
    SELECT *, CASE WHEN target_path IS NULL THEN 'skipped'
                   WHEN count(*) OVER (PARTITION BY target_path) > 1 THEN 'collision'
                   ELSE 'placed' END AS outcome
    FROM targeted
"""


def expand_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per file in the source archives, with its size and checksum."""
    source_archives = archives.read_archives(spark, location(sf_dir, "image_archives"))
    files = archives.expand_archives(source_archives, max_content_bytes=0).files
    return files.select(*_MEMBER_KEY, "subreddit", "size_bytes", "content_md5")


def decode_archive_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the readability, dimensions and mean colour of each image in the source archives."""

    def extract_member_properties(members: DataFrame) -> DataFrame:
        is_image_or_error = F.isnotnull("problem") | has_image_extension(
            "member", any_case=True
        )
        size_error = F.raise_error(
            F.concat("member", F.lit(" is too large to decode in a table."))
        )
        content = F.coalesce("content", F.when(F.isnull("problem"), size_error))
        return extract_image_properties(
            ensure_min_partitions(
                members.filter(is_image_or_error).withColumn("content", content)
            )
        )

    source_archives = archives.read_archives(spark, location(sf_dir, "image_archives"))
    return archives.expand_archives(
        source_archives, extract_member_properties
    ).files.select(
        *_MEMBER_KEY,
        "image_format",
        "readable",
        "width",
        "height",
        "r_mean",
        "g_mean",
        "b_mean",
    )


def ingest_archives_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the archives of subreddits missing from the tree, and list the files written."""
    return image_tree.ingest_archives_job(
        spark,
        location(sf_dir, "image_archives"),
        make_scratch_path(spark, "image-tree"),
        packed=location(sf_dir, "image_files"),
        root=IMAGE_ROOT,
    ).table
