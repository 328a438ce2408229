"""Queries that process post metadata and join it to images."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from picmill.models.stand_ins import StubOcrReader
from picmill.operators import posts
from picmill.plans import metadata as jobs
from picmill.queries import dataset
from picmill.queries.corpus import SCAN_IMAGES_SQL
from picmill.queries.dataset import location
from picmill.queries.shared_sql import TRIM_PATTERN
from picmill.runtime import make_scratch_path
from picmill.schema import IMAGE_FIELDS
from picmill.sources import metadata

_STANDARD_COLUMNS = ("filename", "subreddit", *jobs.POST_COLUMN_TYPES)


def _select_or_null(df: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns, filling missing ones with nulls."""
    null_col = F.lit(None).cast("string")
    return df.select(
        *(name if name in df.columns else null_col.alias(name) for name in columns)
    )


def consolidate_metadata_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the metadata export, write it as one CSV dataset and read it back."""
    source_path = location(sf_dir, "metadata_files")
    output_path = make_scratch_path(spark, "metadata")
    result = jobs.consolidate_metadata_job(
        spark, source_path, output_path, kind="export"
    )
    return _select_or_null(result.table, "source_path", *_STANDARD_COLUMNS)


def union_subreddit_metadata_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the per-subreddit metadata files by column name and read the result back."""
    source_path = location(sf_dir, "metadata_files")
    output_path = make_scratch_path(spark, "metadata")
    result = jobs.union_metadata_job(spark, source_path, output_path, kind="subreddit")
    return _select_or_null(
        result.table, "subreddit_source", *_STANDARD_COLUMNS, "flair"
    )


def ocr_metadata_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each image's OCR text to its typed post metadata, write the result and read it back."""
    result = jobs.ocr_metadata_job(
        spark,
        location(sf_dir, "image_files"),
        location(sf_dir, "metadata_files"),
        make_scratch_path(spark, "image-text"),
        StubOcrReader(),
        kind="export",
    )
    return result.table.select(
        *IMAGE_FIELDS, "extracted_text", "failed", *jobs.POST_COLUMN_TYPES
    )


def validate_metadata(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether the rows of each metadata file can be joined to images."""
    files_df = metadata.read_metadata_files(spark, location(sf_dir, "metadata_files"))
    return metadata.validate_metadata(files_df)


def infer_metadata_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the type of each column in the metadata export from all of its values."""
    files_df = metadata.read_metadata_files(
        spark, location(sf_dir, "metadata_files"), "export"
    )
    return metadata.infer_column_types(files_df)


def join_features_metadata(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Left join feature records to post visits on filename, keeping every match."""
    record_cols = ("path", "detection_id", "subreddit", "filename", "label")
    post_cols = ("post_id", "post_title", "score", "scraped_at")
    joined_df = posts.join_metadata(
        dataset.feature_records(spark, sf_dir).select(*record_cols),
        dataset.load_post_visits(spark, sf_dir),
    )
    return joined_df.select(*record_cols, *post_cols)


FEATURES_WITH_METADATA_SQL = """
    SELECT r.path, r.detection_id, r.subreddit, r.filename, r.label,
           p.post_id, p.post_title, p.score, p.scraped_at
    FROM feature_records r LEFT JOIN post_metadata p ON r.filename = p.filename
"""


def unmatched_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return images with no matching post, flagging those that match on a normalised filename."""
    return posts.find_unmatched_images(
        dataset.images(spark, sf_dir), dataset.load_post_visits(spark, sf_dir)
    )


UNMATCHED_IMAGES_SQL = f"""
    SELECT path, subreddit, filename,
           EXISTS (FROM post_metadata p
                   WHERE lower(regexp_replace(p.filename, {TRIM_PATTERN}, '', 'g'))
                       = lower(regexp_replace(i.filename, {TRIM_PATTERN}, '', 'g'))) AS near_match
    FROM ({SCAN_IMAGES_SQL}) i
    WHERE NOT EXISTS (FROM post_metadata p WHERE p.filename = i.filename)
"""


def metadata_match_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report unmatched images and fan-out in the image-to-post join, per subreddit."""
    return posts.match_report(
        dataset.images(spark, sf_dir), dataset.load_post_visits(spark, sf_dir)
    )


METADATA_MATCH_REPORT_SQL = f"""
    SELECT subreddit, count(*) AS images, count(*) FILTER (matches = 0) AS unmatched,
           count(*) FILTER (matches > 1) AS multiplied, count(*) FILTER (posts > 1) AS ambiguous,
           sum(greatest(matches, 1))::BIGINT AS joined_rows,
           count(*) FILTER (matches > 0) / count(*) AS match_share
    FROM (SELECT i.path, i.subreddit, count(post_id) AS matches, count(DISTINCT post_id) AS posts
          FROM ({SCAN_IMAGES_SQL}) i LEFT JOIN post_metadata p ON i.filename = p.filename
          GROUP BY ALL)
    GROUP BY ALL
"""
