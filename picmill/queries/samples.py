"""Queries that prepare records for manual review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from picmill.functions.boxes import caption
from picmill.operators import records, sampling
from picmill.plans import final_tables, review
from picmill.queries.dataset import feature_records, location
from picmill.queries.pictures import pixel_summary
from picmill.queries.shared_sql import NON_WHITESPACE_PATTERN
from picmill.runtime import make_scratch_path
from picmill.sources.stages import read_stage

_CAPTION_SQL = """
    coalesce(label, '?') || CASE WHEN isfinite(conf)
        THEN ' conf=' || round(conf::VARCHAR::DECIMAL(38, 25), 3) ELSE '' END AS caption
"""


def box_overlays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rectangle, label position and caption used to draw each detection."""
    return records.build_box_overlays(feature_records(spark, sf_dir)).drop("label")


BOX_OVERLAYS_SQL = f"""
    SELECT path, detection_id, bbox[1] AS x, bbox[2] AS y,
           bbox[3]::BIGINT - bbox[1] AS w, bbox[4]::BIGINT - bbox[2] AS h,
           greatest(0, bbox[2]::BIGINT - 6)::INTEGER AS label_y, {_CAPTION_SQL}
    FROM feature_records WHERE detection_id >= 0 AND len(bbox) = 4 AND list_count(bbox) = 4
"""


def annotated_images_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each image annotated with its bounding boxes, flagging missing or corrupt images."""
    images_path = location(sf_dir, "image_files")
    output_path = make_scratch_path(spark, "annotated")
    annotated_df = review.annotated_images_job(
        feature_records(spark, sf_dir), images_path, output_path
    ).table
    box_count = F.size("overlays").cast("long").alias("boxes")
    return annotated_df.select(
        "path", box_count, "image_state", "width", "height", "pixels_md5"
    )


def fetch_record_crops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the stored crop for each stage A record, flagging missing or corrupt crops."""
    records_df = read_stage(
        spark,
        location(sf_dir, "stage_a_raw"),
        ["detection_id", "label", "conf", "crop_path"],
    )
    crops_path = location(sf_dir, "crop_files")
    crops_df = review.load_record_crops(
        records_df.drop("subreddit", "filename"), crop_files=crops_path
    )
    return crops_df.select("*", *pixel_summary()).drop("image")


def sample_crops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample six random crops with their captions for a gallery."""
    caption_col = caption(F.col("label"), F.col("conf")).alias("caption")
    sample_df = sampling.sample_crops(feature_records(spark, sf_dir))
    return sample_df.select("path", "detection_id", "crop_path", caption_col)


CROP_SAMPLE_SQL = f"""
    SELECT path, detection_id, crop_path, {_CAPTION_SQL}
    FROM feature_records WHERE detection_id >= 0 AND crop_path IS NOT NULL
    ORDER BY md5('5:' || path || ':' || detection_id), path, detection_id LIMIT 6
"""


def sample_text_crops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample six random crops with OCR text, for checking the text against the image."""
    return sampling.sample_text_crops(feature_records(spark, sf_dir))


TEXT_CROP_SAMPLE_SQL = f"""
    SELECT path, detection_id, crop_path, coalesce(label, '') AS label,
           left(ocr_text, 50) AS text_start
    FROM feature_records
    WHERE detection_id >= 0 AND crop_path IS NOT NULL AND regexp_matches(ocr_text, {NON_WHITESPACE_PATTERN})
    ORDER BY md5('7:' || path || ':' || detection_id), path, detection_id LIMIT 6
"""


def detections_of_sampled_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all records of six randomly sampled images, for drawing their bounding boxes."""
    sample_df = sampling.sample_image_detections(feature_records(spark, sf_dir))
    return sample_df.select(
        "path", "local_path", "detection_id", "label", "conf", "bbox"
    )


SAMPLED_IMAGE_DETECTIONS_SQL = """
    SELECT path, replace(replace(path, 'file://', ''), 'file:', '') AS local_path,
           detection_id, label, conf, bbox
    FROM feature_records
    WHERE path IN (SELECT path FROM feature_records WHERE detection_id >= 0 GROUP BY path
                   ORDER BY md5('30:' || path), path LIMIT 6)
"""


def annotation_export_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the first 500 records with crop text as CSV for annotators."""
    output_path = make_scratch_path(spark, "annotation")
    return final_tables.annotation_export_job(
        feature_records(spark, sf_dir), output_path
    ).table


ANNOTATION_SAMPLE_SQL = f"""
    SELECT path, detection_id, filename, label, ocr_text, ocr_global_text
    FROM feature_records WHERE regexp_matches(ocr_text, {NON_WHITESPACE_PATTERN})
    ORDER BY path, detection_id NULLS LAST LIMIT 500
"""
