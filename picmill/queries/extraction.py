"""Queries that run an extraction job on the image directory and return its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from picmill.models.base import TextModels, VisualModels
from picmill.models.stand_ins import StubOcrReader, PatchEncoder
from picmill.plans import extraction, reruns
from picmill.queries import dataset
from picmill.queries.dataset import location, with_emotion_scores
from picmill.runtime import make_scratch_path
from picmill.schema import IMAGE_FIELDS, TEXT_FIELDS, VISUAL_FIELDS

_TEXT_COLUMNS = ("ocr_text", "ocr_global_text", "embedded_text", "embedding")


def _prepare_job_args(
    spark: SparkSession, sf_dir: str
) -> tuple[str, str, VisualModels, TextModels]:
    """Return the image source path, a new output path, and the visual and text models."""
    return (
        location(sf_dir, "image_files"),
        make_scratch_path(spark, "extraction"),
        dataset.visual_models(spark, sf_dir),
        dataset.text_models(spark, sf_dir),
    )


def visual_stage_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run stage A and return each image's detections with crops, colours, emotions and status."""
    folders = extraction.RunFolders.inside(make_scratch_path(spark, "extraction"))
    images_path = location(sf_dir, "image_files")
    models = dataset.visual_models(spark, sf_dir)
    result = extraction.visual_stage_job(
        spark, images_path, folders.stage_a, folders.crops, models
    )
    return with_emotion_scores(result.table.select(*IMAGE_FIELDS, *VISUAL_FIELDS))


def text_stage_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run stage B to add crop text, full-image text and an embedding to each checkpoint record."""
    result = extraction.text_stage_job(
        spark,
        location(sf_dir, "stage_a_raw"),
        location(sf_dir, "image_files"),
        make_scratch_path(spark, "text-stage"),
        dataset.text_models(spark, sf_dir),
        crop_files=location(sf_dir, "crop_files"),
    )
    return result.table.select(
        *IMAGE_FIELDS, "record_index", "detection_id", "label", "status", *_TEXT_COLUMNS
    )


def two_stage_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run stage A, then run stage B separately from the checkpoint to simulate a restart."""
    job_args = _prepare_job_args(spark, sf_dir)
    extraction.two_stage_job(spark, *job_args, skip_b=True)
    records_df = extraction.two_stage_job(spark, *job_args, skip_a=True).table
    output_df = records_df.select(*IMAGE_FIELDS, *VISUAL_FIELDS, *_TEXT_COLUMNS).drop(
        "yolo_error"
    )
    return with_emotion_scores(output_df)


def stage_json_export_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export each stage as one JSON array per image and summarise each array."""
    images_path, output_path, *models = _prepare_job_args(spark, sf_dir)
    exported_df = extraction.json_export_job(
        spark, images_path, output_path, f"{output_path}/crops", *models
    ).table
    parsed_records = F.from_json(
        "records_json", "array<struct<label: string, ocr_text: string>>"
    )
    return exported_df.withColumn("objects", parsed_records).select(
        "stage",
        *IMAGE_FIELDS,
        F.size("objects").cast("long").alias("records"),
        F.array_compact("objects.label").alias("labels"),
        F.array_compact("objects.ocr_text").alias("ocr_texts"),
        "records_json",
    )


def single_pass_features_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract all visual and text features in a single pass over the images."""
    records_df = extraction.single_pass_job(
        spark, *_prepare_job_args(spark, sf_dir)
    ).table
    return with_emotion_scores(records_df.drop("record_index", "error", "traceback"))


def full_extraction_run_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the extraction pipeline end to end and return a one-row summary of all stages."""
    return extraction.full_extraction_job(
        spark, *_prepare_job_args(spark, sf_dir), dataset.IMAGE_ROOT
    ).table


def trial_extraction_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a trial extraction on the first 50 images, writing features and embeddings separately."""
    return extraction.trial_job(spark, *_prepare_job_args(spark, sf_dir)).table.select(
        "path",
        "detection_id",
        "label",
        "conf",
        "bbox",
        "v_mean",
        "dominant_emotion",
        *TEXT_FIELDS,
    )


def resume_visual_stage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resume the interrupted visual stage and report which images were kept, replaced or inserted."""
    folders = extraction.RunFolders.inside(make_scratch_path(spark, "resumed"))
    return reruns.resume_visual_stage_job(
        spark,
        location(sf_dir, "image_files"),
        location(sf_dir, "stage_a_raw"),
        folders.stage_a,
        folders.crops,
        dataset.visual_models(spark, sf_dir),
    ).table


def image_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each image's embedding from the stub vision model, along with its OCR text."""
    images_path = location(sf_dir, "image_files")
    output_path = make_scratch_path(spark, "image-embeddings")
    encoder = PatchEncoder.from_table(dataset.table(spark, sf_dir, "vision_weights"))
    return extraction.image_embeddings_job(
        spark, images_path, output_path, encoder, StubOcrReader()
    ).table
