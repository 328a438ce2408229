"""Queries that apply a single model or metric to every image."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from picmill.models.base import Detection
from picmill.models.stand_ins import StubDetector, StubEmotionClassifier, StubOcrReader
from picmill.operators import catalog, detections, ocr, visual
from picmill.operators.records import filter_detections
from picmill.plans.extraction import crop_job
from picmill.queries import dataset
from picmill.runtime import make_scratch_path, ensure_min_partitions
from picmill.schema import COLOR_STAT_NAMES

# The simulated GPU and CPU run out of memory on images larger than these limits.
GPU_MAX_PIXELS = 40_000
CPU_MAX_PIXELS = 250_000


def pixel_summary() -> list[Column]:
    """Return the width, height and pixel checksum columns for a decoded ``image``."""
    return [
        F.col("image.width"),
        F.col("image.height"),
        F.md5("image.data").alias("pixels_md5"),
    ]


def decode_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each image's dimensions and pixel checksum; unreadable files are kept and flagged."""
    decoded_df = visual.decode_images(dataset.load_repartitioned_images(spark, sf_dir))
    return decoded_df.select("path", "readable", *pixel_summary())


def detect_objects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ID, label and bounding box of each detection that meets the confidence threshold."""
    records_df = detections.detect_objects(
        dataset.load_repartitioned_images(spark, sf_dir),
        dataset.detection(spark, sf_dir),
    )
    return filter_detections(records_df).select(
        "path", "detection_id", "label", "conf", "bbox"
    )


def detect_with_memory_fallback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each image's detection status with memory limits on the GPU and its CPU fallback."""
    detection = Detection(
        StubDetector("gpu", GPU_MAX_PIXELS),
        fallback=StubDetector("cpu", CPU_MAX_PIXELS),
    )
    detection_count = F.zeroifnull(F.array_size("boxes")).alias("detections")
    results_df = detections.run_detector(
        dataset.load_repartitioned_images(spark, sf_dir), detection
    )
    return results_df.select(
        "path", "status", "attempts", detection_count, "yolo_error"
    )


def crop_regions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a crop for each detection and return the stored crops' paths, dimensions and checksums."""
    images_path = dataset.location(sf_dir, "image_files")
    crops_path = make_scratch_path(spark, "crops")
    crops_df = crop_job(spark, images_path, crops_path, Detection(StubDetector())).table
    return visual.decode_images(crops_df).select(
        "path", "detection_id", "crop_path", *pixel_summary()
    )


def crop_color_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute RGB means, RGB standard deviations and HSV means for each detected object."""
    stats_df = visual.color_stats(
        dataset.load_repartitioned_images(spark, sf_dir), Detection(StubDetector())
    )
    return stats_df.select("path", "detection_id", *COLOR_STAT_NAMES)


def face_emotions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return emotion scores for the first face in each detected object."""
    images_df = dataset.load_repartitioned_images(spark, sf_dir)
    emotions_df = visual.face_emotions(
        images_df, Detection(StubDetector()), StubEmotionClassifier()
    )
    return dataset.with_emotion_scores(
        emotions_df.select(
            "path", "detection_id", "emotions", "dominant_emotion", "fer_error"
        )
    )


def ocr_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each OCR token with its confidence."""
    return ocr.ocr_tokens(
        dataset.load_repartitioned_images(spark, sf_dir), StubOcrReader()
    )


def ocr_crops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run OCR on every stored crop file."""
    return ocr.ocr_crops(
        ensure_min_partitions(dataset.table(spark, sf_dir, "crop_files")),
        StubOcrReader(),
    )


def ocr_failure_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the fraction of images for which OCR returns no text."""
    return ocr.ocr_failure_rate(
        dataset.load_repartitioned_images(spark, sf_dir), StubOcrReader()
    )


def ocr_spot_check_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return OCR text and path keys for five sampled images, for review before a full run."""
    sample_df = catalog.sample_images(
        spark, dataset.location(sf_dir, "image_files"), size=5, seed=42
    )
    return ocr.spot_check(sample_df, StubOcrReader())
