"""Run object detection and convert the results to records with IDs and labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from picmill.functions import boxes, status
from picmill.functions.boxes import DEFAULT_MIN_CONF
from picmill.models.base import Detection
from picmill.operators.pixels import DetectionStep, ImageStep, apply_image_steps
from picmill.schema import NO_DETECTION


def resolve_attempts(results: DataFrame) -> DataFrame:
    """Add ``status``, ``yolo_error`` and ``used_attempt``, derived from ``first`` and ``retry``."""
    first, retry = F.col("first"), F.col("retry")
    return results.withColumns(
        {
            "status": status.detector_status(first, retry),
            "yolo_error": status.detector_message(first, retry),
            "used_attempt": status.used_attempt(first, retry),
        }
    )


def resolve_calls(calls: DataFrame) -> DataFrame:
    """Pivot a detector call log to one row per image, with its status and the used attempt's ``boxes``."""
    attempt = F.struct(
        "device",
        "error",
        F.col("error").contains(status.OUT_OF_MEMORY_MESSAGE).alias("out_of_memory"),
    )
    attempt_cols = [
        F.any_value(F.when(F.col("attempt") == attempt_number, value), True).alias(
            name + suffix
        )
        for attempt_number, name in enumerate(("first", "retry"), 1)
        for suffix, value in (("", attempt), ("_boxes", F.col("boxes")))
    ]
    results = calls.groupBy("path").agg(*attempt_cols).filter(F.isnotnull("first"))
    used_attempt = F.col("used_attempt")
    used_boxes = F.when(used_attempt == 1, F.col("first_boxes")).when(
        used_attempt == 2, F.col("retry_boxes")
    )
    return resolve_attempts(results).select(
        "path", "status", "yolo_error", used_attempt, used_boxes.alias("boxes")
    )


def run_detector(
    images: DataFrame,
    detection: Detection,
    crop_steps: dict[str, ImageStep] | None = None,
    **options
) -> DataFrame:
    """Return one row per image with ``status``, ``attempts``, ``yolo_error`` and ``boxes``.

    Boxes are filtered by confidence, and each includes the results of ``crop_steps`` on its crop.
    A failure outside the detector sets the status to 'stage_a_error' and populates ``error`` and
    ``traceback``. ``options`` are passed to ``apply_image_steps``.
    """
    processed = apply_image_steps(
        images, reply=DetectionStep(detection, **(crop_steps or {})), **options
    )
    results = resolve_attempts(processed.select("*", "reply.first", "reply.retry"))
    boxes_result = F.col("reply.boxes")
    error_status = F.when(boxes_result["error"].isNotNull(), status.VISUAL_STAGE_ERROR)
    return results.withColumns(
        {
            "status": F.coalesce(error_status, "status"),
            "attempts": F.when(F.isnull("retry"), 1).otherwise(2),
            "boxes": boxes_result["value"],
            "error": boxes_result["error"],
            "traceback": boxes_result["traceback"],
        }
    ).drop("reply", "first", "retry", "used_attempt")


def assign_detection_ids(
    results: DataFrame, classes: DataFrame | None, min_conf: float = DEFAULT_MIN_CONF
) -> DataFrame:
    """Explode boxes that pass ``min_conf``, adding ``detection_id``, ``label``, ``conf`` and ``bbox``.

    An image with no such box gets one sentinel record with ID -1, or null if the whole image failed.
    The ID is the box's index in the filtered array, so assigning it needs no shuffle.
    """
    filtered_boxes = boxes.filter_boxes_by_confidence("boxes", min_conf)
    records = results.select(
        "*", F.posexplode_outer(filtered_boxes).alias("place", "box")
    ).drop("boxes")
    box = F.col("box")
    if classes is not None:
        records = records.join(
            classes, box["class_index"] == classes["class_index"], "left"
        )
        label = F.coalesce("label", box["class_index"].cast("string"))
    elif "name" in records.schema["box"].dataType.names:
        label = box["name"]
    else:
        label = F.lit(None).cast("string")
    sentinel_id = F.when(F.col("status") != status.VISUAL_STAGE_ERROR, NO_DETECTION)
    return records.withColumns(
        {
            "record_index": F.zeroifnull("place"),
            "detection_id": F.coalesce("place", sentinel_id),
            "label": label,
            "conf": box["conf"],
            "bbox": boxes.truncate_corners(box),
            "status": status.record_status(F.col("status"), F.isnotnull("place")),
        }
    ).drop("place", "class_index")


def detect_objects(
    images: DataFrame,
    detection: Detection,
    crop_steps: dict[str, ImageStep] | None = None,
    **options
) -> DataFrame:
    """Run the detector and assign detection IDs, returning at least one record per image."""
    results = run_detector(images, detection, crop_steps, **options)
    return assign_detection_ids(results, detection.classes, detection.min_conf)


def clamp_boxes(calls: DataFrame) -> DataFrame:
    """Clip each logged box to the image bounds, adding ``has_crop`` and the crop area in pixels."""
    raw_boxes = calls.dropDuplicates(["path", "attempt"]).select(
        "path",
        "attempt",
        "width",
        "height",
        F.posexplode("boxes").alias("box_index", "box"),
    )
    clipped = boxes.clip_corners(F.col("box"), F.col("width"), F.col("height"))
    crop_rect = boxes.rectangle(F.col("crop_box"))
    return raw_boxes.withColumn("crop_box", clipped).select(
        "path",
        "attempt",
        "box_index",
        F.isnotnull("crop_box").alias("has_crop"),
        "crop_box",
        (crop_rect["w"] * crop_rect["h"]).alias("crop_pixels"),
    )


def threshold_sweep(
    calls: DataFrame, percents: Sequence[int] = range(5, 100, 5)
) -> DataFrame:
    """Count the detections and images retained at each confidence threshold in a single pass."""
    thresholds = F.explode(F.lit(list(percents))).alias("threshold_percent")
    filtered_boxes = boxes.filter_boxes_by_confidence(
        "boxes", F.col("threshold_percent") / 100
    )
    images = (
        resolve_calls(calls)
        .filter(F.isnotnull("used_attempt"))
        .select("boxes", thresholds)
    )
    box_counts = images.select(
        "threshold_percent", F.zeroifnull(F.array_size(filtered_boxes)).alias("kept")
    )
    # Ensure every threshold has a row, even if there are no images.
    placeholders = calls.sparkSession.range(1, numPartitions=1).select(
        thresholds, F.lit(None)
    )
    return (
        box_counts.union(placeholders)
        .groupBy("threshold_percent")
        .agg(
            F.zeroifnull(F.sum("kept")).alias("detections"),
            F.count_if(F.col("kept") > 0).alias("images_with"),
            F.count_if(F.col("kept") == 0).alias("images_without"),
        )
    )
