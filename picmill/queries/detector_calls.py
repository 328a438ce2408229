"""Queries on the log of raw detector responses."""

from pyspark.sql import DataFrame, SparkSession

from picmill.operators import detections
from picmill.queries import dataset


def _load_detector_calls(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dataset.table(spark, sf_dir, "detector_calls")


def detector_call_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each image's status and error message, resolved from its first call and any retry."""
    return detections.resolve_calls(_load_detector_calls(spark, sf_dir)).drop("boxes")


DETECTOR_CALL_STATUS_SQL = """
    WITH calls AS (SELECT DISTINCT path, attempt, device, error FROM detector_calls)
    SELECT a.path,
           CASE WHEN a.error IS NULL THEN a.device
                WHEN a.error = 'yolo_model_not_loaded' THEN 'yolo_unavailable'
                WHEN NOT contains(a.error, 'CUDA out of memory') THEN 'yolo_error'
                WHEN b.path IS NULL THEN 'oom'
                WHEN b.error IS NULL THEN 'cpu_fallback_after_oom'
                ELSE 'oom_fallback_failed' END AS status,
           if(status = 'oom_fallback_failed', a.error || '; cpu_retry=' || b.error, a.error)
               AS yolo_error,
           CASE WHEN a.error IS NULL THEN 1 WHEN status = 'cpu_fallback_after_oom' THEN 2 END
               AS used_attempt
    FROM calls a LEFT JOIN calls b ON a.path = b.path AND b.attempt = 2
    WHERE a.attempt = 1
"""

_USED_BOXES_SQL = f"""
    SELECT s.*, list_filter(c.boxes, lambda box: box IS NOT NULL) AS boxes
    FROM ({DETECTOR_CALL_STATUS_SQL}) s
    LEFT JOIN (SELECT DISTINCT path, attempt, boxes FROM detector_calls) c
        ON s.path = c.path AND s.used_attempt = c.attempt
"""


def number_detections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return logged detections with IDs and labels, plus a sentinel row for each image with none."""
    responses = detections.resolve_calls(_load_detector_calls(spark, sf_dir))
    records = detections.assign_detection_ids(
        responses, dataset.table(spark, sf_dir, "object_classes")
    )
    return records.select(
        "path", "detection_id", "label", "conf", "bbox", "status", "yolo_error"
    )


NUMBERED_DETECTIONS_SQL = f"""
    WITH confident AS (
        SELECT *, list_filter(boxes, lambda b: b.conf IS NULL OR (b.conf > 0.25 AND NOT isnan(b.conf)))
                      AS kept
        FROM ({_USED_BOXES_SQL})
    ), numbered AS (
        SELECT path, status, yolo_error, box, place,
               [try_cast(trunc(c) AS INTEGER) FOR c IN [box.x1, box.y1, box.x2, box.y2]] AS corners
        FROM confident, unnest(kept) WITH ORDINALITY AS element(box, place)
    )
    SELECT path, (place - 1)::INTEGER AS detection_id,
           coalesce(label, box.class_index::VARCHAR) AS label, box.conf AS conf,
           CASE WHEN list_count(corners) = 4 THEN corners END AS bbox,
           if(status IN ('gpu', 'cpu'), 'ok', status) AS status, yolo_error
    FROM numbered LEFT JOIN object_classes c ON c.class_index = box.class_index
    UNION ALL
    SELECT path, -1, NULL, NULL, NULL, status, yolo_error
    FROM confident WHERE coalesce(len(kept), 0) = 0
"""


def clamp_boxes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clip each logged bounding box to the image bounds and flag whether the crop is non-empty."""
    return detections.clamp_boxes(_load_detector_calls(spark, sf_dir))


CLAMPED_BOXES_SQL = """
    WITH clipped AS (
        SELECT path, attempt, (place - 1)::INTEGER AS box_index,
               greatest(trunc(box.x1), 0) AS x1, greatest(trunc(box.y1), 0) AS y1,
               least(trunc(box.x2), width) AS x2, least(trunc(box.y2), height) AS y2,
               coalesce(width IS NOT NULL AND height IS NOT NULL AND x2 > x1 AND y2 > y1
                        AND isfinite(box.x1) AND isfinite(box.y1)
                        AND isfinite(box.x2) AND isfinite(box.y2), false) AS has_crop
        FROM (SELECT DISTINCT * FROM detector_calls),
             unnest(boxes) WITH ORDINALITY AS element(box, place)
    )
    SELECT path, attempt, box_index, has_crop,
           CASE WHEN has_crop THEN [x1, y1, x2, y2]::INTEGER[] END AS crop_box,
           CASE WHEN has_crop THEN (x2 - x1)::BIGINT * (y2 - y1)::BIGINT END AS crop_pixels
    FROM clipped
"""


def confidence_threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the detections and images retained at each confidence threshold from 5% to 95%."""
    return detections.threshold_sweep(_load_detector_calls(spark, sf_dir))


THRESHOLD_SWEEP_SQL = f"""
    SELECT threshold::INTEGER AS threshold_percent, sum(kept)::BIGINT AS detections,
           count(path) FILTER (kept > 0) AS images_with,
           count(path) FILTER (kept = 0) AS images_without
    FROM (SELECT threshold, path,
                 coalesce(len(list_filter(boxes, lambda b:
                     b.conf IS NULL OR (b.conf > threshold / 100 AND NOT isnan(b.conf)))), 0) AS kept
          FROM range(5, 100, 5) AS thresholds(threshold)
          LEFT JOIN ({_USED_BOXES_SQL}) ON used_attempt IS NOT NULL)
    GROUP BY threshold
"""
