"""Column expressions that derive image and record statuses from detector attempts.

An attempt is a struct of ``device``, ``error`` and ``out_of_memory``, or null if it never ran.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Detector error messages that get special handling.
NOT_LOADED_MESSAGE = "yolo_model_not_loaded"
OUT_OF_MEMORY_MESSAGE = "CUDA out of memory"

# Values of the status column, in addition to device names.
OK = "ok"
UNAVAILABLE = "yolo_unavailable"
DETECTOR_ERROR = "yolo_error"
OUT_OF_MEMORY = "oom"
RETRY_SUCCEEDED = "cpu_fallback_after_oom"
RETRY_FAILED = "oom_fallback_failed"
VISUAL_STAGE_ERROR = "stage_a_error"
TEXT_STAGE_ERROR = "stage_b_error"

# Statuses of images that the visual stage should reprocess.
INCOMPLETE_STATUSES = (
    VISUAL_STAGE_ERROR,
    DETECTOR_ERROR,
    UNAVAILABLE,
    OUT_OF_MEMORY,
    RETRY_FAILED,
)


def detector_status(first: Column, retry: Column) -> Column:
    """Return the device name if the first attempt succeeded, otherwise the error or retry status."""
    return (
        F.when(first["error"].isNull(), first["device"])
        .when(first["error"] == NOT_LOADED_MESSAGE, UNAVAILABLE)
        .when(~first["out_of_memory"], DETECTOR_ERROR)
        .when(retry.isNull(), OUT_OF_MEMORY)
        .when(retry["error"].isNull(), RETRY_SUCCEEDED)
        .otherwise(RETRY_FAILED)
    )


def detector_message(first: Column, retry: Column) -> Column:
    """Return the first attempt's error, even if the retry succeeded, appending any OOM retry error."""
    combined_error = F.concat(first["error"], F.lit("; cpu_retry="), retry["error"])
    return F.coalesce(F.when(first["out_of_memory"], combined_error), first["error"])


def used_attempt(first: Column, retry: Column) -> Column:
    """Return the number of the attempt whose boxes are used, or null if neither succeeded."""
    retry_succeeded = (
        first["out_of_memory"] & retry.isNotNull() & retry["error"].isNull()
    )
    return F.when(first["error"].isNull(), 1).when(retry_succeeded, 2)


def record_status(image_status: Column, is_detection: Column) -> Column:
    """Return 'ok' for a detection from the first attempt, otherwise the image's status."""
    return F.when(is_detection & image_status.isin("gpu", "cpu"), OK).otherwise(
        image_status
    )
