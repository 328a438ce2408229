"""The single entry point for processing images in Python workers.

Decoded images are much larger than their source files, so they should not be decoded twice or
transferred between the JVM and Python. ``apply_image_steps`` decodes each image once, applies any
number of *steps* to it and returns only their small, typed results. ID assignment, labelling, status
resolution and all joins happen downstream in Spark.
"""

import functools
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType

from picmill.functions.status import NOT_LOADED_MESSAGE
from picmill.imaging import color, png
from picmill.imaging.decode import UnreadableImageError, decode_image
from picmill.models.base import (
    Box,
    Detection,
    Detector,
    Model,
    ModelUnavailableError,
    InferenceResult,
    call_with_error_isolation,
    loaded,
)
from picmill.runtime import ship_package
from picmill.schema import (
    BINARY,
    BOOLEAN,
    BOX_FIELDS,
    COLOR_STATS,
    DOUBLE,
    EMOTION_SCORES,
    INT,
    STRING,
    struct,
)

BATCH_SIZE = 32
_BATCH_BYTES = 128 * 2**20

# RGB bytes of shape (height, width, 3), or None for an unreadable image or an empty crop.
Picture = np.ndarray | None


class ImageStep(Protocol):
    """A callable that returns one value of ``result_type`` for each image in a batch."""

    result_type: DataType

    def __call__(self, pictures: Sequence[Picture]) -> Sequence: ...


def _result_struct_type(value_type: DataType) -> DataType:
    return struct(
        value=value_type, error=STRING, traceback=STRING, out_of_memory=BOOLEAN
    )


class FunctionStep:
    """Applies a plain function to each image."""

    def __init__(self, function: Callable[[np.ndarray], Any], result_type: DataType):
        self._function = function
        self.result_type = result_type

    def __call__(self, pictures: Sequence[Picture]) -> list:
        return [
            None if picture is None else self._function(picture) for picture in pictures
        ]


class PredictionStep:
    """Runs inference, returning each image's ``value``, or ``error`` and ``traceback`` on failure."""

    def __init__(self, model: Model, value_type: DataType):
        self._model = model
        self._arrow_type = to_arrow_type(value_type)
        self.result_type = _result_struct_type(value_type)

    def __call__(self, pictures: Sequence[Picture]) -> list[InferenceResult]:
        return call_with_error_isolation(self._predict, pictures)

    def _predict(self, pictures: list[np.ndarray]) -> list:
        predictions = list(loaded(self._model)(pictures))
        # Validate the schema here so a malformed prediction fails only its image, not the whole task.
        pa.array(predictions, self._arrow_type)
        return predictions


class DetectionStep:
    """Detects objects and applies ``crop_steps`` to the crops that pass the confidence filter.

    Returns the ``first`` attempt, the ``retry`` if any, and ``boxes``: an inference result whose
    value is the list of boxes, each with the crop step results as additional fields.
    """

    def __init__(self, detection: Detection, **crop_steps: ImageStep):
        self._detector = detection.detector
        self._fallback = detection.fallback
        self._min_conf = detection.min_conf
        self._crop_steps = list(crop_steps.values())
        self._unavailable: set[Detector] = set()
        attempt_type = struct(device=STRING, error=STRING, out_of_memory=BOOLEAN)
        step_types = {name: step.result_type for name, step in crop_steps.items()}
        box_type = struct(**BOX_FIELDS, name=STRING, **step_types)
        self.result_type = struct(
            first=attempt_type,
            retry=attempt_type,
            boxes=_result_struct_type(ArrayType(box_type)),
        )

    def __call__(self, pictures: Sequence[Picture]) -> list[tuple]:
        attempts, detections = [], []
        for picture, result in zip(pictures, self._ask(self._detector, pictures)):
            first = (self._detector.device, result.error, result.out_of_memory)
            retry = None
            if result.out_of_memory and self._fallback:
                (result,) = self._ask(self._fallback, [picture])
                retry = self._fallback.device, result.error, result.out_of_memory
            attempts.append((first, retry))
            detections.append(None if result.error else (picture, result.value))
        box_results = call_with_error_isolation(self._describe, detections)
        return [(*attempt, boxes) for attempt, boxes in zip(attempts, box_results)]

    def _ask(
        self, detector: Detector, pictures: Sequence[Picture]
    ) -> list[InferenceResult]:
        if detector not in self._unavailable:
            try:
                results = call_with_error_isolation(loaded(detector), pictures)
            except ModelUnavailableError:
                self._unavailable.add(detector)
            else:
                unreadable = InferenceResult(error="the image is unreadable")
                return [
                    unreadable if p is None else result
                    for p, result in zip(pictures, results)
                ]
        return [InferenceResult(error=NOT_LOADED_MESSAGE)] * len(pictures)

    def _describe(
        self, detections: list[tuple[np.ndarray, Sequence]]
    ) -> list[list[tuple]]:
        filtered_boxes = [
            [box for box in map(_parse_box, boxes) if self._counts(box)]
            for _, boxes in detections
        ]
        crops = [
            _crop(picture, box)
            for (picture, _), boxes in zip(detections, filtered_boxes)
            for box in boxes
        ]
        step_results = [iter(step(crops)) for step in self._crop_steps]
        return [
            [(*box, *map(next, step_results)) for box in boxes]
            for boxes in filtered_boxes
        ]

    def _counts(self, box: Box) -> bool:
        return box.conf is None or box.conf > self._min_conf


def _parse_box(reply: Sequence) -> Box:
    *corners, conf, class_index, name = Box(*reply)
    optional_fields = zip((float, int, str), (conf, class_index, name))
    return Box(
        *map(float, corners),
        *(None if v is None else cast(v) for cast, v in optional_fields)
    )


def _crop(picture: np.ndarray, box: Box) -> Picture:
    x1, y1, x2, y2 = (max(0, int(corner)) for corner in box[:4])
    region = picture[y1:y2, x1:x2]
    return region if region.size else None


def _as_spark_image(picture: np.ndarray) -> tuple:
    return (*picture.shape, picture[..., ::-1].tobytes())


PIXELS_STEP = FunctionStep(
    _as_spark_image, struct(height=INT, width=INT, nChannels=INT, data=BINARY)
)
SHAPE_STEP = FunctionStep(np.shape, struct(height=INT, width=INT, nChannels=INT))
PNG_STEP = FunctionStep(png.encode, BINARY)
MEAN_COLOR_STEP = FunctionStep(
    color.channel_means, struct(r_mean=DOUBLE, g_mean=DOUBLE, b_mean=DOUBLE)
)
COLOR_STATS_STEP = FunctionStep(color.color_stats, COLOR_STATS)

make_emotion_step = functools.partial(
    PredictionStep, value_type=ArrayType(EMOTION_SCORES)
)
make_ocr_step = functools.partial(
    PredictionStep, value_type=ArrayType(struct(text=STRING, conf=DOUBLE))
)


def _decode_batches(
    contents: Iterable[bytes | None], batch_size: int
) -> Iterator[tuple[list, list]]:
    """Yield batches of decoded images, each with a parallel list of decode errors."""
    pictures, errors, buffered_bytes = [], [], 0
    for content in contents:
        try:
            picture, error = decode_image(content), None
            buffered_bytes += picture.nbytes
        except UnreadableImageError as exc:
            picture, error = None, str(exc)
        pictures.append(picture)
        errors.append(error)
        if len(pictures) == batch_size or buffered_bytes > _BATCH_BYTES:
            yield pictures, errors
            pictures, errors, buffered_bytes = [], [], 0
    if pictures:
        yield pictures, errors


def apply_image_steps(
    files: DataFrame, batch_size: int = BATCH_SIZE, **steps: ImageStep
) -> DataFrame:
    """Decode ``content`` and replace it with ``readable``, ``decode_error`` and one column per step.

    Batches hold ``batch_size`` images, or fewer if the images are very large. No shuffle is needed.
    """
    result_type = struct(
        decode_error=STRING, **{name: s.result_type for name, s in steps.items()}
    )
    arrow_type = to_arrow_type(result_type)

    def process_images(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for contents in batches:
            for pictures, errors in _decode_batches(contents.to_pylist(), batch_size):
                step_results = (step(pictures) for step in steps.values())
                yield pa.array(list(zip(errors, *step_results)), arrow_type)

    ship_package(files.sparkSession)
    # Spark may evaluate a deterministic UDF twice: once for a filter and again for the output.
    process_udf = F.arrow_udf(process_images, result_type).asNondeterministic()
    processed = files.withColumn("_seen", process_udf("content")).drop("content")
    readable = F.isnull("_seen.decode_error").alias("readable")
    return processed.select("*", readable, "_seen.*").drop("_seen")
