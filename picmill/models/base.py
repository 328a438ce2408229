"""Model interfaces and helpers for loading models and running inference on workers.

A model is a small, hashable spec, usually a frozen dataclass. It is serialised to the workers,
where its ``load`` method builds a function that maps a batch of inputs to one result per input:

==============  ==============================  ==========================  =================
Model           Input                           Result                      Extra attribute
==============  ==============================  ==========================  =================
detector        image (height x width x RGB)    list of ``Box``             ``device``
emotion model   image                           list of ``Face``
OCR reader      image                           list of ``Token``
image encoder   image                           vector
text encoder    text                            vector                      ``dimension``
text scorer     text                            number
==============  ==============================  ==========================  =================
"""

import functools
import traceback
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple, Protocol

from pyspark.sql import DataFrame

from picmill.functions.boxes import DEFAULT_MIN_CONF
from picmill.functions.status import OUT_OF_MEMORY_MESSAGE

BatchFunction = Callable[[list], Sequence]

# Emotion scores for one face, keyed by the names in ``schema.EMOTIONS``.
Face = dict[str, float]


class Box(NamedTuple):
    """A bounding box in pixel coordinates. ``name`` is set by detectors that provide class labels."""

    x1: float
    y1: float
    x2: float
    y2: float
    conf: float | None
    class_index: int | None
    name: str | None = None


class Token(NamedTuple):
    """A text span recognised by OCR."""

    text: str
    conf: float


class Model(Protocol):
    """A hashable model spec."""

    def load(self) -> BatchFunction:
        """Load the model and return its batch inference function."""


class Detector(Model, Protocol):
    """An object detector; ``device`` is 'gpu' or 'cpu'."""

    device: str


class TextEncoder(Model, Protocol):
    """A text encoder; ``dimension`` is its embedding size."""

    dimension: int


@dataclass(frozen=True)
class Detection:
    """Object detection settings.

    Each image on which ``detector`` runs out of memory is retried once with ``fallback``.
    ``classes`` maps ``class_index`` to ``label``; if omitted, the detector's own labels are used.
    """

    detector: Detector
    fallback: Detector | None = None
    classes: DataFrame | None = None
    min_conf: float = DEFAULT_MIN_CONF


@dataclass(frozen=True)
class VisualModels:
    """Models used by the visual stage."""

    detection: Detection
    emotions: Model


@dataclass(frozen=True)
class TextModels:
    """Models used by the text stage."""

    reader: Model
    encoder: TextEncoder


class ModelUnavailableError(RuntimeError):
    """Raised when a model fails to load, as opposed to failing on a specific input."""


class InferenceResult(NamedTuple):
    """The model output or error details for one input."""

    value: Any = None
    error: str | None = None
    traceback: str | None = None
    out_of_memory: bool = False


@functools.lru_cache(maxsize=8)
def loaded(model: Model) -> BatchFunction:
    """Return the model's inference function, cached per worker process and model spec."""
    try:
        return model.load()
    except Exception as error:
        raise ModelUnavailableError(
            f"{type(model).__name__} could not be loaded: {error}"
        ) from error


def call_with_error_isolation(
    batch_fn: BatchFunction, inputs: Sequence
) -> list[InferenceResult]:
    """Call ``batch_fn`` on a batch, isolating errors to the inputs that cause them.

    A failed batch is bisected until each failure is narrowed down to a single input. None inputs
    are skipped and get an empty result.
    """
    results = iter(
        _call_or_bisect(batch_fn, [item for item in inputs if item is not None])
    )
    return [InferenceResult() if item is None else next(results) for item in inputs]


def _call_or_bisect(batch_fn: BatchFunction, inputs: list) -> list[InferenceResult]:
    if not inputs:
        return []
    try:
        return [
            InferenceResult(value)
            for _, value in zip(inputs, batch_fn(inputs), strict=True)
        ]
    except ModelUnavailableError:
        raise
    except Exception as error:
        if len(inputs) == 1:
            return [_result_from_error(error)]
    # Retry outside the except block so that memory held by the failed call is released first.
    mid = len(inputs) // 2
    return _call_or_bisect(batch_fn, inputs[:mid]) + _call_or_bisect(
        batch_fn, inputs[mid:]
    )


def _result_from_error(error: Exception) -> InferenceResult:
    message, trace = (
        text.encode(errors="replace").decode()
        for text in (
            str(error) or type(error).__name__,
            "".join(traceback.format_exception(error)),
        )
    )
    out_of_memory = (
        isinstance(error, MemoryError)
        or type(error).__name__ == "OutOfMemoryError"
        or OUT_OF_MEMORY_MESSAGE in message
    )
    return InferenceResult(None, message, trace, out_of_memory)
