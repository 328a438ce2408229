"""Stub models that need no pretrained weights, for trial runs and deterministic pipeline tests.

Three of them decode synthetic markers in an image's red channel. They exercise decoding,
cropping, batching and error handling, but their output is meaningless on real images.
"""

import itertools
from dataclasses import dataclass, field
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from picmill.arrays import to_matrix, normalize_rows
from picmill.functions.vectors import is_valid_vector
from picmill.imaging.color import resize
from picmill.models.base import BatchFunction, Box, Face, Token
from picmill.schema import EMOTIONS

# Red channel values that mark an object, a face and a text character.
OBJECT_RED = 254
FACE_REDS = range(252, 253)
TEXT_REDS = range(240, 250)

_BOX_MARGIN = 2
_PATCH_GRID = 7
_PATCH_INPUTS = 3 * _PATCH_GRID**2


def _find_pixel_runs(image: np.ndarray, red_range: range) -> list[np.ndarray]:
    """Return the horizontal runs of pixels whose red value is in ``red_range``, in row-major order."""
    # uint8 subtraction wraps around, so a single comparison checks both bounds.
    indices = np.flatnonzero(image[..., 0] - np.uint8(red_range.start) < len(red_range))
    if not len(indices):
        return []
    rows, columns = np.divmod(indices, image.shape[1])
    pixels = image[rows, columns]
    padded_indices = indices + rows
    bounds = [
        0,
        *(np.flatnonzero(padded_indices[1:] > padded_indices[:-1] + 1) + 1).tolist(),
        len(indices),
    ]
    return [pixels[start:end] for start, end in itertools.pairwise(bounds)]


@dataclass(frozen=True)
class StubDetector:
    """Detects one object per distinct colour with red value 254; the green value is the class index.

    Confidence is the fraction of the unpadded bounding box filled by that colour. ``max_pixels``
    simulates an out-of-memory error on larger images.
    """

    device: str = "cpu"
    max_pixels: int | None = None

    def load(self) -> BatchFunction:
        return lambda images: [self._detect(image) for image in images]

    def _detect(self, image: np.ndarray) -> list[Box]:
        height, width = image.shape[:2]
        if self.max_pixels is not None and height * width > self.max_pixels:
            raise MemoryError(
                f"{self.device} is out of memory at {width} x {height} pixels"
            )
        indices = np.flatnonzero(image[..., 0] == OBJECT_RED)
        marker_pixels = image.reshape(-1, 3).take(indices, axis=0)
        color_keys = marker_pixels[:, 1] * np.int32(256) + marker_pixels[:, 2]
        boxes = []
        for color_key in np.unique(color_keys).tolist():
            ys, xs = np.divmod(indices[color_keys == color_key], width)
            x1 = int(xs.min())
            y1 = int(ys[0])
            x2 = int(xs.max()) + 1
            y2 = int(ys[-1]) + 1
            corners = (
                x1 - _BOX_MARGIN,
                y1 - _BOX_MARGIN,
                x2 + _BOX_MARGIN,
                y2 + _BOX_MARGIN,
            )
            boxes.append(
                Box(*corners, len(xs) / ((x2 - x1) * (y2 - y1)), color_key // 256)
            )
        return sorted(boxes, key=lambda box: -box.conf)


@dataclass(frozen=True)
class StubEmotionClassifier:
    """Decodes the first pixel run with red value 252 as a face; its seven green values are emotion percentages."""

    def load(self) -> BatchFunction:
        return lambda images: [self._faces(image) for image in images]

    @staticmethod
    def _faces(image: np.ndarray) -> list[Face]:
        runs = _find_pixel_runs(image, FACE_REDS)
        if runs and len(runs[0]) != len(EMOTIONS):
            raise ValueError(f"a face of {len(runs[0])} pixels cannot be scored")
        return [dict(zip(EMOTIONS, (run[:, 1] / 100).tolist())) for run in runs[:1]]


@dataclass(frozen=True)
class StubOcrReader:
    """Decodes each pixel run with red values 240 to 249 as a token; green and blue encode the code points."""

    def load(self) -> BatchFunction:
        return lambda images: [self._tokens(image) for image in images]

    @staticmethod
    def _tokens(image: np.ndarray) -> list[Token]:
        tokens = []
        for run in _find_pixel_runs(image, TEXT_REDS):
            code_points = np.frombuffer(run[:, 1:].tobytes(), ">u2").astype("<u4")
            text = code_points.tobytes().decode("utf-32-le", errors="replace")
            conf_level_sum = sum(run[:, 0].tolist()) - (TEXT_REDS.start - 1) * len(run)
            tokens.append(Token(text, conf_level_sum / (len(TEXT_REDS) * len(run))))
        return tokens


@dataclass(frozen=True)
class PatchEncoder:
    """A linear image encoder that multiplies the mean colours of a 7 x 7 patch grid by ``weights``.

    Inputs are centred on mid-grey, and the output is L2-normalised.
    """

    weights: bytes = field(repr=False)

    @classmethod
    def from_table(cls, df: DataFrame, dimension: int = 512) -> Self:
        """Load one weight ``vector`` per ``input_index`` (3 * patch + channel); invalid vectors become zeros."""
        is_valid_index = F.col("input_index").between(0, _PATCH_INPUTS - 1)
        rows = (
            df.filter(is_valid_index & is_valid_vector("vector", dimension))
            .limit(_PATCH_INPUTS)
            .toArrow()
        )
        weights = np.zeros((_PATCH_INPUTS, dimension), np.float32)
        weights[rows["input_index"].to_numpy()] = to_matrix(rows["vector"]).reshape(
            -1, dimension
        )
        return cls(weights.tobytes())

    def load(self) -> BatchFunction:
        weights = np.frombuffer(self.weights, np.float32).reshape(_PATCH_INPUTS, -1)

        def encode(images: list[np.ndarray]) -> np.ndarray:
            patches = np.array([resize(image, _PATCH_GRID).ravel() for image in images])
            return normalize_rows((patches - 127.5) @ weights).astype(np.float32)

        return encode
