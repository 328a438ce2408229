"""Builds a consistent set of models from configuration."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import SparkSession

from picmill.functions.boxes import DEFAULT_MIN_CONF
from picmill.models import pretrained, stand_ins
from picmill.models.base import (
    Detection,
    Detector,
    Model,
    TextEncoder,
    TextModels,
    VisualModels,
)
from picmill.models.word_vectors import word_vector_encoder
from picmill.schema import OBJECT_CLASSES, VISION_WEIGHTS, WORD_VECTORS
from picmill.sources.tables import read_table


@dataclass(frozen=True)
class ModelChoice:
    """Settings for selecting pretrained models (the default) or stubs that need no pretrained weights.

    ``word_vectors`` overrides the pretrained text encoder, and ``onnx_image_encoder`` or
    ``vision_weights`` overrides the pretrained image encoder. ``classes`` overrides the detector's
    own labels. Workers without a GPU fall back to the CPU regardless of ``device``.
    """

    stand_ins: bool = False
    device: Literal["gpu", "cpu"] = "gpu"
    detector_weights: str = pretrained.YoloDetector.weights
    min_conf: float = DEFAULT_MIN_CONF
    no_cpu_retry: bool = False
    classes: str | None = None
    reader_weights: str | None = None
    download_reader: bool = False
    text_encoder: str = pretrained.SentenceEncoder.name
    word_vectors: str | None = None
    dimension: int = pretrained.SentenceEncoder.dimension
    onnx_image_encoder: str | None = None
    vision_weights: str | None = None

    def _detector(self, device: str) -> Detector:
        if self.stand_ins:
            return stand_ins.StubDetector()
        return pretrained.YoloDetector(self.detector_weights, device, self.min_conf)

    def visual(self, spark: SparkSession) -> VisualModels:
        """Build the models for the visual stage."""
        fallback = None if self.no_cpu_retry else self._detector("cpu")
        classes = (
            read_table(spark, self.classes, OBJECT_CLASSES) if self.classes else None
        )
        detection = Detection(
            self._detector(self.device), fallback, classes, self.min_conf
        )
        emotions = (
            stand_ins.StubEmotionClassifier()
            if self.stand_ins
            else pretrained.FerEmotions()
        )
        return VisualModels(detection, emotions)

    def reader(self) -> Model:
        """Build the OCR reader."""
        if self.stand_ins:
            return stand_ins.StubOcrReader()
        return pretrained.EasyOcrReader(
            self.reader_weights, device=self.device, download=self.download_reader
        )

    def encoder(self, spark: SparkSession) -> TextEncoder:
        """Build the text encoder."""
        if self.word_vectors:
            vectors_df = read_table(spark, self.word_vectors, WORD_VECTORS)
            return word_vector_encoder(vectors_df, self.dimension)
        if self.stand_ins:
            raise ValueError("The stand-in text encoder needs a table of word vectors.")
        return pretrained.SentenceEncoder(
            self.text_encoder, self.dimension, self.device
        )

    def text(self, spark: SparkSession) -> TextModels:
        """Build the models for the text stage."""
        return TextModels(self.reader(), self.encoder(spark))

    def image_encoder(self, spark: SparkSession) -> Model:
        """Build the image encoder."""
        if self.onnx_image_encoder:
            return pretrained.OnnxImageEncoder(self.onnx_image_encoder)
        if self.vision_weights:
            return stand_ins.PatchEncoder.from_table(
                read_table(spark, self.vision_weights, VISION_WEIGHTS)
            )
        if self.stand_ins:
            raise ValueError(
                "The stand-in image encoder needs a table of vision weights."
            )
        return pretrained.ClipImageEncoder(device=self.device)

    def sentiment_scorer(self) -> Model:
        """Build the sentiment model."""
        if self.stand_ins:
            raise ValueError(
                "The stand-in for the sentiment model is a lexicon; name its table."
            )
        return pretrained.SentimentClassifier(device=self.device)
