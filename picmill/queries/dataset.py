"""Loaders for the tables in a dataset folder and for the stub models used with its marked images."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from picmill import schema
from picmill.functions.emotions import emotion_scores
from picmill.models.base import Detection, TextEncoder, TextModels, VisualModels
from picmill.models.stand_ins import StubDetector, StubEmotionClassifier, StubOcrReader
from picmill.models.word_vectors import word_vector_encoder
from picmill.operators.catalog import read_images
from picmill.runtime import ensure_min_partitions
from picmill.sources.tables import read_table

IMAGE_ROOT = "file:/data/images"
DIMENSION = 384
IMAGE_EMBEDDING_DIMENSION = 512

TABLES = {
    "image_files": schema.IMAGE_FILES,
    "image_archives": schema.ARCHIVE_FILES,
    "metadata_files": schema.METADATA_FILES,
    "post_metadata": schema.POST_VISITS,
    "detector_calls": schema.DETECTOR_CALLS,
    "stage_a_raw": schema.STAGE_A_JSON,
    "crop_files": schema.CROP_FILES,
    "features_raw": schema.STAGE_B_JSON,
    "feature_records": schema.FEATURE_RECORDS,
    "object_classes": schema.OBJECT_CLASSES,
    "word_vectors": schema.WORD_VECTORS,
    "search_queries": schema.SEARCH_QUERIES,
    "picture_vectors": schema.PICTURE_VECTORS,
    "vision_weights": schema.VISION_WEIGHTS,
    "sentiment_lexicon": schema.SENTIMENT_LEXICON,
}


def location(sf_dir: str, name: str) -> str:
    """Return the Parquet path of a table."""
    return f"{str(sf_dir).rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return read_table(spark, location(sf_dir, name), TABLES[name])


def feature_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the typed feature table."""
    return table(spark, sf_dir, "feature_records")


def load_post_visits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the typed post metadata."""
    return table(spark, sf_dir, "post_metadata")


def images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the input images for feature extraction."""
    return read_images(spark, location(sf_dir, "image_files"))


def load_repartitioned_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the input images with enough partitions to use all cores for image processing."""
    return ensure_min_partitions(images(spark, sf_dir))


def detection(spark: SparkSession, sf_dir: str) -> Detection:
    """Return the stub detector with the dataset's class names."""
    classes = table(spark, sf_dir, "object_classes")
    return Detection(StubDetector(), fallback=StubDetector(), classes=classes)


def visual_models(spark: SparkSession, sf_dir: str) -> VisualModels:
    """Return the stub models for the visual stage."""
    return VisualModels(detection(spark, sf_dir), StubEmotionClassifier())


def encoder(spark: SparkSession, sf_dir: str) -> TextEncoder:
    """Build a text encoder from the dataset's word vectors."""
    return word_vector_encoder(table(spark, sf_dir, "word_vectors"), DIMENSION)


def text_models(spark: SparkSession, sf_dir: str) -> TextModels:
    """Return the stub models for the text stage."""
    return TextModels(StubOcrReader(), encoder(spark, sf_dir))


def with_emotion_scores(records: DataFrame) -> DataFrame:
    """Replace the ``emotions`` struct with an ``emotion_scores`` array, preserving column order."""
    with_scores = records.withColumn("emotions", emotion_scores(F.col("emotions")))
    return with_scores.withColumnRenamed("emotions", "emotion_scores")
