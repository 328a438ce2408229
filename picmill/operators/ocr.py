"""Text recognition (OCR) on whole images and on crops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from picmill.functions.text import has_text, join_tokens, strip
from picmill.functions.values import fraction_where
from picmill.models.base import Model
from picmill.operators import pixels
from picmill.schema import VECTOR


def read_text(files: DataFrame, ocr_model: Model) -> DataFrame:
    """Run OCR, replacing ``content`` with ``tokens`` and their concatenated ``text``, both non-null.

    ``readable`` is false for files that cannot be decoded as images. OCR failures are recorded in
    ``reader_error`` and ``reader_traceback`` and do not affect other files.
    """
    processed = pixels.apply_image_steps(files, reply=pixels.make_ocr_step(ocr_model))
    return processed.withColumns(
        {
            "tokens": F.coalesce("reply.value", F.array()),
            "text": join_tokens(F.col("reply.value")),
            "reader_error": F.col("reply.error"),
            "reader_traceback": F.col("reply.traceback"),
        }
    ).drop("reply")


def ocr_tokens(images: DataFrame, ocr_model: Model) -> DataFrame:
    """Return one row per OCR token, with ``path``, ``token_index``, ``text`` and ``conf``."""
    tokens = read_text(images, ocr_model).select(
        "path", F.posexplode("tokens").alias("token_index", "token")
    )
    return tokens.select("path", "token_index", "token.*")


def ocr_images(images: DataFrame, ocr_model: Model) -> DataFrame:
    """Replace ``content`` with the stripped ``extracted_text``, a ``failed`` flag and any ``error``."""
    error = F.coalesce("decode_error", "reader_error")
    return read_text(images, ocr_model).select(
        *images.drop("content").columns,
        strip("text").alias("extracted_text"),
        error.isNotNull().alias("failed"),
        error.alias("error"),
    )


def ocr_crops(crops: DataFrame, ocr_model: Model) -> DataFrame:
    """Replace ``content`` with ``readable``, the number of ``tokens`` and the unstripped ``ocr_text``."""
    return read_text(crops, ocr_model).select(
        *crops.drop("content").columns,
        "readable",
        F.size("tokens").alias("tokens"),
        F.col("text").alias("ocr_text"),
    )


def ocr_failure_rate(images: DataFrame, ocr_model: Model) -> DataFrame:
    """Return a one-row summary of images with no OCR text, counting unreadable files separately."""
    return read_text(images, ocr_model).agg(
        F.count("*").alias("images"),
        F.count_if(~F.col("readable")).alias("unreadable"),
        F.count_if(F.col("readable") & ~has_text("text")).alias("no_text"),
        fraction_where(~has_text("text")).alias("empty_share"),
    )


def spot_check(sampled_images: DataFrame, ocr_model: Model) -> DataFrame:
    """Return the path keys and OCR tokens for a small sample, e.g. from ``catalog.sample_images``."""
    return read_text(sampled_images, ocr_model).select(
        "path",
        "subreddit",
        "filename",
        (F.col("subreddit") != "").alias("path_ok"),
        "readable",
        F.col("tokens.text").alias("texts"),
        F.col("tokens.conf").alias("confs"),
    )


def embed_images(
    images: DataFrame, encoder: Model, ocr_model: Model | None = None
) -> DataFrame:
    """Replace ``content`` with ``image_embedding``, plus ``extracted_text`` if ``ocr_model`` is given.

    Images that are unreadable or fail to encode get a null embedding and an ``error``.
    """
    steps = {"vector": pixels.PredictionStep(encoder, VECTOR)}
    output_cols = [F.col("vector.value").alias("image_embedding")]
    if ocr_model is not None:
        steps["words"] = pixels.make_ocr_step(ocr_model)
        output_cols.insert(
            0, strip(join_tokens(F.col("words.value"))).alias("extracted_text")
        )
    error = F.coalesce("decode_error", *(f"{name}.error" for name in steps)).alias(
        "error"
    )
    return pixels.apply_image_steps(images, **steps).select(
        *images.drop("content").columns, *output_cols, error
    )
