"""Text features for records: crop OCR, whole-image OCR and an embedding of the most specific text."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from picmill.arrays import from_matrix, to_matrix
from picmill.functions import status
from picmill.functions.paths import file_name
from picmill.functions.text import first_non_empty, join_tokens, strip, words
from picmill.models.base import (
    TextEncoder,
    TextModels,
    VisualModels,
    call_with_error_isolation,
    loaded,
)
from picmill.models.word_vectors import JoinedWordVectors
from picmill.operators import pixels
from picmill.operators.ocr import read_text
from picmill.operators.records import get_latest_rows, select_existing_columns
from picmill.operators.skew import salted_lookup_join
from picmill.operators.vector_math import sum_vectors
from picmill.operators.visual import extract_object_features
from picmill.runtime import checkpoint, ship_package
from picmill.schema import INDEXED_RECORDS, RECORD_KEY, VECTOR

TEXTS_PER_CALL = 256


def embed_text(
    df: DataFrame,
    text_col: Column | str,
    encoder: TextEncoder,
    output_col: str = "embedding",
) -> DataFrame:
    """Add an embedding of ``text_col``, or a zero vector if it is null, blank or fails to encode.

    The UDF path needs no shuffle. An image's records are colocated and usually share their text, so
    texts are deduplicated per batch before encoding. The job fails if the encoder cannot be loaded.
    """
    stripped = strip(F.coalesce(text_col, F.lit("")))
    if isinstance(encoder, JoinedWordVectors):
        return _embed_by_join(df, stripped, encoder, output_col)

    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = loaded(encoder)

        def encode(texts: list[str]) -> np.ndarray:
            return np.asarray(model(texts), np.float32).reshape(
                len(texts), encoder.dimension
            )

        for batch in batches:
            dict_encoded = batch.dictionary_encode()
            distinct_texts = [
                text or None for text in dict_encoded.dictionary.to_pylist()
            ]
            vectors = np.zeros((len(distinct_texts), encoder.dimension), np.float32)
            for start in range(0, len(distinct_texts), TEXTS_PER_CALL):
                results = call_with_error_isolation(
                    encode, distinct_texts[start : start + TEXTS_PER_CALL]
                )
                for index, result in enumerate(results, start):
                    if result.value is not None:
                        vectors[index] = result.value
            yield from_matrix(vectors[dict_encoded.indices.to_numpy()])

    ship_package(df.sparkSession)
    return df.withColumn(
        output_col, F.arrow_udf(encode_texts, VECTOR).asNondeterministic()(stripped)
    )


def _embed_by_join(
    df: DataFrame, text_col: Column, encoder: JoinedWordVectors, output_col: str
) -> DataFrame:
    def weight_vectors(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            yield batch["_digest"], to_matrix(batch["vector"]) * batch[
                "count"
            ].to_numpy()[:, None]

    with_digest = checkpoint(df.withColumn("_digest", F.sha2(F.lower(text_col), 256)))
    word_counts = (
        with_digest.dropDuplicates(["_digest"])
        .select("_digest", F.explode(words(F.lower(text_col))).alias("word"))
        .groupBy("_digest", "word")
        .count()
    )
    word_vectors = salted_lookup_join(
        word_counts, encoder.table, "word", "inner", ["_digest"]
    )
    text_vectors = sum_vectors(
        word_vectors, "string", weight_vectors, unit_length=True
    ).toDF("_digest", "_vector")
    zeros = F.array_repeat(F.lit(0).cast("float"), encoder.dimension)
    embedded = salted_lookup_join(with_digest, text_vectors, "_digest").withColumn(
        output_col, F.coalesce("_vector", zeros)
    )
    return embedded.drop("_digest", "_vector")


def _most_specific_text() -> Column:
    return first_non_empty(
        "ocr_text", "ocr_global_text", "label", "filename", file_name("path")
    )


def embed_records(records: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Add each record's most specific available text as ``embedded_text``, plus its ``embedding``."""
    return embed_text(
        records.withColumn("embedded_text", _most_specific_text()),
        "embedded_text",
        encoder,
    )


def add_text_features(
    records: DataFrame,
    images: DataFrame,
    crop_sources: list[DataFrame],
    models: TextModels,
) -> DataFrame:
    """Add whole-image OCR text, crop OCR text and an embedding to every stage A record.

    Each crop source is a crop store or a table of ``crop_path`` and ``content``; the first source
    containing a record's crop takes precedence. OCR runs before the joins, so they never shuffle
    image bytes. If OCR fails on a crop, the record gets status 'stage_b_error' and its label or file
    name is embedded instead. A whole-image failure is reported in ``error`` on that image's records.
    """
    image_ocr = read_text(images.select("path", "content"), models.reader)
    ocr_result = F.struct("text", "reader_error", "reader_traceback")
    joined = records.join(
        image_ocr.select("path", ocr_result.alias("_whole")), "path", "left"
    )
    crop_result_cols = [f"_crop_{index}" for index in range(len(crop_sources))]
    for col_name, crops in zip(crop_result_cols, crop_sources):
        crop_ocr = read_text(crops, models.reader)
        result_col = ocr_result.alias(col_name)
        if "detection_id" in crops.columns:
            latest_ocr = get_latest_rows(
                crop_ocr.select(*RECORD_KEY, "run", result_col), RECORD_KEY, "run"
            )
            joined = joined.join(latest_ocr.drop("run"), list(RECORD_KEY), "left")
        else:
            joined = salted_lookup_join(
                joined,
                crop_ocr.select("crop_path", result_col),
                "crop_path",
                "left",
                ["path"],
                records,
            )

    crop_result = F.coalesce(*crop_result_cols)
    crop_failed = crop_result["reader_error"].isNotNull()
    with_texts = joined.withColumns(
        {
            "ocr_text": F.coalesce(crop_result["text"], F.lit("")),
            "ocr_global_text": F.coalesce("_whole.text", F.lit("")),
            "status": F.when(crop_failed, status.TEXT_STAGE_ERROR).otherwise(
                F.col("status")
            ),
            "error": F.coalesce(
                crop_result["reader_error"], "error", "_whole.reader_error"
            ),
            "traceback": F.coalesce(
                crop_result["reader_traceback"], "traceback", "_whole.reader_traceback"
            ),
        }
    )
    text_to_embed = F.when(crop_failed, first_non_empty("label", "filename")).otherwise(
        _most_specific_text()
    )
    embedded = embed_text(
        with_texts.withColumn("embedded_text", text_to_embed),
        "embedded_text",
        models.encoder,
    )
    return embedded.select(*INDEXED_RECORDS.names, "embedded_text")


def extract_all_features(
    images: DataFrame, visual_models: VisualModels, text_models: TextModels
) -> DataFrame:
    """Extract visual and text features in one pass per image, without a crop store or a shuffle.

    Only OCR text is embedded. The output has no ``crop_path`` or ``status``; failures are reported
    in ``failed`` and ``error`` instead.
    """
    ocr_step = pixels.make_ocr_step(text_models.reader)
    records = extract_object_features(
        images, visual_models, {"words": ocr_step}, words=ocr_step
    )
    detector_error = F.when(
        F.col("status").isin(*status.INCOMPLETE_STATUSES), F.col("yolo_error")
    )
    error = F.coalesce(
        "decode_error", "error", detector_error, "words.error", "box.words.error"
    )
    with_texts = records.withColumns(
        {
            "ocr_text": join_tokens(F.col("box.words.value")),
            "ocr_global_text": join_tokens(F.col("words.value")),
            "failed": error.isNotNull(),
            "error": error,
            "traceback": F.coalesce(
                "traceback", "words.traceback", "box.words.traceback"
            ),
        }
    )
    embedded = embed_text(
        with_texts, first_non_empty("ocr_text", "ocr_global_text"), text_models.encoder
    )
    return select_existing_columns(
        embedded.drop("status", "yolo_error"), [*INDEXED_RECORDS.names, "failed"]
    )
