"""Streaming extraction, built from the same operators as the batch jobs.

Each builder takes streaming DataFrames and yields writers for ``sinks.run``. A stopped query
resumes from ``checkpoint_dir`` without losing or duplicating rows.
"""

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from picmill.models.base import Model, VisualModels
from picmill.operators.ocr import ocr_images
from picmill.operators.records import audit_json, explode_records
from picmill.operators.visual import DEFAULT_CROP_ROOT, extract_visual_records
from picmill.schema import IMAGE_FIELDS, LONG, STRING, TIMESTAMP, struct
from picmill.sources.crops import CROP_STORE, to_crop_store_rows
from picmill.streaming.sinks import build_append_writer
from picmill.streaming.sources import stream_table

TEXT_POST_PAIRS_SCHEMA = struct(
    path=STRING,
    post_id=LONG,
    scraped_at=TIMESTAMP,
    subreddit=STRING,
    extracted_text=STRING,
    score=LONG,
)


def build_visual_stage_writers(
    images: DataFrame,
    models: VisualModels,
    output_path: str,
    crops_path: str,
    checkpoint_dir: str,
    crop_root: str = DEFAULT_CROP_ROOT,
) -> Iterator[DataStreamWriter]:
    """Yield writers that append the crops and stage A records of incoming images.

    The first query writes model output to the crop store and the second copies the records from
    there, so both outputs are written exactly once and inference runs only once per image.
    """
    records = extract_visual_records(images, models, crop_root)
    yield build_append_writer(
        to_crop_store_rows(records, run=0), crops_path, f"{checkpoint_dir}/crops"
    )
    stored_records = stream_table(images.sparkSession, crops_path, CROP_STORE).select(
        "record.*"
    )
    yield build_append_writer(
        stored_records, output_path, f"{checkpoint_dir}/records", by="subreddit"
    )


def build_normalized_feature_writers(
    stage_b: DataFrame, output_path: str, quarantine_path: str, checkpoint_dir: str
) -> Iterator[DataStreamWriter]:
    """Yield writers that append parsed records and quarantine images without any, along with their JSON."""
    records = explode_records(stage_b, "features_json")
    yield build_append_writer(
        records, output_path, f"{checkpoint_dir}/records", by="subreddit"
    )
    quarantined = (
        audit_json(stage_b, "features_json")
        .filter("records = 0")
        .drop("records", "strays")
    )
    yield build_append_writer(
        quarantined.hint("rebalance"), quarantine_path, f"{checkpoint_dir}/quarantine"
    )


def join_texts_with_posts(
    texts: DataFrame,
    visits: DataFrame,
    tolerance: timedelta,
    lateness: str | None = None,
    num_salts: int = 8,
) -> DataFrame:
    """Join image texts to deduplicated post visits on file name, with timestamps within ``tolerance``.

    The join key includes a time bucket, so rows are only compared with those close in time, and a
    salt hashed from the image path, so a skewed file name is spread across tasks. Each visit is
    replicated for all ``num_salts`` salts. State is unbounded by default, so all late rows are joined.
    A ``lateness`` such as '14 days' sets a watermark that bounds state and drops later rows.
    """
    if lateness:
        texts = texts.withWatermark("modified_at", lateness)
        visits = visits.withWatermark("scraped_at", lateness)

    tolerance_us = tolerance // timedelta(microseconds=1)
    modified_us = F.unix_micros("modified_at")
    scraped_us = F.unix_micros("scraped_at")

    def to_bucket(micros: Column) -> Column:
        return F.floor(micros / max(1, 2 * tolerance_us))

    posts = (
        visits.filter(F.isnotnull("filename"))
        .select("post_id", "scraped_at", "filename", "score")
        .dropDuplicates(["post_id", "scraped_at"])
        .withColumn(
            "post_slot",
            F.explode(
                F.sequence(
                    to_bucket(scraped_us - tolerance_us),
                    to_bucket(scraped_us + tolerance_us),
                )
            ),
        )
        .withColumn("post_salt", F.explode(F.lit(list(range(num_salts)))))
        .withColumnRenamed("filename", "post_filename")
    )
    # Spark needs a range condition on the timestamp columns to evict state. Timestamp arithmetic follows
    # the session's daylight saving time, so the range is padded and the exact check uses microseconds.
    margin = tolerance + timedelta(days=1)
    join_condition = (
        (F.col("filename") == F.col("post_filename"))
        & (F.col("slot") == F.col("post_slot"))
        & (F.col("salt") == F.col("post_salt"))
        & F.col("scraped_at").between(
            F.col("modified_at") - margin, F.col("modified_at") + margin
        )
        & (F.abs(scraped_us - modified_us) <= tolerance_us)
    )
    bucketed_texts = texts.select(
        *IMAGE_FIELDS,
        "extracted_text",
        "modified_at",
        to_bucket(modified_us).alias("slot"),
    )
    salted_texts = bucketed_texts.withColumn("salt", F.pmod(F.hash("path"), num_salts))
    return salted_texts.join(posts, join_condition).select(
        *TEXT_POST_PAIRS_SCHEMA.names
    )


def build_ocr_post_writers(
    images: DataFrame,
    visits: DataFrame,
    ocr_model: Model,
    output_path: str,
    checkpoint_dir: str,
    tolerance: timedelta = timedelta(hours=72),
    lateness: str | None = None,
    num_salts: int = 8,
) -> Iterator[DataStreamWriter]:
    """Yield a writer that appends OCR text joined to matching posts, regardless of arrival order."""
    texts = ocr_images(images, ocr_model)
    yield build_append_writer(
        join_texts_with_posts(texts, visits, tolerance, lateness, num_salts),
        output_path,
        checkpoint_dir,
    )
