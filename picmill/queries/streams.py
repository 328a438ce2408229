"""Streaming queries that process all available input and return the resulting table."""

from pyspark.sql import DataFrame, SparkSession

from picmill.models.stand_ins import StubOcrReader
from picmill.queries import dataset
from picmill.queries.corpus import SCAN_IMAGES_SQL
from picmill.queries.dataset import location
from picmill.queries.stages import NORMALIZED_FEATURES_SQL
from picmill.runtime import make_scratch_path
from picmill.schema import (
    IMAGE_FIELDS,
    INDEXED_RECORDS,
    STAGE_A_RECORDS,
    STAGE_B_JSON,
    TEXT_FIELDS,
    VISUAL_FIELDS,
)
from picmill.sources.tables import read_partitioned, read_table
from picmill.streaming import extraction, monitoring
from picmill.streaming.sinks import run
from picmill.streaming.sources import stream_images, stream_partitioned, stream_table

_OUTPUT_RECORD_COLUMNS = (
    *IMAGE_FIELDS,
    *("record_index", "detection_id", "label", "conf", "bbox", "status"),
    *TEXT_FIELDS,
)


def _read_table_stream(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    return stream_table(spark, location(sf_dir, table_name), dataset.TABLES[table_name])


def _read_image_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stream_images(spark, location(sf_dir, "image_files"))


def _make_scratch_paths(spark: SparkSession, *names: str) -> list[str]:
    base_path = make_scratch_path(spark, "stream")
    return [f"{base_path}/{name}" for name in names]


def stream_visual_stage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract visual features from the image stream."""
    output_path, crops_path, checkpoint_path = _make_scratch_paths(
        spark, "stage_a", "crops", "state"
    )
    models = dataset.visual_models(spark, sf_dir)
    run(
        extraction.build_visual_stage_writers(
            _read_image_stream(spark, sf_dir),
            models,
            output_path,
            crops_path,
            checkpoint_path,
        )
    )
    records_df = read_partitioned(spark, output_path, STAGE_A_RECORDS)
    return dataset.with_emotion_scores(records_df.select(*IMAGE_FIELDS, *VISUAL_FIELDS))


def stream_ocr_posts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run OCR on the image stream and join the text to matching post visits within 72 hours."""
    output_path, checkpoint_path = _make_scratch_paths(spark, "pairs", "state")
    visits_df = _read_table_stream(spark, sf_dir, "post_metadata")
    run(
        extraction.build_ocr_post_writers(
            _read_image_stream(spark, sf_dir),
            visits_df,
            StubOcrReader(),
            output_path,
            checkpoint_path,
        )
    )
    return read_table(spark, output_path, extraction.TEXT_POST_PAIRS_SCHEMA)


def stream_normalize_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the final table as text stage output arrives."""
    output_path, quarantine_path, checkpoint_path = _make_scratch_paths(
        spark, "features", "quarantine", "state"
    )
    stage_b_df = stream_partitioned(
        spark, location(sf_dir, "features_raw"), STAGE_B_JSON
    )
    run(
        extraction.build_normalized_feature_writers(
            stage_b_df, output_path, quarantine_path, checkpoint_path
        )
    )
    return read_partitioned(spark, output_path, INDEXED_RECORDS).select(
        *_OUTPUT_RECORD_COLUMNS
    )


STREAMED_FEATURES_SQL = (
    f"SELECT {', '.join(_OUTPUT_RECORD_COLUMNS)} FROM ({NORMALIZED_FEATURES_SQL})"
)


def stream_image_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain running image counts and byte totals per day and subreddit."""
    output_path, checkpoint_path = _make_scratch_paths(spark, "arrivals", "state")
    run(
        monitoring.build_image_arrival_writers(
            _read_image_stream(spark, sf_dir), output_path, checkpoint_path
        )
    )
    return monitoring.ARRIVALS_TABLE.read(spark, output_path)


DAILY_ARRIVALS_SQL = f"""
    SELECT make_timestamp(epoch_us(modified_at))::DATE AS utc_date, subreddit, count(*) AS images,
           sum(size_bytes)::BIGINT AS total_bytes
    FROM ({SCAN_IMAGES_SQL}) GROUP BY ALL
"""


def stream_detector_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain running counts of detector failures per day and device."""
    output_path, checkpoint_path = _make_scratch_paths(spark, "health", "state")
    run(
        monitoring.build_detector_health_writers(
            _read_table_stream(spark, sf_dir, "detector_calls"),
            output_path,
            checkpoint_path,
        )
    )
    return monitoring.DETECTOR_HEALTH_TABLE.read(spark, output_path)


DAILY_DETECTOR_HEALTH_SQL = """
    SELECT make_timestamp(epoch_us(called_at))::DATE AS utc_date, device, count(*) AS calls,
           count(*) FILTER (attempt > 1) AS retries, count(error) AS failures,
           count(*) FILTER (contains(error, 'CUDA out of memory')) AS out_of_memory,
           count(error) / count(*) AS failure_share
    FROM (SELECT DISTINCT * FROM detector_calls) GROUP BY ALL
"""


def stream_post_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the latest metadata for each post from a stream of repeated, out-of-order visits."""
    output_path, checkpoint_path = _make_scratch_paths(spark, "posts", "state")
    run(
        monitoring.build_current_post_writers(
            _read_table_stream(spark, sf_dir, "post_metadata"),
            output_path,
            checkpoint_path,
        )
    )
    return monitoring.POSTS_TABLE.read(spark, output_path)


CURRENT_POSTS_SQL = """
    FROM post_metadata QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY scraped_at DESC) = 1
"""
