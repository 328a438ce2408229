"""Jobs that convert stage outputs into tables and exports for analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from picmill import storage
from picmill.operators.records import explode_as_maps, select_existing_columns
from picmill.operators.sampling import annotation_sample
from picmill.operators.virality import build_image_features
from picmill.plans.result import JobResult, finish_job
from picmill.runtime import checkpoint, ensure_min_partitions
from picmill.schema import RECORD_KEY
from picmill.sources.stages import as_records, json_column, read_as_json, read_stored
from picmill.sources.tables import (
    is_partitioned,
    save_partitioned,
    save_table,
    write_csv,
)

ANNOTATION_COLUMNS = ("filename", "label", "ocr_text", "ocr_global_text")


def normalize_features_job(spark: SparkSession, source: str, output: str) -> JobResult:
    """Write stage B's output as the final typed, wide table with one row per record."""
    storage.validate_no_path_overlap(spark, [source], [output])
    source_df = read_stored(spark, source)
    # JSON input may be repartitioned for parsing, which loses the grouping by subreddit.
    is_grouped = is_partitioned(spark, source) and not json_column(source_df)
    table = save_partitioned(as_records(source_df), output, is_grouped=is_grouped)
    return finish_job("final table", table, rows=table.count(), columns=table.columns)


def normalize_to_maps_job(spark: SparkSession, source: str, output: str) -> JobResult:
    """Write stage B's JSON as a schemaless final table of maps, preserving unknown fields."""
    storage.validate_no_path_overlap(spark, [source], [output])
    maps = explode_as_maps(
        ensure_min_partitions(read_as_json(spark, source)), "features_json"
    )
    return finish_job("final map table", save_partitioned(maps, output), output=output)


def write_split_embeddings(
    records: DataFrame, features_path: str, embeddings_path: str
) -> JobResult:
    """Write records and their large embeddings separately; the result rejoins them on the record key."""
    storage.validate_no_path_overlap(
        records.sparkSession, [], [features_path, embeddings_path]
    )
    features = save_table(records.drop("embedding"), features_path)
    embeddings = records.select(*RECORD_KEY, "embedding").filter(
        F.isnotnull("embedding")
    )
    joined = attach_embeddings(features, save_table(embeddings, embeddings_path))
    return finish_job(
        "split embeddings", joined, features=features_path, embeddings=embeddings_path
    )


def attach_embeddings(features: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Add ``has_vector`` and ``embedding``, using a null-safe join because error records have null IDs."""
    renamed = embeddings.toDF("vector_path", "vector_id", "embedding")
    join_condition = (F.col("path") == F.col("vector_path")) & F.equal_null(
        "detection_id", "vector_id"
    )
    return features.join(renamed, join_condition, "left").select(
        *features.columns, F.isnotnull("embedding").alias("has_vector"), "embedding"
    )


def annotation_export_job(
    records: DataFrame, output: str, sample_size: int = 500
) -> JobResult:
    """Export the first records with crop text as CSV for annotation; skip the write if there are none."""
    candidates = select_existing_columns(records, [*RECORD_KEY, *ANNOTATION_COLUMNS])
    if "ocr_text" not in candidates.columns:
        return finish_job("annotation export", candidates.limit(0), rows=0)
    sample = checkpoint(annotation_sample(candidates, sample_size))
    if row_count := sample.count():
        write_csv(select_existing_columns(sample, ANNOTATION_COLUMNS), output)
    return finish_job("annotation export", sample, rows=row_count)


def image_table_job(records: DataFrame, posts: DataFrame, output: str) -> JobResult:
    """Write the modelling table: one row per image, with its features and post metrics."""
    table = save_partitioned(build_image_features(records, posts), output)
    return finish_job("image table", table, output=output)
