"""Jobs that process post metadata from CSV files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from picmill import storage
from picmill.functions.paths import file_name
from picmill.models.base import Model
from picmill.operators.catalog import read_images
from picmill.operators.ocr import ocr_images
from picmill.operators.posts import join_metadata
from picmill.plans.result import JobResult, finish_job, log
from picmill.runtime import checkpoint, ensure_min_partitions
from picmill.sources import metadata
from picmill.sources.tables import read_csv, save_partitioned, write_csv

# Types of the standard metadata columns; all other columns remain strings.
POST_COLUMN_TYPES = {
    "post_title": "string",
    "score": "bigint",
    "upvote_ratio": "double",
    "num_comments": "bigint",
    "created_utc": "timestamp",
}


def _filter_joinable_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.array_contains("column_names", "filename"))


def _merge_column_names(
    headers: DataFrame, required_columns: Sequence[str]
) -> list[str]:
    return list(
        dict.fromkeys([*metadata.collect_column_names(headers), *required_columns])
    )


def consolidate_metadata_job(
    spark: SparkSession, source: str, target: str, kind: str | None = None
) -> JobResult:
    """Write the rows of all valid files as one CSV dataset with normalised column names.

    Files without a filename column are rejected; if all files are rejected, nothing is written.
    Raises ``FileNotFoundError`` if the source is missing.
    """
    storage.validate_no_path_overlap(spark, [source], [target])
    lines = checkpoint(
        metadata.parse_metadata_lines(metadata.read_metadata_files(spark, source, kind))
    )
    validation_results = metadata.validate_lines(lines)
    is_accepted = F.col("verdict") != "error"
    is_missing_subreddit = is_accepted & ~F.array_contains("column_names", "subreddit")
    metrics = validation_results.agg(
        F.zeroifnull(F.sum(F.when(is_accepted, F.col("data_rows")))).alias("rows"),
        F.count_if(is_accepted).alias("accepted_files"),
        F.count_if(~is_accepted).alias("files_without_filename"),
        F.count_if(is_missing_subreddit).alias("files_without_subreddit"),
        F.zeroifnull(F.sum("null_filenames")).alias("null_filenames"),
    ).first()
    for metric in (
        "files_without_filename",
        "files_without_subreddit",
        "null_filenames",
    ):
        if metrics[metric]:
            log.warning(
                "%s in %s: %d", metric.replace("_", " "), source, metrics[metric]
            )

    valid_lines = _filter_joinable_rows(lines)
    columns = metadata.build_value_columns(
        _merge_column_names(valid_lines.filter("is_header"), ["filename"]),
        ["source_path"],
    )
    table = valid_lines.filter("NOT is_header").select(
        F.col("path").alias("source_path"), *columns
    )
    if metrics.accepted_files:
        write_csv(table, target)
        table = read_csv(spark, target, table.schema)
    reports = {
        "rejected files": validation_results.filter(~is_accepted).select(
            "path", "column_names"
        )
    }
    return finish_job(
        "metadata", table, reports, columns=table.columns, **metrics.asDict()
    )


def union_metadata_job(
    spark: SparkSession, folder: str, target: str, kind: str | None = None
) -> JobResult:
    """Union ``<subreddit>.csv`` files by column name; ``subreddit_source`` identifies each row's file."""
    storage.validate_no_path_overlap(spark, [folder], [target])
    files = metadata.read_metadata_files(spark, folder, kind).filter(
        F.col("path").endswith(".csv")
    )
    subreddit_source = F.replace(file_name("path"), F.lit(".csv")).alias(
        "subreddit_source"
    )
    column_names = _merge_column_names(metadata.with_column_names(files), ["filename"])
    columns = metadata.build_value_columns(column_names, reserved=["subreddit_source"])
    combined = metadata.parse_metadata_rows(files).select(subreddit_source, *columns)
    write_csv(combined, target)
    table = read_csv(spark, target, combined.schema).fillna("", ["subreddit_source"])
    counts = {"files": files.filter("piece = 0").count(), "rows": table.count()}
    return finish_job("appended metadata", table, **counts)


def ocr_metadata_job(
    spark: SparkSession,
    images: str,
    posts: str,
    output: str,
    reader: Model,
    kind: str | None = None,
    column_types: Mapping[str, str] = POST_COLUMN_TYPES,
) -> JobResult:
    """Run OCR on every image, join the text to the metadata on file name and write the result."""
    storage.validate_no_path_overlap(spark, [images, posts], [output])
    image_files = read_images(spark, images).select(
        "path", "subreddit", "filename", "content"
    )
    # The join counts its keys first; checkpoint so that it does not read the images twice.
    ocr_results = checkpoint(ocr_images(ensure_min_partitions(image_files), reader))
    files = _filter_joinable_rows(
        metadata.with_column_names(metadata.read_metadata_files(spark, posts, kind))
    )
    reserved_columns = ocr_results.drop("subreddit", "filename").columns
    columns = metadata.build_value_columns(
        _merge_column_names(files, ["filename", *column_types]),
        reserved_columns,
        column_types,
    )
    joined = join_metadata(
        ocr_results, checkpoint(metadata.parse_metadata_rows(files).select(*columns))
    )
    table = save_partitioned(joined, output)
    return finish_job("text with metadata", table, rows=table.count())
