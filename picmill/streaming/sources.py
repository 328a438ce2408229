"""Streaming file sources with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from picmill import storage
from picmill.operators.catalog import scan_images
from picmill.schema import IMAGE_FILES
from picmill.sources.files import BINARY_FILE_SCHEMA, normalize_file_columns
from picmill.sources.tables import restore_partition_column, get_storage_schema

# Limit the micro-batch size per core so that little work is lost if a query stops during a backlog.
BATCH_BYTES_PER_CORE = 2**30


def _get_rate_limit_options(
    spark: SparkSession, files_per_batch: int | None
) -> dict[str, int]:
    if files_per_batch:
        return {"maxFilesPerTrigger": files_per_batch}
    return {
        "maxBytesPerTrigger": BATCH_BYTES_PER_CORE
        * spark.sparkContext.defaultParallelism
    }


def stream_table(
    spark: SparkSession,
    location: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    reader = spark.readStream.schema(schema).options(
        **_get_rate_limit_options(spark, files_per_batch)
    )
    if not storage.is_file(spark, location):
        return reader.parquet(location)
    # The file source requires a directory or a glob, so convert the file path to a glob.
    return reader.parquet(f"{location[:-1]}[{location[-1]}]")


def stream_partitioned(
    spark: SparkSession,
    location: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet table partitioned by subreddit as a stream."""
    return restore_partition_column(
        stream_table(spark, location, get_storage_schema(schema), files_per_batch)
    )


def stream_images(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream images from a directory tree or packed table, with the same columns as ``scan_images``."""
    if storage.is_packed(location):
        return scan_images(
            normalize_file_columns(
                stream_table(spark, location, IMAGE_FILES, files_per_batch)
            )
        )
    # By default Spark skips files a week older than the newest. Raise maxFileAge to include late images.
    options = {
        "recursiveFileLookup": True,
        "maxFileAge": "36500d",
    } | _get_rate_limit_options(spark, files_per_batch)
    files = spark.readStream.load(location, "binaryFile", BINARY_FILE_SCHEMA, **options)
    return scan_images(
        normalize_file_columns(files), storage.qualify_path(spark, location)
    )
