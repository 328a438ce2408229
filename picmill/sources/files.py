"""Read directories of files as DataFrames.

A location is either a directory tree or, if its name ends in ``.parquet``, a *packed* table: a
Parquet table with one row per file. Packed tables are the preferred way to store hundreds of
millions of small images, and every job accepts both formats.
"""

import functools
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from picmill import storage
from picmill.functions.paths import local_path
from picmill.runtime import map_batches, save_scratch
from picmill.schema import (
    BINARY,
    CROP_FILES,
    IMAGE_FILES,
    LONG,
    STRING,
    TIMESTAMP,
    struct,
)
from picmill.sources.tables import write_table
from picmill.storage import is_packed

BINARY_FILE_SCHEMA = struct(
    path=STRING, modificationTime=TIMESTAMP, length=LONG, content=BINARY
)


def get_root_path(spark: SparkSession, location: str, packed_root: str | None) -> str:
    """Return the file path prefix: a directory's qualified path, or ``packed_root`` if packed."""
    if not is_packed(location):
        return storage.qualify_path(spark, location)
    if packed_root is None:
        raise ValueError(
            f"Name the root folder of the paths that are packed in {location}."
        )
    return packed_root


def read_binary_files(
    spark: SparkSession, location: str, pattern: str = "*"
) -> DataFrame:
    """Read a directory recursively with Spark's ``binaryFile`` data source."""
    reader = spark.read.format("binaryFile")
    return reader.load(location, recursiveFileLookup=True, pathGlobFilter=pattern)


def normalize_file_columns(df: DataFrame) -> DataFrame:
    """Normalize packed or ``binaryFile`` rows to path, modified_at, size_bytes, content and is_empty.

    File system lengths are exact, so files can be listed without opening them. The sizes in a
    packed table are unverified, so its ``is_empty`` is derived from the content instead.
    """
    if "size_bytes" in df.columns:
        return df.withColumn("is_empty", F.length("content") == 0)
    return df.select(
        "path",
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
        "content",
        (F.col("length") == 0).alias("is_empty"),
    )


def read_files(spark: SparkSession, location: str) -> DataFrame:
    """Read the files in a directory or packed table, including their content.

    In a directory, Spark skips empty files and names that start with a dot or an underscore;
    use ``list_files_recursive`` to include them.
    """
    if is_packed(location):
        return normalize_file_columns(spark.read.schema(IMAGE_FILES).parquet(location))
    return normalize_file_columns(read_binary_files(spark, location))


def pack_folder(spark: SparkSession, source_dir: str, table_path: str) -> None:
    """Pack the files that ``read_files`` returns for a directory into a Parquet table."""
    if not is_packed(table_path):
        raise ValueError(
            f"The name of a packed folder must end in .parquet, unlike {table_path}."
        )
    storage.validate_no_path_overlap(spark, [source_dir], [table_path])
    write_table(
        read_files(spark, source_dir).select(*IMAGE_FILES.names).hint("rebalance"),
        table_path,
    )


def read_crop_files(spark: SparkSession, location: str) -> DataFrame:
    """Read a directory or packed table with one file per crop as ``crop_path`` and ``content``."""
    if is_packed(location):
        return spark.read.schema(CROP_FILES).parquet(location)
    return read_binary_files(spark, location).select(
        local_path("path").alias("crop_path"), "content"
    )


def list_files_recursive(spark: SparkSession, location: str) -> DataFrame:
    """List all files, including hidden and empty ones, as path, size_bytes and content.

    A directory tree is listed breadth-first on the executors. Its ``content`` is null, so tasks
    that need the bytes must open the path. A missing directory produces an empty DataFrame.
    """
    if is_packed(location):
        return read_files(spark, location).select("path", "size_bytes", "content")
    if not storage.exists(spark, location):
        return spark.createDataFrame(
            [], struct(path=STRING, size_bytes=LONG, content=BINARY)
        ).limit(0)

    files_by_level = []
    directories = spark.range(1).select(
        F.lit(storage.qualify_path(spark, location)).alias("path")
    )
    while not directories.isEmpty():
        partitioned = directories.repartition(spark.sparkContext.defaultParallelism)
        # Write a table to get accurate size statistics, so Spark won't underestimate a large listing.
        entries = save_scratch(
            map_batches(
                partitioned,
                _list_folders,
                "path string, size_bytes long, is_folder boolean",
            )
        )
        files_by_level.append(entries.filter(~F.col("is_folder")))
        directories = entries.filter("is_folder").select("path")
    files = functools.reduce(DataFrame.union, files_by_level)
    return files.select("path", "size_bytes", F.lit(None).cast(BINARY).alias("content"))


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for directory in batch["path"].to_pylist():
            filesystem, path = storage.resolve_filesystem(directory)
            entries = filesystem.get_file_info(fs.FileSelector(path))
            for start in range(0, len(entries), 10_000):
                chunk = entries[start : start + 10_000]
                yield pa.record_batch(
                    {
                        "path": [f"{directory}/{entry.base_name}" for entry in chunk],
                        "size_bytes": [entry.size or 0 for entry in chunk],
                        "is_folder": [
                            entry.type == fs.FileType.Directory for entry in chunk
                        ],
                    }
                )
