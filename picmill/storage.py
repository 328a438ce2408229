"""File system utilities for individual files and directories.

Driver code uses the session's Hadoop file systems. Executor tasks have no JVM access and use
Arrow's file systems, which support mounted directories, HDFS, S3, GCS and Azure.
"""

import functools
import posixpath
import re
import uuid
from collections.abc import Iterable

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession


def is_packed(location: str) -> bool:
    """Return whether ``location`` is a Parquet table of packed files rather than a plain directory."""
    return location.rstrip("/").endswith(".parquet")


def _get_hadoop_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as an absolute path with a scheme, in the format of Spark's file listings."""
    filesystem, path = _get_hadoop_fs_and_path(spark, location)
    return filesystem.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    filesystem, path = _get_hadoop_fs_and_path(spark, location)
    return filesystem.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a single file."""
    filesystem, path = _get_hadoop_fs_and_path(spark, location)
    return filesystem.isFile(path)


def total_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files in a directory."""
    filesystem, path = _get_hadoop_fs_and_path(spark, location)
    return filesystem.getContentSummary(path).getLength()


def get_completion_time(spark: SparkSession, table_path: str) -> int | None:
    """Return the ``_SUCCESS`` marker's modification time in epoch milliseconds, or None if missing."""
    filesystem, marker = _get_hadoop_fs_and_path(spark, f"{table_path}/_SUCCESS")
    if not filesystem.exists(marker):
        return None
    return filesystem.getFileStatus(marker).getModificationTime()


def find_any_data_file(spark: SparkSession, table_path: str) -> str | None:
    """Return the first data file found in a table, if any, without a full listing."""
    filesystem, root = _get_hadoop_fs_and_path(spark, table_path)

    def search(directory):
        entries = filesystem.listStatusIterator(directory)
        while entries.hasNext():
            entry = entries.next()
            if not entry.getPath().getName().startswith((".", "_")):
                data_file = (
                    entry.getPath().toString()
                    if entry.isFile()
                    else search(entry.getPath())
                )
                if data_file:
                    return data_file
        return None

    return search(root)


def create_temp_dir(spark: SparkSession, location: str) -> None:
    """Create a directory that is deleted on application exit. Raise if it already exists."""
    filesystem, path = _get_hadoop_fs_and_path(spark, location)
    if filesystem.exists(path):
        raise FileExistsError(f"{location} exists already.")
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)


def validate_no_path_overlap(
    spark: SparkSession, inputs: Iterable[str | None], outputs: Iterable[str]
) -> None:
    """Raise if an output equals, contains or is inside an input or another output, as writes overwrite."""
    used_paths = [
        qualify_path(spark, location).rstrip("/") + "/"
        for location in inputs
        if location
    ]
    for output in outputs:
        output_path = qualify_path(spark, output).rstrip("/") + "/"
        for used_path in used_paths:
            if output_path.startswith(used_path) or used_path.startswith(output_path):
                raise ValueError(
                    f"The output {output} overlaps {used_path.rstrip('/')}."
                )
        used_paths.append(output_path)


@functools.cache
def _get_remote_filesystem(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a qualified location, without percent-decoding the path."""
    scheme, authority, path = re.fullmatch(
        r"([\w+.-]+):(?://([^/]*))?(.*)", location, re.S
    ).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path
    filesystem, root = _get_remote_filesystem(scheme, authority or "")
    return filesystem, root.rstrip("/") + path


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random access from inside a task."""
    filesystem, path = resolve_filesystem(location)
    return filesystem.open_input_file(path)


def read_file(location: str) -> bytes:
    """Read a file's contents from inside a task."""
    with open_file(location) as source:
        return source.read()


def write_file(location: str, chunks: Iterable[bytes]) -> None:
    """Write a file atomically from inside a task, so partial output is never visible, even on retry."""
    filesystem, path = resolve_filesystem(location)
    if filesystem.type_name in ("s3", "gcs"):
        # Object stores only expose an object once its upload is complete.
        write_path = path
    else:
        filesystem.create_dir(posixpath.dirname(path))
        write_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.part"
    with filesystem.open_output_stream(write_path, compression=None) as sink:
        for chunk in chunks:
            sink.write(chunk)
    if write_path != path:
        try:
            filesystem.move(write_path, path)
        except (OSError, ValueError):
            filesystem.delete_file(write_path)
            raise
