"""Readers for zip archives that contain either ``<subreddit>.zip`` files or image directories.

Large archives on storage are never fully loaded into memory. Like any splittable file, each is
divided into byte-range splits, and each task opens the archive by path and extracts the members
that start in its split. This supports archives over 2 GB and parallel extraction of a single large
archive. Members are read in chunks, so they can also be any size.
"""

import hashlib
import io
import lzma
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import Any, NamedTuple
from zipfile import ZIP_STORED, BadZipFile, ZipFile, ZipInfo

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from picmill import storage
from picmill.functions.paths import IMAGE_EXTENSIONS, relative_to, file_name
from picmill.runtime import (
    checkpoint,
    get_input_bytes,
    map_batches,
    ensure_min_partitions,
)
from picmill.schema import ARCHIVE_FILES, BINARY, BOOLEAN, LONG, STRING, struct
from picmill.sources.fetch import fetch_files
from picmill.sources.files import read_binary_files
from picmill.sources.tables import with_accurate_size_estimate

SPLIT_BYTES = 256 * 2**20
# Files larger than this do not fit in a single table row.
MAX_CONTENT_BYTES = 2**30
_BATCH_BYTES = 16 * 2**20
_MEMBER_SCHEMA = struct(
    archive_name=STRING,
    entry=STRING,
    member=STRING,
    subreddit=STRING,
    is_loose=BOOLEAN,
    content=BINARY,
    size_bytes=LONG,
    content_md5=STRING,
    problem=STRING,
    split_start=LONG,
)

# Exceptions that zipfile raises on corrupt data. Storage errors propagate so that Spark can retry.
_CORRUPT_ARCHIVE_ERRORS = (
    BadZipFile,
    EOFError,
    RuntimeError,
    ValueError,
    zlib.error,
    lzma.LZMAError,
)

# Callback that builds a member's ``content`` from its entry name, member name and byte chunks.
MemberConsumer = Callable[[str, str, Iterator[bytes]], Any]


class ArchiveMember(NamedTuple):
    """A file in an archive, or an error (``problem``) for an inner zip (``entry``) or the archive."""

    entry: str | None
    member: str | None = None
    subreddit: str | None = None
    is_loose: bool | None = None
    content: Any = None
    problem: str | None = None


def read_archives(
    spark: SparkSession, location: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Return the input splits for a zip file, a directory of zip files or a packed table.

    Each row has ``archive_name``, the byte range ``split_start`` to ``split_end``, and either the
    archive's ``content`` or its ``location``.
    """
    if storage.is_packed(location):
        return _as_splits(
            ensure_min_partitions(spark.read.schema(ARCHIVE_FILES).parquet(location))
        )
    archive_name = F.coalesce(
        relative_to("path", storage.qualify_path(spark, location)), file_name("path")
    )
    split_starts = F.sequence(
        F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes)
    )
    splits = read_binary_files(spark, location, "*.zip").select(
        archive_name.alias("archive_name"),
        F.lit(None).cast(BINARY).alias("content"),
        F.col("path").alias("location"),
        F.explode(split_starts).alias("split_start"),
    )
    splits = splits.withColumn("split_end", F.col("split_start") + split_bytes)
    return _repartition_splits(splits, splits)


def fetch_splits(location: str, requested_splits: DataFrame) -> DataFrame:
    """Join ``requested_splits`` to the ``read_archives`` rows for their archive and ``split_start``."""
    if storage.is_packed(location):
        return _as_splits(fetch_files(location, requested_splits, "archive_name"))
    splits = read_archives(requested_splits.sparkSession, location)
    joined = _repartition_splits(
        splits.drop("content").join(requested_splits, ["archive_name", "split_start"]),
        splits,
    )
    return joined.withColumn("content", F.lit(None).cast(BINARY))


def _as_splits(packed_archives: DataFrame) -> DataFrame:
    full_range = {
        "split_start": F.lit(0).cast(LONG),
        "split_end": F.length("content").cast(LONG),
    }
    return packed_archives.withColumns(
        {"location": F.lit(None).cast(STRING), **full_range}
    )


def _repartition_splits(splits: DataFrame, archives: DataFrame) -> DataFrame:
    """Repartition to about one split per task; Spark underestimates rows that only reference data."""
    num_partitions = max(
        splits.sparkSession.sparkContext.defaultParallelism,
        get_input_bytes(archives) // SPLIT_BYTES,
    )
    return splits.repartition(num_partitions, "archive_name", "split_start")


def _list_file_entries(archive: ZipFile) -> list[ZipInfo]:
    """Return the file entries sorted by offset, keeping the last entry for each duplicate name."""
    entries_by_name = {
        info.filename: info for info in archive.infolist() if not info.is_dir()
    }
    return sorted(entries_by_name.values(), key=lambda info: info.header_offset)


def _open_split(split: dict, byte_range: range) -> io.BytesIO | pa.NativeFile:
    if split["content"] is not None:
        return io.BytesIO(split["content"])
    file = storage.open_file(split["location"])
    if file.size() > len(byte_range):
        return file
    with file:
        return io.BytesIO(file.read())


def _whole(entry: str, member: str, chunks: Iterator[bytes]) -> bytes:
    return b"".join(chunks)


def iter_members(
    split: dict, consumer: MemberConsumer = _whole
) -> Iterator[ArchiveMember]:
    """Yield the members starting in a ``read_archives`` split, extracting only what ``consumer`` reads."""
    byte_range = range(split["split_start"], split["split_end"])
    with _open_split(split, byte_range) as file:
        try:
            outer_zip = ZipFile(file)
            entries = _list_file_entries(outer_zip)
            if entries and entries[0].header_offset < 0:
                raise BadZipFile("the start of the archive is missing")
            file.seek(0)
            if file.read(4) == b"PK\x03\x04" and all(
                info.header_offset for info in outer_zip.infolist()
            ):
                # The central directory is missing, and zipfile used an uncompressed inner zip's instead.
                raise BadZipFile("the archive is cut off")
            inner_zips = [entry for entry in entries if entry.filename.endswith(".zip")]
            for entry in inner_zips:
                yield from _iter_inner_members(outer_zip, entry, byte_range, consumer)
            for entry in () if inner_zips else entries:
                if (
                    entry.header_offset in byte_range
                    and entry.filename.lower().endswith(IMAGE_EXTENSIONS)
                ):
                    *_, parent_dir, filename = ("/" + entry.filename).split("/")
                    content = consumer(
                        entry.filename, filename, _read_chunks(outer_zip, entry)
                    )
                    yield ArchiveMember(
                        entry.filename, filename, parent_dir or "unknown", True, content
                    )
        except _CORRUPT_ARCHIVE_ERRORS as error:
            yield ArchiveMember(None, problem=repr(error))


def _iter_inner_members(
    outer_zip: ZipFile, entry: ZipInfo, byte_range: range, consumer: MemberConsumer
) -> Iterator[ArchiveMember]:
    # An uncompressed inner zip supports random access; a compressed one must be read from the start.
    splittable = entry.compress_type == ZIP_STORED and entry.file_size > len(byte_range)
    max_start_offset = entry.header_offset + (entry.file_size if splittable else 0)
    if max_start_offset < byte_range.start or entry.header_offset >= byte_range.stop:
        return
    subreddit = entry.filename.rpartition("/")[2].removesuffix(".zip")
    try:
        in_memory = not splittable and entry.file_size <= SPLIT_BYTES
        inner_zip = ZipFile(
            io.BytesIO(b"".join(_read_chunks(outer_zip, entry)))
            if in_memory
            else outer_zip.open(entry)
        )
        for info in _list_file_entries(inner_zip):
            if not splittable or entry.header_offset + info.header_offset in byte_range:
                content = consumer(
                    entry.filename, info.filename, _read_chunks(inner_zip, info)
                )
                yield ArchiveMember(
                    entry.filename, info.filename, subreddit, False, content
                )
    except _CORRUPT_ARCHIVE_ERRORS as error:
        yield ArchiveMember(entry.filename, problem=repr(error))


def _read_chunks(archive: ZipFile, info: ZipInfo) -> Iterator[bytes]:
    try:
        with archive.open(info) as file:
            while chunk := file.read(_BATCH_BYTES):
                yield chunk
    except OSError as error:
        # bzip2 reports corrupt data with this message; any other OSError is a storage error.
        if str(error) == "Invalid data stream":
            raise BadZipFile(f"{info.filename} is damaged") from error
        raise


def _to_arrow_batches(
    rows: Iterable[dict], schema: StructType
) -> Iterator[pa.RecordBatch]:
    """Convert rows with a ``content`` field to Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(schema)
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += 1024 + len(row["content"] or b"")
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, arrow_schema)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, arrow_schema)


def _unpack(
    batches: Iterator[pa.RecordBatch], max_content_bytes: int
) -> Iterator[pa.RecordBatch]:
    def read_member(entry: str, member: str, chunks: Iterator[bytes]) -> dict:
        buffered_chunks = []
        size_bytes = 0
        checksum = hashlib.md5()
        for chunk in chunks:
            size_bytes += len(chunk)
            checksum.update(chunk)
            buffered_chunks = (
                [*buffered_chunks, chunk] if size_bytes <= max_content_bytes else []
            )
        content = b"".join(buffered_chunks) if size_bytes <= max_content_bytes else None
        return {
            "content": content,
            "size_bytes": size_bytes,
            "content_md5": checksum.hexdigest(),
        }

    rows = (
        split | member._asdict() | (member.content or {})
        for batch in batches
        for split in batch.to_pylist()
        for member in iter_members(split, read_member)
    )
    return _to_arrow_batches(rows, _MEMBER_SCHEMA)


class ExpandedArchives(NamedTuple):
    """The ``files`` extracted from readable zips, and the ``unreadable`` zips with their errors."""

    files: DataFrame
    unreadable: DataFrame


def expand_archives(
    archives: DataFrame,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    max_content_bytes: int = MAX_CONTENT_BYTES,
) -> ExpandedArchives:
    """Extract archives into one row per file, with ``content``, ``size_bytes`` and ``content_md5``.

    All files in an inner zip are extracted, with the zip's name as the subreddit. Loose images are
    extracted only from archives without inner zips, with their directory name as the subreddit.
    Files larger than ``max_content_bytes`` still get a row, size and checksum, but their ``content``
    is null; use ``iter_members`` to stream them.

    All rows from a corrupt zip are dropped, even if other tasks extracted parts of it, so the rows
    are checkpointed before they are returned. The optional ``transform`` runs first and can replace
    ``content`` with derived columns, which keeps the raw bytes out of the checkpoint.
    """
    members = map_batches(
        archives, lambda batches: _unpack(batches, max_content_bytes), _MEMBER_SCHEMA
    )
    members = checkpoint(transform(members) if transform else members)
    errors = members.where(F.isnotnull("problem")).select(
        "archive_name", "entry", "problem"
    )
    corrupt_zips = with_accurate_size_estimate(
        errors.toDF("bad_archive", "bad_entry", "problem")
    )
    in_corrupt_zip = (F.col("archive_name") == F.col("bad_archive")) & (
        F.isnull("bad_entry") | (F.col("entry") == F.col("bad_entry"))
    )
    files = (
        members.where(F.isnull("problem"))
        .drop("problem")
        .join(corrupt_zips, in_corrupt_zip, "anti")
    )
    unreadable = corrupt_zips.groupBy(
        F.col("bad_archive").alias("archive_name"), F.col("bad_entry").alias("entry")
    ).agg(F.min("problem").alias("problem"))
    return ExpandedArchives(files, unreadable)
