"""Add file contents to the rows that reference them, without shuffling the file bytes.

Only each file's *locator* is joined: either a file path, or a Parquet file and a row index. The rows
are then range-partitioned and sorted by locator, so each task reads its own contiguous range.
"""

from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from picmill import storage
from picmill.functions.paths import relative_to, is_safe_relative_path
from picmill.runtime import map_batches
from picmill.schema import BINARY, STRING, struct

LOCATOR_COLUMN = "_place"
_BATCH_BYTES = 16 * 2**20
_BYTES_PER_TASK = 128 * 2**20
_FILES_PER_TASK = 2000
_ROWS_PER_READ = 64


def packed_row_locator() -> Column:
    """Return the locator (file path and row index) for a Parquet table with a ``content`` column."""
    return F.expr(
        "struct(_metadata.file_path AS file, _metadata.row_index AS row)"
    ).alias(LOCATOR_COLUMN)


def fetch_files(
    location: str, df: DataFrame, key: str = "path", tasks: int | None = None
) -> DataFrame:
    """Add the ``content`` of the file named by ``key`` in a directory or packed table; null if missing.

    Other files in a directory are neither listed nor read. The result has roughly ``tasks`` or more
    partitions, one per core by default.
    """
    spark = df.sparkSession
    if storage.is_packed(location):
        locators = (
            spark.read.schema(struct(**{key: STRING}))
            .parquet(location)
            .select(key, packed_row_locator())
        )
        return fetch_packed(location, df.join(locators, key, "left"), tasks)

    root = storage.qualify_path(spark, location)
    relative_path = F.coalesce(
        relative_to(key, root), relative_to(key, root.removeprefix("file:"))
    )
    locator = F.struct(
        F.concat(F.lit(f"{root}/"), relative_path).alias("file"), F.lit(-1).alias("row")
    )
    df_with_locators = df.withColumn(
        LOCATOR_COLUMN, F.when(is_safe_relative_path(relative_path), locator)
    )
    return _fetch_by_locator(df_with_locators, tasks, df.count() // _FILES_PER_TASK)


def fetch_packed(location: str, df: DataFrame, tasks: int | None = None) -> DataFrame:
    """Replace each row's ``packed_row_locator`` with its ``content`` from the table at ``location``."""
    return _fetch_by_locator(
        df, tasks, storage.total_bytes(df.sparkSession, location) // _BYTES_PER_TASK
    )


def _fetch_by_locator(df: DataFrame, tasks: int | None, min_tasks: int) -> DataFrame:
    tasks = max(tasks or df.sparkSession.sparkContext.defaultParallelism, min_tasks, 1)
    # Salt with the row hash to avoid skew when many rows reference the same file.
    partitioned = df.repartitionByRange(
        tasks, LOCATOR_COLUMN, F.xxhash64(*df.columns)
    ).sortWithinPartitions(LOCATOR_COLUMN)
    schema = StructType([*df.drop(LOCATOR_COLUMN).schema, *struct(content=BINARY)])
    return map_batches(partitioned, _add_contents, schema)


def _add_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reader = _ContentReader()
    for batch in batches:
        contents, buffered_bytes = [], 0
        for rows_read, locator in enumerate(batch[LOCATOR_COLUMN].to_pylist(), 1):
            contents.append(locator and reader.read(**locator))
            buffered_bytes += len(contents[-1] or b"")
            if buffered_bytes >= _BATCH_BYTES or rows_read == len(batch):
                rows = batch.drop_columns(LOCATOR_COLUMN)[
                    rows_read - len(contents) : rows_read
                ]
                yield rows.append_column("content", pa.array(contents, pa.binary()))
                contents, buffered_bytes = [], 0


class _ContentReader:
    """Reads content by locator for one task. With sorted locators, each row group is scanned once."""

    def __init__(self):
        self._file, self._group_end = None, 0
        self._batches = iter(())
        self._first = 0
        self._contents = []

    def read(self, file: str, row: int) -> bytes | None:
        if row < 0:
            try:
                return storage.read_file(file)
            except FileNotFoundError:
                return None
        if file != self._file or not self._first <= row < self._group_end:
            self._open_group(file, row)
        while row >= self._first + len(self._contents):
            self._first += len(self._contents)
            self._contents = next(self._batches)["content"]
        return self._contents[row - self._first].as_py()

    def _open_group(self, file: str, row: int) -> None:
        parquet_file = pq.ParquetFile(
            storage.open_file(unquote(file)), buffer_size=2**20
        )
        self._file, self._group_end, self._contents = file, 0, []
        for row_group in range(parquet_file.num_row_groups):
            self._first = self._group_end
            self._group_end += parquet_file.metadata.row_group(row_group).num_rows
            if row < self._group_end:
                self._batches = parquet_file.iter_batches(
                    _ROWS_PER_READ, [row_group], ["content"], use_threads=False
                )
                return
        raise OSError(f"{file} has changed since it was listed: it has no row {row}.")
