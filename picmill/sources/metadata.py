"""Read post metadata from CSV files, each of which may have a different header."""

import io
import re
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from picmill import storage
from picmill.functions import csv_text
from picmill.functions.values import PARSEABLE_TYPES, bind, parse_as
from picmill.runtime import map_batches, ensure_min_partitions
from picmill.schema import METADATA_FILES
from picmill.sources.files import read_binary_files

SPLIT_SIZE_BYTES = 32 * 2**20
MAX_COLUMNS = 10_000
_RECORDS_PER_CHUNK = 2_000
_COMPLETE_RECORDS_REGEX = re.compile(rf"(?:{csv_text.RECORD_PATTERN}\r?\n)*+")
_HEADER_REGEX = re.compile(rf"(?:\r?\n)*+{csv_text.RECORD_PATTERN}\r?\n")


def read_metadata_files(
    spark: SparkSession,
    location: str,
    kind: str | None = None,
    piece_bytes: int = SPLIT_SIZE_BYTES,
) -> DataFrame:
    """Read the raw text of CSV files as ``path``, ``piece`` (the split index) and ``content``.

    ``location`` is a CSV file, a directory of CSV files, or a packed table, which can be filtered by
    ``kind``. Outside packed tables, files larger than ``piece_bytes`` are streamed into numbered
    splits that each repeat the header, so a file of any size can be parsed in parallel.
    """
    if not storage.exists(spark, location):
        raise FileNotFoundError(f"There is no metadata at {location}.")
    if storage.is_packed(location):
        files = spark.read.schema(METADATA_FILES).parquet(location)
        if kind is not None:
            files = files.filter(F.col("kind") == kind)
        return files.select("path", F.lit(0).cast("long").alias("piece"), "content")

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                for split_index, content in enumerate(_pieces(path, piece_bytes)):
                    yield pa.record_batch(
                        {"path": [path], "piece": [split_index], "content": [content]}
                    )

    files = read_binary_files(
        spark, location, "*" if storage.is_file(spark, location) else "*.csv"
    )
    is_small = F.col("length") <= piece_bytes
    small_files = files.filter(is_small).select(
        "path", F.lit(0), F.col("content").cast("string")
    )
    large_file_splits = map_batches(
        files.filter(~is_small).select("path"),
        split_files,
        "path string, piece long, content string",
    )
    return large_file_splits.hint("rebalance").union(small_files)


def _pieces(path: str, split_size: int) -> Iterator[str]:
    with io.TextIOWrapper(
        storage.open_file(path), "utf-8-sig", "replace", newline=""
    ) as reader:
        header = buffer = ""
        while block := reader.read(split_size):
            buffer += block
            if not header and (header_match := _HEADER_REGEX.match(buffer)):
                header, buffer = header_match[0], buffer[header_match.end() :]
            if header and (end := _COMPLETE_RECORDS_REGEX.match(buffer).end()):
                yield header + buffer[:end]
                buffer = buffer[end:]
        yield header + buffer


def with_column_names(files: DataFrame) -> DataFrame:
    """Add each file's normalized header as ``column_names``."""
    return files.withColumn(
        "column_names", bind(csv_text.extract_header("content"), csv_text.column_names)
    )


def parse_metadata_lines(files: DataFrame) -> DataFrame:
    """Parse files into one row per CSV record, with ``path``, ``column_names`` and ``values``.

    Each file also produces exactly one row without values, flagged by ``is_header``. Records are
    repartitioned in chunks, so even a single large file uses all cores.
    """
    file_records = with_column_names(files).select(
        "path", "piece", "column_names", csv_text.records("content").alias("records")
    )
    chunk_starts = F.sequence(
        F.lit(2), F.size("records") + 2, F.lit(_RECORDS_PER_CHUNK)
    )
    chunks = F.transform(
        chunk_starts, lambda start: F.slice("records", start, _RECORDS_PER_CHUNK)
    )
    header_marker = F.array_repeat(
        F.lit(None).cast("string"), (F.col("piece") == 0).cast("int")
    )
    chunked = file_records.select(
        "path",
        "column_names",
        F.explode(F.array_append(chunks, header_marker)).alias("chunk"),
    )
    return (
        ensure_min_partitions(chunked)
        .select("path", "column_names", F.explode("chunk").alias("record"))
        .withColumns(
            {"is_header": F.isnull("record"), "values": csv_text.split_fields("record")}
        )
        .drop("record")
    )


def parse_metadata_rows(files: DataFrame) -> DataFrame:
    """Return the data rows from ``parse_metadata_lines``, excluding header rows."""
    return parse_metadata_lines(files).filter(~F.col("is_header"))


def get_field_value(name: str) -> Column:
    """Return the field ``name`` from a ``parse_metadata_lines`` row; null if empty or missing."""
    return csv_text.get_field_by_name("column_names", "values", F.lit(name))


def collect_column_names(headers: DataFrame) -> list[str]:
    """Collect the distinct ``column_names`` across files, ordered by average position, then name."""
    name_rows = (
        headers.select(F.posexplode("column_names").alias("place", "name"))
        .groupBy("name")
        .agg(F.avg("place").alias("place"))
        .orderBy("place", "name")
        .take(MAX_COLUMNS + 1)
    )
    if len(name_rows) > MAX_COLUMNS:
        raise ValueError(
            f"The files have over {MAX_COLUMNS} column names; do some lack a header?"
        )
    return [row.name for row in name_rows]


def build_value_columns(
    names: Sequence[str],
    reserved: Sequence[str] = (),
    types: Mapping[str, str] | None = None,
) -> list[Column]:
    """Build a column for each name, typed as a string unless overridden in ``types``.

    Empty or ``reserved`` names are suffixed with underscores until they are unique.
    """
    used_names = {"", *reserved, *names}
    columns = []
    for name in names:
        alias = name
        if name in ("", *reserved):
            while alias in used_names:
                alias += "_"
            used_names.add(alias)
        columns.append(
            parse_as(get_field_value(name), (types or {}).get(name, "string")).alias(
                alias
            )
        )
    return columns


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each column, and count its files and non-null values."""
    column_name = F.col("column_name")
    values = (
        parse_metadata_lines(files)
        .withColumn("column_name", F.explode(F.array_distinct("column_names")))
        .select(
            column_name,
            "is_header",
            csv_text.get_field_by_name("column_names", "values", column_name).alias(
                "value"
            ),
        )
    )
    counts = values.groupBy(column_name).agg(
        F.count_if("is_header").alias("files"),
        F.count("value").alias("filled_values"),
        *(
            F.count(parse_as(F.col("value"), dtype)).alias(dtype)
            for dtype in PARSEABLE_TYPES
        ),
    )
    candidate_types = (
        F.when(F.col(dtype) == F.nullifzero("filled_values"), dtype)
        for dtype in PARSEABLE_TYPES
    )
    inferred_type = F.coalesce(*candidate_types, F.lit("string"))
    return counts.select(
        column_name, "files", "filled_values", inferred_type.alias("inferred_type")
    )


def read_metadata(
    spark: SparkSession,
    location: str,
    types: Mapping[str, str] | None = None,
    kind: str | None = None,
) -> DataFrame:
    """Read CSV metadata into a DataFrame with normalized column names.

    ``types`` maps column names to 'bigint', 'double' or 'timestamp'; other columns remain strings.
    If it is omitted, types are inferred from all values.
    """
    files = read_metadata_files(spark, location, kind)
    column_names = collect_column_names(with_column_names(files))
    if types is None:
        types = dict(
            infer_column_types(files).select("column_name", "inferred_type").collect()
        )
    return parse_metadata_rows(files).select(
        *build_value_columns(column_names, types=types)
    )


def validate_metadata(files: DataFrame) -> DataFrame:
    """Validate the image join keys in each file, reporting 'error', 'warning' or 'ok'."""
    return validate_lines(parse_metadata_lines(files))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Run the ``validate_metadata`` checks on the output of ``parse_metadata_lines``."""
    is_data_row = ~F.col("is_header")
    counts = lines.groupBy("path", "column_names").agg(
        F.count_if(is_data_row).alias("data_rows"),
        F.count_if(is_data_row & get_field_value("filename").isNull()).alias("unnamed"),
    )
    has_filename = F.array_contains("column_names", "filename")
    has_warning = ~F.array_contains("column_names", "subreddit") | (
        F.col("unnamed") > 0
    )
    return counts.select(
        "path",
        "column_names",
        "data_rows",
        F.when(has_filename, F.col("unnamed")).alias("null_filenames"),
        F.when(~has_filename, "error")
        .when(has_warning, "warning")
        .otherwise("ok")
        .alias("verdict"),
    )
