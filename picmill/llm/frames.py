"""DataFrame utilities shared by the corpus operators.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Operators pass other
columns through regardless of name; a result column replaces an input column of the same name.

Transformations that run Python lower the session's Arrow batch size to ``ARROW_BATCH_BYTES``. Spark's
default lets a batch of texts grow to 64 MiB, and every task keeps several copies of it off-heap.
"""

import contextlib
import ctypes
import itertools
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from picmill.llm.texts import balanced_slices, run_starts
from picmill.runtime import map_batches, ship_package

Columns = Mapping[str, np.ndarray | pa.Array]

# The text hash distinguishes and orders rows that share an id.
DOC_KEY = ("doc_id", "text_hash")
BATCH_BYTES = 2**20
ARROW_BATCH_BYTES = 7 * 2**20
_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_FILTER_BITS = 2**26


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch({name: columns[name] for name in schema.names}).cast(schema)


def _slice_by_bytes(texts: pa.Array, batch_bytes: int) -> list[slice]:
    return balanced_slices(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64), batch_bytes
    )


def _configure_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Set the Arrow batch size, unless the session already configures it."""
    conf = df.sparkSession.conf
    conf.set(
        _ARROW_BATCH_CONFIG_KEY,
        conf.get(_ARROW_BATCH_CONFIG_KEY, str(ARROW_BATCH_BYTES)),
    )
    return df


def release_memory() -> None:
    """Release freed memory to the OS so a reused worker does not retain its peak usage from earlier jobs."""
    pa.default_memory_pool().release_unused()
    # Only glibc retains freed memory this way, and only glibc provides malloc_trim.
    with contextlib.suppress(OSError, AttributeError):
        ctypes.CDLL("libc.so.6").malloc_trim(0)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name = f"_{name}"
    return name


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``DOC_KEY`` and ``text`` for the rows with a non-null id."""
    docs_with_id = docs.where(F.isnotnull("doc_id"))
    return docs_with_id.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )


def join_results(docs: DataFrame, results: DataFrame, output_col: str) -> DataFrame:
    """Left-join the last column of ``results`` (one row per ``DOC_KEY``) as the new column ``output_col``."""
    doc_id_col, text_hash_col = (
        unique_column_name(docs, f"found_{key}") for key in DOC_KEY
    )
    results = results.select(*DOC_KEY, results.columns[-1]).toDF(
        doc_id_col, text_hash_col, output_col
    )
    join_condition = (F.col("doc_id") == F.col(doc_id_col)) & (
        F.xxhash64("text") == F.col(text_hash_col)
    )
    return docs.join(results, join_condition, "left").drop(doc_id_col, text_hash_col)


def prefilter_by_keys(
    docs: DataFrame, keys_df: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Keep rows whose integer ``key`` is in ``keys_df``, plus some false positives, without shuffling ``docs``.

    This prunes non-matching texts before a join. The keys are hashed into an 8 MiB bitmap, which is
    all that is broadcast; the false positive rate grows with the number of keys.
    """
    word_col = unique_column_name(docs, "word")
    bits_col = unique_column_name(docs, "bits")
    position = F.pmod(F.xxhash64(F.col(key).cast("long")), _FILTER_BITS)
    word_index = F.shiftright(position, 6)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (position % 64).cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(bit_mask).alias(bits_col)
    )
    is_set = (word_index == F.col(word_col)) & (
        F.col(bits_col).bitwiseAND(bit_mask) != 0
    )
    return docs.join(F.broadcast(bitmap), is_set, "left_semi")


def top_k_by_count(df: DataFrame, count_col: str, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest ``count_col``, using a histogram instead of a sort."""
    log_bin = F.ceil(8 * F.log2(count_col))
    histogram = sorted(df.groupBy(log_bin).count().collect(), reverse=True)
    cumulative_rows = itertools.accumulate(num_rows for _, num_rows in histogram)
    excluded_bins = [
        bin_id
        for (bin_id, _), num_rows in zip(histogram, cumulative_rows)
        if num_rows > limit
    ]
    return df.where(log_bin > excluded_bins[0]) if excluded_bins else df


def annotate(
    docs: DataFrame,
    function: Callable[..., Columns],
    schema: str,
    inputs: Sequence[Column | str] = ("text",),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns of ``schema``, which ``function`` computes from Arrow arrays of ``inputs``.

    Each call receives about ``batch_bytes`` of the first input. Other columns stay in the JVM.
    """
    arrow_schema = _arrow_schema(schema)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        for batch in batches:
            for rows in _slice_by_bytes(batch.field(0), batch_bytes):
                yield _to_batch(
                    function(*batch[rows].flatten()), arrow_schema
                ).to_struct_array()

    ship_package(docs.sparkSession)
    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    udf = F.arrow_udf(apply, schema).asNondeterministic()
    arguments = F.named_struct(
        *(part for i, c in enumerate(inputs) for part in (F.lit(f"_{i}"), c))
    )
    result_col = unique_column_name(docs, "result")
    fields = {field: F.col(result_col)[field] for field in arrow_schema.names}
    return (
        _configure_arrow_batch_size(docs)
        .withColumn(result_col, udf(arguments))
        .withColumns(fields)
        .drop(result_col)
    )


def map_text_batches(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
    column: str = "text",
) -> DataFrame:
    """Apply ``function`` to batches holding about ``batch_bytes`` of ``column`` and return its output rows."""
    arrow_schema = _arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in batches:
            for rows in _slice_by_bytes(batch[column], batch_bytes):
                yield _to_batch(function(batch[rows]), arrow_schema)

    return map_batches(_configure_arrow_batch_size(df), apply, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], Columns],
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Apply ``function`` to each group and return its output rows. The caller must bound the group size.

    Unlike ``applyInArrow``, this sends many small groups to Python in one batch.
    """
    arrow_schema = _arrow_schema(schema)

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            key_columns = [batch[key].to_numpy() for key in keys]
            for start, end in itertools.pairwise(
                [*np.flatnonzero(run_starts(*key_columns)), len(batch)]
            ):
                yield [column[start] for column in key_columns], batch[start:end]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        groups = itertools.groupby(split_by_key(batches), lambda part: part[0])
        results = (
            function(pa.Table.from_batches([rows for _, rows in group]))
            for _, group in groups
        )
        while chunk := list(itertools.islice(results, 256)):
            combined = {
                name: np.concatenate([result[name] for result in chunk])
                for name in chunk[0]
            }
            yield _to_batch(combined, arrow_schema)

    partitioned = df.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    return map_batches(_configure_arrow_batch_size(partitioned), apply, schema)
