"""Read and write Parquet tables partitioned by subreddit, and round-trip-safe CSV datasets."""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from picmill import storage
from picmill.functions.values import quoted
from picmill.runtime import fits_broadcast, get_input_bytes, save_scratch
from picmill.schema import STRING

_SMALL_INPUT_BYTES = 8 * 2**20
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _is_valid_partition_value(value: Column) -> Column:
    return (
        F.octet_length(value).between(1, 80)
        & ~value.contains("\0")
        & (value != "__HIVE_DEFAULT_PARTITION__")
    )


def prepare_partitioned_write(
    df: DataFrame, by: str = "subreddit", is_grouped: bool = False
) -> DataFrame:
    """Prepare a DataFrame for a write partitioned by the string column ``by``.

    Rebalancing produces one file per small partition and splits large ones across tasks. Values that
    are invalid in a directory name, such as '', go to the null partition and are preserved in a
    separate column, from which ``read_partitioned`` restores them. Set ``is_grouped`` to skip the
    shuffle when the input comes from a table that is already partitioned this way.
    """
    is_valid = _is_valid_partition_value(F.col(by))
    columns = {
        f"{by}_verbatim": F.when(~is_valid, F.col(by)),
        by: F.when(is_valid, F.col(by)),
    }
    if is_grouped:
        return df.withColumns(columns)
    if not df.isStreaming and get_input_bytes(df) <= _SMALL_INPUT_BYTES:
        # Opening files dominates the cost for small inputs, and a rebalance would use a single task.
        return df.withColumns(columns).repartition(
            df.sparkSession.sparkContext.defaultParallelism, by
        )
    return df.withColumns(columns).hint("rebalance", by)


def validate_overwrite_target(spark: SparkSession, location: str) -> None:
    """Raise if existing data does not look like Spark output, so a mistyped path is not overwritten."""
    data_file = storage.exists(spark, location) and storage.find_any_data_file(
        spark, location
    )
    if data_file and not data_file.rpartition("/")[2].startswith("part-"):
        raise ValueError(
            f"{location} holds files that Spark did not write, such as {data_file}."
        )


def write_table(df: DataFrame, location: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite an entire Parquet table, regardless of the session's partition overwrite mode."""
    validate_overwrite_target(df.sparkSession, location)
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(location, mode="overwrite", partitionBy=list(partition_by))


def write_partitioned(
    df: DataFrame, location: str, by: str = "subreddit", is_grouped: bool = False
) -> None:
    """Overwrite a Parquet table partitioned by the column ``by``."""
    write_table(prepare_partitioned_write(df, by, is_grouped), location, [by])


def read_table(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with an explicit schema; missing columns are null."""
    return spark.read.schema(schema).parquet(location)


def is_partitioned(spark: SparkSession, location: str, by: str = "subreddit") -> bool:
    """Return whether a table is partitioned by the column ``by``."""
    return f"/{by}=" in (storage.find_any_data_file(spark, location) or "")


def restore_partition_column(df: DataFrame, by: str = "subreddit") -> DataFrame:
    """Undo ``prepare_partitioned_write`` on a DataFrame read with ``get_storage_schema``."""
    return df.withColumn(by, F.coalesce(by, f"{by}_verbatim")).drop(f"{by}_verbatim")


def get_storage_schema(schema: StructType, by: str = "subreddit") -> StructType:
    """Return the on-disk schema of a table written with ``prepare_partitioned_write``."""
    return StructType([*schema, StructField(f"{by}_verbatim", STRING)])


def read_partitioned(
    spark: SparkSession,
    location: str,
    schema: StructType,
    partition_values: Sequence[str] | None = None,
    by: str = "subreddit",
) -> DataFrame:
    """Read a partitioned table, optionally pruned to ``partition_values``.

    The explicit schema prevents a partition value such as '007' from being inferred as a number.
    """
    df = read_table(spark, location, get_storage_schema(schema, by))
    if partition_values is not None:
        invalid_flags = (
            ~_is_valid_partition_value(F.lit(value)) for value in partition_values
        )
        null_partition_filter = F.col(by).isNull() & functools.reduce(
            operator.or_, invalid_flags, F.lit(False)
        )
        df = df.filter(F.col(by).isin(*partition_values) | null_partition_filter)
        df = df.filter(F.coalesce(by, f"{by}_verbatim").isin(*partition_values))
    return restore_partition_column(df, by).select(*map(quoted, schema.names))


def save_table(df: DataFrame, location: str) -> DataFrame:
    """Write a table with ``write_table`` and read it back."""
    write_table(df, location)
    return read_table(df.sparkSession, location, df.schema)


def with_accurate_size_estimate(df: DataFrame) -> DataFrame:
    """Materialize ``df`` if needed so that joins broadcast it when it is small enough.

    Spark estimates a filtered table at its unfiltered size and would shuffle the other side of the
    join before learning the actual size. A materialized table has accurate size statistics.
    """
    return df if fits_broadcast(df) else save_scratch(df)


def save_partitioned(
    df: DataFrame, location: str, by: str = "subreddit", is_grouped: bool = False
) -> DataFrame:
    """Write a table with ``write_partitioned`` and read it back."""
    write_partitioned(df, location, by, is_grouped)
    return read_partitioned(df.sparkSession, location, df.schema, by=by)


def write_csv(df: DataFrame, location: str) -> None:
    """Overwrite a CSV dataset, including a header row."""
    validate_overwrite_target(df.sparkSession, location)
    df.write.csv(location, mode="overwrite", lineSep="\n", **_CSV_OPTIONS)


def read_csv(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a dataset written by ``write_csv``. CSV cannot distinguish '' from null; both read as null."""
    return spark.read.csv(
        location, schema, multiLine=True, lineSep="\n", **_CSV_OPTIONS
    )
