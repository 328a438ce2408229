"""Exactly-once Parquet sinks and a runner for streaming queries."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from picmill import storage
from picmill.operators.records import get_latest_rows
from picmill.sources.tables import prepare_partitioned_write, read_table, write_table


def build_append_writer(
    df: DataFrame, table_path: str, checkpoint_dir: str, by: str | None = None
) -> DataStreamWriter:
    """Build a writer that appends to a Parquet table, optionally partitioned by the string column ``by``."""
    writer = (
        prepare_partitioned_write(df, by).writeStream.partitionBy(by)
        if by
        else df.writeStream
    )
    return writer.format("parquet").options(
        path=table_path, checkpointLocation=checkpoint_dir
    )


@dataclass(frozen=True)
class UpsertTable:
    """A Parquet table that keeps the row with the highest ``version`` for each ``key``.

    Data is stored in LSM-style levels, where level ``n`` holds 2^n compacted batches. Compaction
    follows a binary counter: a batch is merged only with the levels that carry when its ID is
    incremented, so write amplification is logarithmic regardless of the age of the updated keys.
    Levels are merged on read. A level is only overwritten once a higher level contains its rows,
    so a batch can be interrupted and retried at any point.
    """

    schema: StructType
    key: Sequence[str]
    version: str

    def sink(
        self, df: DataFrame, table_path: str, checkpoint_dir: str
    ) -> DataStreamWriter:
        """Build a writer that upserts a stream into ``table_path``, resuming from ``checkpoint_dir``."""
        spark = df.sparkSession
        if storage.exists(spark, f"{table_path}/level=0") and not storage.exists(
            spark, f"{checkpoint_dir}/offsets"
        ):
            raise ValueError(
                f"{table_path} was written with another state than {checkpoint_dir}."
            )
        writer = df.writeStream.outputMode("update").option(
            "checkpointLocation", checkpoint_dir
        )
        return writer.foreachBatch(
            lambda batch_df, batch_id: self.upsert(batch_df, batch_id, table_path)
        )

    def upsert(self, batch_df: DataFrame, batch_id: int, table_path: str) -> None:
        """Upsert one micro-batch. Batch IDs must be consecutive, starting at 0."""
        level = (batch_id ^ (batch_id + 1)).bit_length() - 1
        for lower_level in range(level):
            batch_df = batch_df.unionByName(
                read_table(
                    batch_df.sparkSession,
                    f"{table_path}/level={lower_level}",
                    self.schema,
                )
            )
        write_table(self._resolved(batch_df), f"{table_path}/level={level}")

    def read(self, spark: SparkSession, table_path: str) -> DataFrame:
        """Return the latest row for each key, or an empty DataFrame if nothing has been written yet."""
        if not storage.exists(spark, table_path):
            return spark.createDataFrame([], self.schema)
        return self._resolved(read_table(spark, table_path, self.schema))

    def _resolved(self, df: DataFrame) -> DataFrame:
        return get_latest_rows(df, self.key, self.version).select(*self.schema.names)


def run(writers: Iterable[DataStreamWriter], interval: str | None = None) -> None:
    """Process all available data one query at a time or, given a trigger ``interval``, run until stopped."""
    if interval is None:
        for writer in writers:
            writer.trigger(availableNow=True).start().awaitTermination()
        return
    queries = []
    try:
        queries.extend(
            writer.trigger(processingTime=interval).start() for writer in writers
        )
        while not any(query.awaitTermination(1) for query in queries):
            pass
    finally:
        for query in queries:
            query.stop()
