"""Monitoring tables maintained by streaming upserts: daily counts and each post's latest visit."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType

from picmill.functions.status import OUT_OF_MEMORY_MESSAGE
from picmill.functions.values import fraction_where, utc_date
from picmill.schema import DOUBLE, LONG, POST_VISITS, STRING, struct
from picmill.streaming.sinks import UpsertTable

_CALL_COUNT_FIELDS = dict.fromkeys(
    ("calls", "retries", "failures", "out_of_memory"), LONG
)

# Counts increase monotonically, so they can serve as the version column.
ARRIVALS_TABLE = UpsertTable(
    struct(utc_date=DateType(), subreddit=STRING, images=LONG, total_bytes=LONG),
    key=("utc_date", "subreddit"),
    version="images",
)
DETECTOR_HEALTH_TABLE = UpsertTable(
    struct(
        utc_date=DateType(), device=STRING, **_CALL_COUNT_FIELDS, failure_share=DOUBLE
    ),
    key=("utc_date", "device"),
    version="calls",
)
POSTS_TABLE = UpsertTable(POST_VISITS, key=("post_id",), version="scraped_at")


def aggregate_daily_arrivals(images: DataFrame) -> DataFrame:
    """Count images and bytes per UTC date and subreddit. Late images count toward their event date."""
    return images.groupBy(utc_date("modified_at").alias("utc_date"), "subreddit").agg(
        F.count("*").alias("images"), F.sum("size_bytes").alias("total_bytes")
    )


def aggregate_daily_detector_health(
    calls: DataFrame, lateness: str | None = None
) -> DataFrame:
    """Count deduplicated calls, retries and failures per UTC date and device.

    Deduplication state is unbounded by default. A ``lateness`` such as '14 days' sets a watermark
    that bounds state and drops later calls.
    """
    events = calls.select("path", "attempt", "called_at", "device", "error")
    if lateness:
        events = events.withWatermark("called_at", lateness)
    return (
        events.dropDuplicates(["path", "attempt", "called_at"])
        .groupBy(utc_date("called_at").alias("utc_date"), "device")
        .agg(
            F.count("*").alias("calls"),
            F.count_if(F.col("attempt") > 1).alias("retries"),
            F.count("error").alias("failures"),
            F.count_if(F.col("error").contains(OUT_OF_MEMORY_MESSAGE)).alias(
                "out_of_memory"
            ),
            fraction_where(F.isnotnull("error")).alias("failure_share"),
        )
    )


def build_image_arrival_writers(
    images: DataFrame, table_path: str, checkpoint_dir: str
) -> Iterator[DataStreamWriter]:
    """Yield a writer that upserts daily arrival counts. Read the output with ``ARRIVALS_TABLE``."""
    yield ARRIVALS_TABLE.sink(
        aggregate_daily_arrivals(images), table_path, checkpoint_dir
    )


def build_detector_health_writers(
    calls: DataFrame, table_path: str, checkpoint_dir: str, lateness: str | None = None
) -> Iterator[DataStreamWriter]:
    """Yield a writer that upserts daily detector metrics. Read the output with ``DETECTOR_HEALTH_TABLE``."""
    yield DETECTOR_HEALTH_TABLE.sink(
        aggregate_daily_detector_health(calls, lateness), table_path, checkpoint_dir
    )


def build_current_post_writers(
    visits: DataFrame, table_path: str, checkpoint_dir: str
) -> Iterator[DataStreamWriter]:
    """Yield a writer that upserts each post's latest visit. Read the output with ``POSTS_TABLE``."""
    yield POSTS_TABLE.sink(visits, table_path, checkpoint_dir)
