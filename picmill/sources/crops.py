"""The crop store: a Parquet table of lossless crops, keyed by image path and detection id.

The visual stage outputs both crops and records, but must run inference only once. Each row
therefore stores a crop together with its small ``record`` struct, and the records are read back
from the store. Image bytes are written once and never shuffled.
"""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from picmill.operators.records import get_latest_rows
from picmill.schema import (
    BINARY,
    INT,
    LONG,
    RECORD_KEY,
    STAGE_A_RECORDS,
    STRING,
    struct,
)
from picmill.sources.fetch import fetch_packed, packed_row_locator
from picmill.sources.tables import read_table, write_table

CROP_STORE = struct(
    path=STRING,
    detection_id=INT,
    crop_path=STRING,
    content=BINARY,
    record=STAGE_A_RECORDS,
    run=LONG,
)


def to_crop_store_rows(records: DataFrame, run: int) -> DataFrame:
    """Convert records with a ``crop`` column to crop store rows."""
    record_columns = [name for name in STAGE_A_RECORDS.names if name in records.columns]
    return records.select(
        "path",
        "detection_id",
        "crop_path",
        F.col("crop").alias("content"),
        F.struct(*record_columns).alias("record"),
        F.lit(run).cast(LONG).alias("run"),
    )


def write_crops(records: DataFrame, location: str, append: bool = False) -> DataFrame:
    """Overwrite or append to the store, and return the newly written records without image bytes."""
    run = time.time_ns()
    if append:
        to_crop_store_rows(records, run).write.parquet(
            location, mode="append", partitionBy="run"
        )
    else:
        write_table(to_crop_store_rows(records, run), location, ["run"])
    stored_crops = read_table(records.sparkSession, location, CROP_STORE)
    return stored_crops.filter(F.col("run") == run).select("record.*")


def read_crops(spark: SparkSession, location: str) -> DataFrame:
    """Read all stored crops as PNG ``content``. Keys may repeat; the highest ``run`` is the latest."""
    return (
        read_table(spark, location, CROP_STORE)
        .filter(F.isnotnull("content"))
        .drop("record")
    )


def fetch_stored_crops(location: str, records: DataFrame) -> DataFrame:
    """Add each record's latest crop as ``content`` (null if missing) without shuffling image bytes."""
    locators = read_table(records.sparkSession, location, CROP_STORE).select(
        *RECORD_KEY, "run", packed_row_locator()
    )
    latest_locators = get_latest_rows(locators, RECORD_KEY, "run").drop("run")
    return fetch_packed(
        location, records.join(latest_locators, list(RECORD_KEY), "left")
    )
