"""Jobs that incrementally update stored results.

Both write a merged copy without modifying their inputs, so an interrupted job is safe to rerun.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from picmill import storage
from picmill.functions.status import INCOMPLETE_STATUSES
from picmill.models.base import VisualModels
from picmill.operators.catalog import read_images
from picmill.operators.records import serialize_records, upsert_by_path
from picmill.operators.visual import DEFAULT_CROP_ROOT, extract_visual_records
from picmill.plans.result import JobResult, finish_job
from picmill.runtime import save_scratch
from picmill.schema import IMAGE_FIELDS, INDEXED_RECORDS, STAGE_A_RECORDS
from picmill.sources.crops import write_crops
from picmill.sources.fetch import fetch_files
from picmill.sources.stages import (
    as_records,
    json_column,
    read_stage,
    read_stored,
    stored_layout,
)
from picmill.sources.tables import (
    read_partitioned,
    save_partitioned,
    with_accurate_size_estimate,
    write_partitioned,
)


def _find_completed_images(checkpoint: DataFrame) -> DataFrame:
    failure_count = F.count_if(F.col("status").isin(*INCOMPLETE_STATUSES)).alias(
        "failures"
    )
    return (
        as_records(checkpoint, ["status"])
        .groupBy("path")
        .agg(failure_count)
        .filter("failures = 0")
    )


def _merge_summary(
    existing: DataFrame, processed: DataFrame, merged: DataFrame
) -> DataFrame:
    """Return the merge ``action`` for each path, with its record count and ``labels`` after the merge."""
    flagged_rows = as_records(merged, ["label"]).select("path", "record_index", "label")
    flagged_rows = flagged_rows.withColumn("is_record", F.lit(True))
    for df, flag in ((existing, "was_stored"), (processed, "is_new")):
        flagged_rows = flagged_rows.unionByName(
            df.select("path", F.lit(True).alias(flag)), True
        )
    action = (
        F.when(F.count("is_new") == 0, "kept")
        .when(F.count("was_stored") == 0, "inserted")
        .otherwise("replaced")
    )
    indexed_label = F.when(F.isnotnull("label"), F.struct("record_index", "label"))
    return flagged_rows.groupBy("path").agg(
        action.alias("action"),
        F.count("is_record").alias("records"),
        F.sort_array(F.collect_list(indexed_label))["label"].alias("labels"),
    )


def resume_visual_stage_job(
    spark: SparkSession,
    images: str,
    stage_a: str,
    output: str,
    crops: str,
    models: VisualModels,
    crop_root: str = DEFAULT_CROP_ROOT,
) -> JobResult:
    """Resume an interrupted visual stage by processing only new or failed images.

    Writes the merged checkpoint to ``output`` using the schema of ``stage_a``, and appends new crops
    to the store at ``crops``. The result table lists the merge action for each path.
    """
    storage.validate_no_path_overlap(spark, [images, stage_a], [output, crops])
    schema = stored_layout(spark, stage_a)
    schema = STAGE_A_RECORDS if schema == INDEXED_RECORDS else schema
    existing = read_partitioned(spark, stage_a, schema)

    pending = (
        read_images(spark, images)
        .select(*IMAGE_FIELDS)
        .join(_find_completed_images(existing), "path", "anti")
    )
    image_files = fetch_files(images, save_scratch(pending))
    records = write_crops(
        extract_visual_records(image_files, models, crop_root), crops, append=True
    )
    json_column_name = json_column(existing)
    updates = (
        serialize_records(records, json_column_name).drop("records")
        if json_column_name
        else records
    )
    write_partitioned(upsert_by_path(existing, updates, records), output)
    summary = _merge_summary(existing, records, read_partitioned(spark, output, schema))
    return finish_job("resumed visual stage", summary, output=output, crops=crops)


def merge_rerun_job(
    spark: SparkSession, final_path: str, rerun_path: str, output: str
) -> JobResult:
    """Upsert a text stage rerun into the final table, replacing all rows of each reprocessed image.

    An image whose rerun JSON has no records keeps its stored rows. ``origin`` marks each row's source.
    """
    storage.validate_no_path_overlap(spark, [final_path, rerun_path], [output])
    existing = read_stage(spark, final_path).withColumn("origin", F.lit("stored"))
    rerun_rows = read_stored(spark, rerun_path)
    updates = as_records(rerun_rows).withColumn("origin", F.lit("rerun"))
    updated_paths = with_accurate_size_estimate(
        as_records(rerun_rows, fields=[]).select("path").distinct()
    )
    merged = upsert_by_path(existing, updates, updated_paths)
    return finish_job("merged rerun", save_partitioned(merged, output), output=output)
