"""Data quality reports for feature records and pipeline stage outputs."""

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from picmill.functions import status
from picmill.functions.text import has_text
from picmill.functions.values import is_finite, fraction_where
from picmill.functions.vectors import is_nonzero
from picmill.operators.medians import aggregate_with_median
from picmill.operators.sampling import rank_top_n

MISSING_LABEL = "<<NA>>"
_MESSAGE_COLUMNS = ("error", "yolo_error")

# HyperLogLog sketches use 2 ** 14 buckets, for a standard error of 0.8%.
_SKETCH_BITS = 14


def combine_reports(*reports: DataFrame) -> DataFrame:
    """Combine the columns of several one-row reports into a single row."""
    combined = functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), reports
    )
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))


def status_counts(records: DataFrame) -> DataFrame:
    """Count records by status, treating null as its own group."""
    return records.groupBy("status").agg(F.count("*").alias("records"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of a column."""
    return df.select(column).filter(F.isnotnull(column)).distinct()


def error_rows(records: DataFrame) -> DataFrame:
    """Unpivot the error columns into one row per non-null ``message``, with its ``source_column``."""
    id_cols = ["path", "detection_id", "filename", "status"]
    messages = records.unpivot(
        id_cols, list(_MESSAGE_COLUMNS), "source_column", "message"
    )
    return messages.filter(F.isnotnull("message")).select(
        "path", "detection_id", "source_column", "filename", "status", "message"
    )


def _error_count_columns(records: DataFrame) -> list[Column]:
    output_names = ("error_records", "detector_error_records")
    return [
        F.count(column if column in records.columns else F.lit(None)).alias(name)
        for column, name in zip(_MESSAGE_COLUMNS, output_names)
    ]


def error_counts(records: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count the records with a job error and the records with a detector error."""
    return records.groupBy(*group_cols).agg(*_error_count_columns(records))


def results_report(records: DataFrame) -> DataFrame:
    """Summarise a feature table in one row. Metrics for missing columns (e.g. in stage A) are 0."""
    has_crop_text = (
        has_text("ocr_text") if "ocr_text" in records.columns else F.lit(False)
    )
    has_embedding = (
        is_nonzero("embedding") if "embedding" in records.columns else F.lit(False)
    )
    return records.agg(
        F.count_distinct("path").alias("images"),
        F.count("*").alias("records"),
        *_error_count_columns(records),
        fraction_where(has_crop_text).alias("crop_text_share"),
        fraction_where(has_embedding).alias("embedding_share"),
    )


def top_labels(records: DataFrame, n: int = 15) -> DataFrame:
    """Return the ``n`` most frequent labels, counting null labels as '<<NA>>'."""
    label = F.coalesce("label", F.lit(MISSING_LABEL)).alias("label")
    label_counts = records.groupBy(label).agg(F.count("*").alias("records"))
    return rank_top_n(
        label_counts, n, [F.desc("records"), F.asc("label")], "label_rank"
    )


def confidence_stats(records: DataFrame) -> DataFrame:
    """Return one row with the count, mean, exact median, min and max of numeric confidence scores."""
    scores = records.select(F.col("conf").try_cast("double").alias("conf")).dropna()
    stats = aggregate_with_median(
        scores,
        [],
        "conf",
        F.zeroifnull(F.sum("weight")).alias("scores"),
        (F.sum(F.col("conf") * F.col("weight")) / F.sum("weight")).alias("mean_conf"),
        F.min("conf").alias("min_conf"),
        F.max("conf").alias("max_conf"),
    )
    median = F.col("median").alias("median_conf")
    return stats.select("scores", "mean_conf", median, "min_conf", "max_conf")


def confidence_quantiles(records: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p05, p50 and p95 of the finite scores per label, with relative error 1 / ``accuracy``."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    percentiles = F.percentile_approx("conf", list(quantiles.values()), accuracy)
    estimates = (percentiles[i].alias(name) for i, name in enumerate(quantiles))
    scored = records.filter(is_finite("conf"))
    return scored.groupBy("label").agg(F.count("*").alias("scores"), *estimates)


def approximate_distinct_counts(records: DataFrame) -> DataFrame:
    """Estimate distinct images and texts per subreddit, merging the HLL sketches for a total row."""
    text_hash = F.when(has_text("ocr_global_text"), F.xxhash64("ocr_global_text"))
    sketches = records.groupBy("subreddit").agg(
        F.count("*").alias("records"),
        F.hll_sketch_agg(F.xxhash64("path"), _SKETCH_BITS).alias("images"),
        F.hll_sketch_agg(text_hash, _SKETCH_BITS).alias("texts"),
    )
    total = sketches.agg(
        F.lit(None),
        F.zeroifnull(F.sum("records")),
        F.hll_union_agg("images"),
        F.hll_union_agg("texts"),
        F.lit(True),
    )
    estimates = (
        F.hll_sketch_estimate(name).alias(name) for name in ("images", "texts")
    )
    combined = sketches.withColumn("is_total", F.lit(False)).union(total)
    return combined.select("is_total", "subreddit", "records", *estimates)


def ocr_coverage(records: DataFrame) -> DataFrame:
    """Return one row with the counts and shares of records with crop text and with whole-image text."""
    has_crop_text = has_text("ocr_text")
    has_global_text = has_text("ocr_global_text")
    return records.agg(
        F.count("*").alias("records"),
        F.count_if(has_crop_text).alias("with_crop_text"),
        fraction_where(has_crop_text).alias("crop_text_share"),
        F.count_if(has_global_text).alias("with_global_text"),
        fraction_where(has_global_text).alias("global_text_share"),
    )


def embedding_health(records: DataFrame) -> DataFrame:
    """Return one row with the distinct embedding lengths and the count and share of nonzero vectors."""
    metrics = records.select(
        F.array_size("embedding").alias("length"),
        is_nonzero("embedding").alias("is_nonzero"),
    )
    return metrics.agg(
        F.count("*").alias("records"),
        F.sort_array(F.collect_set("length")).alias("lengths"),
        F.count_if("is_nonzero").alias("nonzero"),
        fraction_where(F.col("is_nonzero")).alias("nonzero_share"),
        (F.count_if("is_nonzero") == 0).alias("all_zero"),
    )


def stage_summary(
    corpus: DataFrame,
    stage_a_paths: DataFrame,
    stage_a: DataFrame,
    stage_b: DataFrame,
    final: DataFrame,
) -> DataFrame:
    """Return one row with ``corpus_size`` and the record counts and metrics for each stage."""
    return combine_reports(
        corpus,
        stage_a_paths.agg(F.count_distinct("path").alias("stage_a_images")),
        stage_a.agg(
            F.count("*").alias("stage_a_records"),
            F.count_distinct("label").alias("distinct_labels"),
            fraction_where(F.col("status") == status.OK).alias("ok_share"),
        ),
        ocr_coverage(stage_b).select(
            F.col("records").alias("stage_b_records"),
            "crop_text_share",
            "global_text_share",
        ),
        final.agg(F.count("*").alias("final_records")),
    )


def reconcile_stages(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Count paths by the set of stages they appear in, with an ``in_<name>`` flag for each stage."""
    bitmask_dfs = (
        stage.select("path", F.lit(1 << bit_index).alias("stages"))
        for bit_index, stage in enumerate(stages.values())
    )
    flags = (
        (F.getbit("stages", F.lit(bit_index)) == 1).alias(f"in_{name}")
        for bit_index, name in enumerate(stages)
    )
    return (
        functools.reduce(DataFrame.union, bitmask_dfs)
        .groupBy("path")
        .agg(F.bit_or("stages").alias("stages"))
        .groupBy("stages")
        .agg(F.count("*").alias("images"), F.min("path").alias("example_path"))
        .select(*flags, "images", "example_path")
    )


def audit_crops(records: DataFrame, crop_files: DataFrame) -> DataFrame:
    """Find crop paths that are 'missing' (no file), 'orphan' (no record) or 'shared' (multiple records)."""
    references = records.filter(F.isnotnull("crop_path")).select("crop_path", "path")
    combined = references.unionByName(
        crop_files.select("crop_path"), allowMissingColumns=True
    )
    crop_stats = combined.groupBy("crop_path").agg(
        F.count("path").alias("records"), F.bool_or(F.isnull("path")).alias("has_file")
    )
    problem = (
        F.when(~F.col("has_file"), "missing")
        .when(F.col("records") == 0, "orphan")
        .when(F.col("records") > 1, "shared")
    )
    invalid = crop_stats.select(
        "crop_path", problem.alias("problem"), "records"
    ).filter(F.isnotnull("problem"))
    grouped = invalid.join(references.distinct(), "crop_path", "left").groupBy(
        *invalid.columns
    )
    return grouped.agg(F.sort_array(F.collect_list("path")).alias("image_paths"))
