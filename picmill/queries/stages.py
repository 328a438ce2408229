"""Queries that convert, merge and audit stored stage outputs."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from picmill.operators import records, reports
from picmill.operators.catalog import corpus_size
from picmill.plans import final_tables, reruns
from picmill.queries import dataset
from picmill.queries.corpus import CORPUS_INVENTORY_SQL, SCAN_IMAGES_SQL
from picmill.queries.dataset import location, table
from picmill.queries.shared_sql import (
    NON_WHITESPACE_PATTERN,
    json_elements,
    json_fields,
    json_records,
    json_value,
)
from picmill.runtime import make_scratch_path, ensure_min_partitions
from picmill.schema import COLOR_STAT_NAMES, EMOTIONS, FEATURE_RECORDS, STAGE_A_FIELDS
from picmill.sources import stages
from picmill.sources.tables import read_partitioned, write_partitioned

SELECTED_SUBREDDITS = ("zorblepics", "007", "plimbugs", "absent_one")

_STAGE_A_OBJECTS_SQL = json_records("stage_a_raw", "stage_a_json")
_STAGE_B_OBJECTS_SQL = json_records("features_raw", "features_json")
_DETECTION_FIELDS_SQL = f"""
    {json_fields("INTEGER", "detection_id")}, {json_fields("VARCHAR", "label")},
    {json_fields("DOUBLE", "conf")}, {json_fields("INTEGER[]", "bbox")},
    {json_fields("VARCHAR", "crop_path", "status", "yolo_error")}, {json_fields("DOUBLE", *COLOR_STAT_NAMES)}
"""


def _load_stage_a_records(
    spark: SparkSession, sf_dir: str, fields: list[str], own_keys: bool = False
) -> DataFrame:
    stage_a_df = ensure_min_partitions(table(spark, sf_dir, "stage_a_raw"))
    return records.explode_records(stage_a_df, "stage_a_json", fields, own_keys)


def normalize_features_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the text stage's JSON into the typed final table and read it back."""
    source_path = location(sf_dir, "features_raw")
    output_path = make_scratch_path(spark, "features")
    return dataset.with_emotion_scores(
        final_tables.normalize_features_job(spark, source_path, output_path).table
    )


NORMALIZED_FEATURES_SQL = f"""
    SELECT path, subreddit, filename, record_index, {_DETECTION_FIELDS_SQL},
           CASE WHEN json_type(record, '$.emotions') = 'OBJECT'
                THEN [{", ".join(json_value(f"emotions.{name}", "DOUBLE") for name in EMOTIONS)}]
           END AS emotion_scores,
           {json_fields("VARCHAR", "dominant_emotion")}, {json_fields("BOOLEAN", "fer_error")},
           {json_fields("VARCHAR", "ocr_text", "ocr_global_text")},
           {json_fields("FLOAT[]", "embedding")}, {json_fields("VARCHAR", "error", "traceback")}
    FROM ({_STAGE_B_OBJECTS_SQL})
"""


def normalize_features_map_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the text stage's JSON into the schemaless, map-based final table and read it back."""
    source_path = location(sf_dir, "features_raw")
    output_path = make_scratch_path(spark, "feature-maps")
    return final_tables.normalize_to_maps_job(
        spark, source_path, output_path
    ).table.select(
        "*",
        F.sort_array(F.map_keys("feat")).alias("field_names"),
        *(
            F.try_element_at("feat", F.lit(name)).alias(name)
            for name in ("label", "ocr_text")
        ),
    )


def explode_stage_a_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode the stage A checkpoint into one wide row per record, for analysis before stage B runs."""
    fields = [name for name in STAGE_A_FIELDS if name not in ("emotions", "traceback")]
    return _load_stage_a_records(spark, sf_dir, fields, own_keys=True)


STAGE_A_RECORDS_SQL = f"""
    SELECT coalesce({json_value("path")}, path) AS path,
           coalesce({json_value("subreddit")}, subreddit) AS subreddit,
           coalesce({json_value("filename")}, filename) AS filename,
           record_index, {_DETECTION_FIELDS_SQL}, {json_fields("VARCHAR", "dominant_emotion")},
           {json_fields("BOOLEAN", "fer_error")}, {json_fields("VARCHAR", "error")}
    FROM ({_STAGE_A_OBJECTS_SQL})
"""


def pack_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serialize the feature table as one JSON array per image, for tools that read that format."""
    return records.serialize_records(dataset.feature_records(spark, sf_dir))


def load_best_available(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the loader's results for three scenarios: all outputs, no final table, and stage A only."""
    fields = ["detection_id", "label", "status", "ocr_text"]
    paths = [
        location(sf_dir, name)
        for name in ("feature_records", "features_raw", "stage_a_raw")
    ]
    missing_path = make_scratch_path(spark, "unwritten")
    scenario_dfs = (
        stages.load_best_available(
            spark, *[missing_path] * num_missing, *paths[num_missing:], fields
        ).select(F.lit(scenario).alias("situation"), "source_used", "path", *fields)
        for num_missing, scenario in enumerate(("all", "no_final", "stage_a_only"))
    )
    return functools.reduce(DataFrame.union, scenario_dfs)


_LOADED_FIELDS_SQL = f"""
    path, {json_fields("INTEGER", "detection_id")},
    {json_fields("VARCHAR", "label", "status", "ocr_text")}
"""
BEST_AVAILABLE_RECORDS_SQL = f"""
    SELECT 'all' AS situation, 'final' AS source_used, path, detection_id, label, status, ocr_text
    FROM feature_records
    UNION ALL SELECT 'no_final', 'stage_b', {_LOADED_FIELDS_SQL} FROM ({_STAGE_B_OBJECTS_SQL})
    UNION ALL SELECT 'stage_a_only', 'stage_a', {_LOADED_FIELDS_SQL} FROM ({_STAGE_A_OBJECTS_SQL})
"""


def split_embeddings_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write features and embeddings to separate tables, then rejoin them on the record key."""
    output_path = make_scratch_path(spark, "split")
    result = final_tables.write_split_embeddings(
        dataset.feature_records(spark, sf_dir),
        f"{output_path}/features",
        f"{output_path}/embeddings",
    )
    return result.table.select(
        "path", "detection_id", "label", "status", "has_vector", "embedding"
    )


RELINKED_EMBEDDINGS_SQL = """
    SELECT path, detection_id, label, status, embedding IS NOT NULL AS has_vector, embedding
    FROM feature_records
"""


def read_subreddit_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the feature table partitioned by subreddit and read only the selected partitions."""
    output_path = make_scratch_path(spark, "features")
    write_partitioned(dataset.feature_records(spark, sf_dir), output_path)
    return read_partitioned(
        spark, output_path, FEATURE_RECORDS, SELECTED_SUBREDDITS
    ).select("path", "detection_id", "subreddit", "filename", "label", "conf", "status")


SELECTED_SUBREDDIT_RECORDS_SQL = f"""
    SELECT path, detection_id, subreddit, filename, label, conf, status
    FROM feature_records WHERE subreddit IN {SELECTED_SUBREDDITS}
"""


def merge_rerun_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the newer text stage output into a copy of the final table."""
    final_path = location(sf_dir, "feature_records")
    rerun_path = location(sf_dir, "features_raw")
    return reruns.merge_rerun_job(
        spark, final_path, rerun_path, make_scratch_path(spark, "merged")
    ).table.select(
        "path",
        "subreddit",
        "detection_id",
        "label",
        "conf",
        "status",
        "ocr_text",
        "origin",
    )


MERGED_FEATURES_SQL = f"""
    WITH rerun AS ({NORMALIZED_FEATURES_SQL})
    SELECT path, subreddit, detection_id, label, conf, status, ocr_text, 'rerun' AS origin FROM rerun
    UNION ALL
    SELECT path, subreddit, detection_id, label, conf, status, ocr_text, 'stored'
    FROM feature_records WHERE path NOT IN (SELECT path FROM rerun)
"""


def audit_stage_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find images that would be dropped, or lose array elements, when stage JSON is parsed."""

    def audit_stage(stage: str, table_name: str, json_column: str) -> DataFrame:
        audit_df = records.audit_json(
            ensure_min_partitions(table(spark, sf_dir, table_name)), json_column
        )
        return audit_df.select(
            F.lit(stage).alias("stage"), "path", "problem", "records", "strays"
        )

    stage_a_df = audit_stage("stage_a", "stage_a_raw", "stage_a_json")
    stage_b_df = audit_stage("stage_b", "features_raw", "features_json")
    return stage_a_df.union(stage_b_df).filter(F.isnotnull("problem"))


STAGE_JSON_AUDIT_SQL = f"""
    WITH lists AS (
        SELECT 'stage_a' AS stage, path, stage_a_json AS text FROM stage_a_raw
        UNION ALL SELECT 'stage_b', path, features_json FROM features_raw
    ), counted AS (
        SELECT *, {json_elements("text")} AS elements,
               coalesce(len([e FOR e IN elements IF json_type(e) = 'OBJECT']), 0)::INTEGER AS records,
               coalesce(len(elements) - records, 0)::INTEGER AS strays
        FROM lists
    )
    SELECT stage, path,
           CASE WHEN text IS NULL OR NOT regexp_matches(text, {NON_WHITESPACE_PATTERN}) THEN 'missing'
                WHEN NOT json_valid(text) THEN 'malformed'
                WHEN elements IS NULL THEN 'not_list'
                WHEN records = 0 THEN 'no_records'
                WHEN strays > 0 THEN 'stray_elements' END AS problem,
           records, strays
    FROM counted WHERE problem IS NOT NULL
"""


def audit_crop_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find crops that are missing, orphaned or referenced by multiple records."""
    crop_refs_df = _load_stage_a_records(spark, sf_dir, ["crop_path"])
    return reports.audit_crops(crop_refs_df, table(spark, sf_dir, "crop_files"))


CROP_STORE_AUDIT_SQL = f"""
    WITH claims AS (
        SELECT {json_fields("VARCHAR", "crop_path")}, count(*) AS claimed,
               list_sort(list(DISTINCT path)) AS paths
        FROM ({_STAGE_A_OBJECTS_SQL}) WHERE crop_path IS NOT NULL GROUP BY ALL
    )
    SELECT crop_path,
           CASE WHEN content IS NULL THEN 'missing' WHEN claimed IS NULL THEN 'orphan'
                WHEN claimed > 1 THEN 'shared' END AS problem,
           coalesce(claimed, 0) AS records, coalesce(paths, []) AS image_paths
    FROM claims FULL JOIN crop_files USING (crop_path) WHERE problem IS NOT NULL
"""


def reconcile_stages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile image counts across stages, including orphaned results with no source image."""
    return reports.reconcile_stages(
        {
            "scan": dataset.images(spark, sf_dir),
            "stage_a": table(spark, sf_dir, "stage_a_raw"),
            "stage_b": table(spark, sf_dir, "features_raw"),
            "final": dataset.feature_records(spark, sf_dir),
        }
    )


STAGE_RECONCILIATION_SQL = f"""
    WITH scanned AS ({SCAN_IMAGES_SQL})
    SELECT in_scan, in_stage_a, in_stage_b, in_final, count(*) AS images, min(path) AS example_path
    FROM (SELECT path, path IN (SELECT path FROM scanned) AS in_scan,
                 path IN (SELECT path FROM stage_a_raw) AS in_stage_a,
                 path IN (SELECT path FROM features_raw) AS in_stage_b,
                 path IN (SELECT path FROM feature_records) AS in_final
          FROM (SELECT path FROM scanned UNION SELECT path FROM stage_a_raw
                UNION SELECT path FROM features_raw UNION SELECT path FROM feature_records))
    GROUP BY ALL
"""


def stage_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a one-row summary of the source corpus and all stored stage outputs."""
    stage_b_df = ensure_min_partitions(table(spark, sf_dir, "features_raw"))
    return reports.stage_summary(
        corpus_size(table(spark, sf_dir, "image_files"), dataset.IMAGE_ROOT),
        table(spark, sf_dir, "stage_a_raw"),
        _load_stage_a_records(spark, sf_dir, ["label", "status"]),
        records.explode_records(
            stage_b_df, "features_json", ["ocr_text", "ocr_global_text"]
        ),
        dataset.feature_records(spark, sf_dir),
    )


STAGE_SUMMARY_SQL = f"""
    FROM (SELECT images AS source_images, subreddits FROM ({CORPUS_INVENTORY_SQL}))
    POSITIONAL JOIN (SELECT count(*) AS stage_a_images FROM stage_a_raw)
    POSITIONAL JOIN (
        SELECT count(*) AS stage_a_records, count(DISTINCT {json_value("label")}) AS distinct_labels,
               count(*) FILTER ({json_value("status")} = 'ok') / nullif(count(*), 0) AS ok_share
        FROM ({_STAGE_A_OBJECTS_SQL}))
    POSITIONAL JOIN (
        SELECT count(*) AS stage_b_records,
               avg(if(regexp_matches(ocr_text, {NON_WHITESPACE_PATTERN}), 1, 0)) AS crop_text_share,
               avg(if(regexp_matches(ocr_global_text, {NON_WHITESPACE_PATTERN}), 1, 0)) AS global_text_share
        FROM ({NORMALIZED_FEATURES_SQL}))
    POSITIONAL JOIN (SELECT count(*) AS final_records FROM feature_records)
"""
