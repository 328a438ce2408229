"""Feature extraction jobs that turn an image directory tree into tables with one row per record.

The recommended pipeline has two stages, so the visual and text models never share a GPU and an
interrupted run can resume between stages. Stage A detects objects and stores their crops; stage B
runs OCR and embeds the text. Every table is partitioned by subreddit.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from picmill import storage
from picmill.models.base import Detection, Model, TextModels, VisualModels
from picmill.operators import ocr, reports, text_features, visual
from picmill.operators.catalog import corpus_size, read_first_images, read_images
from picmill.operators.records import serialize_records
from picmill.operators.visual import DEFAULT_CROP_ROOT
from picmill.plans.final_tables import normalize_features_job, write_split_embeddings
from picmill.plans.result import JobResult, finish_job, log
from picmill.runtime import checkpoint, ensure_min_partitions
from picmill.schema import STAGE_A_FIELDS, STAGE_A_RECORDS, STRING, struct
from picmill.sources.crops import read_crops, write_crops
from picmill.sources.fetch import fetch_files
from picmill.sources.files import list_files_recursive, read_crop_files, get_root_path
from picmill.sources.stages import read_stage
from picmill.sources.tables import read_partitioned, read_table, save_partitioned

DEFAULT_PARALLELISM = 16


@dataclass(frozen=True)
class RunFolders:
    """Output directories of a pipeline run."""

    stage_a: str
    crops: str
    stage_b: str
    final: str

    @classmethod
    def inside(cls, output_path: str) -> "RunFolders":
        """Return the default directory layout under ``output_path``."""
        return cls(
            *(
                f"{output_path}/{name}"
                for name in ("stage_a", "crops", "stage_b", "features")
            )
        )


def visual_stage_job(
    spark: SparkSession,
    images_path: str,
    output_path: str,
    crops: str,
    models: VisualModels,
    crop_root: str = DEFAULT_CROP_ROOT,
) -> JobResult:
    """Run stage A: write each image's detections with colours, emotions and status, plus their crops."""
    storage.validate_no_path_overlap(spark, [images_path], [output_path, crops])
    records = visual.extract_visual_records(
        ensure_min_partitions(read_images(spark, images_path)), models, crop_root
    )
    table = save_partitioned(write_crops(records, crops), output_path)
    return finish_job("visual stage", table, output=output_path, crops=crops)


def crop_job(
    spark: SparkSession,
    images_path: str,
    crops: str,
    detection: Detection,
    crop_root: str = DEFAULT_CROP_ROOT,
) -> JobResult:
    """Overwrite the crop store with the crop of every detected object."""
    storage.validate_no_path_overlap(spark, [images_path], [crops])
    write_crops(
        visual.crop_regions(
            ensure_min_partitions(read_images(spark, images_path)), detection, crop_root
        ),
        crops,
    )
    return finish_job("crops", read_crops(spark, crops), crops=crops)


def text_stage_job(
    spark: SparkSession,
    stage_a_path: str,
    images_path: str,
    output_path: str,
    models: TextModels,
    crops: str | None = None,
    crop_files: str | None = None,
    parallelism: int = DEFAULT_PARALLELISM,
    whole_tree: bool = False,
) -> JobResult:
    """Run stage B: write every stage A record with its crop text, whole-image text and embedding.

    Crops are read from the ``crops`` store, the ``crop_files`` directory, or both after a resume.
    OCR runs in at least ``parallelism`` tasks. Only images with records are read; if every image
    has records, set ``whole_tree`` to skip that filtering.
    """
    storage.validate_no_path_overlap(
        spark, [stage_a_path, images_path, crops, crop_files], [output_path]
    )
    readers = ((read_crops, crops), (read_crop_files, crop_files))
    crop_sources = [
        ensure_min_partitions(reader(spark, path), parallelism)
        for reader, path in readers
        if path
    ]
    if not crop_sources:
        raise ValueError("The text stage needs a crop store or a folder of crop files.")

    if whole_tree:
        images = ensure_min_partitions(read_images(spark, images_path), parallelism)
    else:
        referenced_paths = (
            read_table(spark, stage_a_path, struct(path=STRING))
            .select("path")
            .distinct()
        )
        images = fetch_files(images_path, referenced_paths, tasks=parallelism)
    records = read_stage(spark, stage_a_path, STAGE_A_FIELDS)
    enriched = text_features.add_text_features(records, images, crop_sources, models)
    return finish_job(
        "text stage", save_partitioned(enriched, output_path), output=output_path
    )


def two_stage_job(
    spark: SparkSession,
    images_path: str,
    output_path: str,
    visual_models: VisualModels,
    text_models: TextModels,
    skip_a: bool = False,
    skip_b: bool = False,
    parallelism: int = DEFAULT_PARALLELISM,
) -> JobResult:
    """Run stage A, then stage B from its checkpoint, and return the last table. Errors propagate."""
    folders = RunFolders.inside(output_path)
    if not skip_a:
        result = visual_stage_job(
            spark, images_path, folders.stage_a, folders.crops, visual_models
        )
    else:
        # Records are written after their crops, so records older than the crops are from a previous run.
        completion_times = [
            storage.get_completion_time(spark, path)
            for path in (folders.crops, folders.stage_a)
        ]
        if None in completion_times or completion_times != sorted(completion_times):
            raise FileNotFoundError(
                f"There is no complete stage A checkpoint in {output_path}."
            )
        if skip_b:
            return finish_job(
                "no stage", read_partitioned(spark, folders.stage_a, STAGE_A_RECORDS)
            )
    if skip_b:
        return result
    return text_stage_job(
        spark,
        folders.stage_a,
        images_path,
        folders.stage_b,
        text_models,
        crops=folders.crops,
        parallelism=parallelism,
        whole_tree=True,
    )


def json_export_job(
    spark: SparkSession,
    images_path: str,
    output_path: str,
    crops: str,
    visual_models: VisualModels,
    text_models: TextModels,
) -> JobResult:
    """Run both stages and write each as one JSON array per image, for tools that expect that format.

    The two tables are valid inputs to the text stage and the normalisation job, respectively. The
    result table is their union, with a ``stage`` column and the JSON array in ``records_json``.
    """
    folders = RunFolders.inside(output_path)
    storage.validate_no_path_overlap(
        spark, [images_path], [folders.stage_a, folders.stage_b, crops]
    )
    images = ensure_min_partitions(read_images(spark, images_path))
    stage_a = write_crops(visual.extract_visual_records(images, visual_models), crops)
    crop_sources = [ensure_min_partitions(read_crops(spark, crops))]
    stage_b = text_features.add_text_features(
        stage_a, images, crop_sources, text_models
    )
    stage_a_json, stage_b_json = (
        save_partitioned(serialize_records(records, json_col).drop("records"), path)
        .withColumnRenamed(json_col, "records_json")
        .withColumn("stage", F.lit(stage))
        for stage, records, json_col, path in (
            ("stage_a", stage_a, "stage_a_json", folders.stage_a),
            ("stage_b", stage_b, "features_json", folders.stage_b),
        )
    )
    return finish_job(
        "JSON export",
        stage_a_json.union(stage_b_json),
        stage_a=folders.stage_a,
        stage_b=folders.stage_b,
    )


def full_extraction_job(
    spark: SparkSession,
    images_path: str,
    output_path: str,
    visual_models: VisualModels,
    text_models: TextModels,
    root: str | None = None,
) -> JobResult:
    """Run the pipeline from image tree to final table, logging metrics after each stage.

    The result table is a one-row summary of the outputs. For a packed image tree, ``root`` is the
    directory prefix of its paths.
    """
    corpus_stats = checkpoint(
        corpus_size(
            list_files_recursive(spark, images_path),
            get_root_path(spark, images_path, root),
        )
    )
    metrics = corpus_stats.first().asDict()
    log.info("source: %s", metrics)

    stage_a = two_stage_job(
        spark, images_path, output_path, visual_models, text_models, skip_b=True
    ).table
    metrics["statuses"] = dict(reports.status_counts(stage_a).collect())
    metrics["top_labels"] = {
        row.label: row.records for row in reports.top_labels(stage_a, 10).collect()
    }
    log.info(
        "stage A: statuses %s, top labels %s",
        metrics["statuses"],
        metrics["top_labels"],
    )

    stage_b = two_stage_job(
        spark, images_path, output_path, visual_models, text_models, skip_a=True
    ).table
    metrics["text_coverage"] = reports.ocr_coverage(stage_b).first().asDict()
    metrics["embedding_health"] = reports.embedding_health(stage_b).first().asDict()
    log.info(
        "stage B: text %s, embeddings %s",
        metrics["text_coverage"],
        metrics["embedding_health"],
    )

    folders = RunFolders.inside(output_path)
    final_table = normalize_features_job(spark, folders.stage_b, folders.final).table
    summary = reports.stage_summary(
        corpus_stats, stage_a, stage_a, stage_b, final_table
    )
    return finish_job("extraction", summary, **metrics)


def single_pass_job(
    spark: SparkSession,
    images_path: str,
    output_path: str,
    visual_models: VisualModels,
    text_models: TextModels,
) -> JobResult:
    """Extract and write all features in one pass, for workers that can fit every model in memory."""
    storage.validate_no_path_overlap(spark, [images_path], [output_path])
    images = ensure_min_partitions(read_images(spark, images_path))
    records = text_features.extract_all_features(images, visual_models, text_models)
    return finish_job(
        "single pass", save_partitioned(records, output_path), output=output_path
    )


def trial_job(
    spark: SparkSession,
    images_path: str,
    output_path: str,
    visual_models: VisualModels,
    text_models: TextModels,
    sample_size: int = 50,
) -> JobResult:
    """Run the models on the first ``sample_size`` images and write features and embeddings separately."""
    features_path = f"{output_path}/features"
    embeddings_path = f"{output_path}/embeddings"
    storage.validate_no_path_overlap(
        spark, [images_path], [features_path, embeddings_path]
    )
    sample = read_first_images(spark, images_path, sample_size)
    records = checkpoint(
        text_features.extract_all_features(sample, visual_models, text_models)
    )
    if records.isEmpty():
        return finish_job("trial", records, rows=0)
    return write_split_embeddings(records, features_path, embeddings_path)


def image_embeddings_job(
    spark: SparkSession,
    images_path: str,
    output_path: str,
    encoder: Model,
    ocr_model: Model,
) -> JobResult:
    """Write the image embedding and OCR text for every image."""
    storage.validate_no_path_overlap(spark, [images_path], [output_path])
    images = read_images(spark, images_path).select(
        "path", "subreddit", "filename", "content"
    )
    embedded = ocr.embed_images(ensure_min_partitions(images), encoder, ocr_model)
    return finish_job(
        "image embeddings", save_partitioned(embedded, output_path), output=output_path
    )
