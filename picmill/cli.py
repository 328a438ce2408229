"""Command-line interface with one subcommand per job.

A command is a function whose parameters become its options, so ``--help`` always matches the code.
"""

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from picmill import schema
from picmill.learning import density, index, neighbors, pca, prediction, tsne
from picmill.learning.points import community_vectors, image_vectors
from picmill.learning.search import batch_search, semantic_search
from picmill.models.choice import ModelChoice
from picmill.operators import catalog, ocr, reports, sampling, sentiment
from picmill.operators.virality import build_image_features
from picmill.plans import (
    clusters,
    extraction,
    final_tables,
    image_tree,
    metadata,
    reruns,
    review,
    virality,
)
from picmill.plans.result import JobResult, finish_job, log
from picmill.runtime import build_session, make_scratch_path
from picmill.sources.files import list_files_recursive, pack_folder, get_root_path
from picmill.sources.stages import load_best_available, read_stage
from picmill.sources.tables import read_table, save_table
from picmill.streaming import extraction as streams
from picmill.streaming import monitoring, sinks
from picmill.streaming.sources import stream_images, stream_partitioned, stream_table

COMMANDS: dict[str, Callable] = {}
MAX_PRINTED_ROWS = 200


def command(function: Callable) -> Callable:
    """Register a function as a subcommand, replacing underscores in its name with hyphens."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp.replace(tzinfo=timestamp.tzinfo or UTC)


def _save_job_output(job_name: str, df: DataFrame, output: str) -> JobResult:
    return finish_job(job_name, save_table(df, output), output=output)


@command
def ingest(spark: SparkSession, archives: str, tree: str, journal: str | None = None):
    """Extract zip archives into the image tree, skipping subreddits that already exist."""
    return image_tree.ingest_archives_job(spark, archives, tree, journal=journal)


@command
def flatten(
    spark: SparkSession,
    source: str,
    target: str,
    corrections: str = "{}",
    root: str | None = None,
):
    """Copy a nested tree into one folder per subreddit; --corrections is a JSON map of old to new names."""
    return image_tree.flatten_layout_job(
        spark, source, target, json.loads(corrections), root
    )


@command
def pack(spark: SparkSession, images: str, output: str):
    """Pack an image tree into a Parquet table, which is much faster to list and read."""
    pack_folder(spark, images, output)


@command
def inventory(spark: SparkSession, images: str, root: str | None = None):
    """Count the images in a tree and validate that each path has a subreddit and a file name."""
    files = list_files_recursive(spark, images)
    root = get_root_path(spark, images, root)
    return {
        "corpus": catalog.corpus_inventory(files, root),
        "images per subreddit": catalog.images_per_subreddit(files, root).sort(
            "is_total", "subreddit"
        ),
        "paths": catalog.validate_paths(files),
    }


@command
def consolidate_metadata(
    spark: SparkSession, source: str, target: str, kind: str | None = None
):
    """Validate metadata CSV files and write them as one dataset with normalized column names."""
    result = metadata.consolidate_metadata_job(spark, source, target, kind)
    if not result.facts["accepted_files"]:
        raise ValueError(f"No file in {source} has a filename column.")
    return result


@command
def union_metadata(
    spark: SparkSession, folder: str, target: str, kind: str | None = None
):
    """Union per-subreddit metadata CSV files by column name."""
    return metadata.union_metadata_job(spark, folder, target, kind)


@command
def spot_check(
    spark: SparkSession, models: ModelChoice, images: str, size: int = 5, seed: int = 42
):
    """Show the OCR text for a small random sample of images."""
    return {
        "sample": ocr.spot_check(
            catalog.sample_images(spark, images, size, seed), models.reader()
        )
    }


@command
def trial(
    spark: SparkSession, models: ModelChoice, images: str, output: str, size: int = 50
):
    """Smoke-test the full extraction on the first --size images."""
    return extraction.trial_job(
        spark, images, output, models.visual(spark), models.text(spark), size
    )


@command
def ocr_metadata(
    spark: SparkSession,
    models: ModelChoice,
    images: str,
    posts: str,
    output: str,
    kind: str | None = None,
):
    """Write each image's OCR text joined with its post metadata."""
    return metadata.ocr_metadata_job(
        spark, images, posts, output, models.reader(), kind
    )


@command
def visual_stage(
    spark: SparkSession, models: ModelChoice, images: str, output: str, crops: str
):
    """Run stage A: extract detections, crops, colours and emotions."""
    return extraction.visual_stage_job(
        spark, images, output, crops, models.visual(spark)
    )


@command
def text_stage(
    spark: SparkSession,
    models: ModelChoice,
    stage_a: str,
    images: str,
    output: str,
    crops: str | None = None,
    crop_files: str | None = None,
    parallelism: int = extraction.DEFAULT_PARALLELISM,
):
    """Run stage B: extract OCR text and embeddings for a stage A checkpoint."""
    return extraction.text_stage_job(
        spark,
        stage_a,
        images,
        output,
        models.text(spark),
        crops,
        crop_files,
        parallelism,
    )


@command
def two_stage(
    spark: SparkSession,
    models: ModelChoice,
    images: str,
    output: str,
    skip_a: bool = False,
    skip_b: bool = False,
    parallelism: int = extraction.DEFAULT_PARALLELISM,
):
    """Run stage A and then stage B; either can be skipped."""
    return extraction.two_stage_job(
        spark,
        images,
        output,
        models.visual(spark),
        models.text(spark),
        skip_a,
        skip_b,
        parallelism,
    )


@command
def extract(
    spark: SparkSession,
    models: ModelChoice,
    images: str,
    output: str,
    root: str | None = None,
):
    """Run both stages on an image tree and write the final table."""
    result = extraction.full_extraction_job(
        spark, images, output, models.visual(spark), models.text(spark), root
    )
    return {"summary": result.table}


@command
def export_json(
    spark: SparkSession, models: ModelChoice, images: str, output: str, crops: str
):
    """Run both stages and write each stage's output as one JSON array per image."""
    return extraction.json_export_job(
        spark, images, output, crops, models.visual(spark), models.text(spark)
    )


@command
def single_pass(spark: SparkSession, models: ModelChoice, images: str, output: str):
    """Extract all features in one pass, without a checkpoint or crop store."""
    return extraction.single_pass_job(
        spark, images, output, models.visual(spark), models.text(spark)
    )


@command
def resume(
    spark: SparkSession,
    models: ModelChoice,
    images: str,
    stage_a: str,
    output: str,
    crops: str,
):
    """Resume an interrupted visual stage, processing only new and failed images."""
    result = reruns.resume_visual_stage_job(
        spark, images, stage_a, output, crops, models.visual(spark)
    )
    return {"images": result.table.groupBy("action").count()}


@command
def normalize(spark: SparkSession, source: str, output: str, as_maps: bool = False):
    """Write a text stage's output as the final table, typed or as string maps."""
    job = (
        final_tables.normalize_to_maps_job
        if as_maps
        else final_tables.normalize_features_job
    )
    return job(spark, source, output)


@command
def merge_rerun(spark: SparkSession, final: str, rerun: str, output: str):
    """Upsert a newer text stage output into a copy of the final table."""
    return reruns.merge_rerun_job(spark, final, rerun, output)


@command
def embed_images(spark: SparkSession, models: ModelChoice, images: str, output: str):
    """Write the image embedding and OCR text for each image."""
    encoder = models.image_encoder(spark)
    return extraction.image_embeddings_job(
        spark, images, output, encoder, models.reader()
    )


@command
def report(spark: SparkSession, run: str):
    """Report on a run's final table, falling back to its stage B and then stage A output."""
    folders = extraction.RunFolders.inside(run)
    records = load_best_available(
        spark, folders.final, folders.stage_b, folders.stage_a
    )
    return {
        "source": reports.distinct_values(records, "source_used"),
        "summary": reports.results_report(records),
        "statuses": reports.status_counts(records),
        "labels": reports.top_labels(records),
        "confidence": reports.confidence_stats(records),
        "text": reports.ocr_coverage(records),
        "embeddings": reports.embedding_health(records),
    }


@command
def export_annotations(
    spark: SparkSession, features: str, output: str, size: int = 500
):
    """Export the first --size records with crop text as CSV."""
    return final_tables.annotation_export_job(read_stage(spark, features), output, size)


@command
def fetch_crops(
    spark: SparkSession,
    features: str,
    output: str,
    crops: str | None = None,
    crop_files: str | None = None,
    sample: int = 0,
):
    """Write records with their crop images; --sample sets an optional sample size."""
    records = read_stage(
        spark, features, ["detection_id", "label", "conf", "crop_path", "ocr_text"]
    )
    selected_df = sampling.sample_crops(records, sample) if sample else records
    return _save_job_output(
        "crops", review.load_record_crops(selected_df, crops, crop_files), output
    )


@command
def draw_boxes(
    spark: SparkSession, features: str, images: str, output: str, sample: int = 0
):
    """Write images annotated with bounding boxes; --sample sets an optional sample size."""
    records = read_stage(spark, features, ["detection_id", "label", "conf", "bbox"])
    selected_df = (
        sampling.sample_image_detections(records, sample) if sample else records
    )
    return review.annotated_images_job(selected_df, images, output)


@command
def split_embeddings(spark: SparkSession, features: str, output: str):
    """Write features and their embeddings as separate tables."""
    records = read_stage(spark, features)
    return final_tables.write_split_embeddings(
        records, f"{output}/features", f"{output}/embeddings"
    )


@command
def search(
    spark: SparkSession, models: ModelChoice, features: str, text: str, size: int = 5
):
    """Show the records most semantically similar to a text query."""
    return {
        "match": semantic_search(
            read_stage(spark, features), text, models.encoder(spark), size
        )
    }


@command
def build_index(spark: SparkSession, features: str, output: str, dimension: int = 384):
    """Build and save a vector index for repeated searches."""
    index.build_index(read_stage(spark, features), output, dimension)


@command
def search_many(
    spark: SparkSession,
    models: ModelChoice,
    source: str,
    queries: str,
    output: str,
    indexed: bool = False,
    size: int = 5,
):
    """Run a table of search queries against a feature table or, with --indexed, an index."""
    queries_df = read_table(spark, queries, schema.SEARCH_QUERIES)
    encoder = models.encoder(spark)
    if indexed:
        return _save_job_output(
            "search",
            index.search_index(spark, source, queries_df, encoder, size),
            output,
        )
    return _save_job_output(
        "search",
        batch_search(read_stage(spark, source), queries_df, encoder, size),
        output,
    )


@command
def similar_images(
    spark: SparkSession, features: str, output: str, size: int = 5, dimension: int = 384
):
    """Write each image's nearest neighbors by text embedding."""
    vectors = image_vectors(read_stage(spark, features), dimension)
    return _save_job_output(
        "similar images", neighbors.similar_images(vectors, size), output
    )


@command
def draw_map(
    spark: SparkSession,
    features: str,
    output: str,
    method: Literal["tsne", "pca"] = "tsne",
    dimension: int = 384,
):
    """Project each embedding to two dimensions and write the coordinates."""
    project = tsne.tsne_map if method == "tsne" else pca.embedding_map
    return _save_job_output(
        "map", project(read_stage(spark, features), dimension), output
    )


@command
def themes(
    spark: SparkSession,
    features: str,
    output: str,
    count: int = 20,
    dimension: int = 384,
):
    """Cluster images into themes by text embedding."""
    return clusters.themes_job(read_stage(spark, features), output, dimension, count)


@command
def dense_groups(
    spark: SparkSession,
    features: str,
    output: str,
    min_cosine: float = 0.75,
    dimension: int = 384,
):
    """Find density-based clusters of images with similar text within each community."""
    vectors = community_vectors(read_stage(spark, features), dimension)
    return _save_job_output(
        "dense groups", density.density_clusters(vectors, min_cosine), output
    )


@command
def multimodal_clusters(
    spark: SparkSession,
    pictures: str,
    features: str,
    output: str,
    picture_dimension: int = 512,
    dimension: int = 384,
):
    """Cluster images on both image and text embeddings; --pictures is the output of embed-images."""
    vectors = spark.read.parquet(pictures).withColumnRenamed(
        "image_embedding", "embedding"
    )
    records = read_stage(spark, features)
    return clusters.multimodal_clusters_job(
        vectors, records, output, picture_dimension, dimension
    )


@command
def score_sentiment(
    spark: SparkSession,
    models: ModelChoice,
    features: str,
    output: str,
    lexicon: str | None = None,
):
    """Write the sentiment of each image's text, scored with a model or a word valence lexicon."""
    texts = sentiment.get_image_texts(read_stage(spark, features))
    if lexicon:
        lexicon_df = read_table(spark, lexicon, schema.SENTIMENT_LEXICON)
        return _save_job_output(
            "sentiment", sentiment.lexicon_sentiment(texts, lexicon_df), output
        )
    return _save_job_output(
        "sentiment", sentiment.model_sentiment(texts, models.sentiment_scorer()), output
    )


@command
def image_table(spark: SparkSession, features: str, posts: str, output: str):
    """Write the modelling table with one row per image."""
    visits = read_table(spark, posts, schema.POST_VISITS)
    return final_tables.image_table_job(read_stage(spark, features), visits, output)


@command
def train(
    spark: SparkSession,
    features: str,
    posts: str,
    output: str,
    cutoff: str,
    method: Literal["logistic", "boosted"] = "boosted",
):
    """Train and save a virality model on images posted before --cutoff (ISO date, UTC by default)."""
    fit = prediction.fit_logistic if method == "logistic" else prediction.fit_boosted
    records = read_stage(spark, features)
    visits = read_table(spark, posts, schema.POST_VISITS)
    return virality.train_job(records, visits, output, _parse_timestamp(cutoff), fit)


@command
def predict(spark: SparkSession, model: str, features: str, posts: str, output: str):
    """Write each image's probability of going viral according to a saved model."""
    images = build_image_features(
        read_stage(spark, features), read_table(spark, posts, schema.POST_VISITS)
    )
    return _save_job_output(
        "predictions", prediction.ViralityModel.load(spark, model).score(images), output
    )


@command
def compare_features(
    spark: SparkSession, features: str, posts: str, cutoff: str, dimension: int = 384
):
    """Compare visual, text and combined features as virality predictors on images posted after --cutoff."""
    records = read_stage(spark, features)
    visits = read_table(spark, posts, schema.POST_VISITS)
    return virality.compare_feature_sets_job(
        records, visits, _parse_timestamp(cutoff), dimension
    )


@command
def stream_visual_stage(
    spark: SparkSession,
    models: ModelChoice,
    images: str,
    output: str,
    state: str,
    every: str | None = None,
):
    """Extract visual features from incoming images, once or at an interval such as --every '1 minute'."""
    folders = extraction.RunFolders.inside(output)
    stream_df = stream_images(spark, images)
    visual = models.visual(spark)
    sinks.run(
        streams.build_visual_stage_writers(
            stream_df, visual, folders.stage_a, folders.crops, state
        ),
        every,
    )


@command
def stream_ocr_posts(
    spark: SparkSession,
    models: ModelChoice,
    images: str,
    posts: str,
    output: str,
    state: str,
    every: str | None = None,
    lateness: str | None = None,
):
    """Join OCR text from the image stream with the post stream."""
    stream_dfs = stream_images(spark, images), stream_table(
        spark, posts, schema.POST_VISITS
    )
    sinks.run(
        streams.build_ocr_post_writers(
            *stream_dfs, models.reader(), output, state, lateness=lateness
        ),
        every,
    )


@command
def stream_normalize(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    state: str,
    every: str | None = None,
):
    """Append incoming text stage JSON to the final table."""
    stream_df = stream_partitioned(spark, source, schema.STAGE_B_JSON)
    sinks.run(
        streams.build_normalized_feature_writers(stream_df, output, quarantine, state),
        every,
    )


@command
def stream_arrivals(
    spark: SparkSession, images: str, output: str, state: str, every: str | None = None
):
    """Maintain daily counts of incoming images."""
    sinks.run(
        monitoring.build_image_arrival_writers(
            stream_images(spark, images), output, state
        ),
        every,
    )


@command
def stream_detector_health(
    spark: SparkSession,
    calls: str,
    output: str,
    state: str,
    every: str | None = None,
    lateness: str | None = None,
):
    """Maintain daily counts of detector failures."""
    stream_df = stream_table(spark, calls, schema.DETECTOR_CALLS)
    sinks.run(
        monitoring.build_detector_health_writers(stream_df, output, state, lateness),
        every,
    )


@command
def stream_posts(
    spark: SparkSession, posts: str, output: str, state: str, every: str | None = None
):
    """Maintain the latest visit record for each post."""
    stream_df = stream_table(spark, posts, schema.POST_VISITS)
    sinks.run(monitoring.build_current_post_writers(stream_df, output, state), every)


def _option_names(function: Callable) -> list[str]:
    return [
        name
        for name in inspect.signature(function).parameters
        if name not in ("spark", "models")
    ]


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    parameters = inspect.signature(function).parameters
    for name in _option_names(function):
        annotation = parameters[name].annotation
        default = parameters[name].default
        kwargs = {"type": annotation if annotation in (int, float) else str}
        if annotation is bool:
            kwargs = {"action": "store_true"}
        elif default is inspect.Parameter.empty:
            kwargs["required"] = True
        elif default is not None:
            kwargs |= {"default": default, "help": "default: %(default)s"}
        if typing.get_origin(annotation) is Literal:
            kwargs["choices"] = typing.get_args(annotation)
        parser.add_argument("--" + name.replace("_", "-"), **kwargs)
    if "models" in parameters:
        _add_options(
            parser.add_argument_group("models", inspect.getdoc(ModelChoice)),
            ModelChoice,
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all registered commands."""
    parser = argparse.ArgumentParser(
        "picmill", description="Turn image collections into tables."
    )
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="command"
    )
    for name, function in COMMANDS.items():
        summary = inspect.getdoc(function)
        _add_options(
            subcommands.add_parser(name, help=summary, description=summary), function
        )
    return parser


def _print_result(result: JobResult | dict[str, DataFrame] | None) -> None:
    """Print job metrics and reports as JSON lines. Long reports are printed truncated and saved in full."""
    if isinstance(result, JobResult):
        print(json.dumps(result.facts, default=str))
        result = result.reports
    for title, df in (result or {}).items():
        preview_rows = df.take(MAX_PRINTED_ROWS + 1)
        for row in preview_rows[:MAX_PRINTED_ROWS]:
            print(
                json.dumps({"report": title, **row.asDict(recursive=True)}, default=str)
            )
        if len(preview_rows) > MAX_PRINTED_ROWS:
            path = make_scratch_path(df.sparkSession, "report")
            print(
                json.dumps(
                    {
                        "report": title,
                        "rows": save_table(df, path).count(),
                        "stored_in": path,
                    }
                )
            )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code: 0 on success, 1 if the job failed."""
    options = vars(build_parser().parse_args(argv))
    function = COMMANDS[options["command"]]
    kwargs = {name: options[name] for name in _option_names(function)}
    if "models" in inspect.signature(function).parameters:
        kwargs["models"] = ModelChoice(
            **{name: options[name] for name in _option_names(ModelChoice)}
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        _print_result(
            function(build_session(f"picmill {options['command']}"), **kwargs)
        )
    except (FileNotFoundError, ValueError) as error:
        log.error("%s", error)
        return 1
    except Exception:
        log.exception("%s failed", options["command"])
        return 1
    return 0
