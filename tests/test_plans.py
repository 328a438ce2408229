"""Test the physical plan properties that determine whether a query scales."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from picmill import runtime, storage
from picmill.models.stand_ins import StubOcrReader
from picmill.operators import catalog, ocr, posts, text_features, visual
from picmill.queries import (
    communities,
    corpus,
    dataset,
    detector_calls,
    extraction,
    metadata,
    pictures,
    reports,
    samples,
    stages,
    streams,
)
from tests.support.compare import capture_executed_plans, get_physical_plan
from tests.support.pictures import make_meme_png, write_tree

NATIVE_QUERIES = [
    corpus.scan_images,
    corpus.images_per_subreddit,
    metadata.validate_metadata,
    metadata.join_features_metadata,
    metadata.unmatched_images,
    detector_calls.number_detections,
    detector_calls.confidence_threshold_sweep,
    stages.explode_stage_a_records,
    stages.pack_records,
    stages.stage_summary,
    reports.approx_distinct_counts,
    communities.label_cooccurrence,
]


def get_scanned_columns(df):
    return set(
        re.findall(
            r"(\w+)#",
            " ".join(re.findall(r"FileScan \w+ \[(.*?)\]", get_physical_plan(df))),
        )
    )


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_native_queries_avoid_python_udfs_and_nested_loop_joins(spark, datasets, query):
    plan = get_physical_plan(query(spark, datasets["small"]))
    assert not re.search("Python|InArrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (corpus.corpus_inventory, {"path"}),
        (reports.top_labels, {"label"}),
        (detector_calls.detector_call_status, {"path", "attempt", "device", "error"}),
        (samples.box_overlays, {"path", "detection_id", "label", "conf", "bbox"}),
        (stages.audit_crop_store, {"path", "stage_a_json", "crop_path"}),
    ],
)
def test_scans_prune_unused_columns(spark, datasets, query, columns):
    assert get_scanned_columns(query(spark, datasets["small"])) == columns


def test_listing_image_directory_scans_only_metadata(spark, tmp_path):
    images = catalog.read_images(
        spark, write_tree(tmp_path, {"cats/a.png": make_meme_png()})
    )
    assert get_scanned_columns(images.drop("content")) == {
        "path",
        "length",
        "modificationTime",
    }


def test_limited_and_sampled_reads_return_correct_file_content(spark, tmp_path):
    paths = ["cats/a b.png", "cats/a%20b.png", "cats/c+d.png", "dogs/e.png"]
    images_dir = write_tree(tmp_path, {path: path.encode() for path in paths})
    all_rows = sorted(catalog.read_images(spark, images_dir).collect())
    assert len(all_rows) == len(paths)
    assert (
        sorted(catalog.read_first_images(spark, images_dir, 3).collect())
        == all_rows[:3]
    )
    assert (
        sorted(catalog.sample_images(spark, images_dir, 9, seed=1).collect())
        == all_rows
    )


def test_extraction_evaluates_image_udf_once_without_shuffle(spark, datasets):
    images = dataset.images(spark, datasets["small"])
    models = dataset.visual_models(spark, datasets["small"])
    plan = get_physical_plan(
        visual.extract_visual_records(images, models).filter("status = 'ok'")
    )
    assert plan.count("ArrowEvalPython") == 1 and " Exchange" not in plan

    features = text_features.extract_all_features(
        images, models, dataset.text_models(spark, datasets["small"])
    )
    plan = get_physical_plan(features)
    assert plan.count("examine_pictures") == 1 and " Exchange" not in plan


@pytest.fixture
def plans_at_scale(spark, datasets, monkeypatch):
    """Yield a function that runs a query and returns its executed plans.

    Automatic broadcast joins, AQE and small-input repartitioning are disabled to simulate large inputs.
    """
    folder = datasets["small"]
    monkeypatch.setattr(runtime, "_BYTES_PER_SCAN_TASK", 0)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with runtime.session_settings(spark, settings):
        yield lambda query: "\n".join(
            capture_executed_plans(spark, lambda: query(spark, folder).collect())
        )


@pytest.mark.parametrize(
    "query",
    [
        corpus.flatten_layout_job,
        corpus.ingest_archives_job,
        extraction.resume_visual_stage,
        extraction.text_stage_job,
        samples.annotated_images_job,
        samples.fetch_record_crops,
        streams.stream_ocr_posts,
        streams.stream_visual_stage,
    ],
)
def test_jobs_do_not_shuffle_file_content(plans_at_scale, query):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", plans_at_scale(query)
    )
    assert shuffle_inputs and not re.search(
        r"\b(content|crop|image)#", " ".join(shuffle_inputs)
    )


@pytest.mark.parametrize(
    ("query", "kind"),
    [
        (metadata.unmatched_images, "binary"),
        (metadata.metadata_match_report, "binary"),
        (metadata.ocr_metadata_job, "binary"),
        (metadata.consolidate_metadata_job, "string"),
        (pictures.ocr_spot_check_job, "binary"),
        (extraction.trial_extraction_job, "binary"),
    ],
)
def test_file_content_is_scanned_once(plans_at_scale, query, kind):
    assert (
        len(re.findall(rf"ReadSchema: .*\bcontent:{kind}", plans_at_scale(query))) == 1
    )


def test_counting_hot_keys_does_not_rerun_inference(spark, datasets):
    ocr_results = ocr.ocr_images(
        dataset.images(spark, datasets["small"]), StubOcrReader()
    )
    joined = posts.join_metadata(
        ocr_results, dataset.load_post_visits(spark, datasets["small"])
    )
    assert get_physical_plan(joined).count("ArrowEvalPython") == 1


def test_only_small_inputs_are_repartitioned(spark):
    assert "Exchange" in get_physical_plan(
        runtime.ensure_min_partitions(spark.range(10**6), 4)
    )
    assert "Exchange" not in get_physical_plan(
        runtime.ensure_min_partitions(spark.range(10**13), 4)
    )
    assert "Exchange" not in get_physical_plan(runtime.rebalance(spark.range(10), 0))


def test_size_estimates_stay_bounded_across_iterative_joins(spark):
    df = spark.range(10)
    for _ in range(12):
        df = runtime.checkpoint(df.join(df, "id"))
    assert runtime.estimate_size_bytes(df).bit_length() <= 101
    assert df.count() == 10


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert runtime.make_scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/test-"
    )


def test_exit_cleanup_deletes_scratch_table_and_preserves_existing_dirs(
    spark, tmp_path
):
    table = runtime.save_scratch(spark.range(3))
    scratch_dir = Path(table.inputFiles()[0].removeprefix("file://")).parent
    with pytest.raises(FileExistsError):
        storage.create_temp_dir(spark, str(tmp_path))
    assert table.count() == 3 and scratch_dir.exists()

    # Simulate the cleanup that Hadoop runs when the application exits.
    spark._jvm.org.apache.hadoop.fs.FileSystem.closeAll()
    assert (
        not scratch_dir.exists() and scratch_dir.parent.exists() and tmp_path.exists()
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
