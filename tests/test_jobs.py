"""Filesystem integration tests for batch job outputs, reruns and failure handling."""

import csv
import os
from dataclasses import replace

import pytest
from pyspark import TaskContext

from picmill import storage
from picmill.models.base import Detection
from picmill.models.stand_ins import StubDetector
from picmill.operators import catalog, reports
from picmill.plans import extraction, final_tables, reruns
from picmill.plans.image_tree import flatten_layout_job
from picmill.queries import corpus, dataset
from picmill.queries.dataset import IMAGE_ROOT, location
from picmill.schema import STAGE_A_JSON, STRING, struct
from picmill.sources import tables
from picmill.sources.crops import read_crops
from picmill.sources.files import list_files_recursive
from tests.support.compare import assert_same_rows, read_rows, collect_rows
from tests.support.pictures import make_meme_png, read_tree, write_tree


@pytest.fixture(scope="module")
def models(spark, datasets):
    return dataset.visual_models(spark, datasets["odd"]), dataset.text_models(
        spark, datasets["odd"]
    )


@pytest.fixture(scope="module")
def odd_tree(datasets, tmp_path_factory):
    """Write the ``odd`` dataset's image tree to disk under a hidden parent directory."""
    rows = (
        row
        for row in read_rows(datasets["odd"], "image_files")
        if row["path"].startswith(IMAGE_ROOT)
    )
    root = tmp_path_factory.mktemp("tree") / "_data" / "images"
    write_tree(
        root,
        {row["path"].removeprefix(f"{IMAGE_ROOT}/"): row["content"] for row in rows},
    )
    return root


def test_directory_scan_matches_image_table(spark, datasets, odd_tree):
    scanned_df = catalog.read_images(spark, str(odd_tree))
    table_df = dataset.images(spark, datasets["odd"])
    assert scanned_df.dtypes == table_df.dtypes
    rows_under_root = [
        row for row in collect_rows(table_df) if row["path"].startswith(IMAGE_ROOT)
    ]
    assert_same_rows(
        scanned_df.select("subreddit", "filename", "content"), rows_under_root
    )
    assert all(
        os.path.getsize(row.local_path) == row.size_bytes
        for row in scanned_df.collect()
    )

    files_df = list_files_recursive(spark, str(odd_tree))
    root = f"file:{odd_tree}"
    for query_name in ("images_per_subreddit", "corpus_inventory"):
        expected = collect_rows(getattr(corpus, query_name)(spark, datasets["odd"]))
        assert_same_rows(getattr(catalog, query_name)(files_df, root), expected)


def test_extension_matching_can_be_case_insensitive(spark, odd_tree):
    case_insensitive_df, case_sensitive_df = (
        catalog.read_images(spark, str(odd_tree), ignore_case)
        for ignore_case in (True, False)
    )
    assert [
        row.filename
        for row in case_insensitive_df.join(case_sensitive_df, "path", "anti").collect()
    ] == ["LOUD.JPG"]


def test_flatten_copies_files_without_modifying_source(spark, odd_tree, tmp_path):
    source_files = read_tree(odd_tree)
    result = flatten_layout_job(
        spark, str(odd_tree), f"{tmp_path}/flat", corpus.SUBREDDIT_CORRECTIONS
    )
    source_by_target = {
        row.stored_path: row.path for row in result.table.dropna().collect()
    }
    assert result.facts == {
        "placed": len(source_by_target) - 3,
        "collision": 3,
        "skipped": 2,
    }
    assert read_tree(tmp_path) == {
        f"flat/{target}": source_files[source.removeprefix(f"file:{odd_tree}/")]
        for target, source in source_by_target.items()
    }
    assert {
        "cats/empty.png",
        "cats/_draft.png",
        "quillowisps/x.png",
        "_../up.png",
    } <= set(source_by_target)
    assert result.reports["skipped files"].count() == 2
    assert read_tree(odd_tree) == source_files


def test_job_rejects_overlapping_paths(spark, odd_tree, models, tmp_path):
    for output in (odd_tree, odd_tree.parent, odd_tree / "out", tmp_path / "crops"):
        with pytest.raises(ValueError, match="overlaps"):
            extraction.visual_stage_job(
                spark, str(odd_tree), str(output), f"{tmp_path}/crops", models[0]
            )


@pytest.mark.parametrize("write", [tables.write_table, tables.write_csv])
def test_write_refuses_to_overwrite_unrelated_files(spark, tmp_path, write):
    with pytest.raises(ValueError, match="did not write"):
        write(
            spark.range(1), write_tree(tmp_path, {"holiday/beach.png": make_meme_png()})
        )
    assert list(read_tree(tmp_path)) == ["holiday/beach.png"]


def test_restart_skips_detection_and_matches_uninterrupted_run(
    spark, odd_tree, models, tmp_path
):
    job_args = spark, str(odd_tree), str(tmp_path)
    failing_models = replace(models[0], detection=Detection(StubDetector(max_pixels=0)))
    with pytest.raises(FileNotFoundError, match="no complete stage A"):
        extraction.two_stage_job(*job_args, *models, skip_a=True)

    uninterrupted_rows = collect_rows(
        extraction.two_stage_job(*job_args, *models).table
    )
    crop_text_by_filename = {
        row["filename"]: row["ocr_text"]
        for row in uninterrupted_rows
        if "/cats/a." in row["path"]
    }
    assert crop_text_by_filename == {"a.jpg": "dog", "a.png": "cat"}
    crop_count = read_crops(spark, f"{tmp_path}/crops").count()
    extraction.two_stage_job(*job_args, *models, skip_b=True)
    assert read_crops(spark, f"{tmp_path}/crops").count() == crop_count
    assert_same_rows(
        extraction.two_stage_job(
            *job_args, failing_models, models[1], skip_a=True
        ).table,
        uninterrupted_rows,
    )

    # Crops newer than the records indicate a run that was interrupted between the two writes.
    os.utime(tmp_path / "stage_a/_SUCCESS", (0, 0))
    with pytest.raises(FileNotFoundError, match="no complete stage A"):
        extraction.two_stage_job(*job_args, *models, skip_a=True)


def test_worker_crashes_do_not_drop_or_duplicate_rows(
    spark, odd_tree, models, tmp_path
):
    class CrashingDetector:
        device = "cpu"

        def load(self):
            detect = StubDetector().load()
            return lambda batch: (
                detect(batch) if TaskContext.get().attemptNumber() else os._exit(1)
            )

    crashing_models = replace(
        models[0], detection=replace(models[0].detection, detector=CrashingDetector())
    )
    retried_result, baseline_result = (
        extraction.two_stage_job(
            spark,
            str(odd_tree),
            f"{tmp_path}/{n}",
            visual_models,
            models[1],
            skip_b=True,
        )
        for n, visual_models in enumerate((crashing_models, models[0]))
    )
    assert_same_rows(retried_result.table, collect_rows(baseline_result.table))
    assert (
        read_crops(spark, f"{tmp_path}/0/crops").count()
        == baseline_result.table.filter("detection_id >= 0").count()
    )


def test_resume_preserves_existing_rows_and_is_idempotent(
    spark, datasets, models, tmp_path
):
    images_path = location(datasets["odd"], "image_files")
    checkpoint_path = location(datasets["odd"], "stage_a_raw")
    first_output, second_output, crops_path = (
        f"{tmp_path}/{name}" for name in ("once", "twice", "crops")
    )
    summary_df = reruns.resume_visual_stage_job(
        spark, images_path, checkpoint_path, first_output, crops_path, models[0]
    ).table
    retained_paths = {
        row.path for row in summary_df.filter("action = 'kept'").collect()
    }
    merged_df = tables.read_partitioned(spark, first_output, STAGE_A_JSON)
    existing_rows = [
        row
        for row in read_rows(datasets["odd"], "stage_a_raw")
        if row["path"] in retained_paths
    ]
    assert_same_rows(
        merged_df.filter(merged_df.path.isin(retained_paths)), existing_rows
    )

    crop_count = read_crops(spark, crops_path).count()
    reruns.resume_visual_stage_job(
        spark, images_path, first_output, second_output, crops_path, models[0]
    )
    assert_same_rows(
        tables.read_partitioned(spark, second_output, STAGE_A_JSON),
        collect_rows(merged_df),
    )
    assert read_crops(spark, crops_path).count() == crop_count

    old_crops_path = location(datasets["odd"], "crop_files")
    text_result = extraction.text_stage_job(
        spark,
        second_output,
        images_path,
        f"{tmp_path}/b",
        models[1],
        crops_path,
        old_crops_path,
    )
    ocr_text_by_key = {
        (row.path, row.record_index): row.ocr_text
        for row in text_result.table.collect()
    }
    assert ocr_text_by_key[f"{IMAGE_ROOT}/cats/a.jpg", 0] == "Dog dog cat"
    assert ocr_text_by_key[f"{IMAGE_ROOT}/cats/old/a.jpg", 0] == "dog"


def test_repeated_resume_from_typed_checkpoint_matches_full_run(
    spark, odd_tree, models, tmp_path
):
    images_path = str(odd_tree)
    checkpoint_path, merged_path, crops_path = (
        f"{tmp_path}/{name}" for name in ("stopped", "merged", "crops")
    )
    oom_detection = Detection(
        StubDetector(max_pixels=1200), classes=models[0].detection.classes
    )
    extraction.visual_stage_job(
        spark,
        images_path,
        checkpoint_path,
        crops_path,
        replace(models[0], detection=oom_detection),
    )
    for _ in range(2):
        summary_df = reruns.resume_visual_stage_job(
            spark, images_path, checkpoint_path, merged_path, crops_path, models[0]
        ).table
    assert summary_df.filter("action = 'replaced'").count() == 5

    resumed_result = extraction.text_stage_job(
        spark, merged_path, images_path, f"{tmp_path}/b", models[1], crops_path
    )
    full_result = extraction.two_stage_job(
        spark, images_path, f"{tmp_path}/full", *models
    )
    assert_same_rows(resumed_result.table, collect_rows(full_result.table))


def test_text_stage_reads_crop_files_from_directory(spark, models, tmp_path):
    crops_path = write_tree(tmp_path / "crops", {"a b.jpg": make_meme_png(text="cat")})
    images_path = write_tree(
        tmp_path / "images", {"cats/a.png": make_meme_png(text="whole")}
    )
    stage_a_path = f"{tmp_path}/a"
    stage_b_path = f"{tmp_path}/b"
    row = (
        f"file:{images_path}/cats/a.png",
        "cats",
        "a.png",
        f'[{{"crop_path": "{crops_path}/a b.jpg", "conf": 0.5}}]',
    )
    spark.createDataFrame([row], STAGE_A_JSON).write.parquet(
        stage_a_path, partitionBy="subreddit"
    )
    result_df = extraction.text_stage_job(
        spark, stage_a_path, images_path, stage_b_path, models[1], crop_files=crops_path
    ).table
    assert result_df.select("conf", "ocr_text", "ocr_global_text").collect() == [
        (0.5, "dog cat", "dog whole")
    ]


def test_merge_rerun_is_idempotent(spark, datasets, tmp_path):
    final_path = location(datasets["odd"], "feature_records")
    rerun_path = location(datasets["odd"], "features_raw")
    first_merge_df = reruns.merge_rerun_job(
        spark, final_path, rerun_path, f"{tmp_path}/once"
    ).table
    second_merge_df = reruns.merge_rerun_job(
        spark, f"{tmp_path}/once", rerun_path, f"{tmp_path}/twice"
    ).table
    assert_same_rows(second_merge_df, collect_rows(first_merge_df))


def test_partitioning_preserves_subreddit_names_and_drops_stale_partitions(
    spark, tmp_path
):
    names = [
        "007",
        "",
        None,
        "a/b",
        "100%",
        "=",
        " x ",
        "Ä🙃",
        "ä",
        "\0",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    schema = struct(path=STRING, subreddit=STRING)
    table_path = str(tmp_path / "table")
    rows = [
        {"path": str(index), "subreddit": name}
        for index, name in enumerate([*names, "x" * 300])
    ]
    tables.write_partitioned(
        spark.createDataFrame([("old", "earlier")], schema), table_path
    )
    assert_same_rows(
        tables.save_partitioned(spark.createDataFrame(rows, schema), table_path), rows
    )

    # Corrupt another subreddit's file to verify that partition pruning skips it.
    next((tmp_path / "table/subreddit=ä").glob("*.parquet")).write_bytes(b"damaged")
    assert_same_rows(
        tables.read_partitioned(spark, table_path, schema, ["007", "", "absent"]),
        rows[:2],
    )
    assert tables.read_partitioned(spark, table_path, schema, []).isEmpty()


def test_annotation_export_is_standard_csv(spark, datasets, tmp_path):
    records_df = dataset.feature_records(spark, datasets["odd"]).drop("label")
    sample_df = final_tables.annotation_export_job(records_df, str(tmp_path)).table
    (csv_path,) = tmp_path.glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as file:
        header, *csv_rows = csv.reader(file)
    assert header == ["filename", "ocr_text", "ocr_global_text"]
    assert csv_rows == [
        [row[name] or "" for name in header] for row in sample_df.collect()
    ]


def test_jobs_skip_write_when_output_is_empty(spark, datasets, models, tmp_path):
    records_df = dataset.feature_records(spark, datasets["odd"])
    for no_text_df in (
        records_df.drop("ocr_text"),
        records_df.filter("ocr_text = ' '"),
    ):
        assert final_tables.annotation_export_job(
            no_text_df, f"{tmp_path}/csv"
        ).facts == {"rows": 0}
    extraction.trial_job(
        spark, location(datasets["empty"], "image_files"), f"{tmp_path}/trial", *models
    )
    assert not os.listdir(tmp_path)


def test_results_report_returns_zero_for_missing_columns(spark, datasets):
    records_df = dataset.feature_records(spark, datasets["odd"]).select("path")
    assert reports.results_report(records_df).first()[2:] == (0, 0, 0, 0)


def test_storage_does_not_percent_decode_paths(tmp_path):
    storage.write_file(f"file://{tmp_path}/a%20b/c.gz", [b"pla", b"in"])
    assert read_tree(tmp_path) == {"a%20b/c.gz": b"plain"}
    assert storage.read_file(f"file:{tmp_path}/a%20b/c.gz") == b"plain"
