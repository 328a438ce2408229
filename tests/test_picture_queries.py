"""Test the image queries against a brute-force, pixel-by-pixel reference implementation."""

import json
from datetime import timedelta

import numpy as np
import pytest

from picmill.functions.status import INCOMPLETE_STATUSES
from picmill.functions.text import WHITE_SPACE
from picmill.queries import extraction, pictures, streams
from picmill.queries.corpus import CORPUS_INVENTORY_SQL
from picmill.schema import COLOR_STAT_NAMES
from tests.support import brute_force
from tests.support.compare import assert_same_rows, read_rows, collect_rows, run_sql


def detections(folder):
    return [
        record
        for record in brute_force.extracted_records(folder)
        if record["detection_id"] >= 0
    ]


def add_expected_embeddings(folder, records, *text_columns):
    texts = (
        next(filter(None, (record[name] for name in text_columns)), "")
        for record in records
    )
    return [
        record | {"embedded_text": text, "embedding": brute_force.embed(folder, text)}
        for record, text in zip(records, texts)
    ]


def share(values):
    return sum(map(bool, values)) / len(values) if values else None


def test_decode_images(spark, folder):
    expected = [
        i | brute_force.describe_pixels(i["pixels"]) for i in brute_force.images(folder)
    ]
    assert_same_rows(pictures.decode_images(spark, folder), expected)


@pytest.mark.parametrize(
    "query",
    [
        pictures.detect_objects,
        pictures.crop_regions,
        pictures.crop_color_stats,
        pictures.face_emotions,
    ],
)
def test_detection_queries(spark, folder, query):
    assert_same_rows(query(spark, folder), detections(folder))


def test_memory_fallback(spark, folder):
    expected = []
    for image in brute_force.images(folder):
        num_pixels = sum(map(len, image["pixels"] or []))
        statuses = (
            "yolo_error",
            "gpu",
            "cpu_fallback_after_oom",
            "oom_fallback_failed",
        )
        status = statuses[sum(num_pixels > limit for limit in (0, 40_000, 250_000))]
        num_detections = (
            len(brute_force.objects(image["pixels"])) if num_pixels <= 250_000 else 0
        )
        fields = {
            "status": status,
            "attempts": 1 + (num_pixels > 40_000),
            "detections": num_detections,
        }
        expected.append(image | fields | {"yolo_error": status != "gpu"})
    result = pictures.detect_with_memory_fallback(spark, folder)
    assert_same_rows(
        result.withColumn("yolo_error", result.yolo_error.isNotNull()), expected
    )


def test_ocr_tokens(spark, folder):
    expected = [
        image | token | {"token_index": token_index}
        for image in brute_force.images(folder)
        for token_index, token in enumerate(brute_force.tokens(image["pixels"]))
    ]
    assert_same_rows(pictures.ocr_tokens(spark, folder), expected)


def test_ocr_crops(spark, folder):
    expected = []
    for crop in read_rows(folder, "crop_files"):
        pixels = brute_force.decode_png(crop["content"])
        ocr_fields = {
            "tokens": len(brute_force.tokens(pixels)),
            "ocr_text": brute_force.extract_text(pixels),
        }
        expected.append(crop | ocr_fields | {"readable": pixels is not None})
    assert_same_rows(pictures.ocr_crops(spark, folder), expected)


def test_ocr_failure_rate(spark, folder):
    images = brute_force.images(folder)
    is_empty = [
        not brute_force.extract_text(image["pixels"]).strip(WHITE_SPACE)
        for image in images
    ]
    num_unreadable = sum(image["pixels"] is None for image in images)
    counts = {
        "images": len(images),
        "unreadable": num_unreadable,
        "no_text": sum(is_empty) - num_unreadable,
    }
    assert_same_rows(
        pictures.ocr_failure_rate(spark, folder),
        [counts | {"empty_share": share(is_empty)}],
    )


def test_ocr_spot_check_job(spark, folder):
    expected = []
    for image in sorted(
        brute_force.images(folder), key=lambda i: brute_force.md5(f"42:{i['path']}")
    )[:5]:
        tokens = brute_force.tokens(image["pixels"])
        token_fields = {
            f"{name}s": [token[name] for token in tokens] for name in ("text", "conf")
        }
        checks = {
            "path_ok": image["subreddit"] != "",
            "readable": image["pixels"] is not None,
        }
        expected.append(image | token_fields | checks)
    assert_same_rows(pictures.ocr_spot_check_job(spark, folder), expected)


@pytest.mark.parametrize(
    "query", [extraction.visual_stage_job, streams.stream_visual_stage]
)
def test_visual_stage(spark, folder, query):
    expected = [
        r | {"yolo_error": r["failed"]} for r in brute_force.extracted_records(folder)
    ]
    result = query(spark, folder)
    assert_same_rows(
        result.withColumn("yolo_error", result.yolo_error.isNotNull()), expected
    )


def test_two_stage_job(spark, folder):
    records = brute_force.extracted_records(folder)
    expected = add_expected_embeddings(
        folder, records, "ocr_text", "ocr_global_text", "label", "filename"
    )
    assert_same_rows(extraction.two_stage_job(spark, folder), expected)


def test_single_pass_features_job(spark, folder):
    expected = add_expected_embeddings(
        folder, brute_force.extracted_records(folder), "ocr_text", "ocr_global_text"
    )
    assert_same_rows(extraction.single_pass_features_job(spark, folder), expected)


def test_trial_extraction_job(spark, folder):
    trial_paths = sorted(image["path"] for image in brute_force.images(folder))[:50]
    records = [
        record
        for record in brute_force.extracted_records(folder)
        if record["path"] in trial_paths
    ]
    expected = add_expected_embeddings(folder, records, "ocr_text", "ocr_global_text")
    assert_same_rows(extraction.trial_extraction_job(spark, folder), expected)


def test_full_extraction_run_job(spark, folder):
    records = brute_force.extracted_records(folder)
    (inventory,) = run_sql(folder, CORPUS_INVENTORY_SQL).to_pylist()
    expected = {
        "source_images": inventory["images"],
        "subreddits": inventory["subreddits"],
        "stage_a_images": len(brute_force.images(folder)),
        "distinct_labels": len({record["label"] for record in detections(folder)}),
        "ok_share": share([record["status"] == "ok" for record in records]),
        "crop_text_share": share([r["ocr_text"].strip(WHITE_SPACE) for r in records]),
        "global_text_share": share(
            [r["ocr_global_text"].strip(WHITE_SPACE) for r in records]
        ),
        **dict.fromkeys(
            ["stage_a_records", "stage_b_records", "final_records"], len(records)
        ),
    }
    assert_same_rows(extraction.full_extraction_run_job(spark, folder), [expected])


def test_text_stage(spark, folder):
    images = {row["path"]: row["content"] for row in read_rows(folder, "image_files")}
    crops = {
        row["crop_path"]: row["content"] for row in read_rows(folder, "crop_files")
    }
    records = []
    for image in read_rows(folder, "stage_a_raw"):
        global_text = brute_force.extract_text(
            brute_force.decode_png(images.get(image["path"]))
        )
        for record_index, record in brute_force.parse_json_objects(
            image["stage_a_json"]
        ):
            crop = brute_force.decode_png(
                crops.get(brute_force.get_typed_field(record, "crop_path"))
            )
            fields = {
                "record_index": record_index,
                "detection_id": brute_force.get_typed_field(
                    record, "detection_id", int
                ),
                "label": brute_force.get_typed_field(record, "label"),
                "status": brute_force.get_typed_field(record, "status"),
                "ocr_text": brute_force.extract_text(crop),
                "ocr_global_text": global_text,
            }
            records.append(image | fields)
    expected = add_expected_embeddings(
        folder, records, "ocr_text", "ocr_global_text", "label", "filename"
    )
    assert_same_rows(extraction.text_stage_job(spark, folder), expected)


def test_resume_upserts_missing_and_incomplete_images(spark, folder):
    existing = {
        row["path"]: [
            record for _, record in brute_force.parse_json_objects(row["stage_a_json"])
        ]
        for row in read_rows(folder, "stage_a_raw")
    }
    merged = {path: ("kept", records) for path, records in existing.items()}
    for path in (image["path"] for image in brute_force.images(folder)):
        if not existing.get(path) or any(
            record.get("status") in INCOMPLETE_STATUSES for record in existing[path]
        ):
            records = [
                r for r in brute_force.extracted_records(folder) if r["path"] == path
            ]
            merged[path] = "replaced" if path in existing else "inserted", records
    expected = [
        {
            "path": path,
            "action": action,
            "records": len(records),
            "labels": [
                r["label"]
                for r in records
                if brute_force.get_typed_field(r, "label") is not None
            ],
        }
        for path, (action, records) in merged.items()
    ]
    assert_same_rows(extraction.resume_visual_stage(spark, folder), expected)


def test_stream_ocr_posts(spark, folder):
    visits = {
        (v["post_id"], v["scraped_at"]): v for v in read_rows(folder, "post_metadata")
    }
    expected = [
        visit
        | image
        | {
            "extracted_text": brute_force.extract_text(image["pixels"]).strip(
                WHITE_SPACE
            )
        }
        for image in brute_force.images(folder)
        for visit in visits.values()
        if visit["filename"] == image["filename"]
        and abs(visit["scraped_at"] - image["modified_at"]) <= timedelta(hours=72)
    ]
    assert_same_rows(streams.stream_ocr_posts(spark, folder), expected)


def test_image_embeddings(spark, folder):
    rows_by_path = {
        row["path"]: row
        for row in collect_rows(extraction.image_embeddings(spark, folder))
    }
    assert len(rows_by_path) == len(brute_force.images(folder))
    weights = np.array(
        run_sql(folder, "FROM vision_weights ORDER BY input_index")[
            "vector"
        ].to_pylist()
    )
    for image in brute_force.images(folder):
        row = rows_by_path[image["path"]]
        assert row["extracted_text"] == brute_force.extract_text(image["pixels"]).strip(
            WHITE_SPACE
        )
        if image["pixels"] is None:
            assert row["image_embedding"] is None and "unreadable" in row["error"]
        else:
            embedding = brute_force.compute_color_layout(image["pixels"], 7) @ weights
            assert row["image_embedding"] == pytest.approx(
                embedding / np.linalg.norm(embedding), abs=1e-6
            )


def test_stage_json_export(spark, folder):
    required_fields = ("detection_id", "label", "conf", "bbox", "crop_path", "status")
    text_columns = ("ocr_text", "ocr_global_text", "label", "filename")
    records = add_expected_embeddings(
        folder, brute_force.extracted_records(folder), *text_columns
    )
    rows = collect_rows(extraction.stage_json_export_job(spark, folder))
    paths = sorted(image["path"] for image in brute_force.images(folder))
    expected_keys = [
        (stage, path) for stage in ("stage_a", "stage_b") for path in paths
    ]
    assert sorted((row["stage"], row["path"]) for row in rows) == expected_keys
    for row in rows:
        exported, expected = json.loads(row["records_json"]), [
            r for r in records if r["path"] == row["path"]
        ]
        stage_b_fields = (
            ("ocr_text", "ocr_global_text", "embedding")
            if row["stage"] == "stage_b"
            else ()
        )
        assert row["records"] == len(exported) == len(expected)
        assert row["labels"] == [
            record["label"] for record in expected if record["label"] is not None
        ]
        assert row["ocr_texts"] == [
            record["ocr_text"] for record in expected if stage_b_fields
        ]
        for actual, record in zip(exported, expected):
            assert actual["image_path"] == row["path"]
            assert (
                {name for name, value in actual.items() if value is None}
                <= set(required_fields)
                <= set(actual)
            )
            for name in (
                *required_fields,
                *COLOR_STAT_NAMES,
                "dominant_emotion",
                "fer_error",
                *stage_b_fields,
            ):
                assert actual.get(name) == pytest.approx(record[name], abs=1e-6)
