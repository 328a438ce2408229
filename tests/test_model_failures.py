"""Tests for model failure handling. All failures and error messages are synthetic.

Model classes are defined inside functions so that they are pickled by value when sent to workers.
"""

import os
import uuid
from dataclasses import dataclass

import pytest

from picmill.models.base import (
    Box,
    Detection,
    TextModels,
    Token,
    VisualModels,
    call_with_error_isolation,
)
from picmill.models.stand_ins import StubDetector, StubEmotionClassifier, StubOcrReader
from picmill.operators import detections, ocr, text_features, visual
from picmill.queries import dataset
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.pictures import make_meme_png

FAILING_CLASS_INDEX = 9
OOM_ERROR = RuntimeError("CUDA out of memory")


def make_failing_model(model, error=None, reply=None):
    """Wrap ``model`` to raise ``error`` or return ``reply`` for images containing class ``FAILING_CLASS_INDEX``."""

    class FailingModel:
        device = "gpu"

        def load(self):
            predict = model.load()

            def predict_one(image):
                if not (image[..., :2] == (254, FAILING_CLASS_INDEX)).all(axis=2).any():
                    return predict([image])[0]
                if error:
                    raise error
                return reply

            return lambda batch: [predict_one(image) for image in batch]

    return FailingModel()


def make_unloadable_model():
    class UnloadableModel:
        device, dimension = "gpu", 2

        def load(self):
            raise OSError("weights not found")

    return UnloadableModel()


def make_length_encoder():
    class LengthEncoder:
        dimension = 2

        def load(self):
            return lambda texts: [
                [len(text), 1 / ("boom" not in text)] for text in texts
            ]

    return LengthEncoder()


@pytest.fixture(scope="module")
def images(spark):
    """Return a single batch: a failure-triggering image between two normal ones, then an unreadable file."""
    contents = {
        "a": make_meme_png(),
        "b": make_meme_png(class_index=FAILING_CLASS_INDEX),
        "c": make_meme_png(),
        "d": b"junk",
    }
    rows = [
        (f"/cats/{name}.png", "cats", f"{name}.png", data)
        for name, data in contents.items()
    ]
    schema = "path string, subreddit string, filename string, content binary"
    return spark.createDataFrame(rows, schema).coalesce(1)


def stage_a(images_df, detector, fallback=None, emotions=None):
    models = VisualModels(
        Detection(detector, fallback), emotions or StubEmotionClassifier()
    )
    return visual.extract_visual_records(images_df, models)


@pytest.mark.parametrize(
    ("error", "fallback", "expected"),
    [
        (
            OOM_ERROR,
            StubDetector(),
            (0, "cpu_fallback_after_oom", "CUDA out of memory"),
        ),
        (OOM_ERROR, None, (-1, "oom", "CUDA out of memory")),
        (MemoryError(), None, (-1, "oom", "MemoryError")),
        (
            OOM_ERROR,
            make_failing_model(StubDetector(), ValueError("no luck")),
            (-1, "oom_fallback_failed", "CUDA out of memory; cpu_retry=no luck"),
        ),
        (ValueError("bad tensor"), StubDetector(), (-1, "yolo_error", "bad tensor")),
    ],
)
def test_detector_failure_is_isolated_to_affected_image(
    images, error, fallback, expected
):
    records_df = stage_a(images, make_failing_model(StubDetector(), error), fallback)
    prev_row, failed_row, next_row, unreadable_row = records_df.select(
        "detection_id", "status", "yolo_error"
    ).collect()
    assert failed_row == expected
    assert prev_row == next_row == (0, "ok", None)
    assert unreadable_row[:2] == (-1, "yolo_error")


def test_detector_load_failure_flags_all_images(images):
    records_df = stage_a(images, make_unloadable_model()).select(
        "detection_id", "status", "yolo_error"
    )
    assert (
        records_df.collect() == [(-1, "yolo_unavailable", "yolo_model_not_loaded")] * 4
    )


@pytest.mark.parametrize(
    "reply", [[Box(float("nan"), 0, 5, 5, 0.9, 1)], ["nonsense"], None]
)
def test_invalid_detector_output_produces_one_error_record(images, reply):
    prev_row, failed_row, next_row, _ = stage_a(
        images, make_failing_model(StubDetector(), reply=reply)
    ).collect()
    assert (failed_row.detection_id, failed_row.status) == (None, "stage_a_error")
    assert failed_row.error and "Traceback" in failed_row.traceback
    assert prev_row.status == next_row.status == "ok"


def test_detection_without_crop_is_retained(images):
    boxes = [
        Box(50.9, -3.9, 60, 9, None, None, "far"),
        Box(5, 5, 5, 9, 0.9, 1),
        Box(0, 0, 9, 9, 0.25, 1),
    ]
    records_df = stage_a(
        images, make_failing_model(StubDetector(), reply=boxes)
    ).filter("filename = 'b.png'")
    assert records_df.select(
        "detection_id", "label", "bbox", "crop_path", "r_mean", "status"
    ).collect() == [
        (0, "far", [50, -3, 60, 9], None, None, "ok"),
        (1, None, [5, 5, 5, 9], None, None, "ok"),
    ]


def test_confidence_threshold_is_configurable(images):
    records_df = detections.detect_objects(
        images, Detection(StubDetector(), min_conf=0.99)
    )
    assert {row.detection_id for row in records_df.collect()} == {-1}


def test_results_are_independent_of_batch_size(spark, datasets):
    images_df = dataset.images(spark, datasets["odd"])
    models = dataset.visual_models(spark, datasets["odd"])
    unbatched_df = visual.extract_visual_records(images_df, models, batch_size=1)
    assert_same_rows(
        unbatched_df,
        collect_rows(visual.extract_visual_records(images_df, models, batch_size=1000)),
    )


def test_emotion_classifier_failure_is_isolated_to_affected_crop(images):
    records_df = stage_a(
        images,
        StubDetector(),
        emotions=make_failing_model(StubEmotionClassifier(), KeyError("face")),
    )
    actual = records_df.select("status", "dominant_emotion", "fer_error").take(3)
    assert actual == [
        ("ok", "happiness", None),
        ("ok", None, True),
        ("ok", "happiness", None),
    ]


@pytest.mark.parametrize(
    "fault", [{"error": RuntimeError("glyphs")}, {"reply": [Token(chr(0xD800), 1)]}]
)
def test_ocr_error_is_recorded_separately_from_extracted_text(images, fault):
    prev_row, failed_row, next_row, _ = ocr.ocr_images(
        images, make_failing_model(StubOcrReader(), **fault)
    ).collect()
    assert (failed_row.extracted_text, failed_row.failed) == (
        "",
        True,
    ) and failed_row.error
    assert prev_row[3:] == next_row[3:] == ("dog funny cat", False, None)


def test_crop_ocr_failure_sets_stage_b_error_and_embeds_filename(images):
    records_df = stage_a(images, StubDetector())
    crops_df = records_df.select("crop_path", records_df.crop.alias("content")).dropna()
    models = TextModels(
        make_failing_model(StubOcrReader(), RuntimeError("glyphs")),
        make_length_encoder(),
    )
    enriched_df = text_features.add_text_features(
        records_df.drop("crop"), images, [crops_df], models
    )
    ok_row, failed_row = (
        enriched_df.orderBy("path")
        .select("status", "error", "embedded_text", "embedding")
        .take(2)
    )
    assert ok_row == ("ok", None, "dog", [3, 1])
    assert failed_row == ("stage_b_error", "glyphs", "b.png", [5, 1])


def test_full_image_ocr_error_propagates_to_records(images):
    records_df = stage_a(images, StubDetector()).drop("crop")
    empty_crops_df = images.selectExpr("path AS crop_path", "content").limit(0)
    models = TextModels(
        make_failing_model(StubOcrReader(), RuntimeError("glyphs")),
        make_length_encoder(),
    )
    enriched_df = text_features.add_text_features(
        records_df, images, [empty_crops_df], models
    )
    ok_row, failed_row = enriched_df.orderBy("path").take(2)
    assert (ok_row.error, failed_row.error, failed_row.ocr_global_text) == (
        None,
        "glyphs",
        "",
    )
    assert "RuntimeError" in failed_row.traceback


def test_single_pass_extraction_records_failure_and_continues(images):
    visual_models = VisualModels(
        Detection(make_failing_model(StubDetector(), ValueError("bad"))),
        StubEmotionClassifier(),
    )
    records_df = text_features.extract_all_features(
        images, visual_models, TextModels(StubOcrReader(), make_length_encoder())
    )
    actual = records_df.select(
        "detection_id", "failed", "error", "ocr_global_text"
    ).take(2)
    assert actual == [
        (0, False, None, "dog funny cat"),
        (-1, True, "bad", "dog funny cat"),
    ]


def test_encoding_failure_returns_zero_vector_of_encoder_dimension(spark):
    texts_df = spark.createDataFrame(
        [(" ab\n",), ("boom",), (None,), ("\t",), ("ab",)], "text string"
    )
    embedded_df = text_features.embed_text(
        texts_df.coalesce(1), "text", make_length_encoder()
    )
    assert [row.embedding for row in embedded_df.collect()] == [
        [2, 1],
        [0, 0],
        [0, 0],
        [0, 0],
        [2, 1],
    ]


def test_non_detector_model_load_failure_fails_job(images):
    for result_df in (
        text_features.embed_text(images, "filename", make_unloadable_model()),
        ocr.ocr_images(images, make_unloadable_model()),
        stage_a(images, StubDetector(), emotions=make_unloadable_model()),
    ):
        with pytest.raises(Exception, match="could not be loaded: weights not found"):
            result_df.collect()


def test_each_model_config_is_loaded_once_per_worker(spark):
    @dataclass(frozen=True)
    class LoadTrackingReader:
        name: str

        def load(self):
            load_id = f"{self.name} {os.getpid()} {uuid.uuid4()}"
            return lambda batch: [[Token(load_id, 1.0)] for _ in batch]

    files_df = spark.createDataFrame(
        [("p", make_meme_png())] * 200, "path string, content binary"
    ).repartition(40)
    for name in ("first", "second"):
        load_ids = {
            tuple(row.text.split())
            for row in ocr.ocr_tokens(files_df, LoadTrackingReader(name)).collect()
        }
        assert {load_id[0] for load_id in load_ids} == {name}
        assert len(load_ids) == len({pid for _, pid, _ in load_ids})


def test_missing_batch_output_is_reported_as_error():
    outcomes = call_with_error_isolation(
        lambda items: [item for item in items if item], [1, 0, None, 2]
    )
    assert [outcome.value for outcome in outcomes] == [1, None, None, 2]
    assert [bool(outcome.error) for outcome in outcomes] == [False, True, False, False]
