"""Test the pretrained model adapters.

The real libraries and weights are not required: mock modules return responses in each library's
documented format, so these tests cover input and output conversion, not the models themselves.
The ONNX adapter runs a real, minimal model.
"""

import sys
from types import SimpleNamespace
from unittest.mock import MagicMock

import numpy as np
import pytest

from picmill.imaging import png
from picmill.models import pretrained
from picmill.models.base import Box, Token
from picmill.models.choice import ModelChoice
from picmill.operators.ocr import embed_images
from tests.support.pictures import make_canvas


@pytest.fixture
def library(monkeypatch):
    mock_module = MagicMock()
    for name in (
        "ultralytics",
        "fer",
        "easyocr",
        "sentence_transformers",
        "transformers",
        "PIL",
    ):
        monkeypatch.setitem(sys.modules, name, mock_module)
    monkeypatch.setattr(pretrained, "has_gpu", lambda: True)
    return mock_module


def test_yolo_receives_bgr_and_returns_labeled_boxes(library):
    box_data = np.array([[1, 2, 3, 4, 0.5, 0], [5, 6, 7, 8, 0.25, 9]])
    predict = library.YOLO().predict
    predict.return_value = [
        SimpleNamespace(boxes=SimpleNamespace(data=box_data), names={0: "person"})
    ]
    detections = pretrained.YoloDetector().load()([make_canvas()])
    assert detections == [
        [Box(1, 2, 3, 4, 0.5, 0, "person"), Box(5, 6, 7, 8, 0.25, 9, "9")]
    ]
    assert np.array_equal(predict.call_args.args[0][0], make_canvas()[..., ::-1])
    assert predict.call_args.kwargs["device"] == "cuda:0"


def test_yolo_uses_and_reports_cpu_when_gpu_is_unavailable(library, monkeypatch):
    monkeypatch.setattr(pretrained, "has_gpu", lambda: False)
    pretrained.YoloDetector().load()([make_canvas()])
    assert (
        pretrained.YoloDetector().device
        == library.YOLO().predict.call_args.kwargs["device"]
        == "cpu"
    )


def test_fer_receives_rgb_and_maps_emotion_labels(library):
    library.FER().detect_emotions.return_value = [
        {"emotions": {"happy": 0.75, "sad": 0.25}}
    ]
    assert pretrained.FerEmotions().load()([make_canvas()]) == [
        [{"happiness": 0.75, "sadness": 0.25}]
    ]
    assert np.array_equal(
        library.FER().detect_emotions.call_args.args[0], make_canvas()
    )


def test_easyocr_returns_tokens_with_downloads_disabled(library):
    library.Reader().readtext.return_value = [([[0, 0]] * 4, "hello", np.float32(0.5))]
    assert pretrained.EasyOcrReader(device="cpu").load()([make_canvas()]) == [
        [Token("hello", 0.5)]
    ]
    assert (
        library.Reader.call_args.kwargs.items()
        >= {"gpu": False, "download_enabled": False}.items()
    )


def test_sentence_encoder_validates_embedding_dimension(library):
    library.SentenceTransformer().get_sentence_embedding_dimension.return_value = 768
    assert (
        pretrained.SentenceEncoder(dimension=768).load()
        is library.SentenceTransformer().encode
    )
    with pytest.raises(ValueError, match="384"):
        pretrained.SentenceEncoder().load()


def test_clip_returns_one_embedding_per_image(library):
    library.SentenceTransformer().encode.side_effect = lambda images: [[1.0]] * len(
        images
    )
    assert pretrained.ClipImageEncoder().load()([make_canvas(), make_canvas()]) == [
        [1.0],
        [1.0],
    ]


def test_sentiment_classifier_averages_all_passages(library):
    library.pipeline.return_value = lambda passages: [
        {"label": "POSITIVE" if "good" in passage else "NEGATIVE", "score": 1.0}
        for passage in passages
    ]
    score = pretrained.SentimentClassifier(passage_words=1).load()
    assert score(["good", "good poor poor poor"]) == [1, -0.5]


def test_model_config_defaults_to_pretrained_models(spark, library):
    detection = ModelChoice().visual(spark).detection
    assert isinstance(detection.detector, pretrained.YoloDetector)
    assert (detection.detector.device, detection.fallback.device) == ("gpu", "cpu")
    assert ModelChoice(no_cpu_retry=True).visual(spark).detection.fallback is None
    assert isinstance(ModelChoice().text(spark).encoder, pretrained.SentenceEncoder)


def build_average_pool_model():
    """Return an ONNX model with a single GlobalAveragePool node as hand-encoded protobuf bytes."""

    def encode_field(field_number, value):
        if isinstance(value, int):
            return bytes([field_number << 3, value])
        return bytes([field_number << 3 | 2, len(value)]) + value

    def encode_tensor_info(name):
        return encode_field(1, name) + encode_field(
            2, encode_field(1, encode_field(1, 1))
        )

    node = (
        encode_field(1, b"pixels")
        + encode_field(2, b"means")
        + encode_field(4, b"GlobalAveragePool")
    )
    graph_io = encode_field(11, encode_tensor_info(b"pixels")) + encode_field(
        12, encode_tensor_info(b"means")
    )
    return (
        encode_field(1, 8)
        + encode_field(7, encode_field(1, node) + encode_field(2, b"test") + graph_io)
        + encode_field(8, encode_field(2, 13))
    )


def test_onnx_encoder_embeds_images_on_executors(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    (tmp_path / "network.onnx").write_bytes(build_average_pool_model())
    encoder = pretrained.OnnxImageEncoder(str(tmp_path / "network.onnx"), side=10)
    files = spark.createDataFrame([(png.encode(make_canvas()),)], "content binary")
    expected = (
        make_canvas().mean(axis=(0, 1)) / 255 - encoder.mean
    ) / encoder.deviation
    assert embed_images(files, encoder).first().image_embedding == pytest.approx(
        expected, abs=1e-5
    )
