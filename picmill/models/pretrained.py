"""Adapters for third-party pretrained models.

Each adapter imports its library lazily in ``load``, so only workers need the library and weights.
Download the weights beforehand; otherwise every worker fetches its own copy.
"""

import functools
from dataclasses import dataclass

import numpy as np
from pyspark import TaskContext

from picmill.imaging.color import resize
from picmill.models.base import BatchFunction, Box, Token

# Maps the FER package's emotion labels to the names used in the feature table.
_FER_NAMES = {
    "angry": "anger",
    "disgust": "disgust",
    "fear": "fear",
    "happy": "happiness",
    "neutral": "neutrality",
    "sad": "sadness",
    "surprise": "surprise",
}


@functools.cache
def has_gpu() -> bool:
    """Return whether PyTorch can use a GPU on this machine."""
    try:
        import torch
    except ImportError:
        return False
    return torch.cuda.is_available()


def torch_device(device: str) -> str:
    """Return the GPU assigned to the current Spark task, or 'cpu' if requested or no GPU is available."""
    if device == "cpu" or not has_gpu():
        return "cpu"
    task_context = TaskContext.get()
    gpu_resource = task_context.resources().get("gpu") if task_context else None
    return f"cuda:{gpu_resource.addresses[0] if gpu_resource else 0}"


def _rgb_to_bgr(picture: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(picture[..., ::-1])


@dataclass(frozen=True)
class YoloDetector:
    """A YOLO detector from the ``ultralytics`` package; detections below ``min_conf`` are dropped."""

    weights: str = "yolov5nu.pt"
    preferred_device: str = "gpu"
    min_conf: float = 0.05

    @property
    def device(self) -> str:
        """The device used on the current worker."""
        return self.preferred_device if has_gpu() else "cpu"

    def load(self) -> BatchFunction:
        from ultralytics import YOLO

        model = YOLO(self.weights)
        predict_kwargs = {
            "device": torch_device(self.device),
            "conf": self.min_conf,
            "verbose": False,
        }
        return lambda images: [
            [
                Box(
                    *corners,
                    conf,
                    int(class_index),
                    result.names.get(int(class_index), str(int(class_index))),
                )
                for *corners, conf, class_index in result.boxes.data.tolist()
            ]
            for result in model.predict(
                [_rgb_to_bgr(image) for image in images], **predict_kwargs
            )
        ]


@dataclass(frozen=True)
class FerEmotions:
    """Facial emotion recognition using the ``fer`` package."""

    mtcnn: bool = True

    def load(self) -> BatchFunction:
        from fer import FER

        model = FER(mtcnn=self.mtcnn)
        return lambda images: [
            [
                {_FER_NAMES[name]: score for name, score in face["emotions"].items()}
                for face in model.detect_emotions(np.ascontiguousarray(image))
            ]
            for image in images
        ]


@dataclass(frozen=True)
class EasyOcrReader:
    """OCR using the ``easyocr`` package."""

    weights_folder: str | None = None
    languages: tuple[str, ...] = ("en",)
    device: str = "gpu"
    download: bool = False

    def load(self) -> BatchFunction:
        from easyocr import Reader

        device = torch_device(self.device)
        reader = Reader(
            list(self.languages),
            gpu=device != "cpu" and device,
            model_storage_directory=self.weights_folder,
            download_enabled=self.download,
        )
        return lambda images: [
            [Token(text, float(conf)) for _, text, conf in reader.readtext(image)]
            for image in map(np.ascontiguousarray, images)
        ]


@dataclass(frozen=True)
class SentenceEncoder:
    """Text embeddings from the ``sentence-transformers`` package."""

    name: str = "all-MiniLM-L6-v2"
    dimension: int = 384
    device: str = "gpu"

    def load(self) -> BatchFunction:
        from sentence_transformers import SentenceTransformer

        model = SentenceTransformer(self.name, device=torch_device(self.device))
        if model.get_sentence_embedding_dimension() != self.dimension:
            raise ValueError(
                f"{self.name} does not give vectors of length {self.dimension}"
            )
        return model.encode


@dataclass(frozen=True)
class ClipImageEncoder:
    """CLIP image embeddings from the ``sentence-transformers`` package."""

    name: str = "clip-ViT-B-32"
    device: str = "gpu"

    def load(self) -> BatchFunction:
        from PIL import Image
        from sentence_transformers import SentenceTransformer

        model = SentenceTransformer(self.name, device=torch_device(self.device))
        return lambda images: model.encode([Image.fromarray(image) for image in images])


@dataclass(frozen=True)
class SentimentClassifier:
    """Scores sentiment from -1 to 1 using a binary classifier from the ``transformers`` package.

    Long texts are split into chunks of ``passage_words`` words and get the length-weighted mean score.
    """

    name: str = "distilbert-base-uncased-finetuned-sst-2-english"
    device: str = "gpu"
    passage_words: int = 100

    def load(self) -> BatchFunction:
        from transformers import pipeline

        classifier = pipeline(
            "sentiment-analysis", self.name, device=torch_device(self.device)
        )

        def score(text: str) -> float:
            words = text.split()
            chunk_size = self.passage_words
            chunks = [
                " ".join(words[start : start + chunk_size])
                for start in range(0, len(words), chunk_size)
            ]
            scores = [
                (2 * prediction["score"] - 1)
                * (1 if prediction["label"].upper() == "POSITIVE" else -1)
                for prediction in classifier(chunks)
            ]
            return float(np.average(scores, weights=[len(chunk) for chunk in chunks]))

        return lambda texts: [score(text) for text in texts]


@dataclass(frozen=True)
class OnnxImageEncoder:
    """Wraps any ONNX model that maps a batch x RGB x side x side tensor to one embedding per image.

    ``path`` must be readable on every worker. Pixels are scaled to 0..1 and then standardised by
    ``mean`` and ``deviation``, which default to the usual ImageNet values.
    """

    path: str
    side: int = 224
    mean: tuple[float, float, float] = (0.485, 0.456, 0.406)
    deviation: tuple[float, float, float] = (0.229, 0.224, 0.225)
    providers: tuple[str, ...] = ("CPUExecutionProvider",)

    def load(self) -> BatchFunction:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(self.path, options, list(self.providers))
        input_name = session.get_inputs()[0].name

        def encode(images: list[np.ndarray]) -> np.ndarray:
            batch = np.stack([resize(image, self.side) for image in images])
            tensor = ((batch / 255 - self.mean) / self.deviation).transpose(0, 3, 1, 2)
            embeddings = session.run(None, {input_name: tensor.astype(np.float32)})[0]
            return embeddings.reshape(len(images), -1)

        return encode
