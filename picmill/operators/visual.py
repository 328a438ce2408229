"""Visual features: pixels, crops, colours and facial emotions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from picmill.functions.emotions import dominant_emotion
from picmill.functions.paths import crop_name
from picmill.imaging import jpeg, png
from picmill.models.base import Detection, Model, VisualModels
from picmill.operators import pixels
from picmill.operators.detections import detect_objects
from picmill.operators.records import filter_detections
from picmill.schema import STAGE_A_RECORDS

DEFAULT_CROP_ROOT = "/data/output/crops"


def image_format(content_col: str = "content") -> Column:
    """Return 'png' or 'jpeg' based on the file signature, or null if neither matches."""
    return F.when(F.startswith(content_col, F.lit(png.SIGNATURE)), "png").when(
        F.startswith(content_col, F.lit(jpeg.SIGNATURE)), "jpeg"
    )


def decode_images(files: DataFrame) -> DataFrame:
    """Replace ``content`` with a ``readable`` flag and the decoded ``image`` (null if unreadable).

    ``image`` follows Spark's image schema: height, width, nChannels and BGR bytes in ``data``.
    """
    return pixels.apply_image_steps(files, image=pixels.PIXELS_STEP)


def extract_image_properties(files: DataFrame) -> DataFrame:
    """Replace ``content`` with the image's format, ``readable`` flag, dimensions and mean colour."""
    with_properties = pixels.apply_image_steps(
        files.withColumn("image_format", image_format()),
        shape=pixels.SHAPE_STEP,
        color=pixels.MEAN_COLOR_STEP,
    )
    return with_properties.select("*", "shape.width", "shape.height", "color.*").drop(
        "shape", "color"
    )


def _crop_columns(crop_root: str) -> dict[str, Column]:
    crop_path = F.when(
        F.isnotnull("box.crop"), crop_name("path", "detection_id", crop_root)
    )
    return {"crop": F.col("box.crop"), "crop_path": crop_path}


def _emotion_columns() -> dict[str, Column]:
    first_face = F.get("box.faces.value", 0)
    return {
        "emotions": first_face,
        "dominant_emotion": dominant_emotion(first_face),
        "fer_error": F.when(F.isnotnull("box.faces.error"), True),
    }


def crop_regions(
    images: DataFrame, detection: Detection, crop_root: str = DEFAULT_CROP_ROOT
) -> DataFrame:
    """Return each detection with its PNG-encoded ``crop`` and logical ``crop_path``."""
    records = detect_objects(images, detection, {"crop": pixels.PNG_STEP})
    return filter_detections(records).withColumns(_crop_columns(crop_root)).drop("box")


def color_stats(images: DataFrame, detection: Detection) -> DataFrame:
    """Return each detection with the nine colour statistics of its crop."""
    records = detect_objects(images, detection, {"colors": pixels.COLOR_STATS_STEP})
    return filter_detections(records).select("*", "box.colors.*").drop("box")


def face_emotions(images: DataFrame, detection: Detection, model: Model) -> DataFrame:
    """Return each detection, regardless of label, with the emotions of the first face in its crop."""
    records = detect_objects(
        images, detection, {"faces": pixels.make_emotion_step(model)}
    )
    return filter_detections(records).withColumns(_emotion_columns()).drop("box")


def extract_object_features(
    images: DataFrame,
    models: VisualModels,
    crop_steps: dict[str, pixels.ImageStep],
    **options
) -> DataFrame:
    """Detect objects and add colour and emotion features, with ``crop_steps`` results in ``box``."""
    base_steps = {
        "colors": pixels.COLOR_STATS_STEP,
        "faces": pixels.make_emotion_step(models.emotions),
    }
    records = detect_objects(
        images, models.detection, base_steps | crop_steps, **options
    )
    return records.select("*", "box.colors.*").withColumns(_emotion_columns())


def extract_visual_records(
    images: DataFrame,
    models: VisualModels,
    crop_root: str = DEFAULT_CROP_ROOT,
    **options
) -> DataFrame:
    """Return each image's stage A records with their ``crop``. Also supports streaming DataFrames."""
    records = extract_object_features(
        images, models, {"crop": pixels.PNG_STEP}, **options
    )
    return records.withColumns(_crop_columns(crop_root)).select(
        *STAGE_A_RECORDS.names, "crop"
    )
