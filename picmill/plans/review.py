"""Images for manual review: record crops, and originals annotated with bounding boxes.

Both accept any records, such as a full stage output or a sample, and read only the referenced images.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from picmill import storage
from picmill.imaging import png
from picmill.imaging.decode import UnreadableImageError, decode_image
from picmill.operators.records import build_box_overlays
from picmill.operators.visual import decode_images
from picmill.plans.result import JobResult, finish_job
from picmill.runtime import map_batches
from picmill.schema import INT, STRING, struct
from picmill.sources.crops import fetch_stored_crops
from picmill.sources.fetch import fetch_files
from picmill.sources.tables import save_table

BOX_COLOR = (255, 0, 0)
BOX_LINE_WIDTH = 2
_ANNOTATED_IMAGE_SCHEMA = struct(
    image_state=STRING, width=INT, height=INT, pixels_md5=STRING, picture=STRING
)


def load_record_crops(
    records: DataFrame, crops: str | None = None, crop_files: str | None = None
) -> DataFrame:
    """Return the records that have a crop path, with the decoded ``image`` and its ``crop_state``.

    Crops are read from the store ``crops`` or from the folder ``crop_files``. The state is 'ok',
    'missing' or 'unreadable', and ``image`` has the format returned by ``decode_images``.
    """
    if (crops is None) == (crop_files is None):
        raise ValueError("Name either a crop store or a folder of crop files.")
    crop_records = records.where(F.isnotnull("crop_path"))
    fetched = (
        fetch_stored_crops(crops, crop_records)
        if crops
        else fetch_files(crop_files, crop_records, "crop_path")
    )
    decoded = decode_images(fetched.withColumn("is_missing", F.isnull("content")))
    state = (
        F.when(F.col("is_missing"), "missing")
        .when(F.col("readable"), "ok")
        .otherwise("unreadable")
    )
    return decoded.select(*records.columns, state.alias("crop_state"), "image")


def annotated_images_job(records: DataFrame, images: str, output: str) -> JobResult:
    """Draw the bounding boxes of ``records`` on copies of their images, saved as PNGs in ``output``.

    The result table is saved alongside them. For each path it has the ``overlays`` with their labels
    and label positions, the ``image_state`` ('ok', 'missing' or 'unreadable') and the annotated
    image's location (``picture``), dimensions and checksum.
    """
    spark = records.sparkSession
    storage.validate_no_path_overlap(spark, [images], [output])
    folder = f"{storage.qualify_path(spark, output)}/pictures"

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_annotate_image(folder, **image) for image in batch.to_pylist()]
            result_batch = pa.RecordBatch.from_pylist(
                rows, to_arrow_schema(_ANNOTATED_IMAGE_SCHEMA)
            )
            yield result_batch.add_column(0, "overlays", batch["overlays"]).add_column(
                0, "path", batch["path"]
            )

    overlays = build_box_overlays(records)
    sorted_overlays = F.sort_array(
        F.collect_list(F.struct(*overlays.drop("path").columns))
    )
    image_overlays = overlays.groupBy("path").agg(sorted_overlays.alias("overlays"))
    annotated = map_batches(
        fetch_files(images, image_overlays),
        annotate_batches,
        StructType([*image_overlays.schema, *_ANNOTATED_IMAGE_SCHEMA]),
    )
    return finish_job(
        "annotated images", save_table(annotated, f"{output}/index"), pictures=folder
    )


def draw_bounding_box(image: np.ndarray, x: int, y: int, w: int, h: int) -> None:
    """Draw a border ``BOX_LINE_WIDTH`` pixels wide inside a rectangle, clipped to the image bounds."""
    border_w = min(BOX_LINE_WIDTH, w)
    border_h = min(BOX_LINE_WIDTH, h)
    edges = (
        (x, y, border_w, h),
        (x + w - border_w, y, border_w, h),
        (x, y, w, border_h),
        (x, y + h - border_h, w, border_h),
    )
    for left, top, width, height in edges:
        image[
            max(top, 0) : max(top + height, 0), max(left, 0) : max(left + width, 0)
        ] = BOX_COLOR


def _annotate_image(
    folder: str, path: str, overlays: list[dict], content: bytes | None
) -> dict:
    try:
        image = decode_image(content).copy()
    except UnreadableImageError:
        return {"image_state": "missing" if content is None else "unreadable"}
    for overlay in overlays:
        draw_bounding_box(image, *(overlay[key] for key in "xywh"))
    path_hash = hashlib.md5(path.encode()).hexdigest()
    output_path = f"{folder}/{path_hash[:2]}/{path_hash}.png"
    storage.write_file(output_path, [png.encode(image)])
    checksum = hashlib.md5(image[..., ::-1].tobytes()).hexdigest()
    height, width, _ = image.shape
    return dict(
        zip(_ANNOTATED_IMAGE_SCHEMA.names, ("ok", width, height, checksum, output_path))
    )
