"""Test review crops and annotated images against a pixel-by-pixel reference implementation."""

import itertools
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from picmill import storage
from picmill.operators import sampling
from picmill.plans import extraction, review
from picmill.queries import dataset, samples
from picmill.sources.fetch import fetch_files
from tests.support import brute_force
from tests.support.compare import assert_same_rows, read_rows, collect_rows, run_sql
from tests.support.pictures import make_canvas, make_meme_png, read_tree, write_tree


def draw_bounding_boxes(pixels, boxes):
    annotated = [list(map(tuple, row)) for row in pixels]
    for x, y, w, h in boxes:
        clipped_ranges = range(max(y, 0), min(y + h, len(pixels))), range(
            max(x, 0), min(x + w, len(pixels[0]))
        )
        for row, column in itertools.product(*clipped_ranges):
            if min(column - x, x + w - 1 - column, row - y, y + h - 1 - row) < 2:
                annotated[row][column] = (255, 0, 0)
    return annotated


def state(content, pixels):
    return "missing" if content is None else "ok" if pixels else "unreadable"


@given(st.tuples(*[st.integers(-4, 12)] * 4))
def test_box_outline_is_computed_before_clipping(box):
    image = make_canvas(8, 6)
    review.draw_bounding_box(image, *box)
    assert np.array_equal(image, draw_bounding_boxes(make_canvas(8, 6).tolist(), [box]))


def test_annotated_images(spark, folder):
    boxes_by_path = defaultdict(list)
    for overlay in run_sql(folder, samples.BOX_OVERLAYS_SQL).to_pylist():
        boxes_by_path[overlay["path"]].append([overlay[name] for name in "xywh"])
    contents = {row["path"]: row["content"] for row in read_rows(folder, "image_files")}
    expected = []
    for path, boxes in boxes_by_path.items():
        pixels = brute_force.decode_png(contents.get(path, b""))
        metadata = {
            "path": path,
            "boxes": len(boxes),
            "image_state": state(contents.get(path), pixels),
        }
        expected.append(
            metadata
            | brute_force.describe_pixels(pixels and draw_bounding_boxes(pixels, boxes))
        )
    assert_same_rows(samples.annotated_images_job(spark, folder), expected)


def test_record_crops(spark, folder):
    contents = {
        row["crop_path"]: row["content"] for row in read_rows(folder, "crop_files")
    }
    expected = []
    for image in read_rows(folder, "stage_a_raw"):
        for record_index, record in brute_force.parse_json_objects(
            image["stage_a_json"]
        ):
            field_types = {
                "detection_id": int,
                "label": str,
                "conf": float,
                "crop_path": str,
            }
            fields = {
                name: brute_force.get_typed_field(record, name, dtype)
                for name, dtype in field_types.items()
            }
            if fields["crop_path"] is not None:
                content = contents.get(fields["crop_path"])
                pixels = brute_force.decode_png(content or b"")
                metadata = {
                    "record_index": record_index,
                    "crop_state": state(content, pixels),
                }
                expected.append(
                    image | fields | metadata | brute_force.describe_pixels(pixels)
                )
    assert_same_rows(samples.fetch_record_crops(spark, folder), expected)


def test_review_outputs_include_only_sampled_records(spark, datasets, tmp_path):
    originals = {f"cats/{i}.png": make_meme_png(i) for i in range(4)}
    images_dir = write_tree(tmp_path / "images", originals)
    crops_dir = f"{tmp_path}/crops"
    models = dataset.visual_models(spark, datasets["odd"])
    records = extraction.visual_stage_job(
        spark, images_dir, f"{tmp_path}/stage_a", crops_dir, models
    ).table
    sample = sampling.sample_crops(records, 2)

    fetched = collect_rows(review.load_record_crops(sample, crops_dir))
    assert [row["crop_state"] for row in fetched] == ["ok", "ok"]
    for row in fetched:
        x1, y1, x2, y2 = np.maximum(row["bbox"], 0)
        source_image = np.array(
            brute_force.decode_png(originals[f"cats/{row['filename']}"]), np.uint8
        )
        assert row["image"]["data"] == source_image[y1:y2, x1:x2, ::-1].tobytes()

    index_rows = collect_rows(
        review.annotated_images_job(sample, images_dir, f"{tmp_path}/review").table
    )
    assert (
        len(read_tree(tmp_path / "review/pictures")) == 2
        and read_tree(tmp_path / "images") == originals
    )
    for row in index_rows:
        saved_pixels = brute_force.decode_png(storage.read_file(row["picture"]))
        assert (
            brute_force.describe_pixels(saved_pixels)["pixels_md5"] == row["pixels_md5"]
        )
        assert [overlay["label"] for overlay in row["overlays"]] == ["cat"]


def test_load_record_crops_resolves_plain_paths_and_blocks_path_traversal(
    spark, tmp_path
):
    write_tree(
        tmp_path, {"crops/a.jpg": make_meme_png(), "outside.jpg": make_meme_png()}
    )
    path_rows = [
        (f"{tmp_path}/{name}",)
        for name in ("crops/a.jpg", "crops/b.jpg", "crops/../outside.jpg")
    ]
    records = spark.createDataFrame(path_rows, "crop_path string")
    crops = review.load_record_crops(records, crop_files=f"{tmp_path}/crops")
    assert [row.crop_state for row in crops.orderBy("crop_path").collect()] == [
        "missing",
        "ok",
        "missing",
    ]


def test_fetch_files_reads_across_parquet_files_and_row_groups(
    spark, datasets, tmp_path
):
    files = pq.read_table(dataset.location(datasets["small"], "image_files"))
    parquet_dir = tmp_path / "a b+%.parquet"
    parquet_dir.mkdir()
    pq.write_table(files[:100], parquet_dir / "0.parquet", row_group_size=7)
    pq.write_table(files[100:], parquet_dir / "1.parquet", row_group_size=150)
    expected = (
        files.to_pylist()[::3]
        + files.to_pylist()[:1] * 300
        + [{"path": "absent", "content": None}]
    )
    requested = spark.createDataFrame(
        [(row["path"], n) for n, row in enumerate(expected)], "path string, n int"
    )
    fetched = fetch_files(str(parquet_dir), requested, tasks=8)
    assert_same_rows(fetched.drop("n"), expected)
    assert (
        max(Counter(fetched.selectExpr("spark_partition_id()").collect()).values())
        < 120
    )
