"""Unoptimized per-pixel and per-row reference implementations of image, archive and CSV processing."""

import csv
import functools
import hashlib
import io
import json
import math
import re
import statistics
import struct
import zipfile
import zlib
from fractions import Fraction

import numpy as np

from picmill.functions.text import WHITE_SPACE
from picmill.queries.corpus import SCAN_IMAGES_SQL
from picmill.queries.dataset import DIMENSION
from picmill.schema import COLOR_STAT_NAMES, EMOTIONS
from tests.support.compare import read_rows, run_sql
from tests.support.pictures import predict


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def decode_png(content):
    """Decode an 8-bit PNG into rows of RGB tuples, or return None if the content is not a complete PNG."""
    if not content or content[:4] != b"\x89PNG" or content[-8:-4] != b"IEND":
        return None
    chunks, position = {}, 8
    while position < len(content):
        length, type_code = struct.unpack_from(">I4s", content, position)
        chunks[type_code] = (
            chunks.get(type_code, b"") + content[position + 8 : position + 8 + length]
        )
        position += length + 12
    width, height, _, color_type = struct.unpack_from(">IIBB", chunks[b"IHDR"])
    bytes_per_pixel = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}[color_type]
    stream = io.BytesIO(zlib.decompress(chunks[b"IDAT"]))
    rows = []
    prev_scanline = bytes(width * bytes_per_pixel)
    for _ in range(height):
        type_code, scanline = stream.read(1)[0], bytearray(
            stream.read(width * bytes_per_pixel)
        )
        for i in range(len(scanline) if type_code else 0):
            scanline[i] = (
                scanline[i]
                + predict(type_code, scanline, prev_scanline, i, bytes_per_pixel)
            ) % 256
        if color_type == 3:
            rows.append(
                [
                    tuple(chunks[b"PLTE"][3 * index : 3 * index + 3])
                    for index in scanline
                ]
            )
        else:
            offsets = (0, 1, 2) if bytes_per_pixel > 2 else (0, 0, 0)
            rows.append(
                list(zip(*(scanline[offset::bytes_per_pixel] for offset in offsets)))
            )
        prev_scanline = scanline
    return rows


def describe_pixels(rows):
    if rows is None:
        return {"readable": False, "width": None, "height": None, "pixels_md5": None}
    bgr_bytes = bytes(
        value for row in rows for pixel in row for value in reversed(pixel)
    )
    size = {"width": len(rows[0]), "height": len(rows)}
    return {"readable": True, **size, "pixels_md5": hashlib.md5(bgr_bytes).hexdigest()}


def runs(rows, red_values):
    for row in rows or []:
        mask = "".join("x" if pixel[0] in red_values else " " for pixel in row)
        yield from (
            row[match.start() : match.end()] for match in re.finditer("x+", mask)
        )


def tokens(rows):
    ocr_tokens = []
    for run in runs(rows, range(240, 250)):
        code_points = [256 * green + blue for _, green, blue in run]
        text = "".join(
            chr(0xFFFD if 0xD800 <= code <= 0xDFFF else code) for code in code_points
        )
        ocr_tokens.append(
            {
                "text": text,
                "conf": statistics.fmean((red - 239) / 10 for red, _, _ in run),
            }
        )
    return ocr_tokens


def extract_text(rows):
    return " ".join(token["text"] for token in tokens(rows))


def objects(rows):
    points_by_color = {}
    for y, row in enumerate(rows or []):
        for x, pixel in enumerate(row):
            if pixel[0] == 254:
                points_by_color.setdefault(pixel, []).append((x, y))
    detections = []
    for (_, green, blue), points in points_by_color.items():
        xs, ys = zip(*points)
        conf = len(points) / ((max(xs) - min(xs) + 1) * (max(ys) - min(ys) + 1))
        if conf > 0.25:
            detections.append(
                (
                    -conf,
                    green,
                    blue,
                    [min(xs) - 2, min(ys) - 2, max(xs) + 3, max(ys) + 3],
                )
            )
    return [
        {"conf": -conf, "class_index": green, "bbox": bbox}
        for conf, green, _, bbox in sorted(detections)
    ]


@functools.cache
def hsv(pixel):
    red, green, blue = pixel
    value = max(pixel)
    chroma = max(pixel) - min(pixel)
    if chroma == 0:
        return 0, 0, value
    sectors = {
        blue: (240, red - green),
        green: (120, blue - red),
        red: (0, green - blue),
    }
    hue_offset, difference = sectors[value]
    hue_degrees = (hue_offset + Fraction(60 * difference, chroma)) % 360
    half = Fraction(1, 2)
    return (
        math.floor(hue_degrees / 2 + half) % 180,
        math.floor(Fraction(255 * chroma, value) + half),
        value,
    )


def colors(rows):
    pixels = [pixel for row in rows for pixel in row]
    hsv_pixels = [hsv(pixel) for pixel in pixels]
    stats = [
        *np.mean(pixels, axis=0),
        *np.std(pixels, axis=0),
        *np.mean(hsv_pixels, axis=0),
    ]
    return dict(zip(COLOR_STAT_NAMES, map(float, stats)))


def compute_color_layout(rows, grid_size):
    def split_axis(length):
        bounds = [i * length // grid_size for i in range(grid_size + 1)]
        return [
            slice(start, max(end, start + 1)) for start, end in zip(bounds, bounds[1:])
        ]

    pixels = np.array(rows) - 127.5
    means = [
        pixels[y, x].mean(axis=(0, 1))
        for y in split_axis(len(rows))
        for x in split_axis(len(rows[0]))
    ]
    return (np.ravel(means) / np.linalg.norm(means)).tolist()


def emotions(rows):
    face = next(runs(rows, [252]), None)
    if face is None or len(face) != 7:
        return {
            "emotion_scores": None,
            "dominant_emotion": None,
            "fer_error": face and True,
        }
    scores = [green / 100 for _, green, _ in face]
    dominant = EMOTIONS[scores.index(max(scores))]
    return {"emotion_scores": scores, "dominant_emotion": dominant, "fer_error": None}


@functools.cache
def images(folder):
    """Return the scanned image records, each with its decoded ``pixels``."""
    content_by_path = {
        row["path"]: row["content"] for row in read_rows(folder, "image_files")
    }
    scanned_images = run_sql(folder, SCAN_IMAGES_SQL).to_pylist()
    return [
        image | {"pixels": decode_png(content_by_path[image["path"]])}
        for image in scanned_images
    ]


@functools.cache
def _load_word_vectors(folder):
    vectors = {
        row["word"]: np.array(row["vector"], float)
        for row in read_rows(folder, "word_vectors")
    }
    return {
        word: v
        for word, v in vectors.items()
        if len(v) == DIMENSION and np.isfinite(v).all()
    }


def embed(folder, text):
    vector_sum = np.zeros(DIMENSION)
    for word in re.split(f"[{WHITE_SPACE}]", (text or "").lower()):
        vector_sum += _load_word_vectors(folder).get(word, 0)
    return (vector_sum / (np.linalg.norm(vector_sum) or 1)).tolist()


@functools.cache
def extracted_records(folder):
    """Return all expected records with every column the extraction jobs produce."""
    labels = {
        row["class_index"]: row["label"] for row in read_rows(folder, "object_classes")
    }
    null_fields = dict.fromkeys(
        ["label", "conf", "bbox", "crop_path", *COLOR_STAT_NAMES]
    ) | emotions(None)
    records = []
    for image in images(folder):
        pixels = image["pixels"]
        image_fields = image | {
            "ocr_global_text": extract_text(pixels),
            "failed": pixels is None,
        }
        *_, parent, filename = ("/" + image["local_path"]).split("/")
        prefix = (
            f"/data/output/crops/{parent or 'unknown'}/{filename.rpartition('.')[0]}"
        )
        detections = objects(pixels)
        for detection_id, detection in enumerate(detections):
            x1, y1, x2, y2 = (max(0, coord) for coord in detection["bbox"])
            crop = [row[x1:x2] for row in pixels[y1:y2]]
            fields = {
                "detection_id": detection_id,
                "label": labels.get(
                    detection["class_index"], str(detection["class_index"])
                ),
                "crop_path": f"{prefix}__det_{detection_id}.jpg",
                "status": "ok",
                "ocr_text": extract_text(crop),
            }
            records.append(
                image_fields
                | detection
                | fields
                | colors(crop)
                | emotions(crop)
                | describe_pixels(crop)
            )
        if not detections:
            status = "cpu" if pixels else "yolo_error"
            records.append(
                image_fields
                | null_fields
                | {"detection_id": -1, "status": status, "ocr_text": ""}
            )
    return records


def parse_json_objects(text):
    """Return (index, object) pairs for the objects in a JSON array."""
    try:
        parsed = json.loads(text or "")
    except ValueError:
        return []
    elements = parsed if isinstance(parsed, list) else []
    return [
        (index, element)
        for index, element in enumerate(elements)
        if isinstance(element, dict)
    ]


def get_typed_field(record, name, field_type=str):
    value = record.get(name)
    return (
        value
        if type(value) is field_type and (field_type is not int or abs(value) < 2**31)
        else None
    )


def _unzip(content):
    """Return a ZIP archive's file contents by name, or an empty dict if it is truncated or corrupt."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        files = {
            info.filename: archive.read(info)
            for info in archive.infolist()
            if not info.is_dir()
        }
    except zipfile.BadZipFile:
        return {}
    return files if content[-22:-18] == b"PK\x05\x06" else {}


def read_archive_files(folder):
    records = []
    for archive in read_rows(folder, "image_archives"):
        entries = _unzip(archive["content"])
        is_loose = not any(entry.endswith(".zip") for entry in entries)
        for entry, content in entries.items():
            *_, parent, filename = ("/" + entry).split("/")
            files, subreddit = {}, parent or "unknown"
            if entry.endswith(".zip"):
                files, subreddit = _unzip(content), filename[:-4]
            elif is_loose and re.search(r"\.(jpe?g|png)$", filename.lower()):
                files = {filename: content}
            source_fields = {
                "archive_name": archive["archive_name"],
                "entry": entry,
                "subreddit": subreddit,
            }
            for member, data in files.items():
                digest = {
                    "size_bytes": len(data),
                    "content_md5": hashlib.md5(data).hexdigest(),
                }
                records.append(
                    source_fields
                    | digest
                    | {"member": member, "content": data, "is_loose": is_loose}
                )
    return records


def parse_csv(text):
    """Return the normalized column names and one dict per data row."""
    reader = csv.reader(io.StringIO(text.removeprefix(chr(0xFEFF)), newline=""))
    header, *rows = [line for line in reader if line] or [[]]
    columns = [name.lower().strip(WHITE_SPACE).replace(" ", "_") for name in header]
    padded_rows = (row + [""] * len(columns) for row in rows)
    return columns, [
        {name: row[columns.index(name)] or None for name in columns}
        for row in padded_rows
    ]
