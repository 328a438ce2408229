"""A small dataset of edge-case rows.

All data is synthetic, including the deliberately corrupted images, archives,
CSV and JSON, and the error messages.
"""

import json
import zipfile
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from picmill.imaging import png
from picmill.queries.dataset import DIMENSION, IMAGE_ROOT, TABLES, location
from picmill.schema import EMOTIONS
from tests.support.pictures import (
    make_canvas,
    make_meme_png,
    paint_face,
    paint_object,
    paint_text,
    make_png,
    make_zip,
)

NAN, INF = float("nan"), float("inf")
NO_BREAK_SPACE = chr(0xA0)
BYTE_ORDER_MARK = chr(0xFEFF)
START = datetime(2024, 3, 9, 23, 30, tzinfo=UTC)
OOM_MESSAGE = "CUDA out of memory. Tried to allocate 2 GiB"


def vector(seed, scale=1.0, length=DIMENSION):
    return (np.random.default_rng(seed).normal(size=length).round(3) * scale).tolist()


def _make_image_path(name):
    return name if name.startswith("file:") else f"{IMAGE_ROOT}/{name}"


def _make_crowded_image():
    image = make_canvas(60, 40, seed=5)
    paint_object(image, (0, 0, 12, 9), 0)
    paint_object(image, (50, 30, 60, 40), 200)
    paint_object(image, (20, 2, 32, 12), 0, shade=7)
    image[20, 20] = image[21, 23] = (254, 3, 0)
    paint_face(image, 1, 1, [40, 0, 0, 40, 10, 5, 5])
    paint_face(image, 1, 4, [0, 0, 0, 99, 0, 0, 0])
    paint_face(image, 22, 4, [10, 20, 70])
    paint_text(image, 28, 8, "person cut at the edge", red=240)
    paint_text(image, 52, 35, " ")
    paint_text(image, 57, 15, "end")
    return paint_text(image, 0, 16, f"{chr(0xD800)}CAT{NO_BREAK_SPACE}Élan")


def _make_image_files():
    grayscale = np.arange(12, dtype=np.uint8).reshape(3, 4, 1)
    files = {
        "cats/a.jpg": make_meme_png(1),
        "cats/a.png": png.encode(
            paint_text(paint_object(make_canvas(), (2, 2, 12, 9), 2), 3, 4, "cat")
        ),
        "cats/crowded.jpeg": make_png(
            _make_crowded_image(), 2, filters=(4, 3, 2, 1, 0)
        ),
        "cats/old/a.jpg": make_meme_png(2, " padded\t"),
        "cats/LOUD.JPG": make_meme_png(3),
        "cats/.hidden.png": make_meme_png(4),
        "cats/_draft.png": make_meme_png(4),
        "cats/empty.png": b"",
        "cats/cut.png": make_meme_png(5)[:-6],
        "cats/page.jpg": b"<html>not found</html>",
        "cats/.png": make_meme_png(4),
        "cats_fil (1)/a.jpg": make_meme_png(6),
        " (1)/dogs_fil/b%20c+d, e.png": make_png(grayscale, 0),
        " (2)/lost.png": png.encode(paint_text(make_canvas(), 0, 0, " \t")),
        " ../up.png": make_meme_png(7),
        "007/large.png": png.encode(
            paint_object(np.zeros((210, 200, 3), np.uint8), (9, 9, 30, 30), 0)
        ),
        "007/huge.png": png.encode(np.zeros((501, 500, 3), np.uint8)),
        "quillowispse_fil/x.png": png.encode(np.full((1, 1, 3), 254, np.uint8)),
        "a=b %41 [x]/y.png": make_meme_png(8),
        "notes/readme.txt": b"no pictures here",
        "deep/er/z.png": make_meme_png(9),
        "root.png": make_meme_png(10),
        "file:///data/inbox/a.jpg": make_meme_png(11),
    }
    timestamps = (START + timedelta(hours=7 * index) for index in range(len(files)))
    return [
        {
            "path": _make_image_path(name),
            "modified_at": modified_at,
            "size_bytes": 1 + len(data),
            "content": data,
        }
        for (name, data), modified_at in zip(files.items(), timestamps)
    ]


def _make_image_archives():
    owls_zip = make_zip(
        ("1.png", b"old"),
        ("sub/", b""),
        ("sub/2.txt", b"x"),
        ("1.png", make_meme_png(1)),
    )
    traversal_zip = make_zip(
        ("../out.png", make_meme_png(2)),
        ("/abs.png", make_meme_png(2)),
        ("fine.PNG", make_meme_png(3)),
    )
    zip_to_corrupt = make_zip(
        ("ok.png", make_meme_png(4)),
        ("bad.png", b"A" * 50),
        compression=zipfile.ZIP_STORED,
    )
    stored_zip = make_zip(
        ("bats.zip", owls_zip), ("tail.txt", b"z" * 99), compression=zipfile.ZIP_STORED
    )
    archives = {
        "a.zip": make_zip(
            ("owls/1.png", make_meme_png(5)),
            ("x/cats/n.JPG", make_meme_png(6)),
            ("top.jpeg", b"junk"),
        ),
        "b.zip": make_zip(
            ("set/owls.zip", owls_zip),
            ("cats.zip", owls_zip),
            ("ignored/3.png", make_meme_png(7)),
        ),
        "c.zip": make_zip(
            ("owls.zip", traversal_zip),
            ("deep.zip", traversal_zip),
            ("cut.zip", owls_zip[:-9]),
        ),
        "d.zip": make_zip(
            ("mixed.zip", zip_to_corrupt.replace(b"A" * 50, b"B" * 50)),
            (".zip", owls_zip),
        ),
        "e.zip": make_zip(
            ("p/frogs/f.png", make_meme_png(8)),
            ("q/frogs/f.png", make_meme_png(9)[:70]),
            ("i.ZIP", owls_zip),
        ),
        "cut.zip": make_zip(("bats.zip", owls_zip))[:-30],
        "cut_after_inner.zip": stored_zip[:-160],
        "empty.zip": make_zip(),
        "nothing.zip": b"",
    }
    return [
        {"archive_name": name, "content": content} for name, content in archives.items()
    ]


def _make_metadata_files():
    exports = [
        "Filename,Subreddit,Post Title,Score,Upvote Ratio,Num Comments,Created UTC\n"
        'a.jpg,cats,"two\nlines, ""quoted""",12,0.5,3,2024-01-02 03:04:05\n'
        'a.jpg,cats,"two\nlines, ""quoted""",12,0.5,3,2024-01-02 03:04:05\n\n'
        'a.png,cats, c:\\dir\\ ,1.2k,.5e1,"1,024",2024-02-30 00:00:00\n'
        ',cats,NA, 7,NaN,99999999999999999999,2024-01-02T03:04:05\nshort.png\n""\n'
        'root.png,,5" nail,+4,1.,-0,2024-12-31 23:59:59,surplus',
        f"{BYTE_ORDER_MARK}\r\n SCORE , filename ,Score,Path,,My.`Flair`\r\n"
        '5,crowded.jpeg,6,p,q,"cr\r\nlf"\r\n\r\n"7"x,cut.png,8,#,\\, \r\n',
        "Subreddit,Score,Never Filled\ncats,3,\n",
        "Filename,Subreddit",
        "",
    ]
    by_subreddit = {
        "007.csv": "Flair,Filename\n007,large.png\n007,large.png\n",
        "a.csv.csv": 'Post Title\n"no file name"\n"never closed\n',
        "header.csv": "Filename\n",
        "skipped.txt": "Filename\nx.png\n",
    }
    files = [(f"export/{n}.csv", "export", text) for n, text in enumerate(exports)]
    files += [(name, "subreddit", text) for name, text in by_subreddit.items()]
    return [
        {"path": f"file:/meta/{name}", "kind": kind, "content": text}
        for name, kind, text in files
    ]


def _make_post_metadata():
    def make_snapshot(post_id, filename, score, scraped_hours, created_hours=0):
        created_at = (
            None if created_hours is None else START + timedelta(hours=created_hours)
        )
        timestamps = {
            "created_at": created_at,
            "scraped_at": START + timedelta(hours=scraped_hours),
        }
        return {
            "post_id": post_id,
            "filename": filename,
            "score": score,
            "post_title": "t",
            **timestamps,
        }

    return [
        *[make_snapshot(1, "a.jpg", 1000, 72)] * 2,
        make_snapshot(1, "a.jpg", 5, -72),
        make_snapshot(2, "a.jpg", 7, 72.001, 30),
        make_snapshot(3, "a.png", 2000, 1),
        make_snapshot(3, "a.png", None, 2),
        make_snapshot(4, f"{NO_BREAK_SPACE}CROWDED.jpeg ", 3, 3, None),
        make_snapshot(5, None, -4, 4, -500_000),
        make_snapshot(-6, "root.png", 999, 150, 40),
        *(make_snapshot(2**40 + n, f"{n}.png", 90 * n, n, 3 * n) for n in range(16)),
    ]


def _make_detector_calls():
    def make_box(x1=1.9, y1=-0.7, x2=30.2, y2=12.0, conf=0.9, class_index=1):
        return {
            "x1": x1,
            "y1": y1,
            "x2": x2,
            "y2": y2,
            "conf": conf,
            "class_index": class_index,
        }

    def make_call(path, attempt=1, error=None, boxes=None, device="gpu", width=20):
        called_at = START + timedelta(hours=len(path) * attempt)
        metadata = {"width": width, "height": 10, "called_at": called_at}
        return {
            "path": path,
            "attempt": attempt,
            "device": device,
            "error": error,
            "boxes": boxes,
            **metadata,
        }

    conf_cases = [make_box(conf=conf) for conf in (0.25, None, NAN, 0.35, 0.35, INF)]
    coord_cases = [
        make_box(x1=value)
        for value in (None, NAN, -INF, 3e9, -1e300, 19.5, 20.0, 31.0, 2147483647.5)
    ]
    class_cases = [make_box(class_index=index) for index in (None, 999, -1)]
    return [
        *[
            make_call(
                "many",
                boxes=[
                    *conf_cases,
                    None,
                    *coord_cases,
                    *class_cases,
                    make_box(x2=0.9, x1=-5.0),
                ],
            )
        ]
        * 2,
        make_call("many", 2, boxes=[make_box()]),
        make_call("none", boxes=[], device="cpu"),
        make_call("null boxes"),
        make_call("no size", boxes=[make_box()], width=None, device="tpu"),
        make_call("unloaded", error="yolo_model_not_loaded"),
        make_call("other", error="cuda out of memory", boxes=[make_box()]),
        make_call("other", 2, error="ignored"),
        make_call("blank", error=""),
        make_call("no retry", error=OOM_MESSAGE),
        make_call("no retry", 3, boxes=[make_box()]),
        make_call("retried", error=OOM_MESSAGE),
        make_call("retried", 2, boxes=[make_box()], device="cpu"),
        make_call("failed twice", error=OOM_MESSAGE),
        make_call("failed twice", 2, error="no memory either", device="cpu"),
        make_call("only a retry", 2, boxes=[make_box()]),
    ]


def _make_json_list_rows(column):
    valid_record = {
        "detection_id": 0,
        "label": "cat",
        "conf": 0.5,
        "bbox": [1, 2, 3, 4],
        "crop_path": "/crops/shared.jpg",
        "status": "ok",
        "r_mean": 7,
        "emotions": {"anger": 0.25, "happiness": 1, "fear": "high"},
        "ocr_text": 'é\t"q" 🙃',
        "ocr_global_text": NO_BREAK_SPACE,
        "embedding": [0.1, None, 3, -1e-07],
        "extra": {"nested": [1, True]},
    }
    mistyped_record = {
        "bbox": [1, "two", 3, 4],
        "conf": "NaN",
        "detection_id": "3",
        "embedding": {"a": [1]},
        "emotions": [0.5],
        "error": ["list"],
        "fer_error": "true",
        "label": 5,
        "status": True,
        "subreddit": 7,
        "v_mean": 2.5,
    }
    payloads = {
        "cats/a.jpg": [
            valid_record,
            valid_record,
            {"detection_id": 1, "crop_path": "/crops/cut.jpg", "label": ""},
        ],
        "cats/a.png": [
            1,
            None,
            {"label": "dog", "subreddit": "own"},
            '{"label": "x"}',
            [valid_record],
            {},
        ],
        "cats/crowded.jpeg": [
            mistyped_record,
            {"detection_id": 2**31, "status": "oom"},
        ],
        "cats/LOUD.JPG": [
            {"crop_path": "/crops/lost.jpg", "detection_id": 1.5, "fer_error": True}
        ],
        "cats/cut.png": [
            {"status": "stage_a_error", "error": "", "crop_path": "/crops/blank.jpg"}
        ],
        "gone/1.png": [{"label": "person", "status": "yolo_error"}, None],
        "gone/2.png": [{}],
        "root.png": [{"detection_id": -1, "status": "cpu"}],
        "007/large.png": valid_record,
        "007/huge.png": [],
        "gone/3.png": [[], "x"],
    }
    payloads = {name: json.dumps(value) for name, value in payloads.items()}
    malformed = [
        None,
        "",
        NO_BREAK_SPACE,
        "null",
        '"[]"',
        '[{"label": "cu',
        "[{}] x",
        "[{}],[{}]",
    ]
    malformed += [
        "[{'label': 'x'}]",
        '[{}],"more":1',
        '[{"label": "bad \\q"}, 1]',
        '[{"conf": 01}]',
    ]
    payloads |= {
        f"plain/{index}.png": payload for index, payload in enumerate(malformed)
    }
    subreddits = {"root.png": "", "gone/2.png": None, "gone/1.png": "x" * 300}
    return [
        {
            "path": _make_image_path(name),
            "subreddit": subreddits.get(name, name.split("/")[0]),
            "filename": name.split("/")[-1],
            column: payload,
        }
        for name, payload in payloads.items()
    ]


def _make_crop_files():
    files = {
        "shared": png.encode(
            paint_text(paint_text(make_canvas(), 0, 0, "Dog"), 5, 9, "dog cat")
        ),
        "blank": png.encode(paint_text(make_canvas(), 0, 0, " ")),
        "cut": make_meme_png()[:99],
        "orphan": png.encode(make_canvas()),
    }
    return [
        {"crop_path": f"/crops/{name}.jpg", "content": data}
        for name, data in files.items()
    ]


def _make_feature_records():
    def make_record(name, detection_id, **fields):
        keys = {
            "path": _make_image_path(name),
            "subreddit": name.split("/")[0],
            "filename": name.split("/")[-1],
        }
        return {**keys, "detection_id": detection_id, **fields}

    face = {"emotions": dict.fromkeys(EMOTIONS, 0.125), "dominant_emotion": "happiness"}
    detection = {
        "label": "person",
        "crop_path": "/crops/p.jpg",
        "bbox": [5, 3, 1, 9],
        "s_mean": 9.5,
    }
    invalid_embeddings = [[], [0.0] * DIMENSION, [-0.0, None], vector(1, length=128)]
    invalid_embeddings += [[value, *vector(1)[1:]] for value in (NAN, INF, None)]
    return [
        make_record(
            "cats/a.jpg",
            0,
            conf=0.4205,
            ocr_text="🙃" * 60,
            embedding=vector(0),
            **detection,
            **face,
        ),
        make_record(
            "cats/a.jpg",
            1,
            conf=NAN,
            ocr_text=f" {NO_BREAK_SPACE}\n",
            h_mean=NAN,
            **detection,
        ),
        make_record(
            "cats/a.jpg",
            2,
            label="cat",
            conf=1.0005,
            bbox=[-(2**31), -(2**31), 2**31 - 1, 0],
        ),
        make_record(
            "cats/a.jpg",
            None,
            subreddit=None,
            error="",
            embedding=vector(0),
            ocr_text=' "a",\r\nb ',
        ),
        make_record(
            "cats/a.png",
            0,
            label="cat",
            conf=0.25,
            bbox=[1, None, 3, 4],
            embedding=vector(0, 4),
        ),
        make_record(
            "cats/a.png",
            1,
            label="<<NA>>",
            bbox=[1, 2, 3],
            dominant_emotion="boredom",
            v_mean=INF,
        ),
        make_record(
            "cats/a.png",
            2,
            label="person",
            emotions={"fear": NAN},
            dominant_emotion="fear",
        ),
        make_record(
            "007/opposed.png",
            0,
            embedding=vector(2),
            error="failed",
            yolo_error="retried",
        ),
        make_record(
            "007/opposed.png",
            1,
            embedding=vector(2, -1),
            ocr_global_text="\x1c",
            status="ok",
        ),
        make_record(
            "Plimbugs/p.png",
            -1,
            ocr_global_text=f"CAT{NO_BREAK_SPACE}dog  élan cat,",
            status="OK",
        ),
        make_record(
            "plimbugs/p.png", -1, ocr_global_text="up down", label="person", ocr_text=""
        ),
        make_record(
            "root.png", -2, subreddit="", ocr_text=" ", ocr_global_text="short broken"
        ),
        *(
            make_record("plain/broken.png", n, embedding=values)
            for n, values in enumerate(invalid_embeddings)
        ),
        *(
            make_record(
                f"plain/{n}.png",
                0,
                conf=n / 16,
                v_mean=3.0 * n,
                embedding=vector(10 + n % 13),
                **detection,
            )
            for n in range(16)
        ),
    ]


def _make_word_vectors():
    word_vectors = {
        word: vector(seed)
        for seed, word in enumerate(["person", "cat", "dog", "élan", "up"])
    }
    word_vectors |= {
        "down": vector(4, -1),
        "short": [1.0],
        "broken": [NAN, *vector(5)[1:]],
    }
    return [{"word": word, "vector": values} for word, values in word_vectors.items()]


def _make_image_embeddings():
    invalid = [
        None,
        [],
        [0.0] * 512,
        vector(1, length=128),
        [NAN, *vector(1, length=511)],
    ]
    valid = [vector(n % 9, scale=1 + n, length=512) for n in range(13)]
    return [
        {"path": _make_image_path(f"plain/{n}.png"), "embedding": values}
        for n, values in enumerate(invalid + valid)
    ]


def _write_tables(folder, tables):
    for name, schema in TABLES.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, location(folder, name))
    return str(folder)


def write_edge_case_dataset(folder):
    query_texts = [
        "person",
        " PERSON\t",
        None,
        "",
        "unlisted",
        "up down",
        "dog dog cat",
    ]
    tables = {
        "image_files": _make_image_files(),
        "image_archives": _make_image_archives(),
        "metadata_files": _make_metadata_files(),
        "post_metadata": _make_post_metadata(),
        "detector_calls": _make_detector_calls(),
        "stage_a_raw": _make_json_list_rows("stage_a_json"),
        "crop_files": _make_crop_files(),
        "features_raw": _make_json_list_rows("features_json"),
        "feature_records": _make_feature_records(),
        "object_classes": [
            {"class_index": n, "label": s}
            for n, s in enumerate(["person", "cat", "dog"])
        ],
        "word_vectors": _make_word_vectors(),
        "search_queries": [
            {"query_id": n, "query_text": text} for n, text in enumerate(query_texts)
        ],
        "picture_vectors": _make_image_embeddings(),
        "vision_weights": [
            {"input_index": n, "vector": vector(n, length=512)} for n in range(147)
        ],
        "sentiment_lexicon": [
            {"word": word, "valence": n} for word, n in (("CAT", 3), ("dog", None))
        ],
    }
    return _write_tables(folder, tables)


def write_empty_dataset(folder):
    return _write_tables(folder, {})
