"""Tests for metadata CSV handling, using Python's csv module as the reference. Malformed files are synthetic."""

import logging
import random
import re
from datetime import UTC, datetime

import pytest

from picmill.functions.text import WHITE_SPACE
from picmill.models.stand_ins import StubOcrReader
from picmill.plans import metadata as jobs
from picmill.queries import metadata as queries
from picmill.schema import STRING, struct
from picmill.sources import metadata
from picmill.sources.tables import read_csv, write_csv
from tests.support import brute_force
from tests.support.compare import assert_same_rows, read_rows
from tests.support.pictures import make_meme_png, write_tree

NULL_ROW = dict.fromkeys(["filename", "subreddit", "flair", *jobs.POST_COLUMN_TYPES])


def parse_metadata_files(dataset_dir, file_kind=None):
    files = (
        row
        for row in read_rows(dataset_dir, "metadata_files")
        if file_kind in (None, row["kind"])
    )
    return [(file["path"], *brute_force.parse_csv(file["content"])) for file in files]


def get_expected_export_rows(dataset_dir):
    return [
        NULL_ROW | row | {"source_path": path}
        for path, columns, rows in parse_metadata_files(dataset_dir, "export")
        for row in rows
        if "filename" in columns
    ]


def parse_value(text, dtype):
    if text is None or dtype == "string":
        return text
    if dtype == "bigint":
        return (
            int(text)
            if re.fullmatch(r"[+-]?\d+", text) and -(2**63) <= int(text) < 2**63
            else None
        )
    if dtype == "double":
        return (
            float(text)
            if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", text, re.I)
            else None
        )
    try:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)
    except ValueError:
        return None


def test_consolidation(spark, folder):
    assert_same_rows(
        queries.consolidate_metadata_job(spark, folder),
        get_expected_export_rows(folder),
    )


def test_union(spark, folder):
    expected = [
        NULL_ROW | row | {"subreddit_source": path.split("/")[-1].replace(".csv", "")}
        for path, _, rows in parse_metadata_files(folder, "subreddit")
        for row in rows
        if path.endswith(".csv")
    ]
    assert_same_rows(queries.union_subreddit_metadata_job(spark, folder), expected)


def test_validation(spark, folder):
    expected = []
    for path, columns, rows in parse_metadata_files(folder):
        null_count = (
            sum(row["filename"] is None for row in rows)
            if "filename" in columns
            else None
        )
        verdict = (
            "error"
            if null_count is None
            else "warning" if null_count or "subreddit" not in columns else "ok"
        )
        counts = {"data_rows": len(rows), "null_filenames": null_count}
        expected.append(
            {"path": path, "column_names": columns, "verdict": verdict, **counts}
        )
    assert_same_rows(queries.validate_metadata(spark, folder), expected)


def test_type_inference(spark, folder):
    files = parse_metadata_files(folder, "export")
    expected = []
    for name in {name for _, columns, _ in files for name in columns}:
        values = [row[name] for _, _, rows in files for row in rows if row.get(name)]
        candidate_types = (
            ("bigint", "double", "timestamp", "string") if values else ("string",)
        )
        inferred_type = next(
            dtype
            for dtype in candidate_types
            if all(parse_value(v, dtype) is not None for v in values)
        )
        counts = {
            "files": sum(name in columns for _, columns, _ in files),
            "filled_values": len(values),
        }
        expected.append({"column_name": name, "inferred_type": inferred_type, **counts})
    assert_same_rows(queries.infer_metadata_schema(spark, folder), expected)


def test_joins_ocr_text_with_metadata(spark, folder):
    posts = get_expected_export_rows(folder)
    expected = []
    for image in brute_force.images(folder):
        text = brute_force.extract_text(image["pixels"]).strip(WHITE_SPACE)
        for post in [
            post for post in posts if post["filename"] == image["filename"]
        ] or [NULL_ROW]:
            typed_post = {
                name: parse_value(post[name], dtype)
                for name, dtype in jobs.POST_COLUMN_TYPES.items()
            }
            expected.append(
                image
                | typed_post
                | {"extracted_text": text, "failed": not image["pixels"]}
            )
    assert_same_rows(queries.ocr_metadata_job(spark, folder), expected)


def generate_random_texts(tokens, count, length_limit):
    rng = random.Random(1)
    return [
        "".join(rng.choices(tokens, k=rng.randrange(length_limit)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("piece_bytes", [7, metadata.SPLIT_SIZE_BYTES])
def test_fuzzed_csv_parsing_is_independent_of_split_size(spark, tmp_path, piece_bytes):
    bodies = generate_random_texts(
        ['"', '"', ",", ",", "\n", "\r\n", "\\", " ", "é", "x"], 60, 50
    )
    csv_by_filename = {
        f"{n}.csv": f"{chr(0xFEFF) * (n % 2)}\nA,B,C\r\n{body}"
        for n, body in enumerate(bodies)
    }
    input_path = write_tree(
        tmp_path, {name: text.encode() for name, text in csv_by_filename.items()}
    )
    files_df = metadata.read_metadata_files(spark, input_path, piece_bytes=piece_bytes)
    expected = [
        row | {"path": f"file:{input_path}/{name}"}
        for name, text in csv_by_filename.items()
        for row in brute_force.parse_csv(text)[1]
    ]
    assert_same_rows(
        metadata.parse_metadata_rows(files_df).select(
            "path", *metadata.build_value_columns("abc")
        ),
        expected,
    )
    assert metadata.validate_metadata(files_df).count() == len(csv_by_filename)


def test_reads_large_file_with_long_quoted_field(spark, tmp_path):
    title = '""quoted""\n' * 50_000
    text = (
        "Filename,Title\n"
        + "".join(f"{n}.png,t\n" for n in range(6000))
        + f'last.png,"{title}"'
    )
    metadata_df = metadata.read_metadata(
        spark, write_tree(tmp_path, {"m.csv": text.encode()})
    )
    assert metadata_df.select("filename").distinct().count() == 6001
    assert metadata_df.filter("filename = 'last.png'").first().title == title.replace(
        '""', '"'
    )


def test_csv_round_trip_preserves_values(spark, tmp_path):
    tokens = [
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "NA",
        "é",
        "\0",
        chr(0xFEFF),
    ]
    values = [text or None for text in generate_random_texts(tokens, 3000, 6)]
    rows = [
        dict(zip("abc", values[start : start + 3]))
        for start in range(0, len(values), 3)
    ]
    schema = struct(a=STRING, b=STRING, c=STRING)
    write_csv(spark.createDataFrame(rows, schema), str(tmp_path / "csv"))
    assert_same_rows(read_csv(spark, str(tmp_path / "csv"), schema), rows)


def test_read_metadata_supports_inferred_and_explicit_types(spark, tmp_path):
    content = (
        b"Filename, Up Votes ,Ratio,Posted\n007,1,1,2024-01-02 03:04:05\n8,-2,0.5,\n"
    )
    input_path = write_tree(tmp_path, {"export.txt": content}) + "/export.txt"
    inferred_df = metadata.read_metadata(spark, input_path)
    assert dict(inferred_df.dtypes) == {
        "filename": "bigint",
        "up_votes": "bigint",
        "ratio": "double",
        "posted": "timestamp",
    }
    explicit_df = metadata.read_metadata(spark, input_path, {"up_votes": "bigint"})
    assert sorted(explicit_df.select("filename", "up_votes").collect()) == [
        ("007", 1),
        ("8", -2),
    ]


def test_consolidation_reports_data_quality_issues(spark, tmp_path, caplog):
    files = {
        "good.csv": b"Filename,Extra Column\na.png,1\n,2\n",
        "bad.csv": b"Subreddit\ncats\n",
    }
    with caplog.at_level(logging.WARNING, "picmill"):
        result = jobs.consolidate_metadata_job(
            spark, write_tree(tmp_path / "in", files), f"{tmp_path}/out"
        )
    assert result.facts == {
        "columns": ["source_path", "filename", "extra_column"],
        "rows": 2,
        "accepted_files": 1,
        "files_without_filename": 1,
        "files_without_subreddit": 1,
        "null_filenames": 1,
    }
    assert len(caplog.records) == 3
    assert result.reports["rejected files"].first().path.endswith("bad.csv")


def test_consolidation_skips_write_without_valid_input(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent"):
        jobs.consolidate_metadata_job(spark, f"{tmp_path}/absent", f"{tmp_path}/out")
    input_path = write_tree(tmp_path / "in", {"bad.csv": b"Subreddit\ncats\n"})
    assert (
        jobs.consolidate_metadata_job(spark, input_path, f"{tmp_path}/out").facts[
            "rows"
        ]
        == 0
    )
    assert not (tmp_path / "out").exists()


def test_extra_metadata_columns_pass_through_to_ocr_output(spark, tmp_path):
    images_path = write_tree(
        tmp_path / "images", {"cats/a.png": make_meme_png(), "cats/b.png": b"cut"}
    )
    metadata_path = write_tree(
        tmp_path / "meta", {"m.csv": b"Filename,Subreddit,Flair,Path\na.png,x,new,p\n"}
    )
    result = jobs.ocr_metadata_job(
        spark, images_path, metadata_path, f"{tmp_path}/out", StubOcrReader()
    )
    ok_row, failed_row = result.table.orderBy("filename").collect()
    assert result.facts == {"rows": 2}
    assert (ok_row.subreddit, ok_row.extracted_text) == ("cats", "dog funny cat")
    assert (ok_row.flair, ok_row.path_) == ("new", "p")
    assert (failed_row.extracted_text, failed_row.failed) == (
        "",
        True,
    ) and "unreadable" in failed_row.error
