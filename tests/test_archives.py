"""Tests for extracting, validating and ingesting zip archives. The corrupt zips are synthetic."""

import hashlib
import os
import zipfile

import numpy as np
import pytest

from picmill.plans import image_tree
from picmill.plans.image_tree import ingest_archives_job
from picmill.queries import corpus
from picmill.queries.dataset import IMAGE_ROOT
from picmill.sources import archives
from tests.support import brute_force
from tests.support.compare import assert_same_rows, read_rows, collect_rows
from tests.support.java_images import decode_jpeg
from tests.support.pictures import make_meme_png, read_tree, write_tree, make_zip


def write_archive_files(folder, root):
    archive_rows = read_rows(folder, "image_archives")
    return write_tree(
        root, {row["archive_name"]: row["content"] for row in archive_rows}
    )


def test_expand_archives(spark, folder):
    assert_same_rows(
        corpus.expand_archives(spark, folder), brute_force.read_archive_files(folder)
    )


@pytest.mark.parametrize("name", ["small", "odd"])
@pytest.mark.parametrize("split_bytes", [300, archives.SPLIT_BYTES])
def test_extracted_files_are_independent_of_split_size(
    spark, datasets, tmp_path, name, split_bytes
):
    splits = archives.read_archives(
        spark, write_archive_files(datasets[name], tmp_path), split_bytes
    )
    files_df = archives.expand_archives(splits).files.drop("split_start")
    assert "content" in files_df.columns
    assert_same_rows(files_df, brute_force.read_archive_files(datasets[name]))


def test_reads_archive_larger_than_2_gib(spark, tmp_path):
    with open(tmp_path / "big.zip", "wb") as file, zipfile.ZipFile(
        file, "w"
    ) as archive:
        archive.writestr("cats/first.png", make_meme_png(1))
        # Seek between entries to create a sparse file that is large without using the disk space.
        archive.start_dir = file.seek(2**31 + 5, os.SEEK_CUR)
        archive.writestr("dogs/last.png", make_meme_png(2))
    files_df = archives.expand_archives(
        archives.read_archives(spark, str(tmp_path / "big.zip"))
    ).files
    actual = (
        files_df.select("archive_name", "subreddit", "content")
        .orderBy("subreddit")
        .collect()
    )
    assert actual == [
        ("big.zip", "cats", make_meme_png(1)),
        ("big.zip", "dogs", make_meme_png(2)),
    ]


@pytest.mark.parametrize(
    "method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2]
)
def test_corrupt_archive_reports_error_instead_of_returning_wrong_bytes(method):
    def read_members(content):
        return list(
            archives.iter_members(
                {"content": content, "split_start": 0, "split_end": len(content)}
            )
        )

    inner_zip = make_zip(("a.png", b"picture " * 9), compression=method)
    outer_zip = make_zip(("cats.zip", inner_zip), compression=method)
    for offset in range(len(outer_zip)):
        assert any(member.problem for member in read_members(outer_zip[:offset]))
        for mask in (1, 128, 255):
            corrupted = (
                outer_zip[:offset]
                + bytes([outer_zip[offset] ^ mask])
                + outer_zip[offset + 1 :]
            )
            assert all(
                member.problem or member.content == b"picture " * 9
                for member in read_members(corrupted)
            )


def test_decode_archive_images(spark, folder):
    result = {
        tuple(row.values())[:3]: row
        for row in collect_rows(corpus.decode_archive_images(spark, folder))
    }
    files = brute_force.read_archive_files(folder)
    files = [
        file
        for file in files
        if file["member"].lower().endswith((".jpg", ".jpeg", ".png"))
    ]
    assert len(result) == len(files)
    for file in files:
        row, content = (
            result[file["archive_name"], file["entry"], file["member"]],
            file["content"],
        )
        is_jpeg = content.startswith(b"\xff\xd8")
        assert row["image_format"] == (
            "jpeg" if is_jpeg else "png" if content[1:4] == b"PNG" else None
        )
        pixels = brute_force.decode_png(content)
        if is_jpeg and content.endswith(b"\xff\xd9"):
            pixels = decode_jpeg(spark, content)
        stats = [
            row[name] for name in ("height", "width", "r_mean", "g_mean", "b_mean")
        ]
        assert row["readable"] == (pixels is not None)
        if pixels is None:
            assert stats == [None] * 5
        else:
            assert tuple(stats[:2]) == np.shape(pixels)[:2]
            assert stats[2:] == pytest.approx(
                np.mean(pixels, axis=(0, 1)), abs=0.7 if is_jpeg else 1e-9
            )


def test_ingest_query(spark, folder):
    existing_dirs = {
        row["path"].rpartition("/")[0] for row in read_rows(folder, "image_files")
    }
    first_zip_by_subreddit, expected = {}, {}
    for file in sorted(
        brute_force.read_archive_files(folder),
        key=lambda f: (f["archive_name"], f["entry"]),
    ):
        entry_key = (file["archive_name"], file["entry"])
        target = f"{file['subreddit']}/{file['member']}"
        should_ingest = file["is_loose"] or (
            first_zip_by_subreddit.setdefault(file["subreddit"], entry_key) == entry_key
            and f"{IMAGE_ROOT}/{file['subreddit']}" not in existing_dirs
        )
        if should_ingest and not {"", ".", ".."} & set(target.split("/")):
            expected[target] = file | {"target_path": f"{IMAGE_ROOT}/{target}"}
    assert_same_rows(corpus.ingest_archives_job(spark, folder), list(expected.values()))


def test_ingest_writes_files_and_is_idempotent(spark, datasets, tmp_path):
    archive_dir = write_archive_files(datasets["odd"], tmp_path / "zips")
    output_dir = write_tree(
        tmp_path / "tree", {"cats/.keep": b"", "frogs/f.png": b"outdated"}
    )

    first_run = ingest_archives_job(spark, archive_dir, output_dir)
    expected = {
        "cats/.keep": b"",
        "cats/n.JPG": make_meme_png(6),
        "deep/fine.PNG": make_meme_png(3),
        "frogs/f.png": make_meme_png(9)[:70],
        "owls/1.png": make_meme_png(1),
        "owls/sub/2.txt": b"x",
        "unknown/top.jpeg": b"junk",
    }
    assert read_tree(tmp_path / "tree") == expected
    assert sorted(os.listdir(tmp_path)) == ["tree", "tree.journal", "zips"]
    assert first_run.facts["files_written"] == 6
    assert {
        row.subreddit for row in first_run.reports["skipped subreddits"].collect()
    } == {"cats", "owls"}
    unreadable = {
        (row.archive_name, row.entry)
        for row in first_run.reports["unreadable archives"].collect()
    }
    assert unreadable == {
        ("c.zip", "cut.zip"),
        ("d.zip", "mixed.zip"),
        ("cut.zip", None),
        ("cut_after_inner.zip", None),
    }
    assert (
        first_run.reports["images per subreddit"].filter("is_total").first().images == 5
    )

    second_run = ingest_archives_job(spark, archive_dir, output_dir)
    assert second_run.facts["files_written"] == 0
    assert read_tree(tmp_path / "tree") == expected


def test_interrupted_ingest_resumes_on_rerun(spark, tmp_path):
    owls_zip = make_zip(("1.png", make_meme_png(1)), ("more/2.png", make_meme_png(2)))
    archive_dir = write_tree(
        tmp_path / "zips", {"d.zip": make_zip(("owls.zip", owls_zip))}
    )
    output_dir = tmp_path / "tree"
    original_write = image_tree._write_planned

    def interrupt_after_first_file(location, plan_df, folder):
        original_write(location, plan_df.filter("member = '1.png'"), folder)
        raise KeyboardInterrupt

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(image_tree, "_write_planned", interrupt_after_first_file)
        ingest_archives_job(spark, archive_dir, str(output_dir))
    assert list(read_tree(output_dir)) == ["owls/1.png"]

    ingest_archives_job(spark, archive_dir, str(output_dir))
    assert read_tree(output_dir) == {
        "owls/1.png": make_meme_png(1),
        "owls/more/2.png": make_meme_png(2),
    }
    assert ingest_archives_job(spark, archive_dir, str(output_dir)).table.isEmpty()


def test_ingest_reports_unwritable_paths_and_writes_remaining_files(spark, tmp_path):
    unwritable = ["x" * 300 + ".png", "y" * 300 + "/a.png", "1.png/below.png"]
    owls_zip = make_zip(
        ("1.png", make_meme_png(1)),
        *((name, make_meme_png()) for name in unwritable),
        ("2.png", make_meme_png(2)),
    )
    archive_dir = write_tree(
        tmp_path / "zips", {"d.zip": make_zip(("owls.zip", owls_zip))}
    )
    result = ingest_archives_job(spark, archive_dir, f"{tmp_path}/tree")
    assert read_tree(tmp_path / "tree") == {
        "owls/1.png": make_meme_png(1),
        "owls/2.png": make_meme_png(2),
    }
    assert result.facts["files_written"] == result.table.count() == 2
    reported = {row.target for row in result.reports["unwritable files"].collect()}
    assert reported == {f"owls/{name}" for name in unwritable}


def test_member_over_1_gib_is_listed_without_content_and_others_are_extracted(
    spark, tmp_path
):
    checksum = hashlib.md5()
    with zipfile.ZipFile(
        tmp_path / "owls", "w", zipfile.ZIP_DEFLATED, compresslevel=1
    ) as inner_zip:
        inner_zip.writestr("a.png", make_meme_png(1))
        with inner_zip.open("b.mp4", "w") as video:
            for _ in range(1025):
                video.write(bytes(2**20))
                checksum.update(bytes(2**20))
        inner_zip.writestr("c.png", make_meme_png(2))
    outer_zip = make_zip(("owls.zip", (tmp_path / "owls").read_bytes()))
    archive_dir = write_tree(tmp_path / "zips", {"d.zip": outer_zip})
    files_df = archives.expand_archives(
        archives.read_archives(spark, archive_dir)
    ).files
    first, video, last = (
        files_df.orderBy("member")
        .select("content", "size_bytes", "content_md5")
        .collect()
    )
    assert (first.content, last.content) == (make_meme_png(1), make_meme_png(2))
    assert video == (None, 1025 * 2**20, checksum.hexdigest())
