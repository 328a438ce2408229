"""End-to-end CLI tests, from archive ingestion to search."""

import json

import pytest

from picmill import cli
from picmill.queries.dataset import location
from tests.support.pictures import make_meme_png, write_tree, make_zip


@pytest.fixture
def picmill(spark, monkeypatch, capsys):
    """Run a CLI command in the test SparkSession and return its exit code and parsed JSON lines."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run(command):
        exit_code = cli.main(command.split())
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run


@pytest.fixture
def models(datasets):
    vectors_path, classes_path = (
        location(datasets["odd"], name) for name in ("word_vectors", "object_classes")
    )
    return f"--stand-ins --word-vectors {vectors_path} --classes {classes_path}"


def test_end_to_end_from_ingest_to_search(picmill, models, tmp_path):
    cats_zip = make_zip(
        ("a.png", make_meme_png(1)), ("b.png", make_meme_png(2, class_index=2))
    )
    write_tree(tmp_path, {"zips/d.zip": make_zip(("cats_fil (1).zip", cats_zip))})
    assert (
        picmill(f"ingest --archives {tmp_path}/zips --tree {tmp_path}/raw")[1][0][
            "files_written"
        ]
        == 2
    )
    assert picmill(f"flatten --source {tmp_path}/raw --target {tmp_path}/images") == (
        0,
        [{"placed": 2}],
    )

    exit_code, (summary,) = picmill(
        f"extract --images {tmp_path}/images --output {tmp_path}/run {models}"
    )
    assert (exit_code, summary["source_images"], summary["final_records"]) == (0, 2, 2)
    _, report = picmill(f"report --run {tmp_path}/run")
    assert report[0] == {"report": "source", "source_used": "final"}
    assert [line["label"] for line in report if line["report"] == "labels"] == [
        "cat",
        "dog",
    ]
    _, (match,) = picmill(
        f"search --features {tmp_path}/run/features --text DOG --size 1 {models}"
    )
    assert (match["filename"], match["score"]) == ("a.png", pytest.approx(1))


def test_failed_stage_aborts_run_with_nonzero_exit_code(picmill, models, tmp_path):
    command = f"two-stage --images {tmp_path}/absent --output {tmp_path}/run {models}"
    assert picmill(command) == picmill(f"{command} --skip-a") == (1, [])
    assert not (tmp_path / "run").exists()


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_every_command_has_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert f"picmill {name}" in capsys.readouterr().out
