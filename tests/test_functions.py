"""Unit tests for column expressions and small operators on representative values."""

import pytest
from pyspark.sql import functions as F

from picmill.functions import paths, text, vectors
from picmill.operators.posts import join_metadata, normalize_columns


def evaluate(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


def test_extracts_keys_from_path(spark):
    path = F.lit("file:///data/images/cats/old/a.b.jpg")
    keys = paths.extract_subreddit(path), paths.file_name(path), paths.local_path(path)
    assert evaluate(spark, *keys) == (
        "cats",
        "a.b.jpg",
        "/data/images/cats/old/a.b.jpg",
    )
    custom_anchor_cols = (
        paths.extract_subreddit(path, anchor) for anchor in ("data", "d.ta")
    )
    assert evaluate(spark, *custom_anchor_cols) == ("images", "")


def test_crop_name_uses_parent_directory(spark):
    names = (
        paths.crop_name(F.lit(path), F.lit(3), "/crops/")
        for path in ("/x/old/a.b.png", "file:/a.png")
    )
    assert evaluate(spark, *names) == (
        "/crops/old/a.b__det_3.jpg",
        "/crops/unknown/a__det_3.jpg",
    )


@pytest.mark.parametrize(
    ("name", "cleaned"),
    [
        ("cats_fil (1)", "cats"),
        ("cats (4)", "cats (4)"),
        ("a_fil_fil", "a_fil"),
        ("\tkats (2) ", "cats"),
    ],
)
def test_folder_names_are_cleaned(spark, name, cleaned):
    assert evaluate(spark, paths.clean_folder_name(F.lit(name), {"kats": "cats"})) == (
        cleaned,
    )


def test_text_functions_handle_whitespace_consistently(spark):
    characters_df = spark.createDataFrame(
        [(chr(code),) for code in range(0x3100)], "text string"
    )
    for is_blank in (
        ~text.has_text("text"),
        text.strip("text") == "",
        text.word_count("text") == 0,
    ):
        assert (
            "".join(row.text for row in characters_df.filter(is_blank).collect())
            == text.WHITE_SPACE
        )


def test_lower_case_handles_non_ascii(spark):
    assert evaluate(
        spark, text.lower_case(F.lit("A-Z")), text.lower_case(F.lit("ÉЖA"))
    ) == ("a-z", "éжa")


def test_vector_arithmetic(spark):
    vector = F.lit([3.0, 4.0])
    zeros = F.lit([0.0, 0.0])
    assert evaluate(spark, vectors.norm(vector), vectors.l2_normalize(vector)) == (
        5,
        [0.6, 0.8],
    )
    assert evaluate(
        spark, vectors.l2_normalize(zeros), vectors.cosine(vector, zeros)
    ) == ([0, 0], 0)
    assert evaluate(spark, vectors.cosine(vector, F.lit([0.0, -2.0]))) == (-0.8,)


def test_join_metadata_normalizes_column_names(spark):
    images_df = spark.createDataFrame(
        [("p", "cats", "a.png")], ["path", "subreddit", "filename"]
    )
    metadata_df = spark.createDataFrame(
        [("a.png", "x", "hi")], [" Filename", "SUBREDDIT", "Post Title"]
    )
    joined_row = join_metadata(images_df, metadata_df).first().asDict()
    assert joined_row == {
        "filename": "a.png",
        "path": "p",
        "subreddit": "cats",
        "post_title": "hi",
    }
    with pytest.raises(ValueError, match="equal once cleaned"):
        normalize_columns(metadata_df.withColumn("post_title", F.lit(1)))
