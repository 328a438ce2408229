"""Tests for the JSON and string-map record formats, using Python's json module as the reference."""

import json
import math
import random

from picmill.operators import records
from picmill.queries import stages
from picmill.schema import RECORD_FIELDS, STAGE_B_JSON
from tests.support import brute_force
from tests.support.compare import assert_same_rows, read_rows, collect_rows


def replace_non_finite_with_none(value):
    if isinstance(value, dict):
        return {key: replace_non_finite_with_none(item) for key, item in value.items()}
    if isinstance(value, list):
        return [replace_non_finite_with_none(item) for item in value]
    return None if isinstance(value, float) and not math.isfinite(value) else value


def test_string_maps_match_record_keys_and_values(spark, folder):
    rows = collect_rows(stages.normalize_features_map_job(spark, folder))
    expected = {
        (image["path"], record_index): (image["subreddit"], record)
        for image in read_rows(folder, "features_raw")
        for record_index, record in brute_force.parse_json_objects(
            image["features_json"]
        )
    }
    assert sorted((row["path"], row["record_index"]) for row in rows) == sorted(
        expected
    )
    for row in rows:
        (subreddit, record), feature_map = expected[
            row["path"], row["record_index"]
        ], dict(row["feat"])
        assert row["subreddit"] == subreddit and row["field_names"] == sorted(record)
        assert json.loads(row["feat_json"]) == feature_map
        assert (row["label"], row["ocr_text"]) == (
            feature_map.get("label"),
            feature_map.get("ocr_text"),
        )
        for key, value in record.items():
            assert value == (
                feature_map[key]
                if isinstance(value, str | None)
                else json.loads(feature_map[key])
            )


def test_duplicate_json_key_keeps_last_value(spark):
    payloads = [
        '[{"label": "a", "conf": 1, "label": "b"}]',
        '[{"label": "a", "conf": 1, "label": "b"}, 1]',
    ]
    images_df = spark.createDataFrame(
        [("p", "s", "f", text) for text in payloads], STAGE_B_JSON
    )
    maps_df = records.explode_as_maps(images_df, "features_json")
    assert [row.feat_json for row in maps_df.collect()] == [
        '{"conf":"1","label":"b"}'
    ] * 2
    assert [
        row.label
        for row in records.explode_records(images_df, "features_json").collect()
    ] == ["b", "b"]


def test_rejects_trailing_content_and_non_finite_numbers(spark):
    # The malformed inputs are synthetic.
    payloads = [
        '[{"label":"a"}]],"x":[',
        '[{"label":"a"}]]}}',
        '[{"label":"a","conf":NaN}]',
        "[{},-Infinity]",
    ]
    images_df = spark.createDataFrame(
        [("p", "s", "f", text) for text in payloads], STAGE_B_JSON
    )
    assert [
        row.problem for row in records.audit_json(images_df, "features_json").collect()
    ] == ["malformed"] * 4
    assert records.explode_records(images_df, "features_json").isEmpty()

    payloads = [
        '[{"label":"a","embedding":["NaN",1.0]}]',
        '[{"embedding":["NaN",1.0],"label":"a"},1]',
    ]
    images_df = spark.createDataFrame(
        [("p", "s", "f", text) for text in payloads], STAGE_B_JSON
    )
    parsed_df = records.explode_records(images_df, "features_json")
    assert parsed_df.select("label", "embedding").collect() == [("a", None)] * 2


def test_fuzzed_json_arrays_match_strict_parser(spark):
    # Synthetic corruption: truncation at every offset, plus single-character deletions, substitutions and insertions.
    valid_json = json.dumps(
        [
            {"label": 'a"]', "conf": 0.5, "bbox": [1, 2]},
            "x",
            {"e": {"f": None}, "conf": 2},
        ]
    )
    rng = random.Random(0)
    payloads = []
    for text in (valid_json, valid_json.replace('"x", ', "")):
        for offset in range(len(text)):
            payloads += [text[:offset], text[offset:]]
            for replacement in ["", *rng.sample('[]{}",:\\ 0.e-\n', 5)]:
                payloads += [
                    text[:offset] + replacement + text[offset + skip :]
                    for skip in (0, 1)
                ]
    images_df = spark.createDataFrame(
        [(text, "s", "f", text) for text in set(payloads)], STAGE_B_JSON
    )
    expected = [
        {
            "path": text,
            "record_index": record_index,
            "label": record.get("label"),
            "conf": record.get("conf"),
        }
        for text in set(payloads)
        for record_index, record in brute_force.parse_json_objects(text)
    ]
    parsed_df = records.explode_records(images_df, "features_json")
    assert_same_rows(
        parsed_df.select("path", "record_index", "label", "conf"), expected
    )
    expected_counts = [
        {"path": text, "records": len(brute_force.parse_json_objects(text))}
        for text in set(payloads)
    ]
    assert_same_rows(
        records.audit_json(images_df, "features_json").select("path", "records"),
        expected_counts,
    )


def test_records_round_trip_through_json(spark, folder):
    serialized_df = stages.pack_records(spark, folder)
    source_records = read_rows(folder, "feature_records")
    parsed_df = records.explode_records(serialized_df, "features_json").select(
        "path", *RECORD_FIELDS
    )
    assert_same_rows(
        parsed_df, replace_non_finite_with_none(source_records), tolerance=0
    )

    for image in collect_rows(serialized_df):
        image_records = [
            record for record in source_records if record["path"] == image["path"]
        ]
        json_objects = json.loads(image["features_json"])
        assert (
            "NaN" not in image["features_json"]
            and "Infinity" not in image["features_json"]
        )
        expected_ids = sorted(
            (record["detection_id"] for record in image_records),
            key=lambda n: (n is None, n),
        )
        assert [element.get("detection_id") for element in json_objects] == expected_ids
        assert {element["image_path"] for element in json_objects} == {image["path"]}
        assert image["records"] == len(image_records)
        assert image["subreddit"] == min(
            {r["subreddit"] for r in image_records} - {None}, default=None
        )
