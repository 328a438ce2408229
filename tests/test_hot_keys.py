"""Tests that joins, medians and sketches stay correct and evenly partitioned under data skew."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from picmill.functions.text import WHITE_SPACE
from picmill.operators.medians import aggregate_with_median
from picmill.operators.reports import approximate_distinct_counts
from picmill.operators.skew import salted_left_join, salted_lookup_join
from picmill.queries import corpus, extraction, metadata, reports, stages, virality
from tests.support.compare import assert_same_rows, read_rows, collect_rows


@pytest.fixture
def as_if_large(spark):
    """Disable the partition coalescing and auto-broadcast joins that small test data would trigger."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def create_keyed_df(spark, id_col, key_counts):
    keys = [key for key, count in key_counts.items() for _ in range(count)]
    return spark.createDataFrame(
        list(zip(keys, range(len(keys)))), f"key string, {id_col} int"
    )


def get_max_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "anti"])
def test_salted_lookup_join_distributes_hot_and_null_keys(spark, as_if_large, how):
    skewed_df = create_keyed_df(
        spark,
        "row",
        {"hot": 2000, None: 1000, "hot miss": 500, "cold": 3, "cold miss": 2},
    )
    lookup_df = create_keyed_df(
        spark, "value", {"hot": 1, "cold": 1, None: 1, "unused": 1}
    )
    joined_df = salted_lookup_join(
        skewed_df, lookup_df, "key", how, ["row"], rows_per_salt=20
    )
    assert_same_rows(joined_df, collect_rows(skewed_df.join(lookup_df, "key", how)))
    assert get_max_partition_fraction(joined_df) < 0.25


def test_salted_left_join_distributes_hot_keys_on_either_side(spark, as_if_large):
    left_df = create_keyed_df(
        spark,
        "row",
        {"left": 900, "right": 2, "both": 60, "copies": 1, "miss": 90, None: 90},
    )
    right_df = create_keyed_df(
        spark, "value", {"left": 2, "right": 900, "both": 60, None: 90, "unused": 50}
    )
    right_df = right_df.union(spark.createDataFrame([("copies", 0)] * 300))
    joined_df = salted_left_join(
        left_df, right_df, "key", ["row"], ["value"], rows_per_salt=10
    )
    assert_same_rows(joined_df, collect_rows(left_df.join(right_df, "key", "left")))
    assert get_max_partition_fraction(joined_df) < 0.25


@pytest.mark.parametrize(
    "query",
    [
        corpus.flatten_layout_job,
        corpus.ingest_archives_job,
        extraction.text_stage_job,
        metadata.unmatched_images,
        metadata.metadata_match_report,
        stages.merge_rerun_features,
        virality.label_virality,
        virality.ocr_text_sentiment,
    ],
)
def test_queries_return_same_rows_with_auto_broadcast_disabled(
    spark, datasets, request, query
):
    expected = collect_rows(query(spark, datasets["odd"]))
    request.getfixturevalue("as_if_large")
    assert_same_rows(query(spark, datasets["odd"]), expected)


def test_medians_are_exact_across_partitions(spark, as_if_large):
    rng = random.Random(3)
    groups = {
        str(size): [rng.random() for _ in range(size)]
        for size in (1, 2, 3, 4, 1000, 1001)
    }
    groups |= {
        None: [1.0] * 500 + [2.0] * 500,
        "ties": [float(rng.randrange(3)) for _ in range(99)],
    }
    df = spark.createDataFrame(
        [(key, v) for key, values in groups.items() for v in values], ["key", "v"]
    )
    actual = aggregate_with_median(df, ["key"], "v", F.sum("weight")).collect()
    assert {key: aggregates for key, *aggregates in actual} == {
        key: [len(values), statistics.median(values)] for key, values in groups.items()
    }


@pytest.mark.parametrize("size", [2, 8, 9, 16])
def test_median_at_partition_boundary(spark, as_if_large, size):
    assert (
        aggregate_with_median(spark.range(size), [], "id", F.max("id")).first().median
        == (size - 1) / 2
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, folder):
    scores_by_label = defaultdict(list)
    for record in read_rows(folder, "feature_records"):
        if record["conf"] is not None and abs(record["conf"]) < float("inf"):
            scores_by_label[record["label"]].append(record["conf"])
    rows = reports.approx_confidence_quantiles(spark, folder).collect()
    assert {row.label: row.scores for row in rows} == {
        label: len(v) for label, v in scores_by_label.items()
    }
    for row in rows:
        for quantile, estimate in zip((0.05, 0.5, 0.95), row[2:]):
            values = scores_by_label[row.label]
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.01) * len(values) + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.01) * len(values) - 1
            )


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    groups = {(True, None): read_rows(folder, "feature_records")}
    for record in groups[True, None]:
        groups.setdefault((False, record["subreddit"]), []).append(record)
    rows = reports.approx_distinct_counts(spark, folder).collect()
    assert {row[:2]: row.records for row in rows} == {
        key: len(records) for key, records in groups.items()
    }
    for row in rows:
        texts = {record["ocr_global_text"] or "" for record in groups[row[:2]]}
        exact_counts = len({r["path"] for r in groups[row[:2]]}), sum(
            bool(t.strip(WHITE_SPACE)) for t in texts
        )
        assert (row.images, row.texts) == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_high_cardinality_distinct_counts_deduplicate_across_groups(spark):
    records_df = spark.range(600_000).selectExpr(
        "string(id % 3) AS subreddit",
        "string(id) AS path",
        "string(id div 6) AS ocr_global_text",
    )
    total = approximate_distinct_counts(records_df).filter("is_total").first()
    assert (total.images, total.texts) == pytest.approx((600_000, 100_000), rel=0.05)
