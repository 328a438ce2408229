"""Test virality model performance on held-out images and text sentiment on synthetic captions."""

import math
from dataclasses import dataclass

import numpy as np
import pytest
from pyspark.sql import functions as F

from picmill.learning.prediction import (
    ViralityModel,
    fit_boosted,
    fit_logistic,
    compute_roc_auc,
)
from picmill.operators import sentiment
from picmill.operators.virality import FEATURES, build_image_features
from picmill.plans.virality import compare_feature_sets_job, train_job
from picmill.queries import dataset, virality
from picmill.queries.virality import CUTOFF, IMAGE_FEATURES_SQL
from picmill.runtime import session_settings
from picmill.schema import SENTIMENT_LEXICON
from tests.support.compare import assert_same_rows, read_rows, collect_rows, run_sql
from tests.support.pictures import write_tree
from tests.support.vectors import roc_area

QUERIES = [
    virality.virality_logistic_model,
    virality.virality_boosted_model,
    virality.virality_feature_comparison,
]


def held_out(folder):
    images = run_sql(folder, IMAGE_FEATURES_SQL).to_pylist()
    labeled = (i for i in images if i["viral"] is not None and i["posted_at"])
    return sorted((i["path"], i["viral"]) for i in labeled if i["posted_at"] >= CUTOFF)


def check_predictions_and_get_auc(rows, folder):
    assert sorted((row["path"], row["viral"]) for row in rows) == held_out(folder)
    return roc_area(
        [row["viral"] for row in rows], [row["probability"] for row in rows]
    )


def load_inputs(spark, folder):
    return dataset.feature_records(spark, folder), dataset.load_post_visits(
        spark, folder
    )


@pytest.mark.parametrize(
    ("fit", "least_area"), [(fit_logistic, 0.67), (fit_boosted, 0.72)]
)
def test_model_predicts_held_out_images_before_and_after_reload(
    spark, datasets, tmp_path, fit, least_area
):
    folder = datasets["medium"]
    result = train_job(*load_inputs(spark, folder), str(tmp_path), CUTOFF, fit)
    rows = collect_rows(result.table)
    auc = check_predictions_and_get_auc(rows, folder)
    assert auc >= least_area
    assert abs(np.mean([row["probability"] - row["viral"] for row in rows])) <= 0.06
    assert result.facts["held_out_roc_area"] == pytest.approx(auc, abs=1e-12)
    assert (
        set(FEATURES) <= set(result.facts["weights"])
        and result.facts["weights"]["brightness"] > 0
    )

    model = ViralityModel.load(spark, str(tmp_path))
    images = build_image_features(*load_inputs(spark, folder)).join(
        result.table, "path", "semi"
    )
    assert_same_rows(model.score(images).select(result.table.columns), rows)
    unseen_inputs = images.withColumns(
        {"subreddit": F.lit("new"), "hue": F.lit(None).cast("double")}
    )
    scored = model.score(unseen_inputs.drop("viral", "score"))
    assert scored.filter(F.col("probability").between(0, 1)).count() == len(rows)


def test_feature_sets_meet_min_auc(spark, datasets):
    folder = datasets["medium"]
    result = compare_feature_sets_job(
        *load_inputs(spark, folder), CUTOFF, dataset.DIMENSION
    )
    rows = collect_rows(result.table)
    for name, min_auc in {"visual": 0.65, "text": 0.55, "both": 0.69}.items():
        auc = check_predictions_and_get_auc(
            [row for row in rows if row["feature_set"] == name], folder
        )
        assert auc >= min_auc
        assert result.facts["held_out_roc_areas"][name] == pytest.approx(auc, abs=1e-12)


def test_roc_auc_is_exact_for_close_and_tied_probabilities_across_partitions(spark):
    rng = np.random.default_rng(0)
    steps = rng.integers(0, 60, 400)
    labels = (rng.random(400) < steps / 60).tolist()
    probabilities = (0.5 + steps * 1e-12).tolist()
    rows = [("close", *row) for row in zip(labels, probabilities)]
    rows += [("tied", True, 0.3), ("tied", False, 0.3), ("all viral", True, 0.9)]
    scored = spark.createDataFrame(
        rows, "model string, viral boolean, probability double"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        auc_by_model = compute_roc_auc(scored, "model")
    expected_auc = pytest.approx(roc_area(labels, probabilities), abs=1e-12)
    assert auc_by_model == {"close": expected_auc, "tied": 0.5, "all viral": None}


def test_held_out_labels_do_not_leak_into_training(spark, datasets, tmp_path):
    records, posts = load_inputs(spark, datasets["small"])
    held_out_filenames = [
        path.split("/")[-1] for path, _ in held_out(datasets["small"])
    ]
    altered = posts.withColumn(
        "score",
        F.when(posts.filename.isin(held_out_filenames), 5000).otherwise(posts.score),
    )
    before = train_job(records, posts, f"{tmp_path}/a", CUTOFF, fit_logistic)
    after = train_job(records, altered, f"{tmp_path}/b", CUTOFF, fit_logistic)
    assert after.facts["weights"] == pytest.approx(before.facts["weights"])


@pytest.mark.parametrize("query", QUERIES)
@pytest.mark.parametrize("name", ["odd", "empty"])
def test_all_held_out_images_are_scored_in_edge_case_datasets(
    spark, datasets, query, name
):
    rows = collect_rows(query(spark, datasets[name]))
    assert sorted({(row["path"], row["viral"]) for row in rows}) == held_out(
        datasets[name]
    )
    assert all(0 <= row["probability"] <= 1 for row in rows)


@pytest.mark.parametrize(
    ("fit", "score", "expected"),
    [(fit_logistic, 1, 0.0), (fit_boosted, 5000, 1.0), (fit_logistic, None, 0.5)],
)
def test_training_without_both_classes_predicts_base_rate(
    spark, datasets, tmp_path, fit, score, expected
):
    records, posts = load_inputs(spark, datasets["odd"])
    posts = posts.filter("post_id > 100").withColumn(
        "score", F.when(posts.created_at < CUTOFF, score).otherwise(posts.score)
    )
    result = train_job(records, posts, str(tmp_path), CUTOFF, fit)
    assert {row.probability for row in result.table.collect()} == {expected}


def test_retraining_overwrites_model_but_not_unrelated_files(spark, datasets, tmp_path):
    for _ in range(2):
        train_job(
            *load_inputs(spark, datasets["empty"]),
            f"{tmp_path}/model",
            CUTOFF,
            fit_logistic,
        )
    write_tree(tmp_path, {"other/pipeline/notes.txt": b"mine"})
    with pytest.raises(ValueError, match="notes.txt"):
        ViralityModel.load(spark, f"{tmp_path}/model").save(spark, f"{tmp_path}/other")


def create_captions_df(spark, *texts):
    rows = [(f"{i:03}", "cats", text) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "path string, subreddit string, text string")


def test_lexicon_sentiment_sums_valences_and_handles_negation(spark):
    entries = {
        "great": 5,
        "LOVE": 5,
        "love!": 3,
        "funny": 2,
        "😭": -4,
        "it": None,
        "un heard": 5,
    }.items()
    images = create_captions_df(
        spark, "GREAT, love it!", "not funny", "x " * 5000 + "😭", "", "heard"
    )
    scored = sentiment.lexicon_sentiment(
        images, spark.createDataFrame(entries, SENTIMENT_LEXICON)
    )
    rows = scored.orderBy("path").collect()
    assert [row.tone for row in rows] == [
        "positive",
        "negative",
        "negative",
        "neutral",
        "neutral",
    ]
    assert rows[0][2:5] == (3, 2, pytest.approx(math.tanh(9 / 5)))


def test_sentiment_is_independent_of_face_emotions_and_other_images(spark, datasets):
    records = dataset.feature_records(spark, datasets["small"])
    subset = records.filter("hash(path) % 3 = 0").withColumn("emotions", F.lit(None))
    lexicon = dataset.table(spark, datasets["small"], "sentiment_lexicon")
    actual = sentiment.lexicon_sentiment(sentiment.get_image_texts(subset), lexicon)
    paths = {row.path for row in subset.select("path").collect()}
    all_rows = collect_rows(virality.ocr_text_sentiment(spark, datasets["small"]))
    expected = [row for row in all_rows if row["path"] in paths]
    assert {row["tone"] for row in expected} == {"positive", "negative", "neutral"}
    assert_same_rows(actual, expected)


def test_model_sentiment_isolates_failures(spark):
    @dataclass(frozen=True)
    class StubScorer:
        def load(self):
            return lambda texts: [float(text) for text in texts]

    images = create_captions_df(spark, "0.5", "no number", " ")
    rows = sentiment.model_sentiment(images, StubScorer()).orderBy("path").collect()
    assert [(row.sentiment, row.tone) for row in rows] == [
        (0.5, "positive"),
        (None, None),
        (0, "neutral"),
    ]


def test_every_image_has_sentiment_score(spark, folder):
    rows = collect_rows(virality.ocr_text_sentiment(spark, folder))
    paths = {record["path"] for record in read_rows(folder, "feature_records")}
    assert sorted(row["path"] for row in rows) == sorted(paths)
    assert all(-1 <= row["sentiment"] <= 1 for row in rows)
