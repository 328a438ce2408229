import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from picmill.llm import queries
from picmill.llm.lattice import END, UNKNOWN, Lattice, SubwordModel
from picmill.llm.lm_scoring import score_likelihood
from tests.llm import support

PIECES = {
    " ": -2.0,
    "a": -1.5,
    "b": -2.5,
    " a": -3.0,
    "ab": -2.0,
    "bab": -4.0,
    " abé": -5.0,
}
MODEL = SubwordModel.of(PIECES)


def enumerate_segmentations(text):
    """Return every segmentation of the text as a list of piece IDs."""
    if not text:
        return [[]]
    prefixes = [
        (piece_id, len(piece))
        for piece_id, piece in enumerate(PIECES)
        if text.startswith(piece)
    ]
    prefixes += [] if text[0] in PIECES else [(UNKNOWN, 1)]
    return [
        [piece_id, *rest]
        for piece_id, size in prefixes
        for rest in enumerate_segmentations(text[size:])
    ]


def weight(model, piece_ids):
    return math.exp(sum(model.log_probs[piece_ids])) / 0x110000 ** piece_ids.count(
        UNKNOWN
    )


def compute_likelihood(model, word):
    return sum(
        weight(model, piece_ids) for piece_ids in enumerate_segmentations(f" {word}")
    )


def tokenize(text):
    return [
        word.decode() for word in re.findall(rb"\S+", (text or "").encode().lower())
    ] + [None]


@pytest.mark.parametrize("common_words", [0, 12, 10_000])
def test_scores_match_sum_over_all_segmentations(spark, common_words):
    texts = [
        support.generate_text(i, 25, "abAé", 5) for i in range(30)
    ] + support.EDGE_CASE_TEXTS
    texts += [(None, "ab ab"), (1, texts[1]), (1, "bab")]
    docs_df = support.with_conflicting_columns(support.corpus(spark, texts)).withColumn(
        "copy", F.col("text")
    )
    with support.multi_partition_settings(spark):
        rows = support.collect_sorted_by_id(
            score_likelihood(docs_df, MODEL, F.col("doc_id") % 3 > 0, 0.5, common_words)
        )

    counts = Counter(
        token
        for row in rows
        if (row["doc_id"] or 0) % 3
        for token in tokenize(row["copy"])
    )
    piece_counts = np.zeros(len(MODEL.log_probs))
    piece_counts[END] = counts[None]
    for word in filter(None, counts):
        for piece_ids in enumerate_segmentations(f" {word}"):
            np.add.at(
                piece_counts,
                piece_ids,
                counts[word]
                * weight(MODEL, piece_ids)
                / compute_likelihood(MODEL, word),
            )
    assert len(rows) == len(texts)
    for row in rows:
        tokens = tokenize(row["copy"])
        assert (row["n_tokens"], row["train_tokens"]) == (len(tokens), counts.total())
        assert row["n_known"] == sum(token in counts for token in tokens)
        base_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        assert row["base_score"] == pytest.approx(base_score)
        for column, model in (
            ("vocabulary_score", MODEL),
            ("score", MODEL.blended(piece_counts, 0.5)),
        ):
            log_likelihood = sum(
                math.log10(compute_likelihood(model, word)) for word in tokens[:-1]
            )
            assert row[column] == pytest.approx(
                log_likelihood + model.log_probs[END] / math.log(10)
            )
    support.assert_conflicting_columns_preserved(rows)


def test_long_word_does_not_underflow():
    (log_likelihood,) = Lattice(MODEL, ["b" * 50_000]).log_likelihoods(MODEL)
    assert log_likelihood == pytest.approx(
        MODEL.log_probs[0] + 50_000 * MODEL.log_probs[2]
    )


def test_scores_long_text_without_training_rows(spark):
    row = score_likelihood(
        support.corpus(spark, ["ab " * 500_000]), MODEL, F.lit(False)
    ).first()
    assert (
        row["n_tokens"],
        row["n_known"],
        row["train_tokens"],
        row["base_score"],
    ) == (500_001, 0, 0, 0)
    assert row["score"] == row["vocabulary_score"] < -100_000


def test_empty_table(spark):
    assert (
        score_likelihood(support.corpus(spark, []), MODEL, F.lit(True)).collect() == []
    )


def test_training_improves_held_out_likelihood(spark, datasets):
    held_out_df = queries.document_likelihoods(spark, datasets["small"]).filter(
        "held_out"
    )
    trained, baseline, max_score = held_out_df.selectExpr(
        "sum(score)", "sum(vocabulary_score)", "max(score)"
    ).first()
    assert baseline < 1.2 * trained and max_score < 0
