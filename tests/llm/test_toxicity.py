import random

import numpy as np
import pytest

from picmill.llm import queries
from picmill.llm.texts import chain
from picmill.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm import support

# Synthetic toxic terms: a single word, and a phrase whose individual words are non-toxic.
WORD, PHRASE = "zorkling", "xx yy"


def text(seed, *extra_terms):
    words = [
        *support.generate_text(seed, 60, "abcdef", 4).split(),
        "xx a",
        "a yy",
        *extra_terms,
    ]
    random.Random(seed).shuffle(words)
    return " ".join(words)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [text(i, *[[WORD], [PHRASE], [], [], [], []][i % 6]) for i in range(360)]
    # Many near-duplicates of one toxic text must not cause its benign words to be learned as toxic.
    texts += [
        f"{text(0, WORD, 'walrus')} {i}" for i in range(60)
    ] + support.EDGE_CASE_TEXTS
    label_rows = [(i, int(i % 6 < 2 or 360 <= i < 420)) for i in range(len(texts))]
    label_rows += [(None, 1), (2, None), (0, 0), (9999, 1)]
    docs_df = support.with_conflicting_columns(support.corpus(spark, texts))
    return train_toxicity_model(docs_df, labels(spark, label_rows))


def test_detects_toxic_words_unseen_variants_and_phrases(spark, model):
    texts = [
        text(1000, WORD),
        text(1001, "ZORKFACE"),
        text(1002, PHRASE),
        text(1003),
        text(1004, "walrus"),
    ]
    rows = support.collect_sorted_by_id(
        score_toxicity(support.corpus(spark, texts), model)
    )
    assert [row["predicted"] for row in rows] == [1, 1, 1, 0, 0]


def test_probabilities_sum_to_one_for_both_classes(model):
    tokens = model.tokens.to_numpy()
    for index in range(0, len(tokens), 25):
        bigram_probs = model.direct[
            model.bigrams.get_indexer(chain(tokens[[index]], tokens))
        ]
        total = bigram_probs.sum(axis=0) + model.backoff[index] * model.unigram.sum(
            axis=0
        )
        assert np.allclose(total, 1, atol=1e-3)


def test_handles_edge_case_rows(spark, model):
    long_text = (
        f"{support.generate_text(5, 200_000, 'abcdef', 4)} {f'{WORD} a ' * 20_000}"
    )
    docs_df = support.corpus(
        spark, [*support.EDGE_CASE_TEXTS, long_text, (None, "a"), (6, "a")]
    )
    rows = support.collect_sorted_by_id(
        score_toxicity(support.with_conflicting_columns(docs_df), model)
    )
    assert [row["predicted"] for row in rows] == [0] * 11 + [1]
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )
    assert [row["score"] for row in rows if not row["text"]] == pytest.approx(
        [0.01, 0.01]
    )
    support.assert_conflicting_columns_preserved(rows)


def test_handles_empty_tables_and_missing_class(spark, model):
    assert score_toxicity(support.corpus(spark, []), model).collect() == []
    docs_df = support.corpus(spark, [WORD])
    for label_rows in ([], [(0, 1)]):
        assert (
            score_toxicity(
                docs_df, train_toxicity_model(docs_df, labels(spark, label_rows))
            ).first()["score"]
            == 0
        )


def test_held_out_precision_and_recall(spark, datasets):
    held_out_df = queries.document_toxicity(spark, datasets["medium"]).filter(
        "held_out"
    )
    labeled_df = held_out_df.join(
        queries.table(spark, datasets["medium"], "labels"), "doc_id"
    )
    precision, recall, recall_on_prose = labeled_df.selectExpr(
        "avg(toxic) FILTER (WHERE predicted = 1)",
        "avg(predicted) FILTER (WHERE toxic = 1)",
        "avg(predicted) FILTER (WHERE toxic = 1 AND quality = 1)",
    ).first()
    # Some low-quality documents are labeled toxic even though they no longer contain any toxic words.
    assert precision >= 0.98 and recall >= 0.9 and recall_on_prose >= 0.98
