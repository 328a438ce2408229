import pytest

from picmill.llm import queries
from picmill.llm.language_id import identify_language, train_language_model
from tests.llm import support

# Synthetic languages; the last is written in two scripts.
ALPHABETS = [("aa", "abcde"), ("bb", "cdefg"), ("cc", "αβγδε"), ("cc", "абвгд")]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, support.generate_text(i, 30 + i, alphabet))
        for lang, alphabet in ALPHABETS
        for i in range(40)
    ]
    rows += [(None, "xyz xyz"), ("dd", None), ("dd", "123")] + rows[:1] * 50
    docs = support.with_conflicting_columns(
        spark.createDataFrame(rows, "lang string, text string")
    )
    return train_language_model(docs, sample_per_language=60)


def test_identifies_known_languages_and_rejects_unknown(spark, model):
    texts = [
        support.generate_text(999, 80, alphabet).upper() for _, alphabet in ALPHABETS
    ]
    texts += [
        support.generate_text(1, 200_000, "cdefg"),
        support.generate_text(999, 80, "xyzea"),
    ]
    rows = support.collect_sorted_by_id(
        identify_language(support.corpus(spark, texts), model)
    )
    assert [row["lang_pred"] for row in rows[:5]] == ["aa", "bb", "cc", "cc", "bb"]
    assert [row["rejected"] for row in rows] == [False] * 5 + [True]
    assert (
        set(model.languages) == {"aa", "bb", "cc"} and model.languages.count("cc") > 1
    )


def test_long_text_is_not_truncated(spark, model):
    text = f"{support.generate_text(1, 20, 'abcde')} {'1234 ' * 100_000} {support.generate_text(1, 500, 'αβγδε')}"
    assert (
        identify_language(support.corpus(spark, [text]), model).first()["lang_pred"]
        == "cc"
    )


def test_edge_case_rows(spark, model):
    docs = support.corpus(spark, [*support.EDGE_CASE_TEXTS, (None, "a"), (6, "a")])
    rows = support.collect_sorted_by_id(
        identify_language(support.with_conflicting_columns(docs), model)
    )
    for row in rows:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert row["lang_pred"] in (model.languages if has_letter else ["und"])
        assert 0 <= row["score"] <= has_letter
    assert len({row["score"] for row in rows if row["text"] == "a"}) == 1
    support.assert_conflicting_columns_preserved(rows)


def test_empty_tables(spark, model):
    assert identify_language(support.corpus(spark, []), model).collect() == []
    empty_model = train_language_model(
        spark.createDataFrame([], "lang string, text string")
    )
    assert (
        identify_language(support.corpus(spark, ["abc"]), empty_model).first()[
            "lang_pred"
        ]
        == "und"
    )


def test_held_out_accuracy(spark, datasets):
    predictions = queries.document_languages(spark, datasets["small"]).filter(
        "held_out"
    )
    labeled_predictions = predictions.join(
        queries.table(spark, datasets["small"], "documents"), "doc_id"
    )
    assert (
        labeled_predictions.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.98
    )
