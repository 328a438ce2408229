import pytest

import corpus_pipeline
from picmill.llm import queries
from picmill.sources.tables import save_table
from tests.llm import support

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = support.generate_text(900, 15, "klmno")
# A made-up insult.
TOXIC_WORD = "zorkling"


def text(seed):
    return support.generate_text(seed, 120, "abcdef", 4)


def documents(spark, texts):
    rows = [
        (doc_id, text, None, "web", len(text) if text else None)
        for doc_id, text in texts
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    texts = {
        i: f"{text(i)} {TOXIC_WORD} a {TOXIC_WORD}" if i < 20 else text(i)
        for i in range(100)
    }
    texts |= {
        100: f"{TOXIC_WORD} {text(100)} {TOXIC_WORD}",
        101: text(50),
        102: f"{text(102)}\nAll rights reserved 2023",
        103: f"{text(103)}\nAll rights reserved 2024",
        104: f"{text(51)} two more",
        105: f"{text(105)} [{PASSAGE}] end",
        106: f"{PASSAGE}.",
        107: None,
        108: "",
    }
    documents(spark, texts.items()).write.parquet(f"{data_dir}/documents.parquet")
    labels = spark.range(100).selectExpr("id AS doc_id", "int(id < 20) AS toxic")
    labels.write.parquet(f"{data_dir}/labels.parquet")
    benchmark = spark.createDataFrame([(1, PASSAGE)], "item_id long, text string")
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return data_dir


def test_each_stage_drops_or_edits_only_expected_documents(spark, dataset, tmp_path):
    plan = corpus_pipeline.run(spark, dataset, str(tmp_path))
    before = {
        row["doc_id"]: row
        for row in support.collect_sorted_by_id(
            queries.table(spark, dataset, "documents")
        )
    }
    expected = [
        ({*range(20), 100}, {}),
        ({101}, {103: text(103)}),
        ({104}, {}),
        ({106}, {105: f"{text(105)} [] end"}),
    ]
    for (name, _), (dropped_ids, edited_texts) in zip(corpus_pipeline.STAGES, expected):
        after = {
            row["doc_id"]: row
            for row in support.collect_sorted_by_id(
                spark.read.parquet(f"{tmp_path}/{name}")
            )
        }
        changes = {
            i: before[i] | {"text": new_text, "n_chars": len(new_text)}
            for i, new_text in edited_texts.items()
        }
        assert (
            after
            == {i: row for i, row in before.items() if i not in dropped_ids} | changes
        )
        before = after
    assert {row["doc_id"] for row in plan.collect()} == set(before) - {107, 108}


@pytest.mark.parametrize("is_empty", [False, True])
def test_edge_case_rows_and_empty_tables_pass_all_stages(
    spark, dataset, tmp_path, is_empty
):
    long_text = support.generate_text(7, 100_000, "abcdef", 4)
    texts = [
        *enumerate(support.EDGE_CASE_TEXTS),
        (None, text(1)),
        (50, text(2)),
        (50, text(2)),
        (51, long_text),
    ]
    docs = support.with_conflicting_columns(documents(spark, [] if is_empty else texts))
    docs = docs.selectExpr(
        "*", "'mine' AS score", "'mine' AS n_removed", "'mine' AS others"
    )
    input_rows = support.collect_sorted_by_id(docs)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = save_table(stage(spark, docs, dataset), f"{tmp_path}/{name}")
        assert support.collect_sorted_by_id(docs) == input_rows
    packed_ids = {
        row["doc_id"] for row in corpus_pipeline.pack(spark, docs, dataset).collect()
    }
    assert packed_ids == {row["doc_id"] for row in input_rows if row["text"]} - {None}
