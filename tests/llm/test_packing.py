import itertools
import random

from picmill.llm import queries
from picmill.llm.packing import (
    best_fit_decreasing,
    materialize_sequences,
    pack_sequences,
)
from picmill.llm.token_counts import count_tokens
from tests.llm import support

COSTS = {16: 18.0, 32: 34.0, 64: 66.0}


def lengths(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, n_tokens long")


def group_rows(rows, group_key, sort_key):
    rows = sorted(rows, key=lambda row: (row[group_key], row[sort_key]))
    return {
        key: list(group)
        for key, group in itertools.groupby(rows, lambda row: row[group_key])
    }


def assert_contiguous_and_get_length(chunks, offset_column):
    ends = list(itertools.accumulate(chunk["n_tokens"] for chunk in chunks))
    assert [chunk[offset_column] for chunk in chunks] == [0, *ends[:-1]]
    return ends[-1]


def test_assigns_items_to_best_fit_bin_and_shrinks_bins():
    bins, positions, capacities = best_fit_decreasing([50, 31, 31, 2, 15], COSTS)
    assert (bins, positions, capacities) == (
        [0, 1, 1, 1, 2],
        [0, 0, 31, 62, 0],
        [64, 64, 16],
    )


def test_costs_determine_new_bin_capacity():
    assert best_fit_decreasing([8] * 8, COSTS)[2] == [64]
    assert (
        best_fit_decreasing([8] * 8, {length: length**2 for length in COSTS})[2]
        == [16] * 4
    )


def test_packs_each_token_once_regardless_of_partitioning(spark):
    rng = random.Random(0)
    doc_lengths = {
        i: rng.choice([7, 7, 64, 128, rng.randint(1, 40), rng.randint(1, 200)])
        for i in range(900)
    }
    lengths_df = lengths(spark, list(doc_lengths.items()))
    with support.multi_partition_settings(spark):
        plan = support.collect_sorted_by_id(
            pack_sequences(lengths_df.repartition(5), COSTS, pieces_per_task=300)
        )
    chunks_by_doc = group_rows(plan, "doc_id", "token_start")
    assert chunks_by_doc == group_rows(
        support.collect_sorted_by_id(pack_sequences(lengths_df, COSTS, 300)),
        "doc_id",
        "token_start",
    )
    assert {
        i: assert_contiguous_and_get_length(chunks, "token_start")
        for i, chunks in chunks_by_doc.items()
    } == doc_lengths
    assert all(
        len(chunks) == -(-doc_lengths[i] // 64) for i, chunks in chunks_by_doc.items()
    )

    sequences = group_rows(plan, "sequence_id", "position").values()
    for chunks in sequences:
        packed_length = assert_contiguous_and_get_length(chunks, "position")
        assert {chunk["capacity"] for chunk in chunks} == {
            min(size for size in COSTS if size >= packed_length)
        }
    assert (
        sum(doc_lengths.values()) / sum(chunks[0]["capacity"] for chunks in sequences)
        > 0.98
    )


def test_handles_edge_case_rows(spark):
    rows = [(None, 5), (1, None), (2, 0), (3, -1), (4, 5), (4, 5), (4, 3), (5, 640_000)]
    plan = support.collect_sorted_by_id(
        pack_sequences(support.with_conflicting_columns(lengths(spark, rows)), COSTS)
    )
    chunks_by_doc = group_rows(plan, "doc_id", "token_start")
    assert {
        i: assert_contiguous_and_get_length(chunks, "token_start")
        for i, chunks in chunks_by_doc.items()
    } == {4: 5, 5: 640_000}


def test_empty_table(spark):
    assert pack_sequences(lengths(spark, [])).collect() == []


def test_materialized_sequences_match_packing_plan(spark):
    tokenizer = queries.load_tokenizer()
    texts = [
        support.generate_text(i, 3 * i) for i in range(25)
    ] + support.EDGE_CASE_TEXTS
    docs_df = support.corpus(spark, texts)
    plan_df = pack_sequences(count_tokens(docs_df, tokenizer), COSTS)
    chunks_by_sequence = group_rows(
        support.collect_sorted_by_id(plan_df), "sequence_id", "position"
    )
    encoded = tokenizer.encode([text or "" for text in texts])
    rows = support.collect_sorted_by_id(
        materialize_sequences(plan_df, docs_df, tokenizer, pad_id=-1), "sequence_id"
    )
    assert [row["sequence_id"] for row in rows] == list(chunks_by_sequence)
    for row in rows:
        chunks = chunks_by_sequence[row["sequence_id"]]
        tokens = [
            t
            for c in chunks
            for t in encoded[c["doc_id"]][c["token_start"] :][: c["n_tokens"]]
        ]
        assert row["tokens"] == tokens + [-1] * (row["capacity"] - len(tokens))
        assert row["doc_ids"] == [chunk["doc_id"] for chunk in chunks]
