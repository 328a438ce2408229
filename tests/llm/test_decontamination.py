import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from picmill.llm import queries
from picmill.llm.decontamination import decontaminate
from picmill.llm.fm_index import PADDING, FMIndex
from tests.llm import support
from tests.support.compare import assert_same_rows, run_sql


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_decontaminate(text, items, window):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    clean_words = [
        word for position, word in enumerate(words) if position not in hit_positions
    ]
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        clean_words,
    )


@settings(deadline=None)
@given(
    text=st.lists(st.integers(1, 5), max_size=150),
    pattern=st.lists(st.integers(1, 6), min_size=1, max_size=3),
    sample_rate=st.integers(1, 9),
)
def test_index_locates_every_occurrence(text, pattern, sample_rate):
    index = FMIndex(np.array(text, np.int32), sample_rate)
    _, positions = index.find(np.array([[PADDING] * (4 - len(pattern)) + pattern]))
    assert sorted(positions) == [
        i for i in range(len(text)) if text[i : i + len(pattern)] == pattern
    ]


@pytest.mark.parametrize("block_bytes", [150, 2**20])
def test_matches_brute_force_on_edge_case_rows(spark, block_bytes):
    items = [(i, support.generate_text(100 + i, 9, "abÉ", 2)) for i in range(12)]
    items += [
        (50, "AA, b"),
        (50, "中文"),
        (51, None),
        (52, "?!"),
        (None, "tab here"),
        items[0],
    ]
    texts = [
        support.generate_text(i, 60, "abÉA", 2) for i in range(40)
    ] + support.EDGE_CASE_TEXTS
    texts += [
        support.generate_text(0, 30_000, "abÉ", 2),
        "x aa",
        "b x",
        (None, "aa b"),
        (3, "aa b"),
        (3, "aa b"),
    ]
    docs = support.with_conflicting_columns(support.corpus(spark, texts))
    rows = support.collect_sorted_by_id(
        decontaminate(docs, benchmark(spark, items), 3, 900, block_bytes)
    )
    assert len(rows) == len(texts)
    for row in rows:
        actual = (
            row["n_words"],
            row["n_hit"],
            row["item_ids"],
            split_words(row["clean_text"]),
        )
        assert actual == brute_force_decontaminate(row["text"], items, 3)
        assert row["n_hit"] or row["clean_text"] == row["text"]
    support.assert_conflicting_columns_preserved(rows)


def test_spans_are_merged_and_use_byte_offsets(spark):
    items = benchmark(spark, [(1, "one two three"), (2, "four")])
    docs = support.corpus(spark, ["É One, two THREE; four. Five four"])
    (row,) = support.collect_sorted_by_id(decontaminate(docs, items, window=2))
    assert row["spans"] == [{"start": 3, "end": 23}, {"start": 30, "end": 34}]
    assert row["clean_text"] == "É . Five "


def test_empty_tables(spark):
    assert (
        decontaminate(support.corpus(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    assert (
        decontaminate(support.corpus(spark, ["a b"]), benchmark(spark, [])).first()[
            "n_hit"
        ]
        == 0
    )


def test_query_matches_reference_sql(spark, datasets):
    expected = run_sql(
        datasets["small"], queries.BENCHMARK_CONTAMINATION_SQL
    ).to_pylist()
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(
        queries.benchmark_contamination(spark, datasets["small"]), expected
    )
