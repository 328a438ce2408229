import itertools
import random

import numpy as np
import pytest

from picmill.llm import near_dedup, queries
from picmill.llm.minhash import CirculantMinHash
from picmill.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm import support
from tests.support.compare import assert_same_rows, run_sql


def build_shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def brute_force_near_dedup(texts):
    sets = [build_shingles(text) for text in texts]
    pairs = itertools.combinations(
        [i for i, shingles in enumerate(sets) if shingles], 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    component_ids = support.find_connected_components(range(len(texts)), edges)
    return [
        (i, len(shingles), component_ids[i], component_ids[i] == i)
        for i, shingles in enumerate(sets)
    ]


def collect_dedup_results(df):
    return [tuple(row.values()) for row in support.collect_sorted_by_id(df)]


def test_signatures_estimate_jaccard_similarity_with_binomial_variance():
    hashes = np.random.default_rng(0).integers(0, 2**64, (400, 500), np.uint64)
    sets = np.concatenate([hashes[:, :450], hashes[:, 50:]])
    signatures = CirculantMinHash(32, 4).signatures(sets.ravel(), np.arange(800) * 450)
    similarities = (signatures[:, :400] == signatures[:, 400:]).mean(axis=0)
    assert similarities.mean() == pytest.approx(0.8, abs=0.01)
    assert similarities.std() < 1.15 * (0.8 * 0.2 / 128) ** 0.5


@pytest.mark.parametrize("block_shingles", [900, 2**18])
def test_matches_brute_force_on_duplicates_clusters_chains_and_threshold_ties(
    spark, block_shingles
):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[start : start + 104]) for start in range(0, 100, 6)]
    texts += [" ".join(words[250 : 250 + size]) for size in (24, 21)]
    base_words = support.generate_text(0, 110).split()
    for i in range(120):
        edit_positions = {rng.randrange(110) for _ in range(rng.randint(0, 3))}
        texts.append(
            " ".join(
                f"new{i}" if pos in edit_positions else word
                for pos, word in enumerate(base_words)
            )
        )
    texts += [
        support.generate_text(i, 30) for i in range(1, 20)
    ] + support.EDGE_CASE_TEXTS * 2
    texts += ["one two", "ONE\ttwo ", "one two three", "a " * 5, "a " * 50, "a " * 4]
    rng.shuffle(texts)
    with support.multi_partition_settings(spark):
        result_df = find_near_duplicates(
            support.corpus(spark, texts), 0.85, block_shingles=block_shingles
        )
        assert collect_dedup_results(result_df) == brute_force_near_dedup(texts)


def test_handles_null_ids_duplicate_ids_and_long_texts(spark):
    long_text = support.generate_text(1, 150_000)
    suffix = support.generate_text(2, 60_000)
    texts = [
        (None, long_text),
        (1, long_text),
        (1, long_text),
        (2, f"{long_text} more"),
        (3, f"{long_text} {suffix}"),
        (4, None),
    ]
    rows = support.collect_sorted_by_id(
        drop_near_duplicates(
            support.with_conflicting_columns(support.corpus(spark, texts))
        )
    )
    assert [row["doc_id"] for row in rows] == [None, 1, 1, 3, 4]
    support.assert_conflicting_columns_preserved(rows)


def test_repeated_rows_are_deduplicated_within_tile(spark, monkeypatch):
    original_link_tile = near_dedup._link_tile

    def link_tile_with_size_check(tile, **kwargs):
        if len(tile) > 2:
            raise MemoryError(f"A tile of two documents holds {len(tile)} rows.")
        return original_link_tile(tile, **kwargs)

    monkeypatch.setattr(near_dedup, "_link_tile", link_tile_with_size_check)
    text = support.generate_text(1, 60)
    docs_df = support.corpus(spark, [(1, text)] * 500 + [(2, f"{text} more")])
    actual = [
        (row["doc_id"], row["component_id"])
        for row in support.collect_sorted_by_id(find_near_duplicates(docs_df))
    ]
    assert actual == [(1, 1)] * 500 + [(2, 1)]


def test_empty_table(spark):
    assert find_near_duplicates(support.corpus(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, datasets):
    expected = run_sql(datasets["small"], queries.NEAR_DUPLICATES_SQL).to_pylist()
    assert_same_rows(queries.near_duplicates(spark, datasets["small"]), expected)
