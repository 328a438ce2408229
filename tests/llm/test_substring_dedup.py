import hashlib
import random
import re
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from picmill.llm import queries, substring_dedup
from picmill.llm.substring_dedup import dedup_substrings
from picmill.llm.suffix_array import suffix_array
from picmill.runtime import session_settings
from tests.llm import support


def brute_force_substring_dedup(texts, window_size):
    """Yield the removed spans and remaining bytes for each text."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                removal_mask[start : start + window_size] = b"x" * window_size
            seen.add(data[start : start + window_size])
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", removal_mask)
        ]
        yield spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def get_repeated_anchor_windows(docs_df):
    """Capture the windows of repeated anchors before they are sorted into groups."""
    with mock.patch.object(
        substring_dedup, "_earliest", wraps=substring_dedup._earliest
    ) as earliest_spy:
        dedup_substrings(docs_df, max_anchor_uses=1)
    return earliest_spy.call_args.args[0]


@settings(deadline=None, max_examples=500)
@given(
    st.one_of(st.binary(max_size=60), st.text("ab", max_size=80).map(str.encode)),
    st.integers(1, 3),
)
def test_suffix_array_sorts_all_suffixes(pattern, repeats):
    data = pattern * repeats
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    assert suffix_array(np.frombuffer(data, np.uint8)).tolist() == expected


@pytest.mark.parametrize(("size", "max_anchor_uses"), [(100, 64), (21, 4), (5, 10**6)])
def test_matches_brute_force(spark, size, max_anchor_uses):
    rng = random.Random(size)
    shared_text = support.generate_text(0, 200, "abcé")
    passages = (
        shared_text[rng.randint(0, 300) : rng.randint(300, 700)] for _ in range(120)
    )
    texts = [
        f"{support.generate_text(i, rng.randint(0, 30))}{passage}{i % 7}"
        for i, passage in enumerate(passages)
    ]
    texts += [
        "z" * size,
        "y" * (size + 1),
        "x" * 3000,
        "wv" * 900,
        shared_text[:size],
        shared_text[size:],
        *texts[:3],
    ]
    texts += support.EDGE_CASE_TEXTS + [support.generate_text(1, 400) * 2]
    with support.multi_partition_settings(spark):
        rows = support.collect_sorted_by_id(
            dedup_substrings(support.corpus(spark, texts), size, max_anchor_uses)
        )
    assert [(row["spans"], row["kept"]) for row in rows] == list(
        brute_force_substring_dedup(texts, size)
    )
    assert all(row["n_bytes"] - row["n_removed"] == len(row["kept"]) for row in rows)


def test_handles_edge_case_ids_and_long_text(spark):
    short_text = support.generate_text(1, 40)
    long_text = support.generate_text(2, 50_000)
    texts = [
        (None, short_text),
        (-5, short_text),
        (-5, short_text),
        (2, long_text),
        (3, f"#{long_text}"),
        (4, short_text),
        (4, None),
    ]
    texts += [(5, "q" * 70_000), (5, "q" * 70_000)]
    rows = support.collect_sorted_by_id(
        dedup_substrings(support.with_conflicting_columns(support.corpus(spark, texts)))
    )
    expected = [short_text, short_text, short_text, long_text, "#", "", "", "q", "q"]
    assert [row["kept"].decode() for row in rows] == expected
    support.assert_conflicting_columns_preserved(rows)


def test_periodic_text_windows_are_deduplicated_before_sort(spark):
    windows_df = get_repeated_anchor_windows(support.corpus(spark, ["abcde" * 250]))
    assert sorted(row["start"] for row in windows_df.collect()) == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("tasks", [4, 12])
def test_frequent_line_does_not_cause_partition_skew(spark, tasks):
    line = support.generate_text(0, 60)[:110]
    texts = [
        f"{support.generate_text(i, 10)}{line}{support.generate_text(i + 500, 10)}"
        for i in range(1, 500)
    ]
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(tasks)}):
        windows_df = get_repeated_anchor_windows(support.corpus(spark, texts))
        partition_sizes = [
            row["count"]
            for row in windows_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert len(partition_sizes) == tasks
    assert max(partition_sizes) < 1.5 * sum(partition_sizes) / tasks


@pytest.mark.parametrize("size", [1, 7, 100])
def test_handles_edge_case_rows_with_frequent_anchors(spark, size):
    # Synthetic cases: periods near the window size, span boundaries inside multibyte characters, and NUL bytes.
    patterns = ["é", "中文", "😀😁", "\x00", "a\x00"]
    patterns += [
        support.generate_text(period, 60)[:period] for period in (50, 51, 99, 100, 101)
    ]
    texts = [
        f"{prefix}{pattern * (400 // len(pattern))}{prefix}{pattern * 3}"
        for pattern in patterns
        for prefix in ("", "è")
    ]
    texts += support.EDGE_CASE_TEXTS
    input_rows = [(None, texts[0]), *enumerate(texts), *enumerate(texts)]
    rows = support.collect_sorted_by_id(
        dedup_substrings(support.corpus(spark, input_rows), size, max_anchor_uses=1)
    )
    expected = [
        result for result in brute_force_substring_dedup(texts, size) for _ in range(2)
    ]
    assert [(row["spans"], row["kept"]) for row in rows] == [
        ([], texts[0].encode()),
        *expected,
    ]


def test_empty_table(spark):
    assert dedup_substrings(support.corpus(spark, [])).collect() == []


def test_query_matches_brute_force(spark, datasets):
    texts = [
        row["text"]
        for row in support.collect_sorted_by_id(
            queries.table(spark, datasets["small"], "documents")
        )
    ]
    rows = support.collect_sorted_by_id(
        queries.repeated_substrings(spark, datasets["small"])
    )
    expected = [
        (len(spans), hashlib.sha256(deduped).hexdigest())
        for spans, deduped in brute_force_substring_dedup(texts, 100)
    ]
    assert [(row["n_spans"], row["kept_sha256"]) for row in rows] == expected
