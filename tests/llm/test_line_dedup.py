import random

import pytest

from picmill.llm import queries
from picmill.llm.line_dedup import dedup_lines
from tests.llm import support


def is_within_edit_distance(a, b, max_edits):
    if a == b or not max_edits or abs(len(a) - len(b)) > max_edits:
        return a == b
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    return any(
        is_within_edit_distance(a[prefix_len + i :], b[prefix_len + j :], max_edits - 1)
        for i, j in ((1, 1), (0, 1), (1, 0))
    )


def brute_force_line_dedup(texts, max_edits, min_chars):
    seen_by_length, results = {}, []
    for text in texts:
        retained_lines = []
        for line in (text or "").split("\n"):
            candidate_lengths = range(
                max(len(line) - max_edits, min_chars), len(line) + max_edits + 1
            )
            candidates = (
                other
                for length in candidate_lengths
                if len(line) >= min_chars
                for other in seen_by_length.get(length, ())
            )
            is_duplicate = line in seen_by_length.get(len(line), ()) or any(
                is_within_edit_distance(line, other, max_edits) for other in candidates
            )
            if not is_duplicate or not line.strip(" \t\r\f\v"):
                retained_lines.append(line)
            seen_by_length.setdefault(len(line), set()).add(line)
        results.append(None if text is None else "\n".join(retained_lines))
    return results


def apply_random_edits(rng, line):
    for _ in range(rng.randint(0, 3)):
        position = rng.choice([0, len(line) // 2, len(line), rng.randint(0, len(line))])
        line = (
            line[:position]
            + rng.choice(["", "a", "é", "😀"])
            + line[position + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize(
    ("edits", "words"), [(0, (1, 5)), (1, (1, 2, 5, 9, 40, 300)), (2, (1, 2, 4))]
)
def test_matches_brute_force(spark, edits, words):
    rng = random.Random(edits)
    lines = [
        support.generate_text(seed, count, "abé")
        for count in words
        for seed in range(3)
    ] + ["", " ", "a" * 20]
    texts = [
        "\n".join(apply_random_edits(rng, rng.choice(lines)) for _ in range(8))
        for _ in range(60)
    ]
    texts += support.EDGE_CASE_TEXTS * 2
    with support.multi_partition_settings(spark):
        rows = support.collect_sorted_by_id(
            dedup_lines(support.corpus(spark, texts), edits, min_chars=4)
        )
    assert [row["text"] for row in rows] == brute_force_line_dedup(texts, edits, 4)


def test_handles_null_ids_duplicate_ids_and_very_long_lines(spark):
    long_line = support.generate_text(1, 60_000)
    line = "a line that repeats"
    edited_line = f"{long_line[:70_001]}!{long_line[70_001:]}"
    texts = [
        (None, line),
        *[(1, f"{line}\n{line}.")] * 2,
        (2, long_line),
        (3, f"{edited_line}\nend"),
        (4, line),
    ]
    docs = support.with_conflicting_columns(support.corpus(spark, [*texts, (4, None)]))
    rows = support.collect_sorted_by_id(dedup_lines(docs))
    actual = [(row["text"], row["n_lines"], row["n_removed"]) for row in rows]
    assert actual[:5] == [
        (line, 1, 0),
        (line, 2, 1),
        (line, 2, 1),
        (long_line, 1, 0),
        ("end", 2, 1),
    ]
    assert set(actual[5:]) == {("", 1, 1), (None, 0, 0)}
    support.assert_conflicting_columns_preserved(rows)


def test_empty_table(spark):
    assert dedup_lines(support.corpus(spark, [])).collect() == []


def test_query_matches_brute_force(spark, datasets):
    texts = [
        row["text"]
        for row in support.collect_sorted_by_id(
            queries.table(spark, datasets["small"], "documents")
        )
    ]
    rows = support.collect_sorted_by_id(
        queries.deduplicated_lines(spark, datasets["small"])
    )
    assert [row["text"] for row in rows] == brute_force_line_dedup(texts, 1, 12)
