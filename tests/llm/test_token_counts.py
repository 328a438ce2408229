import functools
import json

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from picmill.llm import queries, token_counts
from picmill.llm.texts import TextBatch
from picmill.llm.token_counts import Tokenizer, count_tokens
from tests.llm import support
from tests.support.compare import get_physical_plan, read_rows

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x00",
    *map(chr, (0x85, 0xA0, 0x301, 0x2003, 0x2581)),
]
FRAGMENTS += [
    "the",
    "A",
    "'s",
    "'",
    "12",
    ".",
    ",",
    "é",
    "中",
    "😀",
    "<|endoftext|>",
    "<s>",
]


@functools.cache
def both(name):
    """Return our tokenizer and a reference token counter that runs the underlying library on unsplit text."""
    path = support.get_tokenizer_path(name)
    if name.endswith(".model"):
        encode = sentencepiece.SentencePieceProcessor(model_file=path).encode
    else:
        encode = functools.partial(
            tokenizers.Tokenizer.from_file(path).encode, add_special_tokens=False
        )
    return Tokenizer.from_file(path), lambda text: len(encode(text or ""))


@pytest.mark.parametrize("name", FILES)
@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=6
    ),
    step=st.integers(1, 60),
)
def test_splitting_preserves_token_counts(name, texts, step):
    tokenizer, reference_counter = both(name)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_counts, "_STEP_BYTES", step)
        actual = tokenizer.lengths(TextBatch.of(pa.array(texts, pa.string())))
    assert tokenizer.cut_bytes and actual.tolist() == list(
        map(reference_counter, texts)
    )


def test_splitting_is_disabled_when_it_would_change_tokenization():
    config = json.loads(both(FILES[0])[0].content) | {
        "normalizer": {"type": "Prepend", "prepend": "#"}
    }
    tokenizer = Tokenizer(json.dumps(config).encode(), is_sentencepiece=False)
    assert not tokenizer.cut_bytes
    assert tokenizer.lengths(TextBatch.of(pa.array(["one two three"]))).tolist() == [4]


def test_handles_edge_case_rows(spark):
    tokenizer, reference_counter = both(FILES[0])
    texts = [
        *support.EDGE_CASE_TEXTS,
        support.generate_text(1, 100_000),
        "ab" * 50_000,
        (None, "a b"),
        (6, "a"),
    ]
    counts_df = count_tokens(
        support.with_conflicting_columns(support.corpus(spark, texts)), tokenizer
    )
    rows = support.collect_sorted_by_id(counts_df)
    assert len(rows) == len(texts) and "Exchange" not in get_physical_plan(counts_df)
    for row in rows:
        assert (row["n_bytes"], row["n_tokens"]) == (
            len((row["text"] or "").encode()),
            reference_counter(row["text"]),
        )
    support.assert_conflicting_columns_preserved(rows)


def test_empty_table(spark):
    assert count_tokens(support.corpus(spark, []), both(FILES[0])[0]).collect() == []


def test_query_matches_reference_tokenizer(spark, datasets):
    _, reference_counter = both(FILES[0])
    expected = {
        row["doc_id"]: reference_counter(row["text"])
        for row in read_rows(datasets["small"], "documents")
    }
    rows = support.collect_sorted_by_id(queries.token_counts(spark, datasets["small"]))
    assert {row["doc_id"]: row["n_tokens"] for row in rows} == expected
    assert all(row["over_limit"] == (row["n_tokens"] > 512) for row in rows)
