"""Detects and removes benchmark contamination using an FM-index on each shard of the corpus."""

import functools
import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from picmill.llm.fm_index import PADDING, FMIndex
from picmill.llm.frames import Columns, annotate, unique_column_name
from picmill.llm.texts import (
    ALPHANUMERIC,
    SPANS_TYPE,
    Spans,
    TextBatch,
    unique_counts,
    lists_by_row,
    concat_ranges,
)
from picmill.runtime import checkpoint

_RESULT_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, spans {SPANS_TYPE}, clean_text binary"
_PRIOR_MATCHES_TYPE = f"struct<item_ids: array<string>, spans: {SPANS_TYPE}>"
_SEPARATOR_ID = 1
_FIRST_WORD_ID = 2


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 2 * 2**20,
    block_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Find and remove word n-grams that match the items (``item_id``, ``text``) in ``benchmark``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. An
    n-gram is ``window`` consecutive words of an item, or the whole item if it is shorter. Adds
    ``n_words``, ``n_hit`` (words inside any match), ``item_ids`` (sorted as strings), ``spans``
    (merged runs of matched words, as UTF-8 byte offsets) and ``clean_text`` (the text without them).

    Each task indexes whole texts map-side, about ``shard_bytes`` at a time. The benchmark is
    broadcast in blocks of about ``block_bytes``, each costing one pass over the corpus.

    A null or empty text has no words and is left unchanged; ``doc_id`` is not used, so duplicate
    rows get identical results. An item without words matches nothing, an item with a null id can
    match but is not listed, and ``item_ids`` is deduplicated. Other columns pass through, and either
    DataFrame may be empty.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")) + 1)
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)

    def search_block(df: DataFrame, block: int, earlier: Column) -> DataFrame:
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block
        ).distinct()
        ngrams_bc = docs.sparkSession.sparkContext.broadcast(
            BenchmarkNgrams.of(block_items.toArrow(), window)
        )
        search_fn = functools.partial(_search_shard, ngrams_bc)
        annotated = annotate(
            df, search_fn, _RESULT_SCHEMA, ["text", earlier["spans"]], shard_bytes
        )
        item_ids = F.array_union("item_ids", F.coalesce(earlier["item_ids"], F.array()))
        clean_text = F.coalesce(F.col("clean_text").cast("string"), "text")
        return annotated.withColumns(
            {"item_ids": F.sort_array(item_ids), "clean_text": clean_text}
        )

    no_matches = F.lit(None).cast(_PRIOR_MATCHES_TYPE)
    if num_blocks == 1:
        return search_block(docs, 0, no_matches)

    digest_col = unique_column_name(docs, "digest")
    prior_col = unique_column_name(docs, "earlier")
    hashed_docs = docs.withColumn(digest_col, F.sha2("text", 256))
    passes = (
        search_block(hashed_docs, block, no_matches).filter("n_hit > 0")
        for block in range(1, num_blocks)
    )
    hits = [
        checkpoint(df.select(digest_col, "item_ids", "spans").distinct())
        for df in passes
    ]
    aggs = (
        F.flatten(F.collect_list(name)).alias(name) for name in ("item_ids", "spans")
    )
    prior_matches = (
        functools.reduce(DataFrame.union, hits)
        .groupBy(digest_col)
        .agg(F.struct(*aggs).alias(prior_col))
    )
    with_prior_matches = hashed_docs.join(checkpoint(prior_matches), digest_col, "left")
    return search_block(with_prior_matches, 0, F.col(prior_col)).drop(
        digest_col, prior_col
    )


@dataclass(frozen=True)
class BenchmarkNgrams:
    """The distinct n-grams of a set of benchmark items, as rows of indices into ``vocabulary``.

    N-gram ``windows[w]`` belongs to the items ``items[item_offsets[w]:item_offsets[w + 1]]``.
    """

    vocabulary: pa.Array
    windows: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window: int) -> Self:
        """Extract the n-grams from a table of ``item_id`` and ``text``."""
        words = TextBatch.of(items["text"]).lower().words(ALPHANUMERIC)
        codes, vocabulary = words.encode()
        lengths = np.minimum(words.counts, window)
        counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        item_rows = np.repeat(np.arange(len(counts)), counts)
        positions = concat_ranges(words.offsets[:-1] + lengths, counts)[
            :, None
        ] + np.arange(-window, 0)
        in_bounds = positions >= words.offsets[item_rows, None]
        ngrams = np.where(in_bounds, codes.take(positions, mode="clip"), PADDING)
        ngrams, ngram_ids = np.unique(ngrams, axis=0, return_inverse=True)
        has_id = items["item_id"].is_valid().to_numpy()[item_rows]
        ngram_ids, item_rows = _distinct_pairs(ngram_ids[has_id], item_rows[has_id])
        item_offsets = np.searchsorted(ngram_ids, np.arange(len(ngrams) + 1))
        return cls(
            vocabulary,
            ngrams,
            item_offsets,
            item_rows,
            items["item_id"].combine_chunks(),
        )

    def spelled_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Encode the n-grams with a shard's vocabulary; unknown words get an id above all of its ids."""
        indices = (
            pc.index_in(self.vocabulary, vocabulary)
            .fill_null(len(vocabulary))
            .to_numpy()
        )
        return np.append(indices + _FIRST_WORD_ID, np.int32(PADDING))[self.windows]

    def items_by_text(
        self, rows: np.ndarray, ngram_ids: np.ndarray, num_texts: int
    ) -> pa.ListArray:
        """Return the matched item ids per text, given matches of ``ngram_ids`` in the texts at ``rows``."""
        rows, ngram_ids = _distinct_pairs(rows, ngram_ids)
        counts = self.item_offsets[ngram_ids + 1] - self.item_offsets[ngram_ids]
        item_rows = self.items[concat_ranges(self.item_offsets[ngram_ids], counts)]
        rows, item_rows = _distinct_pairs(np.repeat(rows, counts), item_rows)
        return lists_by_row(rows, self.item_ids.take(item_rows), num_texts)


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(unique_counts((first << 32) + second)[0], 2**32)


def _search_shard(
    shared: Broadcast, column: pa.Array, earlier: pa.ListArray
) -> Columns:
    """Index a shard's words, look up all n-grams, and merge the matched spans with those from prior passes."""
    ngrams, texts = shared.value, TextBatch.of(column)
    words = texts.lower().words(ALPHANUMERIC)
    codes, vocabulary = words.encode()
    index = FMIndex(np.insert(codes + _FIRST_WORD_ID, words.offsets[1:], _SEPARATOR_ID))
    ngram_ids, positions = index.find(ngrams.spelled_in(vocabulary))

    # Each position is offset by one separator per preceding text.
    rows = (
        np.searchsorted(words.offsets + np.arange(len(texts) + 1), positions, "right")
        - 1
    )
    first_word = positions - rows
    last_word = first_word + (ngrams.windows != PADDING).sum(axis=1)[ngram_ids] - 1
    base = texts.offsets[rows]
    matches = Spans(
        rows, words.starts[first_word] - base, words.ends[last_word] - base
    ) + Spans.of(earlier)

    # Merging by word rather than byte offsets also joins spans separated only by punctuation.
    base = texts.offsets[matches.rows]
    bounds = (
        np.searchsorted(words.starts, base + bound)
        for bound in (matches.starts, matches.ends)
    )
    runs = Spans(matches.rows, *bounds).merged()
    base = texts.offsets[runs.rows]
    spans = Spans(
        runs.rows, words.starts[runs.starts] - base, words.ends[runs.ends - 1] - base
    )
    return {
        "n_words": words.counts,
        "n_hit": np.bincount(runs.rows, runs.ends - runs.starts, len(texts)),
        "item_ids": ngrams.items_by_text(rows, ngram_ids, len(texts)),
        "spans": spans.to_arrow(len(texts)),
        "clean_text": texts.without(spans),
    }
