"""Scores documents by their marginal likelihood under a subword unigram model."""

import functools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from picmill.llm.frames import (
    Columns,
    annotate,
    map_text_batches,
    top_k_by_count,
    unique_column_name,
)
from picmill.llm.lattice import END, Lattice, SubwordModel
from picmill.llm.texts import NON_SPACE, TextBatch, lists_by_row
from picmill.runtime import checkpoint

# Per-word values that are summed for each document.
_SUM_COLUMNS = ("n_known", "base_score", "score", "vocabulary_score")
_MAX_COMMON_WORD_LENGTH = 32
_TEXT_BATCH_BYTES = 2**23
_WORD_BATCH_BYTES = 2**18


def score_likelihood(
    docs: DataFrame,
    vocabulary: SubwordModel,
    is_training: Column,
    adaptation: float = 0.5,
    max_broadcast_words: int = 2**19,
) -> DataFrame:
    """Replace ``text`` with its log10 likelihoods, training on the rows where ``is_training`` is true.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with one end token.

    - ``vocabulary_score`` marginalizes over all segmentations using the scores in ``vocabulary``.
    - ``score`` does the same after interpolating with the expected piece frequencies in the training
      data, which get weight ``adaptation``. The set of pieces never changes.
    - ``base_score`` is the baseline: a word unigram model with add-one smoothing.
    - ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens`` are counts.

    Pieces never cross word boundaries, so each distinct word is scored once. All words are counted.
    To avoid join skew, up to ``max_broadcast_words`` frequent short words are broadcast and only the
    rest are joined.

    A null or empty text consists of just the end token. A null ``is_training`` is treated as false.
    ``doc_id`` is not used: every row is counted and scored, including duplicates. Without training
    rows, ``score`` equals ``vocabulary_score`` and ``base_score`` is 0. Texts and words are never
    truncated. Other columns pass through, and empty input produces an empty result.
    """
    if not 0 <= adaptation < 1:
        raise ValueError("The adaptation must be at least 0 and below 1.")
    broadcast = docs.sparkSession.sparkContext.broadcast
    flagged = docs.select(
        "text", F.coalesce(is_training, F.lit(False)).alias("is_training")
    )
    partial_counts = map_text_batches(
        flagged, _count_words, "word binary, uses long, seen long", _TEXT_BATCH_BYTES
    )
    counts = checkpoint(
        partial_counts.groupBy("word").agg(
            *(F.sum(name).alias(name) for name in ("uses", "seen"))
        )
    )
    num_train_docs = flagged.filter("is_training").count()
    num_train_words, vocab_size = counts.agg(
        F.sum("seen"), F.count_if(F.col("seen") > 0)
    ).first()
    num_train_tokens = (num_train_words or 0) + num_train_docs
    vocab_size = vocab_size + (num_train_docs > 0)

    piece_counts = _expected_piece_counts(
        counts.filter("seen > 0"), broadcast(vocabulary)
    )
    piece_counts[END] = num_train_docs
    models = {
        "score": vocabulary.blended(piece_counts, adaptation),
        "vocabulary_score": vocabulary,
    }
    score_batch = functools.partial(_score_words, broadcast(models))
    words = annotate(
        counts,
        score_batch,
        "score double, vocabulary_score double",
        ["word"],
        _WORD_BATCH_BYTES,
    )
    baseline_columns = {
        "n_known": F.sign("seen"),
        "base_score": F.log10(F.col("seen") + 1),
    }
    words = checkpoint(words.withColumns(baseline_columns))

    end_token_values = {
        name: float(model.log_probs[END]) / math.log(10)
        for name, model in models.items()
    }
    end_token_values |= {
        "n_known": float(num_train_docs > 0),
        "base_score": math.log10(num_train_docs + 1),
    }
    doc_scores = _aggregate_word_scores(docs, words, max_broadcast_words)
    doc_scores = doc_scores.withColumns(
        {name: F.col(name) + end_token_values[name] for name in _SUM_COLUMNS}
    )
    log_normalizer = F.col("n_tokens") * math.log10(num_train_tokens + vocab_size + 1)
    return doc_scores.withColumns(
        {
            "n_known": F.col("n_known").cast("long"),
            "base_score": F.col("base_score") - log_normalizer,
            "train_tokens": F.lit(num_train_tokens).cast("long"),
        }
    )


def _count_words(batch: pa.RecordBatch) -> Columns:
    words = TextBatch.of(batch["text"]).lower().words(NON_SPACE)
    codes, distinct = words.encode()
    in_training = np.repeat(
        batch["is_training"].to_numpy(zero_copy_only=False), words.counts
    )
    counts, train_counts = (
        np.bincount(subset, minlength=len(distinct))
        for subset in (codes, codes[in_training])
    )
    return {"word": distinct, "uses": counts, "seen": train_counts}


def _expected_piece_counts(words: DataFrame, shared: Broadcast) -> np.ndarray:
    """Compute the expected count of each piece across all training words."""

    def count_pieces(batch: pa.RecordBatch) -> Columns:
        lattice = Lattice(shared.value, TextBatch.of(batch["word"]).strings())
        counts = lattice.expected_counts(shared.value, batch["seen"].to_numpy())
        return {"piece": np.flatnonzero(counts), "uses": counts[counts > 0]}

    partial_counts = map_text_batches(
        words, count_pieces, "piece int, uses double", _WORD_BATCH_BYTES, "word"
    )
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(),
        totals["uses"].to_numpy(),
        len(shared.value.log_probs),
    )


def _score_words(shared: Broadcast, words: pa.Array) -> Columns:
    lattice = Lattice(shared.value["score"], TextBatch.of(words).strings())
    return {
        name: lattice.log_likelihoods(model) / math.log(10)
        for name, model in shared.value.items()
    }


def _aggregate_word_scores(
    docs: DataFrame, words: DataFrame, max_broadcast_words: int
) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and the sums of ``_SUM_COLUMNS`` over its words."""
    short_words = words.filter(F.length("word") <= _MAX_COMMON_WORD_LENGTH)
    common_words = (
        top_k_by_count(short_words, "uses", max_broadcast_words)
        .select("word", *_SUM_COLUMNS)
        .toArrow()
    )
    lookup = docs.sparkSession.sparkContext.broadcast(common_words.combine_chunks())
    row_id_col = unique_column_name(docs, "row")
    rare_col = unique_column_name(docs, "rare")

    def sum_common_scores(column: pa.Array) -> Columns:
        tokens = TextBatch.of(column).lower().words(NON_SPACE)
        codes, distinct = tokens.encode()
        distinct = distinct.cast(pa.binary())
        lookup_indices = pc.index_in(distinct, lookup.value["word"])
        rows = tokens.rows
        values = {
            name: lookup.value[name].take(lookup_indices).fill_null(0).to_numpy()
            for name in _SUM_COLUMNS
        }
        sums = {
            name: np.bincount(rows, value[codes], len(column))
            for name, value in values.items()
        }
        is_rare = lookup_indices.is_null().to_numpy(zero_copy_only=False)[codes]
        rare_words = lists_by_row(
            rows[is_rare], distinct.take(codes[is_rare]), len(column)
        )
        return sums | {"n_tokens": tokens.counts + 1, rare_col: rare_words}

    schema = f"n_tokens long, {', '.join(f'{name} double' for name in _SUM_COLUMNS)}, {rare_col} array<binary>"
    partial_sums = annotate(
        docs, sum_common_scores, schema, batch_bytes=_TEXT_BATCH_BYTES
    ).drop("text")
    # Checkpoint so that the generated row ids stay stable if an executor is lost.
    partial_sums = checkpoint(
        partial_sums.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    joined = partial_sums.select(row_id_col, F.explode(rare_col).alias("word")).join(
        words.drop("uses", "seen"), "word"
    )
    rare_sums = joined.groupBy(row_id_col).agg(
        F.struct(*(F.sum(name).alias(name) for name in _SUM_COLUMNS)).alias(rare_col)
    )
    totals = {
        name: F.col(name) + F.coalesce(F.col(rare_col)[name], F.lit(0))
        for name in _SUM_COLUMNS
    }
    return (
        partial_sums.drop(rare_col)
        .join(rare_sums, row_id_col, "left")
        .withColumns(totals)
        .drop(row_id_col, rare_col)
    )
