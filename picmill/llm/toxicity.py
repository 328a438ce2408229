"""Toxicity scoring with a pair of Kneser-Ney bigram models, one toxic and one ordinary.

Independently trained models differ on every rare n-gram by chance, and that noise outweighs the
few informative words. An n-gram therefore uses class-specific counts only if its usage differs
significantly between the classes; all others fall back to counts pooled across both classes.

Tokens are words. Words that start with the same toxic stem map to a single token, so the model
generalises to rare and unseen forms of an insult.
"""

import dataclasses
import functools
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from picmill.llm.frames import (
    Columns,
    annotate,
    map_text_batches,
    top_k_by_count,
    release_memory,
)
from picmill.llm.texts import (
    ALPHANUMERIC,
    TextBatch,
    Words,
    chain,
    unique_counts,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)
from picmill.runtime import checkpoint

CLASSES = ("ordinary", "toxic")
SHORTEST_STEM, LONGEST_STEM = 4, 16
DISCOUNT = 0.75
# A term is discriminative if the likelihood-ratio statistic of its document frequencies reaches
# MIN_EVIDENCE (p < 0.0001) and its per-class rates differ by a factor of at least MIN_RATE_RATIO.
MIN_EVIDENCE = 15.14
MIN_RATE_RATIO = 5.0

_START_TOKEN = 0
_EMPTY_INDEX = pd.Index([], np.uint64)
_DEDUP_KEYS = ("copy_key_1", "copy_key_2")


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class bigram model: ``P(token | previous) = direct[bigram] + backoff[previous] * unigram[token]``.

    Each table has one column per class and a final row for out-of-vocabulary keys. ``stems`` is
    sorted by ascending toxicity. A text scores 0.5 when its per-token log-likelihood ratio equals
    ``threshold``.
    """

    stems: pd.Index
    tokens: pd.Index
    unigram: np.ndarray
    backoff: np.ndarray
    bigrams: pd.Index
    direct: np.ndarray
    threshold: float = math.inf

    def log_ratios(self, texts: TextBatch) -> np.ndarray:
        """Return each text's per-token log-likelihood ratio (toxic vs. ordinary), or 0 if it has no tokens."""
        prev_tokens, tokens, rows = _extract_bigrams(texts, self.stems)
        token_indices = self.tokens.get_indexer(tokens)
        start_index = self.tokens.get_indexer(np.array([_START_TOKEN], np.uint64))
        prev_indices = np.where(
            prev_tokens == _START_TOKEN, start_index, np.roll(token_indices, 1)
        )
        probabilities = self.direct.take(
            self.bigrams.get_indexer(chain(prev_tokens, tokens)), axis=0
        )
        probabilities += self.backoff.take(prev_indices, axis=0) * self.unigram.take(
            token_indices, axis=0
        )
        ratios = np.bincount(
            rows, np.log(probabilities[:, 1] / probabilities[:, 0]), len(texts)
        )
        return ratios / np.maximum(np.bincount(rows, minlength=len(texts)), 1)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_per_class: int = 10_000,
    max_entries: int = 2**20,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Up to ``sample_per_class`` ids per class are sampled by hash, and their texts are deduplicated.
    Stems, tokens and bigrams are each capped at ``max_entries``; the probability mass of pruned
    entries goes to the backoff. The threshold minimises classification error on the sample.

    Null ids, texts and labels are ignored, and an id with both labels is treated as toxic. If
    either class has no words, the model scores every text 0.
    """
    sample = checkpoint(
        _deduplicate_sample(_sample_per_class(docs, labels, sample_per_class))
    )
    word_counts = annotate(
        sample,
        lambda texts: {"words": _words(TextBatch.of(texts)).counts},
        "words long",
    )
    class_sizes = word_counts.selectExpr(
        "sum(words * (1 - label))", "sum(words * label)"
    ).first()
    if not all(class_sizes):
        return ToxicityModel(
            _EMPTY_INDEX,
            _EMPTY_INDEX,
            np.ones((1, 2)),
            np.ones((1, 2)),
            _EMPTY_INDEX,
            np.zeros((1, 2)),
        )

    class_shares = {
        name: size / sum(class_sizes) for name, size in zip(CLASSES, class_sizes)
    }
    model = _fit_kneser_ney(
        sample,
        _select_toxic_stems(sample, class_shares, max_entries),
        class_shares,
        max_entries,
    )
    scored = score_toxicity(sample, model).select("label", "log_ratio").toArrow()
    threshold = _best_threshold(
        scored["log_ratio"].to_numpy(), scored["label"].to_numpy()
    )
    return dataclasses.replace(model, threshold=threshold)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``log_ratio``, ``score`` (0 to 1, increasing with the ratio) and ``predicted`` (1 if score >= 0.5).

    Reads only ``text``, without truncation, and needs no shuffle. Null, empty and wordless texts get
    ratio 0 and score 0.01, like any text that is equally likely under both models. Duplicate rows
    get identical results, other columns pass through, and empty input produces empty output.
    """
    score_fn = functools.partial(
        _score, docs.sparkSession.sparkContext.broadcast(model)
    )
    return annotate(docs, score_fn, "log_ratio double, score double, predicted int")


def _score(shared: Broadcast, column: pa.Array) -> Columns:
    model = shared.value
    ratios = model.log_ratios(TextBatch.of(column))
    # Softsign scaled to odds of 1:99 at ratio 0 and 1:1 at the threshold; it saturates slowly, avoiding ties.
    margin = 49 * (ratios / model.threshold - 1)
    scores = (1 + margin / (1 + np.abs(margin))) / 2 * math.isfinite(model.threshold)
    return {"log_ratio": ratios, "score": scores, "predicted": scores >= 0.5}


def _words(texts: TextBatch) -> Words:
    return texts.lower().words(ALPHANUMERIC)


def _factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code per hash and the position of one occurrence of each distinct hash."""
    codes, uniques = pd.factorize(hashes)
    positions = np.empty(len(uniques), np.int64)
    positions[codes] = np.arange(len(codes))
    return codes, positions


def _extract_prefixes(words: Words, indices: np.ndarray) -> Words:
    """Return the candidate stems of the words at ``indices``, grouped by word instead of by text."""
    max_lengths = np.minimum(words.ends[indices] - words.starts[indices], LONGEST_STEM)
    counts = np.maximum(max_lengths - SHORTEST_STEM + 1, 0)
    starts = np.repeat(words.starts[indices], counts)
    return Words(
        words.data,
        starts,
        starts + concat_ranges(SHORTEST_STEM, counts),
        sizes_to_offsets(counts),
    )


def _extract_bigrams(
    texts: TextBatch, stems: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the previous token, token and row index of each word. Tokens are hashes."""
    words = _words(texts)
    hashes = words.hashes()
    codes, positions = _factorize_hashes(hashes)
    prefixes = _extract_prefixes(words, positions)
    stem_ranks = np.full(len(positions), -1)
    np.maximum.at(stem_ranks, prefixes.rows, stems.get_indexer(prefixes.hashes()))
    tokens = np.where(
        stem_ranks < 0, hashes[positions], np.append(stems, np.uint64(0))[stem_ranks]
    )[codes]
    prev_tokens = np.roll(tokens, 1)
    prev_tokens[words.offsets[:-1][words.counts > 0]] = _START_TOKEN
    return prev_tokens, tokens, words.rows


def _sample_per_class(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Return ``label`` and ``text`` for the ``size`` ids with the smallest hashes in each class."""
    doc_labels = labels.select(
        "doc_id", F.col("toxic").cast("int").alias("label")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    doc_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    ordinary, toxic = (
        doc_labels.where(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(size)
        for label in (0, 1)
    )
    sampled_labels = F.broadcast(checkpoint(ordinary.union(toxic)))
    return (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("label", "text")
        .dropna()
    )


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Drop exact and near duplicates using MinHash, so their shared words do not appear discriminative."""

    def compute_minhashes(column: pa.Array) -> Columns:
        words = _words(TextBatch.of(column))
        hashes, rows = words.hashes(), words.rows
        for lag in (1, 2, 4):
            hashes[lag:] = mix64(
                chain(hashes[:-lag] * (rows[lag:] == rows[:-lag]), hashes[lag:])
            )
        keys = {}
        for name in _DEDUP_KEYS:
            hashes, keys[name] = mix64(hashes), np.full(
                len(column), np.iinfo(np.int64).max
            )
            np.minimum.at(keys[name], rows, hashes.view(np.int64))
        return keys

    sample = annotate(
        sample, compute_minhashes, ", ".join(f"{name} long" for name in _DEDUP_KEYS)
    )
    for name in _DEDUP_KEYS:
        min_row = F.min(F.struct(*sample.columns)).alias("row")
        sample = sample.groupBy("label", name).agg(min_row).select("row.*")
    return sample.select("label", "text")


def _count(
    sample: DataFrame, keys: list[str], extract_terms: Callable[[TextBatch], tuple]
) -> DataFrame:
    """Compute term and document frequencies per class; ``extract_terms`` returns key hashes and row indices."""
    count_cols = [*CLASSES, *(f"{name}_docs" for name in CLASSES)]

    def count_batch(batch: pa.RecordBatch) -> Columns:
        *hashes, rows = extract_terms(TextBatch.of(batch["text"]))
        codes, positions = _factorize_hashes(functools.reduce(chain, hashes))
        labels = batch["label"].to_numpy()
        distinct_pairs = np.divmod(unique_counts((codes << 32) + rows)[0], 2**32)
        counts = [
            np.bincount(term_codes[labels[doc_rows] == label], minlength=len(positions))
            for term_codes, doc_rows in ((codes, rows), distinct_pairs)
            for label in (0, 1)
        ]
        return dict(
            zip(
                keys + count_cols,
                [*(key[positions].view(np.int64) for key in hashes), *counts],
            )
        )

    batch_counts = map_text_batches(
        sample,
        count_batch,
        ", ".join(f"{name} long" for name in keys + count_cols),
        2**22,
    )
    return batch_counts.groupBy(keys).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def _select_toxic_stems(
    sample: DataFrame, class_shares: dict[str, float], limit: int
) -> pd.Index:
    """Return the hashes of prefixes significantly overrepresented in toxic texts, by ascending odds."""

    def extract_candidates(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        words = _words(texts)
        codes, positions = _factorize_hashes(words.hashes())
        prefixes = _extract_prefixes(words, positions)
        counts = prefixes.counts[codes]
        return prefixes.hashes()[
            concat_ranges(prefixes.offsets[codes], counts)
        ], np.repeat(words.rows, counts)

    odds = (F.col("toxic_docs") + 0.5) / (F.col("ordinary_docs") + 0.5)
    is_toxic = _is_discriminative(class_shares) & (
        odds > class_shares["toxic"] / class_shares["ordinary"]
    )
    top_stems = (
        _count(sample, ["stem"], extract_candidates)
        .where(is_toxic)
        .orderBy(odds.desc(), "stem")
        .limit(limit)
    )
    return pd.Index(
        top_stems.select("stem").toArrow()["stem"].to_numpy().view(np.uint64)[::-1]
    )


def _is_discriminative(class_shares: dict[str, float]) -> Column:
    """Test whether a term's document frequency differs between classes, by G-test and rate ratio."""
    doc_counts = {name: F.col(f"{name}_docs") for name in CLASSES}
    rates = {
        name: doc_counts[name] / (sum(doc_counts.values()) * class_shares[name])
        for name in CLASSES
    }
    g_statistic = 2 * sum(
        doc_counts[name] * F.log(F.greatest(rates[name], F.lit(1e-300)))
        for name in CLASSES
    )
    meets_rate_ratio = F.greatest(*rates.values()) >= MIN_RATE_RATIO * F.least(
        *rates.values()
    )
    return (g_statistic >= MIN_EVIDENCE) & meets_rate_ratio


def _with_discounted_counts(
    counts: DataFrame, class_shares: dict[str, float]
) -> DataFrame:
    """Add per-class counts before and after discounting, both scaled to the full sample size."""
    pooled_count = sum(F.col(name) for name in CLASSES)
    scaled_counts = {
        f"{prefix}_{name}": F.when(
            F.col("telling"), F.greatest(F.col(name) - discount, F.lit(0)) / share
        ).otherwise(pooled_count - discount)
        for prefix, discount in (("full", 0), ("kept", DISCOUNT))
        for name, share in class_shares.items()
    }
    return counts.withColumns(scaled_counts | {"shared": pooled_count})


def _fit_kneser_ney(
    sample: DataFrame, stems: pd.Index, class_shares: dict[str, float], limit: int
) -> ToxicityModel:
    """Estimate interpolated Kneser-Ney probabilities from the sample's n-gram counts."""
    tokens = _count(sample, ["token"], lambda texts: _extract_bigrams(texts, stems)[1:])
    bigrams = _count(
        sample, ["previous", "token"], lambda texts: _extract_bigrams(texts, stems)
    )
    discriminative = checkpoint(
        tokens.where(_is_discriminative(class_shares)).select(
            "token", F.lit(True).alias("marked")
        )
    )
    flagged = bigrams.join(discriminative, "token", "left").withColumn(
        "marked", F.isnotnull("marked")
    )
    bigrams = flagged.withColumn(
        "telling", F.col("marked") | _is_discriminative(class_shares)
    )
    bigrams = checkpoint(
        bigrams.select("previous", "token", "marked", "telling", *CLASSES)
    )
    bigrams = _with_discounted_counts(bigrams, class_shares)

    # The unigram model uses continuation counts: the number of distinct tokens that precede a token.
    continuation_aggs = [F.count_if(F.col(name) > 0).alias(name) for name in CLASSES]
    continuations = bigrams.groupBy("token", F.col("marked").alias("telling")).agg(
        *continuation_aggs
    )
    continuations = _with_discounted_counts(continuations, class_shares)
    history_aggs = [F.sum(f"full_{name}").alias(f"after_{name}") for name in CLASSES]
    histories = bigrams.groupBy(F.col("previous").alias("token")).agg(
        F.sum("shared").alias("uses"), *history_aggs
    )
    tokens = continuations.join(histories, "token", "full").fillna(0)
    tokens = checkpoint(tokens.withColumn("uses", F.greatest("uses", "shared")))
    return _collect_model(stems, tokens, bigrams, limit)


def _collect_model(
    stems: pd.Index, tokens: DataFrame, bigrams: DataFrame, limit: int
) -> ToxicityModel:
    """Collect the most frequent tokens and bigrams and normalise their counts into probability tables."""
    release_memory()
    totals = list(tokens.agg(*(F.sum(f"full_{name}") for name in CLASSES)).first())

    def collect_arrays(
        df: DataFrame, keys: list[str], prefixes: list[str]
    ) -> list[np.ndarray]:
        """Return the key arrays, then one matrix per prefix with a column per class and a final zero row."""
        count_cols = (
            F.col(f"{prefix}_{name}").cast("float")
            for prefix in prefixes
            for name in CLASSES
        )
        table = df.select(*keys, *count_cols).toArrow()
        matrices = [
            np.zeros((len(table) + 1, len(CLASSES)), np.float32) for _ in prefixes
        ]
        for prefix, matrix in zip(prefixes, matrices):
            for name, column in zip(CLASSES, matrix.T):
                column[:-1] = table[f"{prefix}_{name}"]
        return [*(table[key].to_numpy().view(np.uint64) for key in keys), *matrices]

    vocab, unigram, history_totals = collect_arrays(
        top_k_by_count(tokens, "uses", limit), ["token"], ["kept", "after"]
    )
    unigram /= totals
    unigram += (1 - unigram.sum(axis=0, dtype=np.float64)) / len(unigram)

    top_bigrams = top_k_by_count(bigrams.where("shared > 1"), "shared", limit)
    prev_tokens, next_tokens, direct = collect_arrays(
        top_bigrams, ["previous", "token"], ["kept"]
    )
    release_memory()
    histories = np.append(pd.Index(vocab).get_indexer(prev_tokens), -1)
    direct /= np.where(history_totals > 0, history_totals, np.inf)[histories]
    # If a history is unseen in one class, reuse the other class's bigram probabilities. Otherwise an
    # unseen word after an insult would be more likely under the ordinary model and offset the insult.
    direct = np.where((history_totals == 0)[histories], direct[:, ::-1], direct)
    direct_mass = np.column_stack(
        [
            np.bincount(histories % len(history_totals), probs, len(history_totals))
            for probs in direct.T
        ]
    )
    backoff = np.maximum(1 - direct_mass, np.finfo(np.float32).eps, dtype=np.float32)
    bigram_index = pd.Index(chain(prev_tokens, next_tokens))
    return ToxicityModel(stems, pd.Index(vocab), unigram, backoff, bigram_index, direct)


def _best_threshold(ratios: np.ndarray, labels: np.ndarray) -> float:
    """Return the positive threshold, midway between adjacent ratios, that minimises misclassifications."""
    unique_ratios = np.unique(np.append(ratios[ratios > 0], 0))
    thresholds = (unique_ratios[:-1] + unique_ratios[1:]) / 2
    true_negatives, false_negatives = (
        np.searchsorted(np.sort(ratios[labels == label]), thresholds)
        for label in (0, 1)
    )
    return (
        float(thresholds[np.argmin(false_negatives - true_negatives)])
        if len(thresholds)
        else math.inf
    )
