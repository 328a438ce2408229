"""Identifies languages with a nearest-centroid classifier on TF-IDF vectors of character n-grams."""

import functools
import itertools
import sys
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from picmill.arrays import from_matrix, to_matrix, normalize_rows
from picmill.llm.frames import Columns, annotate, map_text_batches
from picmill.llm.texts import TextBatch, code_points, unique_counts, sizes_to_offsets
from picmill.runtime import checkpoint

UNDETERMINED = "und"
# Features are hashed character n-grams from length 2 up to this length.
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 16
FEATURES = 2**FEATURE_BITS
# With FEATURES values each, the centroids take at most 256 MiB.
MAX_CENTROIDS = 1024

_STEP_BYTES = 2**18
_KMEANS_ITERATIONS = 12
# 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CENTROID_SCHEMA = pa.schema(
    {"lang": pa.string(), "centroid": pa.list_(pa.float32()), "radius": pa.float64()}
)


@dataclass(frozen=True)
class LanguageModel:
    """Column ``c`` of ``centroids`` represents ``languages[c]`` within cosine distance ``radii[c]``."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: np.ndarray


def train_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 2000,
    rejection_rate: float = 0.005,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with no language or no letters.

    Document frequencies are counted over all rows. For each language, at most
    ``sample_per_language`` distinct texts, sampled by hash, are clustered with spherical k-means. The
    language's radius is the ``1 - rejection_rate`` quantile of their cosine distances to the nearest
    centroid.
    """
    labelled = docs.select("lang", "text").filter(
        F.isnotnull("lang") & F.isnotnull("text")
    )
    max_languages = MAX_CENTROIDS // centroids_per_language
    if docs.select("lang").dropna().distinct().count() > max_languages:
        raise ValueError(
            f"At most {max_languages} languages can have {centroids_per_language} centroids each."
        )

    counts = map_text_batches(
        labelled.select("text"), _document_frequencies, "feature int, texts long", 2**26
    )
    totals = counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    frequencies = np.bincount(
        totals["feature"].to_numpy(), totals["texts"].to_numpy(), FEATURES + 1
    )
    idf = (
        1 + np.log((1 + frequencies[FEATURES]) / (1 + frequencies[:FEATURES]))
    ).astype(np.float32)

    def vectorise(batch: pa.RecordBatch) -> Columns:
        vectors = _SparseVectors.count(TextBatch.of(batch["text"])).weighted(idf)
        return {"lang": batch["lang"], "draw": batch["draw"], **vectors.to_columns()}

    def cluster_sample(sample: pa.Table) -> pa.Table:
        return _fit_centroids(
            sample.sort_by("draw"), centroids_per_language, rejection_rate
        )

    schema = "lang string, draw long, features array<int>, weights array<float>"
    vectors = map_text_batches(
        _sample_per_language(labelled, sample_per_language),
        vectorise,
        schema,
        _STEP_BYTES,
    )
    by_language = vectors.filter(F.size("features") > 0).groupBy("lang")
    clusters = by_language.applyInArrow(
        cluster_sample, "lang string, centroid array<float>, radius double"
    )
    clusters = clusters.toArrow().sort_by("lang")
    centroids = (
        to_matrix(clusters["centroid"], np.float32).reshape(-1, FEATURES).T.copy()
    )
    return LanguageModel(
        idf, centroids, clusters["lang"].to_pylist(), clusters["radius"].to_numpy()
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity to the nearest centroid) and ``rejected``.

    A text is rejected if it lies outside that centroid's radius, meaning it is in an unknown language,
    is noise, or is too short to classify. Only ``text`` is read, in full, and nothing is shuffled.

    A text that is null or has no letters gets ``und`` with score 0 and is rejected, as does every text
    if the model has no languages. Ties go to the language that sorts first. Duplicate rows get
    identical results, other columns pass through, and empty input gives an empty result.
    """
    classify_fn = functools.partial(
        _classify, docs.sparkSession.sparkContext.broadcast(model)
    )
    schema = "lang_pred string, score double, rejected boolean"
    return annotate(docs, classify_fn, schema, batch_bytes=_STEP_BYTES)


@functools.cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to 0."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalpha() else 0 for c in characters), np.uint32
    )


@dataclass(frozen=True)
class _SparseVectors:
    """Sparse vectors in CSR format; vector ``i`` has the entries from ``offsets[i]`` to ``offsets[i + 1]``."""

    offsets: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def count(cls, texts: TextBatch) -> Self:
        """Count hashed n-grams, collapsing each run of non-letters into one separator."""
        codes, offsets = code_points([f" {text} " for text in texts.strings()])
        letters = _build_lowercase_table()[codes]
        keep_mask = letters != 0
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[offsets[:-1]] = True
        row_bases = (np.arange(len(texts) + 1) * FEATURES).astype(
            np.min_scalar_type(len(texts) * FEATURES)
        )
        letters = letters[keep_mask]
        char_bases = np.repeat(row_bases[:-1], np.diff(offsets))[keep_mask]
        keys, hashes = [], letters * _HASH_MULTIPLIER
        for size in range(2, MAX_NGRAM_LENGTH + 1):
            hashes = (
                (hashes[:-1] >> 15) ^ hashes[:-1] ^ letters[size - 1 :]
            ) * _HASH_MULTIPLIER
            ngram_bases = char_bases[size - 1 :]
            keys.append(
                (ngram_bases + (hashes >> (32 - FEATURE_BITS)))[
                    ngram_bases == char_bases[: len(ngram_bases)]
                ]
            )
        keys, counts = unique_counts(np.concatenate(keys))
        return cls(
            np.searchsorted(keys, row_bases), (keys % FEATURES).astype(np.int32), counts
        )

    @classmethod
    def of(cls, table: pa.Table) -> Self:
        features, weights = (
            table[name].combine_chunks() for name in ("features", "weights")
        )
        offsets = sizes_to_offsets(features.value_lengths().to_numpy())
        return cls(offsets, features.flatten().to_numpy(), weights.flatten().to_numpy())

    def to_columns(self) -> Columns:
        as_lists = functools.partial(
            pa.ListArray.from_arrays, self.offsets.astype(np.int32)
        )
        return {"features": as_lists(self.features), "weights": as_lists(self.weights)}

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def weighted(self, idf: np.ndarray) -> Self:
        """Return L2-normalized ``sqrt(count) * idf``. Unlike log scaling, this is invariant to text length."""
        weights = np.sqrt(self.weights, dtype=np.float32) * idf[self.features]
        non_empty = self.sizes > 0
        norms = np.sqrt(
            np.add.reduceat(weights * weights, self.offsets[:-1][non_empty])
        )
        return type(self)(
            self.offsets,
            self.features,
            weights / np.repeat(norms, self.sizes[non_empty]),
        )

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return the dot product of each vector with each column of ``centroids``."""
        products = np.zeros((len(self.sizes), centroids.shape[1]))
        for row, (start, end) in enumerate(itertools.pairwise(self.offsets.tolist())):
            products[row] = self.weights[start:end] @ centroids.take(
                self.features[start:end], axis=0
            )
        return products.clip(0, 1)


def _document_frequencies(batch: pa.RecordBatch) -> Columns:
    """Count the documents containing each feature; index ``FEATURES`` counts those with any feature."""
    doc_counts = np.zeros(FEATURES + 1, np.int64)
    for chunk in TextBatch.of(batch["text"]).batches(_STEP_BYTES):
        vectors = _SparseVectors.count(chunk)
        doc_counts += np.append(
            np.bincount(vectors.features, minlength=FEATURES), np.sum(vectors.sizes > 0)
        )
    return {"feature": np.flatnonzero(doc_counts), "texts": doc_counts[doc_counts > 0]}


def _sample_per_language(labelled: DataFrame, size: int) -> DataFrame:
    """Sample the lowest-hash text in each of ``size`` buckets per language, shuffling only sampled texts."""
    hashed = labelled.withColumn("draw", F.xxhash64("text"))
    min_hashes = hashed.groupBy("lang", F.pmod("draw", size)).agg(
        F.min("draw").alias("draw")
    )
    sample_keys = checkpoint(min_hashes.select("lang", "draw"))
    return hashed.join(
        F.broadcast(sample_keys), ["lang", "draw"], "left_semi"
    ).distinct()


def _fit_centroids(
    sample: pa.Table, num_clusters: int, rejection_rate: float
) -> pa.Table:
    """Run spherical k-means on one language's sample, initialized by grouping vectors by feature count."""
    vectors = _SparseVectors.of(sample)
    nearest = (
        vectors.sizes.argsort(kind="stable").argsort() * num_clusters // len(sample)
    )
    for _ in range(_KMEANS_ITERATIONS):
        clusters, assignments = np.unique(nearest, return_inverse=True)
        flat_indices = (
            np.repeat(assignments * FEATURES, vectors.sizes) + vectors.features
        )
        sums = np.bincount(
            flat_indices, vectors.weights, len(clusters) * FEATURES
        ).reshape(-1, FEATURES)
        centroids = normalize_rows(sums).astype(np.float32)
        similarities = vectors.cosines(centroids.T.copy())
        nearest = similarities.argmax(axis=1)
        if np.array_equal(nearest, assignments):
            break
    radius = np.quantile(
        1 - similarities.max(axis=1), 1 - rejection_rate, method="higher"
    )
    languages = sample["lang"].take([0] * len(centroids))
    return pa.table(
        [languages, from_matrix(centroids), np.full(len(centroids), radius)],
        _CENTROID_SCHEMA,
    )


def _classify(shared: Broadcast, column: pa.Array) -> Columns:
    model = shared.value
    vectors = _SparseVectors.count(TextBatch.of(column)).weighted(model.idf)
    # Append a sentinel centroid that always rejects. It is used only if there are no letters or no languages.
    similarities = np.column_stack(
        [vectors.cosines(model.centroids), np.zeros(len(column))]
    )
    nearest = np.where(
        vectors.sizes > 0, similarities.argmax(axis=1), len(model.languages)
    )
    scores = similarities.max(axis=1)
    return {
        "lang_pred": pa.array([*model.languages, UNDETERMINED]).take(nearest),
        "score": scores,
        "rejected": 1 - scores > np.append(model.radii + 1e-6, 0)[nearest],
    }
