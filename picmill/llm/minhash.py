"""Circulant MinHash signatures of word shingles, and exact Jaccard similarities.

See Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation" (2022).
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np
import pandas as pd

from picmill.llm.texts import (
    NON_SPACE,
    TextBatch,
    Words,
    chain,
    unique_counts,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)

# Batch sizes for shingles and for columns of the shared-shingle incidence matrix.
_SHINGLES_PER_STEP = 2**16
_COLUMNS_PER_STEP = 2**12


@dataclass(frozen=True)
class CirculantMinHash:
    """Computes signatures of ``bands * rows`` hash values using only two permutations.

    The first permutation maps shingles to 32-bit positions. Hash value ``k`` is the minimum of the
    second permutation, circularly shifted by ``k``, over those positions.
    """

    bands: int
    rows: int

    @classmethod
    def sized_for(
        cls, threshold: float, miss_rate: float, max_hashes: int = 160
    ) -> Self:
        """Choose the most rows per band that fit in ``max_hashes`` and meet ``miss_rate`` at ``threshold``."""
        for rows in range(16, 0, -1):
            collision_prob = min(threshold**rows, 1 - miss_rate)
            bands = math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
            if bands * rows <= max_hashes:
                break
        return cls(bands, rows)

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one signature column per non-empty set of 64-bit shingles; set ``i`` starts at ``offsets[i]``."""
        min_hashes = np.full(
            (self.bands * self.rows, len(offsets)), 2**32 - 1, np.uint32
        )
        for start in range(0, len(shingles), _SHINGLES_PER_STEP):
            positions = _first_permutation(
                (shingles[start : start + _SHINGLES_PER_STEP] >> 32).astype(np.uint32)
            )
            set_slice = slice(
                offsets.searchsorted(start, "right") - 1,
                offsets.searchsorted(start + len(positions)),
            )
            set_starts = np.maximum(offsets[set_slice] - start, 0)
            for shift, signature_row in enumerate(min_hashes[:, set_slice]):
                values = _second_permutation(positions - np.uint32(shift))
                np.minimum(
                    signature_row,
                    np.minimum.reduceat(values, set_starts),
                    out=signature_row,
                )
        return min_hashes

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of LSH keys per signature, hashing each band together with its index."""
        keys = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))[:, None]
        for min_hashes in signatures.reshape(self.rows, self.bands, -1):
            keys = mix64(chain(keys, min_hashes))
        return keys.T.view(np.int64)


# Both permutations use odd multipliers and xorshifts, with constants from MurmurHash3.
def _first_permutation(values: np.ndarray) -> np.ndarray:
    values *= np.uint32(0xCC9E2D51)
    values ^= values >> np.uint32(15)
    return values


def _second_permutation(values: np.ndarray) -> np.ndarray:
    values *= np.uint32(0x85EBCA6B)
    values ^= values >> np.uint32(13)
    values *= np.uint32(0xC2B2AE35)
    return values


def _pad_for_shingling(
    words: Words, symbols: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Zero-pad the symbols after each text; return them with shingle start indices and per-text shingle counts."""
    padded = np.insert(symbols, np.repeat(words.offsets[1:], size - 1), 0)
    counts = np.where(words.counts > 0, np.maximum(words.counts - size + 1, 1), 0)
    return (
        padded,
        concat_ranges(words.offsets[:-1] + (size - 1) * np.arange(len(counts)), counts),
        counts,
    )


def shingle_hashes(texts: TextBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all shingles, including duplicates, and the per-text offsets."""
    words = texts.lower().words(NON_SPACE)
    padded, starts, counts = _pad_for_shingling(words, words.hashes(), size)
    hashes = padded
    for shift in range(1, size):
        hashes = chain(hashes[:-1], padded[shift:])
    return mix64(hashes[starts]), sizes_to_offsets(counts)


def similar_pairs(
    texts: TextBatch, size: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of texts whose full, unhashed shingle sets have Jaccard similarity >= ``threshold``."""
    words = texts.lower().words(NON_SPACE)
    padded, starts, counts = _pad_for_shingling(
        words, words.encode()[0].astype(np.int64) + 1, size
    )
    shingles = padded[starts]
    for shift in range(1, size):
        shingles = pd.factorize(shingles * (len(padded) + 1) + padded[starts + shift])[
            0
        ]
    text_ids = np.repeat(np.arange(len(texts)), counts)
    shingles, text_ids = np.divmod(unique_counts((shingles << 32) + text_ids)[0], 2**32)
    set_sizes = np.bincount(text_ids, minlength=len(texts))

    is_shared = np.bincount(shingles) > 1
    columns = (np.cumsum(is_shared) - 1)[shingles]
    text_ids = text_ids[is_shared[shingles]]
    columns = columns[is_shared[shingles]]
    intersection = np.zeros((len(texts), len(texts)), np.int64)
    for column_start in range(0, is_shared.sum(), _COLUMNS_PER_STEP):
        entries = slice(
            *columns.searchsorted([column_start, column_start + _COLUMNS_PER_STEP])
        )
        incidence = np.zeros(
            (len(texts), columns[entries][-1] - column_start + 1), np.float32
        )
        incidence[text_ids[entries], columns[entries] - column_start] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    cutoff = Fraction(threshold).limit_denominator(10**6)
    is_similar = (
        intersection * cutoff.denominator
        >= (set_sizes[:, None] + set_sizes - intersection) * cutoff.numerator
    )
    return np.nonzero(np.triu(is_similar & (intersection > 0), 1))
