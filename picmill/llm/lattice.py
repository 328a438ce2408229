"""Computes word likelihoods by marginalizing over all segmentations into subword pieces."""

import dataclasses
import itertools
import math
import sys
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import sentencepiece

from picmill.llm.texts import code_points, concat_ranges, run_starts

_ALPHABET_SIZE = sys.maxunicode + 1
# Indices of the special tokens in log_probs, stored after the regular pieces.
UNKNOWN, END = -2, -1


@dataclass(frozen=True)
class SubwordModel:
    """A unigram model that treats a text as independent pieces followed by an end token.

    Every word is prefixed with a space. An out-of-vocabulary character is modeled as the unknown
    piece followed by a uniform draw from all characters. Pieces are stored in a trie: node ``n + 1``
    has transition key ``steps[n]`` (parent * alphabet size + code point) and piece id ``node_pieces[n]``.
    """

    steps: pd.Index
    node_pieces: np.ndarray
    log_probs: np.ndarray

    @classmethod
    def of(cls, scores: Mapping[str, float]) -> Self:
        """Build a model from natural-log piece probabilities; both special tokens get the minimum score."""
        transitions, node_pieces = {}, []
        for piece_id, piece in enumerate(scores):
            node = 0
            for character in piece:
                node = transitions.setdefault(
                    node * _ALPHABET_SIZE + ord(character), len(transitions) + 1
                )
            node_pieces += [-1] * (len(transitions) - len(node_pieces))
            node_pieces[node - 1] = piece_id
        log_probs = np.array(
            [*scores.values(), *[min(scores.values())] * 2], np.float64
        )
        return cls(
            pd.Index(list(transitions)),
            np.array(node_pieces),
            log_probs - np.logaddexp.reduce(log_probs),
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> Self:
        """Load the regular pieces and their scores from a SentencePiece model file.

        Unigram models store log-probabilities. BPE models store integer merge ranks, which order
        the pieces by frequency and are converted to probabilities using Zipf's law.
        """
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        ids = [
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array(processor.get_score(ids))
        if np.array_equal(scores, scores.round()):
            scores = -np.log1p(np.argsort(-scores, kind="stable").argsort())
        pieces = (
            piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ")
            for piece in processor.id_to_piece(ids)
        )
        return cls.of(dict(zip(pieces, scores)))

    def blended(self, counts: np.ndarray, weight: float) -> Self:
        """Interpolate the piece probabilities with normalized ``counts``, weighting the counts by ``weight``."""
        if not counts.any():
            return self
        probabilities = (1 - weight) * np.exp(
            self.log_probs
        ) + weight * counts / counts.sum()
        return dataclasses.replace(self, log_probs=np.log(probabilities))


class Lattice:
    """A segmentation lattice for a batch of words: nodes are positions and arcs are piece occurrences."""

    def __init__(self, model: SubwordModel, words: list[str]):
        # The trailing character is only a placeholder for each word's final node.
        codes, offsets = code_points([f" {word}." for word in words])
        sizes = np.diff(offsets)
        self._last = offsets[1:] - 1
        self._words = np.repeat(np.arange(len(words)), sizes)
        self._before = concat_ranges(0, sizes)
        self._after = sizes[self._words] - 1 - self._before

        arcs = []
        starts = np.flatnonzero(self._after)
        nodes = np.zeros(len(starts), np.int64)
        for length in itertools.count(1):
            transitions = model.steps.get_indexer(
                nodes * _ALPHABET_SIZE + codes[starts + length - 1]
            )
            piece_ids = np.where(transitions >= 0, model.node_pieces[transitions], -1)
            if length == 1:
                piece_ids[piece_ids < 0] = len(model.log_probs) + UNKNOWN
            arcs.append(
                np.stack([starts, starts + length, piece_ids])[
                    :, piece_ids >= 0
                ].astype(np.int32)
            )
            can_extend = (transitions >= 0) & (self._after[starts] > length)
            starts = starts[can_extend]
            nodes = transitions[can_extend] + 1
            if not len(starts):
                break
        self._starts, self._ends, self._pieces = np.concatenate(arcs, axis=1)

    def log_likelihoods(self, model: SubwordModel) -> np.ndarray:
        """Return the natural log of each word's probability, marginalized over all segmentations."""
        return _forward(self._starts, self._ends, self._weights(model), self._before)[
            self._last
        ]

    def expected_counts(
        self, model: SubwordModel, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts with the forward-backward algorithm, weighted by ``word_counts``."""
        weights = self._weights(model)
        forward = _forward(self._starts, self._ends, weights, self._before)
        backward = _forward(self._ends, self._starts, weights, self._after)
        word_ids = self._words[self._starts]
        posteriors = np.exp(
            forward[self._starts]
            + weights
            + backward[self._ends]
            - forward[self._last][word_ids]
        )
        return np.bincount(
            self._pieces, posteriors * word_counts[word_ids], len(model.log_probs)
        )

    def _weights(self, model: SubwordModel) -> np.ndarray:
        log_probs = model.log_probs.copy()
        log_probs[UNKNOWN] -= math.log(_ALPHABET_SIZE)
        return log_probs[self._pieces]


def _forward(
    sources: np.ndarray, targets: np.ndarray, weights: np.ndarray, depths: np.ndarray
) -> np.ndarray:
    """Compute the log of the total weight of all paths to each node, vectorized over nodes of equal depth."""
    order = ((depths[targets] << 32) + targets).argsort()
    sources, weights = sources[order], weights[order]
    first_arcs = np.flatnonzero(run_starts(targets[order]))
    nodes = targets[order[first_arcs]]
    arc_bounds = np.append(first_arcs, len(order))
    totals = np.zeros(len(depths))
    for start, end in itertools.pairwise(
        [*np.flatnonzero(run_starts(depths[nodes])).tolist(), len(nodes)]
    ):
        arcs = slice(arc_bounds[start], arc_bounds[end])
        incoming_weights = totals[sources[arcs]] + weights[arcs]
        totals[nodes[start:end]] = np.logaddexp.reduceat(
            incoming_weights, first_arcs[start:end] - arcs.start
        )
    return totals
