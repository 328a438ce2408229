"""A bag-of-words text encoder backed by a table of word vectors.

Text is lowercased and split on whitespace; the vectors of in-vocabulary words are summed and the
result is L2-normalised. A text with no in-vocabulary words gets the zero vector.
"""

import re
import uuid
from dataclasses import dataclass, field

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from picmill.arrays import to_matrix, normalize_rows
from picmill.functions.text import WHITE_SPACE
from picmill.functions.vectors import is_valid_vector
from picmill.models.base import BatchFunction

MAX_BROADCAST_BYTES = 256 * 2**20
_WORD = re.compile(f"[^{WHITE_SPACE}]+")


@dataclass(frozen=True)
class BroadcastWordVectors:
    """Word vectors broadcast to every worker and held in memory."""

    weights: Broadcast = field(compare=False)
    dimension: int
    version: uuid.UUID = field(default_factory=uuid.uuid4)

    def load(self) -> BatchFunction:
        words, matrix = self.weights.value
        word_to_index = {word: index for index, word in enumerate(words)}

        def sum_word_vectors(text: str) -> np.ndarray:
            # Sort so that the floating-point sum is bitwise identical regardless of word order.
            indices = sorted(
                word_to_index[word]
                for word in _WORD.findall(text.lower())
                if word in word_to_index
            )
            total = np.zeros(self.dimension)
            for start in range(0, len(indices), 4096):
                total += matrix[indices[start : start + 4096]].sum(
                    axis=0, dtype=np.float64
                )
            return total

        return lambda texts: normalize_rows(
            np.array([sum_word_vectors(text) for text in texts])
        )


@dataclass(frozen=True)
class JoinedWordVectors:
    """Word vectors too large to broadcast; ``embed_text`` looks them up with a join instead."""

    table: DataFrame
    dimension: int


def word_vector_encoder(
    word_vectors: DataFrame,
    dimension: int,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> BroadcastWordVectors | JoinedWordVectors:
    """Build an encoder from a table of ``word`` and ``vector``, skipping rows with invalid vectors."""
    valid_df = word_vectors.filter(is_valid_vector("vector", dimension)).select(
        "word", "vector"
    )
    if word_vectors.count() * 4 * dimension > max_broadcast_bytes:
        return JoinedWordVectors(valid_df, dimension)
    table = valid_df.toArrow()
    weights = table["word"].to_pylist(), to_matrix(table["vector"], np.float32)
    return BroadcastWordVectors(
        valid_df.sparkSession.sparkContext.broadcast(weights), dimension
    )
