"""Executor-side text utilities: one flat byte buffer per batch, with word splitting and hashing."""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash

_BYTES = np.arange(256)
# Lookup tables for word bytes: everything except ASCII whitespace, or except ASCII non-alphanumerics.
NON_SPACE = ~np.isin(_BYTES, list(b" \t\n\v\f\r"))
ALPHANUMERIC = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])

SPANS_TYPE = "array<struct<start: int, end: int>>"

# Odd multipliers with well-distributed bits, from the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_VECTORISED_WORD_BYTES = 32


@dataclass(frozen=True)
class TextBatch:
    """A batch of texts in a flat byte buffer, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Build a batch from an Arrow string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: slice) -> Self:
        offsets = self.offsets[rows.start : rows.stop + 1]
        return type(self)(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Convert the texts to an Arrow binary column."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def batches(self, batch_bytes: int) -> Iterator[Self]:
        """Yield consecutive batches of about ``batch_bytes`` bytes without splitting any text."""
        return (
            self[rows] for rows in balanced_slices(np.diff(self.offsets), batch_bytes)
        )

    def lower(self) -> Self:
        """Return a batch with ASCII letters lowercased."""
        return type(self)(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets
        )

    def words(self, word_byte_mask: np.ndarray) -> "Words":
        """Split the texts into words: maximal runs of the bytes selected by ``word_byte_mask``."""
        in_word = np.frombuffer(
            self.data.tobytes().translate(word_byte_mask.tobytes()), bool
        )
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        ends = np.flatnonzero(in_word > continues_word[1:]) + 1
        return Words(self.data, starts, ends, np.searchsorted(starts, self.offsets))

    def strings(self) -> list[str]:
        """Decode the texts as UTF-8, replacing invalid bytes with U+FFFD."""
        return [text.decode(errors="replace") for text in self.to_arrow().to_pylist()]

    def without(self, spans: "Spans") -> pa.BinaryArray:
        """Remove already merged ``spans`` from each text, returning null for texts with no spans."""
        starts, ends = (
            self.offsets[spans.rows] + bound for bound in (spans.starts, spans.ends)
        )
        bounds = np.concatenate(
            [[0], np.stack([starts, ends], axis=1).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        cumulative_removed = sizes_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        result = type(self)(
            self.data[keep_mask], self.offsets - cumulative_removed
        ).to_arrow()
        is_unchanged = np.bincount(spans.rows, minlength=len(self)) == 0
        return result.take(pa.array(np.arange(len(self)), mask=is_unchanged)).cast(
            pa.binary()
        )


@dataclass(frozen=True)
class Words:
    """Word boundaries: word ``w`` is ``data[starts[w]:ends[w]]``, and text ``i`` starts at word ``offsets[i]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def encode(self) -> tuple[np.ndarray, pa.LargeBinaryArray]:
        """Dictionary-encode the words, returning the indices and the dictionary."""
        bounds = np.append(
            np.stack([self.starts, self.ends], axis=1).ravel(), len(self.data)
        )
        words_and_gaps = TextBatch(self.data, bounds).to_arrow()
        encoded = words_and_gaps.take(
            np.arange(0, 2 * len(self), 2)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word."""
        packed_bytes = _eight_byte_view(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(
            chain(
                lengths.astype(np.uint64),
                _leading_bytes(packed_bytes[self.starts], lengths),
            )
        )
        pending_words = np.flatnonzero(lengths > 8)
        for offset in range(8, _VECTORISED_WORD_BYTES, 8):
            remaining = lengths[pending_words] - offset
            chunks = _leading_bytes(
                packed_bytes[self.starts[pending_words] + offset], remaining
            )
            hashes[pending_words] = mix64(hashes[pending_words] ^ chunks)
            pending_words = pending_words[remaining > 8]
        for word in pending_words:
            hashes[word] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word] : self.ends[word]]
            )
        return hashes


@dataclass(frozen=True)
class Spans:
    """Half-open intervals, where span ``i`` is relative to the start of text ``rows[i]``."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, column: pa.ListArray) -> Self:
        """Build spans from a list column of ``start``/``end`` structs, treating null lists as empty."""
        rows = np.repeat(np.arange(len(column)), column.value_lengths().fill_null(0))
        spans = column.flatten()
        return cls(
            rows,
            *(
                spans.field(name).to_numpy().astype(np.int64)
                for name in ("start", "end")
            )
        )

    def __add__(self, other: Self) -> Self:
        pairs = (
            (self.rows, other.rows),
            (self.starts, other.starts),
            (self.ends, other.ends),
        )
        return type(self)(*map(np.concatenate, pairs))

    def _on_one_line(self) -> tuple[np.ndarray, np.ndarray]:
        return np.sort((self.rows << 32) + self.starts), np.sort(
            (self.rows << 32) + self.ends
        )

    @classmethod
    def _from_one_line(cls, starts: np.ndarray, ends: np.ndarray) -> Self:
        return cls(starts >> 32, starts % 2**32, ends % 2**32)

    def merged(self) -> Self:
        """Merge overlapping and adjacent spans, returning them in sorted order."""
        starts, ends = self._on_one_line()
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = starts[1:] > ends[:-1]
        return self._from_one_line(starts[is_boundary[:-1]], ends[is_boundary[1:]])

    def minus(self, excluded: Self) -> Self:
        """Subtract ``excluded``, which must lie within these spans. Spans within each set must be disjoint."""
        starts, ends = (
            self + type(self)(excluded.rows, excluded.ends, excluded.starts)
        )._on_one_line()
        return self._from_one_line(starts[starts < ends], ends[starts < ends])

    def to_arrow(self, num_rows: int) -> pa.ListArray:
        """Convert sorted spans to an Arrow list column with ``num_rows`` rows, one per text."""
        bounds = [self.starts.astype(np.int32), self.ends.astype(np.int32)]
        return lists_by_row(
            self.rows, pa.StructArray.from_arrays(bounds, ["start", "end"]), num_rows
        )


def lists_by_row(rows: np.ndarray, values: pa.Array, num_rows: int) -> pa.ListArray:
    """Group values, already sorted by row index, into a column of ``num_rows`` lists."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(num_rows + 1)).astype(np.int32), values
    )


def code_points(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points of all strings and the string offsets."""
    codes = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    return codes, sizes_to_offsets(
        np.fromiter(map(len, strings), np.int64, len(strings))
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom permutation of the 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_1
    values ^= values >> np.uint64(27)
    values *= _MIX_2
    values ^= values >> np.uint64(31)
    return values


def chain(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Extend each sequence's polynomial hash with the hash of its next element."""
    return hashes * _GOLDEN + following


def _eight_byte_view(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a zero-padded, little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def _leading_bytes(packed_bytes: np.ndarray, count: int | np.ndarray) -> np.ndarray:
    """Mask values from ``_eight_byte_view`` to their first ``count`` bytes."""
    return packed_bytes & _LOW_BYTE_MASKS[np.minimum(count, 8)]


def gram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of every ``length``-byte n-gram in ``data``, indexed by start position."""
    num_grams = max(len(data) - length + 1, 0)
    chunk_hashes = mix64(_leading_bytes(_eight_byte_view(data), length) + _GOLDEN)
    hashes = chunk_hashes[:num_grams]
    for offset in range(8, length, 8):
        hashes = chain(hashes, chunk_hashes[min(offset, length - 8) :][:num_grams])
    return hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    values = np.sort(values)
    run_offsets = np.flatnonzero(run_starts(values))
    return values[run_offsets], np.diff(run_offsets, append=len(values))


def balanced_slices(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Return consecutive slices that each total about ``target_size``, or one empty slice for empty input."""
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes + 1) // target_size)) + 1
    return [
        slice(*bounds)
        for bounds in itertools.pairwise([0, *split_points.tolist(), len(sizes)])
    ]
