"""Compute token counts that exactly match the tokenizer library, without returning token IDs."""

import functools
import itertools
import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import DataFrame

from picmill.llm.frames import Columns, annotate
from picmill.llm.texts import NON_SPACE, TextBatch, Words, balanced_slices

# Bytes of text to split into segments at a time. The tokenizer receives smaller batches.
_STEP_BYTES = 2**22
_ENCODE_BATCH_BYTES = 2**16
# Per-worker token count cache limits: number of segments and maximum bytes per segment.
_MEMO_PARTS, _MEMO_PART_BYTES = 2**19, 48

# Synthetic text with edge cases where tokenizers differ, used to check whether splitting changes the tokens.
_PROBE_TEXT = "It's  a test, 12 345 of the <|endoftext|> x <s> naïve   words .\n  New\tline\n( ) 中 文  "


@dataclass
class Tokenizer:
    """A serializable wrapper for sending a ``tokenizers`` JSON file or SentencePiece model to executors."""

    content: bytes
    is_sentencepiece: bool
    _memo: dict[bytes, int] = field(default_factory=dict, repr=False)

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a ``.json`` or ``.model`` file, which only needs to exist on the driver."""
        if Path(path).suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer.")
        return cls(Path(path).read_bytes(), Path(path).suffix == ".model")

    def __reduce__(self):
        return type(self), (self.content, self.is_sentencepiece)

    @functools.cached_property
    def encode(self) -> Callable[[list[str]], list[list[int]]]:
        """A function that encodes texts as token IDs, without added special tokens, truncation or padding."""
        if self.is_sentencepiece:
            model = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return functools.partial(model.encode, num_threads=1)
        # Default to a single thread because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model = tokenizers.Tokenizer.from_buffer(self.content)
        model.no_truncation()
        model.no_padding()
        return lambda texts: [
            encoding.ids
            for encoding in model.encode_batch_fast(texts, add_special_tokens=False)
        ]

    @functools.cached_property
    def cut_bytes(self) -> bytes:
        """The delimiters the tokenizer already splits before; empty if every candidate set changes the tokens."""
        added_tokens = (
            [] if self.is_sentencepiece else json.loads(self.content)["added_tokens"]
        )
        text = _PROBE_TEXT + "".join(f"a {token['content']} " for token in added_tokens)
        probe = TextBatch.of(pa.array([text]))
        for delimiters in (b" \n,.", b" \n", b" "):
            bounds = (
                pair
                for segments in self._parts(probe, delimiters)
                for pair in zip(segments.starts, segments.ends)
            )
            segment_texts = [
                probe.data[start:end].tobytes().decode() for start, end in bounds
            ]
            if (
                list(itertools.chain(*self.encode(segment_texts)))
                == self.encode([text])[0]
            ):
                return delimiters
        return b""

    def lengths(self, texts: TextBatch) -> np.ndarray:
        """Count the tokens in each text. Repeated segments, which include most words, are encoded once."""
        totals = np.zeros(len(texts))
        for segments in self._parts(texts, self.cut_bytes):
            indices, dictionary = segments.encode()
            lengths = self._part_lengths(
                dictionary.to_numpy(zero_copy_only=False).tolist()
            )
            totals += np.bincount(segments.rows, lengths[indices], len(texts))
        return totals.astype(np.int64)

    def _parts(self, texts: TextBatch, delimiters: bytes) -> Iterator[Words]:
        """Yield text segments in batches of similar byte size, regardless of individual text length."""
        # SentencePiece prepends a space to each input, so skip the space at the split point.
        skip_bytes = int(self.is_sentencepiece)
        start = 0
        for chunk_start in range(0, len(texts.data), _STEP_BYTES):
            chunk_end = min(chunk_start + _STEP_BYTES, len(texts.data))
            split_points = _find_safe_split_points(
                texts, chunk_start, chunk_end, delimiters
            )
            text_ends = np.unique(
                texts.offsets[
                    (texts.offsets > chunk_start) & (texts.offsets <= chunk_end)
                ]
            )
            insert_indices = np.searchsorted(split_points, text_ends)
            ends = np.insert(split_points, insert_indices, text_ends)
            starts = np.append(
                start, np.insert(split_points + skip_bytes, insert_indices, text_ends)
            )
            yield Words(
                texts.data,
                starts[:-1],
                ends,
                np.searchsorted(starts[:-1], texts.offsets),
            )
            start = starts[-1]

    def _part_lengths(self, segments: list[bytes]) -> np.ndarray:
        lengths = np.fromiter(
            map(self._memo.get, segments, itertools.repeat(-1)), np.int64, len(segments)
        )
        cache_misses = np.flatnonzero(lengths < 0)
        uncached = [segments[index] for index in cache_misses.tolist()]
        for batch in balanced_slices(
            np.fromiter(map(len, uncached), np.int64, len(uncached)),
            _ENCODE_BATCH_BYTES,
        ):
            counts = list(
                map(
                    len,
                    self.encode(
                        [
                            segment.decode(errors="replace")
                            for segment in uncached[batch]
                        ]
                    ),
                )
            )
            lengths[cache_misses[batch]] = counts
            if len(self._memo) < _MEMO_PARTS:
                entries = zip(uncached[batch], counts)
                self._memo.update(
                    entry for entry in entries if len(entry[0]) <= _MEMO_PART_BYTES
                )
        return lengths


def _find_safe_split_points(
    texts: TextBatch, start: int, end: int, delimiters: bytes
) -> np.ndarray:
    """Find positions of ``delimiters`` in ``[start, end)`` that are interior to a text and end a word.

    Whitespace ends a word after any visible character; punctuation does so only after an ASCII letter.
    """
    split_points = (
        np.flatnonzero(np.isin(np.arange(256), list(delimiters))[texts.data[start:end]])
        + start
    )
    current_byte, prev_byte, lead_byte = (
        texts.data.take(split_points - lag, mode="clip") for lag in range(3)
    )
    # Printable ASCII, or a two-byte character from U+00C0 to U+07FF, a range that has no whitespace.
    after_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    after_letter = (prev_byte | 0x20 >= ord("a")) & (prev_byte | 0x20 <= ord("z"))
    split_points = split_points[
        np.where(NON_SPACE[current_byte], after_letter, after_visible)
    ]
    return split_points[
        ~np.isin(
            split_points, np.append(texts.offsets, texts.offsets - 1), kind="table"
        )
    ]


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each full ``text``, without a shuffle.

    No BOS or EOS token is added, and special tokens within a text follow the library's default
    handling. Texts are split at word boundaries where the tokenizer would split anyway, and the
    segments are encoded in batches of similar byte size, so a very long text needs no more memory than
    many short ones. If splitting would change a tokenizer's output, texts are encoded whole instead.

    Null text is treated as empty and counts as 0. ``doc_id`` is not used, so duplicate rows get identical
    results. Other columns pass through, and empty input produces an empty result.
    """
    count_batch = functools.partial(
        _count, docs.sparkSession.sparkContext.broadcast(tokenizer)
    )
    return annotate(
        docs, count_batch, "n_bytes long, n_tokens long", batch_bytes=_STEP_BYTES
    )


def _count(shared: Broadcast, column: pa.Array) -> Columns:
    texts = TextBatch.of(column)
    return {"n_bytes": np.diff(texts.offsets), "n_tokens": shared.value.lengths(texts)}
