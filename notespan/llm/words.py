"""Vectorized tokenization of a text column within a task, with no Python object per word.

Operates on UTF-8 bytes. Separators are ASCII, so multi-byte characters are never split, and
invalid bytes are treated as part of a word. A null text has no words.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from notespan.llm import arrays

_SPACE = ord(" ")
_WHITE_SPACE = b" \t\n\v\f\r"
_NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

SPANS_TYPE = "array<struct<begin: bigint, end: bigint>>"


def build_translation_table(separators: bytes, *, fold_case: bool) -> bytes:
    """Build a byte table that maps separators to spaces and optionally lowercases A-Z."""
    upper = string.ascii_uppercase.encode() if fold_case else b""
    return bytes.maketrans(separators + upper, b" " * len(separators) + upper.lower())


CASE_SENSITIVE = build_translation_table(_WHITE_SPACE, fold_case=False)
CASE_INSENSITIVE = build_translation_table(_WHITE_SPACE, fold_case=True)
LOWERCASE_ALPHANUMERIC = build_translation_table(_NOT_ALPHANUMERIC, fold_case=True)


def iter_text_chunks(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of up to ``max_bytes``; an oversized text gets its own slice."""
    return arrays.slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, max_bytes
    )


def concat_text_bytes(texts: pa.Array, suffix: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Concatenate the texts, each followed by ``suffix``, and return the bytes and offsets."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    sizes = pc.binary_length(binary).to_numpy() + len(suffix)
    return suffix.join(
        [*binary.to_numpy(zero_copy_only=False), b""]
    ), arrays.sizes_to_offsets(sizes)


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings. Nulls become empty and invalid bytes become U+FFFD."""
    raw = texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    return [text.decode(errors="replace") for text in raw]


class Spans(NamedTuple):
    """Word spans, each a row index and a half-open range of word indices within that row."""

    rows: np.ndarray
    begins: np.ndarray
    ends: np.ndarray

    @classmethod
    def of_column(cls, column: pa.ListArray) -> Spans:
        """Build spans from a `SPANS_TYPE` column, treating nulls as empty lists."""
        flat = column.flatten()
        rows = arrays.owners(column.value_lengths().fill_null(0).to_numpy())
        return cls(rows, flat.field("begin").to_numpy(), flat.field("end").to_numpy())

    def merged(self, *others: Spans) -> Spans:
        """Return the sorted union with ``others``, merging overlapping and adjacent spans."""
        rows, begins, ends = (
            np.concatenate(part, dtype=np.int64) for part in zip(self, *others)
        )
        begins, ends = arrays.merge_spans(rows << 32 | begins, rows << 32 | ends)
        return Spans(begins >> 32, begins & 0xFFFFFFFF, ends & 0xFFFFFFFF)

    def covered(self, row_count: int) -> np.ndarray:
        """Count the words covered in each row. The spans must already be merged."""
        return np.bincount(self.rows, self.ends - self.begins, row_count).astype(
            np.int64
        )

    def column(self, row_count: int) -> pa.ListArray:
        """Convert already merged spans to a `SPANS_TYPE` column."""
        pairs = arrays.to_struct_array(begin=self.begins, end=self.ends)
        return arrays.to_list_array(pairs, np.bincount(self.rows, minlength=row_count))


class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    Attributes:
        bounds: The index of each text's first word, followed by the total word count.
        counts: The word count of each text.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes) -> None:
        self._raw, self._text_bounds = concat_text_bytes(texts, b"\n")
        # The padding lets `hashes` read eight bytes from anywhere in a word.
        self._data = np.frombuffer(
            self._raw.translate(translation_table) + b" " * 8, np.uint8
        )
        self._edges = np.flatnonzero(np.diff(self._data != _SPACE, prepend=False))
        self._starts, self._ends = self._edges[0::2], self._edges[1::2]
        self.bounds = np.searchsorted(self._starts, self._text_bounds)
        self.counts = np.diff(self.bounds)

    def values(self) -> pa.LargeBinaryArray:
        """Return all words, normalized by the translation table."""
        gaps_and_words = arrays.to_binary_array(self._data, np.append(0, self._edges))
        return gaps_and_words.take(np.arange(1, len(gaps_and_words), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        block_counts = (self._ends - self._starts + 7) >> 3
        bounds = arrays.sizes_to_offsets(block_counts)
        word_ids = arrays.owners(block_counts)
        offsets = (self._starts - 8 * bounds[:-1]).take(word_ids) + np.arange(
            0, 8 * len(word_ids), 8
        )
        remaining_bytes = self._ends.take(word_ids) - offsets
        blocks = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)[offsets]
        blocks <<= (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
        blocks += remaining_bytes.view(np.uint64) * arrays.GOLDEN_GAMMA
        prefix_sums = arrays.sizes_to_offsets(arrays.mix64(blocks).view(np.int64))
        return np.diff(prefix_sums.take(bounds)).view(np.uint64)

    def window_hashes(self, length: int, window_counts: np.ndarray) -> np.ndarray:
        """Hash the first ``window_counts`` n-grams of each text, truncated at the text's end."""
        starts = self.bounds + length * np.arange(len(self.bounds))
        padded_hashes = np.zeros(starts[-1] + length, np.uint64)
        padded_hashes[arrays.concat_ranges(starts[:-1], self.counts)] = self.hashes()
        sums = np.zeros(starts[-1], np.uint64)
        for offset, factor in enumerate(arrays.mix64(np.arange(length)) | 1):
            sums += padded_hashes[offset : offset + len(sums)] * factor
        return arrays.mix64(sums.take(arrays.concat_ranges(starts[:-1], window_counts)))

    def without(self, spans: Spans) -> pa.StringArray:
        """Remove merged spans and one trailing space each; texts with no spans become null."""
        raw = np.frombuffer(self._raw, np.uint8)
        begins = self._starts[self.bounds[spans.rows] + spans.begins]
        ends = self._ends[self.bounds[spans.rows] + spans.ends - 1]
        ends += raw[ends] == _SPACE
        texts: list[bytes | None] = [None] * len(self.counts)
        for first, size in zip(*arrays.find_runs(spans.rows)):
            row = spans.rows[first]
            span_slice = slice(first, first + size)
            starts = [self._text_bounds[row], *ends[span_slice]]
            stops = [*begins[span_slice], self._text_bounds[row + 1] - 1]
            texts[row] = b"".join(
                self._raw[start:stop] for start, stop in zip(starts, stops)
            )
        return pa.array(texts, pa.binary()).view(pa.string())
