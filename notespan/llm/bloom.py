"""Duplicate detection with a pair of Bloom filters of any size: seen once and seen twice.

All bits for a hash fall in one 64-bit word, so filter pairs merge word by word: a bit is seen
twice if either pair has seen it twice, or both have seen it once. Each batch therefore builds a
partial pair and shuffles only its non-zero words, regardless of how often a hash occurs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from notespan.llm import arrays

_NUM_HASH_BITS = 4

# Number of words per segment, the unit in which filters are merged and stored.
_SEGMENT_WORDS = 1 << 12


@dataclass(frozen=True)
class DuplicateBloomFilter:
    """Layout of the filter pair; ``segments`` is the number of segments in each filter."""

    segments: int

    @classmethod
    def sized_for(cls, num_hashes: int, bits_per_hash: float) -> DuplicateBloomFilter:
        """Size the filters in proportion to the input to bound the false positive rate."""
        return cls(
            max(1, math.ceil(num_hashes * bits_per_hash / (64 * _SEGMENT_WORDS)))
        )

    @property
    def words(self) -> int:
        """Number of 64-bit words in one filter."""
        return self.segments * _SEGMENT_WORDS

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and bitmask for each hash."""
        mixed_hashes = arrays.mix64(hashes)
        masks = np.zeros(len(hashes), np.uint64)
        for i in range(_NUM_HASH_BITS):
            masks |= np.uint64(1) << (mixed_hashes >> 6 * i & 63)
        return (hashes.view(np.uint64) % self.words).view(np.int64), masks.view(
            np.int64
        )

    def seen_twice(self, hash_lists: DataFrame) -> DataFrame:
        """Build the seen-twice filter (``segment``, ``words``) from a column of hash lists."""
        partial_filters = hash_lists.mapInArrow(
            self._fill, "word bigint, once bigint, twice bigint"
        )
        by_segment = partial_filters.groupBy(expr(f"word div {_SEGMENT_WORDS}"))
        return by_segment.applyInArrow(
            _merge_segment, "segment bigint, words array<bigint>"
        )

    def gathered(self, filter_df: DataFrame) -> np.ndarray:
        """Collect a filter to the driver as a flat array of words."""
        table = filter_df.toArrow()
        words = np.zeros((self.segments, _SEGMENT_WORDS), np.int64)
        for segment, segment_words in zip(table["segment"].to_numpy(), table["words"]):
            words[segment] = segment_words.values
        return words.ravel()

    def holds(self, words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Check whether a filter collected by `gathered` might contain each hash."""
        word_indices, masks = self.places(hashes)
        return words[word_indices] & masks == masks

    @staticmethod
    def by_word(filter_df: DataFrame) -> DataFrame:
        """Explode a filter's non-zero words into (``word``, ``twice``) rows for joining."""
        exploded = filter_df.selectExpr(
            "segment", "posexplode(words) AS (place, twice)"
        )
        return exploded.where("twice != 0").selectExpr(
            f"segment * {_SEGMENT_WORDS} + place AS word", "twice"
        )

    def _fill(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_indices, masks = self.places(batch[0].flatten().to_numpy())
            merged = _merge_word_entries(word_indices, masks, np.zeros_like(masks))
            yield pa.record_batch(list(merged), ["word", "once", "twice"])


def _merge_word_entries(
    word_indices: np.ndarray, once: np.ndarray, twice: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Reduce to one entry per word index by sorting and repeatedly merging adjacent pairs."""
    order = np.argsort(word_indices)
    word_indices = word_indices[order]
    once = once[order]
    twice = twice[order]
    while (equals_next := word_indices[:-1] == word_indices[1:]).any():
        starts, sizes = arrays.find_runs(word_indices)
        keep_mask = arrays.concat_ranges(np.zeros_like(starts), sizes) % 2 == 0
        left = np.flatnonzero(keep_mask[:-1] & equals_next)
        twice[left] |= twice[left + 1] | once[left] & once[left + 1]
        once[left] |= once[left + 1]
        word_indices = word_indices[keep_mask]
        once = once[keep_mask]
        twice = twice[keep_mask]
    return word_indices, once, twice


def _merge_segment(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    seen_once, seen_twice = np.zeros((2, _SEGMENT_WORDS), np.int64)
    for batch in batches:
        word_indices, once, twice = _merge_word_entries(
            *(column.to_numpy() for column in batch.columns)
        )
        offsets = word_indices % _SEGMENT_WORDS
        seen_twice[offsets] |= twice | seen_once[offsets] & once
        seen_once[offsets] |= once
    yield pa.record_batch([[key[0].as_py()], [seen_twice]], ["segment", "words"])
