"""Substring deduplication: remove passages seen earlier in the corpus, using window doubling.

A word window can only repeat if all its subwindows do, so only short windows are compared across
the whole corpus. Those that repeat are doubled in length at each level, until no candidates remain
or the target length is reached. Most text is pruned at the first level.

When the target length is known, it is enough to track each long window's minimizer: the short
window with the smallest hash, which depends only on content. Adjacent windows usually share a
minimizer, so all levels but the last compare a fraction of the windows without missing a repeat
(winnowing; Schleimer et al., SIGMOD 2003).

Words are split on ASCII whitespace and compared verbatim. At the last level, a window's key holds
the 64-bit hashes of both halves, to avoid false matches even among trillions of windows.

Texts are never truncated; null and empty texts have no words. Rows are deduplicated by ``doc_id``,
keeping the greatest text. Rows without an id are excluded from comparison, and an empty input
gives an empty result.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from notespan.llm import arrays, corpus, repeats
from notespan.llm.repeats import BLOCK_BYTES, DOC, LATER, STATE
from notespan.llm.words import CASE_SENSITIVE, SPANS_TYPE, Spans, Words
from notespan.operators.joins import bloom_prefilter
from notespan.sources.scratch import Workspace, materialize

# Shorter windows repeat by chance too often to be useful for pruning.
_MIN_SEED_LENGTH = 4

_RESULT_SCHEMA = (
    f"n_words bigint, n_removed bigint, removed {SPANS_TYPE}, clean_text string"
)


def remove_repeats(
    docs: DataFrame, window: int = 20, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every word covered by a window that duplicates an earlier window.

    Earlier means in a document with a smaller id, or at a lower offset in the same document.
    Windows are compared on the original input, so the first occurrence of a passage is always kept.

    Returns:
        The documents with ``n_words``, ``n_removed``, the ``removed`` spans of word offsets and
        ``clean_text``, in which the remaining words keep their spacing.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    docs, (*shorter_lengths, _) = corpus.deduplicate_by_doc_id(docs), _doubling_lengths(
        window
    )
    # Number of start offsets in a window at which all the shorter windows fit.
    choices = window - max(shorter_lengths, default=window) + 1
    with Workspace() as workspace:
        levels = _RepeatLevels(docs, block_bytes, workspace)
        for length in shorter_lengths:
            levels.advance(length, choices)
        duplicates = levels.repeats(window, lead=choices - 1, wide=True).where(
            f"{STATE} = {LATER}"
        )
        duplicate_spans = materialize(_spans_by_document(duplicates, window))

    remove_spans_udf = corpus.text_function(_remove_spans, _RESULT_SCHEMA, block_bytes)
    spans_col = corpus.unique_column_name(docs, "spans")
    docs_with_spans = docs.join(
        duplicate_spans.toDF("doc_id", spans_col), "doc_id", "left"
    )
    result = corpus.with_struct_fields(
        docs_with_spans, remove_spans_udf("text", spans_col)
    ).drop(spans_col)
    return result.withColumn("clean_text", coalesce("clean_text", "text"))


def profile_repeats(
    docs: DataFrame, seed_length: int = 5, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Count repeated windows, doubling the length from ``seed_length`` words until none remain.

    Returns:
        ``length`` and ``windows``, a guide to choosing the window for `remove_repeats`.
    """
    counts = []
    window_count = expr(
        "sum(aggregate(spans, 0L, (n, span) -> n + span.end - span.begin))"
    )
    with Workspace() as workspace:
        levels = _RepeatLevels(
            corpus.deduplicate_by_doc_id(docs), block_bytes, workspace
        )
        while not counts or counts[-1][1]:
            length = seed_length << len(counts)
            counts.append(
                (length, levels.advance(length).agg(window_count).first()[0] or 0)
            )
    return docs.sparkSession.createDataFrame(counts, "length bigint, windows bigint")


class _RepeatLevels:
    """Tracks a corpus and its survivors: the start offsets of the latest level's repeats."""

    def __init__(self, docs: DataFrame, block_bytes: int, workspace: Workspace) -> None:
        self._docs = docs.select("doc_id", "text")
        self._block_bytes = block_bytes
        self._workspace, self._survivors = workspace, None

    def repeats(
        self, length: int, choices: int = 1, lead: int = 0, wide: bool = False
    ) -> DataFrame:
        """Find repeats among windows starting at a survivor or up to ``lead`` words before it.

        The first level instead compares the minimizers of every ``choices`` consecutive windows.
        """
        docs = self._docs
        if self._survivors is not None:
            docs = bloom_prefilter(docs, self._survivors, "doc_id").join(
                self._survivors, "doc_id"
            )
        build_entries = partial(
            _candidates, length=length, choices=choices, lead=lead, wide=wide
        )
        return repeats.find_repeated_entries(
            docs, build_entries, self._block_bytes, wide=wide
        )

    def advance(self, length: int, choices: int = 1) -> DataFrame:
        """Replace the stored survivors with the next level's, as ``spans`` of start offsets."""
        previous = self._survivors
        repeated_entries = self.repeats(length, choices)
        self._survivors = self._workspace.store(_spans_by_document(repeated_entries, 1))
        if previous is not None:
            self._workspace.release(previous)
        return self._survivors


def _doubling_lengths(window: int) -> list[int]:
    """Return each level's length up to ``window``. Halves of an odd length overlap by one word."""
    half = (window + 1) // 2
    return [*_doubling_lengths(half), window] if half >= _MIN_SEED_LENGTH else [window]


def _candidates(
    ids: np.ndarray,
    texts: pa.Array,
    survivors: pa.ListArray | None = None,
    *,
    length: int,
    choices: int,
    lead: int,
    wide: bool,
) -> np.ndarray:
    words = Words(texts, CASE_SENSITIVE)
    half = (length + 1) // 2
    half_hashes = _window_hashes(words.hashes(), half)
    window_counts = words.counts - length + 1
    if survivors is None:
        range_starts = arrays.concat_ranges(
            words.bounds[:-1], np.maximum(window_counts - choices + 1, 0)
        )
        starts = _find_minimizers(
            _double_window_hashes(half_hashes, length - half), range_starts, choices
        )
        rows = arrays.owners(np.diff(np.searchsorted(starts, words.bounds)))
    else:
        spans = Spans.of_column(survivors)
        spans = spans._replace(begins=np.maximum(spans.begins - lead, 0)).merged()
        sizes = np.maximum(
            np.minimum(spans.ends, window_counts[spans.rows]) - spans.begins, 0
        )
        starts = arrays.concat_ranges(words.bounds[spans.rows] + spans.begins, sizes)
        rows = np.repeat(spans.rows, sizes)

    left_hashes = half_hashes.take(starts)
    keys = _combine_hashes(left_hashes, half_hashes.take(starts + length - half))
    # Combining is injective in the right hash, so the key and the left hash determine both halves.
    keys = np.stack([keys, left_hashes]) if wide else keys
    return repeats.pack_entries(keys, ids.take(rows), starts - words.bounds.take(rows))


def _combine_hashes(left_hashes: np.ndarray, right_hashes: np.ndarray) -> np.ndarray:
    return arrays.mix64(left_hashes * arrays.GOLDEN_GAMMA + right_hashes)


def _double_window_hashes(half_hashes: np.ndarray, step: int) -> np.ndarray:
    right_hashes = half_hashes[step:]
    return _combine_hashes(half_hashes[: len(right_hashes)], right_hashes)


def _window_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every window of ``length`` words by recursively combining the hashes of its halves."""
    half = (length + 1) // 2
    return (
        _double_window_hashes(_window_hashes(word_hashes, half), length - half)
        if length > 1
        else word_hashes
    )


def _find_minimizers(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Return the distinct positions of the leftmost minimum in ``size`` hashes from each start."""
    rolling_min = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < size:
        step = min(width, size - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    positions = (rolling_min.take(starts) & 0xFFFFFFFF).view(np.int64)
    return positions.compress(arrays.is_run_start(positions))


def _spans_by_document(entries_df: DataFrame, length: int) -> DataFrame:
    """Return merged ``spans`` per ``doc_id``, covering ``length`` words from each entry's start."""

    def merge_spans(entries: np.ndarray) -> pa.RecordBatch:
        (doc_offsets, counts), starts = arrays.find_runs(
            entries[DOC]
        ), repeats.unpack_values(entries)
        spans = Spans(arrays.owners(counts), starts, starts + length).merged()
        return pa.record_batch(
            [entries[DOC, doc_offsets], spans.column(len(doc_offsets))],
            ["doc_id", "spans"],
        )

    schema = f"doc_id bigint, spans {SPANS_TYPE}"
    return repeats.map_by_document(
        entries_df.select("mark", "doc"), merge_spans, schema
    )


def _remove_spans(texts: pa.Array, span_lists: pa.ListArray) -> pa.StructArray:
    words = Words(texts, CASE_SENSITIVE)
    spans = Spans.of_column(span_lists)
    return arrays.to_struct_array(
        n_words=words.counts,
        n_removed=spans.covered(len(texts)),
        removed=spans.column(len(texts)),
        clean_text=words.without(spans),
    )
