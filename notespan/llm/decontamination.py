"""Detect and remove benchmark contamination using an FM-index over each corpus shard.

A shard is a few megabytes of whole documents, indexed by the task that reads them. The benchmark is
split into windows once, and all of its blocks are searched against each index, so the corpus is read
once and never shuffled, regardless of benchmark size. Words are runs of ASCII letters, digits and
non-ASCII characters, with A-Z lowercased. They are compared exactly, not by hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, array_distinct, coalesce, sort_array

from notespan.llm import arrays, corpus
from notespan.llm.fm_index import FMIndex
from notespan.llm.side_input import SideInput
from notespan.llm.words import (
    LOWERCASE_ALPHANUMERIC,
    SPANS_TYPE,
    Spans,
    Words,
    iter_text_chunks,
)

_HITS_SCHEMA = f"""n_words bigint, n_hit bigint, hit_spans {SPANS_TYPE}, item_ids array<string>,
    clean_text string"""
_CLEAN_SCHEMA = "n_words bigint, n_hit bigint, clean_text string"

# A benchmark block holds dictionary-encoded words and each window's item, start and length. A window
# can only match if its anchor does: a half-length n-gram that it shares with neighbouring windows.
_INT_ARRAY_COLUMNS = (
    "words",
    "item_of",
    "starts",
    "lengths",
    "anchor_of",
    "anchor_starts",
    "anchor_lengths",
)
_BLOCK_SCHEMA = ", ".join(
    ["item_ids array<string>", "vocabulary array<binary>"]
    + [f"{name} array<int>" for name in _INT_ARRAY_COLUMNS]
    + ["bytes bigint"]
)

# In the indexed text, symbol 1 is the document terminator and word symbols start at 2.
_DOCUMENT_END, _FIRST_WORD = 1, 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 2 << 20,
    benchmark_block_bytes: int = 2 << 20,
) -> DataFrame:
    """Flag every document word that is covered by a matching benchmark window.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. Null and
    empty texts have no words in either input. Each document row is processed independently of its
    id. Items with a null id still flag words but are omitted from ``item_ids``. An empty benchmark
    flags nothing, and an empty corpus produces an empty result.

    Args:
        benchmark: Rows with ``item_id`` and ``text``.
        shard_bytes: Bytes of text per index. A larger document gets its own shard.
        benchmark_block_bytes: Bytes of benchmark text that a task searches at a time.

    Returns:
        The documents with ``n_words``, ``n_hit``, the merged ``hit_spans`` of word positions, the
        distinct ``item_ids`` as sorted strings, and ``clean_text``, the text without those spans.
    """
    blocks = _prepare_benchmark(benchmark, window, benchmark_block_bytes)
    annotated_docs = _map_shards(
        docs, partial(_find_shard_hits, blocks=blocks), _HITS_SCHEMA, shard_bytes
    )
    item_ids = sort_array(array_distinct(array_compact("item_ids")))
    return annotated_docs.withColumn("item_ids", item_ids)


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 2 << 20,
    benchmark_block_bytes: int = 2 << 20,
) -> DataFrame:
    """Remove matches until ``clean_text`` contains no benchmark window; see `find_contamination`.

    Removing a span makes the surrounding words adjacent, which can create a new match, so each task
    rescans the texts it modified. ``n_hit`` is the total removed from the original ``n_words``.
    """
    blocks = _prepare_benchmark(benchmark, window, benchmark_block_bytes)
    return _map_shards(
        docs, partial(_decontaminate_shard, blocks=blocks), _CLEAN_SCHEMA, shard_bytes
    )


def _map_shards(
    docs: DataFrame, shard_fn: Callable, result_type: str, shard_bytes: int
) -> DataFrame:
    result = corpus.with_struct_fields(
        docs, corpus.text_function(shard_fn, result_type, shard_bytes)("text")
    )
    return result.withColumn("clean_text", coalesce("clean_text", "text"))


def _prepare_benchmark(
    benchmark: DataFrame, window: int, block_bytes: int
) -> SideInput:
    if window < 1:
        raise ValueError("A window has at least one word.")

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for item_ids, texts in (batch.columns for batch in batches):
            for chunk in iter_text_chunks(texts, block_bytes):
                yield _build_benchmark_block(item_ids[chunk], texts[chunk], window)

    items = benchmark.selectExpr("string(item_id) AS item_id", "text").distinct()
    return SideInput(
        items.mapInArrow(build_blocks, _BLOCK_SCHEMA), F.col("bytes"), batch_rows=1
    )


def _build_benchmark_block(
    item_ids: pa.Array, texts: pa.Array, window: int
) -> pa.RecordBatch:
    words = Words(texts, LOWERCASE_ALPHANUMERIC)
    encoded = words.values().dictionary_encode()
    window_counts = np.maximum(words.counts - window + 1, words.counts > 0)
    item_indices = arrays.owners(window_counts)
    starts = arrays.concat_ranges(words.bounds[:-1], window_counts)
    lengths = np.minimum(words.counts, window)[item_indices]

    anchor_lengths = (lengths + 1) // 2
    anchor_starts = starts + (words.bounds[item_indices] - starts) % anchor_lengths
    is_new_anchor = arrays.is_run_start(anchor_starts)
    int_columns = [encoded.indices.to_numpy(), item_indices, starts, lengths]
    int_columns += [
        np.cumsum(is_new_anchor) - 1,
        anchor_starts[is_new_anchor],
        anchor_lengths[is_new_anchor],
    ]
    columns = [item_ids, encoded.dictionary.cast(pa.binary())]
    columns += [pa.array(col, pa.int32()) for col in int_columns]
    row = [
        *(arrays.to_list_array(col, [len(col)]) for col in columns),
        [sum(c.nbytes for c in columns)],
    ]
    return pa.record_batch(
        row, ["item_ids", "vocabulary", *_INT_ARRAY_COLUMNS, "bytes"]
    )


class _IndexedShard:
    """A shard of whole documents with an FM-index over their words."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = Words(texts, LOWERCASE_ALPHANUMERIC)
        encoded = self.words.values().dictionary_encode()
        symbols = encoded.indices.to_numpy() + _FIRST_WORD
        self._vocabulary = encoded.dictionary
        self._index = FMIndex(np.insert(symbols, self.words.bounds[1:], _DOCUMENT_END))
        self._document_starts = self.words.bounds + np.arange(len(self.words.bounds))

    def hits(self, block: pa.RecordBatch) -> tuple[Spans, np.ndarray, pa.Array]:
        """Return the spans matching a block's windows, and the distinct (row, item id) pairs."""
        word_ids, item_indices, starts, lengths, anchor_indices, *anchors = (
            block[name].flatten().to_numpy() for name in _INT_ARRAY_COLUMNS
        )
        shard_word_ids = arrays.lookup_indices(
            block["vocabulary"].flatten(), self._vocabulary
        ).take(word_ids)
        symbols = shard_word_ids + _FIRST_WORD
        oov_prefix_sums = arrays.sizes_to_offsets(shard_word_ids < 0)

        def search_ngrams(starts: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
            in_vocab = np.flatnonzero(
                oov_prefix_sums[starts + lengths] == oov_prefix_sums[starts]
            )
            first_rows, counts = self._index.search(
                symbols, starts[in_vocab], lengths[in_vocab]
            )
            return [values[counts > 0] for values in (in_vocab, first_rows, counts)]

        candidates = np.flatnonzero(
            np.isin(anchor_indices, search_ngrams(*anchors)[0], kind="table")
        )
        matched, first_rows, counts = search_ngrams(
            starts[candidates], lengths[candidates]
        )
        item_indices, lengths = (
            item_indices[candidates[matched]],
            lengths[candidates[matched]],
        )

        # Deduplicate windows within and across items, so each distinct phrase is located only once.
        order = np.argsort(phrase_keys := first_rows << 32 | lengths)
        phrase_starts, phrase_sizes = arrays.find_runs(phrase_keys[order])
        phrases = order[phrase_starts]

        positions = self._index.locate(
            arrays.concat_ranges(first_rows[phrases], counts[phrases])
        )
        phrase_indices = arrays.owners(counts[phrases])
        rows = np.searchsorted(self._document_starts, positions, "right") - 1
        span_starts = positions - self._document_starts[rows]
        spans = Spans(rows, span_starts, span_starts + lengths[phrases][phrase_indices])

        rows, phrase_indices = _distinct_pairs(rows, phrase_indices)
        windows = order[
            arrays.concat_ranges(
                phrase_starts[phrase_indices], phrase_sizes[phrase_indices]
            )
        ]
        rows, matched_items = _distinct_pairs(
            np.repeat(rows, phrase_sizes[phrase_indices]), item_indices[windows]
        )
        return (
            spans,
            rows,
            block["item_ids"].flatten().take(matched_items).cast(pa.string()),
        )


def _find_shard_hits(
    texts: pa.Array, blocks: Iterable[pa.RecordBatch]
) -> pa.StructArray:
    shard = _IndexedShard(texts)
    empty = np.empty(0, np.int64)
    spans = Spans(empty, empty, empty)
    rows = [empty]
    item_ids = [pa.array([], pa.string())]
    for block_spans, block_rows, block_item_ids in map(shard.hits, blocks):
        spans = spans.merged(block_spans)
        rows.append(block_rows)
        item_ids.append(block_item_ids)
    rows = np.concatenate(rows)
    item_ids_by_row = pa.concat_arrays(item_ids).take(np.argsort(rows))
    return arrays.to_struct_array(
        n_words=shard.words.counts,
        n_hit=spans.covered(len(texts)),
        hit_spans=spans.column(len(texts)),
        item_ids=arrays.to_list_array(
            item_ids_by_row, np.bincount(rows, minlength=len(texts))
        ),
        clean_text=shard.words.without(spans),
    )


def _decontaminate_shard(
    texts: pa.Array, blocks: Iterable[pa.RecordBatch]
) -> pa.StructArray:
    hits = _find_shard_hits(texts, blocks)
    removed_counts = hits.field("n_hit").to_numpy().copy()
    clean_texts = hits.field("clean_text")
    needs_rescan = removed_counts > 0
    while needs_rescan.any():
        new_hits = _find_shard_hits(
            rescan_texts := clean_texts.filter(needs_rescan), blocks
        )
        updated_texts = pc.coalesce(new_hits.field("clean_text"), rescan_texts)
        clean_texts = pc.replace_with_mask(clean_texts, needs_rescan, updated_texts)
        removed_counts[needs_rescan] += (
            new_hit_counts := new_hits.field("n_hit").to_numpy()
        )
        needs_rescan[needs_rescan] = new_hit_counts > 0
    return arrays.to_struct_array(
        n_words=hits.field("n_words"), n_hit=removed_counts, clean_text=clean_texts
    )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = arrays.distinct(left << 32 | right)
    return pairs >> 32, pairs & 0xFFFFFFFF
