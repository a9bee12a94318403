"""Find hashed word windows that occur more than once in a corpus.

Each occurrence is an *entry*, a flat row of integers, so the cost per window is independent of
corpus size. Spark partitions and sorts the rows, and tasks stream them one batch at a time.

Each block of documents marks its own duplicates before the shuffle. Even a hot key covering a third
of the corpus thus reaches its task once per block; its other entries are partitioned by document.

Within a task, entries are the columns of a matrix. Its rows are the key (one or two 64-bit words),
the *mark* (a value packed above two state bits) and the document id. Occurrences are ordered by
document and then by value.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from notespan.llm import arrays
from notespan.llm.words import iter_text_chunks

BLOCK_BYTES = 4 << 20

KEY, MARK, DOC = 0, -2, -1

# Entry states: the only occurrence of its key, the first of several, or a later duplicate.
ALONE, FIRST, LATER = range(3)

# SQL expressions that unpack the mark.
VALUE, STATE = "shiftright(mark, 2)", "(mark & 3)"

_ENTRIES_PER_BATCH = 1 << 18

_NARROW = ("key", "mark", "doc")
_WIDE = ("key", "more_key", "mark", "doc")


def pack_entries(
    keys: np.ndarray,
    doc_ids: np.ndarray,
    values: np.ndarray | int = 0,
    state: int = ALONE,
) -> np.ndarray:
    """Build an entry matrix from one row of 64-bit keys, or two rows forming 128-bit keys."""
    return np.vstack(
        [
            keys.view(np.int64),
            np.broadcast_to(values << 2 | state, len(doc_ids)),
            doc_ids,
        ]
    )


def unpack_values(entries: np.ndarray) -> np.ndarray:
    """Extract the value from each entry's mark."""
    return entries[MARK] >> 2


def find_repeated_entries(
    docs: DataFrame,
    build_entries: Callable[..., np.ndarray],
    block_bytes: int,
    *,
    wide: bool = False,
) -> DataFrame:
    """Apply ``build_entries`` to blocks of documents and return the repeated entries.

    Args:
        docs: ``doc_id``, ``text`` and any further arguments of ``build_entries``, in that order.
        wide: Whether keys are 128-bit rather than 64-bit.
    """

    def emit_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"], block_bytes):
                ids, *columns = batch[chunk].columns
                entries = build_entries(ids.to_numpy().astype(np.int64), *columns)
                _mark_repeats(entries, np.argsort(entries[KEY]))
                yield _matrix_to_batch(entries)

    schema = ", ".join(f"{name} bigint" for name in (_WIDE if wide else _NARROW))
    # Sort so that a retried task builds the same blocks.
    entries_df = (
        docs.where("doc_id IS NOT NULL")
        .sortWithinPartitions("doc_id")
        .mapInArrow(emit_entries, schema)
    )
    partition_key = expr(f"IF({STATE} = {LATER}, doc, key)")
    return (
        entries_df.repartition(partition_key)
        .sortWithinPartitions("key")
        .mapInArrow(_drop_singletons, schema)
    )


def map_by_document(
    entries_df: DataFrame, func: Callable[[np.ndarray], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to blocks of entries sorted by document id, never splitting a document."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_buffered = [], 0
        for entries in map(_batch_to_matrix, batches):
            last_doc_start = np.searchsorted(entries[DOC], entries[DOC, -1])
            if num_buffered >= _ENTRIES_PER_BATCH and last_doc_start:
                yield func(np.hstack([*buffer, entries[:, :last_doc_start]]))
                buffer = []
                num_buffered = 0
                entries = entries[:, last_doc_start:]
            buffer.append(entries)
            num_buffered += entries.shape[1]
        if buffer:
            yield func(np.hstack(buffer))

    return (
        entries_df.repartition("doc")
        .sortWithinPartitions("doc")
        .mapInArrow(process_partition, schema)
    )


def _drop_singletons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop non-repeated entries from a stream sorted by key.

    The earliest entry of each batch's last key is carried over, since that key may span batches.
    """
    pending = []
    for batch in batches:
        entries = np.hstack([*pending, _batch_to_matrix(batch)])
        _mark_repeats(entries, np.arange(entries.shape[1]))
        states = entries[MARK] & 3
        is_pending = (entries[KEY] == entries[KEY, -1]) & (states != LATER)
        pending = [entries.compress(is_pending, axis=1)]
        yield _matrix_to_batch(
            entries.compress(~is_pending & (states != ALONE), axis=1)
        )
    yield from (
        _matrix_to_batch(tail.compress(tail[MARK] & 3 != ALONE, axis=1))
        for tail in pending
    )


def _mark_repeats(entries: np.ndarray, key_order: np.ndarray) -> None:
    """Promote entries with duplicate keys to ``FIRST`` or ``LATER``, in place."""
    is_new_key = arrays.is_run_start(entries[KEY].take(key_order))
    indices = key_order.compress(~(is_new_key & np.append(is_new_key[1:], True)))
    if not len(indices):
        return
    candidates = entries.take(indices, axis=1)
    is_new_key = arrays.is_run_start(candidates[KEY])
    if (
        len(entries) == len(_WIDE)
        and (arrays.is_run_start(candidates[KEY + 1]) > is_new_key).any()
    ):
        order = np.lexsort(candidates[:MARK])
        indices = indices.take(order)
        candidates = candidates.take(order, axis=1)
        is_new_key = arrays.is_run_start(candidates[KEY]) | arrays.is_run_start(
            candidates[KEY + 1]
        )
    starts = np.flatnonzero(is_new_key)
    sizes = np.diff(starts, append=len(indices))

    def is_group_min(values: np.ndarray) -> np.ndarray:
        return values == np.repeat(np.minimum.reduceat(values, starts), sizes)

    values = unpack_values(candidates)
    is_first = is_group_min(
        np.where(is_group_min(candidates[DOC]), values, np.iinfo(np.int64).max)
    )
    states = np.where(is_first, FIRST, LATER) * np.repeat(sizes > 1, sizes)
    entries[MARK, indices] = np.maximum(candidates[MARK], values << 2 | states)


def _batch_to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([column.to_numpy() for column in batch.columns])


def _matrix_to_batch(entries: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        list(entries), _WIDE if len(entries) == len(_WIDE) else _NARROW
    )
