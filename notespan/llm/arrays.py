"""Small NumPy and Arrow routines that tasks use to work on many rows at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers one to one into evenly spread 64-bit hashes."""
    hashes = values.astype(np.uint64)
    hashes += GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where pieces of these sizes start when laid end to end, and where the last one ends."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=bounds[1:])
    return bounds


def owners(sizes: np.ndarray) -> np.ndarray:
    """For every element of pieces laid end to end, the number of its piece."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of all ranges ``[start, start + size)``, one range after another."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value begins a run of equal ones."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return begins


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and sizes of the runs of equal values."""
    starts = np.flatnonzero(is_run_start(values))
    return starts, np.diff(starts, append=len(values))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order; faster than ``np.unique`` where most differ."""
    ordered = np.sort(values)
    return ordered.compress(is_run_start(ordered))


def merge_spans(begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unite half-open spans that overlap or touch, and put them in order."""
    if not len(begins):
        return begins, ends
    begins, ends = np.sort(begins), np.sort(ends)
    gap = begins[1:] > ends[:-1]
    return begins[np.append(True, gap)], ends[np.append(gap, True)]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into consecutive slices within a total size. A larger row is a slice by itself."""
    bounds, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """A list column whose rows hold so many consecutive values each."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """A list column as rows of doubles, the shorter ones filled up with zeros."""
    rows = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    filled = np.zeros((len(rows), dimension))
    filled[np.arange(dimension) < rows.value_lengths().to_numpy()[:, None]] = (
        rows.flatten()
    )
    return filled


def lookup_indices(values: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """The place of each value among distinct ones, or -1. Only the shorter side is hashed."""
    values = values.cast(vocabulary.type)
    if len(vocabulary) <= len(values):
        return pc.index_in(values, vocabulary).fill_null(-1).to_numpy().astype(np.int64)
    numbered = values.dictionary_encode()
    asked = pc.index_in(vocabulary, numbered.dictionary).fill_null(-1).to_numpy()
    places = np.full(len(numbered.dictionary), -1)
    places[asked[asked >= 0]] = np.flatnonzero(asked >= 0)
    return places[numbered.indices.to_numpy()]


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """A binary column whose rows are the bytes between consecutive bounds, without a copy."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """A struct column with these fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
