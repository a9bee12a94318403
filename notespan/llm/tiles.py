"""Per-task nearest-neighbour search over one tile of rows and the queries routed to it."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from notespan.llm import arrays
from notespan.llm.hashing import HashTables, probe_costs

# Candidates are generated in batches. These cap the queries and query-row pairs per batch.
_GRID_QUERIES, _GRID_PAIRS = 64, 1 << 20

_VALUES_PER_CHUNK = 1 << 14

_ROUNDING = float(np.finfo(np.float32).eps)
_UNDERFLOW = float(np.finfo(np.float64).tiny)


class Tile:
    """A search index over rows (``id``, ``vector``, ``bucket``) from one hash ``table``.

    Attributes:
        products: Number of query-row pairs scored by this tile.
    """

    def __init__(self, rows: pa.Table, family: HashTables, table: int, k: int) -> None:
        rows = rows.sort_by([("bucket", "ascending"), ("id", "ascending")])
        self._vectors = arrays.to_padded_matrix(rows["vector"], family.dimension)
        # Ties go to the smaller id, so duplicate vectors only need k ids, plus one for a self-match.
        keep_mask = (
            _count_preceding_duplicates(self._vectors, rows["id"].to_numpy()) <= k
        )
        self._ids, buckets = (
            rows[name].to_numpy()[keep_mask] for name in ("id", "bucket")
        )
        self._vectors = self._vectors[keep_mask]
        self._family = family
        self._k = k
        self.products = 0
        self._starts, self._sizes = arrays.find_runs(buckets)
        self._buckets = pa.array(buckets[self._starts])

        slots = family.slots(self._vectors)
        self._earlier_tables = []
        for earlier_table, keys in enumerate(family.keys(slots).T[:table]):
            _, first_rows, bucket_indices = np.unique(
                keys, return_index=True, return_inverse=True
            )
            self._earlier_tables.append(
                (slots[first_rows, earlier_table], bucket_indices)
            )
        self._rounded = np.empty_like(self._vectors, np.float32)
        np.divide(self._vectors, family.radius, out=self._rounded)

    def search(self, query_rows: pa.Table) -> pa.Table:
        """Return each query's top ``k`` ids within its ``buckets``; null means all buckets."""
        matches = [(self._ids[:0], self._ids[:0], np.empty(0))]
        batch_size = np.clip(_GRID_PAIRS // max(1, len(self._ids)), 1, _GRID_QUERIES)
        for start in range(0, len(query_rows), batch_size):
            batch = query_rows.slice(start, batch_size)
            queries = arrays.to_padded_matrix(batch["vector"], self._family.dimension)
            shortlists = list(
                map(self._screened, queries, self._candidates(batch, queries))
            )
            ids = batch["id"].to_numpy()
            query_indices, top_rows, scores = nearest(
                ids, queries, shortlists, self._ids, self._vectors, self._k
            )
            matches.append((ids[query_indices], self._ids[top_rows], scores))
        return pa.table(
            list(map(np.concatenate, zip(*matches))), ["query_id", "vec_id", "score"]
        )

    def _candidates(
        self, query_rows: pa.Table, queries: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the rows in each query's buckets, excluding those found in an earlier hash table.

        In earlier tables a query probes exactly the buckets whose cost is within its limit. This
        deduplicates candidates across tables without materialising them, so no pair is scored twice.
        """
        rows, candidate_mask = self._visited(query_rows["buckets"].combine_chunks())
        projections = self._family.places(queries)
        limits = arrays.to_padded_matrix(
            query_rows["limits"].fill_null([]), projections.shape[1]
        )
        for table, (slots, bucket_indices) in enumerate(self._earlier_tables):
            row_buckets = bucket_indices.take(rows)
            is_unprobed = np.empty((len(slots), len(queries)), bool)
            occupied = np.flatnonzero(np.bincount(row_buckets))
            is_unprobed[occupied] = (
                probe_costs(projections[:, table], slots[occupied])
                > limits[:, table] + 1e-9
            )
            candidate_mask &= is_unprobed.take(row_buckets, 0)
        for row_mask, is_full_scan in zip(
            candidate_mask.T.copy(), query_rows["buckets"].is_null().to_pylist()
        ):
            yield np.arange(len(self._ids)) if is_full_scan else rows.compress(row_mask)

    def _visited(self, buckets: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows in all probed buckets and a (row, query) mask of the probes."""
        bucket_indices = arrays.lookup_indices(buckets.flatten(), self._buckets)
        query_indices = arrays.owners(buckets.value_lengths().fill_null(0).to_numpy())[
            bucket_indices >= 0
        ]
        probed_buckets, bucket_indices = np.unique(
            bucket_indices[bucket_indices >= 0], return_inverse=True
        )
        probe_mask = np.zeros((len(probed_buckets), len(buckets)), bool)
        probe_mask[bucket_indices, query_indices] = True
        sizes = self._sizes[probed_buckets]
        return arrays.concat_ranges(self._starts[probed_buckets], sizes), np.repeat(
            probe_mask, sizes, axis=0
        )

    def _screened(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Prune rows with `select_candidates` in float32, then in float64 if too many remain.

        The float32 pass scales both sides to a norm of at most one, which bounds the rounding error.
        """
        self.products += len(rows)
        if len(rows) > self._k + 1:
            norm = math.sqrt(query @ query)
            approx_scores = self._rounded.take(rows, 0) @ (query / norm).astype(
                np.float32
            )
            tolerance = (
                2
                * (len(query) + 2)
                * (_ROUNDING + _UNDERFLOW / self._family.radius / norm)
            )
            rows = select_candidates(rows, approx_scores, self._ids, self._k, tolerance)
        if len(rows) > 2 * self._k:
            rows = select_candidates(
                rows, self._vectors.take(rows, 0) @ query, self._ids, self._k
            )
        return rows


def nearest(
    query_ids: np.ndarray,
    queries: np.ndarray,
    shortlists: Sequence[np.ndarray],
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the top ``k`` shortlisted ids for each of one or more queries, excluding self-matches.

    Returns:
        Query indices, each id's best-scoring row, and scores summed in a deterministic order.
    """
    query_indices = arrays.owners(list(map(len, shortlists)))
    rows = np.concatenate(shortlists)
    not_self = ids[rows] != query_ids[query_indices]
    query_indices = query_indices[not_self]
    rows = rows[not_self]
    scores = np.empty(len(rows))
    for chunk in arrays.slice_by_size(
        np.full(len(rows), vectors.shape[1]), _VALUES_PER_CHUNK
    ):
        scores[chunk] = np.cumsum(
            vectors[rows[chunk]] * queries[query_indices[chunk]], axis=1
        )[:, -1]

    order = np.lexsort((-scores, ids[rows], query_indices))
    order = order[
        arrays.is_run_start(query_indices[order])
        | arrays.is_run_start(ids[rows[order]])
    ]
    order = order[np.lexsort((-scores[order], query_indices[order]))]
    starts, sizes = arrays.find_runs(query_indices[order])
    top_k = order[arrays.concat_ranges(starts, np.minimum(sizes, k))]
    return query_indices[top_k], rows[top_k], scores[top_k]


def select_candidates(
    rows: np.ndarray,
    approx_scores: np.ndarray,
    ids: np.ndarray,
    k: int,
    tolerance: float = 0.0,
) -> np.ndarray:
    """Return the rows that could be the best row of a top-``k`` id other than the query's.

    The selection grows until it covers ``k + 1`` distinct ids. A matrix product can round equal
    rows differently, so the score cutoff is lowered by a small margin plus ``tolerance``.
    """
    size = k + 1
    while size < len(approx_scores):
        top_scores = np.partition(approx_scores, -size)[-size:]
        (candidates,) = (
            approx_scores >= top_scores[0] - tolerance - 1e-9 * np.abs(top_scores).max()
        ).nonzero()
        if (
            len(
                set(
                    ids[
                        rows[candidates[approx_scores[candidates] >= top_scores[0]]]
                    ].tolist()
                )
            )
            > k
        ):
            return rows[candidates]
        size *= 2
    return rows


def _count_preceding_duplicates(vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Count the smaller ids that share each row's vector. Equal vectors must be ordered by id."""
    as_bytes = vectors.view(f"V{8 * vectors.shape[1]}").ravel()
    order = np.argsort(as_bytes, kind="stable")
    starts, sizes = arrays.find_runs(as_bytes[order])
    id_ranks = np.cumsum(arrays.is_run_start(ids[order]))
    counts = np.empty(len(vectors), np.int64)
    counts[order] = id_ranks - np.repeat(id_ranks[starts], sizes)
    return counts
