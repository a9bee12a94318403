"""Multi-probe p-stable locality-sensitive hashing (LSH) for maximum inner product search.

Rows are scaled into the unit ball and augmented with one coordinate to reach unit norm; queries are
normalized and augmented with a zero. The largest inner product then corresponds to the smallest
Euclidean distance, for which Gaussian projections quantized into equal-width slots are
locality-sensitive. Low-norm rows all map to nearly the same point, so one family of tables only
suits rows of similar norm.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from notespan.llm import arrays

# In units of RMS neighbour distance. At this width, few neighbours fall beyond the adjacent slot.
_SLOT_WIDTH = 3.0

_MAX_HASH_FUNCTIONS = 40

# Smaller buckets cost more to look up than to scan.
_MIN_BUCKET_ROWS = 16


@dataclass(frozen=True)
class HashTables:
    """The hash functions for a family of LSH tables.

    Attributes:
        radius: The maximum row norm.
        directions: Projections divided by the slot width, as (table, function, coordinate).
        shifts: Each function's random offset within a slot.
        factors: Odd multipliers that combine a table's slots into one bucket key.
        probes: The number of buckets that a query probes in each table.
    """

    radius: float
    directions: np.ndarray
    shifts: np.ndarray
    factors: np.ndarray
    probes: int

    @property
    def dimension(self) -> int:
        """The dimensionality of a row before augmentation."""
        return self.directions.shape[2] - 1

    def slots(self, rows: np.ndarray) -> np.ndarray:
        """Return the slot indices of each row, with shape (row, table, function)."""
        return np.floor(self._project(_augment_vectors(rows / self.radius)))

    def places(self, queries: np.ndarray) -> np.ndarray:
        """Return query projections in units of slot width, with shape (query, table, function)."""
        return self._project(_augment_queries(queries))

    def keys(self, slots: np.ndarray) -> np.ndarray:
        """Combine slot indices into one bucket key per table."""
        return (slots.astype(np.int64) * self.factors).sum(axis=2)

    def buckets(self, rows: np.ndarray) -> np.ndarray:
        """Return the bucket key of each row in each table."""
        return self.keys(self.slots(rows))

    def probe(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return bucket keys and probe costs as (query, table, probe), lowest cost first."""
        return deque(self.probes_by_function(queries), maxlen=1)[0]

    def probes_by_function(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the result of `probe` using the first 0, 1, 2, ... hash functions.

        Pruning to the best buckets after each added function still gives the exact overall best.
        """
        places = self.places(queries)
        keys = np.zeros((*places.shape[:2], 1), np.int64)
        costs = np.zeros((*places.shape[:2], 1))
        yield keys, costs
        for hash_index in range(places.shape[2]):
            slot, offset = np.divmod(places[..., hash_index, None], 1)
            factor = self.factors[:, hash_index, None]
            keys = keys + slot.astype(np.int64) * factor
            costs = np.concatenate(
                [costs, costs + offset**2, costs + (1 - offset) ** 2], axis=2
            )
            keys = np.concatenate([keys, keys - factor, keys + factor], axis=2)
            best = np.argsort(costs, kind="stable")[..., : self.probes]
            costs = np.take_along_axis(costs, best, 2)
            keys = np.take_along_axis(keys, best, 2)
            yield keys, costs

    def _project(self, points: np.ndarray) -> np.ndarray:
        return np.tensordot(points, self.directions, (1, 2)) + self.shifts


def probe_costs(places: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Compute probe costs for one table's buckets; the cost is infinite beyond adjacent slots.

    The probability that a neighbour crosses a slot boundary at distance d decays as exp(-d**2), so
    a bucket with a smaller sum of squared distances to its slots is more likely to contain one.

    If ``places`` holds the projections of several queries, the result has shape (bucket, query).
    """
    costs = np.zeros((len(slots), *places.shape[:-1]))
    for projection, slot_ids in zip(places.T, slots.T):
        # Many buckets share a slot, so compute the distance once per distinct slot.
        distinct = arrays.distinct(slot_ids)
        dists = np.maximum(
            np.abs(np.subtract.outer(distinct + 0.5, projection)) - 0.5, 0
        )
        costs += np.where(dists <= 1, dists**2, np.inf).take(
            np.searchsorted(distinct, slot_ids), 0
        )
    return costs


def fit_hash_tables(
    queries: np.ndarray,
    neighbours: np.ndarray,
    query_indices: np.ndarray,
    *,
    radius: float,
    row_count: int,
    tables: int,
    max_probes: int,
    recall: float,
    seed: int,
) -> HashTables:
    """Fit the most selective tables, with the fewest probes, that meet the recall on a sample.

    With no hash functions there is one bucket and the search is exact, so the target is always met.

    Args:
        queries: Sample queries.
        neighbours: Their ground-truth neighbours; ``query_indices`` maps each to its query.
    """
    rng = np.random.default_rng(seed)
    shape = (tables, _MAX_HASH_FUNCTIONS)
    deltas = (
        _augment_vectors(neighbours / radius) - _augment_queries(queries)[query_indices]
    )
    width = _SLOT_WIDTH * max(1e-6, np.sqrt((deltas**2).sum() / max(1, len(deltas))))
    directions = rng.standard_normal((*shape, queries.shape[1] + 1)) / width
    params = directions, rng.random(shape), rng.integers(1 << 62, size=shape) | 1

    def build_tables(n_hashes: int, probes: int = max_probes) -> HashTables:
        n_tables = tables if n_hashes else 1
        return HashTables(
            radius, *(param[:n_tables, :n_hashes] for param in params), probes
        )

    best = build_tables(0)
    min_hits = recall * len(neighbours)
    steps = enumerate(build_tables(_MAX_HASH_FUNCTIONS).probes_by_function(queries))
    for n_hashes, (keys, _) in steps:
        buckets = build_tables(n_hashes).buckets(neighbours)
        is_hit = (keys[query_indices] == buckets[..., None]).any(axis=1)
        cumulative_hits = np.logical_or.accumulate(is_hit, axis=1).sum(axis=0)
        if cumulative_hits[-1] < min_hits:
            break
        best = build_tables(
            n_hashes, 1 + int(np.searchsorted(cumulative_hits, min_hits))
        )
        if row_count * _collision_rate(buckets) < _MIN_BUCKET_ROWS:
            break
    return best


def _collision_rate(buckets: np.ndarray) -> float:
    """Estimate the probability that two rows hash to the same bucket in a table."""
    sizes = np.concatenate([arrays.find_runs(np.sort(table))[1] for table in buckets.T])
    return (sizes * (sizes - 1)).sum() / max(1, buckets.size * (len(buckets) - 1))


def _augment_vectors(scaled: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]
    )


def _augment_queries(queries: np.ndarray) -> np.ndarray:
    normalized = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    return np.column_stack([normalized, np.zeros(len(normalized))])
