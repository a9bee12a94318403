"""Approximate nearest neighbour search by inner product, using multiprobe p-stable LSH.

Rows are partitioned into bands by norm and hashed to one bucket in each of their band's tables. A
query probes its own bucket and the adjacent buckets most likely to contain a neighbour. It searches
the highest-norm rows first, then only the bands that could still beat its k-th score.

Buckets are hash-partitioned into cells, and a query is shuffled only to the cells it probes. Skewed
cells are split into tiles on both sides, so task memory does not depend on row or query skew.
Candidates from all tables are merged, and each is scored once by its exact inner product.

Vectors that are null, zero, or contain a null or non-finite value are excluded, as are rows without
an id. Shorter vectors are zero-padded. A duplicate id is returned once, with its best score. Other
columns are ignored, and the result is empty if either input is empty.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    expr,
    floor,
    inline,
    lit,
    log,
    row_number,
    struct,
    xxhash64,
)

from notespan.llm import arrays
from notespan.llm.hashing import HashTables, fit_hash_tables
from notespan.llm.tiles import Tile, nearest, select_candidates
from notespan.operators.joins import lookup
from notespan.sources.scratch import Workspace, materialize

_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score double"
_PROBES_TYPE = (
    "array<struct<cell: bigint, buckets: array<bigint>, limits: array<double>>>"
)

_QUERIES_PER_PORTION = 256
_QUERIES_PER_PRODUCT = 16

# Fraction of a tile that an average cell fills, so that only skewed cells are split.
_CELL_FILL_FACTOR = 0.8

# Maximum ratio between the norms of any two rows in a band.
_BAND_RATIO = 1.1

# A band with fewer ground-truth pairs than this is also tuned on pairs from nearby bands.
_MIN_TUNING_PAIRS = 400


def find_nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    tables: int = 4,
    max_probes: int = 256,
    sample_queries: int = 200,
    tile_values: int = 1 << 21,
    seed: int = 0,
    products: Accumulator | None = None,
) -> DataFrame:
    """Return each query's approximate top ``k`` rows by inner product, excluding its own id.

    A query whose buckets contain fewer than ``k`` rows falls back to probing all buckets.

    Args:
        rows: Vectors to search, with ``vec_id`` and ``embedding`` columns like ``queries``.
        recall: Target recall on the query sample used to tune the hash tables.
        sample_queries: Maximum sample size. Its exact neighbours are computed in one full scan.
        tile_values: Maximum number of vector elements per task on each side (rows or queries).
        products: Accumulator counting scored pairs, to measure how much work the index saves.

    Returns:
        ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id.
    """
    with Workspace() as workspace:
        # Computing a norm costs several times as much as reading the vector, so materialize them.
        rows, queries = _with_norms(rows), workspace.store(_with_norms(queries))
        sides = (rows, workspace.store(rows.drop("vector"))), (
            queries,
            queries.drop("vector"),
        )
        (rows, norms), (queries, query_norms) = (
            _deduplicate_vectors(*_filter_valid_vectors(*side), workspace)
            for side in sides
        )
        maxima = norms.union(query_norms).agg(F.max("size"), F.max("norm")).first()
        dimension, max_norm = (value or 1 for value in maxima)
        level = floor((math.log(max_norm) - log("norm")) / math.log(_BAND_RATIO) + 0.5)
        level_stats = (
            norms.groupBy(level.alias("level"))
            .agg(F.count("*"), F.max("norm"))
            .collect()
        )
        rows = rows.withColumn(
            "level", lit(level_stats[0].level) if len(level_stats) == 1 else level
        )

        shuffled = queries.orderBy(xxhash64("id", lit(seed)), xxhash64("vector"))
        sample = _build_tuning_sample(
            shuffled.limit(sample_queries).toArrow(), rows, k, dimension
        )
        tuning = {
            "tables": tables,
            "max_probes": max_probes,
            "recall": recall,
            "seed": seed,
        }
        tile_rows = max(1, tile_values // dimension)
        index = _LSHIndex(
            list(_build_norm_bands(level_stats, sample, tile_rows, **tuning)),
            dimension,
            tile_rows,
        )
        search = partial(index.search, k=k, workspace=workspace, products=products)

        matches = rows.sparkSession.createDataFrame([], _MATCHES_SCHEMA)
        for bands in _plan_search_rounds(index.bands, sample):
            probes = index.probes(_with_score_thresholds(queries, matches, k), bands)
            band_rows = rows.where(
                col("level").between(bands[0].level, bands[-1].level)
            )
            matches = workspace.store(
                _merge_top_k(matches, search(band_rows, probes), k)
            )
        fallback_queries = workspace.store(
            _with_score_thresholds(queries, matches, k).where("floor IS NULL")
        )
        if not fallback_queries.isEmpty():
            matches = _merge_top_k(
                matches, search(rows, index.all_buckets(fallback_queries)), k
            )
        return materialize(matches)


class _TuningSample(NamedTuple):
    """Sampled queries and their exact neighbours, with each neighbour's query and band level."""

    queries: np.ndarray
    neighbours: np.ndarray
    query_of: np.ndarray
    levels: np.ndarray


class _NormBand(NamedTuple):
    """A band of rows with similar norms. Each table has ``cells`` cells, numbered consecutively."""

    level: int
    family: HashTables
    first_cell: int
    cells: int

    def cells_of(self, buckets: np.ndarray) -> np.ndarray:
        """Map a bucket array of shape (row, table, probe) to cell ids."""
        table_starts = (
            self.first_cell + self.cells * np.arange(buckets.shape[1])[:, None]
        )
        return table_starts + (arrays.mix64(buckets) % self.cells).astype(np.int64)

    def places(self, rows: np.ndarray) -> tuple[np.ndarray, pa.StructArray]:
        """Return the row index and its ``cell`` and ``bucket`` for every (row, table) pair."""
        buckets = self.family.buckets(rows)
        cells = self.cells_of(buckets[..., None])
        assignments = arrays.to_struct_array(cell=cells.ravel(), bucket=buckets.ravel())
        return arrays.owners(np.full(*buckets.shape)), assignments

    def visits(self, queries: np.ndarray) -> tuple[np.ndarray, pa.StructArray]:
        """Return the query index and a `_PROBES_TYPE` element for every cell a query probes."""
        buckets, costs = self.family.probe(queries)
        cells = self.cells_of(buckets).reshape(
            len(queries), math.prod(buckets.shape[1:])
        )
        order = np.argsort(cells, kind="stable")
        cells = np.take_along_axis(cells, order, 1)
        buckets = np.take_along_axis(buckets.reshape(cells.shape), order, 1).ravel()
        is_new_cell = np.diff(cells, prepend=-1) != 0
        query_indices = np.nonzero(is_new_cell)[0]
        sizes = np.diff(np.flatnonzero(is_new_cell), append=len(buckets))
        limits = costs[query_indices, :, -1]
        return query_indices, arrays.to_struct_array(
            cell=cells[is_new_cell],
            buckets=arrays.to_list_array(buckets, sizes),
            limits=arrays.to_list_array(limits.ravel(), np.full(*limits.shape)),
        )


@dataclass(frozen=True)
class _LSHIndex:
    """LSH index that routes rows and queries to cells and buckets."""

    bands: Sequence[_NormBand]
    dimension: int
    tile_rows: int

    def file(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per hash table in its band, adding ``cell`` and ``bucket``."""

        def assign_buckets(vectors: pa.Array, levels: pa.Array) -> pa.Array:
            per_band = (
                (band.places, levels.to_numpy() == band.level) for band in self.bands
            )
            return self._gathered(vectors, per_band)

        bucket_udf = arrow_udf(
            assign_buckets, "array<struct<cell: bigint, bucket: bigint>>"
        )
        return rows.select("id", "vector", inline(bucket_udf("vector", "level")))

    def probes(self, queries: DataFrame, bands: Sequence[_NormBand]) -> DataFrame:
        """Replicate each query per probed cell, pruning bands that cannot reach its threshold."""

        def build_probes(vectors: pa.Array, min_norms: pa.Array) -> pa.Array:
            min_radii = min_norms.fill_null(0).to_numpy() * (1 - 1e-9)
            per_band = (
                (band.visits, min_radii <= band.family.radius) for band in bands
            )
            return self._gathered(vectors, per_band)

        def build_probes_chunked(vectors: pa.Array, min_norms: pa.Array) -> pa.Array:
            chunks = arrays.slice_by_size(
                np.ones(len(vectors), int), _QUERIES_PER_PORTION
            )
            return pa.concat_arrays(
                [build_probes(vectors[chunk], min_norms[chunk]) for chunk in chunks]
            )

        probes_col = arrow_udf(build_probes_chunked, _PROBES_TYPE)(
            "vector", col("floor") / col("norm")
        )
        return queries.select("id", "vector", inline(probes_col))

    def all_buckets(self, queries: DataFrame) -> DataFrame:
        """Build probes for every cell of each band's first table. Null ``buckets`` means all."""
        cell_ranges = (
            f"sequence({b.first_cell}, {b.first_cell + b.cells - 1})"
            for b in self.bands
        )
        probes_sql = (
            f"transform(concat({', '.join(cell_ranges)}), cell -> (cell, NULL, NULL))"
        )
        return queries.selectExpr(
            "id", "vector", f"inline(CAST({probes_sql} AS {_PROBES_TYPE}))"
        )

    def search(
        self,
        rows: DataFrame,
        probes: DataFrame,
        k: int,
        workspace: Workspace,
        products: Accumulator | None,
    ) -> DataFrame:
        """Return each query's top ``k`` matches in every tile it probes."""
        indexed_rows = self.file(rows)
        probes = workspace.store(probes)
        row_counts = indexed_rows.groupBy("cell").agg(F.count("*").alias("rows"))
        query_counts = probes.groupBy("cell").agg(F.count("*").alias("queries"))
        cell_counts = workspace.store(row_counts.join(query_counts, "cell"))

        def group_by_tile(df: DataFrame, side: str, other_side: str):
            counts = cell_counts.select("cell", side)
            joined = lookup(
                df,
                cell_counts,
                "cell",
                "inner",
                spread_by="id, vector",
                key_counts=counts,
            )
            return joined.selectExpr(
                *df.columns,
                f"pmod(xxhash64(id, vector), ceil({side} / {self.tile_rows})) AS {side}_tile",
                f"explode(sequence(0, ceil({other_side} / {self.tile_rows}) - 1)) AS {other_side}_tile",
            ).groupBy("cell", "rows_tile", "queries_tile")

        def search_tile(key: tuple, rows: pa.Table, tile_probes: pa.Table) -> pa.Table:
            cell = key[0].as_py()
            band = self.bands[
                bisect.bisect(self.bands, cell, key=lambda b: b.first_cell) - 1
            ]
            tile = Tile(rows, band.family, (cell - band.first_cell) // band.cells, k)
            matches = tile.search(tile_probes)
            if products is not None:
                products.add(tile.products)
            return matches

        tiles = group_by_tile(indexed_rows, "rows", "queries").cogroup(
            group_by_tile(probes, "queries", "rows")
        )
        return tiles.applyInArrow(search_tile, _MATCHES_SCHEMA)

    def _gathered(self, vectors: pa.Array, per_band: Iterator[tuple]) -> pa.ListArray:
        """Apply each band's function to the vectors in its mask and collect results per vector."""
        matrix = arrays.to_padded_matrix(vectors, self.dimension)
        vector_indices = []
        results = []
        for band_func, mask in per_band:
            local_indices, result = band_func(matrix[mask])
            vector_indices.append(np.flatnonzero(mask)[local_indices])
            results.append(result)
        vector_indices = np.concatenate(vector_indices)
        sorted_results = pa.concat_arrays(results).take(
            np.argsort(vector_indices, kind="stable")
        )
        return arrays.to_list_array(
            sorted_results, np.bincount(vector_indices, minlength=len(vectors))
        )


def _with_norms(vectors: DataFrame) -> DataFrame:
    return vectors.selectExpr(
        "bigint(vec_id) AS id",
        "embedding AS vector",
        "size(embedding) AS size",
        "aggregate(embedding, 0D, (norm, x) -> sqrt(norm * norm + double(x) * x)) AS norm",
    )


def _filter_valid_vectors(
    vectors: DataFrame, norms: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return valid vectors and their norms. If all are valid, avoid recomputing norms to filter."""
    is_valid = "id IS NOT NULL AND norm > 0 AND norm < double('inf')"
    if norms.where(f"({is_valid}) IS NOT TRUE").isEmpty():
        return vectors, norms
    return vectors.where(is_valid), norms.where(is_valid)


def _deduplicate_vectors(
    vectors: DataFrame, norms: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate (id, vector) pairs, skipping the vector shuffle if all ids are unique."""
    if norms.groupBy("id").count().where("count > 1").isEmpty():
        return vectors, norms
    distinct = workspace.store(vectors.distinct())
    return distinct, distinct.drop("vector")


def _build_norm_bands(
    level_stats: list[Row], sample: _TuningSample, tile_rows: int, **tuning
) -> Iterator[_NormBand]:
    """Yield at least one band, highest norm first. The range of a double bounds the band count.

    Args:
        level_stats: Each level with its row count and maximum norm.
    """
    radii = {level: radius for level, _, radius in level_stats}
    first_cell = 0
    scaled = (
        sample.neighbours / np.array([radii[level] for level in sample.levels])[:, None]
    )
    for level, count, radius in sorted(level_stats) or [(0, 1, 1.0)]:
        distances = np.abs(sample.levels - level)
        num_pairs = max(_MIN_TUNING_PAIRS, np.count_nonzero(distances == 0))
        pairs = np.argsort(distances, kind="stable")[:num_pairs]
        query_indices, pair_to_query = np.unique(
            sample.query_of[pairs], return_inverse=True
        )
        ground_truth = (
            sample.queries[query_indices],
            scaled[pairs] * radius,
            pair_to_query,
        )
        family = fit_hash_tables(
            *ground_truth, radius=radius, row_count=count, **tuning
        )
        band = _NormBand(
            level,
            family,
            first_cell,
            math.ceil(count / (_CELL_FILL_FACTOR * tile_rows)),
        )
        first_cell += band.cells * len(family.factors)
        yield band


def _plan_search_rounds(
    bands: Sequence[_NormBand], sample: _TuningSample
) -> list[Sequence[_NormBand]]:
    """Split the bands into up to two rounds at the median neighbour level, highest norms first."""
    median_level = np.median(sample.levels) if len(sample.levels) else math.inf
    split_index = sum(band.level <= median_level for band in bands)
    return [group for group in (bands[:split_index], bands[split_index:]) if group]


def _with_score_thresholds(queries: DataFrame, matches: DataFrame, k: int) -> DataFrame:
    """Add the score threshold ``floor``: the k-th best score, or null with fewer than k matches."""
    threshold = expr(f"IF(count(*) = {k}, min(score), NULL) AS floor")
    return queries.join(
        matches.groupBy(col("query_id").alias("id")).agg(threshold), "id", "left"
    )


def _merge_top_k(matches: DataFrame, new_matches: DataFrame, k: int) -> DataFrame:
    """Merge per-tile matches with the existing matches, keeping the top ``k`` per query."""
    pairs = (
        matches.select(new_matches.columns)
        .union(new_matches)
        .groupBy("query_id", "vec_id")
    )
    top_k = _select_top_k(pairs.agg(F.max("score").alias("score")), k)
    return top_k.select("query_id", "rank", "vec_id", "score")


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return matches.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )


def _build_tuning_sample(
    sample: pa.Table, rows: DataFrame, k: int, dimension: int
) -> _TuningSample:
    sample_ids = sample["id"].to_numpy()
    queries = arrays.to_padded_matrix(sample["vector"], dimension)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch["vec_id"].to_numpy(), arrays.to_padded_matrix(
                batch["vector"], dimension
            )
            all_indices, matches = np.arange(len(ids)), [
                (ids[:0], ids[:0], np.empty(0))
            ]
            for chunk in arrays.slice_by_size(
                np.ones(len(queries), int), _QUERIES_PER_PRODUCT
            ):
                query_chunk = queries[chunk]
                candidates = [
                    select_candidates(all_indices, approx_scores, ids, k)
                    for approx_scores in query_chunk @ vectors.T
                ]
                local_indices, row_indices, scores = nearest(
                    sample_ids[chunk], query_chunk, candidates, ids, vectors, k
                )
                matches.append((row_indices, chunk.start + local_indices, scores))
            row_indices, query_indices, scores = map(np.concatenate, zip(*matches))
            names = [*batch.schema.names, "query_id", "score"]
            yield pa.record_batch(
                [*batch.take(row_indices).columns, query_indices, scores], names
            )

    vectors_df = rows.selectExpr("id AS vec_id", "vector", "level")
    schema = f"{vectors_df.schema.toDDL()}, query_id bigint, score double"
    pairs = vectors_df.mapInArrow(brute_force_search, schema).groupBy(
        "query_id", "vec_id"
    )
    merged = pairs.agg(F.max(struct("score", "vector", "level")).alias("best"))
    ground_truth = _select_top_k(
        merged.select("query_id", "vec_id", "best.*"), k
    ).toArrow()
    ground_truth = ground_truth.sort_by(
        [("query_id", "ascending"), ("rank", "ascending")]
    )
    neighbours = arrays.to_padded_matrix(ground_truth["vector"], dimension)
    return _TuningSample(
        queries,
        neighbours,
        ground_truth["query_id"].to_numpy(),
        ground_truth["level"].to_numpy(),
    )
