"""Tests for multi-probe LSH nearest-neighbour search against a brute-force reference."""

from __future__ import annotations

import collections
import itertools
import math
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from notespan.llm import jobs, tiles
from notespan.llm.hashing import HashTables, fit_hash_tables, probe_costs
from notespan.llm.neighbours import _build_tuning_sample, find_nearest_neighbours
from tests.llm.support import collect_sorted_tuples, create_df, read_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def check_and_compute_recall(result_df, vectors, query_ids, k):
    """Validate ranks and scores, and return recall@k."""
    rows_by_query = collections.defaultdict(list)
    hits = 0
    for row in sorted(result_df.collect()):
        rows_by_query[row.query_id].append(row)
    assert rows_by_query.keys() == set(query_ids)
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    for query_id, rows in rows_by_query.items():
        scores = dict(zip(ids, np.cumsum(matrix * vectors[query_id], axis=1)[:, -1]))
        del scores[query_id]
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert [(-row.score, row.vec_id) for row in rows] == sorted(
            {(-scores[row.vec_id], row.vec_id) for row in rows}
        )
        true_neighbours = sorted(scores, key=lambda key: (-scores[key], key))[:k]
        hits += len(set(true_neighbours) & {row.vec_id for row in rows})
    return hits / (k * len(rows_by_query))


def test_probes_are_ordered_by_squared_boundary_distance():
    rng = np.random.default_rng(0)
    factors = 7 ** np.arange(5)[None]
    hash_tables = HashTables(
        1.0, rng.normal(size=(1, 5, 4)), rng.random((1, 5)), factors, probes=40
    )
    projections = (
        hash_tables.directions[0] @ [0.6, 0.0, 0.8, 0.0] + hash_tables.shifts[0]
    )

    def compute_cost(deltas):
        return sum(
            {-1: x % 1, 0: 0, 1: 1 - x % 1}[delta] ** 2
            for x, delta in zip(projections, deltas)
        )

    perturbations = sorted(itertools.product((-1, 0, 1), repeat=5), key=compute_cost)[
        :40
    ]
    expected = [
        (np.floor(projections) + deltas) @ factors[0] for deltas in perturbations
    ]
    buckets, costs = hash_tables.probe(np.array([[3.0, 0.0, 4.0]]))
    assert buckets[0, 0].tolist() == expected
    assert costs[0, 0] == pytest.approx(list(map(compute_cost, perturbations)))
    assert probe_costs(
        projections, np.floor(projections) + perturbations
    ) == pytest.approx(costs[0, 0])


def generate_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(500, 32)), 20, axis=0) + rng.normal(
        0, 0.2, (10_000, 32)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_clustered_vectors_reach_high_recall_with_few_candidates():
    vectors = generate_clustered_vectors()
    queries = vectors[::100]
    tuning_neighbours = np.argsort(-queries @ vectors.T)[:, 1:11]
    fit_params = {
        "radius": 1.0,
        "row_count": len(vectors),
        "tables": 4,
        "max_probes": 256,
    }
    hash_tables = fit_hash_tables(
        queries,
        vectors[tuning_neighbours.ravel()],
        np.arange(1000) // 10,
        **fit_params,
        recall=0.96,
        seed=0,
    )
    buckets = hash_tables.buckets(vectors)
    candidate_masks = [
        np.isin(buckets, probes).any(axis=1)
        for probes in hash_tables.probe(vectors[50::100])[0]
    ]
    true_neighbours = np.argsort(-vectors[50::100] @ vectors.T)[:, 1:11]
    assert (
        np.take_along_axis(np.array(candidate_masks), true_neighbours, 1).mean() > 0.9
    )
    assert np.mean(candidate_masks) < 0.05


def measure_holdout_recall_and_cost(spark, matrix, k, step):
    """Return recall on queries held out from tuning, and dot products per (query, vector) pair."""
    vectors = dict(enumerate(matrix.tolist()))
    product_count = spark.sparkContext.accumulator(0)
    vectors_df = spark.createDataFrame(
        pa.table([list(vectors), list(matrix)], ["vec_id", "embedding"])
    )
    queries_df = vectors_df.where(f"vec_id % {step} = 0")
    result_df = find_nearest_neighbours(
        vectors_df, queries_df, k, products=product_count
    )
    holdout_ids = [
        row.vec_id
        for row in queries_df.orderBy(expr("xxhash64(vec_id, 0)")).collect()[200:]
    ]
    recall = check_and_compute_recall(
        result_df.where(col("query_id").isin(holdout_ids)), vectors, holdout_ids, k
    )
    return recall, product_count.value / (len(matrix) * queries_df.count())


@pytest.mark.parametrize(
    "lengths", [[10.0] + [1.0] * 9999, np.repeat([1, 0.9, 0.1, 0.01], 2500)]
)
def test_skewed_norms_do_not_cause_full_scan(spark, lengths):
    matrix = generate_clustered_vectors()
    matrix[5000:] = matrix[:5000] if lengths[-1] < 1 else matrix[5000:]
    recall, cost = measure_holdout_recall_and_cost(
        spark, matrix * np.c_[lengths], k=10, step=20
    )
    assert recall >= 0.9 and cost < 0.05


def test_no_pair_is_scored_twice_across_hash_tables(spark):
    matrix = np.random.default_rng(3).normal(size=(2000, 64))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    recall, cost = measure_holdout_recall_and_cost(spark, matrix, k=20, step=5)
    assert recall >= 0.9 and cost < 0.9


def test_recall_with_skewed_norms_hot_bucket_and_small_tiles(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(900, 8)) * rng.lognormal(0, 1, (900, 1))
    matrix[::3] = 9 * matrix[0]
    vectors = dict(enumerate(matrix.tolist(), -100))
    df = create_df(spark, vectors.items(), VECTORS_SCHEMA)
    result_df = find_nearest_neighbours(
        df, df.where("vec_id % 2 = 0"), 10, tile_values=800
    )
    assert check_and_compute_recall(result_df, vectors, range(-100, 800, 2), 10) >= 0.9


def test_skips_invalid_vectors_and_returns_all_available_neighbours(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [(1, [1.0, 0.0]), (2, [-3.0, 0.0]), (3, [2.0]), (3, [2.0]), (4, [2.0, 5.0])]
    rows += [(None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    df = create_df(
        spark, [(*row, 0, 0) for row in rows], f"{VECTORS_SCHEMA}, id int, score int"
    )
    result_df = find_nearest_neighbours(df, df.where("vec_id = 1 OR vec_id >= 10"), 20)
    assert collect_sorted_tuples(result_df) == [
        (1, 1, 3, 2.0),
        (1, 2, 4, 2.0),
        (1, 3, 2, -3.0),
    ]


def test_invalid_and_duplicate_rows_do_not_affect_index(spark):
    matrix = np.random.default_rng(8).normal(size=(600, 8))
    rows = list(
        enumerate((matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).tolist())
    )
    invalid_rows = [
        (None, [50.0] * 12),
        (0, None),
        (1, []),
        (2, [math.nan] * 20),
        (700, [1e200, 1e200]),
    ]
    dfs = (
        create_df(spark, data, VECTORS_SCHEMA)
        for data in (rows, rows + invalid_rows, rows + rows[:200])
    )
    baseline, *variants = (
        collect_sorted_tuples(find_nearest_neighbours(df, df, 5, recall=0.7))
        for df in dfs
    )
    assert variants == [baseline, baseline]


def test_scans_queries_once_and_equal_norm_vectors_at_most_four_times(spark):
    def with_read_counter(df):
        read_count = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                read_count.add(len(batch))
                yield batch

        return df.mapInArrow(count_rows, df.schema), read_count

    vectors = [(key, [math.sin(key), math.cos(key)]) for key in range(60)]
    vectors_df, vector_reads = with_read_counter(
        create_df(spark, vectors, VECTORS_SCHEMA)
    )
    queries_df, query_reads = with_read_counter(
        create_df(spark, vectors[:6], VECTORS_SCHEMA)
    )
    result_df = find_nearest_neighbours(vectors_df, queries_df, 3, recall=1.0)
    assert collect_sorted_tuples(result_df) == brute_force_top_k(
        vectors, vectors[:6], 3
    )
    assert query_reads.value == 6 and vector_reads.value <= 4 * 60


def brute_force_top_k(rows, queries, k):
    """Return the top ``k`` neighbours of each query ID, excluding self-matches.

    If an ID has multiple vectors, the highest dot product over all pairs is used.
    """
    scores = collections.defaultdict(dict)
    for (query_id, query), (vec_id, vector) in itertools.product(queries, rows):
        if vec_id != query_id:
            score = np.cumsum([x * y for x, y in zip(query, vector)])[-1]
            scores[query_id][vec_id] = max(
                score, scores[query_id].get(vec_id, -math.inf)
            )
    return [
        (query_id, rank, vec_id, query_scores[vec_id])
        for query_id, query_scores in sorted(scores.items())
        for rank, vec_id in enumerate(
            sorted(query_scores, key=lambda key: (-query_scores[key], key))[:k], 1
        )
    ]


@pytest.mark.parametrize(
    "repeated", ["one row", "every row", "one id", "one padded row"]
)
def test_duplicate_ids_do_not_displace_neighbours(spark, repeated):
    # The top-scoring vectors are identical, so they share buckets and the result is deterministic.
    rows = [(key, [9.0, 9.0] if key < 6 else [1 / key, 1 / key]) for key in range(36)]
    rows += {
        "one row": rows[:1] * 50,
        "every row": rows,
        "one id": [(0, [10.0 + n, 10.0 + n]) for n in range(50)],
        "one padded row": [(0, [9.0, 9.0] + [0.0] * n) for n in range(1, 9)],
    }[repeated]
    df = create_df(spark, rows, VECTORS_SCHEMA)
    result_df = find_nearest_neighbours(df, df.where("vec_id % 10 = 0"), 5, recall=1.0)
    assert collect_sorted_tuples(result_df) == brute_force_top_k(
        rows, [row for row in rows if row[0] % 10 == 0], 5
    )


def build_tile_inputs(ids, matrix, step, table):
    """Return the hash tables, plus the rows, queries and candidate mask for hash table ``table``.

    The mask marks the (query, row) pairs that collide in this table but not in an earlier one.
    """
    rng = np.random.default_rng(5)
    radius = math.sqrt(max(row @ row for row in matrix))
    directions = rng.normal(size=(3, 4, matrix.shape[1] + 1)) / 2
    factors = rng.integers(1 << 62, size=(3, 4)) | 1
    hash_tables = HashTables(radius, directions, rng.random((3, 4)), factors, probes=5)
    buckets, (probed_buckets, costs) = hash_tables.buckets(matrix), hash_tables.probe(
        matrix[::step]
    )
    rows = pa.table({"id": ids, "vector": list(matrix), "bucket": buckets[:, table]})
    queries = pa.table(
        [
            ids[::step],
            list(matrix[::step]),
            list(probed_buckets[:, table]),
            list(costs[..., -1]),
        ],
        ["id", "vector", "buckets", "limits"],
    )
    collisions = (buckets[None, ..., None] == probed_buckets[:, None]).any(axis=3)
    return (
        hash_tables,
        rows,
        queries,
        collisions[..., table] & ~collisions[..., :table].any(axis=2),
    )


@pytest.mark.parametrize("table", [0, 2])
@pytest.mark.parametrize(
    "kind", ["plain", "nearly equal", "ties", "repeated ids", "huge", "tiny"]
)
def test_tile_ranks_exactly_the_candidates_not_seen_in_earlier_tables(kind, table):
    matrix = np.random.default_rng(6).normal(size=(700, 6))
    ids = np.arange(700) % (9 if kind == "repeated ids" else 700)
    matrix = {
        "nearly equal": matrix[np.arange(700) % 20] + 1e-8 * matrix,
        "ties": np.sign(matrix),
        "huge": 1e150 * matrix,
        "tiny": 1e-161 * matrix,
    }.get(kind, matrix)
    hash_tables, rows, queries, candidate_mask = build_tile_inputs(
        ids, matrix, 7, table
    )
    expected = [
        (query_id, vec_id, score)
        for query, mask in zip(zip(ids[::7], matrix[::7]), candidate_mask)
        for query_id, _, vec_id, score in brute_force_top_k(
            zip(ids[mask], matrix[mask]), [query], 5
        )
    ]
    tile = tiles.Tile(rows, hash_tables, table, 5)
    assert expected == list(zip(*tile.search(queries).to_pydict().values()))
    assert 0 < tile.products <= candidate_mask.sum()


def test_tile_batches_queries_and_rescores_only_top_candidates(monkeypatch):
    matrix = np.random.default_rng(7).normal(size=(2560, 6))
    hash_tables, rows, queries, candidate_mask = build_tile_inputs(
        np.arange(2560), matrix, 10, 1
    )
    probe_costs_spy = mock.Mock(wraps=probe_costs)
    nearest_spy = mock.Mock(wraps=tiles.nearest)
    monkeypatch.setattr(tiles, "probe_costs", probe_costs_spy)
    monkeypatch.setattr(tiles, "nearest", nearest_spy)
    tile = tiles.Tile(rows, hash_tables, 1, 5)
    tile.search(queries)
    assert probe_costs_spy.call_count == nearest_spy.call_count <= len(queries) / 16
    num_rescored = sum(
        len(candidates)
        for call in nearest_spy.call_args_list
        for candidates in call.args[2]
    )
    assert 10 * num_rescored < tile.products == candidate_mask.sum()


def test_tile_handles_empty_rows_or_queries():
    hash_tables, rows, queries, _ = build_tile_inputs(np.arange(3), np.eye(3), 1, 2)
    assert not tiles.Tile(rows[:0], hash_tables, 2, 5).search(queries)
    assert not tiles.Tile(rows, hash_tables, 2, 5).search(queries[:0])


def test_tuning_sample_uses_top_vector_per_id_and_excludes_self_matches(spark):
    rows = [(key, [100.0 * (9 - key) + n], 0) for n in range(50) for key in range(5)]
    df = create_df(spark, rows, "id bigint, vector array<double>, level int").coalesce(
        2
    )
    sample = create_df(spark, [(0, [1.0])], "id bigint, vector array<double>").toArrow()
    assert _build_tuning_sample(sample, df, 3, 1)[1].tolist() == [
        [849.0],
        [749.0],
        [649.0],
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_input_has_no_neighbours(spark, rows):
    df = create_df(spark, rows, VECTORS_SCHEMA)
    assert find_nearest_neighbours(df, df, 3).collect() == []


def test_job_recall_generalizes_beyond_tuning_sample(spark, tmp_path):
    rng = np.random.default_rng(4)
    matrix = rng.normal(size=(1500, 16)) * rng.lognormal(0, 0.2, (1500, 1))
    vectors = dict(zip(range(0, 30_000, 20), matrix.tolist()))
    create_df(spark, vectors.items(), VECTORS_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert (
        check_and_compute_recall(
            jobs.embedding_neighbours(spark, str(tmp_path)), vectors, vectors, 20
        )
        >= 0.92
    )


def test_job_recall_is_at_least_90_percent(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(data_dir, "embeddings")
    }
    query_ids = [key for key in vectors if key % 20 == 0]
    assert (
        check_and_compute_recall(
            jobs.embedding_neighbours(spark, data_dir), vectors, query_ids, 20
        )
        >= 0.9
    )
