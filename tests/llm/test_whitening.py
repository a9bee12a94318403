"""Tests for whitening, with reference covariances computed from cross products as exact fractions."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from notespan.llm import jobs
from notespan.llm.whitening import fit_whitening, polarised_covariance
from tests.llm.support import create_df, read_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_scaled_offsets(vectors, scale, offset=0):
    """Return ``row_count * x - column_sum`` for each quantized value ``x``, as Python integers."""
    quantized = [
        [math.floor(scale * value) + offset for value in vector] for vector in vectors
    ]
    column_sums = [sum(column) for column in zip(*quantized)]
    return [
        [len(quantized) * x - total for x, total in zip(row, column_sums)]
        for row in quantized
    ]


def compute_exact_covariance(offsets):
    columns = list(zip(*offsets))
    divisor = len(offsets) ** 3
    return [
        [float(Fraction(math.sumprod(a, b), divisor)) for b in columns] for a in columns
    ]


def generate_correlated_vectors(count, dimension, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(count, dimension)) @ rng.normal(size=(dimension, dimension))


@pytest.mark.parametrize("spread, mean", [(1, 0), (0.01, 1e12), (1e9, -5), (1e30, 0)])
def test_covariance_is_exact_at_any_magnitude(spark, spread, mean):
    vectors = (spread * generate_correlated_vectors(300, 5) + mean).tolist()
    vectors_df = create_df(spark, enumerate(vectors), VECTORS_SCHEMA)
    model = fit_whitening(vectors_df, 5, scale=1024, offset=7)
    covariance = polarised_covariance(
        vectors_df.select("embedding"), model.grid, 300, model.sums
    )
    offsets = compute_scaled_offsets(vectors, 1024, 7)
    assert covariance.tolist() == compute_exact_covariance(offsets)

    whitened_df = model.apply(vectors_df)
    deviations = (math.sumprod(row, row) for row in offsets)
    expected = [deviation if deviation < 10**38 else None for deviation in deviations]
    assert [row.deviation for row in sorted(whitened_df.collect())] == expected
    assert model.identity_error(whitened_df) < 1e-9


def test_model_is_independent_of_partitioning(spark):
    rows = list(enumerate(generate_correlated_vectors(5000, 12).tolist()))
    single_partition_model, multi_partition_model = (
        fit_whitening(create_df(spark, rows, VECTORS_SCHEMA, num_partitions), 4)
        for num_partitions in (1, 7)
    )
    assert single_partition_model.axes.tolist() == multi_partition_model.axes.tolist()
    assert (
        single_partition_model.variances.tolist()
        == multi_partition_model.variances.tolist()
    )


def test_identity_error_is_computed_from_transformed_rows(spark):
    vectors = generate_correlated_vectors(200, 3)
    model = fit_whitening(
        create_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA), 3
    )
    doubled_df = create_df(spark, enumerate((2 * vectors).tolist()), VECTORS_SCHEMA)
    assert model.identity_error(model.apply(doubled_df)) == pytest.approx(3, abs=1e-3)


def test_handles_malformed_vectors_duplicate_rows_and_column_name_collisions(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (None, [-2.0]),
        (2, []),
        (3, [0.0, 4.0]),
    ]
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [-math.inf, 1.0, 1.0]]
    rows = [(*row, 7, 8, 9) for row in (*valid_rows, *enumerate(invalid_vectors, 10))]
    vectors_df = create_df(
        spark, rows, f"{VECTORS_SCHEMA}, whitened int, result int, entry int"
    )
    model = fit_whitening(vectors_df, 8, scale=1)
    result = model.apply(vectors_df).collect()
    offsets = compute_scaled_offsets(
        [(vector + [0, 0])[:2] for _, vector in valid_rows], 1
    )
    assert [(row.vec_id, row.embedding) for row in result] == valid_rows
    assert [row.deviation for row in result] == [
        math.sumprod(row, row) for row in offsets
    ]
    assert {(len(row.whitened), row.result, row.entry) for row in result} == {(2, 8, 9)}


def test_handles_equal_variances_and_drops_zero_variance_components(spark):
    corners = [[x, y, x, 5.0] for x in (-1.0, 1.0) for y in (-1.0, 1.0)]
    vectors_df = create_df(
        spark, enumerate([*vector, vector[1]] for vector in corners), VECTORS_SCHEMA
    )
    model = fit_whitening(vectors_df, 8)
    assert model.explained.tolist() == pytest.approx([0.5, 0.5])
    assert model.identity_error(model.apply(vectors_df)) < 1e-12


@pytest.mark.parametrize("rows", [[], [(1, [0.5, 2.0])] * 3, [(1, [])]])
def test_zero_variance_input_produces_no_components(spark, rows):
    vectors_df = create_df(spark, rows, VECTORS_SCHEMA)
    model = fit_whitening(vectors_df, 8)
    whitened_df = model.apply(vectors_df)
    assert [(row.whitened, row.deviation) for row in whitened_df.collect()] == [
        ([], 0)
    ] * len(rows)
    assert model.identity_error(whitened_df) == 0


def test_job_returns_no_rows_for_empty_table(spark, tmp_path):
    create_df(spark, [], VECTORS_SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert jobs.embedding_whitening(spark, str(tmp_path)).collect() == []


def test_job_matches_svd_reference(spark, folder):
    embeddings = sorted(
        (row["vec_id"], row["embedding"]) for row in read_rows(folder, "embeddings")
    )
    n = len(embeddings)
    offsets = compute_scaled_offsets(
        [vector for _, vector in embeddings], 1024, 100_000
    )
    left_vectors, singular_values, _ = np.linalg.svd(
        np.array(offsets, float), full_matrices=False
    )

    result_df = jobs.embedding_whitening(spark, folder)
    assert [dtype for _, dtype in result_df.dtypes[1:]] == [
        "int",
        *["bigint"] * 2,
        *["double"] * 3,
    ]
    rows = sorted(result_df.collect())
    assert [row[:4] for row in rows] == [
        (vec_id, component, n, math.sumprod(row_offsets, row_offsets))
        for (vec_id, _), row_offsets in zip(embeddings, offsets)
        for component in range(1, 9)
    ]
    whitened, explained, errors = np.array([row[4:] for row in rows]).T.reshape(3, n, 8)
    expected = left_vectors[:, :8] * math.sqrt(n)
    np.testing.assert_allclose(
        whitened * np.sign(whitened[0] * expected[0]), expected, atol=1e-9
    )
    np.testing.assert_allclose(
        explained, [singular_values[:8] ** 2 / (singular_values**2).sum()] * n
    )
    assert errors.min() == errors.max() < 1e-12
