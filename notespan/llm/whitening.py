"""PCA whitening of embeddings, using an exact covariance that is independent of partitioning.

Entries are quantized to integers. Tasks compute sums of squares of the centred values, for each
dimension and each pairwise sum of dimensions. Cross products are never aggregated: by the
polarisation identity, ``cov(a, b) = (var(a + b) - var(a) - var(b)) / 2``. In floating point this
would suffer catastrophic cancellation, so all sums stay arbitrary-precision integers until the
matrix is passed to ``eigh``.

Vectors are not shuffled. Only the partial sums are, and their number depends only on the dimension.

Rows are dropped if their vector is null or has a null or non-finite entry. Shorter vectors,
including empty ones, are zero-padded. Ids are ignored, so rows are not deduplicated. Other columns
are passed through, and empty input produces an empty result.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, size

from notespan.llm import arrays, corpus

# Blocks of this many vectors stay in the CPU cache while all pairs of dimensions are summed.
_BLOCK_ROWS = 512

# Partial sums are shuffled as digits of this bit width, which Spark can add without overflow.
_DIGIT_BITS = 32

_DEVIATION_TYPE = pa.decimal128(38, 0)
_RESULT_SCHEMA = "whitened array<double>, deviation decimal(38, 0)"


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantizes each entry ``c`` of a ``dimension``-length vector to ``floor(scale * c) + offset``."""

    scale: float
    offset: int
    dimension: int

    def blocks(self, vectors: pa.Array) -> Iterator[np.ndarray]:
        """Yield the quantized vectors as integer matrices of bounded size."""
        for start in range(0, len(vectors), _BLOCK_ROWS):
            entries = arrays.to_padded_matrix(
                vectors[start : start + _BLOCK_ROWS], self.dimension
            )
            floored = np.floor(self.scale * entries)
            fits_int64 = np.abs(floored).max() + abs(self.offset) < 2**61
            quantized = (
                floored.astype(np.int64)
                if fits_int64
                else np.frompyfunc(int, 1, 1)(floored)
            )
            yield quantized + self.offset


@dataclass(frozen=True)
class WhiteningModel:
    """Principal components fitted on ``count`` quantized vectors.

    Attributes:
        sums: Exact sum of each dimension.
        axes: Unit eigenvectors as columns, each with its largest-magnitude entry positive.
        variances: Corresponding eigenvalues, in descending order.
        explained: Explained variance ratio of each component.
    """

    grid: QuantizationGrid
    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``whitened``, the centred vector projected onto the components at unit variance.

        Also add ``deviation``, the exact squared distance from the mean times `count` squared, or
        null if that exceeds 38 digits. Vectors must not be longer than the fitted dimension.
        """
        return corpus.with_struct_fields(
            _filter_finite_vectors(df),
            arrow_udf(self._map, _RESULT_SCHEMA)("embedding"),
        )

    def identity_error(self, whitened_df: DataFrame) -> float:
        """Return the maximum absolute error of the ``whitened`` covariance against the identity."""
        pairs = itertools.combinations_with_replacement(range(len(self.variances)), 2)
        error_exprs = [
            f"abs(covar_pop(whitened[{i}], whitened[{j}]) - {int(i == j)})"
            for i, j in pairs
        ]
        return whitened_df.agg(
            expr(f"array_max(array({', '.join(['0D', *error_exprs])}))")
        ).first()[0]

    def _map(self, vectors: pa.Array) -> pa.Array:
        count = max(1, self.count)
        centre = self.sums // count
        remainder = self.sums % count
        whitened, deviations = [], []
        for block in self.grid.blocks(vectors):
            shifted = _centre_block(block, centre, factor=count)
            centred = shifted.astype(float) - (remainder / count).astype(float)
            whitened.append(centred @ self.axes / np.sqrt(self.variances))
            squared_norms = (shifted * shifted).sum(axis=1)
            cross_terms = shifted @ remainder.astype(shifted.dtype)
            partial_deviations = count * (
                count * squared_norms.astype(object) - 2 * cross_terms.astype(object)
            )
            deviations.extend(partial_deviations + remainder @ remainder)
        coordinates = np.concatenate(whitened)
        return arrays.to_struct_array(
            whitened=arrays.to_list_array(
                coordinates.ravel(), np.full(*coordinates.shape)
            ),
            deviation=pa.array(
                [d if d < 10**38 else None for d in deviations], _DEVIATION_TYPE
            ),
        )


def fit_whitening(
    df: DataFrame, components: int, scale: float = 1 << 20, offset: int = 0
) -> WhiteningModel:
    """Fit the leading principal components of the valid vectors in the ``embedding`` column.

    Zero-variance directions cannot be whitened, so the model may have fewer than ``components``
    axes, or none. For repeated eigenvalues the basis is arbitrary but deterministic for given rows.
    """
    if components < 1 or scale <= 0:
        raise ValueError("components and scale must be positive.")
    vectors = _filter_finite_vectors(df).select("embedding")
    count, dimension = vectors.agg(F.count("*"), F.max(size("embedding"))).first()
    grid = QuantizationGrid(scale, offset, dimension or 1)
    sums = _aggregate_exact_sums(vectors, grid, _column_sums, grid.dimension)
    covariance = polarised_covariance(vectors, grid, max(1, count), sums)

    variances, axes = np.linalg.eigh(covariance)
    tolerance = variances[-1] * grid.dimension * np.finfo(float).eps
    top_indices = np.flatnonzero(variances > tolerance)[::-1][:components]
    variances = variances[top_indices]
    axes = axes[:, top_indices]
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(top_indices))])
    return WhiteningModel(
        grid, count, sums, axes, variances, variances / np.trace(covariance)
    )


def polarised_covariance(
    vectors: DataFrame, grid: QuantizationGrid, count: int, sums: np.ndarray
) -> np.ndarray:
    """Compute the population covariance (divisor ``count``), rounding each entry only once.

    Values are centred on the floor of their mean so that they stay small integers. The contribution
    of the mean's fractional part to each sum of squares is known and is subtracted exactly.
    """
    left, right = np.triu_indices(grid.dimension)
    centre, remainder = sums // count, sums % count
    sums_of_squares = _aggregate_exact_sums(
        vectors, grid, partial(_squared_sums, centre=centre), len(left)
    )
    pair_remainders = np.where(
        left == right, remainder[left], remainder[left] + remainder[right]
    )
    scaled_variances = count * sums_of_squares - pair_remainders * pair_remainders

    diagonal = scaled_variances[left == right]
    scaled_covariances = scaled_variances - diagonal[left] - diagonal[right]
    scaled_covariances[left == right] = 2 * diagonal
    covariance = np.empty((grid.dimension, grid.dimension))
    covariance[left, right] = covariance[right, left] = scaled_covariances / (
        2 * count * count
    )
    return covariance


def _filter_finite_vectors(df: DataFrame) -> DataFrame:
    return df.where("forall(embedding, entry -> abs(double(entry)) < double('inf'))")


def _centre_block(block: np.ndarray, centre: np.ndarray, factor: int = 0) -> np.ndarray:
    """Subtract ``centre``, using Python ints if sums of squares or multiples could overflow int64."""
    magnitude_bound = 2 * (int(np.abs(block).max()) + int(np.abs(centre).max()))
    dtype = (
        np.int64
        if magnitude_bound * max(magnitude_bound, factor) * max(block.shape) < 2**63
        else object
    )
    return block.astype(dtype) - centre.astype(dtype)


def _column_sums(block: np.ndarray) -> np.ndarray:
    return _centre_block(block, np.zeros(1, int)).sum(axis=0)


def _squared_sums(block: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Return centred sums of squares for each dimension and pairwise sum, in upper-triangle order."""
    columns = np.ascontiguousarray(_centre_block(block, centre).T)
    totals = []
    for i, column in enumerate(columns):
        pair_sums = columns[i:] + column
        pair_sums[0] = column
        totals.append(np.einsum("ij,ij->i", pair_sums, pair_sums))
    return np.concatenate(totals)


def _aggregate_exact_sums(
    vectors: DataFrame,
    grid: QuantizationGrid,
    sum_block: Callable[[np.ndarray], np.ndarray],
    num_sums: int,
) -> np.ndarray:
    """Aggregate the ``num_sums`` integers that ``sum_block`` returns per block into Python ints."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_sums, object)
        for block in (block for batch in batches for block in grid.blocks(batch[0])):
            totals += sum_block(block).astype(object)
        signs = np.sign(totals)
        magnitudes = np.abs(totals)
        for shift in range(0, magnitudes.max().bit_length(), _DIGIT_BITS):
            digits = (signs * ((magnitudes >> shift) % (1 << _DIGIT_BITS))).astype(
                np.int64
            )
            columns = [np.arange(num_sums), np.full(num_sums, shift), digits]
            yield pa.record_batch(columns, ["cell", "shift", "digit"])

    digits_df = vectors.mapInArrow(
        sum_partition, "cell bigint, shift bigint, digit bigint"
    )
    digit_sums = digits_df.groupBy("cell", "shift").sum("digit").toArrow()
    cell, shift, digit = (column.to_numpy() for column in digit_sums.columns)
    totals = np.zeros(num_sums, object)
    np.add.at(totals, cell, digit.astype(object) << shift.astype(object))
    return totals
