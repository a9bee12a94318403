"""A linear toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

Each text is represented as a bag of hashed n-grams, after lowercasing and replacing punctuation
with spaces. Features are scaled by the log of how much likelier they are in toxic texts, then fed
to a logistic regression. Under an L2 penalty, this scaling lets informative n-grams take large
weights cheaply and keeps the others near zero.

Term frequencies are log-scaled. A text's score is the maximum over the full text and each of its
passages, so a long clean text cannot dilute a toxic passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr, pmod, xxhash64

from notespan.llm import arrays
from notespan.llm.logistic import fit_logistic, sigmoid
from notespan.llm.words import LOWERCASE_ALPHANUMERIC, decode_texts, iter_text_chunks
from notespan.operators.joins import bloom_prefilter
from notespan.sources.scratch import Workspace

_CHUNK_BYTES = 1 << 16
_PASSAGE_CHARACTERS = 4_000

# Width of an n-gram feature hash. It leaves room to pack the row index into the same integer.
_FEATURE_BITS = 40
_FEATURE_MASK = (1 << _FEATURE_BITS) - 1

# Up to this row count, the labels are no larger than the Bloom filter broadcast in their place.
_BROADCAST_LABELS = 1 << 20

# Counts are aggregated in this many slices of the hash space, one task per slice.
_COUNT_SLICES = 64

# With few labels no ratio is large or significant, so cap thresholds at this fraction of the best.
_MIN_FRACTION_OF_BEST = 0.6


@dataclass(frozen=True)
class NGrams:
    """Character n-grams of length ``shortest`` to ``longest``, hashed into ``2**bits`` buckets."""

    shortest: int = 3
    longest: int = 7
    bits: int = 22

    def buckets(self, features: np.ndarray) -> np.ndarray:
        """Return the hash bucket of each feature."""
        return features >> (_FEATURE_BITS - self.bits)

    def count(
        self, texts: pa.Array, bucket_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (row, feature, count) arrays for the texts, optionally filtered by bucket."""
        rows, _, features = self.occurrences(texts, bucket_mask)
        return self.tally(rows, features)

    def occurrences(
        self, texts: pa.Array, bucket_mask: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each n-gram's row index, distance from the end of the text, and feature hash."""
        normalised = [
            f" {text.lower()} ".encode().translate(LOWERCASE_ALPHANUMERIC).decode()
            for text in decode_texts(texts)
        ]
        lengths = np.fromiter(map(len, normalised), np.int64, len(normalised))
        code_points = np.frombuffer(
            "".join([*normalised, " " * self.longest]).encode("utf-32-le"), "<u4"
        )
        rows = arrays.owners(lengths)
        remaining_chars = np.repeat(lengths.cumsum(), lengths) - np.arange(len(rows))

        matches = []
        hashes = np.ones(len(rows), np.uint64)
        for length in range(1, self.longest + 1):
            hashes += code_points[length - 1 : length - 1 + len(rows)]
            hashes *= arrays.GOLDEN_GAMMA
            if length >= self.shortest:
                keep_mask = remaining_chars >= length
                if bucket_mask is not None:
                    keep_mask &= bucket_mask.take(
                        (hashes >> (64 - self.bits)).view(np.int64)
                    )
                positions = np.flatnonzero(keep_mask)
                features = (hashes.take(positions) >> (64 - _FEATURE_BITS)).view(
                    np.int64
                )
                matches.append(
                    (rows.take(positions), remaining_chars.take(positions), features)
                )
        return tuple(map(np.concatenate, zip(*matches)))

    def tally(self, groups: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the distinct (group, feature) pairs and their counts."""
        sorted_keys = np.sort(groups << _FEATURE_BITS | features)
        starts, counts = arrays.find_runs(sorted_keys)
        unique_keys = sorted_keys.take(starts)
        return unique_keys >> _FEATURE_BITS, unique_keys & _FEATURE_MASK, counts


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: selected hashed ``features`` and weights scaled by log-count ratio."""

    ngrams: NGrams
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the text is toxic. Null text is treated as empty.

        Each row is scored independently on its full text. Empty input produces an empty result.
        """

        def predict_proba(texts: pa.Array) -> pa.Array:
            bucket_mask = _build_bucket_mask(
                self.ngrams.buckets(self.features), self.ngrams
            )
            chunks = iter_text_chunks(texts, _CHUNK_BYTES)
            margins = np.concatenate(
                [self._worst_margins(texts[chunk], bucket_mask) for chunk in chunks]
            )
            return pa.array(sigmoid(margins))

        score_udf = arrow_udf(predict_proba, "double").asNondeterministic()
        return docs.withColumn("score", score_udf("text"))

    def _worst_margins(self, texts: pa.Array, bucket_mask: np.ndarray) -> np.ndarray:
        rows, distances, features = self.ngrams.occurrences(texts, bucket_mask)
        passages, passage_indices = np.unique(
            rows << 32 | distances // _PASSAGE_CHARACTERS, return_inverse=True
        )
        margins = self._margins(rows, features, len(texts))
        np.maximum.at(
            margins,
            passages >> 32,
            self._margins(passage_indices, features, len(passages)),
        )
        return margins

    def _margins(
        self, groups: np.ndarray, features: np.ndarray, size: int
    ) -> np.ndarray:
        groups, columns, values = _build_sparse_features(
            *self.ngrams.tally(groups, features), self.features
        )
        return self.bias + np.bincount(groups, self.weights[columns] * values, size)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    ngrams: NGrams = NGrams(),
    max_features: int = 50_000,
    min_log_ratio: float = 1.0,
    penalty: float = 1.0,
    max_sample_entries: int = 1_500_000,
) -> ToxicityModel:
    """Train a classifier on the labelled documents, using only their text for features.

    Log-count ratios are computed over all labelled documents. Null labels and ids are ignored, and
    documents with conflicting labels are treated as toxic. Document rows are not deduplicated.
    Without labels, every text scores as clean.

    Args:
        labels: DataFrame with ``doc_id`` and ``toxic`` (0 or 1).
        max_features: Maximum model size; the n-grams with the most significant ratios are kept.
        min_log_ratio: Minimum log-count ratio for an n-gram to be selected.
        penalty: L2 regularisation strength.
        max_sample_entries: Size limit for the regression's training sample, measured as the
            expected number of rows plus nonzero feature values.
    """
    with Workspace() as workspace:
        labelled_df = workspace.store(
            _join_labels(docs.select("doc_id", "text"), labels)
        )
        counts = _count_document_frequencies(labelled_df, ngrams)
        buckets, ratios = _select_informative_buckets(
            counts, min_log_ratio, max_features
        )
        sample_fraction = max_sample_entries / max(
            1, labelled_df.count() + int(counts[:, buckets].sum())
        )
        sample_df = labelled_df.where(
            pmod(xxhash64("doc_id"), 1 << 40) < sample_fraction * (1 << 40)
        )
        rows, observed_features, term_counts, toxic = _count_sample_ngrams(
            sample_df, ngrams, buckets
        )

    features = _most_frequent_per_bucket(observed_features[toxic[rows] == 1], ngrams)
    ratios = ratios[np.searchsorted(buckets, ngrams.buckets(features))]
    rows, columns, values = _build_sparse_features(
        rows, observed_features, term_counts, features
    )
    design_matrix = rows, columns, values * ratios[columns]
    weights, bias = fit_logistic(design_matrix, len(features), toxic, penalty)
    return ToxicityModel(ngrams, features, weights * ratios, bias)


def _join_labels(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Join texts to labels. Broadcast small label sets; otherwise Bloom-filter before shuffling."""
    doc_labels = labels.where("toxic IS NOT NULL").groupBy("doc_id")
    doc_labels = doc_labels.agg(expr("max(int(int(toxic) != 0)) AS toxic"))
    if labels.count() <= _BROADCAST_LABELS:
        return texts.join(broadcast(doc_labels), "doc_id")
    return bloom_prefilter(texts, labels, "doc_id").join(doc_labels, "doc_id")


def _count_document_frequencies(labelled_df: DataFrame, ngrams: NGrams) -> np.ndarray:
    """Return per-bucket document frequencies for clean (row 0) and toxic (row 1) texts."""
    slice_size = (2 << ngrams.bits) // _COUNT_SLICES

    def compress_slices(slice_ids, slices) -> pa.Table:
        blobs = [pa.compress(counts, "zstd", asbytes=True) for counts in slices]
        return pa.table({"slice": pa.array(slice_ids, "int64"), "counts": blobs})

    def decompress_slice(blob: pa.BinaryScalar) -> np.ndarray:
        return np.frombuffer(
            pa.decompress(blob.as_buffer(), 4 * slice_size, "zstd"), np.uint32
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 << ngrams.bits, np.uint32)
        for texts, toxic in (batch.columns for batch in batches):
            for chunk in iter_text_chunks(texts, _CHUNK_BYTES):
                rows, features, _ = ngrams.count(texts[chunk])
                class_offsets = toxic[chunk].to_numpy().take(rows) << ngrams.bits
                np.add.at(
                    counts, class_offsets | ngrams.buckets(features), np.uint32(1)
                )
        yield from compress_slices(
            range(_COUNT_SLICES), counts.reshape(-1, slice_size)
        ).to_batches()

    def merge_counts(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            decompress_slice(blob) for batch in batches for blob in batch["counts"]
        )
        yield from compress_slices([key[0].as_py()], [total]).to_batches()

    schema = "slice bigint, counts binary"
    partial_counts = labelled_df.select("text", "toxic").mapInArrow(
        count_partition, schema
    )
    totals = (
        partial_counts.groupBy("slice").applyInArrow(merge_counts, schema).toArrow()
    )
    counts = np.zeros((_COUNT_SLICES, slice_size), np.uint32)
    for slice_id, blob in zip(totals["slice"].to_pylist(), totals["counts"]):
        counts[slice_id] = decompress_slice(blob)
    return counts.reshape(2, -1)


def _select_informative_buckets(
    counts: np.ndarray, min_log_ratio: float, max_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted buckets with a high, significant log-count ratio, and their ratios."""
    candidates = np.flatnonzero(counts[1] > 1)
    clean, toxic = counts[:, candidates].astype(np.float32)
    if not counts[0].any() or not len(candidates):
        return candidates[:0], clean[:0]
    # Smooth in proportion to the class totals so that an unseen feature has a log ratio of zero.
    toxic_rate = float(counts[1].sum() / counts.sum())
    ratios = np.log((toxic / toxic_rate + 1) / (clean / (1 - toxic_rate) + 1))
    z = (toxic - toxic_rate * (clean + toxic)) / np.sqrt(
        toxic_rate * (1 - toxic_rate) * (clean + toxic)
    )
    ranked = np.argsort(-z, kind="stable")
    # Among n ratios, the largest z-score expected by chance is about sqrt(2 ln n).
    is_informative = z >= min(
        np.sqrt(2 * np.log(len(candidates))), _MIN_FRACTION_OF_BEST * z.max()
    )
    is_informative &= ratios >= min(min_log_ratio, _MIN_FRACTION_OF_BEST * ratios.max())
    selected = np.sort(ranked[is_informative[ranked]][:max_buckets])
    return candidates[selected], ratios[selected]


def _count_sample_ngrams(
    sample_df: DataFrame, ngrams: NGrams, buckets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Collect (row, feature, count) arrays for the sample's n-grams in ``buckets``, plus labels."""

    def count_ngrams(texts: pa.Array) -> pa.Array:
        bucket_mask = _build_bucket_mask(buckets, ngrams)
        results = []
        for chunk in iter_text_chunks(texts, _CHUNK_BYTES):
            rows, features, counts = ngrams.count(texts[chunk], bucket_mask)
            pairs = arrays.to_struct_array(
                feature=features, count=counts.astype(np.int32)
            )
            results.append(
                arrays.to_list_array(
                    pairs, np.bincount(rows, minlength=len(texts[chunk]))
                )
            )
        return pa.concat_arrays(results)

    ngram_counts = arrow_udf(
        count_ngrams, "array<struct<feature: bigint, count: int>>"
    )("text")
    table = (
        sample_df.select("doc_id", "toxic", ngram_counts.alias("found"))
        .toArrow()
        .sort_by("doc_id")
    )
    counts_per_doc = table["found"].combine_chunks()
    features, counts = (
        field.to_numpy() for field in counts_per_doc.flatten().flatten()
    )
    rows = arrays.owners(counts_per_doc.value_lengths().to_numpy())
    return rows, features, counts, table["toxic"].to_numpy()


def _most_frequent_per_bucket(
    observed_features: np.ndarray, ngrams: NGrams
) -> np.ndarray:
    """Return each bucket's most frequent feature, sorted. Colliding features get no weight."""
    features, counts = np.unique(observed_features, return_counts=True)
    features = features[np.lexsort((-counts, ngrams.buckets(features)))]
    return features[arrays.is_run_start(ngrams.buckets(features))]


def _build_sparse_features(
    rows: np.ndarray,
    observed_features: np.ndarray,
    counts: np.ndarray,
    vocabulary: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (row, column, log-scaled count) arrays for the observed features in ``vocabulary``."""
    columns = np.searchsorted(vocabulary, observed_features)
    in_vocabulary = np.append(vocabulary, -1)[columns] == observed_features
    return (
        rows[in_vocabulary],
        columns[in_vocabulary],
        1 + np.log(counts[in_vocabulary]),
    )


def _build_bucket_mask(buckets: np.ndarray, ngrams: NGrams) -> np.ndarray:
    mask = np.zeros(1 << ngrams.bits, bool)
    mask[buckets] = True
    return mask
