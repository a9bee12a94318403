"""Exact BM25 search that prunes candidates using a hashed max-sketch of each document.

A document's terms are hashed into the buckets of a fixed-size sketch, and each bucket stores the
maximum impact of its terms. Looking up a query's terms therefore gives an upper bound on the
score. Documents are scored exactly in descending order of upper bound, until the next bound is
below the query's current k-th best score (based on Bruch et al., ACM TOIS 42(2), 2023).

The corpus is scanned twice and never shuffled: once to collect statistics, and once to sketch each
shard and run all queries against it. Terms are runs of ASCII letters, digits and characters of any
other script, with A-Z lowercased. Exact scoring compares the terms themselves, so hash collisions
affect only performance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, explode, expr, length, struct
from pyspark.sql.types import StructType

from notespan.llm import arrays, corpus
from notespan.llm.side_input import SideInput
from notespan.llm.words import LOWERCASE_ALPHANUMERIC, Words
from notespan.operators.joins import lookup
from notespan.operators.ranking import top_n_per_group
from notespan.sources.scratch import Workspace, materialize

# Quantization step. Impacts are below one million, so ceil(impact / step) fits in a byte.
_IMPACT_STEP = -(-1_000_000 // 255)

_HASHES_PER_TERM = 2
_QUERIES_PER_BATCH = 256
_LOOKUPS_PER_BATCH = 256
_POSTINGS_PER_BATCH = 1 << 20

# Top-k results are first merged in groups of this many tasks, so that no single reducer receives
# a query's results from every task.
_TASKS_PER_MERGE = 1000


@dataclass(frozen=True)
class BM25:
    """Fixed-point BM25 scoring, with ``k1`` in tenths and ``b`` in percent.

    A score is the sum of weight times impact over the query's distinct terms.
    """

    k1_tenths: int = 12
    b_percent: int = 75

    @staticmethod
    def weight(doc_freq_col: str, num_docs: int) -> str:
        """Return a SQL expression for the inverse document frequency (IDF), scaled by 1000."""
        return f"floor(1000 * ln({2 * num_docs + 2}D / (2 * {doc_freq_col} + 1)))"

    def damping(
        self, doc_lengths: np.ndarray, num_docs: int, total_tokens: int
    ) -> np.ndarray:
        """Return the length normalization ``k1 * (1 - b + b * dl / avgdl)``, scaled by 1000."""
        scaled_lengths = (
            self.b_percent
            * num_docs
            * doc_lengths.astype(object)
            // max(1, total_tokens)
        )
        return self.k1_tenths * (100 - self.b_percent + scaled_lengths.astype(np.int64))

    @staticmethod
    def impacts(term_freqs: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, scaled by one million."""
        return 1_000_000_000 * term_freqs // (1000 * term_freqs + length_norms)


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scoring: BM25 = BM25(),
    sketch_size: int = 4096,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Return each query's top ``k`` documents with a positive score, breaking ties by lowest id.

    Null and empty texts have no terms, in either input, and are excluded from the document count.
    Texts are never truncated. Documents are not deduplicated, so a duplicate row may be returned
    twice. Documents with a null id contribute to the statistics but are never returned. Query rows
    with the same ``item_id``, including null, form one query. Other columns are ignored. The result
    is empty if either input is empty.

    Args:
        queries: DataFrame with ``item_id`` and ``text`` columns.
        sketch_size: Buckets per sketch. More buckets tighten the bounds but do not change results.
        shard_bytes: Bytes of text to sketch at a time. A larger document gets its own shard.

    Returns:
        A DataFrame with ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score`` columns.
    """
    if k < 1 or sketch_size < 1:
        raise ValueError("k and sketch_size must be positive.")
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    iter_shards = partial(
        _shards, shard_bytes=shard_bytes, least_row_bytes=sketch_size // 4
    )
    tokenize_udf = corpus.text_function(_tokenize, "array<binary>", shard_bytes)
    with Workspace() as workspace:
        query_terms = queries.select(
            "item_id", explode(tokenize_udf("text")).alias("term")
        )
        query_terms = workspace.store(query_terms.distinct())
        vocabulary = SideInput(
            query_terms.select("term").distinct(), length("term") + 8, 1 << 16
        )
        term_stats = texts.mapInArrow(
            lambda batches: _count_term_frequencies(iter_shards(batches), vocabulary),
            "term binary, holders bigint, occurrences bigint",
        )
        term_stats = workspace.store(
            term_stats.groupBy("term").sum().toDF(*term_stats.columns)
        )
        _, num_docs, total_tokens = term_stats.where("term IS NULL").first() or (
            None,
            0,
            0,
        )
        weights = term_stats.selectExpr(
            "term", f"{scoring.weight('holders', num_docs)} AS weight"
        )
        weighted_queries = _build_weighted_queries(
            query_terms, weights.where("weight > 0")
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketches = (
            MaxSketches(
                shard,
                scoring.damping(shard.lengths, num_docs, total_tokens),
                sketch_size,
            )
            for shard in iter_shards(batches)
        )
        return _search_top_k(sketches, weighted_queries, k)

    schema = (
        StructType([query_terms.schema["item_id"]])
        .add("doc_id", "long")
        .add("score", "long")
    )
    hits = texts.where("doc_id IS NOT NULL").mapInArrow(search_partition, schema)
    hits = hits.withColumn(
        "merge", expr(f"spark_partition_id() div {_TASKS_PER_MERGE}")
    )
    for group_keys in (["item_id", "merge"], ["item_id"]):
        hits = top_n_per_group(hits, group_keys, [desc("score"), "doc_id"], k, "rank")
    return materialize(hits.select("item_id", "rank", "doc_id", "score"))


class Shard:
    """A batch of whole documents indexed as sorted postings, packed as ``row << 32 | term_id``.

    Attributes:
        lengths: Token count of each document.
        counts: Term frequency of each posting.
    """

    def __init__(self, ids: pa.Array, texts: pa.Array) -> None:
        words = Words(texts, LOWERCASE_ALPHANUMERIC)
        encoded = words.values().dictionary_encode()
        occurrences = np.sort(
            arrays.owners(words.counts) << 32 | encoded.indices.to_numpy()
        )
        run_starts, self.counts = arrays.find_runs(occurrences)
        self.ids = ids
        self.lengths = words.counts
        self.vocabulary = encoded.dictionary
        self.postings = occurrences[run_starts]
        self.rows, self.terms = self.postings >> 32, self.postings & 0xFFFFFFFF

    def numbers(self, terms: pa.Array) -> np.ndarray:
        """Return each term's id in the shard's vocabulary, or -1 if it is absent."""
        return arrays.lookup_indices(terms, self.vocabulary)


class QueryBatch:
    """Weighted queries encoded with a shard's term ids, excluding out-of-vocabulary terms."""

    def __init__(self, queries: pa.ListArray, shard: Shard) -> None:
        terms, weights = queries.flatten().flatten()
        term_ids = shard.numbers(terms)
        in_vocabulary = term_ids >= 0
        self.terms = term_ids[in_vocabulary]
        self.weights = weights.to_numpy()[in_vocabulary]
        self.owners = arrays.owners(queries.value_lengths().to_numpy())[in_vocabulary]
        self.sizes = np.bincount(self.owners, minlength=len(queries))
        self.starts = arrays.sizes_to_offsets(self.sizes)[:-1]


class MaxSketches:
    """Max-sketches and exact term impacts for the documents in a shard."""

    def __init__(self, shard: Shard, length_norms: np.ndarray, size: int) -> None:
        self.shard = shard
        self._impacts = BM25.impacts(shard.counts, length_norms[shard.rows])
        hashes = Words(shard.vocabulary, LOWERCASE_ALPHANUMERIC).hashes()
        seeds = np.arange(_HASHES_PER_TERM, dtype=np.uint64)[:, None]
        self._coordinates = (arrays.mix64(hashes + seeds) % size).astype(np.int64)

        quantized = (-(-self._impacts // _IMPACT_STEP)).astype(np.uint8)
        num_docs = len(shard.lengths)
        maxima = np.zeros(size * num_docs, np.uint8)
        for buckets in self._coordinates:
            np.maximum.at(
                maxima, buckets[shard.terms] * num_docs + shard.rows, quantized
            )
        self._maxima = maxima.reshape(size, num_docs)

    def bounds(self, queries: QueryBatch) -> np.ndarray:
        """Return an upper bound on the score of every (query, document) pair."""
        totals = np.zeros((len(queries.sizes), self._maxima.shape[1]))
        for start in range(0, len(queries.terms), _LOOKUPS_PER_BATCH):
            chunk = slice(start, start + _LOOKUPS_PER_BATCH)
            impact_bounds = self._maxima[
                self._coordinates[:, queries.terms[chunk]]
            ].min(axis=0)
            query_idx = arrays.distinct(queries.owners[chunk])
            weights = (query_idx[:, None] == queries.owners[chunk]) * queries.weights[
                chunk
            ]
            totals[query_idx] += weights.astype(float) @ impact_bounds.astype(float)
        return totals.astype(np.int64) * _IMPACT_STEP

    def scores(
        self, queries: QueryBatch, query_idx: np.ndarray, doc_idx: np.ndarray
    ) -> np.ndarray:
        """Return the exact score of each given (query, document) pair."""
        postings = self.shard.postings
        scores = np.empty(len(doc_idx), np.int64)
        for chunk in arrays.slice_by_size(
            queries.sizes[query_idx], _POSTINGS_PER_BATCH
        ):
            sizes = queries.sizes[query_idx[chunk]]
            term_idx = arrays.concat_ranges(queries.starts[query_idx[chunk]], sizes)
            keys = np.repeat(doc_idx[chunk], sizes) << 32 | queries.terms[term_idx]
            pos = np.minimum(np.searchsorted(postings, keys), len(postings) - 1)
            term_scores = (
                (postings[pos] == keys) * self._impacts[pos] * queries.weights[term_idx]
            )
            scores[chunk] = np.diff(
                arrays.sizes_to_offsets(term_scores)[arrays.sizes_to_offsets(sizes)]
            )
        return scores


class TopKAccumulator:
    """Running top-k documents for a batch of queries. Empty slots have a score of 0."""

    def __init__(self, num_queries: int, k: int) -> None:
        self.scores, self.ids = np.zeros((2, num_queries, k), np.int64)

    def challenge(self, sketches: MaxSketches, queries: QueryBatch) -> None:
        """Update the top k with a shard's documents.

        Documents are scored in descending order of upper bound, doubling the batch size each
        round, until no remaining document can enter the top k.
        """
        bounds = sketches.bounds(queries)
        ids = sketches.shard.ids.to_numpy()
        order = np.argsort(-bounds)
        offset = 0
        batch_size = self.scores.shape[1]
        while True:
            doc_idx = order[:, offset : offset + batch_size]
            threshold = np.maximum(self.scores[:, -1:], 1)
            query_idx, pos = np.nonzero(
                np.take_along_axis(bounds, doc_idx, 1) >= threshold
            )
            if not len(query_idx):
                return
            scores = np.zeros(doc_idx.shape, np.int64)
            scores[query_idx, pos] = sketches.scores(
                queries, query_idx, doc_idx[query_idx, pos]
            )
            self._admit(scores, ids[doc_idx])
            offset = offset + batch_size
            batch_size = 2 * batch_size

    def _admit(self, scores: np.ndarray, ids: np.ndarray) -> None:
        changed = np.flatnonzero(scores.max(axis=1) >= self.scores[:, -1])
        scores = np.hstack([self.scores, scores])[changed]
        ids = np.hstack([self.ids, ids])[changed]
        top_k_idx = np.lexsort((ids, -scores))[:, : self.scores.shape[1]]
        self.scores[changed] = np.take_along_axis(scores, top_k_idx, 1)
        self.ids[changed] = np.take_along_axis(ids, top_k_idx, 1)


def _tokenize(texts: pa.Array) -> pa.ListArray:
    words = Words(texts, LOWERCASE_ALPHANUMERIC)
    return arrays.to_list_array(words.values().cast(pa.binary()), words.counts)


def _shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int, least_row_bytes: int
) -> Iterator[Shard]:
    """Split record batches into shards by text size.

    Each row counts as at least ``least_row_bytes``, because even a short text needs a full sketch.
    """
    for ids, texts in (batch.columns for batch in batches):
        row_bytes = np.maximum(
            pc.binary_length(texts).fill_null(0).to_numpy(), least_row_bytes
        )
        for chunk in arrays.slice_by_size(row_bytes, shard_bytes):
            yield Shard(ids[chunk], texts[chunk])


def _count_term_frequencies(
    shards: Iterator[Shard], vocabulary: SideInput
) -> Iterator[pa.RecordBatch]:
    """Yield per-shard document frequencies and occurrence counts for the query terms.

    The row with a null term holds the shard's totals: non-empty documents and tokens.
    """
    column_names = ["term", "holders", "occurrences"]
    for shard in shards:
        totals = [np.count_nonzero(shard.lengths)], [shard.lengths.sum()]
        yield pa.record_batch([pa.nulls(1, pa.binary()), *totals], column_names)
        doc_freqs = np.bincount(shard.terms)
        occurrences = np.bincount(shard.terms, shard.counts).astype(np.int64)
        for terms in (batch["term"] for batch in vocabulary):
            term_ids = shard.numbers(terms)
            matched = terms.filter(term_ids >= 0)
            term_ids = term_ids[term_ids >= 0]
            yield pa.record_batch(
                [matched, doc_freqs[term_ids], occurrences[term_ids]], column_names
            )


def _build_weighted_queries(query_terms: DataFrame, weights: DataFrame) -> SideInput:
    by_item = lookup(
        query_terms, weights, "term", "inner", spread_by="item_id"
    ).groupBy("item_id")
    queries = by_item.agg(
        collect_list(struct("term", "weight")).alias("terms"),
        F.sum(length("term") + 16).alias("bytes"),
    )
    return SideInput(queries, col("bytes"), _QUERIES_PER_BATCH)


def _search_top_k(
    shard_sketches: Iterator[MaxSketches], queries: SideInput, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top k within a partition, carrying pruning thresholds across shards."""
    accumulators = [
        (batch["item_id"], TopKAccumulator(len(batch), k)) for batch in queries
    ]
    for sketches in shard_sketches:
        for (_, top_k), batch in zip(accumulators, queries):
            top_k.challenge(sketches, QueryBatch(batch["terms"], sketches.shard))
    for item_ids, top_k in accumulators:
        hit_idx = np.nonzero(top_k.scores)
        columns = [item_ids.take(hit_idx[0]), top_k.ids[hit_idx], top_k.scores[hit_idx]]
        yield pa.record_batch(columns, ["item_id", "doc_id", "score"])
