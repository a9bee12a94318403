"""Build shingle sets and prefilter documents that cannot match in a similarity join.

A shingle unique to one document is in no intersection, so a document with too many unique shingles
cannot be similar to any other. For most documents, a sample of the hash range is enough to tell.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from notespan.llm import arrays, corpus, repeats
from notespan.llm.repeats import LATER, VALUE
from notespan.llm.words import CASE_INSENSITIVE, Words

_SET_SCHEMA = "size bigint, shingles array<bigint>, digest binary"

# Sampled fraction of the hash range, as a multiple of a set's allowed fraction of unique shingles.
_SCREENING_MARGIN = 1.4


def screen_documents(
    docs: DataFrame, width: int, percent: int, block_bytes: int
) -> DataFrame:
    """Return the shingle set ``size`` and a ``may_link`` candidate flag per non-null ``doc_id``."""
    share = _SCREENING_MARGIN * (101 - percent) / 100
    repeated_entries = repeats.find_repeated_entries(
        docs, partial(_build_entries, width=width, share=share), block_bytes
    )
    doc_stats = repeated_entries.groupBy(col("doc").alias("doc_id")).agg(
        expr(f"max({VALUE}) - 1 AS size"),
        expr(f"sum(IF({VALUE} > 0, key, -1)) AS lone"),
    )
    may_link = f"size > 0 AND 100 * (size - lone) >= {percent} * size AS may_link"
    return doc_stats.selectExpr("doc_id", "size", may_link)


def build_shingle_sets(docs: DataFrame, width: int, block_bytes: int) -> DataFrame:
    """Return each ``doc_id`` with its set ``size``, hashed ``shingles`` and 128-bit ``digest``."""
    shingle_udf = corpus.text_function(
        partial(_build_set_structs, width=width), _SET_SCHEMA, block_bytes
    )
    return corpus.with_struct_fields(docs, shingle_udf("text")).drop("text")


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of each text's distinct shingles and their row indices, in row order."""
    words = Words(texts, CASE_INSENSITIVE)
    window_counts = np.maximum(words.counts - width + 1, words.counts > 0)
    keys = words.window_hashes(width, window_counts)
    rows = arrays.owners(window_counts)

    dedup_keys = keys + rows.view(np.uint64) * arrays.GOLDEN_GAMMA
    order = np.argsort(dedup_keys)
    is_new_key = np.empty(len(keys), bool)
    is_new_key[order] = arrays.is_run_start(dedup_keys.take(order))
    return keys.compress(is_new_key), rows.compress(is_new_key)


def _build_entries(
    ids: np.ndarray, texts: pa.Array, width: int, share: float
) -> np.ndarray:
    """Build an entry per shingle in the sampled hash range, plus a header per document.

    A header's key is the number of sampled shingles, and its value is the set size plus one. It is
    marked as a duplicate so that it is returned along with the document's shared shingles.
    """
    keys, rows = _hash_shingles(texts, width)
    is_sampled = keys >> 48 < share * (1 << 16)
    sizes, sample_sizes = (
        np.bincount(indices, minlength=len(ids))
        for indices in (rows, rows.compress(is_sampled))
    )
    headers = repeats.pack_entries(sample_sizes, ids, 1 + sizes, LATER)
    return np.hstack(
        [
            headers,
            repeats.pack_entries(
                keys.compress(is_sampled), np.repeat(ids, sample_sizes)
            ),
        ]
    )


def _build_set_structs(texts: pa.Array, width: int) -> pa.StructArray:
    keys, rows = _hash_shingles(texts, width)
    sizes = np.bincount(rows, minlength=len(texts))
    prefix_sums = [
        arrays.sizes_to_offsets(hashes.view(np.int64))
        for hashes in (keys, arrays.mix64(keys))
    ]
    digest_halves = np.stack(
        [np.diff(sums[arrays.sizes_to_offsets(sizes)]) for sums in prefix_sums], axis=1
    )
    digests = arrays.to_binary_array(
        digest_halves.reshape(-1).view(np.uint8), 16 * np.arange(len(texts) + 1)
    )
    shingles = arrays.to_list_array(keys.view(np.int64), sizes)
    return arrays.to_struct_array(
        size=sizes, shingles=shingles, digest=digests.cast("binary")
    )
