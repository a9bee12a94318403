"""Line-level deduplication across documents, for boilerplate such as menus, notices and footers.

Most lines are unique, so they are filtered out before the shuffle. The hashes of each document's
distinct lines are inserted into a pair of Bloom filters. Only the candidates flagged by the
seen-twice filter are then grouped. They are grouped by text, so a false positive or hash collision
never causes a line to be dropped.

The filter and the list of lines to drop are each broadcast if they fit within the broadcast
threshold. Otherwise they are joined, with the same result.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    collect_list,
    count,
    explode,
    flatten,
    inline,
    size,
)

from notespan.llm import arrays, corpus, side_input
from notespan.llm.bloom import DuplicateBloomFilter
from notespan.operators.joins import lookup
from notespan.sources.scratch import Workspace, materialize

_KEEP_AGGREGATES = {"first": F.min, "last": F.max}

_CHUNK_BYTES = 4 << 20

_CANDIDATES_TYPE = "array<struct<key: binary, lines: array<int>>>"
_RESULT_SCHEMA = "n_lines bigint, n_dropped bigint, clean_text string"


def drop_repeated_lines(
    docs: DataFrame,
    least_characters: int = 20,
    least_documents: int = 3,
    keep: str = "first",
    bits_per_line: float = 16,
) -> DataFrame:
    """Drop lines that are duplicated across documents from all but one of those documents.

    Texts of any length are split on line feeds; a null or empty text is a single empty line. Lines
    are compared by a normalized key: the line with ASCII whitespace trimmed and A-Z lowercased.
    Rows are deduplicated by ``doc_id``, keeping the greatest text. Rows with a null id are excluded
    from comparison. Empty input produces an empty result.

    Args:
        least_characters: Minimum key length in code points. Shorter lines are always kept.
        least_documents: Minimum number of distinct documents a key must appear in to be dropped.
        keep: Whether the ``first`` or ``last`` document by id retains all its lines with that key.
        bits_per_line: Bloom filter size. Fewer bits shuffle more lines but do not change results.

    Returns:
        The documents with ``n_lines``, ``n_dropped`` and ``clean_text`` (the remaining lines).
    """
    if least_documents < 2 or keep not in _KEEP_AGGREGATES:
        raise ValueError(
            "A repeat takes at least two documents, and keep is 'first' or 'last'."
        )
    docs = corpus.deduplicate_by_doc_id(docs)
    docs_with_id = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    with Workspace() as workspace:
        candidates = workspace.store(
            _find_duplicate_candidates(
                docs_with_id, least_characters, bits_per_line, workspace
            )
        )
        key_stats = candidates.groupBy("key").agg(
            count("*").alias("documents"),
            _KEEP_AGGREGATES[keep]("doc_id").alias("keeper"),
        )
        duplicate_keys = workspace.store(
            key_stats.where(F.col("documents") >= least_documents)
        )
        key_counts = duplicate_keys.select("key", "documents")
        duplicates = lookup(
            candidates,
            duplicate_keys,
            "key",
            "inner",
            spread_by="doc_id",
            key_counts=key_counts,
        )
        drops_by_doc = duplicates.where("doc_id != keeper").groupBy("doc_id")
        removals = materialize(
            drops_by_doc.agg(flatten(collect_list("lines")).alias("lines"))
        )
    return _apply_line_removals(docs, removals).withColumn(
        "clean_text", coalesce("clean_text", "text")
    )


class _LineKeys:
    """Each text's distinct line keys that meet the minimum length, flattened in text order."""

    def __init__(self, texts: pa.Array, least_characters: int) -> None:
        lines = _split(texts)
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
        eligible = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= least_characters)
        encoded = keys.take(eligible).view(pa.binary()).dictionary_encode()

        rows = lines.value_parent_indices().to_numpy()[eligible]
        row_key_pairs = rows << 32 | encoded.indices.to_numpy()
        order = np.argsort(row_key_pairs, kind="stable")
        self._line_numbers = (eligible - lines.offsets.to_numpy()[rows])[order].astype(
            np.int32
        )
        run_starts, self._line_counts = arrays.find_runs(row_key_pairs[order])
        self._keys = encoded.take(order[run_starts])
        self._rows = rows[order[run_starts]]
        self._texts = len(texts)

        unique_keys = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_keys), np.uint64, len(unique_keys)
        )
        self.hashes = hashes.view(np.int64)[self._keys.indices.to_numpy()]

    def per_text(self, values: pa.Array | np.ndarray, mask=slice(None)) -> pa.ListArray:
        """Group values into one list per text, given one value per selected key (default: all)."""
        return arrays.to_list_array(
            values, np.bincount(self._rows[mask], minlength=self._texts)
        )

    def with_lines(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's keys selected by ``mask``, with their line numbers."""
        keys = self._keys.filter(mask).dictionary_decode()
        line_numbers = arrays.to_list_array(
            self._line_numbers, self._line_counts
        ).filter(mask)
        return self.per_text(arrays.to_struct_array(key=keys, lines=line_numbers), mask)


def _find_duplicate_candidates(
    docs: DataFrame, least_characters: int, bits_per_line: float, workspace: Workspace
) -> DataFrame:
    """Return ``doc_id``, ``key`` and ``lines`` for keys that may appear in multiple documents.

    The Bloom filter is broadcast if it fits within the threshold, and probed with a join otherwise.
    """
    extract_keys = partial(_LineKeys, least_characters=least_characters)
    text_udf = partial(corpus.text_function, portion_bytes=_CHUNK_BYTES)

    def hash_line_keys(texts: pa.Array) -> pa.Array:
        keys = extract_keys(texts)
        return keys.per_text(keys.hashes)

    hashes = text_udf(hash_line_keys, "array<bigint>")("text")
    doc_hashes = workspace.store(docs.select("doc_id", hashes.alias("hashes")))
    num_hashes = doc_hashes.agg(F.sum(size("hashes"))).first()[0] or 0
    bloom = DuplicateBloomFilter.sized_for(num_hashes, bits_per_line)
    seen_twice = workspace.store(bloom.seen_twice(doc_hashes.select("hashes")))

    if 8 * bloom.words <= side_input.BROADCAST_BYTES:
        broadcast_filter = docs.sparkSession.sparkContext.broadcast(
            bloom.gathered(seen_twice)
        )

        def probe_filter(texts: pa.Array) -> pa.Array:
            keys = extract_keys(texts)
            return keys.with_lines(bloom.holds(broadcast_filter.value, keys.hashes))

        return docs.select(
            "doc_id", inline(text_udf(probe_filter, _CANDIDATES_TYPE)("text"))
        )

    def select_candidates(texts: pa.Array, candidate_hashes: pa.ListArray) -> pa.Array:
        keys = extract_keys(texts)
        return keys.with_lines(
            np.isin(keys.hashes, candidate_hashes.flatten().to_numpy())
        )

    joined = docs.join(_find_candidate_hashes(doc_hashes, bloom, seen_twice), "doc_id")
    return joined.select(
        "doc_id",
        inline(text_udf(select_candidates, _CANDIDATES_TYPE)("text", "suspected")),
    )


def _find_candidate_hashes(
    doc_hashes: DataFrame, bloom: DuplicateBloomFilter, seen_twice: DataFrame
) -> DataFrame:
    @arrow_udf("word bigint, bits bigint")
    def locate_bits(hashes: pa.Array) -> pa.Array:
        word_idx, bitmasks = bloom.places(hashes.to_numpy())
        return arrays.to_struct_array(word=word_idx, bits=bitmasks)

    exploded = doc_hashes.select("doc_id", explode("hashes").alias("hash"))
    probes = corpus.with_struct_fields(exploded, locate_bits("hash"))
    joined = lookup(
        probes, bloom.by_word(seen_twice), "word", "inner", spread_by="doc_id"
    )
    candidates_by_doc = joined.where("twice & bits = bits").groupBy("doc_id")
    return candidates_by_doc.agg(collect_list("hash").alias("suspected"))


def _apply_line_removals(docs: DataFrame, removals: DataFrame) -> DataFrame:
    """Remove from each document the ``lines`` listed for its ``doc_id`` in ``removals``."""
    removal_bytes = (
        removals.agg(F.sum(12 + 4 * size("lines").cast("bigint"))).first()[0] or 0
    )
    if removal_bytes > side_input.BROADCAST_BYTES:
        lines_col = corpus.unique_column_name(docs, "lines")
        removal = corpus.text_function(_remove_lines, _RESULT_SCHEMA, _CHUNK_BYTES)(
            "text", lines_col
        )
        joined = docs.join(removals.toDF("doc_id", lines_col), "doc_id", "left")
        return corpus.with_struct_fields(joined, removal).drop(lines_col)

    table = removals.toArrow().sort_by("doc_id")
    broadcast_removals = docs.sparkSession.sparkContext.broadcast(
        [col.combine_chunks() for col in table]
    )

    def look_up_and_remove_lines(texts: pa.Array, doc_ids: pa.Array) -> pa.Array:
        affected_ids, line_numbers = broadcast_removals.value
        pos = np.searchsorted(affected_ids.to_numpy(), doc_ids.fill_null(0).to_numpy())
        pos = pa.array(pos, mask=pos == len(affected_ids))
        return _remove_lines(
            texts,
            line_numbers.take(
                pc.if_else(pc.equal(affected_ids.take(pos), doc_ids), pos, None)
            ),
        )

    removal = corpus.text_function(
        look_up_and_remove_lines, _RESULT_SCHEMA, _CHUNK_BYTES
    )
    return corpus.with_struct_fields(docs, removal("text", "doc_id"))


def _split(texts: pa.Array) -> pa.ListArray:
    return pc.split_pattern(texts.cast(pa.string()).fill_null(""), "\n")


def _remove_lines(texts: pa.Array, dropped: pa.ListArray) -> pa.StructArray:
    """Return total and dropped line counts and the cleaned text (null if no lines are dropped)."""
    lines = _split(texts)
    n_dropped = dropped.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    n_lines = lines.value_lengths().to_numpy().astype(np.int64)
    keep_mask = np.repeat(n_dropped > 0, n_lines)
    keep_mask[
        np.repeat(arrays.sizes_to_offsets(n_lines)[:-1], n_dropped)
        + dropped.flatten().to_numpy()
    ] = False
    remaining = arrays.to_list_array(
        lines.flatten().filter(keep_mask), (n_lines - n_dropped) * (n_dropped > 0)
    )
    clean_text = pc.if_else(n_dropped > 0, pc.binary_join(remaining, "\n"), None)
    return arrays.to_struct_array(
        n_lines=n_lines, n_dropped=n_dropped, clean_text=clean_text
    )
