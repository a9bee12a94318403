"""Prefix filtering for the Jaccard similarity join, applied across all token orderings at once.

Given two sets, take the one whose prefix ends on the earlier token. Any token of that prefix that
is in the other set is also in the other's prefix, so their overlap is at most the number of shared
prefix tokens plus the first set's suffix length. This bound always prunes pairs with no shared
prefix token, and often prunes others. It must reach the required overlap under every ordering.

Signatures have ``doc_id``, ``size`` and ``prefixes``, with one prefix per ordering. Pairs have the
ids ``low`` and ``high`` and their components, ``low_component`` and ``high_component``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, struct

from notespan.llm import arrays
from notespan.operators.joins import SALT_COLUMN, lookup, salt_hot_keys
from notespan.sources.scratch import Workspace

PAIR_COLUMNS = ("low", "high", "low_component", "high_component")

# Kept small because each pair holds two token arrays after the join.
_PAIRS_PER_TASK = 5_000

# Upper bounds on the average size of a block in a hot bucket.
_BLOCK_SETS, _BLOCK_SHINGLES = 256, 1 << 20

_TOKENS_PER_BATCH = 4096


def meets_jaccard_threshold(overlap: str, percent: int) -> str:
    """Return a SQL predicate: ``overlap`` meets the threshold. Use after `join_pair_signatures`."""
    return f"{100 + percent}L * ({overlap}) >= {percent} * (a.size + b.size)"


def join_pair_signatures(
    pairs: DataFrame, signatures: DataFrame, column: str
) -> DataFrame:
    """Add the structs ``a`` and ``b``, each with one set's size and its ``column``."""
    signature_structs = signatures.select("doc_id", struct("size", column))
    joined = pairs
    for alias, join_key, other_key in (("a", "low", "high"), ("b", "high", "low")):
        skew_options = {
            "spread_by": other_key,
            "key_source": pairs,
            "rows_per_task": _PAIRS_PER_TASK,
        }
        joined = lookup(
            joined,
            signature_structs.toDF(join_key, alias),
            join_key,
            "inner",
            **skew_options,
        )
    return joined


def apply_prefix_filter(
    pairs: DataFrame, signatures: DataFrame, percent: int
) -> DataFrame:
    """Return the pairs that pass the prefix filter, joining only prefixes rather than full sets."""
    earlier_set_size = "IF(element_at(x, -1) <= element_at(y, -1), a.size, b.size)"
    max_overlap = (
        f"size(array_intersect(x, y)) + ({percent} * {earlier_set_size} - 1) div 100"
    )
    checks = f"zip_with(a.prefixes, b.prefixes, (x, y) -> {meets_jaccard_threshold(max_overlap, percent)})"
    return (
        join_pair_signatures(pairs, signatures, "prefixes")
        .where(f"array_min({checks})")
        .select(*PAIR_COLUMNS)
    )


def generate_candidate_pairs(
    postings: DataFrame, signatures: DataFrame, percent: int, workspace: Workspace
) -> DataFrame:
    """Return each bucket's cross-component pairs that pass the prefix filter, with their ``tile``.

    Failing pairs are never emitted. Sets are partitioned into blocks by their largest bucket, and
    each set is replicated once per block it shares a bucket with, however many buckets they share.
    Each pair of blocks counts its shared prefix tokens by matrix multiplication.

    Args:
        postings: Sets by ``token``, with the bucket's ``members`` and its ``largest`` component.
    """
    postings = postings.withColumn("is_minor", expr("component != largest"))
    primary_buckets = postings.groupBy("doc_id", "size").agg(
        expr("xxhash64(max(struct(members, token, is_minor))) AS home")
    )
    bucket_stats = primary_buckets.groupBy("home").agg(
        count("*").alias("sets"), F.sum("size").alias("shingles")
    )
    num_blocks = f"ceil(greatest(sets / {_BLOCK_SETS}, shingles / {_BLOCK_SHINGLES}))"
    blocks = lookup(
        primary_buckets, bucket_stats, "home", spread_by="doc_id"
    ).selectExpr(
        "doc_id", f"xxhash64(home, pmod(xxhash64(doc_id), {num_blocks})) AS block"
    )
    block_postings = workspace.store(postings.join(blocks, "doc_id"))

    token_blocks = block_postings.groupBy("token", col("block").alias("met"))
    token_blocks = token_blocks.agg(F.max("is_minor").alias("has_minor"))
    bucket_sizes = block_postings.select("token", "members").distinct()
    salted, replicated = salt_hot_keys(
        block_postings, token_blocks, "token", "doc_id", bucket_sizes, _PAIRS_PER_TASK
    )
    assignments = salted.join(replicated, ["token", SALT_COLUMN]).where(
        "is_minor OR has_minor"
    )
    assignments = assignments.select("doc_id", "component", "block", "met").distinct()
    tiles = assignments.join(
        signatures.select("doc_id", "size", "prefixes"), "doc_id"
    ).groupBy(least("block", "met"), greatest("block", "met"))
    schema = ", ".join(f"{name} bigint" for name in (*PAIR_COLUMNS, "tile"))
    return tiles.applyInArrow(lambda tile: _find_tile_candidates(tile, percent), schema)


def verify_pairs_by_tile(
    pairs: DataFrame, signatures: DataFrame, percent: int
) -> DataFrame:
    """Return the pairs from `generate_candidate_pairs` whose ``tokens`` meet the Jaccard threshold.

    Each set is shuffled once per tile rather than once per pair.
    """

    def verify_tile(tile_pairs: pa.Table, sets: pa.Table) -> pa.Table:
        sets = sets.sort_by("doc_id")
        sides = []
        pair_indices = []
        total_sizes = 0
        for id_column in ("low", "high"):
            rows = np.searchsorted(
                sets["doc_id"].to_numpy(), tile_pairs[id_column].to_numpy()
            )
            unique_rows, inverse = np.unique(rows, return_inverse=True)
            sides.append(sets["tokens"].take(unique_rows).combine_chunks())
            pair_indices.append(inverse)
            total_sizes += sets["size"].to_numpy()[rows]
        overlap = _count_shared_tokens(*sides)[*pair_indices]
        return tile_pairs.filter((100 + percent) * overlap >= percent * total_sizes)

    tile_docs = pairs.selectExpr(
        "tile AS needed_in", "explode(array(low, high)) AS doc_id"
    ).distinct()
    sets = tile_docs.join(signatures.select("doc_id", "size", "tokens"), "doc_id")
    tiles = pairs.groupBy("tile").cogroup(sets.groupBy("needed_in"))
    return tiles.applyInArrow(verify_tile, pairs.schema)


def _find_tile_candidates(tile: pa.Table, percent: int) -> pa.Table:
    ids, components, sizes, block, other_block = (
        tile[name].to_numpy()
        for name in ("doc_id", "component", "size", "block", "met")
    )
    left, right = np.ix_(block <= other_block, block >= other_block)
    is_candidate = components[left] != components[right]
    is_candidate &= (block[left] != block[right]) | (ids[left] < ids[right])
    is_candidate &= 100 * sizes[left] >= percent * sizes[right]
    is_candidate &= 100 * sizes[right] >= percent * sizes[left]

    prefixes_by_order = tile["prefixes"].combine_chunks()
    suffix_lengths = (percent * sizes - 1) // 100
    for order in range(len(prefixes_by_order[0])):
        if not is_candidate.any():
            break
        prefixes = pc.list_element(prefixes_by_order, order)
        last_tokens = prefixes.flatten().to_numpy()[
            np.cumsum(prefixes.value_lengths().to_numpy()) - 1
        ]
        max_overlap = _count_shared_tokens(
            prefixes.take(left.ravel()), prefixes.take(right.ravel())
        )
        max_overlap += np.where(
            last_tokens[left] <= last_tokens[right],
            suffix_lengths[left],
            suffix_lengths[right],
        )
        is_candidate &= (100 + percent) * max_overlap >= percent * (
            sizes[left] + sizes[right]
        )

    left_rows, right_rows = (
        side.ravel()[indices]
        for side, indices in zip((left, right), np.nonzero(is_candidate))
    )
    low, high = np.where(
        ids[left_rows] < ids[right_rows],
        [left_rows, right_rows],
        [right_rows, left_rows],
    )
    pairs = pa.table(
        [ids[low], ids[high], components[low], components[high]], PAIR_COLUMNS
    )
    return pairs.append_column(
        "tile", [arrays.mix64(block[left_rows]).view(np.int64) + other_block[left_rows]]
    )


def _count_shared_tokens(*sides: pa.ListArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the two sides' token lists."""
    tokens = [side.flatten().to_numpy() for side in sides]
    shared_tokens = np.intersect1d(*tokens)
    counts = np.zeros(tuple(map(len, sides)), np.int64)
    coordinates = []
    for side, side_tokens in zip(sides, tokens):
        columns = arrays.lookup_indices(pa.array(side_tokens), pa.array(shared_tokens))
        coordinates.append(
            (
                side.value_parent_indices().to_numpy()[columns >= 0],
                columns[columns >= 0],
            )
        )
    for start in range(0, len(shared_tokens), _TOKENS_PER_BATCH):
        width = min(_TOKENS_PER_BATCH, len(shared_tokens) - start)
        indicators = [np.zeros((len(side), width), np.float32) for side in sides]
        for matrix, (rows, columns) in zip(indicators, coordinates):
            in_batch = (columns >= start) & (columns < start + width)
            matrix[rows[in_batch], columns[in_batch] - start] = 1
        counts += (indicators[0] @ indicators[1].T).astype(np.int64)
    return counts
