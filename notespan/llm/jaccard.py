"""An exact Jaccard self-join on word shingles, prefix-filtered under several global token orders.

If two sets meet the similarity threshold, their prefixes share a token under any token order. An
inverted index on the first order's prefixes generates candidate pairs. A pair must pass the filter
in `notespan.llm.prefixes` under every order before its sets are fetched and intersected, once.
Every order puts rare shingles first, so that boilerplate stays out of the prefixes; they differ in
how coarsely they bin frequencies and in the hash that breaks ties.

The result is the connected components, so a pair inside a known component needs no verification.
Each index bucket compares its members with a few pivots, components are merged, and the bucket is
pruned once it holds a single component. A large group of near-duplicates thus costs about one
comparison per member. Buckets that remain active, such as those of templated texts, are filtered
block by block, so every edge between different components is still found.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    row_number,
    sort_array,
    struct,
)

from notespan.llm import corpus, prefixes
from notespan.llm.repeats import BLOCK_BYTES
from notespan.llm.shingles import screen_documents, build_shingle_sets
from notespan.operators.graphs import connected_components
from notespan.operators.joins import lookup, bloom_prefilter, bloom_anti_join
from notespan.sources.scratch import Workspace, materialize

_PIVOTS_PER_PASS = (1, 8)


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    orders: int = 3,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group documents that are linked, directly or transitively, by similar shingle sets.

    Text is split on ASCII whitespace, with A-Z lowercased. A text of fewer than ``width`` words is
    one shingle. A null or blank text has no shingles and matches nothing. Rows are deduplicated by
    ``doc_id``, keeping the greatest text, and rows with a null id are dropped. Texts are never
    truncated, other columns are ignored, and an empty table gives an empty result.

    Args:
        width: The number of words per shingle.
        percent: The minimum Jaccard similarity, as a percentage, for two documents to be linked.
        orders: The number of token orders under which a pair must pass the prefix filter.
        block_bytes: The number of text bytes that a task shingles at a time.

    Returns:
        ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the document's group.
    """
    return _cluster_documents(
        corpus.deduplicate_by_doc_id(docs), width, percent, orders, block_bytes
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75, orders: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each group from `find_near_duplicate_groups`.

    All columns are preserved. Rows with a null id are always kept; rows that share an id are first
    deduplicated, keeping the greatest text.
    """
    docs = corpus.deduplicate_by_doc_id(docs)
    groups = _cluster_documents(docs, width, percent, orders, BLOCK_BYTES)
    return bloom_anti_join(docs, groups.where("doc_id != component_id"), "doc_id")


def _cluster_documents(
    docs: DataFrame, width: int, percent: int, orders: int, block_bytes: int
) -> DataFrame:
    if width < 1 or orders < 1 or not 0 < percent <= 100:
        raise ValueError(
            "width and orders must be positive, and percent from 1 to 100."
        )
    docs = docs.select("doc_id", "text")
    with Workspace() as workspace:
        sizes = workspace.store(screen_documents(docs, width, percent, block_bytes))
        candidate_ids = sizes.where("may_link").select("doc_id")
        screened = bloom_prefilter(docs, candidate_ids, "doc_id").join(
            candidate_ids, "doc_id", "left_semi"
        )
        shingle_sets = workspace.store(build_shingle_sets(screened, width, block_bytes))
        distinct_sets = workspace.store(
            shingle_sets.groupBy("digest").agg(
                F.min("doc_id").alias("doc_id"),
                count("*").alias("copies"),
                first("size").alias("size"),
                first("shingles").alias("shingles"),
            )
        )
        signatures = workspace.store(
            _build_signatures(distinct_sets, percent, orders, workspace)
        )

        labels = workspace.store(
            distinct_sets.selectExpr("digest", "doc_id AS component")
        )
        for merges in _iter_component_merges(signatures, percent, workspace):
            labels = workspace.store(
                _relabel_components(labels, merges, spread_by="digest")
            )

        copy_counts = distinct_sets.select("digest", "copies")
        grouped = lookup(
            shingle_sets, labels, "digest", spread_by="doc_id", key_counts=copy_counts
        )
        all_docs = sizes.join(grouped.select("doc_id", "component"), "doc_id", "left")
        return materialize(
            all_docs.selectExpr(
                "doc_id",
                "size AS n_shingles",
                "coalesce(component, doc_id) AS component_id",
            )
        )


def _build_signatures(
    sets: DataFrame, percent: int, orders: int, workspace: Workspace
) -> DataFrame:
    """Build each set's shared ``tokens`` in the first order and its ``prefixes`` under all orders.

    A token is a shingle's sort key in an order: its frequency bin followed by 57 hash bits.
    Shingles unique to one set sort first in all orders. They count towards the prefix length but
    are not stored.
    """
    shingles = sets.select("doc_id", "size", explode("shingles").alias("shingle"))
    counts = workspace.store(shingles.groupBy("shingle").count().where("count > 1"))
    shared = lookup(
        shingles, counts, "shingle", "inner", spread_by="doc_id", key_counts=counts
    )

    def collect_sorted_tokens(order: int):
        frequency_bin = f"shiftleft(floor(log2(count)) div {order + 1}, 57)"
        token = expr(
            f"{frequency_bin} | shiftrightunsigned(xxhash64(shingle, {order}), 7)"
        )
        return sort_array(collect_list(token)).alias(f"order_{order}")

    # A document's rows span many partitions, so partial aggregation would only add to the shuffle.
    by_doc = shared.repartition("doc_id").groupBy("doc_id", "size")
    prefix_exprs = ", ".join(
        f"slice(order_{order}, 1, listed)" for order in range(orders)
    )
    return (
        by_doc.agg(*map(collect_sorted_tokens, range(orders)))
        .withColumn(
            "listed", expr(f"int(size(order_0) - ({percent} * size + 99) div 100 + 1)")
        )
        .where("listed > 0")
        .selectExpr(
            "doc_id", "size", "order_0 AS tokens", f"array({prefix_exprs}) AS prefixes"
        )
    )


def _iter_component_merges(
    signatures: DataFrame, percent: int, workspace: Workspace
) -> Iterator[DataFrame]:
    """Yield each pass's old-to-new label mapping for the components merged by verified pairs."""
    checked_pairs: list[DataFrame] = []

    def verify_and_merge(pairs: DataFrame) -> DataFrame:
        for previous_pairs in checked_pairs:
            pairs = pairs.join(previous_pairs, ["low", "high"], "left_anti")
        checked_pairs.append(workspace.store(pairs))
        return connected_components(
            _verify_pairs(checked_pairs[-1], signatures, percent)
        )

    postings = _filter_active_postings(_build_postings(signatures, percent), workspace)
    for pivot_count in _PIVOTS_PER_PASS:
        if postings.isEmpty():
            return
        pivots = workspace.store(_select_pivots(postings, pivot_count))
        sizes = pivots.select("token", "members")
        with_pivots = lookup(
            postings.drop("members"),
            pivots,
            "token",
            "inner",
            spread_by="doc_id",
            key_counts=sizes,
        )
        pairs = workspace.store(_candidates(with_pivots))
        yield (
            merges := verify_and_merge(
                prefixes.apply_prefix_filter(pairs, signatures, percent)
            )
        )

        remaining = with_pivots.where("NOT array_contains(pivots.doc_id, doc_id)")
        remaining = workspace.store(remaining.drop("pivots", "members", "largest"))
        workspace.release(postings, pivots, pairs)
        postings = _filter_active_postings(
            _relabel_components(remaining, merges, spread_by="doc_id"), workspace
        )
    if not postings.isEmpty():
        yield verify_and_merge(
            prefixes.generate_candidate_pairs(postings, signatures, percent, workspace)
        )


def _build_postings(signatures: DataFrame, percent: int) -> DataFrame:
    """Build the inverted index on the first order's prefixes.

    ``reach`` is the maximum size of a matching set if this token is the first that the two share.
    ``novelty`` is the fraction of the set's shingles that occur in no other set.
    """
    prefix_tokens = signatures.selectExpr(
        "doc_id",
        "size",
        "size(tokens) AS shared",
        "posexplode(prefixes[0]) AS (place, token)",
    )
    return prefix_tokens.selectExpr(
        "token",
        "doc_id",
        "doc_id AS component",
        "size",
        f"(shared - place) * {100 + percent} div {percent} - size AS reach",
        "float(1 - shared / size) AS novelty",
    )


def _filter_active_postings(postings: DataFrame, workspace: Workspace) -> DataFrame:
    """Keep postings that can still link components, adding their bucket's ``largest`` component."""
    components = postings.groupBy("token", "component").agg(
        count("*").alias("members"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
        F.min("novelty").alias("novelty"),
    )
    buckets = components.groupBy("token").agg(
        count("*").alias("components"),
        F.sum("members").alias("members"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        expr("max(struct(members, novelty, component)).component AS largest"),
    )
    buckets = workspace.store(
        buckets.where("components > 1 AND most_reach >= least_size")
    )
    sizes = buckets.select("token", "members")
    joined = lookup(
        postings, buckets, "token", "inner", spread_by="doc_id", key_counts=sizes
    )
    active = joined.where("reach >= least_size AND size <= most_reach")
    return workspace.store(active.drop("components", "least_size", "most_reach"))


def _select_pivots(postings: DataFrame, pivot_count: int) -> DataFrame:
    """Select each bucket's lowest-novelty members as pivots.

    The bucket's largest component needs no pivots and is excluded.
    """
    rank = row_number().over(Window.partitionBy("token").orderBy("novelty", "doc_id"))
    ranked = postings.where("component != largest").withColumn("rank", rank)
    return (
        ranked.where(col("rank") <= pivot_count)
        .groupBy("token", "members")
        .agg(
            collect_list(struct("doc_id", "component", "size", "reach")).alias("pivots")
        )
    )


def _candidates(postings: DataFrame) -> DataFrame:
    can_match = "p -> p.component != component AND p.size <= reach AND size <= p.reach"
    pairs = postings.selectExpr(
        "doc_id", "component", f"explode(filter(pivots, {can_match})) AS p"
    )
    return pairs.selectExpr(
        "least(doc_id, p.doc_id) AS low",
        "greatest(doc_id, p.doc_id) AS high",
        "IF(doc_id < p.doc_id, component, p.component) AS low_component",
        "IF(doc_id < p.doc_id, p.component, component) AS high_component",
    ).distinct()


def _verify_pairs(pairs: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """Return the component edges for the pairs that meet the Jaccard threshold."""
    if "tile" in pairs.columns:
        edges = prefixes.verify_pairs_by_tile(pairs, signatures, percent)
    else:
        is_similar = prefixes.meets_jaccard_threshold(
            "size(array_intersect(a.tokens, b.tokens))", percent
        )
        edges = prefixes.join_pair_signatures(pairs, signatures, "tokens").where(
            is_similar
        )
    return edges.select("low_component", "high_component")


def _relabel_components(df: DataFrame, merges: DataFrame, spread_by: str) -> DataFrame:
    joined = lookup(
        df, merges.toDF("component", "merged"), "component", spread_by=spread_by
    )
    return joined.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )
