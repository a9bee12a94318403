"""Graph traversal in a number of iterations that is logarithmic in the depth.

Each iteration is materialized to shared storage to truncate lineage and survive executor loss.
Joins use the skew-aware `lookup`, so nodes with a very high in-degree are spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notespan.operators.joins import fits_broadcast, lookup
from notespan.sources.scratch import materialize, materialize_split
from notespan.sources.tables import estimated_bytes

# When the table can be broadcast, extra pointer jumps are cheaper than another iteration.
_BROADCAST_JUMPS = 3

# Prefilter resolved paths once their size in bytes exceeds this multiple of the pending paths.
_PREFILTER_SIZE_RATIO = 4


def find_roots(nodes: DataFrame) -> DataFrame:
    """Find each node's root by following ``parent`` links.

    Uses pointer jumping: each iteration extends a path by the path of the node it has reached, at
    least doubling its length. Only pending paths are rewritten, and resolved nodes that none of
    them points to are pruned from the joins, so a few long chains do not force every iteration to
    shuffle all nodes.

    Args:
        nodes: Unique ``node`` and its ``parent``, which is null or another row's node.

    Returns:
        ``node``, ``root`` and ``hops``. The last two are null if the path enters a cycle.
    """
    paths = nodes.selectExpr(
        "node",
        "coalesce(parent, node) AS reached",
        "IF(parent IS NULL, 0L, 1L) AS hops",
        "parent IS NULL AS at_root",
    )
    resolved, pending = materialize_split(paths, "at_root")
    resolved_parts = [paths.limit(0) if resolved is None else resolved]
    targets = resolved_parts[0]
    # The pending path nearest a root always resolves. If none did, the rest lead into cycles.
    while resolved is not None and pending is not None:
        if not fits_broadcast(targets) and _is_much_larger(targets, pending):
            # Safe to prune: a path only advances to a node that another path has reached.
            frontier = pending.selectExpr("reached AS node").distinct()
            targets = materialize(targets.join(frontier, "node", "semi"))
        jump_table = targets.union(pending).toDF(
            "reached", "beyond", "more_hops", "is_root"
        )
        for _ in range(_BROADCAST_JUMPS if fits_broadcast(jump_table) else 1):
            joined = lookup(pending, jump_table, "reached", "inner", spread_by="node")
            pending = joined.selectExpr(
                "node",
                "beyond AS reached",
                "hops + more_hops AS hops",
                "is_root AS at_root",
            )
        resolved, pending = materialize_split(pending, "at_root")
        resolved_parts.append(resolved)
        targets = _union([targets, resolved])
    return _union([*resolved_parts, pending]).selectExpr(
        "node", "IF(at_root, reached, NULL) AS root", "IF(at_root, hops, NULL) AS hops"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated node with the smallest node id in its connected component.

    Each node is attached to its smallest neighbour, the resulting trees are contracted to their
    roots, and the algorithm recurses on the edges between trees. The number of non-isolated nodes
    at least halves every two contractions.

    Args:
        edges: Two node id columns. Direction, duplicates, self-loops and null ids are ignored.

    Returns:
        ``node`` and ``component``.
    """
    valid_edges = edges.toDF("a", "b").where("a != b")
    edges = materialize(
        valid_edges.selectExpr("least(a, b) low", "greatest(a, b) high").distinct()
    )
    if edges.isEmpty():
        return edges.limit(0).toDF("node", "component")

    endpoints = edges.selectExpr(
        "stack(2, high, low, low, NULL) AS (node, lower_neighbour)"
    )
    parents = endpoints.groupBy("node").agg(F.min("lower_neighbour").alias("parent"))
    roots = find_roots(parents).drop("hops")

    with_low_root = lookup(edges, roots.toDF("low", "a"), "low", spread_by="high")
    root_edges = lookup(
        with_low_root,
        roots.toDF("high", "b"),
        "high",
        spread_by="low",
        key_source=edges,
    )
    root_components = connected_components(root_edges.select("a", "b")).toDF(
        "root", "least_root"
    )
    labelled = lookup(roots, root_components, "root", spread_by="node")
    return materialize(
        labelled.selectExpr("node", "coalesce(least_root, root) AS component")
    )


def _is_much_larger(table: DataFrame, other: DataFrame) -> bool:
    return estimated_bytes(table) > _PREFILTER_SIZE_RATIO * estimated_bytes(other)


def _union(parts: list[DataFrame | None]) -> DataFrame:
    return reduce(DataFrame.union, (part for part in parts if part is not None))
