"""Weighted source mixing by hash-threshold sampling, without sorting the documents.

Each source's target is split into full passes over the source plus a remainder. Every document has
a deterministic hash, and the remainder is sampled by taking the documents that hash below a
threshold. The threshold is found from a histogram of word counts by hash prefix: only the bucket
in which the cumulative count crosses the remainder is refined by the next digits, until it holds a
single hash. The hash does not depend on the budget, so the mix for a smaller budget is a subset of
the mix for any larger one.

A null source is treated like any other. Null or blank texts have size 0 and are never sampled. Rows
with the same id and text are included or excluded together. Empty input produces an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    expr,
    lit,
    pmod,
    posexplode,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from notespan.llm import corpus
from notespan.operators.joins import lookup
from notespan.operators.sequences import with_position
from notespan.sources.scratch import Workspace, materialize

_HASH_BITS, _DIGIT_BITS = 60, 10

# Relative tolerance for floating-point sums, which can vary with summation order.
_ROUNDING_TOLERANCE = 1e-13


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return each ``source`` with a ``weight`` assigned round-robin in sorted order, nulls last."""
    sources = docs.selectExpr(
        "0 AS list", "source IS NULL AS last", "source"
    ).distinct()
    weights = lit([float(weight) for weight in cycle])
    indexed = with_position(sources, "list", ["last", "source"])
    return indexed.select(
        "source", weights[col("position") % len(cycle)].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_passes: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include for each budget.

    Each source's sampled word count is within half a document of its target.

    Args:
        docs: DataFrame with ``doc_id``, ``text`` and ``source`` columns.
        weights: DataFrame with ``source`` and ``weight`` columns. Sources without a positive
            weight are excluded.
        budgets: Size of each mix, as a multiple of the corpus word count.
        max_passes: Cap on each target, as a multiple of the source's size. The excess is
            redistributed to the other sources by weight.

    Returns:
        The documents with their ``size`` in words, ``source_size``, and two arrays with one element
        per budget: the source's ``targets`` and the document's ``copies``.
    """
    if not budgets or min(*budgets, max_passes) < 0:
        raise ValueError(
            "Give at least one budget, and no negative budget or max_passes."
        )
    hashed_docs = docs.select(
        struct("*").alias("doc"),
        # Wrap the join key in a struct to make the join null-safe.
        struct("source").alias("origin"),
        corpus.word_count(col("text")).alias("size"),
        pmod(xxhash64(lit(seed), "doc_id", "text"), 1 << _HASH_BITS).alias("hash"),
    )
    with Workspace() as workspace:
        doc_sizes = workspace.store(hashed_docs.drop("doc"))
        targets = _compute_targets(
            workspace.store(_compute_source_stats(doc_sizes, weights, max_passes)),
            budgets,
        )
        thresholds = _compute_sampling_thresholds(
            doc_sizes.where("size > 0"), targets, workspace
        )
        budget_plan = struct("budget", "target", "passes", "threshold")
        by_source = thresholds.groupBy("origin", "source_size", "documents")
        plans = materialize(
            by_source.agg(sort_array(collect_list(budget_plan)).alias("cuts"))
        )

    key_counts = plans.select("origin", "documents")
    plan_col = corpus.unique_column_name(docs, "decision")
    planned = lookup(
        hashed_docs, plans, "origin", spread_by="hash", key_counts=key_counts
    ).selectExpr(
        "doc.*",
        f"""struct(size, source_size, cuts.target AS targets,
            transform(cuts, c -> IF(size > 0, c.passes + int(hash < c.threshold), 0)) AS copies
        ) AS {plan_col}""",
    )
    return corpus.with_struct_fields(planned, col(plan_col)).drop(plan_col)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_passes: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return each input row, unchanged, repeated as many times as `plan_mix` specifies."""
    packed = docs.select("doc_id", "text", "source", struct("*").alias("row"))
    planned = plan_mix(packed, weights, [budget], max_passes, seed)
    return planned.selectExpr("inline(array_repeat(row, int(copies[0])))")


def _compute_source_stats(
    doc_sizes: DataFrame, weights: DataFrame, max_passes: float
) -> DataFrame:
    """Return each source's size, word cap (``most``) and ``weight`` (null unless positive)."""
    source_stats = doc_sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    positive_weights = weights.where("weight > 0").groupBy(
        struct("source").alias("origin")
    )
    weighted = source_stats.join(
        positive_weights.agg(expr("max(double(weight)) AS weight")), "origin", "left"
    )
    return weighted.withColumn("most", col("source_size") * float(max_passes))


def _compute_targets(source_stats: DataFrame, budgets: Sequence[float]) -> DataFrame:
    """Return one row per source and budget, with its ``target`` word count."""
    words_per_weight = lit(
        [_solve_words_per_weight(source_stats, budget) for budget in budgets]
    )
    return source_stats.select(
        "*", posexplode(words_per_weight).alias("budget", "share")
    ).selectExpr(
        "origin",
        "source_size",
        "documents",
        "budget",
        "least(most, coalesce(weight, 0) * share) AS target",
    )


def _solve_words_per_weight(source_stats: DataFrame, budget: float) -> float:
    """Solve for the words allocated per unit of weight by water-filling.

    The excess from capped sources is redistributed until no further source reaches its cap. Each
    iteration is a single aggregation, so this scales to high-cardinality sources such as web hosts.
    The iterations are Newton steps on a piecewise linear function and converge quickly.
    """
    word_budget = F.sum("source_size") * float(budget)
    share = 0.0
    while True:
        is_capped = col("weight") * share >= col("most")
        capped_words = F.sum(when(is_capped, col("most")).otherwise(0.0))
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        next_share = source_stats.agg(
            (word_budget - capped_words) / uncapped_weight
        ).first()[0]
        if next_share is None or not next_share > share * (1 + _ROUNDING_TOLERANCE):
            return share
        share = next_share


def _compute_sampling_thresholds(
    doc_sizes: DataFrame, targets: DataFrame, workspace: Workspace
) -> DataFrame:
    """Add each target's number of full ``passes`` and the hash ``threshold`` for its remainder."""
    thresholds = targets.selectExpr(
        "*",
        "bigint(round(target)) div greatest(source_size, 1) AS passes",
        "bigint(round(target)) % greatest(source_size, 1) AS needed",
        "0L AS prefix",
    )
    for shift in range(_HASH_BITS - _DIGIT_BITS, -1, -_DIGIT_BITS):
        thresholds = workspace.store(
            _refine_hash_prefixes(
                doc_sizes, thresholds.drop("words", "least", "greatest"), shift
            )
        )
        if thresholds.where("least != greatest AND needed > 0").isEmpty():
            break
    # Include the boundary document if it brings the total closer to the target.
    return thresholds.withColumn(
        "threshold", expr("coalesce(least + int(2 * needed > words), 0)")
    )


def _refine_hash_prefixes(
    doc_sizes: DataFrame, thresholds: DataFrame, shift: int
) -> DataFrame:
    """Extend each hash ``prefix`` by the digit where the running word count exceeds ``needed``."""
    boundaries = thresholds.groupBy("origin", "documents").agg(
        collect_set("prefix").alias("prefixes")
    )
    key_counts = boundaries.select("origin", "documents")
    boundary_docs = (
        lookup(
            doc_sizes,
            boundaries,
            "origin",
            "inner",
            spread_by="hash",
            key_counts=key_counts,
        )
        .withColumn("prefix", shiftright("hash", shift + _DIGIT_BITS))
        .where("array_contains(prefixes, prefix)")
    )
    bucket = shiftright("hash", shift).alias("bucket")
    histogram = boundary_docs.groupBy(
        struct("origin", "prefix").alias("parent"), bucket
    ).agg(
        F.sum("size").alias("words"),
        F.min("hash").alias("least"),
        F.max("hash").alias("greatest"),
    )
    running_total = F.sum("words").over(Window.partitionBy("parent").orderBy("bucket"))
    histogram = histogram.withColumn("below", running_total - col("words"))
    join_condition = (
        "parent = struct(origin, prefix) AND below <= needed AND needed < below + words"
    )
    return (
        thresholds.join(histogram, expr(join_condition), "left")
        .withColumns({"prefix": col("bucket"), "needed": expr("needed - below")})
        .drop("parent", "bucket", "below")
    )
